"""Rating feed: raw delivery lines into typed, validated ratings.

A feed line is ``userId::movieId::rating::timestamp``.  A line is valid only
with exactly four fields which, after trimming blanks, are a whole user id, a
whole film id, a rating on the half-star grid 0.5..5 and whole epoch seconds.
Deliveries are repeated now and then (same event_id, same row), so every
output is keyed by event_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import on_star_grid, parse_number, parse_whole

VALID_COLUMNS = ("event_id", "received_at", "user_id", "movie_id", "rating", "ts")
QUARANTINE_COLUMNS = ("event_id", "received_at", "line")
#: Columns of parsed feed lines.  Written tables are read with it, as a feed without rows leaves no file to tell them.
PARSED_SCHEMA = "event_id bigint, received_at timestamp, line string, user_id bigint, movie_id bigint, rating double, ts bigint"


def parse_feed_lines(feed: DataFrame) -> DataFrame:
    """Add typed fields and a ``valid`` flag to each delivery row.

    Output: event_id, received_at, line, user_id, movie_id, rating, ts, valid.
    Typed fields are NULL on invalid lines.
    """
    fields = F.split(F.col("line"), "::", -1)
    parsed = feed.select(
        "event_id", "received_at", "line", fields.alias("_f")
    ).select(
        "event_id",
        "received_at",
        "line",
        (F.size("_f") == 4).alias("_four"),
        parse_whole(F.trim(F.get("_f", 0))).alias("_u"),
        parse_whole(F.trim(F.get("_f", 1))).alias("_m"),
        parse_number(F.get("_f", 2)).alias("_r"),
        parse_whole(F.trim(F.get("_f", 3))).alias("_t"),
    )
    valid = (
        F.col("_four")
        & F.col("_u").isNotNull()
        & F.col("_m").isNotNull()
        & F.col("_t").isNotNull()
        & F.coalesce(on_star_grid("_r"), F.lit(False))
    )
    return parsed.select(
        "event_id",
        "received_at",
        "line",
        F.when(valid, F.col("_u")).alias("user_id"),
        F.when(valid, F.col("_m")).alias("movie_id"),
        F.when(valid, F.col("_r")).alias("rating"),
        F.when(valid, F.col("_t")).alias("ts"),
        valid.alias("valid"),
    )


def dedupe_deliveries(feed: DataFrame) -> DataFrame:
    """One row per event_id; repeated deliveries are identical rows."""
    return feed.dropDuplicates(["event_id"])


def valid_ratings(parsed: DataFrame) -> DataFrame:
    """Typed ratings of the valid deliveries."""
    return parsed.filter("valid").select(*VALID_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Invalid deliveries with their line exactly as delivered."""
    return parsed.filter(~F.col("valid")).select(*QUARANTINE_COLUMNS)


def ingest_rating_feed(feed: DataFrame) -> DataFrame:
    """Typed valid ratings, one row per event_id (no writing)."""
    return valid_ratings(parse_feed_lines(dedupe_deliveries(feed)))


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Invalid deliveries, one row per event_id (no writing)."""
    return quarantined(parse_feed_lines(dedupe_deliveries(feed)))


def write_feed_tables(feed: DataFrame, out_dir: str) -> str:
    """Validate the feed once and write both outcomes in one pass.

    The rows land in ``out_dir/status=valid`` and ``out_dir/status=quarantine``;
    read them back with :func:`read_feed_table`.
    """
    parsed = parse_feed_lines(dedupe_deliveries(feed))
    status = F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantine"))
    (
        parsed.withColumn("status", status)
        .drop("valid")
        .write.mode("overwrite")
        .partitionBy("status")
        .parquet(out_dir)
    )
    return out_dir


def read_feed_table(spark, out_dir: str, status: str) -> DataFrame:
    """Read one outcome written by :func:`write_feed_tables`."""
    df = spark.read.schema(f"{PARSED_SCHEMA}, status string").parquet(out_dir).filter(F.col("status") == status)
    cols = VALID_COLUMNS if status == "valid" else QUARANTINE_COLUMNS
    return df.select(*cols)
