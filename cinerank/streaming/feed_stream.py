"""Structured Streaming jobs over the rating feed.

The feed arrives as Parquet files in a folder, in any order.  Each
micro-batch drops the deliveries that it repeats or that an earlier batch
has written, and writes the rest into a folder named after the batch id.
Copies of a delivery share their arrival time, so only the arrival days of
the batch are looked up in earlier batches.  No watermark decides what is
kept, and no state grows with the feed.  A batch that is replayed after a
stop rewrites its own folder, so together with the checkpoint every delivery
counts once.

The film and day figures come from cells (film or day, user) that each batch
writes for its new rows; cells of several batches add up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from cinerank.functions.columns import utc_date
from cinerank.plans.inputs import FEED_CTE, with_ctes
from cinerank.session import work_dir
from cinerank.sources.feed import PARSED_SCHEMA, VALID_COLUMNS, parse_feed_lines
from cinerank.sources.tables import table_path

FEED_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("line", StringType()),
    ]
)
LATE_AFTER_S = 86400
DELIVERY = ["event_id", "received_at"]


def read_feed_stream(spark: SparkSession, source: str, files_per_batch: int = 100) -> DataFrame:
    """The feed, a Parquet file or a folder of part files, as a stream of raw deliveries."""
    # A file stream takes a single file only by a pattern, which folders match as well.
    pattern = f"{source[:-1]}[{source[-1]}]"
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def start_feed_ingest(
    spark: SparkSession,
    source: str,
    out_dir: str,
    cells: Callable[[DataFrame], DataFrame] | None = None,
    files_per_batch: int = 100,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Stream the feed into ``out_dir/table`` and, if asked for, the cells of its valid rows into ``out_dir/cells``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        path = f"{out_dir}/table/batch={batch_id}"
        new = batch.dropDuplicates(DELIVERY).withColumn("arrived", F.to_date("received_at"))
        if batch_id > 0:
            days = [r[0] for r in new.select("arrived").distinct().collect()]
            written = session.read.schema(f"{PARSED_SCHEMA}, batch int, arrived date").parquet(f"{out_dir}/table")
            written = written.where((F.col("batch") < batch_id) & F.col("arrived").isin(days))
            new = new.join(written.select(*DELIVERY), DELIVERY, "left_anti")
        parse_feed_lines(new.select(*FEED_SCHEMA.names)).withColumn("arrived", F.to_date("received_at")).write.mode(
            "overwrite"
        ).partitionBy("arrived").parquet(path)
        if cells:
            rows = read_ingested(spark, out_dir, batch_id=batch_id)
            cells(rows).write.mode("overwrite").parquet(f"{out_dir}/cells/batch={batch_id}")

    writer = read_feed_stream(spark, source, files_per_batch).writeStream.foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", f"{out_dir}/_checkpoint")
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def read_ingested(spark: SparkSession, out_dir: str, status: str = "valid", batch_id: int | None = None) -> DataFrame:
    """The valid or the quarantined rows written by :func:`start_feed_ingest`, of all batches or one."""
    df = spark.read.schema(f"{PARSED_SCHEMA}, valid boolean, batch int, arrived date").parquet(f"{out_dir}/table")
    if batch_id is not None:
        df = df.where(F.col("batch") == batch_id)
    if status == "valid":
        return df.where("valid").select(*VALID_COLUMNS)
    return df.where("not valid").select("event_id", "received_at", "line")


def movie_cells(rows: DataFrame) -> DataFrame:
    """(film, user) cells: n, sum of ratings, last ts."""
    return rows.groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.max("ts").alias("last_ts")
    )


def read_movie_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Figures of every film over all batches so far."""
    cells = spark.read.parquet(f"{out_dir}/cells").groupBy("movie_id", "user_id")
    cells = cells.agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.max("last_ts").alias("last_ts"))
    return cells.groupBy("movie_id").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
        F.max("last_ts").alias("last_ts"),
    )


def day_cells(rows: DataFrame) -> DataFrame:
    """(day, user) cells: n, sum of ratings, late arrivals."""
    late = (F.unix_micros("received_at") / 1e6 - F.col("ts")) > LATE_AFTER_S
    return rows.groupBy(utc_date("ts").alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.count_if(late).alias("n_late")
    )


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Figures of every day over all batches so far."""
    cells = spark.read.parquet(f"{out_dir}/cells").groupBy("day", "user_id")
    cells = cells.agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("n_late").alias("n_late"))
    return cells.groupBy("day").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
        F.sum("n_late").alias("n_late"),
    )


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as a stream; return the resulting typed ratings table."""
    out = work_dir(spark, "stream-ingest")
    start_feed_ingest(spark, table_path(data_dir, "rating_feed"), out).awaitTermination()
    return read_ingested(spark, out)


def stream_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-film running stats over the streamed feed, after all rows."""
    out = work_dir(spark, "stream-movie-stats")
    start_feed_ingest(spark, table_path(data_dir, "rating_feed"), out, movie_cells).awaitTermination()
    return read_movie_stats(spark, out)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day running counts over the streamed feed, after all rows."""
    out = work_dir(spark, "stream-daily-counts")
    start_feed_ingest(spark, table_path(data_dir, "rating_feed"), out, day_cells).awaitTermination()
    return read_daily_counts(spark, out)


STREAM_FEED_INGEST_SQL = with_ctes(FEED_CTE) + "select * from feed_valid"

STREAM_MOVIE_STATS_SQL = with_ctes(FEED_CTE) + """
select movie_id, count(*) as n_ratings, count(distinct user_id) as n_users,
       avg(rating) as mean_rating, max(ts) as last_ts
from feed_valid group by movie_id
"""

STREAM_DAILY_COUNTS_SQL = with_ctes(FEED_CTE) + """
select cast(date '1970-01-01' + cast(floor(ts / 86400) as integer) as date) as day,
       count(*) as n_ratings, count(distinct user_id) as n_users, avg(rating) as mean_rating,
       count(*) filter (where epoch_us(received_at) / 1e6 - ts > 86400) as n_late
from feed_valid group by 1
"""
