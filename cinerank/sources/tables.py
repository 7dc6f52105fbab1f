"""Readers for the three input tables stored as Parquet.

Each reader selects the declared columns with their types, so a projection
downstream prunes the Parquet scan and filters push into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATINGS_COLUMNS = ("user_id", "movie_id", "rating", "ts")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk ratings: user_id, movie_id, rating (half stars), ts (epoch seconds, UTC)."""
    df = spark.read.parquet(table_path(data_dir, "ratings"))
    return df.select(
        F.col("user_id").cast("bigint"),
        F.col("movie_id").cast("bigint"),
        F.col("rating").cast("double"),
        F.col("ts").cast("bigint"),
    )


def read_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog lines: line_no, line ('movieId::title::genres')."""
    df = spark.read.parquet(table_path(data_dir, "movie_lines"))
    return df.select(F.col("line_no").cast("bigint"), F.col("line").cast("string"))


def read_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed deliveries: event_id, received_at, line ('u::m::r::t')."""
    df = spark.read.parquet(table_path(data_dir, "rating_feed"))
    return df.select(
        F.col("event_id").cast("bigint"),
        F.col("received_at").cast("timestamp"),
        F.col("line").cast("string"),
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a frame as Parquet at ``path`` (a folder this run owns)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a frame to shared storage and read it back.

    Cuts the lineage: later stages read the written files instead of
    recomputing the plan, and a lost executor costs only a re-read.
    """
    write_table(df, path)
    return spark.read.parquet(path)


def settle(table: DataFrame, workdir: str | None, name: str) -> DataFrame:
    """A small derived table written under ``workdir/name`` and read back.

    Fitted effect tables and distinct key sets are joined onto every fact
    row.  Read from files, their real size is known when the joins are
    planned, so the planner broadcasts a table under the broadcast threshold
    and falls back to a shuffled join (with skewed partitions split) above
    it; planned from the aggregate instead, the size is a guess, and a join
    planned as a shuffle shuffles all fact rows by the key even when
    adaptive execution later turns it into a broadcast.  Writing also ends
    the lineage at the small table.  Without a folder the table is returned
    as it is.
    """
    if workdir is None:
        return table
    return materialize(table.sparkSession, table, f"{workdir.rstrip('/')}/{name}")
