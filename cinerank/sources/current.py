"""The table of current ratings, kept in buckets of users so that a merge rewrites only those it touches.

Under the table's folder, ``rows`` holds one folder for each merge with the
buckets that it wrote, and ``merges`` lists them.  The list is written last, so
a merge that was stopped half-way leaves the table as it was.  Earlier versions of
a bucket stay in place for whoever still reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.ratings import merge_current_ratings

ROWS_PER_BUCKET = 5_000_000
MAX_BUCKETS = 10_000
COLUMNS = "user_id bigint, movie_id bigint, rating double, ts bigint, source string, event_id bigint"
_MERGES = "number int, folder string, bucket int, n_buckets int"


def _bucket(n_buckets: int):
    return F.pmod(F.xxhash64("user_id"), F.lit(n_buckets)).cast("int").alias("bucket")


def _write(rows: DataFrame, table: str, number: int, n_buckets: int) -> int:
    """Write whole buckets as the merge of that number; return how many."""
    spark, folder = rows.sparkSession, f"{number:06d}-{uuid.uuid4().hex[:12]}"
    path = f"{table}/rows/{folder}"
    rows.select("*", _bucket(n_buckets)).repartition("bucket").write.partitionBy("bucket").parquet(path)
    written = spark.read.schema(f"{COLUMNS}, bucket int").parquet(path).select("bucket").distinct()
    listed = written.select(F.lit(number).alias("number"), F.lit(folder).alias("folder"), "bucket", F.lit(n_buckets).alias("n_buckets"))
    listed.coalesce(1).write.mode("append").parquet(f"{table}/merges")
    return listed.count()


def _versions(spark: SparkSession, table: str) -> list:
    """number, folder, bucket and n_buckets of every bucket's latest version: at most `MAX_BUCKETS` rows."""
    merges = spark.read.schema(_MERGES).parquet(f"{table}/merges")
    return merges.groupBy("bucket").agg(F.max(F.struct("number", "folder", "n_buckets")).alias("v")).select("bucket", "v.*").collect()


def _read(spark: SparkSession, table: str, versions: list) -> DataFrame:
    paths = [f"{table}/rows/{v['folder']}/bucket={v['bucket']}" for v in versions]
    return spark.read.schema(COLUMNS).parquet(*paths) if paths else spark.createDataFrame([], COLUMNS)


def start_current_ratings(current: DataFrame, table: str, rows_per_bucket: int = ROWS_PER_BUCKET, at_most: int | None = None) -> None:
    """Write current ratings (user_id, movie_id, rating, ts, source) as a new table in the folder ``table``.

    ``at_most`` is a known upper bound of their number; without it they are
    counted, which works them out once more.
    """
    n_rows = current.count() if at_most is None else at_most
    n_buckets = min(max(-(-n_rows // rows_per_bucket), 8), MAX_BUCKETS)
    rows = current.select("user_id", "movie_id", "rating", "ts", "source", F.lit(None).cast("bigint").alias("event_id"))
    # An empty table still has to tell its number of buckets.
    first = current.sparkSession.createDataFrame([(-1, "", -1, n_buckets)], _MERGES)
    first.write.parquet(f"{table}/merges")
    _write(rows, table, 0, n_buckets)


def merge_feed(spark: SparkSession, table: str, updates: DataFrame) -> int:
    """Merge typed feed ratings into the table; return the number of buckets that were rewritten.

    Only the buckets of users in the feed are read and written.  Rows win as in
    :func:`merge_current_ratings`, so a repeated merge changes nothing.
    """
    versions = _versions(spark, table)
    n_buckets = versions[0]["n_buckets"]
    touched = {r[0] for r in updates.select(_bucket(n_buckets)).distinct().collect()}
    if not touched:
        return 0
    current = _read(spark, table, [v for v in versions if v["bucket"] in touched])
    return _write(merge_current_ratings(current, updates), table, max(v["number"] for v in versions) + 1, n_buckets)


def read_current_ratings(spark: SparkSession, table: str) -> DataFrame:
    """user_id, movie_id, rating, ts, source and event_id of every current rating."""
    return _read(spark, table, [v for v in _versions(spark, table) if v["bucket"] >= 0])
