"""Joins of whole texts with short lists of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.session import work_dir

BROADCAST_ROWS = 2_000_000


def counted_keys(spark: SparkSession, keys: DataFrame) -> DataFrame:
    """The keys, written once; sent to every executor if they are few, else left to a shuffled join.

    A row should take some tens of bytes, so a broadcast list stays below
    about 100 MB and texts are not shuffled to look up a few of them.
    """
    path = f"{work_dir(spark, 'keys')}/rows"
    keys.write.parquet(path)
    keys = spark.read.schema(keys.schema).parquet(path)
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys
