"""Readers for the raw '::'-delimited text files a rating service ships.

``ratings.dat`` holds ``userId::movieId::rating::timestamp`` lines and
``movies.dat`` holds ``movieId::title::genres`` lines.  The ratings reader
checks every field and keeps bad lines apart; the catalog reader reads
plain text lines and numbers them so that :mod:`cinerank.sources.catalog`
can keep the first line of each film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import parse_number, parse_whole
from cinerank.sources.tables import RATINGS_COLUMNS


def read_rating_text(spark: SparkSession, path: str, rejected_path: str | None = None) -> DataFrame:
    """Typed ratings from '::'-separated text lines (no header).

    A line with a missing, extra or malformed field is no rating.  With
    ``rejected_path`` such lines are written there as they stand, in column
    ``line``; without it they stop the read with an error.  Empty lines are
    skipped.
    """
    fields = F.split("line", "::", -1)
    parsed = spark.read.text(path).select(F.col("value").alias("line")).where("line <> ''").select(
        "line",
        F.size(fields).alias("_n"),
        parse_whole(F.get(fields, F.lit(0))).alias("user_id"),
        parse_whole(F.get(fields, F.lit(1))).alias("movie_id"),
        parse_number(F.get(fields, F.lit(2))).alias("rating"),
        parse_whole(F.get(fields, F.lit(3))).alias("ts"),
    )
    valid = F.col("_n") == 4
    for name in RATINGS_COLUMNS:
        valid = valid & F.col(name).isNotNull()
    if rejected_path is None:
        error = F.raise_error(F.concat(F.lit("not a rating: "), "line"))
        return parsed.select(F.when(valid, F.col("user_id")).otherwise(error).cast("bigint").alias("user_id"), *RATINGS_COLUMNS[1:])
    parsed.where(~valid).select("line").write.parquet(rejected_path)
    return parsed.where(valid).select(*RATINGS_COLUMNS)


def read_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """Catalog text lines numbered in file order: line_no (1-based), line.

    A line's number is the count of lines before it: lines in earlier files
    (by path), then lines in earlier splits of its own file (by the split's
    byte offset), then its position inside its split.  Spark packs splits
    into partitions by size, not by offset, so the order comes from each
    split's file path and start offset (the ``_metadata`` columns), never
    from partition numbers.  Only one small row per split is windowed; the
    lines themselves are not sorted.  Lines end at '\\n' only, so a
    trailing carriage return stays part of its line.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    blocks = raw.groupBy("_file", "_block").agg(
        F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    order = Window.orderBy("_file", "_block")
    offsets = blocks.withColumn(
        "_offset", F.sum("_n").over(order) - F.col("_n")
    ).select("_file", "_block", "_first", "_offset")
    return (
        raw.join(F.broadcast(offsets), ["_file", "_block"])
        .select(
            (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).alias("line_no"),
            "line",
        )
    )
