"""Streamed feed results equal the batch results, whatever the order of the files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinerank.plans import feed_jobs, model_jobs
from cinerank.sources.tables import table_path
from cinerank.streaming import feed_stream


def _same(a, b):
    return a.exceptAll(b.select(a.columns)).count() == 0 and b.select(a.columns).exceptAll(a).count() == 0


def test_part_files_in_any_order_lose_nothing(spark, small_dir, tmp_path):
    feed = spark.read.parquet(table_path(small_dir, "rating_feed"))
    median = feed.approxQuantile("event_id", [0.5], 0.01)[0]
    source, out = str(tmp_path / "rating_feed.parquet"), str(tmp_path / "out")
    # The newest deliveries come first; the second file repeats some of them.
    feed.where(F.col("event_id") > median).coalesce(1).write.mode("append").parquet(source)
    feed_stream.start_feed_ingest(spark, source, out, feed_stream.movie_cells, files_per_batch=1).awaitTermination()
    feed.where((F.col("event_id") <= median) | (F.col("event_id") % 7 == 0)).coalesce(1).write.mode("append").parquet(source)
    feed_stream.start_feed_ingest(spark, source, out, feed_stream.movie_cells, files_per_batch=1).awaitTermination()
    batch = feed_jobs.ingest_rating_feed(spark, small_dir)
    assert _same(feed_stream.read_ingested(spark, out), batch)
    rounded = lambda df: df.withColumn("mean_rating", F.round("mean_rating", 9))
    assert _same(rounded(feed_stream.read_movie_stats(spark, out)), rounded(feed_stream.stream_movie_stats(spark, small_dir)))


def test_no_tuning_rows_is_an_error(spark):
    empty = spark.createDataFrame([(None, None, None)], "idx int, penalty double, rmse double")
    with pytest.raises(ValueError, match="no penalty"):
        model_jobs.tuned_penalty(empty)
