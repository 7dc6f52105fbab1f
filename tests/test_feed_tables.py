"""Malformed text lines, feeds without rows, and the bucketed table of current ratings."""

from __future__ import annotations

import os
import shutil

import pytest
from cinerank.plans import feed_jobs
from cinerank.sources.text import read_rating_text
from cinerank.streaming import feed_stream


@pytest.fixture(scope="module")
def quiet_dir(spark, small_dir, tmp_path_factory) -> str:
    """The small tables with a feed in which nothing arrived."""
    folder = str(tmp_path_factory.mktemp("quiet"))
    for name in ("ratings", "movie_lines"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), folder)
    spark.read.parquet(f"{small_dir}/rating_feed.parquet").limit(0).write.parquet(f"{folder}/rating_feed.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [
        feed_jobs.ingest_rating_feed,
        feed_jobs.feed_quarantine,
        feed_jobs.score_feed_ratings,
        feed_stream.stream_feed_ingest,
        feed_stream.stream_movie_stats,
        feed_stream.stream_daily_counts,
    ],
    ids=lambda job: job.__name__,
)
def test_a_feed_without_rows_gives_none(spark, quiet_dir, job):
    assert job(spark, quiet_dir).count() == 0


def test_malformed_rating_lines_land_in_their_own_table(spark, tmp_path):
    # Lines corrupted on purpose.
    bad = ["1::2::x::4", "1::2::3", "1::2::3::4::5", "::2::3::4", "1,2,3,4", '1::2::"3"::4', "99999999999999999999::2::3::4"]
    (tmp_path / "ratings.dat").write_text("\n".join(["1::2::3.5::4", *bad, "", "7::8::4::9"]) + "\r\n")
    got = read_rating_text(spark, str(tmp_path / "ratings.dat"), str(tmp_path / "rejected"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2, 3.5, 4), (7, 8, 4.0, 9)]
    assert sorted(r[0] for r in spark.read.parquet(str(tmp_path / "rejected")).collect()) == sorted(bad)
    with pytest.raises(Exception, match="not a rating"):
        read_rating_text(spark, str(tmp_path / "ratings.dat")).collect()
