"""Laws of the jobs whose result has no single exact form, and plan checks."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, run_sql
from cinerank.operators.effects import EFFECT_KEYS, fit_effects
from cinerank.operators.incremental import effects_from_sums, film_sums, merge_sums
from cinerank.operators.sweep import sweep
from cinerank.plans import explore_jobs, feed_jobs, inputs, split_jobs
from cinerank.sources.tables import read_ratings
from cinerank.streaming import feed_stream


def test_holdout_split_laws(spark, mid_dir):
    split = split_jobs.holdout_split(spark, mid_dir)
    joined = inputs.joined(spark, mid_dir)
    cols = list(joined.columns)
    # The rows, ignoring split, are the input as a bag.
    assert split.select(*cols).exceptAll(joined).count() == 0
    assert joined.exceptAll(split.select(*cols)).count() == 0
    val = split.filter("split = 'validation'")
    ms = split.filter("split = 'model_set'")
    for key in ("user_id", "movie_id"):
        assert val.join(ms.select(key).distinct(), key, "left_anti").count() == 0
    strata = {r.stratum: r.n_drawn for r in split_jobs.split_strata_counts(spark, mid_dir).collect()}
    assert val.count() <= sum(strata.values())
    # Same seed, same split.
    again = split_jobs.holdout_split(spark, mid_dir)
    assert again.exceptAll(split).count() == 0 and split.exceptAll(again).count() == 0


def test_rating_sample_law(spark, mid_dir):
    sample = explore_jobs.rating_sample(spark, mid_dir).toPandas()
    assert len(sample) == 10000 and sorted(sample.draw) == list(range(1, 10001))
    shares = inputs.clean(spark, mid_dir).groupBy("rating").count().toPandas()
    total = shares["count"].sum()
    drawn = sample.rating.value_counts()
    for r in shares.itertuples():
        assert abs(drawn.get(r.rating, 0) / 10000 - r[2] / total) <= 0.03
    again = explore_jobs.rating_sample(spark, mid_dir).toPandas().sort_values("draw")
    assert list(again.rating) == list(sample.sort_values("draw").rating)


def test_boxplot_sample_close_to_full(spark, mid_dir):
    s = explore_jobs.rating_boxplot_sample(spark, mid_dir).first()
    full = explore_jobs.rating_boxplot(spark, mid_dir).first()
    assert s.n == 10000
    for c in ("q1", "median", "q3"):
        assert abs(s[c] - full[c]) <= 0.5


def test_approx_quantiles_law(spark, mid_dir):
    values = inputs.clean(spark, mid_dir).select("rating").toPandas().rating
    present = set(values)
    n = len(values)
    for r in explore_jobs.approx_rating_quantiles(spark, mid_dir).collect():
        assert r.value in present
        assert (values < r.value).sum() / n <= r.p + 0.01
        assert (values <= r.value).sum() / n >= r.p - 0.01


def test_approx_distinct_law(spark, mid_dir):
    est = explore_jobs.approx_distinct_raters_per_movie(spark, mid_dir).toPandas().set_index("movie_id")
    exact = run_sql(
        mid_dir,
        "select movie_id, count(distinct user_id) as u, count(*) as n from ratings group by movie_id",
    ).set_index("movie_id")
    assert set(est.index) == set(exact.index)
    for m, r in exact.iterrows():
        e = est.loc[m]
        assert e.n_ratings == r.n
        if r.u < 100:
            assert round(e.n_users_est) == r.u
        else:
            assert abs(e.n_users_est - r.u) <= 0.05 * r.u


def test_vectorised_sweep_equals_one_fit_per_penalty(spark, small_dir):
    training, testing = inputs.time_split(inputs.clean(spark, small_dir))
    grid = [1.0, 2.6, 7.4]
    got = {r.penalty: r.rmse for r in sweep(training, testing, grid).collect()}
    for lam in grid:
        one = fit_effects(training, EFFECT_KEYS, lam).rmse(testing).first()[0]
        assert math.isclose(got[lam], one, rel_tol=1e-12)


def test_shrunk_effect_with_zero_penalty_is_plain_mean(spark, small_dir):
    rows = inputs.clean(spark, small_dir)
    a = fit_effects(rows, EFFECT_KEYS, 0.0).effects["genres"]
    b = rows.groupBy("genres").count()
    assert a.count() == b.count()
    plain = rows.groupBy("movie_id").agg(F.avg("rating").alias("m"))
    mu = rows.agg(F.avg("rating")).first()[0]
    eff = fit_effects(rows, ("movie_id",), 0.0).effects["movie_id"].join(plain, "movie_id")
    for r in eff.collect():
        assert math.isclose(r.effect, r.m - mu, abs_tol=1e-12)


def test_incremental_effects_batches_agree(spark, small_dir):
    from cinerank.operators.clean import clean_ratings

    films = inputs.films(spark, small_dir)
    base = inputs.clean(spark, small_dir)
    mu = base.agg(F.avg("rating").alias("mu"))
    new = clean_ratings(inputs.feed_ratings(spark, small_dir).select("user_id", "movie_id", "rating", "ts"), films)
    one = effects_from_sums(merge_sums(film_sums(base), new), mu, 4.2)
    a, b = new.filter(F.col("user_id") % 2 == 0), new.filter(F.col("user_id") % 2 == 1)
    two = effects_from_sums(merge_sums(merge_sums(film_sums(base), b), a), mu, 4.2)
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_stream_ingest_survives_a_restart(spark, small_dir):
    """Feed files arrive one after another; the job stops between them."""
    src = tempfile.mkdtemp(prefix="feed-src-")
    out = tempfile.mkdtemp(prefix="feed-out-")
    feed = pd.read_parquet(os.path.join(small_dir, "rating_feed.parquet")).sort_values("received_at")
    third = len(feed) // 3
    # The second file repeats the last rows of the first: a redelivery across batches.
    parts = [feed.iloc[:third], feed.iloc[third - 5 : 2 * third], feed.iloc[2 * third :]]
    for i, part in enumerate(parts[:2]):
        part.to_parquet(os.path.join(src, f"part-{i}.parquet"))
    feed_stream.start_feed_ingest(spark, src, out).awaitTermination()
    parts[2].to_parquet(os.path.join(src, "part-2.parquet"))
    feed_stream.start_feed_ingest(spark, src, out).awaitTermination()
    got = feed_stream.read_ingested(spark, out)
    assert_same_rows(got, run_sql(small_dir, feed_jobs.INGEST_RATING_FEED_SQL))
    shutil.rmtree(src)
    shutil.rmtree(out)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [explore_jobs.top_titles, explore_jobs.user_mean_rolling, explore_jobs.rating_summary],
)
def test_no_python_in_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_titles_uses_distributed_top_k(spark, small_dir):
    plan = _plan(explore_jobs.top_titles(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(read_ratings(spark, small_dir).filter("ts >= 1199145600").select("user_id"))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts,1199145600)]" in plan
    assert "ReadSchema: struct<user_id:bigint,ts:bigint>" in plan


def test_written_effect_tables_are_looked_up_by_broadcast(spark, small_dir, tmp_path):
    rows = inputs.clean(spark, small_dir)
    training, testing = inputs.time_split(rows, workdir=str(tmp_path / "keys"))
    planned = sweep(training, testing, [1.0, 4.2], workdir=str(tmp_path / "sweep"))
    plan = planned._jdf.queryExecution().executedPlan().toString()
    lookups = [line for line in plan.split("\n") if "Join" in line and "LeftOuter" in line]
    assert len(lookups) >= 3
    assert "SortMergeJoin" not in plan
    training, testing = inputs.time_split(rows)
    got = {r.penalty: r.rmse for r in planned.collect()}
    direct = {r.penalty: r.rmse for r in sweep(training, testing, [1.0, 4.2]).collect()}
    assert got.keys() == direct.keys()
    for k in got:
        assert math.isclose(got[k], direct[k], rel_tol=1e-12)


def test_levels_of_one_fit_equal_separate_fits(spark, small_dir):
    from cinerank.operators.sweep import sweep_levels

    training, testing = inputs.time_split(inputs.clean(spark, small_dir))
    levels = sweep_levels(training, testing, [0.0, 2.6], EFFECT_KEYS, levels=(0, 1, 2, 3))
    got = {(r.level, r.penalty): r.rmse for r in levels.collect()}
    mu = training.agg(F.avg("rating")).first()[0]
    naive = testing.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mu)) ** 2))).first()[0]
    assert math.isclose(got[(0, 0.0)], naive, rel_tol=1e-12)
    for level in (1, 2, 3):
        for lam in (0.0, 2.6):
            one = fit_effects(training, EFFECT_KEYS[:level], lam).rmse(testing).first()[0]
            assert math.isclose(got[(level, lam)], one, rel_tol=1e-12)
