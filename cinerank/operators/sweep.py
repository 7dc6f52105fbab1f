"""Penalty sweep for the shrunk effect models, all penalties in one pass.

Fitting the model once per penalty repeats every scan, join and aggregate
46 times.  Here the penalty is a vector instead: each effect table holds an
``array<double>`` with one effect per penalty, residuals are arrays, and a
stage aggregates one sum per penalty in a single groupBy.  Rows are never
multiplied by the number of penalties.

* film stage: b_i(l) = S_i / (n_i + l) with S_i = sum(rating - mu); one
  aggregate, then an array expression.
* later stages: per key, sum over rows of (residual after earlier effects)
  for each penalty -- one aggregate with one sum per penalty.
* scoring: testing rows look up the arrays and compute one RMSE per penalty
  in one aggregate, then the single result row is unpivoted to
  (idx, penalty, rmse).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.effects import EFFECT_KEYS, lookup, mean_frame
from cinerank.sources.tables import settle

GRID_SIZE = 46


def penalty_values(start: float = 1.0, stop: float = 10.0, step: float = 0.2) -> list[float]:
    """Arithmetic grid start..stop by step, each value as its exact decimal.

    Built as (10*start + i*10*step) / 10 so that the 17th value is 4.2 and not
    4.200000000000001.
    """
    scale = 10 ** 6
    a, d, b = round(start * scale), round(step * scale), round(stop * scale)
    n = (b - a) // d + 1
    return [(a + i * d) / scale for i in range(n)]


def _residual(rating: str, n_prior: int, i: int):
    """Residual for penalty i after the first ``n_prior`` effect arrays."""
    r = F.col(rating) - F.col("_mu")
    for j in range(n_prior):
        r = r - F.col(f"_p{j}")[i]
    return r


def sweep(
    train: DataFrame,
    test: DataFrame,
    penalties: list[float],
    keys: tuple[str, ...] = EFFECT_KEYS,
    rating: str = "rating",
    workdir: str | None = None,
) -> DataFrame:
    """RMSE on ``test`` of the shrunk model for every penalty: idx, penalty, rmse.

    Every per-penalty quantity is a plain expression on array elements
    (no lambda functions), and each aggregate stays below the number of
    columns up to which Spark generates code.
    """
    return sweep_levels(train, test, penalties, keys, rating, (len(keys),), workdir).drop("level")


def sweep_levels(
    train: DataFrame,
    test: DataFrame,
    penalties: list[float],
    keys: tuple[str, ...] = EFFECT_KEYS,
    rating: str = "rating",
    levels: tuple[int, ...] | None = None,
    workdir: str | None = None,
) -> DataFrame:
    """RMSE of the model after each number of effects, for every penalty.

    The fit is sequential, so the first L effect tables of the full fit are
    exactly the tables of the L-effect model: one fit of all keys and a
    pass over ``test`` for each level (0 = the mean alone) give the error of
    every level and penalty.  A penalty of 0 gives the unshrunk model.  Output:
    level, idx (1-based position in ``penalties``), penalty, rmse -- NULL
    when a testing row of that level lacks one of its effects.  With
    ``workdir`` each stage's effect arrays are written there before the
    next stage joins them (see :func:`settle`).
    """
    levels = tuple(range(1, len(keys) + 1)) if levels is None else tuple(levels)
    depth = max(levels) if levels else 0
    keys = tuple(keys[:depth])
    n = len(penalties)
    lams = [F.lit(float(x)) for x in penalties]
    mu = settle(mean_frame(train, rating), workdir, "mean").select(F.col("mu").alias("_mu"))
    cols = list(dict.fromkeys([rating, *keys]))
    rows = train.select(*cols).crossJoin(F.broadcast(mu))
    tables: list[DataFrame] = []
    sizes: list[int] = []

    def largest_first(upto: int) -> list[int]:
        # A lookup in a large table shuffles the rows, which then should not yet carry the arrays of the others.
        return sorted(range(upto), key=lambda j: -sizes[j])

    for stage, key in enumerate(keys):
        prior = rows
        for j in largest_first(stage):
            prior = lookup(prior, tables[j], keys[j], "_eff", f"_p{j}")
        if stage == 0:
            # Sums of star values are exact, so equal films get equal effects in any row order.
            agg = train.groupBy(key).agg(F.sum(rating).alias("_s0"), F.count(F.lit(1)).alias("_n"))
            agg = agg.crossJoin(F.broadcast(mu))
            effects = [(F.col("_s0") - F.col("_n") * F.col("_mu")) / (F.col("_n") + lams[i]) for i in range(n)]
        else:
            sums = [F.sum(_residual(rating, stage, i)).alias(f"_s{i}") for i in range(n)]
            agg = prior.groupBy(key).agg(*sums, F.count(F.lit(1)).alias("_n"))
            effects = [F.col(f"_s{i}") / (F.col("_n") + lams[i]) for i in range(n)]
        tables.append(settle(agg.select(key, F.array(*effects).alias("_eff")), workdir, f"stage-{stage}"))
        sizes.append(tables[-1].count() if workdir else 0)

    results = []
    for level in levels:
        scored, known = test.select(*cols).crossJoin(F.broadcast(mu)), F.lit(True)
        for j in largest_first(level):
            scored = lookup(scored, tables[j], keys[j], "_eff", f"_p{j}")
            known = known & F.col(f"_p{j}").isNotNull()
        # Without effects the penalty makes no difference.
        errors = [_residual(rating, level, i) for i in range(n if level else min(n, 1))]
        one = scored.agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(~known).alias("_unknown"),
            *[F.sum(e * e).alias(f"_e{i}") for i, e in enumerate(errors)],
        )
        usable = (F.col("_n") > 0) & (F.col("_unknown") == 0)
        points = [
            F.struct(
                F.lit(level).alias("level"),
                F.lit(i + 1).alias("idx"),
                F.lit(float(penalties[i])).alias("penalty"),
                F.when(usable, F.sqrt(F.col(f"_e{i if level else 0}") / F.col("_n"))).alias("rmse"),
            )
            for i in range(n)
        ]
        results.append(one.select(F.explode(F.array(*points)).alias("_r")).select("_r.*"))
    return reduce(DataFrame.unionByName, results)


def best_of(sweep_result: DataFrame) -> DataFrame:
    """The least rmse and, among exact ties, the smallest penalty: idx, penalty, rmse."""
    best = sweep_result.filter(F.col("rmse").isNotNull()).agg(
        F.min(F.struct("rmse", "penalty", "idx")).alias("_b")
    )
    return best.select("_b.idx", "_b.penalty", "_b.rmse")
