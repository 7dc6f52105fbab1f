"""Additive effect ("bias") rating models.

prediction = mu + b_movie + b_user + b_genre, fitted one effect after
another on residuals (not jointly).  With a penalty lambda each effect is a
shrunk mean: sum(residual) / (n + lambda); lambda = 0 gives the plain mean.

mu is a one-row frame joined to every row (a broadcast of one row); effect
tables are one row per key.  Lookups are left joins, NULL-safe so a NULL
genre finds the NULL group's effect, and a missing effect makes the
prediction NULL (which makes the RMSE NULL by design).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import rmse
from cinerank.sources.tables import settle

EFFECT_KEYS = ("movie_id", "user_id", "genres")


def _penalty(penalty: float | Column) -> Column:
    return penalty if isinstance(penalty, Column) else F.lit(float(penalty))


def lookup(rows: DataFrame, table: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Left join ``table[value]`` onto rows as ``out``, NULL-safe on ``key``."""
    t = table.select(F.col(key).alias("_lk"), F.col(value).alias(out))
    return rows.join(t, rows[key].eqNullSafe(t["_lk"]), "left").drop("_lk")


@dataclass
class EffectModel:
    """A fitted mean plus effect tables, in fitting order."""

    mu: DataFrame  # one row, column ``mu``
    keys: tuple[str, ...]
    effects: dict[str, DataFrame] = field(default_factory=dict)  # key -> (key, effect, n_rows)

    def predict(self, rows: DataFrame, out: str = "prediction", unknown: float | None = None) -> DataFrame:
        """Rows plus ``out`` = mu + sum of effects; a missing effect counts as ``unknown``, NULL by default."""
        scored = rows.crossJoin(F.broadcast(self.mu.select(F.col("mu").alias("_mu"))))
        total = F.col("_mu")
        for i, key in enumerate(self.keys):
            scored = lookup(scored, self.effects[key], key, "effect", f"_b{i}")
            total = total + F.coalesce(F.col(f"_b{i}"), F.lit(unknown).cast("double"))
        return scored.withColumn(out, total).drop("_mu", *[f"_b{i}" for i in range(len(self.keys))])

    def rmse(self, rows: DataFrame, rating: str = "rating") -> DataFrame:
        """One row: rmse over the rows (NULL if any prediction is NULL)."""
        return self.predict(rows).agg(rmse(rating, "prediction").alias("rmse"))


def mean_frame(train: DataFrame, rating: str = "rating") -> DataFrame:
    return train.agg(F.avg(rating).alias("mu"))


def fit_effects(
    train: DataFrame,
    keys: tuple[str, ...] = EFFECT_KEYS,
    penalty: float | Column = 0.0,
    rating: str = "rating",
    mu: DataFrame | None = None,
    workdir: str | None = None,
) -> EffectModel:
    """Fit mu, then each key's effect on the residual of the earlier ones.

    effect_k = sum(rating - mu - earlier effects) / (n_k + penalty).  With
    ``workdir`` each effect table is written there as it is fitted (see
    :func:`settle`).

    Once two effects are fitted and several are left, the rows are summed over the
    keys still to come: later effects follow from these sums, so the rows do not look
    up their film and user again for each of them.
    """
    mu = settle(mean_frame(train, rating), workdir, "mean") if mu is None else mu
    lam = _penalty(penalty)
    cols = list(dict.fromkeys([rating, *keys]))
    resid = train.select(*cols).crossJoin(F.broadcast(mu.select(F.col("mu").alias("_mu"))))
    resid = resid.withColumn("_res", F.col(rating) - F.col("_mu"))
    n_rows, n_known = F.count(F.lit(1)), F.lit(1)
    model = EffectModel(mu=mu, keys=tuple(keys))
    for i, key in enumerate(keys):
        if i == 2 and len(keys) > 3:
            cells = resid.groupBy(*keys[i:]).agg(F.sum("_res").alias("_res"), n_rows.alias("_n"), F.count("_res").alias("_known"))
            resid = settle(cells, workdir, "cells")
            n_rows, n_known = F.sum("_n"), F.col("_known")
        if i == 0:
            # Sums of star values are exact, so equal films get equal effects in any row order.
            sums = train.groupBy(key).agg(F.sum(rating).alias("_s"), F.count(F.lit(1)).alias("n_rows"))
            sums = sums.crossJoin(F.broadcast(mu.select("mu"))).withColumn("_s", F.col("_s") - F.col("n_rows") * F.col("mu"))
        else:
            sums = resid.groupBy(key).agg(F.sum("_res").alias("_s"), n_rows.alias("n_rows"))
        eff = sums.select(key, (F.col("_s") / (F.col("n_rows") + lam)).alias("effect"), "n_rows")
        eff = settle(eff, workdir, f"effect-{i}")
        model.effects[key] = eff
        if i + 1 < len(keys):
            resid = lookup(resid, eff, key, "effect", "_e").withColumn(
                "_res", F.col("_res") - n_known * F.col("_e")
            ).drop("_e")
    return model


def effect_table(
    train: DataFrame,
    key: str,
    keys: tuple[str, ...] = EFFECT_KEYS,
    penalty: float = 0.0,
    rating: str = "rating",
    workdir: str | None = None,
) -> DataFrame:
    """The effect table of ``key`` (fitting the keys before it first)."""
    upto = keys[: keys.index(key) + 1]
    return fit_effects(train, upto, penalty, rating, workdir=workdir).effects[key]


def model_rmse(
    train: DataFrame,
    test: DataFrame,
    keys: tuple[str, ...],
    name: str,
    penalty: float = 0.0,
    rating: str = "rating",
    workdir: str | None = None,
) -> DataFrame:
    """One row (model, rmse) for a model fitted on train and scored on test."""
    model = fit_effects(train, keys, penalty, rating, workdir=workdir)
    return model.rmse(test, rating).select(F.lit(name).alias("model"), "rmse")


def effects_long(model: EffectModel, n_train: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """All fitted terms as (kind, key, value, n_rows); ``mean`` first.

    ``n_train`` is a one-row frame with column ``n`` (rows behind mu).
    """
    parts = [
        model.mu.crossJoin(n_train).select(
            F.lit("mean").alias("kind"),
            F.lit(None).cast("string").alias("key"),
            F.col("mu").alias("value"),
            F.col("n").alias("n_rows"),
        )
    ]
    for key in model.keys:
        parts.append(
            model.effects[key].select(
                F.lit(kinds[key]).alias("kind"),
                F.col(key).cast("string").alias("key"),
                F.col("effect").alias("value"),
                "n_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
