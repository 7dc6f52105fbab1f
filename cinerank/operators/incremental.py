"""Shrunk film effects kept up to date from per-film sums.

A shrunk film effect is sum(rating - mu) / (n + lambda).  With mu held
fixed that is (S - n * mu) / (n + lambda) where S = sum(rating), so the state
per film is just (S, n).  New rows add their own (S, n); merging is a union
and a sum per film, so batches can be applied in any grouping and order.
Ratings are multiples of 0.5, so S is exact in double arithmetic and the
merged state does not depend on how the rows were batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def film_sums(rows: DataFrame, key: str = "movie_id", rating: str = "rating") -> DataFrame:
    """State rows: key, s (sum of ratings), n (row count)."""
    return rows.groupBy(key).agg(
        F.sum(rating).alias("s"), F.count(F.lit(1)).alias("n")
    )


def merge_sums(state: DataFrame, new_rows: DataFrame, key: str = "movie_id") -> DataFrame:
    """State after adding ``new_rows`` (raw rows with a rating)."""
    return (
        state.select(key, "s", "n")
        .unionByName(film_sums(new_rows, key))
        .groupBy(key)
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    )


def effects_from_sums(state: DataFrame, mu: DataFrame, penalty: float, key: str = "movie_id") -> DataFrame:
    """key, effect = (s - n mu) / (n + penalty), n_rows."""
    return state.crossJoin(F.broadcast(mu.select("mu"))).select(
        key,
        ((F.col("s") - F.col("n") * F.col("mu")) / (F.col("n") + F.lit(float(penalty)))).alias(
            "effect"
        ),
        F.col("n").alias("n_rows"),
    )
