"""Joint fit of film, user and genre effects (shrunk, solved together).

The sequential fit estimates each effect once on the residual of the
earlier ones.  The joint fit solves all three shrunk-mean equations at once:

    b_i = sum over i's rows of (r - mu - b_u - b_g) / (n_i + lambda)
    b_u = sum over u's rows of (r - mu - b_i - b_g) / (n_u + lambda)
    b_g = sum over g's rows of (r - mu - b_i - b_u) / (n_g + lambda)

which is the ridge system (A'A + lambda I) b = A'(r - mu), A being the
row-to-key incidence of the three keys.  Given the other effects, each user's
effect follows from that user's rows alone, so the users are eliminated and
conjugate gradients, preconditioned by the diagonal, solve what is left: a system
as large as the catalog, which settles in tens of iterations.

Distributed form.  Rows with the same film and genre act alike, so each such pair
is an item with a number, and a user is one row with the numbers of their items.
An iteration is one pass over the users: a task adds up the item values of each
user, weighs the sum and spreads it back over the user's items; the tasks' sums
are added by item.  Only vectors of one number per item, film or genre reach the
driver, as for a broadcast join with the catalog; users and ratings never do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import null_safe_key
from cinerank.operators.effects import EFFECT_KEYS
from cinerank.operators.window import dense_positions
from cinerank.sources.tables import materialize


def _key_text(c: str) -> F.Column:
    return null_safe_key(F.col(c).cast("string"))


def _spread_back(users: DataFrame, values: np.ndarray, lam: float) -> np.ndarray:
    """Per item, the sum over its rows of s_u / (n_u + lambda), s_u being the sum of ``values`` over the user's rows."""
    shared = users.sparkSession.sparkContext.broadcast(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_item, total = shared.value, np.zeros(len(shared.value))
        for batch in batches:
            items = batch.column("items")
            sizes, flat = np.diff(items.offsets.to_numpy()), items.flatten().to_numpy()
            if len(flat):
                user = np.repeat(np.arange(len(sizes)), sizes)
                weighed = np.bincount(user, of_item[flat], len(sizes)) / (sizes + lam)
                total += np.bincount(flat, weighed[user], len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["item", "total"])

    tasks = users.coalesce(users.sparkSession.sparkContext.defaultParallelism)
    sums = tasks.select("items").mapInArrow(run, "item long, total double").groupBy("item").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros(len(values))
    out[sums["item"].to_numpy()] = sums["total"].to_numpy()
    shared.destroy()
    return out


def joint_effects(
    train: DataFrame,
    work: str,
    penalty: float = 4.2,
    keys: tuple[str, ...] = EFFECT_KEYS,
    tol: float = 1e-11,
    max_iter: int = 500,
    rating: str = "rating",
    per_row: str = "user_id",
) -> tuple[float, DataFrame, int]:
    """(mu, table with kind, key text k, n and effect x, iterations).

    ``work`` is a folder this run owns.  ``per_row`` is the key with the most
    values, which is eliminated.  Stops when every equation holds within
    ``tol``, and fails if that takes more than ``max_iter`` iterations.
    """
    spark, lam = train.sparkSession, float(penalty)
    others = [k for k in keys if k != per_row]
    names = [f"_k{keys.index(k)}" for k in others]
    user = f"_k{keys.index(per_row)}"
    mu = train.agg(F.avg(rating)).first()[0]
    base = train.select(F.col(rating).alias("_r"), *[_key_text(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    base = base.withColumn("_y", F.col("_r") - F.lit(mu))
    items = base.groupBy(*names).agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("y"))
    items = materialize(spark, dense_positions(items, names, "item"), f"{work}/items")
    numbered = base.join(items.select(*names, F.col("item").cast("int").alias("item")), names)
    users = numbered.groupBy(user).agg(F.collect_list("item").alias("items"), F.sum("_y").alias("y"), F.count(F.lit(1)).alias("n"))
    users = materialize(spark, users, f"{work}/users")

    table = items.orderBy("item").toArrow()
    n_item, y_item = table["n"].to_numpy().astype(float), table["y"].to_numpy()
    codes, labels, first = [], [], 0
    for name in names:
        coded = table[name].combine_chunks().dictionary_encode()
        codes.append(coded.indices.to_numpy() + first)
        labels.append(coded.dictionary)
        first += len(coded.dictionary)
    gather = lambda x: sum((x[c] for c in codes), np.zeros(len(n_item)))
    scatter = lambda v: sum((np.bincount(c, v, first) for c in codes), np.zeros(first))
    # The users' own share of the right side: what their mean residual explains.
    own = users.select(F.explode("items").alias("item"), (F.col("y") / (F.col("n") + lam)).alias("e"))
    own = own.groupBy("item").agg(F.sum("e").alias("e")).toArrow()
    explained = np.zeros(len(n_item))
    explained[own["item"].to_numpy()] = own["e"].to_numpy()

    d = scatter(n_item) + lam
    x, r = np.zeros(first), scatter(y_item - explained)
    p, rz, it = r / d, float(r @ (r / d)), 0
    while len(r) and np.abs(r / d).max() >= tol:
        if it == max_iter:
            raise RuntimeError(f"the joint fit did not settle within {max_iter} iterations: an equation is still off by {np.abs(r / d).max():g}")
        it += 1
        at_item = gather(p)
        product = scatter(n_item * at_item - _spread_back(users, at_item, lam)) + lam * p
        alpha = rz / float(p @ product)
        x, r = x + alpha * p, r - alpha * product
        rz, before = float(r @ (r / d)), rz
        p = r / d + rz / before * p

    parts, start, counts = [], 0, scatter(n_item).astype(np.int64)
    for name, label in zip(names, labels):
        s = slice(start, start := start + len(label))
        kind = pa.array(np.full(len(label), int(name[2:]), np.int32))
        parts.append(pa.table({"kind": kind, "k": label, "n": counts[s], "x": x[s]}))
    solved = spark.createDataFrame(pa.concat_tables(parts))
    effect = spark.createDataFrame(pa.table({"item": np.arange(len(n_item)), "e": gather(x)}))
    taken = users.select(user, F.explode("items").alias("item")).join(effect, "item").groupBy(user).agg(F.sum("e").alias("e"))
    of_users = users.join(taken, user).select(
        F.lit(keys.index(per_row)).alias("kind"), F.col(user).alias("k"), "n", ((F.col("y") - F.col("e")) / (F.col("n") + lam)).alias("x")
    )
    return mu, materialize(spark, solved.unionByName(of_users), f"{work}/solution"), it


def joint_effects_long(
    train: DataFrame,
    work: str,
    penalty: float = 4.2,
    keys: tuple[str, ...] = EFFECT_KEYS,
    kinds: tuple[str, ...] = ("movie", "user", "genre"),
    **kw,
) -> DataFrame:
    """All terms of the joint solution as (kind, key, effect, n_rows)."""
    _, blocks, _ = joint_effects(train, work, penalty, keys, **kw)
    name = F.element_at(F.array(*[F.lit(k) for k in kinds]), F.col("kind") + 1)
    key = F.when(F.col("k") == "N", F.lit(None).cast("string")).otherwise(F.substring("k", 2, 1 << 30))
    return blocks.select(name.alias("kind"), key.alias("key"), F.col("x").alias("effect"), F.col("n").alias("n_rows"))
