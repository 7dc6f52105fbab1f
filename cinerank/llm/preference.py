"""Preference pairs as one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _render(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n"))


def _clean(turns: Column) -> Column:
    """Turns with NULL roles and texts as empty strings; no conversation is an empty one."""
    plain = F.transform(
        F.filter(turns, lambda t: t.isNotNull()),
        lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")),
    )
    return F.coalesce(plain, F.array().cast("array<struct<role:string,text:string>>"))


def _masks(turns: Column, learn_role: str) -> Column:
    """Code-point ranges (start, end) of the texts to learn from, within the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        first = done["at"] + F.length(turn["role"]) + 5
        last = first + F.length(turn["text"])
        own = F.array(F.struct(first.alias("start"), last.alias("end")))
        spans = F.when(turn["role"] == learn_role, F.concat(done["spans"], own)).otherwise(done["spans"])
        return F.struct((last + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step)["spans"]


def format_preferences(pairs: DataFrame, id_col: str = "pair_id", learn_role: str = "assistant") -> DataFrame:
    """One row per pair: prompt, chosen and rejected completion, and the ranges of each to learn from.

    `pairs` has the columns `chosen` and `rejected`, each an array of (role,
    text) in order.  The longest run of equal first turns is rendered once as
    the prompt; what follows on either side is its completion.  In a
    completion only the texts of `learn_role` are learnt, headers are not.

    Equal conversations give empty completions and `differs` false, as there
    is no preference to learn.  NULL conversations count as empty, NULL roles
    and texts as empty strings.  Other columns are dropped.
    """
    rows = pairs.select(F.col(id_col), _clean(F.col("chosen")).alias("_c"), _clean(F.col("rejected")).alias("_r"))
    unlike = F.array_position(F.zip_with("_c", "_r", lambda a, b: ~a.eqNullSafe(b)), True)
    rows = rows.withColumn("n_shared", F.when(unlike == 0, F.least(F.size("_c"), F.size("_r"))).otherwise(unlike - 1).cast("int"))
    rest = lambda c: F.slice(c, F.col("n_shared") + 1, F.greatest(F.size(c) - F.col("n_shared"), F.lit(0)))
    rows = rows.select(
        id_col, "n_shared", F.slice("_c", F.lit(1), F.col("n_shared")).alias("_p"), rest("_c").alias("_c"), rest("_r").alias("_r")
    )
    text = lambda c: F.array_join(F.transform(c, _render), "")
    return rows.select(
        id_col,
        "n_shared",
        text("_p").alias("prompt"),
        text("_c").alias("chosen"),
        _masks(F.col("_c"), learn_role).alias("chosen_mask"),
        text("_r").alias("rejected"),
        _masks(F.col("_r"), learn_role).alias("rejected_mask"),
        (F.size("_c") + F.size("_r") > 0).alias("differs"),
    )
