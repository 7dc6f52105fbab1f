"""Seeded, exact, stratified hold-out splits and key-coverage filters.

Strata: the 0/25/50/75/100 % quantiles of the stratifying column, duplicates
removed, make right-closed intervals (the first also holds the lowest
break).  From each stratum exactly ceil(p * n) rows are drawn without
replacement.

The draw is a seeded hash order: a row's place is the MD5 of the seed and the
row's own values, and a stratum's draw is its ceil(p * n) smallest hashes
(equal hashes by the smaller value).  Rows equal in all of these are
interchangeable.  MD5 over integer and string text is the same in every SQL
engine, so the split can be checked against plain SQL.

Scale: a rank over a whole stratum would sort a quarter of the data in one
task.  Instead the rows are hashed once and written with their first hash digits as
a number.  Numbers well above the share to draw are written as one, since their rows
are hardly ever drawn: most of the column is then a single value, which costs little
to write, count and filter.  Where a draw does end there, these rows are ranked.
One aggregate counts the written rows per (value, first digits).  That small table
gives the quantiles and, per stratum, the prefix where the draw ends.  Rows below it
are drawn, rows above it are not, which any reader of the table sees from the
prefix, so the rows are not written again; only those that share the prefix, commonly
one in 4,096, are ranked.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.sources.tables import materialize, write_table

STRATA_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)
PREFIX_HEX_DIGITS = 3


def quantile_breaks(df: DataFrame, value: str = "rating") -> DataFrame:
    """One row: ``breaks`` = distinct quantile breaks in ascending order."""
    q = F.percentile(F.col(value), list(STRATA_PROBS))
    return df.agg(F.array_distinct(q).alias("breaks"))


def stratum_of(value: Column, breaks: Column) -> Column:
    """1-based stratum of a value given ascending distinct breaks."""
    inner = F.filter(
        breaks, lambda b, i: (i > 0) & (i < F.size(breaks) - 1) & (value > b)
    )
    return (F.size(inner) + 1).cast("int")


def draw_count(n: Column, p: float) -> Column:
    """ceil(p * n) in exact decimal arithmetic (0.1 * 30 is 3, not 4)."""
    frac = F.lit(Decimal(repr(float(p)))).cast("decimal(20,10)")
    return F.ceil(n.cast("decimal(30,0)") * frac).cast("bigint")


def strata_counts(df: DataFrame, value: str = "rating", p: float = 0.1) -> DataFrame:
    """Per stratum: stratum, lower_break, upper_break, n_rows, n_drawn."""
    breaks = quantile_breaks(df, value)
    labelled = df.select(value).crossJoin(F.broadcast(breaks)).withColumn(
        "stratum", stratum_of(F.col(value), F.col("breaks"))
    )
    counts = labelled.groupBy("stratum", "breaks").agg(F.count(F.lit(1)).alias("n_rows"))
    last = F.size("breaks") - 1
    return counts.select(
        "stratum",
        F.col("breaks")[F.when(F.col("stratum") > 1, F.col("stratum") - 1).otherwise(0)]
        .cast("double")
        .alias("lower_break"),
        F.col("breaks")[F.least(F.col("stratum"), last)].cast("double").alias("upper_break"),
        "n_rows",
        draw_count(F.col("n_rows"), p).alias("n_drawn"),
    ).orderBy("stratum")


def row_hash(seed: int, key_cols: list[str | Column]) -> Column:
    """Seeded MD5 of a row's key values as 32 hex characters."""
    parts = [F.lit(str(seed))]
    for c in key_cols:
        parts.append(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"))
    return F.md5(F.concat_ws("|", *parts))


def _with_prefix(df: DataFrame, key_cols: list[str | Column], p: float, seed: int) -> DataFrame:
    """Rows with ``_prefix``, the number in their first hash digits, at most twice the share ``p`` of all such numbers."""
    most = min(int(2 * p * 16**PREFIX_HEX_DIGITS) + 1, 16**PREFIX_HEX_DIGITS - 1)
    # A column of its own, so that it is computed once for both uses.
    digits = df.withColumn("_digits", F.substring(row_hash(seed, key_cols), 1, PREFIX_HEX_DIGITS))
    number = F.conv("_digits", 16, 10).cast("int")
    return digits.withColumn("_prefix", F.when(F.col("_digits") < f"{most:0{PREFIX_HEX_DIGITS}x}", number).otherwise(most)).drop("_digits")


def _by_stratum(value: Column, breaks: list[float], results: list[Column]) -> Column:
    """The result of the stratum that :func:`stratum_of` gives the value, for breaks that are known numbers."""
    out = results[0]
    for lower, result in zip(breaks[1:-1], results[1:]):
        out = F.when(value > F.lit(lower), result).otherwise(out)
    return out


def draw_stratified(
    df: DataFrame,
    key_cols: list[str | Column],
    workdir: str,
    value: str = "rating",
    p: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Label each row with ``_drawn``: exactly ceil(p*n) drawn per stratum.

    ``key_cols`` are hashed with the seed to order rows; NULL strings should
    be given a text of their own.  ``workdir`` takes the rows and what
    :func:`read_draw` needs to tell which of them are drawn.
    """
    spark, folder = df.sparkSession, workdir.rstrip("/")
    hashed = materialize(spark, _with_prefix(df, key_cols, p, seed), f"{folder}/rows")
    counts = materialize(spark, hashed.groupBy(value, "_prefix").agg(F.count(F.lit(1)).alias("_cnt")), f"{folder}/counts")
    quantiles = F.percentile(F.col(value), list(STRATA_PROBS), F.col("_cnt"))
    breaks = counts.agg(F.array_distinct(quantiles)).first()[0] or []
    stratum = _by_stratum(F.col(value), breaks, [F.lit(k) for k in range(1, len(breaks) + 1)] or [F.lit(1)])
    per_prefix = counts.groupBy(stratum.alias("_stratum"), "_prefix").agg(F.sum("_cnt").alias("_cnt"))
    stratum_n = Window.partitionBy("_stratum")
    in_order = stratum_n.orderBy("_prefix")
    # Per stratum (at most four rows): the prefix where the running count
    # first reaches the draw size, and how many of its rows are still taken.
    boundary = (
        per_prefix.withColumn("_n", F.sum("_cnt").over(stratum_n))
        .withColumn("_through", F.sum("_cnt").over(in_order))
        .withColumn("_need", draw_count(F.col("_n"), p))
        .filter(F.col("_through") >= F.col("_need"))
        .groupBy("_stratum")
        .agg(F.min(F.struct("_prefix", "_through", "_cnt", "_need")).alias("_b"))
        .select(
            "_stratum",
            F.col("_b._prefix").alias("_edge"),
            (F.col("_b._need") - F.col("_b._through") + F.col("_b._cnt")).alias("_take"),
            F.lit(breaks).cast("array<double>").alias("_breaks"),
        )
    )
    boundary = materialize(spark, boundary, f"{folder}/boundary")
    edge = _edges(boundary, value)
    at_edge = hashed.filter(F.col("_prefix") == edge).withColumn("_stratum", stratum).join(F.broadcast(boundary), "_stratum")
    in_hash_order = Window.partitionBy("_stratum").orderBy("_h", value)
    ranked = at_edge.withColumn("_h", row_hash(seed, key_cols)).withColumn("_rk", F.row_number().over(in_hash_order))
    write_table(ranked.select(*df.columns, (F.col("_rk") <= F.col("_take")).alias("_drawn")), f"{folder}/edge")
    return read_draw(spark, workdir, value)


def _edges(boundary: DataFrame, value: str) -> Column:
    """The prefix where the draw of a row's stratum ends."""
    found = {r["_stratum"]: r for r in boundary.collect()}
    breaks = next((r["_breaks"] for r in found.values()), [])
    edges = [found[k]["_edge"] if k in found else None for k in range(1, max(len(breaks), 2))]
    return _by_stratum(F.col(value), breaks, [F.lit(e).cast("int") for e in edges])


def read_draw(spark: SparkSession, workdir: str, value: str = "rating") -> DataFrame:
    """The rows that :func:`draw_stratified` has written under ``workdir``, with ``_drawn``."""
    folder = workdir.rstrip("/")
    edge = _edges(spark.read.parquet(f"{folder}/boundary"), value)
    rows = spark.read.parquet(f"{folder}/rows").filter(F.col("_prefix") != edge)
    return rows.withColumn("_drawn", F.col("_prefix") < edge).drop("_prefix").unionByName(spark.read.parquet(f"{folder}/edge"))


def distinct_keys(
    reference: DataFrame, keys: list[str], workdir: str | None = None
) -> list[DataFrame]:
    """Per key column, its distinct values in ``reference`` as column ``_ref``.

    With ``workdir`` all key columns are aggregated in one pass (grouping
    sets, one set per key) and written to one folder per key.  Each join is
    then planned on the size of its own key set: broadcast when small, such
    as genres beside millions of users, a shuffled join otherwise.
    """
    if workdir is None:
        return [reference.select(F.col(k).alias("_ref")).distinct() for k in keys]
    spark, n = reference.sparkSession, len(keys)
    sets = reference.groupingSets([[k] for k in keys], *keys).agg(F.grouping_id().alias("_gid"))
    # grouping_id has a 1 bit for every key column left out of a row's set.
    full = (1 << n) - 1
    place = F.array_position(F.array(*[F.lit(full - (1 << (n - 1 - i))) for i in range(n)]), F.col("_gid").cast("int"))
    rows = sets.select(*keys, (place - 1).cast("int").alias("_key"), F.lit(True).alias("_found"))
    # One mark per key, so that its folder exists for an empty reference too.
    marks = spark.range(n).select(F.col("id").cast("int").alias("_key"), F.lit(False).alias("_found"))
    rows = rows.unionByName(marks, allowMissingColumns=True)
    write_table(rows, f"{workdir.rstrip('/')}/key-sets", partition_by=["_key"])
    return written_keys(spark, keys, workdir)


def written_keys(spark: SparkSession, keys: list[str], workdir: str) -> list[DataFrame]:
    """The key sets that :func:`distinct_keys` has written under ``workdir``."""
    return [
        spark.read.parquet(f"{workdir.rstrip('/')}/key-sets/_key={i}").filter("_found").select(F.col(k).alias("_ref"))
        for i, k in enumerate(keys)
    ]


def keys_covered(
    candidate: DataFrame, reference: DataFrame, keys: list[str], workdir: str | None = None
) -> DataFrame:
    """Candidate rows whose value in every key column occurs in the reference.

    Each key is tested on its own (not as a combination), NULL matching NULL.
    Each test is a semi-join against the distinct key values of the
    reference (see :func:`distinct_keys`).
    """
    out = candidate
    for k, ref in zip(keys, distinct_keys(reference, keys, workdir)):
        out = out.join(ref, out[k].eqNullSafe(ref["_ref"]), "left_semi")
    return out


def flag_covered(
    candidate: DataFrame,
    reference: DataFrame,
    keys: list[str],
    flag: str = "_covered",
    workdir: str | None = None,
) -> DataFrame:
    """All candidate rows with a boolean ``flag``: are all keys covered?

    The distinct reference values come from :func:`distinct_keys`.
    """
    out = candidate
    marks = []
    for i, (k, values) in enumerate(zip(keys, distinct_keys(reference, keys, workdir))):
        mark = f"_m{i}"
        ref = values.select(F.col("_ref").alias(f"_ref{i}"), F.lit(True).alias(mark))
        out = out.join(ref, out[k].eqNullSafe(ref[f"_ref{i}"]), "left").drop(f"_ref{i}")
        marks.append(F.coalesce(F.col(mark), F.lit(False)))
    cond = marks[0]
    for m in marks[1:]:
        cond = cond & m
    return out.withColumn(flag, cond).drop(*[f"_m{i}" for i in range(len(keys))])


def removed_rows(
    candidate: DataFrame,
    reference: DataFrame,
    keys: tuple[str, ...] = ("movie_id", "user_id"),
    workdir: str | None = None,
) -> DataFrame:
    """Candidate rows that equal no kept row on all columns (NULL equal to NULL).

    Kept = candidate rows whose keys each occur in the reference.  Rows that
    share all columns share the keys, so a row is removed exactly when its
    own keys fail -- the natural anti-join reduces to the coverage flag, and
    repeats stay repeated.
    """
    flagged = flag_covered(candidate, reference, list(keys), workdir=workdir)
    return flagged.filter(~F.col("_covered")).select(*candidate.columns)


def natural_anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` equal to no row of ``right`` on all shared columns.

    NULL equals NULL; repeated left rows stay repeated (bag semantics).
    """
    shared = [c for c in left.columns if c in right.columns]
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in shared]).distinct()
    cond = None
    for c in shared:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left_anti")
