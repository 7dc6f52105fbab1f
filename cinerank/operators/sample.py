"""Seeded simple random sample with replacement of exactly n rows.

Draw j (1..n) picks position pos_j = hash(seed, j) mod N in a fixed order
of the N input rows.  To map positions to rows without ranking the whole
table:

1. rows get a stable hash h of their own values and a bucket = h mod B,
   where B grows with N so a bucket holds about ``rows_per_bucket`` rows;
2. neighbouring buckets form ranges of ``RANGE`` buckets; running sums inside
   each range, and over the short list of ranges, give every bucket its
   first position;
3. each draw finds its range in that list and then meets the buckets of this
   range only, so draws are located in parallel;
4. only the rows of buckets that hold a draw are ranked (window per
   bucket, ordered by h and the row's values) and joined to the draws.

Identical rows tie in the order; they have the same value, so the sample
is the same whichever copy a position lands on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE = 1024

def sample_with_replacement(
    spark: SparkSession,
    rows: DataFrame,
    key_cols: list[str],
    value: str,
    n: int = 10000,
    seed: int = 1,
    rows_per_bucket: int = 200_000,
) -> DataFrame:
    """Exactly n draws (draw = 1..n) with the drawn row's ``value``."""
    hashed = rows.select(
        F.xxhash64(*[F.col(c) for c in key_cols]).alias("_h"),
        *key_cols,
        F.col(value).alias("_v"),
    )
    total = hashed.agg(F.count(F.lit(1)).alias("_N"))
    n_buckets = total.select(
        "_N",
        F.greatest(F.lit(1), F.ceil(F.col("_N") / F.lit(rows_per_bucket))).cast("bigint").alias("_B"),
    )
    bucketed = hashed.crossJoin(F.broadcast(n_buckets)).withColumn(
        "_bucket", F.pmod(F.col("_h"), F.col("_B"))
    )
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    counts = counts.withColumn("_range", F.floor(F.col("_bucket") / RANGE))
    in_range = Window.partitionBy("_range").orderBy("_bucket")
    buckets = counts.withColumn("_end", F.sum("_cnt").over(in_range)).withColumn("_start", F.col("_end") - F.col("_cnt"))
    ranges = counts.groupBy("_range").agg(F.sum("_cnt").alias("_cnt"))
    # One short array: a range stands for RANGE * rows_per_bucket rows.
    listed = ranges.agg(F.array_sort(F.collect_list(F.struct("_range", "_cnt"))).alias("_list"))
    before = lambda upto: F.aggregate("_list", F.lit(0).cast("bigint"), lambda s, x: s + F.when(x["_range"] < upto, x["_cnt"]).otherwise(0))
    firsts = listed.select(
        F.transform("_list", lambda x: F.struct(before(x["_range"]).alias("first"), x["_range"].alias("range"))).alias("_firsts")
    )
    draws = (
        spark.range(1, n + 1)
        .select(F.col("id").cast("int").alias("draw"))
        .crossJoin(F.broadcast(n_buckets.select("_N")))
        .select(
            "draw",
            F.pmod(F.xxhash64(F.lit(int(seed)), F.col("draw")), F.col("_N")).alias("_pos"),
        )
        .crossJoin(F.broadcast(firsts))
        .withColumn("_in", F.element_at(F.filter("_firsts", lambda x: x["first"] <= F.col("_pos")), -1))
        .select("draw", F.col("_in.range").alias("_range"), (F.col("_pos") - F.col("_in.first")).alias("_at"))
    )
    located = draws.join(buckets, "_range").filter((F.col("_start") <= F.col("_at")) & (F.col("_at") < F.col("_end"))).select(
        "draw", "_bucket", (F.col("_at") - F.col("_start")).alias("_local")
    )
    wanted = located.select("_bucket").distinct()
    in_bucket = Window.partitionBy("_bucket").orderBy("_h", *key_cols)
    ranked = (
        bucketed.join(F.broadcast(wanted), "_bucket", "left_semi")
        .withColumn("_local", F.row_number().over(in_bucket) - 1)
        .select("_bucket", "_local", "_v")
    )
    return (
        located.join(ranked, ["_bucket", "_local"])
        .select("draw", F.col("_v").alias(value))
    )
