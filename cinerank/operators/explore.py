"""Exploratory aggregates over analysis rows and bulk ratings.

Every operator takes column names as parameters where the choice matters and
returns a DataFrame; nothing is collected.  Aggregates run as partial +
final hash aggregation, so a hot key (one film with a tenth of all rows) is
combined map-side before the shuffle.  Exact quartiles use Spark's
``percentile``, which keeps one counter per distinct value -- cheap for a
star rating with ten values; ``approx_quantiles`` is the option for
continuous columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import is_half_star, utc_year

QUARTILES = (0.25, 0.5, 0.75)


def _stack(df: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row frame into rows, one per struct (all fields equal type)."""
    return df.select(F.explode(F.array(*structs)).alias("_row")).select("_row.*")


def global_mean(rows: DataFrame, rating: str = "rating") -> DataFrame:
    return rows.agg(
        F.avg(rating).alias("mean_rating"), F.count(F.lit(1)).alias("n_rows")
    )


def rating_counts(rows: DataFrame, rating: str = "rating") -> DataFrame:
    """Rows per rating value, most common first, ties by value."""
    return (
        rows.groupBy(rating)
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), F.asc(rating))
    )


def rating_summary(rows: DataFrame, value: str = "rating") -> DataFrame:
    """min, q1, median, mean, q3, max with linearly interpolated quartiles."""
    q = F.percentile(F.col(value), list(QUARTILES))
    return rows.agg(
        F.min(value).cast("double").alias("min"),
        q.alias("_q"),
        F.avg(value).alias("mean"),
        F.max(value).cast("double").alias("max"),
    ).select(
        "min",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        "mean",
        F.col("_q")[2].alias("q3"),
        "max",
    )


def histogram(rows: DataFrame, value: str = "rating", width: float = 0.5) -> DataFrame:
    """Fixed-width bins centred on multiples of ``width``, right-closed.

    The bin with centre c holds c - w/2 < v <= c + w/2.  Every bin between
    the lowest and the highest occupied one is listed, empty ones with 0.
    """
    w = F.lit(float(width))
    idx = F.ceil((F.col(value) - w / 2) / w)
    counts = rows.select(idx.alias("_b")).groupBy("_b").agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("_b").alias("_lo"), F.max("_b").alias("_hi"))
    bins = span.select(F.explode(F.sequence("_lo", "_hi")).alias("_b"))
    return (
        bins.join(counts, "_b", "left")
        .select(
            (F.col("_b") * w).cast("double").alias("bin_center"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        )
        .orderBy("bin_center")
    )


def boxplot_stats(rows: DataFrame, value: str = "rating") -> DataFrame:
    """Hinges, whiskers (most extreme values within 1.5 IQR), outlier count, n.

    Two passes: the quartiles as a one-row frame, then one conditional
    aggregate over the rows joined to that single row.
    """
    q = rows.agg(F.percentile(F.col(value), list(QUARTILES)).alias("_q")).select(
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    v = F.col(value)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    return (
        rows.select(value)
        .crossJoin(F.broadcast(q))
        .groupBy("q1", "median", "q3")
        .agg(
            F.min(F.when(inside, v)).cast("double").alias("lower_whisker"),
            F.max(F.when(inside, v)).cast("double").alias("upper_whisker"),
            F.count_if(~inside).alias("n_outliers"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def ranked_groups(
    rows: DataFrame,
    key: str,
    k: int = 5,
    descending: bool = True,
    value: str = "rating",
) -> DataFrame:
    """The first k groups by mean value, with rank 1..k.

    Ties go by the key in code-point order, NULL last.  ``orderBy().limit()``
    plans as a distributed top-k (TakeOrderedAndProject); only k rows reach
    the final single-partition rank.
    """
    means = rows.groupBy(key).agg(F.avg(value).alias("mean_rating"))
    mean_order = F.desc("mean_rating") if descending else F.asc("mean_rating")
    order = [mean_order, F.asc_nulls_last(key)]
    top = means.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        key,
        "mean_rating",
    )


def preview(
    rows: DataFrame, order: list[Column], headers: dict[str, str], n: int = 10
) -> DataFrame:
    """The first n rows in a total order, columns renamed for display.

    ``headers`` maps column names to display names, in output order; a
    ``Row`` column (1..n) carries the order into the result.  The order and
    limit plan as a distributed top-k, so only n rows per task move.
    """
    head = rows.orderBy(*order).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("Row"),
        *[F.col(c).alias(h) for c, h in headers.items()],
    )


def group_mean(rows: DataFrame, key: str | list[str], value: str = "rating") -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return rows.groupBy(*keys).agg(
        F.avg(value).alias("mean_rating"), F.count(F.lit(1)).alias("n_rows")
    )


def first_users_mean(
    ordered_rows: DataFrame, rows: DataFrame, k: int = 5, value: str = "rating"
) -> DataFrame:
    """Mean rating of the first k distinct users in (ts, user_id) order.

    ``ordered_rows`` carries user_id and ts (the bulk ratings).  A user's
    first appearance is its least ts; the k users with the least
    (first ts, user_id) are picked by a top-k, then the k-row set filters the
    analysis rows through a broadcast semi-join (k is the bound).
    """
    firsts = ordered_rows.groupBy("user_id").agg(F.min("ts").alias("_first"))
    chosen = firsts.orderBy("_first", "user_id").limit(k).select("user_id")
    return (
        rows.join(F.broadcast(chosen), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.avg(value).alias("mean_rating"))
    )


def first_genres_mean(rows_with_order: DataFrame, k: int = 5, value: str = "rating") -> DataFrame:
    """Mean rating of each genre value carried by the first k analysis rows.

    Rows are ordered by ts, user_id, movie_id, rating, genre position.  The
    genres of the first k rows form a set (NULL may be a member); each member
    is averaged over all rows with that value, NULL matching NULL.
    """
    order = ["ts", "user_id", "movie_id", value, "genre_pos"]
    chosen = (
        rows_with_order.orderBy(*[F.asc_nulls_last(c) for c in order])
        .limit(k)
        .select(F.col("genres").alias("_g"))
        .distinct()
    )
    matched = rows_with_order.join(
        F.broadcast(chosen), rows_with_order["genres"].eqNullSafe(chosen["_g"]), "left_semi"
    )
    return matched.groupBy("genres").agg(F.avg(value).alias("mean_rating"))


def table_shape(joined: DataFrame, joined_cols: list[str], clean_cols: list[str]) -> DataFrame:
    """Row and column counts of the joined table and of its cleaned form.

    One pass: the cleaned row count is the number of genre pieces per joined
    row (1 for NULL genres), summed.
    """
    pieces = F.when(F.col("genres").isNull(), F.lit(1)).otherwise(
        F.size(F.split(F.col("genres"), r"\|"))
    )
    counts = joined.agg(
        F.count(F.lit(1)).alias("_n_joined"), F.sum(pieces).cast("bigint").alias("_n_clean")
    )
    return _stack(
        counts,
        [
            F.struct(
                F.lit("ratings_with_movies").alias("table_name"),
                F.col("_n_joined").alias("n_rows"),
                F.lit(len(joined_cols)).alias("n_cols"),
                F.lit(",".join(joined_cols)).alias("columns"),
            ),
            F.struct(
                F.lit("clean_ratings").alias("table_name"),
                F.coalesce(F.col("_n_clean"), F.lit(0).cast("bigint")).alias("n_rows"),
                F.lit(len(clean_cols)).alias("n_cols"),
                F.lit(",".join(clean_cols)).alias("columns"),
            ),
        ],
    )


def approx_quantiles(
    rows: DataFrame,
    probs: tuple[float, ...] = (0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9),
    value: str = "rating",
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles (values that occur in the data), rank error 1/accuracy."""
    q = rows.agg(F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return _stack(
        q,
        [
            F.struct(F.lit(float(p)).alias("p"), F.col("_q")[i].cast("double").alias("value"))
            for i, p in enumerate(probs)
        ],
    )


def approx_distinct_per_key(
    rows: DataFrame, key: str, counted: str, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct ``counted`` values per key with an HLL sketch.

    The sketch is mergeable, so partial aggregation works across a hot key;
    small groups stay in the sketch's exact coupon mode.
    """
    return rows.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(counted, lg_config_k))
        .cast("double")
        .alias("n_users_est"),
        F.count(F.lit(1)).alias("n_ratings"),
    )


def movie_rating_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Per catalog film: counts, distinct users, mean, first and last ts.

    Ratings are aggregated before the join (one row per film leaves the
    shuffle), then the films table drives a left join.
    """
    per_film = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return films.select("movie_id", "title").join(per_film, "movie_id", "left").select(
        "movie_id",
        "title",
        F.coalesce("n_ratings", F.lit(0).cast("bigint")).alias("n_ratings"),
        F.coalesce("n_users", F.lit(0).cast("bigint")).alias("n_users"),
        "mean_rating",
        "first_ts",
        "last_ts",
    )


def user_activity_profile(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.avg(is_half_star("rating").cast("double")).alias("half_star_share"),
    )


def half_star_share_by_year(ratings: DataFrame) -> DataFrame:
    return (
        ratings.groupBy(utc_year("ts").alias("review_year"))
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.avg(is_half_star("rating").cast("double")).alias("half_star_share"),
        )
        .orderBy("review_year")
    )


def review_year_counts(ratings: DataFrame) -> DataFrame:
    return (
        ratings.groupBy(utc_year("ts").alias("review_year"))
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
        )
        .orderBy("review_year")
    )


def rating_by_film_age(rows: DataFrame) -> DataFrame:
    """Mean rating by review_year - publishing_year (whole years, floor)."""
    age = F.floor(F.col("review_year") - F.col("publishing_year")).try_cast("int")
    return (
        rows.filter(F.col("publishing_year").isNotNull())
        .groupBy(age.alias("age"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("rating").alias("mean_rating"))
        .orderBy("age")
    )


def orphan_ratings(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Ratings of films missing from the catalog, per film.

    Aggregated first, so the anti-join sees one row per film id.
    """
    per_film = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per_film.join(films.select("movie_id"), "movie_id", "left_anti")
