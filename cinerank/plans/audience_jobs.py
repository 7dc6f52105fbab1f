"""Jobs on the audience: who stays, whose tastes change, and how soon a new user is known.

Each job is a function of (spark, data_dir) returning a DataFrame; the SQL
constants state the same results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import utc_date
from cinerank.operators.clean import clean_ratings
from cinerank.operators.ratings import latest_rating_per_pair
from cinerank.plans import inputs
from cinerank.plans.inputs import CLEAN_CTE, DEFAULT_PENALTY, FILM_ROWS_CTE, FILMS_CTE, with_ctes
from cinerank.session import work_dir
from cinerank.sources.tables import materialize, read_ratings, settle

HABIT_CUTOFF = 1199145600  # 2008-01-01 00:00:00 UTC


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new users still rate films in every later month.

    Months are calendar months in UTC.  Months without new users have no rows;
    months in which none of the cohort was active do.
    """
    day = utc_date("ts")
    months = read_ratings(spark, data_dir).select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
    # A user has no more months than the service has existed.
    users = months.groupBy("user_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    active = users.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("n_active"))
    active = settle(active, work_dir(spark, "retention"), "active")
    last = active.agg(F.max("month").alias("last"))
    cohorts = active.where("month = cohort").select("cohort", F.col("n_active").alias("n_users"))
    grid = cohorts.crossJoin(F.broadcast(last)).select("cohort", "n_users", F.explode(F.sequence("cohort", "last")).alias("month"))
    n_active = F.coalesce("n_active", F.lit(0).cast("long"))
    return grid.join(active, ["cohort", "month"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "n_users",
        n_active.alias("n_active"),
        (n_active / F.col("n_users")).alias("retention"),
    )


USER_RETENTION_SQL = """
with m as (
  select distinct user_id, cast(date_trunc('month', date '1970-01-01' + cast(floor(ts / 86400) as integer)) as date) as month
  from ratings
),
u as (select user_id, min(month) as cohort from m group by user_id),
c as (select cohort, count(*) as n_users from u group by cohort),
a as (select cohort, month, count(*) as n from m join u using (user_id) group by cohort, month),
g as (
  select cohort, n_users, cast(unnest(generate_series(cohort, (select max(month) from m), interval 1 month)) as date) as month from c
)
select g.cohort as cohort_month, cast(date_diff('month', g.cohort, g.month) as integer) as months_since,
       n_users, coalesce(n, 0) as n_active, coalesce(n, 0) / cast(n_users as double) as retention
from g left join a on a.cohort = g.cohort and a.month = g.month
"""


def rating_habit_shift(spark: SparkSession, data_dir: str, cutoff: int = HABIT_CUTOFF) -> DataFrame:
    """Which genres people rate, and how highly, before and after a date: all users, and those present in both periods.

    What changes among returning users is taste; what changes only among all is the audience.
    """
    ratings = read_ratings(spark, data_dir)
    spans = ratings.groupBy("user_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    returning = settle(spans.where((F.col("first") < cutoff) & (F.col("last") >= cutoff)).select("user_id"), work_dir(spark, "habits"), "returning")
    rows = clean_ratings(ratings, inputs.films(spark, data_dir), keep_order_columns=True).select("user_id", "genres", "rating", "ts")
    rows = rows.join(returning.withColumn("stays", F.lit(True)), "user_id", "left")
    before = F.col("ts") < cutoff
    counted = rows.groupBy("genres", F.coalesce("stays", F.lit(False)).alias("stays")).agg(
        F.count_if(before).alias("n_before"),
        F.count_if(~before).alias("n_after"),
        F.sum(F.when(before, F.col("rating"))).alias("sum_before"),
        F.sum(F.when(~before, F.col("rating"))).alias("sum_after"),
    )
    audiences = F.when(F.col("stays"), F.array(F.lit("all"), F.lit("returning"))).otherwise(F.array(F.lit("all")))
    sums = [F.sum(c).alias(c) for c in ("n_before", "n_after", "sum_before", "sum_after")]
    merged = counted.withColumn("audience", F.explode(audiences)).groupBy("audience", "genres").agg(*sums)
    whole = Window.partitionBy("audience")
    share = lambda n: F.try_divide(F.col(n), F.sum(n).over(whole))
    return merged.select(
        "audience", "genres", "n_before", "n_after",
        share("n_before").alias("share_before"), share("n_after").alias("share_after"),
        F.try_divide("sum_before", "n_before").alias("mean_before"), F.try_divide("sum_after", "n_after").alias("mean_after"),
    )


RATING_HABIT_SHIFT_SQL = with_ctes(FILMS_CTE, FILM_ROWS_CTE, CLEAN_CTE) + f"""
, stays as (select user_id from ratings group by user_id having min(ts) < {HABIT_CUTOFF} and max(ts) >= {HABIT_CUTOFF}),
r as (
  select 'all' as audience, genres, rating, ts < {HABIT_CUTOFF} as early from clean_all
  union all select 'returning', genres, rating, ts < {HABIT_CUTOFF} from clean_all where user_id in (select user_id from stays)
),
g as (
  select audience, genres, count(*) filter (early) as n_before, count(*) filter (not early) as n_after,
         avg(rating) filter (early) as mean_before, avg(rating) filter (not early) as mean_after
  from r group by audience, genres
)
select audience, genres, n_before, n_after,
       n_before / cast(nullif(sum(n_before) over (partition by audience), 0) as double) as share_before,
       n_after / cast(nullif(sum(n_after) over (partition by audience), 0) as double) as share_after,
       mean_before, mean_after
from g
"""


def new_user_learning_curve(spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Prediction error for a new user by the number of ratings already known of them, in doubling groups.

    A film is judged by all other users' ratings, a user by their own earlier
    ones; both effects are shrunk by the penalty.
    """
    folder = work_dir(spark, "learning-curve")
    rows = materialize(spark, latest_rating_per_pair(read_ratings(spark, data_dir)).select("user_id", "movie_id", "rating", "ts"), f"{folder}/rows")
    mean = F.broadcast(settle(rows.agg(F.avg("rating").alias("mu")), folder, "mean"))
    films = settle(rows.groupBy("movie_id").agg(F.sum("rating").alias("total"), F.count("*").alias("n")), folder, "films")
    # A film's sum without the row at hand: each user has one rating of it.
    others = (F.col("total") - F.col("rating")) - (F.col("n") - 1) * F.col("mu")
    rest = F.col("rating") - F.col("mu") - others / (F.col("n") - 1 + penalty)
    judged = rows.join(films, "movie_id").crossJoin(mean).select("user_id", "ts", rest.alias("rest"))
    earlier = Window.partitionBy("user_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    known = judged.withColumn("n_known", F.count("*").over(earlier)).withColumn("sum_known", F.coalesce(F.sum("rest").over(earlier), F.lit(0.0)))
    group = F.when(F.col("n_known") == 0, F.lit(0)).otherwise(F.pow(F.lit(2.0), F.length(F.bin("n_known")) - 1)).cast("long")
    error = F.col("rest") - F.col("sum_known") / (F.col("n_known") + penalty)
    per_user = known.groupBy(group.alias("known_from"), "user_id").agg(
        F.count("*").alias("n"), F.sum(F.col("rest") ** 2).alias("film_error"), F.sum(error**2).alias("error")
    )
    return per_user.groupBy("known_from").agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_users"),
        F.sqrt(F.sum("film_error") / F.sum("n")).alias("film_rmse"),
        F.sqrt(F.sum("error") / F.sum("n")).alias("rmse"),
    )


NEW_USER_LEARNING_CURVE_SQL = f"""
with latest as (
  select user_id, movie_id, max(ts) as ts, arg_max(rating, struct_pack(ts := ts, rating := rating)) as rating
  from ratings group by user_id, movie_id
),
m as (select avg(rating) as mu from latest),
f as (select movie_id, sum(rating) as total, count(*) as n from latest group by movie_id),
j as (
  select user_id, ts, rating - mu - ((total - rating) - (n - 1) * mu) / (n - 1 + {DEFAULT_PENALTY}) as rest
  from latest join f using (movie_id), m
),
k as (
  select *, count(*) over w as known, coalesce(sum(rest) over w, 0) as s
  from j window w as (partition by user_id order by ts range between unbounded preceding and 1 preceding)
)
select case when known = 0 then 0 else cast(pow(2, length(ltrim(bin(known), '0')) - 1) as bigint) end as known_from,
       count(*) as n_rows, count(distinct user_id) as n_users, sqrt(avg(rest * rest)) as film_rmse,
       sqrt(avg((rest - s / (known + {DEFAULT_PENALTY})) * (rest - s / (known + {DEFAULT_PENALTY})))) as rmse
from k group by 1
"""
