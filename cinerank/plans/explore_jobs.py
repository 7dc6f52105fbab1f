"""Exploration jobs over analysis rows and bulk ratings.

Each job is a function of (spark, data_dir) returning a DataFrame.  The SQL
constants state the same results in DuckDB over views named after the
tables, where the result can be stated exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import explore
from cinerank.operators.sample import sample_with_replacement
from cinerank.operators.window import centred_rolling_mean
from cinerank.plans import inputs
from cinerank.plans.inputs import CLEAN_CTE, FILM_ROWS_CTE, FILMS_CTE, with_ctes
from cinerank.sources.tables import read_ratings

CLEAN_SQL = with_ctes(FILMS_CTE, FILM_ROWS_CTE, CLEAN_CTE)
SAMPLE_SIZE = 10000
SAMPLE_SEED = 1
ROLLING_K = 1000
PREVIEW_ROWS = 10
# Display headers of the analysis columns, in output order.
PREVIEW_HEADERS = {
    "user_id": "User ID",
    "movie_id": "Movie ID",
    "rating": "Rating",
    "title": "Title",
    "genres": "Genres",
    "review_year": "Review Date",
    "publishing_year": "Publishing Date",
}
ROW_ORDER = ("ts", "user_id", "movie_id", "rating", "genre_pos")


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.global_mean(inputs.clean(spark, data_dir))


GLOBAL_MEAN_SQL = CLEAN_SQL + "select avg(rating) as mean_rating, count(*) as n_rows from clean"


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.rating_counts(inputs.clean(spark, data_dir))


RATING_COUNTS_SQL = CLEAN_SQL + (
    "select rating, count(*) as total from clean group by rating order by total desc, rating"
)


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.rating_summary(inputs.clean(spark, data_dir))


RATING_SUMMARY_SQL = CLEAN_SQL + """
select min(rating) as min, quantile_cont(rating, 0.25) as q1, quantile_cont(rating, 0.5) as median,
       avg(rating) as mean, quantile_cont(rating, 0.75) as q3, max(rating) as max
from clean
"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.histogram(inputs.clean(spark, data_dir), "rating", 0.5)


RATING_HISTOGRAM_SQL = CLEAN_SQL + """
, b as (select cast(ceil((rating - 0.25) / 0.5) as bigint) as bin from clean),
c as (select bin, count(*) as n from b group by bin),
r as (select unnest(range(min(bin), max(bin) + 1)) as bin from c)
select cast(r.bin * 0.5 as double) as bin_center, coalesce(c.n, 0) as n
from r left join c on r.bin = c.bin order by bin_center
"""

_BOXPLOT_SELECT = """
, q as (
  select quantile_cont(rating, 0.25) as q1, quantile_cont(rating, 0.5) as median,
         quantile_cont(rating, 0.75) as q3 from {src}
),
lim as (select *, q1 - 1.5 * (q3 - q1) as lo, q3 + 1.5 * (q3 - q1) as hi from q)
select q1, median, q3,
       min(rating) filter (where rating >= lo and rating <= hi) as lower_whisker,
       max(rating) filter (where rating >= lo and rating <= hi) as upper_whisker,
       count(*) filter (where rating < lo or rating > hi) as n_outliers,
       count(*) as n
from {src}, lim group by q1, median, q3
"""


def rating_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.boxplot_stats(inputs.clean(spark, data_dir))


RATING_BOXPLOT_SQL = CLEAN_SQL + _BOXPLOT_SELECT.format(src="clean")


def _sample(spark: SparkSession, data_dir: str, n: int, seed: int) -> DataFrame:
    rows = inputs.clean(spark, data_dir, keep_order_columns=True)
    keys = ["user_id", "movie_id", "rating", "ts", "genre_pos"]
    return sample_with_replacement(spark, rows, keys, "rating", n=n, seed=seed)


def rating_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 10,000 seeded draws with replacement from all analysis rows."""
    return _sample(spark, data_dir, SAMPLE_SIZE, SAMPLE_SEED)


def rating_boxplot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics over the 10,000 draws of ``rating_sample``."""
    return explore.boxplot_stats(_sample(spark, data_dir, SAMPLE_SIZE, SAMPLE_SEED))


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.ranked_groups(inputs.clean(spark, data_dir), "title", 5, descending=True)


_RANKED_TITLES = """
, m as (select title, avg(rating) as mean_rating from clean group by title)
select cast(row_number() over (order by mean_rating {dir}, title asc nulls last) as integer) as rank,
       title, mean_rating
from m order by mean_rating {dir}, title asc nulls last limit 5
"""

TOP_TITLES_SQL = CLEAN_SQL + _RANKED_TITLES.format(dir="desc")


def bottom_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.ranked_groups(inputs.clean(spark, data_dir), "title", 5, descending=False)


BOTTOM_TITLES_SQL = CLEAN_SQL + _RANKED_TITLES.format(dir="asc")


def user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.group_mean(inputs.clean(spark, data_dir), "user_id")


USER_MEAN_SQL = CLEAN_SQL + (
    "select user_id, avg(rating) as mean_rating, count(*) as n_rows from clean group by user_id"
)


def user_mean_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred rolling mean (k = 1000) of user means over users by id."""
    means = explore.group_mean(inputs.clean(spark, data_dir), "user_id").select(
        "user_id", "mean_rating"
    )
    return centred_rolling_mean(means, "user_id", "mean_rating", ROLLING_K)


USER_MEAN_ROLLING_SQL = CLEAN_SQL + f"""
, u as (select user_id, avg(rating) as mean_rating from clean group by user_id)
select user_id, mean_rating,
  case when count(*) over w = {ROLLING_K} then avg(mean_rating) over w end as rolling_mean
from u
window w as (order by user_id rows between {(ROLLING_K - 1) // 2} preceding
             and {ROLLING_K // 2} following)
"""


def genre_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.group_mean(inputs.clean(spark, data_dir), "genres")


GENRE_MEAN_SQL = CLEAN_SQL + (
    "select genres, avg(rating) as mean_rating, count(*) as n_rows from clean group by genres"
)


def first_users_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.first_users_mean(
        read_ratings(spark, data_dir), inputs.clean(spark, data_dir), 5
    )


FIRST_USERS_MEAN_SQL = CLEAN_SQL + """
, f as (select user_id, min(ts) as first_ts from ratings group by user_id),
k as (select user_id from f order by first_ts, user_id limit 5)
select user_id, avg(rating) as mean_rating from clean where user_id in (select user_id from k)
group by user_id
"""


def first_genres_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.first_genres_mean(inputs.clean(spark, data_dir, keep_order_columns=True), 5)


FIRST_GENRES_MEAN_SQL = CLEAN_SQL + """
, k as (
  select distinct genres from (
    select genres from clean_all
    order by ts, user_id, movie_id, rating, genre_pos nulls last limit 5)
)
select c.genres, avg(c.rating) as mean_rating
from clean c join k on c.genres is not distinct from k.genres group by c.genres
"""


def preview_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten analysis rows by rating time, user, film, rating and
    genre position, under display headers."""
    rows = inputs.clean(spark, data_dir, keep_order_columns=True)
    order = [F.asc_nulls_last(c) for c in ROW_ORDER]
    return explore.preview(rows, order, PREVIEW_HEADERS, PREVIEW_ROWS)


PREVIEW_HEAD_SQL = CLEAN_SQL + """
, head as (
  select * from clean_all
  order by ts, user_id, movie_id, rating, genre_pos nulls last limit {n}
)
select cast(row_number() over (order by ts, user_id, movie_id, rating, genre_pos nulls last)
            as integer) as "Row",
       {cols}
from head
""".format(
    n=PREVIEW_ROWS,
    cols=", ".join(f'{c} as "{h}"' for c, h in PREVIEW_HEADERS.items()),
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    from cinerank.operators.clean import CLEAN_COLUMNS, JOINED_COLUMNS

    return explore.table_shape(
        inputs.joined(spark, data_dir), list(JOINED_COLUMNS), list(CLEAN_COLUMNS)
    )


TABLE_SHAPE_SQL = CLEAN_SQL + """
select 'ratings_with_movies' as table_name, (select count(*) from ratings) as n_rows, 6 as n_cols,
       'user_id,movie_id,rating,ts,title,genres' as columns
union all
select 'clean_ratings', (select count(*) from clean), 7,
       'user_id,movie_id,rating,title,genres,review_year,publishing_year'
"""


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.approx_quantiles(inputs.clean(spark, data_dir))


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.approx_distinct_per_key(read_ratings(spark, data_dir), "movie_id", "user_id")


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.movie_rating_stats(read_ratings(spark, data_dir), inputs.films(spark, data_dir))


MOVIE_RATING_STATS_SQL = with_ctes(FILMS_CTE) + """
, s as (
  select movie_id, count(*) as n, count(distinct user_id) as u, avg(rating) as m,
         min(ts) as f, max(ts) as l
  from ratings group by movie_id
)
select films.movie_id, films.title, coalesce(s.n, 0) as n_ratings, coalesce(s.u, 0) as n_users,
       s.m as mean_rating, s.f as first_ts, s.l as last_ts
from films left join s on films.movie_id = s.movie_id
"""


def genre_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = inputs.clean(spark, data_dir)
    return rows.groupBy("genres", "publishing_year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("rating").alias("mean_rating")
    )


GENRE_YEAR_MEAN_SQL = CLEAN_SQL + """
select genres, publishing_year, count(*) as n_rows, avg(rating) as mean_rating
from clean group by genres, publishing_year
"""


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.user_activity_profile(read_ratings(spark, data_dir))


USER_ACTIVITY_PROFILE_SQL = """
select user_id, count(*) as n_ratings, count(distinct movie_id) as n_movies,
       avg(rating) as mean_rating, min(ts) as first_ts, max(ts) as last_ts,
       avg(case when rating <> floor(rating) then 1.0 else 0.0 end) as half_star_share
from ratings group by user_id
"""


def half_star_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.half_star_share_by_year(read_ratings(spark, data_dir))


HALF_STAR_SHARE_BY_YEAR_SQL = f"""
select {inputs.sql_utc_year('ts')} as review_year, count(*) as n_ratings,
       avg(case when rating <> floor(rating) then 1.0 else 0.0 end) as half_star_share
from ratings group by 1 order by 1
"""


def review_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.review_year_counts(read_ratings(spark, data_dir))


REVIEW_YEAR_COUNTS_SQL = f"""
select {inputs.sql_utc_year('ts')} as review_year, count(*) as n_ratings,
       count(distinct user_id) as n_users, avg(rating) as mean_rating
from ratings group by 1 order by 1
"""


def rating_by_film_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.rating_by_film_age(inputs.clean(spark, data_dir))


RATING_BY_FILM_AGE_SQL = CLEAN_SQL + """
select try_cast(floor(review_year - publishing_year) as integer) as age,
       count(*) as n_rows, avg(rating) as mean_rating
from clean where publishing_year is not null group by 1 order by 1
"""
