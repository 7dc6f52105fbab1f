"""Inputs shared by the jobs, as DataFrames and as equivalent SQL.

Every job reads the three tables from one folder (``data_dir``) holding
``ratings.parquet``, ``movie_lines.parquet`` and ``rating_feed.parquet``.
The SQL fragments below state the same inputs in DuckDB's dialect over views
named after the tables; the job modules build their reference SQL from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.clean import clean_ratings, ratings_with_movies
from cinerank.operators.split import keys_covered
from cinerank.sources.catalog import ingest_movie_catalog
from cinerank.sources.feed import ingest_rating_feed
from cinerank.sources.tables import read_movie_lines, read_rating_feed, read_ratings

MODEL_KEYS = ("movie_id", "user_id", "genres")
DEFAULT_PENALTY = 4.2
TRAIN_UNTIL_YEAR = 2007
TEST_FROM_YEAR = 2008


def films(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_movie_catalog(read_movie_lines(spark, data_dir))


def joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_with_movies(read_ratings(spark, data_dir), films(spark, data_dir))


def clean(spark: SparkSession, data_dir: str, keep_order_columns: bool = False) -> DataFrame:
    return clean_ratings(
        read_ratings(spark, data_dir), films(spark, data_dir), keep_order_columns
    )


def feed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_rating_feed(read_rating_feed(spark, data_dir))


def time_split(
    rows: DataFrame,
    train_until: int = TRAIN_UNTIL_YEAR,
    test_from: int = TEST_FROM_YEAR,
    keys: tuple[str, ...] = MODEL_KEYS,
    workdir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Temporal hold-out: fit on earlier years, test on later covered rows.

    training = rows with review_year <= train_until; testing = rows with
    review_year >= test_from whose keys each occur in training (NULL
    matching NULL).  ``workdir`` takes the distinct training keys (see
    :func:`cinerank.operators.split.keys_covered`).
    """
    training = rows.filter(F.col("review_year") <= train_until)
    candidate = rows.filter(F.col("review_year") >= test_from)
    return training, keys_covered(candidate, training, list(keys), workdir)


# --- SQL (DuckDB) -----------------------------------------------------------

SQL_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def sql_publishing_year(title: str) -> str:
    tail = f"trim(regexp_replace(string_split({title}, '(')[-1], '\\)$', ''))"
    return (
        f"(case when regexp_full_match({tail}, '{SQL_NUMBER}') "
        f"then try_cast({tail} as double) end)"
    )


def sql_strip_title(title: str) -> str:
    return f"regexp_replace({title}, ' \\([0-9]{{4}}\\)$', '')"


def sql_utc_year(ts: str) -> str:
    return f"cast(year(date '1970-01-01' + cast(floor({ts} / 86400) as integer)) as integer)"


FILMS_CTE = """
catalog_body as (
  select line_no, line, regexp_replace(line, '\\r$', '') as body from movie_lines
),
catalog_first as (
  select line_no, line, body, strpos(body, '::') as p1 from catalog_body
),
catalog_fields as (
  select line_no, line,
         case when p1 > 0 then substr(body, 1, p1 - 1) end as id_text,
         case when p1 > 0 then substr(body, p1 + 2) end as rest
  from catalog_first
),
catalog_parsed as (
  select line_no, line,
         case when regexp_full_match(id_text, '[0-9]+') then try_cast(id_text as bigint) end as movie_id,
         case when strpos(rest, '::') > 0 then substr(rest, 1, strpos(rest, '::') - 1) else rest end as title,
         case when strpos(rest, '::') > 0 then substr(rest, strpos(rest, '::') + 2) else '' end as genres,
         strpos(rest, '::') > 0 as has_genres_field,
         ends_with(line, chr(13)) as has_cr
  from catalog_fields
),
catalog_ranked as (
  select *, row_number() over (partition by movie_id order by line_no) as rn
  from catalog_parsed where movie_id is not null
),
films as (
  select movie_id, title, genres from catalog_ranked where rn = 1
)
"""

FILM_ROWS_CTE = f"""
film_rows as (
  select movie_id,
         {sql_strip_title('title')} as title,
         {sql_publishing_year('title')} as publishing_year,
         unnest(string_split(genres, '|')) as genres,
         generate_subscripts(string_split(genres, '|'), 1) - 1 as genre_pos
  from films
)
"""

CLEAN_CTE = f"""
clean_all as (
  select r.user_id, r.movie_id, r.rating, f.title, f.genres,
         {sql_utc_year('r.ts')} as review_year,
         f.publishing_year, r.ts, f.genre_pos
  from ratings r left join film_rows f on r.movie_id = f.movie_id
),
clean as (
  select user_id, movie_id, rating, title, genres, review_year, publishing_year
  from clean_all
)
"""

JOINED_CTE = """
joined as (
  select r.user_id, r.movie_id, r.rating, r.ts, f.title, f.genres
  from ratings r left join films f on r.movie_id = f.movie_id
)
"""

TIME_SPLIT_CTE = f"""
training as (select * from clean where review_year <= {TRAIN_UNTIL_YEAR}),
candidate as (select * from clean where review_year >= {TEST_FROM_YEAR}),
testing as (
  select * from candidate c
  where c.movie_id in (select movie_id from training)
    and c.user_id in (select user_id from training)
    and exists (select 1 from training t where t.genres is not distinct from c.genres)
)
"""


def with_ctes(*ctes: str) -> str:
    return "with " + ",\n".join(c.strip() for c in ctes) + "\n"


FEED_CTE = """
feed_once as (
  select distinct on (event_id) event_id, received_at, line from rating_feed order by event_id
),
feed_fields as (
  select event_id, received_at, line, string_split(line, '::') as f from feed_once
),
feed_typed as (
  select event_id, received_at, line,
         len(f) = 4 as four,
         case when regexp_full_match(trim(f[1]), '[0-9]+') then try_cast(trim(f[1]) as bigint) end as u,
         case when regexp_full_match(trim(f[2]), '[0-9]+') then try_cast(trim(f[2]) as bigint) end as m,
         case when regexp_full_match(trim(f[3]), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              then try_cast(trim(f[3]) as double) end as r,
         case when regexp_full_match(trim(f[4]), '[0-9]+') then try_cast(trim(f[4]) as bigint) end as t
  from feed_fields
),
feed_checked as (
  select *, coalesce(four and u is not null and m is not null and t is not null
          and r >= 0.5 and r <= 5 and floor(r * 2) = r * 2, false) as valid
  from feed_typed
),
feed_valid as (
  select event_id, received_at, u as user_id, m as movie_id, r as rating, t as ts
  from feed_checked where valid
)
"""
