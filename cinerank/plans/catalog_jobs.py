"""Catalog jobs: typed films, titles, years, genres, joins and catalog checks.

Each job is a function of (spark, data_dir) returning a DataFrame.  The SQL
constants state the same results over DuckDB views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.clean import clean_ratings as clean_rows
from cinerank.operators.explore import orphan_ratings as orphan_rows
from cinerank.plans import inputs
from cinerank.plans.inputs import (
    CLEAN_CTE,
    FILM_ROWS_CTE,
    FILMS_CTE,
    JOINED_CTE,
    sql_publishing_year,
    sql_strip_title,
    with_ctes,
)
from cinerank.session import work_dir
from cinerank.sources.catalog import (
    catalog_quality_report as quality_counts,
)
from cinerank.sources.catalog import film_genres, film_titles
from cinerank.sources.tables import read_movie_lines, read_ratings


def ingest_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed films table, one row per film id, written and read back."""
    out = work_dir(spark, "films")
    inputs.films(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


INGEST_MOVIE_CATALOG_SQL = with_ctes(FILMS_CTE) + "select movie_id, title, genres from films"


def strip_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return film_titles(inputs.films(spark, data_dir)).select("movie_id", "raw_title", "title")


STRIP_TITLE_YEAR_SQL = with_ctes(FILMS_CTE) + (
    f"select movie_id, title as raw_title, {sql_strip_title('title')} as title from films"
)


def publishing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return film_titles(inputs.films(spark, data_dir)).select(
        "movie_id", F.col("raw_title").alias("title"), "publishing_year"
    )


PUBLISHING_YEAR_SQL = with_ctes(FILMS_CTE) + (
    f"select movie_id, title, {sql_publishing_year('title')} as publishing_year from films"
)


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return film_genres(inputs.films(spark, data_dir))


EXPLODE_GENRES_SQL = with_ctes(FILMS_CTE) + """
select movie_id, cast(generate_subscripts(string_split(genres, '|'), 1) as integer) as position,
       unnest(string_split(genres, '|')) as genre
from films
"""


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display titles shared by two or more film ids, with the sorted ids."""
    titles = film_titles(inputs.films(spark, data_dir))
    return (
        titles.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.array_sort(F.collect_list("movie_id")).alias("movie_ids"),
        )
        .filter(F.col("n_movies") >= 2)
    )


TITLE_COLLISIONS_SQL = with_ctes(FILMS_CTE) + f"""
select {sql_strip_title('title')} as title, count(*) as n_movies,
       list_sort(list(movie_id)) as movie_ids
from films group by 1 having count(*) >= 2
"""


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_counts(read_movie_lines(spark, data_dir))


CATALOG_QUALITY_REPORT_SQL = with_ctes(FILMS_CTE) + f"""
, flagged as (
  select p.*, p.movie_id is not null as accepted,
         coalesce(r.rn = 1, false) as kept
  from catalog_parsed p left join catalog_ranked r on p.line_no = r.line_no
),
c as (
  select count(*) as total,
    count(*) filter (where not accepted) as rejected,
    count(*) filter (where accepted and not kept) as repeated,
    count(*) filter (where kept and has_cr) as carriage_return,
    count(*) filter (where kept and not has_genres_field) as missing_genres,
    count(*) filter (where kept and contains(genres, '::')) as extra_separator,
    count(*) filter (where kept and genres = '(no genres listed)') as no_genres_listed,
    count(*) filter (where kept and {sql_publishing_year('title')} is null) as year_not_numeric,
    count(*) filter (where kept and {sql_strip_title('title')} = title) as year_not_stripped
  from flagged
)
select 'total' as issue, total as n_lines from c
union all select 'rejected', rejected from c
union all select 'repeated', repeated from c
union all select 'carriage_return', carriage_return from c
union all select 'missing_genres', missing_genres from c
union all select 'extra_separator', extra_separator from c
union all select 'no_genres_listed', no_genres_listed from c
union all select 'year_not_numeric', year_not_numeric from c
union all select 'year_not_stripped', year_not_stripped from c
"""


def ratings_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.joined(spark, data_dir)


RATINGS_WITH_MOVIES_SQL = with_ctes(FILMS_CTE, JOINED_CTE) + "select * from joined"


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(read_ratings(spark, data_dir), inputs.films(spark, data_dir))


CLEAN_RATINGS_SQL = with_ctes(FILMS_CTE, FILM_ROWS_CTE, CLEAN_CTE) + "select * from clean"


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_rows(read_ratings(spark, data_dir), inputs.films(spark, data_dir))


ORPHAN_RATINGS_SQL = with_ctes(FILMS_CTE) + """
select movie_id, count(*) as n_ratings, count(distinct user_id) as n_users,
       min(ts) as first_ts, max(ts) as last_ts
from ratings where movie_id not in (select movie_id from films)
group by movie_id
"""
