"""Feed and ratings-maintenance jobs.

The feed is validated once per job and both outcomes are written (typed
ratings and the quarantine of bad lines).  Maintenance jobs reduce the bulk
table (repeats, current rating per user and film) and merge the feed into
the current-ratings table.  Each job is a function of (spark, data_dir); the
SQL constants state the same results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import ratings as ops
from cinerank.operators.clean import clean_ratings
from cinerank.operators.effects import lookup, mean_frame
from cinerank.operators.incremental import effects_from_sums, film_sums, merge_sums
from cinerank.plans import inputs
from cinerank.plans.inputs import (
    CLEAN_CTE,
    DEFAULT_PENALTY,
    FEED_CTE,
    FILM_ROWS_CTE,
    FILMS_CTE,
    with_ctes,
)
from cinerank.plans.model_jobs import (
    _FINAL,
    _final,
    write_final_effects,
)
from cinerank.session import work_dir
from cinerank.sources.catalog import film_genres
from cinerank.sources.current import merge_feed, read_current_ratings, start_current_ratings
from cinerank.sources.feed import read_feed_table, write_feed_tables
from cinerank.sources.tables import materialize, read_rating_feed, read_ratings


def _feed_tables(spark: SparkSession, data_dir: str) -> str:
    return write_feed_tables(read_rating_feed(spark, data_dir), work_dir(spark, "feed"))


def ingest_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid feed ratings, one row per event_id (quarantine written beside)."""
    return read_feed_table(spark, _feed_tables(spark, data_dir), "valid")


INGEST_RATING_FEED_SQL = with_ctes(FEED_CTE) + "select * from feed_valid"


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid feed deliveries, one row per event_id, line as delivered."""
    return read_feed_table(spark, _feed_tables(spark, data_dir), "quarantine")


FEED_QUARANTINE_SQL = with_ctes(FEED_CTE) + (
    "select event_id, received_at, line from feed_checked where not valid"
)


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lateness_profile(inputs.feed_ratings(spark, data_dir))


FEED_LATENESS_PROFILE_SQL = with_ctes(FEED_CTE) + """
, d as (select epoch_us(received_at) / 1e6 - ts as delay from feed_valid),
b as (
  select case when delay >= 604800 then 'over_7d' when delay >= 86400 then '1d_7d'
              when delay >= 3600 then '1h_1d' when delay >= 60 then '1m_1h'
              else 'under_1m' end as bucket, delay from d
),
names as (
  select * from (values ('under_1m', 1), ('1m_1h', 2), ('1h_1d', 3), ('1d_7d', 4), ('over_7d', 5))
  as t(bucket, o)
)
select names.bucket, count(b.delay) as n_events, max(b.delay) as max_delay_s
from names left join b on names.bucket = b.bucket group by names.bucket, names.o order by names.o
"""


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedupe_ratings(read_ratings(spark, data_dir))


DEDUPE_RATINGS_SQL = """
select user_id, movie_id, rating, ts, count(*) as n_copies
from ratings group by user_id, movie_id, rating, ts
"""


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_rating_per_pair(read_ratings(spark, data_dir))


LATEST_RATING_PER_PAIR_SQL = """
select user_id, movie_id, rating, ts, n_versions from (
  select user_id, movie_id, rating, ts,
         count(*) over (partition by user_id, movie_id) as n_versions,
         row_number() over (partition by user_id, movie_id order by ts desc, rating desc) as rn
  from ratings
) where rn = 1
"""


def ratings_upsert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings after merging the validated feed into the bulk table."""
    table = f"{work_dir(spark, 'current-ratings')}/table"
    ratings = read_ratings(spark, data_dir)
    start_current_ratings(ops.bulk_current(ratings), table, at_most=ratings.count())
    merge_feed(spark, table, read_feed_table(spark, _feed_tables(spark, data_dir), "valid"))
    return read_current_ratings(spark, table).select("user_id", "movie_id", "rating", "ts", "source")


RATINGS_UPSERT_FEED_SQL = with_ctes(FEED_CTE) + """
, bulk as (
  select user_id, movie_id, rating, ts, 'bulk' as source, cast(null as bigint) as event_id from (
    select *, row_number() over (partition by user_id, movie_id order by ts desc, rating desc) as rn
    from ratings
  ) where rn = 1
),
both_ as (
  select * from bulk
  union all
  select user_id, movie_id, rating, ts, 'feed', event_id from feed_valid
)
select user_id, movie_id, rating, ts, source from (
  select *, row_number() over (
    partition by user_id, movie_id
    order by ts desc, (source = 'feed') desc, rating desc, event_id asc nulls last) as rn
  from both_
) where rn = 1
"""


def score_feed(spark: SparkSession, feed_valid: DataFrame, films: DataFrame, effects_dir: str) -> DataFrame:
    """Score typed feed rows with the effect tables written under ``effects_dir``.

    prediction = mu + b_film + b_user + average b_genre over the film's
    distinct catalog genres; NULL if the film is not in the catalog or any
    term is missing.
    """
    mean = spark.read.parquet(f"{effects_dir}/mean").select("mu")
    movie = spark.read.parquet(f"{effects_dir}/movie")
    user = spark.read.parquet(f"{effects_dir}/user")
    genre = spark.read.parquet(f"{effects_dir}/genre")
    genres = film_genres(films).select("movie_id", F.col("genre").alias("genres")).distinct()
    g = lookup(genres, genre, "genres", "effect", "_bg").groupBy("movie_id").agg(
        F.avg("_bg").alias("_g")
    )
    rows = feed_valid.select("event_id", "user_id", "movie_id", "rating")
    rows = lookup(rows, movie, "movie_id", "effect", "_bi")
    rows = lookup(rows, user, "user_id", "effect", "_bu")
    rows = rows.join(g, "movie_id", "left").crossJoin(F.broadcast(mean))
    pred = F.col("mu") + F.col("_bi") + F.col("_bu") + F.col("_g")
    return rows.select(
        "event_id",
        "user_id",
        "movie_id",
        "rating",
        pred.alias("prediction"),
        (F.col("rating") - pred).alias("error"),
    )


def score_feed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the stored final model on the validated feed ratings."""
    sets, penalty, model = _final(spark, data_dir)
    effects_dir = work_dir(spark, "final-effects")
    write_final_effects(spark, sets, penalty, model, effects_dir)
    feed = read_feed_table(spark, _feed_tables(spark, data_dir), "valid")
    return score_feed(spark, feed, inputs.films(spark, data_dir), effects_dir)


SCORE_FEED_RATINGS_SQL = _FINAL + ", " + FEED_CTE.strip() + """
, fg as (
  select movie_id, avg(b_g) as g from (
    select distinct movie_id, unnest(string_split(genres, '|')) as genres from films
  ) x left join f_bg on x.genres is not distinct from f_bg.genres
  group by movie_id
)
select v.event_id, v.user_id, v.movie_id, v.rating,
       m.mu + i.b_i + u.b_u + fg.g as prediction,
       v.rating - (m.mu + i.b_i + u.b_u + fg.g) as error
from feed_valid v left join f_bi i on v.movie_id = i.movie_id
     left join f_bu u on v.user_id = u.user_id
     left join fg on v.movie_id = fg.movie_id
     cross join f_mu m
"""


def incremental_effects_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrunk film effects after adding the feed's rows to the base sums.

    The base state (per-film sum and count over the analysis rows) is
    written, the feed rows are cleaned the same way (joined to films, one
    row per genre) and merged into it, and effects are read off the state
    with the base mean held fixed.
    """
    out = work_dir(spark, "film-sums")
    films = inputs.films(spark, data_dir)
    base = clean_ratings(read_ratings(spark, data_dir), films)
    mu = materialize(spark, mean_frame(base), f"{out}/mean")
    state = materialize(spark, film_sums(base), f"{out}/state-0")
    feed = inputs.feed_ratings(spark, data_dir)
    new_rows = clean_ratings(feed.select("user_id", "movie_id", "rating", "ts"), films)
    state = materialize(spark, merge_sums(state, new_rows), f"{out}/state-1")
    return effects_from_sums(state, mu, DEFAULT_PENALTY)


INCREMENTAL_EFFECTS_UPDATE_SQL = with_ctes(FILMS_CTE, FILM_ROWS_CTE, CLEAN_CTE, FEED_CTE) + f"""
, mu as (select avg(rating) as mu from clean),
new_rows as (
  select v.movie_id, v.rating from feed_valid v left join film_rows f on v.movie_id = f.movie_id
),
allr as (select movie_id, rating from clean union all select movie_id, rating from new_rows)
select movie_id, (sum(rating) - count(*) * mu) / (count(*) + {DEFAULT_PENALTY}) as effect,
       count(*) as n_rows
from allr, mu group by movie_id, mu
"""
