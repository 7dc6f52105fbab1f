"""Split jobs: strata, the covered hold-out, the second split, coverage filters.

The hold-out is drawn from the bare ratings and checked: every validation key must
occur in the model set.  The second split persists training and testing for the model
runs.  A draw writes its rows once, and both sides are read from that table; only the
drawn rows, a tenth, are written again after their keys have been looked up.  Titles
depend on the film alone and are added where a result shows them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.columns import strip_title_year
from cinerank.operators.clean import CLEAN_COLUMNS, JOINED_COLUMNS, clean_ratings
from cinerank.operators.split import (
    draw_stratified,
    flag_covered,
    keys_covered,
    read_draw,
    removed_rows,
    strata_counts,
    written_keys,
)
from cinerank.plans import inputs
from cinerank.plans.inputs import (
    CLEAN_CTE,
    FILM_ROWS_CTE,
    FILMS_CTE,
    JOINED_CTE,
    TIME_SPLIT_CTE,
    sql_publishing_year,
    sql_strip_title,
    sql_utc_year,
    with_ctes,
)
from cinerank.session import work_dir
from cinerank.sources.tables import RATINGS_COLUMNS, materialize, read_ratings, write_table

HOLDOUT_P = 0.1
HOLDOUT_SEED = 1
SPLIT_SEED = 1
#: Up to so many films, the catalog is sent to every task instead of moving the ratings to it.
BROADCAST_FILMS = 2_000_000
#: What the effect models need of an analysis row, and the time that tells its rating from others in a draw.
MODEL_COLUMNS = ("user_id", "movie_id", "ts", "genres", "rating")
CUTOFF_TS = 1199145600  # 2008-01-01 00:00:00 UTC


def split_strata_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return strata_counts(inputs.joined(spark, data_dir), "rating", HOLDOUT_P)


def _sql_strata(src: str, keys_sql: str, seed: int, p: float) -> str:
    """CTEs drawing ceil(p n) rows per stratum of ``src`` by seeded MD5 order."""
    return f"""
{src}_breaks as (
  select list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) as br from {src}
),
{src}_lab as (
  select s.*,
    cast(1 + len(list_filter(list_slice(br, 2, len(br) - 1), lambda b: s.rating > b)) as integer) as stratum,
    md5(concat_ws('|', '{seed}', {keys_sql})) as h
  from {src} s, {src}_breaks
),
{src}_ranked as (
  select *, row_number() over (partition by stratum order by h, rating nulls first) as rk,
         cast(ceil(count(*) over (partition by stratum) * {p}) as bigint) as need
  from {src}_lab
)
"""


SPLIT_STRATA_COUNTS_SQL = with_ctes(FILMS_CTE, JOINED_CTE) + f"""
, b as (select list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) as br from joined),
l as (
  select cast(1 + len(list_filter(list_slice(br, 2, len(br) - 1), lambda x: j.rating > x)) as integer)
         as stratum, br
  from joined j, b
)
select stratum,
       cast(br[case when stratum > 1 then stratum else 1 end] as double) as lower_break,
       cast(br[least(stratum + 1, len(br))] as double) as upper_break,
       count(*) as n_rows, cast(ceil(count(*) * {HOLDOUT_P}) as bigint) as n_drawn
from l group by stratum, br order by stratum
"""


def write_holdout_split(
    spark: SparkSession, ratings: DataFrame, out_dir: str, p: float = HOLDOUT_P, seed: int = HOLDOUT_SEED
) -> DataFrame:
    """Draw the hold-out of the ratings under ``out_dir``; return them with ``split``.

    Raises if a validation user or film does not occur in the model set; the
    table ``checked`` is written once that has been tested.
    """
    cols, keys = list(RATINGS_COLUMNS), ["user_id", "movie_id"]
    labelled = draw_stratified(ratings.select(*cols), ["user_id", "movie_id", "ts"], f"{out_dir}/_drawn", "rating", p, seed)
    flagged = flag_covered(labelled.filter("_drawn"), labelled.filter("not _drawn"), keys, workdir=f"{out_dir}/_keys")
    write_table(flagged.select(*cols, "_covered"), f"{out_dir}/drawn")
    result = read_holdout_split(spark, out_dir)
    # The keys of the undrawn rows, all of which are in the model set, are written already.
    for key, known in zip(keys, written_keys(spark, keys, f"{out_dir}/_keys")):
        tested = result.filter("split = 'validation'").select(key)
        if tested.join(known, tested[key].eqNullSafe(known["_ref"]), "left_anti").limit(1).count():
            raise AssertionError(f"validation {key} missing from the model set")
    write_table(spark.range(1), f"{out_dir}/checked")
    return result


def read_holdout_split(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ratings with ``split``, 'model_set' or 'validation', of a written hold-out."""
    cols, drawn = list(RATINGS_COLUMNS), spark.read.parquet(f"{out_dir}/drawn")
    undrawn = read_draw(spark, f"{out_dir}/_drawn").filter("not _drawn")
    parts = {"model_set": undrawn.select(*cols).unionByName(drawn.filter("not _covered").select(*cols)), "validation": drawn.filter("_covered")}
    both = [rows.select(*cols, F.lit(side).alias("split")) for side, rows in parts.items()]
    return both[0].unionByName(both[1])


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined ratings split into 'model_set' and a covered 10 % 'validation', each written as a table."""
    out, films = work_dir(spark, "holdout"), inputs.films(spark, data_dir).select("movie_id", "title", "genres")
    split = write_holdout_split(spark, read_ratings(spark, data_dir), out)
    sides = []
    for side in ("model_set", "validation"):
        rows = split.filter(F.col("split") == side).join(films, "movie_id", "left")
        sides.append(materialize(spark, rows.select(*JOINED_COLUMNS, "split"), f"{out}/{side}"))
    return sides[0].unionByName(sides[1])


_HOLDOUT_KEYS_SQL = "user_id, movie_id, ts"

HOLDOUT_CTES = _sql_strata("joined", _HOLDOUT_KEYS_SQL, HOLDOUT_SEED, HOLDOUT_P) + """,
joined_undrawn as (select * from joined_ranked where rk > need),
joined_split as (
  select user_id, movie_id, rating, ts, title, genres,
    case when rk > need then 'model_set'
         when user_id in (select user_id from joined_undrawn)
          and movie_id in (select movie_id from joined_undrawn) then 'validation'
         else 'model_set' end as split
  from joined_ranked
)
"""

HOLDOUT_SPLIT_SQL = with_ctes(FILMS_CTE, JOINED_CTE, HOLDOUT_CTES) + "select * from joined_split"


def write_train_test_split(
    spark: SparkSession, rows: DataFrame, out_dir: str, p: float = HOLDOUT_P, seed: int = SPLIT_SEED
) -> DataFrame:
    """Persist training and covered testing rows under ``out_dir``; return both with ``split``.

    ``rows`` are analysis rows with the ``ts`` of their rating, which is kept.
    The table ``testing`` is written last.
    """
    keys = ["user_id", "movie_id", "ts", F.coalesce("genres", F.lit(""))]
    labelled = draw_stratified(rows, keys, f"{out_dir}/_drawn", "rating", p, seed)
    testing = keys_covered(
        labelled.filter("_drawn"), labelled.filter("not _drawn"), ["movie_id", "user_id", "genres"], f"{out_dir}/_keys"
    )
    write_table(testing.drop("_drawn"), f"{out_dir}/testing")
    return read_train_test_split(spark, out_dir)


def read_train_test_split(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows with ``split``, 'training' or 'testing', of a written second split."""
    training = read_draw(spark, f"{out_dir}/_drawn").filter("not _drawn").drop("_drawn")
    testing = spark.read.parquet(f"{out_dir}/testing")
    return training.withColumn("split", F.lit("training")).unionByName(testing.withColumn("split", F.lit("testing")))


def model_set_rows(split: DataFrame, films: DataFrame) -> DataFrame:
    """Analysis rows, with ``ts`` and without title, of the model set of a written hold-out split."""
    ratings = split.filter("split = 'model_set'").select(*RATINGS_COLUMNS)
    if films.count() <= BROADCAST_FILMS:
        films = films.hint("broadcast")
    return clean_ratings(ratings, films, keep_order_columns=True).drop("genre_pos", "title")


def training_and_testing(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("*",)) -> tuple[DataFrame, DataFrame]:
    """Both sides of the second split, persisted, with the ``ts`` of each rating and without titles.

    Only ``columns`` are written; the draw needs those of ``MODEL_COLUMNS``.
    """
    out = work_dir(spark, "train-test")
    films = materialize(spark, inputs.films(spark, data_dir), f"{out}/films")
    split = write_holdout_split(spark, read_ratings(spark, data_dir), f"{out}/holdout")
    split = write_train_test_split(spark, model_set_rows(split, films).select(*columns), f"{out}/second")
    return tuple(split.filter(F.col("split") == side).drop("split") for side in ("training", "testing"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned model set split into 'training' and a covered 10 % 'testing'."""
    training, testing = training_and_testing(spark, data_dir)
    both = training.withColumn("split", F.lit("training")).unionByName(testing.withColumn("split", F.lit("testing")))
    titles = inputs.films(spark, data_dir).select("movie_id", strip_title_year("title").alias("title"))
    return both.join(titles, "movie_id", "left").select(*CLEAN_COLUMNS, "split")


_CLEAN_MODEL_SET_CTE = f"""
ms_clean as (
  select user_id, movie_id, rating,
         {sql_strip_title('title')} as title,
         unnest(coalesce(string_split(genres, '|'), [null])) as genres,
         {sql_utc_year('ts')} as review_year,
         {sql_publishing_year('title')} as publishing_year, ts
  from joined_split where split = 'model_set'
)
"""

_SECOND_KEYS_SQL = "user_id, movie_id, ts, coalesce(genres, '')"

#: CTEs ending in ``training`` and ``testing``, the two sides of the second split.
TRAIN_TEST_CTES = ",\n".join(
    part.strip()
    for part in (
        FILMS_CTE,
        JOINED_CTE,
        HOLDOUT_CTES,
        _CLEAN_MODEL_SET_CTE,
        _sql_strata("ms_clean", _SECOND_KEYS_SQL, SPLIT_SEED, HOLDOUT_P),
        """
training as (
  select user_id, movie_id, rating, title, genres, review_year, publishing_year, ts
  from ms_clean_ranked where rk > need
),
testing as (
  select user_id, movie_id, rating, title, genres, review_year, publishing_year, ts
  from ms_clean_ranked d
  where rk <= need
    and movie_id in (select movie_id from training)
    and user_id in (select user_id from training)
    and exists (select 1 from training u where u.genres is not distinct from d.genres)
)
""",
    )
)

TRAIN_TEST_SPLIT_SQL = with_ctes(TRAIN_TEST_CTES) + """
select * exclude (ts), 'training' as split from training
union all select * exclude (ts), 'testing' from testing
"""


def holdout_semi_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of 2008 on whose film, user and genre occur in the rows up to 2007."""
    _, testing = inputs.time_split(
        inputs.clean(spark, data_dir), workdir=work_dir(spark, "time-split")
    )
    return testing.select(*CLEAN_COLUMNS)


HOLDOUT_SEMI_FILTER_SQL = with_ctes(FILMS_CTE, FILM_ROWS_CTE, CLEAN_CTE, TIME_SPLIT_CTE) + (
    "select * from testing"
)


def holdout_removed_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows from 2008 on whose film or user is unknown in the earlier rows."""
    rows = inputs.joined(spark, data_dir)
    candidate = rows.filter(F.col("ts") >= CUTOFF_TS)
    reference = rows.filter(F.col("ts") < CUTOFF_TS)
    return removed_rows(candidate, reference, ("movie_id", "user_id"), work_dir(spark, "removed-keys"))


HOLDOUT_REMOVED_ANTI_SQL = with_ctes(FILMS_CTE, JOINED_CTE) + f"""
, cand as (select * from joined where ts >= {CUTOFF_TS}),
ref as (select * from joined where ts < {CUTOFF_TS}),
kept as (
  select * from cand
  where movie_id in (select movie_id from ref) and user_id in (select user_id from ref)
)
select * from cand c
where not exists (
  select 1 from kept k
  where k.user_id is not distinct from c.user_id and k.movie_id is not distinct from c.movie_id
    and k.rating is not distinct from c.rating and k.ts is not distinct from c.ts
    and k.title is not distinct from c.title and k.genres is not distinct from c.genres
)
"""
