"""Model jobs: effects, the eight models, penalty sweeps, refit and reports.

Models and sweeps are fitted on training and scored on testing, the two sides
of the seeded random split of the model set.  The final model picks its
penalty on a split by time (training up to 2006, testing 2007), is refitted on
all rows up to 2007 and scored on the rows from 2008.

Each job is a function of (spark, data_dir) returning a DataFrame; the SQL
constants state the same results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.columns import rmse
from cinerank.operators.effects import EFFECT_KEYS, effect_table, fit_effects, model_rmse
from cinerank.operators.explore import preview
from cinerank.operators.split import keys_covered
from cinerank.operators.sweep import best_of, penalty_values, sweep, sweep_levels
from cinerank.plans import inputs, split_jobs
from cinerank.plans.inputs import (
    CLEAN_CTE,
    DEFAULT_PENALTY,
    FILM_ROWS_CTE,
    FILMS_CTE,
    with_ctes,
)
from cinerank.session import work_dir
from cinerank.sources.tables import materialize

TARGET_RMSE = 0.86490
SINGLE, DOUBLE, TRIPLE = EFFECT_KEYS[:1], EFFECT_KEYS[:2], EFFECT_KEYS
MODEL_NAMES = {
    "naive": "Naive Prediction",
    "single": "Single Effect",
    "double": "Double Effect",
    "triple": "Triple Effect",
    "reg_single": "Regularized Single",
    "reg_double": "Regularized Double",
    "reg_triple": "Regularized Triple",
    "final": "Final Model",
}
KIND_OF_KEY = {"movie_id": "movie", "user_id": "user", "genres": "genre"}
FINAL_TRAIN_UNTIL = 2006
FINAL_TUNE_YEAR = 2007

CLEAN_SQL_CTES = (FILMS_CTE, FILM_ROWS_CTE, CLEAN_CTE)


# --- shared inputs ------------------------------------------------------------


def written_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis rows written once under the shared folder and read back.

    Every model stage (mean, three effects, scoring, tuning) reads these
    rows; reading the written table replaces recomputing the catalog join,
    title parsing and genre split in each stage, and filters on review_year
    push into the scan.
    """
    rows = inputs.clean(spark, data_dir).select(
        "user_id", "movie_id", "genres", "rating", "review_year"
    )
    return materialize(spark, rows, work_dir(spark, "analysis-rows"))


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return split_jobs.training_and_testing(spark, data_dir, split_jobs.MODEL_COLUMNS)


def final_sets(rows: DataFrame, workdir: str | None = None) -> dict[str, DataFrame]:
    """model_set, validation, and the inner tuning split of the model set.

    ``workdir`` takes the distinct key sets of the coverage filters.
    """
    folder = workdir.rstrip("/") if workdir else None
    model_set = rows.filter(F.col("review_year") <= inputs.TRAIN_UNTIL_YEAR)
    validation = keys_covered(
        rows.filter(F.col("review_year") >= inputs.TEST_FROM_YEAR),
        model_set,
        ["movie_id", "user_id"],
        f"{folder}/validation-keys" if folder else None,
    )
    tune_train = model_set.filter(F.col("review_year") <= FINAL_TRAIN_UNTIL)
    tune_test = keys_covered(
        model_set.filter(F.col("review_year") == FINAL_TUNE_YEAR),
        tune_train,
        list(EFFECT_KEYS),
        f"{folder}/tuning-keys" if folder else None,
    )
    return {
        "model_set": model_set,
        "validation": validation,
        "tune_train": tune_train,
        "tune_test": tune_test,
    }


def tuned_penalty(best: DataFrame) -> float:
    """The penalty in a one-row result of ``best_of``; an error if no row could be scored."""
    penalty = best.first()["penalty"]
    if penalty is None:
        raise ValueError("no penalty can be chosen: there are no ratings to tune on whose film, user and genre are known")
    return float(penalty)


def chosen_penalty(sets: dict[str, DataFrame], workdir: str | None = None) -> float:
    """Penalty of the triple model with the least tuning error (one number)."""
    grid = penalty_values()
    tuning = sweep(sets["tune_train"], sets["tune_test"], grid, TRIPLE, workdir=workdir)
    return tuned_penalty(best_of(tuning))


# --- SQL building blocks ------------------------------------------------------


def sql_effects(train: str, lam: str, p: str) -> str:
    """CTEs {p}_mu, {p}_bi, {p}_bu, {p}_bg fitted on ``train`` with penalty ``lam``."""
    return f"""
{p}_mu as (select avg(rating) as mu, count(*) as n from {train}),
{p}_bi as (
  select t.movie_id, sum(t.rating - m.mu) / (count(*) + {lam}) as b_i, count(*) as n
  from {train} t, {p}_mu m group by t.movie_id
),
{p}_bu as (
  select t.user_id, sum(t.rating - m.mu - i.b_i) / (count(*) + {lam}) as b_u, count(*) as n
  from {train} t join {p}_bi i on t.movie_id = i.movie_id, {p}_mu m group by t.user_id
),
{p}_bg as (
  select t.genres, sum(t.rating - m.mu - i.b_i - u.b_u) / (count(*) + {lam}) as b_g, count(*) as n
  from {train} t join {p}_bi i on t.movie_id = i.movie_id
       join {p}_bu u on t.user_id = u.user_id, {p}_mu m
  group by t.genres
)
"""


def sql_predictions(test: str, p: str, level: int) -> str:
    """SELECT of test rows with ``pred`` from effect CTEs up to ``level`` (0..3)."""
    terms = ["m.mu", "i.b_i", "u.b_u", "g.b_g"][: level + 1]
    joins = [
        f"left join {p}_bi i on s.movie_id = i.movie_id",
        f"left join {p}_bu u on s.user_id = u.user_id",
        f"left join {p}_bg g on s.genres is not distinct from g.genres",
    ][:level]
    return (
        f"select s.*, {' + '.join(terms)} as pred from {test} s "
        + " ".join(joins)
        + f" cross join {p}_mu m"
    )


SQL_RMSE = "case when count(*) = count(pred) then sqrt(avg((rating - pred) * (rating - pred))) end"

SQL_GRID = """
grid as (select cast(r + 1 as integer) as idx, (1000000 + r * 200000) / 1000000.0 as penalty
         from (select range as r from range(46)))
"""


def sql_sweep(train: str, test: str, level: int, p: str) -> str:
    """CTE {p}_sweep(idx, penalty, rmse): long form, training x grid."""
    parts = [
        f"""
{p}_mu as (select avg(rating) as mu from {train}),
{p}_bi as (
  select g.idx, t.movie_id, sum(t.rating - m.mu) / (count(*) + g.penalty) as b_i
  from {train} t cross join grid g cross join {p}_mu m group by g.idx, g.penalty, t.movie_id
)"""
    ]
    if level >= 2:
        parts.append(
            f"""
{p}_bu as (
  select g.idx, t.user_id, sum(t.rating - m.mu - i.b_i) / (count(*) + g.penalty) as b_u
  from {train} t cross join grid g join {p}_bi i on i.idx = g.idx and i.movie_id = t.movie_id
       cross join {p}_mu m
  group by g.idx, g.penalty, t.user_id
)"""
        )
    if level >= 3:
        parts.append(
            f"""
{p}_bg as (
  select g.idx, t.genres, sum(t.rating - m.mu - i.b_i - u.b_u) / (count(*) + g.penalty) as b_g
  from {train} t cross join grid g join {p}_bi i on i.idx = g.idx and i.movie_id = t.movie_id
       join {p}_bu u on u.idx = g.idx and u.user_id = t.user_id cross join {p}_mu m
  group by g.idx, g.penalty, t.genres
)"""
        )
    terms = ["m.mu", "i.b_i", "u.b_u", "gg.b_g"][: level + 1]
    joins = [
        f"left join {p}_bi i on i.idx = g.idx and i.movie_id = s.movie_id",
        f"left join {p}_bu u on u.idx = g.idx and u.user_id = s.user_id",
        f"left join {p}_bg gg on gg.idx = g.idx and gg.genres is not distinct from s.genres",
    ][:level]
    parts.append(
        f"""
{p}_pred as (
  select g.idx, g.penalty, s.rating, {' + '.join(terms)} as pred
  from {test} s cross join grid g {' '.join(joins)} cross join {p}_mu m
),
{p}_sweep as (
  select idx, penalty, {SQL_RMSE} as rmse from {p}_pred group by idx, penalty
)"""
    )
    return ",".join(parts)


def sql_best(src: str) -> str:
    return f"(select idx, penalty, rmse from {src} where rmse is not null order by rmse, penalty limit 1)"


_SPLIT = with_ctes(split_jobs.TRAIN_TEST_CTES)


# --- effects --------------------------------------------------------------------


def _effect_job(spark, data_dir, key, penalty):
    rows = inputs.clean(spark, data_dir)
    return effect_table(rows, key, EFFECT_KEYS, penalty, workdir=work_dir(spark, "effects"))


def movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effect_job(spark, data_dir, "movie_id", 0.0)


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effect_job(spark, data_dir, "user_id", 0.0)


def genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effect_job(spark, data_dir, "genres", 0.0)


def movie_effect_reg(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effect_job(spark, data_dir, "movie_id", DEFAULT_PENALTY)


def user_effect_reg(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effect_job(spark, data_dir, "user_id", DEFAULT_PENALTY)


def genre_effect_reg(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effect_job(spark, data_dir, "genres", DEFAULT_PENALTY)


MOVIE_EFFECT_SQL = with_ctes(*CLEAN_SQL_CTES, sql_effects("clean", "0", "e")) + (
    "select movie_id, b_i as effect, n as n_rows from e_bi"
)
USER_EFFECT_SQL = with_ctes(*CLEAN_SQL_CTES, sql_effects("clean", "0", "e")) + (
    "select user_id, b_u as effect, n as n_rows from e_bu"
)
GENRE_EFFECT_SQL = with_ctes(*CLEAN_SQL_CTES, sql_effects("clean", "0", "e")) + (
    "select genres, b_g as effect, n as n_rows from e_bg"
)
MOVIE_EFFECT_REG_SQL = with_ctes(*CLEAN_SQL_CTES, sql_effects("clean", "4.2", "e")) + (
    "select movie_id, b_i as effect, n as n_rows from e_bi"
)
USER_EFFECT_REG_SQL = with_ctes(*CLEAN_SQL_CTES, sql_effects("clean", "4.2", "e")) + (
    "select user_id, b_u as effect, n as n_rows from e_bu"
)
GENRE_EFFECT_REG_SQL = with_ctes(*CLEAN_SQL_CTES, sql_effects("clean", "4.2", "e")) + (
    "select genres, b_g as effect, n as n_rows from e_bg"
)


# --- models 1-4 ---------------------------------------------------------------------


def _model(spark, data_dir, keys, name):
    training, testing = _split(spark, data_dir)
    return model_rmse(training, testing, keys, name, workdir=work_dir(spark, "model"))


def model_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir, (), MODEL_NAMES["naive"])


def model_single(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir, SINGLE, MODEL_NAMES["single"])


def model_double(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir, DOUBLE, MODEL_NAMES["double"])


def model_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir, TRIPLE, MODEL_NAMES["triple"])


def _model_sql(level: int, name: str) -> str:
    return (
        _SPLIT
        + ", "
        + sql_effects("training", "0", "e").strip()
        + f"\nselect '{name}' as model, {SQL_RMSE} as rmse from ({sql_predictions('testing', 'e', level)})"
    )


MODEL_NAIVE_SQL = _model_sql(0, MODEL_NAMES["naive"])
MODEL_SINGLE_SQL = _model_sql(1, MODEL_NAMES["single"])
MODEL_DOUBLE_SQL = _model_sql(2, MODEL_NAMES["double"])
MODEL_TRIPLE_SQL = _model_sql(3, MODEL_NAMES["triple"])


# --- sweeps and penalty choice ----------------------------------------------------


def _sweep(spark, data_dir, keys):
    training, testing = _split(spark, data_dir)
    return sweep(training, testing, penalty_values(), keys, workdir=work_dir(spark, "sweep"))


def sweep_single(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sweep(spark, data_dir, SINGLE)


def sweep_double(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sweep(spark, data_dir, DOUBLE)


def sweep_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sweep(spark, data_dir, TRIPLE)


def _sweep_sql(level: int) -> str:
    return (
        _SPLIT
        + ", "
        + SQL_GRID.strip()
        + ", "
        + sql_sweep("training", "testing", level, "s").strip()
        + "\nselect idx, penalty, rmse from s_sweep order by idx"
    )


SWEEP_SINGLE_SQL = _sweep_sql(1)
SWEEP_DOUBLE_SQL = _sweep_sql(2)
SWEEP_TRIPLE_SQL = _sweep_sql(3)


REG_BY_LEVEL = {1: MODEL_NAMES["reg_single"], 2: MODEL_NAMES["reg_double"], 3: MODEL_NAMES["reg_triple"]}
PLAIN_BY_LEVEL = {
    0: MODEL_NAMES["naive"],
    1: MODEL_NAMES["single"],
    2: MODEL_NAMES["double"],
    3: MODEL_NAMES["triple"],
}


def _name_of_level(names: dict[int, str]):
    return F.create_map(*[x for level, name in names.items() for x in (F.lit(level), F.lit(name))])[
        F.col("level")
    ]


def _three_sweeps(spark, data_dir) -> dict[str, DataFrame]:
    """The three regularized sweeps from one fit of all three effects."""
    training, testing = _split(spark, data_dir)
    levels = sweep_levels(
        training, testing, penalty_values(), TRIPLE, levels=(1, 2, 3), workdir=work_dir(spark, "sweep")
    )
    return {name: levels.filter(F.col("level") == lvl).drop("level") for lvl, name in REG_BY_LEVEL.items()}


def seven_models(training: DataFrame, testing: DataFrame, workdir: str | None = None) -> DataFrame:
    """(model, rmse) of models 1-7 from one fit and one pass over testing.

    The grid is penalty 0 followed by the 46 penalties: penalty 0 at each
    level is the unshrunk model with that many effects (level 0 = the mean
    alone), and the best positive penalty at levels 1-3 is the regularized
    model (least rmse, smallest penalty on ties).
    """
    grid = [0.0, *penalty_values()]
    levels = sweep_levels(training, testing, grid, TRIPLE, levels=(0, 1, 2, 3), workdir=workdir)
    return seven_models_from_levels(levels)


def seven_models_from_levels(levels: DataFrame) -> DataFrame:
    """Models 1-7 from a level sweep whose idx 1 is penalty 0."""
    plain = levels.filter(F.col("idx") == 1).select(
        _name_of_level(PLAIN_BY_LEVEL).alias("model"), "rmse"
    )
    regs = (
        levels.filter((F.col("idx") > 1) & (F.col("level") >= 1) & F.col("rmse").isNotNull())
        .groupBy("level")
        .agg(F.min(F.struct("rmse", "penalty", "idx")).alias("_b"))
        .select(_name_of_level(REG_BY_LEVEL).alias("model"), F.col("_b.rmse").alias("rmse"))
    )
    return plain.unionByName(regs)


def best_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen penalty of each regularized model: least rmse, then smallest penalty."""
    parts = [
        best_of(s).select(F.lit(name).alias("model"), "idx", "penalty", "rmse")
        for name, s in _three_sweeps(spark, data_dir).items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def three_sweeps_sql() -> str:
    return ", ".join(
        [
            SQL_GRID.strip(),
            sql_sweep("training", "testing", 1, "s1").strip(),
            sql_sweep("training", "testing", 2, "s2").strip(),
            sql_sweep("training", "testing", 3, "s3").strip(),
        ]
    )


BEST_PENALTY_SQL = _SPLIT + ", " + three_sweeps_sql() + f"""
select 'Regularized Single' as model, * from {sql_best('s1_sweep')}
union all select 'Regularized Double', * from {sql_best('s2_sweep')}
union all select 'Regularized Triple', * from {sql_best('s3_sweep')}
"""


def penalty_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 3 x 46 (penalty, rmse) points with each curve's minimum and choice."""
    parts = []
    for name, s in _three_sweeps(spark, data_dir).items():
        best = best_of(s).select(F.col("rmse").alias("min_rmse"), F.col("penalty").alias("best_penalty"))
        parts.append(
            s.crossJoin(F.broadcast(best)).select(
                F.lit(name).alias("model"), "idx", "penalty", "rmse", "min_rmse", "best_penalty"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


PENALTY_CURVE_SQL = _SPLIT + ", " + three_sweeps_sql() + "\n" + "\nunion all\n".join(
    f"select '{name}' as model, s.idx, s.penalty, s.rmse, b.rmse as min_rmse, b.penalty as best_penalty "
    f"from {src} s, {sql_best(src)} b"
    for name, src in [
        ("Regularized Single", "s1_sweep"),
        ("Regularized Double", "s2_sweep"),
        ("Regularized Triple", "s3_sweep"),
    ]
)


# --- final model -------------------------------------------------------------------


def _final(spark: SparkSession, data_dir: str, rows: DataFrame | None = None):
    folder = work_dir(spark, "final-model")
    sets = final_sets(rows if rows is not None else written_rows(spark, data_dir), folder)
    penalty = chosen_penalty(sets, f"{folder}/tuning")
    model = fit_effects(sets["model_set"], TRIPLE, penalty, workdir=f"{folder}/effects")
    return sets, penalty, model


def model_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on the whole model set with the chosen penalty; score the hold-out."""
    sets, penalty, model = _final(spark, data_dir)
    return model.rmse(sets["validation"]).select(
        F.lit(MODEL_NAMES["final"]).alias("model"),
        F.lit(penalty).alias("penalty"),
        "rmse",
        (F.col("rmse") < F.lit(TARGET_RMSE)).alias("meets_target"),
    )


_FINAL_SETS_CTE = f"""
model_set as (select * from clean where review_year <= {inputs.TRAIN_UNTIL_YEAR}),
validation as (
  select * from clean c where review_year >= {inputs.TEST_FROM_YEAR}
    and movie_id in (select movie_id from model_set) and user_id in (select user_id from model_set)
),
tune_train as (select * from model_set where review_year <= {FINAL_TRAIN_UNTIL}),
tune_test as (
  select * from model_set c where review_year = {FINAL_TUNE_YEAR}
    and movie_id in (select movie_id from tune_train) and user_id in (select user_id from tune_train)
    and exists (select 1 from tune_train t where t.genres is not distinct from c.genres)
)
"""

_FINAL = (
    with_ctes(*CLEAN_SQL_CTES, _FINAL_SETS_CTE, SQL_GRID, sql_sweep("tune_train", "tune_test", 3, "t"))
    + f", chosen as {sql_best('t_sweep')}, "
    + sql_effects("model_set", "(select penalty from chosen)", "f").strip()
    + "\n"
)

MODEL_FINAL_SQL = _FINAL + f"""
, r as (select {SQL_RMSE} as rmse from ({sql_predictions('validation', 'f', 3)}))
select 'Final Model' as model, (select penalty from chosen) as penalty, rmse,
       rmse < {TARGET_RMSE} as meets_target from r
"""


def final_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of the final model, written and read back."""
    sets, _, model = _final(spark, data_dir)
    preds = model.predict(sets["validation"]).select(
        "user_id", "movie_id", "genres", "rating", "prediction"
    )
    return materialize(spark, preds, work_dir(spark, "final-predictions"))


FINAL_PREDICTIONS_SQL = _FINAL + f"""
select user_id, movie_id, genres, rating, pred as prediction
from ({sql_predictions('validation', 'f', 3)})
"""


def final_predictions_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten hold-out predictions of the final model, ordered by user,
    film, genre (NULL last) and rating, numbered by ``Row``."""
    sets, _, model = _final(spark, data_dir)
    preds = model.predict(sets["validation"]).select(
        "user_id", "movie_id", "genres", "rating", "prediction"
    )
    order = [F.asc_nulls_last(c) for c in ("user_id", "movie_id", "genres", "rating")]
    return preview(preds, order, {c: c for c in preds.columns}, 10)


FINAL_PREDICTIONS_HEAD_SQL = _FINAL + f"""
, p as (
  select user_id, movie_id, genres, rating, pred as prediction
  from ({sql_predictions('validation', 'f', 3)})
),
h as (select * from p order by user_id, movie_id, genres, rating limit 10)
select cast(row_number() over (order by user_id, movie_id, genres, rating) as integer) as "Row",
       user_id, movie_id, genres, rating, prediction
from h
"""


def write_final_effects(spark: SparkSession, sets, penalty: float, model, out_dir: str) -> DataFrame:
    """Write mean, film, user and genre effects and the penalty; return them long."""
    n_train = sets["model_set"].agg(F.count(F.lit(1)).alias("n"))
    for key in TRIPLE:
        model.effects[key].write.mode("overwrite").parquet(f"{out_dir}/{KIND_OF_KEY[key]}")
    model.mu.crossJoin(n_train).select(
        "mu", F.col("n").alias("n_rows"), F.lit(float(penalty)).alias("penalty")
    ).write.mode("overwrite").parquet(f"{out_dir}/mean")
    return read_final_effects(spark, out_dir)


def read_final_effects(spark: SparkSession, out_dir: str) -> DataFrame:
    """(kind, key, value, n_rows) from the folder written by ``write_final_effects``."""
    mean = spark.read.parquet(f"{out_dir}/mean").select(
        F.lit("mean").alias("kind"),
        F.lit(None).cast("string").alias("key"),
        F.col("mu").alias("value"),
        "n_rows",
    )
    out = mean
    for key in TRIPLE:
        kind = KIND_OF_KEY[key]
        out = out.unionByName(
            spark.read.parquet(f"{out_dir}/{kind}").select(
                F.lit(kind).alias("kind"),
                F.col(key).cast("string").alias("key"),
                F.col("effect").alias("value"),
                "n_rows",
            )
        )
    return out


def final_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    sets, penalty, model = _final(spark, data_dir)
    return write_final_effects(spark, sets, penalty, model, work_dir(spark, "final-effects"))


FINAL_EFFECTS_SQL = _FINAL + """
select 'mean' as kind, cast(null as varchar) as key, mu as value, n as n_rows from f_mu
union all select 'movie', cast(movie_id as varchar), b_i, n from f_bi
union all select 'user', cast(user_id as varchar), b_u, n from f_bu
union all select 'genre', genres, b_g, n from f_bg
"""


def rmse_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model error per genre on the hold-out."""
    sets, _, model = _final(spark, data_dir)
    return (
        model.predict(sets["validation"])
        .groupBy("genres")
        .agg(F.count(F.lit(1)).alias("n_rows"), rmse("rating", "prediction").alias("rmse"))
    )


RMSE_BY_GENRE_SQL = _FINAL + f"""
select genres, count(*) as n_rows, {SQL_RMSE} as rmse
from ({sql_predictions('validation', 'f', 3)}) group by genres
"""


# --- leaderboard ---------------------------------------------------------------------


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight models with rmse rounded to 6 decimals and the target check."""
    analysis_rows = written_rows(spark, data_dir)
    training, testing = _split(spark, data_dir)
    sets, _, final = _final(spark, data_dir, analysis_rows)
    table = seven_models(training, testing, work_dir(spark, "leaderboard")).unionByName(
        final.rmse(sets["validation"]).select(F.lit(MODEL_NAMES["final"]).alias("model"), "rmse")
    )
    return board_of(table)


def board_of(table: DataFrame) -> DataFrame:
    """(model, rmse) rows as the leaderboard: position, model, rounded rmse, target check."""
    order = {name: i + 1 for i, name in enumerate(MODEL_NAMES.values())}
    position = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    rounded = F.round(F.col("rmse"), 6)
    return table.select(
        position[F.col("model")].cast("int").alias("position"),
        "model",
        rounded.alias("rmse"),
        (rounded < F.lit(TARGET_RMSE)).alias("meets_target"),
    ).orderBy("position")


def _leaderboard_sql() -> str:
    ctes = with_ctes(
        split_jobs.TRAIN_TEST_CTES,
        FILM_ROWS_CTE,
        CLEAN_CTE,
        _FINAL_SETS_CTE,
        SQL_GRID,
        sql_sweep("tune_train", "tune_test", 3, "t"),
        f"chosen as {sql_best('t_sweep')}",
        sql_effects("model_set", "(select penalty from chosen)", "f"),
        sql_effects("training", "0", "e"),
        sql_sweep("training", "testing", 1, "s1"),
        sql_sweep("training", "testing", 2, "s2"),
        sql_sweep("training", "testing", 3, "s3"),
    )
    models = "\nunion all\n".join(
        f"select {i + 1} as position, '{MODEL_NAMES[k]}' as model, "
        f"(select {SQL_RMSE} from ({sql_predictions('testing', 'e', lvl)})) as rmse"
        for i, (k, lvl) in enumerate([("naive", 0), ("single", 1), ("double", 2), ("triple", 3)])
    )
    regs = "\nunion all\n".join(
        f"select {i + 5}, '{MODEL_NAMES[k]}', (select rmse from {sql_best(src)})"
        for i, (k, src) in enumerate(
            [("reg_single", "s1_sweep"), ("reg_double", "s2_sweep"), ("reg_triple", "s3_sweep")]
        )
    )
    final = f"select 8, 'Final Model', (select {SQL_RMSE} from ({sql_predictions('validation', 'f', 3)}))"
    return ctes + f"""
, board as (
{models}
union all
{regs}
union all
{final}
)
select cast(position as integer) as position, model, round(rmse, 6) as rmse,
       round(rmse, 6) < {TARGET_RMSE} as meets_target
from board order by position
"""


LEADERBOARD_SQL = _leaderboard_sql()
