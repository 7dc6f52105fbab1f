"""The whole rating-model job, restartable stage by stage.

Stages, each writing its tables under ``run_dir``:

1. ``films``        typed catalog
2. ``holdout``      ratings split into model_set / validation
                    (seeded, stratified, covered)
3. ``second``       cleaned model_set split into training / testing
4. ``sweeps``       one fit of all three effects scored at every level for
                    penalty 0 and the 46 penalties
5. ``models``       RMSE of models 1-7 read off the sweep table
6. ``final``        refit on the whole model set with the chosen penalty:
                    effect tables, hold-out predictions and their RMSE
7. ``leaderboard``  the eight models with rounded RMSE and target check

A stage is skipped when its output folder holds a committed table
(``_SUCCESS``), so a job stopped at any point resumes after the last
finished stage and never writes a table twice.  Every stage reads its
inputs from the written tables of earlier stages, which also keeps each
stage's plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.columns import rmse
from cinerank.operators.clean import clean_ratings
from cinerank.operators.effects import fit_effects
from cinerank.operators.sweep import best_of, penalty_values, sweep_levels
from cinerank.plans.model_jobs import (
    MODEL_NAMES,
    TRIPLE,
    board_of,
    seven_models_from_levels,
    tuned_penalty,
    write_final_effects,
)
from cinerank.plans.split_jobs import (
    MODEL_COLUMNS,
    model_set_rows,
    read_holdout_split,
    read_train_test_split,
    write_holdout_split,
    write_train_test_split,
)
from cinerank.session import work_dir
from cinerank.sources.catalog import ingest_movie_catalog
from cinerank.sources.tables import read_movie_lines, read_ratings, write_table


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def run_rating_model(spark: SparkSession, data_dir: str, run_dir: str, seed: int = 1) -> DataFrame:
    """Run (or resume) every stage under ``run_dir``; return the leaderboard.

    A folder started with other tables or another seed is refused.
    """
    settings = (data_dir, seed)
    settings_path = f"{run_dir}/settings"
    if not committed(spark, settings_path):
        write_table(spark.createDataFrame([settings], "data_dir string, seed long"), settings_path)
    started = tuple(spark.read.parquet(settings_path).first())
    if started != settings:
        raise ValueError(f"{run_dir} was started with {started}, not {settings}")

    films_path = f"{run_dir}/films"
    if not committed(spark, films_path):
        write_table(ingest_movie_catalog(read_movie_lines(spark, data_dir)), films_path)
    films = spark.read.parquet(films_path)

    holdout_dir = f"{run_dir}/holdout"
    if not committed(spark, f"{holdout_dir}/checked"):
        write_holdout_split(spark, read_ratings(spark, data_dir), holdout_dir, seed=seed)
    split = read_holdout_split(spark, holdout_dir)
    model_set = model_set_rows(split, films)
    validation = clean_ratings(split.filter("split = 'validation'"), films)

    second_dir = f"{run_dir}/second"
    if not committed(spark, f"{second_dir}/testing"):
        write_train_test_split(spark, model_set.select(*MODEL_COLUMNS), second_dir, seed=seed)
    second = read_train_test_split(spark, second_dir)
    training = second.filter("split = 'training'").drop("split")
    testing = second.filter("split = 'testing'").drop("split")

    sweeps_path = f"{run_dir}/sweeps"
    if not committed(spark, sweeps_path):
        grid = [0.0, *penalty_values()]
        levels = sweep_levels(
            training, testing, grid, TRIPLE, levels=(0, 1, 2, 3), workdir=f"{run_dir}/sweep_effects"
        )
        write_table(levels, sweeps_path)
    sweeps = spark.read.parquet(sweeps_path)

    models_path = f"{run_dir}/models"
    if not committed(spark, models_path):
        write_table(seven_models_from_levels(sweeps), models_path)

    final_path = f"{run_dir}/final"
    if not committed(spark, final_path):
        triple = sweeps.filter((F.col("level") == 3) & (F.col("idx") > 1))
        best = best_of(triple.select("idx", "penalty", "rmse"))
        penalty = tuned_penalty(best)
        model = fit_effects(model_set, TRIPLE, penalty, workdir=f"{run_dir}/final_fit")
        write_final_effects(spark, {"model_set": model_set}, penalty, model, f"{run_dir}/final_effects")
        preds = model.predict(validation).select("user_id", "movie_id", "genres", "rating", "prediction")
        write_table(preds, f"{run_dir}/final_predictions")
        scored = spark.read.parquet(f"{run_dir}/final_predictions")
        write_table(
            scored.agg(rmse("rating", "prediction").alias("rmse")).select(
                F.lit(MODEL_NAMES["final"]).alias("model"), F.lit(penalty).alias("penalty"), "rmse"
            ),
            final_path,
        )

    board_path = f"{run_dir}/leaderboard"
    if not committed(spark, board_path):
        rows = spark.read.parquet(models_path).unionByName(
            spark.read.parquet(final_path).select("model", "rmse")
        )
        write_table(board_of(rows), board_path)
    return spark.read.parquet(board_path).orderBy("position")


def rating_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job in a fresh run folder; returns the leaderboard."""
    return run_rating_model(spark, data_dir, work_dir(spark, "rating-model-run"))
