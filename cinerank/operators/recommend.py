"""The best unrated films of each user, from one order of films that holds for everybody.

Under the effect model, score(user, film) = mu + b_film + g_film + b_user: the
user term is the same for all films of a user, so everybody's films follow one
global ranking.  A user's best k unrated films are therefore the first k ranks
that are missing from the list of ranks they rated.  That list is no longer
than the catalog, the missing ranks are read off it row by row, and no
user-by-film product is formed; only the chosen ranks are looked up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.effects import EffectModel, lookup
from cinerank.operators.window import dense_positions
from cinerank.sources.tables import materialize

#: Scores that agree to so many digits are ties.
SCORE_DIGITS = 9
#: A ranking of up to this many films takes less than 100 MB and is sent to every executor.
BROADCAST_FILMS = 2_000_000


def film_scores(model: EffectModel, rows: DataFrame) -> DataFrame:
    """movie_id, s = mu + b_film + average b_genre over the film's distinct genres, to nine digits."""
    film_genres = rows.select("movie_id", "genres").distinct()
    with_g = lookup(film_genres, model.effects["genres"], "genres", "effect", "_bg")
    g_avg = with_g.groupBy("movie_id").agg(F.avg("_bg").alias("_g"))
    films = model.effects["movie_id"].select("movie_id", F.col("effect").alias("_bi"))
    return (
        films.join(g_avg, "movie_id", "left")
        .crossJoin(F.broadcast(model.mu.select("mu")))
        .select("movie_id", F.round(F.col("mu") + F.col("_bi") + F.col("_g"), SCORE_DIGITS).alias("s"))
    )


def first_unrated(scores: DataFrame, rated: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """user_id, rank 1..k, movie_id and s: for every user of `rated` the films with the greatest s that they have not rated.

    `scores` has one row (movie_id, s) for each film on offer, `rated` the
    pairs (user_id, movie_id), which may repeat.  Ties go to the smaller
    movie_id, and a film without s comes last.  A user gets fewer rows where
    fewer films are left.  `folder` takes the ranking.
    """
    order = [F.desc_nulls_last("s"), F.asc("movie_id")]
    ranked = materialize(scores.sparkSession, dense_positions(scores.select("movie_id", "s"), order, "place"), f"{folder}/ranking")
    n_films = ranked.count()
    places = F.broadcast(ranked) if n_films <= BROADCAST_FILMS else ranked
    # Left join: whoever rated nothing that is on offer still gets a list.
    own = rated.join(places.drop("s"), "movie_id", "left").groupBy("user_id").agg(F.collect_set("place").alias("rated"))
    upto = F.least(F.lit(n_films), F.size("rated") + k).cast("long")
    among = F.when(upto > 0, F.sequence(F.lit(0).cast("long"), upto - 1)).otherwise(F.array().cast("array<bigint>"))
    free = F.slice(F.array_except(among, "rated"), 1, k)
    return own.select("user_id", F.posexplode(free).alias("_k", "place")).join(places, "place").select(
        "user_id", (F.col("_k") + 1).alias("rank"), "movie_id", "s"
    )


def top_unrated(model: EffectModel, rows: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """user_id, rank 1..k, movie_id, score for every user of ``rows``, by score and then by movie_id."""
    best = first_unrated(film_scores(model, rows), rows.select("user_id", "movie_id"), folder, k)
    users = model.effects["user_id"].select("user_id", F.col("effect").alias("_bu"))
    return best.join(users, "user_id", "left").select("user_id", "rank", "movie_id", (F.col("s") + F.col("_bu")).alias("score"))
