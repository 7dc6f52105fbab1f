"""Join ratings to the catalog and turn them into analysis rows.

The analysis grain is one row per rating and genre: a film with three genres
contributes three rows, and every model is fitted at that grain.

Title parsing and the genre split depend only on the film, so they run on the
films table (thousands of rows) before the join, not once per rating.  The
join itself is a left equi-join on movie_id; the planner broadcasts the films
side when its measured size allows and otherwise shuffles, with adaptive skew
handling for the hot film that holds a large share of all ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import publishing_year, strip_title_year, utc_year
from cinerank.sources.tables import RATINGS_COLUMNS

JOINED_COLUMNS = ("user_id", "movie_id", "rating", "ts", "title", "genres")
CLEAN_COLUMNS = (
    "user_id",
    "movie_id",
    "rating",
    "title",
    "genres",
    "review_year",
    "publishing_year",
)


def ratings_with_movies(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Every rating row with its film's raw title and genres (NULL when unknown)."""
    return ratings.select(*RATINGS_COLUMNS).join(
        films.select("movie_id", "title", "genres"), "movie_id", "left"
    ).select(*JOINED_COLUMNS)


def clean_joined(joined: DataFrame, keep_order_columns: bool = False) -> DataFrame:
    """Analysis rows from joined rows (title and genres raw).

    review_year is the UTC year of ts; publishing_year comes from the title;
    the title loses a final ' (dddd)'; genres is split on '|' with one row per
    piece ('' gives one '' row, NULL gives one NULL row).  ``ts`` and the
    genre position are kept when ``keep_order_columns`` is set, for operators
    that need the row order of the data.
    """
    pieces = F.split(F.col("genres"), r"\|")
    out = joined.select(
        "user_id",
        "movie_id",
        "rating",
        "ts",
        strip_title_year("title").alias("title"),
        F.posexplode_outer(pieces).alias("genre_pos", "genres"),
        utc_year("ts").alias("review_year"),
        publishing_year("title").alias("publishing_year"),
    )
    cols = list(CLEAN_COLUMNS)
    if keep_order_columns:
        cols += ["ts", "genre_pos"]
    return out.select(*cols)


def film_rows(films: DataFrame) -> DataFrame:
    """Per film and genre piece: cleaned title, genre, position, publishing_year."""
    return films.select(
        "movie_id",
        strip_title_year("title").alias("title"),
        publishing_year("title").alias("publishing_year"),
        F.posexplode_outer(F.split(F.col("genres"), r"\|")).alias("genre_pos", "genres"),
    )


def clean_ratings(
    ratings: DataFrame, films: DataFrame, keep_order_columns: bool = False
) -> DataFrame:
    """Analysis rows straight from ratings and films.

    Equivalent to ``clean_joined(ratings_with_movies(...))`` but parses each
    film once: the films side is exploded to genre rows first, then joined.
    A rating of a film missing from the catalog keeps one row with NULL
    title, genres and publishing_year.
    """
    # The year is worked out once for each rating, not for each of its genres.
    dated = ratings.select(*RATINGS_COLUMNS, utc_year("ts").alias("review_year"))
    joined = dated.join(film_rows(films), "movie_id", "left")
    out = joined.select(
        "user_id",
        "movie_id",
        "rating",
        "title",
        "genres",
        "review_year",
        "publishing_year",
        "ts",
        "genre_pos",
    )
    cols = list(CLEAN_COLUMNS)
    if keep_order_columns:
        cols += ["ts", "genre_pos"]
    return out.select(*cols)
