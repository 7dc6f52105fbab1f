"""Film catalog: raw '::'-delimited lines into a typed films table.

A catalog line is ``movieId::title::genres``.  The split is a fixed
three-field split: everything after the second separator, further '::'
included, belongs to genres, and a missing third field gives ''.  Titles may
hold quotes and commas, so the line is never read as CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import parse_whole, publishing_year, strip_title_year

NO_GENRES = "(no genres listed)"


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Split every catalog line; keep line_no and flags describing its shape.

    Output columns: line_no, line, movie_id (NULL when rejected), title,
    genres, has_cr, has_genres_field, accepted.
    """
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    parts = F.split(body, "::", 3)
    return (
        lines.select("line_no", "line", parts.alias("_parts"))
        .select(
            "line_no",
            "line",
            F.when(F.size("_parts") >= 2, parse_whole(F.col("_parts")[0])).alias(
                "movie_id"
            ),
            F.get("_parts", 1).alias("title"),
            F.coalesce(F.get("_parts", 2), F.lit("")).alias("genres"),
            F.col("line").endswith("\r").alias("has_cr"),
            (F.size("_parts") >= 3).alias("has_genres_field"),
        )
        .withColumn("accepted", F.col("movie_id").isNotNull())
    )


def keep_first_line_per_film(parsed: DataFrame) -> DataFrame:
    """One row per film id: the accepted line with the smallest line_no.

    A plain aggregate (min over a struct led by line_no) rather than a
    window, so repeated lines of one hot id are combined map-side.
    """
    first = F.min(F.struct("line_no", "title", "genres")).alias("_first")
    return (
        parsed.filter("accepted")
        .groupBy("movie_id")
        .agg(first)
        .select(
            "movie_id",
            F.col("_first.line_no").alias("line_no"),
            F.col("_first.title").alias("title"),
            F.col("_first.genres").alias("genres"),
        )
    )


def ingest_movie_catalog(lines: DataFrame) -> DataFrame:
    """Typed films table: movie_id, title, genres (pipe-joined text)."""
    return keep_first_line_per_film(parse_catalog_lines(lines)).select(
        "movie_id", "title", "genres"
    )


def film_titles(films: DataFrame) -> DataFrame:
    """Per film: raw_title, display title without the year, publishing_year."""
    return films.select(
        "movie_id",
        F.col("title").alias("raw_title"),
        strip_title_year("title").alias("title"),
        publishing_year("title").alias("publishing_year"),
    )


def film_genres(films: DataFrame) -> DataFrame:
    """One row per film and genre piece: movie_id, position (1-based), genre."""
    return films.select(
        "movie_id", F.posexplode_outer(F.split("genres", r"\|")).alias("pos", "genre")
    ).select("movie_id", (F.col("pos") + 1).cast("int").alias("position"), "genre")


def catalog_quality_report(lines: DataFrame) -> DataFrame:
    """Count of catalog lines per defect kind, every kind listed (0 if none).

    One pass over the parsed lines: the rejected and repeated counts use all
    lines, the shape counts use the kept line of each film.
    """
    parsed = parse_catalog_lines(lines)
    firsts = keep_first_line_per_film(parsed).select(
        "movie_id", F.col("line_no").alias("_first_no")
    )
    flagged = parsed.join(firsts, "movie_id", "left").withColumn(
        "kept", F.col("accepted") & (F.col("line_no") == F.col("_first_no"))
    )
    kept = F.col("kept")
    title_year = publishing_year("title")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if(F.col("accepted") & ~kept).alias("repeated"),
        F.count_if(kept & F.col("has_cr")).alias("carriage_return"),
        F.count_if(kept & ~F.col("has_genres_field")).alias("missing_genres"),
        F.count_if(kept & F.col("genres").contains("::")).alias("extra_separator"),
        F.count_if(kept & (F.col("genres") == NO_GENRES)).alias("no_genres_listed"),
        F.count_if(kept & title_year.isNull()).alias("year_not_numeric"),
        F.count_if(kept & (strip_title_year("title") == F.col("title"))).alias(
            "year_not_stripped"
        ),
    )
    issues = [
        "total",
        "rejected",
        "repeated",
        "carriage_return",
        "missing_genres",
        "extra_separator",
        "no_genres_listed",
        "year_not_numeric",
        "year_not_stripped",
    ]
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("issue"), F.col(name).alias("n_lines"))
                for name in issues
            ]
        )
    ).alias("_row")
    return counts.select(stacked).select("_row.issue", "_row.n_lines")
