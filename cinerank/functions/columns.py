"""Column-expression builders used across the jobs.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number without sign (ids, epoch seconds).
DIGITS_PATTERN = r"^[0-9]+\z"
# A title that ends in a blank and a four-digit year in parentheses.
TITLE_YEAR_SUFFIX = r" \([0-9]{4}\)\z"

SECONDS_PER_DAY = 86400


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date in UTC of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(as_col(ts) / SECONDS_PER_DAY).cast("int"))


def utc_year(ts: str | Column) -> Column:
    """Calendar year in UTC of epoch seconds."""
    return F.year(utc_date(ts))


def parse_number(text: str | Column) -> Column:
    """Text read as a double after trimming blanks; NULL unless it is a plain number."""
    t = F.trim(as_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_whole(text: str | Column) -> Column:
    """Text read as a bigint; NULL unless it is all digits and fits."""
    t = as_col(text)
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint"))


def publishing_year(title: str | Column) -> Column:
    """Year of publication read from a title.

    Takes the text after the last '(' (the whole title when there is none),
    removes one trailing ')', and reads the rest as a number ignoring blanks
    around it; NULL when that is not a number.
    """
    tail = F.substring_index(as_col(title), "(", -1)
    tail = F.regexp_replace(tail, r"\)\z", "")
    return parse_number(tail)


def strip_title_year(title: str | Column) -> Column:
    """Title with a final ' (dddd)' removed; other titles unchanged."""
    return F.regexp_replace(as_col(title), TITLE_YEAR_SUFFIX, "")


def is_half_star(rating: str | Column) -> Column:
    """True when a rating is not a whole number of stars."""
    r = as_col(rating)
    return r != F.floor(r)


def on_star_grid(rating: str | Column, low: float = 0.5, high: float = 5.0) -> Column:
    """True when a rating is a multiple of 0.5 within [low, high]."""
    r = as_col(rating)
    return (r >= F.lit(low)) & (r <= F.lit(high)) & (F.floor(r * 2) == r * 2)


def rmse(truth: str | Column, prediction: str | Column) -> Column:
    """Aggregate: root mean squared error, NULL if any prediction is NULL.

    Spark's ``avg`` skips NULLs; a model that cannot predict a row must not
    look better for it, so the result is NULL unless every row has an error.
    """
    err = as_col(truth) - as_col(prediction)
    return F.when(F.count(F.lit(1)) == F.count(err), F.sqrt(F.avg(err * err)))


def null_safe_key(c: str | Column) -> Column:
    """Text form of a nullable string that keeps NULL apart from every value."""
    x = as_col(c)
    return F.when(x.isNull(), F.lit("N")).otherwise(F.concat(F.lit("S"), x))
