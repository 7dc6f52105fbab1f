"""Column-expression builders (years, titles, number parsing, RMSE)."""

from cinerank.functions.columns import (
    is_half_star,
    null_safe_key,
    on_star_grid,
    parse_number,
    parse_whole,
    publishing_year,
    rmse,
    strip_title_year,
    utc_date,
    utc_year,
)

__all__ = [
    "is_half_star",
    "null_safe_key",
    "on_star_grid",
    "parse_number",
    "parse_whole",
    "publishing_year",
    "rmse",
    "strip_title_year",
    "utc_date",
    "utc_year",
]
