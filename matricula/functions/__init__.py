"""Column expressions that clean staged sheet cells. All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from matricula.functions.dates import DATE_FORMATS, date_format_class, parse_date_dayfirst
from matricula.functions.headers import alias_track_column, header_collisions, normalize_header
from matricula.functions.numbers import nullable_int, nullable_int_error
from matricula.functions.text import (
    MISSING_TOKENS,
    WHITESPACE,
    clean_text,
    is_missing_token,
    normalize_key,
    normalize_nulls,
    over_limit_columns,
)

__all__ = [
    "DATE_FORMATS",
    "MISSING_TOKENS",
    "WHITESPACE",
    "alias_track_column",
    "clean_text",
    "date_format_class",
    "header_collisions",
    "is_missing_token",
    "normalize_header",
    "normalize_key",
    "normalize_nulls",
    "nullable_int",
    "nullable_int_error",
    "over_limit_columns",
    "parse_date_dayfirst",
]
