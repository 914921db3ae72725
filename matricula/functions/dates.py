"""Day-first date parsing from a fixed list of formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matricula.functions.text import clean_text

# Accepted date layouts, tried in this order: (name, shape the cleaned cell must have,
# Spark pattern that reads it). Day and month take one or two digits, the year four.
DATE_FORMATS: tuple[tuple[str, str, str], ...] = (
    ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    ("d/M/yyyy H:mm", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$", "d/M/yyyy H:mm"),
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    ("yyyy-MM-dd HH:mm:ss", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-M-d HH:mm:ss"),
)


def _parse_with(v: Column, shape: str, pattern: str) -> Column:
    return F.when(v.rlike(shape), F.try_to_date(v, pattern))


def parse_date_dayfirst(c: Column | str, formats: tuple[tuple[str, str, str], ...] = DATE_FORMATS) -> Column:
    """The cell's date read day-first, time dropped; NULL when no format reads a real date."""
    v = clean_text(c)
    return F.coalesce(*[_parse_with(v, shape, pattern) for _, shape, pattern in formats])


def date_format_class(c: Column | str, formats: tuple[tuple[str, str, str], ...] = DATE_FORMATS) -> Column:
    """'missing', the name of the first format that reads the cell, or 'unparseable'."""
    v = clean_text(c)
    expr = F.when(v.isNull() | (v == F.lit("")), F.lit("missing"))
    for name, shape, pattern in formats:
        expr = expr.when(_parse_with(v, shape, pattern).isNotNull(), F.lit(name))
    return expr.otherwise(F.lit("unparseable"))
