"""Integer cells: truncation toward zero, with junk and overflow told apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matricula.functions.text import clean_text

_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?$"
_INT_MIN, _INT_MAX = -2147483648, 2147483647


def _parts(c: Column | str) -> tuple[Column, Column, Column]:
    v = clean_text(c)
    is_number = v.rlike(_DECIMAL)
    whole = F.regexp_extract(v, r"^[+-]?[0-9]+", 0).try_cast("bigint")
    return v, is_number, whole


def nullable_int(c: Column | str) -> Column:
    """The cell as a 32-bit integer truncated toward zero; NULL when missing, junk or too large."""
    _, is_number, whole = _parts(c)
    return F.when(is_number & whole.between(_INT_MIN, _INT_MAX), whole.cast("int"))


def nullable_int_error(c: Column | str) -> Column:
    """NULL when the cell converts (or is missing), 'other' for junk, 'data' for overflow."""
    v, is_number, whole = _parts(c)
    return (
        F.when(v.isNull() | (v == F.lit("")), F.lit(None).cast("string"))
        .when(~is_number, F.lit("other"))
        .when(whole.isNull() | ~whole.between(_INT_MIN, _INT_MAX), F.lit("data"))
    )
