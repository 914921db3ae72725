"""Text cells: missing-value tokens, white space and keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 cell values that spreadsheet readers treat as missing by default (the pandas
# read defaults). They are matched exactly, with case, before any trimming.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The 29 characters for which Python's str.isspace() holds: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# The zero-width space U+200B is not among them.
WHITESPACE: str = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when the cell equals one of the missing-value tokens (exact match)."""
    return _col(c).isin(list(tokens))


def normalize_nulls(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """A missing-value token becomes NULL; anything else, white space included, stays."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def clean_text(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Token to NULL, then Unicode white space stripped from both ends.

    Case, accents, inner spaces and Unicode form are kept; white space alone gives ''.
    """
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(
        F.btrim(c, F.lit(WHITESPACE))
    )


def normalize_key(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """A key cell cleaned as text; an empty result is a missing key (NULL)."""
    return F.nullif(clean_text(c, tokens), F.lit(""))


def over_limit_columns(limits: Mapping[str, int], cols: Mapping[str, Column] | None = None) -> Column:
    """Sorted array of the column names whose value is longer than its limit.

    Lengths count Unicode code points. ``cols`` maps a name to the expression to
    measure; by default the column of that name.
    """
    names = sorted(limits)
    parts = []
    for name in names:
        expr = cols[name] if cols and name in cols else F.col(name)
        parts.append(F.when(F.char_length(expr) > F.lit(limits[name]), F.lit(name)))
    return F.array_compact(F.array(*parts))
