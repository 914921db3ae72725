"""Header rows of workbooks: normalized names, the track alias and collisions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRACK_ALIAS = "id_parcours_caractere"
TRACK_COLUMN = "id_parcours"


def normalize_header(c: Column | str) -> Column:
    """Lower case, each U+0020 space turned into '_' one for one; nothing else changes."""
    c = F.col(c) if isinstance(c, str) else c
    return F.replace(F.lower(c), F.lit(" "), F.lit("_"))


def normalize_header_list(headers: Column | str) -> Column:
    """normalize_header applied to every entry of an array of headers."""
    headers = F.col(headers) if isinstance(headers, str) else headers
    return F.transform(headers, normalize_header)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alias_track_column(names: Column | str) -> Column:
    """Rename the track alias to the plain track name; the alias wins when both exist."""
    names = _col(names)
    both = F.array_contains(names, TRACK_ALIAS) & F.array_contains(names, TRACK_COLUMN)
    kept = F.when(both, F.filter(names, lambda x: x != F.lit(TRACK_COLUMN))).otherwise(names)
    return F.transform(kept, lambda x: F.when(x == F.lit(TRACK_ALIAS), F.lit(TRACK_COLUMN)).otherwise(x))


def track_source(names: Column | str) -> Column:
    """Which normalized header supplies the track key, or NULL when neither exists."""
    names = _col(names)
    return (
        F.when(F.array_contains(names, TRACK_ALIAS), F.lit(TRACK_ALIAS))
        .when(F.array_contains(names, TRACK_COLUMN), F.lit(TRACK_COLUMN))
    )


def header_collisions(names: Column | str) -> Column:
    """Sorted distinct names that occur more than once in the list."""
    names = _col(names)
    repeated = F.filter(names, lambda x: F.size(F.filter(names, lambda y: y == x)) > 1)
    return F.array_sort(F.array_distinct(repeated))


def conform_frame(df, required, optional):
    """``df`` with every optional column it lacks added as NULL text.

    Raises ``ValueError`` naming the missing required columns, or the names that occur
    twice, before any work is planned.
    """
    names = list(df.columns)
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"colliding column names: {repeated}")
    missing = sorted(c for c in required if c not in names)
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    absent = [c for c in optional if c not in names]
    return df.withColumns({c: F.lit(None).cast("string") for c in absent}) if absent else df
