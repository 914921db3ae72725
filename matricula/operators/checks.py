"""Constraint checks as DataFrame operators.

Parquet tables enforce no key, NOT NULL, unique or foreign-key constraint, so every
check the target database would make is computed from the data, and each failing row
is labelled with the columns that caused it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.functions.text import over_limit_columns
from matricula.operators.dedup import tag_extreme


def check_max_length(limits: Mapping[str, int]) -> Column:
    """Sorted names of the columns longer than their limit (code points)."""
    return over_limit_columns(limits)


def check_not_null(columns: Sequence[str]) -> Column:
    """Sorted names of the NOT NULL columns that hold NULL."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in sorted(columns)]))


def check_foreign_keys(df: DataFrame, fks: Sequence[tuple[str, DataFrame]], out: str = "_fk") -> DataFrame:
    """Add ``out``: sorted FK columns whose non-NULL value has no parent key.

    ``fks`` pairs a column with a one-column DataFrame of parent keys. Each is a left
    join to the distinct parent keys; Spark's adaptive execution broadcasts the parent
    side when its measured size is small and sort-merges otherwise.
    """
    flags = []
    for i, (col, parents) in enumerate(fks):
        pk, has = f"_parent_key_{i}", f"_has_parent_{i}"
        keys = parents.select(F.col(parents.columns[0]).alias(pk)).where(F.col(pk).isNotNull()).distinct()
        keys = keys.withColumn(has, F.lit(True))
        df = df.join(keys, F.col(col) == F.col(pk), "left").drop(pk)
        flags.append((col, has))
    missing = [F.when(F.col(c).isNotNull() & F.col(h).isNull(), F.lit(c)) for c, h in sorted(flags)]
    df = df.withColumn(out, F.array_compact(F.array(*missing)) if missing else F.array().cast("array<string>"))
    return df.drop(*[h for _, h in flags])


def held_by_stored(df: DataFrame, stored: DataFrame, pk: str, tuple_cols: Sequence[str], out: str = "_stored_holder") -> DataFrame:
    """Add ``out``: the stored row's key when a stored row with another key holds the tuple (the
    smallest such key, should several hold it)."""
    cond = F.lit(True)
    for c in tuple_cols:
        cond = cond & F.col(c).isNotNull()
    held = stored.where(cond).groupBy(*[F.col(c).alias(f"_st_{c}") for c in tuple_cols]).agg(F.min(pk).alias("_st_pk"), F.max(pk).alias("_st_last"))
    on = [F.col(c) == F.col(f"_st_{c}") for c in tuple_cols]
    joined = df.join(held, on, "left")
    joined = joined.withColumn(out, F.when(F.col("_st_pk") != F.col(pk), F.col("_st_pk")).when(F.col("_st_last") != F.col(pk), F.col("_st_last")))
    return joined.drop("_st_pk", "_st_last", *[f"_st_{c}" for c in tuple_cols])


def first_holder(df: DataFrame, tuple_cols: Sequence[str], order: str, survivor: Column, out: str = "_holds") -> DataFrame:
    """Add ``out``: among survivor rows with a complete tuple, whether the row is the first
    by ``order`` to hold it (NULL for rows that take no part; a NULL never collides)."""
    return tag_extreme(df, list(tuple_cols), order, out, agg=F.min, where=survivor)
