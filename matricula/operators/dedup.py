"""Keep-first and keep-last deduplication by an explicit order.

Both are aggregations (``min``/``max`` of a struct led by the order), not windows: the
partial aggregation before the shuffle collapses a hot key to one row per task, so a key
holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: str, order: Column, agg) -> DataFrame:
    cols = [c for c in df.columns if c != key]
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(agg(F.struct(order.alias("__order"), *[F.col(c) for c in cols])).alias("_row"))
    )
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def keep_first(df: DataFrame, key: str, order: Column) -> DataFrame:
    """The whole first row per non-NULL key; its NULLs are never filled from later rows."""
    return _pick(df, key, order, F.min)


def keep_last(df: DataFrame, key: str, order: Column) -> DataFrame:
    """The whole last row per non-NULL key."""
    return _pick(df, key, order, F.max)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of one column."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def tag_extreme(df: DataFrame, keys: list[str], order: str, name: str, agg=F.min, where: Column | None = None) -> DataFrame:
    """Add boolean ``name``: whether the row's ``order`` is the min (or max) of its key group.

    Only rows with all keys non-NULL (and ``where`` true) take part; the others get NULL.
    The group extreme is a partial aggregation joined back on the key. Rows that take no
    part join on a salted key that matches nothing, so NULL keys spread over all
    partitions instead of meeting in one; a hot key is split by adaptive skew-join
    handling, since its other side is a single row.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    if where is not None:
        cond = cond & where
    cond = F.coalesce(cond, F.lit(False))
    salt = F.concat(F.lit("\u0000"), F.xxhash64(F.col(order)).cast("string"))
    join_keys = {
        f"_tj{i}": (F.when(cond, F.col(k).cast("string")).otherwise(salt) if i == 0 else F.when(cond, F.col(k)))
        for i, k in enumerate(keys)
    }
    marked = df.withColumns(join_keys).withColumn("_part", cond)
    ext = (
        df.where(cond)
        .groupBy(*[(F.col(k).cast("string") if i == 0 else F.col(k)).alias(f"_tk{i}") for i, k in enumerate(keys)])
        .agg(agg(order).alias("_ext"))
    )
    on = [F.col(f"_tj{i}") == F.col(f"_tk{i}") for i in range(len(keys))]
    tagged = marked.join(ext, on, "left")
    tagged = tagged.withColumn(name, F.when(F.col("_part"), F.col(order) == F.col("_ext")))
    return tagged.drop("_part", "_ext", *join_keys, *[f"_tk{i}" for i in range(len(keys))])
