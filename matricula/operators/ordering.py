"""Global positions without funnelling the data through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from matricula.sinks.store import cut_lineage


def running_totals(df: DataFrame, order_cols: list[str], **sums: Column | str) -> DataFrame:
    """Add, for each ``name=column``, the sum of that column over all rows sorting before.

    ``order_cols`` must order the rows fully (rows equal in them should be equal in all that
    matters). The rows are range-partitioned by the order and written once, summed up inside
    each partition, and shifted by the totals of the partitions before it. Only those totals,
    one row per partition, are gathered in one task and broadcast.
    """
    inner = {f"_v{i}": F.coalesce(F.expr(c) if isinstance(c, str) else c, F.lit(0)) for i, c in enumerate(sums.values())}
    ranged = df.withColumns(inner).repartitionByRange(*order_cols)
    parted = cut_lineage(ranged.withColumn("_pid", F.spark_partition_id()), "totals")
    before = Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parted.groupBy("_pid").agg(*[F.sum(v).alias(v) for v in inner])
    offsets = offsets.select("_pid", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"{v}o") for v in inner])
    local = parted.withColumns({f"{v}s": F.coalesce(F.sum(v).over(before), F.lit(0)) for v in inner})
    out = local.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, *[(F.col(f"{v}s") + F.col(f"{v}o")).alias(n) for n, v in zip(sums, inner, strict=True)])


def dense_ranks(df: DataFrame, **orders: list[str]) -> DataFrame:
    """Add, for each ``name=columns``, 1 + the number of distinct values of these columns that
    sort before the row's.

    Each list must begin the longest one. The rows are range-partitioned by that and ranked in
    each partition; a partition's ranks are shifted by the number of distinct values in those
    before it, less one wherever a value goes on from one partition to the next. Only these
    numbers, one row per partition, are gathered in one task and broadcast.
    """
    ranged = df.repartitionByRange(*max(orders.values(), key=len)).withColumn("_pid", F.spark_partition_id())
    local = {f"_rank_{name}": F.dense_rank().over(Window.partitionBy("_pid").orderBy(*cols)) for name, cols in orders.items()}
    ranked = cut_lineage(ranged.withColumns(local), "ranked")
    ends = [f(c).alias(f"_{at}_{name}") for name, cols in orders.items() for at, f, c in (("n", F.max, f"_rank_{name}"), ("first", F.min, F.struct(*cols)), ("last", F.max, F.struct(*cols)))]
    parts, by_part = ranked.groupBy("_pid").agg(*ends), Window.orderBy("_pid")
    for name in orders:
        goes_on = F.coalesce((F.col(f"_first_{name}") == F.lag(f"_last_{name}").over(by_part)).cast("int"), F.lit(0))
        parts = parts.withColumn(f"_step_{name}", F.coalesce(F.lag(f"_n_{name}").over(by_part), F.lit(0)) - goes_on)
    shifts = parts.select("_pid", *[F.sum(f"_step_{name}").over(by_part).alias(f"_shift_{name}") for name in orders])
    out = ranked.join(F.broadcast(shifts), "_pid")
    return out.select(*df.columns, *[(F.col(f"_rank_{n}") + F.col(f"_shift_{n}")).cast("bigint").alias(n) for n in orders])
