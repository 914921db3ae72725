"""Reading through foreign keys: child to parent chains and parent to child lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def lookup_parent(child: DataFrame, parent: DataFrame, fk: str, pk: str, columns: Sequence[str]) -> DataFrame:
    """``child`` with the parent's ``columns`` added by a left join on ``fk = pk``.

    A NULL or dangling key gives NULL columns.
    """
    p = parent.select(F.col(pk).alias(fk), *columns)
    return child.join(p, fk, "left")


def collect_children(parent: DataFrame, child: DataFrame, pk: str, fk: str, value: str, out: str) -> DataFrame:
    """``parent`` with ``out``: the sorted distinct ``value`` of its children, [] when none."""
    lists = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias(pk)).agg(
        F.array_sort(F.collect_set(value)).alias(out)
    )
    return parent.join(lists, pk, "left").withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>")))
