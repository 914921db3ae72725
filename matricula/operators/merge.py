"""Upsert by primary key, the way a database ``MERGE`` of whole rows behaves.

New keys are inserted; for a key the source supplies, every supplied column is
overwritten, NULLs included; columns the load never supplies (``spec.kept``, e.g.
``description``) keep their stored value; nothing is deleted. The plan is one shuffle
of each side on the key: the source rows, then the stored rows the source does not touch
(``left_anti``), plus a lookup of the kept columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.spec import TableSpec


def upsert(target: DataFrame | None, source: DataFrame, spec: TableSpec) -> DataFrame:
    """The table after merging ``source`` rows into ``target`` by ``spec.pk``.

    ``target`` None stands for an empty table.
    """
    pk = spec.pk
    cols = spec.column_names
    kept = [c for c in spec.kept if c in cols]
    src = source.select(*cols)
    if target is None:
        return src
    if kept:
        stored_kept = target.select(pk, *[F.col(c).alias(f"_kept_{c}") for c in kept])
        src = src.drop(*kept).join(stored_kept, pk, "left")
        src = src.select(*[F.col(f"_kept_{c}").alias(c) if c in kept else F.col(c) for c in cols])
    untouched = target.select(*cols).join(source.select(pk), pk, "left_anti")
    return src.unionByName(untouched)


def changed_columns(left: DataFrame, right: DataFrame, pk: str, compare: list[str]) -> DataFrame:
    """Full comparison of two versions of a table by key.

    One row per key in either side: ``change`` is 'insert' (only in ``right``),
    'untouched' (only in ``left``), 'update' (some compared column differs, NULL against a
    value included) or 'same'; ``changed_columns`` lists the differing columns, sorted.
    """
    l = left.select(pk, *[F.col(c).alias(f"_l_{c}") for c in compare]).withColumn("_in_l", F.lit(True))
    r = right.select(pk, *[F.col(c).alias(f"_r_{c}") for c in compare]).withColumn("_in_r", F.lit(True))
    j = l.join(r, pk, "full_outer")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}")), F.lit(c)) for c in sorted(compare)])
    )
    both = F.col("_in_l").isNotNull() & F.col("_in_r").isNotNull()
    change = (
        F.when(F.col("_in_l").isNull(), F.lit("insert"))
        .when(F.col("_in_r").isNull(), F.lit("untouched"))
        .when(F.size(diffs) > 0, F.lit("update"))
        .otherwise(F.lit("same"))
    )
    return j.select(
        pk,
        change.alias("change"),
        F.when(both, diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
