"""Per-entity load results and the keep-first load shared by most target tables.

Every source row gets exactly one status per entity, so the statuses of an entity add
up to the rows it read:

1. ``skipped``   the key (or another required key) is missing after cleaning;
2. ``duplicate`` a later row for a key that an earlier row already supplies;
3. ``data``      a value longer than its column, or an integer out of range;
4. ``other``     a junk integer, or NULL in a NOT NULL column;
5. ``fk``        a foreign key without a parent among stored plus accepted keys;
6. ``unique``    a unique tuple held by a stored row with another key, or by an earlier
                 surviving row of the same load;
7. ``superseded`` (enrolments only) a later valid row carries the same key;
8. ``accepted``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.functions.text import over_limit_columns
from matricula.operators.checks import check_foreign_keys, check_not_null, first_holder, held_by_stored
from matricula.spec import REJECT_CLASSES, TableSpec

COUNT_SCHEMA = "status string, n bigint"


@dataclass
class EntityLoad:
    """What one load did to one target table.

    ``rows`` holds the source rows that reached the checks, with ``_status``,
    ``_columns`` (the columns behind a reject), ``src_file``, ``src_row``, the target
    columns and, for keep-first loads, ``_copies`` (source rows sharing the key);
    ``pre_counts`` holds (status, n) for rows settled before that (missing keys).
    """

    spec: TableSpec
    rows: DataFrame
    pre_counts: DataFrame

    @property
    def entity(self) -> str:
        return self.spec.name

    def accepted(self) -> DataFrame:
        """The accepted rows as target rows."""
        return self.rows.where(F.col("_status") == "accepted").select(*self.spec.column_names)

    def rejects(self) -> DataFrame:
        """Reject records: entity, key, error_class, columns, src_file, src_row."""
        return self.rows.where(F.col("_status").isin(list(REJECT_CLASSES))).select(
            F.lit(self.entity).alias("entity"),
            F.col(self.spec.pk).cast("string").alias("key"),
            F.col("_status").alias("error_class"),
            F.col("_columns").alias("columns"),
            F.col("src_file"),
            F.col("src_row").cast("bigint").alias("src_row"),
        )

    def counts(self) -> DataFrame:
        """(status, n) over every source row the entity read.

        Rows of a key beyond its first (``_copies`` - 1 per counted row) are duplicates.
        """
        checked = self.rows.groupBy(F.col("_status").alias("status")).agg(F.count(F.lit(1)).alias("n"))
        if "_copies" in self.rows.columns:
            dup = self.rows.agg(F.sum(F.col("_copies") - 1).alias("n")).select(F.lit("duplicate").alias("status"), "n")
            checked = checked.unionByName(dup)
        out = self.pre_counts.unionByName(checked).groupBy("status").agg(F.sum("n").cast("bigint").alias("n"))
        return out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))


def empty_counts(spark) -> DataFrame:
    return spark.createDataFrame([], COUNT_SCHEMA)


def keep_first_load(
    spec: TableSpec,
    rows: DataFrame,
    *,
    order: str = "_order",
    skip_after_dedup: Sequence[str] = (),
    int_errors: dict[str, Column] | None = None,
    not_null: Sequence[str] = (),
    fks: Sequence[tuple[str, DataFrame]] = (),
    stored: DataFrame | None = None,
) -> EntityLoad:
    """The keep-first load of one entity from projected source rows.

    ``rows`` carries the target columns (already cleaned), ``src_file``, ``src_row`` and
    the order column, a struct that begins with the row's place. Columns that it has too are
    taken from it, so that they aren't shuffled twice. Per key only the first row by order counts; its NULLs are never
    filled from later rows, and if it fails no later row replaces it.
    ``int_errors`` maps an integer target column to its conversion error ('data' for
    overflow, 'other' for junk). ``stored`` is the table before the load: a unique tuple
    it holds under another key blocks a row.
    """
    int_errors = int_errors or {}
    pk = spec.pk
    payload = [c for c in rows.columns if c not in (pk, order)]
    placed = set(rows.select(f"{order}.*").columns)
    err_cols = {f"_err_{c}": e for c, e in int_errors.items()}

    skipped = rows.where(F.col(pk).isNull()).agg(F.count(F.lit(1)).alias("n")).select(F.lit("skipped").alias("status"), "n")
    counted = (
        rows.where(F.col(pk).isNotNull())
        .groupBy(pk)
        .agg(
            F.min(F.struct(F.col(order).alias(order), *[F.col(c) for c in payload if c not in placed])).alias("_first"),
            F.count(F.lit(1)).alias("_copies"),
        )
        .select(pk, "_copies", *[F.col(f"_first.{order}.{c}" if c in placed else f"_first.{c}").alias(c) for c in [order, *payload]])
        .withColumns(err_cols)
    )

    skip_cond = F.lit(False)
    for c in skip_after_dedup:
        skip_cond = skip_cond | F.col(c).isNull()

    data = F.array_sort(
        F.array_union(
            over_limit_columns(spec.limits),
            F.array_compact(F.array(*[F.when(F.col(f"_err_{c}") == "data", F.lit(c)) for c in int_errors]))
            if int_errors
            else F.array().cast("array<string>"),
        )
    )
    other_parts = [F.when(F.col(f"_err_{c}") == "other", F.lit(c)) for c in int_errors]
    other = F.array_sort(
        F.array_union(
            F.array_compact(F.array(*other_parts)) if other_parts else F.array().cast("array<string>"),
            check_not_null(not_null) if not_null else F.array().cast("array<string>"),
        )
    )
    counted = counted.withColumn("_skip", skip_cond).withColumn("_data", data).withColumn("_other", other)
    counted = check_foreign_keys(counted, fks) if fks else counted.withColumn("_fk", F.array().cast("array<string>"))

    early = (
        F.when(F.col("_skip"), F.lit("skipped"))
        .when(F.size("_data") > 0, F.lit("data"))
        .when(F.size("_other") > 0, F.lit("other"))
        .when(F.size("_fk") > 0, F.lit("fk"))
    )
    counted = counted.withColumn("_early", early)
    if spec.unique:
        if stored is not None:
            counted = held_by_stored(counted, stored, pk, spec.unique)
        else:
            counted = counted.withColumn("_stored_holder", F.lit(None).cast("string"))
        survivor = F.col("_early").isNull() & F.col("_stored_holder").isNull()
        counted = first_holder(counted, spec.unique, order, survivor)
        unique = F.col("_stored_holder").isNotNull() | (F.col("_holds") == F.lit(False))
    else:
        unique = F.lit(False)

    status = F.coalesce(F.col("_early"), F.when(unique, F.lit("unique")), F.lit("accepted"))
    columns = (
        F.when(status == "data", F.col("_data"))
        .when(status == "other", F.col("_other"))
        .when(status == "fk", F.col("_fk"))
        .when(status == "unique", F.array_sort(F.array(*[F.lit(c) for c in spec.unique])))
        .otherwise(F.array().cast("array<string>"))
    )
    counted = counted.withColumn("_status", status).withColumn("_columns", columns)
    counted = counted.drop("_skip", "_data", "_other", "_fk", "_early", "_stored_holder", "_holds", *err_cols)
    return EntityLoad(spec, counted, skipped.withColumn("n", F.col("n").cast("bigint")))
