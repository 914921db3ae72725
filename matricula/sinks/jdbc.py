"""Delivering the loaded tables to a relational database over JDBC.

Spark's JDBC writer appends or overwrites but cannot upsert, so delivery is planned as
DataFrames: per table, parents first, the rows whose key the database lacks are
appended, and the rows whose stored values differ go to a staging table that one
``UPDATE`` statement applies. Only the key column of the target is read to find new
keys, and only changed rows are ever sent twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.spec import LOAD_ORDER, TABLES


def delivery_plan(tables: dict[str, DataFrame | None], current: dict[str, DataFrame | None]) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per table (in load order): (rows to insert, rows to update) against ``current``."""
    plan = {}
    for name in LOAD_ORDER:
        df = tables.get(name)
        if df is None:
            continue
        spec = TABLES[name]
        cols = spec.column_names
        df = df.select(*cols)
        target = current.get(name)
        if target is None:
            plan[name] = (df, df.limit(0))
            continue
        target = target.select(*[F.col(c).alias(f"_t_{c}") if c != spec.pk else F.col(c) for c in cols])
        inserts = df.join(target.select(spec.pk), spec.pk, "left_anti")
        same = F.lit(True)
        for c in cols:
            if c != spec.pk and c not in spec.kept:
                same = same & F.col(c).eqNullSafe(F.col(f"_t_{c}"))
        updates = df.join(target, spec.pk).where(~same).select(*cols)
        plan[name] = (inserts, updates)
    return plan


def plan_summary(spark: SparkSession, plan: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """One row per table: its delivery order, rows to insert and rows to update."""
    out = None
    for order, (name, (ins, upd)) in enumerate(plan.items(), start=1):
        part = (
            ins.agg(F.count(F.lit(1)).alias("rows_to_insert"), F.lit(1).alias("_k"))
            .join(upd.agg(F.count(F.lit(1)).alias("rows_to_update"), F.lit(1).alias("_k")), "_k")
            .select(
                F.lit(name).alias("table_name"),
                F.lit(order).alias("delivery_order"),
                F.col("rows_to_insert").cast("bigint"),
                F.col("rows_to_update").cast("bigint"),
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


def _execute(spark: SparkSession, url: str, properties: dict, statement: str) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.createStatement().executeUpdate(statement)
    finally:
        conn.close()


def deliver(spark: SparkSession, tables: dict[str, DataFrame | None], url: str, properties: dict, batchsize: int = 10000) -> None:
    """Upsert the tables into existing database tables of the same names, parents first."""
    current = {}
    for name in LOAD_ORDER:
        if tables.get(name) is not None:
            current[name] = spark.read.jdbc(url, name, properties=properties)
    for name, (inserts, updates) in delivery_plan(tables, current).items():
        spec = TABLES[name]
        inserts.write.option("batchsize", batchsize).jdbc(url, name, mode="append", properties=properties)
        staging = f"{name}_staging"
        updates.write.option("batchsize", batchsize).option("truncate", "true").jdbc(
            url, staging, mode="overwrite", properties=properties
        )
        sets = ", ".join(
            f"{c} = (SELECT s.{c} FROM {staging} s WHERE s.{spec.pk} = {name}.{spec.pk})"
            for c in spec.column_names
            if c != spec.pk and c not in spec.kept
        )
        _execute(spark, url, properties, f"UPDATE {name} SET {sets} WHERE {spec.pk} IN (SELECT {spec.pk} FROM {staging})")
