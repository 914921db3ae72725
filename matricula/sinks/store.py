"""Materializing results: checkpoints for intermediates, Parquet folders for tables.

A load calls ``materialize(name, df)`` when a result is final, and ``materialize.merge`` when rows go into
a table. ``Checkpointer`` keeps results in the session's checkpoint folder. ``TableWriter`` writes
tables to the folder of a new run. A run leaves earlier versions intact and shares with them all files
that it doesn't change.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.operators.merge import upsert
from matricula.session import new_run_dir
from matricula.spec import TableSpec

#: Files of a table below this size are merged into larger ones once there are ``MANY`` of them.
SMALL_BYTES, MANY = 32 << 20, 16


class Checkpointer:
    """Cut lineage by writing each intermediate result as Parquet to a fresh folder in
    the shared checkpoint folder and continuing from the written copy.

    One job per result (a reliable ``checkpoint()`` of an unpersisted DataFrame runs
    its plan twice), and later reads get Parquet's column pruning and filter pushdown.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_run_dir(spark, "intermediate")
        self.count = 0

    def __call__(self, name: str, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count:03d}-{name.strip('_')}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def merge(self, stored: DataFrame | None, source: DataFrame, spec: TableSpec) -> DataFrame:
        """The table after the upsert of ``source``. In an empty table these rows are all there is, and
        they aren't written again."""
        table = upsert(stored, source, spec)
        return table if stored is None else self(spec.name, table)


class TableWriter:
    """Write each table to ``<out_dir>/<name>`` and continue from the written copy. Names that
    begin with ``_`` are intermediate results; they go to the work folder, not to the run's.

    ``earlier`` has the paths (files or folders) of each table's present version. ``paths`` then has
    those of the versions written here.
    """

    def __init__(self, spark: SparkSession, out_dir: str, earlier: dict[str, list[str]] | None = None):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.earlier = earlier or {}
        self.paths: dict[str, list[str]] = {}

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def __call__(self, name: str, df: DataFrame) -> DataFrame:
        if name.startswith("_"):
            return cut_lineage(df, name.strip("_"))
        path = self.path(name)
        df.write.parquet(path)
        self.paths[name] = [path]
        return self.spark.read.parquet(path)

    def merge(self, stored: DataFrame | None, source: DataFrame, spec: TableSpec) -> DataFrame:
        """The table's new version after the upsert of ``source``.

        Only files that hold a key of ``source`` are written anew, with its new rows; the version
        shares all others with the earlier one. Only the key column of the whole table is read to
        find them. Files are cut along the key, so that a delivery's rows lie in few.
        """
        name, earlier = spec.name, self.earlier.get(spec.name)
        if stored is None or not earlier:
            return self(name, upsert(stored, source, spec).repartitionByRange(spec.pk))
        files = self.spark.read.schema(spec.schema).parquet(*earlier).select(spec.pk, "_metadata.file_path", "_metadata.file_size")
        files = files.join(source.select(spec.pk, F.lit(True).alias("changes")), spec.pk, "left").groupBy("file_path")
        files = {unquote(r.file_path): r for r in files.agg(F.max("file_size").alias("size"), F.max("changes").alias("changes")).collect()}
        small = [f for f, r in files.items() if r["size"] < SMALL_BYTES]
        changed = {f for f, r in files.items() if r.changes} | (set(small) if len(small) >= MANY else set())
        same = sorted(set(files) - changed)
        if changed or not source.isEmpty():
            part = self.spark.read.schema(spec.schema).parquet(*sorted(changed)) if changed else None
            self(name, upsert(part, source, spec).repartitionByRange(spec.pk))
        self.paths[name] = [*same, *self.paths.get(name, [])] or earlier
        return self.spark.read.schema(spec.schema).parquet(*self.paths[name])


def cut_lineage(df: DataFrame, name: str = "cut", compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder in the shared checkpoint folder and
    continue from the written copy (one job; executors lost later recompute nothing).
    ``compression`` is a Parquet codec, the session's own if none is given."""
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}"
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)


def read_existing(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none; other faults are raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def prepared_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the missing ones of the eight target tables under ``root``; per table: whether
    this run created it, its columns with their types, and its number of rows."""
    from matricula.spec import LOAD_ORDER

    there = {name for name in LOAD_ORDER if read_existing(spark, f"{root.rstrip('/')}/{name}") is not None}
    tables = {name: spark.read.parquet(path) for name, path in create_tables(spark, root).items()}
    rows = [(name, name not in there, sorted(f"{c} {kind}" for c, kind in t.dtypes), t.count()) for name, t in tables.items()]
    return spark.createDataFrame(rows, "table_name string, created boolean, columns array<string>, n_rows bigint")


def create_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, str]:
    """Create, under ``root``, an empty Parquet table for each of the eight target tables (or those
    of ``names``) that does not exist yet; existing tables are left alone. Returns name -> path."""
    from matricula.spec import LOAD_ORDER, TABLES

    paths = {}
    for name in LOAD_ORDER if names is None else names:
        path = f"{root.rstrip('/')}/{name}"
        if read_existing(spark, path) is None:
            spark.createDataFrame([], TABLES[name].schema).write.parquet(path)
        paths[name] = path
    return paths
