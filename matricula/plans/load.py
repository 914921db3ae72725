"""The full load: hierarchy stage, then enrolment stage, with rejects and a report.

``run_load`` builds every result as DataFrames. With a ``materialize`` callback (see
``matricula.sinks.store.TableWriter``) each table is written as soon as it is final and
re-read, so children are checked against written parents, and the tagged enrolment rows
are written once and then feed the table, the reject table and the report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.plans.enrolment import enrolment_load, stage_enrolments, student_load, year_load
from matricula.plans.entities import EntityLoad
from matricula.plans.hierarchy import keys_of, load_hierarchy
from matricula.sources.tables import STORES, read_sheet, read_table
from matricula.spec import ANNEES, ETUDIANTS, INSCRIPTIONS, LOAD_ORDER, REJECT_CLASSES, STATUSES, TABLES

REJECT_SCHEMA = "entity string, key string, error_class string, columns array<string>, src_file string, src_row bigint"


@dataclass
class Sheets:
    """The three staged sheets of one delivery, and the kinds of workbook of which one is damaged or
    lacks columns."""

    institutions: DataFrame
    hierarchy: DataFrame
    enrolments: DataFrame
    unreadable: frozenset[str] = frozenset()

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Sheets":
        return cls(
            read_sheet(spark, folder, "institution_sheet"),
            read_sheet(spark, folder, "hierarchy_sheet"),
            read_sheet(spark, folder, "enrolment_sheet"),
        )


def empty_tables() -> dict[str, DataFrame | None]:
    """All eight tables empty (None stands for an empty table)."""
    return {name: None for name in LOAD_ORDER}


def stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame | None]:
    """Tracks, students, enrolments and years as stored by earlier loads; the rest empty."""
    tables = empty_tables()
    for name, store in STORES.items():
        tables[name] = read_table(spark, folder, store).select(*TABLES[name].column_names)
    return tables


@dataclass
class LoadResult:
    loads: dict[str, EntityLoad]
    written: dict[str, bool]
    tables: dict[str, DataFrame | None]

    def rejects(self, spark: SparkSession) -> DataFrame:
        """One record per rejected (entity, source row); no personal values are copied."""
        out = spark.createDataFrame([], REJECT_SCHEMA)
        for name in LOAD_ORDER:
            out = out.unionByName(self.loads[name].rejects())
        return out

    def counts(self, spark: SparkSession) -> DataFrame:
        """(entity, status, n) as computed, without zero rows."""
        out = spark.createDataFrame([], "entity string, status string, n bigint")
        for name in LOAD_ORDER:
            out = out.unionByName(self.loads[name].counts().select(F.lit(name).alias("entity"), "status", "n"))
        return out

    def report(self, spark: SparkSession) -> DataFrame:
        """One row per (entity, status) for the eight entities and eight statuses, zeros included."""
        grid = spark.createDataFrame(
            [(e, s, self.written[e]) for e in LOAD_ORDER for s in STATUSES],
            "entity string, status string, written boolean",
        )
        counts = self.counts(spark).groupBy("entity", "status").agg(F.sum("n").alias("n"))
        return grid.join(counts, ["entity", "status"], "left").select(
            "entity", "status", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "written"
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """One row per entity: rows read, accepted, rejected, skipped, duplicate, written, stored rows."""
        rep = self.report(spark)
        agg = rep.groupBy("entity").agg(
            F.sum("n").alias("rows_read"),
            F.sum(F.when(F.col("status") == "accepted", F.col("n")).otherwise(0)).alias("accepted"),
            F.sum(F.when(F.col("status").isin(list(REJECT_CLASSES)), F.col("n")).otherwise(0)).alias("rejected"),
            F.sum(F.when(F.col("status") == "skipped", F.col("n")).otherwise(0)).alias("skipped"),
            F.sum(F.when(F.col("status").isin("duplicate", "superseded"), F.col("n")).otherwise(0)).alias("duplicate"),
            F.first("written").alias("written"),
        )
        stored = None
        for name in LOAD_ORDER:
            t = self.tables.get(name)
            if t is None or not self.written[name]:
                part = spark.createDataFrame([(name, 0)], "entity string, stored_rows bigint")
            else:
                part = t.agg(F.count(F.lit(1)).cast("bigint").alias("stored_rows")).select(
                    F.lit(name).alias("entity"), "stored_rows"
                )
            stored = part if stored is None else stored.unionByName(part)
        return agg.join(stored, "entity").select(
            "entity",
            *[F.col(c).cast("bigint").alias(c) for c in ("rows_read", "accepted", "rejected", "skipped", "duplicate")],
            "written",
            "stored_rows",
        )


def run_load(
    spark: SparkSession,
    sheets: Sheets,
    current: dict[str, DataFrame | None] | None = None,
    materialize=None,
) -> LoadResult:
    """Hierarchy stage, then enrolment stage, over the tables in ``current``.

    The enrolment stage runs even when the hierarchy stage was cancelled; it then sees
    only the stored tracks. Each entity's rows are tagged once; accepted rows upsert
    into the table, the others become reject records.
    """
    if materialize is None:
        from matricula.sinks.store import Checkpointer

        materialize = Checkpointer(spark)
    current = dict(current or empty_tables())
    hier = load_hierarchy(spark, sheets.institutions, sheets.hierarchy, current, materialize, sheets.unreadable)
    loads = dict(hier.loads)
    written = dict(hier.written)
    tables = dict(hier.tables)

    # The staged sheet is a projection of the Parquet scan: each consumer re-reads only
    # the columns it needs, which is cheaper than writing a staged copy of the sheet.
    staged = stage_enrolments(sheets.enrolments)
    stage = load_enrolment_tables(staged, current, track_keys(spark, tables["parcours"]), materialize)
    loads.update(stage.loads)
    written.update(stage.written)
    tables.update(stage.tables)
    return LoadResult(loads, written, tables)


def load_enrolment_tables(staged: DataFrame, current: dict[str, DataFrame | None], tracks: DataFrame, materialize) -> LoadResult:
    """Years, students and enrolments of a staged sheet over the tables in ``current``;
    ``tracks`` (key) are the known ones."""
    tables = {}
    years = year_load(staged)
    years.rows = materialize("_rows_annees_universitaires", years.rows)
    tables["annees_universitaires"] = materialize.merge(current["annees_universitaires"], years.accepted(), ANNEES)
    students = student_load(staged)
    students.rows = materialize("_rows_etudiants", students.rows)
    tables["etudiants"] = materialize.merge(current["etudiants"], students.accepted(), ETUDIANTS)
    enrol = enrolment_load(
        staged,
        keys_of(tables["etudiants"], key="code_etudiant"),
        keys_of(tables["annees_universitaires"], key="annee"),
        tracks,
        stored=current["inscriptions"],
        materialize=materialize,
    )
    enrol.rows = materialize("_rows_inscriptions", enrol.rows)
    tables["inscriptions"] = materialize.merge(current["inscriptions"], enrol.accepted(), INSCRIPTIONS)
    loads = {"annees_universitaires": years, "etudiants": students, "inscriptions": enrol}
    return LoadResult(loads, dict.fromkeys(loads, True), tables)


def track_keys(spark: SparkSession, parcours: DataFrame | None) -> DataFrame:
    if parcours is None:
        return spark.createDataFrame([], "key string")
    return parcours.select(F.col("id_parcours").alias("key"))


def write_load(
    spark: SparkSession,
    sheets: Sheets,
    out_dir: str,
    current=None,
    current_paths: dict[str, list[str]] | None = None,
) -> LoadResult:
    """Run the full load, writing each table to ``<out_dir>/<table>`` as it becomes final,
    then the reject table (``_rejects``) and the report (``_report``). ``out_dir`` must be new: a
    folder that holds a run is never written over.

    ``current_paths`` has the files or folders of the tables in ``current``. They are only read, never
    touched, and a new version goes on using those that it doesn't change; keep them as long as it
    is in use. ``_manifest`` lists the paths of every table's version after this run. Tables of a
    cancelled group aren't written and keep theirs.
    """
    from matricula.sinks.store import TableWriter

    previous = current_paths or {}
    writer = TableWriter(spark, out_dir, previous)
    result = run_load(spark, sheets, current, materialize=writer)
    result.rejects(spark).write.parquet(writer.path("_rejects"))
    result.report(spark).write.parquet(writer.path("_report"))
    manifest = spark.createDataFrame(
        [
            (name, (writer.paths if result.written[name] else previous).get(name, []), result.written[name])
            for name in LOAD_ORDER
        ],
        "table_name string, paths array<string>, written boolean",
    )
    manifest.write.parquet(writer.path("_manifest"))
    return result


def read_run(spark: SparkSession, run_dir: str) -> tuple[dict[str, DataFrame | None], dict[str, list[str]]]:
    """The tables a run left current (None for an empty table) and their paths, from its
    manifest; the input for the next run's ``write_load``."""
    paths = {r.table_name: r.paths for r in spark.read.parquet(f"{run_dir.rstrip('/')}/_manifest").collect()}
    tables = {
        name: spark.read.schema(TABLES[name].schema).parquet(*paths[name]) if paths.get(name) else None
        for name in LOAD_ORDER
    }
    return tables, paths
