"""Loads over stored tables: the upserted tables and what an upsert would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.operators.merge import changed_columns, upsert
from matricula.plans import duck as _d
from matricula.plans.loading import entity_chain, load_students, load_years, staged_sheet, stored_load
from matricula.plans.enrolment import student_rows
from matricula.session import new_run_dir
from matricula.sources.tables import read_table
from matricula.spec import ANNEES, ETUDIANTS, INSCRIPTIONS, PARCOURS


def _write_version(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` in a fresh run folder; return it re-read."""
    path = f"{new_run_dir(spark, 'upsert-' + name)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def upsert_students(spark: SparkSession, folder: str) -> DataFrame:
    """The stored students after upserting the sheet's loaded students."""
    source = load_students(spark, folder)
    stored = read_table(spark, folder, "student_store")
    return _write_version(spark, "etudiants", upsert(stored, source, ETUDIANTS))


def upsert_years(spark: SparkSession, folder: str) -> DataFrame:
    """The stored years after upserting the sheet's accepted years (descriptions kept)."""
    source = load_years(spark, folder)
    stored = read_table(spark, folder, "year_store")
    return _write_version(spark, "annees_universitaires", upsert(stored, source, ANNEES))


def upsert_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The stored tracks after upserting the hierarchy sheet's loaded tracks."""
    source = entity_chain(spark, folder)["parcours"].accepted()
    stored = read_table(spark, folder, "track_store")
    return _write_version(spark, "parcours", upsert(stored, source, PARCOURS))


def upsert_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """The stored enrolments after loading the sheet over them (stored tuples win, the
    last valid row per code wins, nothing is deleted); rejects are written beside it."""
    result = stored_load(spark, folder)
    out = new_run_dir(spark, "upsert-inscriptions")
    result.loads["inscriptions"].rejects().write.parquet(f"{out}/_rejects")
    result.tables["inscriptions"].write.parquet(f"{out}/inscriptions")
    return spark.read.parquet(f"{out}/inscriptions")


def student_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What upserting the sheet's students would do to each stored or new student code."""
    source = load_students(spark, folder)
    stored = read_table(spark, folder, "student_store")
    return changed_columns(stored, source, "code_etudiant", [c for c in ETUDIANTS.column_names[1:]])


def student_store_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored student: whether the sheet still has the code, when a row with it last came, and
    which details differ from the newest value that the sheet gives.

    A missing value is never a change, so each detail's newest value may come from another row.
    All of it is one aggregation by code, whatever a student's number of rows.
    """
    details = ETUDIANTS.column_names[1:]
    rows = student_rows(staged_sheet(spark, folder)).where("code_etudiant IS NOT NULL")
    newest = [F.max(F.when(F.col(c).isNotNull() & (F.col(c).cast("string") != ""), F.struct("_order", F.col(c).alias("value")))).alias(f"_{c}") for c in details]
    sheet = rows.groupBy("code_etudiant").agg(F.max("_order.received_at").alias("last_received_at"), F.lit(True).alias("_there"), *newest)
    changed = [F.when(F.col(f"_{c}").isNotNull() & ~F.col(f"_{c}.value").eqNullSafe(F.col(c)), F.lit(c)) for c in sorted(details)]
    return read_table(spark, folder, "student_store").join(sheet, "code_etudiant", "left").select(
        "code_etudiant", F.coalesce("_there", F.lit(False)).alias("in_sheet"), "last_received_at", F.array_compact(F.array(*changed)).alias("changed"))


def track_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What loading the hierarchy sheet would do to each stored or new track."""
    source = entity_chain(spark, folder)["parcours"].accepted()
    stored = read_table(spark, folder, "track_store")
    compare = ["code_parcours", "label", "mention_id", "date_creation", "date_fin"]
    return changed_columns(stored, source, "id_parcours", compare)


def enrolment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What loading the enrolment sheet over the stored enrolments changes, per code."""
    result = stored_load(spark, folder)
    accepted = result.loads["inscriptions"].accepted()
    stored = read_table(spark, folder, "enrolment_store").select(*INSCRIPTIONS.column_names)
    compare = INSCRIPTIONS.column_names[1:]
    # A stored code that no accepted row carries is left alone ('untouched'); codes only
    # in the accepted rows are inserts; the others compare their five columns.
    return changed_columns(stored, accepted, "code_inscription", compare)


# DuckDB SQL stating the expected results of the jobs above, over the sheets and stores registered as views.

_STUDENT_COLS = ", ".join(ETUDIANTS.column_names)
UPSERTED_STUDENTS_SQL = _d.with_load(
    f"""SELECT {_STUDENT_COLS} FROM stu_status WHERE status = 'accepted'
UNION ALL SELECT {_STUDENT_COLS} FROM student_store
WHERE code_etudiant NOT IN (SELECT code_etudiant FROM stu_status WHERE status = 'accepted')"""
)
UPSERTED_YEARS_SQL = _d.with_load(
    """SELECT y.annee, s.description FROM years y LEFT JOIN year_store s ON s.annee = y.annee WHERE NOT y.bad
UNION ALL SELECT annee, description FROM year_store WHERE annee NOT IN (SELECT annee FROM years WHERE NOT bad)"""
)
UPSERTED_TRACKS_SQL = _d.with_load(
    """SELECT p.id_parcours, p.code_parcours, p.label, s.description, p.mention_id, p.date_creation, p.date_fin
FROM par_status p LEFT JOIN track_store s ON s.id_parcours = p.id_parcours WHERE p.status = 'accepted'
UNION ALL SELECT id_parcours, code_parcours, label, description, mention_id, date_creation, date_fin FROM track_store
WHERE id_parcours NOT IN (SELECT id_parcours FROM par_status WHERE status = 'accepted')"""
)


def _changes_sql(source: str, store: str, pk: str, cols: list[str]) -> str:
    diffs = ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in sorted(cols))
    return f"""SELECT COALESCE(s.{pk}, t.{pk}) AS {pk},
  CASE WHEN t.{pk} IS NULL THEN 'insert' WHEN s.{pk} IS NULL THEN 'untouched'
       WHEN len(list_filter([{diffs}], lambda x: x IS NOT NULL)) > 0 THEN 'update' ELSE 'same' END AS change,
  CASE WHEN s.{pk} IS NOT NULL AND t.{pk} IS NOT NULL THEN list_filter([{diffs}], lambda x: x IS NOT NULL) ELSE [] END AS changed_columns
FROM ({source}) s FULL OUTER JOIN {store} t ON s.{pk} = t.{pk}"""


STUDENT_CHANGES_SQL = _d.with_load(
    _changes_sql(
        f"SELECT {_STUDENT_COLS} FROM stu_status WHERE status = 'accepted'",
        "student_store",
        "code_etudiant",
        ETUDIANTS.column_names[1:],
    )
)
TRACK_CHANGES_SQL = _d.with_load(
    _changes_sql(
        "SELECT * FROM par_status WHERE status = 'accepted'",
        "track_store",
        "id_parcours",
        ["code_parcours", "label", "mention_id", "date_creation", "date_fin"],
    )
)
UPSERTED_ENROLMENTS_SQL = _d.with_load(
    """SELECT code_inscription, code_etudiant, annee_universitaire, id_parcours, niveau, formation FROM accepted_enr
UNION ALL SELECT code_inscription, code_etudiant, annee_universitaire, id_parcours, niveau, formation FROM enrolment_store
WHERE code_inscription NOT IN (SELECT code_inscription FROM accepted_enr)""",
    stored=True,
)
ENROLMENT_CHANGES_SQL = _d.with_load(
    _changes_sql(
        "SELECT * FROM accepted_enr",
        "enrolment_store",
        "code_inscription",
        ["code_etudiant", "annee_universitaire", "id_parcours", "niveau", "formation"],
    ),
    stored=True,
)
