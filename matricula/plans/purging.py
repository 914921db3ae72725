"""Erasing the personal data of students who left long ago."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.functions.text import normalize_key
from matricula.plans import duck as _d
from matricula.session import new_run_dir
from matricula.sinks.store import TableWriter
from matricula.sources.tables import read_table
from matricula.spec import STUDENT_ATTRIBUTES

_YEAR = "regexp_matches({0}, '^[0-9]{{4}}-[0-9]{{4}}$') AND TRY_CAST(right({0}, 4) AS INT) = TRY_CAST(left({0}, 4) AS INT) + 1".format("year")

INACTIVE_STUDENTS_SQL = f"""WITH years AS (
  SELECT code_etudiant AS code, annee_universitaire AS year, 1 AS stored_row FROM enrolment_store
  UNION ALL SELECT {_d.key('code_etudiant')}, {_d.key('annee_universitaire')}, 0 FROM enrolment_sheet),
marked AS (SELECT *, CASE WHEN {_YEAR} THEN CAST(left(year, 4) AS INT) END AS start FROM years)
SELECT code AS code_etudiant, max(year) AS last_year, code IN (SELECT code_etudiant FROM student_store) AS stored,
  CAST(sum(stored_row) AS BIGINT) AS n_enrolments, CAST(sum(1 - stored_row) AS BIGINT) AS n_sheet_rows
FROM marked WHERE code IS NOT NULL GROUP BY code
HAVING count(*) = count(start) AND max(start) <= (SELECT max(start) FROM marked) - 5"""


def first_calendar_year(year: Column) -> Column:
    """2019 for the academic year '2019-2020'; NULL for anything that isn't written that way."""
    start, end = F.substring(year, 1, 4), F.substring(year, 6, 4)
    written = year.rlike(r"\A[0-9]{4}-[0-9]{4}\z")
    return F.when(written & (end.try_cast("int") == start.try_cast("int") + 1), start.try_cast("int"))


def inactive_students(enrolments: DataFrame, sheet: DataFrame, years: int = 5) -> DataFrame:
    """The students whose last enrolment began at least ``years`` before the latest one of all.

    ``enrolments`` are the stored ones, ``sheet`` the staged sheet. Students with a missing or misspelt
    year stay, since it may be a recent one.
    """
    both = enrolments.select("code_etudiant", "annee_universitaire", F.lit(True).alias("in_table")).unionByName(
        sheet.select(normalize_key("code_etudiant").alias("code_etudiant"), normalize_key("annee_universitaire").alias("annee_universitaire"), F.lit(False).alias("in_table")))
    both = both.withColumn("start", first_calendar_year(F.col("annee_universitaire")))
    latest = both.agg(F.max("start")).first()[0]
    students = both.where("code_etudiant IS NOT NULL").groupBy("code_etudiant").agg(
        F.max("annee_universitaire").alias("last_year"), F.max("start").alias("start"), F.count_if(F.isnull("start")).alias("unclear"),
        F.count_if("in_table").alias("n_enrolments"), F.count_if(~F.col("in_table")).alias("n_sheet_rows"))
    left = students.where((F.col("unclear") == 0) & (F.col("start") <= F.lit(latest) - years))
    return left.select("code_etudiant", "last_year", "n_enrolments", "n_sheet_rows")


def without_details(rows: DataFrame, code: Column, gone: DataFrame, details: list[str]) -> DataFrame:
    """All ``rows``, with the ``details`` of those whose student is in ``gone`` (code_etudiant) set to NULL.
    Rows without a code meet no student and are spread over all tasks."""
    names = rows.columns
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*names).cast("string"))
    marked = rows.withColumn("_student", F.coalesce(code, spread))
    marked = marked.join(gone.select(F.col("code_etudiant").alias("_student"), F.lit(True).alias("_gone")), "_student", "left")
    return marked.select(*[F.when(F.isnull("_gone"), F.col(c)).alias(c) if c in details else F.col(c) for c in names])


def purge_inactive_students(spark: SparkSession, folder: str, years: int = 5) -> DataFrame:
    """Write new versions of the students table, the enrolments table and the staged sheet in which the
    students who left at least ``years`` ago can't be found any more.

    Their enrolments and sheet rows stay for statistics, without code and details. The earlier versions
    aren't touched: delete them once the new ones are in use. Returns whom it purged, and from how many rows.
    """
    write = TableWriter(spark, new_run_dir(spark, "purged"))
    students, enrolments, sheet = (read_table(spark, folder, t) for t in ("student_store", "enrolment_store", "enrolment_sheet"))
    gone = write("_inactive_students", inactive_students(enrolments, sheet, years))
    write("etudiants", students.join(gone, "code_etudiant", "left_anti"))
    write("inscriptions", without_details(enrolments, F.col("code_etudiant"), gone, ["code_etudiant"]))
    write("enrolment_sheet", without_details(sheet, normalize_key("code_etudiant"), gone, ["code_etudiant", *STUDENT_ATTRIBUTES]))
    known = students.select("code_etudiant", F.lit(True).alias("stored")).distinct()
    return gone.join(known, "code_etudiant", "left").select(
        "code_etudiant", "last_year", F.coalesce("stored", F.lit(False)).alias("stored"), "n_enrolments", "n_sheet_rows")
