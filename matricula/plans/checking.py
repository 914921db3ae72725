"""Constraint findings and audits: which rows fail which check, and why.

These read the tagged rows of a load into empty tables (see ``matricula.plans.loading``)
or the stored tables, and only select, join and aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.functions.text import normalize_key, over_limit_columns
from matricula.plans.hierarchy import institution_rows
from matricula.plans.enrolment import student_load
from matricula.plans.loading import empty_load, staged_sheet
from matricula.operators.checks import check_not_null as null_columns
from matricula.operators.dedup import keep_first
from matricula.plans import duck as _d
from matricula.sinks.store import cut_lineage
from matricula.sources.tables import read_sheet, read_table
from matricula.spec import ANNEES, ETUDIANTS, INSCRIPTIONS

TUPLE = list(INSCRIPTIONS.unique)
TARGET = ["code_etudiant", "annee_universitaire", "id_parcours", "niveau", "formation"]


def _enrolment_rows(spark: SparkSession, folder: str) -> DataFrame:
    return empty_load(spark, folder).loads["inscriptions"].rows


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Counted institution rows lacking a name or a type."""
    rows = institution_rows(read_sheet(spark, folder, "institution_sheet"))
    first = keep_first(rows, "id_institution", F.col("_order"))
    cols = null_columns(["nom", "type_institution"])
    return first.select("id_institution", cols.alias("columns"), "src_row").where(F.size("columns") > 0)


def check_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Counted student rows with values over their column limits, naming every column."""
    rows = student_load(staged_sheet(spark, folder)).rows
    over = over_limit_columns(ETUDIANTS.limits)
    return rows.select("code_etudiant", over.alias("columns"), "src_file", "src_row").where(F.size("columns") > 0)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment rows whose student, year or track has no accepted parent."""
    rows = _enrolment_rows(spark, folder)
    return rows.where(F.col("_status") == "fk").select("code_inscription", F.col("_fk").alias("columns"), "src_file", "src_row")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment rows whose tuple is already held by an earlier surviving enrolment, with
    the code of the holder (the first survivor of that tuple)."""
    rows = _enrolment_rows(spark, folder)
    survivors = rows.where(F.col("_status").isin("accepted", "unique"))
    holders = survivors.groupBy(*TUPLE).agg(F.min(F.struct("_order", "code_inscription")).alias("_h"))
    unique = rows.where(F.col("_status") == "unique")
    return unique.join(holders, TUPLE).select(
        "code_inscription", F.col("_h.code_inscription").alias("holder"), "src_file", "src_row"
    )


def classify_errors(spark: SparkSession, folder: str) -> DataFrame:
    """For each failing keyed enrolment row: every check it fails on its own, in the order
    data, fk, unique, and the first of them as its error class.

    unique here means an earlier row with another code and the same tuple passes the
    data and foreign-key checks, superseded or not.
    """
    rows = _enrolment_rows(spark, folder).where(F.col("_status") != "skipped").select("code_inscription", *TUPLE, "_order", "_data", "_fk")
    rows = rows.withColumn("_hash", F.xxhash64(*TUPLE))
    # A row that passes and shares its tuple with no other can't fail, and most rows are such.
    shared = cut_lineage(rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash", F.lit(True).alias("_shared")), "shared-tuples")
    passes = (F.size("_data") == 0) & (F.size("_fk") == 0)
    rows = cut_lineage(rows.join(shared, "_hash", "left").where(F.col("_shared") | ~passes).drop("_hash", "_shared"), "rows-to-classify")
    clean = rows.where(passes)
    first = clean.groupBy(*TUPLE).agg(F.min(F.struct("_order", "code_inscription")).alias("_first"))
    second = (
        clean.join(first, TUPLE)
        .where(F.col("code_inscription") != F.col("_first.code_inscription"))
        .groupBy(*TUPLE)
        .agg(F.min("_order").alias("_second"))
    )
    j = rows.join(first, TUPLE, "left").join(second, TUPLE, "left")
    earlier_other = F.when(
        F.col("_first.code_inscription") != F.col("code_inscription"), F.col("_first._order") < F.col("_order")
    ).otherwise(F.coalesce(F.col("_second") < F.col("_order"), F.lit(False)))
    failed = F.array_compact(
        F.array(
            F.when(F.size("_data") > 0, F.lit("data")),
            F.when(F.size("_fk") > 0, F.lit("fk")),
            F.when(F.coalesce(earlier_other, F.lit(False)), F.lit("unique")),
        )
    )
    out = j.select("code_inscription", "_order.src_file", "_order.src_row", failed.alias("failed"))
    return out.where(F.size("failed") > 0).withColumn("error_class", F.col("failed")[0])


def superseded_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """Superseded enrolment rows, the row that overrides each, and the columns it changed."""
    rows = _enrolment_rows(spark, folder)
    final = rows.where(F.col("_last") == F.lit(True)).select(
        "code_inscription",
        F.col("src_file").alias("final_src_file"),
        F.col("src_row").alias("final_src_row"),
        *[F.col(c).alias(f"_f_{c}") for c in TARGET],
    )
    sup = rows.where(F.col("_status") == "superseded").join(final, "code_inscription")
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_f_{c}")), F.lit(c)) for c in sorted(TARGET)]))
    return sup.select("code_inscription", "src_file", "src_row", "final_src_file", "final_src_row", changed.alias("changed"))


def orphan_parent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each unknown student, year or track key behind foreign-key rejects, with the number
    of enrolment rows pointing to it and the workbook of the earliest."""
    fk = _enrolment_rows(spark, folder).where(F.col("_status") == "fk")
    exploded = fk.select(F.explode("_fk").alias("column_name"), "code_etudiant", "annee_universitaire", "id_parcours", "_order")
    key = (
        F.when(F.col("column_name") == "code_etudiant", F.col("code_etudiant"))
        .when(F.col("column_name") == "annee_universitaire", F.col("annee_universitaire"))
        .otherwise(F.col("id_parcours"))
    )
    return (
        exploded.select("column_name", key.alias("missing_key"), "_order")
        .groupBy("column_name", "missing_key")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.min("_order").alias("_first"))
        .select("column_name", "missing_key", "n_rows", F.col("_first.src_file").alias("first_src_file"))
    )


def reject_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Reject counts per source workbook, entity and error class."""
    rej = empty_load(spark, folder).rejects(spark)
    return rej.groupBy("src_file", "entity", "error_class").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def reject_columns_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Which target columns cause the rejects of a full load: per entity, error class and
    column, the number of rejected source rows naming that column."""
    rej = empty_load(spark, folder).rejects(spark)
    return (
        rej.select("entity", "error_class", F.explode("columns").alias("column_name"))
        .groupBy("entity", "error_class", "column_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def store_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Seven checks over the stored tables; n counts the rows that break each (0: holds)."""
    students = read_table(spark, folder, "student_store")
    enrol = read_table(spark, folder, "enrolment_store")
    years = read_table(spark, folder, "year_store")
    tracks = read_table(spark, folder, "track_store")

    def orphans(col: str, parent: DataFrame, pk: str) -> DataFrame:
        keys = parent.select(F.col(pk).alias(col)).distinct()
        return enrol.where(F.col(col).isNotNull()).join(keys, col, "left_anti")

    full = F.lit(True)
    for c in TUPLE:
        full = full & F.col(c).isNotNull()
    shared = (
        enrol.where(full)
        .groupBy(*TUPLE)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .agg(F.sum("_n").alias("n"))
    )
    parts = [
        ("enrolment_student_fk", orphans("code_etudiant", students, "code_etudiant").agg(F.count(F.lit(1)).alias("n"))),
        ("enrolment_year_fk", orphans("annee_universitaire", years, "annee").agg(F.count(F.lit(1)).alias("n"))),
        ("enrolment_track_fk", orphans("id_parcours", tracks, "id_parcours").agg(F.count(F.lit(1)).alias("n"))),
        ("enrolment_unique_tuple", shared),
        (
            "student_over_length",
            students.where(F.size(over_limit_columns(ETUDIANTS.limits)) > 0).agg(F.count(F.lit(1)).alias("n")),
        ),
        (
            "enrolment_over_length",
            enrol.where(F.size(over_limit_columns(INSCRIPTIONS.limits)) > 0).agg(F.count(F.lit(1)).alias("n")),
        ),
        ("year_over_length", years.where(F.size(over_limit_columns(ANNEES.limits)) > 0).agg(F.count(F.lit(1)).alias("n"))),
    ]
    out = None
    for name, df in parts:
        part = df.select(F.lit(name).alias("check_name"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
        out = part if out is None else out.unionByName(part)
    return out


def late_workbooks(spark: SparkSession, folder: str, end_month_day: str = "09-01") -> DataFrame:
    """Enrolment workbooks received after their academic year had ended, and how late.

    A workbook's year is its most frequent well-formed year (ties: the smallest); the
    year 'YYYY-ZZZZ' ends at 00:00 UTC on ``end_month_day`` of ZZZZ.
    """
    sheet = read_table(spark, folder, "enrolment_sheet")
    year = normalize_key("annee_universitaire")
    counts = (
        sheet.where(year.rlike(r"^[0-9]{4}-[0-9]{4}$"))
        .groupBy("src_file", year.alias("annee"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = counts.groupBy("src_file").agg(
        F.min(F.struct(F.negative("_n").alias("neg_n"), F.col("annee"))).alias("_best")
    ).select("src_file", F.col("_best.annee").alias("annee"))
    received = sheet.groupBy("src_file").agg(F.min("received_at").alias("received_at"))
    end = F.to_timestamp(F.concat(F.substring("annee", 6, 4), F.lit(f"-{end_month_day} 00:00:00Z")))
    out = best.join(received, "src_file").withColumn("_end", end)
    days = F.floor((F.unix_seconds("received_at") - F.unix_seconds("_end")) / F.lit(86400)).cast("int")
    return out.where(F.col("received_at") >= F.col("_end")).select("src_file", "annee", "received_at", days.alias("days_late"))


# DuckDB SQL stating the expected results of the jobs above, over the sheets and stores registered as views.

FK_REJECTS_SQL = _d.with_load(
    "SELECT code_inscription, fk_cols AS columns, src_file, src_row FROM enr_flags WHERE status = 'fk'"
)
UNIQUE_REJECTS_SQL = _d.with_load(
    """SELECT u.code_inscription, a.code_inscription AS holder, u.src_file, u.src_row
FROM enr_status u JOIN enr_status a ON a.status = 'accepted' AND a.code_etudiant = u.code_etudiant
  AND a.annee_universitaire = u.annee_universitaire AND a.id_parcours = u.id_parcours AND a.niveau = u.niveau
WHERE u.status = 'unique'"""
)
SUPERSEDED_ROWS_SQL = _d.with_load(
    """SELECT s.code_inscription, s.src_file, s.src_row, f.src_file AS final_src_file, f.src_row AS final_src_row,
  list_sort(list_filter([
    CASE WHEN s.annee_universitaire IS DISTINCT FROM f.annee_universitaire THEN 'annee_universitaire' END,
    CASE WHEN s.code_etudiant IS DISTINCT FROM f.code_etudiant THEN 'code_etudiant' END,
    CASE WHEN s.formation IS DISTINCT FROM f.formation THEN 'formation' END,
    CASE WHEN s.id_parcours IS DISTINCT FROM f.id_parcours THEN 'id_parcours' END,
    CASE WHEN s.niveau IS DISTINCT FROM f.niveau THEN 'niveau' END], lambda x: x IS NOT NULL)) AS changed
FROM enr_status s JOIN enr_status f ON f.early IS NULL AND f.from_last = 1 AND f.code_inscription = s.code_inscription
WHERE s.status = 'superseded'"""
)
CLASSIFIED_ERRORS_SQL = _d.with_load(
    """, clean AS (SELECT * FROM enr_flags WHERE len(data_cols) = 0 AND len(fk_cols) = 0)
SELECT code_inscription, src_file, src_row, failed, failed[1] AS error_class FROM (
  SELECT r.code_inscription, r.src_file, r.src_row, list_filter([
      CASE WHEN len(r.data_cols) > 0 THEN 'data' END, CASE WHEN len(r.fk_cols) > 0 THEN 'fk' END,
      CASE WHEN EXISTS (SELECT 1 FROM clean c WHERE c.seq < r.seq AND c.code_inscription <> r.code_inscription
             AND c.code_etudiant = r.code_etudiant AND c.annee_universitaire = r.annee_universitaire
             AND c.id_parcours = r.id_parcours AND c.niveau = r.niveau) THEN 'unique' END], lambda x: x IS NOT NULL) AS failed
  FROM enr_flags r) WHERE len(failed) > 0"""
)
ORPHAN_PARENT_KEYS_SQL = _d.with_load(
    """SELECT column_name, missing_key, CAST(count(*) AS BIGINT) AS n_rows, arg_min(src_file, seq) AS first_src_file FROM (
  SELECT unnest(fk_cols) AS column_name, code_etudiant, annee_universitaire, id_parcours, src_file, seq FROM enr_flags WHERE status = 'fk')
  CROSS JOIN LATERAL (SELECT CASE column_name WHEN 'code_etudiant' THEN code_etudiant
      WHEN 'annee_universitaire' THEN annee_universitaire ELSE id_parcours END AS missing_key)
GROUP BY column_name, missing_key"""
)
_STU_LIMITS = _d.STUDENT_LIMITS
OVER_LENGTH_STUDENTS_SQL = _d.with_load(
    "SELECT code_etudiant, cols AS columns, src_file, src_row FROM (SELECT *, list_sort(list_filter(["
    + ", ".join(f"CASE WHEN length({c}) > {n} THEN '{c}' END" for c, n in _STU_LIMITS.items())
    + "], lambda x: x IS NOT NULL)) AS cols FROM stu_first) WHERE len(cols) > 0"
)
NULL_INSTITUTION_FIELDS_SQL = _d.with_load(
    """SELECT id_institution, list_filter([CASE WHEN nom IS NULL THEN 'nom' END,
  CASE WHEN type_institution IS NULL THEN 'type_institution' END], lambda x: x IS NOT NULL) AS columns, src_row
FROM inst_first WHERE nom IS NULL OR type_institution IS NULL"""
)
STORE_VIOLATION_COUNTS_SQL = (
    "SELECT 'enrolment_student_fk' AS check_name, CAST(count(*) AS BIGINT) AS n FROM enrolment_store e "
    "WHERE code_etudiant IS NOT NULL AND code_etudiant NOT IN (SELECT code_etudiant FROM student_store) "
    "UNION ALL SELECT 'enrolment_year_fk', count(*) FROM enrolment_store "
    "WHERE annee_universitaire IS NOT NULL AND annee_universitaire NOT IN (SELECT annee FROM year_store) "
    "UNION ALL SELECT 'enrolment_track_fk', count(*) FROM enrolment_store "
    "WHERE id_parcours IS NOT NULL AND id_parcours NOT IN (SELECT id_parcours FROM track_store) "
    "UNION ALL SELECT 'enrolment_unique_tuple', COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM enrolment_store "
    "WHERE code_etudiant IS NOT NULL AND annee_universitaire IS NOT NULL AND id_parcours IS NOT NULL AND niveau IS NOT NULL "
    "GROUP BY code_etudiant, annee_universitaire, id_parcours, niveau HAVING count(*) > 1) "
    "UNION ALL SELECT 'student_over_length', count(*) FROM student_store WHERE "
    + " OR ".join(f"length({c}) > {n}" for c, n in _STU_LIMITS.items())
    + " UNION ALL SELECT 'enrolment_over_length', count(*) FROM enrolment_store WHERE length(code_inscription) > 50 "
    "OR length(code_etudiant) > 50 OR length(annee_universitaire) > 9 OR length(id_parcours) > 50 OR length(niveau) > 20 "
    "OR length(formation) > 20 UNION ALL SELECT 'year_over_length', count(*) FROM year_store WHERE length(annee) > 9"
)
LATE_WORKBOOKS_SQL = f"""WITH y AS (
  SELECT src_file, {_d.key('annee_universitaire')} AS annee, count(*) AS n FROM enrolment_sheet
  WHERE regexp_matches({_d.key('annee_universitaire')}, '^[0-9]{{4}}-[0-9]{{4}}$') GROUP BY ALL),
best AS (SELECT src_file, annee FROM (SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY n DESC, annee) AS rn FROM y) WHERE rn = 1),
r AS (SELECT src_file, min(received_at) AS received_at FROM enrolment_sheet GROUP BY src_file),
j AS (SELECT b.src_file, b.annee, r.received_at,
  make_timestamptz(CAST(substr(b.annee, 6, 4) AS INTEGER), 9, 1, 0, 0, 0, 'UTC') AS end_at FROM best b JOIN r USING (src_file))
SELECT src_file, annee, received_at, CAST(floor((epoch(received_at) - epoch(end_at)) / 86400) AS INTEGER) AS days_late
FROM j WHERE received_at >= end_at"""
