"""Stored students and their enrolments: history of details, merged persons, a research extract
and a forecast of who enrols again."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matricula.functions.text import normalize_key
from matricula.functions.unicode import nfc_lower
from matricula.operators.components import connected_components
from matricula.plans import duck as _d
from matricula.plans.enrolment import stage_enrolments, student_rows
from matricula.plans.identity import star_links
from matricula.session import new_run_dir, ship_package
from matricula.sinks.store import TableWriter, cut_lineage
from matricula.sources.tables import read_sheet, read_table
from matricula.spec import INSCRIPTIONS, STUDENT_ATTRIBUTES

TRAITS = ("birth_year", "sexe", "nationalite", "bacc_serie")


def details_on_file(sheet: DataFrame) -> DataFrame:
    """(code_etudiant, valid_from, then the details): what was known of every student once each of the
    deliveries with rows of theirs had arrived.

    A detail keeps its last value that isn't missing. Rows are first reduced to one per student
    and arrival, so that windows over a student hold as many rows as there were arrivals.
    """
    rows = student_rows(stage_enrolments(sheet)).where("code_etudiant IS NOT NULL")

    def given(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c).cast("string") != "")

    newest = [F.max_by(c, F.when(given(c), F.col("_order"))).alias(c) for c in STUDENT_ATTRIBUTES]
    arrivals = rows.groupBy("code_etudiant", F.col("_order.received_at").alias("valid_from")).agg(*newest)
    order = Window.partitionBy("code_etudiant").orderBy("valid_from")
    return arrivals.select("code_etudiant", "valid_from", *[F.last(c, ignorenulls=True).over(order).alias(c) for c in STUDENT_ATTRIBUTES])


def student_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Which details of every student were on file from when to when, as workbooks arrived."""
    on_file = details_on_file(read_sheet(spark, folder, "enrolment_sheet"))
    order = Window.partitionBy("code_etudiant").orderBy("valid_from")
    details = F.struct(*STUDENT_ATTRIBUTES)
    before = on_file.withColumns({"_before": F.lag(details).over(order), "_first": F.row_number().over(order) == 1})
    changes = before.where(F.col("_first") | ~F.col("_before").eqNullSafe(details))
    return changes.select(
        "code_etudiant", F.row_number().over(order).alias("version"), "valid_from", F.lead("valid_from").over(order).alias("valid_to"), *STUDENT_ATTRIBUTES)


def details_at_delivery(sheet: DataFrame) -> DataFrame:
    """Each enrolment code with its student's details as known when it was first delivered, and in
    ``changed_since`` the names of those that differ from the latest ones; for reissuing documents.

    An enrolment's first row is one of the student's rows of that arrival. So what was known then is
    found by equality of student and arrival, and the join needs no search for the nearest time.
    Enrolments whose first row names no student are left out.
    """
    on_file = details_on_file(sheet)
    latest = Window.partitionBy("code_etudiant").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    changed = [F.when(~F.col(c).eqNullSafe(F.last(c).over(latest)), F.lit(c)) for c in sorted(STUDENT_ATTRIBUTES)]
    on_file = on_file.withColumn("changed_since", F.array_compact(F.array(*changed)))
    first = F.min(F.struct("received_at", "src_file", "src_row", normalize_key("code_etudiant").alias("code_etudiant")))
    sent = sheet.groupBy(normalize_key("code_inscription").alias("code_inscription")).agg(first.alias("first"))
    sent = sent.where("code_inscription IS NOT NULL AND first.code_etudiant IS NOT NULL")
    sent = sent.select("code_inscription", "first.code_etudiant", F.col("first.received_at").alias("delivered_at"))
    found = sent.join(on_file.withColumnRenamed("valid_from", "delivered_at"), ["code_etudiant", "delivered_at"])
    return found.select("code_inscription", "code_etudiant", "delivered_at", *STUDENT_ATTRIBUTES, "changed_since")


def enrolment_details_at_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Details of the student as known at delivery, for every enrolment of the folder's sheet."""
    return details_at_delivery(read_sheet(spark, folder, "enrolment_sheet"))


def merge_duplicate_students(spark: SparkSession, folder: str) -> DataFrame:
    """The stored enrolments after students registered under several codes became one.

    Codes are linked by the same ID card, the same mail, or the same names and birth date. The
    row with a person's smallest code stays, and all their enrolments move to it; of those that
    then share year, track and level, the one with the smallest code stays. A new run folder gets
    ``etudiants``, ``inscriptions``, ``_merged_codes`` (old and remaining code) and
    ``_dropped_inscriptions``.
    """
    write = TableWriter(spark, new_run_dir(spark, "merged-students"))
    students, enrolments = read_table(spark, folder, "student_store"), read_table(spark, folder, "enrolment_store")
    compared = [F.when(F.col(c).rlike(r"(?U)\S"), nfc_lower(c)).alias(c) for c in ("cin", "mail", "nom", "prenoms")]
    known = cut_lineage(students.select("code_etudiant", "naissance_date", *compared), "compared-students")
    persons = cut_lineage(connected_components(known.select(F.col("code_etudiant").alias("node")), star_links(known)), "persons")
    merged = persons.where("node != label").select(F.col("node").alias("former_code"), F.col("label").alias("code_etudiant"))
    write("etudiants", students.join(merged, students.code_etudiant == merged.former_code, "left_anti"))
    merged.write.parquet(write.path("_merged_codes"))

    others = [c for c in INSCRIPTIONS.column_names if c not in ("code_inscription", "code_etudiant")]
    moved = enrolments.withColumnRenamed("code_etudiant", "former_code_etudiant").join(merged, F.col("former_code_etudiant") == F.col("former_code"), "left")
    moved = cut_lineage(moved.select("code_inscription", F.coalesce("code_etudiant", "former_code_etudiant").alias("code_etudiant"), "former_code_etudiant", *others), "moved-enrolments")
    held = list(INSCRIPTIONS.unique)
    first = moved.na.drop(subset=held).groupBy(*held).agg(F.min("code_inscription").alias("_stays"))
    dropped = moved.join(first, held).where("code_inscription != _stays").select(*moved.columns, F.col("_stays").alias("kept_code_inscription"))
    dropped.write.parquet(write.path("_dropped_inscriptions"))
    dropped = spark.read.parquet(write.path("_dropped_inscriptions"))
    return write("inscriptions", moved.join(dropped, "code_inscription", "left_anti"))


def pseudonym(code: Column, secret: bytes) -> Column:
    """A keyed hash (HMAC-SHA-256) of a code. The secret travels with the function's closure, so it
    doesn't show in query plans or event logs, as a literal would."""

    @F.pandas_udf("string")
    def keyed(codes: pd.Series) -> pd.Series:
        return codes.map(lambda c: hmac.new(secret, c.encode(), hashlib.sha256).hexdigest())

    return keyed(code)


def deidentified_extract(spark: SparkSession, folder: str, secret: bytes | None = None, least: int = 5) -> DataFrame:
    """Stored enrolments for research: pseudonyms in place of students, and only students who share
    birth year, sex, nationality and school-leaving series with at least ``least`` in all.

    The same ``secret`` gives the same pseudonyms; without one, each run draws its own.
    """
    ship_package(spark)
    enrolments = read_table(spark, folder, "enrolment_store").select("code_etudiant", "annee_universitaire", "id_parcours", "niveau", "formation")
    students = read_table(spark, folder, "student_store").join(enrolments, "code_etudiant", "left_semi")
    students = students.select("code_etudiant", F.year("naissance_date").alias("birth_year"), *TRAITS[1:])
    common = students.groupBy(F.struct(*TRAITS).alias("_traits")).count().where(F.col("count") >= least)
    kept = students.join(common, F.struct(*TRAITS).eqNullSafe(F.col("_traits")), "left_semi")
    kept = kept.select("code_etudiant", pseudonym(F.col("code_etudiant"), secret or secrets.token_bytes(32)).alias("pseudonym"), *TRAITS)
    return kept.join(enrolments, "code_etudiant").drop("code_etudiant")


def enrolment_outlook(years: DataFrame) -> DataFrame:
    """For every student and year enrolled in (code_etudiant, year, level): what was known of them
    by then, and whether they enrolled the year after (``label``)."""
    order = Window.partitionBy("code_etudiant").orderBy("year")
    seen = years.withColumns({
        "before": F.row_number().over(order) - 1, "gap": F.coalesce(F.col("year") - F.lag("year").over(order) - 1, F.lit(0)),
        "repeats": F.coalesce(F.lag("level").over(order) == F.col("level"), F.lit(False)).cast("int"),
        "label": F.coalesce(F.lead("year").over(order) == F.col("year") + 1, F.lit(False)).cast("double")})
    return seen.withColumn("history", F.concat_ws("/", F.coalesce("level", F.lit("?")), F.least("before", F.lit(5)), F.least("gap", F.lit(2)), "repeats"))


def reenrolment_forecast(spark: SparkSession, folder: str, prior: float = 20.0) -> DataFrame:
    """How likely each student of the last two years is to enrol again the year after.

    The chance is the share of earlier students with the same history (level, years enrolled
    before, a gap, a repeated level) who did, drawn towards the share of all by ``prior``
    students' weight. A forecast for a year learns from earlier years alone.
    """
    start, end = F.left("annee_universitaire", F.lit(4)).cast("int"), F.right("annee_universitaire", F.lit(4)).cast("int")
    valid = F.col("code_etudiant").isNotNull() & F.col("annee_universitaire").rlike(r"^[0-9]{4}-[0-9]{4}$") & (end == start + 1)
    years = read_table(spark, folder, "enrolment_store").where(valid).groupBy("code_etudiant", start.alias("year")).agg(F.max("niveau").alias("level"))
    seen = cut_lineage(enrolment_outlook(years), "enrolment-outlook")
    latest = seen.agg(F.max("year")).first()[0] or 0
    forecasts = []
    for year in (latest, latest + 1):
        past = seen.where(F.col("year") < year - 1)
        overall = past.agg(F.coalesce(F.avg("label"), F.lit(0.5))).first()[0]
        rates = past.groupBy("history").agg(((F.sum("label") + prior * overall) / (F.count("*") + prior)).alias("rate"))
        now = seen.where(F.col("year") == year - 1).join(rates, "history", "left")
        forecasts.append(now.select("code_etudiant", F.lit(f"{year}-{year + 1}").alias("annee_universitaire"), F.coalesce("rate", F.lit(overall)).alias("probability")))
    return forecasts[0].unionByName(forecasts[1])


# DuckDB SQL stating the expected result of student_versions: what was on file at each arrival, looked up
# arrival by arrival.
_VALUES = {c: _d.parse_date(c) if c.endswith("_date") else _d.int_value(c) if c == "bacc_annee" else f"nullif({_d.clean(c)}, '')" for c in STUDENT_ATTRIBUTES}
STUDENT_VERSIONS_SQL = f"""WITH r AS (SELECT {_d.key('code_etudiant')} AS code, received_at, src_file, src_row,
    {', '.join(f'{v} AS {c}' for c, v in _VALUES.items())} FROM enrolment_sheet),
t AS (SELECT DISTINCT code, received_at AS t FROM r WHERE code IS NOT NULL),
s AS (SELECT t.code, t.t, {', '.join(f'arg_max(r.{c}, (r.received_at, r.src_file, r.src_row)) FILTER (r.{c} IS NOT NULL) AS {c}' for c in STUDENT_ATTRIBUTES)}
  FROM t JOIN r ON r.code = t.code AND r.received_at <= t.t GROUP BY t.code, t.t),
d AS (SELECT *, lag(t) OVER w IS NULL OR ({', '.join(STUDENT_ATTRIBUTES)}) IS DISTINCT FROM ({', '.join(f'lag({c}) OVER w' for c in STUDENT_ATTRIBUTES)}) AS new
  FROM s WINDOW w AS (PARTITION BY code ORDER BY t))
SELECT code, CAST(row_number() OVER w AS INTEGER), t, lead(t) OVER w, {', '.join(STUDENT_ATTRIBUTES)} FROM d WHERE new WINDOW w AS (PARTITION BY code ORDER BY t)"""
