"""Rejected enrolment rows sent back to the faculties, as workbooks to correct and deliver again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.files import create_folder
from matricula.functions.text import normalize_key
from matricula.plans.enrolment import stage_enrolments
from matricula.plans.load import LoadResult, empty_tables, load_enrolment_tables
from matricula.session import new_run_dir
from matricula.sinks.store import Checkpointer
from matricula.sinks.workbook import write_workbooks
from matricula.sources.tables import read_sheet, read_table
from matricula.sources.workbook import TRACK_ALIAS, TRACK_COLUMN, read_workbooks
from matricula.spec import ENROLMENT_CELLS, REJECT_CLASSES

PREFIX = "corrections_"


def known_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """(key) of the stored tracks and of those in the hierarchy sheet."""
    stored = read_table(spark, folder, "track_store").select(F.col("id_parcours").alias("key"))
    listed = read_table(spark, folder, "hierarchy_sheet").select(normalize_key("id_parcours").alias("key"))
    return stored.unionByName(listed).where("key IS NOT NULL").distinct()


def rows_to_correct(sheet: DataFrame, result: LoadResult) -> DataFrame:
    """The rows of the sheet that were rejected as students or as enrolments: workbook, the cells as
    delivered, ``erreurs`` (the columns at fault) and ``ligne`` (the row's place in its workbook). Exact
    copies are one row."""
    faults = None
    for name in ("etudiants", "inscriptions"):
        found = result.loads[name].rows.where(F.col("_status").isin(list(REJECT_CLASSES))).select(F.col("_order._row_id").alias("_row_id"), "_columns")
        faults = found if faults is None else faults.unionByName(found)
    rows = sheet.join(faults, "_row_id").groupBy("src_file", "src_row", *ENROLMENT_CELLS)
    errors = F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("_columns")))), ", ")
    return rows.agg(errors.alias("erreurs")).select(
        F.concat(F.lit(PREFIX), "src_file").alias("workbook"), *[F.nullif(F.col(c), F.lit("")).alias(c) for c in ENROLMENT_CELLS], "erreurs", F.col("src_row").cast("string").alias("ligne"))


def correction_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the enrolment sheet into empty tables and write, for each workbook with rejected rows, one that
    holds them and what is wrong with each. Returns what the written workbooks hold.

    A faculty corrects the cells and delivers the workbook like any other; the two added columns are
    ignored then.
    """
    sheet = read_sheet(spark, folder, "enrolment_sheet")
    result = load_enrolment_tables(stage_enrolments(sheet), empty_tables(), known_tracks(spark, folder), Checkpointer(spark))
    out = create_folder(new_run_dir(spark, "corrections"))
    write_workbooks(rows_to_correct(sheet, result), out, order="CAST(ligne AS BIGINT)")
    columns = [TRACK_COLUMN if c == TRACK_ALIAS else c for c in ENROLMENT_CELLS]
    read = read_workbooks(spark, out, ["ligne", "erreurs", *columns]).withColumnRenamed(TRACK_COLUMN, TRACK_ALIAS)
    return read.select(F.col("src_file").alias("workbook"), "ligne", "erreurs", *ENROLMENT_CELLS)
