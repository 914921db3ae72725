"""Enrolment figures kept up to date delivery by delivery, and how each delivery revised them.

What a delivery changes follows from counts alone. Each enrolment code claims one place: a student,
year, track and level. A later row with the code moves the claim, and a place counts as one stored
enrolment while any code claims it, whoever holds it. So figures change when a place's number of
claims, or a student's number of places in a programme, leaves or reaches zero. All running sums are over
arrivals, after one row per key and arrival is left, so a key in a third of all rows is no larger task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matricula.functions.text import normalize_key, over_limit_columns
from matricula.plans.enrolment import enrolment_rows, stage_enrolments, student_load, year_load
from matricula.session import new_run_dir
from matricula.sinks.store import TableWriter, cut_lineage
from matricula.sources.tables import read_sheet
from matricula.spec import ENROLMENT_KEYS, INSCRIPTIONS

PLACE = list(INSCRIPTIONS.unique)
GROUP = ["mention_id", "annee_universitaire"]


def passing_rows(sheet: DataFrame, tracks: DataFrame) -> DataFrame:
    """The enrolment rows with all keys, within length limits and with known parents. A student's
    first row decides on them, so later deliveries never change which rows pass."""
    staged = stage_enrolments(sheet)
    rows = enrolment_rows(staged).na.drop(subset=list(ENROLMENT_KEYS)).where(F.size(over_limit_columns(INSCRIPTIONS.limits)) == 0)
    years = year_load(staged).accepted().select(F.col("annee").alias("annee_universitaire"))
    students = student_load(staged).accepted().select("code_etudiant")
    return rows.join(years, "annee_universitaire", "left_semi").join(tracks, "id_parcours", "left_semi").join(students, "code_etudiant", "left_semi")


def turning_points(changes: DataFrame, keys: list[str]) -> DataFrame:
    """When the running total of ``change`` of each key leaves zero (1) or reaches it again (-1)."""
    net = changes.groupBy(*keys, "received_at").agg(F.sum("change").alias("change"))
    net = net.withColumn("_total", F.sum("change").over(Window.partitionBy(*keys).orderBy("received_at")))
    there, before = F.col("_total") > 0, F.col("_total") - F.col("change") > 0
    return net.select(*keys, "received_at", (there.cast("int") - before.cast("int")).alias("change")).where("change != 0")


def revisions(sheet: DataFrame, programmes: DataFrame) -> DataFrame:
    """One row per arrival, programme and year whose number of stored enrolments or of their students
    the arrival changed, with the numbers after and before.

    ``programmes`` (id_parcours, mention_id) has one row for each known track; tracks without a
    programme count as one of their own, NULL.
    """
    claims = passing_rows(sheet, programmes).groupBy("code_inscription", "received_at").agg(F.max(F.struct("_order", F.struct(*PLACE).alias("place"))).alias("last"))
    former = F.lag("last.place").over(Window.partitionBy("code_inscription").orderBy("received_at"))
    moves = F.array(F.struct(F.col("last.place").alias("place"), F.lit(1).alias("change")), F.struct(former.alias("place"), F.lit(-1).alias("change")))
    moves = claims.select("received_at", moves.alias("moves")).select("received_at", F.inline("moves")).where("place IS NOT NULL")
    places = turning_points(moves.select("received_at", "place.*", "change"), PLACE).join(programmes, "id_parcours")
    places = cut_lineage(places.select(*GROUP, "code_etudiant", "received_at", "change"), "claimed-places")

    students = turning_points(places, [*GROUP, "code_etudiant"])
    both = places.select(*GROUP, "received_at", F.col("change").alias("e"), F.lit(0).alias("s")).unionByName(
        students.select(*GROUP, "received_at", F.lit(0).alias("e"), F.col("change").alias("s")))
    net = both.groupBy(*GROUP, "received_at").agg(F.sum("e").alias("e"), F.sum("s").alias("s")).where("e != 0 OR s != 0")
    so_far = Window.partitionBy(*GROUP).orderBy("received_at")
    totals = net.withColumns({"n_enrolments": F.sum("e").over(so_far), "n_students": F.sum("s").over(so_far)})
    return totals.select(
        "received_at", *GROUP, "n_enrolments", "n_students",
        (F.col("n_enrolments") - F.col("e")).alias("enrolments_before"), (F.col("n_students") - F.col("s")).alias("students_before"))


def track_programmes(hierarchy: DataFrame) -> DataFrame:
    """(id_parcours, mention_id) of every track, by its first row in the hierarchy sheet."""
    rows = hierarchy.select(normalize_key("id_parcours").alias("id_parcours"), F.struct("src_file", "src_row", normalize_key("id_mention").alias("mention_id")).alias("r"))
    return rows.where("id_parcours IS NOT NULL").groupBy("id_parcours").agg(F.min("r").alias("r")).select("id_parcours", "r.mention_id")


def figure_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each delivery of enrolments revised the figures per programme and year. A new run folder
    gets these ``revisions`` and, as ``figures``, the present numbers."""
    write = TableWriter(spark, new_run_dir(spark, "figures"))
    programmes = track_programmes(read_sheet(spark, folder, "hierarchy_sheet"))
    revised = write("revisions", revisions(read_sheet(spark, folder, "enrolment_sheet"), programmes))
    latest = revised.groupBy(*GROUP).agg(F.max(F.struct("received_at", "n_enrolments", "n_students")).alias("r"))
    write("figures", latest.select(*GROUP, "r.n_enrolments", "r.n_students").where("n_enrolments > 0"))
    return revised
