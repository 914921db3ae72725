"""Repairing deliveries: workbooks taken back, unknown track ids matched with known ones, and misspelt keys
mended before a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.functions.text import WHITESPACE, normalize_key
from matricula.functions.unicode import nfc_lower
from matricula.plans.enrolment import stage_enrolments
from matricula.plans.corrections import known_tracks
from matricula.plans.load import empty_tables, load_enrolment_tables
from matricula.session import new_run_dir
from matricula.sinks.store import TableWriter, cut_lineage
from matricula.sources.tables import read_sheet, read_table
from matricula.spec import ENROLMENT_STAGE, INSCRIPTIONS


def most_overlapping_workbook(sheet: DataFrame) -> str | None:
    """The workbook with the most enrolment codes that others hold too; of equals, the first by name."""
    held = sheet.select("src_file", normalize_key("code_inscription").alias("code")).distinct()
    shared = held.where("code IS NOT NULL").groupBy("code").agg(F.count("*").alias("files")).where("files > 1")
    counts = held.join(shared, "code", "left").groupBy("src_file").agg(F.count("files").alias("n"))
    first = counts.orderBy(F.desc("n"), "src_file").first()
    return first.src_file if first else None


def retract_workbook(spark: SparkSession, folder: str, src_file: str | None = None) -> DataFrame:
    """Take a workbook back out of the loaded years, students and enrolments, as if it had never come.

    Whatever its rows had overridden, blocked or supplied follows from the remaining rows, so these
    are loaded anew, into a run folder of their own with their reject table; the earlier version
    stays. Returns each enrolment that differs: removed, added or changed, as it is afterwards.
    """
    sheet = read_sheet(spark, folder, "enrolment_sheet")
    src_file = src_file or most_overlapping_workbook(sheet)
    tracks = read_table(spark, folder, "track_store").select(F.col("id_parcours").alias("key"))

    def load(rows: DataFrame, purpose: str) -> DataFrame:
        write = TableWriter(spark, new_run_dir(spark, purpose))
        result = load_enrolment_tables(stage_enrolments(rows), empty_tables(), tracks, write)
        rejects = [result.loads[name].rejects() for name in ENROLMENT_STAGE]
        rejects[0].unionByName(rejects[1]).unionByName(rejects[2]).write.parquet(write.path("_rejects"))
        return result.tables["inscriptions"].select(F.col("code_inscription"), F.struct(*INSCRIPTIONS.column_names[1:]).alias("row"))

    before = load(sheet, "before-retraction").withColumnRenamed("row", "old")
    after = load(sheet.where(~F.col("src_file").eqNullSafe(F.lit(src_file))), "after-retraction")
    both = before.join(after, "code_inscription", "full").where(~F.col("old").eqNullSafe(F.col("row")))
    change = F.when(F.col("row").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    return both.select("code_inscription", change.alias("change"), "row.*")


def shortened(text: Column, most: int) -> Column:
    """All that is left of a text without up to ``most`` of its characters."""
    found = F.array(text)
    for _ in range(most):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, lambda s: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(s), F.lit(1))),
            lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.char_length(s))))))))
    return found


def track_key_suggestions(spark: SparkSession, folder: str, most: int = 2) -> DataFrame:
    """For each unknown track id of the enrolment sheet, the known ones at the smallest edit distance,
    if that is at most ``most``.

    Two ids within that distance become equal when each loses up to ``most`` characters. So they
    are joined on what is left of them, and only pairs that meet are measured. An id longer than
    every known one by more than ``most`` can't match and isn't shortened.
    """
    known = read_table(spark, folder, "hierarchy_sheet").select(normalize_key("id_parcours").alias("known")).where("known IS NOT NULL").distinct()
    known = cut_lineage(known.withColumn("form", nfc_lower("known")), "known-tracks")
    asked = read_table(spark, folder, "enrolment_sheet").groupBy(normalize_key("id_parcours_caractere").alias("missing_key")).agg(F.count("*").alias("n_rows"))
    asked = asked.where("missing_key IS NOT NULL").join(known, F.col("missing_key") == F.col("known"), "left_anti")
    asked = cut_lineage(asked.withColumn("asked", nfc_lower("missing_key")), "unknown-tracks")
    longest = (known.agg(F.max(F.char_length("form"))).first()[0] or 0) + most
    left = asked.where(F.char_length("asked") <= longest).select("missing_key", "asked", F.explode(shortened(F.col("asked"), most)).alias("rest"))
    pairs = left.join(known.select("known", "form", F.explode(shortened(F.col("form"), most)).alias("rest")), "rest")
    near = pairs.select("missing_key", "known", F.levenshtein("asked", "form").alias("distance")).where(F.col("distance") <= most).distinct()
    by_distance = near.groupBy("missing_key", "distance").agg(F.array_sort(F.collect_list("known")).alias("candidates"))
    best = by_distance.groupBy("missing_key").agg(F.min(F.struct("distance", "candidates")).alias("best"))
    return asked.join(best, "missing_key", "left").select(
        "missing_key", "n_rows", "best.distance", F.coalesce("best.candidates", F.array().cast("array<string>")).alias("candidates"))


def repaired_year(year: Column) -> Column:
    """'2019-2020' for a year written '2019/2020', '2019 - 2020' or '2019-20'; NULL for any other text."""
    start, end = (F.regexp_extract(year, rf"\A([0-9]{{4}})[{WHITESPACE}]*[-/][{WHITESPACE}]*([0-9]{{4}}|[0-9]{{2}})\z", n) for n in (1, 2))
    following = F.lpad((start.try_cast("int") + 1).cast("string"), 4, "0")
    return F.when((end == following) | (end == F.right(following, F.lit(2))), F.concat(start, F.lit("-"), following))


def repaired_tracks(asked: DataFrame, known: DataFrame) -> DataFrame:
    """(id_parcours, track): for each unknown id of ``asked`` the one track of ``known`` (key) that it
    probably means.

    That is the track spelt alike but for case and Unicode form or, if there is none, but for one character
    too many or too few. Ids that may mean several tracks are left out.
    """
    unknown = asked.where("id_parcours IS NOT NULL").distinct().join(known, F.col("id_parcours") == F.col("key"), "left_anti")
    unknown = cut_lineage(unknown.withColumn("asked", nfc_lower("id_parcours")), "unknown-tracks")
    known = cut_lineage(known.withColumn("form", nfc_lower("key")), "known-tracks")
    longest = (known.agg(F.max(F.char_length("form"))).first()[0] or 0) + 1
    left = unknown.where(F.char_length("asked") <= longest).withColumn("rest", F.explode(shortened(F.col("asked"), 1)))
    pairs = left.join(known.withColumn("rest", F.explode(shortened(F.col("form"), 1))), "rest")
    distance = F.abs(F.char_length("asked") - F.char_length("form"))
    # Two ids of one length that share a rest differ in more than one character too many or too few.
    near = pairs.where((F.col("asked") == F.col("form")) | (distance == 1)).groupBy("id_parcours", distance.alias("distance")).agg(
        F.min("key").alias("track"), F.max("key").alias("last"))
    best = near.groupBy("id_parcours").agg(F.min(F.struct("distance", "track", "last")).alias("best"))
    return best.where("best.track = best.last").select("id_parcours", "best.track")


def repair_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """Mend misspelt academic years and track ids of the enrolment sheet, then load it into empty tables.

    A new run folder gets the tables, the remaining rejects (``_rejects``) and ``repairs``: each mended cell
    by its place, with its old and new value. Returns the stored enrolments that rest on a repair, and of
    which columns.
    """
    write = TableWriter(spark, new_run_dir(spark, "repaired"))
    tracks = known_tracks(spark, folder)
    staged = stage_enrolments(read_sheet(spark, folder, "enrolment_sheet"))
    # Written first, so that Spark knows how few they are and doesn't shuffle the sheet for them.
    mended = cut_lineage(repaired_tracks(staged.select("id_parcours"), tracks), "repaired-tracks")
    old_year = normalize_key("annee_universitaire")
    staged = staged.join(mended, "id_parcours", "left").withColumn("year", F.nullif(repaired_year(old_year), old_year))
    changes = {"annee_universitaire": (old_year, F.col("year")), "id_parcours": (F.col("id_parcours"), F.col("track"))}
    changes = F.array_compact(F.array(*[
        F.when(new.isNotNull(), F.struct(F.lit(c).alias("column_name"), old.alias("old_value"), new.alias("new_value"))) for c, (old, new) in changes.items()]))
    repairs = write("repairs", staged.select("_row_id", "src_file", "src_row", F.inline(changes)))

    clean = staged.withColumns({"annee_universitaire": F.coalesce("year", "annee_universitaire"), "id_parcours": F.coalesce("track", "id_parcours")})
    result = load_enrolment_tables(clean.drop("year", "track"), empty_tables(), tracks, write)
    rejects = [result.loads[name].rejects() for name in ENROLMENT_STAGE]
    rejects[0].unionByName(rejects[1]).unionByName(rejects[2]).write.parquet(write.path("_rejects"))
    repaired = repairs.groupBy("_row_id").agg(F.array_sort(F.collect_set("column_name")).alias("repaired"))
    stored = result.loads["inscriptions"].rows.where("_status = 'accepted'").withColumn("_row_id", F.col("_order._row_id"))
    return stored.join(repaired, "_row_id").select(*INSCRIPTIONS.column_names, "repaired")
