"""Faulty enrolment rows mended or sent back, deliveries compared, and former students purged. All rows are
made up."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from matricula.plans.corrections import correction_workbooks, known_tracks
from matricula.plans.enrolment import stage_enrolments
from matricula.plans.load import empty_tables, load_enrolment_tables
from matricula.plans.purging import first_calendar_year, inactive_students, without_details
from matricula.plans.repair import repair_enrolments, repaired_tracks, repaired_year
from matricula.plans.shift import delivery_shifts, length_counts
from matricula.sinks.store import Checkpointer, cut_lineage
from matricula.sources.tables import read_table, with_row_id
from matricula.spec import ENROLMENT_CELLS
from tests import sheets as S

LATER = S.T0 + dt.timedelta(days=1)


def test_years_are_repaired_only_where_the_next_one_follows(spark):
    cases = {
        "2019/2020": "2019-2020", "2019 - 2020": "2019-2020", "2019-20": "2019-2020", "2019 /　20": "2019-2020", "1999-00": "1999-2000",
        "2019-2020": "2019-2020", "2019-2021": None, "2019": None, "2019-2020 bis": None, "2019--2020": None, "": None, None: None, "x2019-20": None}
    found = spark.createDataFrame([(c,) for c in cases], "year string").select("year", repaired_year(F.col("year"))).collect()
    assert dict(map(tuple, found)) == cases


def test_track_ids_mean_the_one_track_spelt_alike(spark):
    known = ["MATH-1", "MATH-12", "Phys-É", "phys-é2", "AB", "ab", "LONG", "LO"]
    asked = ["math-1", "MATH-2", "MATH-123", "PHYS-É", unicodedata.normalize("NFD", "phys-É"), "Ab", "LONGG", "LON", "LOG", "MATH-13", "AB", "zz", "", None, "x" * 99]

    def norm(s):
        return unicodedata.normalize("NFC", s).lower()

    def apart(a, b):
        longer, shorter = sorted((norm(a), norm(b)), key=len, reverse=True)
        return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))

    expected = {}
    for a in asked:
        if a is not None and a not in known:
            hits = [k for k in known if norm(k) == norm(a)] or [k for k in known if apart(a, k)]
            if len(hits) == 1:
                expected[a] = hits[0]
    found = repaired_tracks(spark.createDataFrame([(a,) for a in asked * 2], "id_parcours string"), spark.createDataFrame([(k,) for k in known], "key string"))
    assert dict(map(tuple, found.collect())) == expected and len(expected) >= 5
    assert repaired_tracks(spark.createDataFrame([("a",)], "id_parcours string"), spark.createDataFrame([], "key string")).isEmpty()


def _folder(spark, path, rows) -> str:
    S.enrolments(spark, rows).coalesce(1).write.parquet(f"{path}/enrolment_sheet.parquet")
    S.hierarchy(spark).write.parquet(f"{path}/hierarchy_sheet.parquet")
    spark.createDataFrame([("P9",)], "id_parcours string").write.parquet(f"{path}/track_store.parquet")
    return str(path)


def test_stored_enrolments_that_rest_on_a_repair(spark, tmp_path):
    folder = _folder(spark, tmp_path, [
        S.student("S1", code_inscription="E1"),
        S.student("S2", code_inscription="E2", annee_universitaire=" 2020/21 "),
        S.student("S3", code_inscription="E3", id_parcours_caractere="p9", annee_universitaire="2020 - 2021"),
        S.student("S4", code_inscription="E4", id_parcours_caractere="P22"),
        S.student("S5", code_inscription="E5", id_parcours_caractere="P"),
        S.student("S6", code_inscription="E6", annee_universitaire="2020/2021"),
        S.student("S6", code_inscription="E6", niveau="L2", received_at=LATER, src_file="later.xlsx")])
    found = {r.code_inscription: (r.annee_universitaire, r.id_parcours, r.repaired) for r in repair_enrolments(spark, folder).collect()}
    assert found == {
        "E2": ("2020-2021", "P1", ["annee_universitaire"]), "E3": ("2020-2021", "P9", ["annee_universitaire", "id_parcours"]),
        "E4": ("2020-2021", "P2", ["id_parcours"])}


def test_rejected_rows_go_back_as_delivered(spark, tmp_path):
    odd = " <a&b>\r\n\t\x01_x0041_ é "
    faulty = S.student("S2", code_inscription="E2", id_parcours_caractere="PX", bacc_annee="inconnu", adresse=odd, mail="", src_file="a b.xlsx", src_row=11)
    rows = [
        S.student("S1", code_inscription="E1", src_file="a b.xlsx", src_row=0), faulty, faulty,
        S.student("S1", code_inscription="E3", src_file="a b.xlsx", src_row=2),
        S.student("S4", code_inscription="E4", formation="F" * 30, src_file="c.xlsx"), S.student(None, code_inscription="E5", src_file="d.xlsx")]
    folder = _folder(spark, tmp_path, rows)
    back = cut_lineage(correction_workbooks(spark, folder))
    found = {(r.workbook, r.ligne): r for r in back.collect()}
    assert {k: r.erreurs for k, r in found.items()} == {
        ("corrections_a b.xlsx", "11"): "bacc_annee, code_etudiant, id_parcours",
        ("corrections_a b.xlsx", "2"): "annee_universitaire, code_etudiant, id_parcours, niveau", ("corrections_c.xlsx", "4"): "formation"}
    row = found["corrections_a b.xlsx", "11"]
    assert back.count() == 3 and row.adresse == odd and row.mail is None and row.id_parcours_caractere == "PX"

    again = back.select(F.col("workbook").alias("src_file"), F.col("ligne").cast("bigint").alias("src_row"), F.lit(LATER).alias("received_at"), *ENROLMENT_CELLS)
    sheet = read_table(spark, folder, "enrolment_sheet")
    tracks = known_tracks(spark, folder)

    def stored(sheet):
        tables = load_enrolment_tables(stage_enrolments(cut_lineage(with_row_id(sheet))), empty_tables(), tracks, Checkpointer(spark)).tables
        return {name: {tuple(r) for r in tables[name].collect()} for name in ("annees_universitaires", "etudiants", "inscriptions")}

    assert stored(sheet) == stored(sheet.unionByName(again))


def test_a_new_workbook_is_compared_with_stored_counts(spark, odd):
    """The same result as from the whole sheet, though only the last workbooks are read."""
    counts = cut_lineage(length_counts(read_table(spark, odd, "enrolment_sheet")))
    border = counts.agg(F.percentile_approx("received_at", 0.9)).first()[0]
    starts = counts.groupBy("src_file").agg(F.min("received_at").alias("start"))
    new = counts.join(starts.where(F.col("start") > F.lit(border)), "src_file", "left_semi")
    old = counts.join(starts.where(F.col("start") <= F.lit(border)), "src_file", "left_semi")
    found = {tuple(r) for r in delivery_shifts(new, old).collect()}
    assert found and found == {tuple(r) for r in delivery_shifts(counts).join(new.select("src_file").distinct(), "src_file").collect()}
    assert delivery_shifts(counts.where("false")).isEmpty()


def test_an_emptied_column_raises_the_alarm(spark):
    rows = [S.student(f"S{i:03}", mail=f"s{i % 9}@example.org", src_file=f"f{i % 3}.xlsx", received_at=S.T0 + dt.timedelta(days=i % 3)) for i in range(300)]
    rows += [S.student(f"T{i:03}", mail="N/A", src_file="new.xlsx", received_at=S.T0 + dt.timedelta(days=9)) for i in range(100)]
    found = delivery_shifts(length_counts(S.enrolments(spark, rows)))
    assert [(r.src_file, r.column_name, r.distance) for r in found.where("alarm").collect()] == [("new.xlsx", "mail", 1.0)]


def test_purged_students_cannot_be_found_again(spark):
    stored = spark.createDataFrame([("A", "2010-2011"), ("B", "2010-2011"), ("C", "2010-11"), (None, "2020-2021"), ("D", None)], "code_etudiant string, annee_universitaire string")
    rows = [S.student(" A ", annee_universitaire="2012-2013"), S.student("B", annee_universitaire="2016-2017"), S.student("E", annee_universitaire="2015-2016"), S.student(None)]
    sheet = S.enrolments(spark, rows + rows[:1])
    gone = cut_lineage(inactive_students(stored, sheet))
    assert {tuple(r) for r in gone.collect()} == {("A", "2012-2013", 1, 2), ("E", "2015-2016", 0, 1)}
    code = F.trim("code_etudiant")
    left = without_details(stored, F.col("code_etudiant"), gone, ["code_etudiant"]), without_details(sheet, code, gone, ["code_etudiant", "nom"])
    assert [t.count() for t in left] == [5, 5] and left[1].where("nom IS NULL AND code_etudiant IS NULL AND niveau = 'L1'").count() == 3
    assert inactive_students(*left).isEmpty()
    assert inactive_students(stored.where("false"), sheet.where("false")).isEmpty()
    years = spark.createDataFrame([("2019-2020",), ("2019-2021",), ("2019-2020\n",), ("2019/2020",), (None,)], "y string")
    assert [r[0] for r in years.select(first_calendar_year(F.col("y"))).collect()] == [2019, None, None, None, None]
