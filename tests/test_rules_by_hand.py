"""Rules that the given tables don't exercise, each on a few made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matricula.operators.components import connected_components
from matricula.plans import analytics, checking, loading, upserts
from matricula.plans.enrolment import enrolment_rows, enrolment_statuses, stage_enrolments
from matricula.sinks.jdbc import delivery_plan
from matricula.sinks.store import prepared_tables
from matricula.sources.tables import read_table
from matricula.spec import PARCOURS
from tests import sheets as S


def test_history_is_ordered_by_code_before_track(spark):
    rows = [("s", "2020-2021", "L1", "A", "e2"), ("s", "2020-2021", "L1", "B", "e1")]
    enrolments = spark.createDataFrame(rows, "code_etudiant string, annee_universitaire string, niveau string, id_parcours string, code_inscription string")
    found = analytics.histories(enrolments.select("code_etudiant").distinct(), enrolments).first()
    assert [e.code_inscription for e in found.enrolments] == ["e1", "e2"] and found.n_years == 1


def test_padded_token_stays_a_track_key(spark, sf_small):
    sheet = read_table(spark, sf_small, "enrolment_sheet").limit(1)
    staged = stage_enrolments(sheet.withColumn("id_parcours_caractere", F.lit(" NA ")))
    assert enrolment_rows(staged).first().id_parcours == "NA"


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(f"{i:04d}", f"{i + 1:04d}") for i in range(150)], "src string, dst string")
    nodes = spark.createDataFrame([(f"{i:04d}",) for i in range(152)], "node string")
    found = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert {found[f"{i:04d}"] for i in range(151)} == {"0000"} and found["0151"] == "0151"


def test_late_workbooks_ignore_the_session_time_zone(spark, sf_small):
    expected = sorted(checking.late_workbooks(spark, sf_small).select("src_file", "days_late").collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert sorted(checking.late_workbooks(spark, sf_small).select("src_file", "days_late").collect()) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_delivery_keeps_descriptions(spark):
    row = ("p", "c", "l", "kept", "m", 2000, 2001)
    stored = spark.createDataFrame([row], PARCOURS.schema)
    loaded = spark.createDataFrame([(*row[:3], None, *row[4:])], PARCOURS.schema)
    inserts, updates = delivery_plan({"parcours": loaded}, {"parcours": stored})["parcours"]
    assert inserts.count() == 0 and updates.count() == 0


def test_stages_need_only_their_sheets_and_follow_changes(spark, sf_small, tmp_path):
    sheet = read_table(spark, sf_small, "enrolment_sheet")
    sheet.write.parquet(f"{tmp_path}/one/enrolment_sheet.parquet")
    assert loading.load_students(spark, f"{tmp_path}/one").count() == loading.load_students(spark, sf_small).count()
    for name in ("institution_sheet", "hierarchy_sheet"):
        read_table(spark, sf_small, name).write.parquet(f"{tmp_path}/two/{name}.parquet")
    before = loading.load_tracks(spark, f"{tmp_path}/two").count()
    assert loading.load_hierarchy(spark, f"{tmp_path}/two").where("entity = 'parcours'").count() == before > 5
    few = read_table(spark, sf_small, "hierarchy_sheet").orderBy("src_row").limit(5)
    few.write.mode("overwrite").parquet(f"{tmp_path}/two/hierarchy_sheet.parquet")
    assert loading.load_tracks(spark, f"{tmp_path}/two").count() <= 5


def test_store_drift_takes_the_newest_value_of_each_detail(spark, sf_small, tmp_path):
    base = read_table(spark, sf_small, "enrolment_sheet").limit(1)
    empty = base.withColumns({c: F.lit(None).cast("string") for c, kind in base.dtypes if kind == "string" and c != "src_file"})

    def row(day, **cells):
        at = {"received_at": F.lit(dt.datetime(2024, 1, day)), "src_row": F.lit(day).cast("bigint")}
        return empty.withColumns(at | {c: F.lit(v) for c, v in cells.items()})

    sheet = row(1, code_etudiant=" S1 ", nom="Old", mail="a@x", bacc_annee="2014.0").unionByName(row(2, code_etudiant="S1", nom="New", mail=" "))
    sheet.write.parquet(f"{tmp_path}/enrolment_sheet.parquet")
    stored = read_table(spark, sf_small, "student_store").limit(1)
    details = {c: F.lit(None).cast(kind) for c, kind in stored.dtypes}
    one = stored.withColumns(details | {"code_etudiant": F.lit("S1"), "nom": F.lit("Old"), "mail": F.lit("a@x"), "bacc_annee": F.lit(2013)})
    one.unionByName(one.withColumn("code_etudiant", F.lit("s1"))).write.parquet(f"{tmp_path}/student_store.parquet")
    found = {r.code_etudiant: r for r in upserts.student_store_drift(spark, str(tmp_path)).collect()}
    assert (found["S1"].in_sheet, found["S1"].changed) == (True, ["bacc_annee", "nom"])
    assert (found["s1"].in_sheet, found["s1"].last_received_at, found["s1"].changed) == (False, None, [])


def test_missing_tables_are_created_once(spark, tmp_path):
    spark.createDataFrame([("p", "c", "l", None, "m", 2000, 2001)], PARCOURS.schema).write.parquet(f"{tmp_path}/parcours")
    first = {r.table_name: r for r in prepared_tables(spark, str(tmp_path)).collect()}
    assert len(first) == 8 and {t for t, r in first.items() if not r.created} == {"parcours"} and first["parcours"].n_rows == 1
    assert "date_creation int" in first["parcours"].columns
    assert not any(r.created for r in prepared_tables(spark, str(tmp_path)).collect())


def test_only_enrolments_that_share_a_key_are_compared(spark):
    rows = [S.student(f"S{i}", code_inscription=f"E{i}") for i in range(40)]
    rows += [S.student("S1", code_inscription="E1", niveau="L2"), S.student("S2", code_inscription="other")]
    written = {}

    def materialize(name, df):
        written[name] = df.checkpoint()
        return written[name]

    keys = [spark.createDataFrame([(k,) for k in values], "key string") for values in ([f"S{i}" for i in range(40)], ["2020-2021"], ["P1"])]
    found = enrolment_statuses(stage_enrolments(S.enrolments(spark, rows)), *keys, materialize=materialize)
    status = [r["_status"] for r in found.orderBy("src_row").collect()]
    assert status == ["accepted", "superseded"] + ["accepted"] * 39 + ["unique"]
    assert written["_shared_keys"].count() == 2
