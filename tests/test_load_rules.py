"""The load rules on hand-made sheets: one status per row, first and last rows,
uniqueness, quarantine and all-or-nothing groups, upserts and reloads."""

from __future__ import annotations

from pyspark.sql import functions as F

from matricula.plans.load import run_load
from tests import sheets as S


def statuses(result, entity="inscriptions"):
    rows = result.loads[entity].rows.orderBy("src_row").collect()
    return [(r.code_inscription if entity == "inscriptions" else None, r["_status"]) for r in rows]


def enrol_status(result):
    return [r["_status"] for r in result.loads["inscriptions"].rows.orderBy("src_row").collect()]


def test_one_orphan_among_valid_rows(spark):
    rows = [S.student(f"S{i}", code_inscription=f"E{i}") for i in range(30)]
    rows.insert(17, S.student("S99", code_inscription="EX", id_parcours_caractere="PX"))
    res = run_load(spark, S.sheets(spark, rows))
    st = enrol_status(res)
    assert st.count("accepted") == 30 and st[17] == "fk"


def test_later_row_supersedes(spark):
    rows = [S.student("S1", code_inscription="E1", niveau="L1"), S.student("S1", code_inscription="E1", niveau="L2")]
    res = run_load(spark, S.sheets(spark, rows))
    assert enrol_status(res) == ["superseded", "accepted"]
    assert [r.niveau for r in res.tables["inscriptions"].collect()] == ["L2"]


def test_shared_tuple_is_unique_then_stored_holder_wins(spark):
    rows = [S.student("S1", code_inscription="E1"), S.student("S1", code_inscription="E2")]
    res = run_load(spark, S.sheets(spark, rows))
    assert enrol_status(res) == ["accepted", "unique"]
    stored = spark.createDataFrame(
        [("E2", "S1", "2020-2021", "P1", "L1", "FI")],
        "code_inscription string, code_etudiant string, annee_universitaire string, id_parcours string, niveau string, formation string",
    )
    current = {k: None for k in res.tables}
    current["inscriptions"] = stored
    again = run_load(spark, S.sheets(spark, rows), current)
    assert enrol_status(again) == ["unique", "accepted"]


def test_superseded_row_does_not_come_back(spark):
    rows = [
        S.student("S1", code_inscription="E1", niveau="L1"),
        S.student("S1", code_inscription="E2", niveau="L2"),
        S.student("S1", code_inscription="E1", niveau="L2"),
    ]
    res = run_load(spark, S.sheets(spark, rows))
    assert enrol_status(res) == ["superseded", "accepted", "unique"]


def test_overlong_values_name_every_column(spark):
    rows = [
        S.student("S1", code_inscription="E1", sexe="é" * 20),
        S.student("S2", code_inscription="E2", nom="N" * 101, mail="m" * 101),
    ]
    res = run_load(spark, S.sheets(spark, rows))
    st = {r.code_etudiant: (r["_status"], r["_columns"]) for r in res.loads["etudiants"].rows.collect()}
    assert st["S1"] == ("accepted", [])
    assert st["S2"] == ("data", ["mail", "nom"])
    assert enrol_status(res) == ["accepted", "fk"]


def test_overlong_year_is_set_aside(spark):
    rows = [S.student("S1", code_inscription="E1"), S.student("S2", code_inscription="E2", annee_universitaire="2024-2025x")]
    res = run_load(spark, S.sheets(spark, rows))
    years = {r.annee: r["_status"] for r in res.loads["annees_universitaires"].rows.collect()}
    assert years == {"2020-2021": "accepted", "2024-2025x": "data"}
    assert enrol_status(res) == ["accepted", "data"]


def test_first_student_row_wins_and_is_never_filled(spark):
    rows = [
        S.student("S1", code_inscription="E1", mail=None),
        S.student(" S1", code_inscription="E2", niveau="L2", mail="s1@mail.example"),
    ]
    res = run_load(spark, S.sheets(spark, rows))
    students = res.tables["etudiants"].collect()
    assert len(students) == 1 and students[0].mail is None


def test_rejected_first_row_orphans_the_student(spark):
    rows = [
        S.student("S1", code_inscription="E1", bacc_annee="inconnu"),
        S.student("S1", code_inscription="E2", niveau="L2"),
    ]
    res = run_load(spark, S.sheets(spark, rows))
    assert res.tables["etudiants"].count() == 0
    assert enrol_status(res) == ["fk", "fk"]


def test_institution_without_name_cancels_the_hierarchy(spark):
    rows = [S.student("S1", code_inscription="E1")]
    res = run_load(spark, S.sheets(spark, rows, inst_rows=[("I1", None, "Public")]))
    assert not res.written["institutions"] and not res.written["parcours"]
    assert res.written["inscriptions"]
    assert enrol_status(res) == ["fk"]
    report = {(r.entity, r.status): r.n for r in res.report(spark).collect()}
    assert report[("institutions", "other")] == 1
    assert sum(n for (e, _), n in report.items() if e == "composantes") == 0


def test_unknown_institution_cancels_group_two_only(spark):
    rows = [S.student("S1", code_inscription="E1")]
    hier = [{}, {"id_parcours": "P2", "composante": "C9", "institution_id": "NOPE"}]
    res = run_load(spark, S.sheets(spark, rows, hier_rows=hier))
    assert res.written["institutions"] and not res.written["composantes"] and not res.written["parcours"]


def test_statuses_add_up_and_survive_repartitioning(spark):
    rows = []
    for i in range(40):
        rows.append(S.student(f"S{i % 7}", code_inscription=f"E{i % 13}", niveau=f"L{i % 3}", src_row=i))
    rows.append(dict(rows[5]))  # an exact copy of a row
    sh = S.sheets(spark, rows)
    res = run_load(spark, sh)
    total = sum(r.n for r in res.report(spark).where(F.col("entity") == "inscriptions").collect())
    assert total == len(rows)
    base = sorted(statuses(res))
    sh.enrolments = sh.enrolments.repartition(5).checkpoint()
    assert sorted(statuses(run_load(spark, sh))) == base


def test_missing_optional_column_overwrites_with_null(spark):
    from matricula.operators.merge import upsert
    from matricula.spec import DOMAINES

    stored = spark.createDataFrame([("D1", "Old", "kept"), ("D2", "Other", None)], "code string, label string, description string")
    source = spark.createDataFrame([("D1", None, None)], "code string, label string, description string")
    out = {r.code: (r.label, r.description) for r in upsert(stored, source, DOMAINES).collect()}
    assert out == {"D1": (None, "kept"), "D2": ("Other", None)}


def test_absent_optional_column_reads_null_and_required_raises(spark):
    import pytest

    from matricula.plans.enrolment import stage_enrolments

    sheet = S.enrolments(spark, [S.student("S1", code_inscription="E1", adresse="Lot 2")])
    staged = stage_enrolments(sheet.drop("adresse").withColumnRenamed("id_parcours_caractere", "id_parcours"))
    row = staged.first()
    assert row.adresse is None and row.id_parcours == "P1"
    with pytest.raises(ValueError, match="nom"):
        stage_enrolments(sheet.drop("nom"))


def test_create_tables_keeps_existing(spark, tmp_path):
    from matricula.sinks.store import create_tables
    from matricula.spec import LOAD_ORDER

    root = str(tmp_path / "registry")
    spark.createDataFrame([("D1", "x", None)], "code string, label string, description string").write.parquet(f"{root}/domaines")
    paths = create_tables(spark, root)
    assert list(paths) == list(LOAD_ORDER)
    assert spark.read.parquet(paths["domaines"]).count() == 1
    assert spark.read.parquet(paths["etudiants"]).count() == 0


def test_jdbc_delivery_plan_inserts_new_and_updates_changed(spark):
    from matricula.sinks.jdbc import delivery_plan, plan_summary

    new = spark.createDataFrame(
        [("D1", "Sciences", None), ("D2", "Lettres", None), ("D3", "Droit", None)],
        "code string, label string, description string",
    )
    current = spark.createDataFrame([("D1", "Sciences", None), ("D2", "Lettres anciennes", None)], "code string, label string, description string")
    plan = delivery_plan({"domaines": new}, {"domaines": current})
    inserts, updates = plan["domaines"]
    assert [r.code for r in inserts.collect()] == ["D3"]
    assert [(r.code, r.label) for r in updates.collect()] == [("D2", "Lettres")]
    summary = plan_summary(spark, plan).collect()
    assert [(r.table_name, r.delivery_order, r.rows_to_insert, r.rows_to_update) for r in summary] == [("domaines", 1, 1, 1)]


def test_runs_chain_through_their_manifests(spark, tmp_path):
    from matricula.plans.load import read_run, write_load

    rows = [S.student("S1", code_inscription="E1"), S.student("S2", code_inscription="E2")]
    first_dir, second_dir = str(tmp_path / "run1"), str(tmp_path / "run2")
    write_load(spark, S.sheets(spark, rows), first_dir)
    current, paths = read_run(spark, first_dir)
    assert current["inscriptions"].count() == 2 and paths["inscriptions"] == [f"{first_dir}/inscriptions"]
    more = rows + [S.student("S3", code_inscription="E3")]
    write_load(spark, S.sheets(spark, more, inst_rows=[("I1", None, "Public")]), second_dir, current, paths)
    after, after_paths = read_run(spark, second_dir)
    assert after["inscriptions"].count() == 3
    # the hierarchy was cancelled in the second run: its tables stay at the first run's version
    assert after_paths["parcours"] == paths["parcours"]
