"""Approximate monitors against exact counts, and identity jobs against brute force."""

from __future__ import annotations

import duckdb

from matricula.plans import analytics
from matricula.plans.loading import load_students
from tests.conftest import data_dir


def test_approx_top_tracks_against_exact(spark, sf_small):
    folder = data_dir("sf0.01")
    con = duckdb.connect()
    from matricula.plans.duck import key

    exact = dict(con.execute(
        f"SELECT {key('id_parcours_caractere')} AS k, count(*) FROM '{folder}/enrolment_sheet.parquet' GROUP BY k").fetchall())
    n = sum(exact.values())
    got = {r.id_parcours: r.n_rows for r in analytics.approx_top_tracks(spark, folder).collect()}
    for k, c in exact.items():
        if k is not None and c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.01 * n
        assert abs(est - exact[k]) <= 0.001 * n


def test_top_tracks_do_not_gather_all_counts_in_one_task(spark, sf_small, capsys):
    analytics.approx_top_tracks(spark, sf_small).explain()
    assert "Window" not in capsys.readouterr().out


def test_approx_distinct_students_within_two_percent(spark):
    folder = data_dir("sf0.01")
    from matricula.plans.duck import key

    con = duckdb.connect()
    exact = dict(con.execute(
        f"SELECT {key('annee_universitaire')}, count(DISTINCT {key('code_etudiant')}) FROM '{folder}/enrolment_sheet.parquet' GROUP BY 1"
    ).fetchall())
    got = {r.annee_universitaire: r.n_students for r in analytics.approx_distinct_students(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.02 * max(v, 1)


def _brute_pairs(rows):
    import unicodedata

    def n(v):
        return None if v is None else unicodedata.normalize("NFC", v).lower()

    out = {}
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            lo, hi = sorted([a.code_etudiant, b.code_etudiant])
            reasons = []
            if n(a.cin) is not None and n(a.cin) == n(b.cin):
                reasons.append("cin")
            if n(a.mail) is not None and n(a.mail) == n(b.mail):
                reasons.append("mail")
            if None not in (n(a.nom), n(a.prenoms), a.naissance_date) and (n(a.nom), n(a.prenoms), a.naissance_date) == (
                n(b.nom), n(b.prenoms), b.naissance_date):
                reasons.append("name_birth")
            if reasons:
                out[(lo, hi)] = reasons
    return out
