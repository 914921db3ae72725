"""Figures revised delivery by delivery, against a whole load after each of them."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from matricula.plans.enrolment import stage_enrolments
from matricula.plans.figures import revisions, track_programmes
from matricula.plans.load import empty_tables, load_enrolment_tables
from matricula.sinks.store import Checkpointer, cut_lineage
from matricula.sources.tables import with_row_id
from tests import sheets as S


def test_revisions_equal_a_whole_load_after_each_delivery(spark):
    """Corrections that move enrolments, places claimed by several codes, unknown parents and copies."""
    rng = random.Random(3)
    rows = []
    for i in range(160):
        day = rng.randrange(5)
        rows.append(S.student(
            rng.choice(["S0", "S0", "S1", "S2", " S3 ", None, "S" * 60]), code_inscription=rng.choice([f"E{i % 25}", f"E{i}", None]), niveau=rng.choice(["L1", "L2"]),
            annee_universitaire=rng.choice(["2020-2021", "2021-2022", "2021-2022 bis"]), id_parcours_caractere=rng.choice(["P1", "P2", "P3", "PX"]),
            received_at=S.T0 + dt.timedelta(days=day), src_file=f"f{day}.xlsx", src_row=i))
    sheet = cut_lineage(with_row_id(S.enrolments(spark, rows + rows[:20])), "sheet")
    programmes = track_programmes(S.hierarchy(spark, [{}, {"id_parcours": "P2", "id_mention": "M2"}, {"id_parcours": "P3", "id_mention": None}, {"id_mention": "M9"}]))
    mention = {r.id_parcours: r.mention_id for r in programmes.collect()}
    assert mention == {"P1": "M1", "P2": "M2", "P3": None}

    expected, before = set(), {}
    for day in range(5):
        until = S.T0 + dt.timedelta(days=day)
        part = stage_enrolments(sheet.where(F.col("received_at") <= F.lit(until)))
        stored = load_enrolment_tables(part, empty_tables(), programmes.select("id_parcours"), Checkpointer(spark)).tables["inscriptions"]
        students = defaultdict(list)
        for r in stored.collect():
            students[mention[r.id_parcours], r.annee_universitaire].append(r.code_etudiant)
        now = {group: (len(codes), len(set(codes))) for group, codes in students.items()}
        for group in now.keys() | before.keys():
            if now.get(group, (0, 0)) != before.get(group, (0, 0)):
                expected.add((until, *group, *now.get(group, (0, 0)), *before.get(group, (0, 0))))
        before = now
    found = [tuple(r) for r in revisions(sheet, programmes).collect()]
    assert len(found) == len(expected) > 10 and set(found) == expected
    assert revisions(sheet.where("false"), programmes).isEmpty()
