"""Students' details as known when an enrolment was delivered, against a look at every row."""

from __future__ import annotations

import datetime as dt
import random

from matricula.plans.enrolment import stage_enrolments, student_rows
from matricula.plans.students import details_at_delivery, student_versions
from matricula.spec import STUDENT_ATTRIBUTES
from matricula.sources.tables import read_sheet, with_row_id
from tests import sheets as S


def looked_up(sheet) -> set:
    """For every enrolment, all rows of its student up to its delivery, one after the other."""
    rows = student_rows(stage_enrolments(sheet)).select("code_etudiant", "_order.received_at", "_order.src_file", "_order.src_row", *STUDENT_ATTRIBUTES)
    rows = sorted(rows.where("code_etudiant IS NOT NULL").collect(), key=lambda r: r[1:4])

    def known(student, until=None):
        last = dict.fromkeys(STUDENT_ATTRIBUTES)
        for r in rows:
            if r[0] == student and (until is None or r[1] <= until):
                last.update({c: r[c] for c in STUDENT_ATTRIBUTES if r[c] not in (None, "")})
        return last

    first = {}
    for r in sorted(sheet.select("received_at", "src_file", "src_row", "code_inscription", "code_etudiant").collect(), key=lambda r: r[:3]):
        if r[3] and r[3].strip():
            first.setdefault(r[3].strip(), (r[4] and r[4].strip(), r[0]))
    out = set()
    for code, (student, at) in first.items():
        if student:
            then, now = known(student, at), known(student)
            out.add((code, student, at, *then.values(), tuple(sorted(c for c in then if then[c] != now[c]))))
    return out


def test_details_match_a_look_at_every_row(spark):
    """A very active student, missing values, corrections, copies of rows and rows without keys."""
    rng = random.Random(12)
    rows = []
    for i in range(240):
        student = "S0" if i % 3 else rng.choice(["S1", " S2 ", "S3", None])
        when = dt.datetime(2020, 1, 1 + rng.randrange(20))
        rows.append(S.student(
            student, code_inscription=rng.choice([None, "", f"E{i}", f"E{i // 2}", f" E{i} "]), received_at=when, src_file=f"f{when.day}.xlsx", src_row=i,
            mail=rng.choice([None, "", "NULL", "a@example.org", "b@example.org"]), adresse=rng.choice([None, "Lot 1", "Lot 2", "lot 1"]),
            naissance_date=rng.choice(["01/02/2000", "vers 1998", None]), bacc_annee=rng.choice(["2019", "inconnu", "2018.0"])))
    sheet = with_row_id(S.enrolments(spark, rows + rows[:40]))
    expected = looked_up(sheet)
    found = details_at_delivery(sheet).collect()
    assert len(found) == len(expected) > 100
    assert {(*r[:-1], tuple(r.changed_since)) for r in found} == expected
    assert details_at_delivery(sheet.where("false")).count() == 0


def test_details_are_those_of_the_version_then_valid(spark, odd):
    versions = {}
    for v in student_versions(spark, odd).collect():
        versions.setdefault(v.code_etudiant, []).append(v)
    found = details_at_delivery(read_sheet(spark, odd, "enrolment_sheet")).collect()
    assert len({r.code_inscription for r in found}) == len(found) > 100
    for r in found:
        own = versions[r.code_etudiant]
        then = next(v for v in own if v.valid_from <= r.delivered_at and (v.valid_to is None or r.delivered_at < v.valid_to))
        assert r[3:-1] == then[4:]
        assert r.changed_since == sorted(c for c in STUDENT_ATTRIBUTES if then[c] != own[-1][c])
