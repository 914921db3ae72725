"""Jobs on stored students and on faulty deliveries, against plain Python versions."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from matricula.plans import repair, students
from tests.compare import assert_same, duck
from tests.conftest import data_dir

FOLDERS = pytest.mark.parametrize("name", ["sf0.001", "odd"])


def stored(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def form(text: str | None) -> str | None:
    return unicodedata.normalize("NFC", text).lower() if text is not None and text.strip() else None


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


@FOLDERS
def test_student_versions(spark, name):
    found = students.student_versions(spark, data_dir(name))
    assert not found.isEmpty()
    assert_same(found, duck(data_dir(name)), students.STUDENT_VERSIONS_SQL)


@FOLDERS
def test_merged_students(spark, name):
    folder = data_dir(name)
    people, home = stored(folder, "student_store"), {}
    home = {p["code_etudiant"]: p["code_etudiant"] for p in people}
    groups = defaultdict(list)
    for p in people:
        names = (form(p["nom"]), form(p["prenoms"]), p["naissance_date"])
        for kind, value in (("cin", form(p["cin"])), ("mail", form(p["mail"])), ("names", names if None not in names else None)):
            if value is not None:
                groups[kind, value].append(p["code_etudiant"])
    changed = True
    while changed:
        changed = False
        for codes in groups.values():
            least = min(home[c] for c in codes)
            for c in codes:
                changed, home[c] = changed or home[c] != least, least
    expected, held = set(), set()
    for e in sorted(stored(folder, "enrolment_store"), key=lambda e: e["code_inscription"]):
        code = home.get(e["code_etudiant"], e["code_etudiant"])
        place = (code, e["annee_universitaire"], e["id_parcours"], e["niveau"])
        if None in place or place not in held:
            expected.add((e["code_inscription"], code, e["code_etudiant"]))
        held.add(place)
    found = students.merge_duplicate_students(spark, folder)
    assert {(r.code_inscription, r.code_etudiant, r.former_code_etudiant) for r in found.collect()} == expected
    assert found.count() == len(expected)


@FOLDERS
def test_extract_hides_rare_students(spark, name):
    folder, people = data_dir(name), {}
    enrolments = [e for e in stored(folder, "enrolment_store")]
    there = {e["code_etudiant"] for e in enrolments}
    for p in stored(folder, "student_store"):
        if p["code_etudiant"] in there:
            born = p["naissance_date"] and p["naissance_date"].year
            people[p["code_etudiant"]] = (born, p["sexe"], p["nationalite"], p["bacc_serie"])
    common = Counter(people.values())
    expected = Counter(people[e["code_etudiant"]] for e in enrolments if e["code_etudiant"] in people and common[people[e["code_etudiant"]]] >= 5)
    rows = students.deidentified_extract(spark, folder, b"made up for the test").collect()
    again = students.deidentified_extract(spark, folder, b"made up for the test").collect()
    other = students.deidentified_extract(spark, folder, b"another one, made up").collect()
    assert Counter(tuple(r[c] for c in students.TRAITS) for r in rows) == expected
    assert Counter(rows) == Counter(again)
    assert not {r.pseudonym for r in rows} & ({r.pseudonym for r in other} | set(people))


def test_forecast_beats_the_constant_one(spark):
    folder = data_dir("sf0.1")
    came = defaultdict(set)
    for e in stored(folder, "enrolment_store"):
        if e["code_etudiant"] and e["annee_universitaire"]:
            came[int(e["annee_universitaire"][:4])].add(e["code_etudiant"])
    last = max(came)
    found = students.reenrolment_forecast(spark, folder).collect()
    assert len(found) == len(came[last - 1]) + len(came[last])
    judged = [r for r in found if r.annee_universitaire == f"{last}-{last + 1}"]
    constant = len(came[last - 2] & came[last - 1]) / len(came[last - 2])
    error = sum((r.probability - (r.code_etudiant in came[last])) ** 2 for r in judged)
    plain = sum((constant - (r.code_etudiant in came[last])) ** 2 for r in judged)
    assert error <= 0.95 * plain, error / plain


@FOLDERS
def test_track_suggestions(spark, name):
    folder = data_dir(name)
    found = {r.missing_key: (r.distance, r.candidates) for r in repair.track_key_suggestions(spark, folder).collect()}
    known = {r[0] for r in spark.read.parquet(f"{folder}/hierarchy_sheet.parquet").select(repair.normalize_key("id_parcours")).distinct().collect()} - {None}
    assert found and not known & set(found)
    for key, (distance, candidates) in found.items():
        apart = {k: edit_distance(form(key), form(k)) for k in known}
        least = min(apart.values(), default=9)
        assert (distance, candidates) == ((least, sorted(k for k in known if apart[k] == least)) if least <= 2 else (None, []))
