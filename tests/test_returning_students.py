"""Texts a few typing errors apart, against a comparison of all pairs."""

from __future__ import annotations

import random

from matricula.plans.returning import described, returning_students, similar_texts


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def mistyped(rng: random.Random, text: str, n: int) -> str:
    for _ in range(n):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "a", "é", "0", " "]) + text[at + rng.randrange(2):]
    return text


def test_all_pairs_within_the_distance_are_found(spark):
    """Short alphabets make parts repeat inside a text; errors fall anywhere, its ends included."""
    rng = random.Random(5)
    stored = ["".join(rng.choice("aab é") for _ in range(rng.randrange(4, 18))) for _ in range(120)] + ["rakoto jean 2000-02-01"] * 2
    new = [mistyped(rng, rng.choice(stored), rng.randrange(4)) for _ in range(240)]
    new = [t for t in new if len(t) >= 4]
    tables = [spark.createDataFrame([(f"{i}", t) for i, t in enumerate(texts)], "key string, text string") for texts in (new, stored)]
    for most in (1, 2):
        expected = {(f"{i}", f"{j}", d) for i, a in enumerate(new) for j, b in enumerate(stored) if (d := edits(a, b)) <= most}
        found = [tuple(r) for r in similar_texts(*tables, most).collect()]
        assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 100
    assert similar_texts(tables[0].where("false"), tables[1]).isEmpty()


def test_parts_are_dealt_out_however_small_their_files(spark):
    """Stored texts look small, but the parts made of them don't fit into one process."""
    table = spark.createDataFrame([("1", "rakoto jean 2000-02-01"), (None, "rakoto jean 2000-02-02")], "key string, text string")
    found = similar_texts(table, table)
    assert {tuple(r) for r in found.collect()} == {("1", "1", 0), (None, None, 0), ("1", None, 1), (None, "1", 1)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_students_without_names_or_birth_date_are_left_out(spark, odd):
    rows = [("A", "RAKOTO", "Jean", "2000-02-01"), ("B", " ", "Jean", "2000-02-01"), ("C", "RAKOTO", None, "2000-02-01"), ("D", "RAKOTO", "Jean", None),
            ("E", "René", "Jean", "2000-02-01")]
    students = spark.createDataFrame(rows, "code_etudiant string, nom string, prenoms string, naissance_date string")
    students = students.withColumn("naissance_date", students.naissance_date.cast("date"))
    assert {tuple(r) for r in described(students).collect()} == {("A", "rakoto jean 2000-02-01"), ("E", "rené jean 2000-02-01")}
    found = returning_students(spark, odd)
    assert found.columns == ["code_etudiant", "stored_code", "distance"] and all(r.distance in (0, 1, 2) for r in found.collect())
