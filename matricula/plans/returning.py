"""New students who are probably stored already under another code, despite typing errors."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.functions.unicode import nfc_lower
from matricula.plans.loading import load_students
from matricula.sinks.store import cut_lineage
from matricula.sources.tables import read_table


def _pairs_of_parts(texts: DataFrame, parts: int, wanted: list[tuple[int, ...]]) -> DataFrame:
    """A row with the text's ``id`` and a hash, ``part``, for each of the ``wanted`` (i, j, shift of i, shift of j, surplus):
    parts i and j of a text shorter by the surplus, sought in this one moved by their shifts. Other
    texts with the same hash only cost a comparison."""
    rows = texts.withColumn("_w", F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip("ijstd", w)]) for w in wanted])))
    rows = rows.withColumn("_length", F.char_length("text") - F.col("_w.d"))

    def part(i: str, shift: str) -> Column:
        start, end = (F.floor(F.col("_length") * n / parts).cast("int") for n in (F.col(f"_w.{i}"), F.col(f"_w.{i}") + 1))
        return F.substring("text", start + 1 + F.col(f"_w.{shift}"), end - start)

    return rows.select("id", F.xxhash64("_length", "_w.i", "_w.j", part("i", "s"), part("j", "t")).alias("part"))


def similar_texts(left: DataFrame, right: DataFrame, most: int = 2) -> DataFrame:
    """(left_key, right_key, distance) of all texts at most ``most`` single-character edits apart; both
    tables have ``key`` and ``text``.

    Of ``most`` + 2 parts of a text, at least two outlive that many edits. They then stand in the other
    text too, moved by no more places than there were insertions and deletions before them. So texts
    are joined on pairs of parts, and only those that meet are compared. Texts must have at least
    ``most`` + 2 characters, so that no part is empty.

    The many rows of parts hold hashes alone, and are dealt out by them: their files look small enough
    to broadcast, but one text makes up to a hundred of these rows.
    """
    parts = most + 2
    pairs = list(combinations(range(parts), 2))
    moved = []
    for (i, j), (before, between, after) in product(pairs, product(range(-most, most + 1), repeat=3)):
        possible = (i > 0 or before == 0) and (j > i + 1 or between == 0) and (j < parts - 1 or after == 0)
        if possible and abs(before) + abs(between) + abs(after) <= most:
            moved.append((i, j, before, before + between, before + between + after))
    left, right = (t.select("key", "text", F.xxhash64("text").alias("id")) for t in (left, right))
    a = _pairs_of_parts(left.select("id", "text").distinct(), parts, moved).withColumnRenamed("id", "left_id")
    b = _pairs_of_parts(right.select("id", "text").distinct(), parts, [(i, j, 0, 0, 0) for i, j in pairs]).withColumnRenamed("id", "right_id")
    met = a.join(b.hint("merge"), "part").select("left_id", "right_id").distinct()
    met = met.join(left.toDF("left_key", "left_text", "left_id").hint("merge"), "left_id")
    met = met.join(right.toDF("right_key", "right_text", "right_id").hint("merge"), "right_id")
    distance = F.levenshtein("left_text", "right_text", most)
    return met.select("left_key", "right_key", distance.alias("distance")).where("distance >= 0").distinct()


def described(students: DataFrame) -> DataFrame:
    """(key, text): names and birth date of each student in one spelling; students who lack any of
    them are left out."""
    given = F.col("nom").rlike(r"(?U)\S") & F.col("prenoms").rlike(r"(?U)\S") & F.col("naissance_date").isNotNull()
    text = F.concat_ws(" ", "nom", "prenoms", F.date_format("naissance_date", "yyyy-MM-dd"))
    return students.where(given).select(F.col("code_etudiant").alias("key"), nfc_lower(text).alias("text"))


def returning_students(spark: SparkSession, folder: str, most: int = 2) -> DataFrame:
    """Each new student of the enrolment sheet with the stored ones whose names and birth date differ by at
    most ``most`` typing errors, for a look before the new code is stored."""
    stored = read_table(spark, folder, "student_store")
    new = load_students(spark, folder).join(stored.hint("merge"), "code_etudiant", "left_anti")
    found = similar_texts(cut_lineage(described(new), "new-students"), cut_lineage(described(stored), "stored-students"), most)
    return found.select(F.col("left_key").alias("code_etudiant"), F.col("right_key").alias("stored_code"), "distance")
