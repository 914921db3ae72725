"""Cell cleaning: tokens, white space, keys, dates, integers and headers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matricula.functions import (
    MISSING_TOKENS,
    WHITESPACE,
    clean_text,
    date_format_class,
    normalize_header,
    normalize_key,
    normalize_nulls,
    nullable_int,
    nullable_int_error,
    parse_date_dayfirst,
)
from matricula.functions.headers import alias_track_column, header_collisions


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_whitespace_is_exactly_python_isspace():
    assert sorted(WHITESPACE) == sorted(chr(i) for i in range(0x110000) if chr(i).isspace())
    assert "\u200b" not in WHITESPACE
    assert len(MISSING_TOKENS) == 19


def test_tokens_match_before_trimming(spark):
    got = _one(spark, normalize_nulls, ["N/A", "", " NA ", "na", "Null ", "   ", None, "nan"])
    assert got == [None, None, " NA ", "na", "Null ", "   ", None, None]


def test_clean_text_strips_unicode_space_and_keeps_the_rest(spark):
    values = ["\tPriv\u00e9\u00a0", "\u3000Ab c ", "   ", "\u200bx", "Ecole\u0301", "NA", " NA "]
    got = _one(spark, clean_text, values)
    assert got == ["Priv\u00e9", "Ab c", "", "\u200bx", "Ecole\u0301", None, "NA"]


def test_normalize_key_reads_blank_as_missing(spark):
    assert _one(spark, normalize_key, [" S1 ", "\t", "007", "et1", "ET1"]) == ["S1", None, "007", "et1", "ET1"]


def test_parse_date_dayfirst_formats(spark):
    good = ["03/04/2001", "3/4/2001", "2001-04-03", "03/04/2001 10:00", " 2001-04-03 00:00:00 "]
    bad = ["31/02/2001", "12/25/2001", "03/04/01", "vers 1990", "2001/04/03", None]
    got = _one(spark, parse_date_dayfirst, good + bad)
    assert got == [dt.date(2001, 4, 3)] * len(good) + [None] * len(bad)


def test_date_format_class(spark):
    got = _one(spark, date_format_class, ["3/4/2001", "03/04/2001 10:00", "2001-04-03", "2001-04-03 00:00:00", "", None, "x"])
    assert got == ["d/M/yyyy", "d/M/yyyy H:mm", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "missing", "missing", "unparseable"]


def test_nullable_int_truncates_and_classifies(spark):
    values = ["2019.0", "2019.9", "-1.9", "x", "3000000000", " 2014 ", None, "", "2O15", "-", "+7"]
    assert _one(spark, nullable_int, values) == [2019, 2019, -1, None, None, 2014, None, None, None, None, 7]
    errors = _one(spark, nullable_int_error, values)
    assert errors == [None, None, None, "other", "data", None, None, None, "other", "other", None]


def test_headers(spark):
    assert _one(spark, normalize_header, ["Code Etudiant", "A  B", "Année", "ID Parcours"]) == [
        "code_etudiant", "a__b", "année", "id_parcours"]
    df = spark.createDataFrame([(["a", "id_parcours", "id_parcours_caractere", "a"],)], "h array<string>")
    row = df.select(alias_track_column("h").alias("c"), header_collisions("h").alias("d")).first()
    assert row.c == ["a", "id_parcours", "a"]
    assert row.d == ["a"]
