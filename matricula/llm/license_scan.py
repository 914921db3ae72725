"""License notices found by an exact set-similarity join of stretches of text with templates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.sinks.store import cut_lineage

#: Phrases whose mention alone labels a document.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Common license notices, as their licenses recommend them, and the labels they give.
TEMPLATES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0."),
    ("reserved", "All rights reserved."),
)

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of a-z, 0-9 and characters beyond ASCII, lower-cased, in order; an empty string may
    stand at either end."""
    return F.split(F.lower(text), GAP)


def _starts(tokens: Column, phrase: str) -> Column:
    """Where the phrase's words stand consecutively in ``tokens``."""
    parts = phrase.split()
    here = F.filter(F.sequence(F.lit(0), F.size(tokens) - len(parts)), lambda i: F.slice(tokens, i + 1, F.lit(len(parts))) == F.array(*map(F.lit, parts)))
    possible = F.array_contains(tokens, parts[-1]) & (F.size(tokens) >= len(parts))
    return F.when(possible, here).otherwise(F.array().cast("array<int>"))


def tokenized(docs: DataFrame, phrases, vocabulary: list[str]) -> DataFrame:
    """(doc_id, copy, n_words, hits, held) for ``docs`` (doc_id, copy, text): the places of each
    phrase found, and which words of ``vocabulary`` the text holds."""
    rows = docs.select("doc_id", "copy", words(F.col("text")).alias("tokens"))
    first, last = (F.element_at("tokens", 1) == "").cast("int"), ((F.element_at("tokens", -1) == "") & (F.size("tokens") > 1)).cast("int")
    places = F.array(*[F.struct(F.lit(label).alias("label"), F.transform(_starts(F.col("tokens"), p), lambda i: i - first).alias("at")) for p, label in phrases])
    return rows.select(
        "doc_id", "copy", (F.size("tokens") - first - last).cast("long").alias("n_words"),
        F.filter(places, lambda x: F.size(x["at"]) > 0).alias("hits"),
        F.array_distinct(F.filter("tokens", lambda w: w.isin(vocabulary))).alias("held"))


def _shared(held: Column, tokens: Column) -> Column:
    """How many of the distinct ``tokens`` are held."""
    return F.size(F.array_intersect(held, tokens))


def notices(docs: DataFrame, templates: DataFrame, counts: DataFrame, threshold: float) -> DataFrame:
    """(doc_id, copy, label, containment) for each window of ``docs`` (doc_id, copy, text) that
    holds at least ``threshold`` of the distinct words of a template (template, label, length,
    tokens).

    A window is ``length`` / ``threshold`` consecutive words, rounded up, wherever lines break: a
    notice may be wrapped, and may have as many words added as it may lack, but words scattered
    over a text don't add up to one. A notice whose words all belong to a longer one gives way
    where a window of the longer one covers it.

    Texts are cut into overlapping blocks that hold each window with its surroundings. Template
    words are put in order of how many documents hold them (``counts``: token, n), rarest first. A
    block with a notice must hold one of the first few (prefix filter); it meets the template at
    the first that it holds (positional filter), and only with enough of its words (length
    filter). Windows of the blocks that pass are compared in full. Only a table of one row per
    such first word is broadcast.
    """
    tokens = templates.select("template", "label", "length", F.explode("tokens").alias("token")).join(counts, "token", "left")
    rarest_first = F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")))["token"]
    listed = []
    for r in tokens.groupBy("template", "label", "length").agg(rarest_first.alias("tokens")).collect():
        listed.append((r.label, r.tokens, math.ceil(len(r.tokens) * threshold - 1e-9), math.ceil(r.length / threshold - 1e-9)))
    prefix = []
    for label, own, need, width in listed:
        longer = [other[1:] for other in listed if {*own} < {*other[1]}]
        prefix += [(own[i], own[:i], label, own, need, width, longer) for i in range(len(own) - need + 1)]
    rare = sorted({row[0] for row in prefix})
    reach = max((row[5] for row in prefix), default=1)
    kind = "tokens: array<string>, need: int, width: int"
    prefix = docs.sparkSession.createDataFrame(prefix, f"token: string, rarer: array<string>, label: string, {kind}, longer: array<struct<{kind}>>")

    # The windows that start in the middle third of a block are its own; the first has blanks before it.
    candidates = docs.where(F.exists(words(F.col("text")), lambda w: w.isin(rare)))
    padded = candidates.select("doc_id", "copy", F.concat(F.array_repeat(F.lit(""), reach), words(F.col("text"))).alias("words"))
    cut = F.transform(F.sequence(F.lit(1), F.size("words") - reach, F.lit(reach)), lambda i: F.slice("words", i, F.lit(3 * reach)))
    blocks = padded.select("doc_id", "copy", F.explode(cut).alias("words"))
    met = blocks.select("*", F.explode(F.array_distinct(F.filter("words", lambda w: w.isin(rare)))).alias("token")).join(F.broadcast(prefix), "token")
    met = met.where(~F.arrays_overlap("words", "rarer") & (_shared(F.col("words"), F.col("tokens")) >= F.col("need")))

    def own_words(first: Column, last: Column) -> Column:
        return F.filter(F.sequence(first, F.least(last, F.size("words"))), lambda i: F.array_contains("tokens", F.element_at("words", i)))

    def covered(other: Column) -> Column:
        first = F.least(F.col("last") - other["width"] + 1, F.col("first"))
        return F.exists(F.sequence(first, F.col("first")), lambda i: _shared(F.slice("words", i, other["width"]), other["tokens"]) >= other["need"])

    windows = met.select("*", F.explode(own_words(F.lit(reach + 1), F.lit(2 * reach))).alias("first"))
    windows = windows.withColumn("shared", _shared(F.slice("words", F.col("first"), F.col("width")), F.col("tokens"))).where("shared >= need")
    windows = windows.withColumn("last", F.array_max(own_words(F.col("first"), F.col("first") + F.col("width") - 1)))
    return windows.where(~F.exists("longer", covered)).select("doc_id", "copy", "label", (F.col("shared") / F.size("tokens")).alias("containment"))


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases=PHRASES, templates=TEMPLATES, threshold: float = 0.9) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_base (places of all phrases), first_word and
    last_word (their smallest and largest start, else null), base_labels, labels (with those of
    notices), and score: the best containment of a notice, or 1 if a phrase occurs.

    Labels are distinct, sorted and joined by commas. A null text is empty: no words, no labels,
    score 0. Equal rows get equal results; rows that share an id but not the text have their own.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("copy", F.xxhash64("text"))
    listed = spark.createDataFrame([(i, label, t) for i, (label, t) in enumerate(templates)], "template int, label string, text string")
    own = F.filter(words(F.col("text")), lambda w: w != "")
    listed = listed.select("template", "label", F.size(own).alias("length"), F.array_distinct(own).alias("tokens"))
    vocabulary = [r[0] for r in listed.select(F.explode("tokens")).distinct().collect()]
    base = cut_lineage(tokenized(rows, phrases, vocabulary), "tokenized")
    counts = base.select(F.explode("held").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    found = notices(rows, listed, counts, threshold).groupBy("doc_id", "copy").agg(F.collect_set("label").alias("more"), F.max("containment").alias("best"))
    found = found.select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), "more", "best")
    at = F.flatten("hits.at")
    joined = base.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")), "left")
    labels = F.array_union(F.col("hits.label"), F.coalesce("more", F.array().cast("array<string>")))
    return joined.select(
        "doc_id", "n_words", F.size(at).cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("hits.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size(at) > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """License phrases and notices in every whole document."""
    return scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
