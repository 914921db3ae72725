"""Spelling variants: words one edit apart, and the frequent form that each rare one stands for.

A word is cut into two chunks. One inserted, deleted or replaced letter leaves one of them whole, at
most one place away from where it was. So one word's chunks are joined with the other's grams of the
same length and place, and only words that share such a piece are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import slices
from matricula.session import ship_package
from matricula.sinks.store import cut_lineage

#: The letters that words consist of, and A-Z in lower case.
LETTERS = "A-Za-zÀ-ÿ"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Characters of a text that are split at once, up to the end of a word.
PART_CHARS = 1 << 20
#: Pairs of words compared because of one shared piece; where there are more, the piece grows.
PAIRS = 1 << 14


def _counted(text: str, found: Counter) -> None:
    words, gap = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]")
    start = 0
    while start < len(text):
        end = gap.search(text, start + PART_CHARS)
        end = end.start() if end else len(text)
        found.update(words.findall(text, start, end))
        start = end


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each run of letters occurs in all whole texts, A-Z in lower case. Null and
    empty texts have no words."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                found, lower = Counter(), Counter()
                for t in part:
                    _counted(t.as_py() or "", found)
                for word, n in found.items():
                    lower[word.translate(LOWER)] += n
                yield pa.RecordBatch.from_pydict({"word": pa.array(lower.keys(), pa.string()), "n": pa.array(lower.values(), pa.int64())})

    return texts.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _roles(words: DataFrame) -> DataFrame:
    """Each word as the first and as the second of pairs, and the letters in doubt.

    The second word is as long as the first or has one letter ``more``. The edit lies at one of the
    places from ``low`` up to ``high`` in the second word; the words agree before and behind. The
    first gives its two halves, the second what stands there if the edit is in the other half.
    """
    length, roles = F.char_length("word"), []
    for more in (0, 1):
        for second in (False, True):
            half = F.floor((length - more * second) / 2).cast("int")
            total = length + (0 if second else more)
            for low, high in ((half, total), (F.lit(0), half + more)):
                roles.append(F.struct(F.lit(more).alias("more"), F.lit(second).alias("second"), total.alias("total"), low.alias("low"), high.alias("high")))
    return words.select("word", F.inline(F.array(*roles)))


def _with_pieces(rows: DataFrame) -> DataFrame:
    """Add the hash of the letters beyond doubt, and how many pairs share it."""
    behind = F.col("high") - F.when(F.col("second"), 0).otherwise(F.col("more")) + 1
    piece = F.xxhash64("more", "total", "low", "high", F.substring(F.col("word"), F.lit(1), F.col("low")), F.substring(F.col("word"), behind, F.col("total")))
    rows = cut_lineage(rows.withColumn("piece", piece), "word-pieces")
    shared = rows.groupBy("piece").agg((F.count_if("second") * F.count_if(~F.col("second"))).alias("pairs"))
    # Among words of one length each stands on both sides, so that a single pair is a word with itself.
    return cut_lineage(rows.join(shared, "piece").where("pairs > 1 OR pairs = 1 AND more = 1"), "shared-pieces")


def near_words(words: DataFrame) -> DataFrame:
    """(a, b): the pairs of different values of ``word`` that differ by exactly one inserted, deleted or
    replaced letter, each once.

    Very many words may share a half. Where that makes over ``PAIRS`` pairs, the letters in doubt
    are halved in turn, until few pairs are left or one letter is in doubt: words that agree in all
    others are near.
    """
    rows, found = _with_pieces(_roles(words)), None
    while True:
        crowded = (F.col("pairs") > PAIRS) & (F.col("high") - F.col("low") > 1)
        few = rows.where(~crowded)
        first, second = (few.where(F.col("second") == side).select("piece", "more", F.col("word").alias(name)) for side, name in ((False, "a"), (True, "b")))
        pairs = first.join(second, ["piece", "more"]).where("(more = 1 OR a < b) AND levenshtein(a, b, 1) = 1").select("a", "b")
        found = pairs if found is None else found.unionByName(pairs)
        crowd = rows.where(crowded)
        if crowd.isEmpty():
            return found.distinct()
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high")))
        rows = _with_pieces(crowd.select("word", "more", "second", "total", F.inline(halves)))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each ``word`` ends. Forms must not lead in a circle.

    Each round doubles the steps taken, so that long chains need few.
    """
    found = cut_lineage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(found.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        found = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return found


def spelling_variants(texts: DataFrame, text: str = "text", chars: int = 6, occurrences: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of at least ``chars`` letters that occurs at
    least ``occurrences`` times (``n``) in all texts.

    ``n_near`` counts the words one edit away. The most frequent of them (of several, the first in
    code-point order) is the word's ``form`` if it occurs ``times`` as often as the word or more
    (``form_n``); else both are null. ``root`` is where the forms lead in the end, or the word itself.
    """
    words = cut_lineage(word_counts(texts, text).where((F.char_length("word") >= chars) & (F.col("n") >= occurrences)), "frequent-words")
    pairs = cut_lineage(near_words(words), "near-words")
    ways = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))))
    near = ways.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    near = near.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    known = words.join(near, "word", "left").withColumn("is_form", F.col("form_n") >= F.col("n") * times)
    known = cut_lineage(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(F.col("is_form"), F.col(c)).alias(c) for c in ("form", "form_n")]), "word-forms")
    return known.join(roots(known.where("form IS NOT NULL")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
