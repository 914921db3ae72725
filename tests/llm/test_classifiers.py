"""Language and quality classifiers: held-out accuracy on made-up languages, and odd rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from matricula.llm import language_id, quality

SYLLABLES = {"aa": "the ing er ou th", "bb": "ción que ll mente ado", "cc": "sch ung keit ver ein", "dd": "eau oux ment tre aise"}


def made_up(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(n))


def test_codewords_are_apart():
    for n in (2, 4, 6, 9, 40):
        code = language_id.codewords(n).astype(int)
        apart = (code[:, None] != code[None]).sum(2)[~np.eye(n, dtype=bool)]
        assert apart.min() >= (1 if n == 2 else code.shape[1] // 4), n


def test_margins_match_a_sum_over_every_trigram(monkeypatch):
    """Short texts together, long ones in pieces, and an empty and a missing one."""
    monkeypatch.setattr(language_id, "PIECE", 100)
    rng = random.Random(4)
    weights = np.random.default_rng(4).normal(size=(1 << 16, 5)).astype(np.float32)
    model = language_id.LanguageModel(("aa",), np.ones((1, 5)), weights, np.ones((1, 5)))
    texts = ["", None, "É", "x" * 100, "x" * 101, *[made_up(rng, "bb", rng.choice([1, 9, 40, 400])).title() for _ in range(60)]]
    expected = []
    for text in texts:
        data = b" " + (text or "").encode().lower() + b"  "
        grams = [int.from_bytes(data[i : i + 3], "little") * 0x9E3779B1 % 2**32 >> 16 for i in range(len(data) - 2)]
        expected.append(np.mean([weights[g].astype(float) for g in grams], axis=0))
    assert np.allclose(model.margins(pa.array(texts)), expected, atol=1e-5)


def test_memory_does_not_follow_a_long_text():
    codes = language_id.codewords(20)
    model = language_id.LanguageModel(tuple(map(str, range(20))), codes, np.ones((1 << 16, codes.shape[1]), np.float32), np.ones(codes.shape))
    text = pa.array(["many words " * 1_900_000])
    tracemalloc.start()
    model.losses(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20


def test_language_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, lang, rng.randint(5, 60)), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows, "key long, text string, lang string")
    model = language_id.fit(docs.where("key < 160"))
    found = docs.where("key >= 160").select("lang", language_id.predict(model, F.col("text")).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang for r in found]) > 0.97
    assert all(0 <= r.p.score <= 1 for r in found)
    mixed = spark.createDataFrame([(made_up(rng, "aa", 300) + " " + made_up(rng, "bb", 190),)], "text string")
    clear = spark.createDataFrame([(made_up(rng, "aa", 300),)], "text string")
    scores = [d.select(language_id.predict(model, F.col("text")).alias("p")).first().p.score for d in (mixed, clear)]
    assert scores[0] < scores[1]


def test_language_of_odd_texts(odd_docs, no_docs):
    rows = odd_docs.withColumnRenamed("doc_id", "key")
    for train in (rows, no_docs.withColumnRenamed("doc_id", "key")):
        model = language_id.fit(train)
        found = odd_docs.select("doc_id", "text", language_id.predict(model, F.col("text")).alias("p")).collect()
        assert len(found) == 12
        for r in found:
            letters = r.text and any(c.isalpha() for c in r.text)
            assert r.p.lang == ("en" if letters and model.languages else "und"), r.doc_id
    assert no_docs.select(language_id.predict(model, F.col("text")).alias("p")).count() == 0


def test_quality_held_out_accuracy(spark):
    rng = random.Random(2)

    def text(good: bool) -> str:
        own = made_up(rng, rng.choice(list(SYLLABLES)), 80)
        if good:
            return own
        return rng.choice([own.replace(" ", " | "), own.upper(), " ".join(w for w in own.split()[:8] for _ in range(10))])

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "key long, text string, label int")
    model = quality.fit(docs, docs.where("key < 400"))
    found = docs.where("key >= 400").select("label", quality.score(model, F.col("text")).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.label for r in found]) > 0.95


def test_quality_of_odd_texts(odd_docs, no_docs):
    rows = odd_docs.select(F.col("doc_id").alias("key"), "text", (F.col("doc_id") % 2).cast("int").alias("label"))
    for train in (rows, rows.where("label = 1"), rows.where("false")):
        found = odd_docs.select(quality.score(quality.fit(rows, train.select("key", "label")), F.col("text")).alias("s")).collect()
        assert len(found) == 12 and all(0 <= r.s <= 1 for r in found)


def test_descent_separates():
    rows = [np.array([0, 2]), np.array([0]), np.array([1, 2]), np.array([1])]
    y = np.array([1, 1, -1, -1])
    w = quality.dual_coordinate_descent(rows, np.ones(3), y, np.full(4, 10.0))
    assert w[0] > 0 > w[1]
