"""Byte pairs, spelling variants and hard negatives against plain versions, with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matricula.llm import byte_pairs, hard_negatives, spelling


def test_ids_and_texts_match_the_library(spark, odd_docs, sf_small):
    docs = odd_docs.select("text").unionByName(spark.read.parquet(f"{sf_small}/documents.parquet").select("text"))
    marks = spark.createDataFrame([("a <|endoftext|>b<|startoftext|>",), ("ΑΣ ΟΔΟΣ ͅ\U0001e130 İ́",), ("l'été\u0085'S 12³",)], "text string")
    docs = docs.unionByName(marks).withColumn("ids", byte_pairs.encode(F.col("text")))
    library = Tokenizer.from_file(byte_pairs.default_vocabulary())
    rows = docs.withColumn("decoded", byte_pairs.decode(F.col("ids"))).collect()
    assert len(rows) > 200
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_merges_take_the_leftmost_lowest_rank():
    rng = random.Random(2)
    for _ in range(300):
        ranks = {}
        for rank in range(rng.randint(0, 12)):
            ranks.setdefault((rng.randrange(4 + rank), rng.randrange(4 + rank)), rank)
        word = [rng.randrange(4) for _ in range(rng.randint(0, 40))]
        slow = list(word)
        while found := [(ranks[p], i) for i, p in enumerate(zip(slow, slow[1:])) if p in ranks]:
            rank, i = min(found)
            slow[i : i + 2] = [4 + rank]
        assert byte_pairs.merged(word, ranks, [*range(4, 16)]) == slow


def test_document_tokens_are_digests_of_the_ids(spark, sf_small):
    library = Tokenizer.from_file(byte_pairs.default_vocabulary())
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    found = byte_pairs.document_tokens(spark, sf_small)
    assert found.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    for r in found.collect():
        ids = library.encode(texts.pop(r.doc_id) or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert r[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert not texts


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def slow_variants(texts) -> set[tuple]:
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    n = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    n = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}
    others = {w: sorted((v for v in n if near(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: o[0] for w, o in others.items() if o and n[o[0]] >= 5 * n[w]}
    out = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n[w], len(others[w]), n.get(form.get(w))))
    return out


def test_variants_match_brute_force(spark, odd_docs, no_docs, monkeypatch):
    rng = random.Random(5)
    words = ["aaaaaa", "aaaaaaa", "université", "UNIVERSITÉ", "universitÉ", "abababab", "short"]
    words += ["".join(rng.choice("abç") for _ in range(rng.randint(5, 8))) for _ in range(40)]
    for w in words[:30]:  # one edit away, then another
        for _ in range(3):
            at = rng.randrange(len(w))
            w = w[:at] + rng.choice(["", "a", w[at] + "b"]) + w[at + 1 :]
            words.append(w)
    texts = [" ".join([w] * rng.choice([4, 5, 6, 30, 200])) for w in words]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").unionByName(odd_docs.select("text"))
    expected = slow_variants(r.text for r in docs.collect())
    assert any(f and f != root for _, f, root, *_ in expected)
    for pairs, part in ((1 << 14, 1 << 20), (2, 50)):  # few pairs a piece, and short parts of texts
        monkeypatch.setattr(spelling, "PAIRS", pairs)
        monkeypatch.setattr(spelling, "PART_CHARS", part)
        assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected
    assert spelling.spelling_variants(no_docs).count() == 0


def slow_negatives(rows) -> list[tuple]:
    """``rows`` are (id, label, vector of whole numbers); anchors have even ids."""
    out = []
    for i, label, v in rows:
        if i % 2:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows if len(w) == len(v))
        for p, j, _ in [r for r in ranked if r[2] == label and r[1] != i][:3]:
            worse = [r for r in ranked if r[2] != label and 70 * -p <= -100 * r[0] <= -95 * p][:2]
            out += [(i, j, rank, r[1], -p, -r[0]) for rank, r in enumerate(worse, 1)]
    return sorted(out)


def test_negatives_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(8)
    middles = rng.normal(size=(6, 8))
    vectors = (middles[rng.integers(0, 6, 160)] + rng.normal(scale=0.3, size=(160, 8))).astype(np.float32).tolist()
    vectors[3], vectors[5], vectors[6] = vectors[4], [0.0] * 8, vectors[6][:5]
    vectors[8] = [2.0**18 * x for x in vectors[8]]  # scores beyond 2**53
    vectors[9] = [2.0**18 * x for x in vectors[9]]
    rows = [(i, int(rng.integers(0, 3)), v, "x") for i, v in enumerate(vectors)]
    odd = [(200, 1, None, "x"), (202, 1, [None] * 8, "x"), (204, None, vectors[0], "x"), (None, 1, vectors[0], "x"), (206, 1, [float("nan")] * 8, "x"), (208, 2, [1e30] * 8, "x"), (210, 0, [], "x")]
    df = spark.createDataFrame([*rows, *odd, rows[2]], "vec_id long, label int, embedding array<double>, part string")
    expected = slow_negatives([(i, label, [int(np.floor(16 * x)) for x in v]) for i, label, v, _ in [*rows, odd[-1]]])
    assert len(expected) > 100
    for side, cluster, step in ((1 << 20, 32, 512), (256, 4, 7)):
        monkeypatch.setattr(hard_negatives, "SIDE_VALUES", side)
        monkeypatch.setattr(hard_negatives, "CLUSTER", cluster)
        monkeypatch.setattr(hard_negatives, "STEP", step)
        found = hard_negatives.hard_negatives(df, "vec_id % 2 = 0", 3, 2, (70, 95), 16)
        assert sorted(map(tuple, found.collect())) == expected
    assert hard_negatives.hard_negatives(df.where("false"), "true").count() == 0


def test_walk_ends_early(monkeypatch):
    """The members of a tight cluster leave most of a list unread."""
    rng = np.random.default_rng(9)
    rows = np.rint(100 * rng.normal(size=(5000, 4)))
    unit, length = hard_negatives.directions(rows[:1] + np.rint(rng.normal(size=(10, 4))))
    members, (to, size), read = unit * length[:, None], hard_negatives.directions(rows), []
    order, bound = hard_negatives.shared_list(unit, to, size)

    def scores(queries, part):
        read.append(len(part))
        return members[queries] @ rows[part].T, np.ones((len(queries), len(part)), bool)

    low, high = np.full(10, hard_negatives.LOWEST), np.full(10, hard_negatives.HIGHEST)
    q, i, s = hard_negatives.walk(scores, length, order, bound, np.arange(5000), low, high, 5)
    assert sorted(s[q == 3]) == sorted((members @ rows.T)[3].astype(np.int64))[-5:] and sum(read) < 2500
