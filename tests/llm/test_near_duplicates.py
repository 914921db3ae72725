"""SimHash and vector near-duplicates against brute force, with odd rows."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from matricula.llm import embedding_dedup, simhash


def classes(n: int, links) -> list[int]:
    own = list(range(n))
    for a, b in links:
        a, b = own[a], own[b]
        own = [min(a, b) if x in (a, b) else x for x in own]
    return own


def slow_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_definition(odd_docs):
    for r in odd_docs.select("text", simhash.fingerprint(F.col("text")).alias("fp")).collect():
        assert r.fp % 2**64 == slow_simhash(r.text)


def test_trie_join_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 2**64, 60, dtype=np.uint64)
    for _ in range(5):  # chains of near keys
        keys = np.concatenate([keys, keys[rng.integers(0, len(keys), 60)] ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64))])
    keys = np.unique(keys)
    rng.shuffle(keys)
    prints = spark.createDataFrame([(int(k), i) for i, k in enumerate(keys.view(np.int64))], "fp long, id long")
    expected = classes(len(keys), [(i, j) for i in range(len(keys)) for j in range(i) if int(keys[i] ^ keys[j]).bit_count() <= 3])
    for part in (20_000, 7):
        monkeypatch.setattr(simhash, "PART_ROWS", part)
        links = simhash.near_links(prints, 3).collect()
        assert classes(len(keys), links) == expected


def test_simhash_classes_of_odd_rows(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == 12
    label = {r.doc_id: r.component_id for r in found}
    assert [label[i] for i in range(6)] == [0, 0, 0, 3, 4, 4] and simhash.near_duplicates(no_docs).count() == 0


def test_vector_links_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 16))
    vectors = np.concatenate([base, base[rng.integers(0, 12, 60)] + rng.normal(scale=0.27, size=(60, 16)), base[:3] * 2])
    labels = rng.integers(0, 2, len(vectors))
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    n = len(rows)
    odd = [(n, None, 0), (n + 1, [0.0] * 16, 0), (n + 2, [float("nan")] * 16, 0), (n + 3, [None] * 16, 0), (n + 4, vectors[0].tolist(), None), (n + 5, [], 0), (n + 6, [1.0], 0), (n + 7, [float("inf")] + [1.0] * 15, 0), (n + 8, [1e-300] * 16, 7), (n + 9, [2e-300] * 16, 7)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("links", F.lit("own"))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(n, dtype=bool)
    expected = classes(n, np.argwhere(near))
    assert near.sum() > 50
    for tile in (1024, 9):
        monkeypatch.setattr(embedding_dedup, "TILE", tile)
        found = {r.vec_id: r for r in embedding_dedup.near_duplicates(table).collect()}
        assert [found[i].n_links for i in range(n)] == near.sum(1).tolist()
        assert [found[i].component_id for i in range(n)] == expected
        assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(n, n + 8))
        assert found[n + 9].component_id == n + 8
    assert embedding_dedup.near_duplicates(table.where("false")).count() == 0


def test_error_bounds_hold():
    rng = np.random.default_rng(5)
    a = rng.normal(size=(200, 24))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    for t in (0.2, 0.5, 0.9):
        i, j = embedding_dedup.linked_pairs(a, a, t)
        assert {*zip(i, j)} == {*map(tuple, np.argwhere(a @ a.T >= t))}


def test_links_through_rows_without_an_id_hold(spark):
    """Two fingerprints four bits apart, linked by one that only a row without an id has."""
    import pytest

    prints = {"a": 0b1111, "b": 0b0011, "c": 0b0000, "d": 1 << 40 | 0xFFFF00}
    docs = spark.createDataFrame([(7, "a"), (None, "b"), (5, "c"), (None, "d"), (7, "d")], "doc_id long, text string")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "fingerprint", lambda text, shingle: F.create_map(*[F.lit(x) for kv in prints.items() for x in kv])[text].cast("long"))
        found = simhash.near_duplicates(docs).collect()
    assert sorted((r.fp, r.component_id) for r in found) == [(0, 5), (3, 5), (15, 5), (prints["d"], 7), (prints["d"], 7)]


def test_vectors_with_repeated_or_missing_ids(spark):
    """An id under two labels joins neither; a vector without an id is a partner."""
    x, y = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    near_x, near_y = [1.0, 0.1, 0.0], [0.1, 1.0, 0.0]
    rows = [(1, x, 0), (9, near_x, 0), (1, y, 1), (4, near_y, 1), (None, [0.1, 1.0, 0.1], 1), (None, x, 2)]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, 1, 1), (9, 1, 1), (1, 2, 1), (4, 2, 1), (None, 2, 1), (None, 0, None)], key=str)
