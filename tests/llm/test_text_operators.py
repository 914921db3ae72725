"""License scan, digests, token counts, shards, mixes and packs against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import textwrap
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matricula.llm import digest, license_scan, mixing, packing, sharding, token_counts
from matricula.llm.tokens import default_vocabulary, encoder


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def notices_in(w):
    """(label, containment) of each notice in the words ``w``, by trying every window."""
    templates = [(label, {*words(t)}, math.ceil(len(words(t)) / 0.9)) for label, t in license_scan.TEMPLATES]

    def held(t, width, i):
        n = len(t & {*w[i : i + width]})
        return n / len(t) if n >= 0.9 * len(t) else 0

    for label, t, width in templates:
        for i in range(len(w)):
            if w[i] in t and (share := held(t, width, i)):
                last = max(j for j in range(i, min(i + width, len(w))) if w[j] in t)
                if not any(t < u and any(held(u, n, j) for j in range(max(0, last - n + 1), i + 1)) for _, u, n in templates):
                    yield label, share


def test_license_scan_matches_brute_force(spark, odd_docs):
    rng = random.Random(6)
    notices = [t for _, t in license_scan.TEMPLATES]
    texts = ["the mit license, the mit license", "MIT\nLicense", "(general public license)", "mit licenses", *notices]
    for _ in range(60):
        lines = [" ".join(w for w in rng.choice(notices).split() if rng.random() > 0.08) if rng.random() < 0.5 else "of the software in a work" for _ in range(4)]
        texts.append(rng.choice(["\n", " ", " and so on\n"]).join(lines))
    docs = spark.createDataFrame([(i + 100, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.unionByName(odd_docs, allowMissingColumns=True)
    found = {r.doc_id: r for r in license_scan.scan(docs).collect()}
    for r in docs.collect():
        w = words(r.text)
        met = [*notices_in(w)]
        labels, best = {k for k, _ in met}, max((share for _, share in met), default=0.0)
        at = {(i, k) for p, k in license_scan.PHRASES for i in range(len(w)) if w[i : i + len(p.split())] == p.split()}
        base, x = {k for _, k in at}, found[r.doc_id]
        places = [i for i, _ in at]
        assert (x.n_words, x.n_base, x.first_word, x.last_word) == (len(w), len(at), min(places, default=None), max(places, default=None)), r
        assert (x.base_labels, x.labels) == (",".join(sorted(base)), ",".join(sorted(base | labels))), r
        assert abs(x.score - (1.0 if at else best)) < 1e-9
    assert license_scan.scan(docs.where("false")).count() == 0


def test_license_notices_are_found_wrapped_but_not_scattered(spark):
    filler = "lorem ipsum dolor sit amet " * 30
    rows = []
    for i, (label, t) in enumerate(license_scan.TEMPLATES):
        wrapped = "\n".join(f"# {line}" for line in textwrap.wrap(t, 30))
        rows += [(3 * i, label, f"{filler}\n{wrapped}\n{filler}"), (3 * i + 1, label, filler + t + " " + filler), (3 * i + 2, "", " ipsum dolor ".join(t.split()))]
    rows += [(100, "cc-by,cc-by-sa", "Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0."), (101, "cc-by", "Licensed under a\nCC BY 4.0 license")]
    found = {r.doc_id: r for r in license_scan.scan(spark.createDataFrame(rows, "doc_id long, label string, text string"), phrases=(("no such phrase", "none"),)).collect()}
    for i, label, text in rows:
        assert (found[i].labels, found[i].score) == (label, 1.0 if label else 0.0), text


def test_digests_and_neighbours(odd_docs, no_docs, spark):
    docs = odd_docs.dropDuplicates(["doc_id"]).repartition(3)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted(texts, reverse=True)
    found = {r.doc_id: r for r in digest.with_next(docs).collect()}
    assert len(found) == len(texts)
    for i, k in enumerate(order):
        own, after = texts[k], texts[order[(i + 1) % len(order)]]
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert (found[k].n_chars, found[k].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[k].near_next <= 1 and (edited != own or found[k].near_edited == 1)
    assert found[4].fingerprint == found[5].fingerprint
    assert digest.with_next(odd_docs).count() == 12 and digest.with_next(no_docs).count() == 0
    assert digest.with_next(odd_docs.where("doc_id = 6")).first().near_next == 1


def test_edited_counts_match_whole_encoding():
    rng, count = random.Random(7), lambda p: len(encoder(default_vocabulary()).encode_ordinary(p))

    signs = [["a", "bc", " ", " ", "\n", "é", "'s", "1", "  ", "-", "中"], list("中文字符很多，。「」'１2"), list("a1_'(=)\x1c\x85\u3000\u0301\t;s") + ["'ll", "''"]]

    def text(n):
        return "".join(rng.choices(own, k=n))

    for i in range(300):
        own = signs[i % 3]
        now = text(rng.choice([0, 1, 5, 600, 3000]))
        parts = token_counts.leaves(now)
        chars, tokens = (token_counts.tree_of(np.array([f(p) for p in parts])) for f in (len, count))
        for _ in range(4):
            start, length, added = rng.randrange(-1, len(now) + 3), rng.choice([0, 1, 2, 50, 900]), text(rng.choice([0, 1, 3, 30, 1500]))
            at = min(max(start, 0), len(now))
            expected = now[:at] + added + now[at + length :]
            now, chars, tokens, _ = token_counts.edit(now, chars, tokens, start, length, added, count)
            assert now == expected and (chars[1], tokens[1]) == (len(now), count(now))


def test_small_edits_encode_little_of_texts_without_spaces():
    """A long Chinese text and long code on one line, both made up."""

    def count(part):
        return len(encoder(default_vocabulary()).encode_ordinary(part))

    for text in ("今天天气很好，我们去公园散步。" * 700, "if(a[i]==b.c){x+=f(y);}" * 450):
        trees = (token_counts.tree_of(np.array([f(p) for p in token_counts.leaves(text)])) for f in (len, count))
        now, chars, tokens, encoded = token_counts.edit(text, *trees, 5000, 1, "好", count)
        assert encoded < 2000 and (chars[1], tokens[1]) == (len(now), count(now))


def test_recount_of_odd_rows(odd_docs, no_docs):
    edits = F.when(F.col("doc_id") != 6, F.array(F.struct(F.lit(2).alias("start"), F.lit(1).alias("length"), F.lit(" new words").alias("added"))))
    for docs, n in ((odd_docs, 12), (no_docs, 0)):
        trees = docs.select("text", edits.alias("edits"), token_counts.token_tree(F.col("text")).alias("tree"))
        found = trees.select("text", token_counts.recount(F.col("text"), F.col("tree"), F.col("edits")).alias("r")).collect()
        assert len(found) == n
        for r in found:
            t = r.text or ""
            t = t if t == "two words" else t[:2] + " new words" + t[3:]
            assert r.r.n_tokens == len(encoder(default_vocabulary()).encode_ordinary(t))
            assert len(t) < 2000 or r.r.encoded_chars < 2000 or " " not in t[:2000].strip() or "x" * 99 in t


def test_shards_are_contiguous_and_even(spark, no_docs):
    rng = random.Random(8)
    rows = [(i, rng.choice([None, 1, 5, 40]), rng.choice(["hot", *map(str, range(150))]) if i % 3 else "hot") for i in range(900)]
    table = spark.createDataFrame(rows, "key long, size long, copies string")
    found = sharding.shard_by_size(table, 7, "copies", "key", "size", tolerance=0.01).collect()
    line = sorted(found, key=lambda r: (r.shard, r.slot))
    assert [(r.copies, r.key) for r in line] == sorted((r[2], r[0]) for r in rows)
    by_shard = defaultdict(list)
    for r in found:
        by_shard[r.shard].append(r)
    total = sum(r[1] or 0 for r in rows)
    for own in by_shard.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size or 0 for r in own) - total / 7) <= 40 + 0.02 * total / 7
    assert sharding.shard_by_size(table.where("false"), 7, "copies", "key", "size").count() == 0


def test_groups_stay_whole_within_the_tolerance(spark):
    """Groups of 4 to 5% of a shard stay together, one of two shards doesn't; sizes keep to 5%."""
    rows = [(i, 10, f"{i // 20:03}") for i in range(1800)] + [(1800 + i, 10, "hot") for i in range(800)]
    table = spark.createDataFrame(rows, "key long, size long, copies string")
    found = sharding.shard_by_size(table, 6, "copies", "key", "size").collect()
    shards, sizes = defaultdict(set), defaultdict(int)
    for r in found:
        shards[r.copies].add(r.shard)
        sizes[r.shard] += r.size
    assert len(shards.pop("hot")) > 1 and all(len(s) == 1 for s in shards.values())
    assert len(sizes) == 6 and all(abs(s - 26000 / 6) <= 0.05 * 26000 / 6 + 10 for s in sizes.values())


def filled(sizes: dict, weights=(3, 1, 2), share=1.5):
    """Targets by sharing out again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: set = set()
    while True:
        rest = share * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_ = [s for s in order if s not in full]
        target = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if target[s] > 2 * sizes[s]}
        if not above:
            return target | {s: 2.0 * sizes[s] for s in full}
        full |= above


def test_mix_meets_targets(spark, odd_docs, no_docs):
    rng = random.Random(9)
    rows = [(i, rng.choice([None, "a", "b", "ü", "hot", "hot", "hot", "z"]), rng.randint(0, 30)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long").withColumn("size", F.lit("own"))
    found = mixing.mix(docs, F.col("n")).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    for source, target in filled(sizes).items():
        assert abs(taken[source] - target) <= 60
        assert all(abs(r.target - target) < 1e-6 for r in found if r.source == source)
    assert sorted(found) == sorted(mixing.mix(docs.repartition(5), F.col("n")).collect())
    assert mixing.mix(odd_docs, mixing.word_count(F.col("text"))).count() == 12
    assert mixing.mix(no_docs, F.lit(1)).count() == 0


def test_packs_hold_every_token_once(odd_docs, no_docs, spark):
    more = spark.createDataFrame([(50, "<|endoftext|> It's  two\n\n spaces ٣½ é")], "doc_id long, text string")
    docs = odd_docs.where("doc_id != 4").unionByName(more, allowMissingColumns=True)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.pack_documents(docs, length=64).collect()
    ends = defaultdict(int)
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert sorted(ends) == list(range(len(ends))) and {*list(ends.values())[:-1]} == {64} and max(ends.values()) <= 64
    for d in docs.collect():
        parts = sorted((r for r in found if r.doc_id == d.doc_id), key=lambda r: r.start)
        ids = np.array([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert zlib.crc32(b"".join(r.ids for r in parts)) == zlib.crc32(ids.tobytes()) and parts[0].doc_tokens == len(ids)
    assert packing.pack_documents(odd_docs.where("doc_id = 4")).count() == 2 and packing.pack_documents(no_docs).count() == 0


def test_curve_visits_neighbours():
    grid = np.array(np.unravel_index(np.arange(4096), (8, 8, 8, 8))).T
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(4096))
    assert (abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()
