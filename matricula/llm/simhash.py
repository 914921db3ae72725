"""Near-duplicate documents by SimHash, linked with a self-join of a binary trie.

Fingerprints within a few bits of each other are found by walking pairs of trie nodes
together: a pair's differing bits add up on the way down, and a pair beyond the error budget
is dropped with all that lies below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.operators.components import component_labels
from matricula.session import ship_package
from matricula.sinks.store import cut_lineage

BITS = 64
#: Rows of a trie that one walk takes at most; larger subtrees are dealt out as pairs of parts.
PART_ROWS = 20_000
#: Node pairs held by a walk at once.
FRONT = 1 << 19


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, 42)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    end = np.cumsum(size)
    starts, ends = (end - size)[: len(words) - shingle + 1].tolist(), (end - 1)[shingle - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), 100_000):
        parts = [joined[a:b] for a, b in zip(starts[i : i + 100_000], ends[i : i + 100_000])]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), np.uint64, len(parts))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a whole text, as a long.

    A-Z are lower-cased; words lie between ASCII white space. A bit is 1 if it is set in over
    half the XXH64 hashes (seed 42) of the ``shingle``-word shingles, repeats included. Fewer
    words count as one shingle; a text without words, or null, has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.fromiter((_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts.cast(pa.large_binary())), np.uint64, len(texts))
            yield pa.array(found.view(np.int64))

    return simhash(F.coalesce(text, F.lit("")))


def union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the classes of a[i] and b[i], in place; ``parent`` maps each row to its class,
    named by the smallest row."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent[:] = up


def trie_links(values: np.ndarray, nodes: np.ndarray, distance: int) -> np.ndarray:
    """The class of each row under links of at most ``distance`` bits.

    ``values`` are 64-bit keys, ascending inside each range of rows; a row (a, b, c, d) of
    ``nodes`` asks to join the trie over rows a to b with that over rows c to d. A node is a
    range of rows that share the bits above it; the ones in a bit's running count say where
    its two children meet.
    """
    parent = np.arange(len(values))
    ones = [np.concatenate([[0], np.cumsum(values >> np.uint64(BITS - 1 - d) & np.uint64(1), dtype=np.int32)]) for d in range(BITS)]
    stack = [(0, nodes.astype(np.int32), np.zeros(len(nodes), np.int8))]
    while stack:
        depth, n, wrong = stack.pop()
        if len(n) > FRONT:
            half = len(n) // 2
            stack += [(depth, n[:half], wrong[:half]), (depth, n[half:], wrong[half:])]
            continue
        leaf = (n[:, 1] - n[:, 0] == 1) & (n[:, 3] - n[:, 2] == 1) | (depth == BITS)
        if leaf.any():
            a, b = n[leaf, 0], n[leaf, 2]
            near = np.bitwise_count(values[a] ^ values[b]) <= distance
            union(parent, a[near], b[near])
            n, wrong = n[~leaf], wrong[~leaf]
        if not len(n):
            continue
        a, b, c, d = n.T
        m, k = b - (ones[depth][b] - ones[depth][a]), d - (ones[depth][d] - ones[depth][c])
        same = (a == c) & (b == d)
        below = [(a, m, c, k, 0, None), (m, b, k, d, 0, None), (a, m, k, d, 1, None), (m, b, c, k, 1, ~same)]
        next_n, next_wrong = [], []
        for p, q, r, s, differs, keep in below:
            ok = (q > p) & (s > r) & (wrong + differs <= distance)
            ok = ok & keep if keep is not None else ok
            ok &= ~((p == r) & (q - p == 1) & (q == s))
            next_n.append(np.stack([p[ok], q[ok], r[ok], s[ok]], 1))
            next_wrong.append(wrong[ok] + np.int8(differs))
        stack.append((depth + 1, np.concatenate(next_n), np.concatenate(next_wrong)))
    return parent


def _walk(distance: int):
    """Join the subtrees of a partition: rows (subtree, side, key, id), sorted."""

    def links(table: pa.Table) -> pa.RecordBatch:
        tree, side, key, node = (table[c].to_numpy() for c in ("tree", "side", "key", "id"))
        cut = np.flatnonzero((np.diff(tree) != 0) | (np.diff(side) != 0)) + 1
        start, end = np.concatenate([[0], cut]), np.concatenate([cut, [len(tree)]])
        first = side[start] == 0
        pairs = first[:-1] & ~first[1:] & (tree[start[:-1]] == tree[start[1:]])
        two = np.flatnonzero(pairs)
        own = np.flatnonzero(side[start] == 2)
        nodes = np.concatenate([np.stack([start[own], end[own], start[own], end[own]], 1), np.stack([start[two], end[two], start[two + 1], end[two + 1]], 1)])
        parent = trie_links(key.view(np.uint64), nodes, distance)
        linked = np.flatnonzero(parent != np.arange(len(parent)))
        return pa.RecordBatch.from_pydict({"src": node[linked], "dst": node[parent[linked]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            tree = batch["tree"].to_numpy()
            whole = int(np.searchsorted(tree, tree[-1])) if len(tree) else 0
            if held and sum(map(len, held)) > 8 * PART_ROWS and (whole or tree[0] != held[-1]["tree"][-1].as_py()):
                yield links(pa.Table.from_batches([*held, batch.slice(0, whole)]))
                held, batch = [], batch.slice(whole)
            held.append(batch)
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (src, dst) between ids that join all distinct fingerprints within ``distance`` bits.

    ``prints`` has unique longs ``fp`` and longs ``id``. Cut into ``distance`` + 1 stretches,
    two near fingerprints agree in one; turned so that it leads, they lie in one subtree
    below it. Each subtree is joined with itself in a task; one of over ``PART_ROWS`` rows is
    dealt into parts, and every pair of parts is joined. A task returns links that span its
    classes, not all pairs. ``distance`` is 15 at most.
    """
    ship_package(prints.sparkSession)
    width = BITS // (distance + 1)
    turned = F.array(*[F.struct(F.lit(i).alias("block"), (F.shiftleft("fp", i * width).bitwiseOR(F.shiftrightunsigned("fp", BITS - i * width)) if i else F.col("fp")).alias("key")) for i in range(distance + 1)])
    rows = prints.select("id", F.inline(turned)).withColumn("lead", F.shiftrightunsigned("key", BITS - min(width, 16)))
    parts = rows.groupBy("block", "lead").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")).where("parts > 1")
    rows = rows.join(parts, ["block", "lead"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    low, high = F.least("part", "other").cast("long"), F.greatest("part", "other").cast("long")
    tree = F.shiftleft("lead", 46).bitwiseOR(F.shiftleft(F.col("block").cast("long"), 42)).bitwiseOR(F.shiftleft(low, 21)).bitwiseOR(high)
    rows = rows.select(
        tree.alias("tree"),
        F.when(F.col("part") == F.col("other"), 2).when(F.col("part") < F.col("other"), 0).otherwise(1).alias("side"),
        "key", "id")
    return rows.repartition("tree").sortWithinPartitions("tree", "side", F.expr("key < 0"), "key").mapInArrow(_walk(distance), "src long, dst long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) per row of ``docs``: its fingerprint and the smallest id
    reachable through fingerprints within ``distance`` bits.

    Ids are whole numbers. Equal fingerprints count once in the join, so copies cost nothing.
    Repeated rows each get the same result. A row without an id links like any other and gets the
    class's smallest id, or null if the class has none.
    """
    ship_package(docs.sparkSession)
    prints = cut_lineage(docs.select(F.col(doc_id).cast("long").alias("doc_id"), fingerprint(F.col(text), shingle).alias("fp")), "fingerprints")
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    labels = component_labels(near_links(distinct.select("fp", F.col("fp").alias("id")), distance))
    classes = distinct.join(labels, F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("label", "fp").alias("class"))
    classes = cut_lineage(classes, "fingerprint-classes")
    first = classes.groupBy("class").agg(F.min("first_id").alias("component_id"))
    return prints.join(classes.join(first, "class").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def document_duplicates(spark, sf_dir: str) -> DataFrame:
    """Every document's SimHash and class of near-duplicates: three-word shingles, three bits."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
