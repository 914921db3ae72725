"""Hard negatives: for an anchor and each vector most like it of its own label, the vectors of other
labels that score nearly as high.

Anchors lie in clusters. For a cluster, the vectors of a block are sorted once by the highest score
that any member could have with them, given how far the vector lies from the cluster's middle and
the members from it. Every member walks this list only until nothing behind can matter to it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matricula.session import ship_package
from matricula.sinks.store import cut_lineage

#: Components held by each side of a task, anchors and vectors (8 bytes each).
SIDE_VALUES = 1 << 20
#: Anchors that share a sorted list, on average.
CLUSTER = 32
#: Vectors of a list that its members take in one step.
STEP = 512
#: Vectors of this length or more take no part, so that a hundred times a score fits a long.
LONGEST = 2.0**28
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a table as rows of whole numbers."""
    return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def _exact(*sides: np.ndarray) -> list[np.ndarray]:
    """The sides as doubles if these hold every score exactly, else as they are."""
    fits = all(np.square(s.astype(np.float64)).sum(1).max(initial=0) < 2.0**52 for s in sides)
    return [s.astype(np.float64) if fits else s for s in sides]


def directions(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors (zero for a zero vector) and lengths."""
    length = np.linalg.norm(rows.astype(np.float64), axis=1)
    return rows / np.where(length, length, 1)[:, None], length


def clusters(unit: np.ndarray, rounds: int = 4) -> np.ndarray:
    """The cluster of each unit vector, by spherical k-means with about ``CLUSTER`` members each."""
    middle = unit[np.linspace(0, len(unit) - 1, -(-len(unit) // CLUSTER)).astype(int)]
    for _ in range(rounds):
        total = np.zeros_like(middle)
        np.add.at(total, (unit @ middle.T).argmax(1), unit)
        middle = np.where(total.any(1)[:, None], directions(total)[0], middle)
    return (unit @ middle.T).argmax(1)


def first_of_each(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first ``k`` of each query: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score, query))
    ordered = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def shared_list(members: np.ndarray, to: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order in which a cluster's members walk the vectors with directions ``to`` and lengths
    ``size``, and the bound of each there: no member of length 1 scores more with it."""
    middle = directions(members.sum(0)[None])[0][0]
    spread = np.arccos(np.clip(members @ middle, -1, 1)).max()
    angle = np.arccos(np.clip(to @ middle, -1, 1))
    bound = size * np.cos(np.maximum(angle - spread, 0)) + 1e-6 * size
    order = np.argsort(-bound, kind="stable")
    return order, bound[order]


def walk(scores: Callable, length: np.ndarray, order: np.ndarray, bound: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of the first ``k`` vectors that score from ``low`` to ``high``, for each query.

    ``scores(queries, rows)`` gives the scores and which of these pairs count. A query of vector length
    ``length`` ends once the bound of the next vector lies below ``low`` or below its k-th score: no
    vector behind it can then belong to the first ``k``.
    """
    found = [np.empty(0, np.int64)] * 3
    need, active = low.copy(), np.arange(len(low))
    for at in range(0, len(order), STEP):
        active = active[length[active] * bound[at] >= need[active]]
        if not len(active):
            break
        part = order[at : at + STEP]
        score, counts = scores(active, part)
        q, c = np.nonzero(counts & (score >= need[active, None]) & (score <= high[active, None]))
        new = active[q], ids[part[c]], score[q, c].astype(np.int64)
        found = [np.concatenate(x) for x in zip(found, new)]
        keep = first_of_each(found[0], found[2], found[1], k)
        found = [x[keep] for x in found]
        full, first, n = np.unique(found[0], return_index=True, return_counts=True)
        need[full[n == k]] = found[2][first[n == k] + k - 1]
    return tuple(found)


def _search(k: int, share: tuple[int, int] | None):
    """Compare a part of the anchors with a block of vectors: those of the anchor's own label that score
    its limit or more, or, given a ``share``, those of other labels between these per cents of it."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [[np.empty(0, np.int64)] for _ in range(4)]
        if len(anchors) and len(rows):
            a, b = _exact(_matrix(anchors), _matrix(rows))
            (unit, length), (to, size) = directions(a), directions(b)
            anchor, ids = anchors["id"].to_numpy(), rows["id"].to_numpy()
            label = pa.chunked_array([*anchors["label"].chunks, *rows["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
            of, label = label[: len(anchors)], label[len(anchors) :]
            limits = anchors["limits"].combine_chunks()
            limit, owner = limits.flatten().to_numpy(), np.repeat(np.arange(len(anchors)), limits.value_lengths().to_numpy())
            low, high = (-(-limit * share[0] // 100), limit * share[1] // 100) if share else (limit, np.full(len(limit), HIGHEST))
            cluster = anchors["cluster"].to_numpy()
            for c in np.unique(cluster[owner]):
                asked = np.flatnonzero(cluster[owner] == c)

                def scores(queries: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                    who, of_query = np.unique(owner[asked[queries]], return_inverse=True)
                    alike = of[who, None] == label[part]
                    counts = ~alike if share else alike & (anchor[who, None] != ids[part])
                    return (a[who] @ b[part].T)[of_query], counts[of_query]

                order, bound = shared_list(unit[cluster == c], to, size)
                q, i, s = walk(scores, length[owner[asked]], order, bound, ids, low[asked], high[asked], k)
                for column, x in zip(out, (anchor[owner[asked[q]]], limit[asked[q]], i, s)):
                    column.append(x)
        return pa.table(dict(zip(("anchor", "limit", "id", "score"), map(np.concatenate, out))))

    return run


def _grouped(k: int):
    """Add each anchor's cluster, and as its limit the k-th score among the anchors of its label and
    cluster: its k-th score of all can't be lower."""

    def run(table: pa.Table) -> pa.Table:
        (rows,), label = _exact(_matrix(table)), table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        cluster, limit = clusters(directions(rows)[0]), np.full(len(table), LOWEST)
        for c in np.unique(cluster):
            at = np.flatnonzero(cluster == c)
            if len(at) > k:
                others = (label[at, None] == label[at]) & ~np.eye(len(at), dtype=bool)
                scores = np.where(others, (rows[at] @ rows[at].T).astype(np.int64), LOWEST)
                limit[at] = np.partition(scores, -k, axis=1)[:, -k]
        return table.append_column("cluster", pa.array(cluster)).append_column("limits", pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1), pa.int32()), limit))

    return run


def _parts(rows: int) -> Column:
    """Into how many parts vectors of a dimension are dealt, of ``rows`` in all."""
    return F.greatest(F.ceil(F.lit(float(rows)) * F.col("size") / SIDE_VALUES), F.lit(1)).cast("int")


def _first(anchors: DataFrame, rows: DataFrame, blocks: Column, parts: Column, k: int, share: tuple[int, int] | None) -> DataFrame:
    """(anchor, limit, id, score, rank): the first k vectors for each limit of each anchor."""
    left = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).groupBy("size", "part", "block")
    right = rows.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).groupBy("size", "part", "block")
    found = left.cogroup(right).applyInArrow(_search(k, share), "anchor long, limit long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "limit").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (80, 100), scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` is a condition in SQL on the rows. Components are multiplied by ``scale`` and rounded
    down, so that a score, the inner product of two vectors, is a whole number and the same on every
    machine. An anchor's positives are the first ``positives`` other rows of its label by score. Its
    negatives for each are the first ``negatives`` rows of other labels whose score lies between the
    two per cents ``share`` of the positive's. Equal scores go by smaller id.

    Rows without an id or a label take no part, nor do vectors that are null, hold null or non-finite
    components or are longer than 2**28 once scaled. Vectors of different dimensions aren't compared.
    Of rows that share an id, the first by label and vector counts. All vectors are searched: tasks
    compare a block of them with a part of the anchors, and return the first few per anchor.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
        F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale)).alias("vector"),
        F.forall(F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))).alias("finite"),
        F.coalesce(F.expr(anchors), F.lit(False)).alias("is_anchor"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("finite") & (squares < LONGEST**2))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*")
    rows = cut_lineage(rows.withColumn("size", F.size("vector")), "whole-vectors")
    n = rows.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    blocks, parts = _parts(n["rows"]), _parts(n["anchors"])
    asked = rows.where("is_anchor").select("id", "label", "vector", "size", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"))
    schema = "id long, label string, vector array<long>, size int, part int, cluster long, limits array<long>"
    asked = cut_lineage(asked.groupBy("size", "part").applyInArrow(_grouped(positives), schema), "anchors")
    rows = rows.select("id", "label", "vector", "size", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"))

    best = cut_lineage(_first(asked, rows, blocks, parts, positives, None), "positives")
    limits = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("limits"))
    worst = _first(asked.drop("limits").join(limits, "id"), rows, blocks, parts, negatives, share)
    pairs = best.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("limit"))
    return pairs.join(worst, ["anchor", "limit"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("limit").alias("positive_score"), F.col("score").alias("negative_score"))
