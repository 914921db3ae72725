"""Document fingerprints as quartile digests of byte triplets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import flat, padded, slices, spans, trigrams
from matricula.session import ship_package
from matricula.sinks.store import cut_lineage

BUCKETS = 128
#: A length class holds texts up to this many times as long as the last class's.
LENGTH_STEP = 1.3


def digests(texts: pa.Array) -> np.ndarray:
    """One row of 33 bytes per text: its length class, then two bits for each of 128 buckets.

    Every triplet of bytes counts in the bucket of its hash. The bits say in which quarter of
    all buckets' counts a bucket's count lies.
    """
    data, at = flat(padded(texts))
    n = len(texts)
    grams, cuts = trigrams(data, 7).astype(np.int32), spans(at)
    owner = np.repeat(np.arange(n, dtype=np.int32), np.diff(at))[:-2]
    inside = np.ones(len(grams), bool)
    inside[np.concatenate([cuts[1::2], cuts[1::2] + 1])] = False
    counts = np.bincount((owner * BUCKETS + grams)[inside], minlength=n * BUCKETS).reshape(n, BUCKETS)
    ordered = np.sort(counts, axis=1)
    level = sum((counts > ordered[:, q * BUCKETS // 4 - 1, None]).astype(np.uint8) for q in (1, 2, 3))
    packed = level[:, ::4] | level[:, 1::4] << 2 | level[:, 2::4] << 4 | level[:, 3::4] << 6
    length = np.ceil(np.log(np.maximum(np.diff(at) - 2, 1)) / np.log(LENGTH_STEP)).astype(np.uint8)
    return np.concatenate([length[:, None], packed], axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests down to 0: the buckets' quarters apart (opposite ones count double)
    and the length classes apart (12 at most), over the most that they can be."""
    shifts = np.arange(0, 8, 2, dtype=np.uint8)
    x, y = ((d[:, 1:, None] >> shifts & 3).reshape(len(d), -1).astype(np.int16) for d in (a, b))
    apart = abs(x - y)
    score = np.where(apart == 3, 6, apart).sum(1) + np.minimum(abs(a[:, 0].astype(int) - b[:, 0]), 12)
    return 1 - score / (6 * BUCKETS + 12)


def hexed(rows: np.ndarray) -> list[str]:
    return [r.tobytes().hex() for r in rows]


def fingerprint(text: Column) -> Column:
    """The digest of a whole text as 66 hex digits; null counts as empty."""

    @F.arrow_udf("string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([x for part in slices(batch) for x in hexed(digests(part))], pa.string())

    return digest(F.coalesce(text, F.lit("")))


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following, strict=True)]
    own, changed, after = (np.concatenate([digests(x) for x in slices(pa.array(v, pa.large_string()))]) for v in (texts, edited, following))
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(ids, pa.int64()), "n_chars": pa.array(map(len, texts), pa.int64()),
        "edited_sha256": [hashlib.sha256(e.encode()).hexdigest() for e in edited],
        "fingerprint": hexed(own), "edited_fingerprint": hexed(changed),
        "near_edited": likeness(own, changed), "near_next": likeness(own, after)})


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the next of its partition. The first and the last text are
    returned themselves, since their neighbours lie in other partitions."""
    last = None

    def edge(first: bool, doc_id, text: str) -> pa.RecordBatch:
        nothing = {f.name: pa.nulls(1, f.type) for f in result}
        return pa.RecordBatch.from_pydict(nothing | {"doc_id": pa.array([doc_id], pa.int64()), "first": [first], "text": [text]})

    result = _compared([0], [""], [""]).schema
    for batch in batches:
        for part in slices(batch["text"]):
            start = part.offset - batch["text"].offset
            ids, texts = batch["doc_id"].slice(start, len(part)).to_pylist(), part.to_pylist()
            if last is None:
                yield edge(True, ids[0], texts[0])
            else:
                ids, texts = [last[0], *ids], [last[1], *texts]
            last = ids[-1], texts[-1]
            if len(ids) > 1:
                found = _compared(ids[:-1], texts[:-1], texts[1:])
                yield pa.RecordBatch.from_arrays([*found.columns, pa.nulls(len(found), pa.bool_()), pa.nulls(len(found), pa.string())], [*found.schema.names, "first", "text"])
    if last:
        yield edge(False, *last)


def with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare every text with an edited version of itself and with the next document.

    Documents are in order of descending id, and the first follows the last. The edited text
    has its last half (rounded down) replaced by the first as many characters of the next one.
    One shuffle by ranges of ids brings neighbours together; the first and last text of each
    range are matched by a join. A null text is empty. Rows that share an id are neighbours in
    any order; a single row is its own neighbour.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = F.col("doc_id").desc()
    ranged = rows.repartitionByRange(order).sortWithinPartitions(order)
    done = cut_lineage(ranged.mapInArrow(_neighbours, RESULT + ", first boolean, text string").withColumn("range", F.spark_partition_id()), "neighbours")
    firsts = done.where("first").select("range", F.col("text").alias("following"))
    ranges = [r[0] for r in firsts.select("range").orderBy("range").collect()]
    follow = docs.sparkSession.createDataFrame(list(zip(ranges, ranges[1:] + ranges[:1])), "range int, next int")
    lasts = done.where("NOT first").select("range", "doc_id", "text").join(follow, "range")
    lasts = lasts.join(firsts.withColumnRenamed("range", "next"), "next")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                yield _compared(*(b[c].to_pylist() for c in ("doc_id", "text", "following")))

    edges = lasts.select("doc_id", "text", "following").mapInArrow(compare, RESULT)
    return done.where("first IS NULL").select(*edges.columns).unionByName(edges)


def document_fingerprints(spark, sf_dir: str) -> DataFrame:
    """Every document's digest, that of its edited text, and how near they are."""
    return with_next(spark.read.parquet(f"{sf_dir}/documents.parquet"))
