"""Packing documents into sequences of equal length, like beside like.

A document's hashed token vector is projected to four dimensions, and its place on a Hilbert
curve through them orders the corpus. Laid end to end in that order, documents fill sequences
without padding, and a sequence holds similar ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.llm.tokens import END_OF_TEXT, default_vocabulary, encoder
from matricula.operators.ordering import running_totals
from matricula.session import ship_package
from matricula.sinks.store import cut_lineage

DIMENSIONS, CURVE_BITS, HASHED = 4, 12, 4096


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Places of whole-number points (row by row, each below 2**bits) on a Hilbert curve, by
    Skilling's transform."""
    x = points.astype(np.int64).T.copy()
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for row in x:
            turned = (row >> b & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(turned, low, swap)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> b & 1)
    return key


def directions(seed: int = 11) -> np.ndarray:
    """A random corner of the cube for each dimension of a hashed token vector."""
    return np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (HASHED, DIMENSIONS))


def encoded(text: Column, vocabulary: str, end_id: int) -> Column:
    """struct(ids, n, curve) of a whole text: its token ids and ``end_id``, as compressed
    unsigned 32-bit numbers by byte plane; how many; and its place on the curve."""

    @F.arrow_udf("ids binary, n long, curve long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer, corners = encoder(vocabulary), directions()
        for batch in batches:
            ids, n, means = [], [], []
            for text in batch:
                found = np.append(tokenizer.encode_to_numpy(text.as_py(), allowed_special={END_OF_TEXT}, disallowed_special=()), end_id).astype("<u4")
                ids.append(pa.compress(pack(found), codec="zstd", asbytes=True))
                n.append(len(found))
                means.append(corners[found % HASHED].mean(0, dtype=np.float32))
            points = (np.array(means, np.float32).reshape(-1, DIMENSIONS) + 1) / 2 * ((1 << CURVE_BITS) - 1)
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(n, pa.int64()), pa.array(hilbert_keys(points))], ["ids", "n", "curve"])

    return encode(F.coalesce(text, F.lit("")))


def pack(ids: np.ndarray) -> bytes:
    """All first bytes, then all second ones, and so on: each plane compresses better."""
    return ids.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel()


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc_id, data, n, at in zip(*(batch[c].to_pylist() for c in ("doc_id", "ids", "n", "at"))):
                ids, start = unpack(data, n), 0
                while start < n:
                    sequence, offset = divmod(at + start, length)
                    taken = min(n - start, length - offset)
                    rows.append((doc_id, start, taken, ids[start : start + taken].tobytes(), n, sequence, offset))
                    start, size = start + taken, size + 4 * taken
                    if size > 4 << 20:
                        yield _pieces(rows)
                        rows, size = [], 0
            if rows:
                yield _pieces(rows)

    return run


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    kinds = {"ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(k, pa.int64())) for k, c in zip(names, zip(*rows))], list(names))


def pack_documents(docs: DataFrame, length: int = 1024, end_id: int = 0, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces (doc_id, start, length, ids, doc_tokens, sequence_id, offset) of all documents.

    Every document is encoded once and ends with ``end_id``; a null text is empty, so it has that
    id alone. ``ids`` are little-endian unsigned 32-bit numbers. Each id lies in exactly one
    piece, and every sequence but the last is full. Repeated rows are packed one by one; equal
    places on the curve are shuffled by id. The mark of end of text in a text has its own id.
    """
    ship_package(docs.sparkSession)
    vocabulary = vocabulary or default_vocabulary()
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), encoded(F.col(text), vocabulary, end_id).alias("e"))
    tokens = cut_lineage(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "e.*"), "tokens")
    order = tokens.select("row", "n", "curve", F.xxhash64("doc_id").alias("tie"))
    places = running_totals(order, ["curve", "tie", "row"], at="n").select("row", "at")
    placed = tokens.select("row", "doc_id", "ids", "n").join(places.hint("shuffle_hash"), "row").drop("row")
    kinds = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return placed.mapInArrow(_cut(length), kinds)


def document_sequences(spark, sf_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
