"""Arrow texts as flat byte arrays, and the hashed byte trigrams counted over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GRAM_BITS = 16
SLICE_BYTES = 2 << 20


def slices(texts: pa.Array, nbytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``nbytes``, so that working memory doesn't follow the
    batch. A longer text is a slice of its own, still whole."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // nbytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield texts.slice(a, b - a)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (and the last ends)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]], at - at[0]


def padded(texts: pa.Array) -> pa.Array:
    """Each text with a space before and two behind, so that an empty one has a trigram too."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    space = pa.scalar(b" ", pa.large_binary())
    return pc.binary_join_element_wise(space, texts, pa.scalar(b"  ", pa.large_binary()), pa.scalar(b"", pa.large_binary()))


def trigrams(data: np.ndarray, bits: int = GRAM_BITS) -> np.ndarray:
    """The hash bucket of the three bytes that start at each position but the last two."""
    d = data.astype(np.uint32)
    return ((d[:-2] | d[1:-1] << 8 | d[2:] << 16) * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)


def spans(starts: np.ndarray) -> np.ndarray:
    """For ``np.add.reduceat`` over trigram positions: begin and end of each text in turn.
    Texts must have three bytes or more."""
    out = np.empty(2 * (len(starts) - 1), np.int64)
    out[::2], out[1::2] = starts[:-1], starts[1:] - 2
    return out[:-1]
