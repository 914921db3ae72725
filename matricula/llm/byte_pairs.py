"""Byte-pair encoding of words, and decoding, with a vocabulary file of the tokenizers library.

A word's adjacent pairs lie in a segment tree by their rank. Its root names the leftmost pair of
the lowest rank, which is merged next; a merge changes three leaves and the nodes above them. A
word of n symbols takes n log n steps, so that a text of a million letters in a row is no danger.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matricula.session import ship_package

#: Words whose ids a process keeps, and their length at most; others are encoded anew each time.
CACHED_WORDS, CACHED_CHARS = 1 << 19, 64
#: Characters of a text that are split into words at once, up to the next space.
PART_CHARS = 1 << 20
#: Children of a tree's node. Most words have no more letters than that.
CHILDREN = 16
_NONE = 1 << 62


def default_vocabulary() -> str:
    """The 49k vocabulary of lower-case words in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def merged(symbols: list[int], ranks: dict[tuple[int, int], int], made: list[int]) -> list[int]:
    """``symbols`` after all merges: time and again the leftmost pair of the lowest rank.

    ``ranks`` has the rank of each pair that can merge, ``made`` the symbol that each rank leads to.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    out, after, before = list(symbols), list(range(1, n + 1)), list(range(-1, n - 1))
    # A leaf is the rank of the pair that begins there, then its place, as one number.
    leaves = [_NONE if (r := ranks.get(pair)) is None else r * n + i for i, pair in enumerate(zip(symbols, symbols[1:]))]
    levels = [[*leaves, _NONE]]
    while len(levels) < 2 or len(levels[-1]) > 1:
        levels.append([min(levels[-1][i : i + CHILDREN]) for i in range(0, len(levels[-1]), CHILDREN)])
    leaves, root, steps = levels[0], levels[-1], [*pairwise(levels)]
    while root[0] != _NONE:
        rank, i = divmod(root[0], n)
        gone, earlier = after[i], before[i]
        later = after[i] = after[gone]
        out[i], leaves[gone], leaves[i] = made[rank], _NONE, _NONE
        if later < n:
            before[later] = i
            if (rank := ranks.get((out[i], out[later]))) is not None:
                leaves[i] = rank * n + i
        changed = {i, gone}
        if earlier >= 0:
            rank = ranks.get((out[earlier], out[i]))
            leaves[earlier] = _NONE if rank is None else rank * n + earlier
            changed.add(earlier)
        out[gone] = -1
        for below, above in steps:
            changed = {at // CHILDREN for at in changed}
            for at in changed:
                above[at] = min(below[at * CHILDREN : (at + 1) * CHILDREN])
    return [s for s in out if s >= 0]


def _read(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


class WordEncoder:
    """The words of a text and their tokens, by a vocabulary file with word ends.

    Words are found with the file's own pattern. The library's rules for characters may be of
    another Unicode version than Python's; a text with a character on which they differ is split
    by the library itself.
    """

    def __init__(self, path: str):
        spec = _read(path)
        model = spec["model"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.made = [ids[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # The library splits words alone, so it needs no vocabulary of its own.
        self.library = Tokenizer.from_str(json.dumps(spec | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}))
        # Bytes as the vocabulary writes them: printable ones as themselves, the others from 256 on.
        shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
        hidden = [b for b in range(256) if b not in shown]
        written = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.inner, self.last = [ids[written[b]] for b in range(256)], [ids[written[b] + end] for b in range(256)]
        self.alike: set[str] = set()
        self.unlike: set[str] = set()
        self.cached = lru_cache(maxsize=CACHED_WORDS)(self.encode_word)

    def encode_word(self, word: str) -> bytes:
        """The ids of a word as little-endian unsigned 32-bit integers."""
        letters = word.encode()
        ids = merged([*map(self.inner.__getitem__, letters[:-1]), self.last[letters[-1]]], self.ranks, self.made)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _split(self, text: str) -> list[str]:
        return self.word.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _library_split(self, text: str) -> list[str]:
        text = self.library.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def words(self, text: str) -> list[str]:
        new = set(text) - self.alike
        for char in new - self.unlike:
            # A second mark after it shows whether both sort it alike among combining marks.
            probe = f"a{char}{char}\u0345{char}."
            (self.alike if self._split(probe) == self._library_split(probe) else self.unlike).add(char)
        return (self._split if new <= self.alike else self._library_split)(text)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        ids = []
        for piece in self.marks.split(text) if "<" in text else [text]:
            if piece in self.special:
                ids.append(self.special[piece].to_bytes(4, "little"))
                continue
            start = 0
            while start < len(piece):
                end = piece.find(" ", start + PART_CHARS)
                end = len(piece) if end < 0 else end
                ids += [self.cached(w) if len(w) <= CACHED_CHARS else self.encode_word(w) for w in self.words(piece[start:end])]
                start = end
        return b"".join(ids)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


@lru_cache(maxsize=2)
def written_tokens(path: str) -> dict[int, str]:
    """Each id's token as the vocabulary file writes it."""
    spec = _read(path)
    return {i: token for token, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


def _encoded(texts: pa.Array, path: str) -> pa.Array:
    encoder = word_encoder(path)
    return pa.array((encoder.encode(t.as_py() or "") for t in texts), pa.binary())


def _decoded(ids: pa.Array, path: str) -> pa.Array:
    token = written_tokens(path).__getitem__
    return pa.array((" ".join(map(token, np.frombuffer(i.as_py() or b"", "<u4").tolist())) for i in ids), pa.string())


def encode(text: Column, path: str | None = None) -> Column:
    """The token ids of a whole text, as little-endian unsigned 32-bit integers in one binary.

    They are those of the tokenizers library for the vocabulary file at ``path`` without special
    tokens around the text; marks of the file that stand in the text get their own ids. A null or
    empty text, or one of white space alone, has no ids.
    """
    path = path or default_vocabulary()
    return F.arrow_udf(lambda texts: _encoded(texts, path), "binary")(F.coalesce(text, F.lit("")))


def decode(ids: Column, path: str | None = None) -> Column:
    """The text of token ids from :func:`encode`: the vocabulary's tokens, a space between each two."""
    path = path or default_vocabulary()
    return F.arrow_udf(lambda found: _decoded(found, path), "string")(F.coalesce(ids, F.lit(b"")))


def encode_and_decode(text: Column, path: str | None = None) -> Column:
    """struct(ids, decoded): the ids of a text and the text they decode to, by one Python process."""
    path = path or default_vocabulary()

    @F.arrow_udf("ids binary, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, path)
        return pa.StructArray.from_arrays([ids, _decoded(ids, path)], ["ids", "decoded"])

    return both(F.coalesce(text, F.lit("")))


def document_tokens(spark, sf_dir: str) -> DataFrame:
    """Every document's number of word tokens, with digests of its ids and of the text they decode to."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", encode_and_decode(F.col("text")).alias("found"))
    return docs.select(
        "doc_id", F.expr("octet_length(found.ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"), F.sha2("found.decoded", 256).alias("decoded_sha256"))
