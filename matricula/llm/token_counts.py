"""Token counts that follow edits without encoding the whole text again.

A text is cut into leaves where letters, digits, signs and white space meet, which no token
crosses. A segment tree over the leaves holds characters and tokens of each subtree. An edit finds
its leaves by characters, encodes only these, and updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from matricula.llm.tokens import default_vocabulary, encoder

LEAF = 512
#: Borders that depend on the characters at both sides alone. White space before a word or sign may belong to it,
#: and so may letters behind an apostrophe, so these aren't among them.
BORDER = regex.compile(
    r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=[^\p{White_Space}\p{L}\p{N}'])(?=[\p{White_Space}\p{L}\p{N}])|(?<=')(?=\p{White_Space})")
TREE = "chars array<int>, tokens array<int>"


def leaves(text: str) -> list[str]:
    """The text in parts of ``LEAF`` characters or a little more; a longer run of letters, of digits or of
    signs stays whole, since one token can hold any part of it."""
    cuts = [0]
    while border := BORDER.search(text, cuts[-1] + LEAF):
        cuts.append(border.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def tree_of(values: np.ndarray) -> np.ndarray:
    """Sums in heap order: the root at 1, the children of i at 2i and 2i + 1, leaves at the end."""
    width = 1 << max(len(values) - 1, 0).bit_length()
    sums = np.zeros(2 * width, np.int32)
    sums[width : width + len(values)] = values
    while width > 1:
        sums[width // 2 : width] = sums[width : 2 * width : 2] + sums[width + 1 : 2 * width : 2]
        width //= 2
    return sums


def leaf_at(chars: np.ndarray, place: int) -> tuple[int, int]:
    """The leaf that holds a character, and where that leaf begins."""
    i, begin, width = 1, 0, len(chars) // 2
    while i < width:
        i *= 2
        if place - begin >= chars[i] and chars[i + 1]:
            begin, i = begin + int(chars[i]), i + 1
    return i - width, begin


def edit(text: str, chars: np.ndarray, tokens: np.ndarray, start: int, length: int, added: str, count) -> tuple[str, np.ndarray, np.ndarray, int]:
    """Replace ``length`` characters from ``start`` by ``added``; the new text, its tree, and how
    many characters were encoded. A border depends on the characters at both sides, so the leaves
    just before and behind the edit are done again."""
    start = min(max(start, 0), len(text))
    end = min(start + max(length, 0), len(text))
    first, begin = leaf_at(chars, max(start - 2, 0))
    last, behind = leaf_at(chars, min(end, max(len(text) - 1, 0)))
    width = len(chars) // 2
    behind += int(chars[width + last])
    parts = leaves(text[begin:start] + added + text[end:behind])
    room = last - first + 1
    new = np.zeros((2, max(room, len(parts))), np.int32)
    new[:, : len(parts)] = [len(p) for p in parts], [count(p) for p in parts]
    if len(parts) > room:
        chars, tokens = (tree_of(np.concatenate([t[width : width + first], n, np.trim_zeros(t[width + last + 1 :], "b")])) for t, n in zip((chars, tokens), new))
    else:
        for sums, values in zip((chars, tokens), new):
            sums[width + first : width + last + 1] = values
            a, b = (width + first) // 2, (width + last) // 2
            while a:
                sums[a : b + 1] = sums[2 * a : 2 * b + 2 : 2] + sums[2 * a + 1 : 2 * b + 2 : 2]
                a, b = a // 2, b // 2
    return text[:start] + added + text[end:], chars, tokens, sum(map(len, parts))


def token_tree(text: Column, vocabulary: str | None = None) -> Column:
    """The segment tree of a whole text as struct(chars, tokens); ``tokens[1]`` is its count. A
    null text is empty. Marks of special tokens are ordinary text."""
    path = vocabulary or default_vocabulary()

    @F.arrow_udf(TREE)
    def build(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder(path).encode_ordinary
        for batch in batches:
            found = [leaves(t.as_py()) for t in batch]
            trees = [(tree_of(np.array([len(p) for p in x])), tree_of(np.array([len(encode(p)) for p in x]))) for x in found]
            yield _trees(trees)

    return build(F.coalesce(text, F.lit("")))


def _trees(trees: list[tuple[np.ndarray, np.ndarray]]) -> pa.StructArray:
    kind = pa.list_(pa.int32())
    return pa.StructArray.from_arrays([pa.array([t[k] for t in trees], kind) for k in (0, 1)], ["chars", "tokens"])


def recount(text: Column, tree: Column, edits: Column, vocabulary: str | None = None) -> Column:
    """struct(tree, n_tokens, encoded_chars) after ``edits``, an array of struct(start, length,
    added) in code points, applied one after the other.

    Places beyond the text count as its end; null edits and null texts as none. ``encoded_chars``
    tells how much text was encoded for all edits together.
    """
    path = vocabulary or default_vocabulary()

    @F.arrow_udf(f"tree struct<{TREE.replace('chars ', 'chars:').replace('tokens ', 'tokens:')}>, n_tokens long, encoded_chars long")
    def follow(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encode = encoder(path).encode_ordinary
        for texts, trees, changes in batches:
            done, encoded = [], []
            for now, old, todo in zip(texts, trees, changes.to_pylist()):
                now, total = now.as_py(), 0
                chars, tokens = (old[k].values.to_numpy().copy() for k in ("chars", "tokens"))
                for e in todo:
                    if e:
                        now, chars, tokens, n = edit(now, chars, tokens, e["start"] or 0, e["length"] or 0, e["added"] or "", lambda p: len(encode(p)))
                        total += n
                done.append((chars, tokens))
                encoded.append(total)
            yield pa.StructArray.from_arrays([_trees(done), pa.array([int(t[1]) for _, t in done], pa.int64()), pa.array(encoded, pa.int64())], ["tree", "n_tokens", "encoded_chars"])

    none = F.array().cast("array<struct<start:int,length:int,added:string>>")
    return follow(F.coalesce(text, F.lit("")), tree, F.coalesce(edits, none))
