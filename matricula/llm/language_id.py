"""Language identification with error-correcting output codes.

Each language gets a codeword of plus and minus ones. For each bit, a naive Bayes
classifier over hashed byte trigrams tells the languages with a plus from those with a
minus. A text belongs to the language whose codeword is nearest to the bits' margins, where
every bit's loss counts by how far that bit can be trusted for the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import GRAM_BITS, flat, padded, slices, spans, trigrams
from matricula.session import ship_package
from matricula.sinks.store import cut_lineage

UNDETERMINED = "und"
#: A text whose second-nearest codeword is nearer than this, relative to the nearest, is ambiguous.
AMBIGUOUS_GAP = 0.15
#: Trigrams weighed at a time; longer texts are added up in pieces, so that memory doesn't follow them.
PIECE = 1 << 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` codewords as rows of +1 and -1: all distinct splits for up to six languages,
    else the best separated of some random codes with ten bits per doubling."""
    if n < 2:
        return np.ones((n, 1), np.int8)
    if n <= 6:
        splits = np.arange(1, 2 ** (n - 1))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, -1, 1).astype(np.int8)
    rng, bits, best, apart = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n))), None, -1
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], np.int8), (n, bits))
        code = code[:, abs(code.sum(0)) < n]
        products = code.astype(int) @ code.T.astype(int)
        least = (code.shape[1] - (products - np.eye(n, dtype=int) * 10**6).max()) // 2
        if least > apart:
            best, apart = code, least
    return best


@dataclass(frozen=True)
class LanguageModel:
    """languages; their codewords (language, bit); trigram weights (bucket, bit); how far each
    bit is trusted for each language (rows sum to 1)."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The mean weight of each text's trigrams, for each bit."""
        means = np.empty((len(texts), self.weights.shape[1]))
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        long = np.flatnonzero(sizes > PIECE)
        for i in long:
            data = flat(padded(texts.slice(i, 1)))[0]
            pieces = (trigrams(_LOWER[data[a : a + PIECE + 2]]) for a in range(0, len(data) - 2, PIECE))
            means[i] = sum(self.weights[p].sum(0, dtype=float) for p in pieces) / (len(data) - 2)
        short, done = np.flatnonzero(sizes <= PIECE), 0
        for some in slices(texts.take(pa.array(short)), PIECE):
            data, at = flat(padded(some))
            sums = np.add.reduceat(self.weights[trigrams(_LOWER[data])], spans(at), axis=0)[::2]
            means[short[done : done + len(some)]] = sums / (np.diff(at) - 2)[:, None]
            done += len(some)
        return means

    def losses(self, texts: pa.Array) -> np.ndarray:
        """Trust-weighted logistic loss of each text (row) against each language (column)."""
        m = self.margins(texts)
        return np.stack([np.logaddexp(0, -3 * m * c) @ t for c, t in zip(self.codes, self.trust, strict=True)], 1)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for texts in slices(batch["text"].filter(pc.equal(batch["lang"], lang))):
                data, at = flat(padded(texts))
                grams, cuts = trigrams(_LOWER[data]), spans(at)
                inside = np.ones(len(grams), bool)
                inside[np.concatenate([cuts[1::2], cuts[1::2] + 1])] = False
                counts = np.bincount(grams[inside], minlength=1 << GRAM_BITS)
                totals[lang] = totals.get(lang, 0) + counts
    for lang, counts in totals.items():
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()), "gram": found.astype(np.int32), "n": counts[found]})


def sample_by_class(labelled: DataFrame, label: str, key: str, rows_per_class: int) -> DataFrame:
    """About ``rows_per_class`` rows of each label at most, chosen by a hash of ``key``. The rates,
    one row per label, are broadcast, so that texts stay where they are."""
    rates = labelled.groupBy(label).agg(F.least(F.lit(1.0), F.lit(rows_per_class) / F.count("*")).alias("_rate"))
    chance = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    return labelled.join(F.broadcast(rates), label).where(chance < F.col("_rate")).drop("_rate")


def fit(labelled: DataFrame, rows_per_language: int = 3000) -> LanguageModel:
    """Learn from rows (key, text, lang); rows without text or lang are left out.

    The model is fitted on a sample of about ``rows_per_language`` whole texts of each
    language, chosen by a hash of the key. Trigrams are counted by Spark; the driver gets at
    most 65,536 sums per language. Without any labelled row, every text is undetermined.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sample = cut_lineage(sample_by_class(rows, "lang", "key", rows_per_language).select("text", "lang"), "language-sample")
    sums = sample.mapInArrow(_gram_counts, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(sums["lang"].unique()))
    codes = codewords(len(languages))
    counts = np.full((len(languages), 1 << GRAM_BITS), 0.5)
    np.add.at(counts, (np.searchsorted(languages, sums["lang"]) if languages else [], sums["gram"].to_numpy(int)), sums["n"].to_numpy(float))
    rates = counts / counts.sum(1, keepdims=True)
    weights = np.zeros((1 << GRAM_BITS, codes.shape[1]), np.float32)
    if len(languages) > 1:
        for bit, code in enumerate(codes.T):
            weights[:, bit] = np.log(rates[code > 0].mean(0) / rates[code < 0].mean(0))
    even = np.full(codes.shape, 1 / codes.shape[1])
    model = LanguageModel(languages, codes, weights, even)
    if len(languages) < 2:
        return model

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, size, n = np.zeros(codes.shape), np.zeros(codes.shape), np.zeros(len(languages), int)
        for batch in batches:
            lang = np.searchsorted(languages, batch["lang"].to_numpy(zero_copy_only=False).astype(str))
            m = np.concatenate([model.margins(x) for x in slices(batch["text"])]) * codes[lang]
            np.add.at(right, lang, m > 0)
            np.add.at(size, lang, abs(m))
            np.add.at(n, lang, 1)
        at = np.indices(codes.shape).reshape(2, -1).astype(np.int32)
        yield pa.RecordBatch.from_pydict({"lang": at[0], "bit": at[1], "hits": right.ravel(), "size": size.ravel(), "n": n.repeat(codes.shape[1])})

    seen = sample.mapInArrow(hits, "lang int, bit int, hits double, size double, n long").groupBy("lang", "bit").agg(
        F.sum("hits").alias("hits"), F.sum("size").alias("size"), F.sum("n").alias("n")).orderBy("lang", "bit").toPandas()
    table = {c: seen[c].to_numpy(float).reshape(codes.shape) for c in ("hits", "size", "n")}
    trust = (table["hits"] + 1) / (table["n"] + 2)
    scale = table["size"].sum(0) / table["n"].sum(0)
    return LanguageModel(languages, codes, (weights / np.maximum(scale, 1e-9)).astype(np.float32), trust / trust.sum(1, keepdims=True))


def predict(model: LanguageModel, text: Column) -> Column:
    """struct(lang, score, runner_up, ambiguous) of a whole text.

    ``lang`` is ``und`` with score 0 for a text that is null or has no letter. ``score`` is
    the nearest codeword's share among all, from 0 to 1. ``ambiguous`` marks texts with
    two codewords about as near; ``runner_up`` names the second.
    """
    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(UNDETERMINED).alias("runner_up"), F.lit(False).alias("ambiguous"))
    if not model.languages:
        return none
    names = pa.array([*model.languages, UNDETERMINED], pa.string())

    @F.arrow_udf("lang string, score double, runner_up string, ambiguous boolean")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # an unreachable codeword for und is the runner-up where there is but one language
            loss = np.concatenate([np.zeros((0, len(model.languages))), *(model.losses(x) for x in slices(batch))])
            loss = np.concatenate([loss, np.full((len(loss), 1), 1e9)], axis=1)
            order = np.argsort(loss, axis=1, kind="stable")[:, :2]
            least, second = np.take_along_axis(loss, order, 1).T
            share = 1 / np.exp(-4 * (loss - least[:, None])).sum(1)
            columns = [names.take(pa.array(order[:, 0])), pa.array(share), names.take(pa.array(order[:, 1])), pa.array(second - least < AMBIGUOUS_GAP * least)]
            yield pa.StructArray.from_arrays(columns, ["lang", "score", "runner_up", "ambiguous"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), decode(F.coalesce(text, F.lit("")))).otherwise(none)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a third of them, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The predicted language of every document; two thirds of the labelled ones teach it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit(docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("key"), "text", "lang"))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict(model, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.runner_up", "p.ambiguous")
