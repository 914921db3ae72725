"""A quality classifier with naive Bayes support vectors.

A text's n-grams are indicators, scaled by how much likelier the n-gram is in good texts than
in poor ones (naive Bayes log-count ratios). A linear hinge-loss model is fitted on them by
dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import GRAM_BITS, flat, padded, slices, trigrams
from matricula.llm.language_id import held_out, sample_by_class
from matricula.session import ship_package
from matricula.sinks.store import cut_lineage

#: Byte trigrams, then 16 patterns of which words in a run of five repeat the one before.
FEATURES = (1 << GRAM_BITS) + 16


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text: hashed byte trigrams, and for each run of five words
    which of the last four repeat the word before."""
    for part in slices(texts):
        data, at = flat(padded(part))
        grams, raw = trigrams(data).astype(np.uint16), data.tobytes()
        seen = np.zeros(FEATURES, bool)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            seen[:] = False
            seen[grams[a : b - 2]] = True
            words = raw[a:b].split()
            if len(words) > 4:
                same = np.fromiter(map(eq, words, words[1:]), np.int32, len(words) - 1)
                seen[(1 << GRAM_BITS) + (same[:-3] | same[1:-2] << 1 | same[2:-1] << 2 | same[3:] << 3)] = True
            yield np.flatnonzero(seen)


def dual_coordinate_descent(rows: list[np.ndarray], scale: np.ndarray, y: np.ndarray, cost: np.ndarray, rounds: int = 15, seed: int = 0) -> np.ndarray:
    """Weights of indicators that minimise |w|^2 / 2 + the sum of cost * hinge loss, where row i
    has the value scale[f] / its length for each of its features f. The last weight is a bias."""
    w, alpha, rng = np.zeros(len(scale) + 1), np.zeros(len(rows)), np.random.default_rng(seed)
    norms = [float(np.linalg.norm(scale[r])) or 1.0 for r in rows]
    values = [np.append(scale[r] / n, 1.0) for r, n in zip(rows, norms, strict=True)]
    places = [np.append(r, len(scale)) for r in rows]
    for _ in range(rounds):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            at, x = places[i], values[i]
            step = alpha[i] - (y[i] * (w[at] @ x) - 1) / (x @ x)
            new = min(max(step, 0.0), cost[i])
            if new != alpha[i]:
                w[at] += (new - alpha[i]) * y[i] * x
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return w


@dataclass(frozen=True)
class QualityModel:
    """ratios: log-count ratio of each n-gram; weights: their hinge-loss weights, times the
    ratios; bias; slope: what turns a margin into the log-odds of the score."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        squares = self.ratios.astype(np.float64) ** 2
        margins = [self.weights[f].sum() / (np.sqrt(squares[f].sum()) or 1.0) for f in features(texts)]
        return 1 / (1 + np.exp(-self.slope * (np.array(margins, float) + self.bias)))


def fit(texts: DataFrame, labels: DataFrame, rows_per_class: int = 3000) -> QualityModel:
    """Learn from texts (key, text) and labels (key, label), label 1 for good and 0 for poor ones.

    The model is fitted on a sample of about ``rows_per_class`` whole texts of each label, chosen
    by a hash of the key. The sampled labels are broadcast to the texts, whose n-grams Spark
    finds; the descent runs over these few thousand sets on the driver. Both labels weigh the same in all. Rows with a null label
    are left out; with one label or none, every text scores one half.
    """
    ship_package(texts.sparkSession)

    def indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [f.astype(np.int32).tobytes() for f in features(b["text"])]
            yield pa.RecordBatch.from_pydict({"label": b["label"], "found": pa.array(found, pa.binary()), "key": b["key"]})

    sample = cut_lineage(sample_by_class(labels.where("label IN (0, 1)"), "label", "key", rows_per_class), "quality-labels")
    sample = texts.select("key", "text").join(F.broadcast(sample.select("key", "label")), "key").select(F.col("label").cast("int").alias("label"), F.coalesce("text", F.lit("")).alias("text"), F.col("key").cast("string").alias("key"))
    taken = cut_lineage(sample.mapInArrow(indicators, "label int, found binary, key string"), "quality-sample").orderBy("key").toPandas()
    y = np.where(taken["label"].to_numpy(int) == 1, 1, -1)
    if len(set(y)) < 2:
        return QualityModel(np.zeros(FEATURES, np.float32), np.zeros(FEATURES, np.float32), 0.0, 1.0)
    rows = [np.frombuffer(f, np.int32) for f in taken["found"]]
    counts = {s: np.bincount(np.concatenate([r for r, k in zip(rows, y, strict=True) if k == s]), minlength=FEATURES) + 1.0 for s in (1, -1)}
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[-1] / counts[-1].sum())
    share = np.where(y > 0, (y > 0).mean(), (y < 0).mean())
    w = dual_coordinate_descent(rows, ratios, y, 1 / share)
    return QualityModel(ratios.astype(np.float32), (w[:-1] * ratios).astype(np.float32), float(w[-1]), 3.0)


def score(model: QualityModel, text: Column) -> Column:
    """How likely a whole text is good, from 0 to 1; null counts as empty."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.scores(batch), pa.float64())

    return scores(F.coalesce(text, F.lit("")))


def open_labels(labels: DataFrame) -> DataFrame:
    """(key, label) of the labelled documents that learning may use."""
    return labels.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("key"), F.col("quality").alias("label"))


def document_quality(spark, sf_dir: str) -> DataFrame:
    """The quality of every document, as its labels mark it; two thirds of them teach it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit(docs.withColumnRenamed("doc_id", "key"), open_labels(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
