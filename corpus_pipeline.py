"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists them as (name, function). Each function takes (spark, docs, sf_dir), where docs
is what the stage before has kept, and returns a DataFrame; ``run`` applies them in turn to the
documents of a folder and writes each result before the next stage reads it. All but the last
return the columns of documents. Document ids may repeat or be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.llm import language_id, mixing, packing, quality, simhash
from matricula.sinks.store import cut_lineage


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear. Those without a letter go, and those too short or mixed
    to tell two languages apart. Labelled documents teach the classifier."""
    model = language_id.fit(docs.select(F.col("doc_id").alias("key"), "text", "lang"))
    found = language_id.predict(model, F.col("text"))
    return docs.where((found["lang"] != language_id.UNDETERMINED) & ~found["ambiguous"])


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents more likely of good quality than not, as the folder's labels mark it."""
    model = quality.fit(docs.select(F.col("doc_id").alias("key"), "text"), quality.open_labels(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.where(quality.score(model, F.col("text")) >= 0.5)


def keyed(docs: DataFrame) -> DataFrame:
    """(row, doc): whole rows with a written key of their own, since ids may repeat or be null. Whole
    texts are written once more for it, so they are compressed well."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"))
    return cut_lineage(rows, "keyed-documents", compression="zstd")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: one with the smallest id, or without an id if none
    has one."""
    rows = keyed(docs)
    found = simhash.near_duplicates(rows.select("row", "doc.text"), "row", shingle=3, distance=3).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row"))["row"]
    kept = found.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(first.alias("row"))
    copies = found.join(kept, "row", "left_anti").select("row")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    rows = keyed(docs)
    plan = mixing.mix(rows.select("row", "doc.source", "doc.text"), mixing.word_count(F.col("text")), "row")
    taken = rows.join(plan.where("copies > 0").select(F.col("doc_id").alias("row"), "copies"), "row")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1,024, similar documents side by side."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", without_near_copies),
    ("mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
