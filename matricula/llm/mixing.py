"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matricula.operators.ordering import running_totals
from matricula.sinks.store import cut_lineage

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(rows: DataFrame, weights=WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """(source, source_size, target) for rows (source, size).

    Targets share ``share`` times all sizes by weight. None exceeds ``repeats`` times its
    source's size; what is above goes to the others by weight. So each target is the smaller
    of that limit and weight times a common level, the largest of the levels that result when
    the first few sources, by limit over weight, are at their limits. The windows run over one
    row per source.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    sources = sources.withColumn("w", weight).withColumn("most", repeats * F.col("source_size"))
    before = Window.orderBy(F.col("most") / F.col("w"), "source").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = (share * F.sum("source_size").over(every) - F.col("full")) / (F.sum("w").over(every) - F.col("done"))
    filled = sources.withColumns({"full": F.coalesce(F.sum("most").over(before), F.lit(0)), "done": F.coalesce(F.sum("w").over(before), F.lit(0))})
    levelled = filled.withColumn("level", level).withColumn("level", F.max("level").over(every))
    return levelled.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("w") * F.col("level")).alias("target"))


def mix(docs: DataFrame, size: Column, doc_id: str = "doc_id", source: str = "source", weights=WEIGHTS, share: float = 1.5, repeats: int = 2, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``docs``.

    Each source's documents queue in a shuffled order, up to ``repeats`` times over. A
    document's virtual finish time is the words its source has sent up to its end, divided by
    the source's target. All copies are sorted by that time, and the mix takes them until the
    total budget is spent (a copy counts if its middle lies within it). ``copies`` says how
    often a document is taken. The shuffle depends on ids and ``seed`` alone, so reruns agree;
    rows that are equal in id, source and size may swap results. Null sources are one source,
    null sizes count 0.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    rows = rows.withColumn("_shuffle", F.xxhash64("doc_id", F.lit(seed)))
    queue = cut_lineage(running_totals(rows, ["source", "_shuffle", "doc_id", "size"], _sent="size", _row=F.lit(1)), "queues")
    targets = cut_lineage(source_targets(queue, weights, share, repeats), "targets")
    begins = queue.groupBy("source").agg(F.min("_sent").alias("_begin"))
    shares = targets.join(begins, targets.source.eqNullSafe(begins.source)).select(targets["*"], "_begin").withColumnRenamed("source", "_s")
    queue = queue.join(shares, queue.source.eqNullSafe(F.col("_s"))).drop("_s")
    copies = queue.select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("_pass"))
    sent = F.col("_sent") - F.col("_begin") + F.col("size") + F.col("_pass") * F.col("source_size")
    copies = copies.withColumn("_finish", F.when(F.col("target") > 0, sent / F.col("target")).otherwise(F.col("_pass").cast("double")))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    line = running_totals(copies, ["_finish", "_pass", "_row"], _before="size")
    taken = (F.col("_before") + F.col("size") / 2 <= budget).cast("int")
    keys = ["doc_id", "source", "size", "source_size", "target"]
    return line.groupBy("_row").agg(*[F.first(c).alias(c) for c in keys], F.sum(taken).cast("int").alias("copies")).drop("_row")


def document_mix(spark, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = mix(docs, word_count(F.col("text")))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
