"""Contiguous shards of about equal bytes, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.operators.ordering import running_totals


def shard_by_size(rows: DataFrame, shards: int, group: str, key: str, size: str, tolerance: float = 0.05) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows are laid in a line by (``group``, ``key``), and the line is cut at equal shares of
    all ``size``, or at the nearer end of a group that lies there. So groups stay whole, and a shard's
    size differs from its share by ``tolerance`` of that share at most, and half a row at each end. Only
    a group larger than that by itself is cut where the equal shares end; a row goes where its middle
    lies. At most ``shards`` - 1 groups come to the driver.
    Null sizes count 0; rows equal in group and key may swap slots. No rows give no rows.
    """
    line = running_totals(rows, [group, key], _start=size, _place=F.lit(1))
    total = line.agg(F.sum(size)).first()[0]
    target = max(total or 0, 1) / shards

    def shard_at(middle):
        return F.least(F.greatest(F.floor(middle / target), F.lit(0)), F.lit(shards - 1)).cast("int")

    spans = line.groupBy(group).agg(F.min("_start").alias("a"), F.max(F.col("_start") + F.coalesce(size, F.lit(0))).alias("b"))
    split = spans.where((F.floor(F.col("a") / target) != F.floor((F.col("b") - 1) / target)) & (F.col("b") - F.col("a") <= tolerance * target))
    kept = {r[0]: r[1] for r in split.select(group, shard_at((F.col("a") + F.col("b")) / 2)).collect()}
    shard = shard_at(F.col("_start") + F.coalesce(size, F.lit(0)) / 2)
    for value, home in kept.items():
        shard = F.when(F.col(group).eqNullSafe(F.lit(value)), F.lit(home)).otherwise(shard)
    placed = line.withColumn("shard", shard)
    first = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(*rows.columns, "shard", (F.col("_place") - F.col("_first")).alias("slot"))


def document_shards(spark, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, equal texts side by side."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_copies"))
    placed = shard_by_size(rows, 16, "_copies", "doc_id", "size")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
