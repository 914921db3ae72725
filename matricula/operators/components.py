"""Connected components of a graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.sinks.store import cut_lineage


def _star(arcs: DataFrame, keep: Column) -> DataFrame:
    """Link what each node's arcs (u, v) lead to with the smallest node around it."""
    least = arcs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return arcs.where(keep).join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node with an edge: the smallest node of its component.

    ``edges`` has ``src`` and ``dst`` (undirected; loops and repeats are harmless). Two steps
    alternate until nothing changes: every node hands its larger neighbours to its smallest
    one, then its smaller neighbours. Each round shortens paths by a factor, so long chains
    take few rounds, and the edges never outnumber those given. Each round is written to the
    shared checkpoint folder; only its count and checksum come to the driver.
    """
    pair = edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
    links = cut_lineage(pair.where("a != b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
            )
        state = now
        arcs = links.selectExpr("a AS u", "b AS v")
        both = arcs.unionByName(links.selectExpr("b AS u", "a AS v"))
        larger = _star(both, F.col("v") > F.col("u")).where("a != b").distinct()
        down = larger.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        smaller = down.join(least, "u").select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
        links = cut_lineage(smaller.where("a != b").distinct(), "links")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every ``node`` with the smallest node of its component; a node without an edge
    is its own label."""
    labels = component_labels(edges)
    return nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label")
    )
