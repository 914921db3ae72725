"""Near-duplicate vectors by int8 tile products with proven error bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.llm.simhash import union
from matricula.operators.components import component_labels
from matricula.session import ship_package
from matricula.sinks.store import cut_lineage

#: Vectors on each side of a tile.
TILE = 1024


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, each vector's step, its length as coded, and the length of
    its quantisation error."""
    step = np.abs(unit).max(1) / 127
    codes = np.rint(unit / step[:, None]).astype(np.int8)
    coded = codes * step[:, None]
    return codes, step, np.linalg.norm(coded, axis=1), np.linalg.norm(unit - coded, axis=1)


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) of unit vectors with <a[i], b[j]> >= threshold.

    The product of the codes differs from the true one by at most |error of a| + |coded a| *
    |error of b|. Pairs surely above or below the threshold are settled by that; only those
    between are computed in double precision. Products of int8 codes are whole numbers that
    single precision holds exactly up to 1,040 dimensions.
    """
    exact = np.float32 if a.shape[1] <= 1040 else np.float64
    (qa, sa, la, ea), (qb, sb, _, eb) = quantised(a), quantised(b)
    near = (qa.astype(exact) @ qb.astype(exact).T) * sa[:, None] * sb
    bound = ea[:, None] + la[:, None] * eb + 1e-12
    i, j = np.nonzero(near + bound >= threshold)
    open_ = np.flatnonzero(near[i, j] - bound[i, j] < threshold)
    keep = np.ones(len(i), bool)
    for part in np.array_split(open_, len(open_) // 100_000 + 1):
        keep[part] = np.einsum("ij,ij->i", a[i[part]], b[j[part]]) >= threshold
    return i[keep], j[keep]


def _tile(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        side, ids, copies = (table[c].to_numpy() for c in ("side", "id", "copies"))
        vectors = table["vector"].combine_chunks()
        unit = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
        unit /= np.abs(unit).max(1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        own = bool((side == 2).all())
        left, right = (np.arange(len(ids)),) * 2 if own else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
        links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if len(left) and len(right):
            i, j = linked_pairs(unit[left], unit[right], threshold)
            i, j = left[i], right[j]
            apart = i != j
            i, j = i[apart], j[apart]
            np.add.at(links, i, copies[j])
            if not own:
                np.add.at(links, j, copies[i])
            union(parent, i, j)
        found = np.flatnonzero(links)
        return pa.table({"id": ids[found], "root": ids[parent[found]], "links": links[found]})

    return run


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id) per row: how many other rows of the same label it links
    to directly (cosine of at least ``threshold``), and the smallest id reachable by links.

    Vectors that are null, zero or empty, or hold null or non-finite components, and those
    without a label, link with nothing; nor do vectors of different lengths. Equal vectors of a
    label count once in the products, with their number. The rest of a label is dealt into
    parts of about ``TILE`` vectors, and a task compares each pair of parts; it returns counts and
    spanning links, never all pairs. Ids are whole numbers. They may repeat, also under several labels;
    a row without one counts as a partner, and its class has the smallest id of the others, if any.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = cut_lineage(rows.withColumn("vector", F.when(valid, F.transform("vector", lambda x: x + 0.0))), "vectors")
    usable = rows.where("vector IS NOT NULL")
    distinct = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    # Distinct vectors have keys of their own, written with them.
    distinct = distinct.withColumns({"size": F.size("vector"), "id": F.monotonically_increasing_id()})
    distinct = cut_lineage(distinct, "distinct-vectors")
    parts = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    dealt = distinct.join(parts, ["label", "size"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    dealt = dealt.withColumns({
        "low": F.least("part", "other"), "high": F.greatest("part", "other"),
        "side": F.when(F.col("part") == F.col("other"), 2).when(F.col("part") < F.col("other"), 0).otherwise(1)})
    tiles = dealt.select("label", "size", "low", "high", "side", "id", "copies", "vector").groupBy("label", "size", "low", "high")
    found = cut_lineage(tiles.applyInArrow(_tile(threshold), "id long, root long, links long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = component_labels(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    known = distinct.join(links, "id", "left").join(components.withColumnRenamed("label", "class"), F.col("id") == F.col("node"), "left").select(
        "label", "vector", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("class", "id").alias("class"))
    known = cut_lineage(known, "vector-classes")
    known = known.join(known.groupBy("class").agg(F.min("first_id").alias("component_id")), "class")
    linked = usable.join(known, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(rows.where("vector IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def vector_duplicates(spark, sf_dir: str) -> DataFrame:
    """Links and classes of all embeddings; the first of each class is kept."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))
