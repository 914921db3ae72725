"""Global ranks don't depend on how the rows are split."""

from __future__ import annotations

from matricula.operators.ordering import dense_ranks


def test_dense_ranks_where_a_value_spans_partitions(spark):
    rows = [(i // 37, i % 37 // 2) for i in range(400)] + [(5, 3)] * 40 + [(None, 1), (None, None)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = dense_ranks(df, group=["a"], place=["a", "b"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    def order(values):
        return [(v is not None, v or 0) for v in values]

    groups, places = sorted({r[:1] for r in rows}, key=order), sorted(set(rows), key=order)
    assert sorted(map(tuple, got), key=order) == sorted(((a, b, groups.index((a,)) + 1, places.index((a, b)) + 1) for a, b in rows), key=order)


def test_dense_ranks_of_no_rows(spark):
    assert dense_ranks(spark.createDataFrame([], "a int"), place=["a"]).collect() == []
