"""Physical plans: the load runs on built-in expressions (no Python UDF), never builds a
cartesian product, reads only the columns it needs and pushes filters to the scan."""

from __future__ import annotations

import pytest

from matricula.plans import cleaning, loading
from matricula.plans.load import Sheets
from matricula.plans.enrolment import enrolment_statuses, stage_enrolments, student_load, year_load
from matricula.plans.hierarchy import keys_of


def _plan(df) -> str:
    """The final physical plan (adaptive execution settles it once the query has run)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def status_plan(spark, sf_small):
    sheets = Sheets.read(spark, sf_small)
    staged = stage_enrolments(sheets.enrolments)
    students = student_load(staged).accepted()
    years = year_load(staged).accepted()
    tracks = spark.createDataFrame([("P1",)], "key string")
    rows = enrolment_statuses(staged, keys_of(students, key="code_etudiant"), keys_of(years, key="annee"), tracks)
    return _plan(rows)


def test_no_python_in_the_load(status_plan):
    assert "BatchEvalPython" not in status_plan and "ArrowEvalPython" not in status_plan
    assert "*(" in status_plan  # whole-stage code generation spans


def test_no_cartesian_product(status_plan):
    assert "CartesianProduct" not in status_plan and "BroadcastNestedLoopJoin" not in status_plan


def test_column_pruning_and_pushdown(spark, sf_small):
    plan = spark.read.parquet(f"{sf_small}/enrolment_sheet.parquet")
    df = cleaning.distinct_values_job(spark, sf_small)
    text = _plan(df)
    assert "ReadSchema: struct<niveau:string>" in text
    from pyspark.sql import functions as F

    filtered = plan.where(F.col("src_file") == "x").select("src_row")
    assert "PushedFilters: [IsNotNull(src_file), EqualTo(src_file,x)]" in _plan(filtered)


def test_report_covers_every_entity_and_status(spark, sf_small):
    rep = loading.load_report(spark, sf_small).collect()
    assert len(rep) == 8
    for r in rep:
        assert r.rows_read == r.accepted + r.rejected + r.skipped + r.duplicate


def test_parent_lookup_broadcasts_the_bounded_dimension(spark, sf_small):
    from matricula.plans import analytics

    text = _plan(analytics.lookup_parent(spark, sf_small))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "EqualTo(_status,accepted)" in text  # the status filter reaches the Parquet scan
