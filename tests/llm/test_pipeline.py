"""The corpus pipeline on a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_classifiers import SYLLABLES, made_up


def test_stages_filter_mix_and_pack(spark, tmp_path):
    rng = random.Random(10)
    rows = [(i, made_up(rng, lang, 120), lang, f"s{i % 3}", 0) for i, lang in enumerate(list(SYLLABLES) * 30)]
    poor = [(200 + i, " ".join(w for w in rows[i][1].split()[:9] for _ in range(12)), rows[i][2], "s0", 0) for i in range(30)]
    copies = [(300 + i, rows[i][1], rows[i][2], "s1", 0) for i in range(10)]
    odd = [(400, None, None, None, None), (401, "1 2 3 4", "aa", "s2", 7)]
    docs = spark.createDataFrame(rows + poor + copies + odd, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 200)) for r in rows + poor], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    now = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path))
        assert now.columns == docs.columns
        kept[name] = [r[0] for r in now.select("doc_id").collect()]
    assert not {400, 401} & {*kept["language"]} and len(kept["language"]) == 160
    assert not any(200 <= i < 300 for i in kept["quality"]) and len(kept["quality"]) >= 125
    assert {*kept["near_duplicates"]} == {i for i in kept["quality"] if i < 200}
    assert len(kept["mix"]) > 1.4 * len(kept["near_duplicates"]) and {*kept["mix"]} <= {*kept["near_duplicates"]}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_one_row_of_each_group_of_copies_stays(spark):
    """Made-up documents whose ids repeat or are missing."""
    rng = random.Random(11)
    a, b, c, d = (made_up(rng, lang, 120) for lang in list(SYLLABLES)[:2] * 2)
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (None, b), (2, c), (3, d)], key=str)


def test_mix_keeps_its_budget_when_ids_repeat_or_are_missing(spark):
    """Made-up documents, with columns named like the stages' own."""
    rows = [(None if i % 2 else 1, "five words are in it", f"s{i % 2}", i, "x") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row long, copies string")
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns and abs(mixed.count() - 450) <= 1
    assert max(r["count"] for r in mixed.groupBy("row").count().collect()) == 2
    for stage in (corpus_pipeline.mixed_sources, corpus_pipeline.without_near_copies):
        assert stage(spark, docs.where("false"), "").count() == 0
    assert corpus_pipeline.without_near_copies(spark, docs, "").columns == docs.columns
