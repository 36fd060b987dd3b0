"""Stages of the corpus pipeline on made-up rows whose ids are null or repeat."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

WORDS = [f"w{i}" for i in range(400)]
ALONE, COPIED, LEAKING = " ".join(WORDS[:60]), " ".join(WORDS[100:160]), " ".join(WORDS[200:260])
NEAR = COPIED + " more"


@pytest.fixture
def stored(spark, tmp_path):
    def store(rows, name="documents"):
        spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/{name}.parquet")
        return spark.read.parquet(f"{tmp_path}/{name}.parquet")

    return store


def _rows(table):
    return Counter((r.doc_id, r.text) for r in table.collect())


def test_one_exact_copy_stays(spark, stored):
    docs = stored([(None, COPIED, "a"), (None, COPIED, "a"), (7, COPIED, "a"), (7, COPIED, "a"), (3, COPIED, "b"), (3, ALONE, "b"), (None, LEAKING, "a"), (None, LEAKING, "a")])
    assert _rows(corpus_pipeline.keep_one_copy(spark, docs, "")) == Counter([(7, COPIED), (3, ALONE), (None, LEAKING)])


def test_one_near_copy_stays(spark, stored):
    docs = stored([(None, COPIED, "a"), (5, NEAR, "a"), (5, NEAR, "a"), (8, COPIED, "b"), (8, ALONE, "b"), (None, LEAKING, "a"), (None, LEAKING + " more", "a"), (None, None, "a"), (None, None, "a")])
    kept = _rows(corpus_pipeline.keep_one_near_copy(spark, docs, ""))
    assert sum(n for (i, t), n in kept.items() if t and t.startswith(LEAKING)) == 1
    assert {k: n for k, n in kept.items() if not (k[1] or "").startswith(LEAKING)} == {(5, NEAR): 1, (8, ALONE): 1, (None, None): 2}


def test_only_leaking_rows_go(spark, stored, tmp_path):
    spark.createDataFrame([(1, " ".join(WORDS[210:240]))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = stored([(None, LEAKING, "a"), (4, LEAKING, "a"), (4, ALONE, "a"), (None, COPIED, "b")])
    assert _rows(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == Counter([(4, ALONE), (None, COPIED)])


def test_the_mix_holds_whole_texts(spark, stored):
    docs = stored([(None, COPIED, "a"), (4, LEAKING, "a"), (4, ALONE, "a"), (None, COPIED, "b"), (5, None, None)])
    mix = corpus_pipeline.take_target_shares(spark, docs, "")
    assert mix.columns == ["doc_id", "text", "source", "size", "source_size", "target", "taken"]
    assert _rows(mix) <= _rows(docs) and all(r.taken > 0 and r.size == 60 for r in mix.collect())
    again = corpus_pipeline.take_target_shares(spark, docs, "")
    assert sorted(mix.collect(), key=str) == sorted(again.collect(), key=str)


def test_texts_stay_in_place_when_few_rows_are_dropped(spark, stored):
    docs = stored([(i, f"{ALONE} {i}", "a") for i in range(20)] + [(30, COPIED, "a"), (31, NEAR, "a")])
    for stage in (corpus_pipeline.keep_one_copy, corpus_pipeline.keep_one_near_copy):
        kept = stage(spark, docs, "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
