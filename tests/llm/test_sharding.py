"""Shards of equal numbers that keep linked documents together. The texts are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from gridjobs.llm.sharding import shard_documents

SCHEMA = "doc_id bigint, text string, shard string, row int"


def _place(spark, rows, **options):
    placed = shard_documents(spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA), **options).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    for found in slots.values():
        assert sorted(found) == list(range(len(found)))
    counts = [len(slots[s]) for s in range(options["shards"])]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1 and set(slots) <= set(range(options["shards"]))
    return placed


def test_copies_stay_together(spark):
    texts = [f"text {i}" if i % 3 else f"copy {i % 15}" for i in range(403)]
    placed = _place(spark, list(enumerate(texts)), shards=7)
    homes = defaultdict(set)
    for r in placed:
        homes[texts[r.doc_id]].add(r.shard)
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 16, crc32(texts[r.doc_id].encode()))
    assert max(map(len, homes.values())) == 1


def test_a_third_of_all_rows_is_one_text(spark):
    placed = _place(spark, [(i, "same" if i % 3 == 0 else f"own {i}") for i in range(600)], shards=10)
    assert len({r.shard for r in placed if r.doc_id % 3 == 0}) < 10


def test_only_linked_documents(spark):
    _place(spark, [(i, f"pair {i // 2}") for i in range(301)], shards=6)


def test_chosen_links(spark):
    placed = _place(spark, [(i, f"text {i}") for i in range(200)], shards=5, links=[F.when(F.col("doc_id") < 60, F.col("doc_id") % 6)])
    homes = defaultdict(set)
    for r in placed:
        if r.doc_id < 60:
            homes[r.doc_id % 6].add(r.shard)
    assert all(len(shards) == 1 for shards in homes.values())


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a")] * 9 + [(None, None)] * 4 + [(None, ""), (2, "é" * 100_000)]])
def test_odd_rows(spark, rows):
    placed = _place(spark, rows, shards=4)
    assert sorted(r.size for r in placed) == sorted(len((t or "").encode()) + 16 for _, t in rows)
