"""Streaming jobs equal the batch jobs over everything delivered, when the
facts arrive as many files in several micro-batches, out of order, and when
a stream is restarted from its checkpoint."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridjobs.operators.prepare import refusals
from gridjobs.options import ImpactOptions
from gridjobs.plans import batch_jobs
from gridjobs.plans import streaming_jobs as sj
from gridjobs.plans.core import ImpactBatch
from gridjobs.sources.tables import load_config, read_raw_facts, table_path
from gridjobs.streaming import deliveries as dv

from .helpers import rows_of_spark


def _bag(df):
    _, rows = rows_of_spark(df)
    return sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r))


@pytest.fixture(scope="module")
def small_tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def delivery_files(spark, small_tables):
    """The facts split into several delivery files in shuffled order."""
    root = tempfile.mkdtemp(prefix="deliveries-")
    facts = spark.read.parquet(table_path(small_tables, "run_facts"))
    facts.withColumn("_part", F.abs(F.hash("zone_id", "year", "category")) % 6).repartition(6, "_part") \
        .drop("_part").write.parquet(os.path.join(root, "facts"))
    return os.path.join(root, "facts")


def test_upserts_equal_current_facts(spark, small_tables, delivery_files):
    store = tempfile.mkdtemp(prefix="store-")
    got = sj.upserts_into(spark, delivery_files, store, files_per_batch=2)
    want = batch_jobs.ingest_run_facts(spark, small_tables)
    assert _bag(got.select(*want.columns)) == _bag(want)


def test_restart_from_checkpoint_changes_nothing(spark, small_tables, delivery_files):
    store = tempfile.mkdtemp(prefix="store-")
    first = _bag(sj.upserts_into(spark, delivery_files, store, files_per_batch=3))
    again = _bag(sj.upserts_into(spark, delivery_files, store, files_per_batch=3))
    assert first == again


def test_streamed_rejections_and_impacts_equal_batch(spark, small_tables, delivery_files):
    store = tempfile.mkdtemp(prefix="store-")
    rejected = sj.rejected_runs_into(spark, delivery_files, small_tables, store, files_per_batch=2)
    want = batch_jobs.rejected_runs(spark, small_tables)
    assert _bag(rejected.select(*want.columns)) == _bag(want)
    store2 = tempfile.mkdtemp(prefix="store-")
    annual = sj.annual_impacts_into(spark, delivery_files, small_tables, store2, files_per_batch=2)
    want_annual = batch_jobs.annual_impacts(spark, small_tables)
    got_rows, want_rows = _bag(annual.select(*want_annual.columns)), _bag(want_annual)
    assert len(got_rows) == len(want_rows)
    for g, w in zip(got_rows, want_rows):
        assert g[:-1] == w[:-1]
        assert abs(g[-1] - w[-1]) <= 1e-9 * max(1.0, abs(w[-1]))


def test_delivery_counts_are_added_up_after_the_shuffle_only(spark, small_tables):
    """Adding up before it would hold nearly every key of a file in a task's memory."""
    parts = dv.volume_partials(read_raw_facts(spark, small_tables))
    for counts in (parts, dv.volume_totals(parts)):
        plan = counts._jdf.queryExecution().sparkPlan().toString().splitlines()
        assert "Aggregate" not in "".join(plan[max(i for i, line in enumerate(plan) if "Exchange" in line):])


def test_refusals_read_the_facts_once_and_store_refused_runs_only(spark, small_tables, delivery_files):
    plan = refusals(read_raw_facts(spark, small_tables), load_config(spark, small_tables), ImpactOptions())
    scans = plan._jdf.queryExecution().optimizedPlan().toString()
    assert scans.count("loaded_at") == 1
    store = tempfile.mkdtemp(prefix="store-")
    rejected = sj.rejected_runs_into(spark, delivery_files, small_tables, store)
    folders = {name.removeprefix("run_id=") for name in os.listdir(f"{store}/rejected_runs") if name.startswith("run_id=")}
    assert folders == {r.run_id for r in rejected.collect()}


def test_impacts_to_be_stored_lie_run_by_run(spark, small_tables):
    """They need no shuffle of their own then, and still give few files a run."""
    impacts = ImpactBatch(spark, small_tables).annual_impacts(by_run=True)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = impacts.select("run_id", F.spark_partition_id().alias("task")).distinct()
    assert 0 < places.count() <= places.select("run_id").distinct().count() + tasks
