"""Named streaming jobs: facts arrive as a stream of delivery files and the
maintained tables stay equal to the batch jobs over everything delivered.

Each ``*_into`` function takes the delivery folder, the configuration
folder and a store folder (tables and checkpoint live there), processes
what is available and returns the maintained table. The (spark, folder)
jobs stream the folder's own run_facts into a fresh store under the
session's checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.prepare import refusals
from ..options import ImpactOptions
from ..schemas import ANNUAL_IMPACTS, RAW_FACTS, REJECTED_RUNS
from ..session import read_parquet_or_none, work_dir
from ..sources.sinks import read_runs, replace_runs
from ..sources.tables import load_config, read_table, table_path
from ..streaming import deliveries as dv
from .core import ImpactBatch

log = logging.getLogger(__name__)


LATE_PARTS = "run_id string, source_tech string, zone_id string, year string, category string, rows bigint, last_loaded_at timestamp"
VOLUME_PARTS = "run_id string, day date, source_tech string, zone_id string, year string, category string, rows bigint, missing bigint"


def upserts_into(spark: SparkSession, source: str, store: str, files_per_batch: int | None = None) -> DataFrame:
    """Keeps store/current_facts equal to the latest delivery of every raw key."""
    table = f"{store}/current_facts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        dv.upsert_current_facts(batch, table)

    dv.run_stream(dv.fact_stream(spark, source, files_per_batch), handle, f"{store}/_checkpoint/upserts")
    return read_runs(spark, table, RAW_FACTS)


def late_deliveries_into(spark: SparkSession, source: str, catalog: DataFrame, store: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Counts deliveries after publication per run; alerts on a run's first late row."""
    published = catalog.filter(F.col("published_at").isNotNull()).select("run_id", "published_at")
    parts_root = f"{store}/late_parts"
    alerts_root = f"{store}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = dv.late_partials(batch, published)
        dv.write_partial(part, parts_root, batch_id)
        earlier = dv.read_partials(spark, parts_root, LATE_PARTS, before=batch_id)
        first = spark.read.parquet(f"{parts_root}/batch_id={batch_id:012d}").select("run_id").distinct()
        if earlier is not None:
            first = first.join(earlier.select("run_id"), "run_id", "left_anti")
        alerts = first.join(published, "run_id").withColumn("alert", F.lit("result is stale"))
        dv.write_partial(alerts, alerts_root, batch_id)
        stored = read_parquet_or_none(spark, f"{alerts_root}/batch_id={batch_id:012d}")
        shown = [] if stored is None else stored.select("run_id").orderBy("run_id").toLocalIterator()
        for r in shown:
            log.warning("run %s received deliveries after its result was published", r.run_id)

    dv.run_stream(dv.fact_stream(spark, source, files_per_batch), handle, f"{store}/_checkpoint/late")
    parts = dv.read_partials(spark, parts_root, LATE_PARTS)
    if parts is None:
        return spark.createDataFrame([], "run_id string, published_at timestamp, late_rows bigint, "
                                         "late_keys bigint, last_loaded_at timestamp")
    return dv.late_totals(parts.drop("batch_id"), published)


def delivery_volume_into(spark: SparkSession, source: str, store: str, files_per_batch: int | None = None) -> DataFrame:
    """Daily delivery counts per run (UTC days of loaded_at)."""
    parts_root = f"{store}/volume_parts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        dv.write_partial(dv.volume_partials(batch), parts_root, batch_id)

    dv.run_stream(dv.fact_stream(spark, source, files_per_batch), handle, f"{store}/_checkpoint/volume")
    parts = dv.read_partials(spark, parts_root, VOLUME_PARTS)
    if parts is None:
        return spark.createDataFrame([], "run_id string, day date, rows bigint, keys bigint, missing bigint")
    return dv.volume_totals(parts.drop("batch_id"))


def rejected_runs_into(spark: SparkSession, source: str, config_folder: str, store: str,
                       files_per_batch: int | None = None, opts: ImpactOptions = ImpactOptions()) -> DataFrame:
    """Keeps store/rejected_runs equal to the rejection rules over current facts."""
    cfg = load_config(spark, config_folder)
    facts_table = f"{store}/current_facts"
    rejected_table = f"{store}/rejected_runs"

    def handle(batch: DataFrame, batch_id: int) -> None:
        runs = dv.upsert_current_facts(batch, facts_table)
        current = dv.current_facts_of(spark, facts_table, runs)
        # Many runs of a row or two: their folders are made by many tasks.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        replace_runs(refusals(current, cfg, opts).repartition(tasks, "run_id", "reason"), rejected_table, runs, placed=True)

    dv.run_stream(dv.fact_stream(spark, source, files_per_batch), handle, f"{store}/_checkpoint/rejected")
    return read_runs(spark, rejected_table, REJECTED_RUNS)


def annual_impacts_into(spark: SparkSession, source: str, config_folder: str, store: str,
                        files_per_batch: int | None = None, opts: ImpactOptions = ImpactOptions()) -> DataFrame:
    """Keeps store/annual_impacts equal to the annual impacts of every run
    delivered so far; only runs touched by a batch are recomputed."""
    facts_table = f"{store}/current_facts"
    impacts_table = f"{store}/annual_impacts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        runs = dv.upsert_current_facts(batch, facts_table)
        current = dv.current_facts_of(spark, facts_table, runs)
        job = ImpactBatch(spark, config_folder, opts, raw_facts=current)
        replace_runs(job.annual_impacts(by_run=True), impacts_table, runs, placed=True)

    dv.run_stream(dv.fact_stream(spark, source, files_per_batch), handle, f"{store}/_checkpoint/annual")
    return read_runs(spark, impacts_table, ANNUAL_IMPACTS)


def stream_fact_upserts(spark: SparkSession, folder: str) -> DataFrame:
    return upserts_into(spark, table_path(folder, "run_facts"), work_dir(spark, "stream_upserts"))


def stream_late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    catalog = read_table(spark, folder, "run_catalog")
    return late_deliveries_into(spark, table_path(folder, "run_facts"), catalog, work_dir(spark, "stream_late"))


def stream_delivery_volume(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_volume_into(spark, table_path(folder, "run_facts"), work_dir(spark, "stream_volume"))


def stream_rejected_runs(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_runs_into(spark, table_path(folder, "run_facts"), folder, work_dir(spark, "stream_rejected"))


def stream_annual_impacts(spark: SparkSession, folder: str) -> DataFrame:
    return annual_impacts_into(spark, table_path(folder, "run_facts"), folder, work_dir(spark, "stream_annual"))
