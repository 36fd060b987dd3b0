"""Structured Streaming jobs over fact deliveries.

Deliveries arrive as Parquet files in any order and batches, late and
repeated rows included. Each job reads them with ``readStream``, handles
every micro-batch in ``foreachBatch`` and keeps its tables in a store folder
partitioned by run. Restarting from the checkpoint replays at most the last
unfinished batch, and every write below is idempotent under replay:

* keyed tables (current facts, rejected runs, annual impacts) are merged
  per affected run and replaced with dynamic partition overwrite; the merge
  keeps the latest delivery, so applying a batch twice changes nothing;
* counted tables (late rows, daily volume) store each batch's partial
  counts under its own batch id, overwritten on replay, and are summed on
  read.

A run whose stored rows vanish (say it became rejected) is stored as empty, so
that its partition is replaced.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.facts import current_facts
from ..schemas import RAW_FACTS, RAW_KEY
from ..session import checkpoint_root, read_parquet_or_none
from ..sources.sinks import read_some_runs, replace_runs


def fact_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Fact deliveries as a stream of Parquet files.

    ``source`` is a folder of delivery files, or ``folder/name.parquet`` for
    a table stored as one file, which is then picked from its folder by name.
    """
    reader = spark.readStream.schema(RAW_FACTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, _, name = source.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and os.path.isfile(source):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, name: str | None = None):
    """Runs ``handle`` on every micro-batch; with available_now the call
    returns once everything present was processed."""
    checkpoint_root(stream.sparkSession)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _cut(df: DataFrame) -> DataFrame:
    """Stores a small result in the checkpoint folder, for steps that read it repeatedly."""
    return df.checkpoint(eager=True)


# Current facts -----------------------------------------------------------------

def upsert_current_facts(batch: DataFrame, table: str) -> DataFrame:
    """Merges a batch of deliveries into the run-partitioned current-facts
    table and returns the affected run ids.

    The merge reads the runs that it replaces: their old files go only after every
    new one is written."""
    spark = batch.sparkSession
    runs = _cut(batch.select("run_id").distinct())
    stored = read_some_runs(spark, table, RAW_FACTS, runs)
    merged = batch.select(*RAW_FACTS.fieldNames()).unionByName(stored)
    replace_runs(current_facts(merged).select(*RAW_FACTS.fieldNames()), table)
    return runs


def current_facts_of(spark: SparkSession, table: str, runs: DataFrame) -> DataFrame:
    return read_some_runs(spark, table, RAW_FACTS, runs)


# Per-batch partial counts ------------------------------------------------------------

def write_partial(df: DataFrame, root: str, batch_id: int) -> None:
    """Stores one batch's partial result under its batch id (replaced on replay)."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id:012d}")


def read_partials(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame | None:
    df = read_parquet_or_none(spark, root, f"{schema}, batch_id bigint")
    if df is None:
        return None
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def late_partials(batch: DataFrame, published: DataFrame) -> DataFrame:
    """Late rows of a batch per (run, raw key): count and latest delivery.

    The published runs grow with the catalog, so the join carries no
    broadcast hint; adaptive execution broadcasts them when it measures them
    small and splits a skewed run's partition otherwise.
    """
    late = batch.join(published, "run_id").filter(F.col("loaded_at") > F.col("published_at"))
    return late.groupBy(*RAW_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.max("loaded_at").alias("last_loaded_at"))


def late_totals(parts: DataFrame, published: DataFrame) -> DataFrame:
    per_key = parts.groupBy(*RAW_KEY).agg(F.sum("rows").alias("rows"), F.max("last_loaded_at").alias("last"))
    per_run = per_key.groupBy("run_id").agg(
        F.sum("rows").cast("bigint").alias("late_rows"),
        F.count(F.lit(1)).cast("bigint").alias("late_keys"),
        F.max("last").alias("last_loaded_at"))
    return per_run.join(published, "run_id").select("run_id", "published_at", "late_rows", "late_keys",
                                                    "last_loaded_at")


def utc_day(ts="loaded_at"):
    """Calendar day of a timestamp in UTC, independent of the session zone."""
    days = F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def volume_partials(batch: DataFrame) -> DataFrame:
    """Deliveries per raw key and day.

    Few rows share a key and a day, so adding them up before the shuffle would hold
    almost every row of a file in a task's memory and save nothing."""
    missing = F.col("value").isNull() | F.isnan("value")
    return batch.withColumn("day", utc_day()).repartition(*RAW_KEY).groupBy("run_id", "day", *RAW_KEY[1:]).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(missing, 1)).cast("bigint").alias("missing"))


def volume_totals(parts: DataFrame) -> DataFrame:
    per_key = parts.repartition(*RAW_KEY).groupBy("run_id", "day", *RAW_KEY[1:]).agg(
        F.sum("rows").alias("rows"), F.sum("missing").alias("missing"))
    return per_key.groupBy("run_id", "day").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.sum("missing").cast("bigint").alias("missing"))
