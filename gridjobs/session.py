"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

# Settings the jobs are designed for. Adaptive execution coalesces small
# shuffle partitions, turns joins against small run-level tables into
# broadcasts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (spark.checkpoint.dir or the context's
    checkpoint folder). Only a local session without one gets a fresh
    folder of its own; a cluster must configure it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs")
        conf = tempfile.mkdtemp(prefix="gridjobs-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's stored tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/gridjobs/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run within it free their shuffle files as they end, for jobs that store each step.

    Otherwise the files stay until the driver happens to collect garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


# Up to so many rows, of a few numbers each, are sent to every executor.
BROADCAST_ROWS = 1_000_000


def broadcast_if_few(stored: DataFrame) -> DataFrame:
    """A stored table of narrow rows for a join with texts, which are not shuffled if it is small.

    Without the hint both sides are shuffled before their sizes are known."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def ensure_conf(spark: SparkSession) -> None:
    """Applies the recommended settings to a session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def read_parquet_or_none(spark: SparkSession, path: str, schema=None):
    """A stored table, or None when nothing was stored there yet."""
    from pyspark.errors import AnalysisException

    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


