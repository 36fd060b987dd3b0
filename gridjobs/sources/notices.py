"""Rows that a person should see: all of them in a table, their number in the log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from ..session import work_dir

log = logging.getLogger(__name__)


def report_rows(rows: DataFrame, what: str, by: str | None = None) -> int:
    """Stores the rows under the checkpoint folder, logs where they are and how many
    there are of each value of `by`, and returns their number. Logs nothing without rows."""
    spark = rows.sparkSession
    folder = work_dir(spark, "notices")
    rows.write.parquet(folder)
    stored = spark.read.schema(rows.schema).parquet(folder)
    groups = stored.groupBy(by).count().collect() if by else []
    total = sum(r["count"] for r in groups) if by else stored.count()
    if total:
        parts = f" ({', '.join(sorted(f'{r[0]}: {r[1]}' for r in groups))})" if by else ""
        log.warning("%d %s%s, listed in %s", total, what, parts, folder)
    return total
