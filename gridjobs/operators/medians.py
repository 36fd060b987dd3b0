"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Approximate quantiles around the median, and their accuracy: their ranks are wrong
# by a thousandth of the group at most, so the median lies between them.
BRACKET = (0.45, 0.55)
ACCURACY = 1000


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """The keys and the median of every group, the mean of the two middle values if
    their number is even.

    No task gathers a group. Mergeable quantile sketches bracket each median; values
    below the bracket are only counted, and just those inside it, one row for each
    distinct value, are put in order. Nulls do not count; a group of nulls is left out."""
    rows = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"))
    brackets = rows.groupBy(*(F.col(key).alias(f"_{key}") for key in keys)).agg(F.count("*").alias("_n"), F.percentile_approx("_value", list(BRACKET), ACCURACY).alias("_bracket"))
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    low, high = F.col("_bracket")[0], F.col("_bracket")[1]
    counts = (rows.join(brackets, same).where(F.col("_value") <= high)
              .select(*keys, "_n", F.when(F.col("_value") >= low, F.col("_value")).alias("_value"))
              .groupBy(*keys, "_n", "_value").agg(F.count("*").alias("_count")))
    upto = F.sum("_count").over(Window.partitionBy(*keys).orderBy(F.col("_value").asc_nulls_first()))

    def at(rank):
        return F.max(F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_count") < rank), F.col("_value")))

    middle = at(F.floor((F.col("_n") + 1) / 2)) / 2 + at(F.floor(F.col("_n") / 2) + 1) / 2
    return counts.withColumn("_upto", upto).groupBy(*keys).agg(middle.alias(name))
