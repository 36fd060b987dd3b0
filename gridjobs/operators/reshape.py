"""Wide and long forms of inputs and results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..options import CATEGORIES, OUTPUTS

INPUT_KEY = ("run_id", "scenario", "tech", "region", "year")


def impact_audit(inputs: DataFrame, impacts: DataFrame, outputs=OUTPUTS) -> DataFrame:
    """Each prepared row, its eight inputs and its outputs side by side; outputs
    that were not evaluated are null.

    Inputs and impacts are stacked and brought together by one aggregation, which
    first shrinks them to a row per key where they are."""
    rows = inputs.select(*INPUT_KEY, *CATEGORIES).unionByName(impacts.select(*INPUT_KEY, "output", "value"), allowMissingColumns=True)
    return rows.groupBy(*INPUT_KEY).agg(
        *[F.max(c).alias(c) for c in CATEGORIES], *[F.sum(F.when(F.col("output") == o, F.col("value"))).alias(o) for o in outputs])


def align_outputs(inputs: DataFrame, impacts: DataFrame, outputs=OUTPUTS) -> DataFrame:
    """Every output as a column beside each prepared row; unevaluated ones null."""
    return impact_audit(inputs, impacts, outputs).select(*INPUT_KEY, *outputs)


def unpivot_columns(df: DataFrame, ids, columns, name: str, value: str = "value") -> DataFrame:
    """Columns to (name, value) rows, keeping nulls."""
    return df.unpivot(list(ids), list(columns), name, value)


def unpivot_outputs(aligned: DataFrame, outputs=OUTPUTS) -> DataFrame:
    return unpivot_columns(aligned, INPUT_KEY, outputs, "output")


def unpivot_categories(inputs: DataFrame, categories=CATEGORIES) -> DataFrame:
    return unpivot_columns(inputs, INPUT_KEY, categories, "category")


def year_columns(first: int = 2016, last: int = 2050, step: int = 2) -> list[int]:
    return list(range(first, last + 1, step))


def pivot_years(values: DataFrame, keys, years) -> DataFrame:
    """One row per series with a column y<year> per year; series whose values
    are all null are left out."""
    y = F.col("year")
    present = values.filter(F.col("value").isNotNull())
    return present.groupBy(*keys).agg(
        *[F.first(F.when(y == yr, F.col("value")), ignorenulls=True).alias(f"y{yr}") for yr in years]
    )


def unpivot_years(wide: DataFrame, keys) -> DataFrame:
    """Year columns y<year> back to (year, value) rows, nulls dropped."""
    ycols = [c for c in wide.columns if c.startswith("y") and c[1:].isdigit()]
    long = wide.unpivot(list(keys), ycols, "_col", "value").filter(F.col("value").isNotNull())
    return long.select(*keys, F.substring("_col", 2, 8).cast("int").alias("year"), "value")


def drop_empty_values(df: DataFrame, value: str = "value") -> DataFrame:
    """Removes null and exactly zero values; negatives stay."""
    v = F.col(value)
    return df.filter(v.isNotNull() & (v != 0))
