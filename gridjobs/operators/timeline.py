"""From solve-year values (every second year) to yearly series.

Rules: a solve year missing from a series counts as 0; construction value v
at solve year t is split v/2 to t-1 and v/2 to t; operation keeps v at t and
fills each gap year with the mean of its two neighbours. Only years inside
the run's first..last solve year are kept, so half of the first solve year's
construction is lost.

``annualise`` applies these rules in one pass: each value is sent to its
neighbours with weights (construction: t-1 1/2, t 1/2; operation: t-1 1/2,
t 1, t+1 1/2) and summed per series and year. No dense grid is built. The
window-based operators (year_grid, zero_fill, spread_construction,
interpolate_operation) state the same rules on a dense grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def year_bounds(inputs: DataFrame) -> DataFrame:
    """First and last solve year of each run over all its prepared rows."""
    return inputs.groupBy("run_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").cast("int").alias("solve_years"),
    )


def year_grid(bounds: DataFrame) -> DataFrame:
    """Every year of each run from first to last solve year, marking solve years."""
    return bounds.select(
        "run_id", "first_year", F.explode(F.sequence("first_year", "last_year")).alias("year")
    ).select("run_id", "year", ((F.col("year") - F.col("first_year")) % 2 == 0).alias("is_solve"))


def _series_years(series: DataFrame, keys, bounds: DataFrame, solve_only: bool) -> DataFrame:
    """Each series key with every (solve) year of its run; per-run sequence
    explode, no cross join."""
    step = 2 if solve_only else 1
    return (
        series.select(*keys).distinct()
        .join(bounds, "run_id")
        .select(*keys, "first_year", F.explode(F.sequence("first_year", "last_year", F.lit(step))).alias("year"))
    )


def zero_fill(values: DataFrame, keys, bounds: DataFrame) -> DataFrame:
    """Every series gets every solve year of its run; missing values are 0."""
    grid = _series_years(values, keys, bounds, solve_only=True).drop("first_year")
    v = values.select(*keys, "year", "value")
    return grid.join(v, [*keys, "year"], "left").select(
        *keys, "year", F.coalesce("value", F.lit(0.0)).alias("value")
    )


def _dense(values: DataFrame, keys, bounds: DataFrame) -> DataFrame:
    grid = _series_years(values, keys, bounds, solve_only=False)
    v = values.select(*keys, "year", "value")
    return grid.join(v, [*keys, "year"], "left").withColumn(
        "is_solve", (F.col("year") - F.col("first_year")) % 2 == 0
    ).withColumn("value", F.when(F.col("is_solve"), F.coalesce("value", F.lit(0.0))))


def spread_construction(values: DataFrame, keys, bounds: DataFrame) -> DataFrame:
    """Solve year t keeps v(t)/2; gap year g gets v(g+1)/2."""
    d = _dense(values, keys, bounds)
    w = Window.partitionBy(*keys).orderBy("year")
    out = F.when(F.col("is_solve"), F.col("value")).otherwise(F.lead("value").over(w)) / 2.0
    return d.select(*keys, "year", out.alias("value"))


def interpolate_operation(values: DataFrame, keys, bounds: DataFrame) -> DataFrame:
    """Solve year t keeps v(t); gap year g gets (v(g-1) + v(g+1)) / 2."""
    d = _dense(values, keys, bounds)
    w = Window.partitionBy(*keys).orderBy("year")
    gap = (F.lag("value").over(w) + F.lead("value").over(w)) / 2.0
    return d.select(*keys, "year", F.when(F.col("is_solve"), F.col("value")).otherwise(gap).alias("value"))


def _spread_weights():
    """(offset, weight) pairs per phase."""
    construction = F.array(
        F.struct(F.lit(-1).alias("dy"), F.lit(0.5).alias("w")),
        F.struct(F.lit(0).alias("dy"), F.lit(0.5).alias("w")),
    )
    operation = F.array(
        F.struct(F.lit(-1).alias("dy"), F.lit(0.5).alias("w")),
        F.struct(F.lit(0).alias("dy"), F.lit(1.0).alias("w")),
        F.struct(F.lit(1).alias("dy"), F.lit(0.5).alias("w")),
    )
    return F.when(F.col("phase") == "construction", construction).when(F.col("phase") == "operation", operation)


def annualise(values: DataFrame, keys, bounds: DataFrame, drop_zero: bool = True,
              broadcast_bounds: bool = False) -> DataFrame:
    """Sparse solve-year values of (keys.., phase, year, value) to sparse yearly sums.

    keys must contain run_id and phase. The result is grouped by keys and
    year; when the input is already partitioned by a subset of the keys, the
    aggregation needs no shuffle. broadcast_bounds, for callers that checked
    the number of runs, keeps the per-run year bounds from shuffling the sums.
    """
    spread = values.select(*keys, "year", "value", F.explode(_spread_weights()).alias("_s")).select(
        *keys, (F.col("year") + F.col("_s.dy")).alias("year"), (F.col("value") * F.col("_s.w")).alias("value")
    )
    summed = spread.groupBy(*keys, "year").agg(F.sum("value").alias("value"))
    b = bounds.select("run_id", "first_year", "last_year")
    kept = summed.join(F.broadcast(b) if broadcast_bounds else b, "run_id").filter(
        F.col("year").between(F.col("first_year"), F.col("last_year"))
    )
    if drop_zero:
        kept = kept.filter(F.col("value").isNotNull() & (F.col("value") != 0))
    return kept.select(*keys, "year", "value")


def annualise_columns(values: DataFrame, keys, columns, bounds: DataFrame, broadcast_bounds: bool = False) -> DataFrame:
    """Applies the same rules to several columns at once; zeros stay. keys hold run_id and phase."""
    spread = values.select(*keys, "year", *columns, F.explode(_spread_weights()).alias("_s")).groupBy(
        *keys, (F.col("year") + F.col("_s.dy")).alias("year")).agg(*[F.sum(F.col(c) * F.col("_s.w")).alias(c) for c in columns])
    b = bounds.select("run_id", "first_year", "last_year")
    return spread.join(F.broadcast(b) if broadcast_bounds else b, "run_id").where(
        "year between first_year and last_year").drop("first_year", "last_year")
