"""Yearly amounts arise in the tasks that hold the prepared rows."""

import pytest
from pyspark.sql import functions as F

from gridjobs.operators.model import BASES, evaluate_phases, yearly_impacts
from gridjobs.operators.prepare import spread_rows
from gridjobs.operators.timeline import annualise, annualise_columns
from gridjobs.options import UNIT_VARIABLES
from gridjobs.schemas import SERIES_KEY


def test_yearly_columns_stay_in_their_tasks(spark):
    rows = [("r", "a", "north", "construction", 2022, 2.0), ("r", "b", "north", "operation", 2020, 4.0)]
    values = spark.createDataFrame(rows, "run_id string, tech string, region string, phase string, year int, d double")
    bounds = spark.createDataFrame([("r", 2020, 2022)], "run_id string, first_year int, last_year int")
    yearly = annualise_columns(spread_rows(values, together=("run_id", "region")), ["run_id", "tech", "region", "phase"], ["d"], bounds, broadcast_bounds=True)
    summed = yearly.groupBy("run_id", "region", "year").sum("d")
    assert summed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in summed.collect()} == {("r", "north", 2020, 4.0), ("r", "north", 2021, 3.0), ("r", "north", 2022, 1.0)}


def test_spending_is_spread_before_the_outputs(spark):
    """Made-up projects: the impacts equal those of the solve years, spread afterwards."""
    declared = [F.lit(True).alias(f"{p}_{v}") for p in "co" for v in UNIT_VARIABLES]
    rows = [("a", "wind", "X", y, 3.0 * i, 2.0 + i, None if y == 2024 else 1.5 * i) for i, y in enumerate((2020, 2022, 2024, 2028))]
    metrics = spark.createDataFrame(rows, "run_id string, tech string, region string, year int, cap_cost double, projects_built double, projects_operating double").select(
        "*", *[F.lit(0.5 + i).alias(v) for i, v in enumerate(UNIT_VARIABLES) if v != "cap_cost"], F.lit(10.0).alias("project_size"), F.lit(2.0).alias("om_adjust"), *declared)
    outputs = [("wind", "X", phase, s, f"{phase}{n}", "jobs", effect, 1.0 + n, *[0.1 * (k + n) for k in range(len(BASES))])
               for phase in ("construction", "operation") for s in ("low", "high") for n, effect in enumerate(("direct", "direct", "induced"))]
    coefficients = spark.createDataFrame(outputs, "tech string, region string, phase string, scenario string, output string, metric string, effect string, scale double, "
                                         + ", ".join(f"k_{b} double" for b in BASES))
    bounds = spark.createDataFrame([("a", 2020, 2028)], "run_id string, first_year int, last_year int")
    want = annualise(evaluate_phases(metrics, coefficients).select(*SERIES_KEY, "year", "value"), SERIES_KEY, bounds)
    found = yearly_impacts(metrics, coefficients, bounds)

    def values(table):
        return {tuple(r[c] for c in (*SERIES_KEY, "year")): r.value for r in table.collect()}

    assert len(values(want)) > 40 and found.count() == len(values(want))
    assert values(found) == pytest.approx(values(want))
