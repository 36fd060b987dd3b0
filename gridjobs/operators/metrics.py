"""Unit inputs of the impact model, derived per prepared row.

Ratios are taken of regional sums. A ratio with a null operand or a zero
divisor is null (``try_divide``). Operating ratios that need generation are 0
when generation is null or 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import number_text, safe_div
from ..options import HOURS_PER_YEAR, UNIT_VARIABLES
from ..sources.tables import ConfigTables, small


def om_adjustment(model_constants: DataFrame, tech_specs: DataFrame, enabled: bool = True) -> DataFrame:
    """Yearly O&M payments per kW of a reference project, per technology.

    Sum over O&M items of value / (project_size * 1000); 0 without items or
    when disabled. Computed on the configuration side, once per technology.
    """
    specs = tech_specs.select("tech", "project_size")
    if not enabled:
        return specs.select("tech", F.lit(0.0).alias("om_adjust"))
    items = (
        model_constants.filter(F.col("om_item"))
        .join(specs, "tech")
        .groupBy("tech")
        .agg(F.sum(safe_div(number_text("value"), F.col("project_size") * 1000.0)).alias("_adj"))
    )
    return specs.join(items, "tech", "left").select("tech", F.coalesce("_adj", F.lit(0.0)).alias("om_adjust"))


def tech_parameters(cfg: ConfigTables, adjust_om: bool = True) -> DataFrame:
    """Per technology: project size, O&M adjustment, and one flag per
    (phase, unit variable) telling whether its model declares the variable."""
    flags = {}
    for v in UNIT_VARIABLES:
        flags[f"c_{v}"] = F.array_contains("construction_vars", v)
        flags[f"o_{v}"] = F.array_contains("operation_vars", v)
    return (
        cfg.tech_specs.join(om_adjustment(cfg.model_constants, cfg.tech_specs, adjust_om), "tech", "left")
        .select("tech", "project_size", F.coalesce("om_adjust", F.lit(0.0)).alias("om_adjust"), "model_name",
                "construction_vars", "operation_vars")
        .withColumns(flags)
    )


def _metric_columns():
    con = F.col("capacity_new").isNotNull()
    op = F.col("capacity_cumulative").isNotNull()
    gen = F.col("generation")
    gen_ok = gen.isNotNull() & (gen != 0)

    def gated(x):
        return F.when(op, F.when(gen_ok, x).otherwise(F.lit(0.0)))

    return {
        "cap_cost": F.when(con, safe_div(safe_div("cost_capital", "capacity_new"), F.lit(1000.0))),
        "om_cost": F.when(op, safe_div("cost_om", "capacity_cumulative") / 1000.0 - F.col("om_adjust")),
        "var_om_cost": gated(safe_div("cost_var_om", gen)),
        "fuel_cost": gated(safe_div("cost_fuel", "fuel_use")),
        "heat_rate": gated(safe_div("fuel_use", gen) * 1000.0),
        "capacity_factor": gated(safe_div(gen, F.lit(float(HOURS_PER_YEAR)) * F.col("capacity_cumulative"))),
        "projects_built": F.when(con, safe_div("capacity_new", "project_size")),
        "projects_operating": F.when(op, safe_div("capacity_cumulative", "project_size")),
    }


METRIC_COLUMNS = (
    "cap_cost", "om_cost", "var_om_cost", "fuel_cost", "heat_rate", "capacity_factor",
    "projects_built", "projects_operating",
)


def with_unit_metrics(inputs: DataFrame, tech_params: DataFrame, how: str = "inner") -> DataFrame:
    """Adds the unit metrics and the technology's parameters to prepared rows.

    One broadcast join on tech (four rows), then column arithmetic. how="left"
    keeps rows of technologies without parameters.
    """
    return inputs.join(small(tech_params), "tech", how).withColumns(_metric_columns())


def capacity_weighted_unit_costs(metrics: DataFrame) -> DataFrame:
    """Capacity-weighted mean unit capital and fixed O&M cost per technology,
    region and year across all runs, to compare the cost inputs of runs.

    Capital cost is weighted by new capacity and fixed O&M by installed
    capacity, over the rows where that unit cost exists; each mean is a ratio
    of sums, so the aggregation combines map-side and a hot key never sends
    its rows to one task. A mean is null when its weights sum to 0.
    ``metrics`` holds one row per run and key, so rows with a unit cost are
    the runs behind its mean.
    """
    cap, om = F.col("cap_cost"), F.col("om_cost")
    g = metrics.groupBy("tech", "region", "year").agg(
        F.count(cap).alias("runs_built"),
        F.count(om).alias("runs_installed"),
        F.sum(F.when(cap.isNotNull(), F.col("capacity_new"))).alias("mw_built"),
        F.sum(cap * F.col("capacity_new")).alias("_cap_w"),
        F.sum(F.when(om.isNotNull(), F.col("capacity_cumulative"))).alias("mw_installed"),
        F.sum(om * F.col("capacity_cumulative")).alias("_om_w"),
    )
    return g.select(
        "tech", "region", "year", "runs_built", "mw_built", safe_div("_cap_w", "mw_built").alias("cap_cost"),
        "runs_installed", "mw_installed", safe_div("_om_w", "mw_installed").alias("om_cost"),
    )


def active_phases(inputs: DataFrame) -> DataFrame:
    """One row per prepared row and active phase, with its capacity.

    Construction is active when capacity_new is not null, operation when
    capacity_cumulative is not null; zero capacity is active.
    """
    keys = [c for c in ("run_id", "scenario", "tech", "region", "year") if c in inputs.columns]
    phases = F.array_compact(F.array(
        F.when(F.col("capacity_new").isNotNull(),
               F.struct(F.lit("construction").alias("phase"), F.col("capacity_new").alias("capacity"))),
        F.when(F.col("capacity_cumulative").isNotNull(),
               F.struct(F.lit("operation").alias("phase"), F.col("capacity_cumulative").alias("capacity"))),
    ))
    return inputs.select(*keys, F.explode(phases).alias("_p")).select(*keys, "_p.phase", "_p.capacity")


def project_equivalents(inputs: DataFrame, tech_specs: DataFrame) -> DataFrame:
    """Capacity as counts of reference-size projects, per row and active phase."""
    keys = [c for c in ("run_id", "scenario", "tech", "region", "year") if c in inputs.columns]
    return (
        active_phases(inputs)
        .join(small(tech_specs.select("tech", "project_size")), "tech")
        .select(*keys, "phase", safe_div("capacity", "project_size").alias("projects"))
    )


def attach_tech_specs(inputs: DataFrame, tech_specs: DataFrame) -> DataFrame:
    keys = [c for c in ("run_id", "scenario", "tech", "region", "year") if c in inputs.columns]
    return inputs.join(small(tech_specs), "tech", "inner").select(
        *keys, "project_size", "model_name", "construction_vars", "operation_vars"
    )
