"""Parameter layers of the impact model and their resolution.

Layers, in rising priority: fixed constants, yearly O&M items, the
scenario's local shares, regional values of the row's region, and the unit
variables the technology's model declares for the row and phase. The first
four depend only on configuration, so precedence is settled on the
configuration side; the fact side then needs one broadcast join and picks
layer-5 values from the row's own unit metrics. No shuffle of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import number_text
from ..options import UNIT_VARIABLES, ImpactOptions
from ..sources.tables import ConfigTables, small
from .model import local_share_values

ROW_KEY = ("run_id", "tech", "region", "year")


def typed_parameters(model_constants: DataFrame) -> DataFrame:
    """Text cells of model constants as numbers, keeping the text."""
    return model_constants.select(
        "tech", "param", "om_item", F.col("value").alias("text_value"), number_text("value").alias("num_value")
    )


def apply_region_mode(inputs: DataFrame, mode: str = "regional_wages", national: str = "NATIONAL") -> DataFrame:
    """Geography of the model (multipliers) and of its wages per row."""
    region = F.col("region")
    model_region = region if mode == "regional" else F.lit(national)
    value_region = F.lit(national) if mode == "national" else region
    return inputs.withColumns({"model_region": model_region, "value_region": value_region})


def attach_regional_values(inputs: DataFrame, regional_values: DataFrame, mode: str = "regional_wages",
                           national: str = "NATIONAL") -> DataFrame:
    """One row per input row and regional value of its tech in its value region."""
    keys = [c for c in ("run_id", "scenario", "tech", "region", "year") if c in inputs.columns]
    rv = small(regional_values.select("tech", F.col("region").alias("value_region"), "param", "value"))
    return (
        apply_region_mode(inputs, mode, national)
        .join(rv, ["tech", "value_region"], "inner")
        .select(*keys, "param", "value")
    )


def _metric_of(param) -> F.Column:
    p = F.col(param) if isinstance(param, str) else param
    return F.coalesce(*[F.when(p == v, F.col(v)) for v in UNIT_VARIABLES])


def _active_phase_vars():
    return F.array_compact(F.array(
        F.when(F.col("projects_built").isNotNull(),
               F.struct(F.lit("construction").alias("phase"), F.col("construction_vars").alias("vars"))),
        F.when(F.col("projects_operating").isNotNull(),
               F.struct(F.lit("operation").alias("phase"), F.col("operation_vars").alias("vars"))),
    ))


def bind_variables(metrics: DataFrame) -> DataFrame:
    """Declared unit variables per row and active phase, with their values.

    metrics are unit-metric rows carrying the technology's declared variable
    lists (``with_unit_metrics``).
    """
    keys = [c for c in ("run_id", "scenario", "tech", "region", "year") if c in metrics.columns]
    phased = metrics.select(*keys, *UNIT_VARIABLES, F.explode(_active_phase_vars()).alias("_p"))
    bound = phased.select(*keys, *UNIT_VARIABLES, F.col("_p.phase").alias("phase"),
                          F.explode("_p.vars").alias("param"))
    return bound.select(*keys, "phase", "param", _metric_of("param").alias("value"))


def invalid_model_rows(bound: DataFrame) -> DataFrame:
    """(row, phase) with at least one null bound variable, naming them."""
    keys = [c for c in ("run_id", "scenario", "tech", "region", "year") if c in bound.columns]
    return (
        bound.filter(F.col("value").isNull())
        .groupBy(*keys, "phase")
        .agg(F.array_sort(F.collect_set("param")).alias("nulls"))
    )


def resolved_layers(cfg: ConfigTables, opts: ImpactOptions) -> DataFrame:
    """Configuration-side resolution of the region-free layers 1, 2, 3 and 5
    per (tech, scenario, phase, param).

    Layer-5 entries carry no value; the fact side takes it from the row.
    Parameters that only regional values supply get a layer-0 placeholder, so
    the fact side still sees them when the row's region has them.
    """
    typed = typed_parameters(cfg.model_constants)
    l1 = typed.filter(~F.col("om_item")).select("tech", "param", F.lit(1).alias("layer"), "num_value", "text_value")
    l2 = typed.filter(F.col("om_item")).select("tech", "param", F.lit(2).alias("layer"), "num_value", "text_value")
    shares = local_share_values(cfg.local_shares, opts.scenarios)
    l3 = shares.select("tech", "param", "scenario", F.lit(3).alias("layer"),
                       F.col("share").alias("num_value"), "text_value")
    scen = F.explode(F.array(*[F.lit(s) for s in opts.scenarios])).alias("scenario")
    l0 = cfg.regional_values.select(
        "tech", "param", F.lit(0).alias("layer"), F.lit(None).cast("double").alias("num_value"),
        F.lit(None).cast("string").alias("text_value"),
    ).distinct()
    phase_free = l0.unionByName(l1).unionByName(l2).select("*", scen).unionByName(l3)
    phases = F.explode(F.array(F.lit("construction"), F.lit("operation"))).alias("phase")
    phased = phase_free.select("*", phases)
    declared = cfg.tech_specs.select(
        "tech",
        F.explode(F.array(
            F.struct(F.lit("construction").alias("phase"), F.col("construction_vars").alias("vars")),
            F.struct(F.lit("operation").alias("phase"), F.col("operation_vars").alias("vars")),
        )).alias("_d"),
    ).select("tech", F.col("_d.phase").alias("phase"), F.explode("_d.vars").alias("param"))
    l5 = declared.select(
        "tech", "param", F.lit(5).alias("layer"), F.lit(None).cast("double").alias("num_value"),
        F.lit(None).cast("string").alias("text_value"), scen, "phase",
    )
    best = F.max_by(F.struct("layer", "num_value", "text_value"), "layer")
    return (
        phased.unionByName(l5)
        .groupBy("tech", "scenario", "phase", "param")
        .agg(best.alias("_b"))
        .select("tech", "scenario", "phase", "param", F.col("_b.layer").alias("layer"),
                F.col("_b.num_value").alias("num_value"), F.col("_b.text_value").alias("text_value"))
    )


def resolve_parameters(metrics: DataFrame, cfg: ConfigTables, opts: ImpactOptions) -> DataFrame:
    """All parameters of every row, scenario and active phase, highest layer winning.

    Two broadcast joins and no shuffle of the rows: the region-free layers by
    (tech, scenario, phase), then the regional values (layer 4) of the row's
    own region by (tech, region, param), which override layers 1-3 but not a
    bound variable.
    """
    keys = ("run_id", "scenario", "tech", "region", "year")
    rows = metrics
    if "scenario" not in rows.columns:
        rows = rows.select("*", F.explode(F.array(*[F.lit(s) for s in opts.scenarios])).alias("scenario"))
    phased = rows.select(*keys, *UNIT_VARIABLES, F.explode(_active_phase_vars()).alias("_p")).select(
        *keys, *UNIT_VARIABLES, F.col("_p.phase").alias("phase"))
    layers = small(resolved_layers(cfg, opts))
    regional = small(cfg.regional_values.select(
        "tech", "region", "param", F.col("value").alias("_regional"), F.lit(True).alias("_has_regional")))
    joined = (
        phased.join(layers, ["tech", "scenario", "phase"], "inner")
        .join(regional, ["tech", "region", "param"], "left")
    )
    base = F.col("layer")
    regional_wins = F.col("_has_regional").isNotNull() & (base < 4)
    layer = F.when(regional_wins, F.lit(4)).otherwise(base)
    num = (
        F.when(base == 5, _metric_of("param"))
        .when(regional_wins, F.col("_regional"))
        .otherwise(F.col("num_value"))
    )
    text = F.when(regional_wins, F.lit(None).cast("string")).otherwise(F.col("text_value"))
    return (
        joined.filter((base > 0) | F.col("_has_regional").isNotNull())
        .select(*keys, "phase", "param", layer.alias("layer"), num.alias("num_value"), text.alias("text_value"))
    )


def resolved_maps(metrics: DataFrame, cfg: ConfigTables, opts: ImpactOptions) -> DataFrame:
    """The same parameters with one row per row, scenario and active phase: the maps
    numbers and texts hold every parameter that has such a value.

    The layers of the configuration are merged to one map per technology, scenario
    and phase before they meet the rows, so the rows are neither multiplied nor grouped."""
    keys = ("run_id", "scenario", "tech", "region", "year")
    scenarios = F.explode(F.array(*[F.lit(s) for s in opts.scenarios])).alias("scenario")
    rows = metrics if "scenario" in metrics.columns else metrics.select("*", scenarios)
    phased = rows.select(*keys, *UNIT_VARIABLES, F.explode(_active_phase_vars()).alias("_p")).withColumn("phase", F.col("_p.phase"))

    def as_map(key: str, value) -> F.Column:
        return F.map_from_entries(F.collect_list(F.struct(key, value)))

    layers = resolved_layers(cfg, opts).groupBy("tech", "scenario", "phase").agg(
        as_map("param", F.struct("layer", "num_value", "text_value")).alias("_layers"))
    regional = cfg.regional_values.groupBy("tech", "region").agg(as_map("param", F.col("value").alias("value")).alias("_regional"))
    joined = phased.join(small(layers), ["tech", "scenario", "phase"]).join(small(regional), ["tech", "region"], "left")

    own = F.create_map(*(part for v in UNIT_VARIABLES for part in (F.lit(v), F.col(v))))
    of_region = F.coalesce("_regional", F.create_map().cast("map<string,double>"))
    kept = F.map_filter("_layers", lambda param, v: (v["layer"] > 0) | F.map_contains_key(of_region, param))

    def number(param, v):
        return (F.when(v["layer"] == 5, F.element_at(own, param))
                .when(F.map_contains_key(of_region, param), F.element_at(of_region, param)).otherwise(v["num_value"]))

    def is_text(param, v):
        plain = (v["layer"] < 4) & ~F.map_contains_key(of_region, param)
        return plain & v["text_value"].isNotNull() & v["num_value"].isNull()

    return joined.select(
        *keys, "phase", F.transform_values(F.map_filter(kept, lambda p, v: ~is_text(p, v)), number).alias("numbers"),
        F.transform_values(F.map_filter(kept, is_text), lambda p, v: v["text_value"]).alias("texts"))


def regions_in_use(inputs: DataFrame, cfg: ConfigTables) -> DataFrame:
    """Distinct (tech, region) pairs with their run counts and wage coverage."""
    needed = cfg.cost_structure.filter(F.col("wage_param").isNotNull()).select(
        "tech", F.col("wage_param").alias("param")).distinct()
    n_needed = needed.groupBy("tech").agg(F.count(F.lit(1)).alias("_need"))
    have = (
        cfg.regional_values.select("tech", "region", "param").distinct()
        .join(needed, ["tech", "param"], "inner")
        .groupBy("tech", "region").agg(F.count(F.lit(1)).alias("_have"))
    )
    pairs = inputs.groupBy("tech", "region").agg(F.count_distinct("run_id").alias("runs"))
    return (
        pairs.join(small(n_needed), "tech", "left")
        .join(small(have), ["tech", "region"], "left")
        .select("tech", "region", F.col("runs").cast("bigint").alias("runs"),
                (F.coalesce("_have", F.lit(0)) >= F.coalesce("_need", F.lit(0))).alias("has_wages"))
    )
