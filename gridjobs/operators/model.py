"""The coefficient impact model and the scaling of its results.

For one reference-size project, spending on each basis (capital, fixed O&M,
variable O&M, fuel, transfers) is split into cost items. Each item's local
share of spending times a regional input-output multiplier gives jobs,
earnings, output and value added per million dollars:

    raw_value = sum over items of dollars(basis) / 1e6 * cost_share * share
                * multiplier(model_region, sector, metric, effect) * w

with w the national-to-regional wage ratio for direct jobs of wage-bearing
items under 'regional_wages', else 1. The model is linear in the basis
dollars, so everything except the dollars is folded on the configuration side
into one coefficient per (scenario, tech, region, phase, output, basis). The
fact side then needs one broadcast join and a five-term sum.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ..functions.columns import literal_array, percent_share
from ..options import BASIS_PHASE, BASIS_VARIABLES, HOURS_PER_YEAR, UNIT_VARIABLES, ImpactOptions
from ..sources.tables import ConfigTables, small
from .timeline import annualise_columns

BASES = tuple(BASIS_PHASE)


def output_catalog(tech_outputs: DataFrame, tech_specs: DataFrame) -> DataFrame:
    """Outputs of modelled technologies with phase, metric, effect and scale."""
    return tech_outputs.join(small(tech_specs.select("tech", "model_name", "project_size")), "tech", "inner").select(
        "tech", "output", "phase", "metric", "effect", "scale", "model_name", "project_size"
    )


def local_share_values(local_shares: DataFrame, scenarios=("low", "high")) -> DataFrame:
    """One typed share per (tech, param, scenario) from the scenario columns."""
    names = list(dict.fromkeys(scenarios))
    long = local_shares.unpivot(["tech", "param"], names, "scenario", "text_value")
    return long.select("tech", "param", "scenario", "text_value", percent_share("text_value").alias("share"))


def _region_dimension(cfg: ConfigTables) -> DataFrame:
    """(tech, region) pairs that hold regional values: the regions a
    coefficient is built for."""
    return cfg.regional_values.select("tech", "region").distinct()


def impact_coefficients(cfg: ConfigTables, opts: ImpactOptions) -> DataFrame:
    """One row per (tech, region, phase, scenario, output) with one
    coefficient per basis (0 when the basis has no items), plus the output's
    metric, effect and scale. Configuration-sized: it is broadcast."""
    keys = ["tech", "region", "scenario", "phase", "metric", "effect"]
    skeleton = (
        cfg.tech_outputs.join(_region_dimension(cfg), "tech")
        .select("*", F.explode(literal_array(opts.scenarios)).alias("scenario"))
    )
    return skeleton.join(_per_basis(_contributions(cfg, opts), keys), keys, "left").select(
        "tech", "region", "phase", "scenario", "output", "metric", "effect", "scale",
        *[F.coalesce(F.col(f"k_{b}"), F.lit(0.0)).alias(f"k_{b}") for b in BASES],
    )


def sector_coefficients(cfg: ConfigTables, opts: ImpactOptions) -> DataFrame:
    """The same coefficients, scaled, with the part of every sector on its own row."""
    keys = ["tech", "region", "scenario", "phase", "metric", "effect", "sector"]
    scales = cfg.tech_outputs.select("tech", "phase", "metric", "effect", "scale")
    return _per_basis(_contributions(cfg, opts), keys).join(scales, ["tech", "phase", "metric", "effect"]).select(
        *keys, *[(F.coalesce(F.col(f"k_{b}"), F.lit(0.0)) * F.col("scale")).alias(f"k_{b}") for b in BASES])


def _per_basis(contributions: DataFrame, keys: list[str]) -> DataFrame:
    return contributions.groupBy(*keys).agg(*[F.sum(F.when(F.col("basis") == b, F.col("c"))).alias(f"k_{b}") for b in BASES])


def _contributions(cfg: ConfigTables, opts: ImpactOptions) -> DataFrame:
    """What a dollar of each basis adds to each impact through each sector."""
    nat = opts.national_region
    shares = local_share_values(cfg.local_shares, opts.scenarios).select("tech", "param", "scenario", "share")
    items = cfg.cost_structure.join(shares, ["tech", "param"], "inner")
    items = items.join(_region_dimension(cfg), "tech")
    if opts.region_mode == "regional":
        items = items.withColumn("model_region", F.col("region"))
    else:
        items = items.withColumn("model_region", F.lit(nat))
    mult = cfg.impact_multipliers.select(
        F.col("region").alias("model_region"), "sector", "metric", "effect", "multiplier"
    )
    contrib = items.join(mult, ["model_region", "sector"], "inner")
    if opts.region_mode == "regional_wages":
        wages = cfg.regional_values.select("tech", "region", F.col("param").alias("wage_param"),
                                           F.col("value").alias("wage_row"))
        nat_wages = cfg.regional_values.filter(F.col("region") == nat).select(
            "tech", F.col("param").alias("wage_param"), F.col("value").alias("wage_nat"))
        contrib = contrib.join(wages, ["tech", "region", "wage_param"], "left").join(
            nat_wages, ["tech", "wage_param"], "left")
        direct_jobs = (F.col("metric") == "jobs") & (F.col("effect") == "direct") & F.col("wage_param").isNotNull()
        w = F.when(direct_jobs, F.try_divide("wage_nat", "wage_row")).otherwise(F.lit(1.0))
    else:
        w = F.lit(1.0)
    phase_of_basis = F.coalesce(*[F.when(F.col("basis") == b, F.lit(p)) for b, p in BASIS_PHASE.items()])
    return contrib.select(
        "tech", "region", "scenario", "metric", "effect", "basis", "sector",
        phase_of_basis.alias("phase"),
        (F.col("cost_share") * F.col("share") * F.col("multiplier") * w).alias("c"),
    )


def phase_is_valid(prefix: str) -> F.Column:
    """Whether no unit variable that the phase declares is null; prefix 'c' or 'o'."""
    ok = F.lit(True)
    for v in UNIT_VARIABLES:
        ok = ok & ~(F.col(f"{prefix}_{v}") & F.col(v).isNull())
    return ok


def _phase_rows(metrics: DataFrame) -> DataFrame:
    """Explodes metric rows into (row, active valid phase) with basis dollars.

    A phase is valid when none of the unit variables its model declares is
    null; a basis whose variables are not all declared spends 0.
    """
    kw = F.col("project_size") * 1000.0
    mwh = F.col("capacity_factor") * float(HOURS_PER_YEAR) * F.col("project_size")
    dollars = {
        "capital": F.col("cap_cost") * kw,
        "fixed_om": F.col("om_cost") * kw,
        "variable_om": F.col("var_om_cost") * mwh,
        "fuel": F.col("fuel_cost") * F.col("heat_rate") / 1000.0 * mwh,
        "transfers": F.col("om_adjust") * kw,
    }

    def spend(basis, prefix):
        needs = BASIS_VARIABLES[basis]
        declared = F.lit(True)
        for v in needs:
            declared = declared & F.col(f"{prefix}_{v}")
        return F.when(declared, dollars[basis]).otherwise(F.lit(0.0))

    def phase_struct(phase, prefix, projects, active):
        fields = [F.lit(phase).alias("phase"), F.col(projects).alias("projects")]
        for b in BASES:
            amount = spend(b, prefix) if BASIS_PHASE[b] == phase else F.lit(0.0)
            fields.append(amount.alias(f"d_{b}"))
        return F.when(active & phase_is_valid(prefix), F.struct(*fields))

    phases = F.array_compact(F.array(
        phase_struct("construction", "c", "projects_built", F.col("projects_built").isNotNull()),
        phase_struct("operation", "o", "projects_operating", F.col("projects_operating").isNotNull()),
    ))
    return metrics.withColumn("_ph", F.explode(phases))


def evaluate_phases(metrics: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Raw one-project impacts and scaled values per row, phase, scenario and output."""
    rows = _phase_rows(metrics).select(
        "run_id", "tech", "region", "year", F.col("_ph.phase").alias("phase"),
        F.col("_ph.projects").alias("projects"), *[F.col(f"_ph.d_{b}").alias(f"d_{b}") for b in BASES],
    )
    joined = rows.join(small(coefficients), ["tech", "region", "phase"], "inner")
    raw = None
    for b in BASES:
        term = F.col(f"d_{b}") / 1e6 * F.col(f"k_{b}")
        raw = term if raw is None else raw + term
    return joined.select(
        "run_id", "scenario", "tech", "region", "year", "phase", "metric", "effect", "output",
        raw.alias("raw_value"), "projects", "scale",
    ).withColumn("value", F.col("projects") * F.col("raw_value") * F.col("scale"))


def industry_impacts(metrics: DataFrame, coefficients: DataFrame, bounds: DataFrame, broadcast_bounds: bool = False) -> DataFrame:
    """Yearly impacts of each region by the sector that receives the spending.

    The model is linear in the dollars spent, so the few dollar amounts of a row are
    spread over the years first and meet the coefficients of the sectors last. With
    metrics partitioned on (run_id, region) and the bounds broadcast, no row is
    shuffled, and the many rows per amount arise in as many tasks as the metrics have."""
    joined = _yearly_spending(metrics, bounds, broadcast_bounds).join(small(coefficients), ["tech", "region", "phase"])
    summed = joined.groupBy("run_id", "scenario", "region", "sector", "metric", "effect", "year").agg(F.sum(_impact()).alias("value"))
    return summed.where("value <> 0")


def yearly_impacts(metrics: DataFrame, coefficients: DataFrame, bounds: DataFrame, broadcast_bounds: bool = False,
                   by_run: bool = False) -> DataFrame:
    """Yearly impacts of each series, without null and zero values.

    As in industry_impacts, dollars are spread over the years before they meet the
    coefficients, so the many rows of all outputs and scenarios are neither spread nor
    summed. Outputs that share a phase, metric and effect are added up beforehand.
    With by_run each run's impacts arise in few tasks, ready to be stored by run: the
    dollars are shuffled for it, not the many more impacts. A large run gets several."""
    keys = ["tech", "region", "phase", "scenario", "metric", "effect"]
    scaled = coefficients.groupBy(*keys).agg(*[F.sum(F.col(f"k_{b}") * F.col("scale")).alias(f"k_{b}") for b in BASES])
    spending = _yearly_spending(metrics, bounds, broadcast_bounds)
    if by_run:
        tasks = int(metrics.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spending = spending.repartitionByRange(tasks, "run_id", "tech", "region", "year")
    joined = spending.join(small(scaled), keys[:3])
    return joined.select("run_id", *keys, "year", _impact().alias("value")).where("value <> 0")


def _yearly_spending(metrics: DataFrame, bounds: DataFrame, broadcast_bounds: bool) -> DataFrame:
    """Million dollars of each basis that all projects of a series spend in each year."""
    spent = _phase_rows(metrics).select(
        "run_id", "tech", "region", "year", F.col("_ph.phase").alias("phase"),
        *[(F.col("_ph.projects") * F.col(f"_ph.d_{b}") / 1e6).alias(f"d_{b}") for b in BASES])
    return annualise_columns(spent, ["run_id", "tech", "region", "phase"], [f"d_{b}" for b in BASES], bounds, broadcast_bounds)


def _impact() -> F.Column:
    return sum((F.col(f"d_{b}") * F.col(f"k_{b}") for b in BASES), F.lit(0.0))


def _ship_by_value(fn) -> None:
    """Lets Python workers run a model defined in this package even when the
    package is not installed on them."""
    import sys

    from pyspark import cloudpickle

    module = sys.modules.get(getattr(fn, "__module__", ""), None)
    if module is not None and module.__name__.startswith(__name__.split(".")[0] + "."):
        cloudpickle.register_pickle_by_value(module)


def evaluate_custom_models(
    parameters: DataFrame, tech_specs: DataFrame, models: Mapping[str, Callable[[pd.DataFrame], pd.DataFrame]],
) -> DataFrame:
    """Runs a user-supplied vectorised impact model per technology.

    ``parameters`` are resolved parameters as maps. A technology's model
    receives pandas batches with one row per (run_id, scenario, tech, region,
    year, phase), the project_size, and a column for every resolved parameter:
    unit variables, constants, local shares and regional values. It returns
    rows of those keys, output and raw_value, the impact of one project before
    scaling. Technologies without a model give no rows.
    """
    keys = ("run_id", "scenario", "tech", "region", "year", "phase")
    out = StructType(
        [StructField(c, parameters.schema[c].dataType) for c in keys]
        + [StructField("output", StringType()), StructField("raw_value", DoubleType())]
    )
    for model in models.values():
        _ship_by_value(model)

    rows = parameters.filter(F.col("tech").isin(*models)).join(small(tech_specs.select("tech", "project_size")), "tech")

    def run(batches):
        for batch in batches:
            for tech, part in batch.groupby("tech"):
                part = part.reset_index(drop=True)
                known = part[[*keys, "project_size"]]
                values = pd.DataFrame([{**dict(t), **dict(n)} for t, n in zip(part["texts"], part["numbers"])])
                yield models[tech](known.join(values.drop(columns=known.columns, errors="ignore")))[out.fieldNames()]

    return rows.mapInPandas(run, out)
