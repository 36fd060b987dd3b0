"""Follows facts into the impact model: how much of what a run reports is used, and
which zones and source technologies the impacts come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import digits_to_int, isin_or_false, safe_div
from ..options import BASIS_PHASE, BASIS_VARIABLES, CATEGORIES, COST_CATEGORIES, ImpactOptions
from ..schemas import RAW_KEY
from ..sources.tables import ConfigTables, small
from .metrics import with_unit_metrics
from .model import phase_is_valid
from .prepare import scoped_current_facts
from .timeline import annualise_columns

ROW = ("run_id", "tech", "region", "year")

# The unit variables that each category goes into.
CATEGORY_VARIABLES = {
    "capacity_new": ("cap_cost",),
    "cost_capital": ("cap_cost",),
    "capacity_cumulative": ("om_cost", "capacity_factor"),
    "cost_om": ("om_cost",),
    "generation": ("var_om_cost", "heat_rate", "capacity_factor"),
    "fuel_use": ("fuel_cost", "heat_rate"),
    "cost_fuel": ("fuel_cost",),
    "cost_var_om": ("var_om_cost",),
}
CONSTRUCTION_CATEGORIES = ("capacity_new", "cost_capital")
# Without generation these leave no trace in the impacts.
GENERATION_CATEGORIES = ("generation", "fuel_use", "cost_fuel", "cost_var_om")


def _has_generation() -> F.Column:
    return F.coalesce(F.col("generation") != 0, F.lit(False))


def fact_coverage(current: DataFrame, refused: DataFrame, cfg: ConfigTables, tech_params: DataFrame, opts: ImpactOptions) -> DataFrame:
    """How much of each run's facts reaches the impact model, and why the rest does not.

    current are current facts, refused the refused runs. Every fact has the first of
    these outcomes that applies: rejected_run, unmapped_tech, excluded_region,
    early_year (or no plain year), unmodelled_tech, unused (its technology's model
    takes nothing from the category), not_evaluated, evaluated. One row per run,
    category and outcome with facts; share is the outcome's part of the category's
    amount in the run.

    Facts are summed to prepared rows with a column per category first. These rows
    hold all that the last outcomes depend on, so the facts are never joined to them.
    """
    techs = small(cfg.tech_map.select(F.col("source_tech").alias("_src"), "tech"))
    modelled = small(cfg.tech_specs.select("tech", F.lit(True).alias("_modelled")))
    zones = small(cfg.zone_regions.select("zone_id", "region"))
    year = digits_to_int("year")
    early = (F.when(F.col("tech").isNull(), "unmapped_tech")
             .when(isin_or_false("region", opts.excluded_regions), "excluded_region")
             .when(~F.coalesce(year >= opts.first_year, F.lit(False)), "early_year")
             .when(F.col("_modelled").isNull(), "unmodelled_tech"))
    keyed = (
        current.select(*RAW_KEY, "value", F.lower("source_tech").alias("_src"), F.lower("category").alias("cat"))
        .filter(F.col("cat").isin(*CATEGORIES))
        .join(techs, "_src", "left").join(modelled, "tech", "left").join(zones, "zone_id", "left")
        .withColumn("early", early)
    )
    # Facts that are left out for their key need no row of their own.
    row = [F.when(F.col("early").isNull(), c).alias(n) for n, c in (("tech", F.col("tech")), ("region", F.col("region")), ("year", year))]
    of = {c: F.when(F.col("cat") == c, F.lit(1)) for c in CATEGORIES}
    rows = keyed.select("run_id", "early", "cat", "value", *row).groupBy("run_id", "early", "tech", "region", "year").agg(
        *[F.sum(F.when(F.col("cat") == c, F.col("value"))).alias(c) for c in CATEGORIES],
        *[F.count(of[c]).alias(f"n_{c}") for c in CATEGORIES])
    rows = rows.withColumns({c: F.col(c) / opts.deflator for c in COST_CATEGORIES})
    rows = with_unit_metrics(rows, tech_params, how="left").join(refused.select("run_id").distinct().withColumn("_refused", F.lit(True)), "run_id", "left")

    def outcome(category: str) -> F.Column:
        phase, capacity = ("c", "capacity_new") if category in CONSTRUCTION_CATEGORIES else ("o", "capacity_cumulative")
        used = F.lit(False)
        for v in CATEGORY_VARIABLES[category]:
            used = used | F.col(f"c_{v}") | F.col(f"o_{v}")
        evaluated = F.coalesce(F.col(capacity) != 0, F.lit(False)) & phase_is_valid(phase)
        if category in GENERATION_CATEGORIES:
            evaluated = evaluated & _has_generation()
        return (F.when(F.col("_refused"), "rejected_run").when(F.col("early").isNotNull(), F.col("early"))
                .when(~used, "unused").when(evaluated, "evaluated").otherwise("not_evaluated"))

    cells = F.array(*[F.struct(F.lit(c).alias("category"), outcome(c).alias("outcome"), F.col(f"n_{c}").alias("facts"),
                               F.coalesce(c, F.lit(0.0)).alias("amount")) for c in CATEGORIES])
    sums = rows.select("run_id", F.inline(cells)).filter("facts > 0").groupBy("run_id", "category", "outcome").agg(
        F.sum("facts").alias("facts"), F.sum("amount").alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("run_id", "category"))
    return sums.select("*", safe_div("amount", total).alias("share"))


def impacts_by_source(raw: DataFrame, metrics: DataFrame, coefficients: DataFrame, bounds: DataFrame, cfg: ConfigTables,
                      opts: ImpactOptions, broadcast_bounds: bool = False) -> DataFrame:
    """Yearly impacts by the zone and source technology whose spending causes them.

    The model is linear in the dollars spent. So the dollars of each zone and source
    technology are spread over the years, and meet the coefficients (summed over
    effects) last. Whether a phase counts, and whether there is generation, is decided
    for the whole prepared row. Summed over zones and source technologies, the values
    are those of the annual impacts.

    metrics are the prepared rows of accepted runs with their unit metrics.
    """
    source = ["run_id", "tech", "source_tech", "region", "zone_id"]
    amounts = (
        scoped_current_facts(raw, cfg, opts)
        .groupBy("run_id", "tech", F.lower("source_tech").alias("source_tech"), "region", "zone_id", F.col("year_num").alias("year"))
        .agg(*[F.coalesce(F.sum(F.when(F.lower("category") == c, F.col("value"))), F.lit(0.0)).alias(c)
               for c in ("capacity_cumulative", *COST_CATEGORIES)])
        .withColumns({c: F.col(c) / opts.deflator for c in COST_CATEGORIES})
    )

    def counts(prefix: str, capacity: str) -> F.Column:
        return F.coalesce(F.col(capacity) != 0, F.lit(False)) & phase_is_valid(prefix)

    def declared(basis: str, also: F.Column = F.lit(True)) -> F.Column:
        prefix = "c" if BASIS_PHASE[basis] == "construction" else "o"
        for v in BASIS_VARIABLES[basis]:
            also = also & F.col(f"{prefix}_{v}")
        return also.alias(f"has_{basis}")

    rows = metrics.select(
        *ROW, "om_adjust", counts("c", "capacity_new").alias("built"), counts("o", "capacity_cumulative").alias("operates"),
        *[declared(b) for b in ("capital", "fixed_om")], *[declared(b, _has_generation()) for b in ("variable_om", "fuel")])
    paid = F.col("om_adjust") * 1000.0 * F.col("capacity_cumulative")
    dollars = {"capital": F.col("cost_capital"), "fixed_om": F.col("cost_om") - paid, "variable_om": F.col("cost_var_om"), "fuel": F.col("cost_fuel")}
    dollars = {b: F.when(F.col(f"has_{b}"), d).otherwise(0.0) for b, d in dollars.items()} | {"transfers": paid}

    def spending(phase: str) -> F.Column:
        return F.struct(F.lit(phase).alias("phase"), *[(d if BASIS_PHASE[b] == phase else F.lit(0.0)).alias(f"d_{b}") for b, d in dollars.items()])

    phases = F.array_compact(F.array(F.when(F.col("built"), spending("construction")), F.when(F.col("operates"), spending("operation"))))
    spent = amounts.join(rows, list(ROW)).select(*source, "year", F.inline(phases))
    yearly = annualise_columns(spent, [*source, "phase"], [f"d_{b}" for b in dollars], bounds, broadcast_bounds)

    factors = coefficients.groupBy("tech", "region", "phase", "scenario", "metric").agg(
        *[(F.sum(F.col(f"k_{b}") * F.col("scale")) / 1e6).alias(f"k_{b}") for b in dollars])
    value = sum((F.col(f"d_{b}") * F.col(f"k_{b}") for b in dollars), F.lit(0.0))
    return yearly.join(small(factors), ["tech", "region", "phase"]).select(
        "run_id", "scenario", "tech", "source_tech", "region", "zone_id", "phase", "metric", "year", value.alias("value")).filter("value <> 0")
