"""Named report jobs over the impact results of one folder of tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import model as md
from ..operators import reports as rp
from ..operators import tracing as tr
from ..operators.facts import current_facts
from ..operators.prepare import scoped_current_facts
from ..options import REGION_MODES, ImpactOptions
from ..sources.tables import read_table, small
from .core import ImpactBatch


def _b(spark: SparkSession, folder: str, **options) -> ImpactBatch:
    return ImpactBatch(spark, folder, ImpactOptions(**options))


def _regional(spark: SparkSession, folder: str) -> ImpactBatch:
    """A batch for sums over technologies: all impacts of a run's region arise in one task."""
    return ImpactBatch(spark, folder, together=("run_id", "region"))


def earnings_per_job(spark: SparkSession, folder: str) -> DataFrame:
    return rp.earnings_per_job(_b(spark, folder).annual_impacts())


def effective_multipliers(spark: SparkSession, folder: str) -> DataFrame:
    return rp.effective_multipliers(_b(spark, folder).solve_year_impacts())


def capacity_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return rp.capacity_by_year(_b(spark, folder).prepared.inputs)


def regional_job_shares(spark: SparkSession, folder: str) -> DataFrame:
    return rp.regional_job_shares(_b(spark, folder).annual_impacts())


def scenario_spread(spark: SparkSession, folder: str) -> DataFrame:
    return rp.scenario_spread(_b(spark, folder, scenarios=("low", "high")).annual_impacts())


def rollup_impacts(spark: SparkSession, folder: str) -> DataFrame:
    return rp.rollup_impacts(_regional(spark, folder).annual_impacts())


def industry_impacts(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly impacts of each region by the industry that receives the spending."""
    b = _regional(spark, folder)
    b.require_wages()
    return md.industry_impacts(b.metrics, md.sector_coefficients(b.cfg, b.opts), b.bounds, broadcast_bounds=b.bounds_fit)


def batch_impact_range(spark: SparkSession, folder: str) -> DataFrame:
    """How far the runs of a batch lie apart in each region, metric and year."""
    b = _regional(spark, folder)
    return rp.batch_impact_range(b.annual_impacts(), b.bounds, read_table(spark, folder, "run_catalog"))


def run_impact_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rp.run_impact_totals(_b(spark, folder).annual_impacts())


def phase_split(spark: SparkSession, folder: str) -> DataFrame:
    return rp.phase_split(_b(spark, folder).annual_impacts())


def peak_construction_year(spark: SparkSession, folder: str) -> DataFrame:
    return rp.peak_construction_year(_b(spark, folder).annual_impacts())


def top_regions_by_jobs(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return rp.top_regions_by_jobs(_b(spark, folder).annual_impacts(), k)


def construction_jobs_per_mw(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return rp.construction_jobs_per_mw(b.inputs, b.annual_impacts())


def cumulative_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return rp.cumulative_jobs(_b(spark, folder).annual_impacts())


def jobs_change(spark: SparkSession, folder: str) -> DataFrame:
    return rp.jobs_change(cumulative_jobs(spark, folder))


def run_comparison(spark: SparkSession, folder: str, run_a: str | None = None, run_b: str | None = None) -> DataFrame:
    """Two runs key by key. Without names, the two smallest accepted run ids
    of the batch are compared (found with a bounded top-2 over run ids)."""
    b = _b(spark, folder)
    if run_a is not None and run_b is not None:
        b = ImpactBatch(spark, folder, b.opts, raw_facts=b.raw.where(F.col("run_id").isin(run_a, run_b)), config=b.cfg)
    annual = b.annual_impacts()
    if run_a is None or run_b is None:
        ids = [r.run_id for r in b.bounds.select("run_id").orderBy("run_id").limit(2).collect()]
        ids += [None] * (2 - len(ids))
        run_a, run_b = run_a or ids[0], run_b or ids[1]
    return rp.run_comparison(annual, run_a, run_b)


def generation_mix(spark: SparkSession, folder: str) -> DataFrame:
    return rp.generation_mix(_b(spark, folder).prepared.inputs)


def zone_capacity_leaders(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    scoped = scoped_current_facts(b.raw, b.cfg, b.opts)
    leaders = rp.zone_capacity_leaders(scoped)
    return b.accepted(leaders)


def unit_cost_outliers(spark: SparkSession, folder: str) -> DataFrame:
    m = _b(spark, folder).metrics
    return rp.unit_cost_outliers(m.select("run_id", "tech", "region", "year", "cap_cost"))


def approx_unit_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    m = _b(spark, folder).metrics.filter(F.col("cap_cost").isNotNull())
    return rp.approx_quantiles(m, ("tech", "year"), "cap_cost", (0.1, 0.5, 0.9), ("p10", "p50", "p90"))


def approx_category_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    techs = small(b.cfg.tech_map.select(F.col("source_tech").alias("_src"), "tech"))
    cur = current_facts(b.raw).filter(F.col("value").isNotNull())
    rows = cur.withColumn("_src", F.lower("source_tech")).join(techs, "_src").withColumn(
        "category", F.lower("category"))
    zeros = F.count(F.when(F.col("value") == 0, 1)).cast("bigint")
    return rp.approx_quantiles(rows, ("tech", "category"), "value", (0.5, 0.99), ("p50", "p99"), accuracy=20000,
                               extra={"zeros": zeros})


def construction_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly construction totals against solve-year totals less the lost half."""
    b = _b(spark, folder)
    keys = ["run_id", "scenario", "metric", "effect"]
    solve = b.solve_year_impacts().filter(F.col("phase") == "construction").join(
        b.bounds.select("run_id", "first_year"), "run_id")
    s = solve.groupBy(*keys).agg(
        F.sum("value").alias("solve_total"),
        F.coalesce(F.sum(F.when(F.col("year") == F.col("first_year"), F.col("value"))), F.lit(0.0)).alias("_first"),
    ).withColumn("first_year_half", F.col("_first") / 2.0)
    a = b.annual_impacts().filter(F.col("phase") == "construction").groupBy(*keys).agg(
        F.sum("value").alias("_annual"))
    return s.join(a, keys, "left").select(
        *keys, "solve_total", "first_year_half", F.coalesce("_annual", F.lit(0.0)).alias("annual_total"))


def impact_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Total jobs and value added under every scenario and regional mode.

    One batch per mode over the same facts; the three results are unioned.
    """
    base = _b(spark, folder, scenarios=("low", "high"))
    parts = []
    for mode in REGION_MODES:
        m = F.col("metric")
        # Other metrics are left out before they are computed.
        annual = base.with_options(region_mode=mode).annual_impacts().where(m.isin("jobs", "value_add"))
        totals = annual.groupBy("run_id", "scenario").agg(
            F.coalesce(F.sum(F.when(m == "jobs", F.col("value"))), F.lit(0.0)).alias("total_jobs"),
            F.coalesce(F.sum(F.when(m == "value_add", F.col("value"))), F.lit(0.0)).alias("total_value_add"),
        )
        skeleton = base.prepared.inputs.select("run_id").distinct().select(
            "run_id", F.explode(F.array(F.lit("low"), F.lit("high"))).alias("scenario"))
        parts.append(skeleton.join(totals, ["run_id", "scenario"], "left").select(
            "run_id", "scenario", F.lit(mode).alias("mode"),
            F.coalesce("total_jobs", F.lit(0.0)).alias("total_jobs"),
            F.coalesce("total_value_add", F.lit(0.0)).alias("total_value_add")))
    return reduce(DataFrame.unionByName, parts)


def run_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One status line per catalogued run."""
    b = _b(spark, folder)
    catalog = read_table(spark, folder, "run_catalog")
    raw = b.raw.groupBy("run_id").agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows"))
    cur = b.current.groupBy("run_id").agg(F.count(F.lit(1)).cast("bigint").alias("current_rows"))
    techs = b.prepared.inputs.groupBy("run_id").agg(
        F.array_sort(F.collect_set("tech")).alias("techs"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    rej = b.prepared.rejected.groupBy("run_id").agg(F.array_sort(F.collect_set("reason")).alias("rejected"))
    empty = F.array().cast("array<string>")
    return (
        catalog.select("run_id", F.col("published_at").isNotNull().alias("published"))
        .join(raw, "run_id", "left").join(cur, "run_id", "left")
        .join(techs, "run_id", "left").join(rej, "run_id", "left")
        .select("run_id", "published",
                F.coalesce("raw_rows", F.lit(0).cast("bigint")).alias("raw_rows"),
                F.coalesce("current_rows", F.lit(0).cast("bigint")).alias("current_rows"),
                "first_year", "last_year",
                F.coalesce("techs", empty).alias("techs"), F.coalesce("rejected", empty).alias("rejected"))
    )


def fact_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each run's facts reaches the impact model, and why the rest does not."""
    b = _b(spark, folder)
    return tr.fact_coverage(b.current, b.refusals, b.cfg, b.tech_params, b.opts)


def impacts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly impacts by the zone and source technology whose spending causes them."""
    b = _b(spark, folder)
    b.require_wages()
    return tr.impacts_by_source(b.raw, b.metrics, md.impact_coefficients(b.cfg, b.opts), b.bounds, b.cfg, b.opts, broadcast_bounds=b.bounds_fit)


def closure_job_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Where power plants close, and the operating jobs that go with them."""
    b = _b(spark, folder)
    return rp.closure_job_losses(b.inputs, b.solve_year_impacts(), b.bounds)


def policy_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What each upstream scenario changes against the reference case of its study."""
    b = _b(spark, folder)
    scenarios, catalog = (read_table(spark, folder, t) for t in ("run_scenarios", "run_catalog"))
    annual = b.annual_impacts().join(scenarios.select("run_id"), "run_id", "left_semi")
    # Stored, since the choice of runs reads the totals before the comparison does.
    totals = b.stored(annual.groupBy("run_id", "scenario", "region", "metric", "year").agg(F.sum("value").alias("value")))
    return rp.policy_effects(totals, rp.newest_cases(totals, scenarios, catalog), b.bounds, broadcast_cases=b.bounds_fit)
