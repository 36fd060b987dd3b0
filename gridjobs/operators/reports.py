"""Reports over prepared inputs, solve-year impacts and annual impacts.

All are aggregations and windows over keyed results. Windows partition by
run and scenario (or finer); the rows of one partition are bounded by the
configuration (technologies x regions x years x outputs), not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_div
from ..session import checkpoint_root
from .medians import exact_medians


def earnings_per_job(annual: DataFrame) -> DataFrame:
    m = F.col("metric")
    keys = ("run_id", "scenario", "tech", "region", "phase", "effect")
    g = annual.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(m == "jobs", F.col("value"))), F.lit(0.0)).alias("job_years"),
        F.coalesce(F.sum(F.when(m == "earnings", F.col("value"))), F.lit(0.0)).alias("earnings"),
    )
    return g.withColumn("per_job", safe_div("earnings", "job_years"))


def effective_multipliers(solve: DataFrame) -> DataFrame:
    e = F.col("effect")
    keys = ("run_id", "scenario", "tech", "phase", "metric")
    g = solve.groupBy(*keys).agg(
        *[F.coalesce(F.sum(F.when(e == x, F.col("value"))), F.lit(0.0)).alias(x)
          for x in ("direct", "indirect", "induced")]
    )
    g = g.withColumn("total", F.col("direct") + F.col("indirect") + F.col("induced"))
    return g.withColumn("ratio", safe_div("total", "direct"))


def capacity_by_year(inputs: DataFrame) -> DataFrame:
    return inputs.groupBy("run_id", "tech", "year").agg(
        F.sum("capacity_new").alias("new_mw"),
        F.sum("capacity_cumulative").alias("cum_mw"),
        F.sum("generation").alias("generation"),
        F.count_distinct("region").cast("bigint").alias("regions"),
    )


def regional_job_shares(annual: DataFrame) -> DataFrame:
    jobs = annual.filter(F.col("metric") == "jobs").groupBy("run_id", "scenario", "year", "region").agg(
        F.sum("value").alias("jobs"))
    w = Window.partitionBy("run_id", "scenario", "year")
    out = jobs.withColumn("national", F.sum("jobs").over(w))
    out = out.withColumn("share", safe_div("jobs", "national"))
    return out.withColumn("rank", F.rank().over(w.orderBy(F.col("jobs").desc())).cast("int"))


def scenario_spread(annual: DataFrame, low: str = "low", high: str = "high") -> DataFrame:
    keys = ("run_id", "tech", "region", "phase", "metric", "effect", "year")
    s = F.col("scenario")
    g = annual.filter(s.isin(low, high)).groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(s == low, F.col("value"))), F.lit(0.0)).alias("low"),
        F.coalesce(F.sum(F.when(s == high, F.col("value"))), F.lit(0.0)).alias("high"),
    )
    return g.withColumn("diff", F.col("high") - F.col("low"))


def rollup_impacts(annual: DataFrame) -> DataFrame:
    """Regional and national totals in one aggregation over two grouping sets.

    Regional sums are combined first; the national rows add those up.
    """
    regional = annual.groupBy("run_id", "scenario", "region", "metric", "effect", "year").agg(
        F.sum("value").alias("value"))
    keys = ["run_id", "scenario", "metric", "effect", "year"]
    rolled = regional.groupingSets([[*keys, "region"], keys], *keys, "region").agg(
        F.sum("value").alias("value"), F.grouping_id().alias("_gid"))
    return rolled.select(
        "run_id", "scenario", (F.col("_gid") == 1).alias("is_total"), "region", "metric", "effect", "year", "value"
    )


def run_impact_totals(annual: DataFrame) -> DataFrame:
    return annual.groupBy("run_id", "scenario", "tech", "phase", "metric", "effect").agg(
        F.sum("value").alias("total"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("region").cast("bigint").alias("regions"),
    )


def phase_split(annual: DataFrame) -> DataFrame:
    """Job-years of each run, technology and region split into construction
    and operation, with each phase's share of the total.

    One aggregation with conditional sums, combined map-side before the
    shuffle on (run_id, scenario, tech, region), so a run holding most rows
    still sends one partial row per group and task.
    """
    phase = F.col("phase")
    jobs = annual.filter(F.col("metric") == "jobs")
    g = jobs.groupBy("run_id", "scenario", "tech", "region").agg(
        F.coalesce(F.sum(F.when(phase == "construction", F.col("value"))), F.lit(0.0)).alias("construction_job_years"),
        F.coalesce(F.sum(F.when(phase == "operation", F.col("value"))), F.lit(0.0)).alias("operation_job_years"),
        F.sum("value").alias("job_years"),
    )
    return g.select(
        "run_id", "scenario", "tech", "region", "construction_job_years", "operation_job_years", "job_years",
        safe_div("construction_job_years", "job_years").alias("construction_share"),
        safe_div("operation_job_years", "job_years").alias("operation_share"),
    )


def peak_construction_year(annual: DataFrame) -> DataFrame:
    rows = annual.filter((F.col("phase") == "construction") & (F.col("metric") == "jobs")
                         & (F.col("effect") == "direct"))
    # max of (value, -year) picks the largest value, ties to the earliest year.
    peak = F.max(F.struct(F.col("value").alias("v"), (-F.col("year")).alias("ny")))
    g = rows.groupBy("run_id", "scenario", "tech", "region").agg(
        peak.alias("_p"), F.sum("value").alias("total_jobs"), F.count(F.lit(1)).cast("bigint").alias("years"))
    return g.select("run_id", "scenario", "tech", "region", (-F.col("_p.ny")).cast("int").alias("peak_year"),
                    F.col("_p.v").alias("peak_jobs"), "total_jobs", "years")


def top_regions_by_jobs(annual: DataFrame, k: int = 5) -> DataFrame:
    jobs = annual.filter(F.col("metric") == "jobs").groupBy("run_id", "scenario", "region").agg(
        F.sum("value").alias("job_years"))
    w = Window.partitionBy("run_id", "scenario").orderBy(F.col("job_years").desc(), F.col("region").asc())
    ranked = jobs.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("run_id", "scenario", "rank", "region", "job_years")


def construction_jobs_per_mw(inputs: DataFrame, annual: DataFrame) -> DataFrame:
    built = inputs.groupBy("run_id", "scenario", "tech").agg(F.sum("capacity_new").alias("mw_built"))
    jobs = annual.filter((F.col("phase") == "construction") & (F.col("metric") == "jobs")).groupBy(
        "run_id", "scenario", "tech").agg(F.sum("value").alias("_jobs"))
    out = built.join(jobs, ["run_id", "scenario", "tech"], "left")
    out = out.withColumn("job_years", F.coalesce("_jobs", F.lit(0.0)))
    return out.select("run_id", "scenario", "tech", "mw_built", "job_years",
                      safe_div("job_years", "mw_built").alias("jobs_per_mw"))


def cumulative_jobs(annual: DataFrame) -> DataFrame:
    jobs = annual.filter(F.col("metric") == "jobs").groupBy("run_id", "scenario", "region", "year").agg(
        F.sum("value").alias("jobs"))
    w = (Window.partitionBy("run_id", "scenario", "region").orderBy("year")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return jobs.withColumn("cumulative", F.sum("jobs").over(w))


def jobs_change(cumulative: DataFrame) -> DataFrame:
    """Change from the calendar year before (0 when that year has no row)."""
    w = Window.partitionBy("run_id", "scenario", "region").orderBy("year").rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("jobs").over(w), F.lit(0.0))
    out = cumulative.select("run_id", "scenario", "region", "year", "jobs").withColumn("prev_jobs", prev)
    out = out.withColumn("change", F.col("jobs") - F.col("prev_jobs"))
    return out.withColumn("pct", safe_div("change", "prev_jobs"))


def run_comparison(annual: DataFrame, run_a: str, run_b: str) -> DataFrame:
    keys = ("scenario", "tech", "region", "phase", "metric", "effect", "year")
    r = F.col("run_id")
    g = annual.filter(r.isin(run_a, run_b)).groupBy(*keys).agg(
        F.sum(F.when(r == run_a, F.col("value"))).alias("value_a"),
        F.sum(F.when(r == run_b, F.col("value"))).alias("value_b"),
    )
    return g.withColumn("diff", F.coalesce("value_b", F.lit(0.0)) - F.coalesce("value_a", F.lit(0.0)))


def generation_mix(inputs: DataFrame) -> DataFrame:
    rows = inputs.filter(F.col("generation").isNotNull()).select("run_id", "tech", "region", "year", "generation")
    w = Window.partitionBy("run_id", "region", "year")
    out = rows.withColumn("region_total", F.sum("generation").over(w))
    return out.withColumn("share", safe_div("generation", "region_total"))


def zone_capacity_leaders(scoped_current: DataFrame) -> DataFrame:
    """Largest zone of operating capacity per (run_id, tech, region, year).

    scoped_current holds current in-scope facts with tech, region and
    year_num. Zone sums are combined map-side; the leader is a max of
    (mw, reversed zone) so ties go to the smallest zone id.
    """
    cap = scoped_current.filter(F.lower("category") == "capacity_cumulative")
    zones = cap.groupBy("run_id", "tech", "region", F.col("year_num").alias("year"), "zone_id").agg(
        F.sum("value").alias("zone_mw")).filter(F.col("zone_mw").isNotNull())
    w_order = Window.partitionBy("run_id", "tech", "region", "year").orderBy(
        F.col("zone_mw").desc(), F.col("zone_id").asc())
    w_all = Window.partitionBy("run_id", "tech", "region", "year")
    ranked = zones.withColumns({
        "_rn": F.row_number().over(w_order),
        "region_mw": F.sum("zone_mw").over(w_all),
        "zones": F.count(F.lit(1)).over(w_all),
    })
    top = ranked.filter(F.col("_rn") == 1)
    return top.select("run_id", "tech", "region", "year", F.col("zone_id").alias("leader_zone"),
                      F.col("zone_mw").alias("leader_mw"), "region_mw", F.col("zones").cast("bigint"),
                      safe_div("zone_mw", "region_mw").alias("leader_share"))


def unit_cost_outliers(costs: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Robust z-scores: distance from the (tech, year) median in median deviations."""
    keys = ["tech", "year"]
    rows = costs.filter(F.col("cap_cost").isNotNull())
    dev = rows.join(exact_medians(rows, keys, "cap_cost"), keys).withColumn("_dev", F.abs(F.col("cap_cost") - F.col("median")))
    out = dev.join(exact_medians(dev, keys, "_dev", "mad"), keys).filter((F.col("mad") > 0) & (F.col("_dev") > threshold * F.col("mad")))
    return out.select("run_id", "tech", "region", "year", "cap_cost", "median", "mad",
                      ((F.col("cap_cost") - F.col("median")) / F.col("mad")).alias("score"))


def batch_impact_range(annual: DataFrame, bounds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lowest, median and highest yearly total over the runs of a batch, by region and metric.

    A run counts in every year between its bounds, with 0 where it has no impacts.
    Only keys for which some run of the batch has impacts are reported. Runs and keys
    of a batch meet year by year, so that a large batch spreads over its years. The
    totals are stored, since the impacts behind them would be computed for every use."""
    checkpoint_root(annual.sparkSession)
    keys = ["batch_path", "scenario", "region", "metric", "year"]
    runs = bounds.join(catalog.select("run_id", "batch_path"), "run_id").select(
        "batch_path", "run_id", F.explode(F.sequence("first_year", "last_year")).alias("year"))
    totals = (annual.groupBy("run_id", "scenario", "region", "metric", "year").agg(F.sum("value").alias("total"))
              .join(catalog.select("run_id", "batch_path"), "run_id").select("run_id", *keys, "total").checkpoint())
    zeros = totals.select(*keys).distinct().join(runs, ["batch_path", "year"]).select("run_id", *keys, F.lit(0.0).alias("total"))
    every = totals.unionByName(zeros).groupBy("run_id", *keys).agg(F.sum("total").alias("total")).checkpoint()
    ends = every.groupBy(*keys).agg(
        F.count("*").alias("runs"), F.min(F.struct("total", "run_id")).alias("low"), F.min(F.struct(-F.col("total"), "run_id")).alias("high"))
    return ends.join(exact_medians(every, keys, "total"), keys).select(
        *keys, "runs", F.col("low.total").alias("lowest"), "median", (-F.col("high.col1")).alias("highest"),
        F.col("low.run_id").alias("lowest_run"), F.col("high.run_id").alias("highest_run"))


def approx_quantiles(values: DataFrame, keys, column: str, qs, names, accuracy: int = 10000,
                     extra=None) -> DataFrame:
    """Exact counts and approximate percentiles (Greenwald-Khanna sketches,
    merged map-side) per group.

    extra maps output names to further aggregate columns computed in the same
    pass, placed between n and the percentiles.
    """
    extra = extra or {}
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n")]
    aggs += [c.alias(n) for n, c in extra.items()]
    p = F.percentile_approx(column, list(qs), accuracy)
    aggs.append(p.alias("_p"))
    g = values.groupBy(*keys).agg(*aggs)
    return g.select(*keys, "n", *extra, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def closure_job_losses(inputs: DataFrame, solve: DataFrame, bounds: DataFrame, least_mw: float = 0.0005) -> DataFrame:
    """Capacity that each region retires between solve years, and the operating jobs that go with it.

    What was there at t-2 and was built at t, less what is there at t, has closed, but
    never more than was there at t-2. A row that a run no longer reports counts as
    capacity 0. Losses of least_mw or less are rounding. jobs_lost is the closed part
    of the jobs of t-2, null where these were not evaluated; new plants don't offset it.

    Closures and jobs meet in one aggregation, so the impacts are not joined.
    """
    series = ["run_id", "scenario", "tech", "region"]
    in_time = Window.partitionBy(*series).orderBy("year")
    follows = F.lead("year").over(in_time) == F.col("year") + 2

    def at_next(column: str) -> F.Column:
        return F.coalesce(F.when(follows, F.lead(column).over(in_time)), F.lit(0.0))

    before = F.coalesce("capacity_cumulative", F.lit(0.0))
    retired = F.least(before, before + at_next("capacity_new") - at_next("capacity_cumulative"))
    closures = (
        inputs.select(*series, "year", before.alias("before"), retired.alias("retired_mw"))
        .filter(F.col("retired_mw") > least_mw)
        .join(bounds.select("run_id", "last_year"), "run_id").filter(F.col("year") < F.col("last_year"))
        .select(*series, "year", "retired_mw", (F.col("retired_mw") / F.col("before")).alias("part"), F.lit(None).cast("double").alias("jobs"))
    )
    none = F.lit(None).cast("double")
    jobs = solve.filter("phase = 'operation' and metric = 'jobs'").select(
        *series, "year", none.alias("retired_mw"), none.alias("part"), F.col("value").alias("jobs"))
    met = closures.unionByName(jobs).groupBy(*series, "year").agg(
        F.max("retired_mw").alias("retired_mw"), F.max("part").alias("part"), F.sum("jobs").alias("jobs"))
    return met.filter(F.col("retired_mw").isNotNull()).select(
        *series, (F.col("year") + 2).alias("year"), "retired_mw", (F.col("part") * F.col("jobs")).alias("jobs_lost"))


def newest_cases(totals: DataFrame, run_scenarios: DataFrame, run_catalog: DataFrame) -> DataFrame:
    """The run that each case of a family stands for: the newest catalogued one with results."""
    usable = totals.select("run_id").distinct()
    newest = F.max(F.struct("created_at", "run_id")).getField("run_id")
    return (run_scenarios.join(run_catalog.select("run_id", "created_at"), "run_id").join(usable, "run_id", "left_semi")
            .groupBy("family", "case_name").agg(newest.alias("run_id")))


def policy_effects(totals: DataFrame, cases: DataFrame, bounds: DataFrame, reference: str = "reference",
                   broadcast_cases: bool = False) -> DataFrame:
    """What each case changes against the reference case of its family.

    totals holds one value per run, scenario, region, metric and year; cases names the
    run of every case (newest_cases). Only years that both runs cover are compared; a
    run without a total counts as 0. broadcast_cases, for callers that checked the
    number of runs, keeps the totals in place.
    """
    span = bounds.select("run_id", "first_year", "last_year")
    runs = cases.join(span, "run_id")
    base = runs.filter(F.col("case_name") == reference).select(
        "family", F.col("run_id").alias("reference_run_id"), F.col("first_year").alias("_first"), F.col("last_year").alias("_last"))
    pairs = runs.filter(F.col("case_name") != reference).join(base, "family").select(
        "family", "case_name", "run_id", "reference_run_id",
        F.greatest("first_year", "_first").alias("first_year"), F.least("last_year", "_last").alias("last_year"))
    # Each pair takes part once with either run, and both sides are summed together.
    sides = pairs.select("*", F.explode(F.array(F.struct(F.col("run_id").alias("of"), F.lit(True).alias("changed")),
                                                F.struct(F.col("reference_run_id").alias("of"), F.lit(False).alias("changed")))).alias("_side"))
    sides = sides.select(*pairs.columns, "_side.*")
    rows = totals.withColumnRenamed("run_id", "of").join(F.broadcast(sides) if broadcast_cases else sides, "of").filter(
        F.col("year").between(F.col("first_year"), F.col("last_year")))
    keys = ["family", "case_name", "scenario", "region", "metric", "year", "run_id", "reference_run_id"]

    def side(changed: bool) -> F.Column:
        return F.sum(F.when(F.col("changed") == changed, F.col("value")).otherwise(0.0))

    return rows.groupBy(*keys).agg(side(True).alias("value"), side(False).alias("reference_value")).withColumn(
        "change", F.col("value") - F.col("reference_value"))
