"""Preparation: long fact deliveries to one wide input row per
(run_id, scenario, tech, region, year).

The standalone operators mirror each step. ``prepare_batch`` fuses them into
one plan: technology and region are looked up through joins against the
configuration first (they depend only on the raw key, so scoping before the
choice of the current delivery keeps the same facts), the current delivery is
chosen per raw key, and the regional sums aggregate those.

One shuffle on run, technology, region and year serves both the choice of the
current delivery and the sums. A very large run, or a hot zone, still spreads
over many tasks by its years and technologies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import digits_to_int, isin_or_false, literal_array, nan_to_null
from ..options import CATEGORIES, COST_CATEGORIES, DEFLATOR, ImpactOptions
from ..schemas import RAW_KEY
from ..sources.tables import ConfigTables, small
from .facts import current_facts

GROUP = ("run_id", "tech", "region", "year")


def map_technologies(facts: DataFrame, tech_map: DataFrame) -> DataFrame:
    """Recodes lower(source_tech) to its family; unmapped labels drop silently."""
    m = small(tech_map.select(F.col("source_tech").alias("_src"), "tech"))
    return (
        facts.withColumn("_src", F.lower("source_tech"))
        .join(m, "_src", "inner")
        .select("run_id", "tech", "zone_id", "year", F.lower("category").alias("category"),
                nan_to_null("value").alias("value"))
    )


def keep_technologies(facts: DataFrame, tech_map: DataFrame, tech_specs: DataFrame) -> DataFrame:
    """Facts of technologies the impact model covers (nuclear and unmapped drop)."""
    modelled = tech_map.join(tech_specs.select("tech"), "tech", "left_semi")
    return map_technologies(facts, modelled)


def map_regions(facts: DataFrame, zone_regions: DataFrame) -> DataFrame:
    """Adds each fact's region by exact zone_id; facts without one are kept."""
    return facts.join(small(zone_regions.select("zone_id", "region")), "zone_id", "left")


def exclude_regions(facts_with_region: DataFrame, regions=("ABROAD",)) -> DataFrame:
    """Drops facts of the listed regions and facts with no region."""
    r = F.col("region")
    return facts_with_region.filter(r.isNotNull() & ~isin_or_false(r, regions))


def from_year(facts: DataFrame, first: int = 2016) -> DataFrame:
    """Keeps facts from year ``first`` on, with year as an integer."""
    y = digits_to_int("year")
    return facts.withColumn("year", y).filter(F.col("year") >= first)


def expand_scenarios(inputs: DataFrame, scenarios) -> DataFrame:
    """One labelled copy of every row per scenario (repeated names count once).

    A literal array exploded per row: no join, no shuffle.
    """
    names = list(dict.fromkeys(scenarios))
    rest = [c for c in inputs.columns if c != "run_id"]
    return inputs.select("run_id", F.explode(literal_array(names)).alias("scenario"), *rest)


def only_regions(inputs: DataFrame, regions) -> DataFrame:
    """Optional subset of regions, compared exactly; an empty list gives no rows."""
    return inputs.filter(isin_or_false("region", regions))


def pivot_categories(long: DataFrame, categories=CATEGORIES) -> DataFrame:
    """One column per category from (run_id, tech, region, year, category, value).

    A sum of a conditional per category: one aggregation, the column list is
    fixed even when a category never occurs.
    """
    cat = F.col("category")
    return long.groupBy(*GROUP).agg(
        *[F.sum(F.when(cat == c, F.col("value"))).alias(c) for c in categories]
    )


def rebase_columns(df: DataFrame, deflator: float = DEFLATOR, categories=COST_CATEGORIES) -> DataFrame:
    return df.withColumns({c: F.col(c) / F.lit(deflator) for c in categories})


def unmapped_zone_facts(facts: DataFrame, tech_map: DataFrame, zone_regions: DataFrame) -> DataFrame:
    """Facts of mapped technologies whose zone has no region (exact match).

    Any year and any mapped technology counts, nuclear and early years included.
    """
    m = small(tech_map.select(F.col("source_tech").alias("_src"), "tech"))
    return (
        facts.withColumn("_src", F.lower("source_tech"))
        .join(m, "_src", "inner")
        .join(small(zone_regions.select("zone_id")), "zone_id", "left_anti")
        .select(*RAW_KEY, nan_to_null("value").alias("value"), "tech")
    )


def grid_problems(run_years: DataFrame) -> DataFrame:
    """Runs whose distinct in-scope solve years are not first, first+2, ..., last.

    run_years has one row per (run_id, year). bad_years holds the off-grid
    years present and the missing grid years, ascending.
    """
    years = run_years.groupBy("run_id").agg(F.collect_set("year").alias("years")).where(F.size("years") > 0)
    return years.select("run_id", F.lit("year_grid").alias("reason"), _off_grid("years").alias("bad_years")).filter(F.size("bad_years") > 0)


def _off_grid(column: str) -> F.Column:
    """The years of an array that are off its two-year grid, and those that the grid lacks."""
    years = F.col(column)
    grid = F.sequence(F.array_min(years), F.array_max(years), F.lit(2))
    return F.array_sort(F.array_union(F.array_except(years, grid), F.array_except(grid, years)))


# Solve years share a 64-bit number, one bit each, in blocks of so many years.
YEARS_PER_BLOCK = 63


def refusals(raw: DataFrame, cfg: ConfigTables, opts: ImpactOptions) -> DataFrame:
    """One row per refused run and reason, from one pass over the keys of the facts.

    Every task combines its facts to one row per run and block of years (a bitmap of
    the years seen), so no fact is shuffled. Whether a key is there does not depend
    on which of its deliveries is current."""
    year = F.col("year_num")
    bit = F.when(F.col("_in_scope"), F.call_function("shiftleft", F.lit(1).cast("bigint"), (year % YEARS_PER_BLOCK).cast("int")))
    blocks = _keyed(raw, cfg, opts).groupBy("run_id", F.floor(year / YEARS_PER_BLOCK).cast("int").alias("block")).agg(
        F.bit_or(bit).alias("seen"), F.bool_or(F.col("region").isNull()).alias("unmapped"))
    seen = F.filter(F.sequence(F.lit(0), F.lit(YEARS_PER_BLOCK - 1)), lambda i: F.getbit(F.coalesce("seen", F.lit(0).cast("bigint")), i) == 1)
    runs = blocks.select("run_id", "unmapped", F.transform(seen, lambda i: i + F.col("block") * YEARS_PER_BLOCK).alias("years")).groupBy("run_id").agg(
        F.bool_or("unmapped").alias("unmapped"), F.flatten(F.collect_list("years")).alias("years"))
    # Both reasons come from the same row: two branches would each read the facts.
    bad = _off_grid("years")
    reasons = F.array(
        F.struct(F.lit("unmapped_zone").alias("reason"), F.when(F.col("unmapped"), F.array().cast("array<int>")).alias("bad_years")),
        F.struct(F.lit("year_grid").alias("reason"), F.when(F.size(bad) > 0, bad).alias("bad_years")))
    return runs.select("run_id", F.inline(reasons)).where("bad_years is not null")


def unmapped_zone_runs(unmapped: DataFrame) -> DataFrame:
    return unmapped.select("run_id").distinct().select(
        "run_id", F.lit("unmapped_zone").alias("reason"), F.array().cast("array<int>").alias("bad_years")
    )


@dataclass(frozen=True)
class PreparedBatch:
    """Prepared inputs of a batch of runs before scenario expansion.

    inputs: one row per (run_id, tech, region, year) of accepted runs, with the
        eight summed categories (costs rebased).
    sums: the same rows before the category filter and rebasing, kept for
        checks that look at every in-scope fact.
    rejected: one row per refused run and reason.
    unmapped: facts of mapped technologies whose zone has no region.
    refused: the run-id sets of each reason, kept apart so that dropping
        refused runs is one anti-join per reason rather than a join against
        their union.
    """

    inputs: DataFrame
    sums: DataFrame
    rejected: DataFrame
    unmapped: DataFrame
    refused: tuple[DataFrame, ...] = ()
    runs_fit: bool = False

    def without_rejected(self, df: DataFrame) -> DataFrame:
        """Rows of df whose run is not refused for any reason."""
        return drop_refused(df, self.refused, self.runs_fit)

    def expanded(self, scenarios) -> DataFrame:
        return expand_scenarios(self.inputs, scenarios).select(
            "run_id", "scenario", "tech", "region", "year", *CATEGORIES
        )


# Most runs whose per-run rows (refused ids, year bounds) are broadcast to
# every task; a few dozen bytes each.
PER_RUN_BROADCAST_ROWS = 500_000


def drop_refused(df: DataFrame, refused, broadcast: bool = False) -> DataFrame:
    """Anti-joins df with each set of refused run ids; broadcast only when the
    caller counted the runs."""
    for ids in refused:
        df = df.join(F.broadcast(ids) if broadcast else ids, "run_id", "left_anti")
    return df


def scoped_current_facts(raw: DataFrame, cfg: ConfigTables, opts: ImpactOptions) -> DataFrame:
    """Current facts of modelled technologies in in-scope regions and years.

    The scope depends only on the raw key, so filtering before choosing the
    current delivery gives the same rows as filtering after it.
    """
    techs = small(cfg.modelled_tech_map.select(F.col("source_tech").alias("_src"), "tech"))
    zones = small(cfg.zone_regions.select("zone_id", "region"))
    region = F.col("region")
    scoped = (
        raw.withColumn("_src", F.lower("source_tech"))
        .join(techs, "_src", "inner")
        .join(zones, "zone_id", "inner")
        .withColumn("year_num", digits_to_int("year"))
        .filter(~isin_or_false(region, opts.excluded_regions) & (F.col("year_num") >= opts.first_year))
    )
    return current_facts(scoped, extra_keys=("tech", "region", "year_num"))


def regional_sums_long(scoped_current: DataFrame) -> DataFrame:
    """Sum of current values per (run_id, tech, region, year, category), nulls ignored."""
    return (
        scoped_current.withColumn("category", F.lower("category"))
        .groupBy("run_id", "tech", "region", F.col("year_num").alias("year"), "category")
        .agg(F.sum("value").alias("value"))
    )


def fact_groups(raw: DataFrame, cfg: ConfigTables, opts: ImpactOptions) -> DataFrame:
    """The single pass over the facts: current facts summed per (run_id,
    tech, region, year), for in-scope facts and for facts of mapped
    technologies whose zone has no region (those groups have a null region).

    Both kinds are chosen by the raw key alone, so they are filtered before
    the shuffle that picks the current delivery; out-of-scope facts with a
    region never leave the scan. That shuffle brings each group together, so
    the sums need none of their own.
    """
    keys = ("tech", "region", "year_num")
    cur = current_facts(_keyed(raw, cfg, opts), extra_keys=keys, together=("run_id", *keys))
    cat = F.lower("category")
    return cur.groupBy("run_id", "tech", "region", F.col("year_num").alias("year")).agg(
        *[F.sum(F.when(cat == c, F.col("value"))).alias(c) for c in CATEGORIES],
        F.count(F.when(cat.isin(list(CATEGORIES)), 1)).alias("_known"),
    )


def _keyed(raw: DataFrame, cfg: ConfigTables, opts: ImpactOptions) -> DataFrame:
    """In-scope facts, and facts of mapped technologies whose zone has no region."""
    modelled = cfg.tech_specs.select("tech", F.lit(True).alias("_modelled"))
    techs = small(
        cfg.tech_map.join(modelled, "tech", "left")
        .select(F.col("source_tech").alias("_src"), "tech", F.coalesce("_modelled", F.lit(False)).alias("_modelled"))
    )
    zones = small(cfg.zone_regions.select("zone_id", "region"))
    region = F.col("region")
    in_scope = (
        F.col("_modelled") & region.isNotNull() & ~isin_or_false(region, opts.excluded_regions)
        & (F.col("year_num") >= opts.first_year)
    )
    return (
        raw.withColumn("_src", F.lower("source_tech"))
        .join(techs, "_src", "inner")
        .join(zones, "zone_id", "left")
        .withColumn("year_num", digits_to_int("year"))
        .withColumn("_in_scope", in_scope)
        .filter(F.col("_in_scope") | region.isNull())
    )


def spread_rows(inputs: DataFrame, together: Sequence[str] = GROUP[:3]) -> DataFrame:
    """Hash-partitions prepared rows, by default on (run_id, tech, region), into
    the session's shuffle partition count.

    Every later stage multiplies these rows (scenarios, phases, outputs and
    the years a value is spread over) with narrow operations, so partitions
    sized for the small prepared rows would turn into very large tasks. A
    fixed count spreads that work, and a large run still spreads over its
    technologies and regions. The yearly sums are grouped by keys that
    include these columns, so the multiplied rows are not shuffled again. Reports
    that sum over technologies keep these together, on (run_id, region).
    """
    n = int(inputs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return inputs.repartition(n, *together)


def prepare_batch(raw: DataFrame, cfg: ConfigTables, opts: ImpactOptions = ImpactOptions(),
                  cut: Callable[[DataFrame], DataFrame] | None = None, together: Sequence[str] = GROUP[:3]) -> PreparedBatch:
    """Facts of a batch of runs to prepared inputs, refusing rejected runs.

    The facts are scanned and shuffled once (``fact_groups``), to pick the
    current delivery and to sum. Run-level checks, the unmapped-zone check included, run on
    those small summed rows.

    cut, when given, materialises the summed rows (far smaller than the
    facts). Every later stage (the inputs, both checks, the year bounds) then
    reads them instead of scanning and shuffling the facts again, and one
    count of their runs decides whether per-run rows may be broadcast. Inputs that
    are equal in the columns of together share a partition.
    """
    groups = fact_groups(raw, cfg, opts)
    runs_fit = False
    if cut is not None:
        groups = cut(groups)
        runs_fit = groups.select("run_id").distinct().count() <= PER_RUN_BROADCAST_ROWS
    sums = groups.filter(F.col("region").isNotNull())
    by_zone = unmapped_zone_runs(groups.filter(F.col("region").isNull()))
    unmapped = unmapped_zone_facts(raw, cfg.tech_map, cfg.zone_regions)
    by_grid = grid_problems(sums.select("run_id", "year").distinct())
    rejected = by_zone.unionByName(by_grid)
    refused = (by_zone.select("run_id"), by_grid.select("run_id"))
    accepted = drop_refused(sums.filter(F.col("_known") > 0), refused, runs_fit)
    inputs = rebase_columns(accepted.select(*GROUP, *CATEGORIES), opts.deflator)
    if opts.only_regions is not None:
        inputs = only_regions(inputs, opts.only_regions)
    inputs = spread_rows(inputs, together)
    return PreparedBatch(inputs=inputs, sums=sums.drop("_known"), rejected=rejected, unmapped=unmapped,
                         refused=refused, runs_fit=runs_fit)
