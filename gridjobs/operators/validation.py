"""Checks of the configuration tables, run before any run is processed.

Every check works on configuration-sized tables. Where a check needs every
combination of a few small dimensions (regions by sectors, say), the
dimensions are gathered into one row of sets and exploded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..errors import ConfigurationError
from ..options import ImpactOptions
from ..schemas import VIOLATIONS
from ..sources.tables import ConfigTables


def _violation(df: DataFrame, rule: str, table: str, *parts: str) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                     F.concat_ws("|", *[F.col(p).cast("string") for p in parts]).alias("subject"))


def _duplicates(df: DataFrame, table: str, *key: str) -> DataFrame:
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return _violation(dup, "duplicate_key", table, *key)


def _product(**dims: DataFrame) -> DataFrame:
    """All combinations of a few configuration-sized single-column sets."""
    names = list(dims)
    parts = []
    for n, df in dims.items():
        parts.append(df.select(*[(F.col(df.columns[0]) if m == n else F.lit(None).cast("string")).alias(m)
                                 for m in names]))
    one_row = reduce(DataFrame.unionByName, parts).agg(*[F.collect_set(m).alias(m) for m in names])
    out = one_row
    for n in names:
        out = out.withColumn(n, F.explode(n))
    return out


def validate_configuration(cfg: ConfigTables, opts: ImpactOptions = ImpactOptions()) -> DataFrame:
    """One row per violation (rule, table_name, subject); empty when all hold."""
    nat = opts.national_region
    checks = [
        _duplicates(cfg.tech_map, "tech_map", "source_tech"),
        _duplicates(cfg.tech_specs, "tech_specs", "tech"),
        _duplicates(cfg.zone_regions, "zone_regions", "zone_id"),
        _duplicates(cfg.local_shares, "local_shares", "tech", "param"),
        _duplicates(cfg.tech_outputs, "tech_outputs", "tech", "output"),
        _violation(cfg.tech_specs.filter(F.col("project_size").isNull() | (F.col("project_size") <= 0)),
                   "bad_project_size", "tech_specs", "tech"),
    ]
    sums = cfg.cost_structure.groupBy("tech", "basis").agg(F.sum("cost_share").alias("s"))
    checks.append(_violation(sums.filter((F.col("s") < 0.999) | (F.col("s") > 1.001)),
                             "share_sum", "cost_structure", "tech", "basis"))
    missing_share = cfg.cost_structure.select("tech", "param").distinct().join(
        cfg.local_shares.select("tech", "param"), ["tech", "param"], "left_anti")
    checks.append(_violation(missing_share, "missing_share", "local_shares", "tech", "param"))

    regions = cfg.zone_regions.select("region").filter(~F.col("region").isin(list(opts.excluded_regions)))
    regions = regions.unionByName(cfg.zone_regions.sparkSession.range(1).select(F.lit(nat).alias("region")))
    sectors = cfg.cost_structure.select("sector")
    metric_effects = cfg.tech_outputs.select(F.concat_ws("|", "metric", "effect").alias("me"))
    needed = _product(region=regions, sector=sectors, me=metric_effects).select(
        "region", "sector", F.split("me", r"\|").getItem(0).alias("metric"),
        F.split("me", r"\|").getItem(1).alias("effect"))
    missing_mult = needed.join(cfg.impact_multipliers.select("region", "sector", "metric", "effect"),
                               ["region", "sector", "metric", "effect"], "left_anti")
    checks.append(_violation(missing_mult, "missing_multiplier", "impact_multipliers",
                             "region", "sector", "metric", "effect"))

    wage_params = (
        cfg.cost_structure.filter(F.col("wage_param").isNotNull())
        .join(cfg.tech_specs.select("tech"), "tech", "left_semi")
        .select(F.concat_ws("|", "tech", "wage_param").alias("tp"))
    )
    needed_wages = _product(region=regions, tp=wage_params).select(
        F.split("tp", r"\|").getItem(0).alias("tech"), "region",
        F.split("tp", r"\|").getItem(1).alias("param"))
    missing_wage = needed_wages.join(cfg.regional_values.select("tech", "region", "param"),
                                     ["tech", "region", "param"], "left_anti")
    checks.append(_violation(missing_wage, "missing_wage", "regional_values", "tech", "region", "param"))
    return reduce(DataFrame.unionByName, checks).distinct()


def missing_wages(inputs: DataFrame, cfg: ConfigTables) -> DataFrame:
    """(tech, region, param) of every wage that prepared rows need and the
    configuration lacks; at most one row per technology, region and wage."""
    wages = cfg.cost_structure.filter("wage_param is not null").select("tech", F.col("wage_param").alias("param")).distinct()
    return inputs.select("tech", "region").distinct().join(wages, "tech").join(
        cfg.regional_values.select("tech", "region", "param"), ["tech", "region", "param"], "left_anti")


def assert_valid_configuration(cfg: ConfigTables, opts: ImpactOptions = ImpactOptions()) -> None:
    """Raises with every violation when the configuration breaks a rule."""
    bad = validate_configuration(cfg, opts).collect()
    if bad:
        listed = "; ".join(f"{r.rule} {r.table_name} {r.subject}" for r in bad)
        raise ConfigurationError(f"configuration violations: {listed}")


__all__ = ["validate_configuration", "assert_valid_configuration", "missing_wages", "VIOLATIONS"]
