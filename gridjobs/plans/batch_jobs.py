"""Named jobs over one folder of tables: facts, preparation, unit metrics,
parameters, the impact model and the time rules.

Each job takes (spark, folder) and returns a lazy DataFrame with the
default options unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import facts as fx
from ..operators import metrics as mx
from ..operators import model as md
from ..operators import parameters as pm
from ..operators import prepare as pr
from ..operators import reshape as rs
from ..operators import timeline as tl
from ..operators.validation import validate_configuration as _validate
from ..options import CATEGORIES, ImpactOptions
from ..schemas import AUDIT, PREPARED_INPUTS, RAW_FACTS, RAW_KEY
from ..session import work_dir
from ..sources import sinks
from .core import ImpactBatch

FACT_COLUMNS = (*RAW_KEY, "value")


def _b(spark: SparkSession, folder: str, **options) -> ImpactBatch:
    return ImpactBatch(spark, folder, ImpactOptions(**options))


# Facts ---------------------------------------------------------------------

def ingest_run_facts(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Current facts: the latest delivery of each raw key, NaN as null.

    They are stored as a table partitioned by run and read back; loading runs
    again replaces theirs and leaves the others. The default is a fresh folder
    under the session's checkpoint folder."""
    path = path or work_dir(spark, "current_facts")
    sinks.replace_runs(_b(spark, folder).current.select(*FACT_COLUMNS, "loaded_at"), path)
    return sinks.read_runs(spark, path, RAW_FACTS)


def parse_year(spark: SparkSession, folder: str) -> DataFrame:
    return fx.parse_year(_b(spark, folder).current).select(*FACT_COLUMNS, "year_num")


def lowercase_keys(spark: SparkSession, folder: str) -> DataFrame:
    return fx.lowercase_keys(_b(spark, folder).current).select(*FACT_COLUMNS, "loaded_at")


def map_technologies(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return pr.map_technologies(b.current, b.cfg.tech_map)


def rebase_currency(spark: SparkSession, folder: str) -> DataFrame:
    return fx.rebase_currency(_b(spark, folder).current).select(*FACT_COLUMNS)


def map_regions(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return pr.map_regions(b.current.withColumn("value", F.col("value")), b.cfg.zone_regions).select(
        *FACT_COLUMNS, "region")


def exclude_regions(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return pr.exclude_regions(pr.map_regions(b.current, b.cfg.zone_regions), b.opts.excluded_regions).select(
        *FACT_COLUMNS, "region")


def from_year(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return pr.from_year(b.current, b.opts.first_year).select(*FACT_COLUMNS)


def keep_technologies(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return pr.keep_technologies(b.current, b.cfg.tech_map, b.cfg.tech_specs)


def unmapped_zone_facts(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return pr.unmapped_zone_facts(b.current, b.cfg.tech_map, b.cfg.zone_regions)


def rejected_runs(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).refusals


def fact_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return fx.fact_quality_profile(b.raw, b.cfg.tech_map, b.cfg.zone_regions, b.opts.first_year)


def fact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value each fact has had and when it applied."""
    return fx.fact_history(_b(spark, folder).raw)


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    return fx.approx_distinct_keys(_b(spark, folder).raw)


# Preparation ---------------------------------------------------------------

def prepare_inputs(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Prepared inputs of accepted runs, scenario 'high', stored as a table
    partitioned by run and read back. Refused runs are reported in the log."""
    path = path or work_dir(spark, "inputs")
    b = _b(spark, folder)
    b.report_refused()
    sinks.replace_runs(b.inputs, path)
    return sinks.read_runs(spark, path, PREPARED_INPUTS)


def expand_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder, scenarios=("low", "high")).inputs


def only_regions(spark: SparkSession, folder: str, regions=("ALVERA",)) -> DataFrame:
    return pr.only_regions(_b(spark, folder).inputs, regions)


def sum_to_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Long regional sums of accepted runs, not rebased."""
    b = _b(spark, folder)
    long = pr.regional_sums_long(pr.scoped_current_facts(b.raw, b.cfg, b.opts))
    return b.accepted(long)


def _rebased_long(spark, folder) -> DataFrame:
    b = _b(spark, folder)
    long = sum_to_regions(spark, folder)
    return fx.rebase_currency(long, b.opts.deflator).select(*long.columns)


def pivot_categories(spark: SparkSession, folder: str) -> DataFrame:
    return pr.pivot_categories(_rebased_long(spark, folder))


def drop_empty_values(spark: SparkSession, folder: str) -> DataFrame:
    return rs.drop_empty_values(_rebased_long(spark, folder))


def unpivot_categories(spark: SparkSession, folder: str) -> DataFrame:
    return rs.unpivot_categories(_b(spark, folder).inputs)


def year_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).bounds


def year_grid(spark: SparkSession, folder: str) -> DataFrame:
    return tl.year_grid(_b(spark, folder).bounds)


def _capacity_series(b: ImpactBatch, column: str) -> DataFrame:
    return b.prepared.inputs.select("run_id", "tech", "region", "year", F.col(column).alias("value"))


SERIES = ("run_id", "tech", "region")


def zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return tl.zero_fill(_capacity_series(b, "capacity_cumulative"), SERIES, b.bounds)


def spread_construction(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return tl.spread_construction(_capacity_series(b, "capacity_new"), SERIES, b.bounds)


def interpolate_operation(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return tl.interpolate_operation(_capacity_series(b, "capacity_cumulative"), SERIES, b.bounds)


def annualise_series(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    values = mx.active_phases(b.prepared.inputs).select(
        "run_id", "tech", "region", "phase", "year", F.col("capacity").alias("value")
    ).filter(F.col("value").isNotNull())
    return tl.annualise(values, (*SERIES, "phase"), b.bounds, broadcast_bounds=b.bounds_fit)


def pivot_years(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return rs.pivot_years(_capacity_series(b, "capacity_cumulative"), SERIES, rs.year_columns())


def unpivot_years(spark: SparkSession, folder: str) -> DataFrame:
    return rs.unpivot_years(pivot_years(spark, folder), SERIES)


# Unit metrics ----------------------------------------------------------------

def unit_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).unit_metrics()


def _metric(spark, folder, name: str, active: str) -> DataFrame:
    m = _b(spark, folder).metrics
    return m.filter(F.col(active).isNotNull()).select("run_id", "tech", "region", "year", name)


def unit_capital_cost(spark: SparkSession, folder: str) -> DataFrame:
    return _metric(spark, folder, "cap_cost", "capacity_new")


def unit_fixed_om(spark: SparkSession, folder: str) -> DataFrame:
    return _metric(spark, folder, "om_cost", "capacity_cumulative")


def capacity_weighted_unit_costs(spark: SparkSession, folder: str) -> DataFrame:
    return mx.capacity_weighted_unit_costs(_b(spark, folder).metrics)


def unit_variable_om(spark: SparkSession, folder: str) -> DataFrame:
    return _metric(spark, folder, "var_om_cost", "capacity_cumulative")


def unit_fuel_cost(spark: SparkSession, folder: str) -> DataFrame:
    return _metric(spark, folder, "fuel_cost", "capacity_cumulative")


def heat_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _metric(spark, folder, "heat_rate", "capacity_cumulative")


def capacity_factor(spark: SparkSession, folder: str) -> DataFrame:
    return _metric(spark, folder, "capacity_factor", "capacity_cumulative")


def project_equivalents(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return mx.project_equivalents(b.prepared.inputs, b.cfg.tech_specs)


def om_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return mx.om_adjustment(b.cfg.model_constants, b.cfg.tech_specs, b.opts.adjust_om)


def active_phases(spark: SparkSession, folder: str) -> DataFrame:
    return mx.active_phases(_b(spark, folder).inputs)


def attach_tech_specs(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return mx.attach_tech_specs(b.inputs, b.cfg.tech_specs)


def output_catalog(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return md.output_catalog(b.cfg.tech_outputs, b.cfg.tech_specs)


# Parameters ------------------------------------------------------------------

def typed_parameters(spark: SparkSession, folder: str) -> DataFrame:
    return pm.typed_parameters(_b(spark, folder).cfg.model_constants)


def local_share_values(spark: SparkSession, folder: str) -> DataFrame:
    return md.local_share_values(_b(spark, folder).cfg.local_shares, ("low", "high"))


def apply_region_mode(spark: SparkSession, folder: str, mode: str = "regional_wages") -> DataFrame:
    b = _b(spark, folder)
    return pm.apply_region_mode(b.inputs, mode, b.opts.national_region).select(
        "run_id", "scenario", "tech", "region", "year", "model_region", "value_region")


def attach_regional_values(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return pm.attach_regional_values(b.inputs, b.cfg.regional_values, b.opts.region_mode, b.opts.national_region)


def bind_variables(spark: SparkSession, folder: str) -> DataFrame:
    return pm.bind_variables(_b(spark, folder).metrics)


def invalid_model_rows(spark: SparkSession, folder: str) -> DataFrame:
    return pm.invalid_model_rows(bind_variables(spark, folder))


def resolve_parameters(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return pm.resolve_parameters(b.metrics, b.cfg, b.opts)


def regions_in_use(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return pm.regions_in_use(b.prepared.inputs, b.cfg)


def validate_configuration(spark: SparkSession, folder: str) -> DataFrame:
    return _validate(_b(spark, folder).cfg)


# Impact model ------------------------------------------------------------------

def evaluate_impacts(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).evaluated.select(
        "run_id", "scenario", "tech", "region", "year", "phase", "output", "raw_value")


def scale_impacts(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).evaluated.select(
        "run_id", "scenario", "tech", "region", "year", "output", "raw_value", "projects", "scale", "value")


def classify_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).evaluated.select(
        "run_id", "scenario", "tech", "region", "year", "phase", "output", "metric", "effect", "raw_value")


def solve_year_impacts(spark: SparkSession, folder: str) -> DataFrame:
    return _b(spark, folder).solve_year_impacts()


def align_outputs(spark: SparkSession, folder: str) -> DataFrame:
    b = _b(spark, folder)
    return rs.align_outputs(b.inputs, b.solve_year_impacts())


def unpivot_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return rs.unpivot_outputs(align_outputs(spark, folder))


def impact_audit(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Prepared rows beside their impacts, stored as headed text files, one
    folder per run, and read back."""
    path = path or work_dir(spark, "impact_audit")
    b = _b(spark, folder)
    sinks.write_runs_csv(rs.impact_audit(b.inputs, b.solve_year_impacts()), path)
    return sinks.read_runs_csv(spark, path, AUDIT)


def annual_impacts(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job with default options: yearly regional impacts of every
    accepted run. The configuration is validated first; refused runs and
    prepared rows that cannot be evaluated are reported in the log."""
    from ..operators.validation import assert_valid_configuration

    b = _b(spark, folder)
    assert_valid_configuration(b.cfg, b.opts)
    b.report()
    return b.annual_impacts()


__all__ = [n for n in dir() if not n.startswith("_")] + ["CATEGORIES"]


def wage_bill_model(batch):
    """Example user model over resolved parameters (a pandas function).

    Direct labour spending of the phase on one project is the unit cost times
    the project's kW times the local share of its labour item; direct jobs are
    that bill divided by a year of work at the regional wage. Earnings are the
    bill, in millions.
    """
    import pandas as pd

    # a parameter that no row of the batch has is missing from its columns
    batch = batch.reindex(columns=batch.columns.union([
        "cap_cost", "om_cost", "installation_labour", "om_labour", "wage_construction", "wage_operation"]))
    building = batch["phase"] == "construction"

    def of_phase(construction, operation):
        return batch[construction].where(building, batch[operation]).astype("float64")

    bill = of_phase("cap_cost", "om_cost") * batch["project_size"] * 1000.0 * of_phase("installation_labour", "om_labour") / 1e6
    wage = of_phase("wage_construction", "wage_operation")
    jobs = (bill * 1e6 / (wage * 2080.0)).where(wage > 0)
    keys = batch[["run_id", "scenario", "tech", "region", "year", "phase"]]
    return pd.concat([keys.assign(output=batch["phase"] + f"_{metric}_direct", raw_value=raw)
                      for metric, raw in (("jobs", jobs), ("earnings", bill))], ignore_index=True)


def evaluate_custom_model(spark: SparkSession, folder: str, models=None) -> DataFrame:
    """Runs user-supplied vectorised models in place of the coefficient model.

    ``models`` maps a technology to its function; technologies without one give
    no rows. By default every technology uses ``wage_bill_model``. See
    ``operators.model.evaluate_custom_models`` for what a function is given.
    """
    b = _b(spark, folder)
    if models is None:
        models = {r.tech: wage_bill_model for r in b.cfg.tech_specs.select("tech").collect()}
    return md.evaluate_custom_models(pm.resolved_maps(b.metrics, b.cfg, b.opts), b.cfg.tech_specs, models)
