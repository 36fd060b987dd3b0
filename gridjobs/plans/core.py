"""The composed impact job: facts of a batch of runs to yearly regional impacts.

``ImpactBatch`` builds every stage lazily from one folder of tables, so the
named jobs share one definition of each stage and Spark sees one plan per
result. Stages are DataFrames; nothing runs until a result is used.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..errors import ConfigurationError, RejectedRunsError
from ..operators.facts import current_facts
from ..operators.metrics import METRIC_COLUMNS, tech_parameters, with_unit_metrics
from ..operators.model import evaluate_phases, impact_coefficients, yearly_impacts
from ..operators.parameters import bind_variables, invalid_model_rows
from ..operators.validation import missing_wages
from ..operators.prepare import PreparedBatch, prepare_batch, refusals
from ..operators.timeline import year_bounds
from ..options import CATEGORIES, ImpactOptions
from ..schemas import SERIES_KEY
from ..session import checkpoint_root
from ..sources.notices import report_rows
from ..sources.tables import ConfigTables, load_config, read_raw_facts

# Options that change the prepared inputs; others reuse them.
_PREPARATION_OPTIONS = {"deflator", "first_year", "excluded_regions", "only_regions"}

SOLVE_COLUMNS = ("run_id", "scenario", "tech", "region", "year", "phase", "metric", "effect", "output", "value")
ANNUAL_COLUMNS = (*SERIES_KEY, "year", "value")


@dataclass
class ImpactBatch:
    """All stages of the impact job over the runs in one folder of tables."""

    spark: SparkSession
    folder: str
    opts: ImpactOptions = field(default_factory=ImpactOptions)
    raw_facts: DataFrame | None = None
    # Whether the regional sums are stored in the checkpoint folder once, so
    # that every later stage reads them rather than the facts.
    materialise: bool = True
    # A configuration from elsewhere, such as load_text_config; by default the folder's.
    config: ConfigTables | None = None
    # Prepared rows that are equal in these columns share a task, and so do their impacts.
    together: tuple[str, ...] = ("run_id", "tech", "region")

    @cached_property
    def raw(self) -> DataFrame:
        return self.raw_facts if self.raw_facts is not None else read_raw_facts(self.spark, self.folder)

    @cached_property
    def cfg(self) -> ConfigTables:
        return self.config or load_config(self.spark, self.folder)

    @cached_property
    def current(self) -> DataFrame:
        """Current facts of every run: the latest delivery of each raw key."""
        return current_facts(self.raw)

    @cached_property
    def prepared(self) -> PreparedBatch:
        return prepare_batch(self.raw, self.cfg, self.opts, cut=self.stored if self.materialise else None, together=self.together)

    @cached_property
    def refusals(self) -> DataFrame:
        """The refused runs, for jobs that do not prepare inputs anyway; same rows as
        prepared.rejected."""
        return refusals(self.raw, self.cfg, self.opts)

    def accepted(self, df: DataFrame) -> DataFrame:
        """Rows of df whose run is not refused."""
        return df.join(self.refusals.select("run_id"), "run_id", "left_anti")

    def stored(self, df: DataFrame) -> DataFrame:
        """Stores df in the session's checkpoint folder and cuts its lineage."""
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    @property
    def inputs(self) -> DataFrame:
        """Prepared inputs with one copy per scenario."""
        return self.prepared.expanded(self.opts.scenarios)

    @cached_property
    def tech_params(self) -> DataFrame:
        return tech_parameters(self.cfg, self.opts.adjust_om)

    @cached_property
    def metrics(self) -> DataFrame:
        """Unit metrics per prepared row (scenario-independent)."""
        return with_unit_metrics(self.prepared.inputs, self.tech_params)

    def unit_metrics(self) -> DataFrame:
        return self.metrics.select("run_id", "tech", "region", "year", *METRIC_COLUMNS)

    @cached_property
    def bounds(self) -> DataFrame:
        return year_bounds(self.prepared.inputs)

    @cached_property
    def evaluated(self) -> DataFrame:
        """Raw and scaled impacts per row, valid phase, scenario and output."""
        self.require_wages()
        return evaluate_phases(self.metrics, impact_coefficients(self.cfg, self.opts))

    def require_wages(self) -> None:
        """Fails when a region in use lacks a wage, which would leave its impacts out."""
        missing = missing_wages(self.prepared.inputs, self.cfg).collect()
        if missing:
            raise ConfigurationError("regions in use without wages: " + ", ".join(f"{r.tech} {r.region} {r.param}" for r in missing))

    def solve_year_impacts(self) -> DataFrame:
        return self.evaluated.select(*SOLVE_COLUMNS)

    def annual_impacts(self, by_run: bool = False) -> DataFrame:
        """Yearly impacts; with by_run each run's lie in few tasks, as stores keep them."""
        self.require_wages()
        return yearly_impacts(self.metrics, impact_coefficients(self.cfg, self.opts), self.bounds, self.bounds_fit, by_run).select(*ANNUAL_COLUMNS)

    @property
    def bounds_fit(self) -> bool:
        """Whether the per-run year bounds are few enough to broadcast, as
        counted on the stored sums."""
        return self.prepared.runs_fit

    def report_refused(self) -> None:
        """Lists the refused runs with their reasons in a table named in the log."""
        report_rows(self.prepared.rejected, "runs refused", by="reason")

    def report(self) -> None:
        """Reports the refused runs and the rows whose phase cannot be evaluated."""
        self.report_refused()
        report_rows(invalid_model_rows(bind_variables(self.metrics)), "prepared rows cannot be evaluated, a variable is null", by="phase")

    def with_options(self, **changes) -> "ImpactBatch":
        """The same tables under other options; facts and config are shared."""
        other = ImpactBatch(self.spark, self.folder, self.opts.but(**changes), self.raw_facts, self.materialise, together=self.together)
        other.__dict__["raw"] = self.raw
        other.__dict__["cfg"] = self.cfg
        if not set(changes) & _PREPARATION_OPTIONS:
            other.__dict__["prepared"] = self.prepared
        return other


def batch(spark: SparkSession, folder: str, **options) -> ImpactBatch:
    return ImpactBatch(spark, folder, ImpactOptions(**options))


__all__ = ["ImpactBatch", "batch", "CATEGORIES", "F", "ConfigurationError", "RejectedRunsError"]
