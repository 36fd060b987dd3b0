"""Job options and the fixed vocabulary of the impact model."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Ratio of base-year to reporting-year dollars; cost facts are divided by it.
DEFLATOR = 0.796636801524834

# The eight fact categories, in the column order of prepared inputs.
CATEGORIES = (
    "capacity_new",
    "cost_capital",
    "capacity_cumulative",
    "cost_om",
    "generation",
    "fuel_use",
    "cost_fuel",
    "cost_var_om",
)

# Categories that hold money and are rebased.
COST_CATEGORIES = ("cost_capital", "cost_om", "cost_fuel", "cost_var_om")

# Output vocabulary: an output is named phase_metric_effect.
PHASES = ("construction", "operation")
METRICS = ("jobs", "earnings", "output", "value_add")
EFFECTS = ("direct", "indirect", "induced")
OUTPUTS = tuple(f"{p}_{m}_{e}" for p in PHASES for m in METRICS for e in EFFECTS)

# Unit variables an impact model may declare, per phase.
UNIT_VARIABLES = ("cap_cost", "om_cost", "var_om_cost", "fuel_cost", "heat_rate", "capacity_factor")

# Spending bases of the coefficient model, the phase they belong to and the
# unit variables each one needs.
BASIS_PHASE = {
    "capital": "construction",
    "fixed_om": "operation",
    "variable_om": "operation",
    "fuel": "operation",
    "transfers": "operation",
}
BASIS_VARIABLES = {
    "capital": ("cap_cost",),
    "fixed_om": ("om_cost",),
    "variable_om": ("var_om_cost", "capacity_factor"),
    "fuel": ("fuel_cost", "heat_rate", "capacity_factor"),
    "transfers": (),
}

REGION_MODES = ("regional", "regional_wages", "national")

HOURS_PER_YEAR = 8760


def _unique(names) -> tuple[str, ...]:
    seen: list[str] = []
    for n in names:
        if n not in seen:
            seen.append(n)
    return tuple(seen)


@dataclass(frozen=True)
class ImpactOptions:
    """Settings of one impact job.

    scenarios: local-content scenarios, names of the share columns.
    deflator: divisor that turns base-year cost dollars into reporting-year dollars.
    first_year: first solve year kept.
    excluded_regions: out-of-scope regions dropped before summing.
    only_regions: optional subset of regions for smoke runs.
    region_mode: 'regional', 'regional_wages' or 'national' (geography of model and wages).
    national_region: name of the national region in multipliers and wages.
    adjust_om: whether yearly O&M payments are subtracted from fixed O&M.
    """

    scenarios: tuple[str, ...] = ("high",)
    deflator: float = DEFLATOR
    first_year: int = 2016
    excluded_regions: tuple[str, ...] = ("ABROAD",)
    only_regions: tuple[str, ...] | None = None
    region_mode: str = "regional_wages"
    national_region: str = "NATIONAL"
    adjust_om: bool = True

    def __post_init__(self):
        object.__setattr__(self, "scenarios", _unique(self.scenarios))
        object.__setattr__(self, "excluded_regions", tuple(self.excluded_regions))
        if self.only_regions is not None:
            object.__setattr__(self, "only_regions", tuple(self.only_regions))
        if self.region_mode not in REGION_MODES:
            raise ValueError(f"unknown region mode {self.region_mode!r}; use one of {REGION_MODES}")
        if not self.scenarios:
            raise ValueError("at least one scenario is needed")

    def but(self, **changes) -> "ImpactOptions":
        return replace(self, **changes)
