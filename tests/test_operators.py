"""Operators on small rows built here, including odd ones: ties, NaN, nulls,
mixed case, off-grid years and labels that only look like years. Each result
is checked against a plain-Python statement of the rule."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from gridjobs.functions.columns import digits_to_int, number_text, percent_share
from gridjobs.operators.facts import current_facts, lowercase_keys
from gridjobs.operators.metrics import capacity_weighted_unit_costs
from gridjobs.operators.prepare import expand_scenarios, grid_problems
from gridjobs.operators.reports import phase_split
from gridjobs.operators.timeline import annualise, interpolate_operation, spread_construction, year_grid, zero_fill
from gridjobs.schemas import RAW_FACTS
from gridjobs.sources.tables import rename_columns, scan_facts

T0 = dt.datetime(2026, 1, 1)


def _facts(spark, rows):
    return spark.createDataFrame(rows, RAW_FACTS)


def test_current_delivery_latest_then_greatest_value(spark):
    nan = float("nan")
    rows = [
        # latest delivery wins
        ("r1", "gas-cc", "zn001", "2020", "generation", 1.0, T0),
        ("r1", "gas-cc", "zn001", "2020", "generation", 5.0, T0 + dt.timedelta(days=3)),
        # same loaded_at: greatest value, NaN and null lowest
        ("r1", "gas-cc", "zn001", "2022", "generation", nan, T0),
        ("r1", "gas-cc", "zn001", "2022", "generation", -2.0, T0),
        ("r1", "gas-cc", "zn001", "2022", "generation", None, T0),
        # only missing values at the latest time: null, even with an older number
        ("r1", "gas-cc", "zn001", "2024", "generation", 7.0, T0),
        ("r1", "gas-cc", "zn001", "2024", "generation", nan, T0 + dt.timedelta(days=1)),
        # exact repeats count once
        ("r1", "wind-ons", "zn002", "2020", "capacity_new", 3.0, T0),
        ("r1", "wind-ons", "zn002", "2020", "capacity_new", 3.0, T0),
        # keys differing only in case stay apart
        ("r1", "GAS-CC", "zn001", "2020", "generation", 9.0, T0),
        # zero stays
        ("r2", "gas-cc", "zn001", "2020", "cost_om", 0.0, T0),
    ]
    got = {
        (r.run_id, r.source_tech, r.zone_id, r.year, r.category): (r.value, r.loaded_at)
        for r in current_facts(_facts(spark, rows)).collect()
    }
    assert len(got) == 6
    assert got[("r1", "gas-cc", "zn001", "2020", "generation")] == (5.0, T0 + dt.timedelta(days=3))
    assert got[("r1", "gas-cc", "zn001", "2022", "generation")] == (-2.0, T0)
    assert got[("r1", "gas-cc", "zn001", "2024", "generation")][0] is None
    assert got[("r1", "wind-ons", "zn002", "2020", "capacity_new")][0] == 3.0
    assert got[("r1", "GAS-CC", "zn001", "2020", "generation")][0] == 9.0
    assert got[("r2", "gas-cc", "zn001", "2020", "cost_om")][0] == 0.0


def test_current_delivery_does_not_depend_on_row_order(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        rows.append(("r", "upv", f"zn{i % 7:03d}", str(2016 + 2 * (i % 5)), "generation",
                     rng.choice([None, float("nan"), float(rng.randint(-3, 3))]),
                     T0 + dt.timedelta(hours=rng.randint(0, 3))))
    want = {}
    for r in rows:
        k = r[:5]
        v = None if r[5] is None or math.isnan(r[5]) else r[5]
        cand = (r[6], v is not None, v if v is not None else -math.inf)
        if k not in want or cand > want[k][0]:
            want[k] = (cand, v)
    for order in (rows, list(reversed(rows))):
        got = {tuple(r[:5]): r.value for r in current_facts(_facts(spark, order).repartition(5)).collect()}
        assert got == {k: v for k, (_, v) in want.items()}


def test_lowercase_keys_changes_only_case(spark):
    rows = [("R1", "Gas-CC ", "ZN042", " 2030", "Capacity_New", 1.0, T0)]
    r = lowercase_keys(_facts(spark, rows)).collect()[0]
    assert (r.run_id, r.source_tech, r.zone_id, r.year, r.category) == ("R1", "gas-cc ", "ZN042", " 2030", "capacity_new")


@pytest.mark.parametrize(
    "label,want",
    [("2030", 2030), ("02030", 2030), (" 2030", None), ("2030 ", None), ("2030.0", None), ("+2030", None),
     ("-2030", None), ("2e3", None), ("", None), ("٢٠٣٠", None), ("99999999999", None)],
)
def test_year_labels(spark, label, want):
    df = spark.createDataFrame([(label,)], "year string")
    assert df.select(digits_to_int("year").alias("y")).collect()[0].y == want


@pytest.mark.parametrize(
    "text,number,share",
    [("80%", 0.8, 0.8), (" 12.5% ", 0.125, None), ("7", 7.0, None), ("Y", None, None), ("N", None, None),
     ("words", None, None), ("-3%", -0.03, -0.03), (".5", 0.5, None)],
)
def test_text_cells(spark, text, number, share):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(number_text("t").alias("n"), percent_share("t").alias("s")).collect()[0]
    assert (r.n is None) == (number is None) and (r.n is None or math.isclose(r.n, number))
    assert (r.s is None) == (share is None) and (r.s is None or math.isclose(r.s, share))


def test_grid_problems(spark):
    run_years = spark.createDataFrame(
        [("ok", y) for y in (2016, 2018, 2020)]
        + [("hole", y) for y in (2016, 2018, 2022)]
        + [("odd", y) for y in (2016, 2017, 2018)]
        + [("single", 2030)],
        "run_id string, year int",
    )
    got = {r.run_id: list(r.bad_years) for r in grid_problems(run_years).collect()}
    assert got == {"hole": [2020], "odd": [2017]}


def test_expand_scenarios_counts_repeated_names_once(spark):
    df = spark.createDataFrame([("r", "wind", "A", 2016)], "run_id string, tech string, region string, year int")
    got = sorted(r.scenario for r in expand_scenarios(df, ["high", "low", "high"]).collect())
    assert got == ["high", "low"]


def _brute_annual(values, first, last):
    """Plain statement of the time rules on a dense grid."""
    out = {}
    for (key, phase), series in values.items():
        solve = {y: series.get(y, 0.0) for y in range(first, last + 1, 2)}
        for y in range(first, last + 1):
            if phase == "construction":
                v = solve[y] / 2 if y in solve else solve.get(y + 1, 0.0) / 2
            else:
                v = solve[y] if y in solve else (solve[y - 1] + solve[y + 1]) / 2
            if v != 0:
                out[(key, phase, y)] = v
    return out


def test_annualise_matches_dense_rules(spark):
    rng = random.Random(3)
    first, last = 2016, 2030
    values = {}
    rows = []
    for key in ("a", "b", "c"):
        for phase in ("construction", "operation"):
            series = {}
            for y in range(first, last + 1, 2):
                if rng.random() < 0.7:
                    series[y] = float(rng.choice([0, -1, 2, 5, 10]))
                    rows.append(("r", key, phase, y, series[y]))
            values[(key, phase)] = series
    df = spark.createDataFrame(rows, "run_id string, region string, phase string, year int, value double")
    bounds = spark.createDataFrame([("r", first, last)], "run_id string, first_year int, last_year int")
    got = {(r.region, r.phase, r.year): r.value for r in annualise(df, ("run_id", "region", "phase"), bounds).collect()}
    want = _brute_annual(values, first, last)
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k], want[k], abs_tol=1e-12)


def test_window_rules_agree_with_annualise(spark):
    rows = [("r", "a", 2016, 4.0), ("r", "a", 2020, 2.0), ("r", "b", 2018, 6.0)]
    df = spark.createDataFrame(rows, "run_id string, region string, year int, value double")
    bounds = spark.createDataFrame([("r", 2016, 2020, 3)], "run_id string, first_year int, last_year int, solve_years int")
    keys = ("run_id", "region")
    filled = {(r.region, r.year): r.value for r in zero_fill(df, keys, bounds).collect()}
    assert filled == {("a", 2016): 4.0, ("a", 2018): 0.0, ("a", 2020): 2.0,
                      ("b", 2016): 0.0, ("b", 2018): 6.0, ("b", 2020): 0.0}
    grid = {(r.year, r.is_solve) for r in year_grid(bounds).collect()}
    assert grid == {(2016, True), (2017, False), (2018, True), (2019, False), (2020, True)}
    spread = {(r.region, r.year): r.value for r in spread_construction(df, keys, bounds).collect()}
    op = {(r.region, r.year): r.value for r in interpolate_operation(df, keys, bounds).collect()}
    both = df.withColumn("phase", F.lit("construction")).unionByName(df.withColumn("phase", F.lit("operation")))
    fused = {(r.region, r.phase, r.year): r.value
             for r in annualise(both, (*keys, "phase"), bounds, drop_zero=False).collect()}
    for (region, year), v in spread.items():
        assert math.isclose(fused.get((region, "construction", year), 0.0), v)
    for (region, year), v in op.items():
        assert math.isclose(fused.get((region, "operation", year), 0.0), v)


def test_csv_facts_round_trip_with_renamed_columns(spark):
    # Made-up deliveries; the run id holds a comma and a quote on purpose.
    rows = [
        ('run "a", v2', "gas-cc", "zn001", "2020", "generation", 1.5, T0),
        ("run-b", "Wind-Ons", "zn002", "2018", "capacity_new", None, T0 + dt.timedelta(seconds=1)),
    ]
    df = _facts(spark, rows)
    source_names = {"run_id": "scenario_run", "zone_id": "zone", "value": "level"}
    out = tempfile.mkdtemp(prefix="facts-csv-")
    target = os.path.join(out, "facts")
    df.withColumnsRenamed(source_names).write.option("header", True).option("escape", '"').csv(target)
    rename = {v: k for k, v in source_names.items()}
    back = scan_facts(spark, target, fmt="csv", rename=rename)
    assert back.columns == [f.name for f in RAW_FACTS.fields]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_rename_columns_rejects_missing_names(spark):
    df = spark.createDataFrame([(1,)], "a int")
    assert rename_columns(df, {"a": "b"}).columns == ["b"]
    with pytest.raises(ValueError):
        rename_columns(df, {"zz": "b"})


def test_resolve_parameters_layers_and_regions_without_values(spark):
    from gridjobs.operators.parameters import resolve_parameters
    from gridjobs.options import ImpactOptions
    from gridjobs.sources.tables import ConfigTables

    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    empty = df([], "a string")
    cfg = ConfigTables(
        tech_map=empty, zone_regions=empty, tech_outputs=empty, cost_structure=empty, impact_multipliers=empty,
        tech_specs=df([("wind", 100.0, "m", ["cap_cost"], ["om_cost", "capacity_factor"])],
                      "tech string, project_size double, model_name string, construction_vars array<string>, "
                      "operation_vars array<string>"),
        model_constants=df([("wind", "land_lease", "0", False), ("wind", "land_lease", "300000", True),
                            ("wind", "dollar_year", "2015", False), ("wind", "om_cost", "9", False),
                            ("wind", "wage_operation", "1", False)],
                           "tech string, param string, value string, om_item boolean"),
        local_shares=df([("wind", "turbine", "10%", "80%"), ("wind", "flag", "Y", "N")],
                        "tech string, param string, low string, high string"),
        regional_values=df([("wind", "EAST", "wage_operation", 30.0), ("wind", "EAST", "wage_construction", 20.0)],
                           "tech string, region string, param string, value double"),
    )
    metrics = df(
        [("r1", "wind", "EAST", 2020, 5.0, 7.0, None, None, None, 0.3, 1.0, 2.0, ["cap_cost"],
          ["om_cost", "capacity_factor"]),
         ("r1", "wind", "WEST", 2020, None, None, None, None, None, None, 1.0, None, ["cap_cost"],
          ["om_cost", "capacity_factor"])],
        "run_id string, tech string, region string, year int, cap_cost double, om_cost double, "
        "var_om_cost double, fuel_cost double, heat_rate double, capacity_factor double, "
        "projects_built double, projects_operating double, construction_vars array<string>, "
        "operation_vars array<string>")
    got = {(r.region, r.phase, r.param): (r.layer, r.num_value, r.text_value)
           for r in resolve_parameters(metrics, cfg, ImpactOptions()).collect()}
    # Region-free layers reach a region that holds no regional values.
    assert got[("WEST", "construction", "land_lease")] == (2, 300000.0, "300000")
    assert got[("WEST", "construction", "turbine")] == (3, 0.8, "80%")
    assert got[("WEST", "construction", "cap_cost")] == (5, None, None)
    assert got[("WEST", "construction", "wage_operation")] == (1, 1.0, "1")
    assert ("WEST", "construction", "wage_construction") not in got
    assert ("WEST", "operation", "om_cost") not in got
    # Regional values override constants but not bound variables.
    assert got[("EAST", "operation", "wage_operation")] == (4, 30.0, None)
    assert got[("EAST", "operation", "wage_construction")] == (4, 20.0, None)
    assert got[("EAST", "operation", "om_cost")] == (5, 7.0, None)
    assert got[("EAST", "construction", "om_cost")] == (1, 9.0, "9")
    assert got[("EAST", "operation", "flag")] == (3, None, "N")
    assert got[("EAST", "operation", "dollar_year")] == (1, 2015.0, "2015")
    assert len([k for k in got if k[0] == "WEST"]) == 7
    assert len([k for k in got if k[0] == "EAST"]) == 2 * 8


def test_validate_configuration_lists_every_violation(spark):
    from gridjobs.operators.validation import validate_configuration
    from gridjobs.sources.tables import ConfigTables

    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    cfg = ConfigTables(
        tech_map=df([("wind-ons", "wind"), ("wind-ons", "upv"), ("coal-new", "coal")],
                    "source_tech string, tech string"),
        tech_specs=df([("wind", 100.0, "m", [], []), ("coal", 0.0, "m", [], []), ("gas", None, "m", [], [])],
                      "tech string, project_size double, model_name string, construction_vars array<string>, "
                      "operation_vars array<string>"),
        zone_regions=df([("z1", "EAST"), ("z1", "WEST"), ("z2", "ABROAD"), ("z3", "EAST")],
                        "zone_id string, region string"),
        model_constants=df([], "tech string, param string, value string, om_item boolean"),
        local_shares=df([("wind", "turbine", "10%", "20%"), ("wind", "turbine", "30%", "40%")],
                        "tech string, param string, low string, high string"),
        tech_outputs=df([("wind", "c_jobs_direct", "construction", "jobs", "direct", 1.0),
                         ("wind", "c_jobs_direct", "construction", "jobs", "direct", 2.0)],
                        "tech string, output string, phase string, metric string, effect string, scale double"),
        cost_structure=df([("wind", "capital", "turbine", "manufacturing", 0.5, None),
                           ("wind", "capital", "labour", "construction", 0.4, "wage_construction")],
                          "tech string, basis string, param string, sector string, cost_share double, "
                          "wage_param string"),
        impact_multipliers=df([("NATIONAL", "manufacturing", "jobs", "direct", 3.0)],
                              "region string, sector string, metric string, effect string, multiplier double"),
        regional_values=df([("wind", "NATIONAL", "wage_construction", 50.0)],
                           "tech string, region string, param string, value double"),
    )
    got = {(r.rule, r.table_name, r.subject) for r in validate_configuration(cfg).collect()}
    want = {
        ("duplicate_key", "tech_map", "wind-ons"),
        ("duplicate_key", "zone_regions", "z1"),
        ("duplicate_key", "local_shares", "wind|turbine"),
        ("duplicate_key", "tech_outputs", "wind|c_jobs_direct"),
        ("bad_project_size", "tech_specs", "coal"),
        ("bad_project_size", "tech_specs", "gas"),
        ("share_sum", "cost_structure", "wind|capital"),
        ("missing_share", "local_shares", "wind|labour"),
        ("missing_multiplier", "impact_multipliers", "NATIONAL|construction|jobs|direct"),
        ("missing_multiplier", "impact_multipliers", "EAST|manufacturing|jobs|direct"),
        ("missing_multiplier", "impact_multipliers", "EAST|construction|jobs|direct"),
        ("missing_multiplier", "impact_multipliers", "WEST|manufacturing|jobs|direct"),
        ("missing_multiplier", "impact_multipliers", "WEST|construction|jobs|direct"),
        ("missing_wage", "regional_values", "wind|EAST|wage_construction"),
        ("missing_wage", "regional_values", "wind|WEST|wage_construction"),
    }
    assert got == want


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
def test_shipped_configuration_is_valid(spark, folder):
    from gridjobs.plans.batch_jobs import validate_configuration

    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    assert validate_configuration(spark, path).collect() == []


def test_annual_impacts_reports_refused_runs(spark, caplog):
    import logging

    from gridjobs.plans import batch_jobs

    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    with caplog.at_level(logging.WARNING, logger="gridjobs.sources.notices"):
        batch_jobs.annual_impacts(spark, path)
    refused = batch_jobs.rejected_runs(spark, path).collect()
    assert refused
    line = next(message for message in caplog.messages if "runs refused" in message)
    for reason in {r.reason for r in refused}:
        assert f"{reason}: {sum(1 for r in refused if r.reason == reason)}" in line
    listed = spark.read.parquet(line.rpartition(" ")[2]).collect()
    assert sorted((r.run_id, r.reason) for r in listed) == sorted((r.run_id, r.reason) for r in refused)


def echo_capital_cost(batch):
    """A user model for the test: one output per row and phase holding the
    unit capital cost it was given."""
    out = batch[["run_id", "scenario", "tech", "region", "year", "phase"]].copy()
    out["output"] = "unit_capital_cost"
    out["raw_value"] = batch["cap_cost"].astype("float64")
    return out


def test_custom_model_sees_each_row_and_phase_once(spark):
    from gridjobs.plans import batch_jobs
    from gridjobs.plans.oracle import UNIT_CAPITAL_COST_SQL

    from .helpers import duck

    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    techs = [t for t, in duck(path).sql("SELECT tech FROM tech_specs").fetchall()]
    got = batch_jobs.evaluate_custom_model(spark, path, dict.fromkeys(techs, echo_capital_cost))
    built = [r for r in got.collect() if r.phase == "construction"]
    keys = [(r.run_id, r.tech, r.region, r.year) for r in built]
    assert len(keys) == len(set(keys))
    assert {r.scenario for r in built} == {"high"}
    want = {(r[0], r[1], r[2], r[3]): r[4] for r in duck(path).sql(UNIT_CAPITAL_COST_SQL).fetchall()}
    assert set(keys) == set(want)
    for r in built:
        w = want[(r.run_id, r.tech, r.region, r.year)]
        if w is None or (isinstance(w, float) and math.isnan(w)):
            assert r.raw_value is None or math.isnan(r.raw_value)
        else:
            assert math.isclose(r.raw_value, w, rel_tol=1e-9)


def test_phase_split_against_plain_sums(spark):
    cols = "run_id string, scenario string, tech string, region string, phase string, metric string, " \
        "effect string, year int, value double"
    rows = [
        # both phases, several effects and years
        ("r1", "high", "wind", "p1", "construction", "jobs", "direct", 2030, 3.0),
        ("r1", "high", "wind", "p1", "construction", "jobs", "induced", 2031, 1.0),
        ("r1", "high", "wind", "p1", "operation", "jobs", "direct", 2031, 4.0),
        # earnings never count
        ("r1", "high", "wind", "p1", "operation", "earnings", "direct", 2031, 99.0),
        # only operation
        ("r1", "high", "wind", "p2", "operation", "jobs", "direct", 2030, 2.0),
        # phases cancel: total 0 gives null shares
        ("r1", "low", "gas-cc", "p1", "construction", "jobs", "direct", 2030, 5.0),
        ("r1", "low", "gas-cc", "p1", "operation", "jobs", "direct", 2030, -5.0),
        # only earnings: no row
        ("r2", "high", "wind", "p1", "construction", "earnings", "direct", 2030, 7.0),
    ]
    got = {(r.run_id, r.scenario, r.tech, r.region): r for r in phase_split(spark.createDataFrame(rows, cols)).collect()}
    want = {}
    for run, scen, tech, region, phase, metric, _e, _y, v in rows:
        if metric != "jobs":
            continue
        c, o = want.get((run, scen, tech, region), (0.0, 0.0))
        want[(run, scen, tech, region)] = (c + v, o) if phase == "construction" else (c, o + v)
    assert set(got) == set(want)
    for key, (c, o) in want.items():
        r = got[key]
        assert (r.construction_job_years, r.operation_job_years, r.job_years) == (c, o, c + o)
        if c + o == 0:
            assert r.construction_share is None and r.operation_share is None
        else:
            assert r.construction_share == pytest.approx(c / (c + o))
            assert r.operation_share == pytest.approx(o / (c + o))


def test_capacity_weighted_unit_costs_against_plain_sums(spark):
    cols = "run_id string, tech string, region string, year int, capacity_new double, cap_cost double, " \
        "capacity_cumulative double, om_cost double"
    rows = [
        ("r1", "wind", "p1", 2030, 100.0, 2.0, 300.0, 0.5),
        ("r2", "wind", "p1", 2030, 300.0, 1.0, 100.0, 1.5),
        # no unit cost: its capacity is no weight
        ("r3", "wind", "p1", 2030, 500.0, None, 900.0, None),
        # weights cancel: means are null
        ("r1", "gas-cc", "p2", 2040, 10.0, 4.0, 5.0, 1.0),
        ("r2", "gas-cc", "p2", 2040, -10.0, 6.0, -5.0, 3.0),
    ]
    got = {(r.tech, r.region, r.year): r for r in
           capacity_weighted_unit_costs(spark.createDataFrame(rows, cols)).collect()}
    assert set(got) == {("wind", "p1", 2030), ("gas-cc", "p2", 2040)}
    wind = got[("wind", "p1", 2030)]
    assert (wind.runs_built, wind.runs_installed, wind.mw_built, wind.mw_installed) == (2, 2, 400.0, 400.0)
    assert wind.cap_cost == pytest.approx((100 * 2.0 + 300 * 1.0) / 400)
    assert wind.om_cost == pytest.approx((300 * 0.5 + 100 * 1.5) / 400)
    gas = got[("gas-cc", "p2", 2040)]
    assert (gas.runs_built, gas.mw_built, gas.cap_cost, gas.mw_installed, gas.om_cost) == (2, 0.0, None, 0.0, None)


def fuel_spending(batch):
    """A user model for the test: operating fuel dollars per MWh."""
    rows = batch[batch["phase"] == "operation"]
    out = rows[["run_id", "scenario", "tech", "region", "year", "phase"]].copy()
    out["output"] = "fuel_per_mwh"
    out["raw_value"] = rows["fuel_cost"] * rows["heat_rate"] / 1000
    return out


def test_each_technology_runs_its_own_model(spark):
    from gridjobs.plans import batch_jobs

    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    metrics = {(r.run_id, r.tech, r.region, r.year): r for r in batch_jobs.unit_metrics(spark, path).collect()}
    techs = sorted({k[1] for k in metrics})
    gas, wind = (next(t for t in techs if t.startswith(name)) for name in ("gas", "wind"))
    got = batch_jobs.evaluate_custom_model(spark, path, {gas: fuel_spending, wind: echo_capital_cost}).collect()
    assert {(r.tech, r.output) for r in got} == {(gas, "fuel_per_mwh"), (wind, "unit_capital_cost")}
    fuel = [r for r in got if r.tech == gas]
    assert len(fuel) == sum(k[1] == gas and m.projects_operating is not None for k, m in metrics.items())
    for r in fuel:
        m = metrics[r.run_id, r.tech, r.region, r.year]
        if m.fuel_cost is not None and m.heat_rate is not None:
            assert r.raw_value == pytest.approx(m.fuel_cost * m.heat_rate / 1000)
    assert any(r.raw_value for r in fuel)


def test_impacts_fail_without_a_wage(spark):
    from dataclasses import replace

    from gridjobs.errors import ConfigurationError
    from gridjobs.plans.core import ImpactBatch

    batch = ImpactBatch(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    region = batch.prepared.inputs.agg({"region": "min"}).first()[0]
    values = batch.cfg.regional_values
    batch.__dict__["cfg"] = replace(batch.cfg, regional_values=values.filter(values.region != region))
    with pytest.raises(ConfigurationError, match=region):
        batch.solve_year_impacts()


def test_loading_a_run_again_leaves_the_others(spark, tmp_path):
    from gridjobs.plans import batch_jobs

    table = str(tmp_path / "facts")
    for folder, rows in (("first", [("007", 1.0), ("12", 2.0)]), ("second", [("12", 3.0)])):
        facts = [(run, "wind-ons", "z1", "2030", "generation", value, T0) for run, value in rows]
        _facts(spark, facts).write.parquet(str(tmp_path / folder / "run_facts.parquet"))
        stored = batch_jobs.ingest_run_facts(spark, str(tmp_path / folder), table)
    assert {(r.run_id, r.value) for r in stored.collect()} == {("007", 1.0), ("12", 3.0)}
