"""Impacts by zone and source technology add up to the annual impacts, and the
comparison of cases picks the right runs. The cases are made up for the test."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime

import pytest

from gridjobs.operators.reports import closure_job_losses, newest_cases, policy_effects
from gridjobs.plans import batch_jobs, report_jobs

from .helpers import duck


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sources_add_up(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    key = ("run_id", "scenario", "tech", "region", "phase", "metric", "year")
    found, want, zones = defaultdict(float), defaultdict(float), set()
    rows = report_jobs.impacts_by_source(spark, folder).collect()
    assert len({(r.run_id, r.scenario, r.source_tech, r.zone_id, r.phase, r.metric, r.year) for r in rows}) == len(rows)
    for r in rows:
        found[tuple(r[k] for k in key)] += r.value
        zones.add((r.source_tech, r.tech, r.zone_id, r.region))
    for r in batch_jobs.annual_impacts(spark, folder).collect():
        want[tuple(r[k] for k in key)] += r.value
    assert want and set(found) >= set(want)
    for k, v in found.items():
        assert v == pytest.approx(want.get(k, 0.0), rel=1e-9, abs=1e-6)
    known = set(duck(folder).sql("select source_tech, tech, zone_id, region from tech_map, zone_regions").fetchall())
    assert zones <= known


def test_cases_are_compared_by_their_newest_runs(spark):
    day = [datetime(2026, 1, d) for d in range(1, 9)]
    scenarios = [("r1", "a", "reference"), ("r2", "a", "reference"), ("r3", "a", "Reference"), ("r4", "a", "limit"), ("r5", "a", "limit"),
                 ("r6", "a", "limit"), ("gone", "a", "limit"), ("r7", "b", "limit"), ("r8", "b", "reference")]
    # r6 is newest but has no results; "gone" is not catalogued; r8 has no results.
    catalog = [("r1", day[0]), ("r2", day[0]), ("r3", day[1]), ("r4", day[2]), ("r5", day[1]), ("r6", day[7]), ("r7", day[1]), ("r8", day[1])]
    totals = [("r1", 2020, 9.0), ("r2", 2018, 1.0), ("r2", 2020, 2.0), ("r2", 2021, 3.0), ("r3", 2020, 5.0), ("r4", 2020, 7.0), ("r4", 2022, 8.0),
              ("r5", 2020, 1.0), ("gone", 2020, 1.0), ("r7", 2020, 1.0)]
    bounds = [(f"r{i}", 2018, 2022) for i in (1, 3, 5, 6, 7, 8)] + [("r2", 2018, 2022), ("r4", 2020, 2024), ("gone", 2018, 2022)]
    totals = spark.createDataFrame([(r, "high", "R", "jobs", y, v) for r, y, v in totals],
                                   "run_id string, scenario string, region string, metric string, year int, value double")
    cases = newest_cases(totals, spark.createDataFrame(scenarios, "run_id string, family string, case_name string"),
                         spark.createDataFrame(catalog, "run_id string, created_at timestamp"))
    got = policy_effects(totals, cases, spark.createDataFrame(bounds, "run_id string, first_year int, last_year int"))
    assert {(r.case_name, r.year): (r.run_id, r.reference_run_id, r.value, r.reference_value, r.change) for r in got.collect()} == {
        ("Reference", 2018): ("r3", "r2", 0.0, 1.0, -1.0), ("Reference", 2020): ("r3", "r2", 5.0, 2.0, 3.0), ("Reference", 2021): ("r3", "r2", 0.0, 3.0, -3.0),
        ("limit", 2020): ("r4", "r2", 7.0, 2.0, 5.0), ("limit", 2021): ("r4", "r2", 0.0, 3.0, -3.0), ("limit", 2022): ("r4", "r2", 8.0, 0.0, 8.0)}


def test_closures_of_vanished_and_replaced_plants(spark):
    inputs = spark.createDataFrame(
        [("r", "high", "coal", "A", 2020, None, 10.0), ("r", "high", "coal", "A", 2022, 2.0, 4.0), ("r", "high", "coal", "A", 2026, None, 4.0),
         ("r", "high", "gas", "A", 2020, 1.0, 5.0), ("r", "high", "gas", "A", 2022, None, 6.0), ("r", "high", "gas", "A", 2024, 20.0, 6.0)],
        "run_id string, scenario string, tech string, region string, year int, capacity_new double, capacity_cumulative double")
    solve = spark.createDataFrame(
        [("r", "high", "coal", "A", 2020, "operation", "jobs", 30.0), ("r", "high", "coal", "A", 2020, "operation", "jobs", 20.0),
         ("r", "high", "coal", "A", 2020, "construction", "jobs", 99.0), ("r", "high", "coal", "A", 2020, "operation", "output", 99.0)],
        "run_id string, scenario string, tech string, region string, year int, phase string, metric string, value double")
    bounds = spark.createDataFrame([("r", 2020, 2026)], "run_id string, first_year int, last_year int")
    got = {(r.tech, r.year): (r.retired_mw, r.jobs_lost) for r in closure_job_losses(inputs, solve, bounds).collect()}
    # Coal: 8 of 10 MW close by 2022, the other 4 vanish from the results of 2024; 2026 is the last year.
    # Gas: all 6 MW are replaced by 2024, and vanish by 2026.
    assert got == {("coal", 2022): (8.0, 40.0), ("coal", 2024): (4.0, None), ("gas", 2024): (6.0, None), ("gas", 2026): (6.0, None)}
