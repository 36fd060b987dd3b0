"""Medians, ranges over batches and impacts by industry against plain computations.
The runs and values of this file are made up for the tests."""

from __future__ import annotations

import os
import statistics
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from gridjobs.operators.medians import exact_medians
from gridjobs.operators.reports import batch_impact_range
from gridjobs.plans import report_jobs
from gridjobs.plans.core import ImpactBatch


def test_medians_of_small_and_large_groups(spark):
    dice = np.random.default_rng(0)
    groups = {n: [round(float(v), 3) for v in dice.normal(size=n)] for n in (*range(1, 30), 5000)}
    groups |= {10_001: [0.0] * 9000 + [float(i) for i in range(1001)], None: [2.0, -1.0], 40: [1.0] * 40}
    rows = [(k, v) for k, values in groups.items() for v in values] + [(1, None), (99, None)]
    got = dict(exact_medians(spark.createDataFrame(rows, "k int, v double"), ["k"], "v").collect())
    assert got == pytest.approx({k: statistics.median(v) for k, v in groups.items()}, abs=1e-12)


def test_batch_range_counts_runs_without_impacts(spark):
    dice = np.random.default_rng(1)
    batch = {f"r{i:02}": "ab"[i % 2] for i in range(12)}
    years = {run: (int(dice.integers(2016, 2019)), int(dice.integers(2019, 2022))) for run in (*batch, "uncatalogued")}
    annual = [(run, "high", tech, "R", metric, year, float(dice.integers(-2, 3))) for run, (lo, hi) in years.items()
              for year in range(lo, hi + 1) for metric in ("jobs", "output") for tech in ("gas", "coal") if dice.random() < 0.4]
    totals: dict = defaultdict(lambda: defaultdict(float))
    for run, scenario, _, region, metric, year, value in annual:
        if run in batch:
            totals[batch[run], scenario, region, metric, year][run] += value
    want = {}
    for key, found in totals.items():
        every = {run: found.get(run, 0.0) for run in sorted(batch) if batch[run] == key[0] and years[run][0] <= key[-1] <= years[run][1]}
        low, high = min(every.values()), max(every.values())
        want[key] = (len(every), low, statistics.median(every.values()), high,
                     next(r for r in every if every[r] == low), next(r for r in every if every[r] == high))
    got = batch_impact_range(
        spark.createDataFrame(annual, "run_id string, scenario string, tech string, region string, metric string, year int, value double"),
        spark.createDataFrame([(r, *y) for r, y in years.items()], "run_id string, first_year int, last_year int"),
        spark.createDataFrame(list(batch.items()), "run_id string, batch_path string"))
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got.collect()} == want


def test_industries_add_up(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    key = ("run_id", "scenario", "region", "metric", "effect", "year")

    def regional(rows):
        return {tuple(r[k] for k in key): r.value for r in rows if not r.is_total}

    sums, one = defaultdict(float), {}
    for r in report_jobs.industry_impacts(spark, folder).collect():
        sums[tuple(r[k] for k in key)] += r.value
        if r.sector == "construction":
            one[tuple(r[k] for k in key)] = r.value
    assert dict(sums) == pytest.approx(regional(report_jobs.rollup_impacts(spark, folder).collect()), rel=1e-9)

    # A configuration with the items of one industry alone gives that industry's part.
    batch = ImpactBatch(spark, folder)
    batch.config = replace(batch.cfg, cost_structure=batch.cfg.cost_structure.where("sector = 'construction'"))
    alone = ImpactBatch(spark, folder, config=batch.config)
    from gridjobs.operators.reports import rollup_impacts
    assert one and one == pytest.approx(regional(rollup_impacts(alone.annual_impacts()).collect()), rel=1e-9)
