"""Approximate sketches against exact figures from DuckDB over the same
tables: distinct counts within their relative error, and percentiles whose
rank lies within the allowed distance of the exact rank."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from gridjobs.plans import batch_jobs, report_jobs
from gridjobs.plans.oracle import CURRENT_FACTS_SQL, MAPPED_TECH_FACTS_SQL, UNIT_CAPITAL_COST_SQL

from .helpers import duck

FOLDERS = ("sf0.001", "odd")


def _path(name):
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


def _rank_ok(values_sorted, p, q, tol):
    """Whether p is a value of the group whose 1-based rank can be within
    tol * n of ceil(q * n)."""
    n = len(values_sorted)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values_sorted) if math.isclose(v, p, rel_tol=1e-9, abs_tol=1e-9)]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol * n


def _groups(con, sql, keys, column):
    out = defaultdict(list)
    rel = con.sql(sql)
    names = rel.columns
    for row in rel.fetchall():
        d = dict(zip(names, row))
        v = d[column]
        if v is None or (isinstance(v, float) and math.isnan(v)):
            continue
        out[tuple(d[k] for k in keys)].append(v)
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_unit_cost_quantiles_within_rank_tolerance(spark, folder):
    path = _path(folder)
    got = report_jobs.approx_unit_cost_quantiles(spark, path).collect()
    want = _groups(duck(path), UNIT_CAPITAL_COST_SQL, ("tech", "year"), "cap_cost")
    assert {(r.tech, r.year) for r in got} == set(want)
    for r in got:
        vals = want[(r.tech, r.year)]
        assert r.n == len(vals)
        for q, p in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, p, q, 0.01), (r.tech, r.year, q, p)


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_quantiles_within_rank_tolerance(spark, folder):
    path = _path(folder)
    got = report_jobs.approx_category_quantiles(spark, path).collect()
    want = _groups(duck(path), MAPPED_TECH_FACTS_SQL, ("tech", "category"), "value")
    assert {(r.tech, r.category) for r in got} == set(want)
    for r in got:
        vals = want[(r.tech, r.category)]
        assert r.n == len(vals)
        assert r.zeros == sum(1 for v in vals if v == 0)
        for q, p in ((0.5, r.p50), (0.99, r.p99)):
            assert _rank_ok(vals, p, q, 0.005), (r.tech, r.category, q, p)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_key_estimates_within_five_percent(spark, folder):
    path = _path(folder)
    got = {r.run_id: r for r in batch_jobs.approx_distinct_keys(spark, path).collect()}
    exact = duck(path).sql(
        "SELECT run_id, count(DISTINCT (source_tech, zone_id, year, category)) AS k, "
        "count(DISTINCT zone_id) AS z FROM run_facts GROUP BY run_id").fetchall()
    assert set(got) == {r[0] for r in exact}
    for run_id, k, z in exact:
        assert abs(got[run_id].keys_est - k) <= 0.05 * k
        assert abs(got[run_id].zones_est - z) <= 0.05 * z


def test_current_facts_statement_is_the_sketch_input(spark):
    # The category sketch counts current facts, so its totals match them.
    path = _path("sf0.001")
    total = duck(path).sql(
        f"SELECT count(*) FROM ({MAPPED_TECH_FACTS_SQL}) WHERE value IS NOT NULL AND NOT isnan(value)").fetchall()[0][0]
    got = sum(r.n for r in report_jobs.approx_category_quantiles(spark, path).collect())
    assert got == total
    assert duck(path).sql(f"SELECT count(*) FROM ({CURRENT_FACTS_SQL})").fetchall()[0][0] >= total
