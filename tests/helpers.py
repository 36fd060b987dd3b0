"""Comparison helpers: a Spark result against a DuckDB statement over the
same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "run_facts", "run_catalog", "run_requests", "run_scenarios", "tech_map", "tech_specs", "zone_regions",
    "model_constants", "local_shares", "tech_outputs", "cost_structure", "impact_multipliers",
    "regional_values",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(path, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in cols))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def _key(row, idx):
    return tuple("" if row[i] is None else str(row[i]) for i in idx)


def assert_same(df, con, sql, keys, rel=1e-9, abs_=1e-9):
    """Same rows, matched on keys, values equal within tolerance."""
    cols, got = rows_of_spark(df)
    want = rows_of_duck(con, sql, cols)
    idx = [cols.index(k) for k in keys]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_map = {_key(r, idx): r for r in got}
    assert len(got_map) == len(got), "duplicate keys in result"
    want_map = {_key(r, idx): r for r in want}
    missing = set(want_map) - set(got_map)
    assert not missing, f"missing keys, e.g. {sorted(missing)[:3]}"
    for k, w in want_map.items():
        g = got_map[k]
        for c, a, b in zip(cols, g, w):
            assert _close(a, b, rel, abs_), f"{k} column {c}: {a!r} != {b!r}"
    return len(got)


def assert_same_bag(df, con, sql, rel=1e-9, abs_=1e-9):
    """Same rows as a multiset, for results without a key."""
    cols, got = rows_of_spark(df)
    want = rows_of_duck(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    every = list(range(len(cols)))
    got_sorted = sorted(got, key=lambda r: _key(r, every))
    want_sorted = sorted(want, key=lambda r: _key(r, every))
    for g, w in zip(got_sorted, want_sorted):
        assert _close(g, w, rel, abs_), f"{g!r} != {w!r}"
    return len(got)
