"""Every query with reference SQL: the Spark plan and DuckDB agree on the raw tables.

Rows are compared as multisets (doubles to nine decimals); queries whose contract fixes
an order are also compared row by row in order.
"""

from __future__ import annotations

import inspect
import math
import os

import duckdb
import pytest

from matchlake.plans import from_raw, jobs, reference_sql, validation
from matchlake.plans.schema import RAW_TABLES

RUNNERS = {
    name: fn
    for name, fn in inspect.getmembers(from_raw, inspect.isfunction)
    if fn.__module__ == from_raw.__name__ and not name.startswith("_") and name != "star"
}
ORDERED = {
    "wins_per_team",
    "wins_per_season",
    "toss_win_correlation",
    "top_run_scorers",
    "top_strike_rates",
    "boundary_counts",
    "top_wicket_takers",
    "best_economy_rates",
    "dismissal_type_mix",
    "runs_per_season",
    "top_scoring_venues",
    "powerplay_run_share",
    "dismissal_share",
    "man_of_match_awards",
    "table_preview",
}
CASES = sorted(n for n in RUNNERS if hasattr(reference_sql, n.upper() + "_SQL"))


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = "nan" if math.isnan(v) else round(v, 9)
        elif isinstance(v, list):
            v = tuple(v)
        out.append(v)
    return tuple(out)


def _duck(raw_dir: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    return _duck(sf001)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf001, duck, name):
    sql = getattr(reference_sql, name.upper() + "_SQL")
    expected = [_norm(r) for r in duck.execute(sql).fetchall()]
    columns = [c[0] for c in duck.description]
    df = RUNNERS[name](spark, sf001)
    got = [_norm(r) for r in df.collect()]
    assert df.columns == columns
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    if name in ORDERED:
        assert got == expected


ODD_CASES = [n for n in CASES if n in RUNNERS and not RUNNERS[n].__module__.endswith("jobs")]


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_rows_match_reference_sql(spark, data_dir, name):
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows table set next to the test data")
    con = _duck(odd)
    expected = sorted((_norm(r) for r in con.execute(getattr(reference_sql, name.upper() + "_SQL")).fetchall()), key=repr)
    got = sorted((_norm(r) for r in RUNNERS[name](spark, odd).collect()), key=repr)
    assert got == expected
