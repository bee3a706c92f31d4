"""Physical plans: no Python in the report plans, pruned scans, bounded top-k, no
cartesian products."""

from __future__ import annotations

import pytest

from matchlake.plans import from_raw, validation

REPORTS = [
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
    "batting_season_summary",
    "innings_totals",
    "batting_partnerships",
    "star_integrity_check",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(from_raw, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


@pytest.mark.parametrize("name", ["top_run_scorers", "top_wicket_takers", "best_economy_rates", "top_scoring_venues"])
def test_leaderboards_use_bounded_top_k(spark, sf001, name):
    assert "TakeOrderedAndProject" in _plan(getattr(from_raw, name)(spark, sf001))


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(from_raw.runs_per_season(spark, sf001))
    scan = [line for line in plan.splitlines() if "ball_by_ball" in line or "ReadSchema" in line]
    text = " ".join(scan)
    assert "ReadSchema: struct<Runs_Scored:int,Season:int>" in text


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(from_raw.runs_per_season(spark, sf001))
    assert "PushedFilters: [IsNotNull(Season)]" in plan


def test_validation_has_no_python(spark, sf001):
    plan = _plan(validation.deliveries_violations(spark, sf001))
    assert "EvalPython" not in plan


def test_per_season_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(from_raw.season_top_run_scorers(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_partnership_window_is_per_innings(spark, sf001):
    plan = _plan(from_raw.partnership_by_wicket(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("match_id" in line and "Innings_No" in line for line in windows)
