"""Estimators stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchlake.plans import estimates, from_raw, reports


def test_distinct_players_within_five_percent(spark, sf001):
    fact = from_raw.fact_deliveries(spark, sf001)
    est = {r["season"]: r for r in estimates.distinct_players_per_season(fact).collect()}
    exact = (
        fact.where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(
            F.count_distinct(F.when(F.col("striker_id") != -1, F.col("striker_id"))).alias("s"),
            F.count_distinct(F.when(F.col("bowler_id") != -1, F.col("bowler_id"))).alias("b"),
        )
        .collect()
    )
    assert set(est) == {r["season"] for r in exact}
    for r in exact:
        assert abs(est[r["season"]]["distinct_strikers"] - r["s"]) <= 0.05 * r["s"]
        assert abs(est[r["season"]]["distinct_bowlers"] - r["b"]) <= 0.05 * r["b"]


def _exact_quantile(values, q):
    values = sorted(values)
    n = len(values)
    for i, v in enumerate(values):
        if (i + 1) >= q * n:
            return i, values
    return n - 1, values


def test_innings_quantiles_rank_error_within_one_percent(spark, sf001):
    fact = from_raw.fact_deliveries(spark, sf001)
    est = {r["season"]: r for r in estimates.innings_quantiles(fact).collect()}
    regular = fact.where(F.col("Innings_No").isin(1, 2))
    totals = reports.innings_totals(regular).join(
        regular.groupBy("match_id", F.col("Innings_No").alias("innings")).agg(F.min("season").alias("season")),
        ["match_id", "innings"],
    ).where(F.col("season").isNotNull())
    per_season: dict[int, list[int]] = {}
    for r in totals.select("season", "total_runs").collect():
        per_season.setdefault(r["season"], []).append(r["total_runs"])
    assert set(est) == set(per_season)
    for season, values in per_season.items():
        assert est[season]["innings"] == len(values)
        for q, col in ((0.5, "median_total"), (0.9, "p90_total")):
            rank, ordered = _exact_quantile(values, q)
            got = est[season][col]
            ranks = [i for i, v in enumerate(ordered) if v == got]
            assert ranks, (season, col, got)
            assert min(abs(i - rank) for i in ranks) <= max(1, 0.01 * len(values))


def test_heavy_hitters_report_exactly_the_frequent_strikers(spark, sf001):
    fact = from_raw.fact_deliveries(spark, sf001)
    n = fact.count()
    counts = {
        r["striker_id"]: r["count"]
        for r in fact.where(F.col("striker_id").isNotNull() & (F.col("striker_id") != -1)).groupBy("striker_id").count().collect()
    }
    got = {r["player_id"]: r for r in estimates.heavy_hitter_strikers(fact).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n for p in got)
    for p, r in got.items():
        assert abs(r["deliveries"] - counts[p]) <= 0.001 * n
        assert abs(r["share_pct"] - 100.0 * r["deliveries"] / n) < 1e-9


def test_par_scores_rank_error_within_one_percent(spark, sf001):
    fact = from_raw.fact_deliveries(spark, sf001)
    dim = from_raw.dim_match(spark, sf001)
    est = {(r["venue"], r["season"]): r for r in estimates.par_scores(fact, dim).collect()}
    runs = F.coalesce(F.col("Runs_Scored"), F.lit(0)) + F.coalesce(F.col("Extra_runs"), F.lit(0))
    firsts = fact.where(F.col("Innings_No") == 1).groupBy("match_id").agg(F.sum(runs).alias("t"))
    rows = (
        firsts.join(dim.where(F.col("Venue_Name").isNotNull()), "match_id")
        .select("Venue_Name", "Season_Year", "t")
        .collect()
    )
    groups: dict[tuple, list[int]] = {}
    for r in rows:
        groups.setdefault((r["Venue_Name"], r["Season_Year"]), []).append(r["t"])
    assert set(est) == set(groups)
    for key, values in groups.items():
        assert est[key]["innings"] == len(values)
        for q, col in ((0.5, "median_total"), (0.9, "p90_total")):
            rank, ordered = _exact_quantile(values, q)
            ranks = [i for i, v in enumerate(ordered) if v == est[key][col]]
            assert ranks and min(abs(i - rank) for i in ranks) <= max(1, 0.01 * len(values))
