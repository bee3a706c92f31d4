"""Estimated per-season statistics over the delivery fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.estimators import approx_distinct, approx_quantiles, frequent_keys
from matchlake.operators.metrics import total
from matchlake.plans import from_raw

HEAVY_HITTER_SHARE = 0.01  # a striker on at least 1% of all deliveries is a heavy hitter


def distinct_players_per_season(fact: DataFrame) -> DataFrame:
    """Per season: estimated distinct strikers and bowlers (ids other than NULL and -1)."""
    def known(c: str):
        return F.when(F.col(c) != -1, F.col(c))

    return (
        fact.where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(
            approx_distinct(known("striker_id")).alias("distinct_strikers"),
            approx_distinct(known("bowler_id")).alias("distinct_bowlers"),
        )
    )


def innings_quantiles(fact: DataFrame) -> DataFrame:
    """Per season: innings count and estimated median and 90th percentile innings total.

    Innings are regular innings (1 and 2); an innings' season is the smallest season
    among its deliveries.
    """
    runs = F.coalesce(F.col("Runs_Scored"), F.lit(0)) + F.coalesce(F.col("Extra_runs"), F.lit(0))
    totals = (
        fact.where(F.col("Innings_No").isin(1, 2))
        .groupBy("match_id", "Innings_No")
        .agg(total(runs).alias("total_runs"), F.min("season").alias("season"))
    )
    q = approx_quantiles(
        totals.where(F.col("season").isNotNull()), ["season"], "total_runs", [0.5, 0.9], ["median_total", "p90_total"]
    )
    return q.select("season", F.col("n").alias("innings"), "median_total", "p90_total")


def heavy_hitter_strikers(fact: DataFrame, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Strikers facing at least ``min_share`` of all deliveries, with counts and share."""
    ids = fact.select(F.when(F.col("striker_id") != -1, F.col("striker_id")).alias("player_id"))
    return frequent_keys(ids, "player_id", min_share, "deliveries").select("player_id", "deliveries", "share_pct")


def approx_distinct_players_per_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct batters and bowlers per season."""
    return distinct_players_per_season(from_raw.fact_deliveries(spark, raw_dir))


def runs_per_innings_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated median and 90th percentile innings totals per season."""
    return innings_quantiles(from_raw.fact_deliveries(spark, raw_dir))


def approx_heavy_hitter_strikers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Strikers on at least one percent of all deliveries."""
    return heavy_hitter_strikers(from_raw.fact_deliveries(spark, raw_dir))


def par_scores(fact: DataFrame, dim_match: DataFrame) -> DataFrame:
    """Per venue and season: first innings played and the estimated median and 90th
    percentile first-innings total (runs plus extras).

    Deliveries are reduced to one total per first innings before the venue join, and the
    quantiles come from a mergeable sketch, so no venue's totals are gathered in one place.
    """
    runs = F.coalesce(F.col("Runs_Scored"), F.lit(0)) + F.coalesce(F.col("Extra_runs"), F.lit(0))
    firsts = fact.where(F.col("Innings_No") == 1).groupBy("match_id").agg(total(runs).alias("total_runs"))
    venues = dim_match.where(F.col("Venue_Name").isNotNull()).select(
        "match_id", F.col("Venue_Name").alias("venue"), F.col("Season_Year").alias("season")
    )
    q = approx_quantiles(
        firsts.join(venues, "match_id"), ["venue", "season"], "total_runs", [0.5, 0.9], ["median_total", "p90_total"]
    )
    return q.select("venue", "season", F.col("n").alias("innings"), "median_total", "p90_total")


def venue_par_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median and 90th percentile first-innings totals per venue and season."""
    return par_scores(from_raw.fact_deliveries(spark, raw_dir), from_raw.dim_match(spark, raw_dir))
