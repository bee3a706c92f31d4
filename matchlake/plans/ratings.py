"""Batters and bowlers rated by runs per 100 balls, adjusted for the opponents they faced.

Each delivery's runs are the overall mean plus an effect of its batter and one of its bowler. The
effects minimise the squared error plus a penalty on their own squares, which draws players with
few balls towards the mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.metrics import rate
from matchlake.plans.players import UNKNOWN_PLAYER
from matchlake.sources.storage import shared_dir
from matchlake.sources.tables import read_table

PENALTY = 120.0  # weight of the squared effects, in balls
TOLERANCE = 1e-4  # runs per ball by which an effect may still be off


def adjusted_ratings(deliveries: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """One row per player and role: balls, mean runs and adjusted runs per 100 balls.

    Deliveries are summed by pair of opponents once. Then the bowlers' effects are solved given the
    batters' and the other way round, until what is left to gain is below ``TOLERANCE``. Every
    sweep is a join and an aggregate over the pairs; only its largest change reaches the driver.
    """
    shared_dir(deliveries.sparkSession)
    known = (F.col("Striker") != UNKNOWN_PLAYER) & (F.col("Bowler") != UNKNOWN_PLAYER) & F.col("Runs_Scored").isNotNull()
    pairs = (
        deliveries.where(known)
        .groupBy(F.col("Striker").alias("batter"), F.col("Bowler").alias("bowler"))
        .agg(F.count("*").alias("balls"), F.sum("Runs_Scored").alias("runs"))
        .checkpoint()
    )
    mean = pairs.agg(F.sum("runs") / F.sum("balls")).first()[0] or 0.0

    def solve(role: str, opponent: str, effects: DataFrame) -> DataFrame:
        unexplained: Column = F.col("runs") - F.col("balls") * (F.lit(mean) + F.col("effect"))
        return (
            pairs.join(effects, opponent)
            .groupBy(role)
            .agg((F.sum(unexplained) / (F.sum("balls") + penalty)).alias("effect"))
        )

    batters = pairs.select("batter", F.lit(0.0).alias("effect")).distinct()
    change, left = float("inf"), float("inf")
    while left > TOLERANCE:
        improved = solve("batter", "bowler", solve("bowler", "batter", batters)).checkpoint()
        moved = improved.join(batters.withColumnRenamed("effect", "earlier"), "batter").agg(F.max(F.abs(F.col("effect") - F.col("earlier"))))
        before, change = change, moved.first()[0] or 0.0
        # Changes shrink by a constant factor in the end, so the rest of them is a geometric series.
        left = change / max(1 - change / before, 1e-3) if change else 0.0
        batters = improved

    def rated(role: str, effects: DataFrame) -> DataFrame:
        played = pairs.groupBy(role).agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs"))
        return played.join(effects, role).select(
            F.col(role).alias("player_id"),
            F.lit(role).alias("role"),
            "balls",
            rate(F.col("runs"), F.col("balls"), 100.0).alias("raw_rate"),
            (100 * (F.lit(mean) + F.col("effect"))).alias("adjusted_rate"),
        )

    return rated("batter", batters).union(rated("bowler", solve("bowler", "batter", batters)))


def opposition_adjusted_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Adjusted ratings over all deliveries of the raw folder."""
    return adjusted_ratings(read_table(spark, raw_dir, "ball_by_ball"))
