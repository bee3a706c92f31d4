"""Team strengths of each season by paired comparison, so that wins over strong teams count for more."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.plans import from_raw


def strengths(wins: np.ndarray) -> np.ndarray:
    """The strengths that make results likeliest, less half the sum of their squares.

    ``wins[a, b]`` counts wins of team ``a`` over ``b``. Solved by Newton's method with halved steps
    where a full one would overshoot.
    """
    played, won = wins + wins.T, wins.sum(axis=1)
    at = np.zeros(len(wins))

    def gain(s: np.ndarray) -> float:
        return -(wins * np.logaddexp(0, s[None, :] - s[:, None])).sum() - s @ s / 2

    while True:
        chance = 1 / (1 + np.exp(at[None, :] - at[:, None]))
        slope = won - (played * chance).sum(axis=1) - at
        spread = played * chance * (1 - chance)
        step = np.linalg.solve(np.diag(spread.sum(axis=1) + 1) - spread, slope)
        if np.abs(step).max(initial=0) < 1e-9:
            return at
        while gain(at + step) < gain(at) and np.abs(step).max() > 1e-9:
            step = step / 2
        at = at + step


def _rate_season(results: pd.DataFrame) -> pd.DataFrame:
    teams = sorted(set(results["winner"]) | set(results["loser"]))
    place = {team: i for i, team in enumerate(teams)}
    wins = np.zeros((len(teams), len(teams)))
    np.add.at(wins, (results["winner"].map(place), results["loser"].map(place)), results["matches"])
    chances = 1 / (1 + np.exp(-strengths(wins)))
    return pd.DataFrame(
        {
            "season": pd.array([results["season"].iloc[0]] * len(teams), "Int32"), "team": teams,
            "wins": wins.sum(axis=1).astype("int64"), "losses": wins.sum(axis=0).astype("int64"), "win_chance": chances,
        }
    )


def season_strengths(dim_match: DataFrame) -> DataFrame:
    """Wins, losses and the chance against a team of average strength, per season and team.

    Matches are counted by winner and loser first, so a season's task gets one row per pair of teams.
    """
    winner = F.col("match_winner")
    decided = dim_match.where("Team1 <> Team2 AND match_winner IN (Team1, Team2)").select(
        F.col("Season_Year").alias("season"), winner.alias("winner"),
        F.when(winner == F.col("Team1"), F.col("Team2")).otherwise(F.col("Team1")).alias("loser"),
    )
    results = decided.groupBy("season", "winner", "loser").agg(F.count(F.lit(1)).alias("matches"))
    return results.groupBy("season").applyInPandas(
        _rate_season, "season int, team string, wins bigint, losses bigint, win_chance double"
    )


def team_strengths(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Team strengths over all matches of the raw folder."""
    return season_strengths(from_raw.dim_match(spark, raw_dir))
