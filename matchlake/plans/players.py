"""What players did: their teams over time, their part in each match, and whom they faced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.functions import trim_spaces
from matchlake.operators.metrics import rate, total
from matchlake.plans import from_raw
from matchlake.sources.storage import job_dir
from matchlake.sources.tables import read_table, write_table

UNKNOWN_PLAYER = -1
ROLES = ("Striker", "Non_Striker", "Bowler", "Player_Out", "Fielders")


def _line_up(player_match: DataFrame) -> DataFrame:
    """One row per player and match, with the team and season of its lowest surrogate key."""
    first = F.min(F.struct("Player_match_SK", trim_spaces("Player_team").alias("team"), F.col("Season_year").alias("season")))
    return (
        player_match.where(F.col("Player_Id") != UNKNOWN_PLAYER)
        .groupBy(F.col("Match_Id").alias("match_id"), F.col("Player_Id").alias("player_id"))
        .agg(first.alias("row"))
        .select("match_id", "player_id", "row.team", "row.season")
    )


def team_stints(player_match: DataFrame) -> DataFrame:
    """Each player's unbroken runs of matches for one team, numbered in order of season and match.

    A return to an earlier team is a new stint; missed seasons do not end one, and a NULL team
    is a team of its own. The windows are per player, whose career is short.
    """
    career = Window.partitionBy("player_id").orderBy("season", "match_id")
    before = F.lag(F.struct("team")).over(career)
    moved = (before.isNull() | ~before["team"].eqNullSafe(F.col("team"))).cast("int")
    place = F.struct("season", "match_id")
    return (
        _line_up(player_match)
        .withColumn("moved", moved)
        .withColumn("stint", F.sum("moved").over(career))
        .groupBy("player_id", "stint")
        .agg(F.first("team").alias("team"), F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("matches"))
        .select(
            "player_id",
            "stint",
            "team",
            F.col("first.season").alias("first_season"),
            F.col("first.match_id").alias("first_match_id"),
            F.col("last.season").alias("last_season"),
            F.col("last.match_id").alias("last_match_id"),
            "matches",
        )
    )


def player_match_figures(player_match: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Batting, bowling and fielding figures of each player in each match, with the line-up.

    A player counts who is in the line-up or in any role of a delivery. Each delivery gives one
    row per role, which are summed before the shuffle. Figures without deliveries are 0.
    """

    def as_role(role: str, value: Column) -> Column:
        return F.when(F.col("role") == role, value)

    one, runs = F.lit(1), F.col("Runs_Scored")
    figures = {
        "runs": as_role("Striker", runs),
        "balls": as_role("Striker", one),
        "fours": as_role("Striker", (runs == 4).cast("int")),
        "sixes": as_role("Striker", (runs == 6).cast("int")),
        "dismissals": as_role("Player_Out", one),
        "balls_bowled": as_role("Bowler", one),
        "conceded": as_role("Bowler", runs + F.col("Wides") + F.col("Noballs")),
        "wickets": as_role("Bowler", F.col("Bowler_Wicket")),
        "fielding": as_role("Fielders", one),
    }
    roles = F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("player_id")) for r in ROLES])
    played = (
        deliveries.select(F.col("MatcH_id").alias("match_id"), "Runs_Scored", "Wides", "Noballs", "Bowler_Wicket", F.inline(roles))
        .where(F.col("player_id") != UNKNOWN_PLAYER)
        .groupBy("match_id", "player_id")
        .agg(*[total(value).alias(name) for name, value in figures.items()])
    )
    listed = _line_up(player_match).select("match_id", "player_id", "team", F.lit(True).alias("in_lineup"))
    return listed.join(played, ["match_id", "player_id"], "full").select(
        "match_id",
        "player_id",
        F.coalesce("in_lineup", F.lit(False)).alias("in_lineup"),
        "team",
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in figures],
    )


def matchups(fact: DataFrame) -> DataFrame:
    """Balls, runs, wickets and strike rate of every batter against every bowler they met."""
    return (
        fact.where((F.col("striker_id") != UNKNOWN_PLAYER) & (F.col("bowler_id") != UNKNOWN_PLAYER))
        .groupBy(F.col("striker_id").alias("batter_id"), "bowler_id")
        .agg(F.count("*").alias("balls"), total("Runs_Scored").alias("runs"), total("Bowler_Wicket").alias("wickets"))
        .withColumn("strike_rate", rate(F.col("runs"), F.col("balls"), 100.0))
    )


def player_team_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which team each player of the raw folder played for, from which match to which."""
    return team_stints(read_table(spark, raw_dir, "player_match"))


def fact_player_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The players' figures in each match, stored as a gold table and read back."""
    folder = f"{job_dir(spark, 'player_match_fact', raw_dir)}/gold"
    figures = player_match_figures(read_table(spark, raw_dir, "player_match"), read_table(spark, raw_dir, "ball_by_ball"))
    write_table(figures, folder, "fact_player_match")
    return read_table(spark, folder, "fact_player_match")


def batter_bowler_matchups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How each batter of the raw folder fared against each bowler."""
    return matchups(from_raw.fact_deliveries(spark, raw_dir))
