"""The gold star schema: four dimensions and the delivery fact, built from silver tables.

The fact points to ``dim_match`` by ``match_id``, to ``dim_date`` by ``date_key``, to
``dim_team`` in two roles and to ``dim_player`` in four. ``dim_match`` holds teams as names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions import date_key
from matchlake.operators.modelling import calendar, dimension, fact_projection

DIM_PLAYER_COLUMNS = ("Player_Id", "Player_Name", "DOB", "Batting_hand", "Bowling_skill", "Country_Name")
DIM_MATCH_COLUMNS = (
    "match_id",
    "Team1",
    "Team2",
    "match_date",
    "Season_Year",
    "Venue_Name",
    "City_Name",
    "Toss_Winner",
    "match_winner",
    "Toss_Name",
    "Win_Type",
    "Win_Margin",
    "Outcome_Type",
    "ManOfMach",
)
FACT_KEYS = {
    "match_id": "MatcH_id",
    "batting_team_id": "Team_Batting",
    "bowling_team_id": "Team_Bowling",
    "striker_id": "Striker",
    "non_striker_id": "Non_Striker",
    "bowler_id": "Bowler",
    "player_out_id": "Player_Out",
    "season": "Season",
}
FACT_MEASURES = (
    "Over_id",
    "Ball_id",
    "Innings_No",
    "Runs_Scored",
    "Extra_runs",
    "Wides",
    "Legbyes",
    "Byes",
    "Noballs",
    "Bowler_Extras",
    "Bowler_Wicket",
    "Out_type",
)


def dim_team(clean_team_rows: DataFrame) -> DataFrame:
    """Team id and name, one row per ``Team_Id`` (silver teams are already deduplicated)."""
    return clean_team_rows.select("Team_Id", "Team_Name")


def dim_player(clean_player_rows: DataFrame) -> DataFrame:
    """One row per ``Player_Id`` from its lowest-``PLAYER_SK`` row."""
    return dimension(clean_player_rows, "Player_Id", ["PLAYER_SK"], DIM_PLAYER_COLUMNS)


def dim_match(clean_match_rows: DataFrame) -> DataFrame:
    """One row per ``match_id`` from its lowest-``Match_SK`` row: later corrections do not win."""
    return dimension(clean_match_rows, "match_id", ["Match_SK"], DIM_MATCH_COLUMNS)


def dim_date(clean_match_rows: DataFrame) -> DataFrame:
    """Distinct non-NULL match dates of every match row, with key and parts."""
    return calendar(clean_match_rows, "match_date")


def fact_deliveries(clean_delivery_rows: DataFrame) -> DataFrame:
    """One row per delivery: renamed keys, season, date key and carried measures."""
    with_key = clean_delivery_rows.withColumn("_date_key", date_key("Match_Date"))
    keys = dict(FACT_KEYS)
    out = fact_projection(with_key, keys, ["_date_key", *FACT_MEASURES])
    return out.withColumnRenamed("_date_key", "date_key")


def build_star(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """All five gold tables from a silver table set; a missing input is named in the error."""
    for need in ("teams", "players", "match_info", "ball_by_ball"):
        if need not in silver:
            raise KeyError(f"the star schema needs the silver table {need!r}, which is missing")
    return {
        "dim_team": dim_team(silver["teams"]),
        "dim_player": dim_player(silver["players"]),
        "dim_match": dim_match(silver["match_info"]),
        "dim_date": dim_date(silver["match_info"]),
        "fact_deliveries": fact_deliveries(silver["ball_by_ball"]),
    }


def star_integrity(star: Mapping[str, DataFrame]) -> DataFrame:
    """Per fact key role: NULL keys, dangling references and distinct dangling keys.

    The fact is first reduced to (role, key, rows) with one explode and a partial
    aggregate, so every dimension check joins distinct keys, not deliveries. A hot key
    therefore costs one row per task, never a skewed join partition.
    """
    fact = star["fact_deliveries"]
    roles = [
        ("match", "match_id", "dim_match", "match_id"),
        ("batting_team", "batting_team_id", "dim_team", "Team_Id"),
        ("bowling_team", "bowling_team_id", "dim_team", "Team_Id"),
        ("striker", "striker_id", "dim_player", "Player_Id"),
        ("non_striker", "non_striker_id", "dim_player", "Player_Id"),
        ("bowler", "bowler_id", "dim_player", "Player_Id"),
        ("player_out", "player_out_id", "dim_player", "Player_Id"),
        ("date", "date_key", "dim_date", "date_key"),
    ]
    keyed = (
        fact.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(r).alias("role"), F.lit(d).alias("dim"), F.col(c).cast("bigint").alias("key"))
                        for r, c, d, _ in roles
                    ]
                )
            ).alias("k")
        )
        .select("k.role", "k.dim", "k.key")
        .groupBy("role", "dim", "key")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    dims = None
    for dim_name, dim_key in sorted({(d, k) for _, _, d, k in roles}):
        part = star[dim_name].select(F.lit(dim_name).alias("dim"), F.col(dim_key).cast("bigint").alias("key"))
        dims = part if dims is None else dims.unionByName(part)
    present = dims.where(F.col("key").isNotNull()).distinct().withColumn("present", F.lit(True))
    checked = keyed.join(present, ["dim", "key"], "left")
    dangling = F.col("key").isNotNull() & F.col("present").isNull()
    return checked.groupBy("role").agg(
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(dangling, F.col("rows"))), F.lit(0)).cast("bigint").alias("dangling"),
        F.count(F.when(dangling, F.lit(1))).alias("distinct_dangling"),
    )
