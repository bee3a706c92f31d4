"""Cleaning recipes that turn each raw cricket table into its silver form.

Each recipe is a ``df.transform`` chain of the general operators in
``matchlake.operators.cleaning``. Recipes never drop or merge rows unless stated: the
delivery count in silver always equals the raw count.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions import is_int_text, trim_spaces
from matchlake.operators.cleaning import (
    dedupe_by_key,
    drop_dead_columns,
    drop_sentinel_rows,
    sentinel_to_null,
    parse_date,
    resolve_id_or_name,
    safe_int,
    trim_strings,
)
from matchlake.plans.schema import DELIVERY_NONE_KEYS, PLAYER_MATCH_DEAD_COLUMNS

log = logging.getLogger(__name__)


def clean_teams(teams: DataFrame) -> DataFrame:
    """Trim names (spaces only) and keep the lowest-``Team_SK`` row of each ``Team_Id``."""
    return (
        teams.transform(trim_strings)
        .transform(lambda d: dedupe_by_key(d, ["Team_Id"], ["Team_SK"]))
        .select("Team_SK", "Team_Id", "Team_Name")
    )


def clean_players(players: DataFrame) -> DataFrame:
    """Trim text and parse ``DOB``; every row is kept, repeats included."""
    return players.transform(trim_strings).withColumn("DOB", parse_date("DOB"))


def clean_matches(matches: DataFrame) -> DataFrame:
    """Trim text, parse ``match_date`` and make ``Win_Margin`` an int; every row is kept."""
    return (
        matches.transform(trim_strings)
        .withColumn("match_date", parse_date("match_date"))
        .withColumn("Win_Margin", safe_int("Win_Margin"))
    )


def clean_player_match(player_match: DataFrame) -> DataFrame:
    """Drop the placeholder and unknown-player rows and the empty status columns, trim
    text and parse ``DOB``."""
    return (
        player_match.transform(lambda d: drop_sentinel_rows(d, "Player_Id"))
        .transform(lambda d: drop_dead_columns(d, PLAYER_MATCH_DEAD_COLUMNS))
        .transform(trim_strings)
        .withColumn("DOB", parse_date("DOB"))
    )


def clean_deliveries(deliveries: DataFrame, clean_team_rows: DataFrame) -> DataFrame:
    """Trim text, resolve the two team columns (id text or team name) to int ids, parse
    ``Match_Date`` and turn -1 "none" keys into NULL. The row count never changes.

    The team lookups are joined first; every other repair is then one projection.
    """
    teams = ["Team_Batting", "Team_Bowling"]
    resolved = resolve_id_or_name(deliveries, teams, clean_team_rows, "Team_Name", "Team_Id")
    types = dict(deliveries.dtypes)

    def repaired(c: str):
        if c in teams:
            return F.col(c)
        if c == "Match_Date":
            return parse_date(c)
        if c in DELIVERY_NONE_KEYS:
            return sentinel_to_null(c, types[c])
        if types[c] == "string":
            return trim_spaces(c)
        return F.col(c)

    return resolved.select(*[repaired(c).alias(c) for c in deliveries.columns])


def build_silver(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean whichever raw tables are present, teams first.

    Deliveries need the cleaned teams to resolve names; without teams they are left out
    (and a warning names the missing table). Unknown tables are warned about and omitted.
    """
    out: dict[str, DataFrame] = {}
    known = {"teams", "players", "match_info", "player_match", "ball_by_ball"}
    for name in raw:
        if name not in known:
            log.warning("no cleaning recipe for table %s; omitted from silver", name)
    if "teams" in raw:
        out["teams"] = clean_teams(raw["teams"])
    if "players" in raw:
        out["players"] = clean_players(raw["players"])
    if "match_info" in raw:
        out["match_info"] = clean_matches(raw["match_info"])
    if "player_match" in raw:
        out["player_match"] = clean_player_match(raw["player_match"])
    if "ball_by_ball" in raw:
        if "teams" in out:
            out["ball_by_ball"] = clean_deliveries(raw["ball_by_ball"], out["teams"])
        else:
            log.warning("ball_by_ball left out of silver: it needs the teams table to resolve team names")
    return out


def team_name_resolution(deliveries: DataFrame, clean_team_rows: DataFrame) -> DataFrame:
    """How each distinct raw team text of the two delivery team columns resolves.

    Values are counted before they are joined: the two columns are unpivoted into one
    (value, rows) aggregate, so the lookup join sees one row per distinct text rather
    than one per delivery.
    """
    values = (
        deliveries.select(F.explode(F.array("Team_Batting", "Team_Bowling")).alias("raw_value"))
        .where(F.col("raw_value").isNotNull())
        .groupBy("raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    resolved = resolve_id_or_name(
        values.withColumn("team_id", F.col("raw_value")), ["team_id"], clean_team_rows, "Team_Name", "Team_Id"
    )
    method = (
        F.when(is_int_text("raw_value"), F.lit("id"))
        .when(F.col("team_id").isNotNull(), F.lit("name"))
        .otherwise(F.lit("unresolved"))
    )
    return resolved.select("raw_value", "team_id", method.alias("method"), "rows")
