"""Where a match's three sources disagree: its record, its line-up and its deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions import trim_spaces
from matchlake.plans.players import ROLES, UNKNOWN_PLAYER
from matchlake.sources.tables import read_table


def _same(a: str, b: str) -> Column:
    """Equality in which a NULL equals nothing."""
    return F.coalesce(F.col(a) == F.col(b), F.lit(False))


def match_issues(matches: DataFrame, player_match: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per match and issue, with the number of players concerned.

    A match's latest record counts, and every player listed for it other than the placeholder.
    ``no_record``, ``no_lineup`` and ``no_deliveries`` name a source without the match;
    ``not_in_lineup`` counts players who took part in a delivery but are not listed;
    ``winner_differs`` and ``award_differs`` count those whose own row contradicts the record's
    winner or player of the match. Deliveries are reduced to their players before the shuffle.
    """
    latest = F.struct(trim_spaces("match_winner").alias("winner"), trim_spaces("ManOfMach").alias("best"))
    record = matches.groupBy("match_id").agg(F.max_by(latest, "Match_SK").alias("record")).select("match_id", "record.*", F.lit(True).alias("recorded"))
    won = F.col("IsPlayers_Team_won")
    listed = (
        player_match.where(F.col("Player_Id") != UNKNOWN_PLAYER)
        .withColumns({"match_id": F.col("Match_Id"), "team": trim_spaces("Player_team"), "name": trim_spaces("Player_Name")})
        .join(record, "match_id", "left")
        .select(
            "match_id",
            F.col("Player_Id").alias("player_id"),
            F.lit(True).alias("listed"),
            F.lit(False).alias("played"),
            (((won == 1) & ~_same("team", "winner")) | ((won == 0) & _same("team", "winner"))).alias("winner_differs"),
            ((F.col("is_manofThematch") == 1) & ~_same("name", "best")).alias("award_differs"),
        )
    )
    # The placeholder becomes NULL, so that a match keeps its deliveries even if it knows no player.
    players = F.array(*[F.when(F.col(r) != UNKNOWN_PLAYER, F.col(r)) for r in ROLES])
    no = F.lit(False)
    played = (
        deliveries.select(F.col("MatcH_id").alias("match_id"), F.explode(players).alias("player_id"))
        .distinct()
        .select("match_id", "player_id", no.alias("listed"), F.lit(True).alias("played"), no.alias("winner_differs"), no.alias("award_differs"))
    )
    flags = ["listed", "played", "winner_differs", "award_differs"]
    people = listed.union(played).groupBy("match_id", "player_id").agg(*[F.coalesce(F.bool_or(f), no).alias(f) for f in flags])
    found = people.groupBy("match_id").agg(
        F.bool_or("listed").alias("listed"),
        F.bool_or("played").alias("played"),
        F.count_if(F.col("player_id").isNotNull() & ~F.col("listed")).alias("not_in_lineup"),
        *[F.count_if(f).alias(f) for f in flags[2:]],
    )
    lacks = {"no_record": "recorded", "no_lineup": "listed", "no_deliveries": "played"}
    about = {"not_in_lineup": F.col("listed"), "winner_differs": F.col("recorded"), "award_differs": F.col("recorded")}

    def issue(name: str, applies: Column, count: Column) -> Column:
        return F.when(applies, F.struct(F.lit(name).alias("issue"), count.cast("bigint").alias("players")))

    issues = [issue(name, F.col(source).isNull() | ~F.col(source), F.lit(0)) for name, source in lacks.items()]
    issues += [issue(name, known & (F.col(name) > 0), F.col(name)) for name, known in about.items()]
    return found.join(record.select("match_id", "recorded"), "match_id", "full").select("match_id", F.inline(F.array_compact(F.array(*issues))))


def match_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Disagreements between the match records, line-ups and deliveries of the raw folder."""
    return match_issues(*[read_table(spark, raw_dir, t) for t in ("match_info", "player_match", "ball_by_ball")])
