"""Scorecards on a hand-worked innings, and releases that would lose rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchlake.plans import release, scorecards
from matchlake.plans.schema import RAW_TABLES
from matchlake.sources.tables import read_tables

DELIVERY = (
    "MatcH_id long, Innings_No int, Over_id int, Ball_id int, Striker long, Non_Striker long, Bowler long, Player_Out long, "
    "Runs_Scored int, Extra_runs int, Wides int, Noballs int, Bowler_Wicket int, Out_type string"
)


def test_scorecard_of_a_hand_worked_innings(spark):
    rows = [
        (1, 1, 1, 3, 12, 11, 20, -1, None, 2, 0, 0, 0, "Not Applicable"),
        (1, 1, 1, 1, 11, 12, 20, -1, 4, 0, 0, 0, 0, "Not Applicable"),
        (1, 1, 1, 1, 11, 12, 20, -1, 4, 0, 0, 0, 0, "Not Applicable"),
        (1, 1, 1, 2, 11, 12, 20, 13, 0, 1, 1, 0, 0, "run out "),
        (1, 1, 2, 1, 12, 11, 21, 12, 0, 0, 0, 0, 1, " bowled"),
        (1, 2, 1, 1, -1, None, -1, -1, 1, None, 0, 0, 0, None),
    ]
    players = spark.createDataFrame([(11, "Ann"), (20, "Bo")], "Player_Id long, Player_Name string")
    cards = scorecards.scorecards(spark.createDataFrame(rows, DELIVERY), players).orderBy("innings").collect()
    first, second = (card.asDict(recursive=True) for card in cards)

    def plain(records):
        return [tuple(r.values()) for r in records]

    assert (first["total"], first["wickets"]) == (7, 2)
    assert plain(first["batting"]) == [
        (11, "Ann", 4, 2, None, None),
        (12, None, 0, 2, "bowled", 21),
        (13, None, 0, 0, "run out", None),
    ]
    assert plain(first["bowling"]) == [(20, "Bo", 3, 5, 0), (21, None, 1, 0, 1)]
    assert plain(first["falls"]) == [(13, 1, 2, 5), (12, 2, 1, 7)]
    assert second == {"match_id": 1, "innings": 2, "total": 1, "wickets": 0, "batting": [], "bowling": [], "falls": []}


def test_a_release_that_loses_keys_is_refused_as_a_whole(spark, data_dir, tmp_path):
    raw = read_tables(spark, f"{data_dir}/sf0.001", RAW_TABLES)
    match = raw["ball_by_ball"].agg(F.min("MatcH_id")).first()[0]
    store = str(tmp_path / "store")

    first = release.release_gold(spark, raw, store).collect()
    assert all(r["released"] and r["lost_keys"] == 0 and r["rows"] == r["served_rows"] for r in first)
    served = release.served_folder(spark, store)

    more_teams = raw["teams"].union(spark.createDataFrame([(999, 999, "New")], raw["teams"].schema))
    broken = raw | {"teams": more_teams, "ball_by_ball": raw["ball_by_ball"].where(F.col("MatcH_id") != match)}
    refused = {r["table"]: r for r in release.release_gold(spark, broken, store).collect()}
    assert not any(r["released"] for r in refused.values())
    assert {t: r["lost_keys"] for t, r in refused.items() if r["lost_keys"]} == {"fact_deliveries": 1}
    assert refused["dim_team"]["rows"] == refused["dim_team"]["served_rows"] + 1
    assert release.served_folder(spark, store) == served

    later = release.release_gold(spark, raw | {"teams": more_teams}, store).collect()
    assert all(r["released"] for r in later)
    assert release.served_gold(spark, store)["dim_team"].where("Team_Id = 999").count() == 1
