"""Row-contract rules on small made-up tables, including odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchlake.operators import quality
from matchlake.plans import validation
from matchlake.plans.schema import CONTRACTS

DELIVERY_DDL = (
    "MatcH_id bigint, Over_id int, Ball_id int, Innings_No int, Team_Batting string, Runs_Scored int, "
    "Wides int, Bowler_Extras int, Match_Date string"
)


def _deliveries(spark, rows):
    # Made-up deliveries with only the columns these rules look at.
    return spark.createDataFrame(rows, DELIVERY_DDL)


def _violations(df, table):
    contract = CONTRACTS[table]
    return sorted(
        (r["column_name"], r["rule"], r["value"])
        for r in df.select(F.inline(quality.violations_array(df, contract))).collect()
    )


def test_delivery_rules_first_failure_wins(spark):
    df = _deliveries(
        spark,
        [
            (1, 1, 1, 1, "Ironvale Titans", -1, -1, -1, " 3/7/2011"),
            (1, 1, 2, 1, " NA ", None, 0, 0, "13/45/2011"),
            (1, 1, 3, 1, "7.0", 4, 0, 0, "N/A"),
        ],
    )
    got = _violations(df.where(F.col("Ball_id") == 1), "ball_by_ball")
    assert ("Team_Batting", "type", "Ironvale Titans") in got
    assert ("Runs_Scored", "non_negative", "-1") in got
    assert ("Wides", "non_negative", "-1") in got
    assert ("Match_Date", "date_format", " 3/7/2011") in got
    assert not any(c == "Bowler_Extras" for c, _, _ in got)
    second = _violations(df.where(F.col("Ball_id") == 2), "ball_by_ball")
    assert ("Runs_Scored", "required", None) in second
    assert not any(c in ("Team_Batting", "Match_Date") for c, _, _ in second)
    third = _violations(df.where(F.col("Ball_id") == 3), "ball_by_ball")
    assert [v for v in third if v[0] in df.columns] == []
    # Required columns absent from this partial table are reported as drift.
    assert ("Bowled", "required", None) in third


def test_required_sentinel_string(spark):
    teams = spark.createDataFrame([(1, 2, " NA "), (2, 3, "n/a"), (3, 4, None)], "Team_SK bigint, Team_Id bigint, Team_Name string")
    got = validation.table_violations(teams, "teams").collect()
    assert sorted((r["Team_SK"], r["rule"], r["value"]) for r in got) == [(1, "required", " NA "), (3, "required", None)]


def test_summary_counts_rows_not_violations(spark):
    teams = spark.createDataFrame(
        [(1, 2, "A"), (1, 2, "A"), (2, None, "")], "Team_SK bigint, Team_Id bigint, Team_Name string"
    )
    row = quality.summary(teams, CONTRACTS["teams"]).collect()[0]
    assert (row["total"], row["validated"], row["passed"], row["failed"], row["is_valid"]) == (3, 3, 2, 1, False)


def test_empty_table_is_valid(spark):
    teams = spark.createDataFrame([], "Team_SK bigint, Team_Id bigint, Team_Name string")
    row = quality.summary(teams, CONTRACTS["teams"]).collect()[0]
    assert (row["total"], row["failed"], row["is_valid"]) == (0, 0, True)


def test_schema_drift_fails_every_row(spark):
    teams = spark.createDataFrame([(1, 2, "A", "x")], "Team_SK bigint, Team_Id bigint, Team_Name string, Extra string")
    drift = quality.schema_drift(teams, CONTRACTS["teams"]).collect()[0]
    assert drift["unexpected_columns"] == ["Extra"] and drift["rows_failing"] == 1
    assert quality.summary(teams, CONTRACTS["teams"]).collect()[0]["failed"] == 1
    players = spark.createDataFrame([(1, 2, "P")], "PLAYER_SK bigint, Player_Id bigint, Player_Name string")
    drift = quality.schema_drift(players, CONTRACTS["players"]).collect()[0]
    assert drift["missing_required"] == [] and drift["rows_failing"] == 0
    assert drift["missing_optional"] == sorted(["DOB", "Batting_hand", "Bowling_skill", "Country_Name"])


def test_examples_rank_repeats_consecutively(spark):
    teams = spark.createDataFrame(
        [(5, 1, ""), (5, 1, ""), (1, 2, "ok"), (3, 3, "NULL")] + [(10 + i, 10 + i, "N/A") for i in range(5)],
        "Team_SK bigint, Team_Id bigint, Team_Name string",
    )
    ex = quality.examples(teams, CONTRACTS["teams"], 5).orderBy("row_rank").collect()
    assert [r["row_rank"] for r in ex] == [1, 2, 3, 4, 5]
    assert [r["value"] for r in ex][:3] == ["NULL", "", ""]
    assert {r["more_failing_rows"] for r in ex} == {3}


def test_nan_is_missing(spark):
    pm = spark.createDataFrame(
        [(1, float("nan"), 1, 1), (2, 1.0, 1, -1)], "Player_match_SK bigint, PlayerMatch_key double, Match_Id bigint, Player_Id bigint"
    )
    got = validation.table_violations(pm, "player_match").collect()
    assert [(r["Player_match_SK"], r["column_name"], r["rule"]) for r in got] == [(1, "PlayerMatch_key", "required")]


def test_date_format_report_skips_sentinels(spark):
    players = spark.createDataFrame(
        [(1, 1, "a", "16/44/2011"), (2, 2, "b", " 4/8/2011"), (3, 3, "c", "N/A"), (4, 4, "d", "2011-04-08"), (5, 5, "e", "2011-04-08")],
        "PLAYER_SK bigint, Player_Id bigint, Player_Name string, DOB string",
    )
    got = sorted(tuple(r) for r in validation.date_format_report({"players": players}).collect())
    assert got == [("players", "DOB", " 4/8/2011", 1), ("players", "DOB", "2011-04-08", 2)]
