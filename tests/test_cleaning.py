"""Cleaning recipes on made-up rows: team resolution, sentinel keys, dedupe and row counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchlake.operators.cleaning import dedupe_by_key, nullify_sentinel_keys, resolve_id_or_name
from matchlake.plans import gold, silver


def test_resolve_id_or_name(spark):
    teams = spark.createDataFrame(
        [(0, 2, "Reds"), (1, 5, "Reds"), (2, 3, " Blues "), (3, 4, "Greens\t")],
        "Team_SK bigint, Team_Id bigint, Team_Name string",
    )
    deliveries = spark.createDataFrame(
        [(1, "Reds"), (2, " Blues"), (3, "99"), (4, "Unknown XI"), (5, None), (6, "Greens"), (7, "reds"), (8, "+7")],
        "k int, team string",
    )
    out = resolve_id_or_name(deliveries, ["team"], silver.clean_teams(teams), "Team_Name", "Team_Id")
    got = dict((r["k"], r["team"]) for r in out.collect())
    assert got == {1: 2, 2: 3, 3: 99, 4: None, 5: None, 6: None, 7: None, 8: 7}
    assert out.count() == deliveries.count()


def test_clean_teams_lowest_sk_wins(spark):
    teams = spark.createDataFrame(
        [(104, 5, " Copper "), (4, 5, "  Copper"), (9, 10, "East\t")], "Team_SK bigint, Team_Id bigint, Team_Name string"
    )
    got = sorted(tuple(r) for r in silver.clean_teams(teams).collect())
    assert got == [(4, 5, "Copper"), (9, 10, "East\t")]


def test_nullify_sentinel_keys_only_listed(spark):
    df = spark.createDataFrame([(-1, -1, 3)], "Player_Out bigint, Striker bigint, Fielders bigint")
    row = nullify_sentinel_keys(df, ["Player_Out", "Fielders", "Absent"]).collect()[0]
    assert (row["Player_Out"], row["Striker"], row["Fielders"]) == (None, -1, 3)


def test_dedupe_is_deterministic_on_ties(spark):
    df = spark.createDataFrame([(1, 10, "b"), (1, 10, "a"), (1, 11, "0"), (2, 5, None)], "k int, sk int, v string")
    got = sorted(tuple(r) for r in dedupe_by_key(df, ["k"], ["sk"]).collect())
    assert got == [(1, 10, "a"), (2, 5, None)]


def test_player_match_drops_placeholder_and_null_ids(spark):
    pm = spark.createDataFrame(
        [(1, 1, -1, "N/A", None, None), (2, 1, None, "x", None, None), (3, 1, 7, " Kit ", None, None)],
        "Player_match_SK bigint, Match_Id bigint, Player_Id bigint, DOB string, Batting_Status string, Bowling_Status string",
    )
    out = silver.clean_player_match(pm)
    assert out.columns == ["Player_match_SK", "Match_Id", "Player_Id", "DOB"]
    assert [tuple(r) for r in out.collect()] == [(3, 1, 7, None)]


def test_fact_keeps_every_delivery(spark, sf001):
    from matchlake.plans import from_raw

    raw = spark.read.parquet(f"{sf001}/ball_by_ball.parquet")
    fact = from_raw.fact_deliveries(spark, sf001)
    assert fact.count() == raw.count()
    assert fact.where(F.col("player_out_id") == -1).count() == 0


def test_dimension_keys_unique(spark, sf001):
    from matchlake.plans import from_raw

    for name, key in [("dim_team", "Team_Id"), ("dim_player", "Player_Id"), ("dim_match", "match_id"), ("dim_date", "date_key")]:
        dim = getattr(from_raw, name)(spark, sf001)
        assert dim.count() == dim.select(key).distinct().count(), name


def test_results_survive_repartitioning(spark, sf001):
    from matchlake.plans import from_raw, reports

    fact = from_raw.fact_deliveries(spark, sf001)
    players = from_raw.dim_player(spark, sf001)
    a = [tuple(r) for r in reports.top_run_scorers(fact, players).collect()]
    b = [tuple(r) for r in reports.top_run_scorers(fact.repartition(13, "Over_id"), players.repartition(3)).collect()]
    assert a == b


def test_star_builder_names_missing_table(spark):
    import pytest

    with pytest.raises(KeyError, match="players"):
        gold.build_star({"teams": None, "match_info": None, "ball_by_ball": None})


def test_team_name_resolution_methods(spark):
    teams = spark.createDataFrame([(0, 2, "Reds"), (1, 5, " Blues ")], "Team_SK bigint, Team_Id bigint, Team_Name string")
    # Made-up team texts: a signed id, padded names, an unknown side, an id beyond int range.
    deliveries = spark.createDataFrame(
        [("+7", " Reds"), ("Blues", "Unknown XI"), ("99999999999", None), (" Reds", "+7")],
        "Team_Batting string, Team_Bowling string",
    )
    got = {r["raw_value"]: (r["team_id"], r["method"], r["rows"]) for r in silver.team_name_resolution(deliveries, silver.clean_teams(teams)).collect()}
    assert got == {
        "+7": (7, "id", 2),
        " Reds": (2, "name", 2),
        "Blues": (5, "name", 1),
        "Unknown XI": (None, "unresolved", 1),
        "99999999999": (None, "id", 1),
    }
