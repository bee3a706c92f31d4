"""The reports on a small hand-made star: namesakes, ties, NULL and unknown keys, a NULL
term, a runless season and text 'NULL' as a team. Expected rows were worked out by hand."""

from __future__ import annotations

import pytest

from matchlake.plans import reports


@pytest.fixture(scope="module")
def star(spark):
    dim_player = spark.createDataFrame(
        [(1, "Asha"), (2, "Bo"), (3, "Bo"), (4, "Cy")], "Player_Id bigint, Player_Name string"
    )
    dim_match = spark.createDataFrame(
        [
            (10, 2011, "North", "Reds", "Reds"),
            (11, 2011, "South", "Reds", "Blues"),
            (12, 2012, None, None, "Reds"),
            (13, 2012, "North", "Blues", None),
            (14, 2012, "North", "Blues", "NULL"),
        ],
        "match_id bigint, Season_Year int, Venue_Name string, Toss_Winner string, match_winner string",
    )
    fact = spark.createDataFrame(
        [
            (10, 2011, 1, 4, 1, 1, 4, 0, 0, 0, "Not Applicable"),
            (10, 2011, 1, 4, 6, 2, 0, 1, 0, 0, "not applicable"),
            (10, 2011, 2, 4, 7, 1, 6, 0, 1, 0, "Not Applicable"),
            (11, 2011, 3, 1, 7, 1, 6, 0, 0, 0, None),
            (11, 2011, 3, 1, 7, 2, 0, 0, 0, 1, "caught"),
            (12, 2012, 9, 1, 2, 1, 4, None, 0, 0, "run out"),
            (99, 2012, None, 4, 20, 1, 1, 0, 0, 1, "Caught"),
            (13, 2013, 1, 4, 1, None, 0, 0, 0, 0, "Not Applicable"),
        ],
        "match_id bigint, season int, striker_id bigint, bowler_id bigint, Over_id int, Ball_id int, "
        "Runs_Scored int, Wides int, Noballs int, Bowler_Wicket int, Out_type string",
    )
    return {"dim_player": dim_player, "dim_match": dim_match, "fact": fact}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_wins_per_team(star):
    assert rows(reports.wins_per_team(star["dim_match"])) == [("Reds", 2), ("Blues", 1), ("NULL", 1)]


def test_wins_per_season(star):
    assert rows(reports.wins_per_season(star["dim_match"])) == [
        (2011, "Blues", 1),
        (2011, "Reds", 1),
        (2012, "NULL", 1),
        (2012, "Reds", 1),
    ]


def test_toss_win_correlation(star):
    assert rows(reports.toss_win_correlation(star["dim_match"])) == [(2011, 50.0), (2012, 0.0)]


def test_top_run_scorers_keeps_namesakes_apart(star):
    assert rows(reports.top_run_scorers(star["fact"], star["dim_player"])) == [("Bo", 6), ("Bo", 6), ("Asha", 4)]


def test_top_strike_rates(star):
    out = rows(reports.top_strike_rates(star["fact"], star["dim_player"], min_balls=2))
    assert out == [("Bo", 300.0, 6, 2), ("Asha", 200.0, 4, 2)]


def test_boundary_counts(star):
    out = rows(reports.boundary_counts(star["fact"], star["dim_player"]))
    assert out == [("Asha", 1, 0, 1), ("Bo", 0, 1, 1), ("Bo", 0, 1, 1)]


def test_top_wicket_takers(star):
    assert rows(reports.top_wicket_takers(star["fact"], star["dim_player"])) == [("Asha", 1), ("Cy", 1)]


def test_best_economy_rates_null_term_drops_runs_not_ball(star):
    out = rows(reports.best_economy_rates(star["fact"], star["dim_player"], min_balls=2))
    assert out == [("Asha", 12.0, 6, 3), ("Cy", 19.5, 13, 4)]


def test_dismissal_type_mix_keeps_case(star):
    assert rows(reports.dismissal_type_mix(star["fact"])) == [("Caught", 1), ("caught", 1), ("run out", 1)]


def test_dismissal_share_sums_to_100(star):
    out = rows(reports.dismissal_share(star["fact"]))
    assert [r[:2] for r in out] == [("Caught", 1), ("caught", 1), ("run out", 1)]
    assert sum(r[2] for r in out) == pytest.approx(100.0)


def test_runs_per_season_runless_season_is_zero(star):
    assert rows(reports.runs_per_season(star["fact"])) == [(2011, 16), (2012, 5), (2013, 0)]


def test_top_scoring_venues(star):
    assert rows(reports.top_scoring_venues(star["fact"], star["dim_match"])) == [("North", 10), ("South", 6)]


def test_powerplay_run_share_runless_season_is_null(star):
    assert rows(reports.powerplay_run_share(star["fact"])) == [(2011, 25.0), (2012, 80.0), (2013, None)]


def test_leaderboard_cut_is_n(star):
    assert len(rows(reports.top_run_scorers(star["fact"], star["dim_player"], n=1))) == 1
