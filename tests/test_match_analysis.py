"""Reconciled matches, chases, adjusted ratings and repeated deliveries, on small inputs."""

from __future__ import annotations

import numpy as np
import pytest

from matchlake.plans import chases, ratings, reconciliation, reports
from matchlake.sources.tables import read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_issues_of_matches(spark):
    matches = spark.createDataFrame(
        [(1, 1, "Blues", "Ann"), (2, 1, "Reds ", "Ann"), (3, 2, None, None), (4, 4, "Reds", "Ann")],
        "Match_SK long, match_id long, match_winner string, ManOfMach string",
    )
    line_up = spark.createDataFrame(
        [
            (1, 7, "Reds", "Ann", 1, 1),
            (1, 8, "Blues", "Bob", 0, 1),
            (1, 9, "Reds", "Cat", 0, 0),
            (1, -1, "Reds", "N/A", 0, 1),
            (2, 7, None, "Ann", 1, 0),
            (3, 7, "Reds", "Ann", 1, 1),
            (5, -1, None, None, None, None),
        ],
        "Match_Id long, Player_Id long, Player_team string, Player_Name string, IsPlayers_Team_won int, is_manofThematch int",
    )
    balls = spark.createDataFrame(
        [(1, 7, None, 8, -1, 5), (1, 6, 7, 8, 6, -1), (4, -1, None, -1, -1, None)],
        "MatcH_id long, Striker long, Non_Striker long, Bowler long, Player_Out long, Fielders long",
    )
    assert rows(reconciliation.match_issues(matches, line_up, balls)) == [
        (1, "award_differs", 1),
        (1, "not_in_lineup", 2),
        (1, "winner_differs", 1),
        (2, "no_deliveries", 0),
        (2, "winner_differs", 1),
        (3, "no_deliveries", 0),
        (3, "no_record", 0),
        (4, "no_lineup", 0),
    ]


CHASE = "MatcH_id long, Innings_No int, Over_id int, Season int, Runs_Scored int, Extra_runs int, Player_Out long"


def test_states_of_a_chase(spark):
    balls = [(1, 1, 1, 2017, 6, 1, -1), (1, 2, 1, 2017, 4, None, 9), (1, 2, 3, 2017, None, 4, -1), (2, 2, 1, 2017, 4, 0, -1)]
    states = chases.chase_states(spark.createDataFrame(balls, CHASE))
    assert rows(states.select("match_id", "over", "season", "runs_needed", "wickets_lost", "chase_won")) == [
        (1, 1, 2017, 4, 1, True),
        (1, 3, 2017, 0, 1, True),
    ]
    assert [r.win_probability for r in chases.win_probabilities(states).orderBy("over").collect()] == [0.5, 1.0]


def test_chances_beat_the_share_of_chases_won(spark, sf001):
    states = chases.chase_states(read_table(spark, sf001, "ball_by_ball"))
    learned = states.where(states.season <= chases.TRAIN_LAST_SEASON).select("match_id", "chase_won").distinct().toPandas()
    scored = chases.win_probabilities(states).toPandas()
    assert scored["win_probability"].between(0, 1).all()
    won = scored["chase_won"].astype(float)
    assert ((scored["win_probability"] - won) ** 2).mean() < ((learned["chase_won"].mean() - won) ** 2).mean()


BALLS = "Striker long, Bowler long, Runs_Scored int"


def test_ratings_are_the_least_squares_solution(spark):
    draw = np.random.default_rng(3)
    batter, bowler = draw.integers(0, 6, 3000) % 5, draw.integers(0, 8, 3000) % 7
    runs = draw.poisson(0.5 + 0.3 * batter + 0.1 * bowler)
    balls = list(zip(batter.tolist(), bowler.tolist(), runs.tolist())) + [(-1, 2, 6), (2, -1, 6), (1, 1, None)]
    found = {(r.role, r.player_id): r for r in ratings.adjusted_ratings(spark.createDataFrame(balls, BALLS)).collect()}
    design = np.hstack([np.eye(5)[batter], np.eye(7)[bowler]])
    effects = np.linalg.solve(design.T @ design + ratings.PENALTY * np.eye(12), design.T @ (runs - runs.mean()))
    players = [("batter", i) for i in range(5)] + [("bowler", i) for i in range(7)]
    assert set(found) == set(players)
    for player, effect in zip(players, effects):
        assert found[player].adjusted_rate == pytest.approx(100 * (runs.mean() + effect), rel=1e-3)
    assert found["batter", 0].balls == (batter == 0).sum()
    assert found["batter", 0].raw_rate == pytest.approx(100 * runs[batter == 0].mean())


def test_ratings_of_no_deliveries(spark):
    assert ratings.adjusted_ratings(spark.createDataFrame([], BALLS)).collect() == []


def test_copies_that_differ_only_in_where_a_null_stands(spark):
    balls = [(1, 1, 1, 1, None, 5), (1, 1, 1, 1, 5, None), (1, 1, 1, 2, None, 5), (1, 1, 1, 2, None, 5), (1, 1, None, 3, 1, 1), (1, 1, None, 3, 1, 1), (1, 1, 2, 1, 0, 0)]
    columns = "MatcH_id long, Innings_No int, Over_id int, Ball_id int, Runs_Scored int, Extra_runs int"
    assert rows(reports.duplicate_delivery_report(spark.createDataFrame(balls, columns))) == [
        (1, 1, 1, 1, 2, False),
        (1, 1, 1, 2, 2, True),
        (1, 1, None, 3, 2, True),
    ]
