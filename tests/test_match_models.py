"""Name links, innings states, survival, team strengths and drift, on small inputs worked by hand or brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from matchlake.operators.similarity import within_edits
from matchlake.plans import drift, innings_states, player_names, reports, team_strengths


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def edit_distance(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        here = [i]
        for j, y in enumerate(b, 1):
            here.append(min(last[j] + 1, here[-1] + 1, last[j - 1] + (x != y)))
        last = here
    return last[-1]


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_similar_texts_equal_an_all_pairs_comparison(spark, edits):
    draw = random.Random(edits)
    texts, names = ({"", "é", "ab", *("".join(draw.choices("abé ", k=draw.randint(1, 9))) for _ in range(90))} for _ in range(2))
    found = within_edits(
        spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame([(n,) for n in names], "name string"), edits
    )
    want = [(t, n, edit_distance(t, n)) for t in texts for n in names]
    assert rows(found) == sorted((w for w in want if w[2] <= edits), key=repr)
    plan = found._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_names_are_linked_to_players(spark):
    players = spark.createDataFrame(
        [(1, "Ann  Lee"), (1, "ANN LEE "), (2, "Ann Lea"), (3, "Bo Ek"), (4, "bo ek"), (5, "N/A"), (6, None)], "Player_Id long, Player_Name string"
    )
    texts = spark.createDataFrame([("ann lee",), (" ANN\tLEE",), ("Ann Lex",), ("Bo Ek",), ("Zoe",), ("NULL",), (None,)], "text string")
    assert rows(player_names.match_names(texts, players)) == [
        ("ann lee", "ann lea", 1, 1, 1),
        ("ann lee", "ann lee", 0, 1, 1),
        ("ann lex", "ann lea", 1, 1, None),
        ("ann lex", "ann lee", 1, 1, None),
        ("bo ek", "bo ek", 0, 2, None),
        ("zoe", None, None, 0, None),
    ]


BALL = "MatcH_id long, Innings_No int, Over_id int, Ball_id int, Runs_Scored int, Extra_runs int, Wides int, Noballs int, Player_Out long"


def test_expected_runs_of_a_hand_solved_chain(spark):
    # Match 1: 4, a wide, 2. Match 2: a wicket, then 1. Rows repeated and of the second innings don't count.
    balls = [
        (1, 1, 1, 1, 4, 0, 0, 0, -1), (1, 1, 1, 2, 0, 1, 1, 0, -1), (1, 1, 1, 3, 2, None, 0, 0, -1),
        (2, 1, 1, 1, 0, 0, 0, 0, 9), (2, 1, 1, 2, 1, 0, 0, 0, -1), (2, 1, 1, 2, 1, 0, 0, 0, -1), (2, 2, 1, 1, 6, 0, 0, 0, -1),
    ]
    found = innings_states.expected_runs(spark.createDataFrame(balls, BALL))
    # With 119 balls and no wicket lost, a wide (1 run) leads back to the state and a 2 ends it.
    assert rows(found) == [(119, 0, 2, 3.0), (119, 1, 1, 1.0), (120, 0, 2, (4 + 3.0 + 1.0) / 2)]


def test_survival_with_ties_and_not_outs(spark):
    schema = "MatcH_id long, Innings_No int, Over_id int, Ball_id int, Striker long, Non_Striker long, Player_Out long, Runs_Scored int, Out_type string"
    balls = [
        (1, 1, 1, 1, 7, 8, 7, 4, "caught"), (2, 1, 1, 1, 7, 8, 7, 4, None), (3, 1, 1, 1, 7, 8, -1, 4, None),
        (4, 1, 1, 1, 7, 8, 7, 6, " Retired Hurt"), (5, 1, 1, 1, 7, 8, -1, 6, None), (5, 1, 1, 2, 8, 7, 7, 0, "run out"),
        (5, 1, 1, 2, 8, 7, 7, 0, "run out"), (6, 1, 1, 1, None, None, 7, None, "run out"),
    ]
    found = innings_states.batting_chances(spark.createDataFrame(balls, schema))
    want = [(7, 0, 1, 6, 5 / 6), (7, 4, 2, 5, 5 / 6 * 3 / 5), (7, 6, 1, 2, 5 / 6 * 3 / 5 / 2)]
    assert [r[:4] for r in rows(found)] == [w[:4] for w in want]
    assert np.allclose([r[4] for r in rows(found)], [w[4] for w in want])


def test_strengths_meet_the_conditions_of_the_maximum(spark):
    draw = np.random.default_rng(3)
    for wins in [draw.integers(0, 5, (6, 6)), np.array([[0, 40], [0, 0]]), np.zeros((3, 3))]:
        wins = wins * (1 - np.eye(len(wins), dtype=int))
        s = team_strengths.strengths(wins.astype(float))
        chances = ((wins + wins.T) / (1 + np.exp(s[None, :] - s[:, None]))).sum(axis=1)
        assert np.allclose(wins.sum(axis=1) - chances, s, atol=1e-6)
        assert abs(s.sum()) < 1e-6
    matches = [(2017, "A", "B", "A"), (2017, "B", "A", "A"), (2017, "A", "B", None), (2017, "A", "A", "A"), (2017, "A", None, "A"), (None, "C", "D", "D")]
    found = rows(team_strengths.season_strengths(spark.createDataFrame(matches, "Season_Year int, Team1 string, Team2 string, match_winner string")))
    assert [r[:4] for r in found] == [(2017, "A", 2, 0), (2017, "B", 0, 2), (None, "C", 0, 1), (None, "D", 1, 0)]
    assert found[0][4] + found[1][4] == pytest.approx(1)


def test_subtotals_are_told_from_unknown_venues(spark):
    fact = spark.createDataFrame([(1, 2017, 5, 4), (1, 2017, 5, None), (2, 2017, 5, 1)], "match_id long, season int, batting_team_id int, Runs_Scored int")
    matches = spark.createDataFrame([(1, "Oval")], "match_id long, Venue_Name string")
    found = rows(reports.runs_by_level(fact, matches))
    assert ("venue", None, None, None, 1, 1) in found and ("venue", None, "Oval", None, 2, 4) in found
    assert ("all", None, None, None, 3, 5) in found and len(found) == 12
    assert rows(reports.runs_by_level(fact.limit(0), matches)) == []


def test_a_new_season_is_compared_through_stored_summaries(spark, data_dir, tmp_path):
    raw = {t: spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in drift.COMPARED}
    folder = str(tmp_path / "summaries")
    for test in ("< 2016", ">= 2016"):
        drift.store_summaries({t: df.where(f"{drift.COMPARED[t][0]} {test}") for t, df in raw.items()}, folder)
    want = rows(drift.shifts(drift.value_counts(raw)))
    assert [r[:4] for r in rows(drift.shifts(spark.read.parquet(folder)).select("table", "column_name", "season", "previous_season"))] == [r[:4] for r in want]
    planted = {"match_info": spark.createDataFrame([(1, "5"), (1, "7"), (3, "7"), (3, "9"), (3, None), (4, None)], "Season_Year int, Win_Margin string")}
    found = rows(drift.shifts(drift.value_counts(planted)))
    assert [r[2:4] + r[5:] for r in found] == [(3, 1, 0.0, 0.5), (4, 3, pytest.approx(1 / 3), None)]
