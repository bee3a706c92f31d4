"""Players' teams over time and their figures in a match, on small hand-worked inputs."""

from __future__ import annotations

from matchlake.plans import players


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


LINE_UP = "Player_match_SK long, Match_Id long, Player_Id long, Player_team string, Season_year int"


def test_a_return_to_an_earlier_team_is_a_new_stint(spark):
    listed = [(1, 10, 7, "Reds ", 2008), (2, 10, 7, "Blues", 2008), (3, 5, 7, "Reds", 2010), (4, 6, 7, None, 2010), (5, 7, 7, None, 2010), (6, 8, 7, "Reds", 2011), (0, 8, -1, "Reds", 2011)]
    assert rows(players.team_stints(spark.createDataFrame(listed, LINE_UP))) == [
        (7, 1, "Reds", 2008, 10, 2010, 5, 2),
        (7, 2, None, 2010, 6, 2010, 7, 2),
        (7, 3, "Reds", 2011, 8, 2011, 8, 1),
    ]


def test_figures_of_players_in_and_outside_the_line_up(spark):
    line_up = spark.createDataFrame([(1, 1, 7, "Reds", 2008), (2, 1, 6, None, 2008)], LINE_UP)
    # Striker, non-striker, bowler, player out, fielder; runs, wides, no-balls, bowler's wicket.
    balls = [(1, 7, 8, 9, -1, None, 4, 0, 0, 0), (1, 7, 8, 9, 7, 9, None, 1, 0, 1)]
    columns = "MatcH_id long, Striker long, Non_Striker long, Bowler long, Player_Out long, Fielders long, Runs_Scored int, Wides int, Noballs int, Bowler_Wicket int"
    assert rows(players.player_match_figures(line_up, spark.createDataFrame(balls, columns))) == [
        (1, 6, True, None, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (1, 7, True, "Reds", 4, 2, 1, 0, 1, 0, 0, 0, 0),
        (1, 8, False, None, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (1, 9, False, None, 0, 0, 0, 0, 0, 2, 4, 1, 1),
    ]
