"""Reports and jobs on small hand-worked inputs: repeated wicket balls, padded team names, catches
by the bowler, recent form, tables that vanish between runs and line breaks in CSV text."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from matchlake.plans import from_raw, jobs, reports
from matchlake.plans.schema import RAW_TABLES
from matchlake.sources.tables import read_csv, read_table, read_tables_present


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_repeated_wicket_ball_ends_one_partnership(spark):
    balls = [(1, 1, 1, 1, 4, 0, None), (1, 1, 1, 2, 0, 0, 7), (1, 1, 1, 2, 0, 0, 7), (1, 1, 1, 3, 1, 1, -1)]
    fact = spark.createDataFrame(
        balls, "match_id long, Innings_No int, Over_id int, Ball_id int, Runs_Scored int, Extra_runs int, player_out_id long"
    )
    assert rows(reports.partnership_by_wicket(fact)) == [(1, 1, 1, 4, 3, True), (1, 1, 2, 2, 1, False)]


def test_a_padded_team_name_still_chases(spark):
    fact = spark.createDataFrame([(1, 2, 5)], "match_id long, Innings_No int, batting_team_id int")
    matches = spark.createDataFrame(
        [(1, "Oval", 2011, "Reds", "Blues", "Blues")],
        "match_id long, Venue_Name string, Season_Year int, Team1 string, Team2 string, match_winner string",
    )
    teams = spark.createDataFrame([(5, "Blues\t")], "Team_Id int, Team_Name string")
    assert rows(reports.chase_success_by_venue(fact, matches, teams)) == [("Oval", 2011, 1, 1, 100.0)]


def test_caught_and_bowled_is_a_catch(spark):
    out = [(3, "caught and bowled"), (3, "Caught"), (3, "run out"), (4, "bowled"), (None, "caught")]
    assert rows(reports.fielding_dismissals(spark.createDataFrame(out, "Fielders long, Out_type string"))) == [(3, 2, 1, 0, 3)]


def test_a_second_refresh_ignores_what_the_first_left(spark, data_dir, tmp_path):
    raw = read_tables_present(spark, f"{data_dir}/sf0.001", RAW_TABLES)
    jobs.full_refresh(spark, raw, str(tmp_path))
    again = jobs.full_refresh(spark, {k: v for k, v in raw.items() if k != "ball_by_ball"}, str(tmp_path))
    tables = {r["table"] for r in again.collect()}
    assert "dim_match" in tables and not tables & {"ball_by_ball", "fact_deliveries", "top_run_scorers"}


def test_jobs_follow_changed_input(spark, data_dir, tmp_path):
    folder = f"{tmp_path}/raw"
    tables = read_tables_present(spark, f"{data_dir}/sf0.001", RAW_TABLES)
    matches = tables["match_info"].select("match_id").distinct().orderBy("match_id").limit(5)
    counts = []
    for keep in (tables["match_info"], tables["match_info"].join(matches, "match_id", "left_anti").select(*tables["match_info"].columns)):
        for name, df in tables.items():
            (keep if name == "match_info" else df).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        stored = jobs.match_upsert_job(spark, folder).count()
        gold = {r["table"]: r["rows"] for r in jobs.silver_to_gold_job(spark, folder).collect()}
        assert stored == gold["dim_match"] == keep.select("match_id").distinct().count()
        counts.append(stored)
    assert counts[1] == counts[0] - 5


def test_a_season_without_rows_is_emptied(spark, data_dir, tmp_path):
    fact = from_raw.fact_deliveries(spark, f"{data_dir}/sf0.001")
    store = f"{tmp_path}/fact"
    jobs.write_fact_store(fact, store)
    others = fact.where("season != 2017")
    assert jobs.season_reload(others, store, 2017).count() == 0
    assert spark.read.parquet(store).count() == others.where(F.col("season").isNotNull()).count() + fact.where("season IS NULL").count()


def test_validation_keeps_violations_and_examples(spark, data_dir, tmp_path):
    raw = read_tables_present(spark, f"{data_dir}/sf0.001", RAW_TABLES)
    jobs.write_validation(raw, str(tmp_path))
    failing = read_table(spark, str(tmp_path), "raw_validation_report").where("failed > 0").count()
    assert read_table(spark, str(tmp_path), "validation_examples").select("table").distinct().count() == failing
    assert read_table(spark, str(tmp_path), "ball_by_ball_violations").count() > 0


def test_line_breaks_in_quoted_csv_text(spark, tmp_path):
    (tmp_path / "t.csv").write_text('a,b\n1,"x\ny"\n2,z\n')
    assert rows(read_csv(spark, str(tmp_path / "t.csv"))) == [("1", "x\ny"), ("2", "z")]
