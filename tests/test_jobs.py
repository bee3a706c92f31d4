"""Batch jobs: layer writes, reruns, failure handling, partition reload and upserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchlake.plans import from_raw, jobs
from matchlake.plans.schema import RAW_TABLES
from matchlake.sources.tables import read_table, read_tables_present, write_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _table_rows(spark, folder, name):
    return _rows(read_table(spark, folder, name))


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_tables_present(spark, f"{data_dir}/sf0.001", RAW_TABLES)


def test_raw_to_silver_rerun_is_identical(spark, raw, tmp_path):
    out = str(tmp_path)
    first = _rows(jobs.raw_to_silver(raw, f"{out}/silver", f"{out}/quality"))
    snapshot = _table_rows(spark, f"{out}/silver", "ball_by_ball")
    second = _rows(jobs.raw_to_silver(raw, f"{out}/silver", f"{out}/quality"))
    assert first == second
    assert snapshot == _table_rows(spark, f"{out}/silver", "ball_by_ball")
    counts = dict(first)
    assert counts["ball_by_ball"] == raw["ball_by_ball"].count()
    assert counts["teams"] == raw["teams"].select("Team_Id").distinct().count()
    report = read_table(spark, f"{out}/quality", "raw_validation_report")
    assert report.count() == 5


def test_silver_to_gold_names_missing_table(spark, raw, tmp_path):
    out = str(tmp_path)
    jobs.raw_to_silver({k: v for k, v in raw.items() if k != "players"}, f"{out}/silver", f"{out}/quality").collect()
    with pytest.raises(FileNotFoundError, match="players"):
        jobs.silver_to_gold(spark, f"{out}/silver", f"{out}/gold")


def test_failed_write_fails_after_trying_all(spark, raw, tmp_path):
    bad = raw["teams"].select(F.col("Team_SK"), F.col("Team_SK").alias("team_sk"))  # duplicate name on write
    results = write_tables({"bad": bad, "teams": raw["teams"]}, str(tmp_path))
    assert [r.ok for r in results] == [False, True]
    with pytest.raises(RuntimeError, match="bad"):
        from matchlake.sources.tables import require_written

        require_written(results)


def test_full_refresh_skips_what_needs_an_absent_table(spark, raw, tmp_path):
    partial = {k: v for k, v in raw.items() if k != "teams"}
    out = _rows(jobs.full_refresh(spark, partial, str(tmp_path)))
    tables = {(layer, t) for layer, t, _ in out}
    assert ("silver", "ball_by_ball") not in tables and ("gold", "fact_deliveries") not in tables
    assert ("gold", "dim_match") in tables and ("report", "wins_per_team") in tables
    assert ("report", "top_run_scorers") not in tables


def test_full_refresh_stops_when_nothing_read(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.full_refresh(spark, {}, str(tmp_path))


def test_season_reload_touches_one_partition(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    store = f"{tmp_path}/fact"
    fact = from_raw.fact_deliveries(spark, src)
    jobs.write_fact_store(fact, store)
    other = _rows(spark.read.parquet(store).where(F.col("season") != 2017))
    got = jobs.season_reload(fact, store, 2017)
    assert got.columns == fact.columns
    first = _rows(got)
    assert first == _rows(fact.where(F.col("season") == 2017))
    again = _rows(jobs.season_reload(fact, store, 2017))
    assert again == first
    assert _rows(spark.read.parquet(store).where(F.col("season") != 2017)) == other


def test_match_upsert_any_split_or_order(spark, data_dir, tmp_path):
    matches = spark.read.parquet(f"{data_dir}/sf0.01/match_info.parquet")
    one = f"{tmp_path}/one"
    jobs.match_upsert(spark, matches, one)
    split = f"{tmp_path}/split"
    jobs.match_upsert(spark, matches.where(F.col("Match_SK") % 2 == 1), split)
    jobs.match_upsert(spark, matches.where(F.col("Match_SK") % 2 == 0), split)
    jobs.match_upsert(spark, matches.where(F.col("Match_SK") % 2 == 1), split)
    a = _rows(spark.read.parquet(one))
    assert a == _rows(spark.read.parquet(split))
    assert len(a) == matches.select("match_id").distinct().count()
    latest = matches.groupBy("match_id").agg(F.max("Match_SK").alias("sk"))
    assert sorted((r[0], r[1]) for r in latest.collect()) == sorted((r[1], r[0]) for r in a)


def test_quarantine_split_puts_each_row_once(spark, raw, tmp_path):
    out = _rows(jobs.quarantine_split(raw, f"{tmp_path}/silver", f"{tmp_path}/q"))
    for table, passing, quarantined in out:
        assert passing + quarantined == raw[table].count()
        q = read_table(spark, f"{tmp_path}/q", table)
        assert q.where(F.size("violations") == 0).count() == 0


def test_match_upsert_rewrites_only_touched_buckets(spark, data_dir, tmp_path):
    import glob
    import os

    matches = spark.read.parquet(f"{data_dir}/sf0.001/match_info.parquet")
    table = f"{tmp_path}/matches"
    jobs.match_upsert(spark, matches, table)

    def files():
        return {p: os.path.getmtime(p) for p in glob.glob(f"{table}/bucket=*/*.parquet")}

    before = files()
    one = matches.orderBy("Match_SK").limit(1)
    # A made-up correction: the same match under a higher surrogate key and a new winner.
    fix = one.withColumn("Match_SK", F.col("Match_SK") + 10_000_000).withColumn("match_winner", F.lit("Fixed XI"))
    out = jobs.match_upsert(spark, fix, table)
    after = files()
    changed = {os.path.dirname(p) for p in set(before) ^ set(after)}
    assert len(changed) == 1
    mid = one.collect()[0]["match_id"]
    row = out.where(F.col("match_id") == mid).collect()
    assert len(row) == 1 and row[0]["match_winner"] == "Fixed XI"
    assert out.count() == matches.select("match_id").distinct().count()


def test_violations_are_listed_from_the_failing_rows_alone(spark, scratch_dir, monkeypatch):
    listed = []
    listing = jobs.validation.table_violations
    monkeypatch.setattr(jobs.validation, "table_violations", lambda df, name: listed.append(df.count()) or listing(df, name))
    teams = spark.createDataFrame([(1, 1, "Reds"), (2, 2, None), (3, 3, "Blues")], "Team_SK bigint, Team_Id bigint, Team_Name string")
    jobs.write_validation({"teams": teams}, scratch_dir)
    assert listed == [1]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/raw_validation_report.parquet").collect()] == [("teams", 3, 3, 2, 1, False)]
    assert spark.read.parquet(f"{scratch_dir}/teams_violations.parquet").count() == 1
    assert spark.read.parquet(f"{scratch_dir}/validation_examples.parquet").count() == 1
