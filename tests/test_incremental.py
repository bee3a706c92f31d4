"""The incremental refresh against a full one, and what it leaves untouched."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from matchlake.plans import incremental, jobs
from matchlake.plans.schema import RAW_TABLES
from matchlake.sources.tables import read_table, read_tables


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _files(folder):
    """Every data file below a folder with the time it was written."""
    return {
        os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
        for at, _, names in os.walk(folder)
        for name in names
        if name.endswith(".parquet")
    }


@pytest.fixture(scope="module")
def arrivals(spark, data_dir):
    """All rows, those before the season 2016 and the others; a late correction names an early match."""
    raw = read_tables(spark, f"{data_dir}/sf0.001", RAW_TABLES)
    early = {t: F.col(c) < 2016 for t, c in incremental.BATCH_TABLES.items()}
    first = {t: df.where(early[t]) if t in early else df for t, df in raw.items()}
    second = {t: raw[t].where(~early[t]) for t in early}
    match = first["match_info"].orderBy("Match_SK").limit(1)
    correction = match.withColumn("Match_SK", F.lit(-5).cast("bigint")).withColumn("match_winner", F.lit("Corrected"))
    second["match_info"] = second["match_info"].unionByName(correction.select(*match.columns))
    return raw | {t: first[t].unionByName(second[t]) for t in second}, first, second


def test_refresh_in_steps_equals_a_full_one(spark, arrivals, tmp_path, monkeypatch):
    everything, first, second = arrivals
    store = str(tmp_path / "store")
    incremental.incremental_refresh(spark, first, store)
    old_fact = _files(f"{store}/gold/fact_deliveries.parquet") | _files(f"{store}/silver/ball_by_ball.parquet")
    before = {r["table"]: r["rows"] for r in incremental.stored_rows(spark, store).collect()}

    # A refresh that breaks off before its reports changes nothing that readers see.
    with monkeypatch.context() as broken:
        broken.setattr(incremental, "report_frames", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.incremental_refresh(spark, second, store)
    seen = {r["table"]: r["rows"] for r in incremental.stored_rows(spark, store).collect()}
    assert seen["fact_deliveries"] == before["fact_deliveries"]

    incremental.incremental_refresh(spark, second, store)
    jobs.full_refresh(spark, everything, str(tmp_path / "full"))
    for (layer, table), got in incremental.stored_tables(spark, store).items():
        want = read_table(spark, f"{tmp_path}/full/{layer}", table)
        assert _same(got.select(*want.columns), want), (layer, table)
    stored = _files(store)
    assert old_fact.items() <= stored.items()

    incremental.incremental_refresh(spark, {t: df.repartition(3) for t, df in second.items()}, store)
    assert _files(store) == stored


def test_changed_teams_need_a_full_refresh(spark, arrivals, tmp_path):
    _, first, second = arrivals
    with pytest.raises(ValueError, match="first arrivals"):
        incremental.incremental_refresh(spark, second, str(tmp_path))
    silver = first["teams"]
    incremental._take_in_teams(spark, str(tmp_path), silver, first=True)
    assert incremental._take_in_teams(spark, str(tmp_path), silver, first=False).count() > 0
    with pytest.raises(ValueError, match="teams have changed"):
        incremental._take_in_teams(spark, str(tmp_path), silver.withColumn("Team_Name", F.lit("x")), first=False)
