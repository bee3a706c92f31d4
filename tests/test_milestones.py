"""Milestones of a stream: any arrival order, repeats and restarts give the same announcements."""

from __future__ import annotations

from matchlake.streaming import milestones


def test_the_delivery_that_reaches_a_milestone():
    runs = {(1, 1): 30, (1, 3): 25, (2, 1): 44, (2, 2): 6}
    assert milestones.reached(runs) == [(1, 3, 55), (2, 2, 105)]
    assert milestones.reached({}) == [(0, 0, 0), (0, 0, 0)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_arrival_order_repeats_and_restarts_change_nothing(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/ball_by_ball.parquet").where("MatcH_id % 5 = 0")
    waves = {
        "ordered": [raw],
        # Half of the rows come first; then all of them, so that half are repeats and the others late.
        "mixed": [raw.where("Ball_id % 2 = 0"), raw.orderBy("Ball_id", "Over_id")],
    }
    found = {}
    for name, arriving in waves.items():
        base = f"{tmp_path}/{name}"
        for wave in arriving:
            wave.repartition(3).write.mode("append").parquet(f"{base}/landing")
            milestones.announce_milestones(spark, f"{base}/landing", f"{base}/changes", f"{base}/checkpoint", 2)
        found[name] = _rows(milestones.milestones(spark, f"{base}/changes"))
        told = spark.read.parquet(f"{base}/changes")
        # The same rows once more are all repeats and lead to no announcement.
        before = told.count()
        raw.repartition(2).write.mode("append").parquet(f"{base}/landing")
        milestones.announce_milestones(spark, f"{base}/landing", f"{base}/changes", f"{base}/checkpoint")
        assert spark.read.parquet(f"{base}/changes").count() == before
    assert found["ordered"] == found["mixed"] and found["ordered"]


def test_many_batters_in_one_batch_agree_with_the_rule_for_one(spark):
    # Made-up scores: some batters pass fifty, and some deliveries come twice.
    rows = [(m, 1, p, o, b, (m * p + o * b) % 7) for m in range(20) for p in range(10) for o in range(1, 6) for b in range(1, p)]
    schema = "match_id bigint, innings int, player_id bigint, over int, ball int, runs bigint"
    runs = {}
    for m, i, p, o, b, r in rows:
        runs.setdefault((m, i, p), {})[o, b] = r
    want = {
        (*batter, m, *(at if at[0] else (None, None, None)))
        for batter, faced in runs.items()
        for m, at in zip(milestones.MILESTONES, milestones.reached(faced))
    }
    found = milestones.reached_by_batter(spark.createDataFrame(rows + rows[::5], schema))
    assert {tuple(r) for r in found.collect()} == want
    # Batters are worked through as columns: a Python call for each of them takes hours on a large table.
    assert "Python" not in found._jdf.queryExecution().toString() and "Pandas" not in found._jdf.queryExecution().toString()


def test_a_stream_without_milestones_announces_none(spark, data_dir, tmp_path):
    few = spark.read.parquet(f"{data_dir}/sf0.001/ball_by_ball.parquet").limit(5)
    for _ in range(2):
        few.write.mode("append").parquet(f"{tmp_path}/landing")
        milestones.announce_milestones(spark, f"{tmp_path}/landing", f"{tmp_path}/changes", f"{tmp_path}/checkpoint")
    assert milestones.milestones(spark, f"{tmp_path}/changes").isEmpty()
