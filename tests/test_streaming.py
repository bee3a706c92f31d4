"""Streaming jobs on small delivery files that land in two waves, with a restart between."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchlake.plans import reports, silver, validation
from matchlake.streaming import deliveries


def _land(df, landing, parts):
    df.repartition(parts).write.mode("append").parquet(landing)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _waves(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/ball_by_ball.parquet")
    first = raw.where(F.col("MatcH_id") % 2 == 0)
    second = raw.where(F.col("MatcH_id") % 2 == 1)
    return raw, first, second


def test_ingest_restart_writes_each_row_once(spark, data_dir, tmp_path):
    raw, first, second = _waves(spark, data_dir)
    teams = spark.read.parquet(f"{data_dir}/sf0.001/teams.parquet")
    base = str(tmp_path)
    _land(first, f"{base}/landing", 3)
    deliveries.ingest_deliveries(spark, f"{base}/landing", teams, f"{base}/silver", f"{base}/ckpt", 1)
    deliveries.ingest_deliveries(spark, f"{base}/landing", teams, f"{base}/silver", f"{base}/ckpt", 1)
    _land(second, f"{base}/landing", 3)
    deliveries.ingest_deliveries(spark, f"{base}/landing", teams, f"{base}/silver", f"{base}/ckpt", 1)
    out = spark.read.parquet(f"{base}/silver")
    assert out.count() == raw.count()
    assert _same(out, silver.clean_deliveries(raw, silver.clean_teams(teams)))


def test_scoreboard_counts_late_deliveries(spark, data_dir, tmp_path):
    raw, first, second = _waves(spark, data_dir)
    base = str(tmp_path)
    # The second wave repeats one innings of the first wave's matches, arriving late.
    late = first.where(F.col("Innings_No") == 2)
    _land(first.where(F.col("Innings_No") != 2), f"{base}/landing", 2)
    deliveries.innings_scoreboard(spark, f"{base}/landing", f"{base}/changes", f"{base}/ckpt")
    _land(second.unionByName(late), f"{base}/landing", 2)
    deliveries.innings_scoreboard(spark, f"{base}/landing", f"{base}/changes", f"{base}/ckpt")
    got = deliveries.scoreboard(spark, f"{base}/changes")
    want = reports.innings_totals(deliveries.delivery_measures(raw))
    assert _same(got, want)


def test_validation_monitor_matches_batch_counts(spark, data_dir, tmp_path):
    raw, first, second = _waves(spark, data_dir)
    base = str(tmp_path)
    _land(first, f"{base}/landing", 2)
    deliveries.validation_monitor(spark, f"{base}/landing", f"{base}/changes", f"{base}/ckpt")
    _land(second, f"{base}/landing", 2)
    deliveries.validation_monitor(spark, f"{base}/landing", f"{base}/changes", f"{base}/ckpt")
    got = deliveries.violation_counts(spark, f"{base}/changes")
    want = (
        validation.table_violations(raw, "ball_by_ball")
        .groupBy("column_name", "rule")
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    assert _same(got, want)


def test_replayed_batch_overwrites_its_changes(spark, tmp_path):
    table = f"{tmp_path}/changes"
    batch = spark.createDataFrame([(1, 2, 5)], "match_id bigint, innings int, total_runs bigint")
    deliveries.write_changes(batch, 0, table)
    deliveries.write_changes(batch.withColumn("total_runs", F.lit(7).cast("bigint")), 1, table)
    deliveries.write_changes(batch.withColumn("total_runs", F.lit(7).cast("bigint")), 1, table)
    got = deliveries.latest_rows(spark, table, ["match_id", "innings"]).collect()
    assert [tuple(r) for r in got] == [(1, 2, 7)]
    assert spark.read.parquet(table).count() == 2


def test_stream_sources_declare_schema(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/ball_by_ball.parquet")
    _land(raw.limit(10), f"{tmp_path}/landing", 1)
    stream = deliveries.arriving_deliveries(spark, f"{tmp_path}/landing")
    assert stream.isStreaming
    assert stream.schema == raw.schema


def test_stop_mid_stream_then_restart_is_exactly_once(spark, data_dir, tmp_path):
    import threading
    import time

    raw = spark.read.parquet(f"{data_dir}/sf0.001/ball_by_ball.parquet")
    teams = spark.read.parquet(f"{data_dir}/sf0.001/teams.parquet")
    base = str(tmp_path)
    _land(raw, f"{base}/landing", 8)
    errors = []

    def run():
        try:
            deliveries.ingest_deliveries(spark, f"{base}/landing", teams, f"{base}/silver", f"{base}/ckpt", 1)
        except Exception as err:  # a stop from outside may surface as an error; the restart must still be exact
            errors.append(err)

    worker = threading.Thread(target=run)
    worker.start()
    deadline = time.time() + 120
    while time.time() < deadline and not spark.streams.active:
        time.sleep(0.05)
    while time.time() < deadline and spark.streams.active and spark.streams.active[0].lastProgress is None:
        time.sleep(0.05)
    for query in spark.streams.active:
        query.stop()
    worker.join(120)
    deliveries.ingest_deliveries(spark, f"{base}/landing", teams, f"{base}/silver", f"{base}/ckpt", 1)
    out = spark.read.parquet(f"{base}/silver")
    assert out.count() == raw.count()
    assert _same(out, silver.clean_deliveries(raw, silver.clean_teams(teams)))


def test_compacted_changes_read_the_same(spark, tmp_path):
    table, snaps = f"{tmp_path}/changes", f"{tmp_path}/snapshots"
    keys = ["match_id", "innings"]
    schema = "match_id bigint, innings int, total_runs bigint"
    deliveries.write_changes(spark.createDataFrame([(1, 1, 5), (2, 1, 3)], schema), 0, table)
    deliveries.write_changes(spark.createDataFrame([(1, 1, 9)], schema), 1, table)
    assert deliveries.compact_changes(spark, table, keys, snaps) == 1
    deliveries.write_changes(spark.createDataFrame([(2, 1, 4), (3, 2, 1)], schema), 2, table)
    full = sorted(tuple(r) for r in deliveries.latest_rows(spark, table, keys).collect())
    fast = sorted(tuple(r) for r in deliveries.latest_rows(spark, table, keys, snaps).collect())
    assert full == fast == [(1, 1, 9), (2, 1, 4), (3, 2, 1)]
    assert deliveries.compact_changes(spark, table, keys, snaps) == 2
    again = sorted(tuple(r) for r in deliveries.latest_rows(spark, table, keys, snaps).collect())
    assert again == full
