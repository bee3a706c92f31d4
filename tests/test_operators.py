"""General operators on small made-up frames: profiles, previews, CSV reads, estimators,
metrics and the calendar."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchlake.operators import estimators, metrics, modelling, profiling
from matchlake.operators.frames import union_all
from matchlake.sources import tables


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(
        [(1, "a", 1.0), (2, None, float("nan")), (3, " N/A ", None), (3, " N/A ", None), (4, "", 2.5)],
        "k int, s string, x double",
    )


def test_missing_counts_null_and_nan_only(small):
    got = {r["column_name"]: r["missing"] for r in profiling.missing_counts(small).collect()}
    assert got == {"k": 0, "s": 1, "x": 3}


def test_profile_and_missing_report(small):
    prof = profiling.profile(small, "t").collect()
    assert [(r["column_name"], r["data_type"], r["position"]) for r in prof] == [
        ("k", "int", 1),
        ("s", "string", 2),
        ("x", "double", 3),
    ]
    assert {r["rows"] for r in prof} == {5} and {r["columns"] for r in prof} == {3}
    report = {r["column_name"]: r["missing_pct"] for r in profiling.missing_report(profiling.profile(small, "t")).collect()}
    assert report == {"s": 20.0, "x": 60.0}


def test_profile_of_empty_table_has_null_pct(spark):
    empty = spark.createDataFrame([], "k int")
    row = profiling.profile(empty, "e").collect()[0]
    assert row["rows"] == 0 and row["missing_pct"] is None


def test_preview_is_repeatable_with_repeats(small):
    a = [tuple(r) for r in profiling.preview(small.repartition(3), ["k"], 4).collect()]
    b = [tuple(r) for r in profiling.preview(small.repartition(2, "s"), ["k"], 4).collect()]
    assert repr(a) == repr(b) and len(a) == 4
    assert a[2][0] == 3 and a[3][0] == 3


def test_sentinel_counts(small):
    got = {r["column_name"]: r["sentinel_values"] for r in profiling.sentinel_counts(small, "t").collect()}
    assert got == {"s": 3}


def test_read_csv_by_header_all_text(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('b,a\n"7", x\n,"y, z"\n')
    df = tables.read_csv(spark, str(path))
    assert df.columns == ["b", "a"] and all(t == "string" for _, t in df.dtypes)
    assert [tuple(r) for r in df.collect()] == [("7", " x"), (None, "y, z")]
    with pytest.raises(FileNotFoundError):
        tables.read_csv(spark, str(tmp_path / "absent.csv"))


def test_write_and_read_table_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, 5)], "a int, b bigint")
    tables.write_table(df, str(tmp_path), "t")
    back = tables.read_table(spark, str(tmp_path), "t")
    assert back.schema == df.schema
    assert sorted((tuple(r) for r in back.collect()), key=repr) == [(1, None), (2, 5)]
    assert tables.row_counts(spark, str(tmp_path), ["t"]).collect()[0]["rows"] == 2


def test_frequent_keys_with_a_hot_key(spark):
    # Made-up skew: key 1 holds a third of all rows.
    rows = [(1,)] * 300 + [(k,) for k in range(2, 602)] + [(None,)] * 100
    df = spark.createDataFrame(rows, "k int")
    got = {r["k"]: (r["rows"], r["share_pct"]) for r in estimators.frequent_keys(df, "k", 0.01).collect()}
    assert got == {1: (300, 30.0)}


def test_approx_distinct_close_to_exact(spark):
    df = spark.range(0, 50_000).select((F.col("id") % 20_000).alias("v"))
    est = df.select(estimators.approx_distinct(F.col("v"))).collect()[0][0]
    assert abs(est - 20_000) <= 0.05 * 20_000


def test_rates_are_null_on_zero(spark):
    df = spark.createDataFrame([(10, 0), (10, 4)], "r bigint, b bigint")
    got = df.select(metrics.rate(F.col("r"), F.col("b"), 100.0), metrics.per_over(F.col("r"), F.col("b"))).collect()
    assert [tuple(r) for r in got] == [(None, None), (250.0, 15.0)]


def test_calendar_weekday_names_and_keys(spark):
    df = spark.createDataFrame([(dt.date(2011, 3, 7),), (dt.date(2011, 3, 7),), (None,)], "d date")
    rows = modelling.calendar(df, "d").collect()
    assert [tuple(r) for r in rows] == [(20110307, dt.date(2011, 3, 7), 2011, 3, 7, "Monday")]


def test_union_all_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2)], "s string, n int")
    assert sorted(tuple(r) for r in union_all([a, b]).collect()) == [(1, "x"), (2, "y")]


def test_csv_is_read_in_pieces_unless_text_runs_over_lines(spark, tmp_path):
    texts = {"plain": 'a,b\n1,"x, ""y"""\n2,z\n', "broken": 'a,b\n1,"x\ny"\n2,z\n', "blank": "a\n  \nx\n", "returns": 'a,b\r\n1,x\r\n'}
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    assert {n: tables.lines_are_rows(spark, str(tmp_path / f"{n}.csv")) for n in texts} == {
        "plain": True, "broken": False, "blank": False, "returns": True,
    }
    large = tmp_path / "large.csv"
    large.write_text("a,b\n" + "1,some text\n" * 1_000_000)
    df = tables.read_csv(spark, str(large))
    assert df.rdd.getNumPartitions() > 1 and df.count() == 1_000_000


def test_partitioned_write_keeps_files_open_instead_of_sorting(spark, tmp_path, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def parquet(self, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before = spark.conf.get(setting)
    df = spark.range(1000).selectExpr("id", "id % 50 AS season")  # more seasons than files held open
    tables.write_table(df, str(tmp_path), "t", ["season"])
    assert seen == [tables.OPEN_FILES] and spark.conf.get(setting) == before
    stored = tables.read_table(spark, str(tmp_path), "t")
    assert sorted((r["id"], r["season"]) for r in stored.collect()) == [(i, i % 50) for i in range(1000)]
