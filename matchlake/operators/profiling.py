"""One-pass table profiles: row and column counts, types and missing values per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from matchlake.functions import is_sentinel


def _null_or_nan(name: str, dtype) -> F.Column:
    c = F.col(name)
    return c.isNull() | F.isnan(c) if isinstance(dtype, (DoubleType, FloatType)) else c.isNull()


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: rows that are NULL (or NaN for float/double). Sentinel texts are not missing.

    One aggregate pass computes the row count and every column's count together; the
    single result row is then unpivoted.
    """
    return profile(df, "").select("column_name", "missing")


def profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: table, column_name, data_type, position, rows, columns, missing,
    missing_pct (NULL when the table is empty)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(_null_or_nan(f.name, f.dataType), F.lit(1))).alias(f"_m{i}") for i, f in enumerate(fields)
    ]
    one = df.agg(*aggs)
    items = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(i + 1).alias("position"),
            F.col(f"_m{i}").alias("missing"),
        )
        for i, f in enumerate(fields)
    ]
    return one.select(F.col("_rows").alias("rows"), F.inline(F.array(*items))).select(
        F.lit(table).alias("table"),
        "column_name",
        "data_type",
        F.col("position").cast("int").alias("position"),
        "rows",
        F.lit(len(fields)).cast("bigint").alias("columns"),
        "missing",
        F.when(F.col("rows") != 0, F.lit(100.0) * F.col("missing") / F.col("rows")).alias("missing_pct"),
    )


def missing_report(profiled: DataFrame) -> DataFrame:
    """Columns with at least one missing value, with count and percentage of rows."""
    return profiled.where(F.col("missing") > 0).select("table", "column_name", "missing", "missing_pct")


def preview(df: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a repeatable order: ``keys``, then every other column in
    table order, ascending with NULLs first. A bounded top-k, not a global sort."""
    order = list(keys) + [c for c in df.columns if c not in keys]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def sentinel_counts(df: DataFrame, table: str) -> DataFrame:
    """Per string column: non-NULL values that trim to a sentinel text; only counts above 0."""
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if not strings:
        return df.sparkSession.createDataFrame([], "table string, column_name string, sentinel_values bigint")
    one = df.agg(*[F.count(F.when(is_sentinel(c), F.lit(1))).alias(f"_s{i}") for i, c in enumerate(strings)])
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"_s{i}").alias("sentinel_values")) for i, c in enumerate(strings)]
    return (
        one.select(F.inline(F.array(*items)))
        .where(F.col("sentinel_values") > 0)
        .select(F.lit(table).alias("table"), "column_name", "sentinel_values")
    )
