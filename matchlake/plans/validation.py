"""Data-quality checks of the raw cricket tables against their row contracts.

Every check reads all rows (no sampling unless asked), never fails on bad data and
returns a DataFrame. The per-table functions take DataFrames; the ``(spark, raw_dir)``
functions at the bottom run them over a folder of raw tables.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions import DATE_SHAPE, is_sentinel
from matchlake.operators import profiling, quality
from matchlake.operators.frames import union_all
from matchlake.plans.schema import CONTRACTS, RAW_TABLES
from matchlake.sources.tables import read_table

log = logging.getLogger(__name__)


def _raw_set(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, raw_dir, t) for t in RAW_TABLES}


def table_violations(df: DataFrame, table: str) -> DataFrame:
    """Every violation of one raw table, identified by the table's row id columns."""
    contract = CONTRACTS[table]
    return quality.violations(df, contract, contract.row_ids)


def validate_all(raw: Mapping[str, DataFrame], sample_size: int | None = None) -> DataFrame:
    """Per table with a row contract: total, validated, passed, failed and is_valid.
    Tables without a contract are skipped with a warning."""
    for t in raw:
        if t not in CONTRACTS:
            log.warning("no row contract for table %s; not validated", t)
    return validation_report(raw, sample_size)


def validation_report(raw: Mapping[str, DataFrame], sample_size: int | None = None) -> DataFrame:
    """Per table: total, validated, passed, failed and is_valid."""
    return union_all([quality.summary(df, CONTRACTS[t], sample_size) for t, df in raw.items() if t in CONTRACTS])


def validation_examples(raw: Mapping[str, DataFrame], k: int = 5) -> DataFrame:
    """Violations of the first ``k`` failing rows per table, with the count beyond them."""
    return union_all([quality.examples(df, CONTRACTS[t], k) for t, df in raw.items() if t in CONTRACTS])


def schema_drift(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: unexpected, missing required and missing optional columns."""
    return union_all([quality.schema_drift(df, CONTRACTS[t]) for t, df in raw.items() if t in CONTRACTS])


def profile_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of every table: type, position, counts and missing values."""
    return union_all([profiling.profile(df, t) for t, df in raw.items()])


def sentinel_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per string column: non-NULL values that are sentinel texts (count above 0)."""
    return union_all([profiling.sentinel_counts(df, t) for t, df in raw.items()])


def date_format_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct date texts that fail the M/d/yyyy shape, per date column, with row counts."""
    parts = []
    for t, df in raw.items():
        contract = CONTRACTS.get(t)
        if contract is None:
            continue
        for f in contract.fields:
            if f.kind != "date" or f.name not in df.columns:
                continue
            c = F.col(f.name)
            bad = c.isNotNull() & ~is_sentinel(c) & ~c.rlike(DATE_SHAPE)
            parts.append(
                df.where(bad)
                .groupBy(c.alias("value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(t).alias("table"), F.lit(f.name).alias("column_name"), "value", "rows")
            )
    return union_all(parts)


def negative_values(df: DataFrame, table: str = "ball_by_ball") -> DataFrame:
    """Columns under the non-negative rule holding values below 0: rows and smallest value."""
    cols = [f.name for f in CONTRACTS[table].fields if f.non_negative and f.name in df.columns]
    one = df.agg(
        *[F.count(F.when(F.col(c) < 0, F.lit(1))).alias(f"_n{i}") for i, c in enumerate(cols)],
        *[F.min(F.col(c)).alias(f"_v{i}") for i, c in enumerate(cols)],
    )
    items = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("rows"), F.col(f"_v{i}").cast("int").alias("min_value"))
        for i, c in enumerate(cols)
    ]
    return one.select(F.inline(F.array(*items))).where(F.col("rows") > 0)


# --- named checks over a folder of raw tables ------------------------------------------------


def teams_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rule violations in teams."""
    return table_violations(read_table(spark, raw_dir, "teams"), "teams")


def players_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rule violations in players."""
    return table_violations(read_table(spark, raw_dir, "players"), "players")


def match_info_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rule violations in match_info."""
    return table_violations(read_table(spark, raw_dir, "match_info"), "match_info")


def player_match_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rule violations in player_match."""
    return table_violations(read_table(spark, raw_dir, "player_match"), "player_match")


def deliveries_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rule violations in ball_by_ball."""
    return table_violations(read_table(spark, raw_dir, "ball_by_ball"), "ball_by_ball")


def raw_validation_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Validation totals per raw table, every row checked."""
    return validation_report(_raw_set(spark, raw_dir))


def validation_examples_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Violations of the first five failing rows of each raw table."""
    return validation_examples(_raw_set(spark, raw_dir))


def schema_drift_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Columns of each raw table compared with its contract."""
    return schema_drift(_raw_set(spark, raw_dir))


def raw_profile_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile of every column of every raw table."""
    return profile_report(_raw_set(spark, raw_dir))


def sentinel_missing_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sentinel texts per string column of every raw table."""
    return sentinel_report(_raw_set(spark, raw_dir))


def date_format_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Date texts failing the M/d/yyyy shape, per date column."""
    return date_format_report(_raw_set(spark, raw_dir))


def negative_value_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery run columns holding negative values."""
    return negative_values(read_table(spark, raw_dir, "ball_by_ball"))


def table_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The first five deliveries in key order, all columns, raw values."""
    return profiling.preview(read_table(spark, raw_dir, "ball_by_ball"), CONTRACTS["ball_by_ball"].order_keys, 5)
