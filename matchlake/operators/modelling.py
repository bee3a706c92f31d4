"""Dimensional modelling operators: dimensions, a calendar and fact projections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions import date_key
from matchlake.operators.cleaning import dedupe_by_key


def dimension(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per ``key`` taken from its lowest-``order`` row, projected to ``columns``.

    Deduplication happens before the projection, so the surviving row is chosen on the
    full source row (lowest surrogate key first) rather than on the projected values.
    """
    return dedupe_by_key(df, [key], list(order)).select(*columns)


def calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Distinct non-NULL dates of ``date_col`` with their key and parts; gaps are not filled."""
    d = F.col("full_date")
    return (
        df.select(F.col(date_col).alias("full_date"))
        .where(d.isNotNull())
        .distinct()
        .select(
            date_key(d).alias("date_key"),
            d,
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"),
            F.date_format(d, "EEEE").alias("day_of_week"),
        )
    )


def fact_projection(df: DataFrame, renames: Mapping[str, str], carried: Sequence[str]) -> DataFrame:
    """Rename keys and carry measures in one projection: no join, filter or dedupe."""
    return df.select(*[F.col(src).alias(dst) for dst, src in renames.items()], *carried)
