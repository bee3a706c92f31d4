"""General metric shapes used by the reports: frequencies, leaderboards and safe rates.

Leaderboards aggregate before they join names, so the join sees one row per key rather
than one per event, and the top-k is a ``TakeOrderedAndProject`` (no full sort).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rate(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    num = F.lit(float(scale)) * numerator if scale != 1.0 else numerator.cast("double")
    return F.when(denominator != 0, num / denominator)


def per_over(runs: Column, balls: Column) -> Column:
    """Runs per six-ball over: ``runs / (balls / 6)``, NULL when no balls were bowled."""
    return F.when(balls != 0, runs / (balls / F.lit(6)))


def total(c: str | Column) -> Column:
    """Sum that ignores NULLs and gives 0 for an all-NULL or empty group."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def frequency(df: DataFrame, key: Column, name: str, count_name: str) -> DataFrame:
    """Rows per non-NULL ``key``, most frequent first, ties by key ascending."""
    return (
        df.where(key.isNotNull())
        .groupBy(key.alias(name))
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(name).asc())
    )


def leaderboard(
    per_key: DataFrame,
    names: DataFrame,
    key: str,
    name_key: str,
    metric: str,
    columns: Sequence[str],
    n: int,
    ascending: bool = False,
) -> DataFrame:
    """Top ``n`` rows of an aggregated ``per_key`` table after an inner join to ``names``.

    Keys without a name row are dropped before the cut, ties go to the lower key, and
    the sort is a bounded top-k rather than a global sort.
    """
    metric_order = F.col(metric).asc() if ascending else F.col(metric).desc()
    return (
        per_key.join(names, per_key[key] == names[name_key], "inner")
        .orderBy(metric_order, F.col(key).asc())
        .limit(n)
        .select(*columns)
    )
