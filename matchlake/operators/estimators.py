"""Bounded-error estimators: distinct counts, quantiles and frequent keys.

Each is a single distributed aggregate whose partial states merge map-side, so a key or
group holding a third of all rows still sends one small state per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of the HyperLogLog++ sketch. 0.015 gives 2^13 registers
# (about 1.15% actual standard error), so a 5% error bound sits beyond four standard
# errors, while the aggregation buffer stays half the size of the 2^14-register sketch.
DISTINCT_RSD = 0.015
# Accuracy of the quantile sketch: the rank error is at most 1 / QUANTILE_ACCURACY of rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column, rsd: float = DISTINCT_RSD) -> Column:
    """HyperLogLog++ estimate of distinct non-NULL values (about 1.15% standard error)."""
    return F.approx_count_distinct(c, rsd).cast("bigint")


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Per group: row count and approximate quantiles of ``value`` from a mergeable sketch."""
    q = F.percentile_approx(F.col(value), list(probs), QUANTILE_ACCURACY)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), q.alias("_q"))
    return out.select(
        *keys,
        F.col("_n").alias("n"),
        *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(names)],
    )


def frequent_keys(df: DataFrame, key: str, min_share: float, label: str = "rows") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows (NULL keys count in the total).

    Counts come from a combining hash aggregate, which is exact; the total is a scalar
    subquery, so no row is paired with another and no group is gathered in one place.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(label))
    return counts.where(F.col(label) >= F.lit(min_share) * total).withColumn(
        "share_pct", F.lit(100.0) * F.col(label) / total
    )
