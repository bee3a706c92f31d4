"""Sums over the last rows of each key, however many rows one key has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 10_000  # rows of one key that are summed together


def rolling_sums(
    df: DataFrame, keys: Sequence[str], date: str, ties: Sequence[str], sums: dict[str, str], rows: int, block: int = BLOCK_ROWS
) -> DataFrame:
    """Add, for each output name in ``sums``, the sum of its column over a key's last ``rows`` rows.

    Rows of a key are ordered by ``date`` and then ``ties``, which must make the order unique.
    ``keys`` and ``date`` hold no NULL. The rows before each date are counted first, so that every row
    knows its position without its key being sorted as a whole. Positions are cut into blocks, each
    of which gets copies of the last rows of the block before.
    """
    by_key = Window.partitionBy(*keys).orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    before = df.groupBy(*keys, date).agg(F.count("*").alias("_n")).select(
        *keys, date, F.coalesce(F.sum("_n").over(by_key), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy(*keys, date).orderBy(*ties)) - 1
    placed = df.withColumn("_within", within).join(before, [*keys, date]).withColumn("_at", F.col("_before") + F.col("_within"))
    own = F.floor(F.col("_at") / block)
    # With short blocks a row may be among the last rows before several of them.
    last = F.floor((F.col("_at") + rows - 1) / block)
    copied = placed.withColumn("_own", own).withColumn("_block", F.explode(F.sequence(own, last)))
    window = Window.partitionBy(*keys, "_block").orderBy("_at").rowsBetween(1 - rows, 0)
    summed = copied.withColumns({name: F.sum(column).over(window) for name, column in sums.items()})
    return summed.where("_block = _own").drop("_within", "_before", "_at", "_own", "_block")
