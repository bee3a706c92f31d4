"""Combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack DataFrames with equal columns by name (no dedupe, no shuffle)."""
    return reduce(lambda a, b: a.unionByName(b), list(frames))
