"""Joining texts that differ by a few edits, without comparing each with each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cut(size: Column, nth: Column | int, parts: int) -> Column:
    """Where part ``nth`` starts if a text of ``size`` characters is cut into equal parts."""
    return F.floor(size * nth / F.lit(parts)).cast("int")


def within_edits(texts: DataFrame, names: DataFrame, edits: int) -> DataFrame:
    """All pairs of a ``text`` and a ``name`` at most ``edits`` insertions, deletions or replacements apart.

    Both inputs have one column of distinct values. A name is cut into one part more than there may
    be edits, so at least one part is in the text unchanged, shifted by no more places than there are
    edits. Pairs that share such a part are found by an equi-join and then compared in full.
    """
    parts = edits + 1
    size = F.length("name")
    cuts = F.transform(
        F.sequence(F.lit(0), F.lit(edits)),
        lambda nth: F.struct(
            size.alias("size"), nth.alias("nth"),
            F.substr("name", _cut(size, nth, parts) + 1, _cut(size, nth + 1, parts) - _cut(size, nth, parts)).alias("part"),
        ),
    )
    length = F.length("text")
    sizes = F.sequence(F.greatest(length - edits, F.lit(0)), length + edits)

    def windows(size: Column) -> Column:
        return F.flatten(
            F.transform(F.sequence(F.lit(0), F.lit(edits)), lambda nth: F.transform(
                F.sequence(F.lit(-edits), F.lit(edits)),
                lambda shift: F.struct(
                    size.alias("size"), nth.alias("nth"), (_cut(size, nth, parts) + shift).alias("start"),
                    (_cut(size, nth + 1, parts) - _cut(size, nth, parts)).alias("length"),
                ),
            ))
        )

    looked_up = (
        texts.select("text", F.explode(F.flatten(F.transform(sizes, windows))).alias("w"))
        .where("w.start >= 0 AND w.start + w.length <= length(text)")
        .select("text", "w.size", "w.nth", F.substr("text", F.col("w.start") + 1, F.col("w.length")).alias("part"))
        .distinct()
    )
    found = looked_up.join(names.select("name", F.inline(cuts)), ["size", "nth", "part"])
    apart = found.select("text", "name", F.levenshtein("text", "name", edits).alias("edits")).where("edits >= 0")
    return apart.distinct()
