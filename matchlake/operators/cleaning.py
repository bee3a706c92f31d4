"""General cleaning operators: column and row repairs for dirty extracts.

Each operator is a ``DataFrame -> DataFrame`` (or ``-> Column``) function that takes column
names, so recipes for a particular schema are plain ``df.transform`` chains.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from matchlake.functions import int_text, parse_mdy_date, trim_spaces


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces (not tabs) of every string column in one projection."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: trim_spaces(c) for c in strings}) if strings else df


def parse_date(c: str | Column) -> Column:
    """``M/d/yyyy`` text to date; anything else to NULL."""
    return parse_mdy_date(c)


def safe_int(c: str | Column) -> Column:
    """Signed-integer text to int; decimals, words and out-of-range values to NULL."""
    return int_text(c)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys``: the one with the lowest ``order`` values.

    Ties on ``order`` are broken by the remaining columns, so the survivor is fully
    determined by the data. Implemented as ``min(struct(...))`` in a partial-then-final
    aggregate (sort-based, as struct buffers are not fixed width), which combines map-side:
    a key holding a third of all rows still ships one row per task to the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*order, *rest)).alias("_first")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + list(rest)]).select(
        *df.columns
    )


def drop_sentinel_rows(df: DataFrame, column: str, sentinel: int = -1) -> DataFrame:
    """Keep rows whose ``column`` differs from ``sentinel``; NULLs are dropped as well."""
    return df.where(F.col(column) != F.lit(sentinel))


def drop_dead_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by name (absent names are ignored)."""
    return df.drop(*names)


def name_lookup(lookup: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """One row per name with its lowest id: the lookup that ``resolve_id_or_name`` joins."""
    return (
        lookup.where(F.col(name_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(name_col).alias("_name"))
        .agg(F.min(id_col).cast("int").alias("_id"))
    )


def resolve_id_or_name(
    df: DataFrame, columns: Sequence[str], lookup: DataFrame, name_col: str, id_col: str
) -> DataFrame:
    """Resolve columns that hold either an integer id or a name into an int id.

    Numeric text (after trimming spaces) is taken as the id without a lookup check;
    otherwise the trimmed text is matched exactly against ``lookup.name_col`` and takes the
    lowest ``id_col`` of that name; otherwise NULL. The row count never changes because
    the lookup is unique by name. Spark broadcasts it if it is small enough.
    """
    names = name_lookup(lookup, name_col, id_col)
    out = df
    for i, c in enumerate(columns):
        # The same lookup plan is joined once per column under a different alias, so
        # Spark builds and broadcasts it once and reuses the exchange.
        out = out.join(names.alias(f"_lk{i}"), trim_spaces(df[c]) == F.col(f"_lk{i}._name"), "left")
    resolved = {c: F.coalesce(int_text(df[c]), F.col(f"_lk{i}._id")) for i, c in enumerate(columns)}
    return out.select(*[resolved[x].alias(x) if x in resolved else df[x] for x in df.columns])


def sentinel_to_null(c: str, dtype: str, sentinel: int = -1) -> Column:
    """``c`` with ``sentinel`` (a "none" key such as -1) turned into NULL."""
    return F.nullif(F.col(c), F.lit(sentinel).cast(dtype))


def nullify_sentinel_keys(df: DataFrame, columns: Iterable[str], sentinel: int = -1) -> DataFrame:
    """Turn ``sentinel`` into NULL in the listed columns that are present."""
    types = dict(df.dtypes)
    return df.withColumns({c: sentinel_to_null(c, types[c], sentinel) for c in columns if c in types})
