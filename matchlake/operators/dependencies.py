"""Discovery of the columns of a table that decide others: keys, and columns that repeat others.

The search goes level by level, from no column to sets of a few, and drops whatever a smaller set
already decides. Two prunings keep it short:

* Candidates are first tried on samples. One contradiction there is a contradiction in the table, so
  most never reach the full data; all that are left are checked on every row.
* Columns that split the rows in the same way (a name and its id) are searched once, and what is found
  holds for all of them.

The full check groups the table by each deciding set and reads only the columns in question. Groups are
combined before the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

SAMPLE_ROWS = 5_000  # the samples affect only the running time
LARGE_SAMPLE_ROWS = 100_000  # for what the small sample leaves
CHECKS_AT_ONCE = 8

Candidate = tuple[tuple[int, ...], int]  # the deciding columns and the decided one, by position


def _coded(df: DataFrame) -> DataFrame:
    """Column ``i`` as it is (``k<i>``) and as a number that stands for its value (``v<i>``; NULL: NULL)."""
    keys, values = [], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        code = c.cast("bigint") if isinstance(field.dataType, IntegralType) else F.when(c.isNotNull(), F.xxhash64(c))
        keys.append(c.alias(f"k{i}"))
        values.append(code.alias(f"v{i}"))
    return df.select(*keys, *values)


def _sample(rows: DataFrame) -> np.ndarray:
    """The rows as one line of small codes for each column, NULL as -1."""
    found = rows.toArrow().combine_chunks()
    codes = [c.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() for c in found.columns]
    return np.array(codes, dtype=np.int32).reshape(len(rows.columns), found.num_rows)


def _samples(rows: DataFrame, width: int) -> list[np.ndarray]:
    """A small sample and a larger one: rows that lie together, which often agree, and rows from everywhere."""
    values = rows.select(*[f"v{i}" for i in range(width)])
    spread = values.orderBy(F.xxhash64(*values.columns)).limit(SAMPLE_ROWS)
    return [_sample(values.limit(SAMPLE_ROWS).unionAll(spread)), _sample(values.limit(LARGE_SAMPLE_ROWS))]


def _uncontradicted(sample: np.ndarray, by: tuple[int, ...], of: Sequence[int]) -> list[int]:
    """The columns in ``of`` in which neighbours among the sorted rows never differ if they agree in ``by``."""
    known = np.flatnonzero((sample[list(by)] >= 0).all(axis=0))
    if not len(known):
        return list(of)
    group = np.zeros(len(known), dtype=np.int64)
    for c in by:
        group = np.unique(group * (int(sample[c].max()) + 1) + sample[c][known], return_inverse=True)[1]
    order = np.argsort(group, kind="stable")
    agree = np.flatnonzero(np.diff(group[order]) == 0)
    one, other = known[order[agree]], known[order[agree + 1]]

    def differ(values: np.ndarray) -> bool:
        a, b = values[one], values[other]
        return bool(((a != b) & (a >= 0) & (b >= 0)).any())

    return [c for c in of if not differ(sample[c])]


def _decided_by(rows: DataFrame, by: tuple[int, ...], of: Sequence[int]) -> list[int]:
    """The columns in ``of`` in which no two rows of the table differ that agree in ``by``."""
    known = rows
    for c in by:
        known = known.where(F.col(f"k{c}").isNotNull())
    ends = [end(f"v{c}").alias(f"{name}{c}") for c in of for name, end in (("low", F.min), ("high", F.max))]
    groups = known.groupBy(*[f"k{c}" for c in by]).agg(*ends)
    differ = groups.agg(*[F.max(F.col(f"low{c}") < F.col(f"high{c}")) for c in of]).first()
    return [c for c, wrong in zip(of, differ) if not wrong]


def _hold(rows: DataFrame, candidates: list[Candidate]) -> set[Candidate]:
    """The candidates that no two rows of the table contradict."""
    decided = defaultdict(list)
    for by, of in candidates:
        decided[by].append(of)
    # Small tables leave most of a cluster idle, so their jobs overlap.
    with ThreadPoolExecutor(CHECKS_AT_ONCE) as pool:
        found = pool.map(lambda by: _decided_by(rows, by, decided[by]), decided)
        return {(by, c) for by, of in zip(decided, found) for c in of}


def _alike(df: DataFrame, decided: set[Candidate]) -> list[list[int]]:
    """Columns in groups that split the rows in the same way and are NULL in the same rows."""
    mutual = [(a, b) for (a,), b in (c for c in decided if len(c[0]) == 1) if a < b and ((b,), a) in decided]
    same = set()
    if mutual:
        null = [F.col(f"`{c}`").isNull() for c in df.columns]
        apart = df.agg(*[F.coalesce(F.max(null[a] != null[b]), F.lit(False)) for a, b in mutual]).first()
        same = {pair for pair, differ in zip(mutual, apart) if not differ}
    groups: list[list[int]] = []
    for c in range(len(df.columns)):
        home = next((g for g in groups if (g[0], c) in same), None)
        if home is None:
            groups.append([c])
        else:
            home.append(c)
    return groups


def column_dependencies(df: DataFrame, max_columns: int = 2) -> list[tuple[list[str], str]]:
    """The minimal sets of up to ``max_columns`` columns that decide another column of ``df``.

    A set decides a column if no two rows agree in all of the set and differ in the column; rows
    with a NULL in any of them prove nothing. The empty set decides a column with at most one value.
    Returns ``(deciding columns, decided column)``. The full check costs rows x deciding sets that are
    left, most of which hold.
    """
    width = len(df.columns)
    rows = _coded(df)
    samples = _samples(rows, width)
    decided: set[Candidate] = set()
    groups = [[c] for c in range(width)]
    for size in range(max_columns + 1):
        if size == 2:
            groups = _alike(df, decided)
        members = {g[0]: g for g in groups}
        candidates = []
        for by in combinations(members, size):
            smaller = [part for n in range(size) for part in combinations(by, n)]
            left = [of for of in members if of not in by and not any((part, of) in decided for part in smaller)]
            for sample in samples:
                left = _uncontradicted(sample, by, left) if left else left
            candidates += [(by, of) for of in left]
        for by, of in _hold(rows, candidates):
            for columns in product(*[members[c] for c in by], members[of]):
                decided.add((tuple(sorted(columns[:-1])), columns[-1]))
    return [([df.columns[c] for c in by], df.columns[of]) for by, of in sorted(decided)]
