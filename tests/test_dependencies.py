"""Columns that decide others, against a comparison of all pairs of rows."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from matchlake.operators import dependencies


def brute_force(rows, names, max_columns):
    found = set()
    for size in range(max_columns + 1):
        for by in combinations(range(len(names)), size):
            for of in set(range(len(names))) - set(by):
                if any((part, of) in found for n in range(size) for part in combinations(by, n)):
                    continue
                known = [r for r in rows if all(r[c] is not None for c in (*by, of))]
                if all(a[of] == b[of] for a, b in combinations(known, 2) if all(a[c] == b[c] for c in by)):
                    found.add((by, of))
    return {(tuple(names[c] for c in by), names[of]) for by, of in found}


@pytest.mark.parametrize("sample_rows", [1, 100])
def test_dependencies_match_brute_force(spark, monkeypatch, sample_rows):
    monkeypatch.setattr(dependencies, "SAMPLE_ROWS", sample_rows)
    monkeypatch.setattr(dependencies, "LARGE_SAMPLE_ROWS", sample_rows)
    names = ["id", "name", "alias", "a", "b", "a+b", "one.value", "none"]
    pick = random.Random(5)
    rows = []
    for i in range(40):
        a, b, person = pick.choice([0, 1, 2, None]), pick.randrange(4), pick.randrange(6)
        both = None if a is None else f"{a}{b}"
        rows.append((i, f"n{person}", f"N{person}" if person else None, a, b, both, pick.choice([1.5, None]), None))
    df = spark.createDataFrame(rows + rows[:3], "id int, name string, alias string, a int, b int, `a+b` string, `one.value` double, none int")
    found = dependencies.column_dependencies(df)
    assert len(found) == len({(tuple(by), of) for by, of in found})
    assert {(tuple(by), of) for by, of in found} == brute_force(rows, names, 2)


def test_every_column_of_an_empty_table_is_decided_by_nothing(spark):
    assert dependencies.column_dependencies(spark.createDataFrame([], "a int, b string")) == [([], "a"), ([], "b")]


def test_a_rare_exception_is_found_before_the_full_check(spark, monkeypatch):
    checked = []
    hold = dependencies._hold
    monkeypatch.setattr(dependencies, "_hold", lambda rows, candidates: checked.extend(candidates) or hold(rows, candidates))
    # Of 60,000 rows, one pair agrees in ``group`` and differs in ``kind``.
    df = spark.range(60_000).selectExpr("id div 2 AS group", "CAST(id = 30001 AS int) AS kind")
    assert dependencies.column_dependencies(df) == []
    assert ((0,), 1) not in checked
