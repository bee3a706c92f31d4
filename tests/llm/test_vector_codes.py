"""Vector codes against plain Python arithmetic, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from matchlake.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def plain_codes(rows, rounds=vector_codes.ROUNDS):
    kept = sorted(
        (i, [math.floor(4096 * x) for x in v]) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)
    )
    width = len(kept[0][1]) // 8
    cut = {i: [v[p * width : (p + 1) * width] for p in range(8)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:16]] for p in range(8)]

    def nearest(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(books[p]))

    for _ in range(rounds):
        groups = [[[] for _ in book] for book in books]
        for parts in cut.values():
            for p, part in enumerate(parts):
                groups[p][nearest(part, p)[1]].append(part)
        books = [
            [[sum(c) // len(g) for c in zip(*g)] if g else entry for g, entry in zip(groups[p], books[p])] for p in range(8)
        ]
    found = {i: [nearest(part, p) for p, part in enumerate(parts)] for i, parts in cut.items()}
    return {i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    some = [[draw.gauss(0, 0.3) for _ in range(24)] for _ in range(60)]
    some += some[:9] * 4 + [[0.0] * 24, [-1.0] * 24, [300.0] * 24]
    odd = [None, [None] * 24, [math.nan] * 24, [math.inf] + [0.0] * 23]
    vectors = [(i, v, i % 3 or None, "other") for i, v in enumerate(odd + some)]
    draw.shuffle(vectors)
    return vectors


def test_codes_equal_plain_arithmetic(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_COMPONENTS", 200)
    codes, codebooks = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    want, books = plain_codes([(i, [None if x is None else float(x) for x in _floats(v)] if v else v) for i, v, *_ in rows])
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want
    assert codebooks.tolist() == books


def _floats(vector):
    import numpy as np

    return [x if x is None else float(np.float32(x)) for x in vector]


def test_fewer_vectors_than_entries_and_none_at_all(spark, rows):
    few = spark.createDataFrame(sorted(rows)[4:7], SCHEMA)
    codes, codebooks = vector_codes.compress_vectors(few)
    assert codebooks.shape == (8, 3, 3)
    assert [r.error for r in codes.collect()] == [0, 0, 0]
    assert vector_codes.compress_vectors(few.limit(0))[0].collect() == []


def test_vectors_that_cannot_be_cut_are_refused(spark):
    with pytest.raises(ValueError, match="7 components"):
        vector_codes.store_blocks(spark.createDataFrame([(1, [0.5] * 7, 1, "")], SCHEMA))


def test_report_sums_errors_by_label(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vector_codes.vector_code_report(spark, str(tmp_path)).collect()
    labels = {i: label for i, _, label, _ in rows}
    sums = {}
    for r in got:
        sums[labels[r.vec_id]] = sums.get(labels[r.vec_id], 0) + r.error
    assert all(r.label_error == sums[labels[r.vec_id]] for r in got)
    assert len({r.codebooks_sha256 for r in got}) == 1
