"""Text quality from trusted texts, judged on held-out texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm import quality

SCHEMA = "doc_id bigint, text string, quality_score string"


def _text(draw, good):
    words = ["".join(draw.choices("aeinorst", k=draw.randint(2, 9))) for _ in range(draw.randint(30, 200))]
    if good:
        return " ".join(w + draw.choice(["", "", "", ",", "."]) for w in words)
    return " | ".join(words) if draw.random() < 0.5 else " ".join(w for w in words[:20] for _ in range(9))


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(4)
    return [(i, _text(draw, i % 4 != 0), "other") for i in range(2400)]


def test_bad_texts_are_found_without_examples_of_them(spark, corpus):
    docs = spark.createDataFrame(corpus, SCHEMA)
    trusted = docs.where("doc_id % 4 <> 0 AND doc_id % 3 = 0").select("doc_id")
    model = quality.fit_quality(docs.where("doc_id < 1800"), trusted.where("doc_id < 1800"))
    assert abs(model.good_share - 0.75) < 0.06
    scored = quality.score_quality(docs.where("doc_id >= 1800"), model)
    assert scored.columns == ["doc_id", "text", "quality_score"]
    right = [(r.quality_score >= 0.7) == (r.doc_id % 4 != 0) for r in scored.collect()]
    assert np.mean(right) > 0.97


def test_risk_on_bad_texts_is_never_trained_below_zero():
    """With very few texts a free model would tell all unlabelled ones apart; their good part must not be lost."""
    draw = np.random.default_rng(1)
    good = np.column_stack([draw.random((40, 300)) < 0.1, np.ones(40)]).astype(np.float32)
    unlabelled = np.column_stack([draw.random((40, 300)) < 0.1, np.ones(40)]).astype(np.float32)
    weights = quality.minimise_risk(good, unlabelled, 0.9)
    assert np.mean(unlabelled @ weights > 0) > 0.7


def test_odd_texts_and_tables(spark):
    measures = quality.measure(pa.array([None, "", " \n", "é" * 5000, "a b"]))
    assert np.isfinite(measures).all()
    assert (measures[0] == measures[1]).all()
    docs = spark.createDataFrame([(1, None, ""), (None, "text", ""), (2, "text", ""), (2, "text", "")], SCHEMA)
    nobody = quality.fit_quality(docs, docs.select("doc_id").limit(0))
    assert {r.quality_score for r in quality.score_quality(docs, nobody).collect()} == {0.5}
    some = quality.fit_quality(docs, docs.select("doc_id"))
    assert all(0 <= r.quality_score <= 1 for r in quality.score_quality(docs, some).collect())
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs.limit(0), docs.limit(0))).collect() == []
