"""The match-winner model trains on early seasons and is scored only on later ones."""

from __future__ import annotations

from matchlake.plans import from_raw, prediction


def test_model_scores_held_out_seasons(spark, sf001):
    dim = from_raw.dim_match(spark, sf001)
    report = prediction.winner_model_report(dim).collect()
    assert report, "no held-out season was scored"
    assert all(r["season"] > prediction.TRAIN_LAST_SEASON for r in report)
    decided = prediction.decided_matches(dim)
    held_out = decided.where(decided.season > prediction.TRAIN_LAST_SEASON).count()
    assert sum(r["matches"] for r in report) == held_out
    for r in report:
        assert 0.0 <= r["accuracy"] <= 1.0
        assert r["predicted_correctly"] == round(r["accuracy"] * r["matches"])
