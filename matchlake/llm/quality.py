"""Text quality learned from trusted good texts and unlabelled ones.

No examples of bad texts are needed. With the share of good texts among the unlabelled ones, the risk
of a classifier on bad texts follows from its risk on unlabelled and on good ones. This estimate is
unbiased, but an eager model can push it below zero; wherever that happens, training steps back from
it. The share of good texts is itself estimated from the data.

The model sees how a text is written, not what it says: which signs it uses and how often, how long
its words and lines are, and how often they repeat. Each of these measures is cut into ranges with a
weight of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.words import split_words

FIT_DOCUMENTS = 15_000  # trusted texts, and as many unlabelled ones, that the model is learned from, about
CUTS = (0.01, 0.02, 0.04, 0.07, 0.11, 0.16, 0.3, 0.5, 0.7, 0.84, 0.89, 0.93, 0.96, 0.98, 0.99)  # shares of texts below; finer where texts are unusual
RANGES = len(CUTS) + 1  # of each measure
STEPS, BATCH, RATE, DECAY = 2000, 1000, 0.05, 1e-4  # of gradient descent; a step sees a batch of either kind

_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
_GROUPS = [range(48, 58), range(65, 91), range(97, 123), range(128, 256), (10, 13), (9, 32)]
MEASURES = len(_SIGNS) + len(_GROUPS) + 6


def _of_section(data: np.ndarray, words: np.ndarray, line_ends: int) -> np.ndarray:
    """Shares of signs and groups of bytes; then the words' number, length, variety and repeats."""
    size, count = max(len(data), 1), max(len(words), 1)
    used = np.bincount(data, minlength=256)
    letters = used[65:91].sum() + used[97:123].sum() + used[128:].sum()
    shares = [used[_SIGNS] / size, [used[list(g)].sum() / size for g in _GROUPS]]
    _, times = np.unique(words, return_counts=True)
    again = np.count_nonzero(words[1:] == words[:-1]) / count
    most = times.max(initial=0) / count
    return np.concatenate([*shares, [np.log1p(len(words)), letters / count, len(times) / np.sqrt(count), again, most, count / (line_ends + 1)]])


def measure(texts: pa.Array) -> np.ndarray:
    """The measures of each text, one row each; NULL is measured like an empty text."""
    out = np.zeros((len(texts), MEASURES), np.float32)
    for words in split_words(texts, lower=True):
        for i in range(words.texts):
            low, high = words.bounds[i], words.bounds[i + 1]
            data = words.data[words.starts[low] : words.ends[high - 1]] if high > low else words.data[:0]
            out[words.first + i] = _of_section(data, words.hashes[low:high], np.count_nonzero(data == 10))
    return out


@dataclass(frozen=True)
class QualityModel:
    """``weights[m][r]`` counts for a text whose measure ``m`` is in range ``r`` of ``cuts[m]``."""

    cuts: np.ndarray
    weights: np.ndarray
    offset: float
    good_share: float

    def score(self, measures: np.ndarray) -> np.ndarray:
        total = np.full(len(measures), self.offset)
        for cuts, weights, values in zip(self.cuts, self.weights, measures.T):
            total += weights[np.searchsorted(cuts, values, side="left")]
        return _chance(total)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _in_ranges(cuts: np.ndarray, measures: np.ndarray) -> np.ndarray:
    """One column for each range of each measure, 1 where the measure lies in it, and one that is always 1."""
    out = np.zeros((len(measures), len(cuts), RANGES), np.float32)
    for at, (cut, values) in enumerate(zip(cuts, measures.T)):
        out[np.arange(len(measures)), at, np.searchsorted(cut, values, side="left")] = 1
    return np.column_stack([out.reshape(len(measures), len(cuts) * RANGES), np.ones(len(measures), np.float32)])


def _descend(gradient: Callable, good: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Minimise by steps on batches of both kinds, which adapt to the size of the gradient (Adam).

    The weights of the second half of the steps are averaged, as single ones waver.
    """
    at, mean, square, total = (np.zeros(good.shape[1], np.float32) for _ in range(4))
    for step in range(1, STEPS + 1):
        slope = gradient(at, _batch(good, step), _batch(unlabelled, step)) + DECAY * at
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        at = at - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        total += at * (step > STEPS // 2)
    return total / (STEPS - STEPS // 2)


def _batch(rows: np.ndarray, step: int) -> np.ndarray:
    batches = -(-len(rows) // BATCH)
    return rows[step % batches :: batches]


def minimise_risk(good: np.ndarray, unlabelled: np.ndarray, good_share: float) -> np.ndarray:
    """Weights with the least non-negative unbiased risk under the logistic loss."""

    def gradient(weights: np.ndarray, good: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
        on_good, on_unlabelled = good @ weights, unlabelled @ weights
        # The risk on bad texts: the loss of calling unlabelled texts good, less the part of the good ones.
        bad_risk = np.logaddexp(0, on_unlabelled).mean() - good_share * np.logaddexp(0, on_good).mean()
        bad_slope = _chance(on_unlabelled) @ unlabelled / len(unlabelled) - good_share * (_chance(on_good) @ good) / len(good)
        if bad_risk < 0:
            return -bad_slope
        return bad_slope - good_share * (_chance(-on_good) @ good) / len(good)

    return _descend(gradient, good, unlabelled)


def estimate_good_share(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones.

    A model that tells the two sets apart is learned from one half of them. In the other half, the
    texts most like good ones hold no bad ones, so there the sets differ by this share alone.
    """
    if min(len(good), len(unlabelled)) < 2:
        return 0.5

    def gradient(weights: np.ndarray, good: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
        return _chance(unlabelled @ weights) @ unlabelled / len(unlabelled) - _chance(-(good @ weights)) @ good / len(good)

    weights = _descend(gradient, good[::2], unlabelled[::2])
    on_good, on_unlabelled = good[1::2] @ weights, np.sort(unlabelled[1::2] @ weights)
    above = np.arange(0.2, 1.0, 0.02)  # shares of the good texts that lie above a limit
    limits = np.quantile(on_good, 1 - above)
    ratio = (1 - np.searchsorted(on_unlabelled, limits, side="left") / len(on_unlabelled)) / above
    doubt = 1 / np.sqrt(min(len(on_good), len(on_unlabelled))) / above
    return float(np.clip(ratio[(ratio + doubt).argmin()], 0.05, 0.99))


def fit_quality(docs: DataFrame, trusted: DataFrame) -> QualityModel:
    """Learn from the texts in ``docs`` (``doc_id``, ``text``), of which those in ``trusted`` (``doc_id``) are good.

    About ``FIT_DOCUMENTS`` texts of either kind are used, chosen by a hash of their id, so copies of a
    text are no likelier to come in. Only their measures reach the driver. Without trusted texts
    every text scores one half.
    """
    trusted = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
    ids = trusted.where(_chosen(FIT_DOCUMENTS / max(trusted.count(), 1), 1))
    some = _chosen(FIT_DOCUMENTS / max(docs.count(), 1), 2)
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(ids.withColumn("good", F.lit(True))), "doc_id", "left")
        .withColumn("some", F.coalesce(some, F.lit(False))).where("good OR some")
    )
    ddl = "good boolean, some boolean, measures array<float>"
    found = rows.select("text", "good", "some").mapInArrow(_measured, ddl).toArrow()
    measures = np.asarray(found["measures"].combine_chunks().flatten()).reshape(-1, MEASURES)
    # Halves and batches are taken by position, so the order must not go with the texts' kind.
    order = np.random.default_rng(0).permutation(len(measures))
    good = measures[order[np.asarray(found["good"].fill_null(False))[order]]]
    unlabelled = measures[order[np.asarray(found["some"])[order]]]
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros((MEASURES, RANGES - 1)), np.zeros((MEASURES, RANGES)), 0.0, 0.5)
    cuts = np.quantile(measures, CUTS, axis=0).T
    good, unlabelled = _in_ranges(cuts, good), _in_ranges(cuts, unlabelled)
    good_share = estimate_good_share(good, unlabelled)
    weights = minimise_risk(good, unlabelled, good_share)
    return QualityModel(cuts, weights[:-1].reshape(-1, RANGES), float(weights[-1]), good_share)


def _chosen(share: float, seed: int):
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < min(share, 1.0) * 1_000_000


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        measures = pa.array(list(measure(batch.column(0))), pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), measures], names=["good", "some", "measures"])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score``, from 0 to 1; it replaces a column of that name. NULL scores like an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(measure(texts)).astype(np.float64))

    return docs.withColumn("quality_score", score("text"))


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from three quarters of the ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_quality(docs.where(~held_out), labels.where(~held_out & (F.col("quality") == 1)))
    return score_quality(docs.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.7).cast("int").alias("predicted")
    )
