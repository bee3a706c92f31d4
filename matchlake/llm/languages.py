"""Language identification of documents that may mix languages.

Each language is a distribution over hashed character trigrams, learned from labelled texts. A
document is a mixture: expectation-maximisation estimates how much of it each language wrote,
word by word, and the number of languages is the one whose likelihood, less a penalty for each
language, is best. How well the languages explain a text at all is told by comparing them with a
background in which all trigrams are equally likely.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.words import Words, split_words

BUCKETS = 1 << 14  # hashed trigrams told apart
STEPS = 8  # of expectation-maximisation
PENALTY = 3.0  # of each further language, times the logarithm of the word count
DOUBT = 20.0  # a text is gibberish if chance explains it better by a factor of e to this
UNKNOWN = "und"
_LETTER = r"\p{L}"


def trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hashed trigram around each byte of the words, and where each word's begin.

    Beyond a word's ends stand spaces; A-Z count as a-z.
    """
    data = np.full(len(words.data) + 2, 32, dtype=np.uint32)
    data[1:-1] = words.data
    data[(data >= 65) & (data <= 90)] += 32
    lengths = words.ends - words.starts
    begins = np.concatenate(([0], np.cumsum(lengths)))
    at = np.ones(begins[-1], dtype=np.int64)
    if len(lengths):
        at[0] = words.starts[0]
        at[begins[1:-1]] = words.starts[1:] - words.ends[:-1] + 1
    at = np.cumsum(at)
    before, after = data[at], data[at + 2]
    before[begins[:-1]] = 32
    after[begins[1:] - 1] = 32
    mixed = (before * np.uint32(0x9E3779B1) ^ data[at + 1] * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return (mixed >> np.uint32(18)).astype(np.int64), begins


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # log-probability of each trigram (rows) in each language (columns)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``text`` and ``lang`` where neither is NULL.

    What reaches Spark's driver is one count per language and hashed trigram.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(1)):
                counts = np.zeros(BUCKETS, dtype=np.int64)
                for words in split_words(batch.column(0).filter(pc.equal(batch.column(1), lang)), lower=False):
                    counts += np.bincount(trigrams(words)[0], minlength=BUCKETS)
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(seen)), pa.array(seen), pa.array(counts[seen])], names=["lang", "trigram", "n"]
                )

    counted = (
        labelled.select("text", "lang")
        .where("text IS NOT NULL AND lang IS NOT NULL")
        .mapInArrow(count, "lang string, trigram bigint, n bigint")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counted["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[counted["trigram"], np.searchsorted(languages, counted["lang"])] += counted["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _mixture(likelihood: np.ndarray, texts: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the texts' log-likelihoods."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    sizes = np.diff(np.append(starts, len(texts)))[:, None].astype(likelihood.dtype)
    for _ in range(STEPS):
        part = shares[texts]
        part *= likelihood
        part /= np.einsum("wl->w", part)[:, None]
        shares = np.add.reduceat(part, starts, axis=0) / sizes
    return shares, np.add.reduceat(np.log(np.einsum("wl,wl->w", shares[texts], likelihood)), starts)


def language_shares(words: Words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text with words the languages' shares, how sure the largest one is, and the fit.

    The fit is the gain in log-likelihood over the background. Words with digits
    are left out of it, as numbers, addresses and keys belong to no language; without other words it is 0.
    """
    grams, begins = trigrams(words)
    by_word = np.add.reduceat(model.scores[grams], begins[:-1], axis=0)
    counts = np.diff(words.bounds)
    full = np.flatnonzero(counts)
    texts, starts = np.repeat(np.arange(len(full)), counts[full]), words.bounds[:-1][full]
    # A floor keeps single words from ruling a language out.
    likelihood = np.exp(np.maximum(by_word - by_word.max(axis=1, keepdims=True), -30.0))
    known = len(model.languages)
    penalty = PENALTY * np.log(counts[full] + 1)
    shares, fit = _mixture(likelihood, texts, starts, np.ones((len(full), known), dtype=np.float32))
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best, best_fit = shares.copy(), fit - penalty * known
    for k in range(known - 1, 0, -1):
        some, fit = _mixture(likelihood, texts, starts, (rank < k).astype(likelihood.dtype))
        fit -= penalty * k
        better = fit >= best_fit
        best[better], best_fit[better] = some[better], fit[better]
    alone = np.add.reduceat(np.log(likelihood), starts, axis=0)
    certain = np.exp(alone - alone.max(axis=1, keepdims=True))
    sure = best.max(axis=1) * np.take_along_axis(certain / certain.sum(axis=1, keepdims=True), best.argmax(axis=1)[:, None], 1)[:, 0]
    digits = np.concatenate(([0], np.cumsum((words.data >= 48) & (words.data <= 57))))
    plain = digits[words.ends] == digits[words.starts]
    gain = (by_word.max(axis=1) + np.diff(begins) * np.log(BUCKETS)) * plain
    return best, np.maximum(sure, best.max(axis=1) / len(model.languages)), np.add.reduceat(gain, starts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``languages``, ``lang_pred``, ``lang_score`` and ``lang_fit``, which replace columns of those names.

    ``languages`` maps each language found to its share of the words, ``lang_pred`` is the one
    with the largest share (ties: first by name) and ``lang_score`` how sure that is, from 0 to
    1. ``lang_fit`` is the logarithm of how much better the languages explain the text than chance does. A text that is
    NULL or has no letter gets no languages, ``und`` and 0; so does every text if there was nothing
    to learn from.
    """

    @F.arrow_udf("struct<languages map<string, double>, lang_pred string, lang_score double, lang_fit double>")
    def identify(texts: pa.Array) -> pa.Array:
        found: list[tuple[dict[str, float], str, float, float]] = [({}, UNKNOWN, 0.0, 0.0)] * len(texts)
        if model.languages:
            lettered = pc.if_else(pc.match_substring_regex(texts, _LETTER), texts, None)
            for words in split_words(lettered, lower=False):
                full = np.flatnonzero(np.diff(words.bounds))
                if len(full):
                    shares, sure, fits = language_shares(words, model)
                    for i, row, score, fit in zip(full, shares.tolist(), sure.tolist(), fits.tolist()):
                        some = {name: s for name, s in zip(model.languages, row) if s > 0}
                        found[words.first + i] = (some, max(some, key=some.get), min(score, 1.0), fit)
        return pa.StructArray.from_arrays(
            [
                pa.array([list(f[0].items()) for f in found], pa.map_(pa.string(), pa.float64())),
                pa.array([f[1] for f in found], pa.string()),
                pa.array([f[2] for f in found], pa.float64()),
                pa.array([f[3] for f in found], pa.float64()),
            ],
            names=columns,
        )

    columns = ["languages", "lang_pred", "lang_score", "lang_fit"]
    done = docs.withColumn("_found", identify("text"))
    return done.withColumns({c: F.col(f"_found.{c}") for c in columns}).drop("_found")


def keep_identified(docs: DataFrame, wanted: Collection[str] | None = None) -> DataFrame:
    """The documents written in a known language, with all columns of ``docs``.

    Texts without a letter go, and so do those that chance clearly explains better than any language. With
    ``wanted``, so do those whose main language is another. Without any labelled text to learn from,
    all texts with a letter stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(_LETTER))
    found = identify_languages(docs.select(F.struct("*").alias("doc"), "text"), model)
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_fit") >= -DOUBT))
    return (kept if wanted is None else kept.where(F.col("lang_pred").isin(list(wanted)))).select("doc.*")


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "languages"
    )
