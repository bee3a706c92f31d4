"""Toxicity scores from a weighted lexicon.

Texts are folded first: lookalike letters of other scripts and digits that stand for letters become
plain letters. An Aho-Corasick automaton then finds all terms of the lexicon at the start of words in
one pass. The weights found are added up, set against the text's length and turned into a
probability. Terms inside an exception phrase do not count. Terms, weights and exception phrases are
learned from labelled texts.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.staging import staged

# Letters of other scripts that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
}
SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "i", "l": "i"}

FIT_DOCUMENTS = 40_000  # labelled documents the lexicon is learned from, about
EVIDENCE = 10.0  # a term's likelihood must gain a factor of e to this by having a toxic share of its own
CLEAN_USES = 20  # an exception phrase has this many clean documents for each toxic one
SHORTEST, LONGEST = 4, 14  # letters of a term; it may be the start of longer words
MIN_DOCUMENTS = 5  # toxic documents with a term
MIN_SHARE = 0.7  # of the documents with a term that are toxic
_BETWEEN = re.compile(r"[\s\"'()\[\]{}.,;:?*#%&+=/\\<>~^_-]+")


def fold(text: str) -> str:
    """Lower-case ``text`` with lookalikes and substitutions replaced, words parted by one space.

    The letter l and the digit 1 both become i, as 1 is written for either.
    """
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return f" {_BETWEEN.sub(' ', text.lower())} ".translate(_FOLDS)


_FOLDS = str.maketrans(LOOKALIKES | SUBSTITUTIONS)


@dataclass(frozen=True)
class Lexicon:
    terms: tuple[tuple[str, float], ...]  # folded starts of words and their weights
    exceptions: tuple[str, ...]  # folded phrases
    slope: float
    offset: float


@lru_cache(maxsize=4)
def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in lexicon.terms:
        automaton.add_word(f" {term}", (weight, len(term)))
    for phrase in lexicon.exceptions:
        automaton.add_word(f" {phrase} ", (None, len(phrase)))
    automaton.make_automaton()
    return automaton


def toxic_weight(text: str, lexicon: Lexicon) -> float:
    """The weights of the terms in ``text``, set against the logarithm of its length."""
    if not lexicon.terms:
        return 0.0
    folded = fold(text)
    found: dict[int, float] = {}
    excepted = []
    for end, (weight, length) in _automaton(lexicon).iter(folded):
        if weight is None:
            excepted.append((end - length, end))
        else:
            start = end - length + 1
            found[start] = max(found.get(start, 0.0), weight)
    total = sum(w for at, w in found.items() if not any(a <= at < b for a, b in excepted))
    return total / math.log2(4 + folded.count(" "))


def probability(weight: float, lexicon: Lexicon) -> float:
    return 1 / (1 + math.exp(-max(min(lexicon.slope * weight + lexicon.offset, 30.0), -30.0)))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(fold(text).split())
            counts[toxic].update({w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
        yield _as_rows(counts)


def _count_uses(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    """Words with a term, each with the word before and the word after it, by kind of document."""
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            folded = fold(text)
            phrases = set()
            for end, (_, length) in _automaton(lexicon).iter(folded):
                start = end - length + 1
                stop = folded.find(" ", start)
                phrases.add(folded[folded.rfind(" ", 0, start - 1) + 1 : stop])
                phrases.add(folded[start : max(folded.find(" ", stop + 1), stop)])
            counts[toxic].update(p for p in phrases if " " in p)
        yield _as_rows(counts)


def _as_rows(counts: tuple[Counter, Counter]) -> pa.RecordBatch:
    terms = list(counts[0] | counts[1])
    columns = [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)]
    return pa.RecordBatch.from_arrays(columns, names=["term", "clean", "toxic"])


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """About ``FIT_DOCUMENTS`` texts of ``docs`` with their ``toxic`` label (0 or 1), stored.

    They are chosen by a hash of ``doc_id`` among the labels alone, so copies of a text are no likelier to
    come in, and the texts are read once without being shuffled.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    share = min(1.0, FIT_DOCUMENTS / max(labels.count(), 1))
    ids = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return staged(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "toxic"), "labelled")


def fit_lexicon(labelled: DataFrame, exceptions: Sequence[str] = ()) -> Lexicon:
    """Learn from ``text`` and ``toxic`` (0 or 1); rows with a NULL in either are ignored.

    Terms are the starts of words that few clean documents have, too few for chance. A term is left out
    if a shorter one covers it as well. Phrases of two words around a term that are nearly always clean
    are exceptions, as are those in ``exceptions``. All rows are used, so pass a bounded sample.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text IS NOT NULL AND toxic IN (0, 1)")
    clean_rows, toxic_rows = labelled.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    usual = (toxic_rows + 0.5) / (clean_rows + toxic_rows + 1)
    ddl = "term string, clean bigint, toxic bigint"
    sums = [F.sum(c).alias(c) for c in ("clean", "toxic")]
    counts = labelled.mapInArrow(_count_terms, ddl).groupBy("term").agg(*sums).where(f"toxic >= {MIN_DOCUMENTS}")
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    gain = F.col("toxic") * F.ln(share / usual) + F.when(F.col("clean") > 0, F.col("clean") * F.ln((1 - share) / (1 - usual))).otherwise(0)
    rows = counts.where((share >= MIN_SHARE) & (gain >= EVIDENCE)).collect()
    odds = (clean_rows + 1) / (toxic_rows + 1)
    weights = {r.term: math.log((r.toxic + 0.5) / (r.clean + 0.5) * odds) for r in rows}
    terms = {
        t: w for t, w in weights.items() if w > 0 and not any(weights.get(t[:n], 0.0) >= w - 1.0 for n in range(SHORTEST, len(t)))
    }
    found = Lexicon(tuple(sorted(terms.items())), (), 1.0, 0.0)
    clean_phrases: list[str] = []
    if terms:
        uses = labelled.mapInArrow(lambda b: _count_uses(b, found), ddl).groupBy("term").agg(*sums)
        clean_phrases = [r.term for r in uses.where(f"clean >= {MIN_DOCUMENTS} AND clean >= {CLEAN_USES} * toxic").collect()]
    phrases = {*clean_phrases, *(fold(e).strip() for e in exceptions)}
    lexicon = Lexicon(found.terms, tuple(sorted(phrases)), 1.0, 0.0)

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array([toxic_weight(t, lexicon) for t in texts.to_pylist()], pa.float64())

    scored = labelled.select(weigh("text").alias("weight"), "toxic").toPandas()
    slope, offset = _logistic(scored["weight"].to_numpy(float), scored["toxic"].to_numpy(float))
    return Lexicon(lexicon.terms, lexicon.exceptions, slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a slightly regularised logistic regression, by Newton's method."""
    design, at = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * at
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        at = at + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return max(float(at[0]), 0.0), float(at[1])


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; it replaces a column of that name. A NULL text scores like an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([probability(toxic_weight(t or "", lexicon), lexicon) for t in texts.to_pylist()], pa.float64())

    return docs.withColumn("toxicity", score("text"))


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    lexicon = fit_lexicon(labelled_sample(docs, labels.where(~held_out)))
    return score_toxicity(docs.withColumn("held_out", held_out), lexicon).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
