"""Scoring texts with a hierarchical Pitman-Yor language model trained on the whole corpus.

Every word is a restaurant whose customers are the words seen after it. Its parent is the context,
which words with the same ending share, so there are at most ``CONTEXTS``; the contexts share a
parent, which knows the words alone. Customers are seated by Gibbs sampling, and the probabilities
of several seatings are averaged.

To spread the work, the vocabulary is dealt into sections by a hash. A word's probability is that
of its section in the context times that of the word within the section, where each section has
restaurants of its own. One task then holds all there is to know about its words, however large
the corpus. Words with more than a thousandth of all tokens, of which there are at most a thousand,
form a section of their own. All tasks know its contexts and the pairs of two frequent words; where
only the second word is frequent, the pairs are dealt by the first one. The contexts of this section
learn from all its tokens, not from the tables of the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.staging import staged
from matchlake.llm.words import Words, mix, split_words

CONTEXTS = 512
FREQUENT_SHARE = 1000  # a word with one token in this many is frequent
SECTION_TOKENS = 1_000_000  # training tokens whose words one task models
DEALT_TOKENS = 1_000_000  # tokens that a task deals to the sections at a time
SWEEPS, SAMPLES = 4, 3  # of Gibbs sampling; the last ones are averaged
STRENGTH = 5.0
SECTION_PRIOR = 50.0  # weight of a section's overall share in each context
_END = np.uint64(0x5DEECE66D1234567)  # the token at the end of each text


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, word, word before and context of every token; each text ends with one more token."""
    n = words.texts
    place = np.arange(len(words.hashes)) + np.repeat(np.arange(n), np.diff(words.bounds))
    ends = words.bounds[1:] + np.arange(n)
    word = np.full(len(words.hashes) + n, _END)
    word[place] = words.hashes
    data = np.concatenate(([0], words.data)).astype(np.uint64)
    data[(data >= 65) & (data <= 90)] += np.uint64(32)
    long = words.ends - words.starts > 1
    ending = data[words.ends] * np.uint64(256) + np.where(long, data[words.ends - 1], 0).astype(np.uint64)
    after = (mix(ending) % np.uint64(CONTEXTS - 1)).astype(np.int32) + 1
    context = np.zeros(len(word) + 1, dtype=np.int32)
    context[place + 1] = after
    context[ends + 1] = 0  # a text begins in the context of its own
    text = np.repeat(np.arange(n), np.diff(words.bounds) + 1)
    return text, word, np.append(_END, word[:-1]), context[:-1]


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables taken when ``customers`` of each dish sit down one after the other.

    The next one opens a table in proportion to ``opening``, or joins the others in proportion to
    their number less the tables' discounts. Beyond the first few, several sit down at a time.
    """
    order = np.argsort(-customers, kind="stable")
    count, opening = customers[order], opening[order]
    tables = np.minimum(count, 1).astype(np.float64)
    seated = 1
    while (active := int(np.searchsorted(-count, -seated, side="left"))) > 0:
        some = np.minimum(count[:active] - seated, max(1, seated // 8))
        new = opening[:active] / (opening[:active] + seated - discount * tables[:active])
        tables[:active] += draw.binomial(some, np.clip(new, 0, 1))
        seated += max(1, seated // 8)
    out = np.empty(len(customers))
    out[order] = tables
    return out


def _discount(counts: np.ndarray) -> float:
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.95))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands among the sorted ``keys``, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class _Restaurants:
    """Restaurants of one level: ``place`` is that of each distinct dish, below ``places``."""

    def __init__(self, place: np.ndarray, count: np.ndarray, places: int):
        self.place, self.places = place, places
        self.tables = np.minimum(count, 1).astype(np.float64)

    def seat(self, count: np.ndarray, parent: np.ndarray, draw: np.random.Generator) -> None:
        """Seat all customers anew; ``parent`` is the probability of each dish one level up."""
        low = _discount(count)
        opening = STRENGTH + low * np.bincount(self.place, self.tables, self.places)
        self.tables = seat(count, opening[self.place] * parent, low, draw)
        totals = STRENGTH + np.bincount(self.place, count, self.places)
        self.own = (count - low * self.tables) / totals[self.place]
        self.share = (STRENGTH + low * np.bincount(self.place, self.tables, self.places)) / totals  # left to the parent

    def predict(self, place: np.ndarray, found: tuple[np.ndarray, np.ndarray], parent: np.ndarray) -> np.ndarray:
        at, known = found
        return self.share[place] * parent + (np.where(known, self.own[at], 0.0) if len(self.own) else 0.0)


def section_probabilities(
    word: np.ndarray,
    context: np.ndarray,
    count: np.ndarray,
    vocabulary: int,
    asked: tuple[np.ndarray, ...],
    seed: int,
    before: np.ndarray | None = None,
) -> np.ndarray:
    """Averaged predictive probability of each asked (word, context) within one section.

    ``word`` (below ``vocabulary``), ``context`` and ``count`` are its distinct training pairs. Asked
    words equal to ``vocabulary`` are unknown; they share the place of one more word. With ``before``,
    the number of the word before, the rows are distinct in that too and ``asked`` has it as a third part.
    """
    draw = np.random.default_rng(seed)
    cells, cell = np.unique(word.astype(np.int64) * CONTEXTS + context, return_inverse=True)
    cell_word, cell_context = cells // CONTEXTS, cells % CONTEXTS
    found = _find(cells, asked[0].astype(np.int64) * CONTEXTS + asked[1])
    customers = np.bincount(cell, count, len(cells)).astype(np.int64)
    contexts = _Restaurants(cell_context, customers, CONTEXTS)
    if before is not None:
        pairs, order = _pairs(before, word, vocabulary)
        cell, count = cell[order], count[order]
        followed = _find(pairs, asked[2] * (vocabulary + 1) + asked[0])
        firsts = _Restaurants(before[order], count, int(max(before.max(initial=0), asked[2].max(initial=0))) + 1)
    parent = np.full(vocabulary + 1, 1.0 / (vocabulary + 1))
    likely = parent[cell_word]  # each cell's probability in its context
    result = np.zeros(len(asked[0]))
    for sweep in range(SWEEPS):
        if before is not None:
            firsts.seat(count, likely[cell], draw)
            customers = np.bincount(cell, firsts.tables, len(cells)).astype(np.int64)
        contexts.seat(customers, parent[cell_word], draw)
        sent = np.bincount(cell_word, contexts.tables, vocabulary + 1)
        high = _discount(sent[:-1])
        mass = STRENGTH + high * np.count_nonzero(sent)
        above = seat(sent.astype(np.int64), np.full(len(sent), mass / (vocabulary + 1)), high, draw)
        parent = (sent - high * above + (STRENGTH + high * above.sum()) / (vocabulary + 1)) / (STRENGTH + sent.sum())
        likely = contexts.own + contexts.share[cell_context] * parent[cell_word]
        if sweep >= SWEEPS - SAMPLES:
            some = contexts.predict(asked[1], found, parent[asked[0]])
            result += some if before is None else firsts.predict(asked[2], followed, some)
    return result / SAMPLES


def _pairs(before: np.ndarray, word: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """One sorted key for each distinct pair of words, and the pairs' order."""
    keys = before.astype(np.int64) * (vocabulary + 1) + word
    order = np.argsort(keys)
    return keys[order], order


def pair_probabilities(
    before: np.ndarray, word: np.ndarray, count: np.ndarray, likely: np.ndarray, asked: tuple[np.ndarray, np.ndarray, np.ndarray], seed: int
) -> np.ndarray:
    """Averaged predictive probability of each asked (word before, word) where the contexts are known.

    ``likely`` is the probability of each distinct training pair's word in its context; the third part
    of ``asked`` is the same for the asked pairs.
    """
    draw = np.random.default_rng(seed)
    width = int(max(word.max(initial=0), asked[1].max(initial=0)))
    pairs, order = _pairs(before, word, width)
    found = _find(pairs, asked[0] * (width + 1) + asked[1])
    count, likely = count[order], likely[order]
    firsts = _Restaurants(before[order], count, int(max(before.max(initial=0), asked[0].max(initial=0))) + 1)
    result = np.zeros(len(asked[0]))
    for sweep in range(SWEEPS):
        firsts.seat(count, likely, draw)
        if sweep >= SWEEPS - SAMPLES:
            result += firsts.predict(asked[0], found, asked[2])
    return result / SAMPLES


@dataclass
class Corpus:
    """What every task needs to know about the training tokens; its size has a fixed bound."""

    tokens: int
    vocabulary: int
    contexts: np.ndarray  # tokens in each context
    sections: int
    frequent: np.ndarray  # sorted hashes of the frequent words
    counts: np.ndarray  # their tokens
    inside: np.ndarray  # probability of each frequent word in each context, among the frequent ones
    share: np.ndarray  # probability of the frequent words in each context
    log_pairs: np.ndarray  # log10 probability of each frequent word (columns) after each other one (rows)

    def section_share(self, in_context: np.ndarray) -> np.ndarray:
        """Probability of a section in each context, given its tokens there."""
        overall = (in_context.sum() + 1) / (self.tokens + self.sections + 1)
        return (in_context + SECTION_PRIOR * overall) / (self.contexts + SECTION_PRIOR)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Document id, held out, word, word before and context of the tokens, for (doc_id, text, held_out)."""
    for batch in batches:
        ids, held = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
        for words in split_words(batch.column(1), lower=True):
            text, word, before, context = tokens(words)
            yield ids[words.first + text], held[words.first + text], word, before, context


def _joined(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The same tokens in longer arrays, so that each section gets fewer and longer lists of them."""
    waiting, size = [], 0
    for part in parts:
        waiting.append(part)
        size += len(part[0])
        if size >= DEALT_TOKENS:
            yield tuple(map(np.concatenate, zip(*waiting)))
            waiting, size = [], 0
    if waiting:
        yield tuple(map(np.concatenate, zip(*waiting)))


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, held, word, _, _ in _batches(batches):
        found, n = np.unique(word[~held], return_counts=True)
        yield _table(word=found.view(np.int64), n=n)


def learn(docs: DataFrame) -> Corpus:
    """The part of the model that all tasks share."""
    counts = staged(docs.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("n") * FREQUENT_SHARE >= total).toPandas()
    hashes, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    frequent, n = np.sort(hashes), n[np.argsort(hashes)]

    size, width = (len(frequent) + 1) * CONTEXTS, len(frequent)  # the last row: all other words

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + width * (width + CONTEXTS), dtype=np.int64)
        for _, held, word, before, context in _batches(batches):
            row, first = _rows(frequent, word[~held]), _rows(frequent, before[~held])
            some = first < width
            seen[:size] += np.bincount(row * CONTEXTS + context[~held], minlength=size)
            seen[size : size + width * CONTEXTS] += np.bincount(first[some] * CONTEXTS + context[~held][some], minlength=width * CONTEXTS)
            some &= row < width
            seen[size + width * CONTEXTS :] += np.bincount(first[some] * width + row[some], minlength=width * width)
        yield _table(cell=np.flatnonzero(seen), n=seen[seen > 0])

    found = docs.mapInArrow(cells, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(size + width * (width + CONTEXTS), dtype=np.int64)
    seen[found["cell"]] = found["n"]
    grid, after, pairs = np.split(seen, [size, size + width * CONTEXTS])
    grid, pairs = grid.reshape(-1, CONTEXTS), pairs.reshape(width, width)
    after = np.array([int(row.argmax()) for row in after.reshape(width, CONTEXTS)], dtype=np.int64)  # each frequent word's context
    word, context = np.nonzero(grid[:-1])
    asked = tuple(a.ravel() for a in np.indices((width, CONTEXTS)))
    inside = section_probabilities(word, context, grid[word, context], width, asked, seed=0).reshape(width, CONTEXTS)
    corpus = Corpus(total, vocabulary, grid.sum(axis=0), 1 + total // SECTION_TOKENS, frequent, n, inside, np.zeros(0), np.zeros((width, width)))
    corpus.share = corpus.section_share(grid[:-1].sum(axis=0))
    before, word = np.nonzero(pairs)
    first, second = (a.ravel() for a in np.indices(pairs.shape))
    found = pair_probabilities(before, word, pairs[before, word], inside[word, after[before]], (first, second, inside[second, after[first]]), seed=0)
    corpus.log_pairs = np.log10(found.reshape(pairs.shape) * corpus.share[after][:, None])
    return corpus


def _rows(frequent: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The place of each word among the frequent ones; their number if it is none."""
    at = np.searchsorted(frequent, word)
    return np.where(np.append(frequent, np.uint64(0))[at] == word, at, len(frequent)) if len(frequent) else at


def _by_document(ids: np.ndarray, n_known: np.ndarray, base: np.ndarray, score: np.ndarray) -> pd.DataFrame:
    """Sums of each document's values."""
    found, at = np.unique(ids, return_inverse=True)
    known = np.bincount(at, n_known, len(found)).astype(np.int32)
    return pd.DataFrame({"doc_id": found, "n_known": known, "base": np.bincount(at, base), "score": np.bincount(at, score)})


def _distinct(first: np.ndarray, word: np.ndarray, words: int, train: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct pairs of a word before and a word: number of the former, its context, the word and
    the pair's count in training. Last, which pair each token is."""
    firsts, first = np.unique(first, return_inverse=True)
    pairs, pair = np.unique(first * words + word, return_inverse=True)
    before = pairs // max(words, 1)
    return before, firsts[before] % CONTEXTS, pairs - before * words, np.bincount(pair[train], minlength=len(pairs)), pair


def _score_rare(corpus: Corpus, word: np.ndarray, first: np.ndarray, train: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether training has each word of a section, and the log10 scores of the word count and the model."""
    vocabulary = np.unique(word[train])
    at, known = _find(vocabulary, word)
    at[~known] = len(vocabulary)
    share = corpus.section_share(np.bincount(first[train] % CONTEXTS, minlength=CONTEXTS))
    base = np.log10(np.bincount(at[train], minlength=len(vocabulary) + 1) + 0.1)[at]
    before, context, at, count, pair = _distinct(first, at, len(vocabulary) + 1, train)
    seen = count > 0
    inside = section_probabilities(at[seen], context[seen], count[seen], len(vocabulary), (at, context, before), seed, before[seen])
    return known, base, np.log10(inside * share[context])[pair]


def _score_frequent(corpus: Corpus, row: np.ndarray, first: np.ndarray, train: np.ndarray, seed: int) -> np.ndarray:
    """Log10 scores of frequent words after others."""
    before, context, row, count, pair = _distinct(first, row, len(corpus.frequent), train)
    likely, seen = corpus.inside[row, context], count > 0
    inside = pair_probabilities(before[seen], row[seen], count[seen], likely[seen], (before, row, likely), seed)
    return np.log10(inside * corpus.share[context])[pair]


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts, learned from those that are not held out.

    Takes ``doc_id`` (unique), ``text`` and the boolean ``held_out``; further columns are ignored.
    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``: the tokens with
    the end of the text, how many of them were seen in training, the tokens in training, and the
    scores of a smoothed word count and of the model. A NULL text is an empty one, which has one
    token. Documents whose id is NULL are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "held_out")
    corpus = learn(docs)

    def frequent_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.log10(np.append(corpus.counts, 0) + 0.1)
        scores = np.pad(corpus.log_pairs, (0, 1))  # 0 where either word is not frequent
        for ids, held, word, before, _ in _batches(batches):
            row = _rows(corpus.frequent, word)
            known = row < len(corpus.frequent)
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            yield _table(
                doc_id=ids[starts],
                held_out=held[starts],
                n_tokens=np.diff(np.append(starts, len(ids))),
                n_known=np.add.reduceat(known.astype(np.int64), starts),
                base=np.add.reduceat(np.where(known, log_counts[row], 0.0), starts),
                score=np.add.reduceat(scores[_rows(corpus.frequent, before), row], starts),
            )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, held, word, before, context in _joined(_batches(batches)):
            rare = _rows(corpus.frequent, word) == len(corpus.frequent)
            rest = rare | (_rows(corpus.frequent, before) == len(corpus.frequent))
            # The low bits of the word before make room for its context and whether the text is held out.
            first = mix(before) // np.uint64(2 * CONTEXTS) * np.uint64(2 * CONTEXTS) + np.where(held, context + CONTEXTS, context).astype(np.uint64)
            section = (mix(np.where(rare, word, before)) % np.uint64(corpus.sections)).astype(np.int64)
            section = np.where(rare, section, section + corpus.sections)[rest]  # frequent words go to tasks of their own
            order = np.argsort(section, kind="stable")
            found, starts = np.unique(section[order], return_index=True)
            offsets = pa.array(np.append(starts, len(order)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(c[rest][order])) for c in (ids, word.view(np.int64), first.view(np.int64))]
            yield pa.RecordBatch.from_arrays([pa.array(found), *lists], names=["section", "ids", "words", "firsts"])

    def score_section(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids, word, first = (np.concatenate(rows[c].to_list()) for c in ("ids", "words", "firsts"))
        train = first & CONTEXTS == 0
        first &= ~CONTEXTS
        row = _rows(corpus.frequent, word.view(np.uint64))
        rare = row == len(corpus.frequent)
        seed = int(key[0]) + 1
        known, base, score = np.zeros(len(ids), dtype=bool), np.zeros(len(ids)), np.zeros(len(ids))
        score[~rare] = _score_frequent(corpus, row[~rare], first[~rare], train[~rare], seed)
        word, first, train = word[rare], first[rare], train[rare]
        known[rare], base[rare], score[rare] = _score_rare(corpus, word, first, train, seed)
        part = _by_document(ids, n_known=known, base=base, score=score)
        shelf = (mix(part["doc_id"].to_numpy(np.int64).view(np.uint64)) % np.uint64(corpus.sections)).astype(np.int64)
        # Most parts of a document hold a few words, whose scores need no more digits on the way.
        part = part.iloc[np.argsort(shelf, kind="stable")].astype({"base": np.float32, "score": np.float32})
        found, starts = np.unique(np.sort(shelf), return_index=True)
        return pd.DataFrame({"shelf": found} | {c: np.split(part[c].to_numpy(), starts[1:]) for c in part})

    def add_sections(rows: pd.DataFrame) -> pd.DataFrame:
        lists = {c: np.concatenate(rows[c].to_list()) for c in ("doc_id", "n_known", "base", "score")}
        return _by_document(lists.pop("doc_id"), **lists)

    first = docs.mapInArrow(frequent_part, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, score double")
    dealt = docs.mapInArrow(deal, "section bigint, ids array<bigint>, words array<bigint>, firsts array<bigint>")
    # Each section knows a part of most documents. The parts travel as lists, one for each shelf of documents.
    shelves = dealt.groupBy("section").applyInPandas(
        score_section, "shelf bigint, doc_id array<bigint>, n_known array<int>, base array<float>, score array<float>"
    )
    rest = shelves.groupBy("shelf").applyInPandas(add_sections, "doc_id bigint, n_known bigint, base double, score double")
    nothing = F.lit(None)
    parts = first.union(
        rest.select("doc_id", nothing.cast("boolean"), nothing.cast("bigint"), "n_known", "base", "score")
    )
    scale = float(np.log10(corpus.tokens + 0.1 * (corpus.vocabulary + 1)))
    return parts.groupBy("doc_id").agg(
        F.max("held_out").alias("held_out"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(corpus.tokens).cast("bigint").alias("train_tokens"),
        (F.sum("base") - F.sum("n_tokens") * scale).alias("base_score"),
        F.sum("score").alias("score"),
    )


def perplexity(scored: DataFrame) -> DataFrame:
    """Perplexity per token of held-out and training texts, of the model and of the word count."""

    def by(column: str) -> Column:
        return F.pow(F.lit(10.0), -F.sum(column) / F.sum("n_tokens"))

    return scored.groupBy("held_out").agg(by("score").alias("perplexity"), by("base_score").alias("base_perplexity"))


def language_model_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all ``documents``, a tenth of which is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 10 == 0).alias("held_out")))
