"""Removal of passages that already occurred earlier in the corpus.

A window is a fixed number of consecutive words of one document. Each word covered by a
window that also starts earlier (in a document with a smaller id, or before it in the same
one) is removed.

1. Anchors are blocks of half a window. Of the blocks inside a window, the one with the
   smallest hash is its anchor, so equal windows have equal anchors wherever they stand,
   and only about a sixth of all blocks are ever indexed.
2. Windows whose anchor occurs once in the corpus are unique. The others are extended to
   full windows, of which the first document is looked up.
3. The windows found to be repeats cover exactly the maximal repeated stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.staging import staged
from matchlake.llm.words import Words, runs, split_words

WINDOW = 20
BLOCK = 10


def window_anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of every window, where each text's windows start, and the words' blocks."""
    blocks = runs(words.hashes, BLOCK)
    count = max(len(words.hashes) - WINDOW + 1, 0)
    anchors = blocks[:count].copy()
    for i in range(1, WINDOW - BLOCK + 1):
        np.minimum(anchors, blocks[i : i + count], out=anchors)
    return anchors, np.maximum(np.diff(words.bounds) - WINDOW + 1, 0), blocks


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values).view(np.int64) if values else np.zeros(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(anchor, doc_id, twice)``; ``twice``: it stands at two places of the document."""
    for batch in batches:
        for words in split_words(batch.column(1), lower=False):
            anchors, counts, blocks = window_anchors(words)
            found, docs, twice = [], [], []
            for i in np.flatnonzero(counts):
                start = words.bounds[i]
                own = np.unique(anchors[start : start + counts[i]])
                places = blocks[start : start + counts[i] + WINDOW - BLOCK]
                places = np.sort(places[np.isin(places, own)])
                found.append(own)
                docs.append(np.full(len(own), i))
                twice.append(np.isin(own, places[1:][places[1:] == places[:-1]]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(found).view(np.int64)),
                        batch.column(0).take(pa.array(np.concatenate(docs) + words.first)),
                        pa.array(np.concatenate(twice)),
                    ],
                    names=["anchor", "doc_id", "twice"],
                )


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct windows of each document that have one of its repeated anchors."""
    for batch in batches:
        repeated = batch.column(2)
        for words in split_words(batch.column(1), lower=False):
            anchors, counts, _ = window_anchors(words)
            windows = runs(words.hashes, WINDOW)
            found = []
            for i in range(words.texts):
                own = slice(words.bounds[i], words.bounds[i] + counts[i])
                known = repeated[words.first + i].values.to_numpy().view(np.uint64)
                found.append(np.unique(windows[own][np.isin(anchors[own], known)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.first, words.texts), _lists(found)], names=["doc_id", "windows"]
            )


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each document: ``earlier`` holds its windows that an earlier document has."""
    for batch in batches:
        earlier = batch.column(2)
        texts, totals, cut = [], [], []
        for words in split_words(batch.column(1), lower=False):
            windows = runs(words.hashes, WINDOW)
            data = words.data.tobytes()
            for i in range(words.texts):
                start, end = words.bounds[i], words.bounds[i + 1]
                n = int(end - start)
                kept = data[words.starts[start] : words.ends[end - 1]].split() if n else []
                removed = 0
                if n >= WINDOW:
                    own = windows[start : end - WINDOW + 1]
                    again = np.ones(len(own), dtype=bool)
                    again[np.unique(own, return_index=True)[1]] = False
                    known = earlier[words.first + i]
                    if known.is_valid:
                        again |= np.isin(own, known.values.to_numpy().view(np.uint64))
                    if again.any():
                        edges = np.zeros(n + 1, dtype=np.int64)
                        edges[:-WINDOW] += again
                        edges[WINDOW:] -= again
                        covered = np.cumsum(edges[:-1]) > 0
                        removed = int(covered.sum())
                        kept = [kept[k] for k in np.flatnonzero(~covered)]
                texts.append(b" ".join(kept))
                totals.append(n)
                cut.append(removed)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(totals, pa.int64()), pa.array(cut, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut repeated passages out of every document.

    Takes ``doc_id`` (unique) and ``text``; further columns are ignored. Returns
    ``(doc_id, n_words, n_removed, kept_text)`` with the kept words joined by one space.
    A NULL text has no words. Documents whose id is NULL are left out, as they have no
    place in the order.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    anchors = staged(docs.mapInArrow(_anchor_rows, "anchor bigint, doc_id bigint, twice boolean"), "anchors")
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("docs"), F.max("twice").alias("twice")).where("docs > 1 OR twice")
    by_doc = anchors.join(shared.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    windows = staged(
        docs.join(by_doc, "doc_id")
        .mapInArrow(_window_rows, "doc_id bigint, windows array<bigint>")
        .select("doc_id", F.explode("windows").alias("window")),
        "windows",
    )
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    earlier = staged(
        windows.join(first, "window").where("first < doc_id").groupBy("doc_id").agg(F.collect_list("window").alias("earlier")),
        "earlier",
    )
    return docs.join(earlier, "doc_id", "left").mapInArrow(
        _removed, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"
    )


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document of ``documents`` is repeated, and a digest of what is kept."""
    cut = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
