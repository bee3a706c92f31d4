"""Document fingerprints from closed syncmers.

A run of bytes is chosen as an anchor if the smallest of its inner substrings is the first or the
last one. The choice depends on the run alone, so two texts that share a passage have the same
anchors in it, whatever stands around. A fingerprint keeps one anchor, with its position, for each
of a fixed number of hash ranges; two fingerprints are alike as far as their common anchors lie at
the same distance as others nearby. The distance may change along the text, as it does where a
passage was put in or taken out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.words import mix

INNER = 8  # bytes of the inner substrings
PLACES = 8  # inner substrings in an anchor
SLOTS = 128  # anchors kept
POSITION_UNIT = 16  # bytes told apart by a kept position
POSITIONS = 1 << 16  # units after which kept positions start again
DRIFT = 8  # units by which the distances of neighbouring common anchors may differ
BLOCK_BYTES, MOST_BLOCKS = 16_000_000, 10_000  # of neighbouring documents that one task compares
NEIGHBOURS = 2  # common anchors on each side, one of which must have the same distance


def closed_syncmers(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of each anchor in ``text``; a text too short for any is one anchor."""
    count = len(text) - INNER + 1
    if count < PLACES:
        return mix(np.frombuffer(text.ljust(16, b"\0"), dtype="<u8").cumsum(dtype=np.uint64)[-1:]), np.zeros(1, dtype=np.int64)
    inner = np.empty(count, dtype=np.uint64)
    for shift in range(min(INNER, count)):
        own = (len(text) - shift) // INNER
        inner[shift::INNER] = np.frombuffer(text, dtype="<u8", count=own, offset=shift)
    inner = mix(inner)
    lowest, width = inner, 1
    while width < PLACES:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    last = inner[PLACES - 1 :]
    at = np.flatnonzero((inner[: len(lowest)] == lowest) | (last == lowest))
    return mix(inner[at] ^ (last[at] << np.uint64(1))), at


def fingerprint(text: str) -> str:
    """The text's fingerprint: eight hexadecimal digits for each slot, empty for an empty text."""
    if not text:
        return ""
    hashes, at = closed_syncmers(text.encode("utf-8"))
    order = np.argsort(hashes, kind="stable")
    hashes, at = hashes[order], at[order]
    slots, first = np.unique(hashes % np.uint64(SLOTS), return_index=True)
    kept = np.zeros((SLOTS, 2), dtype=">u2")
    kept[slots.astype(np.int64), 0] = (hashes[first] >> np.uint64(20)) % np.uint64(65535) + np.uint64(1)
    kept[slots.astype(np.int64), 1] = at[first] // POSITION_UNIT % POSITIONS
    return kept.tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of the anchors of two fingerprints that they have in common, from 0 to 1."""
    if not a or not b:
        return float(a == b)
    x, y = (np.frombuffer(bytes.fromhex(f), dtype=">u2").reshape(-1, 2).astype(np.int64) for f in (a, b))
    common = (x[:, 0] == y[:, 0]) & (x[:, 0] > 0)
    if not common.any():
        return 0.0
    distance = (x[common, 1] - y[common, 1])[np.argsort(x[common, 1], kind="stable")]
    matched = np.full(len(distance), len(distance) == 1)
    for step in range(1, min(NEIGHBOURS, len(distance) - 1) + 1):
        change = (distance[step:] - distance[:-step] + POSITIONS // 2) % POSITIONS - POSITIONS // 2
        matched[step:] |= np.abs(change) <= DRIFT
        matched[:-step] |= np.abs(change) <= DRIFT
    return float(matched.sum() / ((x[:, 0] > 0) | (y[:, 0] > 0)).sum())


def _with_next(docs: DataFrame) -> DataFrame:
    """Each document in a block of neighbours by id, and the next block's first one as a guest.

    Every block is a partition, sorted so that each document is followed by the next. Blocks hold about
    ``BLOCK_BYTES`` of text; beyond ``MOST_BLOCKS`` they grow, which costs no memory, as they are read in a stream.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = min(max(size // BLOCK_BYTES, 1), MOST_BLOCKS)
    quantiles = docs.select("doc_id").approxQuantile("doc_id", [i / count for i in range(1, count)], 0.1 / count) if count > 1 else []
    cuts = np.unique(np.array(quantiles, dtype=np.int64))

    @F.arrow_udf("int")
    def block(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    # One row per block comes here; the last block's guest is the first document of all.
    heads = docs.select("doc_id", block("doc_id").alias("block")).groupBy("block").agg(F.min("doc_id").alias("doc_id")).orderBy("block").collect()
    guests = docs.sparkSession.createDataFrame(
        [(h.doc_id, heads[i - 1].block) for i, h in enumerate(heads)], "doc_id bigint, guest_of int"
    )
    places = F.array_compact(F.array(
        F.struct(F.col("own").alias("block"), F.lit(False).alias("guest")),
        F.when(F.col("guest_of").isNotNull(), F.struct(F.col("guest_of").alias("block"), F.lit(True).alias("guest"))),
    ))
    return (
        docs.join(F.broadcast(guests), "doc_id", "left")
        .select("doc_id", "text", block("doc_id").alias("own"), "guest_of")
        .select(F.inline(places), "doc_id", "text")
        .repartitionById(len(cuts) + 1, F.col("block"))
        .sortWithinPartitions("block", "guest", "doc_id")
    )


class _Document(NamedTuple):
    doc_id: int
    text: str
    fingerprint: str


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    waiting: _Document | None = None
    for batch in batches:
        rows = []
        for guest, doc_id, text in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            now = _Document(doc_id, text, fingerprint(text))
            if waiting is not None:
                cut = len(waiting.text) // 4
                edited = waiting.text[: len(waiting.text) - cut] + text[:cut]
                changed = fingerprint(edited)
                rows.append(
                    (*waiting[:2], edited, waiting.fingerprint, changed, likeness(waiting.fingerprint, changed), likeness(waiting.fingerprint, now.fingerprint))
                )
            waiting = None if guest else now
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited version of it and the next document.

    Takes ``doc_id`` (unique) and ``text``; further columns are ignored. The edited text has its last
    quarter replaced by the start of the next document by id; after the last comes the first. Returns
    ``(doc_id, text, edited_text, fingerprint, edited_fingerprint, near_edited, near_next)``. A NULL text
    is an empty one; two empty fingerprints are alike, and one is like no other. Documents whose id
    is NULL are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _with_next(docs).mapInArrow(
        _compare,
        "doc_id bigint, text string, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def fingerprint_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of ``documents`` and how they stand an edit."""
    return compare_with_edits(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )
