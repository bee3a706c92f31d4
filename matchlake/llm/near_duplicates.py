"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

1. Every text becomes its set of word shingles. From each of a few permutations both the
   smallest and the largest value go into the signature, so half the hash evaluations give
   as many values, each of which agrees between two sets as often as the sets are similar.
2. Documents with equal sets form one class, spoken for by its smallest id.
3. Classes that agree on a whole band of signature values are joined into rough groups.
4. Inside a rough group every two classes of suitable size are compared on full sets, in
   blocks of bounded size; only a spanning tree of the confirmed links leaves the task.
5. The links' connected components are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.components import connected_components
from matchlake.llm.staging import staged
from matchlake.llm.words import Words, mix, runs, split_words

SHINGLE_WORDS = 5
SIMILARITY = 0.85
BANDS = 44
BAND_PERMUTATIONS = 4  # two values each; a pair at 0.85 misses every band once in a million
BLOCK_SHINGLES = 2_000_000  # shingles of one side of a comparison task

_SIGNATURES = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in order; a short text is one shingle."""
    all_runs = runs(words.hashes, size)
    for i in range(words.texts):
        start, end = words.bounds[i], words.bounds[i + 1]
        if end - start >= size:
            yield np.unique(all_runs[start : end - size + 1])
        elif end > start:
            yield runs(words.hashes[start:end], int(end - start))
        else:
            yield all_runs[:0]


def min_max_signature(sets: np.ndarray, bounds: np.ndarray, permutations: int) -> np.ndarray:
    """Smallest and largest value of every (non-empty) set under each permutation."""
    seeds = mix(np.arange(1, 2 * permutations + 1, dtype=np.uint64))
    values = (sets >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(bounds), 2 * permutations), dtype=np.uint32)
    for p in range(permutations):
        turned = (values ^ np.uint32(seeds[2 * p] >> np.uint64(32))) * np.uint32(seeds[2 * p + 1] >> np.uint64(32) | np.uint64(1))
        turned ^= turned >> np.uint32(15)
        turned *= np.uint32(0x2C1B3C6D)
        out[:, 2 * p] = np.minimum.reduceat(turned, bounds)
        out[:, 2 * p + 1] = np.maximum.reduceat(turned, bounds)
    return out


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = BAND_PERMUTATIONS * 2
    band_seeds = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        ids = batch.column(0)
        for words in split_words(batch.column(1), lower=True):
            sets = list(shingle_sets(words, SHINGLE_WORDS))
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            full = np.flatnonzero(sizes)
            bands = np.zeros((len(sets), BANDS), dtype=np.uint64)
            totals = np.zeros((len(sets), 2), dtype=np.uint64)
            if len(full):
                flat = np.concatenate([sets[i] for i in full])
                starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                signature = min_max_signature(flat, starts, BANDS * BAND_PERMUTATIONS).astype(np.uint64)
                keys = np.broadcast_to(band_seeds, (len(full), BANDS)).copy()
                for r in range(rows):
                    keys = mix(keys ^ signature[:, r::rows])
                bands[full] = keys
                totals[full, 0] = np.add.reduceat(flat, starts)
                totals[full, 1] = np.add.reduceat(mix(flat), starts)
            offsets = np.where(sizes > 0, BANDS, 0).cumsum()
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(words.first, words.texts),
                    pa.array(sizes),
                    pa.array(_signed(totals[:, 0].copy())),
                    pa.array(_signed(totals[:, 1].copy())),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate(([0], offsets)).astype(np.int32)), pa.array(_signed(bands[full].ravel()))
                    ),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: size and digest of its shingle set, and its band keys."""
    return docs.select("doc_id", "text").mapInArrow(_sign, _SIGNATURES)


def linked_pairs(sets: list[np.ndarray], blocks: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """A spanning forest of the pairs at least as similar as ``similarity``.

    ``blocks`` says which of two blocks each set is from; with two blocks, only pairs from
    both are compared. Sets are ordered by size, so that each meets only those that are
    small enough to reach the similarity, and their common shingles are counted together.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    blocks = blocks[order]
    flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    marked = np.zeros(len(flat) + 1, dtype=np.int32)
    group = np.arange(len(sets))
    crossing = bool((blocks != blocks[0]).any())
    links = []
    for x in range(len(sets) - 1):
        end = int(np.searchsorted(sizes, sizes[x] / similarity + 1, side="right"))
        others = group[x + 1 : end] != group[x]
        if crossing:
            others &= blocks[x + 1 : end] != blocks[x]
        if not others.any():
            continue
        end = x + 2 + int(np.flatnonzero(others)[-1])
        mine = flat[starts[x] : starts[x + 1]]
        marked[mine] = 1
        common = np.add.reduceat(marked[flat[starts[x + 1] : starts[end]]], starts[x + 1 : end] - starts[x + 1])
        marked[mine] = 0
        union = sizes[x] + sizes[x + 1 : end] - common
        for y in np.flatnonzero(others[: end - x - 1] & (100 * common >= round(100 * similarity) * union)) + x + 1:
            if group[y] != group[x]:
                group[group == group[y]] = group[x]
                links.append((int(order[x]), int(order[y])))
    return links


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    sets: list[np.ndarray] = []
    for words in split_words(pa.array(rows["text"], type=pa.large_string()), lower=True):
        sets += shingle_sets(words, SHINGLE_WORDS)
    ids = rows["doc_id"].to_numpy()
    pairs = linked_pairs(sets, rows["block"].to_numpy(), SIMILARITY)
    return pd.DataFrame({"a": [ids[a] for a, _ in pairs], "b": [ids[b] for _, b in pairs]}, dtype="int64")


def _rough_groups(classes: DataFrame) -> DataFrame:
    """Classes that share a band, directly or through others: ``(doc_id, rough, blocks)``."""
    keys = classes.select("rep", F.posexplode("bands").alias("band", "value")).select(
        "rep", F.xxhash64("band", "value").alias("key")
    )
    shared = keys.groupBy("key").agg(F.min("rep").alias("b"), F.max("rep").alias("last")).where("b != last")
    members = connected_components(keys.join(shared, "key").select(F.col("rep").alias("a"), "b"))
    sized = members.join(classes.select(F.col("rep").alias("node"), "n_shingles"), "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    return members.join(blocks, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("rough"), "blocks")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents.

    Takes ``doc_id`` (unique) and ``text``; further columns are ignored. Returns
    ``(doc_id, n_shingles, component_id, kept)``: the size of the document's shingle set, the
    smallest id in its group, and whether it is that one. Documents whose id is NULL are left
    out. NULL texts and texts without words have no shingles and stand alone.
    """
    signed = staged(signatures(docs.where("doc_id IS NOT NULL")), "signatures")
    filled = signed.where("n_shingles > 0")
    classes = staged(
        filled.groupBy("set_a", "set_b").agg(
            F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
        ),
        "classes",
    )
    rough = _rough_groups(classes)
    # A member of a large group goes into one block, and meets each of the group's blocks.
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    dealt = (
        docs.select("doc_id", "text")
        .join(rough, "doc_id")
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "rough", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "doc_id", "text"
        )
    )
    found = dealt.groupBy("rough", "i", "j").applyInPandas(_compare, "a bigint, b bigint")
    groups = connected_components(found)
    reps = classes.select("set_a", "set_b", "rep").join(groups, F.col("rep") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "rep").alias("component")
    )
    return (
        signed.drop("bands")
        .join(reps, ["set_a", "set_b"], "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all columns of ``docs``.

    Documents whose id is NULL are not compared, and stay.
    """
    return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti")


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
