"""Benchmark decontamination: find benchmark passages in training documents.

The benchmark's windows of consecutive words become a hash set that is sent to every task,
and so do the blocks of half a window inside them. Documents are scanned once. Whatever window
occurs in a document spans one of its every-seventh-word blocks whole, so only these are
looked up; around the few that are found, all windows are looked up. Each hit is then verified
word by word (words are compared by their hashes), and the words of the true ones are marked. Everything runs as native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 13
MIN_HIT_SHARE = 20  # contaminated: at least one word in this many is hit
BROADCAST_WORDS = 1_000_000  # largest benchmark, in words, whose hash sets are sent to every task
_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: str | Column) -> Column:
    """A hash of each word: letters, digits and all non-ASCII characters, A-Z as a-z."""
    words = F.filter(F.split(text, _NOT_WORD), lambda w: w != "")
    # lower() would fold other scripts too; it is used where there are none, as it is fast.
    return F.transform(
        words,
        lambda w: F.xxhash64(F.when(F.octet_length(w) == F.length(w), F.lower(w)).otherwise(F.translate(w, _UPPER, _LOWER))),
    )


def _windows(hashes: Column, length: int) -> Column:
    """``(at, length, window)`` of every run of ``length`` words, ``at`` counted from 1."""
    return F.transform(
        F.when(F.size(hashes) >= length, F.sequence(F.lit(1), F.size(hashes) - (length - 1))).otherwise(
            F.array().cast("array<int>")
        ),
        lambda i: F.struct(i.alias("at"), F.lit(length).alias("length"), F.xxhash64(F.slice(hashes, i, length)).alias("window")),
    )


def _item_windows(items: DataFrame) -> DataFrame:
    """Each distinct window of the benchmark with its words and the items that hold it."""
    size = F.size("words")
    full = items.where(size >= WINDOW_WORDS).select("item_id", "words", F.inline(_windows(F.col("words"), WINDOW_WORDS)))
    short = items.where(size < WINDOW_WORDS).select("item_id", "words", F.lit(1), size, F.xxhash64("words"))
    passage = F.slice("words", F.col("at"), F.col("length")).alias("passage")
    return full.union(short).groupBy("window", "length", passage).agg(F.collect_set("item_id").alias("items"))


def _blocks(hashes: Column, length: int) -> Column:
    """``(size, block, start, near)`` of every ``length``-th run of ``length`` words.

    ``near`` holds the words of all windows around the block, the first of them at ``start``.
    """
    reach = WINDOW_WORDS - length

    def block(i: Column) -> Column:
        start = F.greatest(i - reach, F.lit(1))
        near = F.slice(hashes, start, i - start + WINDOW_WORDS)
        return F.struct(
            F.lit(None).cast("int").alias("size"),
            F.xxhash64(F.slice(hashes, i, length)).alias("block"),
            start.alias("start"),
            near.alias("near"),
        )

    last = F.size(hashes) - (length - 1)
    return F.transform(F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(length))).otherwise(F.array().cast("array<int>")), block)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that stand in a benchmark passage.

    ``docs`` has ``doc_id`` (unique) and ``text``, ``benchmark`` has ``item_id`` and ``text``;
    further columns are ignored. Returns ``(doc_id, n_words, hit_words, items, contaminated)``:
    the places (from 1) of the words inside any benchmark window, and the sorted ids of the
    items they come from, as text. An item shorter than a window is one window; one without
    words or without an id is never found. NULL texts have no words. Documents whose id is
    NULL are left out.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", word_hashes("text").alias("words")).where("size(words) > 0")
    shapes = items.groupBy(F.least(F.size("words"), F.lit(WINDOW_WORDS)).alias("length")).agg(F.sum(F.size("words")).alias("words")).collect()
    lengths = sorted(r["length"] for r in shapes) or [WINDOW_WORDS]
    block = (lengths[0] + 1) // 2
    windows = _item_windows(items)
    blocks = items.select(F.inline(_windows(F.col("words"), block))).select(F.col("window").alias("block"), F.lit(True).alias("known")).distinct()
    if sum(r["words"] for r in shapes) <= BROADCAST_WORDS:
        windows, blocks = F.broadcast(windows), F.broadcast(blocks)

    words = F.coalesce(word_hashes("text"), F.array().cast("array<bigint>")).alias("words")
    scanned = docs.where("doc_id IS NOT NULL").select("doc_id", words)
    # One more row for each document carries its word count.
    nothing = F.lit(None)
    total = F.struct(
        F.size("words").alias("size"),
        nothing.cast("bigint").alias("block"),
        nothing.cast("int").alias("start"),
        nothing.cast("array<bigint>").alias("near"),
    )
    near = (
        scanned.select("doc_id", F.inline(F.concat(F.array(total), _blocks(F.col("words"), block))))
        .join(blocks, "block", "left")
        .where("known OR size IS NOT NULL")
    )
    hits = near.select(
        "doc_id", "size", "start", "near", F.inline_outer(F.concat(*[_windows(F.col("near"), n) for n in lengths]))
    ).join(windows, ["window", "length"], "left")
    # Different passages may share a hash; only the one whose words are the document's counts.
    true = F.slice("near", F.col("at"), F.col("length")) == F.col("passage")
    hits = hits.withColumn("items", F.when(true, F.col("items")))
    at = F.when(F.col("items").isNotNull(), F.col("start") + F.col("at") - 1)
    covered = F.array_distinct(
        F.flatten(F.collect_set(F.sequence(at, at + F.col("length") - 1)))
    )
    found = hits.groupBy("doc_id").agg(
        F.max("size").cast("bigint").alias("n_words"),
        covered.alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))).cast("array<string>")).alias("items"),
    )
    n_hit = F.size("hit_words")
    return found.withColumn("contaminated", (n_hit > 0) & (MIN_HIT_SHARE * n_hit >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all columns of ``docs``."""
    found = find_contamination(docs, benchmark).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti")


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages found in each document of ``documents``."""
    found = find_contamination(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
