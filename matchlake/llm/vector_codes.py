"""Compression of vectors to a byte for each part: product quantisation with integer arithmetic.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry in the
codebook of its place. Components are whole numbers with few distinct values in each dimension, so
every block of vectors is stored as a dictionary of values for each dimension and positions in it.
To find the nearest entries, the squared difference of each distinct value to each entry is worked
out once; the distance of a part is then a sum of values looked up in these tables.

Each round of refinement reads the stored blocks and returns only sums for each entry, whose number
does not depend on the data. Whole numbers make the result independent of the order of addition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.staging import staged

SCALE = 4096  # components are stored in steps of 1 / SCALE
PARTS, ENTRIES, ROUNDS = 8, 16, 6
BLOCK_COMPONENTS = 4_000_000  # of the vectors that are coded together
LARGEST = 1 << 28  # greater whole numbers are cut off here, so that squared distances fit into 64 bits

_BLOCK_DDL = "vec_id array<bigint>, label array<int>, sizes array<int>, values binary, positions binary"
_BLOCK = pa.schema(
    {
        "vec_id": pa.list_(pa.int64()), "label": pa.list_(pa.int32()), "sizes": pa.list_(pa.int32()),
        "values": pa.binary(), "positions": pa.binary(),
    }
)


def _whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is there and has only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label").where(
        F.col("embedding").isNotNull() & finite
    )


def _pack(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Vectors as blocks with a dictionary of the values in each dimension."""
    for batch in batches:
        rows = max(1, BLOCK_COMPONENTS // width)
        for start in range(0, batch.num_rows, rows):
            ids, vectors, labels = batch.slice(start, rows).columns
            numbers = _whole_numbers(pc.list_flatten(vectors).to_numpy(zero_copy_only=False)).reshape(-1, width)
            values, positions = zip(*(np.unique(column, return_inverse=True) for column in numbers.T))
            block = {
                "vec_id": ids.to_pylist(), "label": labels.to_pylist(), "sizes": [len(v) for v in values],
                "values": np.concatenate(values).astype("<i4").tobytes(),
                "positions": np.stack(positions).astype("<u4" if max(map(len, values)) > 65536 else "<u2").tobytes(),
            }
            yield pa.RecordBatch.from_pylist([block], schema=_BLOCK)


@dataclass
class Block:
    """Stored vectors: the value in dimension ``d`` of vector ``i`` is ``values[d][positions[d][i]]``."""

    vec_id: pa.Array
    label: pa.Array
    values: list[np.ndarray]
    positions: np.ndarray


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, labels, sizes, values, positions = (c[i] for c in batch.columns)
            sizes = np.asarray(sizes.as_py())
            count = len(ids.values) * len(sizes)
            raw = positions.as_py()
            yield Block(
                ids.values, labels.values,
                np.split(np.frombuffer(values.as_py(), "<i4").astype(np.int64), np.cumsum(sizes)[:-1]),
                np.frombuffer(raw, "<u2" if len(raw) == 2 * count else "<u4").reshape(len(sizes), -1),
            )


def nearest_entries(block: Block, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part and vector the nearest entry (the first of equally near ones) and its squared distance.

    ``codebooks`` has the entries by part, number and component.
    """
    parts, _, width = codebooks.shape
    numbers, distances = [], []
    for part in range(parts):
        total = 0
        for at in range(width):
            values, positions = block.values[part * width + at], block.positions[part * width + at]
            total = total + np.square(values[:, None] - codebooks[part, :, at])[positions]
        numbers.append(total.argmin(axis=1))
        distances.append(total.min(axis=1))
    return np.stack(numbers), np.stack(distances)


def _entry_sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many parts each entry is nearest to, and their sums by component, over all blocks of a task."""
    parts, entries, width = codebooks.shape
    counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, width, entries), np.int64)
    for block in _unpack(batches):
        nearest, _ = nearest_entries(block, codebooks)
        for part in range(parts):
            counts[part] += np.bincount(nearest[part], minlength=entries)
            for at in range(width):
                values, positions = block.values[part * width + at], block.positions[part * width + at]
                # How often each distinct value goes with each entry, so that the sums stay whole numbers.
                pairs = np.bincount(positions * np.int64(entries) + nearest[part], minlength=len(values) * entries)
                sums[part, at] += values @ pairs.reshape(-1, entries)
    part, entry = (a.ravel() for a in np.indices((parts, entries)))
    yield pa.RecordBatch.from_arrays(
        [pa.array(part), pa.array(entry), pa.array(counts.ravel()), pa.array(list(sums.transpose(0, 2, 1).reshape(-1, width)))],
        names=["part", "entry", "count", "sums"],
    )


def store_blocks(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The vectors of ``vec_id``, ``embedding`` and ``label`` as stored blocks, and the first codebooks.

    These are the parts of the vectors with the smallest ids. Rows whose vector is NULL or has NULL or
    non-finite components are left out. All other vectors must have one length, a multiple of ``PARTS``.
    """
    usable = _usable(vectors)
    first = [r.embedding for r in usable.orderBy("vec_id", "embedding").limit(ENTRIES).collect()]
    width = len(first[0]) if first else PARTS
    if width % PARTS or not width:
        raise ValueError(f"vectors have {width} components, which can't be cut into {PARTS} equal parts")
    fits = F.when(F.size("embedding") == width, F.col("embedding")).otherwise(
        F.raise_error(F.concat(F.lit("vector of another length: "), F.col("vec_id").cast("string")))
    )
    blocks = usable.withColumn("embedding", fits).mapInArrow(lambda b: _pack(b, width), _BLOCK_DDL)
    start = _whole_numbers(np.array(first or np.zeros((0, width))))
    return staged(blocks, "vectors"), start.reshape(len(first), PARTS, width // PARTS).transpose(1, 0, 2)


def refine(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: each entry moves to the mean of the parts nearest to it, rounded down; unused ones stay."""
    sums = blocks.mapInArrow(
        lambda b: _entry_sums(b, codebooks), "part bigint, entry bigint, count bigint, sums array<bigint>"
    )
    width = codebooks.shape[2]
    totals = sums.groupBy("part", "entry").agg(
        F.sum("count").alias("count"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")
    )
    codebooks = codebooks.copy()
    for row in totals.where("count > 0").collect():
        codebooks[row.part, row.entry] = [total // row["count"] for total in row.sums]
    return codebooks


def encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits for each part) and ``error``, the squared distance."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _unpack(batches):
            nearest, distances = nearest_entries(block, codebooks)
            codes = [row.tobytes().hex() for row in np.ascontiguousarray(nearest.T.astype(np.uint8))]
            yield pa.RecordBatch.from_arrays(
                [block.vec_id, block.label, pa.array(codes, pa.string()), pa.array(distances.sum(axis=0))],
                names=["vec_id", "label", "code", "error"],
            )

    return blocks.mapInArrow(coded, "vec_id bigint, label int, code string, error bigint")


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors and the codebooks after ``rounds`` of refinement.

    An empty table gives no codes and empty codebooks. Equal vectors have equal codes.
    """
    blocks, codebooks = store_blocks(vectors)
    if codebooks.shape[1]:
        for _ in range(rounds):
            codebooks = refine(blocks, codebooks)
    return encode(blocks, codebooks), codebooks


def vector_code_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all ``embeddings`` with their errors, also summed over the vectors of each label."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    codes = staged(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    entries = F.sha2(F.lit(",".join(map(str, codebooks.ravel()))), 256)
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", entries.alias("codebooks_sha256")
    )
