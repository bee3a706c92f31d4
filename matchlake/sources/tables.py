"""Readers and writers for table sets: raw extracts, CSV exports and stored layers.

A *table set* is a mapping of table name to DataFrame. Every path is supplied by the
caller; nothing here knows where data lives.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matchlake.operators.frames import union_all

log = logging.getLogger(__name__)

WRITES_AT_ONCE = 6  # tables of one set
OPEN_FILES = 40  # of one task, when it writes a partitioned table; rows of further partitions are sorted


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a layer folder: ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table by name; a missing table raises AnalysisException."""
    return spark.read.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read a layer: every named table must exist."""
    return {n: read_table(spark, base_dir, n) for n in names}


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    code = cond() if callable(cond) else None
    return code == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def read_tables_present(spark: SparkSession, base_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read whichever named tables exist; absent ones are logged and skipped."""
    out: dict[str, DataFrame] = {}
    for n in names:
        try:
            out[n] = read_table(spark, base_dir, n)
        except AnalysisException as err:
            if not _is_missing_path(err):
                raise
            log.warning("table %s not found under %s; skipped", n, base_dir)
    return out


def text_schema(columns: Iterable[str]) -> StructType:
    """A schema of nullable string columns, one per header name."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def lines_are_rows(spark: SparkSession, path: str) -> bool:
    """Whether every line of a CSV export is a row of its own, so that large files can be read in pieces.

    A text that runs over a line end leaves an odd number of quotes on its line. Blank lines and single
    carriage returns also need the whole file, as they may be values.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    line = F.col("value")
    # The cheap test comes first; few lines need the second one.
    open_text = line.contains('"') & ((F.length(line) - F.length(F.translate(line, '"', ""))) % 2 == 1)
    inner_return = line.contains("\r") & line.rlike(r"\r(?s:.)")
    blank = (F.substring(line, 1, 1) <= " ") & line.rlike(r"^[\x00-\x0C\x0E-\x20]+\r?$")
    special = open_text | inner_return | blank
    return not lines.agg(F.max(special)).first()[0]


def read_csv(spark: SparkSession, path: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read a CSV export with a header row.

    With ``columns`` the file is read with a declared all-text schema and bound by header
    name (``enforceSchema=false`` makes Spark check the header against the names instead
    of binding by position), so no value changes type and drift is not hidden. Without it,
    the header names are read from the file and every column is still read as text.
    A missing path raises ``FileNotFoundError``.
    """
    try:
        whole_files = not lines_are_rows(spark, path)
    except AnalysisException as err:
        if _is_missing_path(err):
            raise FileNotFoundError(path) from err
        raise
    # An unquoted empty field is NULL and a quoted empty field ("") is an empty string:
    # with no text standing for NULL (a NUL character never forms a whole field), Spark
    # keeps the two apart instead of reading both as NULL. White space around values stays.
    reader = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("multiLine", whole_files)  # quoted text may hold line breaks; then each file is one task
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if columns is None:
        columns = reader.option("inferSchema", False).csv(path).columns
    return reader.schema(text_schema(columns)).option("enforceSchema", False).csv(path)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """The header names of a CSV export, as written."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path).columns


def read_csv_tables(
    spark: SparkSession, paths: Mapping[str, str], declared: Mapping[str, Iterable[str]] | None = None
) -> dict[str, DataFrame]:
    """Read a named set of CSV exports; absent files are warned about and skipped.

    Raises ``FileNotFoundError`` when none of them can be read.
    """
    out: dict[str, DataFrame] = {}
    for name, path in paths.items():
        try:
            out[name] = read_csv(spark, path, None if declared is None else list(declared[name]))
        except FileNotFoundError:
            log.warning("raw table %s has no file at %s; skipped", name, path)
    if not out:
        raise FileNotFoundError("no raw table could be read from: " + ", ".join(paths.values()))
    return out


@dataclass(frozen=True)
class WriteResult:
    table: str
    path: str
    ok: bool
    error: str | None = None


def write_partitioned(df: DataFrame, path: str, columns: Iterable[str]) -> None:
    """Write ``df`` partitioned by a few values of ``columns``, replacing earlier output.

    Each task keeps a file open for every value it meets. Spark's default is to sort all rows of a task
    first, which takes memory for all of them.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, max(int(before), OPEN_FILES))
    try:
        df.write.mode("overwrite").partitionBy(*columns).parquet(path)
    finally:
        conf.set(name, before)


def write_table(df: DataFrame, base_dir: str, name: str, partition_by: Iterable[str] = ()) -> str:
    """Write ``df`` as ``<base_dir>/<name>.parquet``, replacing earlier output.

    The write is distributed: each task writes its own part file; nothing passes through
    the driver. Jobs count what they wrote from the stored files (``row_counts``).
    """
    path = table_path(base_dir, name)
    cols = list(partition_by)
    if cols:
        write_partitioned(df, path, cols)
    else:
        df.write.mode("overwrite").parquet(path)
    log.info("wrote table %s to %s", name, path)
    return path


def write_tables(
    frames: Mapping[str, DataFrame], base_dir: str, partition_by: Mapping[str, Iterable[str]] | None = None
) -> list[WriteResult]:
    """Write a table set, a few tables at a time. Every write is attempted; failures are logged and reported.

    ``partition_by`` optionally names partition columns per table."""
    layout = partition_by or {}

    def write(name: str) -> WriteResult:
        try:
            return WriteResult(name, write_table(frames[name], base_dir, name, layout.get(name, ())), True)
        except Exception as err:  # every table is attempted; callers decide on failures
            log.error("writing %s failed: %s", name, err)
            return WriteResult(name, table_path(base_dir, name), False, str(err))

    # Small tables leave most of a cluster idle, so their jobs overlap.
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        return list(pool.map(write, frames))


def require_written(results: Iterable[WriteResult]) -> None:
    """Raise when any write in ``results`` failed, naming the failed tables."""
    failed = [r for r in results if not r.ok]
    if failed:
        raise RuntimeError("failed writes: " + "; ".join(f"{r.table}: {r.error}" for r in failed))


def row_counts(spark: SparkSession, base_dir: str, names: Iterable[str], label: str = "table") -> DataFrame:
    """One row per stored table with its row count, computed from the stored files."""
    parts = [
        read_table(spark, base_dir, n).select(F.lit(n).alias(label), F.count(F.lit(1)).alias("rows"))
        for n in names
    ]
    return union_all(parts)
