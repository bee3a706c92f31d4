"""Structured Streaming jobs over delivery files as they arrive in a landing folder.

Three jobs share one source: Parquet files of raw ``ball_by_ball`` rows, read with the
raw schema declared up front (no inference) and taken oldest first. Every job keeps its
progress in a checkpoint folder, so a stop at any point followed by a restart continues
where it stopped:

* ``ingest_deliveries`` cleans each micro-batch and appends it to a silver table through
  the file sink, whose commit log makes each input row land exactly once.
* ``innings_scoreboard`` keeps running per-innings totals in the streaming state store.
  No watermark is set, so late deliveries of earlier matches still update their innings.
* ``validation_monitor`` keeps running violation counts per column and rule.

The two aggregating jobs emit updated rows per micro-batch into a change table
partitioned by batch id. Rewriting a batch id replaces its partition, so a replayed
batch after a failure overwrites rather than duplicates; the current view is the row of
the latest batch per key (``latest_rows``). ``compact_changes`` writes snapshots so that
reads of a long-running stream start from the newest snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import quality
from matchlake.plans import reports, silver
from matchlake.plans.schema import CONTRACTS, raw_delivery_ddl
from matchlake.sources.storage import path_exists

MAX_FILES_PER_TRIGGER = 100  # landing files taken per micro-batch


def arriving_deliveries(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Raw delivery files in ``landing_dir`` as a stream, oldest files first."""
    return (
        spark.readStream.schema(raw_delivery_ddl())
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def _run(query) -> None:
    """Run a started availableNow query to the end of the data present at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_deliveries(
    spark: SparkSession,
    landing_dir: str,
    teams: DataFrame,
    silver_path: str,
    checkpoint: str,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> None:
    """Clean every delivery file not yet processed and append it to ``silver_path``.

    Team names resolve against the cleaned ``teams`` (a stream-static join on a lookup of
    checked size). Returns once all files present at start have been committed.
    """
    stream = arriving_deliveries(spark, landing_dir, max_files_per_trigger)
    cleaned = silver.clean_deliveries(stream, silver.clean_teams(teams))
    query = (
        cleaned.writeStream.format("parquet")
        .option("path", silver_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def write_changes(batch: DataFrame, batch_id: int, change_table: str) -> None:
    """Store one micro-batch of updated rows under its batch id, replacing any earlier
    attempt of the same batch."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(change_table)
    )


def latest_rows(
    spark: SparkSession, change_table: str, keys: Sequence[str], snapshot_root: str | None = None, schema: str | None = None
) -> DataFrame:
    """Current value per key: the row written by the latest batch that updated it.

    With ``snapshot_root``, reading starts from the newest snapshot written by
    ``compact_changes`` and reads only the change partitions of later batches (pruned by
    batch id), so the cost of a read stops growing with the age of the stream. A table that
    may have no changes yet needs its ``schema``.
    """
    changes = (spark.read if schema is None else spark.read.schema(schema)).parquet(change_table)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    rows = changes
    if snapshot_root is not None and path_exists(spark, snapshot_root):
        snaps = spark.read.parquet(snapshot_root)
        upto = snaps.agg(F.max("upto")).first()[0]
        base = snaps.where(F.col("upto") == upto).select(*keys, *values, F.col("upto").alias("batch_id"))
        rows = base.unionByName(changes.where(F.col("batch_id") > upto).select(*keys, *values, "batch_id"))
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_changes(spark: SparkSession, change_table: str, keys: Sequence[str], snapshot_root: str) -> int:
    """Write the current rows as a snapshot covering every batch so far; returns its batch id.

    Snapshots are new partitions (``upto=<batch id>``) beside the change table; nothing is
    deleted, and readers that pass ``snapshot_root`` to ``latest_rows`` start from the
    newest one.
    """
    upto = spark.read.parquet(change_table).agg(F.max("batch_id")).first()[0]
    current = latest_rows(spark, change_table, keys, snapshot_root)
    (
        current.withColumn("upto", F.lit(upto).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("upto")
        .parquet(snapshot_root)
    )
    return upto


def run_batches(rows: DataFrame, take: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand each micro-batch and its id to ``take`` until the stream has caught up."""
    query = (
        rows.writeStream.outputMode("update")
        .foreachBatch(take)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def run_updates(totals: DataFrame, change_table: str, checkpoint: str) -> None:
    """Write the rows that each micro-batch updates to the change table until the stream has caught up."""
    run_batches(totals, lambda batch, batch_id: write_changes(batch, batch_id, change_table), checkpoint)


def delivery_measures(raw: DataFrame) -> DataFrame:
    """The fact columns an innings total needs, straight from raw delivery rows."""
    return raw.select(
        F.col("MatcH_id").alias("match_id"),
        "Innings_No",
        "Runs_Scored",
        "Extra_runs",
        F.nullif(F.col("Player_Out"), F.lit(-1).cast("bigint")).alias("player_out_id"),
    )


def innings_scoreboard(
    spark: SparkSession, landing_dir: str, change_table: str, checkpoint: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> None:
    """Keep running innings totals (deliveries, runs with extras, extras, wickets)."""
    stream = arriving_deliveries(spark, landing_dir, max_files_per_trigger)
    run_updates(reports.innings_totals(delivery_measures(stream)), change_table, checkpoint)


def scoreboard(spark: SparkSession, change_table: str, snapshot_root: str | None = None) -> DataFrame:
    """The current innings totals kept by ``innings_scoreboard``."""
    return latest_rows(spark, change_table, ["match_id", "innings"], snapshot_root).select(
        "match_id", "innings", "deliveries", "total_runs", "extras", "wickets"
    )


def validation_monitor(
    spark: SparkSession, landing_dir: str, change_table: str, checkpoint: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> None:
    """Keep running counts of delivery rule violations per column and rule."""
    stream = arriving_deliveries(spark, landing_dir, max_files_per_trigger)
    contract = CONTRACTS["ball_by_ball"]
    found = stream.where(quality.fails(stream, contract)).select(F.inline(quality.violations_array(stream, contract)))
    counts = found.groupBy("column_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    run_updates(counts, change_table, checkpoint)


def violation_counts(spark: SparkSession, change_table: str, snapshot_root: str | None = None) -> DataFrame:
    """The current violation counts kept by ``validation_monitor``."""
    return latest_rows(spark, change_table, ["column_name", "rule"], snapshot_root).select(
        "column_name", "rule", "violations"
    )
