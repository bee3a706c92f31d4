"""Batters' fifties and hundreds, announced while deliveries arrive.

The stream stores the deliveries that each micro-batch brings beside its progress. For the batters of a
micro-batch it adds up all their deliveries so far, so a repeated delivery counts once and a late one is
put in its place. A milestone is announced in the batch in which the score first reaches it. If a later
arrival changes where it was reached or the score after it, a corrected announcement follows; otherwise
it is never announced again.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.streaming.deliveries import MAX_FILES_PER_TRIGGER, arriving_deliveries, latest_rows, run_batches, write_changes

MILESTONES = (50, 100)
BATTER = ("match_id", "innings", "player_id")
KEYS = (*BATTER, "milestone")

_FACED = "match_id bigint, innings int, player_id bigint, over int, ball int, runs bigint, batch_id bigint"
_CHANGES = "match_id bigint, innings int, player_id bigint, milestone int, over int, ball int, score bigint, batch_id bigint"
Place = tuple[int, int]  # over and ball


def reached(runs: dict[Place, int]) -> list[tuple[int, int, int]]:
    """One batter's milestones: the over, the ball and the score after it; (0, 0, 0) if it wasn't reached.

    This is the rule of ``reached_by_batter`` for a single innings at hand.
    """
    places = sorted(runs)
    scores = list(accumulate(runs[p] for p in places))
    return [next(((*p, s) for p, s in zip(places, scores) if s >= m), (0, 0, 0)) for m in MILESTONES]


def reached_by_batter(faced: DataFrame) -> DataFrame:
    """For each batter and milestone the over, the ball and the score after it; NULL if it wasn't reached."""
    # Dealt by batter once, which serves all three steps.
    places = faced.repartition(*BATTER).groupBy(*BATTER, "over", "ball").agg(F.max("runs").alias("runs"))
    scores = places.withColumn("score", F.sum("runs").over(Window.partitionBy(*BATTER).orderBy("over", "ball")))
    first = [
        F.min(F.when(F.col("score") >= m, F.struct("over", "ball", "score"))).alias(f"_{m}") for m in MILESTONES
    ]
    at = F.array(*[F.struct(F.lit(m).alias("milestone"), F.col(f"_{m}").alias("at")) for m in MILESTONES])
    return scores.groupBy(*BATTER).agg(*first).select(*BATTER, F.inline(at)).select(*KEYS, "at.over", "at.ball", "at.score")


def _announce(batch: DataFrame, batch_id: int, faced_table: str, change_table: str) -> None:
    """Store a micro-batch of deliveries and announce what it changes; a repeated attempt gives the same."""
    spark = batch.sparkSession
    write_changes(batch, batch_id, faced_table)
    faced = spark.read.schema(_FACED).parquet(faced_table)
    new = faced.where(F.col("batch_id") == batch_id)
    first, last = new.agg(F.min("match_id"), F.max("match_id")).first()
    # Matches arrive roughly in order, so most files of earlier deliveries are passed over by their range.
    earlier = faced.where((F.col("batch_id") < batch_id) & F.col("match_id").between(first, last))
    now = reached_by_batter(new.unionByName(earlier.join(new.select(*BATTER).distinct(), [*BATTER], "left_semi")))
    if batch_id == 0:
        changes = now.where("over IS NOT NULL")
    else:
        told = (
            spark.read.schema(_CHANGES).parquet(change_table).where(F.col("batch_id") < batch_id)
            .groupBy(*KEYS).agg(F.max_by(F.struct("over", "ball", "score"), "batch_id").alias("told"))
        )
        # An announcement without an over takes back one that no longer holds.
        same = F.expr("over <=> told.over AND ball <=> told.ball AND score <=> told.score")
        changes = now.join(told, [*KEYS], "left").where(~same).drop("told")
    write_changes(changes, batch_id, change_table)


def announce_milestones(
    spark: SparkSession, landing_dir: str, change_table: str, checkpoint: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> None:
    """Announce the milestones of all delivery files not yet processed, batch by batch, in ``change_table``.

    The deliveries taken in so far are kept in the ``checkpoint`` folder.
    """
    faced = arriving_deliveries(spark, landing_dir, max_files_per_trigger).where("Striker <> -1").select(
        F.col("MatcH_id").alias("match_id"), F.col("Innings_No").alias("innings"), F.col("Striker").alias("player_id"),
        F.col("Over_id").alias("over"), F.col("Ball_id").alias("ball"),
        F.coalesce("Runs_Scored", F.lit(0)).cast("bigint").alias("runs"),
    )
    run_batches(faced, lambda batch, batch_id: _announce(batch, batch_id, f"{checkpoint}/faced", change_table), checkpoint)


def milestones(spark: SparkSession, change_table: str, snapshot_root: str | None = None) -> DataFrame:
    """The milestones that hold after all announcements so far."""
    return latest_rows(spark, change_table, KEYS, snapshot_root, _CHANGES).where(F.col("over").isNotNull())
