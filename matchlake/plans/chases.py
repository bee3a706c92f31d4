"""How likely a chase is to succeed after each over, learned from the chases of earlier seasons."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.operators.metrics import total
from matchlake.sources.tables import read_table

TRAIN_LAST_SEASON = 2015  # chases up to this season train the model; later ones are scored
INNINGS_OVERS, INNINGS_WICKETS = 20, 10


def chase_states(deliveries: DataFrame) -> DataFrame:
    """The state of every chase after each of its overs.

    A chase is the second innings of a match that also has a first. Deliveries are summed by
    over first, so the windows hold no more than the overs of one match.
    """
    runs = F.coalesce("Runs_Scored", F.lit(0)) + F.coalesce("Extra_runs", F.lit(0))
    overs = deliveries.groupBy(F.col("MatcH_id").alias("match_id"), F.col("Innings_No").alias("innings"), F.col("Over_id").alias("over")).agg(
        total(runs).alias("runs"), F.count_if(F.col("Player_Out") != -1).alias("wickets"), F.min("Season").alias("season")
    )
    match = Window.partitionBy("match_id")
    so_far = Window.partitionBy("match_id", "innings").orderBy("over")
    first, second = (F.sum(F.when(F.col("innings") == i, F.col("runs"))).over(match) for i in (1, 2))
    return (
        overs.select(
            "match_id",
            "innings",
            "over",
            F.min("season").over(match).alias("season"),
            (first + 1 - F.sum("runs").over(so_far)).alias("runs_needed"),
            F.sum("wickets").over(so_far).alias("wickets_lost"),
            (second > first).alias("chase_won"),
        )
        .where("innings = 2 AND runs_needed IS NOT NULL")
        .drop("innings")
    )


def win_probabilities(states: DataFrame, train_last_season: int = TRAIN_LAST_SEASON) -> DataFrame:
    """The chance of success in every state of the later seasons.

    A logistic regression on what is left to do and to spend is fitted to the earlier seasons. A
    side that has passed its target has won. Without earlier chases every other chance is one half.
    """
    left = F.greatest(F.lit(INNINGS_OVERS) - F.col("over"), F.lit(0))
    in_hand = F.greatest(F.lit(INNINGS_WICKETS) - F.col("wickets_lost"), F.lit(0))
    features = {
        "needed": F.col("runs_needed"),
        "overs_left": left,
        "in_hand": in_hand,
        "needed_per_over": F.col("runs_needed") / (left + 1),
        "needed_per_wicket": F.col("runs_needed") / (in_hand + 1),
    }
    data = states.withColumns({name: c.cast("double") for name, c in features.items()}).withColumn("label", F.col("chase_won").cast("double"))
    known, asked = data.where(F.col("season") <= train_last_season), data.where(F.col("season") > train_last_season)
    if known.isEmpty():
        scored, chance = asked, F.lit(0.5)
    else:
        steps = [VectorAssembler(inputCols=list(features), outputCol="features"), LogisticRegression(maxIter=50, regParam=0.001)]
        scored, chance = Pipeline(stages=steps).fit(known).transform(asked), vector_to_array("probability")[1]
    return scored.select(
        "match_id",
        "over",
        "runs_needed",
        "wickets_lost",
        "chase_won",
        F.when(F.col("runs_needed") <= 0, F.lit(1.0)).otherwise(chance).alias("win_probability"),
    )


def chase_win_probability(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The chance of success after every over of the later chases in the raw folder."""
    return win_probabilities(chase_states(read_table(spark, raw_dir, "ball_by_ball")))
