"""What an innings and a batter can still expect: further runs, and the chance to bat on."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.operators.metrics import total
from matchlake.sources.tables import read_table

LEGAL_BALLS = 120  # in an innings of twenty overs
DELIVERY = ("MatcH_id", "Innings_No", "Over_id", "Ball_id")  # rows equal in these are copies


def state_changes(deliveries: DataFrame) -> DataFrame:
    """How often each state of a first innings leads to each other one, and the runs that it brings.

    A state is what holds before a delivery: legal balls left and wickets lost. The next state is NULL
    at the end of an innings.
    """
    balls = deliveries.where("Innings_No = 1").select(
        *DELIVERY,
        (F.coalesce("Runs_Scored", F.lit(0)) + F.coalesce("Extra_runs", F.lit(0))).alias("runs"),
        ((F.col("Wides") == 0) & (F.col("Noballs") == 0)).cast("int").alias("legal"),
        (F.col("Player_Out") != -1).cast("int").alias("out"),
    ).dropDuplicates(DELIVERY)
    order = Window.partitionBy("MatcH_id").orderBy("Over_id", "Ball_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    state = F.struct(
        (LEGAL_BALLS - F.coalesce(F.sum("legal").over(earlier), F.lit(0))).cast("int").alias("balls_left"),
        F.coalesce(F.sum("out").over(earlier), F.lit(0)).cast("int").alias("wickets_lost"),
    )
    return (
        balls.withColumn("state", state).withColumn("next", F.lead("state").over(order))
        .groupBy("state", "next").agg(F.count(F.lit(1)).alias("deliveries"), F.sum("runs").alias("runs"))
    )


def expected_runs(deliveries: DataFrame) -> DataFrame:
    """Further runs that each state of a first innings can expect.

    Only the counts between states reach the driver; there are about a thousand states, however many
    matches. A state leads to itself or to one with fewer balls or more wickets, so solving them from
    the end takes one pass.
    """
    changes = defaultdict(list)
    for row in state_changes(deliveries).collect():
        changes[tuple(row.state)].append((row.next and tuple(row.next), row.deliveries, row.runs))
    expected = {None: 0.0}
    for state in sorted(changes, key=lambda s: (s[0], -s[1])):
        seen = sum(n for _, n, _ in changes[state])
        onwards = sum(runs + n * expected[to] for to, n, runs in changes[state] if to != state)
        again = [(n, runs) for to, n, runs in changes[state] if to == state]
        onwards += sum(runs for _, runs in again)
        expected[state] = onwards / (seen - sum(n for n, _ in again))
    rows = [(*state, sum(n for _, n, _ in changes[state]), expected[state]) for state in changes]
    schema = "balls_left int, wickets_lost int, deliveries bigint, expected_runs double"
    return deliveries.sparkSession.createDataFrame(rows, schema)


def batting_chances(deliveries: DataFrame) -> DataFrame:
    """Each batter's chance to pass the scores at which they got out, by the product-limit estimate.

    Innings that ended not out count among those at risk up to their score, but not as ends.
    """
    balls = deliveries.select(
        *DELIVERY, "Striker", "Non_Striker", "Player_Out",
        F.coalesce("Runs_Scored", F.lit(0)).alias("runs"),
        F.coalesce(F.lower(F.trim("Out_type")) != "retired hurt", F.lit(True)).alias("out"),
    ).dropDuplicates(DELIVERY)
    roles = F.array(
        F.struct(F.col("Striker").alias("player_id"), F.col("runs").alias("runs"), F.lit(False).alias("out")),
        F.struct(F.col("Non_Striker").alias("player_id"), F.lit(0).alias("runs"), F.lit(False).alias("out")),
        F.struct(F.col("Player_Out").alias("player_id"), F.lit(0).alias("runs"), F.col("out").alias("out")),
    )
    innings = (
        balls.select("MatcH_id", "Innings_No", F.inline(roles))
        .where("player_id <> -1")
        .groupBy("MatcH_id", "Innings_No", "player_id").agg(total("runs").alias("score"), F.bool_or("out").alias("out"))
    )
    scores = innings.groupBy("player_id", "score").agg(F.count_if("out").alias("outs"), F.count(F.lit(1)).alias("innings"))
    by_score = Window.partitionBy("player_id").orderBy("score")
    at_risk = F.sum("innings").over(by_score.rowsBetween(0, Window.unboundedFollowing))
    return (
        scores.withColumn("at_risk", at_risk)
        .where("outs > 0")
        .select(
            "player_id", "score", "outs", "at_risk",
            F.product(1 - F.col("outs") / F.col("at_risk")).over(by_score.rowsBetween(Window.unboundedPreceding, 0)).alias("chance_beyond"),
        )
    )


def run_expectancy(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Expected further runs over the first innings of the raw folder."""
    return expected_runs(read_table(spark, raw_dir, "ball_by_ball"))


def batting_survival(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Chances to bat on over all innings of the raw folder."""
    return batting_chances(read_table(spark, raw_dir, "ball_by_ball"))
