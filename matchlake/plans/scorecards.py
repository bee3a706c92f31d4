"""The full scorecard of every innings as one nested record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.functions import trim_spaces
from matchlake.operators.cleaning import dedupe_by_key
from matchlake.plans import from_raw
from matchlake.sources.storage import job_dir
from matchlake.sources.tables import read_table, write_table

NOBODY = -1
INNINGS = ("match_id", "innings")
BATTERS = ("striker", "non_striker", "player_out")  # the order of those who first appear on one delivery


def _or_zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def _innings_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each delivery once, on the task of its innings, with the innings total after it."""

    def person(name: str) -> Column:
        return F.when(F.col(name) != NOBODY, F.col(name).cast("bigint"))

    once = deliveries.select(
        F.col("MatcH_id").cast("bigint").alias("match_id"),
        F.col("Innings_No").cast("int").alias("innings"),
        F.col("Over_id").cast("int").alias("over"),
        F.col("Ball_id").cast("int").alias("ball"),
        person("Striker").alias("striker"),
        person("Non_Striker").alias("non_striker"),
        person("Player_Out").alias("player_out"),
        person("Bowler").alias("bowler"),
        (_or_zero("Runs_Scored") + _or_zero("Extra_runs")).alias("scored"),
        _or_zero("Runs_Scored").alias("runs"),
        F.coalesce(F.col("Runs_Scored") + F.col("Wides") + F.col("Noballs"), F.lit(0)).alias("conceded"),
        _or_zero("Bowler_Wicket").alias("bowler_wicket"),
        trim_spaces("Out_type").alias("out_type"),
    ).repartition(*INNINGS)  # all later steps group by these columns, so there is no other shuffle of deliveries
    place = Window.partitionBy(*INNINGS).orderBy("over", "ball")
    return dedupe_by_key(once, [*INNINGS, "over", "ball"], []).withColumn("total", F.sum("scored").over(place))


def _listed(when: Column, order: list[str], fields: Column) -> Column:
    """The ``fields`` of the rows with ``when``, in the order of the columns ``order``."""
    rows = F.collect_list(F.when(when, F.struct(F.struct(*order).alias("at"), fields.alias("row"))))
    return F.transform(F.array_sort(rows), lambda r: r["row"])


def scorecards(deliveries: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Total, batters, bowlers and fall of wickets of every innings.

    Repeats of a delivery count once. Batters and bowlers stand in the order in which they first
    appear, wickets in the order in which they fell. A batter's dismissal is the first one recorded;
    it is credited to the bowler if it is a bowler's wicket. Players without a row in ``dim_player``
    have no name. Missing runs count as none; a delivery with a missing part adds nothing to what its
    bowler conceded.
    """
    balls = _innings_deliveries(deliveries)
    out = F.col("player_out").isNotNull()
    innings = balls.groupBy(*INNINGS).agg(
        F.sum("scored").cast("bigint").alias("total"),
        F.count("player_out").alias("wickets"),
        _listed(out, ["over", "ball"], F.struct("player_out", "over", "ball", "total")).alias("falls"),
    )

    roles = F.array(*[F.struct(F.lit(i).alias("role"), F.col(c).alias("player_id")) for i, c in enumerate([*BATTERS, "bowler"])])
    striker, dismissed, bowls = (F.col("role") == i for i in (0, 2, 3))
    dismissal = F.struct("over", "ball", "out_type", F.when(F.col("bowler_wicket") == 1, F.col("bowler")).alias("bowler_id"))
    people = (
        balls.select("*", F.inline(roles))
        .where("player_id IS NOT NULL")
        .groupBy(*INNINGS, "player_id", bowls.alias("bowls"))
        .agg(
            F.min(F.struct("over", "ball", "role")).alias("first"),
            F.sum(F.when(striker, F.col("runs")).otherwise(0)).alias("runs"),
            F.count(F.when(striker | bowls, 1)).alias("balls"),
            F.min(F.when(dismissed, dismissal)).alias("out"),
            F.sum("conceded").alias("conceded"),
            F.sum("bowler_wicket").alias("taken"),
        )
        .join(dim_player.select(F.col("Player_Id").alias("player_id"), F.col("Player_Name").alias("name")), "player_id", "left")
    )
    batter = F.struct("player_id", "name", "runs", "balls", F.col("out.out_type").alias("out_type"), F.col("out.bowler_id").alias("bowler_id"))
    bowler = F.struct("player_id", "name", "balls", "conceded", F.col("taken").alias("wickets"))
    lists = people.groupBy(*INNINGS).agg(
        _listed(~F.col("bowls"), ["first"], batter).alias("batting"), _listed(F.col("bowls"), ["first"], bowler).alias("bowling")
    )

    batting = "array<struct<player_id:bigint,name:string,runs:bigint,balls:bigint,out_type:string,bowler_id:bigint>>"
    bowling = "array<struct<player_id:bigint,name:string,balls:bigint,conceded:bigint,wickets:bigint>>"
    return innings.join(lists, list(INNINGS), "left").select(
        *INNINGS,
        "total",
        "wickets",
        F.coalesce(F.col("batting"), F.array()).cast(batting).alias("batting"),
        F.coalesce(F.col("bowling"), F.array()).cast(bowling).alias("bowling"),
        F.col("falls").cast("array<struct<player_id:bigint,over:int,ball:int,total:bigint>>").alias("falls"),
    )


def match_scorecards(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the scorecards of all matches, replacing those of an earlier run, and return them."""
    folder = job_dir(spark, "scorecards", raw_dir)
    cards = scorecards(read_table(spark, raw_dir, "ball_by_ball"), from_raw.dim_player(spark, raw_dir))
    write_table(cards, folder, "match_scorecards")
    return read_table(spark, folder, "match_scorecards")
