"""Number columns whose values shift from one season to the next.

Each season leaves a summary of its values: how often every number occurs in every column. Numbers here
are runs, ages and margins, so a summary stays short however many rows there are. Seasons are compared
through their summaries alone; when a new one arrives, only its own rows are read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions import int_text
from matchlake.operators.frames import union_all
from matchlake.sources.storage import job_dir
from matchlake.sources.tables import read_tables

# Season column and compared columns of each raw table.
COMPARED = {
    "ball_by_ball": ("Season", ("Runs_Scored", "Extra_runs", "Wides", "Legbyes", "Byes", "Noballs", "Penalty", "Bowler_Extras")),
    "player_match": ("Season_year", ("Age_As_on_match",)),
    "match_info": ("Season_Year", ("Win_Margin",)),
}


def value_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table, column, season and value; the value is NULL where it is missing."""
    parts = []
    for table, (season, columns) in COMPARED.items():
        if table not in raw:
            continue
        rows = raw[table].where("Player_Id <> -1") if table == "player_match" else raw[table]
        number = {c: int_text(c) if rows.schema[c].dataType.typeName() == "string" else F.col(c) for c in columns}
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), number[c].cast("bigint").alias("value")) for c in columns])
        parts.append(rows.select(F.lit(table).alias("table"), F.col(season).alias("season"), F.inline(cells)))
    return union_all(parts).where("season IS NOT NULL").groupBy("table", "column_name", "season", "value").agg(F.count(F.lit(1)).alias("rows"))


def store_summaries(raw: Mapping[str, DataFrame], folder: str) -> None:
    """Store the summaries of the seasons in ``raw``, which must be whole; other stored seasons stay as they are."""
    (
        value_counts(raw).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("season", "table").parquet(folder)
    )


def shifts(counts: DataFrame) -> DataFrame:
    """Each season against the one before it in its table, from ``value_counts``.

    ``shift`` is the largest difference between the shares of known values up to any number.
    """
    column = ["table", "column_name", "season"]
    sizes = counts.groupBy(*column).agg(
        F.sum("rows").alias("all_rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))), F.lit(0)).alias("known")
    )
    # One row per column and season from here on, so the windows stay short.
    in_order = Window.partitionBy("table", "column_name").orderBy("season")
    missing = 1 - F.col("known") / F.col("all_rows")
    pairs = sizes.select(
        *column, "known", missing.alias("missing_share"),
        *[F.lag(c).over(in_order).alias(f"previous_{n}") for c, n in (("season", "season"), (missing, "missing_share"), ("known", "known"))],
        F.lead("season").over(in_order).alias("next_season"),
    )
    shares = counts.where("value IS NOT NULL").join(pairs.select(*column, "known", "next_season"), column)
    share = F.col("rows") / F.col("known")
    # A value counts for its own season and against the next one.
    signed = F.array(
        F.struct(F.col("season").alias("of"), share.alias("share")), F.struct(F.col("next_season").alias("of"), (-share).alias("share"))
    )
    steps = shares.select("table", "column_name", "value", F.inline(signed)).groupBy("table", "column_name", "of", "value").agg(F.sum("share").alias("step"))
    upto = Window.partitionBy("table", "column_name", "of").orderBy("value")
    largest = (
        steps.withColumn("gap", F.abs(F.sum("step").over(upto)))
        .groupBy("table", "column_name", F.col("of").alias("season")).agg(F.max("gap").alias("shift"))
    )
    return pairs.where("previous_season IS NOT NULL").join(largest, column, "left").select(
        *column, "previous_season", "missing_share", "previous_missing_share",
        F.when((F.col("known") > 0) & (F.col("previous_known") > 0), F.col("shift")).alias("shift"),
    )


def value_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store a summary of every season of the raw folder and compare them."""
    folder = f"{job_dir(spark, 'value_drift', raw_dir)}/summaries"
    store_summaries(read_tables(spark, raw_dir, COMPARED), folder)
    return shifts(spark.read.parquet(folder))
