"""Players behind names that other tables hold only as text, misspelt or written in another case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions import is_sentinel
from matchlake.operators.similarity import within_edits
from matchlake.sources.tables import read_table

EDITS = 2
LINE_UP_NAMES = ("Player_Captain", "Opposit_captain", "Player_keeper", "Opposit_keeper")


def plain_name(c: str | Column) -> Column:
    """Lower case with single spaces and none at the ends; NULL for texts that mean "missing"."""
    spaced = F.btrim(F.regexp_replace(c, "[ \t\r\n]+", " "), F.lit(" "))
    return F.when(~is_sentinel(c), F.lower(spaced))


def match_names(texts: DataFrame, players: DataFrame, edits: int = EDITS) -> DataFrame:
    """Each distinct ``text`` with all player names at most ``edits`` apart, or one row without a name.

    ``player_id`` is set if the closest names together belong to one player.
    """
    texts = texts.select(plain_name("text").alias("text")).where("text IS NOT NULL").distinct()
    names = (
        players.select(plain_name("Player_Name").alias("name"), "Player_Id")
        .where("name IS NOT NULL")
        .groupBy("name")
        .agg(F.count_distinct("Player_Id").alias("players"), F.min("Player_Id").alias("low"), F.max("Player_Id").alias("high"))
    )
    found = within_edits(texts, names.select("name"), edits).join(names, "name")
    # The lowest and the highest id among the names with the fewest edits.
    low, high = F.min(F.struct("edits", "low")), F.min(F.struct("edits", -F.col("high")))
    closest = (
        found.groupBy(F.col("text").alias("of"))
        .agg(low["low"].alias("low"), (-high["col2"]).alias("high"))
        .select("of", F.when(F.col("low") == F.col("high"), F.col("low")).alias("player_id"))
    )
    linked = found.join(closest, F.col("text") == F.col("of")).select("text", "name", "edits", "players", "player_id")
    return texts.join(linked, "text", "left").select(
        "text", "name", "edits", F.coalesce("players", F.lit(0)).cast("bigint").alias("players"), "player_id"
    )


def player_name_matches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Links the award, captain and keeper names of the raw folder to its players."""
    awards = read_table(spark, raw_dir, "match_info").select(F.col("ManOfMach").alias("text"))
    line_up = read_table(spark, raw_dir, "player_match").select(F.explode(F.array(*LINE_UP_NAMES)).alias("text"))
    return match_names(awards.union(line_up), read_table(spark, raw_dir, "players"))
