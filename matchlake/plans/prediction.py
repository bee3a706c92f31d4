"""A match-winner model: trained on early seasons, scored on later ones.

The label is whether ``Team1`` won, over decided matches (the winner is one of the two
teams). Features are the two teams, whether ``Team1`` won the toss, the toss decision,
the venue and the season. Categorical features are indexed and one-hot encoded, and a
logistic regression is fit with Spark ML, so training and scoring stay distributed.

The report gives, per scored season, the matches, the share predicted correctly, and two
baselines for comparison: always picking the toss winner, and always picking ``Team1``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.plans import from_raw

TRAIN_LAST_SEASON = 2014  # seasons up to this one train the model; later ones are scored
_CATEGORIES = ("Team1", "Team2", "Toss_Name", "Venue_Name")


def decided_matches(dim_match: DataFrame) -> DataFrame:
    """Matches won by one of their two teams, with label and model features."""
    m = dim_match.where(
        F.col("match_winner").isNotNull()
        & ((F.col("match_winner") == F.col("Team1")) | (F.col("match_winner") == F.col("Team2")))
    )
    return m.select(
        "match_id",
        F.col("Season_Year").alias("season"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in _CATEGORIES],
        (F.col("Toss_Winner") == F.col("Team1")).cast("double").alias("team1_won_toss"),
        F.col("Season_Year").cast("double").alias("season_value"),
        (F.col("match_winner") == F.col("Team1")).cast("double").alias("label"),
    ).na.fill({"team1_won_toss": 0.0})


def winner_estimator() -> Pipeline:
    """Index and encode categories, assemble features, fit a logistic regression."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in _CATEGORIES]
    enc = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in _CATEGORIES], outputCols=[f"{c}_vec" for c in _CATEGORIES], handleInvalid="keep"
    )
    vec = VectorAssembler(
        inputCols=[f"{c}_vec" for c in _CATEGORIES] + ["team1_won_toss", "season_value"], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.05)
    return Pipeline(stages=[*idx, enc, vec, lr])


def winner_model_report(dim_match: DataFrame, train_last_season: int = TRAIN_LAST_SEASON) -> DataFrame:
    """Per scored season: matches, model accuracy and the two baseline accuracies."""
    data = decided_matches(dim_match)
    train = data.where(F.col("season") <= train_last_season)
    test = data.where(F.col("season") > train_last_season)
    model = winner_estimator().fit(train)
    scored = model.transform(test)
    hit = (F.col("prediction") == F.col("label")).cast("int")
    toss_hit = (F.col("team1_won_toss") == F.col("label")).cast("int")
    return (
        scored.groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum(hit).cast("bigint").alias("predicted_correctly"),
            F.avg(hit).alias("accuracy"),
            F.avg(toss_hit).alias("toss_winner_baseline"),
            F.avg(F.col("label")).alias("team1_baseline"),
        )
        .orderBy("season")
    )


def match_winner_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Winner model trained on seasons up to 2014 and evaluated on later seasons."""
    return winner_model_report(from_raw.dim_match(spark, raw_dir))
