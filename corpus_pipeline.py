"""From raw documents to tokens: the stages that prepare a training corpus, in order.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the raw tables, and
works on all documents that the stage before kept. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import bpe, decontamination, languages, near_duplicates, pseudonyms
from matchlake.llm.staging import staged


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is found."""
    return languages.keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data; ``n_chars`` follows the new text."""
    done = pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark))
    return done.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``intact`` says that decoding gives the same text again."""
    coded = bpe.decode_documents(bpe.encode_documents(docs.select("doc_id", "text")))
    return coded.select("doc_id", "token_ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("intact"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal data", pseudonymise),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what each one returns is stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return docs
