"""Tables kept between the steps of one operator, in the cluster's shared folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from matchlake.sources.storage import shared_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_dropped(spark: SparkSession):
    """Within this block each finished write frees its shuffle files at once."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared one, removed when Spark's driver process ends."""
    folder = f"{shared_dir(spark)}/matchlake-llm/{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read back.

    It cuts the lineage: a lost executor costs the running tasks, not the steps before.
    """
    spark = df.sparkSession
    folder = new_folder(spark, name)
    with shuffle_files_dropped(spark):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
