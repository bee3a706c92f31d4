"""Where jobs keep their outputs and lineage cuts: the cluster's shared checkpoint folder.

The base folder is the session's ``spark.checkpoint.dir``. A session that names none uses
its warehouse folder, which all executors share as well.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session has none."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_jobs"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for ``job`` run over ``source``: reruns replace the same
    tables, and different inputs never share outputs."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/matchlake/{job}/{tag}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored Parquet table exists at ``path`` (any Hadoop-compatible store)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
