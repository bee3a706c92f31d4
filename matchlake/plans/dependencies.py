"""Which columns of the raw tables decide others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import dependencies
from matchlake.plans.schema import RAW_TABLES
from matchlake.sources.tables import read_tables


def column_dependencies(spark: SparkSession, raw_dir: str, max_columns: int = 2) -> DataFrame:
    """Keys and redundant columns of every raw table, to know before modelling them.

    One row for each minimal set of columns and column that it decides; the set's names are sorted
    and joined by ``+``.
    """
    found = [
        (table, "+".join(sorted(by)), of)
        for table, df in read_tables(spark, raw_dir, RAW_TABLES).items()
        for by, of in dependencies.column_dependencies(df, max_columns)
    ]
    return spark.createDataFrame(found, "table string, determinant string, dependent string")
