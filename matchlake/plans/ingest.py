"""Loading raw tables from their CSV exports.

Each export is read by header name with a declared all-text schema: the header line
supplies the names, every column is a string, and nothing is inferred, so one odd value
cannot change a column's type and no column is bound by position. Absent files are
warned about and skipped; the load fails only when no file can be read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from matchlake.operators.frames import union_all
from matchlake.functions import lenient_int_text, strip_whitespace
from matchlake.plans import jobs
from matchlake.plans.schema import CONTRACTS, raw_ddl
from matchlake.sources.tables import read_csv_tables


def load_raw_csv(spark, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read the CSV export of each named raw table (a file or a folder of part files)."""
    return read_csv_tables(spark, paths)


def csv_load_report(loaded: Mapping[str, DataFrame]) -> DataFrame:
    """Per loaded table: rows, columns, and whether the header names equal the declared
    column names in order."""
    parts = []
    for name, df in loaded.items():
        declared = CONTRACTS[name].columns if name in CONTRACTS else None
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"),
                "rows",
                F.lit(len(df.columns)).cast("bigint").alias("columns"),
                F.lit(df.columns == declared).alias("header_matches"),
            )
        )
    return union_all(parts)


def typed_from_text(df: DataFrame, table: str) -> DataFrame:
    """Cast a raw table read as text to the extract's declared Spark types.

    Whole numbers follow the validation rule: white space around the value is ignored and a
    trailing ``.0`` is allowed, so ``' 7 '`` and ``'7.0'`` give 7; anything else
    (``'7.5'``, names, sentinels, out-of-range values) gives NULL. Floats parse as doubles.
    Text, date text and the id-or-name team columns stay strings for the cleaning recipes.
    Columns the contract does not declare are kept as read.
    """
    target = {f.name: f.dataType for f in df.sparkSession.createDataFrame([], raw_ddl(table)).schema.fields}
    current = dict((f.name, f.dataType) for f in df.schema.fields)

    def typed(c: str):
        want = target.get(c)
        if want is None or not isinstance(current[c], StringType) or isinstance(want, StringType):
            return F.col(c)
        text = strip_whitespace(c)
        if want.simpleString() == "double":
            return text.try_cast("double")
        whole = F.regexp_replace(text, r"\.0$", "")
        return F.when(lenient_int_text(c), whole.try_cast(want.simpleString()))

    return df.select(*[typed(c).alias(c) for c in df.columns])


def csv_refresh(spark: SparkSession, paths: Mapping[str, str], out_dir: str) -> DataFrame:
    """The whole flow from CSV exports: load by header as text, cast to the declared types,
    then raw to silver, silver to gold and gold to report tables under ``out_dir``."""
    raw = {name: typed_from_text(df, name) for name, df in load_raw_csv(spark, paths).items()}
    return jobs.full_refresh(spark, raw, out_dir)
