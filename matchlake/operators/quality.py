"""Row-contract validation as native column expressions.

A contract (``matchlake.plans.schema.RowContract``) declares each column's kind, whether
it is required and whether it must be non-negative. From it this module builds, per row:

* a failing flag (an OR of the rule conditions), used for totals and splits, and
* an array of ``struct(column_name, rule, value)`` violations, used for listings.

Rules, at most one per column and the first that applies: ``required`` (missing in a
required column), ``type`` (text in an int/float column that is not a number of that
kind), ``date_format`` (date text not shaped M/d/yyyy) and ``non_negative``. "Missing"
means NULL, NaN, or text that trims to a sentinel. All checks compile to Catalyst
expressions, so every row is validated inside whole-stage codegen with no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from matchlake.functions import DATE_SHAPE, is_sentinel, lenient_int_text

VIOLATION_TYPE = "array<struct<column_name:string,rule:string,value:string>>"


def is_missing(c: Column, dtype: DataType) -> Column:
    """NULL, NaN for floating columns, or a sentinel text for string columns."""
    cond = c.isNull()
    if isinstance(dtype, StringType):
        cond = cond | is_sentinel(c)
    elif isinstance(dtype, (DoubleType, FloatType)):
        cond = cond | F.isnan(c)
    return cond


def normalize_missing(c: Column, dtype: DataType) -> Column:
    """The value with NaN and sentinel texts turned into NULL; other values unchanged
    (strings keep their spaces)."""
    return F.when(~is_missing(c, dtype), c)


# Decimal text with an optional exponent; suffixes such as 1d, which a cast accepts, are none.
FLOAT_SHAPE = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))$"


def check_required(c: Column, dtype: DataType) -> Column:
    """Failing condition of a required column: the value is missing after normalizing."""
    return is_missing(c, dtype)


def check_type(c: Column, kind: str, dtype: DataType) -> Column | None:
    """Failing condition of the declared kind, or None when the stored type already
    guarantees it. Integer text is an optional sign, digits and an optional ``.0`` after
    trimming white space; float text must parse as a double; any text is a valid str."""
    if kind == "int":
        if isinstance(dtype, StringType):
            return ~lenient_int_text(c)
        if isinstance(dtype, (DoubleType, FloatType)):
            return c != F.floor(c)
        return None
    if kind == "float" and isinstance(dtype, StringType):
        return ~F.trim(c).rlike(FLOAT_SHAPE)
    return None


def check_date_format(c: Column) -> Column:
    """Failing condition of date text: not exactly 1-2 digits/1-2 digits/4 digits.

    Shape only: an impossible date such as 13/45/2011 passes, a padded one fails."""
    return ~c.rlike(DATE_SHAPE)


def check_non_negative(c: Column, dtype: DataType) -> Column:
    """Failing condition of a non-negative column: the value is below 0."""
    value = c.try_cast("double") if isinstance(dtype, StringType) else c
    return F.coalesce(value < 0, F.lit(False))


def field_rules(contract, name: str, dtype: DataType) -> list[tuple[str, Column]]:
    """Ordered (rule, failing condition) pairs for one present column; each condition is
    NULL-safe (never NULL) and applies only where the earlier ones did not fire, so a
    column reports at most its first failure."""
    f = contract.field(name)
    c = F.col(name)
    missing = check_required(c, dtype)
    rules: list[tuple[str, Column]] = []
    if f.required:
        rules.append(("required", missing))
    present = ~missing
    bad_type = check_type(c, f.kind, dtype)
    if bad_type is not None:
        rules.append(("type", present & F.coalesce(bad_type, F.lit(False))))
        present = present & ~F.coalesce(bad_type, F.lit(False))
    if f.kind == "date" and isinstance(dtype, StringType):
        rules.append(("date_format", present & check_date_format(c)))
    if f.non_negative and isinstance(dtype, (StringType, NumericType)):
        rules.append(("non_negative", present & check_non_negative(c, dtype)))
    return rules


def check_schema_drift(df: DataFrame, contract) -> tuple[list[str], list[str], list[str]]:
    """(unexpected, missing required, missing optional) column names, each sorted."""
    cols = set(df.columns)
    unexpected = sorted(cols - set(contract.columns))
    missing_req = sorted(set(contract.required) - cols)
    missing_opt = sorted(set(contract.optional) - cols)
    return unexpected, missing_req, missing_opt


def fails(df: DataFrame, contract) -> Column:
    """True when the row breaks any rule (or the table's columns drift from the contract)."""
    unexpected, missing_req, _ = check_schema_drift(df, contract)
    if unexpected or missing_req:
        return F.lit(True)
    cond = F.lit(False)
    for name in contract.columns:
        if name in df.columns:
            for _, c in field_rules(contract, name, df.schema[name].dataType):
                cond = cond | c
    return cond


def violations_array(df: DataFrame, contract) -> Column:
    """All of a row's violations as an array of ``struct(column_name, rule, value)``."""
    items = []
    for name in contract.columns:
        if name not in df.columns:
            continue
        dtype = df.schema[name].dataType
        value = F.col(name).cast("string")
        expr = None
        for rule, cond in field_rules(contract, name, dtype):
            hit = F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"), value.alias("value"))
            expr = F.when(cond, hit) if expr is None else expr.when(cond, hit)
        if expr is not None:
            items.append(expr)
    unexpected, missing_req, _ = check_schema_drift(df, contract)
    for name in unexpected:
        items.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit("unexpected_column").alias("rule"),
                F.col(name).cast("string").alias("value"),
            )
        )
    for name in missing_req:
        items.append(
            F.struct(F.lit(name).alias("column_name"), F.lit("required").alias("rule"), F.lit(None).cast("string").alias("value"))
        )
    if not items:
        return F.array().cast(VIOLATION_TYPE)
    return F.array_compact(F.array(*items))


def validate_rows(df: DataFrame, contract, sample_size: int | None = None) -> DataFrame:
    """The checked rows with an ``errors`` array holding every violation of each row."""
    rows = sample(df, sample_size)
    return rows.withColumn("errors", violations_array(rows, contract))


def sample(df: DataFrame, sample_size: int | None) -> DataFrame:
    """All rows when ``sample_size`` is None, else the first ``sample_size`` rows."""
    return df if sample_size is None else df.limit(sample_size)


def violations(df: DataFrame, contract, ids: Sequence[str], sample_size: int | None = None) -> DataFrame:
    """One row per violation: the row's ``ids``, column_name, rule and raw value as text.

    Rows are first filtered on the cheap failing flag, so the per-violation structs are
    built only for rows that break a rule."""
    rows = sample(df, sample_size)
    return rows.where(fails(rows, contract)).select(*ids, F.inline(violations_array(rows, contract)))


def validation_summary(df: DataFrame, contract, sample_size: int | None = None) -> DataFrame:
    """One row: table, total, validated, passed, failed and is_valid (true when none failed)."""
    validated = sample(df, sample_size)
    failed = validated.agg(
        F.count(F.lit(1)).alias("validated"), F.count(F.when(fails(validated, contract), F.lit(1))).alias("failed")
    )
    if sample_size is None:
        out = failed.withColumn("total", F.col("validated"))
    else:
        out = failed.withColumn("total", df.select(F.count(F.lit(1))).scalar())
    return out.select(
        F.lit(contract.table).alias("table"),
        "total",
        "validated",
        (F.col("validated") - F.col("failed")).alias("passed"),
        "failed",
        (F.col("failed") == 0).alias("is_valid"),
    )


def validation_examples(df: DataFrame, contract, k: int = 5) -> DataFrame:
    """All violations of the first ``k`` failing rows in key order, and how many more failed.

    Failing rows are ordered by the contract's key columns, then every other column in
    table order, ascending with NULLs first; the cut is a bounded top-k, not a full sort.
    """
    order = list(contract.order_keys) + [c for c in df.columns if c not in contract.order_keys]
    failing = df.where(fails(df, contract))
    first = failing.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(k)
    # The window below spans at most k rows (the top-k already cut), so one partition is fine.
    ranked = first.withColumn(
        "row_rank",
        F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])),
    )
    more = F.greatest(failing.select(F.count(F.lit(1))).scalar() - F.lit(k), F.lit(0)).cast("bigint")
    return ranked.select(
        F.lit(contract.table).alias("table"),
        F.col("row_rank").cast("int").alias("row_rank"),
        F.inline(violations_array(df, contract)),
    ).withColumn("more_failing_rows", more)


def schema_drift(df: DataFrame, contract) -> DataFrame:
    """One row: unexpected, missing required and missing optional columns, and rows_failing."""
    unexpected, missing_req, missing_opt = check_schema_drift(df, contract)

    def arr(xs: list[str]) -> Column:
        return F.array(*[F.lit(x) for x in xs]).cast("array<string>") if xs else F.array().cast("array<string>")

    failing = F.count(F.lit(1)) if (unexpected or missing_req) else F.lit(0).cast("bigint")
    return df.agg(failing.alias("rows_failing")).select(
        F.lit(contract.table).alias("table"),
        arr(unexpected).alias("unexpected_columns"),
        arr(missing_req).alias("missing_required"),
        arr(missing_opt).alias("missing_optional"),
        F.col("rows_failing").cast("bigint").alias("rows_failing"),
    )


summary = validation_summary
examples = validation_examples
drift = check_schema_drift
