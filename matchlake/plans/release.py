"""Release of the gold tables: all five together, and only if readers lose nothing.

Each candidate is stored in a folder of its own beside the earlier releases. A log table names the
releases; readers take the tables of its last entry. A release is thus one small append to the log,
which switches all tables at once, and a refused candidate changes nothing that readers see.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.frames import union_all
from matchlake.plans import gold, silver
from matchlake.plans.jobs import GOLD_LAYOUT
from matchlake.sources.storage import path_exists
from matchlake.sources.tables import read_tables, require_written, write_tables

log = logging.getLogger(__name__)

# What readers look rows up by; a release must keep every value of it.
RELEASE_KEYS = {
    "dim_team": "Team_Id",
    "dim_player": "Player_Id",
    "dim_match": "match_id",
    "dim_date": "date_key",
    "fact_deliveries": "match_id",
}


def _log_path(store: str) -> str:
    return f"{store}/releases.parquet"


def served_folder(spark: SparkSession, store: str) -> str | None:
    """Folder of the gold tables that readers of ``store`` get; None before the first release."""
    if not path_exists(spark, _log_path(store)):
        return None
    last = spark.read.parquet(_log_path(store)).agg(F.max(F.struct("number", "folder")).alias("last")).first()["last"]
    return f"{store}/{last['folder']}"


def served_gold(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The released gold tables of ``store``."""
    folder = served_folder(spark, store)
    if folder is None:
        raise FileNotFoundError(f"nothing has been released under {store}")
    return read_tables(spark, folder, RELEASE_KEYS)


def _lost_keys(served: DataFrame, candidate: DataFrame, key: str) -> DataFrame:
    # Both sides are reduced to their distinct keys before the join.
    return served.select(key).distinct().join(candidate.select(key).distinct(), key, "left_anti").where(F.col(key).isNotNull())


def release_gold(spark: SparkSession, raw: Mapping[str, DataFrame], store: str) -> DataFrame:
    """Build the gold tables from ``raw`` and release them unless a served key is missing.

    Returns for each table ``(table, rows, lost_keys, released, served_rows)``: the candidate's rows,
    the distinct served keys it lacks, whether the candidate was released, and the rows readers get
    afterwards. One release at a time may run on a store.
    """
    before = served_folder(spark, store)
    folder = f"candidate-{uuid.uuid4().hex}"
    require_written(write_tables(gold.build_star(silver.build_silver(raw)), f"{store}/{folder}", GOLD_LAYOUT))
    candidate = read_tables(spark, f"{store}/{folder}", RELEASE_KEYS)
    served = read_tables(spark, before, RELEASE_KEYS) if before else {}

    def counted(name: str, what: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("table"), F.lit(what).alias("what"), F.count("*").alias("n"))

    counts = [counted(name, "rows", df) for name, df in candidate.items()]
    counts += [counted(name, "served", df) for name, df in served.items()]
    counts += [counted(name, "lost", _lost_keys(df, candidate[name], RELEASE_KEYS[name])) for name, df in served.items()]
    n = {(r["table"], r["what"]): r["n"] for r in union_all(counts).collect()}

    lost = {name: n.get((name, "lost"), 0) for name in RELEASE_KEYS}
    released = not any(lost.values())
    if released:
        number = spark.read.parquet(_log_path(store)).count() + 1 if before else 1
        entry = spark.createDataFrame([(number, folder)], "number bigint, folder string")
        entry.coalesce(1).write.mode("append").parquet(_log_path(store))
    else:
        log.warning("release refused; served keys that the candidate lacks: %s", {k: v for k, v in lost.items() if v})
    return spark.createDataFrame(
        [
            (name, n[name, "rows"], lost[name], released, n[name, "rows" if released else "served"])
            for name in RELEASE_KEYS
        ],
        "table string, rows bigint, lost_keys bigint, released boolean, served_rows bigint",
    )
