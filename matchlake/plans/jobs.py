"""Batch jobs: raw to silver, silver to gold, gold to report tables, and maintenance jobs.

Jobs take their input table sets and output folders as arguments, write with Spark's
distributed writer (nothing is collected), and return a small DataFrame of what they
wrote, counted from the stored files. Each job is rerunnable: outputs are replaced, so a
second run over the same input leaves the same tables.

The ``(spark, raw_dir)`` functions at the bottom run each job over a folder of raw
tables, writing under the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import quality
from matchlake.operators.cleaning import dedupe_by_key
from matchlake.operators.frames import union_all
from matchlake.plans import from_raw, gold, reports, silver, validation
from matchlake.plans.schema import CONTRACTS, GOLD_TABLES, RAW_TABLES
from matchlake.sources.storage import job_dir, path_exists, shared_dir
from matchlake.sources.tables import (
    read_table,
    read_tables_present,
    require_written,
    row_counts,
    write_partitioned,
    write_table,
    write_tables,
)

log = logging.getLogger(__name__)

# Gold tables and the silver tables each one is built from.
GOLD_INPUTS = {
    "dim_team": ("teams",),
    "dim_player": ("players",),
    "dim_match": ("match_info",),
    "dim_date": ("match_info",),
    "fact_deliveries": ("ball_by_ball",),
}

# Gold tables stored partitioned: the fact by season, so season filters prune files.
GOLD_LAYOUT = {"fact_deliveries": ("season",)}

# Report tables and the gold tables each one reads.
REPORT_INPUTS = {
    "wins_per_team": ("dim_match",),
    "wins_per_season": ("dim_match",),
    "toss_win_correlation": ("dim_match",),
    "top_run_scorers": ("fact_deliveries", "dim_player"),
    "top_strike_rates": ("fact_deliveries", "dim_player"),
    "boundary_counts": ("fact_deliveries", "dim_player"),
    "top_wicket_takers": ("fact_deliveries", "dim_player"),
    "best_economy_rates": ("fact_deliveries", "dim_player"),
    "dismissal_type_mix": ("fact_deliveries",),
    "runs_per_season": ("fact_deliveries",),
    "top_scoring_venues": ("fact_deliveries", "dim_match"),
    "powerplay_run_share": ("fact_deliveries",),
    "dismissal_share": ("fact_deliveries",),
}


def write_validation(raw: Mapping[str, DataFrame], quality_dir: str) -> None:
    """Validate every row of every raw table and store the report and the violations.

    So are the first failing rows of each table. Bad data never stops a job: the report is
    written and logged, not enforced.
    """
    report = validation.validation_report(raw)
    # Few rows fail; they are kept, so that the listings below don't read whole tables again.
    failing = {name: df.where(quality.fails(df, CONTRACTS[name])).persist() for name, df in raw.items() if name in CONTRACTS}
    found = {f"{name}_violations": validation.table_violations(df, name) for name, df in failing.items()}
    tables = {"raw_validation_report": report, "validation_examples": validation.validation_examples(failing)} | found
    try:
        require_written(write_tables(tables, quality_dir))
    finally:
        for df in failing.values():
            df.unpersist()
    for row in read_table(report.sparkSession, quality_dir, "raw_validation_report").collect():
        log.info("validated %s: %s of %s rows failed", row["table"], row["failed"], row["validated"])


def raw_to_silver(raw: Mapping[str, DataFrame], silver_dir: str, quality_dir: str) -> DataFrame:
    """Validate (non-blocking), clean and write each raw table as a silver table.

    Every write is attempted; the job fails afterwards if any write failed. Returns
    (table, rows) counted from the written silver tables.
    """
    if not raw:
        raise ValueError("no raw table to load")
    spark = next(iter(raw.values())).sparkSession
    write_validation(raw, quality_dir)
    cleaned = silver.build_silver(raw)
    results = write_tables(cleaned, silver_dir)
    require_written(results)
    return row_counts(spark, silver_dir, [r.table for r in results])


def read_layer(spark: SparkSession, layer: str, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read stored tables of one layer; a missing one fails naming it."""
    out = {}
    for n in names:
        try:
            out[n] = read_table(spark, folder, n)
        except AnalysisException as err:
            raise FileNotFoundError(f"{layer} table {n!r} is missing under {folder}") from err
    return out


def buildable_gold(silver_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The gold tables whose silver inputs are all present."""
    makers = {
        "dim_team": lambda s: gold.dim_team(s["teams"]),
        "dim_player": lambda s: gold.dim_player(s["players"]),
        "dim_match": lambda s: gold.dim_match(s["match_info"]),
        "dim_date": lambda s: gold.dim_date(s["match_info"]),
        "fact_deliveries": lambda s: gold.fact_deliveries(s["ball_by_ball"]),
    }
    return {
        name: make(silver_tables)
        for name, make in makers.items()
        if all(i in silver_tables for i in GOLD_INPUTS[name])
    }


def silver_to_gold(spark: SparkSession, silver_dir: str, gold_dir: str, only: Iterable[str] | None = None) -> DataFrame:
    """Build the star schema from the stored silver tables and write it as gold tables.

    ``only`` names the silver tables to use; gold tables that need others are left out.
    Without it a missing silver table is an error.
    """
    names = [n for n in ("teams", "players", "match_info", "ball_by_ball") if only is None or n in only]
    silver_tables = read_layer(spark, "silver", silver_dir, names)
    star = buildable_gold(silver_tables)
    if not star:
        raise FileNotFoundError(f"no silver input for any gold table under {silver_dir}")
    results = write_tables(star, gold_dir, GOLD_LAYOUT)
    require_written(results)
    return row_counts(spark, gold_dir, [r.table for r in results])


def report_frames(gold_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The thirteen report DataFrames that the given gold tables allow."""
    g = gold_tables
    makers = {
        "wins_per_team": lambda: reports.wins_per_team(g["dim_match"]),
        "wins_per_season": lambda: reports.wins_per_season(g["dim_match"]),
        "toss_win_correlation": lambda: reports.toss_win_correlation(g["dim_match"]),
        "top_run_scorers": lambda: reports.top_run_scorers(g["fact_deliveries"], g["dim_player"]),
        "top_strike_rates": lambda: reports.top_strike_rates(g["fact_deliveries"], g["dim_player"]),
        "boundary_counts": lambda: reports.boundary_counts(g["fact_deliveries"], g["dim_player"]),
        "top_wicket_takers": lambda: reports.top_wicket_takers(g["fact_deliveries"], g["dim_player"]),
        "best_economy_rates": lambda: reports.best_economy_rates(g["fact_deliveries"], g["dim_player"]),
        "dismissal_type_mix": lambda: reports.dismissal_type_mix(g["fact_deliveries"]),
        "runs_per_season": lambda: reports.runs_per_season(g["fact_deliveries"]),
        "top_scoring_venues": lambda: reports.top_scoring_venues(g["fact_deliveries"], g["dim_match"]),
        "powerplay_run_share": lambda: reports.powerplay_run_share(g["fact_deliveries"]),
        "dismissal_share": lambda: reports.dismissal_share(g["fact_deliveries"]),
    }
    return {n: make() for n, make in makers.items() if all(i in g for i in REPORT_INPUTS[n])}


def gold_report_tables(spark: SparkSession, gold_dir: str, report_dir: str, only: Iterable[str] | None = None) -> DataFrame:
    """Compute the report tables from the stored gold tables and write each one.

    ``only`` names the gold tables to use; reports that need others are left out. Without it
    a missing gold table is an error.
    """
    names = [n for n in GOLD_TABLES if only is None or n in only]
    gold_tables = read_layer(spark, "gold", gold_dir, names)
    frames = report_frames(gold_tables)
    results = write_tables(frames, report_dir)
    require_written(results)
    return row_counts(spark, report_dir, [r.table for r in results])


def _tables(written: DataFrame) -> set[str]:
    return {row["table"] for row in written.select("table").collect()}


def full_refresh(spark: SparkSession, raw: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Raw to silver, silver to gold, gold to reports, in that order, on one input.

    Stops before writing anything when no raw table is present. Absent raw tables are
    skipped with a warning, and outputs that need them are absent too. Reports run only
    after every gold write succeeded. Returns (layer, table, rows).
    """
    if not raw:
        raise FileNotFoundError("no raw table could be read; nothing written")
    for name in RAW_TABLES:
        if name not in raw:
            log.warning("raw table %s is absent; outputs that need it are skipped", name)
    s = raw_to_silver(raw, f"{out_dir}/silver", f"{out_dir}/quality")
    # Tables that an earlier run left in the folder are not read.
    g = silver_to_gold(spark, f"{out_dir}/silver", f"{out_dir}/gold", only=_tables(s))
    r = gold_report_tables(spark, f"{out_dir}/gold", f"{out_dir}/report", only=_tables(g))
    return union_all(
        [
            s.select(F.lit("silver").alias("layer"), "table", "rows"),
            g.select(F.lit("gold").alias("layer"), "table", "rows"),
            r.select(F.lit("report").alias("layer"), "table", "rows"),
        ]
    )


# --- maintenance jobs --------------------------------------------------------------------------

_CLEANERS = {
    "teams": lambda df, teams: silver.clean_teams(df),
    "players": lambda df, teams: silver.clean_players(df),
    "match_info": lambda df, teams: silver.clean_matches(df),
    "player_match": lambda df, teams: silver.clean_player_match(df),
    "ball_by_ball": lambda df, teams: silver.clean_deliveries(df, silver.clean_teams(teams)),
}


def quarantine_split(raw: Mapping[str, DataFrame], silver_dir: str, quarantine_dir: str) -> DataFrame:
    """Route each raw row to silver (passing, then cleaned) or quarantine (failing, with
    its violations). Returns (table, passing, quarantined) counted from the outputs.

    Passing rows are counted before any cleaning dedupe: the quarantine table is counted
    from its files and subtracted from the raw row count.
    """
    spark = next(iter(raw.values())).sparkSession
    parts = []
    for name, df in raw.items():
        contract = CONTRACTS[name]
        bad = quality.fails(df, contract)
        passing = df.where(~bad)
        failing = df.where(bad).withColumn("violations", quality.violations_array(df, contract))
        write_table(_CLEANERS[name](passing, raw.get("teams")), silver_dir, name)
        write_table(failing, quarantine_dir, name)
        quarantined = read_table(spark, quarantine_dir, name).select(F.count(F.lit(1))).scalar()
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"),
                (F.col("rows") - quarantined).alias("passing"),
                quarantined.alias("quarantined"),
            )
        )
    return union_all(parts)


def write_fact_store(fact: DataFrame, store: str) -> None:
    """Write the whole delivery fact as a store partitioned by season."""
    write_partitioned(fact, store, ["season"])


def season_reload(fact: DataFrame, store: str, season: int) -> DataFrame:
    """Recompute one season of the fact and replace only that partition of the store.

    The season's own folder is overwritten, so a season without rows becomes empty; every
    other season's files are left untouched. Returns the stored partition.
    """
    rows = fact.where(F.col("season") == F.lit(season))
    rows.drop("season").write.mode("overwrite").parquet(f"{store}/season={season}")
    spark = fact.sparkSession
    stored = spark.read.parquet(store).where(F.col("season") == F.lit(season))
    return stored.select(*[F.col(c).cast(fact.schema[c].dataType) if c == "season" else F.col(c) for c in fact.columns])


def latest_versions(matches: DataFrame) -> DataFrame:
    """One row per match_id: its highest-``Match_SK`` row (identical repeats collapse)."""
    ranked = dedupe_by_key(matches.withColumn("_neg_sk", -F.col("Match_SK")), ["match_id"], ["_neg_sk"])
    return ranked.drop("_neg_sk")


MATCH_BUCKETS = 64  # hash buckets of match_id in the stored silver match table


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def match_upsert(
    spark: SparkSession, incoming: DataFrame, table: str, buckets: int = MATCH_BUCKETS, new_table: bool = False
) -> DataFrame:
    """Merge cleaned match rows into the silver match table at ``table`` by match_id.

    A new match_id is inserted; an existing one is replaced by a row with a higher
    ``Match_SK``. The merge is a max-by-key over (stored rows + incoming rows), so any
    split, order or repetition of the incoming rows gives the same table.

    The table is stored partitioned by a hash bucket of match_id. A merge reads and
    rewrites only the buckets that incoming rows touch (dynamic partition overwrite), so
    its cost follows the size of the batch, not of the table. The merged buckets are
    checkpointed to the shared folder first, because Spark cannot overwrite partitions
    that the same plan still reads. ``new_table`` replaces whatever is stored.
    """
    shared_dir(spark)
    cleaned = silver.clean_matches(incoming).withColumn("bucket", _bucket("match_id", buckets))
    mode = "dynamic"
    if new_table or not path_exists(spark, table):
        merged, mode = latest_versions(cleaned), "static"
    else:
        stored = spark.read.parquet(table)
        if "bucket" in stored.columns:
            touched = [r["bucket"] for r in cleaned.select("bucket").distinct().collect()]
            current = stored.where(F.col("bucket").isin(touched)).select(*cleaned.columns)
        else:
            # A table in the unbucketed layout is merged whole and rewritten bucketed once.
            current = stored.withColumn("bucket", _bucket("match_id", buckets)).select(*cleaned.columns)
            mode = "static"
        merged = latest_versions(current.unionByName(cleaned))
    merged = merged.checkpoint(eager=True)
    (
        merged.repartition("bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy("bucket")
        .parquet(table)
    )
    return spark.read.parquet(table).drop("bucket").select(*incoming.columns)


# --- runs over a folder of raw tables ------------------------------------------------------------


def _raw(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return read_tables_present(spark, raw_dir, RAW_TABLES)


def raw_to_silver_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Validate, clean and store the raw tables as silver; (table, rows) written."""
    out = job_dir(spark, "layers", raw_dir)
    return raw_to_silver(_raw(spark, raw_dir), f"{out}/silver", f"{out}/quality")


def silver_to_gold_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the raw tables as silver, then build gold from them."""
    out = job_dir(spark, "layers", raw_dir)
    written = raw_to_silver(_raw(spark, raw_dir), f"{out}/silver", f"{out}/quality")
    return silver_to_gold(spark, f"{out}/silver", f"{out}/gold", only=_tables(written))


def gold_report_tables_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build silver and gold, then write the thirteen report tables from gold."""
    out = job_dir(spark, "layers", raw_dir)
    written = silver_to_gold_job(spark, raw_dir)
    return gold_report_tables(spark, f"{out}/gold", f"{out}/report", only=_tables(written))


def full_refresh_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole flow end to end over a raw folder; (layer, table, rows) written."""
    return full_refresh(spark, _raw(spark, raw_dir), job_dir(spark, "refresh", raw_dir))


def quarantine_split_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Split every raw table into cleaned passing rows and quarantined failing rows."""
    out = job_dir(spark, "quarantine", raw_dir)
    return quarantine_split(_raw(spark, raw_dir), f"{out}/silver", f"{out}/quarantine")


def season_reload_job(spark: SparkSession, raw_dir: str, season: int = 2017) -> DataFrame:
    """Reload one season (default 2017) of the season-partitioned delivery fact store."""
    store = f"{job_dir(spark, 'fact_store', raw_dir)}/fact_deliveries"
    fact = from_raw.fact_deliveries(spark, raw_dir)
    if not path_exists(spark, store):
        write_fact_store(fact, store)
    return season_reload(fact, store, season)


def match_upsert_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge every match_info row into a new match table kept by match_id, in two batches."""
    table = f"{job_dir(spark, 'match_upsert', raw_dir)}/match_info"
    matches = read_table(spark, raw_dir, "match_info")
    late = F.pmod(F.xxhash64("Match_SK"), F.lit(2)) == 1
    match_upsert(spark, matches.where(~late), table, new_table=True)
    return match_upsert(spark, matches.where(late), table)


def raw_validation_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Validation totals per raw table; violations and first failing rows are stored beside."""
    folder = f"{job_dir(spark, 'validation', raw_dir)}/quality"
    write_validation(_raw(spark, raw_dir), folder)
    return read_table(spark, folder, "raw_validation_report")
