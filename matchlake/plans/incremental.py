"""Keeping the stored tables up to date as matches arrive, without working through old ones again.

Deliveries, line-ups and match rows are stored in one folder per batch of arrivals and never
rewritten. Beside them lie the totals that each batch gives for the report tables. A refresh cleans
the new rows, adds their totals and then makes the small tables anew: the match and date dimensions
from the match rows, and the reports from the totals.

A batch is recorded once all of its tables are stored. Of the growing tables readers see recorded
batches only, and a refresh that broke off may simply be run again. A batch is known by its contents:
if the same rows arrive a second time, nothing changes.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.frames import union_all
from matchlake.plans import gold, reports, silver
from matchlake.plans.jobs import REPORT_INPUTS, write_validation
from matchlake.plans.schema import GOLD_TABLES, RAW_TABLES
from matchlake.sources.storage import job_dir, path_exists
from matchlake.sources.tables import (
    WRITES_AT_ONCE,
    read_table,
    read_tables,
    require_written,
    table_path,
    write_table,
    write_tables,
)

# Tables that grow by appended batches, and their season columns in the raw extract.
BATCH_TABLES = {"match_info": "Season_Year", "player_match": "Season_year", "ball_by_ball": "Season"}

# What a batch adds to the reports: totals by key that add up over batches.
TOTALS = {
    "striker_totals": reports.striker_totals,
    "bowler_totals": reports.bowler_totals,
    "dismissal_totals": reports.dismissal_type_mix,
    "season_totals": reports.season_totals,
    "match_totals": reports.match_totals,
}


def batch_name(arrivals: Mapping[str, DataFrame]) -> str:
    """A name that depends on the rows that arrived, but not on their order."""
    said = []
    for table, df in sorted(arrivals.items()):
        sums = [F.sum(F.xxhash64(F.lit(seed), *df.columns).cast("decimal(20,0)")) for seed in (1, 2)]
        said.append((table, df.columns, *df.agg(F.count(F.lit(1)), *sums).first()))
    return "b" + hashlib.sha256(repr(said).encode()).hexdigest()[:20]


def recorded_batches(spark: SparkSession, store: str) -> list[str]:
    """The batches taken in so far; there is one short name for each refresh."""
    if not path_exists(spark, table_path(store, "batches")):
        return []
    return [r["batch"] for r in read_table(spark, store, "batches").select("batch").distinct().collect()]


def _write_batch(frames: Mapping[str, DataFrame], folder: str, batch: str) -> None:
    """Store what a batch adds to each table, in a folder of its own."""
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        for done in [
            pool.submit(df.write.mode("overwrite").parquet, f"{table_path(folder, table)}/batch={batch}")
            for table, df in frames.items()
        ]:
            done.result()


def _read_batches(spark: SparkSession, folder: str, table: str, batches: Sequence[str]) -> DataFrame:
    return read_table(spark, folder, table).where(F.col("batch").isin(list(batches))).drop("batch")


def stored_tables(spark: SparkSession, store: str) -> dict[tuple[str, str], DataFrame]:
    """All tables by (layer, name), where layers are ``silver``, ``gold`` and ``report``, as of the last refresh."""
    done = recorded_batches(spark, store)
    layers = {"silver": RAW_TABLES, "gold": GOLD_TABLES, "report": REPORT_INPUTS}
    return {
        (layer, table): _read_batches(spark, f"{store}/{layer}", table, done)
        if table in BATCH_TABLES or table == "fact_deliveries"
        else read_table(spark, f"{store}/{layer}", table)
        for layer, tables in layers.items()
        for table in tables
    }


def _take_in_teams(spark: SparkSession, store: str, teams: DataFrame | None, first: bool) -> DataFrame:
    """The stored teams. They decide how stored deliveries were read, so they must stay the same."""
    if first:
        if teams is None:
            raise ValueError("the first arrivals must bring the teams")
        write_table(silver.clean_teams(teams), f"{store}/silver", "teams")
    stored = read_table(spark, f"{store}/silver", "teams")
    if first:
        write_table(gold.dim_team(stored), f"{store}/gold", "dim_team")
    elif teams is not None:
        given = silver.clean_teams(teams)
        if not given.exceptAll(stored).isEmpty() or not stored.exceptAll(given).isEmpty():
            raise ValueError("the teams have changed; stored deliveries need a full refresh")
    return stored


def report_frames(totals: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The thirteen reports from totals and dimensions, without a look at single deliveries."""
    strikers, bowlers, players = totals["striker_totals"], totals["bowler_totals"], dims["dim_player"]
    mix = totals["dismissal_totals"].orderBy(F.desc("count"), "dismissal_type")
    return {
        "wins_per_team": reports.wins_per_team(dims["dim_match"]),
        "wins_per_season": reports.wins_per_season(dims["dim_match"]),
        "toss_win_correlation": reports.toss_win_correlation(dims["dim_match"]),
        "top_run_scorers": reports.rank_run_scorers(strikers, players),
        "top_strike_rates": reports.rank_strike_rates(strikers, players),
        "boundary_counts": reports.rank_boundaries(strikers, players),
        "top_wicket_takers": reports.rank_wicket_takers(bowlers, players),
        "best_economy_rates": reports.rank_economy_rates(bowlers, players),
        "dismissal_type_mix": mix,
        "runs_per_season": reports.season_runs(totals["season_totals"]),
        "top_scoring_venues": reports.rank_venues(totals["match_totals"], dims["dim_match"]),
        "powerplay_run_share": reports.powerplay_share(totals["season_totals"]),
        "dismissal_share": reports.share_of_dismissals(mix),
    }


def _added_up(totals: DataFrame) -> DataFrame:
    """Totals of several batches as one row per key, which is the first column."""
    key, *sums = totals.columns
    return totals.groupBy(key).agg(*[F.sum(c).alias(c) for c in sums])


def incremental_refresh(spark: SparkSession, arrivals: Mapping[str, DataFrame], store: str) -> DataFrame:
    """Take raw ``arrivals`` into ``store``; returns (layer, table, rows) of all stored tables.

    The first arrivals must hold all five raw tables. Later ones may leave tables out. ``players`` is
    always the whole table and replaces the stored one; ``teams`` may come again unchanged.
    """
    done = recorded_batches(spark, store)
    batch = batch_name(arrivals)
    if batch in done:
        return stored_rows(spark, store)
    if not done and any(table not in arrivals for table in RAW_TABLES):
        raise ValueError(f"the first arrivals must hold all of {', '.join(RAW_TABLES)}")

    write_validation(arrivals, f"{store}/quality/{batch}")
    teams = _take_in_teams(spark, store, arrivals.get("teams"), first=not done)
    if "players" in arrivals:
        write_table(silver.clean_players(arrivals["players"]), f"{store}/silver", "players")
        write_table(gold.dim_player(read_table(spark, f"{store}/silver", "players")), f"{store}/gold", "dim_player")
    cleaners = {
        "match_info": silver.clean_matches,
        "player_match": silver.clean_player_match,
        "ball_by_ball": lambda df: silver.clean_deliveries(df, teams),
    }
    _write_batch({t: cleaners[t](arrivals[t]) for t in BATCH_TABLES if t in arrivals}, f"{store}/silver", batch)
    now = [*done, batch]
    if "match_info" in arrivals:
        matches = _read_batches(spark, f"{store}/silver", "match_info", now)
        require_written(write_tables({"dim_match": gold.dim_match(matches), "dim_date": gold.dim_date(matches)}, f"{store}/gold"))
    if "ball_by_ball" in arrivals:
        new = _read_batches(spark, f"{store}/silver", "ball_by_ball", [batch])
        _write_batch({"fact_deliveries": gold.fact_deliveries(new)}, f"{store}/gold", batch)
        fact = _read_batches(spark, f"{store}/gold", "fact_deliveries", [batch])
        _write_batch({name: summed(fact) for name, summed in TOTALS.items()}, f"{store}/totals", batch)

    totals = {name: _added_up(_read_batches(spark, f"{store}/totals", name, now)) for name in TOTALS}
    dims = read_tables(spark, f"{store}/gold", ["dim_player", "dim_match"])
    require_written(write_tables(report_frames(totals, dims), f"{store}/report"))
    taken = spark.createDataFrame([(batch, sorted(arrivals))], "batch string, tables array<string>")
    taken.write.mode("append").parquet(table_path(store, "batches"))
    return stored_rows(spark, store)


def stored_rows(spark: SparkSession, store: str) -> DataFrame:
    """(layer, table, rows) of every stored table, counted from its files."""
    return union_all(
        [
            df.select(F.lit(layer).alias("layer"), F.lit(table).alias("table"), F.count(F.lit(1)).alias("rows"))
            for (layer, table), df in stored_tables(spark, store).items()
        ]
    )


def incremental_refresh_job(spark: SparkSession, raw_dir: str, season: int = 2017) -> DataFrame:
    """Store all seasons before ``season``, then take in the remaining rows as they would arrive later.

    Returns for every stored table its rows before and after the second step.
    """
    store = f"{job_dir(spark, 'incremental', raw_dir)}/{uuid.uuid4().hex}"
    raw = read_tables(spark, raw_dir, RAW_TABLES)
    early = {table: F.coalesce(F.col(column) < season, F.lit(False)) for table, column in BATCH_TABLES.items()}
    first = {table: df.where(early[table]) if table in early else df for table, df in raw.items()}
    # The rows before are counted before more arrive; there is one line for each stored table.
    before = spark.createDataFrame(
        incremental_refresh(spark, first, store).collect(), "layer string, table string, rows_before bigint"
    )
    after = incremental_refresh(spark, {table: raw[table].where(~early[table]) for table in early}, store)
    return before.join(after, ["layer", "table"])
