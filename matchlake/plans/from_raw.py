"""Every named report and check, computed straight from a folder of raw tables.

Each function takes ``(spark, raw_dir)``, where ``raw_dir`` holds the five raw tables as
``<name>.parquet``, and returns a lazy DataFrame. The silver and gold layers are built
as plans on the fly (nothing is written), so Catalyst prunes every column and table a
report does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.plans import gold, reports, silver
from matchlake.sources.tables import read_table


def _raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return read_table(spark, raw_dir, name)


def clean_teams(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Teams trimmed, one row per team id (lowest surrogate key)."""
    return silver.clean_teams(_raw(spark, raw_dir, "teams"))


def clean_players(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Players trimmed with parsed birth dates; no rows dropped or merged."""
    return silver.clean_players(_raw(spark, raw_dir, "players"))


def clean_matches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Match rows trimmed, dated and with an integer win margin; no rows dropped."""
    return silver.clean_matches(_raw(spark, raw_dir, "match_info"))


def clean_player_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Player-in-match rows without the placeholder and unknown players."""
    return silver.clean_player_match(_raw(spark, raw_dir, "player_match"))


def clean_deliveries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deliveries trimmed, with team ids resolved, dates parsed and -1 keys as NULL."""
    return silver.clean_deliveries(_raw(spark, raw_dir, "ball_by_ball"), clean_teams(spark, raw_dir))


def team_name_resolution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How each raw team text of the delivery team columns resolves to a team id."""
    return silver.team_name_resolution(_raw(spark, raw_dir, "ball_by_ball"), clean_teams(spark, raw_dir))


def dim_team(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Team dimension."""
    return gold.dim_team(clean_teams(spark, raw_dir))


def dim_player(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Player dimension."""
    return gold.dim_player(clean_players(spark, raw_dir))


def dim_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Match dimension."""
    return gold.dim_match(clean_matches(spark, raw_dir))


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar dimension of match dates."""
    return gold.dim_date(clean_matches(spark, raw_dir))


def fact_deliveries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery fact."""
    return gold.fact_deliveries(clean_deliveries(spark, raw_dir))


def star(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The five gold tables as lazy plans over the raw folder."""
    return {
        "dim_team": dim_team(spark, raw_dir),
        "dim_player": dim_player(spark, raw_dir),
        "dim_match": dim_match(spark, raw_dir),
        "dim_date": dim_date(spark, raw_dir),
        "fact_deliveries": fact_deliveries(spark, raw_dir),
    }


def star_integrity_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL and dangling references per fact key role."""
    return gold.star_integrity(star(spark, raw_dir))


# --- the thirteen reports ----------------------------------------------------------------


def wins_per_team(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Match wins per team, most first."""
    return reports.wins_per_team(dim_match(spark, raw_dir))


def wins_per_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Match wins per season and team."""
    return reports.wins_per_season(dim_match(spark, raw_dir))


def toss_win_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per season, percentage of matches won by the toss winner."""
    return reports.toss_win_correlation(dim_match(spark, raw_dir))


def top_run_scorers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten batters with the most runs."""
    return reports.top_run_scorers(fact_deliveries(spark, raw_dir), dim_player(spark, raw_dir))


def top_strike_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten best strike rates among batters with at least 500 balls."""
    return reports.top_strike_rates(fact_deliveries(spark, raw_dir), dim_player(spark, raw_dir))


def boundary_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten batters with the most fours and sixes."""
    return reports.boundary_counts(fact_deliveries(spark, raw_dir), dim_player(spark, raw_dir))


def top_wicket_takers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten bowlers with the most wickets."""
    return reports.top_wicket_takers(fact_deliveries(spark, raw_dir), dim_player(spark, raw_dir))


def best_economy_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten lowest economy rates among bowlers with at least 500 balls."""
    return reports.best_economy_rates(fact_deliveries(spark, raw_dir), dim_player(spark, raw_dir))


def dismissal_type_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deliveries per dismissal type."""
    return reports.dismissal_type_mix(fact_deliveries(spark, raw_dir))


def runs_per_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs off the bat per season."""
    return reports.runs_per_season(fact_deliveries(spark, raw_dir))


def top_scoring_venues(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten venues with the most runs off the bat."""
    return reports.top_scoring_venues(fact_deliveries(spark, raw_dir), dim_match(spark, raw_dir))


def powerplay_run_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per season, share of runs scored in the first six overs."""
    return reports.powerplay_run_share(fact_deliveries(spark, raw_dir))


def dismissal_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each dismissal type's percentage of all dismissals."""
    return reports.dismissal_share(fact_deliveries(spark, raw_dir))


# --- further reports -------------------------------------------------------------------------


def team_season_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Played, won, lost and other per season and team."""
    return reports.team_season_standings(dim_match(spark, raw_dir))


def head_to_head_record(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Results between each pair of teams."""
    return reports.head_to_head_record(dim_match(spark, raw_dir))


def toss_decision_outcome(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Toss-winner success per season and toss decision."""
    return reports.toss_decision_outcome(dim_match(spark, raw_dir))


def man_of_match_awards(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Player-of-the-match awards per named player."""
    return reports.man_of_match_awards(dim_match(spark, raw_dir))


def batting_season_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per season and batter: runs, balls, boundaries, dismissals, strike rate."""
    return reports.batting_season_summary(fact_deliveries(spark, raw_dir))


def bowling_season_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per season and bowler: balls, conceded, wickets, economy."""
    return reports.bowling_season_summary(fact_deliveries(spark, raw_dir))


def innings_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per match innings: deliveries, runs, extras, wickets."""
    return reports.innings_totals(fact_deliveries(spark, raw_dir))


def phase_run_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per season: runs and run rate by innings phase."""
    return reports.phase_run_rates(fact_deliveries(spark, raw_dir))


def batting_partnerships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs and deliveries per batting pair in an innings."""
    return reports.batting_partnerships(fact_deliveries(spark, raw_dir))


def batting_hand_strike_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Strike rate per batting hand."""
    return reports.batting_hand_strike_rates(fact_deliveries(spark, raw_dir), dim_player(spark, raw_dir))


def wickets_by_bowling_skill(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Balls, conceded, wickets and economy per bowling style."""
    return reports.wickets_by_bowling_skill(fact_deliveries(spark, raw_dir), dim_player(spark, raw_dir))


def player_appearances(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Matches, seasons, captaincies and awards per player."""
    return reports.player_appearances(clean_player_match(spark, raw_dir))


def captain_win_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Win rate of each captain among decided matches."""
    return reports.captain_win_rate(clean_player_match(spark, raw_dir))


def duplicate_delivery_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery keys held by more than one row."""
    return reports.duplicate_delivery_report(_raw(spark, raw_dir, "ball_by_ball"))


def orphan_deliveries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Matches with deliveries but no match row."""
    return reports.orphan_deliveries(_raw(spark, raw_dir, "ball_by_ball"), _raw(spark, raw_dir, "match_info"))


def season_mismatch_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deliveries whose season disagrees with their match's season."""
    return reports.season_mismatch_report(_raw(spark, raw_dir, "ball_by_ball"), dim_match(spark, raw_dir))


def match_corrections_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Matches that arrived in several versions, and what changed."""
    return reports.match_corrections_report(_raw(spark, raw_dir, "match_info"))


def season_top_run_scorers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The five leading run scorers of each season."""
    return reports.season_top_run_scorers(fact_deliveries(spark, raw_dir), dim_player(spark, raw_dir))


def bowler_phase_economy(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Economy per bowler and innings phase."""
    return reports.bowler_phase_economy(fact_deliveries(spark, raw_dir))


def fielding_dismissals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catches, run outs and stumpings per fielder."""
    return reports.fielding_dismissals(clean_deliveries(spark, raw_dir))


def chase_success_by_venue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How often the side batting second won, per venue and season."""
    return reports.chase_success_by_venue(
        fact_deliveries(spark, raw_dir), dim_match(spark, raw_dir), dim_team(spark, raw_dir)
    )


def partnership_by_wicket(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Partnerships per innings, numbered by the wicket that ended them."""
    return reports.partnership_by_wicket(fact_deliveries(spark, raw_dir))


def runs_by_level(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs by season, venue and batting team with every subtotal."""
    return reports.runs_by_level(fact_deliveries(spark, raw_dir), dim_match(spark, raw_dir))
