"""Named reports over the gold star schema.

Every report takes gold DataFrames and returns a lazy DataFrame. Conventions that hold
throughout:

* NULL group keys are dropped and sums over empty or all-NULL groups are 0.
* Leaderboards group by id (namesakes stay apart), join names, then cut; ties go to
  the lower id, venue or label.
* Facts are aggregated before they meet a dimension, so a striker or match holding a
  third of all deliveries is reduced map-side and never skews a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.functions import trim_spaces
from matchlake.operators.metrics import frequency, leaderboard, per_over, rate, total

TOP_N = 10
MIN_BALLS = 500
NO_DISMISSAL = "not applicable"  # Out_type text meaning "no wicket", compared case-insensitively


def _names(dim_player: DataFrame) -> DataFrame:
    return dim_player.select("Player_Id", "Player_Name")


# --- results and toss ---------------------------------------------------------------


def wins_per_team(dim_match: DataFrame) -> DataFrame:
    """Matches won per team (text 'NULL' is a team), most wins first."""
    return frequency(dim_match, F.col("match_winner"), "team", "wins")


def wins_per_season(dim_match: DataFrame) -> DataFrame:
    """Matches won per season and team."""
    won = dim_match.where(F.col("match_winner").isNotNull() & F.col("Season_Year").isNotNull())
    return (
        won.groupBy(F.col("Season_Year").alias("season"), F.col("match_winner").alias("team"))
        .agg(F.count(F.lit(1)).alias("wins"))
        .orderBy(F.col("season").asc(), F.col("wins").desc(), F.col("team").asc())
    )


def toss_win_correlation(dim_match: DataFrame) -> DataFrame:
    """Per season, the percentage of decided matches won by the toss winner."""
    known = dim_match.where(
        F.col("Toss_Winner").isNotNull() & F.col("match_winner").isNotNull() & F.col("Season_Year").isNotNull()
    )
    same = F.count(F.when(F.col("Toss_Winner") == F.col("match_winner"), F.lit(1)))
    return (
        known.groupBy(F.col("Season_Year").alias("season"))
        .agg(rate(same, F.count(F.lit(1)), 100.0).alias("toss_winner_won_pct"))
        .orderBy("season")
    )


# --- batting and bowling leaderboards -------------------------------------------------


def striker_totals(fact: DataFrame) -> DataFrame:
    """Runs off the bat, balls faced, fours and sixes of each striker."""
    return (
        fact.where(F.col("striker_id").isNotNull())
        .groupBy("striker_id")
        .agg(
            total("Runs_Scored").alias("runs"),
            F.count("Ball_id").alias("balls"),
            F.count(F.when(F.col("Runs_Scored") == 4, F.lit(1))).alias("fours"),
            F.count(F.when(F.col("Runs_Scored") == 6, F.lit(1))).alias("sixes"),
        )
    )


def top_run_scorers(fact: DataFrame, dim_player: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` strikers by runs off the bat."""
    return rank_run_scorers(striker_totals(fact), dim_player, n)


def rank_run_scorers(strikers: DataFrame, dim_player: DataFrame, n: int = TOP_N) -> DataFrame:
    """``top_run_scorers`` from ``striker_totals``."""
    return leaderboard(strikers, _names(dim_player), "striker_id", "Player_Id", "runs", ["Player_Name", "runs"], n)


def top_strike_rates(
    fact: DataFrame, dim_player: DataFrame, n: int = TOP_N, min_balls: int = MIN_BALLS
) -> DataFrame:
    """Top ``n`` strikers by ``100 * runs / balls`` among those with ``balls >= min_balls``."""
    return rank_strike_rates(striker_totals(fact), dim_player, n, min_balls)


def rank_strike_rates(strikers: DataFrame, dim_player: DataFrame, n: int = TOP_N, min_balls: int = MIN_BALLS) -> DataFrame:
    """``top_strike_rates`` from ``striker_totals``."""
    per = strikers.where(F.col("balls") >= min_balls).withColumn("strike_rate", rate(F.col("runs"), F.col("balls"), 100.0))
    return leaderboard(
        per,
        _names(dim_player),
        "striker_id",
        "Player_Id",
        "strike_rate",
        ["Player_Name", "strike_rate", "runs", "balls"],
        n,
    )


def boundary_counts(fact: DataFrame, dim_player: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` strikers by deliveries hit for exactly four or six."""
    return rank_boundaries(striker_totals(fact), dim_player, n)


def rank_boundaries(strikers: DataFrame, dim_player: DataFrame, n: int = TOP_N) -> DataFrame:
    """``boundary_counts`` from ``striker_totals``."""
    per = strikers.withColumn("boundaries", F.col("fours") + F.col("sixes"))
    return leaderboard(
        per, _names(dim_player), "striker_id", "Player_Id", "boundaries", ["Player_Name", "fours", "sixes", "boundaries"], n
    )


def bowler_totals(fact: DataFrame) -> DataFrame:
    """Balls bowled, runs conceded and wickets of each bowler."""
    return (
        fact.where(F.col("bowler_id").isNotNull())
        .groupBy("bowler_id")
        .agg(
            F.count("Ball_id").alias("balls"), total(_conceded()).alias("conceded"), total("Bowler_Wicket").alias("wickets")
        )
    )


def _conceded() -> Column:
    """Runs charged to the bowler per delivery; a NULL term makes the delivery add nothing."""
    return F.col("Runs_Scored") + F.col("Wides") + F.col("Noballs")


def top_wicket_takers(fact: DataFrame, dim_player: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` bowlers by wickets credited to the bowler (run outs do not count)."""
    return rank_wicket_takers(bowler_totals(fact), dim_player, n)


def rank_wicket_takers(bowlers: DataFrame, dim_player: DataFrame, n: int = TOP_N) -> DataFrame:
    """``top_wicket_takers`` from ``bowler_totals``."""
    return leaderboard(bowlers, _names(dim_player), "bowler_id", "Player_Id", "wickets", ["Player_Name", "wickets"], n)


def best_economy_rates(
    fact: DataFrame, dim_player: DataFrame, n: int = TOP_N, min_balls: int = MIN_BALLS
) -> DataFrame:
    """Lowest ``n`` economy rates among bowlers with ``balls >= min_balls``."""
    return rank_economy_rates(bowler_totals(fact), dim_player, n, min_balls)


def rank_economy_rates(bowlers: DataFrame, dim_player: DataFrame, n: int = TOP_N, min_balls: int = MIN_BALLS) -> DataFrame:
    """``best_economy_rates`` from ``bowler_totals``."""
    per = bowlers.where(F.col("balls") >= min_balls).withColumn("economy", per_over(F.col("conceded"), F.col("balls")))
    return leaderboard(
        per,
        _names(dim_player),
        "bowler_id",
        "Player_Id",
        "economy",
        ["Player_Name", "economy", "conceded", "balls"],
        n,
        ascending=True,
    )


# --- dismissals and runs -------------------------------------------------------------


def dismissal_type_mix(fact: DataFrame) -> DataFrame:
    """Deliveries per dismissal type, without 'not applicable' in any case."""
    out = F.col("Out_type")
    dismissed = fact.where(out.isNotNull() & (F.lower(out) != F.lit(NO_DISMISSAL)))
    return frequency(dismissed, out, "dismissal_type", "count")


def dismissal_share(fact: DataFrame) -> DataFrame:
    """``dismissal_type_mix`` with each type's percentage of all dismissals.

    The total is a scalar subquery over the same few aggregated rows, so no cross join
    and no single-partition window is needed.
    """
    return share_of_dismissals(dismissal_type_mix(fact))


def share_of_dismissals(mix: DataFrame) -> DataFrame:
    """``dismissal_share`` from ``dismissal_type_mix``."""
    grand = mix.agg(F.sum("count")).scalar()
    return mix.withColumn("pct", rate(F.col("count"), grand, 100.0)).orderBy(
        F.col("count").desc(), F.col("dismissal_type").asc()
    )


def season_totals(fact: DataFrame) -> DataFrame:
    """Runs off the bat of each season, in all overs and in the first six; NULL if no run value is known."""
    return (
        fact.where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(
            F.sum("Runs_Scored").alias("runs"),
            F.sum(F.when(F.col("Over_id") <= 6, F.col("Runs_Scored"))).alias("powerplay_runs"),
        )
    )


def runs_per_season(fact: DataFrame) -> DataFrame:
    """Runs off the bat per delivery season, ascending."""
    return season_runs(season_totals(fact))


def season_runs(seasons: DataFrame) -> DataFrame:
    """``runs_per_season`` from ``season_totals``."""
    return seasons.select("season", F.coalesce("runs", F.lit(0)).cast("bigint").alias("total_runs")).orderBy("season")


def match_totals(fact: DataFrame) -> DataFrame:
    """Runs off the bat of each match."""
    return fact.groupBy("match_id").agg(F.sum("Runs_Scored").alias("runs"))


def top_scoring_venues(fact: DataFrame, dim_match: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` venues by runs off the bat.

    Deliveries are summed per match first, so the venue join sees one row per match.
    """
    return rank_venues(match_totals(fact), dim_match, n)


def rank_venues(matches: DataFrame, dim_match: DataFrame, n: int = TOP_N) -> DataFrame:
    """``top_scoring_venues`` from ``match_totals``."""
    venues = dim_match.where(F.col("Venue_Name").isNotNull()).select("match_id", F.col("Venue_Name").alias("venue"))
    return (
        matches.join(venues, "match_id", "inner")
        .groupBy("venue")
        .agg(total("runs").alias("total_runs"))
        .orderBy(F.col("total_runs").desc(), F.col("venue").asc())
        .limit(n)
    )


def powerplay_run_share(fact: DataFrame) -> DataFrame:
    """Per season, the percentage of runs off the bat scored in overs 1-6 (no lower bound)."""
    return powerplay_share(season_totals(fact))


def powerplay_share(seasons: DataFrame) -> DataFrame:
    """``powerplay_run_share`` from ``season_totals``."""
    early = F.coalesce("powerplay_runs", F.lit(0))
    return seasons.select("season", rate(early, F.col("runs"), 100.0).alias("powerplay_pct")).orderBy("season")


# --- standings and results between teams ---------------------------------------------


def team_season_standings(dim_match: DataFrame) -> DataFrame:
    """Per season and team: played, won, lost and other outcomes.

    Each match is unpivoted into one entry per side with a single explode, so the table
    is scanned once.
    """
    sides = F.explode(
        F.array(
            F.struct(F.col("Team1").alias("team"), F.col("Team2").alias("opp")),
            F.struct(F.col("Team2").alias("team"), F.col("Team1").alias("opp")),
        )
    ).alias("s")
    entries = dim_match.select(F.col("Season_Year").alias("season"), "match_winner", sides).select(
        "season", "match_winner", "s.team", "s.opp"
    )
    won = F.count(F.when(F.col("match_winner") == F.col("team"), F.lit(1)))
    lost = F.count(F.when(F.col("match_winner") == F.col("opp"), F.lit(1)))
    return (
        entries.where(F.col("team").isNotNull())
        .groupBy("season", "team")
        .agg(F.count(F.lit(1)).alias("played"), won.alias("won"), lost.alias("lost"))
        .withColumn("other", F.col("played") - F.col("won") - F.col("lost"))
    )


def head_to_head_record(dim_match: DataFrame) -> DataFrame:
    """Results between each unordered pair of teams, the smaller text first."""
    m = dim_match.where(
        F.col("Team1").isNotNull() & F.col("Team2").isNotNull() & (F.col("Team1") != F.col("Team2"))
    ).select(
        F.least("Team1", "Team2").alias("team_a"),
        F.greatest("Team1", "Team2").alias("team_b"),
        "match_winner",
    )
    return (
        m.groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count(F.when(F.col("match_winner") == F.col("team_a"), F.lit(1))).alias("team_a_wins"),
            F.count(F.when(F.col("match_winner") == F.col("team_b"), F.lit(1))).alias("team_b_wins"),
        )
        .withColumn("other", F.col("matches") - F.col("team_a_wins") - F.col("team_b_wins"))
    )


def toss_decision_outcome(dim_match: DataFrame) -> DataFrame:
    """Per season and toss decision: how often the toss winner won the match."""
    m = dim_match.where(
        F.col("Toss_Winner").isNotNull() & F.col("match_winner").isNotNull() & F.col("Toss_Name").isNotNull()
    )
    won = F.count(F.when(F.col("Toss_Winner") == F.col("match_winner"), F.lit(1)))
    return (
        m.groupBy(F.col("Season_Year").alias("season"), F.col("Toss_Name").alias("decision"))
        .agg(F.count(F.lit(1)).alias("matches"), won.alias("toss_winner_won"))
        .withColumn("won_pct", rate(F.col("toss_winner_won"), F.col("matches"), 100.0))
    )


def man_of_match_awards(dim_match: DataFrame) -> DataFrame:
    """Player-of-the-match awards per named player (by text, so namesakes merge)."""
    return frequency(dim_match, F.col("ManOfMach"), "player_name", "awards")


# --- per-season batting and bowling ------------------------------------------------------


def batting_season_summary(fact: DataFrame) -> DataFrame:
    """Per season and striker: runs, balls, fours, sixes, dismissals and strike rate.

    A delivery counts for its striker (as batting) and for its dismissed player (as a
    dismissal, whoever was on strike). One explode emits both roles, so the fact is
    scanned once and aggregated once.
    """
    roles = F.explode(
        F.array(
            F.struct(F.lit(True).alias("bat"), F.col("striker_id").alias("player_id")),
            F.struct(F.lit(False).alias("bat"), F.col("player_out_id").alias("player_id")),
        )
    ).alias("r")
    rows = (
        fact.where(F.col("season").isNotNull())
        .select("season", "Runs_Scored", "Ball_id", roles)
        .select("season", "Runs_Scored", "Ball_id", "r.bat", "r.player_id")
        .where(F.col("player_id").isNotNull() & (F.col("player_id") != -1))
    )
    bat = F.col("bat")
    agg = rows.groupBy("season", "player_id").agg(
        F.count(F.when(bat, F.lit(1))).alias("_bat_rows"),
        total(F.when(bat, F.col("Runs_Scored"))).alias("runs"),
        F.count(F.when(bat, F.col("Ball_id"))).alias("balls"),
        F.count(F.when(bat & (F.col("Runs_Scored") == 4), F.lit(1))).alias("fours"),
        F.count(F.when(bat & (F.col("Runs_Scored") == 6), F.lit(1))).alias("sixes"),
        F.count(F.when(~bat, F.lit(1))).alias("dismissals"),
    )
    return agg.where(F.col("_bat_rows") > 0).select(
        "season",
        "player_id",
        "runs",
        "balls",
        "fours",
        "sixes",
        "dismissals",
        rate(F.col("runs"), F.col("balls"), 100.0).alias("strike_rate"),
    )


def bowling_season_summary(fact: DataFrame) -> DataFrame:
    """Per season and bowler: balls, runs conceded, wickets and economy."""
    return (
        fact.where(F.col("season").isNotNull() & F.col("bowler_id").isNotNull() & (F.col("bowler_id") != -1))
        .groupBy("season", F.col("bowler_id").alias("player_id"))
        .agg(
            F.count("Ball_id").alias("balls"),
            total(_conceded()).alias("conceded"),
            total("Bowler_Wicket").alias("wickets"),
        )
        .withColumn("economy", per_over(F.col("conceded"), F.col("balls")))
    )


def innings_totals(fact: DataFrame) -> DataFrame:
    """Per match innings: deliveries, total runs with extras, extras and wickets."""
    runs = F.coalesce(F.col("Runs_Scored"), F.lit(0)) + F.coalesce(F.col("Extra_runs"), F.lit(0))
    return fact.groupBy("match_id", F.col("Innings_No").alias("innings")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        total(runs).alias("total_runs"),
        total("Extra_runs").alias("extras"),
        F.count(F.when(F.col("player_out_id").isNotNull() & (F.col("player_out_id") != -1), F.lit(1))).alias(
            "wickets"
        ),
    )


# Overs of each phase of a twenty-over innings.
PHASES = (("powerplay", 1, 6), ("middle", 7, 15), ("death", 16, 20))


def phase_run_rates(fact: DataFrame) -> DataFrame:
    """Per season: runs and run rate in the powerplay, middle and death overs."""
    over = F.col("Over_id")
    phase = None
    for name, lo, hi in PHASES:
        cond = (over >= lo) & (over <= hi)
        phase = F.when(cond, F.lit(name)) if phase is None else phase.when(cond, F.lit(name))
    return (
        fact.select("season", "Runs_Scored", "Ball_id", phase.alias("phase"))
        .where(F.col("phase").isNotNull() & F.col("season").isNotNull())
        .groupBy("season", "phase")
        .agg(total("Runs_Scored").alias("runs"), F.count("Ball_id").alias("balls"))
        .withColumn("run_rate", per_over(F.col("runs"), F.col("balls")))
    )


def batting_partnerships(fact: DataFrame) -> DataFrame:
    """Runs and deliveries per unordered pair of batters together in an innings."""
    s, ns = F.col("striker_id"), F.col("non_striker_id")
    ok = s.isNotNull() & ns.isNotNull() & (s != -1) & (ns != -1) & (s != ns)
    runs = F.coalesce(F.col("Runs_Scored"), F.lit(0)) + F.coalesce(F.col("Extra_runs"), F.lit(0))
    return (
        fact.where(ok)
        .groupBy(
            "match_id",
            F.col("Innings_No").alias("innings"),
            F.least(s, ns).alias("player_a"),
            F.greatest(s, ns).alias("player_b"),
        )
        .agg(total(runs).alias("runs"), F.count(F.lit(1)).alias("deliveries"))
    )


def batting_hand_strike_rates(fact: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Runs, balls and strike rate per batting hand (NULL hand is its own group).

    Deliveries are reduced per striker before the player join.
    """
    per = fact.where(F.col("striker_id").isNotNull()).groupBy("striker_id").agg(F.sum("Runs_Scored").alias("runs"), F.count("Ball_id").alias("balls"))
    hands = dim_player.select("Player_Id", F.col("Batting_hand").alias("batting_hand"))
    return (
        per.join(hands, per["striker_id"] == hands["Player_Id"], "inner")
        .groupBy("batting_hand")
        .agg(total("runs").alias("runs"), total("balls").alias("balls"))
        .withColumn("strike_rate", rate(F.col("runs"), F.col("balls"), 100.0))
    )


def wickets_by_bowling_skill(fact: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Balls, runs conceded, wickets and economy per bowling style of the bowler."""
    per = fact.where(F.col("bowler_id").isNotNull()).groupBy("bowler_id").agg(
        F.count("Ball_id").alias("balls"),
        F.sum(_conceded()).alias("conceded"),
        F.sum("Bowler_Wicket").alias("wickets"),
    )
    skills = dim_player.select("Player_Id", F.col("Bowling_skill").alias("bowling_skill"))
    return (
        per.join(skills, per["bowler_id"] == skills["Player_Id"], "inner")
        .groupBy("bowling_skill")
        .agg(total("balls").alias("balls"), total("conceded").alias("conceded"), total("wickets").alias("wickets"))
        .withColumn("economy", per_over(F.col("conceded"), F.col("balls")))
    )


# --- players in matches --------------------------------------------------------------------

CAPTAIN_ROLES = ("Captain", "CaptainKeeper")  # Role_Desc values that mark a captain


def player_appearances(clean_pm: DataFrame) -> DataFrame:
    """Per player: distinct matches, seasons, captaincies and player-of-the-match awards."""
    captain = F.col("Role_Desc").isin(*CAPTAIN_ROLES)
    return clean_pm.groupBy(F.col("Player_Id").alias("player_id")).agg(
        F.count_distinct("Match_Id").alias("matches"),
        F.count_distinct("Season_year").alias("seasons"),
        F.count_distinct(F.when(captain, F.col("Match_Id"))).alias("captaincies"),
        F.count_distinct(F.when(F.col("is_manofThematch") == 1, F.col("Match_Id"))).alias("awards"),
    )


def captain_win_rate(clean_pm: DataFrame) -> DataFrame:
    """Per captain: matches captained, decided, won and win percentage of decided ones."""
    caps = clean_pm.where(F.col("Role_Desc").isin(*CAPTAIN_ROLES))
    won_flag = F.col("IsPlayers_Team_won")
    return (
        caps.groupBy(F.col("Player_Id").alias("player_id"))
        .agg(
            F.count_distinct("Match_Id").alias("captained"),
            F.count_distinct(F.when(won_flag.isNotNull(), F.col("Match_Id"))).alias("decided"),
            F.count_distinct(F.when(won_flag == 1, F.col("Match_Id"))).alias("won"),
        )
        .withColumn("win_pct", rate(F.col("won"), F.col("decided"), 100.0))
    )


# --- data checks on raw tables -------------------------------------------------------------


def duplicate_delivery_report(deliveries: DataFrame) -> DataFrame:
    """Delivery keys held by two or more rows, with copies and whether all copies agree.

    Copies agree if two differently seeded 64-bit hashes of the whole row, in which the places of
    NULLs count, are the same for all of them. One scan and one narrow shuffle are enough.
    """
    nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in deliveries.columns])
    hashes = {f"_hash{seed}": F.xxhash64(F.lit(seed), nulls, *deliveries.columns) for seed in (1, 2)}
    agree = [F.min(h) == F.max(h) for h in hashes]
    return (
        deliveries.withColumns(hashes)
        .groupBy(
            F.col("MatcH_id").alias("match_id"),
            F.col("Innings_No").alias("innings"),
            F.col("Over_id").alias("over_id"),
            F.col("Ball_id").alias("ball_id"),
        )
        .agg(F.count(F.lit(1)).alias("copies"), (agree[0] & agree[1]).alias("identical"))
        .where(F.col("copies") >= 2)
    )


def orphan_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches with deliveries but no match_info row: deliveries and distinct seasons."""
    per = deliveries.groupBy(F.col("MatcH_id").alias("match_id")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("Season").alias("seasons")
    )
    return per.join(matches.select("match_id"), "match_id", "left_anti")


def season_mismatch_report(deliveries: DataFrame, dim_match: DataFrame) -> DataFrame:
    """Deliveries whose Season differs from their match's Season_Year, per match and season."""
    per = (
        deliveries.where(F.col("Season").isNotNull())
        .groupBy(F.col("MatcH_id").alias("match_id"), F.col("Season").alias("delivery_season"))
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )
    seasons = dim_match.select("match_id", F.col("Season_Year").alias("match_season"))
    return (
        per.join(seasons, "match_id", "inner")
        .where(F.col("delivery_season") != F.col("match_season"))
        .select("match_id", "match_season", "delivery_season", "deliveries")
    )


def match_corrections_report(matches: DataFrame) -> DataFrame:
    """Matches that arrived in more than one version, and what changed from first to last."""
    version = F.struct("Match_SK", trim_spaces("match_winner").alias("w"), trim_spaces("Win_Margin").alias("m"))
    agg = matches.groupBy("match_id").agg(
        F.count_distinct("Match_SK").alias("versions"), F.min(version).alias("_f"), F.max(version).alias("_l")
    )
    return agg.where(F.col("versions") >= 2).select(
        "match_id",
        "versions",
        F.col("_f.Match_SK").alias("first_sk"),
        F.col("_l.Match_SK").alias("last_sk"),
        (~F.col("_f.w").eqNullSafe(F.col("_l.w"))).alias("winner_changed"),
        (~F.col("_f.m").eqNullSafe(F.col("_l.m"))).alias("margin_changed"),
    )


# --- further player reports -------------------------------------------------------------------

SEASON_TOP_N = 5
# Out_type values (lower-cased) credited to a fielder, by kind of dismissal.
FIELDING_KINDS = (("catches", ("caught", "caught and bowled")), ("run_outs", ("run out",)), ("stumpings", ("stumped",)))


def season_top_run_scorers(fact: DataFrame, dim_player: DataFrame, n: int = SEASON_TOP_N) -> DataFrame:
    """The ``n`` leading run scorers of each season, ranked 1..n (ties to the lower id).

    Runs are summed per (season, striker) first. The per-season ranking filters on
    ``row_number() <= n``, which Spark plans as a partial window group limit before the
    shuffle, so a season receives at most ``n`` rows per upstream task.
    """
    per = (
        fact.where(F.col("season").isNotNull() & F.col("striker_id").isNotNull())
        .groupBy("season", "striker_id")
        .agg(total("Runs_Scored").alias("runs"))
        .join(_names(dim_player), F.col("striker_id") == F.col("Player_Id"), "inner")
    )
    ranked = per.withColumn(
        "rank", F.row_number().over(Window.partitionBy("season").orderBy(F.col("runs").desc(), F.col("striker_id")))
    )
    return ranked.where(F.col("rank") <= n).select(
        "season", F.col("rank").cast("int").alias("rank"), F.col("striker_id").alias("player_id"), "Player_Name", "runs"
    )


def bowler_phase_economy(fact: DataFrame) -> DataFrame:
    """Per bowler and innings phase: balls, runs conceded and economy."""
    over = F.col("Over_id")
    phase = None
    for name, lo, hi in PHASES:
        cond = (over >= lo) & (over <= hi)
        phase = F.when(cond, F.lit(name)) if phase is None else phase.when(cond, F.lit(name))
    return (
        fact.where(F.col("bowler_id").isNotNull() & (F.col("bowler_id") != -1))
        .select(F.col("bowler_id").alias("player_id"), phase.alias("phase"), "Ball_id", "Runs_Scored", "Wides", "Noballs")
        .where(F.col("phase").isNotNull())
        .groupBy("player_id", "phase")
        .agg(F.count("Ball_id").alias("balls"), total(_conceded()).alias("conceded"))
        .withColumn("economy", per_over(F.col("conceded"), F.col("balls")))
    )


def fielding_dismissals(clean_delivery_rows: DataFrame) -> DataFrame:
    """Per fielder (the Fielders key, -1 already NULL): catches, run outs and stumpings."""
    kind = F.lower(F.col("Out_type"))
    return (
        clean_delivery_rows.where(F.col("Fielders").isNotNull())
        .groupBy(F.col("Fielders").alias("player_id"))
        .agg(*[F.count(F.when(kind.isin(*texts), F.lit(1))).alias(name) for name, texts in FIELDING_KINDS])
        .withColumn("dismissals", F.col("catches") + F.col("run_outs") + F.col("stumpings"))
        .where(F.col("dismissals") > 0)
    )


def _bare(name: str) -> Column:
    """A team name without the white space that some sources leave around it."""
    return F.regexp_replace(name, r"^\s+|\s+$", "")


def chase_success_by_venue(fact: DataFrame, dim_match: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Per venue and season: decided matches with a known chasing side, and how often the
    side batting second won.

    The chasing side of a match is the batting team of its second innings (the lowest
    resolved team id among those deliveries). Deliveries are reduced to one row per match
    before any join. A match counts when its venue is known, its winner is one of its two
    teams, and its chasing side's name is one of them too.
    """
    chasers = (
        fact.where((F.col("Innings_No") == 2) & F.col("batting_team_id").isNotNull())
        .groupBy("match_id")
        .agg(F.min("batting_team_id").alias("team_id"))
        .join(dim_team.select(F.col("Team_Id").alias("team_id"), _bare("Team_Name").alias("chaser")), "team_id")
    )
    decided = dim_match.where(
        F.col("Venue_Name").isNotNull()
        & ((F.col("match_winner") == F.col("Team1")) | (F.col("match_winner") == F.col("Team2")))
    ).select("match_id", F.col("Venue_Name").alias("venue"), F.col("Season_Year").alias("season"), *[_bare(c).alias(c) for c in ("Team1", "Team2", "match_winner")])
    known = decided.join(chasers, "match_id").where((F.col("chaser") == F.col("Team1")) | (F.col("chaser") == F.col("Team2")))
    return (
        known.groupBy("venue", "season")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count(F.when(F.col("chaser") == F.col("match_winner"), F.lit(1))).alias("chases_won"),
        )
        .withColumn("chase_win_pct", rate(F.col("chases_won"), F.col("matches"), 100.0))
    )


def partnership_by_wicket(fact: DataFrame) -> DataFrame:
    """Per innings, each partnership numbered by the wicket that ended it (1 = until the
    first wicket fell): runs with extras, deliveries, and whether a wicket ended it.

    A delivery belongs to partnership 1 + (wickets that fell strictly before its over and
    ball). Repeated deliveries of a ball are first reduced to one row, so that a wicket in
    them falls once. The window is per innings, which the laws of the game keep small.
    """
    pos = F.col("Over_id").cast("bigint") * 1000 + F.col("Ball_id")
    wicket = F.when(F.col("player_out_id").isNotNull() & (F.col("player_out_id") != -1), F.lit(1)).otherwise(F.lit(0))
    w = Window.partitionBy("match_id", "Innings_No").orderBy(pos).rangeBetween(Window.unboundedPreceding, -1)
    runs = F.coalesce(F.col("Runs_Scored"), F.lit(0)) + F.coalesce(F.col("Extra_runs"), F.lit(0))
    balls = (
        fact.where(F.col("Over_id").isNotNull() & F.col("Ball_id").isNotNull())
        .groupBy("match_id", "Innings_No", "Over_id", "Ball_id")
        .agg(F.sum(runs).alias("runs"), F.count(F.lit(1)).alias("deliveries"), F.max(wicket).alias("out"))
    )
    numbered = balls.select(
        "match_id",
        F.col("Innings_No").alias("innings"),
        (F.coalesce(F.sum("out").over(w), F.lit(0)) + 1).cast("int").alias("wicket"),
        "runs",
        "deliveries",
        "out",
    )
    return numbered.groupBy("match_id", "innings", "wicket").agg(
        total("runs").alias("runs"),
        F.sum("deliveries").alias("deliveries"),
        (F.max("out") == 1).alias("ended_by_wicket"),
    )


def runs_by_level(fact: DataFrame, dim_match: DataFrame) -> DataFrame:
    """Deliveries and runs by season, venue and batting team with all subtotals and the grand total.

    ``level`` names the columns that a row is grouped by, so a venue that is NULL is told from a subtotal.
    Deliveries are summed per match, season and team before they meet the venues.
    """
    sums = fact.groupBy("match_id", "season", F.col("batting_team_id").alias("team_id")).agg(
        F.count(F.lit(1)).alias("deliveries"), total("Runs_Scored").alias("runs")
    )
    venues = dim_match.select("match_id", F.col("Venue_Name").alias("venue"))
    names = F.concat_ws("+", *[F.when(F.grouping(c) == 0, n) for c, n in (("season", "season"), ("venue", "venue"), ("team_id", "team"))])
    return (
        sums.join(venues, "match_id", "left")
        .cube("season", "venue", "team_id")
        .agg(names.alias("level"), F.sum("deliveries").alias("deliveries"), F.sum("runs").alias("runs"))
        .select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), "season", "venue", "team_id", "deliveries", "runs")
    )
