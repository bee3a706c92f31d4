"""Reference SQL for the named reports, written for DuckDB over the raw tables.

Each constant is a complete query over views named ``teams``, ``players``, ``match_info``,
``player_match`` and ``ball_by_ball``. The test suite runs them on DuckDB and compares the
results with the Spark plans, so every report has an independent second implementation.
Casts pin DuckDB's wider integer and decimal results to the Spark types.
"""

from __future__ import annotations

from matchlake.plans.schema import CONTRACTS as _C

# Shared building blocks -----------------------------------------------------------------

_TRIM = "trim({c}, ' ')"
_INT_TEXT = (
    "CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END"
)
_DATE = (
    "CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime(trim({c}, ' '), '%m/%d/%Y') AS DATE) END"
)


def _t(c: str) -> str:
    return _TRIM.format(c=c)


def _int(c: str) -> str:
    return _INT_TEXT.format(c=c)


def _date(c: str) -> str:
    return _DATE.format(c=c)


CLEAN_TEAMS_CTE = f"""clean_teams AS (
  SELECT Team_SK, Team_Id, Team_Name FROM (
    SELECT Team_SK, Team_Id, {_t('Team_Name')} AS Team_Name,
           row_number() OVER (PARTITION BY Team_Id ORDER BY Team_SK, {_t('Team_Name')}) AS rn
    FROM teams) WHERE rn = 1)"""

TEAM_LOOKUP_CTE = f"""{CLEAN_TEAMS_CTE},
team_lookup AS (
  SELECT Team_Name AS name, CAST(min(Team_Id) AS INTEGER) AS id FROM clean_teams
  WHERE Team_Name IS NOT NULL AND Team_Id IS NOT NULL GROUP BY Team_Name)"""

CLEAN_PLAYERS_SELECT = f"""SELECT PLAYER_SK, Player_Id, {_t('Player_Name')} AS Player_Name, {_date('DOB')} AS DOB,
  {_t('Batting_hand')} AS Batting_hand, {_t('Bowling_skill')} AS Bowling_skill, {_t('Country_Name')} AS Country_Name
FROM players"""

DIM_PLAYER_CTE = f"""clean_players AS ({CLEAN_PLAYERS_SELECT}),
dim_player AS (
  SELECT Player_Id, Player_Name, DOB, Batting_hand, Bowling_skill, Country_Name FROM (
    SELECT *, row_number() OVER (PARTITION BY Player_Id ORDER BY PLAYER_SK, Player_Name, DOB,
                                 Batting_hand, Bowling_skill, Country_Name) AS rn
    FROM clean_players) WHERE rn = 1)"""

CLEAN_MATCHES_SELECT = f"""SELECT Match_SK, match_id, {_t('Team1')} AS Team1, {_t('Team2')} AS Team2,
  {_date('match_date')} AS match_date, Season_Year, {_t('Venue_Name')} AS Venue_Name, {_t('City_Name')} AS City_Name,
  {_t('Country_Name')} AS Country_Name, {_t('Toss_Winner')} AS Toss_Winner, {_t('match_winner')} AS match_winner,
  {_t('Toss_Name')} AS Toss_Name, {_t('Win_Type')} AS Win_Type, {_t('Outcome_Type')} AS Outcome_Type,
  {_t('ManOfMach')} AS ManOfMach, {_int('Win_Margin')} AS Win_Margin, Country_id
FROM match_info"""

DIM_MATCH_CTE = f"""clean_matches AS ({CLEAN_MATCHES_SELECT}),
dim_match AS (
  SELECT match_id, Team1, Team2, match_date, Season_Year, Venue_Name, City_Name, Toss_Winner, match_winner,
         Toss_Name, Win_Type, Win_Margin, Outcome_Type, ManOfMach FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY Match_SK) AS rn FROM clean_matches) WHERE rn = 1)"""

_NONE_KEYS = (
    "Player_Out Fielders Striker_match_SK NonStriker_match_SK Fielder_match_SK Bowler_match_SK "
    "PlayerOut_match_SK StrikerSK NONStriker_SK Fielder_SK BOWLER_SK Player_out_sk"
).split()

CLEAN_DELIVERIES_CTE = f"""{TEAM_LOOKUP_CTE},
clean_deliveries AS (
  SELECT b.* REPLACE (
    coalesce({_int('b.Team_Batting')}, lb.id) AS Team_Batting,
    coalesce({_int('b.Team_Bowling')}, lw.id) AS Team_Bowling,
    {_t('b.Extra_Type')} AS Extra_Type,
    {_t('b.Out_type')} AS Out_type,
    {_date('b.Match_Date')} AS Match_Date,
    {", ".join(f"nullif(b.{c}, -1) AS {c}" for c in _NONE_KEYS)})
  FROM ball_by_ball b
  LEFT JOIN team_lookup lb ON {_t('b.Team_Batting')} = lb.name
  LEFT JOIN team_lookup lw ON {_t('b.Team_Bowling')} = lw.name)"""

FACT_SELECT = """SELECT MatcH_id AS match_id, Team_Batting AS batting_team_id, Team_Bowling AS bowling_team_id,
  Striker AS striker_id, Non_Striker AS non_striker_id, Bowler AS bowler_id, Player_Out AS player_out_id,
  Season AS season,
  CAST(year(Match_Date) * 10000 + month(Match_Date) * 100 + day(Match_Date) AS INTEGER) AS date_key,
  Over_id, Ball_id, Innings_No, Runs_Scored, Extra_runs, Wides, Legbyes, Byes, Noballs, Bowler_Extras,
  Bowler_Wicket, Out_type
FROM clean_deliveries"""

FACT_CTE = f"""{CLEAN_DELIVERIES_CTE},
fact AS ({FACT_SELECT})"""

# Light fact for reports that do not use team ids: the same rows and measures without the
# team lookup.
LIGHT_FACT_CTE = """fact AS (
  SELECT MatcH_id AS match_id, Striker AS striker_id, Non_Striker AS non_striker_id, Bowler AS bowler_id,
         nullif(Player_Out, -1) AS player_out_id, Season AS season, Over_id, Ball_id, Innings_No,
         Runs_Scored, Extra_runs, Wides, Noballs, Bowler_Wicket, trim(Out_type, ' ') AS Out_type
  FROM ball_by_ball)"""

# Cleaning and modelling -------------------------------------------------------------------

CLEAN_TEAMS_SQL = f"WITH {CLEAN_TEAMS_CTE} SELECT * FROM clean_teams"

CLEAN_PLAYERS_SQL = CLEAN_PLAYERS_SELECT

CLEAN_MATCHES_SQL = CLEAN_MATCHES_SELECT

CLEAN_PLAYER_MATCH_SQL = f"""SELECT Player_match_SK, PlayerMatch_key, Match_Id, Player_Id, {_t('Player_Name')} AS Player_Name,
  {_date('DOB')} AS DOB, {_t('Batting_hand')} AS Batting_hand, {_t('Bowling_skill')} AS Bowling_skill,
  {_t('Country_Name')} AS Country_Name, {_t('Role_Desc')} AS Role_Desc, {_t('Player_team')} AS Player_team,
  {_t('Opposit_Team')} AS Opposit_Team, Season_year, is_manofThematch, Age_As_on_match, IsPlayers_Team_won,
  {_t('Player_Captain')} AS Player_Captain, {_t('Opposit_captain')} AS Opposit_captain,
  {_t('Player_keeper')} AS Player_keeper, {_t('Opposit_keeper')} AS Opposit_keeper
FROM player_match WHERE Player_Id <> -1"""

CLEAN_DELIVERIES_SQL = f"WITH {CLEAN_DELIVERIES_CTE} SELECT * FROM clean_deliveries"

TEAM_NAME_RESOLUTION_SQL = f"""WITH {TEAM_LOOKUP_CTE},
vals AS (
  SELECT v AS raw_value, count(*) AS n FROM (
    SELECT Team_Batting AS v FROM ball_by_ball UNION ALL SELECT Team_Bowling FROM ball_by_ball)
  WHERE v IS NOT NULL GROUP BY v)
SELECT raw_value, coalesce({_int('raw_value')}, l.id) AS team_id,
  CASE WHEN regexp_full_match(trim(raw_value, ' '), '[+-]?[0-9]+') THEN 'id'
       WHEN coalesce({_int('raw_value')}, l.id) IS NOT NULL THEN 'name' ELSE 'unresolved' END AS method,
  CAST(n AS BIGINT) AS rows
FROM vals LEFT JOIN team_lookup l ON trim(raw_value, ' ') = l.name"""

DIM_TEAM_SQL = f"WITH {CLEAN_TEAMS_CTE} SELECT Team_Id, Team_Name FROM clean_teams"

DIM_PLAYER_SQL = f"WITH {DIM_PLAYER_CTE} SELECT * FROM dim_player"

DIM_MATCH_SQL = f"WITH {DIM_MATCH_CTE} SELECT * FROM dim_match"

DIM_DATE_SQL = f"""WITH clean_matches AS ({CLEAN_MATCHES_SELECT})
SELECT DISTINCT CAST(year(match_date) * 10000 + month(match_date) * 100 + day(match_date) AS INTEGER) AS date_key,
  match_date AS full_date, CAST(year(match_date) AS INTEGER) AS year, CAST(month(match_date) AS INTEGER) AS month,
  CAST(day(match_date) AS INTEGER) AS day, dayname(match_date) AS day_of_week
FROM clean_matches WHERE match_date IS NOT NULL"""

FACT_DELIVERIES_SQL = f"WITH {FACT_CTE} SELECT * FROM fact"

STAR_INTEGRITY_CHECK_SQL = f"""WITH {FACT_CTE}, {DIM_MATCH_CTE}, {DIM_PLAYER_CTE},
dim_date AS (SELECT DISTINCT CAST(year(match_date) * 10000 + month(match_date) * 100 + day(match_date) AS INTEGER) AS k
             FROM clean_matches WHERE match_date IS NOT NULL),
keys AS (
  SELECT 'match' AS role, match_id AS k, match_id IN (SELECT match_id FROM dim_match) AS ok FROM fact
  UNION ALL SELECT 'batting_team', batting_team_id, batting_team_id IN (SELECT Team_Id FROM clean_teams) FROM fact
  UNION ALL SELECT 'bowling_team', bowling_team_id, bowling_team_id IN (SELECT Team_Id FROM clean_teams) FROM fact
  UNION ALL SELECT 'striker', striker_id, striker_id IN (SELECT Player_Id FROM dim_player) FROM fact
  UNION ALL SELECT 'non_striker', non_striker_id, non_striker_id IN (SELECT Player_Id FROM dim_player) FROM fact
  UNION ALL SELECT 'bowler', bowler_id, bowler_id IN (SELECT Player_Id FROM dim_player) FROM fact
  UNION ALL SELECT 'player_out', player_out_id, player_out_id IN (SELECT Player_Id FROM dim_player) FROM fact
  UNION ALL SELECT 'date', date_key, date_key IN (SELECT k FROM dim_date) FROM fact)
SELECT role,
  CAST(count(CASE WHEN k IS NULL THEN 1 END) AS BIGINT) AS null_keys,
  CAST(count(CASE WHEN k IS NOT NULL AND NOT ok THEN 1 END) AS BIGINT) AS dangling,
  CAST(count(DISTINCT CASE WHEN k IS NOT NULL AND NOT ok THEN k END) AS BIGINT) AS distinct_dangling
FROM keys GROUP BY role"""

# The thirteen reports ----------------------------------------------------------------------

WINS_PER_TEAM_SQL = f"""WITH {DIM_MATCH_CTE}
SELECT match_winner AS team, CAST(count(*) AS BIGINT) AS wins FROM dim_match
WHERE match_winner IS NOT NULL GROUP BY match_winner ORDER BY wins DESC, team"""

WINS_PER_SEASON_SQL = f"""WITH {DIM_MATCH_CTE}
SELECT Season_Year AS season, match_winner AS team, CAST(count(*) AS BIGINT) AS wins FROM dim_match
WHERE match_winner IS NOT NULL GROUP BY Season_Year, match_winner ORDER BY season, wins DESC, team"""

TOSS_WIN_CORRELATION_SQL = f"""WITH {DIM_MATCH_CTE}
SELECT Season_Year AS season,
  100.0::DOUBLE * count(CASE WHEN Toss_Winner = match_winner THEN 1 END) / count(*) AS toss_winner_won_pct
FROM dim_match WHERE Toss_Winner IS NOT NULL AND match_winner IS NOT NULL
GROUP BY Season_Year ORDER BY season"""

TOP_RUN_SCORERS_SQL = f"""WITH {LIGHT_FACT_CTE}, {DIM_PLAYER_CTE},
per AS (SELECT striker_id, CAST(coalesce(sum(Runs_Scored), 0) AS BIGINT) AS runs FROM fact
        WHERE striker_id IS NOT NULL GROUP BY striker_id)
SELECT Player_Name, runs FROM per JOIN dim_player ON striker_id = Player_Id
ORDER BY runs DESC, striker_id LIMIT 10"""

TOP_STRIKE_RATES_SQL = f"""WITH {LIGHT_FACT_CTE}, {DIM_PLAYER_CTE},
per AS (SELECT striker_id, CAST(coalesce(sum(Runs_Scored), 0) AS BIGINT) AS runs,
               CAST(count(Ball_id) AS BIGINT) AS balls FROM fact
        WHERE striker_id IS NOT NULL GROUP BY striker_id HAVING count(Ball_id) >= 500)
SELECT Player_Name, 100.0::DOUBLE * runs / balls AS strike_rate, runs, balls
FROM per JOIN dim_player ON striker_id = Player_Id
ORDER BY strike_rate DESC, striker_id LIMIT 10"""

BOUNDARY_COUNTS_SQL = f"""WITH {LIGHT_FACT_CTE}, {DIM_PLAYER_CTE},
per AS (SELECT striker_id, CAST(count(CASE WHEN Runs_Scored = 4 THEN 1 END) AS BIGINT) AS fours,
               CAST(count(CASE WHEN Runs_Scored = 6 THEN 1 END) AS BIGINT) AS sixes FROM fact
        WHERE striker_id IS NOT NULL GROUP BY striker_id)
SELECT Player_Name, fours, sixes, fours + sixes AS boundaries
FROM per JOIN dim_player ON striker_id = Player_Id
ORDER BY boundaries DESC, striker_id LIMIT 10"""

TOP_WICKET_TAKERS_SQL = f"""WITH {LIGHT_FACT_CTE}, {DIM_PLAYER_CTE},
per AS (SELECT bowler_id, CAST(coalesce(sum(Bowler_Wicket), 0) AS BIGINT) AS wickets FROM fact
        WHERE bowler_id IS NOT NULL GROUP BY bowler_id)
SELECT Player_Name, wickets FROM per JOIN dim_player ON bowler_id = Player_Id
ORDER BY wickets DESC, bowler_id LIMIT 10"""

BEST_ECONOMY_RATES_SQL = f"""WITH {LIGHT_FACT_CTE}, {DIM_PLAYER_CTE},
per AS (SELECT bowler_id, CAST(coalesce(sum(Runs_Scored + Wides + Noballs), 0) AS BIGINT) AS conceded,
               CAST(count(Ball_id) AS BIGINT) AS balls FROM fact
        WHERE bowler_id IS NOT NULL GROUP BY bowler_id HAVING count(Ball_id) >= 500)
SELECT Player_Name, conceded / (balls / 6.0::DOUBLE) AS economy, conceded, balls
FROM per JOIN dim_player ON bowler_id = Player_Id
ORDER BY economy, bowler_id LIMIT 10"""

_MIX = f"""WITH {LIGHT_FACT_CTE},
mix AS (SELECT Out_type AS dismissal_type, CAST(count(*) AS BIGINT) AS count FROM fact
        WHERE Out_type IS NOT NULL AND lower(Out_type) <> 'not applicable' GROUP BY Out_type)"""

DISMISSAL_TYPE_MIX_SQL = f"{_MIX} SELECT * FROM mix ORDER BY count DESC, dismissal_type"

DISMISSAL_SHARE_SQL = f"""{_MIX}
SELECT dismissal_type, count, 100.0::DOUBLE * count / (SELECT sum(count) FROM mix) AS pct
FROM mix ORDER BY count DESC, dismissal_type"""

RUNS_PER_SEASON_SQL = f"""WITH {LIGHT_FACT_CTE}
SELECT season, CAST(coalesce(sum(Runs_Scored), 0) AS BIGINT) AS total_runs FROM fact
WHERE season IS NOT NULL GROUP BY season ORDER BY season"""

TOP_SCORING_VENUES_SQL = f"""WITH {LIGHT_FACT_CTE}, {DIM_MATCH_CTE}
SELECT Venue_Name AS venue, CAST(coalesce(sum(Runs_Scored), 0) AS BIGINT) AS total_runs
FROM fact JOIN dim_match USING (match_id) WHERE Venue_Name IS NOT NULL
GROUP BY Venue_Name ORDER BY total_runs DESC, venue LIMIT 10"""

POWERPLAY_RUN_SHARE_SQL = f"""WITH {LIGHT_FACT_CTE},
s AS (SELECT season, coalesce(sum(CASE WHEN Over_id <= 6 THEN Runs_Scored END), 0) AS pp,
             sum(Runs_Scored) AS tot FROM fact WHERE season IS NOT NULL GROUP BY season)
SELECT season, CASE WHEN tot <> 0 THEN 100.0::DOUBLE * pp / tot END AS powerplay_pct FROM s ORDER BY season"""

# Further reports ------------------------------------------------------------------------------

TEAM_SEASON_STANDINGS_SQL = f"""WITH {DIM_MATCH_CTE},
e AS (SELECT Season_Year AS season, Team1 AS team, Team2 AS opp, match_winner FROM dim_match
      UNION ALL SELECT Season_Year, Team2, Team1, match_winner FROM dim_match)
SELECT season, team, CAST(count(*) AS BIGINT) AS played,
  CAST(count(CASE WHEN match_winner = team THEN 1 END) AS BIGINT) AS won,
  CAST(count(CASE WHEN match_winner = opp THEN 1 END) AS BIGINT) AS lost,
  CAST(count(*) - count(CASE WHEN match_winner = team THEN 1 END)
       - count(CASE WHEN match_winner = opp THEN 1 END) AS BIGINT) AS other
FROM e WHERE team IS NOT NULL GROUP BY season, team"""

HEAD_TO_HEAD_RECORD_SQL = f"""WITH {DIM_MATCH_CTE},
p AS (SELECT least(Team1, Team2) AS team_a, greatest(Team1, Team2) AS team_b, match_winner FROM dim_match
      WHERE Team1 IS NOT NULL AND Team2 IS NOT NULL AND Team1 <> Team2)
SELECT team_a, team_b, CAST(count(*) AS BIGINT) AS matches,
  CAST(count(CASE WHEN match_winner = team_a THEN 1 END) AS BIGINT) AS team_a_wins,
  CAST(count(CASE WHEN match_winner = team_b THEN 1 END) AS BIGINT) AS team_b_wins,
  CAST(count(*) - count(CASE WHEN match_winner = team_a THEN 1 END)
       - count(CASE WHEN match_winner = team_b THEN 1 END) AS BIGINT) AS other
FROM p GROUP BY team_a, team_b"""

TOSS_DECISION_OUTCOME_SQL = f"""WITH {DIM_MATCH_CTE}
SELECT Season_Year AS season, Toss_Name AS decision, CAST(count(*) AS BIGINT) AS matches,
  CAST(count(CASE WHEN Toss_Winner = match_winner THEN 1 END) AS BIGINT) AS toss_winner_won,
  100.0::DOUBLE * count(CASE WHEN Toss_Winner = match_winner THEN 1 END) / count(*) AS won_pct
FROM dim_match WHERE Toss_Winner IS NOT NULL AND match_winner IS NOT NULL AND Toss_Name IS NOT NULL
GROUP BY Season_Year, Toss_Name"""

MAN_OF_MATCH_AWARDS_SQL = f"""WITH {DIM_MATCH_CTE}
SELECT ManOfMach AS player_name, CAST(count(*) AS BIGINT) AS awards FROM dim_match
WHERE ManOfMach IS NOT NULL GROUP BY ManOfMach ORDER BY awards DESC, player_name"""

BATTING_SEASON_SUMMARY_SQL = f"""WITH {LIGHT_FACT_CTE},
bat AS (SELECT season, striker_id AS player_id, CAST(coalesce(sum(Runs_Scored), 0) AS BIGINT) AS runs,
               CAST(count(Ball_id) AS BIGINT) AS balls,
               CAST(count(CASE WHEN Runs_Scored = 4 THEN 1 END) AS BIGINT) AS fours,
               CAST(count(CASE WHEN Runs_Scored = 6 THEN 1 END) AS BIGINT) AS sixes
        FROM fact WHERE season IS NOT NULL AND striker_id IS NOT NULL AND striker_id <> -1
        GROUP BY season, striker_id),
outs AS (SELECT season, player_out_id AS player_id, count(*) AS n FROM fact
         WHERE season IS NOT NULL AND player_out_id IS NOT NULL GROUP BY season, player_out_id)
SELECT bat.season, bat.player_id, runs, balls, fours, sixes, CAST(coalesce(outs.n, 0) AS BIGINT) AS dismissals,
  CASE WHEN balls <> 0 THEN 100.0::DOUBLE * runs / balls END AS strike_rate
FROM bat LEFT JOIN outs ON bat.season = outs.season AND bat.player_id = outs.player_id"""

BOWLING_SEASON_SUMMARY_SQL = f"""WITH {LIGHT_FACT_CTE}
SELECT season, bowler_id AS player_id, CAST(count(Ball_id) AS BIGINT) AS balls,
  CAST(coalesce(sum(Runs_Scored + Wides + Noballs), 0) AS BIGINT) AS conceded,
  CAST(coalesce(sum(Bowler_Wicket), 0) AS BIGINT) AS wickets,
  CASE WHEN count(Ball_id) <> 0 THEN coalesce(sum(Runs_Scored + Wides + Noballs), 0) / (count(Ball_id) / 6.0::DOUBLE) END
    AS economy
FROM fact WHERE season IS NOT NULL AND bowler_id IS NOT NULL AND bowler_id <> -1
GROUP BY season, bowler_id"""

INNINGS_TOTALS_SQL = f"""WITH {LIGHT_FACT_CTE}
SELECT match_id, Innings_No AS innings, CAST(count(*) AS BIGINT) AS deliveries,
  CAST(sum(coalesce(Runs_Scored, 0) + coalesce(Extra_runs, 0)) AS BIGINT) AS total_runs,
  CAST(coalesce(sum(Extra_runs), 0) AS BIGINT) AS extras,
  CAST(count(player_out_id) AS BIGINT) AS wickets
FROM fact GROUP BY match_id, Innings_No"""

PHASE_RUN_RATES_SQL = f"""WITH {LIGHT_FACT_CTE},
p AS (SELECT season, Runs_Scored, Ball_id,
             CASE WHEN Over_id BETWEEN 1 AND 6 THEN 'powerplay' WHEN Over_id BETWEEN 7 AND 15 THEN 'middle'
                  WHEN Over_id BETWEEN 16 AND 20 THEN 'death' END AS phase FROM fact)
SELECT season, phase, CAST(coalesce(sum(Runs_Scored), 0) AS BIGINT) AS runs, CAST(count(Ball_id) AS BIGINT) AS balls,
  CASE WHEN count(Ball_id) <> 0 THEN coalesce(sum(Runs_Scored), 0) / (count(Ball_id) / 6.0::DOUBLE) END AS run_rate
FROM p WHERE phase IS NOT NULL AND season IS NOT NULL GROUP BY season, phase"""

BATTING_PARTNERSHIPS_SQL = f"""WITH {LIGHT_FACT_CTE}
SELECT match_id, Innings_No AS innings, least(striker_id, non_striker_id) AS player_a,
  greatest(striker_id, non_striker_id) AS player_b,
  CAST(sum(coalesce(Runs_Scored, 0) + coalesce(Extra_runs, 0)) AS BIGINT) AS runs,
  CAST(count(*) AS BIGINT) AS deliveries
FROM fact
WHERE striker_id IS NOT NULL AND non_striker_id IS NOT NULL AND striker_id <> -1 AND non_striker_id <> -1
  AND striker_id <> non_striker_id
GROUP BY match_id, Innings_No, least(striker_id, non_striker_id), greatest(striker_id, non_striker_id)"""

BATTING_HAND_STRIKE_RATES_SQL = f"""WITH {LIGHT_FACT_CTE}, {DIM_PLAYER_CTE}
SELECT Batting_hand AS batting_hand, CAST(coalesce(sum(Runs_Scored), 0) AS BIGINT) AS runs,
  CAST(count(Ball_id) AS BIGINT) AS balls,
  CASE WHEN count(Ball_id) <> 0 THEN 100.0::DOUBLE * coalesce(sum(Runs_Scored), 0) / count(Ball_id) END AS strike_rate
FROM fact JOIN dim_player ON striker_id = Player_Id GROUP BY Batting_hand"""

WICKETS_BY_BOWLING_SKILL_SQL = f"""WITH {LIGHT_FACT_CTE}, {DIM_PLAYER_CTE}
SELECT Bowling_skill AS bowling_skill, CAST(count(Ball_id) AS BIGINT) AS balls,
  CAST(coalesce(sum(Runs_Scored + Wides + Noballs), 0) AS BIGINT) AS conceded,
  CAST(coalesce(sum(Bowler_Wicket), 0) AS BIGINT) AS wickets,
  CASE WHEN count(Ball_id) <> 0 THEN coalesce(sum(Runs_Scored + Wides + Noballs), 0) / (count(Ball_id) / 6.0::DOUBLE) END
    AS economy
FROM fact JOIN dim_player ON bowler_id = Player_Id GROUP BY Bowling_skill"""

PLAYER_APPEARANCES_SQL = f"""WITH pm AS ({CLEAN_PLAYER_MATCH_SQL})
SELECT Player_Id AS player_id, CAST(count(DISTINCT Match_Id) AS BIGINT) AS matches,
  CAST(count(DISTINCT Season_year) AS BIGINT) AS seasons,
  CAST(count(DISTINCT CASE WHEN Role_Desc IN ('Captain', 'CaptainKeeper') THEN Match_Id END) AS BIGINT) AS captaincies,
  CAST(count(DISTINCT CASE WHEN is_manofThematch = 1 THEN Match_Id END) AS BIGINT) AS awards
FROM pm GROUP BY Player_Id"""

CAPTAIN_WIN_RATE_SQL = f"""WITH pm AS ({CLEAN_PLAYER_MATCH_SQL}),
c AS (SELECT Player_Id AS player_id, CAST(count(DISTINCT Match_Id) AS BIGINT) AS captained,
             CAST(count(DISTINCT CASE WHEN IsPlayers_Team_won IS NOT NULL THEN Match_Id END) AS BIGINT) AS decided,
             CAST(count(DISTINCT CASE WHEN IsPlayers_Team_won = 1 THEN Match_Id END) AS BIGINT) AS won
      FROM pm WHERE Role_Desc IN ('Captain', 'CaptainKeeper') GROUP BY Player_Id)
SELECT *, CASE WHEN decided <> 0 THEN 100.0::DOUBLE * won / decided END AS win_pct FROM c"""

DUPLICATE_DELIVERY_REPORT_SQL = """WITH g AS (
  SELECT MatcH_id, Innings_No, Over_id, Ball_id, count(*) AS copies, count(DISTINCT b) AS variants
  FROM (SELECT MatcH_id, Innings_No, Over_id, Ball_id, b FROM ball_by_ball b)
  GROUP BY MatcH_id, Innings_No, Over_id, Ball_id)
SELECT MatcH_id AS match_id, Innings_No AS innings, Over_id AS over_id, Ball_id AS ball_id,
  CAST(copies AS BIGINT) AS copies, variants = 1 AS identical
FROM g WHERE copies >= 2"""

ORPHAN_DELIVERIES_SQL = """SELECT MatcH_id AS match_id, CAST(count(*) AS BIGINT) AS deliveries,
  CAST(count(DISTINCT Season) AS BIGINT) AS seasons
FROM ball_by_ball WHERE MatcH_id NOT IN (SELECT match_id FROM match_info WHERE match_id IS NOT NULL)
GROUP BY MatcH_id"""

SEASON_MISMATCH_REPORT_SQL = f"""WITH {DIM_MATCH_CTE}
SELECT b.MatcH_id AS match_id, m.Season_Year AS match_season, b.Season AS delivery_season,
  CAST(count(*) AS BIGINT) AS deliveries
FROM ball_by_ball b JOIN dim_match m ON b.MatcH_id = m.match_id
WHERE b.Season IS NOT NULL AND b.Season <> m.Season_Year
GROUP BY b.MatcH_id, m.Season_Year, b.Season"""

MATCH_CORRECTIONS_REPORT_SQL = """WITH v AS (
  SELECT match_id, count(DISTINCT Match_SK) AS versions, min(Match_SK) AS first_sk, max(Match_SK) AS last_sk
  FROM match_info GROUP BY match_id HAVING count(DISTINCT Match_SK) >= 2),
f AS (SELECT DISTINCT Match_SK, trim(match_winner, ' ') AS w, trim(Win_Margin, ' ') AS m FROM match_info)
SELECT v.match_id, CAST(versions AS BIGINT) AS versions, first_sk, last_sk,
  f1.w IS DISTINCT FROM f2.w AS winner_changed, f1.m IS DISTINCT FROM f2.m AS margin_changed
FROM v JOIN f f1 ON f1.Match_SK = v.first_sk JOIN f f2 ON f2.Match_SK = v.last_sk"""


# Validation --------------------------------------------------------------------------------

# Raw columns that arrive as text, per table (all other declared columns arrive typed).
TEXT_COLUMNS = {
    "teams": {"Team_Name"},
    "players": {"Player_Name", "DOB", "Batting_hand", "Bowling_skill", "Country_Name"},
    "match_info": {
        "Team1", "Team2", "match_date", "Venue_Name", "City_Name", "Country_Name", "Toss_Winner",
        "match_winner", "Toss_Name", "Win_Type", "Outcome_Type", "ManOfMach", "Win_Margin",
    },
    "player_match": {
        "Player_Name", "DOB", "Batting_hand", "Bowling_skill", "Country_Name", "Role_Desc", "Player_team",
        "Opposit_Team", "Batting_Status", "Bowling_Status", "Player_Captain", "Opposit_captain",
        "Player_keeper", "Opposit_keeper",
    },
    "ball_by_ball": {"Team_Batting", "Team_Bowling", "Extra_Type", "Out_type", "Match_Date"},
}
_WS = r"[\s\x0b\x1c-\x1f\x85\xa0]"


def _rule_case(table: str, field) -> str | None:
    """CASE expression naming the first rule a column breaks, or None if it has no rules."""
    c = field.name
    text = c in TEXT_COLUMNS[table]
    missing = f"({c} IS NULL" + (f" OR regexp_full_match({c}, '{_WS}*(N/A|NA|null|NULL)?{_WS}*')" if text else "")
    missing += f" OR isnan({c}))" if field.kind == "float" and not text else ")"
    whens = []
    if field.required:
        whens.append(f"WHEN {missing} THEN 'required'")
    if field.kind == "int" and text:
        whens.append(f"WHEN NOT {missing} AND NOT regexp_full_match({c}, '{_WS}*[+-]?[0-9]+(\\.0)?{_WS}*') THEN 'type'")
    if field.kind == "date" and text:
        whens.append(f"WHEN NOT {missing} AND NOT regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN 'date_format'")
    if field.non_negative:
        whens.append(f"WHEN NOT {missing} AND {c} < 0 THEN 'non_negative'")
    return f"CASE {' '.join(whens)} END" if whens else None


def _violations_sql(contract) -> str:
    ids = ", ".join(contract.row_ids)
    parts = []
    for f in contract.fields:
        case = _rule_case(contract.table, f)
        if case:
            parts.append(
                f"SELECT {ids}, '{f.name}' AS column_name, {case} AS rule, CAST({f.name} AS VARCHAR) AS value "
                f"FROM {contract.table}"
            )
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE rule IS NOT NULL"


def _any_rule(contract) -> str:
    cases = [_rule_case(contract.table, f) for f in contract.fields]
    return " OR ".join(f"({c}) IS NOT NULL" for c in cases if c) or "FALSE"


def _summary_sql(contract) -> str:
    return (
        f"SELECT '{contract.table}' AS \"table\", CAST(count(*) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS validated, "
        f"CAST(count(*) - count(CASE WHEN {_any_rule(contract)} THEN 1 END) AS BIGINT) AS passed, "
        f"CAST(count(CASE WHEN {_any_rule(contract)} THEN 1 END) AS BIGINT) AS failed, "
        f"count(CASE WHEN {_any_rule(contract)} THEN 1 END) = 0 AS is_valid FROM {contract.table}"
    )


def _examples_sql(contract, k: int = 5) -> str:
    order = list(contract.order_keys) + [c for c in contract.columns if c not in contract.order_keys]
    order_by = ", ".join(f"{c} ASC NULLS FIRST" for c in order)
    parts = []
    for f in contract.fields:
        case = _rule_case(contract.table, f)
        if case:
            parts.append(
                f"SELECT rr, '{f.name}' AS column_name, {case} AS rule, CAST({f.name} AS VARCHAR) AS value FROM top"
            )
    return (
        f"WITH failing AS (SELECT *, row_number() OVER (ORDER BY {order_by}) AS rr FROM {contract.table} "
        f"WHERE {_any_rule(contract)}),\ntop AS (SELECT * FROM failing WHERE rr <= {k})\n"
        f"SELECT '{contract.table}' AS \"table\", CAST(rr AS INTEGER) AS row_rank, column_name, rule, value, "
        f"CAST(greatest((SELECT count(*) FROM failing) - {k}, 0) AS BIGINT) AS more_failing_rows FROM (\n"
        + "\nUNION ALL\n".join(parts)
        + "\n) WHERE rule IS NOT NULL"
    )


TEAMS_VIOLATIONS_SQL = _violations_sql(_C["teams"])
PLAYERS_VIOLATIONS_SQL = _violations_sql(_C["players"])
MATCH_INFO_VIOLATIONS_SQL = _violations_sql(_C["match_info"])
PLAYER_MATCH_VIOLATIONS_SQL = _violations_sql(_C["player_match"])
DELIVERIES_VIOLATIONS_SQL = _violations_sql(_C["ball_by_ball"])
RAW_VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(_summary_sql(_C[t]) for t in _C)
VALIDATION_EXAMPLES_SQL = "\nUNION ALL\n".join(f"SELECT * FROM ({_examples_sql(_C[t])})" for t in _C)

NEGATIVE_VALUE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(min({c}) AS INTEGER) AS min_value "
    f"FROM ball_by_ball WHERE {c} < 0 HAVING count(*) > 0"
    for c in ("Runs_Scored", "Extra_runs", "Wides", "Legbyes", "Byes", "Noballs", "Penalty")
)

DATE_FORMAT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '{_WS}*(N/A|NA|null|NULL)?{_WS}*') "
    f"AND NOT regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') GROUP BY {c}"
    for t, c in (("players", "DOB"), ("match_info", "match_date"), ("player_match", "DOB"), ("ball_by_ball", "Match_Date"))
)

SENTINEL_MISSING_COUNTS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS column_name, "
    f"CAST(count(CASE WHEN regexp_full_match({c}, '{_WS}*(N/A|NA|null|NULL)?{_WS}*') THEN 1 END) AS BIGINT) "
    f"AS sentinel_values FROM {t}"
    for t in _C
    for c in _C[t].columns
    if c in TEXT_COLUMNS[t]
) + "\n) WHERE sentinel_values > 0"

TABLE_PREVIEW_SQL = "SELECT * FROM ball_by_ball ORDER BY " + ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in ["MatcH_id", "Innings_No", "Over_id", "Ball_id"]
    + [c for c in _C["ball_by_ball"].columns if c not in ("MatcH_id", "Innings_No", "Over_id", "Ball_id")]
) + " LIMIT 5"


# Jobs --------------------------------------------------------------------------------------

MATCH_UPSERT_SQL = f"""WITH cm AS ({CLEAN_MATCHES_SELECT})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY Match_SK DESC) AS rn FROM cm) WHERE rn = 1"""

SEASON_RELOAD_SQL = f"WITH {FACT_CTE} SELECT * FROM fact WHERE season = 2017"

QUARANTINE_SPLIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", CAST(count(*) - count(CASE WHEN {_any_rule(_C[t])} THEN 1 END) AS BIGINT) AS passing, "
    f"CAST(count(CASE WHEN {_any_rule(_C[t])} THEN 1 END) AS BIGINT) AS quarantined FROM {t}"
    for t in _C
)

RAW_TO_SILVER_SQL = """SELECT 'teams' AS "table", CAST(count(DISTINCT Team_Id) AS BIGINT) AS rows FROM teams
UNION ALL SELECT 'players', CAST(count(*) AS BIGINT) FROM players
UNION ALL SELECT 'match_info', CAST(count(*) AS BIGINT) FROM match_info
UNION ALL SELECT 'player_match', CAST(count(*) AS BIGINT) FROM player_match WHERE Player_Id <> -1
UNION ALL SELECT 'ball_by_ball', CAST(count(*) AS BIGINT) FROM ball_by_ball"""

SILVER_TO_GOLD_SQL = f"""WITH cm AS ({CLEAN_MATCHES_SELECT})
SELECT 'dim_team' AS "table", CAST(count(DISTINCT Team_Id) AS BIGINT) AS rows FROM teams
UNION ALL SELECT 'dim_player', CAST(count(DISTINCT Player_Id) AS BIGINT) FROM players
UNION ALL SELECT 'dim_match', CAST(count(DISTINCT match_id) AS BIGINT) FROM match_info
UNION ALL SELECT 'dim_date', CAST(count(DISTINCT match_date) AS BIGINT) FROM cm
UNION ALL SELECT 'fact_deliveries', CAST(count(*) AS BIGINT) FROM ball_by_ball"""

_REPORT_SQL = {
    "wins_per_team": WINS_PER_TEAM_SQL,
    "wins_per_season": WINS_PER_SEASON_SQL,
    "toss_win_correlation": TOSS_WIN_CORRELATION_SQL,
    "top_run_scorers": TOP_RUN_SCORERS_SQL,
    "top_strike_rates": TOP_STRIKE_RATES_SQL,
    "boundary_counts": BOUNDARY_COUNTS_SQL,
    "top_wicket_takers": TOP_WICKET_TAKERS_SQL,
    "best_economy_rates": BEST_ECONOMY_RATES_SQL,
    "dismissal_type_mix": DISMISSAL_TYPE_MIX_SQL,
    "runs_per_season": RUNS_PER_SEASON_SQL,
    "top_scoring_venues": TOP_SCORING_VENUES_SQL,
    "powerplay_run_share": POWERPLAY_RUN_SHARE_SQL,
    "dismissal_share": DISMISSAL_SHARE_SQL,
}

GOLD_REPORT_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", CAST(count(*) AS BIGINT) AS rows FROM ({sql})" for name, sql in _REPORT_SQL.items()
)

FULL_REFRESH_SQL = (
    f"SELECT 'silver' AS layer, * FROM ({RAW_TO_SILVER_SQL})\nUNION ALL\n"
    f"SELECT 'gold', * FROM ({SILVER_TO_GOLD_SQL})\nUNION ALL\n"
    f"SELECT 'report', * FROM ({GOLD_REPORT_TABLES_SQL})"
)

# The same counts over the seasons before 2017, and then over all rows.
INCREMENTAL_REFRESH_SQL = f"""
WITH early AS (
  WITH match_info AS (SELECT * FROM match_info WHERE Season_Year < 2017),
       player_match AS (SELECT * FROM player_match WHERE Season_year < 2017),
       ball_by_ball AS (SELECT * FROM ball_by_ball WHERE Season < 2017)
  {FULL_REFRESH_SQL})
SELECT layer, "table", early.rows AS rows_before, whole.rows AS rows
FROM early JOIN ({FULL_REFRESH_SQL}) whole USING (layer, "table")
"""


# Profiles and drift -----------------------------------------------------------------------

_SPARK_TYPE = (
    "CASE typeof({c}) WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(typeof({c})) END"
)


def _profile_sql(contract) -> str:
    cols = contract.columns
    parts = []
    for i, c in enumerate(cols):
        nan = f" OR isnan({c})" if any(f.name == c and f.kind == "float" for f in contract.fields) else ""
        parts.append(
            f"SELECT '{contract.table}' AS \"table\", '{c}' AS column_name, (SELECT {_SPARK_TYPE.format(c=c)} "
            f"FROM {contract.table} LIMIT 1) AS data_type, CAST({i + 1} AS INTEGER) AS position, "
            f"CAST(count(*) AS BIGINT) AS rows, CAST({len(cols)} AS BIGINT) AS columns, "
            f"CAST(count(CASE WHEN {c} IS NULL{nan} THEN 1 END) AS BIGINT) AS missing, "
            f"CASE WHEN count(*) <> 0 THEN 100.0::DOUBLE * count(CASE WHEN {c} IS NULL{nan} THEN 1 END) / count(*) END "
            f"AS missing_pct FROM {contract.table}"
        )
    return "\nUNION ALL\n".join(parts)


RAW_PROFILE_REPORT_SQL = "\nUNION ALL\n".join(_profile_sql(_C[t]) for t in _C)


def _drift_sql(contract) -> str:
    t = contract.table

    def values(names):
        if not names:
            return "(SELECT CAST(NULL AS VARCHAR) AS c WHERE FALSE) v"
        return "(VALUES " + ", ".join(f"('{n}')" for n in names) + ") v(c)"

    present = f"(SELECT column_name FROM information_schema.columns WHERE table_name = '{t}')"
    declared = ", ".join(f"'{c}'" for c in contract.columns)
    unexpected = (
        f"coalesce((SELECT list_sort(list(column_name)) FROM information_schema.columns "
        f"WHERE table_name = '{t}' AND column_name NOT IN ({declared})), []::VARCHAR[])"
    )
    missing_req = (
        f"coalesce((SELECT list_sort(list(c)) FROM {values(contract.required)} WHERE c NOT IN {present}), []::VARCHAR[])"
    )
    missing_opt = (
        f"coalesce((SELECT list_sort(list(c)) FROM {values(contract.optional)} WHERE c NOT IN {present}), []::VARCHAR[])"
    )
    return (
        f"SELECT '{t}' AS \"table\", {unexpected} AS unexpected_columns, {missing_req} AS missing_required, "
        f"{missing_opt} AS missing_optional, CAST(CASE WHEN len({unexpected}) > 0 OR len({missing_req}) > 0 "
        f"THEN (SELECT count(*) FROM {t}) ELSE 0 END AS BIGINT) AS rows_failing"
    )


SCHEMA_DRIFT_CHECK_SQL = "\nUNION ALL\n".join(_drift_sql(_C[t]) for t in _C)


# Further player reports --------------------------------------------------------------------

SEASON_TOP_RUN_SCORERS_SQL = f"""WITH {LIGHT_FACT_CTE}, {DIM_PLAYER_CTE},
per AS (SELECT season, striker_id, CAST(coalesce(sum(Runs_Scored), 0) AS BIGINT) AS runs FROM fact
        WHERE season IS NOT NULL AND striker_id IS NOT NULL GROUP BY season, striker_id),
named AS (SELECT per.*, Player_Name,
                 row_number() OVER (PARTITION BY season ORDER BY runs DESC, striker_id) AS rk
          FROM per JOIN dim_player ON striker_id = Player_Id)
SELECT season, CAST(rk AS INTEGER) AS rank, striker_id AS player_id, Player_Name, runs FROM named WHERE rk <= 5"""

BOWLER_PHASE_ECONOMY_SQL = f"""WITH {LIGHT_FACT_CTE},
p AS (SELECT bowler_id, Ball_id, Runs_Scored + Wides + Noballs AS c,
             CASE WHEN Over_id BETWEEN 1 AND 6 THEN 'powerplay' WHEN Over_id BETWEEN 7 AND 15 THEN 'middle'
                  WHEN Over_id BETWEEN 16 AND 20 THEN 'death' END AS phase
      FROM fact WHERE bowler_id IS NOT NULL AND bowler_id <> -1)
SELECT bowler_id AS player_id, phase, CAST(count(Ball_id) AS BIGINT) AS balls,
  CAST(coalesce(sum(c), 0) AS BIGINT) AS conceded,
  CASE WHEN count(Ball_id) <> 0 THEN coalesce(sum(c), 0) / (count(Ball_id) / 6.0::DOUBLE) END AS economy
FROM p WHERE phase IS NOT NULL GROUP BY bowler_id, phase"""

FIELDING_DISMISSALS_SQL = """WITH f AS (
  SELECT nullif(Fielders, -1) AS player_id, lower(trim(Out_type, ' ')) AS k FROM ball_by_ball)
SELECT player_id, CAST(count(CASE WHEN k IN ('caught', 'caught and bowled') THEN 1 END) AS BIGINT) AS catches,
  CAST(count(CASE WHEN k = 'run out' THEN 1 END) AS BIGINT) AS run_outs,
  CAST(count(CASE WHEN k = 'stumped' THEN 1 END) AS BIGINT) AS stumpings,
  CAST(count(CASE WHEN k IN ('caught', 'caught and bowled', 'run out', 'stumped') THEN 1 END) AS BIGINT) AS dismissals
FROM f WHERE player_id IS NOT NULL GROUP BY player_id
HAVING count(CASE WHEN k IN ('caught', 'caught and bowled', 'run out', 'stumped') THEN 1 END) > 0"""

CHASE_SUCCESS_BY_VENUE_SQL = f"""WITH {FACT_CTE}, {DIM_MATCH_CTE},
chasers AS (SELECT f.match_id, regexp_replace(t.Team_Name, '^\\s+|\\s+$', '', 'g') AS chaser
            FROM (SELECT match_id, min(batting_team_id) AS team_id FROM fact
                  WHERE Innings_No = 2 AND batting_team_id IS NOT NULL GROUP BY match_id) f
            JOIN clean_teams t ON t.Team_Id = f.team_id),
known AS (SELECT m.Venue_Name AS venue, m.Season_Year AS season, c.chaser, m.match_winner
          FROM dim_match m JOIN chasers c USING (match_id)
          WHERE m.Venue_Name IS NOT NULL AND (m.match_winner = m.Team1 OR m.match_winner = m.Team2)
            AND (c.chaser = m.Team1 OR c.chaser = m.Team2))
SELECT venue, season, CAST(count(*) AS BIGINT) AS matches,
  CAST(count(CASE WHEN chaser = match_winner THEN 1 END) AS BIGINT) AS chases_won,
  100.0::DOUBLE * count(CASE WHEN chaser = match_winner THEN 1 END) / count(*) AS chase_win_pct
FROM known GROUP BY venue, season"""

PARTNERSHIP_BY_WICKET_SQL = f"""WITH {LIGHT_FACT_CTE},
balls AS (SELECT match_id, Innings_No, Over_id, Ball_id, sum(coalesce(Runs_Scored, 0) + coalesce(Extra_runs, 0)) AS r,
                 count(*) AS d, max(CASE WHEN player_out_id IS NOT NULL AND player_out_id <> -1 THEN 1 ELSE 0 END) AS o
          FROM fact WHERE Over_id IS NOT NULL AND Ball_id IS NOT NULL GROUP BY ALL),
n AS (SELECT match_id, Innings_No AS innings,
             CAST(coalesce(sum(o) OVER (
                 PARTITION BY match_id, Innings_No ORDER BY CAST(Over_id AS BIGINT) * 1000 + Ball_id
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS INTEGER) AS wicket,
             r, d, o
      FROM balls)
SELECT match_id, innings, wicket, CAST(coalesce(sum(r), 0) AS BIGINT) AS runs, CAST(sum(d) AS BIGINT) AS deliveries,
  max(o) = 1 AS ended_by_wicket
FROM n GROUP BY match_id, innings, wicket"""

PLAYER_FORM_TREND_SQL = f"""WITH {CLEAN_DELIVERIES_CTE},
f AS (SELECT Striker AS player_id, MatcH_id AS match_id, Innings_No AS innings,
             CAST(year(Match_Date) * 10000 + month(Match_Date) * 100 + day(Match_Date) AS INTEGER) AS date_key,
             Runs_Scored, Ball_id
      FROM clean_deliveries WHERE Striker IS NOT NULL AND Striker <> -1 AND Match_Date IS NOT NULL),
i AS (SELECT player_id, match_id, innings, date_key, CAST(coalesce(sum(Runs_Scored), 0) AS BIGINT) AS runs,
             CAST(count(Ball_id) AS BIGINT) AS balls
      FROM f GROUP BY player_id, match_id, innings, date_key),
w AS (SELECT *, CAST(sum(runs) OVER win AS BIGINT) AS form_runs, CAST(sum(balls) OVER win AS BIGINT) AS form_balls
      FROM i WINDOW win AS (PARTITION BY player_id ORDER BY date_key, match_id, innings
                            ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT player_id, match_id, innings, date_key, runs, balls, form_runs, form_balls,
  CASE WHEN form_balls <> 0 THEN 100.0::DOUBLE * form_runs / form_balls END AS form_strike_rate
FROM w"""

TEAM_FORM_SQL = f"""WITH {DIM_MATCH_CTE},
e AS (SELECT unnest([Team1, Team2]) AS team, * FROM dim_match WHERE match_date IS NOT NULL AND Team1 <> Team2)
SELECT team, match_id, match_date, count(*) OVER w AS recent_matches,
  CAST(coalesce(sum(CASE WHEN match_winner = team THEN 1 ELSE 0 END) OVER w, 0) AS BIGINT) AS recent_wins,
  CAST(coalesce(sum(CASE WHEN match_winner <> team AND match_winner IN (Team1, Team2) THEN 1 ELSE 0 END) OVER w, 0) AS BIGINT) AS recent_losses
FROM e WINDOW w AS (PARTITION BY team ORDER BY match_date, match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

PLAYER_TEAM_HISTORY_SQL = """
WITH once AS (
  SELECT Player_Id AS p, Match_Id AS m, Season_year AS s, trim(Player_team, ' ') AS team
  FROM player_match WHERE Player_Id <> -1
  QUALIFY row_number() OVER (PARTITION BY Player_Id, Match_Id ORDER BY Player_match_SK) = 1
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY p ORDER BY s, m) AS n, row_number() OVER (PARTITION BY p, team ORDER BY s, m) AS k FROM once
), runs AS (
  SELECT p, team, min(n) AS began, arg_min(s, n) AS s1, arg_min(m, n) AS m1, arg_max(s, n) AS s2, arg_max(m, n) AS m2, count(*) AS c
  FROM placed GROUP BY p, team, n - k
)
SELECT p AS player_id, row_number() OVER (PARTITION BY p ORDER BY began) AS stint, team, s1 AS first_season,
  m1 AS first_match_id, s2 AS last_season, m2 AS last_match_id, c AS matches FROM runs
"""

FACT_PLAYER_MATCH_SQL = """
WITH line AS (
  SELECT Match_Id AS match_id, Player_Id AS player_id, trim(arg_min(struct_pack(t := Player_team), Player_match_SK).t, ' ') AS team
  FROM player_match WHERE Player_Id <> -1 GROUP BY ALL
), bat AS (
  SELECT MatcH_id AS match_id, Striker AS player_id, sum(Runs_Scored) AS runs, count(*) AS balls,
    count(*) FILTER (Runs_Scored = 4) AS fours, count(*) FILTER (Runs_Scored = 6) AS sixes FROM ball_by_ball GROUP BY ALL
), bowl AS (
  SELECT MatcH_id AS match_id, Bowler AS player_id, count(*) AS balls_bowled, sum(Runs_Scored + Wides + Noballs) AS conceded,
    sum(Bowler_Wicket) AS wickets FROM ball_by_ball GROUP BY ALL
), dismissed AS (SELECT MatcH_id AS match_id, Player_Out AS player_id, count(*) AS dismissals FROM ball_by_ball GROUP BY ALL
), field AS (SELECT MatcH_id AS match_id, Fielders AS player_id, count(*) AS fielding FROM ball_by_ball GROUP BY ALL
), everyone AS (
  SELECT match_id, player_id FROM line UNION SELECT match_id, player_id FROM bat UNION SELECT match_id, player_id FROM bowl
  UNION SELECT match_id, player_id FROM dismissed UNION SELECT match_id, player_id FROM field
  UNION SELECT MatcH_id, Non_Striker FROM ball_by_ball
)
SELECT match_id, player_id, (match_id, player_id) IN (SELECT (match_id, player_id) FROM line) AS in_lineup, team,
  coalesce(runs, 0)::BIGINT AS runs, coalesce(balls, 0) AS balls, coalesce(fours, 0) AS fours, coalesce(sixes, 0) AS sixes,
  coalesce(dismissals, 0) AS dismissals, coalesce(balls_bowled, 0) AS balls_bowled, coalesce(conceded, 0)::BIGINT AS conceded,
  coalesce(wickets, 0)::BIGINT AS wickets, coalesce(fielding, 0) AS fielding
FROM everyone LEFT JOIN line USING (match_id, player_id) LEFT JOIN bat USING (match_id, player_id)
  LEFT JOIN bowl USING (match_id, player_id) LEFT JOIN dismissed USING (match_id, player_id) LEFT JOIN field USING (match_id, player_id)
WHERE player_id <> -1
"""

BATTER_BOWLER_MATCHUPS_SQL = """
SELECT Striker AS batter_id, Bowler AS bowler_id, count(*) AS balls, coalesce(sum(Runs_Scored), 0)::BIGINT AS runs,
  coalesce(sum(Bowler_Wicket), 0)::BIGINT AS wickets, 100.0 * coalesce(sum(Runs_Scored), 0) / count(*) AS strike_rate
FROM ball_by_ball WHERE Striker <> -1 AND Bowler <> -1 GROUP BY ALL
"""

MATCH_RECONCILIATION_SQL = """
WITH record AS (
  SELECT match_id, trim(match_winner) AS winner, trim(ManOfMach) AS best FROM match_info
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY Match_SK DESC) = 1),
lineup AS (
  SELECT Match_Id AS match_id, Player_Id AS player_id, trim(Player_team) AS team, trim(Player_Name) AS name,
    IsPlayers_Team_won AS won, is_manofThematch AS award FROM player_match WHERE Player_Id <> -1),
balls AS (SELECT MatcH_id AS match_id, unnest([Striker, Non_Striker, Bowler, Player_Out, Fielders]) AS player_id FROM ball_by_ball),
ids AS (SELECT match_id FROM record UNION SELECT match_id FROM lineup UNION SELECT match_id FROM balls)
SELECT match_id, 'no_record' AS issue, 0::BIGINT AS players FROM ids ANTI JOIN record USING (match_id)
UNION ALL SELECT match_id, 'no_lineup', 0 FROM ids ANTI JOIN lineup USING (match_id)
UNION ALL SELECT match_id, 'no_deliveries', 0 FROM ids ANTI JOIN balls USING (match_id)
UNION ALL SELECT match_id, 'not_in_lineup', count(DISTINCT player_id) FROM balls ANTI JOIN lineup USING (match_id, player_id)
  WHERE player_id <> -1 AND match_id IN (SELECT match_id FROM lineup) GROUP BY match_id
UNION ALL SELECT match_id, 'winner_differs', count(DISTINCT player_id) FROM lineup JOIN record USING (match_id)
  WHERE CASE won WHEN 1 THEN (team = winner) IS NOT TRUE WHEN 0 THEN team = winner END GROUP BY match_id
UNION ALL SELECT match_id, 'award_differs', count(DISTINCT player_id) FROM lineup JOIN record USING (match_id)
  WHERE award = 1 AND (name = best) IS NOT TRUE GROUP BY match_id
"""


# Form, survival and subtotals ---------------------------------------------------------------

FORM_BEFORE_MATCH_SQL = f"""
WITH d AS (
  SELECT f.*, match_date FROM ({FACT_DELIVERIES_SQL}) f JOIN ({DIM_MATCH_SQL}) USING (match_id)
  WHERE bowler_id IS NOT NULL AND match_date IS NOT NULL),
days AS (
  SELECT bowler_id, match_date AS day, count(*) AS balls, coalesce(sum(Runs_Scored + Wides + Noballs), 0) AS conceded,
    coalesce(sum(Bowler_Wicket), 0) AS wickets FROM d GROUP BY ALL),
innings AS (SELECT DISTINCT match_id, Innings_No AS innings, bowler_id, match_date FROM d)
SELECT match_id, innings, i.bowler_id, match_date, day AS last_date, CAST(balls AS BIGINT) AS last_balls,
  CAST(conceded AS BIGINT) AS last_conceded, CAST(wickets AS BIGINT) AS last_wickets
FROM innings i ASOF LEFT JOIN days ON i.bowler_id = days.bowler_id AND i.match_date > days.day
"""

BATTING_SURVIVAL_SQL = """
WITH balls AS (
  SELECT MatcH_id, Innings_No, Over_id, Ball_id, any_value(Striker) AS s, any_value(Non_Striker) AS n, any_value(Player_Out) AS o,
    coalesce(any_value(Runs_Scored), 0) AS runs, coalesce(lower(trim(any_value(Out_type))) <> 'retired hurt', true) AS out
  FROM ball_by_ball GROUP BY ALL),
roles AS (
  SELECT MatcH_id, Innings_No, s AS player_id, runs, false AS out FROM balls
  UNION ALL SELECT MatcH_id, Innings_No, n, 0, false FROM balls
  UNION ALL SELECT MatcH_id, Innings_No, o, 0, out FROM balls),
innings AS (
  SELECT player_id, sum(runs) AS score, bool_or(out) AS out FROM roles WHERE player_id <> -1 GROUP BY MatcH_id, Innings_No, player_id),
ends AS (SELECT player_id, score, count(*) AS outs FROM innings WHERE out GROUP BY ALL),
risks AS (
  SELECT e.*, (SELECT count(*) FROM innings i WHERE i.player_id = e.player_id AND i.score >= e.score) AS at_risk FROM ends e)
SELECT player_id, CAST(score AS BIGINT) AS score, outs, at_risk,
  product(1 - outs / at_risk) OVER (PARTITION BY player_id ORDER BY score) AS chance_beyond
FROM risks
"""

RUNS_BY_LEVEL_SQL = f"""
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(season) = 0 THEN 'season' END,
    CASE WHEN grouping(venue) = 0 THEN 'venue' END, CASE WHEN grouping(team_id) = 0 THEN 'team' END), ''), 'all') AS level,
  season, venue, team_id, count(*) AS deliveries, CAST(coalesce(sum(Runs_Scored), 0) AS BIGINT) AS runs
FROM (SELECT season, Venue_Name AS venue, batting_team_id AS team_id, Runs_Scored
      FROM ({FACT_DELIVERIES_SQL}) LEFT JOIN ({DIM_MATCH_SQL}) USING (match_id))
GROUP BY CUBE (season, venue, team_id) HAVING count(*) > 0
"""

_NUMBERS = " UNION ALL ".join(
    f"SELECT '{t}' AS t, '{c}' AS c, {s} AS s, CAST({v} AS BIGINT) AS v FROM {t}{where}"
    for t, s, where, columns in (
        ("ball_by_ball", "Season", "", "Runs_Scored Extra_runs Wides Legbyes Byes Noballs Penalty Bowler_Extras".split()),
        ("player_match", "Season_year", " WHERE Player_Id <> -1", ["Age_As_on_match"]),
        ("match_info", "Season_Year", "", ["Win_Margin"]),
    )
    for c, v in ((c, _int(c) if c == "Win_Margin" else c) for c in columns)
)

VALUE_DRIFT_SQL = f"""
WITH n AS ({_NUMBERS}),
seasons AS (
  SELECT t, c, s, lag(s) OVER (PARTITION BY t, c ORDER BY s) AS p, avg(CAST(v IS NULL AS INT)) AS missing,
    lag(missing) OVER (PARTITION BY t, c ORDER BY s) AS before FROM n GROUP BY t, c, s),
points AS (SELECT DISTINCT t, c, v AS x FROM n WHERE v IS NOT NULL),
shares AS (SELECT t, c, s, x, avg(CAST(v <= x AS INT)) AS f FROM n JOIN points USING (t, c) WHERE v IS NOT NULL GROUP BY ALL)
SELECT t AS "table", c AS column_name, s AS season, p AS previous_season, missing AS missing_share,
  before AS previous_missing_share,
  (SELECT max(abs(a.f - b.f)) FROM shares a JOIN shares b USING (t, c, x)
   WHERE a.t = seasons.t AND a.c = seasons.c AND a.s = seasons.s AND b.s = seasons.p) AS shift
FROM seasons WHERE p IS NOT NULL
"""
