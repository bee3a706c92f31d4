"""The raw cricket extract: table names, declared columns and per-row contracts.

Each raw table has a row contract: every column's declared kind (int, float, str or
date text), whether it is required, and whether it must be non-negative. The contracts
drive validation, schema-drift checks and the CSV reader's declared schemas.
"""

from __future__ import annotations

from dataclasses import dataclass

RAW_TABLES = ("teams", "players", "match_info", "player_match", "ball_by_ball")
GOLD_TABLES = ("dim_team", "dim_player", "dim_match", "dim_date", "fact_deliveries")


@dataclass(frozen=True)
class Field:
    """One declared column: ``kind`` is 'int', 'float', 'str' or 'date' (M/d/yyyy text)."""

    name: str
    kind: str
    required: bool = False
    non_negative: bool = False


@dataclass(frozen=True)
class RowContract:
    """A raw table's declared columns, the columns that identify a row in reports, and the
    key columns that give failing rows a repeatable order."""

    table: str
    fields: tuple[Field, ...]
    row_ids: tuple[str, ...]
    order_keys: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if f.required]

    @property
    def optional(self) -> list[str]:
        return [f.name for f in self.fields if not f.required]

    def field(self, name: str) -> Field:
        return next(f for f in self.fields if f.name == name)


def _f(names: str, kind: str, required: bool = False, non_negative: bool = False) -> list[Field]:
    return [Field(n, kind, required, non_negative) for n in names.split()]


TEAMS = RowContract(
    "teams",
    tuple(_f("Team_SK Team_Id", "int", True) + _f("Team_Name", "str", True)),
    row_ids=("Team_SK",),
    order_keys=("Team_SK",),
)

PLAYERS = RowContract(
    "players",
    tuple(
        _f("PLAYER_SK Player_Id", "int", True)
        + _f("Player_Name", "str", True)
        + _f("DOB", "date")
        + _f("Batting_hand Bowling_skill Country_Name", "str")
    ),
    row_ids=("PLAYER_SK", "Player_Id"),
    order_keys=("PLAYER_SK",),
)

MATCH_INFO = RowContract(
    "match_info",
    tuple(
        _f("Match_SK match_id", "int", True)
        + _f("Team1 Team2", "str", True)
        + _f("match_date", "date")
        + _f("Season_Year", "int", True)
        + _f("Venue_Name City_Name Country_Name Toss_Winner match_winner Toss_Name Win_Type Outcome_Type ManOfMach", "str")
        + _f("Win_Margin", "str")
        + _f("Country_id", "int", True)
    ),
    row_ids=("Match_SK", "match_id"),
    order_keys=("Match_SK",),
)

PLAYER_MATCH = RowContract(
    "player_match",
    tuple(
        _f("Player_match_SK", "int", True)
        + _f("PlayerMatch_key", "float", True)
        + _f("Match_Id Player_Id", "int", True)
        + _f("Player_Name", "str")
        + _f("DOB", "date")
        + _f("Batting_hand Bowling_skill Country_Name Role_Desc Player_team Opposit_Team", "str")
        + _f("Season_year is_manofThematch Age_As_on_match IsPlayers_Team_won", "int")
        + _f("Batting_Status Bowling_Status Player_Captain Opposit_captain Player_keeper Opposit_keeper", "str")
    ),
    row_ids=("Player_match_SK",),
    order_keys=("Player_match_SK",),
)

BALL_BY_BALL = RowContract(
    "ball_by_ball",
    tuple(
        _f("MatcH_id Over_id Ball_id Innings_No", "int", True)
        + _f("Team_Batting Team_Bowling Striker_Batting_Position", "int")
        + _f("Extra_Type", "str")
        + _f("Runs_Scored Extra_runs Wides Legbyes Byes Noballs Penalty", "int", True, True)
        + _f("Bowler_Extras", "int", True)
        + _f("Out_type", "str")
        + _f(
            "Caught Bowled Run_out LBW Retired_hurt Stumped caught_and_bowled hit_wicket "
            "ObstructingFeild Bowler_Wicket",
            "int",
            True,
        )
        + _f("Match_Date", "date")
        + _f("Season", "int", True)
        + _f(
            "Striker Non_Striker Bowler Player_Out Fielders Striker_match_SK StrikerSK "
            "NonStriker_match_SK NONStriker_SK Fielder_match_SK Fielder_SK Bowler_match_SK "
            "BOWLER_SK PlayerOut_match_SK BattingTeam_SK BowlingTeam_SK",
            "int",
        )
        + _f("Keeper_Catch", "int", True)
        + _f("Player_out_sk MatchDateSK", "int")
    ),
    row_ids=("MatcH_id", "Innings_No", "Over_id", "Ball_id"),
    order_keys=("MatcH_id", "Innings_No", "Over_id", "Ball_id"),
)

CONTRACTS: dict[str, RowContract] = {
    c.table: c for c in (TEAMS, PLAYERS, MATCH_INFO, PLAYER_MATCH, BALL_BY_BALL)
}

# Delivery columns where -1 stands for "none" and becomes NULL in silver.
DELIVERY_NONE_KEYS = (
    "Player_Out",
    "Fielders",
    "Striker_match_SK",
    "NonStriker_match_SK",
    "Fielder_match_SK",
    "Bowler_match_SK",
    "PlayerOut_match_SK",
    "StrikerSK",
    "NONStriker_SK",
    "Fielder_SK",
    "BOWLER_SK",
    "Player_out_sk",
)

# player_match columns that are always empty in the extract and are dropped in silver.
PLAYER_MATCH_DEAD_COLUMNS = ("Batting_Status", "Bowling_Status")


# Spark types of the raw delivery extract, declared up front for streaming and CSV reads.
_DELIVERY_TEXT = {"Team_Batting", "Team_Bowling", "Extra_Type", "Out_type", "Match_Date"}
_DELIVERY_LONG = {
    "MatcH_id", "Striker", "Non_Striker", "Bowler", "Player_Out", "Fielders", "Striker_match_SK", "StrikerSK",
    "NonStriker_match_SK", "NONStriker_SK", "Fielder_match_SK", "Fielder_SK", "Bowler_match_SK", "BOWLER_SK",
    "PlayerOut_match_SK", "BattingTeam_SK", "BowlingTeam_SK", "Player_out_sk",
}


def raw_delivery_ddl() -> str:
    """DDL schema of the raw ball_by_ball extract in column order."""
    def kind(c: str) -> str:
        if c in _DELIVERY_TEXT:
            return "string"
        return "bigint" if c in _DELIVERY_LONG else "int"

    return ", ".join(f"{c} {kind(c)}" for c in BALL_BY_BALL.columns)


# Spark types of the other raw extracts, in column order.
_RAW_LONG = {
    "teams": {"Team_SK", "Team_Id"},
    "players": {"PLAYER_SK", "Player_Id"},
    "match_info": {"Match_SK", "match_id", "Country_id"},
    "player_match": {"Player_match_SK", "Match_Id", "Player_Id"},
}


def raw_ddl(table: str) -> str:
    """DDL schema of a raw extract: ids as bigint, other whole numbers as int, floats as
    double, and text, date text and the id-or-name team columns as string."""
    if table == "ball_by_ball":
        return raw_delivery_ddl()

    def kind(f: Field) -> str:
        if f.kind == "int" and f.name != "Win_Margin":
            return "bigint" if f.name in _RAW_LONG[table] else "int"
        return "double" if f.kind == "float" else "string"

    return ", ".join(f"{f.name} {kind(f)}" for f in CONTRACTS[table].fields)
