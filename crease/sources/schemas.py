"""Declared schemas of the scoring feed's tables.

Columns bind by position, so the order here is the order of the export.
Identifiers are 64-bit; every column is nullable because the feed enforces
nothing.  Spellings such as ``obstructingfeild`` and ``manofmach`` are the
feed's own.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(spec: str) -> StructType:
    types = {
        "bigint": LongType(),
        "int": IntegerType(),
        "string": StringType(),
        "boolean": BooleanType(),
        "date": DateType(),
        "decimal": DecimalType(20, 0),  # appearance keys can exceed ten digits
    }
    fields = []
    for item in spec.split(","):
        name, type_name = item.strip().split(" ", 1)
        fields.append(StructField(name, types[type_name.strip()], True))
    return StructType(fields)


# ball_by_ball: one row per delivery, 48 columns in export order.
DELIVERY_SCHEMA = _schema(
    "match_id bigint, over_id int, ball_id int, innings_no int, team_batting string, "
    "team_bowling string, striker_batting_position int, extra_type string, runs_scored int, "
    "extra_runs int, wides int, legbyes int, byes int, noballs int, penalty int, "
    "bowler_extras int, out_type string, caught boolean, bowled boolean, run_out boolean, "
    "lbw boolean, retired_hurt boolean, stumped boolean, caught_and_bowled boolean, "
    "hit_wicket boolean, obstructingfeild boolean, bowler_wicket boolean, match_date date, "
    "season int, striker bigint, non_striker bigint, bowler bigint, player_out bigint, "
    "fielders bigint, striker_match_sk bigint, strikersk bigint, nonstriker_match_sk bigint, "
    "nonstriker_sk bigint, fielder_match_sk bigint, fielder_sk bigint, bowler_match_sk bigint, "
    "bowler_sk bigint, playerout_match_sk bigint, battingteam_sk bigint, bowlingteam_sk bigint, "
    "keeper_catch boolean, player_out_sk bigint, matchdatesk date"
)

# matches: one row per match, 17 columns in export order.
MATCH_SCHEMA = _schema(
    "match_sk bigint, match_id bigint, team1 string, team2 string, match_date date, "
    "season_year int, venue_name string, city_name string, country_name string, "
    "toss_winner string, match_winner string, toss_name string, win_type string, "
    "outcome_type string, manofmach string, win_margin int, country_id int"
)

# player_match: one row per player appearance, 22 columns in export order.
APPEARANCE_SCHEMA = _schema(
    "player_match_sk bigint, playermatch_key decimal, match_id bigint, player_id bigint, "
    "player_name string, dob date, batting_hand string, bowling_skill string, "
    "country_name string, role_desc string, player_team string, opposit_team string, "
    "season_year int, is_manofthematch boolean, age_as_on_match int, "
    "isplayers_team_won boolean, batting_status string, bowling_status string, "
    "player_captain string, opposit_captain string, player_keeper string, "
    "opposit_keeper string"
)

# players: one row per player, 7 columns in export order.
PLAYER_SCHEMA = _schema(
    "player_sk bigint, player_id bigint, player_name string, dob date, batting_hand string, "
    "bowling_skill string, country_name string"
)

# teams: one row per registered team.
TEAM_SCHEMA = _schema("team_sk bigint, team_id bigint, team_name string, team_short_code string")

SCHEMAS = {
    "ball_by_ball": DELIVERY_SCHEMA,
    "matches": MATCH_SCHEMA,
    "player_match": APPEARANCE_SCHEMA,
    "players": PLAYER_SCHEMA,
    "teams": TEAM_SCHEMA,
}

DELIVERY_COLUMNS = DELIVERY_SCHEMA.fieldNames()
MATCH_COLUMNS = MATCH_SCHEMA.fieldNames()
APPEARANCE_COLUMNS = APPEARANCE_SCHEMA.fieldNames()
PLAYER_COLUMNS = PLAYER_SCHEMA.fieldNames()
