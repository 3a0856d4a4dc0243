"""Declared schemas of the play-by-play tables.

Every reader in the package applies these instead of inferring types, so a
file whose columns drift from the expected layout fails early instead of
silently producing wrong sums.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_B = T.BooleanType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TEAM = _struct(("team_id", _S), ("city", _S), ("name", _S))

GAME = _struct(
    ("gsis_id", _S), ("start_time", _TS), ("week", _I), ("day_of_week", _S),
    ("season_year", _I), ("season_type", _S), ("finished", _B),
    ("home_team", _S), ("home_score", _I), ("away_team", _S), ("away_score", _I),
    ("time_inserted", _TS), ("time_updated", _TS),
)

PLAYER = _struct(
    ("player_id", _S), ("gsis_name", _S), ("full_name", _S), ("first_name", _S),
    ("last_name", _S), ("team", _S), ("position", _S), ("uniform_number", _I),
    ("birthdate", _S), ("height", _I), ("weight", _I), ("years_pro", _I), ("status", _S),
)

# Seven per-play flags the player rollup carries, in output order.
PLAYER_PLAY_FLAGS = (
    "first_down", "passing_first_down", "penalty", "rushing_first_down",
    "third_down_att", "third_down_conv", "third_down_failed",
)

PLAY = _struct(
    ("gsis_id", _S), ("drive_id", _I), ("play_id", _I), ("time", _S), ("pos_team", _S),
    ("yardline", _S), ("down", _I), ("yards_to_go", _I), ("description", _S), ("note", _S),
    *[(flag, _I) for flag in PLAYER_PLAY_FLAGS],
    ("fourth_down_att", _I), ("fourth_down_conv", _I),
    ("time_inserted", _TS), ("time_updated", _TS),
)

AGG_PLAY_COUNTERS = (
    "passing_att", "passing_cmp", "passing_incmp", "passing_yds", "passing_tds",
    "passing_int", "passing_sk", "passing_sk_yds", "passing_cmp_air_yds",
    "passing_incmp_air_yds", "rushing_att", "rushing_yds", "rushing_tds",
    "receiving_rec", "receiving_tar", "receiving_yds", "receiving_yac_yds",
    "receiving_tds", "penalty_yds",
)

AGG_PLAY = _struct(
    ("gsis_id", _S), ("drive_id", _I), ("play_id", _I),
    *[(name, _I) for name in AGG_PLAY_COUNTERS],
)

# The sixteen receiving and rushing counters of a player on a play, in output order.
PLAYER_COUNTERS = (
    "receiving_rec", "receiving_tar", "receiving_tds", "receiving_twopta",
    "receiving_twoptm", "receiving_twoptmissed", "receiving_yac_yds", "receiving_yds",
    "rushing_att", "rushing_loss", "rushing_loss_yds", "rushing_tds",
    "rushing_twopta", "rushing_twoptm", "rushing_twoptmissed", "rushing_yds",
)

PLAY_PLAYER_OTHER = (
    "passing_att", "passing_cmp", "passing_yds", "passing_tds", "passing_int",
    "passing_sk", "defense_tkl", "defense_int",
)

PLAY_PLAYER = _struct(
    ("gsis_id", _S), ("drive_id", _I), ("play_id", _I), ("player_id", _S), ("team", _S),
    *[(name, _I) for name in PLAYER_COUNTERS],
    *[(name, _I) for name in PLAY_PLAYER_OTHER],
)

GAME_FEED = _struct(
    ("event_id", _L), ("gsis_id", _S), ("quarter", _S), ("clock", _S),
    ("home_score", _I), ("away_score", _I), ("finished", _B),
    ("updated_at", _TS), ("received_at", _TS),
)

ROSTER_CHANGE = _struct(
    ("change_id", _L), ("player_id", _S), ("team", _S), ("position", _S), ("status", _S),
    ("source", _S), ("changed_at", _TS), ("received_at", _TS),
)

PARTICIPATION = _struct(("gsis_id", _S), ("play_id", _L), ("players", T.ArrayType(_S)))

CARRY_CONTACT = _struct(("gsis_id", _S), ("play_id", _L), ("player_id", _S), ("yards_after_contact", _I))

SCHEMAS: dict[str, T.StructType] = {
    "team": TEAM,
    "game": GAME,
    "player": PLAYER,
    "play": PLAY,
    "agg_play": AGG_PLAY,
    "play_player": PLAY_PLAYER,
    "game_feed": GAME_FEED,
    "roster_change": ROSTER_CHANGE,
    "participation": PARTICIPATION,
    "carry_contact": CARRY_CONTACT,
}

# Key columns of each table; a row with a NULL here cannot be joined reliably.
KEYS: dict[str, tuple[str, ...]] = {
    "team": ("team_id",),
    "game": ("gsis_id",),
    "player": ("player_id",),
    "play": ("gsis_id", "drive_id", "play_id"),
    "agg_play": ("gsis_id", "drive_id", "play_id"),
    "play_player": ("gsis_id", "play_id", "player_id"),
}

# Columns a stored fact table carries from its game so that week filters prune files.
WEEK_PARTITION = ("season_year", "season_type", "week")

# The player id of everybody whom the feed could not identify.
UNIDENTIFIED_PLAYER = "00-0000000"

FACT_TABLES = ("game", "play", "agg_play", "play_player")
