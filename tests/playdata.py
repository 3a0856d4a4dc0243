"""Small made-up play-by-play tables: rows are given as dicts, other columns are NULL or 0."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from gridstats.sources import schemas
from gridstats.sources.tables import PlayTables

KICKOFF = dt.datetime(2018, 9, 9, 18, 0)
COUNTERS = {*schemas.PLAYER_COUNTERS, *schemas.PLAY_PLAYER_OTHER, *schemas.AGG_PLAY_COUNTERS, *schemas.PLAYER_PLAY_FLAGS}


def frame(spark, name, rows):
    schema: T.StructType = schemas.SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c, 0 if c in COUNTERS else None) for c in schema.names) for row in rows], schema)


def tables(spark, **rows) -> PlayTables:
    return PlayTables(**{name: frame(spark, name, given) for name, given in rows.items()})


def game(gsis_id, home="AAA", away="BBB", year=2018, week=1, **more):
    start = KICKOFF + dt.timedelta(days=7 * (week - 1) + 364 * (year - 2018))
    return {"gsis_id": gsis_id, "season_year": year, "season_type": "Regular", "week": week, "home_team": home,
            "away_team": away, "start_time": start, "time_inserted": start, "time_updated": start, **more}


def play(gsis_id, play_id, team="AAA", **more):
    return {"gsis_id": gsis_id, "drive_id": 1, "play_id": play_id, "pos_team": team, "time_inserted": KICKOFF, **more}


def credit(gsis_id, play_id, player_id, team="AAA", **more):
    return {"gsis_id": gsis_id, "drive_id": 1, "play_id": play_id, "player_id": player_id, "team": team, **more}


def person(player_id, name, position="RB", team="AAA"):
    return {"player_id": player_id, "full_name": name, "position": position, "team": team, "status": "Active"}
