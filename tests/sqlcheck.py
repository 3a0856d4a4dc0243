"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("team", "game", "player", "play", "agg_play", "play_player", "game_feed", "roster_change",
          "participation", "carry_contact")


def duck_connection(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')"
        )
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized_rows(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_matches_sql(df, sql: str, source_dir: str) -> int:
    con = duck_connection(source_dir)
    result = con.execute(sql)
    expected_cols = [d[0] for d in result.description]
    expected = normalized_rows(result.fetchall())
    assert df.columns == expected_cols, (df.columns, expected_cols)
    actual = normalized_rows(tuple(r) for r in df.collect())
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert a == e, (a, e)
    return len(actual)
