"""Laws between rollups: every-week results are the union of single weeks; seasons sum the weeks."""

from __future__ import annotations

from collections import defaultdict

import pytest

from gridstats.plans import players, teams
from gridstats.sources.tables import read_tables


@pytest.fixture(scope="module")
def tables(spark, sf_mid):
    return read_tables(spark, sf_mid, ("game", "play", "agg_play", "play_player", "player"))


def _weeks(df):
    return sorted(r[0] for r in df.select("week").distinct().collect())


def test_player_weeks_are_the_union_of_single_weeks(tables):
    every = players.player_week_totals(tables, year=2018, position="WR", week=0)
    union = sorted(
        row for week in _weeks(every)
        for row in players.player_week_totals(tables, year=2018, position="WR", week=week).collect()
    )
    assert union == sorted(every.collect())
    assert union


def test_team_weeks_are_the_union_of_single_weeks(tables):
    every = teams.team_week_totals(tables, year=2018, week=0)
    union = sorted(
        row for week in _weeks(every) for row in teams.team_week_totals(tables, year=2018, week=week).collect()
    )
    assert union == sorted(every.collect())
    assert union


def test_season_totals_sum_the_weeks(tables):
    weekly = players.player_week_totals(tables, year=2018, position="RB", week=0).collect()
    season = {(r.full_name, r.team): r for r in
              players.player_season_totals(tables, year=2018, position="RB").collect()}
    sums = defaultdict(lambda: defaultdict(int))
    for r in weekly:
        for m in players.MEASURES:
            sums[(r.full_name, r.team)][m] += r[m]
    assert set(sums) == set(season)
    for key, measures in sums.items():
        assert all(season[key][m] == v for m, v in measures.items()), key
