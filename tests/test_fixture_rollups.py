"""Hand-worked cases for the player and team rollups.

The tiny tables below are made up for the test: two clubs (AAA, BBB), four
games, fourteen plays and a few players chosen so that each rule of the
rollups changes a result.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import types as T

from gridstats.plans import catalog, leaderboards, players, teams, usage
from gridstats.sources import schemas
from gridstats.sources.tables import PlayTables

COUNTER_TYPES = (T.IntegerType,)


def _frame(spark, schema: T.StructType, rows: list[dict]):
    full = []
    for row in rows:
        values = []
        for field in schema.fields:
            if field.name in row:
                values.append(row[field.name])
            elif field.name == "drive_id":
                values.append(1)
            elif isinstance(field.dataType, COUNTER_TYPES) and field.name not in ("week", "season_year", "down",
                                                                                  "yards_to_go"):
                values.append(0)
            else:
                values.append(None)
        full.append(tuple(values))
    return spark.createDataFrame(full, schema)


GAMES = [
    dict(gsis_id="G1", season_year=2018, season_type="Regular", week=1, home_team="AAA", away_team="BBB"),
    dict(gsis_id="G2", season_year=2018, season_type="Regular", week=2, home_team="BBB", away_team="AAA"),
    dict(gsis_id="G3", season_year=2018, season_type="Preseason", week=1, home_team="AAA", away_team="BBB"),
    dict(gsis_id="G4", season_year=2017, season_type="Regular", week=1, home_team="AAA", away_team="BBB"),
]
PLAYERS = [
    dict(player_id="p1", full_name="Ash", position="RB"), dict(player_id="p2", full_name="Ash", position="RB"),
    dict(player_id="p3", full_name="Birch", position="RB"), dict(player_id="p4", full_name="Cedar", position="RB"),
    dict(player_id="p5", full_name="Dale", position="WR"), dict(player_id="p6", full_name="Elm", position="RB"),
    dict(player_id="p7", full_name=None, position="RB"),
]
# (gsis_id, play_id, pos_team, first_down, agg_play counters or None when the play has no counter row)
PLAYS = [
    ("G1", 1, "AAA", 1, dict(rushing_att=1, rushing_yds=12)),
    ("G1", 2, "AAA", 0, dict(rushing_att=1, rushing_yds=3, rushing_tds=1)),
    ("G1", 3, "AAA", 1, dict(passing_att=1, passing_yds=15, receiving_yds=15, passing_cmp_air_yds=10)),
    ("G1", 4, "AAA", 0, dict(passing_att=1, passing_incmp_air_yds=20)),
    ("G1", 5, "BBB", 0, dict(rushing_att=1, rushing_yds=-2)),
    ("G1", 6, "BBB", 0, dict()),
    ("G1", 7, "UNK", 0, dict()),
    ("G1", 8, "BBB", 0, dict(passing_att=1, passing_yds=8, receiving_yds=8, passing_cmp_air_yds=6)),
    ("G1", 9, "BBB", 0, dict(rushing_att=1, rushing_yds=4)),
    ("G1", 10, "AAA", 1, None),
    ("G1", 11, None, 0, dict()),
    ("G2", 1, "AAA", 0, dict(rushing_att=1, rushing_yds=7)),
    ("G3", 1, "AAA", 1, dict(rushing_att=1, rushing_yds=40)),
    ("G4", 1, "AAA", 1, dict(rushing_att=1, rushing_yds=60)),
]
PLAYER_PLAYS = [
    dict(gsis_id="G1", play_id=1, player_id="p1", team="AAA", rushing_att=1, rushing_yds=12),
    dict(gsis_id="G1", play_id=2, player_id="p2", team="AAA", rushing_att=1, rushing_yds=3, rushing_tds=1),
    dict(gsis_id="G1", play_id=3, player_id="p3", team="AAA", receiving_tar=1, receiving_rec=1, receiving_yds=15,
         receiving_yac_yds=5),
    dict(gsis_id="G1", play_id=3, player_id="p4", team="AAA"),
    dict(gsis_id="G1", play_id=3, player_id="p6", team="BBB"),
    dict(gsis_id="G1", play_id=4, player_id="p3", team="AAA", receiving_tar=1),
    dict(gsis_id="G1", play_id=5, player_id="p6", team="BBB", rushing_att=1, rushing_yds=-2),
    dict(gsis_id="G1", play_id=8, player_id="p5", team="BBB", receiving_tar=1, receiving_rec=1, receiving_yds=8,
         receiving_yac_yds=2),
    dict(gsis_id="G1", play_id=9, player_id="p7", team="BBB", rushing_att=1, rushing_yds=4),
    dict(gsis_id="G1", play_id=10, player_id="p1", team="AAA", rushing_att=1, rushing_yds=50),
    dict(gsis_id="G2", play_id=1, player_id="p1", team="AAA", rushing_att=1, rushing_yds=7),
    dict(gsis_id="G3", play_id=1, player_id="p1", team="AAA", rushing_att=1, rushing_yds=40),
    dict(gsis_id="G4", play_id=1, player_id="p1", team="AAA", rushing_att=1, rushing_yds=60),
]


@pytest.fixture(scope="module")
def tables(spark):
    plays = [dict(gsis_id=g, play_id=p, pos_team=t, first_down=f) for g, p, t, f, _ in PLAYS]
    counters = [dict(gsis_id=g, play_id=p, **c) for g, p, _, _, c in PLAYS if c is not None]
    return PlayTables(
        game=_frame(spark, schemas.GAME, GAMES),
        player=_frame(spark, schemas.PLAYER, PLAYERS),
        play=_frame(spark, schemas.PLAY, plays),
        agg_play=_frame(spark, schemas.AGG_PLAY, counters),
        play_player=_frame(spark, schemas.PLAY_PLAYER, PLAYER_PLAYS),
    )


def _by_name(rows):
    return {(r.full_name, r.team): r for r in rows}


def test_week_one_running_backs(tables):
    rows = _by_name(players.player_week_totals(tables, year=2018, position="RB", week=1).collect())
    assert set(rows) == {("Ash", "AAA"), ("Birch", "AAA"), ("Cedar", "AAA"), ("Elm", "BBB")}
    ash, birch, cedar, elm = rows["Ash", "AAA"], rows["Birch", "AAA"], rows["Cedar", "AAA"], rows["Elm", "BBB"]
    assert (ash.total_yds, ash.total_tds, ash.first_down, ash.yards_per_carry) == (15, 1, 1, 7.5)
    assert ash.yards_per_tar is None and ash.avg_depth_of_rec is None
    assert (birch.total_yds, birch.first_down, birch.yards_per_tar, birch.avg_depth_of_tar) == (15, 1, 7.5, 15.0)
    assert (birch.yards_per_rec, birch.avg_depth_of_rec) == (15.0, 30.0)
    assert (cedar.total_yds, cedar.first_down, cedar.depth_of_tar) == (0, 1, 10)
    assert cedar.avg_depth_of_tar is None
    assert (elm.total_yds, elm.yards_per_carry) == (-2, -2.0)


def test_leaderboard_order_ties_and_zero_denominators(tables):
    board = leaderboards.weekly_stat(tables, year=2018, week=1, position="RB", stat="total_yds").collect()
    assert [(r.rank, r.full_name) for r in board] == [(1, "Ash"), (2, "Birch"), (3, "Cedar"), (4, "Elm")]
    assert board[0].__fields__ == ["full_name", "team", "year", "week", "rank", "total_yds",
                                   *catalog.ALL_STATS]
    depth = leaderboards.weekly_stat(tables, year=2018, week=1, position="RB", stat="avg_depth_of_tar").collect()
    assert depth[0].full_name == "Birch" and depth[-1].avg_depth_of_tar is None


def test_infinite_ratios_on_request(tables):
    rows = _by_name(players.player_week_totals(tables, year=2018, position="RB", week=1, zero_div="inf").collect())
    assert math.isinf(rows["Cedar", "AAA"].avg_depth_of_tar)
    assert rows["Ash", "AAA"].avg_depth_of_tar is None


def test_all_weeks_keep_week_as_key_and_season_type_filters(tables):
    rows = players.player_week_totals(tables, year=2018, position="RB", week=0).collect()
    assert len(rows) == 5
    assert sorted(r.total_yds for r in rows if r.full_name == "Ash") == [7, 15]
    pre = players.player_week_totals(tables, year=2018, position="RB", week=0, season_type="Preseason").collect()
    assert [(r.full_name, r.total_yds) for r in pre] == [("Ash", 40)]


def test_team_week_one(tables):
    rows = {r.pos_team: r for r in teams.team_week_totals(tables, year=2018, week=1).collect()}
    assert set(rows) == {"AAA", "BBB"}
    aaa, bbb = rows["AAA"], rows["BBB"]
    assert (aaa.total_offense_yds, aaa.total_offense_tds, aaa.play_count, aaa.first_down) == (30, 1, 4, 2)
    assert (aaa.rush_pct, aaa.pass_pct, aaa.passing_yds) == (0.5, 0.5, 15)
    assert (bbb.total_offense_yds, bbb.play_count, bbb.rush_pct, bbb.pass_pct) == (10, 4, 0.5, 0.25)
    ranking = teams.team_offense_ranking(tables, year=2018, week=1).collect()
    assert [(r.rank, r.pos_team) for r in ranking] == [(1, "AAA"), (2, "BBB")]


def test_null_counters_sum_to_zero_and_null_operands_stay_null(spark, tables):
    nulls = _frame(spark, schemas.PLAY_PLAYER, [
        dict(gsis_id="G2", play_id=1, player_id="p3", team="AAA", rushing_att=None, rushing_yds=None,
             receiving_yds=None),
    ])
    with_nulls = tables.with_tables(play_player=tables.play_player.unionByName(nulls))
    rows = players.player_plays(with_nulls, year=2018, position="RB", week=2).collect()
    birch = [r for r in rows if r.player_id == "p3"][0]
    assert birch.total_yds is None
    weekly = _by_name(players.player_week_totals(with_nulls, year=2018, position="RB", week=2).collect())
    assert weekly["Birch", "AAA"].rushing_att == 0 and weekly["Birch", "AAA"].total_yds == 0


def test_unknown_stat_or_position_is_rejected_before_reading(tables):
    with pytest.raises(ValueError, match="choose one of"):
        leaderboards.weekly_stat(tables, year=2018, week=1, position="RB", stat="avg_depth_of_rec")
    with pytest.raises(ValueError, match="choose one of"):
        leaderboards.weekly_stat(tables, year=2018, week=1, position="QB", stat="total_yds")


def test_all_boards_equal_single_boards(tables):
    long = leaderboards.all_leaderboards(tables, year=2018, week=1, position="RB").collect()
    for stat in catalog.BOARDS:
        single = leaderboards.weekly_stat(tables, year=2018, week=1, position="RB", stat=stat).collect()
        mine = sorted((r for r in long if r.stat == stat), key=lambda r: r.rank)
        assert [(r.rank, r.full_name, r.team) for r in mine] == [(r.rank, r.full_name, r.team) for r in single]
        for a, b in zip(mine, single):
            value = getattr(b, stat)
            assert (a.value is None and value is None) or a.value == float(value)
            for c in catalog.ALL_STATS:
                shown = c in catalog.companions(stat, "RB")
                assert getattr(a, c) == (getattr(b, c) if shown else None)


def test_player_season_report_weeks_and_total(tables):
    # "  ash " matches both Ash ids after trimming and ignoring case; they merge as one name on AAA.
    rows = players.player_season_report(tables, year=2018, name="  ash ").collect()
    by_week = {r.week: r for r in rows}
    assert set(by_week) == {1, 2, None}
    assert all((r.full_name, r.team, r.year) == ("Ash", "AAA", 2018) for r in rows)
    assert (by_week[1].rushing_att, by_week[1].rushing_yds, by_week[1].total_tds) == (2, 15, 1)
    assert (by_week[2].rushing_att, by_week[2].rushing_yds) == (1, 7)
    assert (by_week[None].rushing_att, by_week[None].total_yds, by_week[None].total_tds) == (3, 22, 1)
    assert by_week[None].receiving_tar == 0


def test_player_season_report_accents_count_and_no_match_is_empty(tables, spark):
    renamed = tables.player.replace("Birch", "Bírch", subset=["full_name"])
    accented = tables.with_tables(player=renamed)
    assert players.player_season_report(accented, year=2018, name="birch").count() == 0
    rows = players.player_season_report(accented, year=2018, name="BÍRCH").collect()
    assert {(r.full_name, r.week) for r in rows} == {("Bírch", 1), ("Bírch", None)}
    assert players.player_season_report(tables, year=2018, name="Nobody").count() == 0


def test_season_leader_name_breaks_ties_by_name(tables):
    # Ash (AAA) totals 22 yards in the 2018 regular season, ahead of Birch's 15.
    assert players.season_leader_name(tables, year=2018).collect()[0].name == "ash"


def test_weekly_change_leaders_compare_with_previous_played_week(tables):
    rows = {r.stat: r for r in usage.weekly_change_leaders(tables, year=2018, week=2, position="RB").collect()}
    assert set(rows) == {"rushing_att", "receiving_tar", "receiving_rec", "total_yds"}
    ash = rows["total_yds"]
    assert (ash.full_name, ash.team, ash.prev_week, ash.current, ash.previous, ash.change, ash.rank) == (
        "Ash", "AAA", 1, 7, 15, -8, 1)
    assert (rows["rushing_att"].current, rows["rushing_att"].previous, rows["rushing_att"].change) == (1, 2, -1)
    # Week 1 has no earlier week, so nobody has a change to report.
    assert usage.weekly_change_leaders(tables, year=2018, week=1, position="RB").count() == 0
