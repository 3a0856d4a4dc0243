"""Boards from charted plays on a few made-up plays, with repeats, gaps and unidentified players."""

from __future__ import annotations

from gridstats.plans import charting
from gridstats.plans.players import quarterback_week_ratings
from gridstats.sources.schemas import UNIDENTIFIED_PLAYER as UNKNOWN
from playdata import credit, game, person, play, tables

PEOPLE = [person("00-1", "Ann Lee"), person("00-2", "Bo Roe", "WR"), person("00-3", None), person(UNKNOWN, "Unknown Player", "UNK")]


def test_snaps_count_charted_plays_once(spark):
    plays = [play("g1", n, down=down) for n, down in ((1, 1), (2, 1), (3, 2), (4, 3), (5, None), (6, 1))]
    charts = [(1, ["00-1", "00-2", "00-1"]), (1, ["00-1", "00-2", "00-1"]), (2, ["00-1", UNKNOWN]), (3, ["00-2"]),
              (4, None), (5, ["00-1"]), (99, ["00-1"])]
    made = tables(spark, game=[game("g1"), game("g2", year=2017)], play=[*plays, play("g2", 1, down=1), play("g1", 7, "UNK", down=1)],
                  player=PEOPLE, participation=[{"gsis_id": "g1", "play_id": n, "players": who} for n, who in charts])
    got = {r.full_name: r for r in charting.snap_share(made, year=2018).collect()}
    assert set(got) == {"Ann Lee", "Bo Roe"}
    # Plays 1 to 3 are charted snaps; 4 has no list, 5 no down, 6 no chart.
    assert {r.team_snaps for r in got.values()} == {3}
    assert (got["Ann Lee"].snaps, got["Ann Lee"].down1_share, got["Ann Lee"].down2_share) == (2, 1.0, 0.0)
    assert (got["Bo Roe"].snaps, got["Bo Roe"].down1_share, got["Bo Roe"].down3_share) == (2, 0.5, None)


def test_either_source_can_name_the_runner(spark):
    run = {"rushing_att": 1}
    credits = [credit("g1", 1, "00-1", **run), credit("g1", 2, UNKNOWN, **run), credit("g1", 3, "00-1", **run),
               credit("g1", 4, "00-1", **run), credit("g1", 4, "00-2", **run), credit("g1", 5, UNKNOWN, **run), credit("g1", 6, "00-1", **run)]
    contact = [(1, "00-1", 4), (1, "00-1", 4), (2, "00-1", -2), (3, UNKNOWN, 5), (4, UNKNOWN, 50), (5, UNKNOWN, 60),
               (6, "00-1", None), (77, "00-1", 70)]
    made = tables(spark, game=[game("g1")], play=[play("g1", n) for n in range(1, 7)], play_player=credits, player=PEOPLE,
                  carry_contact=[{"gsis_id": "g1", "play_id": n, "player_id": who, "yards_after_contact": y} for n, who, y in contact])
    got = charting.yards_after_first_contact(made, year=2018).collect()
    # 1, 2 and 6 by the chart, 3 by the only credited runner; 4 is ambiguous, 5 unknown to both, 77 no play.
    assert [tuple(r) for r in got] == [("Ann Lee", "AAA", 2018, 1, 4, 7, 7 / 3)]


def test_passer_rating_of_known_games(spark):
    people = [person("00-1", "Perfect", "QB"), person("00-2", "Worst", "QB"), person("00-3", "Runner", "QB")]
    passes = [credit("g1", 1, "00-1", passing_att=20, passing_cmp=16, passing_yds=250, passing_tds=3),
              credit("g1", 2, "00-2", passing_att=10, passing_cmp=2, passing_yds=10, passing_int=2),
              credit("g1", 3, "00-3", rushing_att=1)]
    made = tables(spark, game=[game("g1")], play=[play("g1", n) for n in (1, 2, 3)], player=people, play_player=passes,
                  agg_play=[credit("g1", n, None) for n in (1, 2, 3)])
    got = {r.full_name: r.passer_rating for r in quarterback_week_ratings(made, year=2018).collect()}
    assert round(got["Perfect"], 1) == 158.3 and got["Worst"] == 0.0 and got["Runner"] is None
