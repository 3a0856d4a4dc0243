"""The store switches all tables at once, and every report can be built from it."""

from __future__ import annotations

import tempfile

import pytest

from gridstats import jobs
from gridstats.plans import maintenance, roster
from gridstats.sources.store import Store
from gridstats.sources.tables import read_tables
from playdata import credit, game, person, play, tables


def _folder():
    return tempfile.mkdtemp(prefix="gridstats-store-")


def _contents(spark, store):
    stored = read_tables(spark, store)
    return {name: sorted(map(str, getattr(stored, name).collect())) for name in stored.names()}


def test_a_stopped_update_leaves_the_last_version(spark, odd_dir, sf_small, monkeypatch):
    store = _folder()
    first = sorted(map(str, jobs.nightly_store_update(spark, sf_small, store_dir=store).collect()))
    before = _contents(spark, store)

    for step, broken in ((maintenance, "store_deduped_player_plays"), (roster, "store_roster_changes")):
        def stop(*args):
            raise RuntimeError("stopped")

        with monkeypatch.context() as patched:
            patched.setattr(step, broken, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                jobs.nightly_store_update(spark, odd_dir, store_dir=store)
        assert _contents(spark, store) == before

    # Started again it goes through, and a second run on the same input leaves the same rows.
    assert sorted(map(str, jobs.nightly_store_update(spark, sf_small, store_dir=store).collect())) == first
    assert _contents(spark, store) == before


def test_nothing_shows_before_the_commit(spark):
    store = Store(spark, _folder())
    store.write("numbers", spark.range(3))
    assert Store(spark, store.folder).table("numbers") is None
    store.commit()
    later = Store(spark, store.folder)
    later.write("numbers", later.table("numbers").where("id > 0"))
    assert Store(spark, store.folder).table("numbers").count() == 3
    later.commit()
    assert Store(spark, store.folder).table("numbers").count() == 2


@pytest.mark.parametrize("name", [
    "weekly_report", "player_season_totals", "team_offense_ranking", "game_box_score", "plays_missing_counters",
    "unknown_possession_plays", "late_arriving_plays", "situational_usage", "approx_distinct_players_per_team",
    "drive_summary", "matchup_sheet", "apply_stat_corrections"])
def test_reports_read_the_store(spark, name):
    """The deliveries hold nothing to quarantine, so both sources give the same rows."""
    delivery, store = _folder(), _delivered_store(spark)
    made = _made_up_season(spark)
    for table in made.names():
        getattr(made, table).write.parquet(f"{delivery}/{table}.parquet")
    job = getattr(jobs, name)
    want = sorted(map(str, job(spark, delivery).collect()))
    assert sorted(map(str, job(spark, store).collect())) == want
    assert want or name in ("plays_missing_counters", "apply_stat_corrections")


def _made_up_season(spark):
    people = [person("00-1", "Ann Lee"), person("00-2", "Bo Roe", "WR"), person("00-3", "Cy Poe", "RB", "BBB")]
    games = [game(f"g{week}", week=week, home_score=week, away_score=0, finished=True) for week in (1, 2, 3)]
    plays, counters, credits = [], [], []
    for g in games:
        for number in range(1, 9):
            side, who = ("AAA", people[number % 4 // 2]) if number % 4 else ("BBB", people[2])
            gained = {"rushing_att": 1, "rushing_yds": number, "receiving_tar": number % 2}
            plays.append(play(g["gsis_id"], number, side, down=number % 4 + 1, yardline=f"OWN {20 + number}",
                              time=f"(Q1,{900 - 30 * number})", time_inserted=g["start_time"]))
            counters.append({**credit(g["gsis_id"], number, None), **gained})
            credits.append(credit(g["gsis_id"], number, who["player_id"], side, **gained))
    return tables(spark, game=games, play=plays, agg_play=counters, play_player=credits, player=people,
                  team=[{"team_id": "AAA", "city": "A", "name": "As"}])


_stores = {}


def _delivered_store(spark):
    if not _stores:
        delivery, _stores["season"] = _folder(), _folder()
        made = _made_up_season(spark)
        for table in made.names():
            getattr(made, table).write.parquet(f"{delivery}/{table}.parquet")
        jobs.load_play_by_play(spark, delivery, store_dir=_stores["season"]).collect()
    return _stores["season"]


def test_the_archive_holds_the_report_of_every_week(spark):
    delivery, store = _folder(), _delivered_store(spark)
    made = _made_up_season(spark)
    for table in made.names():
        getattr(made, table).write.parquet(f"{delivery}/{table}.parquet")
    archive = jobs.report_archive(spark, delivery, store_dir=_folder()).collect()
    assert {(r.season_year, r.week) for r in archive} == {(2018, 1), (2018, 2), (2018, 3)}
    for week in (1, 2, 3):
        report = jobs.weekly_report(spark, store, year=2018, week=week).collect()
        columns = ("section", "rank", "measure", "name", "team", "week", "value")
        pick = lambda rows: sorted(str([r[c] for c in columns]) for r in rows)
        assert pick(r for r in archive if r.week == week) == pick(report)


def test_a_missing_column_stops_the_reader(spark):
    delivery = _folder()
    made = _made_up_season(spark)
    made.play.withColumnRenamed("first_down", "1st_down").write.parquet(f"{delivery}/play.parquet")
    with pytest.raises(ValueError, match="first_down"):
        read_tables(spark, delivery, ("play",))
    with pytest.raises(FileNotFoundError, match="game"):
        read_tables(spark, delivery, ("game",))
