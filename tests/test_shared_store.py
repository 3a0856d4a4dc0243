"""Jobs that share one store keep each other's rows, and empty deliveries and reports are stored as such."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from gridstats import __main__ as command_line
from gridstats import jobs
from gridstats.plans import maintenance, reports, roster
from gridstats.sources import schemas
from gridstats.sources.store import Store
from gridstats.sources.tables import read_store, read_tables

WEEK = ["season_year", "season_type", "week"]


def _rows_per_season(spark, store):
    tables = read_store(spark, store, ("game", "play", "play_player"))
    return {name: dict(getattr(tables, name).groupBy("season_year").count().collect()) for name in tables.names()}


def test_a_sequence_of_jobs_keeps_every_season_and_an_emptied_week_loses_its_plays(spark, sf_small):
    store = tempfile.mkdtemp(prefix="gridstats-store-")
    jobs.load_play_by_play(spark, sf_small, store_dir=store).collect()
    loaded = _rows_per_season(spark, store)
    jobs.rename_team_codes(spark, sf_small, store_dir=store).collect()
    jobs.dedupe_player_plays(spark, sf_small, store_dir=store).collect()
    jobs.upsert_game_state(spark, sf_small, store_dir=store).collect()
    assert _rows_per_season(spark, store) == loaded
    stored = read_store(spark, store, ("game",)).game
    assert stored.where(F.col("home_team").isin(list(maintenance.DEFAULT_CODE_MAP))).isEmpty()

    # One week is delivered again, with its games but without plays.
    source = read_tables(spark, sf_small, ("game", "play", "agg_play", "play_player"))
    plays = read_store(spark, store, ("play",)).play
    week = plays.select(*WEEK).where("season_year = 2018").first()
    gone = plays.where(F.struct(*WEEK) == F.struct(*map(F.lit, week))).count()
    games = source.game.join(spark.createDataFrame([week], "season_year int, season_type string, week int"), WEEK)
    empty = {name: getattr(source, name).limit(0) for name in ("play", "agg_play", "play_player")}
    status = maintenance.refresh_weeks(spark, source.with_tables(game=games, **empty), store).collect()
    assert [(r.status, r.plays) for r in status] == [("replaced", 0)]
    now = _rows_per_season(spark, store)
    assert gone > 0 and now["play"].get(2018, 0) == loaded["play"][2018] - gone
    assert now["game"] == loaded["game"]
    assert {y: n for y, n in now["play"].items() if y != 2018} == {y: n for y, n in loaded["play"].items() if y != 2018}


def test_a_clean_delivery_loads(spark, sf_small):
    delivery, store = (tempfile.mkdtemp(prefix="gridstats-clean-") for _ in range(2))
    tables = read_tables(spark, sf_small)
    tables.game.limit(2).write.parquet(f"{delivery}/game.parquet")
    for name in ("play", "agg_play", "play_player"):
        getattr(tables, name).limit(0).write.parquet(f"{delivery}/{name}.parquet")
    for name in ("player", "team"):
        getattr(tables, name).write.parquet(f"{delivery}/{name}.parquet")
    report = {r.table_name: r for r in jobs.load_play_by_play(spark, delivery, store_dir=store).collect()}
    assert report["game"].rows_written == 2
    assert all(r.rows_quarantined == 0 for r in report.values())


def test_a_report_without_rows_replaces_the_earlier_one(spark):
    store = tempfile.mkdtemp(prefix="gridstats-report-")
    row = ("team_offense", 1, "play_count", None, "CCC", 2018, 3, 7.0)
    full = spark.createDataFrame([row], "section string, rank int, measure string, name string, team string, "
                                        "year int, week int, value double")
    args = {"year": 2018, "week": 3, "season_type": "Regular"}
    assert reports.store_report(full.limit(0), store, **args).collect() == []
    assert [tuple(r) for r in reports.store_report(full, store, **args).collect()] == [row]
    assert reports.store_report(full.limit(0), store, **args).collect() == []


def test_team_rows_of_the_report_have_no_player_name(spark, sf_small):
    report = jobs.weekly_report(spark, sf_small, store_dir=tempfile.mkdtemp(prefix="gridstats-report-")).collect()
    teams = [r for r in report if r.section == "team_offense"]
    assert teams and all(r.name is None and r.team for r in teams)


def test_a_late_roster_change_does_not_undo_a_newer_one(spark):
    # Made-up player and changes.
    store = Store(spark, tempfile.mkdtemp(prefix="gridstats-roster-"))
    player = spark.createDataFrame([("00-0000001", "Ann Lee", "AAA", "RB", "ACT")],
                                   "player_id string, full_name string, team string, position string, status string")

    def merge(change_id, team, day):
        at = dt.datetime(2018, 9, day)
        change = (change_id, "00-0000001", team, "RB", "ACT", "feed", at, at)
        log = spark.createDataFrame([change], schemas.SCHEMAS["roster_change"])
        return [(r.team, r.changed_at.day) for r in roster.store_roster_changes(store, player, log).collect()]

    assert merge(2, "BBB", 9) == [("BBB", 9)]
    assert merge(1, "CCC", 3) == [("BBB", 9)]
    assert merge(9, "DDD", 20) == [("DDD", 20)]
    assert merge(3, "EEE", 20) == [("DDD", 20)]


def test_the_command_line_offers_only_jobs_that_return_tables():
    names = command_line.job_names()
    assert "leaderboard" in names and "top_total_yds_rb" in names
    assert "latest_played_week" not in names
