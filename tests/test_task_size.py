"""Tasks keep to a bounded share of a table, however large it grows."""

from __future__ import annotations

from gridstats.operators import keys
from gridstats.plans import forecasts, maintenance, reports
from gridstats.sources import store as stores
from gridstats.sources.store import MOST_TASK_BYTES, TASK_SIZE, Store, small_tasks
from gridstats.sources.tables import PlayTables, read_tables
from playdata import credit, frame, game, person, play


def test_repeats_are_not_collected_before_copies_meet(spark):
    deduped = maintenance.dedupe_player_plays(frame(spark, "play_player", [credit("g1", 1, "p1")] * 2))
    assert deduped.count() == 1
    plan = deduped._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan.rsplit("Exchange", 1)[1]


def test_small_tasks_hold_only_while_active_and_keep_smaller_settings(spark):
    before = spark.conf.get(TASK_SIZE, None)
    with small_tasks(spark):
        assert int(spark.conf.get(TASK_SIZE)) == MOST_TASK_BYTES
    assert spark.conf.get(TASK_SIZE, None) == before
    spark.conf.set(TASK_SIZE, "8m")
    try:
        with small_tasks(spark):
            assert spark.conf.get(TASK_SIZE) == "8m"
    finally:
        spark.conf.unset(TASK_SIZE)


def test_plays_of_other_positions_are_dropped_before_the_shuffle(spark, monkeypatch, tmp_path):
    """Made-up credits of two backs, a receiver, an unknown player and none; the archive ranks backs only."""
    people = [person("p1", "Ann Able"), person("p2", "Bo Best", "WR"), person("p3", None), person(None, "Cy Cole")]
    credits = [credit("g1", 1, who, rushing_att=1, rushing_yds=3) for who in ("p1", "p1", "p2", "p3", "p9", None)]
    rows = {"game": [game("g1")], "play": [play("g1", 1)], "agg_play": [{"gsis_id": "g1", "drive_id": 1, "play_id": 1}],
            "play_player": credits, "player": people, "team": [{"team_id": "AAA"}]}
    for name, given in rows.items():
        frame(spark, name, given).write.parquet(f"{tmp_path}/{name}.parquet")
    tables = read_tables(spark, str(tmp_path))
    usual = reports.weekly_reports(tables)
    plan = usual._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(stores, "LEAST_FILTERED", "0")
    before = spark.conf.get(stores.FILTERED_SIZE)
    with stores.early_filters(spark):
        early = reports.weekly_reports(tables)
        filtered = early._jdf.queryExecution().optimizedPlan().toString()
        found = sorted(map(str, early.collect()))
    assert spark.conf.get(stores.FILTERED_SIZE) == before
    assert "xxhash64(player_id" not in plan and "xxhash64(player_id" in filtered.split("bloom_filter_agg")[0]
    assert found == sorted(map(str, usual.collect()))
    assert {r.name for r in usual.collect() if r.name} == {"Ann Able"}


def test_tasks_by_play_grow_in_number(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 2)
    rows = frame(spark, "play_player", [credit("g1", n, "p1") for n in range(50)])
    assert keys.by_play(rows).rdd.getNumPartitions() == 25


def test_one_write_separates_the_rows_left_out(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, 7, "ok"), (2, 7, "bad")], "id int, week int, reason string")
    kept, others = store.write_split("numbers", rows, ["week"], by="reason", keep="ok")
    assert [tuple(r) for r in kept.collect()] == [(1, 7)]
    assert [(r.id, r.reason) for r in others.collect()] == [(2, "bad")]
    none, _ = store.write_split("numbers", rows.where("reason = 'bad'"), by="reason", keep="ok")
    assert none.count() == 0


def test_a_large_matchup_sheet_is_not_shuffled_once_built(spark, monkeypatch):
    rows = {"game": [game("g1"), game("g2", week=2)], "play": [play("g1", 1)], "player": [person("p1", "Ann Able")] * 2,
            "play_player": [credit("g1", 1, "p1", rushing_yds=30)], "agg_play": [{"gsis_id": "g1", "drive_id": 1, "play_id": 1}]}
    tables = PlayTables(**{name: frame(spark, name, given) for name, given in rows.items()})
    assert forecasts.sheet_tasks(tables) == 0
    monkeypatch.setattr(forecasts, "LARGE_SHEET", 0)
    large = forecasts.matchup_sheet(tables, tasks=forecasts.sheet_tasks(tables))
    assert "Exchange" not in large._jdf.queryExecution().executedPlan().toString().split("Join", 1)[0]
    small = forecasts.matchup_sheet(tables)
    assert large.count() == 4 and sorted(map(str, large.collect())) == sorted(map(str, small.collect()))


def test_codes_and_repeats_are_mended_in_one_shuffle_and_write(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    rows = frame(spark, "play_player", [credit("g1", 1, "p1", team=team) for team in ("OLD", "NEW", "NEW")])
    stored = maintenance.store_deduped_player_plays(store, rows, frame(spark, "game", [game("g1")]), {"OLD": "NEW"})
    assert [r.team for r in stored.collect()] == ["NEW"]
    again = maintenance.dedupe_player_plays(store.table("play_player"))
    assert again._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_a_load_judges_rows_in_the_week_where_they_are_written(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 2)
    plans = {}

    class Watched(Store):
        def write_split(self, name, rows, *args, **options):
            if options.get("gathered"):
                plans[name] = rows._jdf.queryExecution().executedPlan().toString()
            return super().write_split(name, rows, *args, **options)

    rows = {"game": [game("g1")], "play": [play("g1", 1)], "player": [], "team": [],
            "agg_play": [{"gsis_id": "g1", "drive_id": 1, "play_id": n} for n in (1, 2)],
            "play_player": [credit("g1", n, "p1") for n in (1, 1, 2)] + [credit("g9", 1, "p1")]}
    tables = PlayTables(**{name: frame(spark, name, given) for name, given in rows.items()})
    stored, held = maintenance.store_delivery(Watched(spark, str(tmp_path)), tables)
    assert stored["agg_play"].count() == stored["play_player"].count() == 1
    assert sorted((r.table_name, r.reason) for r in held.collect()) == [
        ("agg_play", "no_play"), ("play_player", "no_play"), ("play_player", "no_play"), ("play_player", "repeat")]
    for name in ("agg_play", "play_player"):
        assert keys.WEEK_PART in plans[name].split("Exchange", 1)[1].splitlines()[0]
