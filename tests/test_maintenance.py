"""Maintenance jobs: idempotent seeding, renames, loads and week refreshes."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import functions as F

from gridstats import jobs
from gridstats.plans import maintenance, quality
from gridstats.sources.tables import read_store, read_tables
from playdata import credit, frame, game, person, play


def _store():
    return tempfile.mkdtemp(prefix="gridstats-store-")


def test_seed_is_idempotent_and_existing_rows_win(spark, sf_small):
    store = _store()
    cands = [("JNP", "Elsewhere", "Other"), ("NEW", "Newtown", "News"), ("NEW", "Second", "Ignored")]
    first = jobs.seed_missing_teams(spark, sf_small, candidates=cands, store_dir=store).collect()
    second = jobs.seed_missing_teams(spark, sf_small, candidates=cands, store_dir=store).collect()
    assert sorted(first) == sorted(second)
    by_id = {r.team_id: r for r in second}
    assert len(second) == 34
    assert by_id["NEW"].city == "Newtown"
    assert by_id["JNP"].city == "Junipera"


def test_rename_rewrites_tables_and_second_rename_changes_nothing(spark, sf_small):
    store = _store()
    summary = jobs.rename_team_codes(spark, sf_small, store_dir=store).collect()
    renamed = read_store(spark, store, ("game", "play", "play_player"))
    again = maintenance.code_rename_summary(renamed, maintenance.DEFAULT_CODE_MAP).collect()
    assert again == []
    legacy = renamed.game.where(F.col("home_team").isin(list(maintenance.DEFAULT_CODE_MAP))).count()
    assert legacy == 0
    assert all(r.rows_changed > 0 for r in summary)


def test_load_accounts_for_every_row_and_rerun_gives_same_store(spark, odd_dir):
    store = _store()
    first = {r.table_name: r for r in jobs.load_play_by_play(spark, odd_dir, store_dir=store).collect()}
    for r in first.values():
        assert r.rows_read == r.rows_written + r.rows_quarantined
    assert first["play_player"].rows_quarantined > 0
    stored_pp = read_store(spark, store, ("play_player",)).play_player
    assert {"season_year", "season_type", "week"} <= set(stored_pp.columns)
    second = {r.table_name: r for r in jobs.load_play_by_play(spark, odd_dir, store_dir=store).collect()}
    assert first == second


def test_full_load_replaces_weeks_the_new_delivery_lacks(spark, sf_small):
    store = _store()
    jobs.load_play_by_play(spark, sf_small, store_dir=store).collect()
    # A smaller delivery: the same tables cut to the 2018 season.
    delivery = _store()
    tables = read_tables(spark, sf_small)
    season = tables.game.where(F.col("season_year") == 2018)
    season.write.parquet(f"{delivery}/game.parquet")
    for name in ("play", "agg_play", "play_player"):
        getattr(tables, name).join(season.select("gsis_id"), "gsis_id", "left_semi").write.parquet(
            f"{delivery}/{name}.parquet")
    for name in ("player", "team"):
        getattr(tables, name).write.parquet(f"{delivery}/{name}.parquet")
    jobs.load_play_by_play(spark, delivery, store_dir=store).collect()
    for name in ("game", "play", "play_player"):
        years = {r[0] for r in getattr(read_store(spark, store), name).select("season_year").distinct().collect()}
        assert years == {2018}, name
    # One file per week partition, not one per writing task and week.
    stored = read_store(spark, store).play_player
    assert len(stored.inputFiles()) == stored.select("season_year", "season_type", "week").distinct().count()


def test_refresh_rejects_week_missing_a_stored_game(spark, sf_mid):
    store = _store()
    full = read_tables(spark, sf_mid, ("game", "play", "agg_play", "play_player"))
    maintenance.refresh_weeks(spark, full, store).collect()
    before = spark.read.parquet(f"{store}/play").count()
    week = full.game.where(F.col("season_year") == 2018).select("season_year", "season_type", "week").first()
    week_games = full.game.join(spark.createDataFrame([week]), ["season_year", "season_type", "week"])
    dropped = week_games.select("gsis_id").first().gsis_id
    partial = full.with_tables(game=week_games.where(F.col("gsis_id") != dropped))
    status = maintenance.refresh_weeks(spark, partial, store).collect()
    if week_games.count() > 1:
        assert [r.status for r in status] == ["rejected"]
    assert spark.read.parquet(f"{store}/play").count() == before
    # Delivering the same week whole replaces it without changing the row count.
    whole = full.with_tables(game=week_games)
    assert [r.status for r in maintenance.refresh_weeks(spark, whole, store).collect()] == ["replaced"]
    assert spark.read.parquet(f"{store}/play").count() == before


def test_nightly_job_rerun_does_not_duplicate(spark, sf_mid):
    store = _store()
    a = jobs.nightly_report_job(spark, sf_mid, store_dir=store).collect()
    b = jobs.nightly_report_job(spark, sf_mid, store_dir=store).collect()
    assert sorted(a) == sorted(b)
    assert spark.read.parquet(f"{store}/weekly_report").count() == len(a)
    html = spark.read.parquet(f"{store}/weekly_report_html").collect()
    assert len(html) == 4
    assert all(h.html.startswith("<!DOCTYPE html>") and h.html.endswith("</html>") for h in html)


def test_key_validation_quarantines_exactly_the_counted_rows(spark, odd_dir):
    store = _store()
    counts = {r.rule: r for r in jobs.validate_play_keys(spark, odd_dir, store_dir=store).collect()}
    assert set(counts) == {rule for rule, _ in quality.KEY_RULES}
    held = spark.read.parquet(f"{store}/key_violations")
    per_rule = {r.rule: r["count"] for r in held.groupBy("rule").count().collect()}
    assert {rule: r.violations for rule, r in counts.items() if r.violations} == per_rule
    # The odd tables carry repeated deliveries and rows without partners.
    assert counts["player_play_exact_repeat"].violations > 0
    assert counts["player_play_no_play"].violations > 0
    assert all(h.table_name == counts[h.rule].table_name for h in held.select("rule", "table_name").distinct().collect())


def test_key_rules_on_odd_rows_with_one_scan_of_each_table(spark, tmp_path):
    """Made-up rows with repeated and missing keys; a row can break several rules."""
    rows = {
        "game": [game("g1"), game("g1"), game(None)],
        "play": [play("g1", 1, description="a"), play("g1", 1, description="b"), play("g1", 2), play("g2", 1),
                 play(None, 3), play(None, 3), play("g1", None)],
        "agg_play": [{"gsis_id": g, "drive_id": d, "play_id": 1} for g, d in (("g1", 1), ("g1", 1), ("g1", 2), (None, 1))],
        "play_player": [credit("g1", 1, "p1")] * 3 + [credit("g1", 1, "p1", rushing_yds=5), credit("g1", 9, "p1"),
                                                      credit(None, 3, "p9"), credit(None, 3, "p9"), credit("g1", 2, None)],
        "player": [person("p1", "Ann Able"), person("p1", "Ann Able"), person(None, "Bo Best")],
    }
    for name, given in rows.items():
        frame(spark, name, given).write.parquet(f"{tmp_path}/{name}.parquet")
    found = quality.key_violations(read_tables(spark, str(tmp_path), tuple(rows)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet [^\n]*,description#", plan)) == 1
    held = [(r.rule, r.table_name) for r in found.collect()]
    assert {rule: held.count((rule, table)) for rule, table in quality.KEY_RULES} == {
        "play_key_repeat": 2, "agg_key_repeat": 1, "player_play_exact_repeat": 3, "player_play_no_play": 3,
        "play_no_agg": 5, "play_no_game": 3, "player_play_no_player": 3}
    # Of two plays with one key, the one with the later text is the repeat.
    assert found.where("rule = 'play_key_repeat' AND row LIKE '%\"description\":\"b\"%'").count() == 1


def test_game_state_merge_is_stored_and_a_second_merge_changes_nothing(spark, odd_dir):
    store = _store()
    first = sorted(jobs.upsert_game_state(spark, odd_dir, store_dir=store).collect())
    second = sorted(jobs.upsert_game_state(spark, odd_dir, store_dir=store).collect())
    assert first == second
    assert sorted(read_store(spark, store, ("game",)).game.select(*first[0].asDict()).collect()) == first
    source = {r.gsis_id: r for r in read_tables(spark, odd_dir, ("game",)).game.collect()}
    assert len(first) == len(source)
    changed = [r for r in first if r.time_updated != source[r.gsis_id].time_updated]
    assert changed and all(r.time_updated > source[r.gsis_id].time_updated for r in changed)
