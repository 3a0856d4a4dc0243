"""Physical plan shape: pushdown, top-k, shuffles and no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest

from gridstats import jobs
from gridstats.plans import players
from gridstats.sources.tables import read_store, read_tables


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture()
def no_auto_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_season_and_position_filters_reach_the_scans(spark, sf_mid):
    plan = plan_text(jobs.player_week_totals(spark, sf_mid))
    assert "EqualTo(season_year,2018)" in plan
    assert "EqualTo(season_type,Regular)" in plan
    assert "EqualTo(position,RB)" in plan


def test_stored_fact_tables_are_shuffled_once_each_on_the_play_key(spark, sf_small, no_auto_broadcast):
    store = tempfile.mkdtemp(prefix="gridstats-store-")
    jobs.load_play_by_play(spark, sf_small, store_dir=store)
    stored = read_store(spark, store)
    plan = plan_text(players.player_week_totals(stored, year=2018, position="RB"), "simple")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # play_player, play and agg_play; then sums per player and game, the player join and the final sums.
    assert sum("play_id" in line for line in exchanges) == 3, plan
    assert len(exchanges) == 7, plan
    assert "coalesce((drive_id" in plan and "coalesce((team" in plan
    # Below the player join sits the per-game aggregate, not raw play rows.
    lines = plan.splitlines()
    join_at = next(i for i, line in enumerate(lines) if "SortMergeJoin [player_id" in line)
    assert any("HashAggregate(keys=[player_id" in line for line in lines[join_at:])


@pytest.mark.parametrize("name", ["fantasy_points_week", "situational_usage", "target_share", "player_game_totals",
                                  "expected_fantasy_points"])
def test_players_are_joined_to_sums_not_to_raw_rows(spark, sf_small, no_auto_broadcast, name):
    lines = plan_text(getattr(jobs, name)(spark, sf_small), "simple").splitlines()
    player_join = next(i for i, line in enumerate(lines) if "SortMergeJoin [player_id" in line)
    play_join = next(i for i, line in enumerate(lines) if "SortMergeJoin [gsis_id" in line)
    assert any("HashAggregate(keys=[player_id" in line for line in lines[player_join:play_join])


def test_single_board_uses_top_k_without_a_global_sort(spark, sf_mid):
    plan = plan_text(jobs.top_total_yds_rb(spark, sf_mid), "simple")
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_all_boards_limit_each_board_before_the_shuffle(spark, sf_mid):
    plan = plan_text(jobs.all_position_leaderboards(spark, sf_mid), "simple")
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["player_week_totals", "team_week_totals", "all_position_leaderboards",
                                  "weekly_report", "situational_usage", "description_play_facts",
                                  "counter_consistency", "target_share"])
def test_no_python_evaluation_in_plans(spark, sf_mid, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_mid))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_results_do_not_depend_on_input_partitioning(spark, sf_mid):
    tables = read_tables(spark, sf_mid)
    base = sorted(players.player_week_totals(tables, year=2018, position="WR").collect())
    shuffled = tables.with_tables(
        play_player=tables.play_player.repartition(13, "player_id"),
        play=tables.play.repartition(3),
        agg_play=tables.agg_play.repartition(7, "play_id"),
    )
    assert sorted(players.player_week_totals(shuffled, year=2018, position="WR").collect()) == base


def test_rollups_over_the_store_prune_week_partitions(spark, sf_mid):
    store = tempfile.mkdtemp(prefix="gridstats-store-")
    jobs.load_play_by_play(spark, sf_mid, store_dir=store).collect()
    stored = read_store(spark, store)
    df = players.player_week_totals(stored, year=2018, position="RB", week=3)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(season_year" in plan
    assert "(week#" in plan and "= 3)" in plan
    raw = players.player_week_totals(read_tables(spark, sf_mid), year=2018, position="RB", week=3)
    # The store keeps one copy of repeated player rows, so compare on the de-duplicated input.
    deduped = read_tables(spark, sf_mid)
    deduped = deduped.with_tables(play_player=deduped.play_player.dropDuplicates())
    expected = sorted(players.player_week_totals(deduped, year=2018, position="RB", week=3).collect())
    assert sorted(df.collect()) == expected
    assert raw.count() == len(expected)
