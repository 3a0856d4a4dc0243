"""Forecasts beat the plain mean and see nothing of the game they judge, nor of later ones."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from gridstats.plans import forecasts, win_probability
from gridstats.sources.tables import read_tables

INPUTS = ("game", "play", "agg_play", "play_player", "player")


def _report(spark, folder):
    return json.loads(spark.read.text(f"{folder}/report").first()[0])


def test_a_game_does_not_change_its_own_projection(spark, sf_mid):
    tables = read_tables(spark, sf_mid, INPUTS)
    folder = tempfile.mkdtemp(prefix="gridstats-model-")
    before = {(r.player_id, r.gsis_id): r for r in forecasts.player_projection_model(tables, model_dir=folder).collect()}
    assert before and all(r.projected is not None for r in before.values())
    report = _report(spark, folder)
    assert max(report["training_seasons"]) < 2023

    starts = {r.gsis_id: r.start_time for r in tables.game.where("season_year >= 2023").collect()}
    played = sorted({g for _, g in before}, key=lambda g: starts[g])
    changed_game = played[len(played) // 2]
    yards = F.when(F.col("gsis_id") == changed_game, F.col("rushing_yds") + 500).otherwise(F.col("rushing_yds"))
    changed = tables.with_tables(play_player=tables.play_player.withColumn("rushing_yds", yards))
    after = {(r.player_id, r.gsis_id): r for r in forecasts.player_projection_model(
        changed, model_dir=tempfile.mkdtemp(prefix="gridstats-model-")).collect()}
    assert set(after) == set(before)
    for key, row in before.items():
        if starts[key[1]] <= starts[changed_game]:
            assert abs(after[key].projected - row.projected) < 1e-9
    assert any(after[key].actual != row.actual for key, row in before.items())


def test_projection_is_no_worse_than_the_position_mean(spark, data_root):
    folder = tempfile.mkdtemp(prefix="gridstats-model-")
    forecasts.player_projection_model(read_tables(spark, f"{data_root}/sf0.1", INPUTS), model_dir=folder)
    report = _report(spark, folder)
    assert report["test_squared_error"] <= report["position_mean_squared_error"]


def test_win_probability_halves_the_log_loss(spark, data_root):
    folder = tempfile.mkdtemp(prefix="gridstats-model-")
    tables = read_tables(spark, f"{data_root}/sf0.1", ("game_feed", "game"))
    scored = win_probability.live_win_probability(tables, model_dir=folder)
    low, high, rows, events = scored.agg(F.min("p_home_win"), F.max("p_home_win"), F.count("*"), F.count_distinct("event_id")).first()
    assert 0 <= low < high <= 1 and rows == events
    report = _report(spark, folder)
    assert report["test_log_loss"] <= 0.5 * report["home_rate_log_loss"]
    assert max(report["training_seasons"]) < report["test_year"]
