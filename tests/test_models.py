"""The first-down model beats the base rate on held-out seasons and is calibrated."""

from __future__ import annotations

import json
import tempfile

import pytest

from gridstats.plans import models
from gridstats.sources.tables import read_tables


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_first_down_model_quality_on_held_out_seasons(spark, data_root, scale):
    model_dir = tempfile.mkdtemp(prefix="gridstats-model-")
    tables = read_tables(spark, f"{data_root}/{scale}", ("play", "game"))
    scored = models.first_down_model(tables, test_year=2023, model_dir=model_dir)
    assert scored.columns == ["gsis_id", "play_id", "down", "yards_to_go", "p_first_down"]
    bounds = scored.agg({"p_first_down": "min"}).first()[0], scored.agg({"p_first_down": "max"}).first()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    metrics = json.loads(spark.read.text(f"{model_dir}/metrics").first()[0])
    assert metrics["test_log_loss"] <= 0.9 * metrics["base_rate_log_loss"]
    assert abs(metrics["mean_p_first_down"] - metrics["observed_rate"]) <= 0.02
    assert max(metrics["training_seasons"]) < 2023
    assert models.load_model(model_dir) is not None
