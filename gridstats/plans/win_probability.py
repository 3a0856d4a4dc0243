"""How likely the home team is to win, at every event of the live score feed.

Outcomes come from the feed's own final events. An event is judged by its
score and clock alone, so nothing that happens later can reach its estimate.
A lead counts for more the less time is left, which the features state.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.plans.models import log_loss
from gridstats.sources.tables import PlayTables

FEATURES = ("lead", "lead_by_time", "lead_late", "leads", "leads_late", "time_left")


def scored_events(tables: PlayTables) -> DataFrame:
    """Unfinished events with both scores, their features, season, and ``label``: 1 if the home team won, NULL if open."""
    feed, game = tables.require("game_feed", "game")
    events = feed.dropDuplicates(["event_id"]).join(game.select("gsis_id", "season_year"), "gsis_id")
    last = events.where("finished").groupBy("gsis_id").agg(
        F.max(F.struct("updated_at", "event_id", (F.col("home_score") - F.col("away_score")).alias("margin"))).alias("f"))
    label = F.when(F.col("f.margin") != 0, (F.col("f.margin") > 0).cast("double"))
    clock = F.split("clock", ":")
    quarter = F.try_to_number(F.substring("quarter", 2, 2), F.lit("99")).cast("int")
    seconds = (4 - quarter) * 900 + F.get(clock, 0).try_cast("int") * 60 + F.get(clock, 1).try_cast("int")
    # Without a readable clock, half the game is taken to be left.
    left = F.greatest(F.coalesce(seconds, F.lit(1800)), F.lit(0)) / 3600
    lead = (F.col("home_score") - F.col("away_score")).cast("double")
    late = 1 / F.sqrt(left + 0.02)
    return events.where("NOT finished AND home_score IS NOT NULL AND away_score IS NOT NULL").join(last, "gsis_id", "left").select(
        "event_id", "gsis_id", "updated_at", "season_year", label.alias("label"), lead.alias("lead"),
        (lead * left).alias("lead_by_time"), (lead * late).alias("lead_late"), F.signum(lead).alias("leads"),
        (F.signum(lead) * late).alias("leads_late"), F.sqrt(left).alias("time_left"))


def live_win_probability(tables: PlayTables, *, test_year: int = 2023, model_dir: str) -> DataFrame:
    """Score the events of ``test_year`` and later with a model of the seasons before it.

    The model, its training seasons and its log loss on decided test games,
    beside that of the home teams' training win rate, are saved below ``model_dir``.
    """
    events = scored_events(tables).checkpoint()
    train = events.where((F.col("season_year") < test_year) & F.col("label").isNotNull())
    test = events.where(F.col("season_year") >= test_year)
    if train.isEmpty():
        raise ValueError(f"no decided games before {test_year} to learn from")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4, maxIter=200)]).fit(train)
    scored = model.transform(test).withColumn("p_home_win", vector_to_array("probability")[1])
    decided = scored.where("label IS NOT NULL")
    rate = train.agg(F.avg("label")).first()[0]
    report = {"training_seasons": sorted(r[0] for r in train.select("season_year").distinct().collect()),
              "test_year": test_year, "test_log_loss": log_loss(decided, "p_home_win").first()["log_loss"],
              "home_rate_log_loss": log_loss(decided.withColumn("rate", F.lit(rate)), "rate").first()["log_loss"]}
    model.write().overwrite().save(f"{model_dir}/pipeline")
    events.sparkSession.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode("overwrite").text(
        f"{model_dir}/report")
    return scored.select("event_id", "gsis_id", "updated_at", "p_home_win")
