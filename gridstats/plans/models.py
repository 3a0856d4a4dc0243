"""First-down probability model for scrimmage plays.

Trained with Spark ML's distributed logistic regression on plays of the
seasons before ``test_year`` and applied to the plays of ``test_year`` and
later. The model reads down, distance to go and distance to the goal line. A
touchdown is a first down, so distance to go enters as the yards the offense
needs: to the marker, or to the goal line when that is nearer, bucketed (one
level per yard up to 15, then ranges) and logged. How strongly the fit is
regularised is chosen on the last training season; the test seasons take no
part in any choice.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.functions.yardline import distance_to_goal
from gridstats.sources.tables import PlayTables

FEATURES = ("need_vec", "log_need", "down_vec", "to_goal_share", "goal_unknown")
PENALTIES = (1e-4, 1e-3, 1e-2)

# Bucket edges for the yards needed: one bucket per yard from 1 to 15, then 16-17, 18-20, 21-25 and 26+.
NEED_EDGES = (-float("inf"), 1.5, 2.5, 3.5, 4.5, 5.5, 6.5, 7.5, 8.5, 9.5, 10.5, 11.5, 12.5, 13.5, 14.5, 15.5,
              17.5, 20.5, 25.5, float("inf"))


def scrimmage_plays(tables: PlayTables) -> DataFrame:
    """Plays with a down and distance, excluding two-point tries, with their season and features."""
    play, game = tables.require("play", "game")
    seasons = game.select("gsis_id", "season_year")
    rows = play.where(
        F.col("down").isNotNull() & F.col("yards_to_go").isNotNull()
        & F.coalesce(F.col("note") != F.lit("2PT"), F.lit(True))
    ).select("gsis_id", "play_id", "down", "yards_to_go", "yardline", "first_down").join(seasons, "gsis_id", "inner")
    to_goal = distance_to_goal(F.col("yardline"))
    # Yards the offense needs: the distance to go, or to the goal line when that is nearer.
    need = F.least(F.col("yards_to_go"), F.coalesce(to_goal, F.col("yards_to_go")))
    return rows.withColumns({
        "need": need.cast("double"),
        "log_need": F.log1p(F.greatest(need, F.lit(0)).cast("double")),
        "to_goal_share": F.coalesce(to_goal / 100, F.lit(0.5)).cast("double"),
        "goal_unknown": to_goal.isNull().cast("double"),
        "label": F.col("first_down").cast("double"),
    })


def _pipeline(penalty: float) -> Pipeline:
    return Pipeline(stages=[
        Bucketizer(splits=list(NEED_EDGES), inputCol="need", outputCol="need_bin"),
        OneHotEncoder(inputCols=["need_bin", "down"], outputCols=["need_vec", "down_vec"], dropLast=False,
                      handleInvalid="keep"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=penalty,
                           elasticNetParam=0.5),
    ])


def _score(model: PipelineModel, plays: DataFrame) -> DataFrame:
    return model.transform(plays).withColumn("p_first_down", vector_to_array(F.col("probability"))[1])


def _best_penalty(train: DataFrame) -> float:
    """The penalty with the lowest log loss on the last training season, fitted on the seasons before it."""
    seasons = train.agg(F.min("season_year").alias("first"), F.max("season_year").alias("last")).first()
    if seasons.first == seasons.last:
        return PENALTIES[0]
    earlier, last = (train.where(F.col("season_year") < seasons.last), train.where(F.col("season_year") == seasons.last))
    return min(PENALTIES, key=lambda penalty: log_loss(_score(_pipeline(penalty).fit(earlier), last)).first().log_loss)


def log_loss(scored: DataFrame, p_col: str = "p_first_down") -> DataFrame:
    eps = 1e-15
    p = F.least(F.greatest(F.col(p_col), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return scored.agg(F.avg(loss).alias("log_loss"), F.avg(p_col).alias("mean_p"), F.avg("label").alias("rate"))


def first_down_model(
    tables: PlayTables, *, test_year: int = 2023, model_dir: str | None = None
) -> DataFrame:
    """Score every scrimmage play of ``test_year`` and later with P(first down).

    When ``model_dir`` is given the fitted pipeline is saved there, with the
    training seasons and held-out metrics (log loss of the model and of the
    training base rate) in ``metrics.json``.
    """
    plays = scrimmage_plays(tables).checkpoint()
    train = plays.where(F.col("season_year") < test_year)
    test = plays.where(F.col("season_year") >= test_year)
    model = _pipeline(_best_penalty(train)).fit(train)
    scored = _score(model, test)
    if model_dir:
        model.write().overwrite().save(f"{model_dir}/pipeline")
        base_rate = train.agg(F.avg("label")).first()[0]
        held_out = log_loss(scored).first()
        baseline = log_loss(test.withColumn("p_base", F.lit(base_rate)), "p_base").first()
        seasons = sorted(r.season_year for r in train.select("season_year").distinct().collect())
        metrics = {
            "training_seasons": seasons,
            "test_year": test_year,
            "test_log_loss": held_out.log_loss,
            "base_rate_log_loss": baseline.log_loss,
            "mean_p_first_down": held_out.mean_p,
            "observed_rate": held_out.rate,
        }
        spark = plays.sparkSession
        spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1).write.mode(
            "overwrite").text(f"{model_dir}/metrics")
    return scored.select("gsis_id", "play_id", "down", "yards_to_go", "p_first_down")


def load_model(model_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{model_dir}/pipeline")
