"""Forecasts of fantasy points: a start-or-sit sheet, and a projection learned from earlier games.

Both see only what was known before a game: totals of earlier weeks for the
sheet, of games that began earlier for the projection.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstats.functions.ratios import ratio
from gridstats.operators.keys import ROWS_PER_TASK
from gridstats.plans.context import season_condition
from gridstats.plans.players import offense_rows
from gridstats.plans.usage import DEFAULT_FANTASY_WEIGHTS, fantasy_points
from gridstats.sources.store import write_partitioned
from gridstats.sources.tables import PlayTables

POSITIONS = ("RB", "WR")
SEASON = ["year", "season_type"]
LARGE_SHEET = 10_000_000


def points_per_game(tables: PlayTables, *, year: int | None = None,
                    weights: Mapping[str, float] = DEFAULT_FANTASY_WEIGHTS) -> DataFrame:
    """Fantasy points of running backs and receivers per player id, team and game, with the game's season and week."""
    rows = offense_rows(tables, year=year, season_type=None, week=0)
    sums = rows.groupBy("player_id", "team", "gsis_id", *SEASON, "week").agg(*(F.sum(stat).alias(stat) for stat in weights))
    people = tables.require("player")[0].where(F.col("position").isin(*POSITIONS)).select("player_id", "position")
    return sums.join(people, "player_id").select("player_id", "position", "team", "gsis_id", *SEASON, "week",
                                                 fantasy_points(weights).alias("points"))


# Start-or-sit sheet -----------------------------------------------------------------

def _before(weekly: DataFrame, keys: list[str], games: DataFrame) -> DataFrame:
    """Sums of ``weekly`` over the weeks before each week in which ``keys`` have a game; at most a season's weeks each."""
    wanted = games.select(*keys, *SEASON, F.col("week").alias("game_week")).distinct()
    measures = [c for c in weekly.columns if c not in (*keys, *SEASON, "week")]
    return wanted.join(weekly, [*keys, *SEASON]).where("week < game_week").groupBy(
        *keys, *SEASON, F.col("game_week").alias("week")).agg(*(F.sum(m).alias(m) for m in measures))


def _sides(game: DataFrame, year: int) -> DataFrame:
    """Each game once for either club, with the other as ``opponent``."""
    return game.where(season_condition(year or None, None)).select(
        "gsis_id", F.col("season_year").alias("year"), "season_type", "week", F.explode(F.array(
            F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent")),
            F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent")))).alias("side")
    ).select("gsis_id", *SEASON, "week", "side.*")


def sheet_tasks(tables: PlayTables, *, year: int = 0, week: int = 0) -> int:
    """How many tasks a matchup sheet above ``LARGE_SHEET`` rows needs; 0 for a smaller one, which Spark places itself."""
    game, player = tables.require("game", "player")
    sides = _sides(game, year).where(season_condition(None, None, week)).groupBy("team").agg(F.count("*").alias("sides"))
    people = player.where(F.col("position").isin(*POSITIONS)).groupBy("team").agg(F.count("*").alias("people"))
    rows = sides.join(people, "team").agg(F.sum(F.col("sides") * F.col("people"))).first()[0] or 0
    return -(-rows // ROWS_PER_TASK) if rows > LARGE_SHEET else 0


def matchup_sheet(tables: PlayTables, *, year: int = 0, week: int = 0, tasks: int = 0) -> DataFrame:
    """Each back's and receiver's form before a game beside what the opponent has allowed to that position.

    Games need not have been played. ``year`` and ``week`` of 0 mean all.
    With ``tasks``, at least so many build the sheet, each all of some clubs' weeks.
    """
    game, player, play = tables.require("game", "player", "play")
    sides = _sides(game, year)
    people = player.where(F.col("position").isin(*POSITIONS)).select("player_id", "full_name", "position", "team", "status")
    listed = sides.where(season_condition(None, None, week))

    # Read twice below; only the sums per game are kept, so the play tables are joined once.
    points = points_per_game(tables, year=year or None).checkpoint()
    form = points.groupBy("player_id", *SEASON, "week").agg(
        F.count_distinct("gsis_id").alias("games"), F.sum("points").alias("points"))
    by_side = points.groupBy("gsis_id", F.col("team").alias("scored_by")).pivot("position", list(POSITIONS)).agg(F.sum("points"))
    played = sides.join(play.select("gsis_id").distinct(), "gsis_id", "left_semi")
    against = played.select("gsis_id", *SEASON, "week", F.col("team").alias("opponent")).join(
        by_side.withColumnRenamed("gsis_id", "scored_in"),
        (F.col("gsis_id") == F.col("scored_in")) & ~F.col("scored_by").eqNullSafe(F.col("opponent")), "left")
    allowed = against.groupBy("opponent", *SEASON, "week").agg(
        F.count_distinct("gsis_id").alias("opp_games"), *(F.sum(p).alias(p) for p in POSITIONS))

    # Every game of a club meets every player of it, so both sides are complete before they meet. A struct of
    # NULLs equals another, which keeps games without a season or week.
    slot = F.struct(*SEASON, "week").alias("slot")
    squads = listed.select("team", *SEASON, "week").distinct().join(people, "team")
    squads = squads.join(_before(form, ["player_id"], squads), ["player_id", *SEASON, "week"], "left").select(
        "team", slot, "player_id", "full_name", "position", "status", "games", "points")
    opposed = listed.join(_before(allowed, ["opponent"], listed), ["opponent", *SEASON, "week"], "left").select(
        "team", slot, "gsis_id", *SEASON, "week", "opponent", "opp_games", *POSITIONS)
    if tasks:
        opposed, squads = (rows.repartition(tasks, "team", "slot") for rows in (opposed, squads.hint("merge")))
    joined = opposed.join(squads, ["team", "slot"])
    conceded = F.coalesce(*(F.when(F.col("position") == p, F.col(p)) for p in POSITIONS), F.lit(0.0))
    return joined.select(
        "gsis_id", "year", "season_type", "week", "player_id", "full_name", "position", "team", "opponent", "status",
        F.coalesce("games", F.lit(0)).alias("games"), ratio("points", "games").alias("points_per_game"),
        F.coalesce("opp_games", F.lit(0)).alias("opp_games"), ratio(conceded, "opp_games").alias("opp_allowed_per_game"))


def store_matchup_sheet(sheet: DataFrame, path: str, *, year: int = 0, week: int = 0, tasks: int = 0) -> DataFrame:
    """Replace the sheet's weeks in the table at ``path``; return them as stored.

    A sheet built by ``tasks`` is written where it is, with at most one file for each club and week.
    """
    write_partitioned(sheet, path, (*SEASON, "week"), dynamic=True, gathered=tasks > 0)
    stored = sheet.sparkSession.read.schema(sheet.schema).parquet(path)
    return stored.where(season_condition(year or None, None, week, year_col="year")).select(*sheet.columns)


# Projection ---------------------------------------------------------------------------

RECENT_DAYS = 35
FEATURES = ("form", "recent_form", "experience", "receiver")
#: How many games' worth of the position's mean each player starts with, and how strongly the fit is held back.
SETTINGS = [(prior, penalty) for prior in (2.0, 6.0, 15.0) for penalty in (0.0, 0.1)]


def player_games(tables: PlayTables) -> DataFrame:
    """One row per player and game: ``actual`` points, and totals of the player's games that began earlier."""
    starts = tables.require("game")[0].select("gsis_id", "start_time")
    games = points_per_game(tables).groupBy("player_id", "position", "gsis_id", "year").agg(
        F.sum("points").alias("actual")).join(starts, "gsis_id")
    history = Window.partitionBy("player_id").orderBy(F.unix_micros("start_time"))
    earlier = history.rangeBetween(Window.unboundedPreceding, -1)
    recent = history.rangeBetween(-RECENT_DAYS * 86_400_000_000, -1)
    return games.select("player_id", "gsis_id", "position", "year", "actual", *(
        column for name, span in (("past", earlier), ("recent", recent)) for column in (
            F.count("actual").over(span).alias(f"{name}_games"),
            F.coalesce(F.sum("actual").over(span), F.lit(0.0)).alias(f"{name}_points"))))


def _with_features(games: DataFrame, means: Mapping[str, float], prior: float) -> DataFrame:
    mean = F.coalesce(*(F.when(F.col("position") == p, F.lit(m)) for p, m in means.items()), F.lit(0.0))
    held = lambda name: (F.col(f"{name}_points") + prior * mean) / (F.col(f"{name}_games") + prior)
    return games.withColumns({
        "position_mean": mean, "form": held("past"), "recent_form": held("recent"),
        "experience": F.log1p("past_games"), "receiver": (F.col("position") == "WR").cast("double")})


def _means(games: DataFrame) -> dict[str, float]:
    return {r["position"]: r["mean"] for r in games.groupBy("position").agg(F.avg("actual").alias("mean")).collect()}


def _fit(train: DataFrame, means: Mapping[str, float], prior: float, penalty: float) -> PipelineModel:
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
              LinearRegression(featuresCol="features", labelCol="actual", predictionCol="projected", regParam=penalty)]
    return Pipeline(stages=stages).fit(_with_features(train, means, prior))


def _squared_error(column: str) -> Column:
    return F.avg((F.col(column) - F.col("actual"))**2)


def _best_settings(train: DataFrame) -> tuple[float, float]:
    """The settings that project the last training season best when learned on the seasons before it."""
    last = train.agg(F.max("year")).first()[0]
    before, held_out = train.where(F.col("year") < last), train.where(F.col("year") == last)
    means = _means(before)
    if not means:
        return SETTINGS[0]

    def error(setting: tuple[float, float]) -> float:
        scored = _fit(before, means, *setting).transform(_with_features(held_out, means, setting[0]))
        return scored.agg(_squared_error("projected")).first()[0]

    return min(SETTINGS, key=error)


def player_projection_model(tables: PlayTables, *, test_year: int = 2023, model_dir: str) -> DataFrame:
    """Projected beside actual points of every player and game from ``test_year`` on.

    The model, its training seasons and settings, and its test error beside
    that of each position's mean are saved below ``model_dir``.
    """
    games = player_games(tables).checkpoint()
    train, test = games.where(F.col("year") < test_year), games.where(F.col("year") >= test_year)
    if train.isEmpty():
        raise ValueError(f"no games before {test_year} to learn from")
    prior, penalty = _best_settings(train)
    means = _means(train)
    model = _fit(train, means, prior, penalty)
    scored = model.transform(_with_features(test, means, prior))
    errors = scored.agg(_squared_error("projected").alias("model"), _squared_error("position_mean").alias("mean")).first()
    model.write().overwrite().save(f"{model_dir}/pipeline")
    report = {"training_seasons": sorted(r[0] for r in train.select("year").distinct().collect()), "test_year": test_year,
              "prior_games": prior, "penalty": penalty, "position_means": means,
              "test_squared_error": errors["model"], "position_mean_squared_error": errors["mean"]}
    games.sparkSession.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode("overwrite").text(
        f"{model_dir}/report")
    return scored.select("player_id", "gsis_id", "position", "actual", "projected")
