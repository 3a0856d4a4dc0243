"""Season selection and play context shared by the player and team rollups.

In raw deliveries season, season type and week live only in ``game``, and the
play tables reach them through ``gsis_id``. Play tables of the partitioned
store carry them: a season is then a partition filter, which needs no join with
``game``, so each table is shuffled only once, on the play key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.operators.keys import residual_equal
from gridstats.sources.schemas import WEEK_PARTITION


def season_condition(
    year: int | None, season_type: str | None, week: int = 0, *, year_col: str = "season_year"
):
    """Equality filter on season year, type and (when ``week > 0``) week."""
    cond = F.lit(True)
    if year is not None:
        cond = cond & (F.col(year_col) == F.lit(int(year)))
    if season_type is not None:
        cond = cond & (F.col("season_type") == F.lit(str(season_type)))
    if week and int(week) > 0:
        cond = cond & (F.col("week") == F.lit(int(week)))
    return cond


def season_games(
    game: DataFrame,
    *,
    year: int | None,
    season_type: str | None,
    week: int = 0,
    columns: tuple[str, ...] = ("gsis_id", "season_year", "season_type", "week"),
) -> DataFrame:
    """Games of one season and type (and week when ``week > 0``), projected narrow."""
    return game.where(season_condition(year, season_type, week)).select(*columns)


def carries_week_partition(df: DataFrame) -> bool:
    return all(c in df.columns for c in WEEK_PARTITION)


def restrict_to_season(
    facts: DataFrame,
    games: DataFrame,
    *,
    year: int | None,
    season_type: str | None,
    week: int = 0,
) -> DataFrame:
    """Keep fact rows of the season: by partition columns in the store, by ``games`` in raw deliveries."""
    if carries_week_partition(facts):
        return facts.where(season_condition(year, season_type, week)).drop(*WEEK_PARTITION)
    return facts.join(games.select("gsis_id"), "gsis_id", "left_semi")


def with_season(
    facts: DataFrame,
    games: DataFrame,
    *,
    year: int | None,
    season_type: str | None,
    week: int = 0,
) -> DataFrame:
    """Fact rows of the season with its year, type and week, which raw deliveries take from ``games``."""
    if carries_week_partition(facts):
        return facts.where(season_condition(year, season_type, week))
    return facts.join(games.select("gsis_id", *WEEK_PARTITION), "gsis_id", "inner")


def join_play_counters(plays: DataFrame, counters: DataFrame, counter_cols: tuple[str, ...]) -> DataFrame:
    """Attach ``agg_play`` counters to play rows matching ``(gsis_id, drive_id, play_id)``.

    Inner join: plays without a counter row drop. The join is keyed on
    ``(gsis_id, play_id)`` with ``drive_id`` checked as a residual, so the
    result keeps the partitioning the player join needs.
    """
    c = counters.select(
        F.col("gsis_id").alias("_c_gsis_id"),
        F.col("drive_id").alias("_c_drive_id"),
        F.col("play_id").alias("_c_play_id"),
        *counter_cols,
    )
    cond = (
        (plays["gsis_id"] == c["_c_gsis_id"])
        & (plays["play_id"] == c["_c_play_id"])
        & residual_equal(plays["drive_id"], c["_c_drive_id"])
    )
    return plays.join(c, cond, "inner").drop("_c_gsis_id", "_c_drive_id", "_c_play_id")
