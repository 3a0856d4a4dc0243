"""Team-week and player-week totals maintained from streams of plays and player-plays.

Static lookups (``agg_play``, ``game``, ``play``, ``player``) are joined to
each micro-batch; streaming aggregates keyed by week keep running sums, so a
correction that arrives weeks late is added to its own week. No event-time
watermark is applied to the sums: nothing is dropped for lateness, and the
state holds one row per team-week or player-week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.functions.ratios import ratio
from gridstats.plans.teams import TEAM_COUNTERS
from gridstats.streaming.sinks import upsert_partitions
from gridstats.streaming.sources import read_stream

TEAM_WEEK_KEYS = ("pos_team", "season_year", "season_type", "week")
TEAM_SUMS = ("total_offense_yds", "total_offense_tds", "first_down", "rushing_yds", "rushing_tds",
             "passing_yds", "passing_tds", "rushing_att", "passing_att")
TEAM_OUT = ("pos_team", "year", "season_type", "week", "total_offense_yds", "total_offense_tds", "play_count",
            "first_down", "rush_pct", "rushing_yds", "rushing_tds", "pass_pct", "passing_yds", "passing_tds")

PLAYER_WEEK_KEYS = ("player_id", "season_year", "season_type", "week")
PLAYER_SUMS = ("rushing_att", "rushing_yds", "receiving_tar", "receiving_rec", "receiving_yds")
PLAYER_OUT = ("player_id", "year", "season_type", "week", *PLAYER_SUMS)


def _start(updates: DataFrame, write_batch, checkpoint: str, available_now: bool):
    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def team_week_updates(plays: DataFrame, agg_play: DataFrame, game: DataFrame) -> DataFrame:
    keyed = plays.where(F.col("pos_team") != F.lit("UNK")).select(
        "gsis_id", "drive_id", "play_id", "pos_team", "first_down"
    )
    counters = agg_play.select("gsis_id", "drive_id", "play_id", *TEAM_COUNTERS)
    weeks = game.select("gsis_id", "season_year", "season_type", "week")
    rows = keyed.join(counters, ["gsis_id", "drive_id", "play_id"], "inner").join(weeks, "gsis_id", "inner")
    rows = rows.withColumns({
        "total_offense_yds": F.col("receiving_yds") + F.col("rushing_yds"),
        "total_offense_tds": F.col("receiving_tds") + F.col("rushing_tds"),
    })
    return rows.groupBy(*TEAM_WEEK_KEYS).agg(
        F.count(F.lit(1)).alias("play_count"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in TEAM_SUMS],
    )


def run_live_team_week(spark: SparkSession, agg_play: DataFrame, game: DataFrame, play_dir: str,
                       store_dir: str, *, file_glob: str | None = None, available_now: bool = True):
    path = f"{store_dir}/team_week"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch.withColumn("bucket", F.col("season_year")), path, list(TEAM_WEEK_KEYS), "bucket")

    updates = team_week_updates(read_stream(spark, play_dir, "play", file_glob=file_glob), agg_play, game)
    return _start(updates, write_batch, f"{store_dir}/_checkpoints/team_week", available_now)


def read_team_week(spark: SparkSession, store_dir: str) -> DataFrame:
    stored = spark.read.parquet(f"{store_dir}/team_week")
    return stored.select(
        "pos_team", F.col("season_year").alias("year"), "season_type", "week", "total_offense_yds",
        "total_offense_tds", "play_count", "first_down", ratio("rushing_att", "play_count").alias("rush_pct"),
        "rushing_yds", "rushing_tds", ratio("passing_att", "play_count").alias("pass_pct"),
        "passing_yds", "passing_tds",
    )


def player_week_updates(player_plays: DataFrame, play: DataFrame, game: DataFrame, player: DataFrame) -> DataFrame:
    # Exact repeats are dropped across batches and restarts; deliveries carry no
    # timestamp to bound this state, so it keeps one entry per distinct row.
    distinct = player_plays.dropDuplicates()
    offense = play.select("gsis_id", "play_id", F.col("pos_team").alias("_pos_team"))
    weeks = game.select("gsis_id", "season_year", "season_type", "week")
    people = player.select("player_id")
    rows = (
        distinct.join(offense, ["gsis_id", "play_id"], "inner")
        .where(F.col("team") == F.col("_pos_team"))
        .join(weeks, "gsis_id", "inner")
        .join(people, "player_id", "left_semi")
    )
    return rows.groupBy(*PLAYER_WEEK_KEYS).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in PLAYER_SUMS]
    )


def run_live_player_week(spark: SparkSession, play: DataFrame, game: DataFrame, player: DataFrame,
                         player_play_dir: str, store_dir: str, *, file_glob: str | None = None,
                         available_now: bool = True):
    path = f"{store_dir}/player_week"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch.withColumn("bucket", F.col("season_year")), path, list(PLAYER_WEEK_KEYS), "bucket")

    stream = read_stream(spark, player_play_dir, "play_player", file_glob=file_glob)
    updates = player_week_updates(stream, play, game, player)
    return _start(updates, write_batch, f"{store_dir}/_checkpoints/player_week", available_now)


def read_player_week(spark: SparkSession, store_dir: str) -> DataFrame:
    stored = spark.read.parquet(f"{store_dir}/player_week")
    return stored.select("player_id", F.col("season_year").alias("year"), "season_type", "week", *PLAYER_SUMS)
