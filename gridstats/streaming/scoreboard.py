"""Live scoreboard from the score feed.

Exact repeats are dropped by ``event_id``. By default this keeps every seen
id in the de-duplication state, so no event is ever dropped whatever order
the files arrive in; when a feed is known to arrive in ``received_at`` order,
``repeat_window`` bounds that state with a watermark on arrival time (copies
share their arrival time). Per game, a streaming aggregate keeps the newest
event by (updated_at, event_id), so a late, older event never overwrites a
newer one, and counts distinct events. Each micro-batch upserts the changed
games, joined to the schedule, into the stored scoreboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.streaming.sinks import upsert_partitions
from gridstats.streaming.sources import read_stream

SCOREBOARD_COLUMNS = (
    "gsis_id", "home_team", "away_team", "home_score", "away_score", "quarter", "finished", "updated_at", "events",
)


def scoreboard_updates(feed: DataFrame, repeat_window: str | None = None) -> DataFrame:
    if repeat_window:
        deduped = feed.withWatermark("received_at", repeat_window).dropDuplicatesWithinWatermark(["event_id"])
    else:
        deduped = feed.dropDuplicates(["event_id"])
    return deduped.groupBy("gsis_id").agg(
        F.max(F.struct("updated_at", "event_id", "home_score", "away_score", "quarter", "finished")).alias("e"),
        F.count(F.lit(1)).alias("events"),
    )


def run_live_scoreboard(
    spark: SparkSession, game: DataFrame, feed_dir: str, store_dir: str, *, file_glob: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True, repeat_window: str | None = None,
):
    """Start (or resume) the scoreboard stream; returns the streaming query."""
    path = f"{store_dir}/scoreboard"
    schedule = game.select("gsis_id", "home_team", "away_team")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        known = batch.join(schedule, "gsis_id", "inner")
        rows = known.select(
            "gsis_id", "home_team", "away_team", "e.home_score", "e.away_score", "e.quarter", "e.finished",
            "e.updated_at", "events", F.substring("gsis_id", 1, 4).alias("bucket"),
        )
        upsert_partitions(rows, path, ["gsis_id"], "bucket")

    updates = scoreboard_updates(read_stream(spark, feed_dir, "game_feed", file_glob=file_glob,
                                             max_files_per_trigger=max_files_per_trigger),
                                 repeat_window=repeat_window)
    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", f"{store_dir}/_checkpoints/scoreboard"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_scoreboard(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.parquet(f"{store_dir}/scoreboard").select(*SCOREBOARD_COLUMNS)
