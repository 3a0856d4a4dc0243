"""Drives: the plays of one possession on one line.

First and last values come from ordered aggregates (``min_by``, ``max_by``),
which combine on each task before the shuffle, so no drive is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstats.functions.yardline import distance_to_goal
from gridstats.operators.keys import residual_equal
from gridstats.sources.schemas import WEEK_PARTITION
from gridstats.sources.tables import PlayTables

QUARTER_SECONDS = 900


def seconds_played(time: Column) -> Column:
    """Game seconds at a play's ``(Q2,421)``: quarter and seconds left in it; NULL for any other text."""
    pattern = r"^\(Q(\d+),(\d+)\)$"
    part = lambda n: F.regexp_extract(time, pattern, n).cast("int")
    return F.when(time.rlike(pattern), part(1) * QUARTER_SECONDS - part(2))


def drive_summary(tables: PlayTables) -> DataFrame:
    """One row per (gsis_id, drive_id) of known games: who had the ball, from where, how far, how long, what end.

    Yards and touchdowns are rushing and receiving ones of the play counters;
    plays without counters still count as plays.
    """
    play, agg_play, game = tables.require("play", "agg_play", "game")
    plays = play.select("gsis_id", "drive_id", "play_id", "pos_team", "first_down", "down", "yardline", "time", "note")
    gained = [F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)) for a, b in (
        ("rushing_yds", "receiving_yds"), ("rushing_tds", "receiving_tds"))]
    counters = agg_play.select(F.col("gsis_id").alias("_gsis_id"), F.col("play_id").alias("_play_id"),
                               F.col("drive_id").alias("_drive_id"), gained[0].alias("yards"), gained[1].alias("touchdowns"))
    same = ((plays["gsis_id"] == counters["_gsis_id"]) & (plays["play_id"] == counters["_play_id"])
            & residual_equal(plays["drive_id"], counters["_drive_id"]))
    first = lambda value, where: F.min_by(value, F.when(where, F.col("play_id")))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)
    drives = plays.join(counters, same, "left").groupBy("gsis_id", "drive_id").agg(
        first("pos_team", F.col("pos_team") != "UNK").alias("team"),
        F.count(F.lit(1)).alias("plays"), total("yards"), F.coalesce(F.sum("first_down"), F.lit(0)).alias("first_downs"),
        total("touchdowns"), first("yardline", F.col("down").isNotNull()).alias("start"),
        F.min_by("time", "play_id").alias("begins"), F.max_by("time", "play_id").alias("ends"),
        F.max_by("note", "play_id").alias("last_note"))
    return drives.join(game.select("gsis_id", *WEEK_PARTITION), "gsis_id").select(
        "gsis_id", "drive_id", *WEEK_PARTITION, "team", "plays", "yards", "first_downs", "touchdowns",
        distance_to_goal(F.col("start")).alias("start_to_goal"),
        (seconds_played(F.col("ends")) - seconds_played(F.col("begins"))).alias("seconds"), "last_note")
