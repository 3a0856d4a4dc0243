"""Stat corrections: which reported player weeks change once late plays have arrived.

Plays inserted long after kick-off miss the report of their week. Sums with and
without them come from one pass over the plays; the stored weekly sums are then
rewritten for those weeks only whose numbers differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.plans.players import offense_rows
from gridstats.sources.schemas import WEEK_PARTITION
from gridstats.sources.store import read_stored, write_partitioned
from gridstats.sources.tables import PlayTables

REPORTED = ("rushing_yds", "receiving_rec", "receiving_yds", "total_tds")
KEYS = ("player_id", *WEEK_PARTITION)


def sums_with_and_without_late_plays(tables: PlayTables, lag_hours: float) -> DataFrame:
    """Per player id and week: the sums of all plays, those that were in time (``_reported``), and late plays."""
    play, game = tables.require("play", "game")
    delay = F.unix_micros("time_inserted") - F.unix_micros("start_time")
    kickoff = game.select("gsis_id", "start_time")
    timed = play.join(kickoff, "gsis_id").withColumn("late", delay > F.lit(float(lag_hours) * 3_600_000_000)).drop("start_time")
    rows = offense_rows(tables.with_tables(play=timed), year=None, season_type=None, week=0, play_columns=("late",))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint")
    # One row per play first: repeated rows then count once among the late plays and fully in the sums.
    keys = ("player_id", F.col("year").alias("season_year"), "season_type", "week")
    per_play = rows.groupBy(*keys, "gsis_id", "play_id", "late").agg(*(F.sum(c).alias(c) for c in REPORTED))
    return per_play.groupBy(*KEYS).agg(
        F.count_if("late").alias("late_plays"),
        *(column for c in REPORTED for column in (
            total(F.when(~F.col("late"), F.col(c))).alias(f"{c}_reported"), total(c).alias(c))))


def update_stored_weeks(sums: DataFrame, path: str) -> None:
    """Bring the stored sums of weeks with late plays up to date; other weeks, and weeks that agree, stay untouched.

    The first run stores what was reported in time.
    """
    spark = sums.sparkSession
    if read_stored(spark, path) is None:
        write_partitioned(sums.select(*KEYS, *(F.col(f"{c}_reported").alias(c) for c in REPORTED)), path, WEEK_PARTITION)
    stored = spark.read.parquet(path).select(*KEYS, F.struct(*REPORTED).alias("before"))
    weeks = list(WEEK_PARTITION)
    affected = sums.join(sums.where("late_plays > 0").select(*weeks).distinct(), weeks, "left_semi")
    current = affected.select(*KEYS, *REPORTED)
    differs = ~F.struct(*REPORTED).eqNullSafe(F.col("before"))
    changed = current.join(stored, list(KEYS), "left").where(differs).select(*weeks).distinct()
    rewritten = current.join(changed, weeks, "left_semi").checkpoint()
    if not rewritten.isEmpty():
        write_partitioned(rewritten, path, WEEK_PARTITION, dynamic=True)


def apply_stat_corrections(tables: PlayTables, path: str, *, lag_hours: float = 24) -> DataFrame:
    """Update the stored weeks at ``path`` and return every player week whose reported numbers changed."""
    sums = sums_with_and_without_late_plays(tables, lag_hours).checkpoint()
    names = tables.require("player")[0].select("player_id", "full_name")
    known = sums.join(names, "player_id")
    update_stored_weeks(known.drop("full_name"), path)
    changed = F.lit(False)
    for c in REPORTED:
        changed = changed | (F.col(c) != F.col(f"{c}_reported"))
    return known.where(changed).select(
        "player_id", "full_name", *WEEK_PARTITION, "late_plays", *(n for c in REPORTED for n in (f"{c}_reported", c)))
