"""Join helpers for the play key.

``play``, ``agg_play`` and ``play_player`` all meet on ``(gsis_id, play_id)``.
Spark shuffles a sort-merge join on exactly its equi-join keys, so if one join
also used ``drive_id`` (``play`` to ``agg_play``) or the offense check
(``team = pos_team``) as keys, the joined play rows would be shuffled a second
time for the next join. Those extra equalities are therefore evaluated as
residual conditions with :func:`residual_equal`: every play table is shuffled
once, on the same two keys, and the three-way join runs in one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstats.sources.schemas import WEEK_PARTITION

PLAY_KEY = ("gsis_id", "play_id")
ROWS_PER_TASK = 300_000
WEEK_PART = "_week_part"
TASKS_PER_PART = 100


def by_play(rows: DataFrame) -> DataFrame:
    """``rows`` shuffled by play into tasks of about ``ROWS_PER_TASK`` rows at most, so that none grows with the table."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(usual, -(-rows.count() // ROWS_PER_TASK)), *PLAY_KEY)


def by_week(rows: DataFrame) -> DataFrame:
    """``rows`` shuffled so that few tasks hold rows of a week and one task holds all rows of a game.

    Tasks get about ``ROWS_PER_TASK`` rows. So that no week outgrows them, its
    games are dealt into more parts as the table grows; the part is added as
    column ``WEEK_PART``.
    """
    tasks = 1 + rows.count() // ROWS_PER_TASK
    part = F.pmod(F.xxhash64("gsis_id"), F.lit(1 + tasks // TASKS_PER_PART))
    return rows.withColumn(WEEK_PART, part).repartition(tasks, *WEEK_PARTITION, WEEK_PART)


def residual_equal(left: Column, right: Column) -> Column:
    """``left = right`` (NULL never equal) kept out of the join keys.

    Wrapping the comparison in ``coalesce(..., false)`` has the same truth
    value inside a join condition, but it is not a plain equality, so the
    planner keeps it as a post-match filter instead of a hash key.
    """
    return F.coalesce(left == right, F.lit(False))
