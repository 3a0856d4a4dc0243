"""Player leaderboards: the top player-weeks of one stat, or all thirteen at once.

A single board ranks :func:`player_week_totals` with ``orderBy().limit()``
(``TakeOrderedAndProject``, no full sort). All boards of a position share one
rollup: its rows are fanned out into one (stat, value) row per board with
``explode``, and ``row_number`` per board keeps the best rows; Spark applies
the limit per task before the shuffle, so at most ``13 * 30`` rows per task
are exchanged however large the season is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstats.operators.topk import order_desc, top_k
from gridstats.plans import catalog
from gridstats.plans.players import WEEK_KEYS, player_week_totals
from gridstats.sources.tables import PlayTables

COMPANION_COLUMNS = catalog.ALL_STATS


def weekly_stat(
    tables: PlayTables,
    *,
    year: int,
    week: int,
    position: str,
    stat: str,
    season_type: str = "Regular",
    limit: int = catalog.BOARD_SIZE,
    zero_div: str = "null",
) -> DataFrame:
    """Top ``limit`` player-weeks of ``position`` by ``stat``, ranked from 1.

    Order: stat descending with NULL last, then name, team, year and week
    ascending. Output: the four keys, ``rank``, the stat, then the board's
    companion stats.
    """
    columns = catalog.board_columns(stat, position)
    weekly = player_week_totals(
        tables, year=year, position=position, week=week, season_type=season_type, zero_div=zero_div
    )
    ranked = top_k(weekly.select(*WEEK_KEYS, *columns), order_desc(stat, WEEK_KEYS), limit)
    return ranked.select(*WEEK_KEYS, "rank", *columns)


def all_leaderboards(
    tables: PlayTables,
    *,
    year: int,
    week: int,
    position: str,
    season_type: str = "Regular",
    limit: int = catalog.BOARD_SIZE,
) -> DataFrame:
    """Every board of ``position`` in one long table keyed by (stat, rank).

    ``value`` holds the ranked stat as DOUBLE; the six companion columns hold
    the board's companions and are NULL where the board does not show them,
    including the ranked stat itself.
    """
    for stat in catalog.BOARDS:
        catalog.companions(stat, position)
    weekly = player_week_totals(tables, year=year, position=position, week=week, season_type=season_type)
    entries = []
    for stat in catalog.BOARDS:
        shown = set(catalog.companions(stat, position))
        entries.append(F.struct(
            F.lit(stat).alias("stat"),
            F.col(stat).cast("double").alias("value"),
            *[
                (F.col(c) if c in shown else F.lit(None).cast("bigint")).alias(c)
                for c in COMPANION_COLUMNS
            ],
        ))
    fanned = weekly.select(*WEEK_KEYS, F.explode(F.array(*entries)).alias("board")).select(
        *WEEK_KEYS, "board.*"
    )
    window = Window.partitionBy("stat").orderBy(*order_desc("value", WEEK_KEYS))
    ranked = fanned.withColumn("rank", F.row_number().over(window).cast("int"))
    return ranked.where(F.col("rank") <= limit).select(
        "stat", "rank", *WEEK_KEYS, "value", *COMPANION_COLUMNS
    )
