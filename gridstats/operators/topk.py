"""Ranked top-k selections.

A single board is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
reach the final merge, so no full sort or large shuffle happens. Ranking many
boards at once uses ``row_number`` over a window partitioned by the board,
which Spark trims per partition with ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_desc(stat: str, tie_keys: Sequence[str]) -> list[Column]:
    """Stat descending with NULLs last, then the tie keys ascending."""
    return [F.col(stat).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in tie_keys]]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k in ``rank_col``.

    The order must be total (end with unique keys) for the cut-off to be
    deterministic. Ranking happens after the limit, over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
