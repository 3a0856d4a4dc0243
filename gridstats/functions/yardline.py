"""Field position parsed from the play's ``yardline`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RED_ZONE_YARDS = 20
GOAL_LINE_YARDS = 5


def distance_to_goal(yardline: Column) -> Column:
    """Yards to the opponent's goal line: ``OPP n`` is n, ``MIDFIELD`` 50, ``OWN n`` is 100 - n.

    Any other text, and NULL, gives NULL.
    """
    opp = F.regexp_extract(yardline, r"^OPP (\d+)$", 1)
    own = F.regexp_extract(yardline, r"^OWN (\d+)$", 1)
    return (
        F.when(yardline == F.lit("MIDFIELD"), F.lit(50))
        .when(opp != F.lit(""), opp.cast("int"))
        .when(own != F.lit(""), F.lit(100) - own.cast("int"))
    )
