"""Facts parsed from the free-text play descriptions.

Kicking plays read ``<n>-<kicker> <kind> play, <n>-<returner> on the
return``; penalties read ``PENALTY on <club>-<n>-<player>, <type>, <yards>
yards``. The patterns run as built-in regular expressions over each whole
description on the executors; no text is cut or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Play kinds that name a kicker in the description.
KICK_KINDS = ("kickoff", "punt", "fg", "xp")

KICK_PATTERN = r"(\d+-\S+) (kickoff|punt|fg|xp) play"
RETURN_PATTERN = r", (\d+-\S+) on the return"
PENALTY_PATTERN = r"PENALTY on ([A-Z]+)-(\d+-[^,]+), ([^,]+), (-?\d+) yards"


def description_play_facts(play: DataFrame) -> DataFrame:
    """One row per play whose description names a kicker, a returner or a penalty."""
    text = F.col("description")

    def pick(pattern: str, group: int):
        value = F.regexp_extract(text, pattern, group)
        return F.when(value != F.lit(""), value)

    facts = play.select(
        "gsis_id", "play_id", "note",
        pick(KICK_PATTERN, 2).alias("kick_kind"),
        pick(KICK_PATTERN, 1).alias("kicker"),
        pick(RETURN_PATTERN, 1).alias("returner"),
        pick(PENALTY_PATTERN, 1).alias("penalty_team"),
        pick(PENALTY_PATTERN, 2).alias("penalty_player"),
        pick(PENALTY_PATTERN, 3).alias("penalty_type"),
        pick(PENALTY_PATTERN, 4).cast("int").alias("penalty_yards"),
        F.size(F.regexp_extract_all(text, F.lit("PENALTY on "), 0)).alias("penalties"),
    )
    return facts.where(
        F.col("kicker").isNotNull() | F.col("returner").isNotNull() | (F.col("penalties") > 0)
    )
