"""Names for runners and passers whom the play-by-play left unidentified, taken from the charts.

A chart names the runner of a carry. A passer is found if exactly one
quarterback was on the field. Whoever already has a credit of that role on the
play is somebody else, and where several different unidentified credits share a
role nobody can tell them apart; those stay unidentified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.plans.maintenance import WEEK, with_weeks
from gridstats.sources.schemas import UNIDENTIFIED_PLAYER
from gridstats.sources.store import Store, small_tasks
from gridstats.sources.tables import PlayTables

PLAY = ["gsis_id", "play_id"]
ROLES = {"runner": "rushing_att > 0", "passer": "passing_att > 0 OR passing_sk > 0"}


def unidentified_roles(tables: PlayTables) -> DataFrame:
    """``(gsis_id, play_id, role, found_id, full_name, alone)`` for each play and role with an unidentified credit.

    ``found_id`` is NULL where nobody could be found; ``alone`` says whether
    all unidentified credits of that role are copies of one.
    """
    play_player, contact, participation, player = tables.require(
        "play_player", "carry_contact", "participation", "player")
    unknown = F.col("player_id") == UNIDENTIFIED_PLAYER
    credit = F.struct(*play_player.columns)
    roles = F.explode(F.array_compact(F.array(*(F.when(F.expr(cond), F.lit(role)) for role, cond in ROLES.items()))))
    credits = play_player.repartition(*PLAY).select(*PLAY, "player_id", roles.alias("role"), credit.alias("credit")).groupBy(*PLAY, "role").agg(
        F.min(F.when(unknown, F.col("credit"))).alias("first"), F.max(F.when(unknown, F.col("credit"))).alias("last"),
        F.collect_set(F.when(~unknown, F.col("player_id"))).alias("credited"),
    ).where("first IS NOT NULL").select(*PLAY, "role", "credited", (F.col("first") == F.col("last")).alias("alone"))

    runners = contact.groupBy(*PLAY).agg(F.first("player_id").alias("candidate")).withColumn("role", F.lit("runner"))
    on_field = participation.join(credits.where("role = 'passer'").select(*PLAY), PLAY, "left_semi").select(
        *PLAY, F.explode("players").alias("player_id"))
    quarterbacks = on_field.join(player.where("position = 'QB'").select("player_id"), "player_id", "left_semi")
    passers = quarterbacks.groupBy(*PLAY).agg(
        F.min("player_id").alias("candidate"), F.max("player_id").alias("other")
    ).where("candidate = other").drop("other").withColumn("role", F.lit("passer"))

    fits = F.col("alone") & (F.col("candidate") != UNIDENTIFIED_PLAYER) & ~F.array_contains("credited", F.col("candidate"))
    found = credits.join(runners.unionByName(passers), [*PLAY, "role"], "left").withColumn(
        "candidate", F.when(fits, F.col("candidate")))
    names = player.select(F.col("player_id").alias("found_id"), "full_name")
    return found.join(names, F.col("candidate") == F.col("found_id"), "left").select(
        *PLAY, "role", "found_id", "full_name", "alone")


def with_found_players(play_player: DataFrame, roles: DataFrame) -> DataFrame:
    """``play_player`` with found ids filled in; every other row and value stays.

    A credit that is both the runner's and the passer's is filled in if the
    sources do not contradict each other and it is the only unidentified one in
    both roles, so that a second run finds nothing new.
    """
    unknown = F.col("player_id") == UNIDENTIFIED_PLAYER
    per_play = roles.groupBy(*PLAY).agg(*(
        F.first(F.when(F.col("role") == role, F.struct("found_id", "alone")), ignorenulls=True).alias(role) for role in ROLES))
    mine = {role: F.when(F.expr(cond), F.col(role)) for role, cond in ROLES.items()}
    ids = [credit["found_id"] for credit in mine.values()]
    shared = F.lit(False)
    for credit in mine.values():
        shared |= F.coalesce(~credit["alone"], F.lit(False))
    found = F.when(~shared & (F.coalesce(*ids) == F.coalesce(*reversed(ids))), F.coalesce(*ids))
    filled = play_player.where(unknown).join(per_play, PLAY, "left").withColumn("player_id", F.coalesce(found, "player_id"))
    return play_player.where(~F.coalesce(unknown, F.lit(False))).unionByName(filled.select(*play_player.columns))


def recover_unidentified_players(store: Store, tables: PlayTables) -> DataFrame:
    """Write ``play_player`` with found ids to ``store``, and return who was found for each unidentified role.

    The result is as of before the write; it is kept so that it can be read after it.
    """
    with small_tasks(store.spark):
        roles = unidentified_roles(tables).checkpoint()
    store.write("play_player", with_found_players(with_weeks(tables.play_player, tables.game), roles), WEEK)
    return roles.drop("alone")
