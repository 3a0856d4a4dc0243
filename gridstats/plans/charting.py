"""Boards from charted plays: who was on the field, and what runners gained after first contact.

Charts are delivered apart from the play-by-play, with repeats and gaps. Each
play counts once, and only plays that were charted count at all, in a player's
number as in the team's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.functions.ratios import ratio
from gridstats.plans import context
from gridstats.plans.players import WEEK_KEYS
from gridstats.sources.schemas import UNIDENTIFIED_PLAYER
from gridstats.sources.tables import PlayTables

DOWNS = (1, 2, 3, 4)


def _offense_plays(tables: PlayTables, year: int, season_type: str, week: int, *columns: str) -> DataFrame:
    """Plays with known possession: key, ``team`` with the ball, ``year``, ``week`` and ``columns``."""
    game, play = tables.require("game", "play")
    games = context.season_games(game, year=year, season_type=season_type, week=week)
    plays = context.with_season(play, games, year=year, season_type=season_type, week=week)
    return plays.where("pos_team <> 'UNK'").select(
        "gsis_id", "play_id", F.col("pos_team").alias("team"), F.col("season_year").alias("year"), "week", *columns)


def _named(per_player: DataFrame, tables: PlayTables) -> DataFrame:
    """Sums per player id with names, of players who have one."""
    return per_player.join(tables.require("player")[0].select("player_id", "full_name"), "player_id").where(
        "full_name IS NOT NULL")


def snap_share(tables: PlayTables, *, year: int, week: int = 0, season_type: str = "Regular") -> DataFrame:
    """Share of the offense's charted scrimmage snaps each player was on the field for, overall and by down.

    A snap is a play with a down whose players were charted. Unidentified
    players are left out. Namesakes of one team merge, as in all player weeks.
    """
    charted = tables.require("participation")[0].where("players IS NOT NULL").groupBy("gsis_id", "play_id").agg(
        F.first("players").alias("players"))
    snaps = _offense_plays(tables, year, season_type, week, "down").where("down IS NOT NULL").join(
        charted, ["gsis_id", "play_id"])
    team_week = ("team", "year", "week")

    def counts(prefix: str) -> list:
        return [F.count(F.lit(1)).alias(f"{prefix}snaps"),
                *(F.count_if(F.col("down") == d).alias(f"{prefix}down{d}") for d in DOWNS)]

    of_team = snaps.groupBy(*team_week).agg(*counts("team_"))
    on_field = snaps.select(*team_week, "down", F.explode(F.array_distinct("players")).alias("player_id")).where(
        F.col("player_id") != UNIDENTIFIED_PLAYER)
    of_player = _named(on_field.groupBy("player_id", *team_week).agg(*counts("")), tables).groupBy(*WEEK_KEYS).agg(
        *(F.sum(c).alias(c) for c in ("snaps", *(f"down{d}" for d in DOWNS))))
    return of_player.join(of_team, list(team_week)).select(
        *WEEK_KEYS, "snaps", "team_snaps", ratio("snaps", "team_snaps").alias("snap_share"),
        *(ratio(f"down{d}", f"team_down{d}").alias(f"down{d}_share") for d in DOWNS))


def yards_after_first_contact(tables: PlayTables, *, year: int, week: int = 0, season_type: str = "Regular") -> DataFrame:
    """Charted carries and the yards gained after first contact, per player week.

    The chart names the runner. Where it could not, the play-by-play does, if
    it credits exactly one identified player with a carry on that play;
    carries that neither source can name are left out. Carries whose yards
    are unknown count as charted carries but in no average.
    """
    contact, pp = tables.require("carry_contact", "play_player")
    keys = ["gsis_id", "play_id"]
    charted = contact.groupBy(*keys).agg(
        F.first(F.struct(F.nullif("player_id", F.lit(UNIDENTIFIED_PLAYER)).alias("charted_id"), "yards_after_contact")).alias("c")
    ).select(*keys, "c.*")
    plays = _offense_plays(tables, year, season_type, week)
    credited = pp.where((F.col("rushing_att") > 0) & (F.col("player_id") != UNIDENTIFIED_PLAYER)).groupBy(*keys).agg(
        F.min("player_id").alias("credited_id"), F.max("player_id").alias("other_id"))
    only = F.when(F.col("credited_id") == F.col("other_id"), F.col("credited_id"))
    carries = plays.join(charted, keys).join(credited, keys, "left").withColumn("player_id", F.coalesce("charted_id", only))
    per_player = carries.where("player_id IS NOT NULL").groupBy("player_id", "team", "year", "week").agg(
        F.count(F.lit(1)).alias("charted_carries"), F.count("yards_after_contact").alias("measured"),
        F.sum("yards_after_contact").alias("yards_after_contact"))
    weekly = _named(per_player, tables).groupBy(*WEEK_KEYS).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("charted_carries", "measured", "yards_after_contact")))
    return weekly.select(*WEEK_KEYS, "charted_carries", "yards_after_contact",
                         ratio("yards_after_contact", "measured").alias("yards_after_contact_per_carry"))
