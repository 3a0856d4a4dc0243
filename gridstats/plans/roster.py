"""Merging change feeds into dimensions: roster changes into players, score events into games.

Each merge reduces the feed to one winning change per key with a single
aggregate (``max`` over a struct ordered by effective time, then id), and
joins it to the dimension on that key; exact repeats in the feed cannot
change a maximum, so they count once without a separate pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstats.sources.schemas import WEEK_PARTITION
from gridstats.sources.store import Store
from gridstats.sources.tables import PlayTables


def latest_roster_change(roster_change: DataFrame) -> DataFrame:
    """Per player, the change with the latest ``changed_at`` (ties: larger ``change_id``)."""
    return roster_change.groupBy("player_id").agg(
        F.max(F.struct("changed_at", "change_id", "team", "position", "status")).alias("c")
    )


def _merge_latest(players: DataFrame, latest: DataFrame) -> DataFrame:
    """All player columns with team, position and status taken from the latest change.

    A change with a NULL team keeps the player's team; players without a
    change keep every value. ``changed_at`` and ``change_id`` of the applied
    change are added; where ``players`` has them, earlier changes are left out.
    """
    for name, kind in (("changed_at", "timestamp"), ("change_id", "long")):
        if name not in players.columns:
            players = players.withColumn(name, F.lit(None).cast(kind))
    merged = players.join(latest, "player_id", "left")
    applied = F.struct("changed_at", F.coalesce("change_id", F.lit(-2**63)).alias("change_id"))
    has = F.col("c").isNotNull() & (F.col("changed_at").isNull() | (F.struct("c.changed_at", "c.change_id") >= applied))
    updated = {
        "team": F.when(has, F.coalesce(F.col("c.team"), F.col("team"))).otherwise(F.col("team")),
        "position": F.when(has, F.col("c.position")).otherwise(F.col("position")),
        "status": F.when(has, F.col("c.status")).otherwise(F.col("status")),
        "changed_at": F.when(has, F.col("c.changed_at")).otherwise(F.col("changed_at")),
        "change_id": F.when(has, F.col("c.change_id")).otherwise(F.col("change_id")),
    }
    return merged.select(*[updated[c].alias(c) if c in updated else F.col(c) for c in players.columns])


MERGED_COLUMNS = ("player_id", "full_name", "team", "position", "status", "changed_at")


def apply_roster_changes(player: DataFrame, roster_change: DataFrame) -> DataFrame:
    """Player rows with team, position and status from their latest change.

    A change with a NULL team keeps the player's team. Players without
    changes are unchanged; changes of unknown players are ignored.
    """
    return _merge_latest(player, latest_roster_change(roster_change)).select(*MERGED_COLUMNS)


def store_roster_changes(store: Store, player: DataFrame, roster_change: DataFrame) -> DataFrame:
    """Merge into the stored player table (seeded from ``player`` on first use).

    It keeps the time and id of the change it applied, so an earlier change
    that arrives later does not undo it.
    """
    stored = store.table("player")
    merged = _merge_latest(player if stored is None else stored, latest_roster_change(roster_change))
    return store.write("player", merged).select(*MERGED_COLUMNS)


def player_roster_history(player: DataFrame, roster_change: DataFrame) -> DataFrame:
    """Validity intervals of each known player's team, position and status.

    One row per distinct change: valid from its ``changed_at`` until the next
    change of the player (NULL for the last), ordered by time then id.

    The next change is found in two steps so that no player's whole log sits
    in one task: ``lead`` runs within each (player, day) of changes, and the
    last change of a day takes the first change time of the player's next
    day with changes, from a table of one row per (player, day).
    """
    known = roster_change.dropDuplicates().join(player.select("player_id"), "player_id", "left_semi")
    dated = known.withColumn("_day", F.to_date("changed_at"))
    within_day = Window.partitionBy("player_id", "_day").orderBy("changed_at", "change_id")
    chained = dated.withColumn("_next", F.lead("changed_at").over(within_day))
    days = dated.groupBy("player_id", "_day").agg(F.min("changed_at").alias("_first"))
    next_day = days.withColumn(
        "_next_day_first", F.lead("_first").over(Window.partitionBy("player_id").orderBy("_day"))
    ).select("player_id", "_day", "_next_day_first")
    return chained.join(next_day, ["player_id", "_day"], "inner").select(
        "change_id", "player_id", "team", "position", "status",
        F.col("changed_at").alias("valid_from"),
        F.coalesce("_next", "_next_day_first").alias("valid_to"),
    )


def upsert_game_state(game: DataFrame, game_feed: DataFrame) -> DataFrame:
    """Game rows updated from their newest feed event; events of unknown games add nothing.

    The newest event (latest ``updated_at``, ties by larger ``event_id``)
    applies only when it is newer than the game's ``time_updated``: it sets
    ``finished`` and ``time_updated`` and the scores it carries (a NULL score
    keeps the stored one). Older or equal events leave the game as it is, so
    merging the same feed twice changes nothing.
    """
    newest = game_feed.groupBy("gsis_id").agg(
        F.max(F.struct("updated_at", "event_id", "home_score", "away_score", "finished")).alias("e")
    )
    merged = game.join(newest, "gsis_id", "left")
    newer = F.coalesce(F.col("e.updated_at") > F.col("time_updated"), F.lit(False))
    updated = {
        "home_score": F.coalesce(F.col("e.home_score"), F.col("home_score")),
        "away_score": F.coalesce(F.col("e.away_score"), F.col("away_score")),
        "finished": F.col("e.finished"),
        "time_updated": F.col("e.updated_at"),
    }
    return merged.select(*[
        F.when(newer, updated[c]).otherwise(F.col(c)).alias(c) if c in updated else F.col(c)
        for c in game.columns
    ])


def store_game_state(store: Store, game: DataFrame, game_feed: DataFrame) -> DataFrame:
    """Merge the feed into the stored game table (seeded from ``game`` on first use), partitioned by week."""
    stored = store.table("game")
    merged = upsert_game_state(game if stored is None else stored, game_feed)
    return store.write("game", merged, WEEK_PARTITION).where("gsis_id IS NOT NULL").select(*game.columns)


def roster_at_kickoff(tables: PlayTables) -> DataFrame:
    """Club, position and status in force at kick-off, for everybody credited in a game.

    One row per (player_id, gsis_id, team). Each roster entry is laid out over
    the months in which it holds, and games look it up by player and month. So
    the unidentified player, who is in every game, is spread over all months
    instead of sitting in one task.
    """
    pp, game, player, roster_change = tables.require("play_player", "game", "player", "roster_change")
    games = game.select("gsis_id", "start_time", *WEEK_PARTITION)
    last = games.agg(F.max("start_time")).first()[0]
    played = pp.select("player_id", "gsis_id", "team").distinct().join(games, "gsis_id").join(
        player.select("player_id"), "player_id", "left_semi").withColumn("month", F.trunc("start_time", "month"))
    until = F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last))
    months = F.sequence(F.trunc("valid_from", "month"), F.trunc(until, "month"), F.expr("interval 1 month"))
    entries = player_roster_history(player, roster_change).where(F.col("valid_from") <= F.lit(last)).select(
        F.col("player_id").alias("entry_player"), F.col("team").alias("roster_team"),
        F.col("position").alias("roster_position"), F.col("status").alias("roster_status"),
        F.col("valid_from").alias("roster_since"), "valid_to", F.explode(months).alias("entry_month"))
    holds = ((F.col("player_id") == F.col("entry_player")) & (F.col("month") == F.col("entry_month"))
             & (F.col("roster_since") <= F.col("start_time"))
             & (F.col("valid_to").isNull() | (F.col("start_time") < F.col("valid_to"))))
    return played.join(entries, holds, "left").select(
        "player_id", "gsis_id", "team", *WEEK_PARTITION, "roster_team", "roster_position", "roster_status", "roster_since")
