"""Data-quality checks for the assumptions the rollups rely on.

The rollups use inner joins, so rows without a partner vanish silently; they
group by player name, so namesakes merge; and they credit play-level counters
to players. These checks surface each case. All are joins and aggregations
over the full tables: partner keys are reduced to distinct key sets first
(aggregated on the same keys the following join uses, so no extra shuffle).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstats.operators.keys import by_play, residual_equal
from gridstats.sources.store import write_partitioned
from gridstats.sources.tables import PlayTables


def _present(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Distinct non-NULL keys of ``df`` with a constant ``flag`` column, for existence joins."""
    keyed = df
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    return keyed.groupBy(*keys).agg(F.lit(True).alias(flag))


def orphan_player_plays(tables: PlayTables) -> DataFrame:
    """Player-play rows lacking a play, game or player, naming the first missing partner."""
    pp, play, game, player = tables.require("play_player", "play", "game", "player")
    rows = (
        pp.select("gsis_id", "drive_id", "play_id", "player_id", "team")
        .join(_present(play, ["gsis_id", "play_id"], "_has_play"), ["gsis_id", "play_id"], "left")
        .join(_present(game, ["gsis_id"], "_has_game"), "gsis_id", "left")
        .join(_present(player, ["player_id"], "_has_player"), "player_id", "left")
    )
    missing = (
        F.when(F.col("_has_play").isNull(), F.lit("play"))
        .when(F.col("_has_game").isNull(), F.lit("game"))
        .when(F.col("_has_player").isNull(), F.lit("player"))
    )
    return rows.withColumn("missing", missing).where(F.col("missing").isNotNull()).select(
        "gsis_id", "drive_id", "play_id", "player_id", "team", "missing"
    )


def plays_missing_counters(tables: PlayTables) -> DataFrame:
    """Plays with no ``agg_play`` row on (gsis_id, drive_id, play_id), with their week."""
    play, agg_play, game = tables.require("play", "agg_play", "game")
    keys = ["gsis_id", "drive_id", "play_id"]
    lonely = play.select(*keys, "pos_team", "first_down").join(agg_play.select(*keys), keys, "left_anti")
    weeks = game.select("gsis_id", "season_year", "season_type", "week")
    return lonely.join(weeks, "gsis_id", "left").select(
        "gsis_id", "drive_id", "play_id", "pos_team", "first_down", "season_year", "season_type", "week"
    )


def namesake_players(player: DataFrame) -> DataFrame:
    """Names held by two or more player ids, which name-keyed rollups merge.

    ``same_team_position`` counts (team, position) pairs held by two or more
    of those ids, the case where namesakes merge into one leaderboard row.
    """
    named = player.where(F.col("full_name").isNotNull()).select("full_name", "player_id", "team", "position")
    pairs = named.groupBy("full_name", "team", "position").agg(
        F.countDistinct("player_id").alias("_ids")
    ).groupBy("full_name").agg(F.count(F.when(F.col("_ids") >= 2, 1)).alias("same_team_position"))
    ids = named.groupBy("full_name").agg(
        F.countDistinct("player_id").alias("ids"),
        F.array_sort(F.collect_set("player_id")).alias("player_ids"),
    ).where(F.col("ids") >= 2)
    return ids.join(pairs, "full_name", "left").select(
        "full_name", "ids", F.coalesce("same_team_position", F.lit(0)).cast("bigint").alias("same_team_position"),
        "player_ids",
    )


def unknown_possession_plays(tables: PlayTables) -> DataFrame:
    """Per game with plays: all plays, and those whose possession the team rollups cannot use.

    ``unk_plays`` have possession ``UNK``, ``null_plays`` none, and
    ``other_plays`` a club that is neither of the game's two teams. Plays
    whose game is missing keep NULL season fields; their clubs cannot be
    compared with the game's, so they count in no ``other_plays``. The plays
    are partially aggregated per game before they are shuffled.
    """
    play, game = tables.require("play", "game")
    games = game.select("gsis_id", "season_year", "season_type", "week", "home_team", "away_team")
    rows = play.select("gsis_id", "pos_team").join(games, "gsis_id", "left")
    pos = F.col("pos_team")
    other = (pos != F.lit("UNK")) & (pos != F.col("home_team")) & (pos != F.col("away_team"))
    return rows.groupBy("gsis_id", "season_year", "season_type", "week").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(pos == F.lit("UNK"), 1)).alias("unk_plays"),
        F.count(F.when(pos.isNull(), 1)).alias("null_plays"),
        F.count(F.when(other, 1)).alias("other_plays"),
    )


CHECKED_COUNTERS = ("rushing_att", "rushing_yds", "receiving_yds", "receiving_tar")


def counter_consistency(tables: PlayTables) -> DataFrame:
    """Plays whose play-level counters disagree with the sum over their players.

    Player rows are de-duplicated (exact repeats once) and summed per play;
    one row per (play, counter) that differs, or whose play value is NULL.
    Player rows are hash-partitioned once on the play key: the de-duplication,
    the per-play sums and the join to ``agg_play`` all reuse that partitioning.
    """
    pp, agg_play = tables.require("play_player", "agg_play")
    keyed = by_play(pp)
    sums = keyed.dropDuplicates().groupBy("gsis_id", "play_id").agg(
        *[F.sum(c).alias(f"_sum_{c}") for c in CHECKED_COUNTERS]
    )
    joined = agg_play.select("gsis_id", "play_id", *CHECKED_COUNTERS).join(
        sums, ["gsis_id", "play_id"], "left"
    )
    pairs = F.array(*[
        F.struct(
            F.lit(c).alias("counter"), F.col(c).cast("bigint").alias("play_value"),
            F.coalesce(F.col(f"_sum_{c}"), F.lit(0)).cast("bigint").alias("player_sum"),
        )
        for c in CHECKED_COUNTERS
    ])
    long = joined.select("gsis_id", "play_id", F.explode(pairs).alias("c")).select("gsis_id", "play_id", "c.*")
    return long.where(F.col("play_value").isNull() | (F.col("play_value") != F.col("player_sum")))


def late_arriving_plays(tables: PlayTables, *, lag_hours: float = 24) -> DataFrame:
    """Per week: plays, plays inserted more than ``lag_hours`` after kickoff, and the largest lag."""
    play, game = tables.require("play", "game")
    weeks = game.select("gsis_id", "start_time", "season_year", "season_type", "week")
    lag_us = F.unix_micros("time_inserted") - F.unix_micros("start_time")
    rows = play.select("gsis_id", "time_inserted").join(weeks, "gsis_id", "inner").withColumn("_lag_us", lag_us)
    return rows.groupBy("season_year", "season_type", "week").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("_lag_us") > F.lit(float(lag_hours) * 3_600_000_000), 1)).alias("late_plays"),
        (F.max("_lag_us") / F.lit(3_600_000_000.0)).alias("max_lag_hours"),
    )


# The key rules the rollups rely on: (rule, table it checks), in report order.
KEY_RULES = (
    ("play_key_repeat", "play"),
    ("agg_key_repeat", "agg_play"),
    ("player_play_exact_repeat", "play_player"),
    ("player_play_no_play", "play_player"),
    ("play_no_agg", "play"),
    ("play_no_game", "play"),
    ("player_play_no_player", "play_player"),
)


def _as_violation(df: DataFrame, rules: dict[str, Column], table_name: str, columns: list[str]) -> DataFrame:
    """A row for each of ``rules`` whose condition a row of ``df`` meets, with its ``columns`` as JSON."""
    broken = F.array_compact(F.array(*(F.when(condition, F.lit(rule)) for rule, condition in rules.items())))
    return df.withColumn("rule", F.explode(broken)).select(
        "rule", F.lit(table_name).alias("table_name"), F.to_json(F.struct(*columns)).alias("row"))


def _with_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with the number of rows that share each row's ``keys``."""
    return df.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*keys)))


def _copies_beyond_first(counted: DataFrame, keys: list[str], columns: list[str], also: Column) -> DataFrame:
    """Rows of repeated ``keys``, numbered ``_n`` by the JSON text of their ``columns``, and rows that meet ``also``."""
    # Only these rows are ordered and turned into JSON.
    suspects = counted.where((F.col("_copies") > 1) | also).withColumn("_row", F.to_json(F.struct(*columns)))
    return suspects.withColumn("_n", F.row_number().over(Window.partitionBy(*keys).orderBy("_row")))


def _exact_copies_numbered(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with the copies of an identical row numbered ``_n``; it is sorted by ``keys`` first."""
    row = [*keys, *(c for c in df.columns if c not in keys)]
    return df.withColumn("_n", F.row_number().over(Window.partitionBy(*row).orderBy(*keys)))


def key_violations(tables: PlayTables) -> DataFrame:
    """Offending rows of every key rule: (rule, table_name, row as JSON).

    Repeats are the rows beyond the first per key. Rows with a NULL key have
    no partner, so they count as dangling. Each table is read and shuffled
    once, by play, and its rows are held against all of its rules together;
    of partner tables only the keys are read.
    """
    game, play, agg_play, pp, player = tables.require("game", "play", "agg_play", "play_player", "player")
    play_key = ["gsis_id", "play_id"]
    repeat = F.col("_n") > 1
    no_game, no_agg, no_play, no_player = (F.col(c).isNull() for c in ("_game", "_agg", "_play", "_player"))

    def marked(df: DataFrame, partner: DataFrame, keys: list[str], flag: str, also: tuple[str, ...] = ()) -> DataFrame:
        """``df`` with ``flag`` where it has a partner; columns ``also`` must be equal too, but do not decide the shuffle."""
        present = _present(partner, [*keys, *also], flag).withColumnsRenamed({k: f"_{k}" for k in (*keys, *also)})
        same = [F.col(k) == F.col(f"_{k}") for k in keys] + [residual_equal(F.col(k), F.col(f"_{k}")) for k in also]
        return df.join(present, same, "left").drop(*(f"_{k}" for k in (*keys, *also)))

    plays = _with_copies(marked(play, game, ["gsis_id"], "_game").repartition(*play_key), play_key)
    plays = marked(plays, agg_play.repartition(*play_key), play_key, "_agg", ("drive_id",))
    plays = _copies_beyond_first(plays, play_key, play.columns, no_agg | no_game)

    counter_key = [*play_key, "drive_id"]
    counters = _with_copies(agg_play.repartition(*play_key), counter_key)
    counters = _copies_beyond_first(counters, counter_key, agg_play.columns, F.lit(False))

    credits = _exact_copies_numbered(marked(pp, player, ["player_id"], "_player").repartition(*play_key), play_key)
    credits = marked(credits, play.repartition(*play_key), play_key, "_play")

    return reduce(DataFrame.unionByName, (
        _as_violation(plays, {"play_key_repeat": repeat, "play_no_agg": no_agg, "play_no_game": no_game}, "play",
                      play.columns),
        _as_violation(counters, {"agg_key_repeat": repeat}, "agg_play", agg_play.columns),
        _as_violation(credits, {"player_play_exact_repeat": repeat, "player_play_no_play": no_play,
                                "player_play_no_player": no_player}, "play_player", pp.columns),
    ))


def count_violations(violations: DataFrame) -> DataFrame:
    """One row per key rule with its number of offending rows (0 when the rule holds)."""
    spark = violations.sparkSession
    rules = spark.createDataFrame(list(KEY_RULES), "rule string, table_name string")
    counts = violations.groupBy("rule").agg(F.count(F.lit(1)).alias("_n"))
    return F.broadcast(rules).join(counts, "rule", "left").select(
        "rule", "table_name", F.coalesce("_n", F.lit(0)).cast("bigint").alias("violations")
    )


def validate_play_keys(tables: PlayTables, quarantine_path: str) -> DataFrame:
    """Write every offending row to ``quarantine_path`` (partitioned by rule) and count them per rule.

    The rows are computed once and written; the counts are read back from
    the written table, so the play tables are scanned a single time.
    """
    write_partitioned(key_violations(tables), quarantine_path, ("rule",))
    spark = tables.require("play")[0].sparkSession
    stored = spark.read.schema("table_name string, row string, rule string").parquet(quarantine_path)
    return count_violations(stored)
