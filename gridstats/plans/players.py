"""Player rollups: offensive player-play rows and their weekly and season totals.

Plan shape (one season at a time)::

    play_player[season] ─────────── shuffle(gsis_id, play_id) ─┐
    play[season, pos_team set] ──── shuffle(gsis_id, play_id) ─┼─ one co-partitioned join
    agg_play[season, air yards] ─── shuffle(gsis_id, play_id) ─┘
      → sums per player id and game → join player[position] → final sums → ratios

In the store a season is a partition filter. Names are joined to the sums, so
no raw row is shuffled by player id, where the unidentified-player placeholder
would be a hot key. Spark broadcasts ``game`` and ``player`` where they are small.

Play flags and air yards belong to the play, so every offensive player on it
is credited with them in full. Rollups group by player *name*, so namesakes on
one team merge; repeated input rows count every time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstats.functions.ratios import ratio
from gridstats.operators.keys import residual_equal
from gridstats.plans import context
from gridstats.sources.schemas import PLAYER_COUNTERS, PLAYER_PLAY_FLAGS
from gridstats.sources.schemas import WEEK_PARTITION
from gridstats.sources.tables import PlayTables

AIR_YARDS = ("passing_cmp_air_yds", "passing_incmp_air_yds")
DERIVED = ("total_yds", "depth_of_tar", "total_tds")

# The 28 summed measures of a player-week, in output order.
MEASURES = (*PLAYER_PLAY_FLAGS, *AIR_YARDS, *PLAYER_COUNTERS, *DERIVED)

# Efficiency ratios of the sums: name -> (numerator, denominator).
RATIOS = {
    "yards_per_carry": ("rushing_yds", "rushing_att"),
    "yards_per_tar": ("receiving_yds", "receiving_tar"),
    "avg_depth_of_tar": ("depth_of_tar", "receiving_tar"),
    "yards_per_rec": ("receiving_yds", "receiving_rec"),
    "avg_depth_of_rec": ("depth_of_tar", "receiving_rec"),
}

WEEK_KEYS = ("full_name", "team", "year", "week")

PLAYER_PLAY_COLUMNS = (
    "gsis_id", "drive_id", "play_id", "player_id", "full_name", "position", "team",
    "pos_team", "year", "week", "season_type", *PLAYER_PLAY_FLAGS, *AIR_YARDS,
    *PLAYER_COUNTERS, *DERIVED,
)


def derived_columns() -> dict[str, Column]:
    """Per-row totals; NULL when an operand is NULL."""
    return {
        "total_yds": F.col("receiving_yds") + F.col("rushing_yds"),
        "depth_of_tar": F.col("passing_cmp_air_yds") + F.col("passing_incmp_air_yds"),
        "total_tds": F.col("rushing_tds") + F.col("receiving_tds"),
    }


def people_of(player: DataFrame, position: str | None = None) -> DataFrame:
    """Id, name and position of all players, or of those at ``position``."""
    people = player.select("player_id", "full_name", "position")
    if position is not None:
        people = people.where(F.col("position") == F.lit(position))
    return people


def offense_rows(
    tables: PlayTables,
    *,
    year: int | None,
    season_type: str | None,
    week: int,
    people: DataFrame | None = None,
    play_columns: tuple[str, ...] = (),
    player_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Offensive player-play rows with game and play context.

    With ``people`` rows are cut to those players and
    carry their name and position before the play-key shuffle; without it
    rows keep only ``player_id``. ``play_columns`` and ``player_columns`` name
    further columns of ``play`` and ``play_player`` to carry along.
    """
    game, play, agg_play, play_player = tables.require("game", "play", "agg_play", "play_player")
    games = context.season_games(
        game, year=year, season_type=season_type, week=week,
        columns=("gsis_id", "season_year", "season_type", "week"),
    )
    pp = context.restrict_to_season(
        play_player, games, year=year, season_type=season_type, week=week
    ).select("gsis_id", "play_id", "player_id", "team", *PLAYER_COUNTERS, *player_columns)
    if people is not None:
        pp = pp.join(people, "player_id", "inner")

    plays = context.with_season(play, games, year=year, season_type=season_type, week=week).where(
        F.col("pos_team").isNotNull())
    plays = plays.select("gsis_id", "drive_id", "play_id", "pos_team", *WEEK_PARTITION, *PLAYER_PLAY_FLAGS,
                         *play_columns)
    counters = context.restrict_to_season(
        agg_play, games, year=year, season_type=season_type, week=week
    )
    play_ctx = context.join_play_counters(plays, counters, AIR_YARDS)
    play_ctx = play_ctx.withColumnsRenamed({"gsis_id": "_p_gsis_id", "play_id": "_p_play_id"})

    cond = (
        (pp["gsis_id"] == play_ctx["_p_gsis_id"])
        & (pp["play_id"] == play_ctx["_p_play_id"])
        & residual_equal(pp["team"], play_ctx["pos_team"])
    )
    rows = pp.join(play_ctx, cond, "inner").drop("_p_gsis_id", "_p_play_id")
    return rows.withColumnsRenamed({"season_year": "year"}).withColumns(derived_columns())


def player_plays(
    tables: PlayTables,
    *,
    year: int | None,
    season_type: str | None = "Regular",
    position: str | None = None,
    week: int = 0,
    play_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Offensive player-play rows with game, player, play and air-yard context.

    ``None`` for ``year``, ``season_type`` or ``position`` means no filter on
    it. ``play_columns`` names extra ``play`` columns to carry along (such as
    ``down`` and ``yardline`` for situational boards). Where
    Spark joins the player table by a shuffle on ``player_id``, adaptive
    execution splits its hot keys.
    """
    people = people_of(tables.require("player")[0], position)
    rows = offense_rows(tables, year=year, season_type=season_type, week=week, people=people,
                      play_columns=play_columns)
    return rows.select(*PLAYER_PLAY_COLUMNS, *play_columns)


def sum_measures(names: tuple[str, ...] = MEASURES) -> list[Column]:
    """Sums that skip NULLs and are 0 when every value is NULL."""
    return [F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names]


def ratio_columns(*, zero_div: str = "null") -> list[Column]:
    return [ratio(num, den, zero_div=zero_div).alias(name) for name, (num, den) in RATIOS.items()]


def named_sums(rows: DataFrame, people: DataFrame, keys: tuple[str, ...], measures) -> DataFrame:
    """Sums of ``measures`` per player id and ``keys``, with the columns of ``people``; only players with a name.

    Partial aggregation collapses every hot id, such as the unidentified
    player, before names are joined.
    """
    sums = rows.groupBy("player_id", *keys).agg(*(F.sum(m).alias(m) for m in measures))
    return sums.join(people, "player_id", "inner").where(F.col("full_name").isNotNull())


def player_rollup(
    tables: PlayTables,
    *,
    keys: tuple[str, ...],
    year: int | None,
    season_type: str | None,
    position: str | None,
    week: int = 0,
    zero_div: str = "null",
    games_played: bool = False,
) -> DataFrame:
    """Sum the 28 measures of named offensive player-plays per ``keys``, with ratios.

    ``keys`` are drawn from full_name, team, position, year, season_type and
    week. Names are joined to sums per player id and game.
    """
    people = people_of(tables.require("player")[0], position)
    extra = [F.countDistinct("gsis_id").alias("games_played")] if games_played else []
    rows = offense_rows(tables, year=year, season_type=season_type, week=week, people=None)
    named = named_sums(rows, people, ("team", "year", "season_type", "week", "gsis_id"), MEASURES)
    sums = named.groupBy(*keys).agg(*extra, *sum_measures())
    return sums.select(*sums.columns, *ratio_columns(zero_div=zero_div))


def player_week_totals(
    tables: PlayTables,
    *,
    year: int,
    position: str | None,
    week: int = 0,
    season_type: str = "Regular",
    zero_div: str = "null",
) -> DataFrame:
    """Weekly totals and efficiency ratios per (full_name, team, year, week).

    ``week <= 0`` keeps every week of the season, each as its own row; it
    does not form season totals (see :func:`player_season_totals`).
    """
    return player_rollup(tables, keys=WEEK_KEYS, year=year, season_type=season_type, position=position,
                         week=week, zero_div=zero_div)


def player_season_totals(
    tables: PlayTables, *, year: int, position: str | None, season_type: str = "Regular",
) -> DataFrame:
    """Season totals per (full_name, team, year) with games played."""
    return player_rollup(tables, keys=("full_name", "team", "year"), year=year, season_type=season_type,
                         position=position, week=0, games_played=True)


GAME_TOTAL_MEASURES = (
    "receiving_tar", "receiving_rec", "receiving_yds", "receiving_yac_yds", "receiving_tds",
    "rushing_att", "rushing_yds", "rushing_tds", "total_yds", "total_tds", "first_down",
)


def player_game_totals(tables: PlayTables) -> DataFrame:
    """Offensive totals per (player_id, gsis_id) over every season.

    The unidentified-player placeholder is grouped like any other id; its rows
    are spread over all games, so no single group becomes hot. Ids that
    ``player`` lacks are left out.
    """
    rows = offense_rows(tables, year=None, season_type=None, week=0)
    sums = rows.groupBy(
        "player_id", "gsis_id", F.col("year").alias("season_year"), "season_type", "week"
    ).agg(*sum_measures(GAME_TOTAL_MEASURES))
    return sums.join(tables.require("player")[0].select("player_id"), "player_id", "left_semi")


PASSING = ("passing_att", "passing_cmp", "passing_yds", "passing_tds", "passing_int", "passing_sk")


def passer_rating() -> Column:
    """The league's passer rating of summed passing counters: four parts of 0 to 2.375; NULL without an attempt."""
    attempts = F.nullif("passing_att", F.lit(0))
    parts = (
        5 * (F.col("passing_cmp") / attempts - 0.3),
        (F.col("passing_yds") / attempts - 3) / 4,
        20 * F.col("passing_tds") / attempts,
        2.375 - 25 * F.col("passing_int") / attempts,
    )
    # least and greatest skip NULLs, so the missing denominator is asked for by itself.
    rating = 100 * sum(F.least(F.greatest(part, F.lit(0.0)), F.lit(2.375)) for part in parts) / 6
    return F.when(attempts.isNotNull(), rating)


def quarterback_week_ratings(
    tables: PlayTables, *, year: int, week: int = 0, season_type: str = "Regular"
) -> DataFrame:
    """Weekly passing totals and passer rating per quarterback and team, also without an attempt."""
    rows = offense_rows(tables, year=year, season_type=season_type, week=week, player_columns=PASSING)
    named = named_sums(rows, people_of(tables.require("player")[0], "QB"), ("team", "year", "week"), PASSING)
    return named.groupBy(*WEEK_KEYS).agg(*sum_measures(PASSING)).withColumn("passer_rating", passer_rating())


def depth_of_reception(
    tables: PlayTables, *, year: int, position: str | None, week: int = 0, season_type: str = "Regular"
) -> DataFrame:
    """Air yards of caught passes per player-week (receiving minus after-catch yards)."""
    weekly = player_week_totals(tables, year=year, position=position, week=week, season_type=season_type)
    depth = F.col("receiving_yds") - F.col("receiving_yac_yds")
    return weekly.select(
        *WEEK_KEYS, "receiving_rec", "receiving_yds", "receiving_yac_yds",
        depth.alias("depth_of_rec"),
        ratio(depth, F.col("receiving_rec")).alias("avg_depth_of_caught"),
    )


REPORT_MEASURES = (
    "receiving_tar", "receiving_rec", "receiving_yds", "rushing_att", "rushing_yds",
    "total_yds", "total_tds",
)


def normalized_name(col: Column) -> Column:
    """Lower-cased name with outer blanks trimmed and inner runs of blanks collapsed."""
    return F.lower(F.regexp_replace(F.trim(col), r"\s+", " "))


def season_leader_name(tables: PlayTables, *, year: int, season_type: str = "Regular") -> DataFrame:
    """One-row frame ``(name)``: the normalized name of the season's total-yards leader.

    Ties break by name and team ascending. It gives
    :func:`player_season_report` a player to report on when none is named,
    without leaving Spark.
    """
    season = player_rollup(tables, keys=("full_name", "team", "year"), year=year, season_type=season_type,
                           position=None)
    return (
        season.orderBy(F.col("total_yds").desc(), "full_name", "team")
        .limit(1)
        .select(normalized_name(F.col("full_name")).alias("name"))
    )


def player_season_report(
    tables: PlayTables, *, year: int, name: str | DataFrame, season_type: str = "Regular"
) -> DataFrame:
    """One player's season: a row per week plus a season total row (week NULL).

    ``name`` is a player name, or a frame with a ``name`` column of names
    already normalized. The name matches case-insensitively after trimming and
    collapsing blanks; accents must match. Several players of that name or one
    player on several teams give one block per (full_name, team).
    """
    player = tables.require("player")[0]
    if isinstance(name, str):
        wanted = player.sparkSession.createDataFrame([(" ".join(name.split()).lower(),)], "name string")
    else:
        wanted = name.select("name")
    players = player.join(
        F.broadcast(wanted), normalized_name(player["full_name"]) == wanted["name"], "left_semi"
    )
    rows = offense_rows(tables, year=year, season_type=season_type, week=0)
    weekly = named_sums(rows, people_of(players), ("team", "year", "week"), REPORT_MEASURES)
    sums = sum_measures(REPORT_MEASURES)
    # rollup(keys, week) yields the weekly rows and the per-player total in one pass.
    grouped = weekly.rollup("full_name", "team", "year", "week").agg(
        *sums, F.grouping_id().alias("_level")
    )
    return grouped.where(F.col("_level") <= 1).select(
        "full_name", "team", "year", "week", *REPORT_MEASURES
    )
