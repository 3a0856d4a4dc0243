"""Team rollups: offensive team-play rows, weekly and season totals, rankings.

Plan shape: ``play`` (with known possession) and ``agg_play`` are each cut to
the season, joined on the play key, and summed per offense and week with
partial aggregation, so of the joined rows only one per (team, week, task)
crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstats.functions.ratios import ratio
from gridstats.operators.topk import order_desc, top_k
from gridstats.plans import context
from gridstats.sources.tables import PlayTables

TEAM_FLAGS = (
    "first_down", "passing_first_down", "rushing_first_down", "fourth_down_att",
    "fourth_down_conv", "third_down_att", "third_down_conv",
)
TEAM_COUNTERS = (
    "rushing_att", "rushing_yds", "rushing_tds", "passing_att", "passing_yds",
    "passing_tds", "receiving_yds", "receiving_tds",
)
TEAM_PLAY_COLUMNS = (
    "gsis_id", "drive_id", "play_id", "year", "week", "pos_team", "opp_team", "play_count",
    *TEAM_FLAGS, *TEAM_COUNTERS, "total_offense_yds", "total_offense_tds",
)

SUMMED = (
    "total_offense_yds", "total_offense_tds", "play_count", "first_down", "rushing_att",
    "rushing_yds", "rushing_tds", "passing_att", "passing_yds", "passing_tds",
)

# The ten columns of the offense report, in display order.
REPORT_COLUMNS = (
    "total_offense_yds", "total_offense_tds", "play_count", "first_down", "rush_pct",
    "rushing_yds", "rushing_tds", "pass_pct", "passing_yds", "passing_tds",
)

TEAM_WEEK_KEYS = ("pos_team", "year", "week")
TEAM_REPORT_LIMIT = 32


def opponent(pos_team: Column, home_team: Column, away_team: Column) -> Column:
    """The away team when the home team has the ball, otherwise the home team."""
    return F.when(pos_team == home_team, away_team).otherwise(home_team)


def team_plays(
    tables: PlayTables,
    *,
    year: int | None,
    season_type: str | None = "Regular",
    week: int = 0,
    play_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Offensive team-play rows with opponent and play-level counters.

    Plays with unknown (``UNK``) or missing possession, and plays without a
    counter row, are left out. ``None`` for ``year`` or ``season_type``
    means no filter on it.
    """
    game, play, agg_play = tables.require("game", "play", "agg_play")
    games = context.season_games(
        game, year=year, season_type=season_type, week=week,
        columns=("gsis_id", "season_year", "season_type", "week", "home_team", "away_team"),
    )
    plays = context.restrict_to_season(play, games, year=year, season_type=season_type, week=week)
    plays = plays.where(F.col("pos_team") != F.lit("UNK")).select(
        "gsis_id", "drive_id", "play_id", "pos_team", *TEAM_FLAGS, *play_columns
    )
    counters = context.restrict_to_season(agg_play, games, year=year, season_type=season_type, week=week)
    rows = context.join_play_counters(plays, counters, TEAM_COUNTERS).join(games, "gsis_id", "inner")
    rows = rows.withColumns({
        "year": F.col("season_year"),
        "opp_team": opponent(F.col("pos_team"), F.col("home_team"), F.col("away_team")),
        "play_count": F.lit(1),
        "total_offense_yds": F.col("receiving_yds") + F.col("rushing_yds"),
        "total_offense_tds": F.col("receiving_tds") + F.col("rushing_tds"),
    })
    extra = tuple(c for c in play_columns if c not in TEAM_PLAY_COLUMNS)
    return rows.select(*TEAM_PLAY_COLUMNS, "season_type", *extra)


def team_sums(names: tuple[str, ...] = SUMMED) -> list[Column]:
    return [F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names]


def mix_columns() -> dict[str, Column]:
    return {
        "rush_pct": ratio("rushing_att", "play_count"),
        "pass_pct": ratio("passing_att", "play_count"),
    }


def rollup_team_plays(rows: DataFrame, keys: tuple[str, ...], extra=()) -> DataFrame:
    return rows.groupBy(*keys).agg(*extra, *team_sums()).withColumns(mix_columns())


def team_week_totals(
    tables: PlayTables, *, year: int, week: int = 0, season_type: str = "Regular"
) -> DataFrame:
    """Offense totals and run/pass mix per (pos_team, year, week), unranked."""
    rows = team_plays(tables, year=year, season_type=season_type, week=week)
    return rollup_team_plays(rows, TEAM_WEEK_KEYS).select(
        *TEAM_WEEK_KEYS, *REPORT_COLUMNS, "rushing_att", "passing_att"
    )


def team_offense_ranking(
    tables: PlayTables, *, year: int, week: int = 0, season_type: str = "Regular",
    limit: int = TEAM_REPORT_LIMIT,
) -> DataFrame:
    """Top team-weeks by total offensive yards, ranked 1..limit.

    Ties break by team, year and week ascending. With ``week <= 0`` a team
    may appear once per week.
    """
    weekly = team_week_totals(tables, year=year, week=week, season_type=season_type)
    ranked = top_k(weekly, order_desc("total_offense_yds", TEAM_WEEK_KEYS), limit)
    return ranked.select(*TEAM_WEEK_KEYS, "rank", *REPORT_COLUMNS)


def team_season_totals(tables: PlayTables, *, year: int, season_type: str = "Regular") -> DataFrame:
    """Season offense totals per (pos_team, year) with the number of games."""
    rows = team_plays(tables, year=year, season_type=season_type, week=0)
    sums = rollup_team_plays(
        rows, ("pos_team", "year"), extra=[F.countDistinct("gsis_id").alias("games")]
    )
    return sums.select(
        "pos_team", "year", "games", "total_offense_yds", "total_offense_tds", "play_count",
        "first_down", "rush_pct", "rushing_att", "rushing_yds", "rushing_tds", "pass_pct",
        "passing_att", "passing_yds", "passing_tds",
    )


def team_defense_allowed(
    tables: PlayTables, *, year: int, week: int = 0, season_type: str = "Regular"
) -> DataFrame:
    """Yards, touchdowns and plays allowed per defense (the opponent) and week."""
    rows = team_plays(tables, year=year, season_type=season_type, week=week)
    sums = rows.groupBy(F.col("opp_team").alias("defense"), "year", "week").agg(
        F.coalesce(F.sum("total_offense_yds"), F.lit(0)).cast("bigint").alias("yds_allowed"),
        F.coalesce(F.sum("total_offense_tds"), F.lit(0)).cast("bigint").alias("tds_allowed"),
        F.count(F.lit(1)).alias("plays_faced"),
        F.coalesce(F.sum("rushing_yds"), F.lit(0)).cast("bigint").alias("rush_yds_allowed"),
        F.coalesce(F.sum("passing_yds"), F.lit(0)).cast("bigint").alias("pass_yds_allowed"),
    )
    return sums.withColumn("yds_per_play", ratio("yds_allowed", "plays_faced"))


def team_down_conversion(
    tables: PlayTables, *, year: int, week: int = 0, season_type: str = "Regular"
) -> DataFrame:
    """Third- and fourth-down conversion rates per offense and week."""
    rows = team_plays(tables, year=year, season_type=season_type, week=week)
    sums = rows.groupBy(*TEAM_WEEK_KEYS).agg(
        *team_sums(("third_down_att", "third_down_conv", "fourth_down_att", "fourth_down_conv"))
    )
    return sums.select(
        *TEAM_WEEK_KEYS, "third_down_att", "third_down_conv",
        ratio("third_down_conv", "third_down_att").alias("third_down_rate"),
        "fourth_down_att", "fourth_down_conv",
        ratio("fourth_down_conv", "fourth_down_att").alias("fourth_down_rate"),
    )
