"""Usage boards: fantasy points, situational usage, shares of team volume, weekly changes.

Each sums the offensive player-play rows per player id before names are
joined; team totals for the share boards are window sums over the already
aggregated player-weeks, whose groups (one team-week) are small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstats.functions.ratios import ratio
from gridstats.functions.yardline import GOAL_LINE_YARDS, RED_ZONE_YARDS, distance_to_goal
from gridstats.plans.players import (
    WEEK_KEYS, named_sums, offense_rows, people_of, player_week_totals, sum_measures,
)
from gridstats.sources.tables import PlayTables

# Default scoring weights per summed stat, in the order points are added.
DEFAULT_FANTASY_WEIGHTS = {
    "receiving_yds": 0.1,
    "rushing_yds": 0.1,
    "receiving_tds": 6.0,
    "rushing_tds": 6.0,
    "receiving_rec": 0.0,
    "receiving_twoptm": 2.0,
    "rushing_twoptm": 2.0,
}


PLAYER_WEEK = ("team", "year", "week")


def fantasy_points(weights: Mapping[str, float]) -> Column:
    """Points of the summed stats; a missing sum counts as 0."""
    return sum(F.lit(float(weight)) * F.coalesce(stat, F.lit(0)) for stat, weight in weights.items())


def fantasy_points_week(
    tables: PlayTables,
    *,
    year: int,
    week: int = 0,
    season_type: str = "Regular",
    weights: Mapping[str, float] = DEFAULT_FANTASY_WEIGHTS,
) -> DataFrame:
    """Weekly fantasy points per player, ranked 1, 2, 3... within position and week."""
    rows = offense_rows(tables, year=year, season_type=season_type, week=week)
    people = people_of(tables.require("player")[0])
    keys = ("full_name", "team", "position", "year", "week")
    sums = named_sums(rows, people, PLAYER_WEEK, weights).groupBy(*keys).agg(*sum_measures(weights))
    scored = sums.select(*keys, fantasy_points(weights).alias("points"))
    window = Window.partitionBy("position", "year", "week").orderBy(
        F.col("points").desc(), F.col("full_name").asc(), F.col("team").asc()
    )
    return scored.withColumn("rank", F.row_number().over(window).cast("int"))


def expected_fantasy_points(
    tables: PlayTables, *, weights: Mapping[str, float] = DEFAULT_FANTASY_WEIGHTS
) -> DataFrame:
    """Each player season's fantasy points beside what its carries and targets usually bring.

    A carry or target is worth the mean points of all carries or targets from
    the same distance to the goal, over every season; plays of unknown distance
    are compared with each other. A credit that is both is a carry. Points and
    expected points therefore have the same total.
    """
    rows = offense_rows(tables, year=None, season_type=None, week=0, play_columns=("yardline",))
    kind = F.when(F.col("rushing_att") > 0, "carry").when(F.col("receiving_tar") > 0, "target")
    season = ("player_id", "year", "season_type")
    spot = ("kind", "to_goal")
    # -1 stands for an unknown distance, so that such plays meet in the join below.
    to_goal = F.coalesce(distance_to_goal(F.col("yardline")), F.lit(-1))
    touches = rows.withColumns({"kind": kind, "to_goal": to_goal}).where(F.col("kind").isNotNull())
    sums = touches.groupBy(*season, *spot).agg(F.count(F.lit(1)).alias("touches"), *sum_measures(weights))
    known = sums.join(people_of(tables.require("player")[0]), "player_id").withColumn("points", fantasy_points(weights))
    usual = known.groupBy(*spot).agg((F.sum("points") / F.sum("touches")).alias("usual_points"))
    count_of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("touches")).otherwise(0))
    return known.join(usual, list(spot)).groupBy(
        "player_id", "full_name", "position", F.col("year").alias("season_year"), "season_type"
    ).agg(count_of("carry").alias("carries"), count_of("target").alias("targets"), F.sum("points").alias("points"),
          F.sum(F.col("touches") * F.col("usual_points")).alias("expected_points"))


def situational_usage(
    tables: PlayTables, *, year: int, position: str | None, week: int = 0, season_type: str = "Regular"
) -> DataFrame:
    """Third-down, red-zone and goal-line carries, targets and touches per player-week."""
    rows = offense_rows(tables, year=year, season_type=season_type, week=week, play_columns=("down", "yardline"))
    to_goal = distance_to_goal(F.col("yardline"))
    situations = {
        "third_down": F.col("down") == 3,
        "red_zone": to_goal <= RED_ZONE_YARDS,
        "goal_line": to_goal <= GOAL_LINE_YARDS,
    }
    counted = {"carries": "rushing_att", "targets": "receiving_tar", "catches": "receiving_rec"}
    usage = {f"{name}_{what}": F.when(cond, F.col(stat))
             for name, cond in situations.items() for what, stat in counted.items()}
    people = people_of(tables.require("player")[0], position)
    weekly = named_sums(rows.withColumns(usage), people, PLAYER_WEEK, usage).groupBy(*WEEK_KEYS).agg(*sum_measures(usage))
    return weekly.select(*WEEK_KEYS, *(column for name in situations for column in (
        f"{name}_carries", f"{name}_targets",
        (F.col(f"{name}_carries") + F.col(f"{name}_catches")).alias(f"{name}_touches"))))


def target_share(tables: PlayTables, *, year: int, week: int = 0, season_type: str = "Regular") -> DataFrame:
    """Each player's share of the team's targets and carries in a week."""
    rows = offense_rows(tables, year=year, season_type=season_type, week=week).withColumnsRenamed(
        {"receiving_tar": "targets", "rushing_att": "carries"})
    volume = ("targets", "carries")
    people = people_of(tables.require("player")[0])
    weekly = named_sums(rows, people, PLAYER_WEEK, volume).groupBy(*WEEK_KEYS).agg(*sum_measures(volume))
    team_week = Window.partitionBy("team", "year", "week")
    shared = weekly.withColumns({f"team_{v}": F.sum(v).over(team_week) for v in volume})
    return shared.select(
        *WEEK_KEYS, "targets", "team_targets", ratio("targets", "team_targets").alias("target_share"),
        "carries", "team_carries", ratio("carries", "team_carries").alias("carry_share"),
    )


# Stats whose week-over-week change is ranked, as player-week columns.
CHANGE_STATS = ("rushing_att", "receiving_tar", "receiving_rec", "total_yds")


def weekly_change_leaders(
    tables: PlayTables, *, year: int, week: int, position: str | None, season_type: str = "Regular",
    limit: int = 30,
) -> DataFrame:
    """Largest changes of ``week`` over each player's previous played week, per stat.

    For each (full_name, team) with a row in ``week``, the previous row is its
    latest row with a smaller week of the same season; players without one
    are left out. One board per stat, ranked 1..limit by change descending,
    ties by name and team. The season's player-week rollup is computed once;
    the previous row is found by a grouped ``max_by`` over earlier weeks, so
    no player's history is gathered into one task.
    """
    if int(week) <= 0:
        raise ValueError("week must be a played week (> 0)")
    weekly = player_week_totals(tables, year=year, position=position, week=0, season_type=season_type)
    keys = ("full_name", "team")
    current = weekly.where(F.col("week") == F.lit(int(week))).select(*keys, *CHANGE_STATS)
    earlier = weekly.where(F.col("week") < F.lit(int(week))).groupBy(*keys).agg(
        F.max_by(F.struct(F.col("week").alias("prev_week"), *CHANGE_STATS), F.col("week")).alias("p")
    )
    paired = current.join(earlier, list(keys), "inner")
    boards = F.array(*[
        F.struct(
            F.lit(stat).alias("stat"), F.col(stat).alias("current"), F.col(f"p.{stat}").alias("previous"),
            (F.col(stat) - F.col(f"p.{stat}")).alias("change"),
        )
        for stat in CHANGE_STATS
    ])
    long = paired.select(*keys, F.col("p.prev_week").alias("prev_week"), F.explode(boards).alias("b")).select(
        *keys, "prev_week", "b.*"
    )
    window = Window.partitionBy("stat").orderBy(
        F.col("change").desc_nulls_last(), F.col("full_name").asc(), F.col("team").asc()
    )
    ranked = long.withColumn("rank", F.row_number().over(window).cast("int")).where(F.col("rank") <= limit)
    return ranked.select(
        "stat", "rank", *keys, "prev_week",
        *[F.col(c).cast("bigint").alias(c) for c in ("current", "previous", "change")],
    )
