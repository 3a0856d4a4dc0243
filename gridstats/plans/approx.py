"""Approximate aggregates that stay cheap on very large play tables.

Both use mergeable sketches that Spark aggregates partially on each task:
HyperLogLog++ for distinct counts and a quantile summary for percentiles, so
only fixed-size sketches per group cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.sources.tables import PlayTables

# Relative standard deviation of the distinct-count sketch: about 95% of
# estimates fall within two deviations (2%), inside a 5% error budget.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_distinct_players_per_team(tables: PlayTables) -> DataFrame:
    """Estimated distinct players credited per (team, season), with exact row counts."""
    pp, game = tables.require("play_player", "game")
    seasons = game.select("gsis_id", "season_year")
    rows = pp.select("gsis_id", "team", "player_id").join(seasons, "gsis_id", "inner")
    return rows.groupBy("team", "season_year").agg(
        F.approx_count_distinct("player_id", rsd=DISTINCT_RSD).cast("bigint").alias("distinct_players"),
        F.count(F.lit(1)).alias("rows_credited"),
    )


def approx_carry_yards_quantiles(tables: PlayTables) -> DataFrame:
    """Approximate quartiles and 90th percentile of single-carry yards per position and season."""
    pp, player, game = tables.require("play_player", "player", "game")
    carries = pp.where((F.col("rushing_att") == 1) & F.col("rushing_yds").isNotNull()).select(
        "gsis_id", "player_id", "rushing_yds"
    )
    seasons = game.select("gsis_id", "season_year")
    positions = player.select("player_id", "position")
    rows = carries.join(seasons, "gsis_id", "inner").join(positions, "player_id", "inner")
    summary = rows.groupBy("position", "season_year").agg(
        F.count(F.lit(1)).alias("carries"),
        F.percentile_approx("rushing_yds", list(QUANTILES), QUANTILE_ACCURACY).alias("q"),
    )
    return summary.select(
        "position", "season_year", "carries",
        *[F.col("q")[i].cast("int").alias(f"p{int(q * 100)}") for i, q in enumerate(QUANTILES)],
    )
