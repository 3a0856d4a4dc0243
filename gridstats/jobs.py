"""Ready-to-run jobs over a folder of play-by-play Parquet files.

Each job takes ``(spark, source_dir)`` and keyword options with defaults and
returns a DataFrame; it is what the command line (``python -m gridstats``)
runs. Defaults report the 2018 regular season over all of its weeks, which is
the season the weekly digest was built for; pass ``year``, ``week`` and
``season_type`` to choose another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.plans import catalog, leaderboards, players, teams
from gridstats.session import job_dir
from gridstats.sources.store import Store, early_filters
from gridstats.sources.tables import read_tables, store_tables

PLAYER_INPUTS = ("game", "play", "agg_play", "play_player", "player")
TEAM_INPUTS = ("game", "play", "agg_play")

DEFAULT_YEAR = 2018
DEFAULT_SEASON_TYPE = "Regular"
DEFAULT_POSITION = "RB"


# Player rollups -------------------------------------------------------------

def player_plays(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                 season_type: str = DEFAULT_SEASON_TYPE, position: str = DEFAULT_POSITION,
                 week: int = 0) -> DataFrame:
    return players.player_plays(read_tables(spark, source_dir, PLAYER_INPUTS), year=year, season_type=season_type,
                                position=position, week=week)


def player_week_totals(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                       position: str = DEFAULT_POSITION, week: int = 0,
                       season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    return players.player_week_totals(read_tables(spark, source_dir, PLAYER_INPUTS), year=year, position=position,
                                      week=week, season_type=season_type)


def player_week_all_weeks(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                          position: str = "WR", season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    return players.player_week_totals(read_tables(spark, source_dir, PLAYER_INPUTS), year=year, position=position,
                                      week=0, season_type=season_type)


def player_season_totals(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                         position: str = DEFAULT_POSITION,
                         season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    return players.player_season_totals(read_tables(spark, source_dir, PLAYER_INPUTS), year=year, position=position,
                                        season_type=season_type)


def player_game_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return players.player_game_totals(read_tables(spark, source_dir, PLAYER_INPUTS))


def player_season_report(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                         name: str | None = None, season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    """Week-by-week and season totals of the player called ``name``.

    Without a name it reports on the season's total-yards leader.
    """
    tables = read_tables(spark, source_dir, PLAYER_INPUTS)
    wanted = name if name is not None else players.season_leader_name(tables, year=year, season_type=season_type)
    return players.player_season_report(tables, year=year, name=wanted, season_type=season_type)


def depth_of_reception(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                       position: str = "WR", week: int = 0,
                       season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    return players.depth_of_reception(read_tables(spark, source_dir, PLAYER_INPUTS), year=year, position=position,
                                      week=week, season_type=season_type)


def quarterback_week_ratings(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR, week: int = 0,
                             season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    return players.quarterback_week_ratings(read_tables(spark, source_dir, PLAYER_INPUTS), year=year, week=week,
                                            season_type=season_type)


def apply_stat_corrections(spark: SparkSession, source_dir: str, *, lag_hours: float = 24,
                           store_dir: str | None = None) -> DataFrame:
    """Rewrite stored player weeks that late plays changed (``player_week_sums``), and list those players."""
    from gridstats.plans import corrections

    store = job_dir(spark, "apply_stat_corrections", source_dir, store_dir)
    return corrections.apply_stat_corrections(read_tables(spark, source_dir, PLAYER_INPUTS), f"{store}/player_week_sums",
                                              lag_hours=lag_hours)


# Team rollups ---------------------------------------------------------------

def team_plays(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
               season_type: str = DEFAULT_SEASON_TYPE, week: int = 0) -> DataFrame:
    return teams.team_plays(read_tables(spark, source_dir, TEAM_INPUTS), year=year, season_type=season_type,
                            week=week).drop("season_type")


def team_week_totals(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                     week: int = 0, season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    return teams.team_week_totals(read_tables(spark, source_dir, TEAM_INPUTS), year=year, week=week,
                                  season_type=season_type)


def team_offense_ranking(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                         week: int = 0, season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    return teams.team_offense_ranking(read_tables(spark, source_dir, TEAM_INPUTS), year=year, week=week,
                                      season_type=season_type)


def team_offense_all_weeks(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                           season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    return teams.team_offense_ranking(read_tables(spark, source_dir, TEAM_INPUTS), year=year, week=0,
                                      season_type=season_type)


def team_season_totals(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                       season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    return teams.team_season_totals(read_tables(spark, source_dir, TEAM_INPUTS), year=year, season_type=season_type)


def team_defense_allowed(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                         week: int = 0, season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    return teams.team_defense_allowed(read_tables(spark, source_dir, TEAM_INPUTS), year=year, week=week,
                                      season_type=season_type)


def team_down_conversion(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                         week: int = 0, season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    return teams.team_down_conversion(read_tables(spark, source_dir, TEAM_INPUTS), year=year, week=week,
                                      season_type=season_type)


def drive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every drive on one line."""
    from gridstats.plans import drives

    return drives.drive_summary(read_tables(spark, source_dir, TEAM_INPUTS))


# Leaderboards ---------------------------------------------------------------

def leaderboard(spark: SparkSession, source_dir: str, *, stat: str, position: str,
                year: int = DEFAULT_YEAR, week: int = 0,
                season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    """Top 30 player-weeks of ``position`` by ``stat`` (see :mod:`gridstats.plans.catalog`)."""
    return leaderboards.weekly_stat(read_tables(spark, source_dir, PLAYER_INPUTS), year=year, week=week,
                                    position=position, stat=stat, season_type=season_type)


def _board(stat: str, position: str):
    catalog.companions(stat, position)

    def run(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR, week: int = 0,
            season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
        return leaderboard(spark, source_dir, stat=stat, position=position, year=year, week=week,
                           season_type=season_type)

    run.__name__ = f"top_{stat}_{position.lower()}"
    run.__doc__ = f"Top 30 {position} player-weeks by {stat}, with the board's companion stats."
    return run


top_total_yds_rb = _board("total_yds", "RB")
top_total_yds_wr = _board("total_yds", "WR")
top_total_tds_rb = _board("total_tds", "RB")
top_total_tds_wr = _board("total_tds", "WR")
top_first_down_rb = _board("first_down", "RB")
top_first_down_wr = _board("first_down", "WR")
top_rushing_att_rb = _board("rushing_att", "RB")
top_rushing_att_wr = _board("rushing_att", "WR")
top_rushing_yds_rb = _board("rushing_yds", "RB")
top_rushing_yds_wr = _board("rushing_yds", "WR")
top_yards_per_carry_rb = _board("yards_per_carry", "RB")
top_yards_per_carry_wr = _board("yards_per_carry", "WR")
top_receiving_tar_rb = _board("receiving_tar", "RB")
top_receiving_tar_wr = _board("receiving_tar", "WR")
top_receiving_rec_rb = _board("receiving_rec", "RB")
top_receiving_rec_wr = _board("receiving_rec", "WR")
top_receiving_yds_rb = _board("receiving_yds", "RB")
top_receiving_yds_wr = _board("receiving_yds", "WR")
top_yards_per_tar_rb = _board("yards_per_tar", "RB")
top_yards_per_tar_wr = _board("yards_per_tar", "WR")
top_yards_per_rec_rb = _board("yards_per_rec", "RB")
top_yards_per_rec_wr = _board("yards_per_rec", "WR")
top_avg_depth_of_tar_rb = _board("avg_depth_of_tar", "RB")
top_avg_depth_of_tar_wr = _board("avg_depth_of_tar", "WR")
top_receiving_yac_yds_rb = _board("receiving_yac_yds", "RB")
top_receiving_yac_yds_wr = _board("receiving_yac_yds", "WR")


def all_position_leaderboards(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                              week: int = 0, position: str = DEFAULT_POSITION,
                              season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    return leaderboards.all_leaderboards(read_tables(spark, source_dir, PLAYER_INPUTS), year=year, week=week,
                                         position=position, season_type=season_type)


# Data quality ------------------------------------------------------------------

def orphan_player_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    from gridstats.plans import quality

    return quality.orphan_player_plays(read_tables(spark, source_dir, ("play_player", "play", "game", "player")))


def plays_missing_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    from gridstats.plans import quality

    return quality.plays_missing_counters(read_tables(spark, source_dir, TEAM_INPUTS))


def namesake_players(spark: SparkSession, source_dir: str) -> DataFrame:
    from gridstats.plans import quality

    return quality.namesake_players(read_tables(spark, source_dir, ("player",)).player)


def unknown_possession_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    from gridstats.plans import quality

    return quality.unknown_possession_plays(read_tables(spark, source_dir, ("play", "game")))


def counter_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    from gridstats.plans import quality

    return quality.counter_consistency(read_tables(spark, source_dir, ("play_player", "agg_play")))


def late_arriving_plays(spark: SparkSession, source_dir: str, *, lag_hours: float = 24) -> DataFrame:
    from gridstats.plans import quality

    return quality.late_arriving_plays(read_tables(spark, source_dir, ("play", "game")), lag_hours=lag_hours)


def validate_play_keys(spark: SparkSession, source_dir: str, *, store_dir: str | None = None) -> DataFrame:
    """Count each key rule's violations; the offending rows go to ``<store_dir>/key_violations``."""
    from gridstats.plans import quality

    store = job_dir(spark, "validate_play_keys", source_dir, store_dir)
    tables = read_tables(spark, source_dir, ("game", "play", "agg_play", "play_player", "player"))
    return quality.validate_play_keys(tables, f"{store}/key_violations")


# Usage boards -------------------------------------------------------------------

def fantasy_points_week(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR, week: int = 0,
                        season_type: str = DEFAULT_SEASON_TYPE, weights=None) -> DataFrame:
    from gridstats.plans import usage

    return usage.fantasy_points_week(read_tables(spark, source_dir, PLAYER_INPUTS), year=year, week=week,
                                     season_type=season_type,
                                     weights=weights or usage.DEFAULT_FANTASY_WEIGHTS)


def expected_fantasy_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fantasy points beside what the same carries and targets usually bring, per player season."""
    from gridstats.plans import usage

    return usage.expected_fantasy_points(read_tables(spark, source_dir, PLAYER_INPUTS))


def situational_usage(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                      position: str = DEFAULT_POSITION, week: int = 0,
                      season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    from gridstats.plans import usage

    return usage.situational_usage(read_tables(spark, source_dir, PLAYER_INPUTS), year=year, position=position, week=week,
                                   season_type=season_type)


def target_share(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR, week: int = 0,
                 season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    from gridstats.plans import usage

    return usage.target_share(read_tables(spark, source_dir, PLAYER_INPUTS), year=year, week=week, season_type=season_type)


def snap_share(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR, week: int = 0,
               season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    """Share of the offense's snaps each player was on the field for, from charted participation."""
    from gridstats.plans import charting

    tables = read_tables(spark, source_dir, ("game", "play", "player", "participation"))
    return charting.snap_share(tables, year=year, week=week, season_type=season_type)


def yards_after_first_contact(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR, week: int = 0,
                              season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    """Rushing yards gained after first contact per player week, from charted carries."""
    from gridstats.plans import charting

    tables = read_tables(spark, source_dir, ("game", "play", "play_player", "player", "carry_contact"))
    return charting.yards_after_first_contact(tables, year=year, week=week, season_type=season_type)


def latest_played_week(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                       season_type: str = DEFAULT_SEASON_TYPE) -> int:
    """The last week of the season with a scored game (0 when there is none)."""
    game = read_tables(spark, source_dir, ("game",)).game
    row = game.where(
        (F.col("season_year") == year) & (F.col("season_type") == season_type) & F.col("home_score").isNotNull()
    ).agg(F.max("week").alias("week")).first()
    return int(row["week"]) if row and row["week"] is not None else 0


def weekly_change_leaders(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                          week: int | None = None, position: str = DEFAULT_POSITION,
                          season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    """Change boards of ``week`` (default: the season's latest played week) over each player's previous week."""
    from gridstats.plans import usage

    if week is None:
        week = latest_played_week(spark, source_dir, year=year, season_type=season_type)
    return usage.weekly_change_leaders(read_tables(spark, source_dir, PLAYER_INPUTS), year=year, week=week,
                                       position=position, season_type=season_type)


# League tables -------------------------------------------------------------------

def season_standings(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                     season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    from gridstats.plans import league

    return league.season_standings(read_tables(spark, source_dir, ("game",)).game, year=year,
                                   season_type=season_type)


def game_box_score(spark: SparkSession, source_dir: str) -> DataFrame:
    from gridstats.plans import league

    return league.game_box_score(read_tables(spark, source_dir, TEAM_INPUTS))


def team_strength_ratings(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                          season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    from gridstats.plans import league

    return league.team_strength_ratings(read_tables(spark, source_dir, ("game",)).game, year=year,
                                        season_type=season_type)


def opponent_adjusted_offense(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                              season_type: str = DEFAULT_SEASON_TYPE) -> DataFrame:
    from gridstats.plans import league

    return league.opponent_adjusted_offense(read_tables(spark, source_dir, TEAM_INPUTS), year=year,
                                            season_type=season_type)


# Change feeds --------------------------------------------------------------------

def apply_roster_changes(spark: SparkSession, source_dir: str, *, store_dir: str | None = None) -> DataFrame:
    from gridstats.plans import roster

    store = Store(spark, job_dir(spark, "apply_roster_changes", source_dir, store_dir))
    tables = read_tables(spark, source_dir, ("player", "roster_change"))
    merged = roster.store_roster_changes(store, tables.player, tables.roster_change)
    store.commit()
    return merged


def roster_at_kickoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's club, position and status when a game began, from the log of roster changes."""
    from gridstats.plans import roster

    return roster.roster_at_kickoff(read_tables(spark, source_dir, ("play_player", "game", "player", "roster_change")))


def player_roster_history(spark: SparkSession, source_dir: str) -> DataFrame:
    from gridstats.plans import roster

    tables = read_tables(spark, source_dir, ("player", "roster_change"))
    return roster.player_roster_history(tables.player, tables.roster_change)


def upsert_game_state(spark: SparkSession, source_dir: str, *, store_dir: str | None = None) -> DataFrame:
    """Merge the score feed into the stored game table and return it."""
    from gridstats.plans import roster

    store = Store(spark, job_dir(spark, "upsert_game_state", source_dir, store_dir))
    tables = read_tables(spark, source_dir, ("game", "game_feed"))
    merged = roster.store_game_state(store, tables.game, tables.game_feed)
    store.commit()
    return merged


# Sketches and text ------------------------------------------------------------------

def approx_distinct_players_per_team(spark: SparkSession, source_dir: str) -> DataFrame:
    from gridstats.plans import approx

    return approx.approx_distinct_players_per_team(read_tables(spark, source_dir, ("play_player", "game")))


def approx_carry_yards_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from gridstats.plans import approx

    return approx.approx_carry_yards_quantiles(read_tables(spark, source_dir, ("play_player", "player", "game")))


def description_play_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    from gridstats.plans import descriptions

    return descriptions.description_play_facts(read_tables(spark, source_dir, ("play",)).play)


# Models --------------------------------------------------------------------------

def first_down_model(spark: SparkSession, source_dir: str, *, test_year: int = 2023,
                     model_dir: str | None = None) -> DataFrame:
    """Train on seasons before ``test_year`` and score its plays; the model and metrics are saved."""
    from gridstats.plans import models

    target = job_dir(spark, "first_down_model", source_dir, model_dir)
    return models.first_down_model(read_tables(spark, source_dir, ("play", "game")), test_year=test_year,
                                   model_dir=target)


def live_win_probability(spark: SparkSession, source_dir: str, *, test_year: int = 2023,
                         model_dir: str | None = None) -> DataFrame:
    """Learn from the score feeds of seasons before ``test_year`` and score every later live event."""
    from gridstats.plans import win_probability

    target = job_dir(spark, "live_win_probability", source_dir, model_dir)
    return win_probability.live_win_probability(read_tables(spark, source_dir, ("game_feed", "game")),
                                                test_year=test_year, model_dir=target)


def player_projection_model(spark: SparkSession, source_dir: str, *, test_year: int = 2023,
                            model_dir: str | None = None) -> DataFrame:
    """Project backs' and receivers' fantasy points from their earlier games."""
    from gridstats.plans import forecasts

    target = job_dir(spark, "player_projection_model", source_dir, model_dir)
    return forecasts.player_projection_model(read_tables(spark, source_dir, PLAYER_INPUTS), test_year=test_year,
                                             model_dir=target)


def matchup_sheet(spark: SparkSession, source_dir: str, *, year: int = 0, week: int = 0,
                  store_dir: str | None = None) -> DataFrame:
    """Store and return the start-or-sit sheet of the given weeks; 0 means all."""
    from gridstats.plans import forecasts

    store = job_dir(spark, "matchup_sheet", source_dir, store_dir)
    tables = read_tables(spark, source_dir, PLAYER_INPUTS)
    tasks = forecasts.sheet_tasks(tables, year=year, week=week)
    sheet = forecasts.matchup_sheet(tables, year=year, week=week, tasks=tasks)
    return forecasts.store_matchup_sheet(sheet, f"{store}/matchup_sheet", year=year, week=week, tasks=tasks)


# Streams -------------------------------------------------------------------------

def live_scoreboard_stream(spark: SparkSession, source_dir: str, *, store_dir: str | None = None) -> DataFrame:
    """Run the scoreboard stream over the delivered feed until caught up; return the scoreboard."""
    from gridstats.streaming import scoreboard

    store = job_dir(spark, "live_scoreboard_stream", source_dir, store_dir)
    game = read_tables(spark, source_dir, ("game",)).game
    scoreboard.run_live_scoreboard(spark, game, source_dir, store).awaitTermination()
    return scoreboard.read_scoreboard(spark, store)


def live_team_week_stream(spark: SparkSession, source_dir: str, *, store_dir: str | None = None) -> DataFrame:
    from gridstats.streaming import weekly

    store = job_dir(spark, "live_team_week_stream", source_dir, store_dir)
    tables = read_tables(spark, source_dir, ("agg_play", "game"))
    weekly.run_live_team_week(spark, tables.agg_play, tables.game, source_dir, store).awaitTermination()
    return weekly.read_team_week(spark, store)


def live_player_week_stream(spark: SparkSession, source_dir: str, *, store_dir: str | None = None) -> DataFrame:
    from gridstats.streaming import weekly

    store = job_dir(spark, "live_player_week_stream", source_dir, store_dir)
    tables = read_tables(spark, source_dir, ("play", "game", "player"))
    weekly.run_live_player_week(spark, tables.play, tables.game, tables.player, source_dir, store).awaitTermination()
    return weekly.read_player_week(spark, store)


# Reference SQL of each job at its default parameters ------------------------

_PLAYER_DEFAULTS = {"year": DEFAULT_YEAR, "season_type": DEFAULT_SEASON_TYPE, "week": 0}
_LATEST_PLAYED_WEEK_SQL = (
    f"(SELECT COALESCE(MAX(week), 0) FROM game WHERE season_year = {DEFAULT_YEAR} "
    f"AND season_type = '{DEFAULT_SEASON_TYPE}' AND home_score IS NOT NULL)"
)


def _board_sql(stat: str, position: str) -> tuple[str, dict]:
    companion_list = "".join(f", {c}" for c in catalog.companions(stat, position))
    return "leaderboard", {**_PLAYER_DEFAULTS, "position": position, "stat": stat,
                           "companion_list": companion_list}


REFERENCE_SQL: dict[str, tuple[str, dict]] = {
    "player_plays": ("player_plays", {**_PLAYER_DEFAULTS, "position": DEFAULT_POSITION}),
    "player_week_totals": ("player_week_totals", {**_PLAYER_DEFAULTS, "position": DEFAULT_POSITION}),
    "player_week_all_weeks": ("player_week_totals", {**_PLAYER_DEFAULTS, "position": "WR"}),
    "player_season_totals": ("player_season_totals", {**_PLAYER_DEFAULTS, "position": DEFAULT_POSITION}),
    "player_game_totals": ("player_game_totals", {}),
    "player_season_report": ("player_season_report", dict(_PLAYER_DEFAULTS)),
    "depth_of_reception": ("depth_of_reception", {**_PLAYER_DEFAULTS, "position": "WR"}),
    "team_plays": ("team_plays", dict(_PLAYER_DEFAULTS)),
    "team_week_totals": ("team_week_totals", dict(_PLAYER_DEFAULTS)),
    "team_offense_ranking": ("team_offense_ranking", dict(_PLAYER_DEFAULTS)),
    "team_offense_all_weeks": ("team_offense_ranking", dict(_PLAYER_DEFAULTS)),
    "team_season_totals": ("team_season_totals", dict(_PLAYER_DEFAULTS)),
    "team_defense_allowed": ("team_defense_allowed", dict(_PLAYER_DEFAULTS)),
    "team_down_conversion": ("team_down_conversion", dict(_PLAYER_DEFAULTS)),
    "all_position_leaderboards": ("all_position_leaderboards",
                                  {**_PLAYER_DEFAULTS, "position": DEFAULT_POSITION}),
    "missing_teams": ("missing_teams", {}),
    "seed_missing_teams": ("seed_missing_teams", {}),
    "rename_team_codes": ("rename_team_codes", {}),
    "load_play_by_play": ("load_play_by_play", {}),
    "refresh_weeks": ("refresh_weeks", {}),
    "materialize_weekly_tables": ("materialize_weekly_tables", {}),
    "dedupe_player_plays": ("dedupe_player_plays", {}),
    "orphan_player_plays": ("orphan_player_plays", {}),
    "plays_missing_counters": ("plays_missing_counters", {}),
    "namesake_players": ("namesake_players", {}),
    "unknown_possession_plays": ("unknown_possession_plays", {}),
    "counter_consistency": ("counter_consistency", {}),
    "late_arriving_plays": ("late_arriving_plays", {"lag_hours": 24}),
    "validate_play_keys": ("validate_play_keys", {}),
    "fantasy_points_week": ("fantasy_points_week", {**_PLAYER_DEFAULTS, "position": "*"}),
    "situational_usage": ("situational_usage", {**_PLAYER_DEFAULTS, "position": DEFAULT_POSITION}),
    "expected_fantasy_points": ("expected_fantasy_points", {}),
    "recover_unidentified_players": ("recover_unidentified_players", {}),
    "target_share": ("target_share", {**_PLAYER_DEFAULTS, "position": "*"}),
    "weekly_change_leaders": ("weekly_change_leaders", {**_PLAYER_DEFAULTS, "position": DEFAULT_POSITION,
                                                        "change_week": _LATEST_PLAYED_WEEK_SQL}),
    "quarterback_week_ratings": ("quarterback_week_ratings", dict(_PLAYER_DEFAULTS)),
    "drive_summary": ("drive_summary", {}),
    "roster_at_kickoff": ("roster_at_kickoff", {}),
    "apply_stat_corrections": ("apply_stat_corrections", {"lag_hours": 24}),
    "matchup_sheet": ("matchup_sheet", {}),
    "nightly_store_update": ("nightly_store_update", {}),
    "season_standings": ("season_standings", dict(_PLAYER_DEFAULTS)),
    "game_box_score": ("game_box_score", {}),
    "apply_roster_changes": ("apply_roster_changes", {}),
    "player_roster_history": ("player_roster_history", {}),
    "upsert_game_state": ("upsert_game_state", {}),
    "description_play_facts": ("description_play_facts", {}),
    "live_scoreboard_stream": ("live_scoreboard_stream", {}),
    "live_team_week_stream": ("live_team_week_stream", {}),
    "live_player_week_stream": ("live_player_week_stream", {}),
    "weekly_report": ("weekly_report", {**_PLAYER_DEFAULTS, "position": "RB", "week": _LATEST_PLAYED_WEEK_SQL}),
    "nightly_report_job": ("weekly_report", {**_PLAYER_DEFAULTS, "position": "RB", "week": _LATEST_PLAYED_WEEK_SQL}),
    **{
        f"top_{stat}_{position.lower()}": _board_sql(stat, position)
        for stat in catalog.BOARDS
        for position in catalog.POSITIONS
    },
}


def reference_sql_for(name: str) -> str | None:
    """The reference SQL of job ``name`` at its defaults, or None if it has none."""
    from gridstats.plans.reference import reference_sql

    if name not in REFERENCE_SQL:
        return None
    template, params = REFERENCE_SQL[name]
    return reference_sql(template, **params)


# Maintenance ----------------------------------------------------------------

def missing_teams(spark: SparkSession, source_dir: str, *, candidates=None) -> DataFrame:
    from gridstats.plans import maintenance

    team = read_tables(spark, source_dir, ("team",)).team
    cands = maintenance.candidate_frame(spark, candidates or maintenance.DEFAULT_TEAM_CANDIDATES)
    return maintenance.missing_teams(team, cands)


def seed_missing_teams(spark: SparkSession, source_dir: str, *, candidates=None,
                       store_dir: str | None = None) -> DataFrame:
    from gridstats.plans import maintenance

    store = job_dir(spark, "seed_missing_teams", source_dir, store_dir)
    team = read_tables(spark, source_dir, ("team",)).team
    cands = maintenance.candidate_frame(spark, candidates or maintenance.DEFAULT_TEAM_CANDIDATES)
    return maintenance.seed_missing_teams(spark, team, cands, f"{store}/team")


def rename_team_codes(spark: SparkSession, source_dir: str, *, mapping=None,
                      store_dir: str | None = None) -> DataFrame:
    from gridstats.plans import maintenance

    store = Store(spark, job_dir(spark, "rename_team_codes", source_dir, store_dir))
    tables = read_tables(spark, source_dir, ("game", "play", "play_player"))
    mapping = mapping or maintenance.DEFAULT_CODE_MAP
    maintenance.rename_team_codes(store, tables, mapping)
    store.commit()
    return maintenance.code_rename_summary(tables, mapping)


def load_play_by_play(spark: SparkSession, source_dir: str, *, store_dir: str | None = None) -> DataFrame:
    from gridstats.plans import maintenance

    store = Store(spark, job_dir(spark, "load_play_by_play", source_dir, store_dir))
    counted = maintenance.load_play_by_play(store, source_dir)
    store.commit()
    return counted


def nightly_store_update(spark: SparkSession, source_dir: str, *, mapping=None,
                         store_dir: str | None = None) -> DataFrame:
    """Bring the store up to date with a delivery and its feeds in one step, and count what each week holds."""
    from gridstats.plans import maintenance

    store = Store(spark, job_dir(spark, "nightly_store_update", source_dir, store_dir))
    changes = read_tables(spark, source_dir, ("game_feed", "roster_change"))
    weeks = maintenance.update_store(store, source_dir, changes, mapping or maintenance.DEFAULT_CODE_MAP)
    store.commit()
    return weeks


def refresh_weeks(spark: SparkSession, source_dir: str, *, store_dir: str | None = None) -> DataFrame:
    from gridstats.plans import maintenance

    store = job_dir(spark, "refresh_weeks", source_dir, store_dir)
    delivery = read_tables(spark, source_dir, ("game", "play", "agg_play", "play_player"))
    return maintenance.refresh_weeks(spark, delivery, store)


def materialize_weekly_tables(spark: SparkSession, source_dir: str, *,
                              store_dir: str | None = None) -> DataFrame:
    from gridstats.plans import maintenance

    store = job_dir(spark, "materialize_weekly_tables", source_dir, store_dir)
    return maintenance.materialize_weekly_tables(read_tables(spark, source_dir, PLAYER_INPUTS), store)


def dedupe_player_plays(spark: SparkSession, source_dir: str, *, store_dir: str | None = None) -> DataFrame:
    from gridstats.plans import maintenance

    store = Store(spark, job_dir(spark, "dedupe_player_plays", source_dir, store_dir))
    tables = read_tables(spark, source_dir, ("play_player", "game"))
    deduped = maintenance.store_deduped_player_plays(store, tables.play_player, tables.game)
    store.commit()
    return deduped


def recover_unidentified_players(spark: SparkSession, source_dir: str, *, store_dir: str | None = None) -> DataFrame:
    """Store ``play_player`` with unidentified runners and passers named from the charts; list who was found."""
    from gridstats.plans import identities

    store = Store(spark, job_dir(spark, "recover_unidentified_players", source_dir, store_dir))
    tables = read_tables(spark, source_dir, ("game", "play_player", "player", "participation", "carry_contact"))
    found = identities.recover_unidentified_players(store, tables)
    store.commit()
    return found


# Reports --------------------------------------------------------------------

def weekly_report(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                  week: int | None = None, season_type: str = DEFAULT_SEASON_TYPE,
                  store_dir: str | None = None) -> DataFrame:
    """Build and store the weekly report; ``week`` defaults to the season's latest played week.

    The report is written below ``store_dir`` (``weekly_report``, partitioned
    by report season and week), replacing an earlier run of the same week,
    and the stored rows are returned.
    """
    from gridstats.plans import reports

    if week is None:
        week = latest_played_week(spark, source_dir, year=year, season_type=season_type)
    report = reports.weekly_report(read_tables(spark, source_dir, PLAYER_INPUTS), year=year, week=week,
                                   season_type=season_type)
    store = job_dir(spark, "weekly_report", source_dir, store_dir)
    return reports.store_report(report, store, year=year, week=week, season_type=season_type)


def weekly_report_html(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                       week: int | None = None, season_type: str = DEFAULT_SEASON_TYPE,
                       store_dir: str | None = None) -> DataFrame:
    """Render and store one HTML document per section of the weekly report (``weekly_report_html``)."""
    from gridstats.plans import reports

    if week is None:
        week = latest_played_week(spark, source_dir, year=year, season_type=season_type)
    report = reports.weekly_report(read_tables(spark, source_dir, PLAYER_INPUTS), year=year, week=week,
                                   season_type=season_type)
    store = job_dir(spark, "weekly_report_html", source_dir, store_dir)
    return reports.store_report_html(reports.report_html(report), store, year=year, week=week,
                                     season_type=season_type)


def report_archive(spark: SparkSession, source_dir: str, *, store_dir: str | None = None) -> DataFrame:
    """Load a delivery into a store, then build and store the weekly report of every week from that store alone."""
    from gridstats.plans import maintenance, reports

    store = Store(spark, job_dir(spark, "report_archive", source_dir, store_dir))
    maintenance.load_play_by_play(store, source_dir)
    # The boards rank one position: plays of other players need not be shuffled.
    with early_filters(spark):
        archive = store.write("report_archive", reports.weekly_reports(store_tables(store, PLAYER_INPUTS)),
                              ("season_year", "season_type", "week"))
    store.commit()
    return archive.select("season_year", "season_type", "week", "section", "rank", "measure", "name", "team", "value")


def nightly_report_job(spark: SparkSession, source_dir: str, *, year: int = DEFAULT_YEAR,
                       week: int | None = None, season_type: str = DEFAULT_SEASON_TYPE,
                       store_dir: str | None = None) -> DataFrame:
    from gridstats.plans import reports

    if week is None:
        week = latest_played_week(spark, source_dir, year=year, season_type=season_type)
    store = job_dir(spark, "nightly_report_job", source_dir, store_dir)
    delivery = read_tables(spark, source_dir)
    return reports.nightly_report_job(spark, delivery, store, year=year, week=week,
                                      season_type=season_type)
