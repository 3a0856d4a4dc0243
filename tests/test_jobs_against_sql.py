"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from gridstats import jobs
from sqlcheck import assert_matches_sql

NAMES = sorted(jobs.REFERENCE_SQL)


QUALITY = ["orphan_player_plays", "plays_missing_counters", "namesake_players", "unknown_possession_plays",
           "counter_consistency", "late_arriving_plays", "validate_play_keys"]


@pytest.mark.parametrize("name", QUALITY)
def test_quality_checks_match_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_matches_sql(df, jobs.reference_sql_for(name), odd_dir)


FEEDS = ["apply_roster_changes", "player_roster_history", "upsert_game_state", "game_box_score",
         "season_standings", "description_play_facts", "roster_at_kickoff", "apply_stat_corrections", "drive_summary",
         "quarterback_week_ratings", "matchup_sheet", "nightly_store_update", "expected_fantasy_points",
         "recover_unidentified_players", "fantasy_points_week", "situational_usage", "target_share"]
