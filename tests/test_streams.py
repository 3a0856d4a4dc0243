"""Streams: the stored result after the whole input equals the batch statement, and restarts add nothing."""

from __future__ import annotations

import tempfile

import pytest

from gridstats import jobs
from playdata import KICKOFF, credit, frame, game, person, play
from sqlcheck import assert_matches_sql

STREAMS = ["live_scoreboard_stream", "live_team_week_stream", "live_player_week_stream"]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_result_matches_sql_and_restart_is_a_no_op(spark, odd_dir, name):
    store = tempfile.mkdtemp(prefix="gridstats-stream-")
    first = getattr(jobs, name)(spark, odd_dir, store_dir=store)
    assert_matches_sql(first, jobs.reference_sql_for(name), odd_dir)
    before = sorted(first.collect())
    again = getattr(jobs, name)(spark, odd_dir, store_dir=store)
    assert sorted(again.collect()) == before


def _deliver(table, landing: str, parts: range, size: int) -> None:
    """Write slices of an Arrow ``table`` (in arrival order) as separate delivery files."""
    import pyarrow.parquet as pq

    for i in parts:
        pq.write_table(table.slice(i * size, size), f"{landing}/delivery-{i:03d}.parquet")


def _part_files(spark, **rows) -> str:
    """A delivery folder whose tables are folders of part files."""
    folder = tempfile.mkdtemp(prefix="gridstats-parts-")
    for name, given in rows.items():
        frame(spark, name, given).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_player_weeks_read_credits_of_part_files(spark):
    folder = _part_files(spark, game=[game("g1")], play=[play("g1", n) for n in (1, 2)], player=[person("p1", "Ann Able")],
                         play_player=[credit("g1", n, "p1", rushing_yds=n) for n in (1, 2, 2)])
    weeks = jobs.live_player_week_stream(spark, folder, store_dir=tempfile.mkdtemp(prefix="gridstats-stream-"))
    assert [(r.player_id, r.rushing_yds) for r in weeks.collect()] == [("p1", 3)]


def test_scoreboard_reads_a_feed_of_part_files(spark):
    at = {"gsis_id": "g1", "received_at": KICKOFF, "updated_at": KICKOFF, "finished": False}
    folder = _part_files(spark, game=[game("g1")], game_feed=[
        {**at, "event_id": 1, "home_score": 0}, {**at, "event_id": 2, "home_score": 7}, {**at, "event_id": 3, "home_score": 10}])
    board = jobs.live_scoreboard_stream(spark, folder, store_dir=tempfile.mkdtemp(prefix="gridstats-stream-"))
    assert [(r.gsis_id, r.home_score, r.events) for r in board.collect()] == [("g1", 10, 3)]


def test_team_weeks_read_plays_of_part_files(spark):
    folder = _part_files(spark, game=[game("g1")], play=[play("g1", n) for n in (1, 2, 3)],
                         agg_play=[{"gsis_id": "g1", "drive_id": 1, "play_id": n, "rushing_yds": n} for n in (1, 2, 3)])
    weeks = jobs.live_team_week_stream(spark, folder, store_dir=tempfile.mkdtemp(prefix="gridstats-stream-"))
    assert [(r.pos_team, r.play_count, r.rushing_yds) for r in weeks.collect()] == [("AAA", 3, 6)]


def test_scoreboard_over_many_batches_with_a_restart(spark, odd_dir):
    from gridstats.sources.tables import read_tables
    from gridstats.streaming import scoreboard

    feed = read_tables(spark, odd_dir, ("game_feed",)).game_feed.toArrow()
    game = read_tables(spark, odd_dir, ("game",)).game
    landing = tempfile.mkdtemp(prefix="gridstats-landing-")
    store = tempfile.mkdtemp(prefix="gridstats-stream-")
    size = -(-feed.num_rows // 6)
    _deliver(feed, landing, range(0, 3), size)
    scoreboard.run_live_scoreboard(spark, game, landing, store, file_glob="*.parquet",
                                   max_files_per_trigger=1).awaitTermination()
    # The rest arrives later; the restarted stream resumes from its checkpoint.
    _deliver(feed, landing, range(3, 6), size)
    scoreboard.run_live_scoreboard(spark, game, landing, store, file_glob="*.parquet",
                                   max_files_per_trigger=1).awaitTermination()
    result = scoreboard.read_scoreboard(spark, store)
    assert_matches_sql(result, jobs.reference_sql_for("live_scoreboard_stream"), odd_dir)
