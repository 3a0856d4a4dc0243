"""Late plays change the stored weeks they belong to, and no others."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from gridstats.plans.corrections import apply_stat_corrections
from playdata import credit, game, person, play, tables


def _files(folder):
    return {str(p.relative_to(folder)): p.read_bytes() for p in Path(folder).rglob("*.parquet")}


def test_only_weeks_with_late_plays_are_rewritten(spark):
    games = [game(f"g{week}", week=week) for week in (1, 2, 3)]
    plays = [play(g["gsis_id"], n, time_inserted=g["start_time"]) for g in games for n in (1, 2)]
    credits = [credit(p["gsis_id"], p["play_id"], "00-1", rushing_att=1, rushing_yds=5) for p in plays]
    made = lambda plays, credits: tables(spark, game=games, play=plays, play_player=credits, player=[person("00-1", "Ann Lee")],
                                         agg_play=[credit(p["gsis_id"], p["play_id"], None) for p in plays])
    folder = tempfile.mkdtemp(prefix="gridstats-weeks-")
    path = f"{folder}/weeks"
    assert apply_stat_corrections(made(plays, credits), path).collect() == []
    before = _files(path)
    assert len(before) == 3

    # Two plays of week 2 arrive two days late; one of them gains nothing. One delivery is repeated.
    late = [play("g2", n, time_inserted=games[1]["start_time"] + dt.timedelta(hours=48)) for n in (7, 8)]
    more = [credit("g2", 7, "00-1", rushing_yds=9), credit("g2", 7, "00-1", rushing_yds=9), credit("g2", 8, "00-1")]
    for _ in range(2):
        changed = apply_stat_corrections(made(plays + late, credits + more), path).collect()
        assert [(r.full_name, r.week, r.late_plays, r.rushing_yds_reported, r.rushing_yds) for r in changed] == [
            ("Ann Lee", 2, 2, 10, 28)]
        after = _files(path)
        same = {name for name in before if after.get(name) == before[name]}
        assert len(after) == 3 and {name.split("/")[2] for name in same} == {"week=1", "week=3"}
        stored = {r.week: r.rushing_yds for r in spark.read.parquet(path).collect()}
        assert stored == {1: 10, 2: 28, 3: 10}
        if _:
            assert after == corrected
        corrected = after
