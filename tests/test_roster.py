"""Roster history intervals against a brute-force ordering of each player's changes."""

from __future__ import annotations

import datetime as dt
import random

from gridstats.plans import roster
from gridstats.sources import schemas


def test_history_matches_brute_force_for_a_heavy_player(spark):
    # Made-up change log: one player with many changes (several per day, some at the same instant),
    # a light player, exact repeats, and a change for a player who is not in the player table.
    rng = random.Random(7)
    start = dt.datetime(2018, 1, 1, 12, 0)
    changes = []
    for change_id in range(1, 401):
        who = "00-0000001" if change_id % 10 else "00-0000002"
        at = start + dt.timedelta(hours=rng.choice([0, 1, 6, 30, 30, 200]) * rng.randint(0, 40))
        changes.append((change_id, who, rng.choice(["AAA", "BBB", None]), "RB", "ACT", "feed", at, at))
    changes += changes[:15]
    changes.append((999, "00-9999999", "AAA", "RB", "ACT", "feed", start, start))
    log = spark.createDataFrame(changes, schemas.SCHEMAS["roster_change"])
    people = spark.createDataFrame([("00-0000001",), ("00-0000002",)], "player_id string")

    got = {r.change_id: r for r in roster.player_roster_history(people, log).collect()}

    expected = {}
    for who in ("00-0000001", "00-0000002"):
        mine = sorted({c for c in changes if c[1] == who}, key=lambda c: (c[6], c[0]))
        for i, c in enumerate(mine):
            expected[c[0]] = (c[6], mine[i + 1][6] if i + 1 < len(mine) else None, c[2])
    assert set(got) == set(expected)
    for change_id, (valid_from, valid_to, team) in expected.items():
        r = got[change_id]
        assert (r.valid_from, r.valid_to, r.team) == (valid_from, valid_to, team), change_id
