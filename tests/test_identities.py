"""Unidentified runners and passers get the names that charts know; the rows are made up."""

from __future__ import annotations

import tempfile

from gridstats.plans.identities import recover_unidentified_players
from gridstats.sources.schemas import UNIDENTIFIED_PLAYER as NOBODY
from gridstats.sources.store import Store
from playdata import credit, game, person, tables


def chart(play_id, *players):
    return {"gsis_id": "g1", "play_id": play_id, "players": list(players)}


def contact(play_id, player_id):
    return {"gsis_id": "g1", "play_id": play_id, "player_id": player_id, "yards_after_contact": 1}


def recover(spark, folder, given, play_player=None):
    given = given if play_player is None else given.with_tables(play_player=play_player)
    store = Store(spark, folder)
    found = recover_unidentified_players(store, given)
    store.commit()
    return {(r.play_id, r.role): r.found_id for r in found.where("gsis_id = 'g1'").collect()}


def test_charts_name_runners_and_passers_once(spark):
    run, throw = {"rushing_att": 1}, {"passing_att": 1}
    given = tables(
        spark, game=[game("g1")],
        player=[person("r1", "Runner One"), person("q1", "Passer One", "QB"), person("q2", "Passer Two", "QB")],
        play_player=[
            credit("g1", 1, NOBODY, **run), credit("g1", 1, NOBODY, **run),  # delivered twice
            credit("g1", 2, NOBODY, **run), credit("g1", 2, NOBODY, rushing_att=1, rushing_yds=4),
            credit("g1", 3, NOBODY, **run), credit("g1", 3, "r1", **run),
            credit("g1", 4, NOBODY, **throw),
            credit("g1", 5, NOBODY, passing_sk=1),
            credit("g1", 6, NOBODY, **run, **throw),
            credit("g1", 7, NOBODY, **run, **throw),
            credit("g1", 8, NOBODY, **run),
            credit("g1", 9, NOBODY, receiving_tar=1),
            credit("g1", 10, NOBODY, **run, **throw), credit("g1", 10, NOBODY, **run),
            credit("unknown game", 1, NOBODY, **run),
        ],
        carry_contact=[contact(1, "r1"), contact(1, "r1"), contact(2, "r1"), contact(3, "r1"), contact(6, "q1"),
                       contact(7, "r1"), contact(8, "not a player"), contact(10, "r1")],
        participation=[chart(4, "r1", "q1", "q1"), chart(5, "q1", "q2"), chart(6, "q1"), chart(7, "q1"), chart(10, "q1")],
    )
    folder = tempfile.mkdtemp(prefix="gridstats-store-")
    found = recover(spark, folder, given)
    assert found == {
        (1, "runner"): "r1", (2, "runner"): None, (3, "runner"): None, (4, "passer"): "q1",
        (5, "passer"): None,
        (6, "runner"): "q1", (6, "passer"): "q1", (7, "runner"): "r1", (7, "passer"): "q1", (8, "runner"): None,
        (10, "runner"): None, (10, "passer"): "q1",
    }
    stored = Store(spark, folder).table("play_player")
    ids = sorted((r.gsis_id, r.play_id, r.player_id) for r in stored.collect())
    assert len(ids) == given.play_player.count()
    assert [i for i in ids if i[2] != NOBODY] == [
        ("g1", 1, "r1"), ("g1", 1, "r1"), ("g1", 3, "r1"), ("g1", 4, "q1"), ("g1", 6, "q1")]

    again = stored.select(*given.play_player.columns)
    recover(spark, folder, given, again)
    assert sorted((r.gsis_id, r.play_id, r.player_id) for r in Store(spark, folder).table("play_player").collect()) == ids
