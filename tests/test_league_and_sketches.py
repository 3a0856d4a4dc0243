"""Ratings against a brute-force least-squares fit; sketches against exact answers."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from gridstats import jobs


def _finished_games(sf_dir, year=2018, season_type="Regular"):
    return duckdb.sql(
        f"SELECT home_team, away_team, home_score, away_score FROM read_parquet('{sf_dir}/game.parquet') "
        f"WHERE season_year = {year} AND season_type = '{season_type}' AND finished "
        "AND home_score IS NOT NULL AND away_score IS NOT NULL"
    ).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_strength_ratings_match_brute_force_fit(spark, data_root, scale):
    sf = f"{data_root}/{scale}"
    games = _finished_games(sf)
    teams = sorted({g[0] for g in games} | {g[1] for g in games})
    idx = {t: i for i, t in enumerate(teams)}
    # Brute force: one equation per game plus one sum-to-zero row per connected group.
    parent = list(range(len(teams)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for h, a, _, _ in games:
        parent[find(idx[h])] = find(idx[a])
    groups = {}
    for t in teams:
        groups.setdefault(find(idx[t]), []).append(idx[t])
    rows, rhs = [], []
    for h, a, hs, as_ in games:
        r = np.zeros(len(teams) + 1)
        r[idx[h]], r[idx[a]], r[-1] = 1, -1, 1
        rows.append(r)
        rhs.append(hs - as_)
    for members in groups.values():
        r = np.zeros(len(teams) + 1)
        r[members] = 1000.0
        rows.append(r)
        rhs.append(0.0)
    exact, *_ = np.linalg.lstsq(np.array(rows), np.array(rhs), rcond=None)
    got = {r.team: r for r in jobs.team_strength_ratings(spark, sf).collect()}
    assert set(got) == set(teams)
    for t in teams:
        assert abs(got[t].rating - exact[idx[t]]) < 1e-4
        assert abs(got[t].home_edge - exact[-1]) < 1e-4
    for members in groups.values():
        assert abs(sum(got[teams[m]].rating for m in members)) < 1e-6


def test_opponent_adjusted_offense_centres_on_league_average(spark, data_root):
    rows = jobs.opponent_adjusted_offense(spark, f"{data_root}/sf0.1").collect()
    assert rows
    plays = sum(r.plays for r in rows)
    league = sum(r.off_ypp * r.plays for r in rows if r.plays) / plays
    for r in rows:
        assert math.isfinite(r.adj_off_ypp) and math.isfinite(r.adj_def_ypp)
    # Offense and defense terms each sum to zero, so both adjusted columns average to the fitted level,
    # which sits near the league's yards per play.
    off_mean = np.mean([r.adj_off_ypp for r in rows])
    def_mean = np.mean([r.adj_def_ypp for r in rows])
    assert abs(off_mean - def_mean) < 1e-6
    assert abs(off_mean - league) < 0.1 * abs(league) + 0.5


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_distinct_players_within_five_percent(spark, data_root, scale):
    sf = f"{data_root}/{scale}"
    exact = dict(
        ((t, y), (n, c)) for t, y, n, c in duckdb.sql(
            f"SELECT pp.team, g.season_year, COUNT(DISTINCT pp.player_id), COUNT(*) "
            f"FROM read_parquet('{sf}/play_player.parquet') pp "
            f"JOIN read_parquet('{sf}/game.parquet') g ON g.gsis_id = pp.gsis_id GROUP BY ALL"
        ).fetchall()
    )
    got = jobs.approx_distinct_players_per_team(spark, sf).collect()
    assert len(got) == len(exact)
    within = 0
    for r in got:
        n, c = exact[(r.team, r.season_year)]
        assert r.rows_credited == c
        within += abs(r.distinct_players - n) <= 0.05 * n
    assert within >= 0.95 * len(got)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_carry_quantiles_within_one_percent_of_rank(spark, data_root, scale):
    sf = f"{data_root}/{scale}"
    values = {}
    for pos, year, yds in duckdb.sql(
        f"SELECT pr.position, g.season_year, pp.rushing_yds FROM read_parquet('{sf}/play_player.parquet') pp "
        f"JOIN read_parquet('{sf}/player.parquet') pr ON pr.player_id = pp.player_id "
        f"JOIN read_parquet('{sf}/game.parquet') g ON g.gsis_id = pp.gsis_id "
        "WHERE pp.rushing_att = 1 AND pp.rushing_yds IS NOT NULL"
    ).fetchall():
        values.setdefault((pos, year), []).append(yds)
    got = jobs.approx_carry_yards_quantiles(spark, sf).collect()
    assert len(got) == len(values)
    for r in got:
        data = sorted(values[(r.position, r.season_year)])
        n = len(data)
        assert r.carries == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo = sum(1 for x in data if x < v) + 1
            hi = sum(1 for x in data if x <= v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (q, v, target, lo, hi)


@pytest.mark.parametrize("name", ["team_strength_ratings", "opponent_adjusted_offense"])
def test_ratings_run_on_odd_rows(spark, odd_dir, name):
    getattr(jobs, name)(spark, odd_dir).collect()
