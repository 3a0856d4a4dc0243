"""Reliabilities of voters that nobody has checked, by expectation-maximisation."""

from __future__ import annotations

import numpy as np


def fit_votes(votes: np.ndarray, counts: np.ndarray, start: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of "yes" for every vote pattern.

    ``votes`` has a row per pattern and a column per voter: 0 no vote, 1 no,
    2 yes; ``counts`` says how often each pattern occurs, ``start`` what to
    believe at first. Voters are taken to err independently given the truth; a
    pseudo-count keeps estimates off 0 and 1.
    """
    yes = start
    for _ in range(rounds):
        odds = np.full(len(votes), np.log((counts @ yes + 1) / (counts @ (1 - yes) + 1)))
        for voter in votes.T:
            said = {v: counts * (voter == v) for v in (1, 2)}
            voted = said[1] + said[2]
            for v in (1, 2):
                given_yes = (said[v] @ yes + 0.5) / (voted @ yes + 1)
                given_no = (said[v] @ (1 - yes) + 0.5) / (voted @ (1 - yes) + 1)
                odds += np.where(voter == v, np.log(given_yes / given_no), 0)
        yes = 1 / (1 + np.exp(-np.clip(odds, -35, 35)))
    return yes
