"""Leaderboard catalog: which stats can be ranked and which columns accompany them.

The companion sets and the stat-to-set assignments below define the report
layout and are kept exactly as the boards publish them.
"""

from __future__ import annotations

# Companion stat sets shown next to a ranked stat.
RUSH_STATS = ("rushing_att", "rushing_yds", "rushing_tds")
REC_STATS = ("receiving_rec", "receiving_yds", "receiving_tds")
ALL_STATS = RUSH_STATS + REC_STATS

# Ranked stat -> position -> companion set, in board order.
BOARDS: dict[str, dict[str, tuple[str, ...]]] = {
    "total_yds": {"RB": ALL_STATS, "WR": ALL_STATS},
    "total_tds": {"RB": ALL_STATS, "WR": REC_STATS},
    "first_down": {"RB": ALL_STATS, "WR": REC_STATS},
    "rushing_att": {"RB": RUSH_STATS, "WR": RUSH_STATS},
    "rushing_yds": {"RB": RUSH_STATS, "WR": RUSH_STATS},
    "yards_per_carry": {"RB": RUSH_STATS, "WR": RUSH_STATS},
    "receiving_tar": {"RB": ALL_STATS, "WR": REC_STATS},
    "receiving_rec": {"RB": ALL_STATS, "WR": REC_STATS},
    "receiving_yds": {"RB": ALL_STATS, "WR": REC_STATS},
    "yards_per_tar": {"RB": ALL_STATS, "WR": REC_STATS},
    "yards_per_rec": {"RB": ALL_STATS, "WR": REC_STATS},
    "avg_depth_of_tar": {"RB": ALL_STATS, "WR": REC_STATS},
    "receiving_yac_yds": {"RB": ALL_STATS, "WR": REC_STATS},
}

POSITIONS = ("RB", "WR")
BOARD_SIZE = 30


def companions(stat: str, position: str) -> tuple[str, ...]:
    """Companion columns of a board, without repeating the ranked stat.

    Raises ``ValueError`` naming the valid choices for an unknown stat or
    position, before any data is read.
    """
    if stat not in BOARDS:
        raise ValueError(f"unknown stat {stat!r}; choose one of: {', '.join(BOARDS)}")
    if position not in BOARDS[stat]:
        raise ValueError(f"unknown position {position!r}; choose one of: {', '.join(POSITIONS)}")
    return tuple(c for c in BOARDS[stat][position] if c != stat)


def board_columns(stat: str, position: str) -> tuple[str, ...]:
    """The ranked stat followed by its companions."""
    return (stat, *companions(stat, position))
