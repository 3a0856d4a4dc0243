"""Connected components of links, and bounded tasks for comparisons inside large groups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 4


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is its smallest node.

    Large-star and small-star steps alternate until nothing changes, which
    takes about the logarithm of the longest path. Links stay in Spark; each
    round is cut off with a checkpoint, so a lost executor repeats one round.
    A link of a node with itself only makes the node known.
    """
    links = links.checkpoint()
    alone = links.where("a = b").select(F.col("a").alias("node"))
    stars = _ordered(links.where("a <> b"), "a", "b").distinct().checkpoint()
    state = _fingerprint(stars)
    while True:
        large = _with_lowest(stars, "low", "high").select("high", F.coalesce("m", "low").alias("low"))
        small = _with_lowest(large, "high", "low")
        stars = (_ordered(small.where("low <> m"), "low", "m")
                 .union(small.select("high", F.col("m").alias("low"))).distinct().checkpoint())
        if (new := _fingerprint(stars)) == state:
            break
        state = new
    members = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = stars.select(F.col("low").alias("node")).union(alone)
    return members.union(roots.distinct().join(members, "node", "left_anti").select("node", "node"))


def _ordered(links: DataFrame, a: str, b: str) -> DataFrame:
    return links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))


def _with_lowest(stars: DataFrame, node: str, other: str) -> DataFrame:
    """Adds ``m``: the smallest node below ``node`` that it is linked with, NULL where it has none.

    The centre of a large component has a link to every member, so its links
    are dealt into ``SALTS`` parts, which adaptive execution can split further.
    """
    lowest = stars.groupBy(F.col("high").alias(node)).agg(F.min("low").alias("m"))
    lowest = lowest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64(other), F.lit(SALTS)).cast("int")
    return stars.withColumn("salt", salt).join(lowest, [node, "salt"], "left").drop("salt")


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def comparison_cells(members: DataFrame, cell_weight: int) -> DataFrame:
    """Deal ``members (component, node, weight, ...)`` into cells in which all pairs of a component meet.

    Small components share a cell. One heavier than ``cell_weight`` is cut
    into blocks of half that weight, and each pair of blocks gets a cell of its
    own, so no task holds a whole large component. Adds ``cell``, the node's own
    block as ``own``, and ``across``: whether the cell compares two blocks.
    """
    totals = members.groupBy("component").agg(F.sum("weight").alias("total"))
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = max(2 * partitions, (members.agg(F.sum("weight")).first()[0] or 0) // cell_weight + 1)
    blocks = F.ceil(F.col("total") * 2 / cell_weight)
    placed = members.join(totals, "component").withColumn(
        "blocks", F.when(F.col("total") <= cell_weight, F.lit(1)).otherwise(blocks).cast("int"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.withColumn(
        "cell",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(cells)))
        .otherwise(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))),
    ).withColumn("across", F.expr("own <> other")).drop("blocks", "total", "other")


def spanning_links(nodes: np.ndarray, neighbours: Callable[[int, np.ndarray], np.ndarray]) -> pa.Table:
    """Links ``(a, b)`` that join what ``neighbours`` joins, fewer than there are nodes.

    ``neighbours(i, open)`` returns the positions linked with ``i`` among
    ``open``, which are later positions not yet connected with it.
    """
    group = np.arange(len(nodes))
    links = []
    for i in range(len(nodes) - 1):
        rest = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
        for j in neighbours(i, rest) if len(rest) else ():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((nodes[i], nodes[j]))
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
