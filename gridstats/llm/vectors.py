"""Near-duplicate embeddings with a forest of random-projection trees.

Each tree splits the vectors again and again at the median along a random
direction; those near the median go to both sides, so close pairs are rarely
parted, and several trees find what one misses. Vectors are compared within
leaves only. Links join vectors of cosine ``threshold`` or more; groups are
what links reach. Then every vector's links are counted exactly inside its
group, in cells of bounded size.

The upper splits are fitted on at most ``SAMPLE_ROWS`` vectors, and every vector
is routed. Leaves that are too large for one task are split on by quantiles
that Spark finds for all of them at once, level by level, until none is left;
the last splits are made in the leaf's own task. So a leaf's size does not
depend on how many vectors there are.

Contract for odd input: NULL, empty and zero vectors, and vectors with NULL,
NaN or infinite components, stay alone; vectors of different length are never
linked; equal vectors are one class and are linked with each other; rows that
share an id each get the group of their own vector, and count the links of all
vectors with that id; other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstats.llm.components import comparison_cells, connected_components, spanning_links

TREES = 10
LEAF_ROWS = 800
SAMPLE_ROWS = 20_000
TASK_ROWS = 50_000
SPILL = 0.08
CELL_ROWS = 2048


def _unit(column: pa.Array, width: int) -> np.ndarray:
    """Vectors scaled to length one in double precision, padded with zeros to ``width``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Forest:
    """The upper splits of all trees: a direction and the two spill limits of every inner node."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.depth, self.trees = depth, trees
        self.directions = rng.standard_normal((trees, 2**depth - 1, sample.shape[1]))
        self.limits = np.zeros((trees, 2**depth - 1, 2))
        for tree in range(trees):
            inside = {0: np.arange(len(sample))}
            for node in range(2**depth - 1):
                rows = inside.pop(node)
                at = sample[rows] @ self.directions[tree, node]
                if len(rows):
                    self.limits[tree, node] = np.quantile(at, (0.5 - SPILL, 0.5 + SPILL))
                low, high = self.limits[tree, node]
                inside[2 * node + 1], inside[2 * node + 2] = rows[at <= high], rows[at >= low]

    def route(self, rows: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and leaf for every leaf that a row falls into."""
        at, node = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        for _ in range(self.depth):
            place = np.einsum("ij,ij->i", rows[at], self.directions[tree, node])
            left, right = place <= self.limits[tree, node, 1], place >= self.limits[tree, node, 0]
            at, node = np.r_[at[left], at[right]], np.r_[2 * node[left] + 1, 2 * node[right] + 2]
        return at, node


def _leaf_links(nodes: np.ndarray, rows: np.ndarray, threshold: float, rng) -> list[pa.Table]:
    if len(nodes) > 2 * LEAF_ROWS:
        at = rows @ rng.standard_normal(rows.shape[1])
        low, high = np.quantile(at, (0.5 - SPILL, 0.5 + SPILL))
        sides = at <= high, at >= low
        if not any(side.all() for side in sides):
            return [t for side in sides for t in _leaf_links(nodes[side], rows[side], threshold, rng)]
    return [spanning_links(nodes, lambda i, rest: rest[(rows[i + 1:] @ rows[i])[rest - i - 1] >= threshold])]


def _split_large_leaves(leaves: DataFrame, counts: DataFrame, task_rows: int) -> DataFrame:
    """``leaves (leaf, node, embedding)`` cut until none has more than ``task_rows`` rows.

    Each level gives every large leaf a random direction of its own. A leaf is
    left as it is where so many rows lie at one place of it that both sides
    would hold them.
    """
    schema, done, level = leaves.schema, [], 0

    def project(batches):
        for batch in batches:
            leaf, ids = np.unique(batch["leaf"].to_numpy(), return_inverse=True)
            sizes = np.diff(batch["embedding"].offsets.to_numpy())
            rows = _unit(batch["embedding"], int(sizes.max(initial=1)))
            at = np.empty(len(rows))
            for k, one in enumerate(leaf):
                inside = np.flatnonzero(ids == k)
                width = sizes[inside[0]]
                at[inside] = rows[inside, :width] @ np.random.default_rng([level, int(one) % 2**64]).standard_normal(width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at)], names=[*batch.schema.names, "at"])

    while True:
        large = counts.where(F.col("n") > task_rows).select("leaf").checkpoint()
        if large.isEmpty():
            return reduce(DataFrame.unionByName, done, leaves)
        done.append(leaves.join(large, "leaf", "left_anti"))
        placed = leaves.join(large, "leaf", "left_semi").mapInArrow(
            project, T.StructType([*schema, T.StructField("at", T.DoubleType())])).checkpoint()
        limits = placed.groupBy("leaf").agg(
            F.percentile_approx("at", [0.5 - SPILL, 0.5 + SPILL], 1000).alias("limits"),
            F.min("at").alias("first"), F.max("at").alias("last"))
        low, high = F.col("limits")[0], F.col("limits")[1]
        parted = (F.col("first") < low) & (low < high) & (high < F.col("last"))
        placed = placed.join(limits.withColumn("parted", parted), "leaf")
        done.append(placed.where("not parted").select(*schema.names))
        sides = F.array_compact(F.array(F.when(F.col("at") <= high, F.lit(0)), F.when(F.col("at") >= low, F.lit(1))))
        leaves = placed.where("parted").withColumn("side", F.explode(sides)).select(
            F.xxhash64("leaf", "side", F.lit(level)).alias("leaf"), "node", "embedding").checkpoint()
        counts = leaves.groupBy("leaf").agg(F.count("*").alias("n"))
        level += 1


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, vec_id: str = "vec_id",
                           embedding: str = "embedding", sample_rows: int = SAMPLE_ROWS,
                           task_rows: int = TASK_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: the smallest id of each group is kept.

    ``sample_rows`` bounds what the first splits are fitted on, ``task_rows``
    the leaf that one task receives.
    """
    array = "array<float>" if vectors.schema[embedding].dataType == T.ArrayType(T.FloatType()) else "array<double>"
    vectors = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast(array).alias("embedding"))
    usable = F.expr("coalesce(forall(embedding, x -> x is not null and abs(x) < double('infinity') and not isnan(x))"
                    " and exists(embedding, x -> x <> 0), false)")
    classes = (vectors.where(usable).groupBy("embedding")
               .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint())
    count, width = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    fraction = min(1.0, sample_rows / max(count, 1))
    chosen = classes.where(F.pmod(F.xxhash64("node"), F.lit(10**6)) < int(fraction * 10**6) + 1)
    sample = _unit(chosen.select("embedding").toArrow()["embedding"], width) if count else np.zeros((0, 1))
    depth = int(np.ceil(np.log2(max(1, min(count / LEAF_ROWS, len(sample) / 16)))))
    forest = vectors.sparkSession.sparkContext.broadcast(Forest(sample, depth))

    def routed(batch):
        rows = _unit(batch["embedding"], width)
        sizes = np.diff(batch["embedding"].offsets.to_numpy()).astype(np.int64)
        for tree in range(TREES):
            at, leaf = forest.value.route(rows, tree)
            yield at, (sizes[at] * TREES + tree) << 32 | leaf

    def to_leaves(batches):
        for batch in batches:
            for at, leaf in routed(batch):
                yield pa.RecordBatch.from_arrays([
                    pa.array(leaf), batch["node"].take(pa.array(at)), batch["embedding"].take(pa.array(at)),
                ], names=["leaf", "node", "embedding"])

    def count_leaves(batches):
        for batch in batches:
            for _, leaf in routed(batch):
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(leaf, return_counts=True))], names=["leaf", "n"])

    def compare(table: pa.Table) -> pa.Table:
        found = _leaf_links(table["node"].to_numpy(), _unit(table["embedding"], len(table["embedding"][0])),
                            threshold, np.random.default_rng(13))
        return pa.concat_tables(found)

    def count_links(table: pa.Table) -> pa.Table:
        rows, sizes = _unit(table["embedding"], width), pa.compute.list_value_length(table["embedding"]).to_numpy()
        same = np.ones((len(rows), len(rows)), bool)
        np.fill_diagonal(same, False)
        for key in (table["component"].to_numpy(), sizes):
            same &= key[:, None] == key
        own = table["own"].to_numpy()
        across = table["across"].to_numpy()
        same &= (own[:, None] != own) == across[:, None]
        linked = (rows @ rows.T >= threshold) & same
        return pa.table({"node": table["node"], "others": pa.array(linked @ table["copies"].to_numpy())})

    members = classes.select("node", "embedding")
    counts = members.mapInArrow(count_leaves, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n"))
    leaves = _split_large_leaves(members.mapInArrow(to_leaves, f"leaf long, node long, embedding {array}"), counts, task_rows)
    groups = connected_components(leaves.groupBy("leaf").applyInArrow(compare, "a long, b long"))
    cells = comparison_cells(groups.withColumn("weight", F.lit(1)), CELL_ROWS).join(classes, "node")
    others = (cells.groupBy("cell").applyInArrow(count_links, "node long, others long")
              .groupBy("node").agg(F.sum("others").alias("others")))
    known = classes.join(groups, "node", "left").join(others, "node", "left").select(
        "embedding", F.coalesce("component", "node").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    linked = vectors.where(usable).join(known, "embedding").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
