"""Near-duplicate documents by min-max hashing of word shingles.

A document is the set of its distinct shingles of ``shingle`` lower-cased words
(one of the whole text where it has fewer). Each of 50 permutations yields two
signature values, the smallest and the largest hash, so half as many hash
evaluations give the same 100 values. Twenty bands of five values find
candidates: a pair of similarity 0.85 is missed once in 100,000 times, and a
missed link only matters where no other path joins the two. Links are confirmed
on the full shingle sets.

Documents with equal sets form one class and are compared once. Classes that
share a band are gathered into groups, and each group is compared in cells of
bounded size that return a spanning forest of the confirmed links, never all
pairs.

Contract for odd input: documents without words (NULL, blank) have no shingles
and stay alone; ids must be distinct; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.bytetext import find_words, ranges, scramble, span_hashes, text_slices, windows, word_hashes
from gridstats.llm.components import comparison_cells, connected_components, spanning_links

PERMUTATIONS = 50
BAND_VALUES = 5
CELL_WEIGHT = 8 << 20
ROW_WEIGHT = 4 << 10
PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
_ODD = np.random.default_rng(7).integers(0, 2**62, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(text, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every row in order, and where each row's begin."""
    words = find_words(text)
    hashes = word_hashes(text, words, lower=True)
    starts, counts = windows(words.bounds, shingle)
    short = np.flatnonzero((counts == 0) & (np.diff(words.bounds) > 0))
    row = np.r_[np.repeat(np.arange(text.rows), counts), short]
    begin = np.r_[starts, words.bounds[short]]
    found = span_hashes(hashes, begin, np.r_[starts + shingle, words.bounds[short + 1]], seed=3)
    order = np.argsort(found, kind="stable")
    order = order[np.argsort(row[order].astype(np.uint16 if text.rows < 65536 else np.int64), kind="stable")]
    found, row = found[order], row[order]
    if len(found):
        new = np.r_[True, (found[1:] != found[:-1]) | (row[1:] != row[:-1])]
        found, row = found[new], row[new]
    return found, np.searchsorted(row, np.arange(text.rows + 1))


def _signatures(found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    values = np.empty((len(starts), 2 * PERMUTATIONS), np.uint64)
    for k, odd in enumerate(_ODD):
        permuted = found * odd
        values[:, k] = np.minimum.reduceat(permuted, starts)
        values[:, PERMUTATIONS + k] = np.maximum.reduceat(permuted, starts)
    return values


def _bands(values: np.ndarray) -> np.ndarray:
    bands = values.shape[1] // BAND_VALUES
    key = np.tile(np.arange(bands, dtype=np.uint64), (len(values), 1))
    for k in range(BAND_VALUES):
        key = scramble(key * np.uint64(0x9E3779B97F4A7C15) + values[:, k::BAND_VALUES])
    return key


def _profile(batches, shingle: int):
    for batch in batches:
        for text in text_slices(batch["text"]):
            found, bounds = _shingle_sets(text, shingle)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            sums = np.zeros((2, text.rows), np.uint64)
            offsets = np.zeros(text.rows + 1, np.int32)
            bands = np.zeros((0, 2 * PERMUTATIONS // BAND_VALUES), np.uint64)
            if len(full):
                sums[0, full] = np.add.reduceat(scramble(found), bounds[full])
                sums[1, full] = np.add.reduceat(scramble(found ^ np.uint64(0x5851F42D4C957F2D)), bounds[full])
                bands = _bands(_signatures(found, bounds[full]))
            offsets[1:] = np.cumsum(np.where(sizes > 0, bands.shape[1], 0))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(text.first, text.rows), pa.array(sizes),
                pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64))),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _confirmed_links(table: pa.Table, shingle: int, percent: int) -> pa.Table:
    """A spanning forest of the pairs that share a band and whose full sets are similar enough."""
    nodes = table["node"].to_numpy()
    bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    parts = [_shingle_sets(text, shingle) for text in text_slices(table["text"])]
    _, codes = np.unique(np.concatenate([found for found, _ in parts]), return_inverse=True)
    sizes = np.concatenate([np.diff(bounds) for _, bounds in parts])
    starts = np.cumsum(sizes) - sizes
    mark = np.zeros(len(codes) + 1, bool)

    def similar(i: int, rest: np.ndarray) -> np.ndarray:
        near = rest[(bands[rest] == bands[i]).any(axis=1)]
        if not len(near):
            return near
        own = codes[starts[i]: starts[i] + sizes[i]]
        mark[own] = True
        inside = mark[codes[ranges(starts[near], sizes[near])]]
        mark[own] = False
        shared = np.add.reduceat(inside.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
        return near[100 * shared >= percent * (sizes[i] + sizes[near] - shared)]

    return spanning_links(nodes, similar)


def near_duplicates(docs: DataFrame, percent: int = 80, shingle: int = 5,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``: one document, the smallest id, is kept of each group.

    Two documents are linked when their sets share at least ``percent`` of
    their union; a group is everything that links reach.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    profile = docs.mapInArrow(lambda batches: _profile(batches, shingle), PROFILE).checkpoint()
    same_set = ["set_a", "set_b", "n_shingles"]
    filled = profile.where("n_shingles > 0")
    classes = filled.groupBy(same_set).agg(F.min("doc_id").alias("node"))
    distinct = (filled.join(classes.select("node"), filled.doc_id == F.col("node"), "left_semi")
                .select(F.col("doc_id").alias("node"), "n_shingles", "bands"))

    keys = distinct.select("node", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub <> last")
    candidates = keys.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(candidates.where("a <> b").distinct())

    members = groups.join(distinct, "node").withColumn("weight", F.col("n_shingles") * 8 + ROW_WEIGHT)
    cells = comparison_cells(members, CELL_WEIGHT).select("cell", "node", "bands")
    links = cells.join(docs.withColumnRenamed("doc_id", "node"), "node").groupBy("cell").applyInArrow(
        lambda table: _confirmed_links(table, shingle, percent), "a long, b long")
    found = connected_components(links)

    known = (classes.join(found, "node", "left")
             .select(*same_set, F.coalesce("component", "node").alias("component_id")))
    grouped = filled.join(known, same_set).select("doc_id", "n_shingles", "component_id")
    alone = profile.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))
