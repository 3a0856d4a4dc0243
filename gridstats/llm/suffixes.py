"""Remove repeated byte strings with a distributed suffix merge sort.

Every byte covered by a string of ``width`` bytes that also starts in a
document with a smaller id is cut, judged on the input.

Sorting the suffix of every byte would move the corpus fifty times over, so
only suffixes at anchors are sorted: the position of the smallest 24-byte hash
inside each window. Equal windows have their anchor at the same place, and an
anchor whose 24 bytes stand in one document only is left out beforehand. Groups
of documents sort their anchors' suffixes and exchange them as front-coded
runs: each suffix without the prefix it shares with the one before. The
receiving task merges the runs with a loser tree that keeps those prefix
lengths and compares only what lies beyond them, which also yields the common
prefixes of the merged order. Windows that start before their anchor are told
apart by the bytes to its left, which travel along.

A suffix that many documents of a group share is sent once, so frequent
passages and exact copies do not pile up in one task.

Contract for odd input: NULL and empty texts have no bytes; texts shorter than
``width`` are never cut; rows with one id count as one document and don't cut
each other; the kept bytes are binary, as a cut can fall inside a character.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm import keyexchange as kx
from gridstats.llm.bytetext import TextSlice, byte_values, covered, rolling_hashes, scramble, span_hashes, text_slices, windows

GRAM = 24
RUN = "part int, grp int, shared binary, tails binary, lefts binary, sizes binary, owners binary, places binary"
RUN_ARROW = pa.schema([(name, pa.int32() if kind == "int" else pa.binary()) for name, kind in map(str.split, RUN.split(", "))])
ANSWER = "grp int, part int, step int, bits binary"
OUT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


@dataclass
class _Anchors:
    """Anchors of one slice in order, with the window starts that each one serves."""

    text: TextSlice
    at: np.ndarray
    row: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    windows: np.ndarray

    def only(self, keep: np.ndarray) -> _Anchors:
        counts = np.diff(np.r_[self.first, len(self.windows)])
        first = np.cumsum(counts[keep]) - counts[keep]
        return _Anchors(self.text, self.at[keep], self.row[keep], self.grams[keep], first,
                        self.windows[np.repeat(keep, counts)])


def _find_anchors(text: TextSlice, width: int) -> _Anchors:
    starts, counts = windows(text.offsets, width)
    size = len(text.data)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return _Anchors(text, none, none, none.astype(np.uint64), none, none)
    grams = rolling_hashes(byte_values(text), GRAM, seed=8)
    bits = np.uint64(max(22, size.bit_length()))
    least = grams >> bits
    least <<= bits
    least |= np.arange(len(grams), dtype=np.uint64)
    reach, wanted = 1, width - GRAM + 1
    while 2 * reach <= wanted:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < wanted:
        least = np.minimum(least[:reach - wanted], least[wanted - reach:])
    anchor = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(text.rows), counts)
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
    return _Anchors(text, anchor[first], row[first], scramble(grams[anchor[first]]), first, starts)


def _group_grams(found: list[_Anchors], owners: np.ndarray) -> np.ndarray:
    none = [np.zeros(0, np.uint64)]
    return kx.coarse(np.concatenate([f.grams for f in found] or none),
                     np.concatenate([owners[f.text.first + f.row] for f in found] or none))


@dataclass
class _Contexts:
    """Distinct surroundings of a group's shared anchors, ordered by part and hash, with their smallest owners.

    ``example`` is one anchor of each among all anchors of the group, and
    ``of`` the context of every anchor.
    """

    parts: np.ndarray
    owners: np.ndarray
    example: np.ndarray
    of: np.ndarray


def _reach(anchors: _Anchors, width: int) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes of the document stand before and from each anchor, as far as a window can reach."""
    begin, end = anchors.text.offsets[anchors.row], anchors.text.offsets[anchors.row + 1]
    return np.minimum(anchors.at - begin, width - GRAM), np.minimum(end - anchors.at, width)


def _shared_contexts(found, owners, answers, parts, width) -> tuple[list[_Anchors], _Contexts]:
    grams = _group_grams(found, owners)
    shared = grams[kx.read_answer(answers, 1, parts, grams)] >> np.uint64(17)
    found = [f.only(np.isin(f.grams >> np.uint64(17), shared)) for f in found]
    none = np.zeros(0, np.uint64)
    contexts = [none]
    for f in found:
        before, after = _reach(f, width)
        inside = span_hashes(byte_values(f.text), f.at - before, f.at + after, seed=9)
        contexts.append(scramble(inside + (before * 256 + after).astype(np.uint64)))
    context = np.concatenate(contexts)
    owner = np.concatenate([none, *(owners[f.text.first + f.row] for f in found)])
    gram = np.concatenate([none, *(f.grams for f in found)])
    part = ((gram >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(context)
    order = order[np.argsort(part[order], kind="stable")]
    new = np.r_[True, context[order][1:] != context[order][:-1]] if len(order) else np.zeros(0, bool)
    of = np.empty(len(order), np.int64)
    of[order] = np.cumsum(new) - 1
    least = np.minimum.reduceat(owner[order], np.flatnonzero(new)) if len(order) else none
    return found, _Contexts(part[order[new]], least, order[new], of)


def _surroundings(found: list[_Anchors], chosen: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes around the chosen anchors of a group, zeros beyond the document, and how far they reach."""
    left = width - GRAM
    around = np.zeros((len(chosen), left + width), np.uint8)
    reach = np.zeros((len(chosen), 2), np.uint8)
    seen = 0
    for f in found:
        rows = np.flatnonzero((chosen >= seen) & (chosen < seen + len(f.at)))
        own = chosen[rows] - seen
        before, after = (side[own] for side in _reach(f, width))
        shift = np.arange(-left, width, dtype=np.int32)
        at = f.at[own].astype(np.int32)[:, None] + shift
        inside = (shift >= -before[:, None]) & (shift < after[:, None])
        around[rows] = np.where(inside, f.text.data[np.clip(at, 0, len(f.text.data) - 1)], 0)
        reach[rows] = np.stack([before, after], axis=1)
        seen += len(f.at)
    return around, reach


def _send_runs(group: int, found: list[_Anchors], contexts: _Contexts, width: int) -> pa.Table:
    """One sorted, front-coded run for every part; ``places`` leads back to the order of the contexts."""
    left = width - GRAM
    all_around, all_reach = _surroundings(found, contexts.example, width)
    edges = np.searchsorted(contexts.parts, np.unique(contexts.parts))
    rows = []
    for begin, end in zip(edges, [*edges[1:], len(contexts.parts)]):
        around, reach = all_around[begin:end], all_reach[begin:end]
        order = np.argsort(np.ascontiguousarray(around[:, left:]).view(f"S{width}").ravel(), kind="stable")
        suffix = around[order, left:]
        differs = np.ones((len(suffix), width + 1), bool)
        differs[1:, :width] = suffix[1:] != suffix[:-1]
        shared = differs.argmax(axis=1)
        rows.append((int(contexts.parts[begin]), group, shared.astype(np.uint8).tobytes(),
                     suffix[np.arange(width) >= shared[:, None]].tobytes(), around[order, :left].tobytes(),
                     reach[order].tobytes(), kx.squeeze(contexts.owners[begin:end][order]), kx.squeeze(order)))
    return pa.table([pa.array([r[k] for r in rows], field.type) for k, field in enumerate(RUN_ARROW)], schema=RUN_ARROW)


def merge_runs(runs: list[tuple[bytes, bytes]], width: int) -> tuple[list[int], list[int]]:
    """Merge front-coded sorted runs; returns each output's run and the prefix it shares with the output before.

    A loser tree over the runs' heads. Every head knows how long a prefix it
    shares with the last output: of two heads the one that shares more is the
    smaller, and only heads that share equally much are compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    ended = b"\xff" * (width + 1)
    heads, shared = [ended] * size, [-1] * size
    place, tail_at = [0] * size, [0] * size

    def advance(run: int) -> None:
        lengths, tails = runs[run]
        nth = place[run]
        if nth == len(lengths):
            heads[run], shared[run] = ended, -1
            return
        known, at = lengths[nth], tail_at[run]
        heads[run] = heads[run][:known] + tails[at: at + width - known]
        shared[run], place[run], tail_at[run] = known, nth + 1, at + width - known

    def smaller(a: int, b: int) -> tuple[int, int]:
        """The smaller head and the other one, whose shared prefix now refers to the smaller."""
        known = shared[a]
        if known != shared[b]:
            return (a, b) if known > shared[b] else (b, a)
        x, y = heads[a], heads[b]
        if known < 0:
            return a, b
        if x == y:
            shared[b] = width
            return a, b
        while x[known] == y[known]:
            known += 1
        if x[known] < y[known]:
            shared[b] = known
            return a, b
        shared[a] = known
        return b, a

    for run in range(len(runs)):
        advance(run)
    losers = [0] * size
    level = list(range(size))
    while len(level) > 1:
        above = []
        for k in range(0, len(level), 2):
            winner, loser = smaller(level[k], level[k + 1])
            losers[(len(level) + k) // 2] = loser
            above.append(winner)
        level = above
    winner = level[0]
    order, prefixes = [], []
    for _ in range(sum(len(lengths) for lengths, _ in runs)):
        order.append(winner)
        prefixes.append(shared[winner])
        advance(winner)
        node = (winner + size) >> 1
        while node:
            rival = losers[node]
            if shared[winner] != shared[rival]:
                if shared[winner] < shared[rival]:
                    losers[node], winner = winner, rival
            else:
                winner, losers[node] = smaller(winner, rival)
            node >>= 1
    return order, prefixes


def _judge(table: pa.Table, width: int) -> pa.Table:
    """For every suffix and every window around its anchor: does a document smaller than its owner hold it?"""
    left = width - GRAM
    column = lambda name: table[name].to_pylist()
    order, prefixes = merge_runs(list(zip(column("shared"), column("tails"))), width)
    order, prefixes = np.array(order), np.array(prefixes)
    counts = np.array([len(x) for x in column("shared")])
    # Position of each merged suffix in the runs laid end to end.
    merged = np.empty(len(order), np.int64)
    merged[np.argsort(order, kind="stable")] = np.arange(len(order))
    lefts = np.frombuffer(b"".join(column("lefts")), np.uint8).reshape(-1, left)[merged]
    sizes = np.frombuffer(b"".join(column("sizes")), np.uint8).reshape(-1, 2)[merged]
    owners = np.concatenate([kx.expand(x) for x in column("owners")])[merged]
    earlier = np.zeros((len(order), left + 1), bool)
    before = np.zeros(len(order), np.uint64)
    for offset in range(left + 1):
        if offset:
            before = scramble(before * np.uint64(257) + lefts[:, left - offset] + np.uint64(1))
        block = np.cumsum(prefixes < width - offset)
        full = np.flatnonzero((sizes[:, 0] >= offset) & (sizes[:, 1] >= width - offset)
                              & (np.bincount(block)[block] > 1))
        if len(full):
            keys = scramble(before[full] + block[full].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            earlier[full, offset] = kx.held_by_smaller(keys, owners[full])
    ends = np.cumsum(counts)
    places = np.concatenate([kx.expand(x).astype(np.int64) + e - c for x, c, e in zip(column("places"), counts, ends)])
    answer = np.empty_like(earlier)
    answer[places[merged]] = earlier
    packed = np.packbits(answer, axis=1)
    return pa.table({"grp": table["grp"], "part": table["part"], "step": pa.array([2] * len(counts), pa.int32()),
                     "bits": pa.array([packed[e - c: e].tobytes() for c, e in zip(counts, ends)], pa.binary())})


def remove_repeated_bytes(docs: DataFrame, width: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its bytes, how many were cut, in how many spans, and the bytes kept."""
    if not GRAM <= width <= 255:
        raise ValueError(f"width must lie between {GRAM} and 255 bytes")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    groups, parts = kx.group_and_part_count(docs, "text")
    grouped = kx.with_group(docs, "doc_id", groups)

    def read(table: pa.Table) -> tuple[list[_Anchors], np.ndarray]:
        return ([_find_anchors(piece, width) for piece in text_slices(table["text"])],
                kx.as_owner(table["doc_id"].to_numpy()))

    def send_grams(table: pa.Table) -> pa.Table:
        return kx.request(table["grp"][0].as_py(), 1, parts, _group_grams(*read(table)))

    def send_suffixes(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return RUN_ARROW.empty_table()
        found, contexts = _shared_contexts(*read(table), answers, parts, width)
        return _send_runs(table["grp"][0].as_py(), found, contexts, width)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        found, owners = read(table)
        found, contexts = _shared_contexts(found, owners, answers, parts, width)
        bits = {p: b for p, s, b in zip(*(answers[c].to_pylist() for c in ("part", "step", "bits"))) if s == 2}
        packed = np.frombuffer(b"".join(bits[p] for p in sorted(bits)), np.uint8).reshape(len(contexts.parts), (width - GRAM + 8) // 8)
        earlier = np.unpackbits(packed, axis=1, count=width - GRAM + 1).astype(bool)
        rows, seen = [], 0
        for f in found:
            context = contexts.of[seen: seen + len(f.at)]
            seen += len(f.at)
            of = np.repeat(np.arange(len(f.at)), np.diff(np.r_[f.first, len(f.windows)]))
            repeated = (contexts.owners[context] < owners[f.text.first + f.row])[of]
            repeated |= earlier[context[of], f.at[of] - f.windows]
            gone = covered(len(f.text.data), f.windows[repeated], width)
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            opens[f.text.offsets[:-1][np.diff(f.text.offsets) > 0]] |= gone[f.text.offsets[:-1][np.diff(f.text.offsets) > 0]]
            kept = np.r_[0, np.cumsum(~gone)][f.text.offsets]
            count = lambda flags: pa.array(np.diff(np.r_[0, np.cumsum(flags)][f.text.offsets]))
            rows.append(pa.table([
                table["doc_id"].slice(f.text.first, f.text.rows).combine_chunks(), pa.array(np.diff(f.text.offsets)),
                count(gone), count(opens), pa.Array.from_buffers(
                    pa.large_binary(), f.text.rows, [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(f.text.data[~gone])])
                .cast(pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]))
        return pa.concat_tables(rows)

    shared = kx.shared_by_documents(grouped.groupBy("grp").applyInArrow(send_grams, kx.REQUEST))
    runs = grouped.groupBy("grp").cogroup(shared.groupBy("grp")).applyInArrow(send_suffixes, RUN)
    earlier = runs.groupBy("part").applyInArrow(lambda table: _judge(table, width), ANSWER)
    return grouped.groupBy("grp").cogroup(shared.unionAll(earlier).groupBy("grp")).applyInArrow(cut, OUT)
