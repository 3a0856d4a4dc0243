"""Remove passages that an earlier document already holds.

Every window of ``width`` consecutive words whose words also stand in a
document with a smaller id is cut, judged on the input. Windows are found
through difference-cover anchors: with the residues {0, 1, 3} modulo 7, any two
positions have a shift below 7 that puts both on covered residues. So two equal
windows, wherever they stand in their documents, share a seven-word anchor that
starts on a covered position in both, and only three of seven positions need
hashing and exchanging. Where an anchor stands in two documents, the windows
around it are extended to full width and compared by a 64-bit hash.

Contract for odd input: NULL and blank texts have no words and stay empty;
documents shorter than a window are never cut; rows with the same id count as
one document and don't cut each other; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm import keyexchange as kx
from gridstats.llm.bytetext import covered, find_words, ranges, span_hashes, text_slices, windows, word_hashes

PERIOD = 7
COVER = (0, 1, 3)
OUT = "doc_id long, n_words long, n_removed long, kept_text string"


@dataclass
class _Piece:
    """One slice of a group: its words, their hashes and the owner of each row."""

    text: object
    words: object
    hashes: np.ndarray
    owners: np.ndarray


def _pieces(table: pa.Table):
    owners = kx.as_owner(table["doc_id"].to_numpy())
    for text in text_slices(table["text"]):
        words = find_words(text)
        yield _Piece(text, words, word_hashes(text, words), owners[text.first: text.first + text.rows])


def _anchors(piece: _Piece, width: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and row of every anchor on a covered position of a document that has a window."""
    starts, counts = windows(piece.words.bounds, length)
    row = np.repeat(np.arange(piece.text.rows), counts)
    offset = starts - piece.words.bounds[row]
    keep = np.isin(offset % PERIOD, COVER) & (np.diff(piece.words.bounds) >= width)[row]
    starts, row = starts[keep], row[keep]
    return span_hashes(piece.hashes, starts, starts + length, seed=1), starts, row


def _group_anchors(pieces: list[_Piece], width: int, length: int) -> np.ndarray:
    found = [_anchors(piece, width, length) for piece in pieces]
    return kx.coarse(np.concatenate([f[0] for f in found] or [np.zeros(0, np.uint64)]),
                     np.concatenate([p.owners[f[2]] for p, f in zip(pieces, found)] or [np.zeros(0, np.uint64)]))


def _shared_windows(pieces, answers, width, length, parts):
    """For each slice: hash, first word and row of every window around an anchor that two documents hold."""
    anchors = _group_anchors(pieces, width, length)
    shared = anchors[kx.read_answer(answers, 1, parts, anchors)] >> np.uint64(1)
    for piece in pieces:
        hashes, at, _ = _anchors(piece, width, length)
        at = at[np.isin(hashes >> np.uint64(17) << np.uint64(16), shared)]
        marked = np.zeros(len(piece.hashes) + PERIOD + 1, np.int32)
        marked[at + 1] = 1
        marked = np.cumsum(marked)
        starts, counts = windows(piece.words.bounds, width)
        row = np.repeat(np.arange(piece.text.rows), counts)
        near = marked[starts + PERIOD] > marked[starts]
        starts, row = starts[near], row[near]
        yield piece, span_hashes(piece.hashes, starts, starts + width, seed=2), starts, row


def _distinct_windows(found) -> tuple[np.ndarray, np.ndarray]:
    none = [np.zeros(0, np.uint64)]
    return kx.smallest_owner(np.concatenate([hashes for _, hashes, _, _ in found] or none),
                             np.concatenate([piece.owners[row] for piece, _, _, row in found] or none))


def _join_words(piece: _Piece, keep: np.ndarray) -> pa.Array:
    """The kept words of every row, joined by one blank."""
    words = piece.words
    starts, lengths = words.starts[keep], (words.ends - words.starts)[keep] + 1
    at = ranges(starts, lengths)
    data = piece.text.data[np.minimum(at, len(piece.text.data) - 1)] if len(at) else np.zeros(0, np.uint8)
    stops = np.cumsum(lengths)
    data[stops - 1] = 0x20
    kept_before = np.r_[0, np.cumsum(keep)][words.bounds]
    last = np.unique(kept_before[1:][np.diff(kept_before) > 0]) - 1
    final = np.ones(len(data), bool)
    final[stops[last] - 1] = False
    size = np.zeros(len(starts) + 1, np.int64)
    trimmed = lengths.copy()
    trimmed[last] -= 1
    size[1:] = np.cumsum(trimmed)
    return pa.LargeStringArray.from_buffers(
        len(kept_before) - 1, pa.py_buffer(size[kept_before]), pa.py_buffer(data[final])).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, width: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its words, how many were cut, and the kept words joined by one blank."""
    length = width - PERIOD + 1
    if length < 1:
        raise ValueError(f"a window needs at least {PERIOD} words")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    groups, parts = kx.group_and_part_count(docs, "text")
    grouped = kx.with_group(docs, "doc_id", groups)

    def send_anchors(table: pa.Table) -> pa.Table:
        keys = _group_anchors(list(_pieces(table)), width, length)
        return kx.request(table["grp"][0].as_py(), 1, parts, keys)

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return kx.request(0, 2, parts, np.zeros(0, np.uint64))
        found = list(_shared_windows(list(_pieces(table)), answers, width, length, parts))
        return kx.request(table["grp"][0].as_py(), 2, parts, *_distinct_windows(found))

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = list(_shared_windows(list(_pieces(table)), answers, width, length, parts))
        keys, first = _distinct_windows(found)
        earlier = kx.read_answer(answers, 2, parts, keys)
        rows = []
        for piece, hashes, starts, row in found:
            at = np.searchsorted(keys, hashes)
            repeated = earlier[at] | (first[at] < piece.owners[row]) if len(keys) else np.zeros(0, bool)
            gone = covered(len(piece.hashes), starts[repeated], width)
            removed = np.diff(np.r_[0, np.cumsum(gone)][piece.words.bounds])
            rows.append(pa.table([
                table["doc_id"].slice(piece.text.first, piece.text.rows).combine_chunks(),
                pa.array(np.diff(piece.words.bounds)), pa.array(removed), _join_words(piece, ~gone),
            ], names=["doc_id", "n_words", "n_removed", "kept_text"]))
        return pa.concat_tables(rows)

    shared = kx.shared_by_documents(grouped.groupBy("grp").applyInArrow(send_anchors, kx.REQUEST))
    earlier = kx.held_before(
        grouped.groupBy("grp").cogroup(shared.groupBy("grp")).applyInArrow(send_windows, kx.REQUEST))
    return grouped.groupBy("grp").cogroup(shared.unionAll(earlier).groupBy("grp")).applyInArrow(cut, OUT)
