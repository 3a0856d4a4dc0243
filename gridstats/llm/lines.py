"""Drop lines that many documents repeat, such as menus, licences and footers.

Lines are compared without outer blanks and ASCII case. A line of at least
``min_chars`` characters that stands in ``min_docs`` or more documents stays
only in the one with the largest id.

Nearly all lines occur once, and two Bloom filters keep those out of the exact
count: one holds hashes seen once, the other hashes seen again. The filters are
cut by ranges of the hash, one pair for each part, so they grow with the
cluster and are never sent anywhere: groups of documents send each part their
distinct short hashes and get one bit for each back. A wrong bit of a filter
only adds a line to the exact count; it cannot change the result.

Suspected lines are then counted by their SHA-256. A group sends each one once,
with its number of documents and the last of them, so a line that stands in a
third of all documents makes one row for each group.

Contract for odd input: NULL and empty texts are one empty line; texts of any
length are read whole; every row counts as a document, so rows with one id keep
or lose a line together; other columns are ignored.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm import keyexchange as kx

MIN_CHARS = 20
MIN_DOCS = 3
BLANKS = " \t\n\v\f\r"
BITS_PER_HASH = 12
PROBES = 4
SUSPECTS = "grp int, line binary, docs long, last long"
OUT = "doc_id long, n_lines long, n_dropped long, kept_text string"


class BloomFilter:
    """A set of 64-bit hashes that may also claim to hold others."""

    def __init__(self, expected: int):
        self.size = max(64, expected * BITS_PER_HASH)
        self.bits = np.zeros(-(-self.size // 8), np.uint8)

    def _probes(self, hashes: np.ndarray) -> np.ndarray:
        step = hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20) | np.uint64(1)
        return (hashes + np.arange(PROBES, dtype=np.uint64)[:, None] * step) % np.uint64(self.size)

    def add(self, hashes: np.ndarray) -> None:
        at = self._probes(hashes)
        np.bitwise_or.at(self.bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = self._probes(hashes)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)


def _answer(table: pa.Table) -> pa.Table:
    """For each hash that groups sent to a part: was it seen again, in the same group or another?"""
    sent = [kx.expand(keys.as_py()) for keys in table["keys"]]
    once, again = (BloomFilter(sum(map(len, sent))) for _ in range(2))
    for keys in sent:
        hashes, several = keys >> np.uint64(1), (keys & np.uint64(1)).astype(bool)
        again.add(hashes[several | once.holds(hashes)])
        once.add(hashes)
    bits = [np.packbits(again.holds(keys >> np.uint64(1))).tobytes() for keys in sent]
    return pa.table([table["grp"], table["part"], table["step"], pa.array(bits, pa.binary())],
                    names=["grp", "part", "step", "bits"])


def _line_digests(text: str | None, min_chars: int) -> list[bytes | None]:
    """A digest of each line's key, or None where the line is too short to count."""
    keys = (line.strip(BLANKS) for line in (text or "").split("\n"))
    return [sha256(key.encode().lower()).digest() if len(key) >= min_chars else None for key in keys]


def _holders(table: pa.Table, min_chars: int) -> dict[bytes, list[int]]:
    """The documents of a group that hold each line, by digest; a document counts once."""
    holders: dict[bytes, list[int]] = {}
    for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"]):
        for digest in set(_line_digests(text.as_py(), min_chars)) - {None}:
            holders.setdefault(digest, []).append(doc_id)
    return holders


def _short_hashes(holders: dict[bytes, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Each line's 47-bit hash, and the sorted distinct ones as :mod:`keyexchange` sends them."""
    hashes = np.frombuffer(b"".join(digest[:8] for digest in holders), "<u8")
    # Lines that share a short hash look like one line in several documents, and are then counted exactly.
    places = np.arange(len(hashes))
    several = np.fromiter((len(docs) > 1 for docs in holders.values()), bool, len(hashes))
    return hashes, kx.coarse(np.r_[hashes, hashes[several]], np.r_[places, -1 - places[several]])


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                        doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_lines, n_dropped, kept_text)`` for each document; ``n_lines`` counts before dropping."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    groups, parts = kx.group_and_part_count(docs, "text")
    grouped = kx.with_group(docs, "doc_id", groups)

    def send_hashes(table: pa.Table) -> pa.Table:
        return kx.request(table["grp"][0].as_py(), 1, parts, _short_hashes(_holders(table, min_chars))[1])

    def send_suspects(table: pa.Table, answers: pa.Table) -> pa.Table:
        holders = _holders(table, min_chars)
        hashes, sent = _short_hashes(holders)
        again = sent[kx.read_answer(answers, 1, parts, sent)] >> np.uint64(17)
        rows = [(digest, len(held), max(held)) for (digest, held), suspected
                in zip(holders.items(), np.isin(hashes >> np.uint64(17), again)) if suspected]
        lines, counts, last = zip(*rows) if rows else ((), (), ())
        return pa.table([pa.array([table["grp"][0].as_py()] * len(rows) if rows else [], pa.int32()),
                         pa.array(lines, pa.binary()), pa.array(counts, pa.int64()), pa.array(last, pa.int64())],
                        names=["grp", "line", "docs", "last"])

    def cut(table: pa.Table, repeated: pa.Table) -> pa.Table:
        stays_in = dict(zip(repeated["line"].to_pylist(), repeated["last"].to_pylist()))
        rows = []
        for doc, content in zip(table["doc_id"].to_pylist(), table["text"]):
            content = content.as_py() or ""
            stays = [stays_in.get(digest, doc) == doc for digest in _line_digests(content, min_chars)]
            if not all(stays):
                content = "\n".join(line for line, stay in zip(content.split("\n"), stays) if stay)
            rows.append((len(stays), len(stays) - sum(stays), content))
        n_lines, n_dropped, kept = zip(*rows) if rows else ((), (), ())
        return pa.table([table["doc_id"], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                         pa.array(kept, pa.string())], names=["doc_id", "n_lines", "n_dropped", "kept_text"])

    answers = grouped.groupBy("grp").applyInArrow(send_hashes, kx.REQUEST).groupBy("part").applyInArrow(_answer, kx.ANSWER)
    suspects = grouped.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(send_suspects, SUSPECTS).checkpoint()
    repeated = suspects.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last").alias("last")).where(
        F.col("docs") >= min_docs)
    wanted = suspects.select("grp", "line").join(repeated.select("line", "last"), "line")
    return grouped.groupBy("grp").cogroup(wanted.groupBy("grp")).applyInArrow(cut, OUT)
