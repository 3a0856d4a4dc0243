"""Ask about hashed keys across all documents without moving one row per key.

Documents are dealt into groups by id. A group sends each key it holds once,
packed with its neighbours into one binary row for every part of the key
space; the part answers with one bit for every key. So a passage that stands
in a third of all documents costs one entry for each group, never one for each
copy, and no task ever holds all occurrences of anything.

A group can work out again which keys it sent, and in which order, because
they are sorted and distinct; the answers need no keys of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 8 << 20
REQUEST = "part int, grp int, step int, keys binary, owners binary"
ANSWER = "grp int, part int, step int, bits binary"
_REQUEST_ARROW = pa.schema([("part", pa.int32()), ("grp", pa.int32()), ("step", pa.int32()),
                            ("keys", pa.binary()), ("owners", pa.binary())])
_ANSWER_ARROW = pa.schema([("grp", pa.int32()), ("part", pa.int32()), ("step", pa.int32()),
                           ("bits", pa.binary())])


def group_and_part_count(docs: DataFrame, text: str, group_bytes: int = GROUP_BYTES) -> tuple[int, int]:
    """So many groups that one holds about ``group_bytes`` of text, and at least two for each shuffle partition.

    Keys take less room than their text, so half as many parts do. With little
    text over many partitions fewer still keep the packed rows from being tiny.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * partitions, -(-size // group_bytes)), max(1, partitions // 4, -(-size // (2 * group_bytes)))


def with_group(docs: DataFrame, doc_id: str, groups: int) -> DataFrame:
    return docs.withColumn("grp", F.pmod(F.xxhash64(doc_id), F.lit(groups)).cast("int"))


def squeeze(values: np.ndarray) -> bytes:
    """Unsigned values in as few bytes each as the largest one needs."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def expand(packed: bytes) -> np.ndarray:
    width = packed[0]
    raw = np.frombuffer(packed, np.uint8, offset=1).reshape(-1, width)
    out = np.zeros((len(raw), 8), np.uint8)
    out[:, :width] = raw
    return out.view("<u8").ravel()


def _part_edges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins in sorted keys; parts are equal ranges of the key space."""
    lowest = [-(-(part << 64) // parts) for part in range(1, parts)]
    return np.r_[0, np.searchsorted(keys, np.array(lowest, np.uint64)), len(keys)]


def request(group: int, step: int, parts: int, keys: np.ndarray, owners: np.ndarray | None = None) -> pa.Table:
    """Pack sorted distinct keys for the parts: coarse ones, or exact ones with the smallest document of each."""
    edges = _part_edges(keys, parts)
    rows = np.flatnonzero(np.diff(edges))
    if owners is None:
        keys = keys >> np.uint64(16) | keys & np.uint64(1)
    cut = [slice(edges[row], edges[row + 1]) for row in rows]
    return pa.table([
        pa.array(rows, pa.int32()), pa.array([group] * len(rows), pa.int32()),
        pa.array([step] * len(rows), pa.int32()),
        pa.array([squeeze(keys[c]) for c in cut], pa.binary()),
        pa.array([None if owners is None else squeeze(owners[c]) for c in cut], pa.binary()),
    ], schema=_REQUEST_ARROW)


def smallest_owner(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with its smallest owner."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    first = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.zeros(0, bool)
    return keys[first], owners[first]


def as_owner(doc_ids: np.ndarray) -> np.ndarray:
    """Signed ids as unsigned numbers of the same order."""
    return doc_ids.astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)


def _answer(table: pa.Table, decide) -> pa.Table:
    keys = [expand(x.as_py()) for x in table["keys"]]
    owners = [expand(x.as_py()) for x in table["owners"] if x.is_valid]
    sizes = np.array([len(k) for k in keys])
    bits = decide(np.concatenate(keys), np.concatenate(owners) if owners else None)
    cut = np.cumsum(sizes)
    packed = [np.packbits(bits[end - size: end]).tobytes() for size, end in zip(sizes, cut)]
    return pa.table([table["grp"], table["part"], table["step"], pa.array(packed, pa.binary())], schema=_ANSWER_ARROW)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    return order, starts, np.diff(np.r_[starts, len(keys)])


def _in_two_documents(keys: np.ndarray, _) -> np.ndarray:
    """The lowest bit of a key says that its group alone has it in two documents."""
    order, starts, counts = _runs(keys >> np.uint64(1))
    several = np.logical_or.reduceat((keys & np.uint64(1))[order].astype(bool), starts) | (counts > 1)
    bits = np.empty(len(keys), bool)
    bits[order] = np.repeat(several, counts)
    return bits


def held_by_smaller(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For every key, whether an equal one has a smaller owner."""
    order, starts, counts = _runs(keys)
    ordered = owners[order]
    bits = np.empty(len(keys), bool)
    bits[order] = np.repeat(np.minimum.reduceat(ordered, starts), counts) < ordered
    return bits


def shared_by_documents(requests: DataFrame) -> DataFrame:
    """Answer for each key whether two different documents hold it."""
    return requests.groupBy("part").applyInArrow(lambda table: _answer(table, _in_two_documents), ANSWER)


def held_before(requests: DataFrame) -> DataFrame:
    """Answer for each key whether a document smaller than its owner in that group holds it."""
    return requests.groupBy("part").applyInArrow(lambda table: _answer(table, held_by_smaller), ANSWER)


def read_answer(answers: pa.Table, step: int, parts: int, keys: np.ndarray) -> np.ndarray:
    """One boolean for each of the sorted distinct keys that this group sent in ``step``."""
    edges = _part_edges(keys, parts)
    bits = np.zeros(len(keys), bool)
    columns = (answers[name].to_pylist() for name in ("step", "part", "bits"))
    for of, part, packed in zip(*columns):
        if of == step:
            size = edges[part + 1] - edges[part]
            bits[edges[part]: edges[part + 1]] = np.unpackbits(np.frombuffer(packed, np.uint8), count=size)
    return bits


def coarse(keys: np.ndarray, doc_of: np.ndarray) -> np.ndarray:
    """Sorted distinct keys of 47 bits, the lowest bit set where two of the group's documents hold one.

    Enough for a filter that an exact comparison follows, at three quarters of the size.
    """
    short = keys >> np.uint64(17) << np.uint64(17)
    order = np.argsort(short, kind="stable")
    short, doc_of = short[order], doc_of[order]
    if not len(short):
        return short
    starts = np.flatnonzero(np.r_[True, short[1:] != short[:-1]])
    several = np.minimum.reduceat(doc_of, starts) != np.maximum.reduceat(doc_of, starts)
    return short[starts] | several.astype(np.uint64)
