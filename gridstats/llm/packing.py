"""Pack documents into training sequences of several permitted lengths.

Documents are dealt into groups of a few thousand. In each group the longest
come first and go where they leave the least room (best fit). A document that
fits nowhere opens a sequence of the length that costs least for the tokens it
can still take; finally each sequence shrinks to the smallest length that holds
its contents. The group tries every length as the largest one to open by choice
and keeps the cheapest result.

Contract for odd input: lengths below 1 count as 1; a document longer than the
longest sequence is cut into pieces, all but the last of them full; ids may
repeat, and each row is packed; an empty table gives no sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (2048, 4096, 8192, 16384, 32768)
SEQUENCE_COST = 128
GROUP_ROWS = 5_000


def pack(lengths: list[int], capacities: tuple[int, ...], largest: int) -> tuple[list[int], list[int], list[int]]:
    """Best-fit packing of lengths in falling order: sequence and offset of each, and each sequence's capacity."""
    rest = sum(lengths)
    room: list[tuple[int, int]] = []
    used: list[int] = []
    places, offsets = [], []
    opened: list[int] = []
    for length in lengths:
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, sequence = room.pop(at)
        else:
            fitting = [c for c in capacities if c >= length]
            choice = [c for c in fitting if c <= largest] or fitting[:1]
            free = min(choice, key=lambda c: (c + SEQUENCE_COST) / min(c, rest))
            sequence = len(used)
            used.append(0)
            opened.append(free)
        places.append(sequence)
        offsets.append(used[sequence])
        used[sequence] += length
        rest -= length
        if free > length:
            insort(room, (free - length, sequence))
    return places, offsets, [capacities[bisect_left(capacities, u)] for u in used]


def _pack_group(table: pa.Table, capacities: tuple[int, ...]) -> pa.Table:
    longest = capacities[-1]
    sizes = np.maximum(table["length"].to_numpy(), 1)
    pieces = -(-sizes // longest)
    row = np.repeat(np.arange(len(sizes)), pieces)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
    length = np.minimum(sizes[row] - start, longest)
    order = np.lexsort((start, table["doc_id"].to_numpy()[row], -length))
    row, start, length = row[order], start[order], length[order]
    tries = [pack(length.tolist(), capacities, largest) for largest in capacities]
    places, offsets, chosen = min(tries, key=lambda t: sum(t[2]) + SEQUENCE_COST * len(t[2]))
    sequence = np.array(places, np.int64)
    return pa.table({
        "doc_id": table["doc_id"].take(pa.array(row)), "start": pa.array(start), "length": pa.array(length),
        "sequence": pa.array((table["grp"][0].as_py() << 32) + sequence), "offset": pa.array(offsets, pa.int64()),
        "capacity": pa.array(np.array(chosen, np.int64)[sequence]),
    })


def pack_sequences(lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Where every piece of ``lengths (doc_id, length)`` goes.

    Returns ``(doc_id, start, length, sequence, offset, capacity)``: tokens
    ``start`` to ``start + length`` of the document stand at ``offset`` of the
    sequence, which has room for ``capacity`` tokens.
    """
    capacities = tuple(sorted(set(capacities)))
    groups = max(1, -(-lengths.count() // GROUP_ROWS))
    grouped = lengths.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("length"), F.lit(0)).cast("long").alias("length"))
    return (grouped.withColumn("grp", F.pmod(F.xxhash64("doc_id", F.lit("pack")), F.lit(groups)))
            .groupBy("grp").applyInArrow(
                lambda table: _pack_group(table, capacities),
                "doc_id long, start long, length long, sequence long, offset long, capacity long"))


def pack_documents(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Pack ``docs (doc_id, text)`` for a character-level model; one more character ends each document."""
    return pack_sequences(docs.select("doc_id", (F.coalesce(F.length("text"), F.lit(0)) + 1).alias("length")), capacities)
