"""Shards and packed sequences: every row once, sizes balanced, nothing overlapping."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from gridstats.llm.packing import CAPACITIES, pack_documents
from gridstats.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, lang string, source string"


def made_up_documents(spark):
    rng = random.Random(6)
    rows = [(i, "é" * rng.choice([1, 5, 60, 900]), rng.choice(["en", "fr", None]),
             "hot" if i % 3 else f"s{i % 7}") for i in range(3000)]
    rows += [(-1, None, None, None), (-2, "", "en", "hot"), (-3, "x" * 70_000, "en", "hot")]
    return rows, spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as bin", "2 as grp")


def test_shards_are_balanced_and_numbered(spark):
    rows, docs = made_up_documents(spark)
    got = shard_documents(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    size = {i: len((t or "").encode()) + 1 for i, t, _, _ in rows}
    assert all(r.size == size[r.doc_id] for r in got)
    slots, totals = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        totals[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(slots) == list(range(8))
    assert max(totals.values()) - min(totals.values()) <= 2 * 70_001


def test_each_row_of_a_shared_id_is_placed_once(spark):
    rows = [(1, "one", "en", "s"), (1, "one", "en", "s"), (1, "other", "en", "s"), (2, None, None, None)]
    got = shard_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    want = [(i, len(t or "") + 1, zlib.crc32((t or "").encode())) for i, t, _, _ in rows]
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted(want)


def test_shards_reach_the_target_size(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "repeat('x', 99) as text", "'en' as lang", "'s' as source")
    for target, shards in ((300_000, 1), (200_000, 1), (60_000, 4), (13_000, 16)):
        sizes = defaultdict(int)
        for r in shard_documents(docs, target_bytes=target).collect():
            sizes[r.shard] += r.size
        assert len(sizes) == shards and sum(sizes.values()) == 200_000
        assert max(sizes.values()) <= target + 100


def test_sequences_hold_every_character_once(spark):
    rows, docs = made_up_documents(spark)
    got = pack_documents(docs).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence, r.capacity].append((r.offset, r.length))
    for i, text, _, _ in rows:
        end = 0
        for start, length in sorted(pieces[i]):
            assert start == end
            end += length
        assert end == len(text or "") + 1
    for (_, capacity), held in sequences.items():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= capacity and not any(end <= c < capacity for c in CAPACITIES)
    assert len({s for s, _ in sequences}) == len(sequences)
    assert sum(r.length for r in got) >= 0.85 * sum(c for _, c in sequences)


def test_packing_does_not_depend_on_partitions(spark):
    _, docs = made_up_documents(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        packed = []
        for partitions in (3, 60):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            packed.append(sorted(pack_documents(docs).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert packed[0] == packed[1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert shard_documents(docs).collect() == [] and pack_documents(docs).collect() == []
