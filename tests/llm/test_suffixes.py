"""Repeated bytes against a brute-force search, and the loser tree against plain sorting."""

from __future__ import annotations

import os
import random

from gridstats.llm.suffixes import merge_runs, remove_repeated_bytes


def brute_force(rows, width=50):
    first = {}
    for i, t in rows:
        data = (t or "").encode()
        for a in range(len(data) - width + 1):
            key = data[a:a + width]
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, t in rows:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - width + 1):
            if first[data[a:a + width]] < i:
                gone[a:a + width] = b"\1" * width
        spans = sum(1 for a in range(len(data)) if gone[a] and not (a and gone[a - 1]))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(9)
    letters = "abcdefgh é\0"
    some = lambda low, high: "".join(rng.choice(letters) for _ in range(rng.randint(low, high)))
    passages = [some(40, 160) for _ in range(10)]
    rows = [(-7, None), (-6, ""), (-5, "x" * 49), (-4, "x" * 50), (3, "x" * 200), (900, "x" * 51), (901, "ab" * 60), (902, "ba" * 60)]
    for i in range(4, 150):
        parts = []
        for _ in range(rng.randint(0, 5)):
            passage = rng.choice(passages)
            parts += [some(0, 30), passage[rng.randint(0, 20): rng.randint(30, 160)]]
        rows.append((i * (-1) ** i * 10, "".join(parts)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as grp", "2 as part")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs).collect()}
    assert got == brute_force(rows)


def test_loser_tree_sorts_and_knows_common_prefixes():
    rng = random.Random(1)
    runs, all_rows = [], []
    for _ in range(11):
        rows = sorted(bytes(rng.choice(b"ab\xff") for _ in range(8)) for _ in range(rng.randint(0, 60)))
        shared = [0] * len(rows)
        for k in range(1, len(rows)):
            shared[k] = len(os.path.commonprefix(rows[k - 1: k + 1]))
        runs.append((bytes(shared), b"".join(r[s:] for r, s in zip(rows, shared))))
        all_rows.append(rows)
    order, prefixes = merge_runs(runs, 8)
    heads = [iter(rows) for rows in all_rows]
    merged = [next(heads[run]) for run in order]
    assert merged == sorted(x for rows in all_rows for x in rows)
    assert prefixes[1:] == [len(os.path.commonprefix(merged[k - 1: k + 1])) for k in range(1, len(merged))]


def test_unrelated_texts_stay_whole(spark):
    rng = random.Random(2)
    texts = [None, "", "short", "x" * 70, *("".join(rng.choice("abcdefgh ") for _ in range(n)) for n in (90, 400, 30_000))]
    rows = list(enumerate(texts))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (8, 200):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            got = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
            assert {r.doc_id: (r.n_removed, bytes(r.kept).decode()) for r in got} == {i: (0, t or "") for i, t in rows}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
