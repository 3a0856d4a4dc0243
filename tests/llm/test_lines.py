"""Repeated lines against a brute-force count."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from gridstats.llm.lines import drop_repeated_lines


def brute_force(rows, min_chars=20, min_docs=3):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(holders[key(line)]) < min_docs or i == max(holders[key(line)])]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    common = ["x" * 19, "X" * 20, "x" * 20, "É" * 20, "é" * 20, " Read the licence before use \t", "READ THE LICENCE BEFORE USE",
              "\xa0" + "n" * 19, "y" * 60_000, "", "twice only, never thrice"]
    rows = [(-1, None), (-2, ""), (-3, "\n"), (-4, "twice only, never thrice"), (-5, "twice only, never thrice\r\n")]
    for i in range(400):
        lines = [rng.choice(common[:10]) if rng.random() < 0.4 else f"line {rng.random()} of its own" for _ in range(rng.randint(0, 9))]
        rows.append((i * (-1) ** i * 7, "\n".join(lines)))
    rows = list(dict(rows).items())
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as grp", "2 as line", "3 as last")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in drop_repeated_lines(docs).collect()}
    assert got == brute_force(rows)


def test_repeated_ids_count_as_documents(spark):
    line = "the same line in every row"
    docs = spark.createDataFrame([(1, line), (1, line), (0, line)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_dropped) for r in drop_repeated_lines(docs).collect()) == [(0, 1), (1, 0), (1, 0)]


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
