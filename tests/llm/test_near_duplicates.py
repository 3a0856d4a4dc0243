"""Near-duplicate groups against a comparison of all pairs over small documents, odd rows included."""

from __future__ import annotations

import random
import re

from gridstats.llm.components import connected_components
from gridstats.llm.minmax import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def groups_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "Aa b"), (5, "aA  b"), (6, "aa b c"), (7, "É b"), (8, "é b")]
    for base in range(12):
        words = [str(rng.random())[2:6] for _ in range(rng.choice([30, 120, 400]))]
        for _ in range(9):
            rows.append((len(rows) * 3 + 20, " ".join(words)))
            words = [w if rng.random() > 0.02 else "new" + str(rng.random()) for w in words]
    rng.shuffle(rows)
    sets = {i: shingles(t) for i, t in rows}
    want = groups_of(list(sets), lambda a, b: sets[a] and sets[b]
                     and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "2 as bands")
    got = near_duplicates(docs, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(3, 3), (70, 71), (71, 70)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 40)}, 3: 3, 70: 70, 71: 70}
