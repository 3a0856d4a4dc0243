"""Passage removal against a brute-force version over small documents, odd rows included."""

from __future__ import annotations

import random
import re

from gridstats.llm.minmax import near_duplicates
from gridstats.llm.passages import remove_repeated_passages


def brute_force(rows, width):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for a in range(len(w) - width + 1):
            key = tuple(w[a:a + width])
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, w in words:
        gone = set()
        for a in range(len(w) - width + 1):
            if first[tuple(w[a:a + width])] < i:
                gone.update(range(a, a + width))
        out[i] = (len(w), len(gone), " ".join(x for a, x in enumerate(w) if a not in gone))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["to", "Été", "b.c", "x", " y", "Zz", "q"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(10, 40))] for _ in range(6)]
    rows = [(-5, None), (0, ""), (1, " \n\t"), (2, "one")]
    for i in range(3, 90):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += [str(rng.random()) for _ in range(rng.randint(0, 9))]
            passage = rng.choice(passages)
            words += passage[rng.randint(0, 5): rng.randint(8, 40)]
        rows.append((i * (-1) ** i, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(200 + i, "be " * 50) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 as grp", "2 as part")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()}
    assert got == brute_force(rows, 13)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).collect() == []


def test_long_words_of_a_regular_pattern_differ(spark):
    """The Thue-Morse word and its complement have equal sums for every polynomial modulo a power of two."""
    words = ["".join("ab"[(bin(k).count("1") + flip) % 2] for k in range(2048)) for flip in (0, 1)]
    docs = spark.createDataFrame([(i, " ".join([word] * 13)) for i, word in enumerate(words)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs).collect()] == [0, 0]
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0, 1}
