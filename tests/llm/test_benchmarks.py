"""Benchmark passages against a brute-force search, odd rows included."""

from __future__ import annotations

import random
import re

from gridstats.llm.benchmarks import benchmark_passages


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items):
    out = {}
    for doc_id, text in docs:
        words, hit, names = words_of(text), set(), set()
        for item_id, item in items:
            item = words_of(item)
            width = min(10, len(item))
            wanted = {tuple(item[i:i + width]) for i in range(len(item) - width + 1)} if item else ()
            for i in range(len(words) - width + 1):
                if tuple(words[i:i + width]) in wanted:
                    hit.update(range(i, i + width))
                    names.add(item_id)
        out[doc_id] = (len(words), hit, sorted(str(n) for n in names if n is not None))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "of", "Éa", "éa", "x1", "K", "q"]) if rng.random() < 0.7 else f"w{rng.randint(0, 400)}"
    items = [(i, " ".join(word() for _ in range(rng.randint(5, 30)))) for i in range(25)]
    items += [(100, None), (101, "..."), (102, items[3][1]), (None, items[4][1]), (103, "the of"), (9, items[5][1])]
    docs = [(-1, None), (-2, ""), (-3, "The, OF!"), (-4, "the")]
    for i in range(120):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40)))]
        if i % 2:
            passage = words_of(rng.choice(items)[1])
            parts += [", ".join(passage[rng.randint(0, 4):]).upper(), word()]
        docs.append((i, " ".join(parts)))
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as words", "2 as items", "3 as word")
    got = benchmark_passages(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, set(r.hit_words), r["items"]) for r in got.collect()} == brute_force(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.doc_id, r.hit_words) for r in benchmark_passages(docs, items).collect()] == [(1, [])]
    assert benchmark_passages(docs.limit(0), items).collect() == []
