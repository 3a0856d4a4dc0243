"""Toxicity and quality scorers: accuracy on held-out texts made up for the test, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gridstats.llm.quality import score_quality
from gridstats.llm.toxicity import toxicity


def invented_words(rng, count):
    return ["".join(rng.choice(["ba", "lo", "ti", "ré", "no"]) for _ in range(rng.randint(1, 4))) for _ in range(count)]


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(1200):
        words = invented_words(rng, rng.randint(20, 80))
        if i % 4 == 0:
            for insult in ("Blorp", "grumfest,"):
                words.insert(rng.randint(0, len(words)), insult)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(-1, None, 0), (-2, "", None), (-3, " \n", None)],
                                 "doc_id long, text string, target int")
    scored = toxicity(docs.withColumn("score", F.lit("x")), docs.where("doc_id % 5 <> 0")).collect()
    assert len(scored) == len(rows) + 3 and all(0 <= r.score <= 1 for r in scored)
    held = {r.doc_id: r.score >= 0.5 for r in scored if r.doc_id >= 0 and r.doc_id % 5 == 0}
    assert sum(held[i] == bool(t) for i, _, t in rows if i in held) >= 0.97 * len(held)


def test_quality_keeps_prose_and_rejects_junk(spark):
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        words = invented_words(rng, rng.randint(20, 90))
        kind = i % 12
        if kind == 0:
            words = [w + rng.choice(["###", "%%%"]) for w in words]
        elif kind == 1:
            words = [w.upper() + "!!" for w in words]
        elif kind == 2:
            words = [w for w in words[:6] for _ in range(12)]
        elif kind == 3:
            words = [x for w in words for x in (w, "|")]
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows + [(-1, None), (-2, ""), (-3, "two words")], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in score_quality(docs.withColumn("score", F.lit(1))).collect()}
    assert len(kept) == len(rows) + 3
    assert all(kept[i] for i in kept if i < 0 or i % 12 > 3)
    assert sum(kept[i] for i in range(1500) if i % 12 <= 3) <= 10


def test_quality_judges_short_texts(spark):
    rng = random.Random(3)
    spoil = [lambda words: [w + "###" for w in words], lambda words: [w.upper() + "!!" for w in words],
             lambda words: words[:1] * 5, lambda words: [x for w in words[:3] for x in (w, "|")]]
    rows = []
    for i in range(1800):  # made-up texts; the last 300 have two to seven words
        words = invented_words(rng, rng.randint(20, 90) if i < 1500 else rng.randint(2, 7))
        rows.append((i, " ".join(spoil[i % 12](words) if i % 12 < 4 else words)))
    rows += [(2000 + i, "Bati.") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = {r.doc_id: r.kept for r in score_quality(docs).collect()}
    assert all(kept[i] for i in kept if i >= 2000 or i % 12 > 3)
    assert sum(kept[i] for i in range(1500, 1800) if i % 12 <= 3) <= 5


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, target int")
    assert toxicity(docs, docs).collect() == []
    assert score_quality(docs).collect() == []
