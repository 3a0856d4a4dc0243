"""The corpus pipeline over a small table: every stage's decision takes effect, clean documents stay."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridstats.llm.benchmarks import benchmark_passages


def test_stages_take_effect(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf_mid).cache()
    texts = {r.doc_id: "".join(p.text for p in sorted(r.pieces)) for r in packed.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "text")).alias("pieces")).collect()}
    assert 0 < len(texts) < docs.count()
    assert len({re.sub(r"\s+", " ", t).lower() for t in texts.values() if t.strip()}) == sum(bool(t.strip()) for t in texts.values())
    assert not any(re.search(r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z]", t) for t in texts.values())
    left = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = benchmark_passages(left, spark.read.parquet(f"{sf_mid}/benchmark.parquet"))
    assert found.where("size(hit_words) > 0").count() == 0
    junk = spark.read.parquet(f"{sf_mid}/labels.parquet").where("quality = 0")
    assert junk.where(F.col("doc_id").isin(list(texts))).count() <= 0.1 * junk.count()


def test_empty_and_missing_texts(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("text is null or length(text) < 40")
    for _, stage in corpus_pipeline.STAGES:
        for rows in (docs.limit(0), docs):
            result = stage(spark, rows, odd_dir)
            assert result.count() <= rows.count()


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, sf_small, monkeypatch):
    calls = []

    def first(spark, docs, source_dir):
        calls.append("first")
        return docs.where("doc_id % 2 = 0")

    def second(spark, docs, source_dir):
        calls.append("second")
        if calls.count("second") == 1:
            raise RuntimeError("stopped")
        return docs.select("doc_id")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first one", first), ("second", second)])
    folder = tempfile.mkdtemp(prefix="corpus-")
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, sf_small, folder)
    kept = corpus_pipeline.run(spark, sf_small, folder)
    assert calls == ["first", "second", "second"]
    want = spark.read.parquet(f"{sf_small}/documents.parquet").where("doc_id % 2 = 0").count()
    assert kept.columns == ["doc_id"] and kept.count() == want
