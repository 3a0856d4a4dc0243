"""From raw documents to packed training sequences, in five restartable stages.

Each stage reads what the one before it kept, does its whole work on that, and
its result is written as Parquet before the next one starts. A stage is a
function ``(spark, docs, source_dir)``; all but the last return documents.
Given a work folder, a stopped run goes on after its last finished stage.

    python corpus_pipeline.py /data/corpus /data/work
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.llm.benchmarks import benchmark_passages
from gridstats.llm.minmax import near_duplicates
from gridstats.llm.packing import pack_documents
from gridstats.llm.personal import mask_personal_data
from gridstats.llm.quality import score_quality
from gridstats.session import build_session, shared_dir
from gridstats.sources.store import Store


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality scorer rejects."""
    return docs.join(score_quality(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, and one row for each id."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = benchmark_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return docs.join(found.where("size(hit_words) = 0").select("doc_id"), "doc_id", "left_semi")


def mask_personal(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences: each row is a document's text, or a piece of it, at its offset in a sequence."""
    return pack_documents(docs).join(docs.select("doc_id", "text"), "doc_id").withColumn(
        "text", F.substring(F.coalesce("text", F.lit("")), F.col("start").cast("int") + 1, F.col("length").cast("int")))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences.

    Stages that ``work_dir`` holds from an earlier run are not repeated, so use
    one folder for each state of the corpus. Without it, results go to a new
    folder below the session's checkpoint folder.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    store = Store(spark, work_dir or f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        table = name.replace(" ", "_")
        if table not in store.paths:
            store.write(table, stage(spark, docs, source_dir))
            store.commit()
        docs = store.table(table)
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), *sys.argv[1:3]).groupBy("capacity").agg(
        F.count_distinct("sequence").alias("sequences"), F.sum("length").alias("characters")).show()
