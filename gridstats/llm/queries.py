"""Runnable training-data jobs: each reads its whole input table and returns the full result.

The operators return texts, spans and groups; the functions here reduce those
to digests, so that results of large runs can be compared and audited.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.llm.alignment import align_tokens, link_support
from gridstats.llm.benchmarks import benchmark_passages
from gridstats.llm.keyexchange import group_and_part_count
from gridstats.llm.lines import drop_repeated_lines
from gridstats.llm.minmax import near_duplicates
from gridstats.llm.packing import pack_documents
from gridstats.llm.passages import remove_repeated_passages
from gridstats.llm.personal import KINDS, personal_spans
from gridstats.llm.quality import score_quality
from gridstats.llm.sharding import shard_documents
from gridstats.llm.suffixes import remove_repeated_bytes
from gridstats.llm.toxicity import toxicity
from gridstats.llm.vectors import near_duplicate_vectors
from gridstats.llm.whitening import whiten


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of the folder; also lets Python workers on this machine import this package if it isn't installed."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document stand in passages of an earlier one, and a digest of what stays."""
    cut = remove_repeated_passages(_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose shingle sets share at least 85 percent, with the one to keep of each."""
    return near_duplicates(_table(spark, source_dir, "documents"), percent=85)


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings of cosine 0.95 or more, with each one's number of links and the one to keep."""
    return near_duplicate_vectors(_table(spark, source_dir, "embeddings"), threshold=0.95)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the documents is held out from learning."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels = _table(spark, source_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("target"))
    return toxicity(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The joint vote of quality heuristics on every document, the trained scorer's score, and whether it is kept."""
    return score_quality(_table(spark, source_dir, "documents"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with a checksum of each text to verify what was written."""
    return shard_documents(_table(spark, source_dir, "documents"), levels=3).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training sequence and offset of every document, or of its pieces where it is too long for one."""
    return pack_documents(_table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and a digest of which."""
    found = benchmark_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data found in each document: counts and a digest of strict spans, and the list of all spans."""
    docs = _table(spark, source_dir, "documents")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    place = F.struct("start", rank.alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    joined = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: s["span"]), ",")
    text = ["doc_id", "text_hash"]
    found = personal_spans(docs).groupBy(*text).agg(
        *(F.count(F.when((F.col("kind") == kind) & F.col("strict"), 1)).alias(f"n_{kind}") for kind in KINDS),
        joined(F.collect_list(F.when(F.col("strict"), place))).alias("base"), joined(F.collect_list(place)).alias("spans"))
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(found, text, "left").select(
        "doc_id", *(F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many bytes of each document an earlier one already holds, and a digest of what stays."""
    cut = remove_repeated_bytes(_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding's whitened components, with the variance they explain and how far from white they are."""
    white, explained, identity_error = whiten(_table(spark, source_dir, "embeddings"))
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return white.select("vec_id", "n", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(identity_error).alias("identity_error"))


def aligned_tokenizers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, with a digest of the groups."""
    docs = _table(spark, source_dir, "documents")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(docs).withColumn("groups_sha256", digest).drop("groups")
    return link_support(aligned, *group_and_part_count(docs, "text")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document loses because others repeat them, and a digest of what stays."""
    cut = drop_repeated_lines(_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
