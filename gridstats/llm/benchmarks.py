"""Find benchmark passages in documents with joins only.

Benchmark items are cut into windows of ``width`` consecutive words; a shorter
item is one window. A window can only stand where its rarest word stands, so
the documents' words are joined with one word per window, the one the corpus
holds least often. Where it matches, the window must fit into the document at
that position, and then its words are compared in full.

Words are runs of letters, digits and characters outside ASCII; A to Z are
lower-cased, nothing else is.

Contract for odd input: texts that are NULL or have no words contain nothing
and match nothing; items with equal text all count; items without an id are
found but not named; every row is judged by its own text, also where ids
repeat; other columns are ignored.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstats.session import shared_dir

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, NOT_A_WORD), "")


def _windows(benchmark: DataFrame, item_id: str, text: str, width: int) -> DataFrame:
    """Distinct windows, each with the ids of all items that hold it."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), _words(text).alias("words")).where("size(words) > 0")
    starts = items.withColumn("start", F.explode(F.expr(f"sequence(1, greatest(size(words) - {width} + 1, 1))")))
    return (starts.groupBy(F.expr(f"slice(words, start, {width})").alias("window"))
            .agg(F.collect_set("item").alias("items")))


def _stored(table: DataFrame) -> DataFrame:
    """``table`` written to the shared folder, so that Spark knows its size when it plans the joins with it."""
    path = f"{shared_dir(table.sparkSession)}/benchmark-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, doc_id: str = "doc_id",
                       text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(doc_id, n_words, hit_words, items)``: positions of words inside benchmark windows, and the items found."""
    windows = _stored(_windows(benchmark, item_id, item_text, width))
    texts = docs.select(F.col(doc_id).alias("doc_id"), _words(text).alias("words"))

    known = windows.select(F.explode("window").alias("word")).distinct()
    # Counted before the join, so that a frequent word is one row for each task and not one for each occurrence.
    frequency = texts.select(F.explode("words").alias("word")).groupBy("word").count().join(known, "word")
    anchors = _stored(
        windows.select("window", "items", F.posexplode("window").alias("shift", "word"))
        .join(frequency, "word", "left")
        .groupBy("window").agg(F.min_by(F.struct("word", "shift", "items"),
                                        F.struct(F.coalesce("count", F.lit(0)), "word", "shift")).alias("anchor"))
        .select("window", "anchor.*"))

    # Only a word and its place meet the anchors; a document's text meets its own candidates once, afterwards.
    placed = texts.select("doc_id", F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))
    candidates = _stored(
        placed.join(anchors, "word").where("place >= shift and place - shift + size(window) <= n")
        .groupBy("doc_id").agg(F.collect_set(F.struct((F.col("place") - F.col("shift")).alias("first"), "window", "items"))
                               .alias("candidates")))
    hits = "filter(candidates, c -> slice(words, c.first + 1, size(c.window)) = c.window)"
    return texts.join(candidates, "doc_id", "left").select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.coalesce(F.expr(hits), F.array()).alias("hits")).select(
        "doc_id", "n_words",
        F.expr("array_distinct(flatten(transform(hits, h -> sequence(h.first, h.first + size(h.window) - 1))))").alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("items"))
