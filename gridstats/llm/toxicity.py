"""Toxicity scores from hashed word n-grams and skip-grams.

A text is the set of its words, word pairs and pairs with one word between
them, lower-cased, plus the first four bytes of longer words, so that forms of
one stem share a weight. Learning uses at most about ``TRAINING_ROWS`` labelled
texts; scoring covers every text in full.

Contract for odd input: NULL and blank texts get the score of a text without
features; rows without a label are only scored; repeated ids are scored row by
row, and other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.bytetext import find_words, span_hashes, text_slices, word_hashes
from gridstats.llm.linear import FEATURES, bucket_of, sampled, sigmoid, train

TRAINING_ROWS = 20_000
STEM_BYTES = 4
LETTERS = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def _features(text) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word, pair, skip-pair and stem."""
    words = find_words(text, LETTERS)
    hashes = word_hashes(text, words, lower=True)
    row = np.repeat(np.arange(text.rows), np.diff(words.bounds))
    found, rows = [hashes], [row]
    for gap in (1, 2):
        pair = np.flatnonzero(row[gap:] == row[:-gap]) if len(row) > gap else np.zeros(0, np.int64)
        both = np.stack([hashes[pair], hashes[pair + gap]], axis=1).ravel()
        at = 2 * np.arange(len(pair))
        found.append(span_hashes(both, at, at + 2, seed=3 + gap))
        rows.append(row[pair])
    longer = words.ends - words.starts > STEM_BYTES
    stems = type(words)(words.starts[longer], words.starts[longer] + STEM_BYTES, words.bounds)
    found.append(word_hashes(text, stems, lower=True, seed=6))
    rows.append(row[longer])
    return bucket_of(np.concatenate(found)), np.concatenate(rows)


def _training_rows(batches):
    for batch in batches:
        for text in text_slices(batch["text"]):
            buckets, row = _features(text)
            pairs = np.unique(row.astype(np.int64) << 32 | buckets)
            lists = np.searchsorted(pairs >> 32, np.arange(text.rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["target"].slice(text.first, text.rows),
                pa.ListArray.from_arrays(lists, pa.array((pairs & 0xFFFFFFFF).astype(np.int32))),
                pa.ListArray.from_arrays(lists, pa.array(np.ones(len(pairs), np.float32))),
            ], names=["target", "buckets", "amounts"])


def learn_toxicity(labelled: DataFrame, rows: int) -> np.ndarray:
    """Weights learned from all of ``labelled (text, target)``, which holds about ``rows`` texts."""
    return train(labelled.select(F.col("target").cast("double").alias("target"), "text")
                 .mapInArrow(_training_rows, FEATURES), rows)


def score_toxicity(docs: DataFrame, weights: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score)`` with scores from 0 to 1; higher means more likely toxic."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches):
        for batch in batches:
            for text in text_slices(batch["text"]):
                buckets, row = _features(text)
                heavy = np.flatnonzero(model.value[buckets])
                pairs = np.unique(row[heavy].astype(np.int64) << 32 | buckets[heavy])
                total = np.bincount(pairs >> 32, model.value[pairs & 0xFFFFFFFF], text.rows) + model.value[0]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(text.first, text.rows), pa.array(sigmoid(total))], names=["doc_id", "score"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        score, "doc_id long, score double")


def toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Learn from ``labels (doc_id, target)`` and score all of ``docs (doc_id, text)``."""
    known = labels.where("target is not null").select("doc_id", "target").dropDuplicates(["doc_id"])
    chosen, rows = sampled(known, "doc_id", rows)
    return score_toxicity(docs, learn_toxicity(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), rows))
