"""Logistic regression on hashed features, trained with per-coordinate rates and L1 (FTRL-proximal).

Each training shard learns on its own rows and returns the few weights that L1
leaves; their mean is the model. It has at most ``BUCKETS`` weights whatever
the corpus, so it can be sent to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
SHARD_ROWS = 5_000
FEATURES = "target double, buckets array<int>, amounts array<float>"


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    """Buckets 1 and up; 0 is the intercept."""
    return np.maximum(hashes >> np.uint64(64 - BUCKET_BITS), 1).astype(np.int32)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _learn(batches, epochs: int, rate: float, l1: float, l2: float, start: float = 1.0):
    rows = []
    for batch in batches:
        for target, buckets, amounts in zip(*(batch[c] for c in ("target", "buckets", "amounts"))):
            rows.append((target.as_py(), np.r_[0, buckets.values.to_numpy()],
                         np.r_[np.float32(1), amounts.values.to_numpy()].astype(np.float64)))
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == 0, 0, l1), 0)
        return -shrunk / ((start + np.sqrt(n[at])) / rate + l2)

    rng = np.random.default_rng(17)
    for _ in range(epochs):
        for row in rng.permutation(len(rows)):
            target, at, amounts = rows[row]
            w = weights(at)
            slope = (sigmoid(w @ amounts) - target) * amounts
            after = n[at] + slope * slope
            z[at] += slope - (np.sqrt(after) - np.sqrt(n[at])) / rate * w
            n[at] = after
    w = weights(np.arange(BUCKETS))
    at = np.flatnonzero(w)
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, at].astype(np.int32)), pa.array(np.r_[1.0, w[at]])],
                                         names=["bucket", "weight"])


def train(features: DataFrame, rows: int, epochs: int = 5, rate: float = 1.5, l1: float = 4.0,
          l2: float = 0.0) -> np.ndarray:
    """Weights for about ``rows`` rows ``(target, buckets, amounts)``.

    Buckets are distinct and start at 1; targets may lie between 0 and 1.
    """
    learned = (features.repartition(-(-rows // SHARD_ROWS) or 1)
               .mapInArrow(lambda batches: _learn(batches, epochs, rate, l1, l2), "bucket int, weight double")
               .groupBy("bucket").agg(F.sum("weight").alias("weight")).toArrow())
    model = np.zeros(BUCKETS + 1)
    model[learned["bucket"].to_numpy()] = learned["weight"].to_numpy()
    return (model[:-1] / max(model[-1], 1)).astype(np.float32)


def sampled(keys: DataFrame, column: str, rows: int) -> tuple[DataFrame, int]:
    """About ``rows`` of the given rows, chosen by a hash of ``column``, or all if there are fewer; and how many."""
    known = keys.count()
    share = min(1.0, rows / max(known, 1))
    return keys.where(F.pmod(F.xxhash64(column, F.lit("sample")), F.lit(10**9)) < int(share * 10**9) + 1), min(rows, known)
