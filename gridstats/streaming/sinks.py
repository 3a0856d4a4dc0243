"""Idempotent upsert of streaming updates into a partitioned Parquet table.

Used from ``foreachBatch``: the rows of a batch replace stored rows with the
same key. Only the partitions the batch touches are read, merged and
rewritten (dynamic partition overwrite), so a batch costs work proportional
to what changed. Replaying a batch after a restart rewrites the same rows,
so the table never double counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.sources.store import read_stored, write_partitioned


def upsert_partitions(updates: DataFrame, path: str, keys: Sequence[str], partition_col: str) -> None:
    spark = updates.sparkSession
    updates = updates.checkpoint(eager=True)
    touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
    if not touched:
        return
    merged = updates
    if (stored := read_stored(spark, path)) is not None:
        untouched = stored.where(F.col(partition_col).isin(touched)).join(updates.select(*keys), list(keys), "left_anti")
        merged = untouched.unionByName(updates)
    # Materialize before overwriting the partitions the merge read from.
    merged = merged.checkpoint(eager=True)
    write_partitioned(merged, path, (partition_col,), dynamic=True)
