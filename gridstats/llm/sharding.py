"""Balanced shards by k-d tree partitioning over document metadata.

All rows start in one node. Each node is split at the weighted median of the
metadata dimension along which its rows are spread widest, so both halves hold
the same number of bytes, until leaves reach the wanted size or number. Medians are found
by refining histograms that Spark aggregates: no node is ever sorted or
gathered, however many rows one value of a dimension has.

Contract for odd input: NULL in a dimension sorts before all values; rows with
equal values are split by a hash of their id; an empty table has no shards;
rows that share an id are placed one by one, and each appears once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE_BITS = 20
STEP_BITS = 13
KEY_BITS = 52


def _dimension(value: Column) -> Column:
    """A value from 0 to 1 as an integer of ``VALUE_BITS`` bits."""
    return F.least(F.coalesce((value * 2**VALUE_BITS).cast("long"), F.lit(0)), F.lit(2**VALUE_BITS - 1))


def kd_shards(rows: DataFrame, weight: Column, dimensions: list[Column], levels: int, row_id: str,
              carried: tuple[str, ...] = ()) -> DataFrame:
    """``(row_id, *carried, weight, shard)`` with ``2**levels`` shards of nearly equal weight.

    ``dimensions`` are numbers from 0 to 1. Half of a node's weight goes to
    either side, give or take one row. The cuts have one row for each node, at
    most ``2**levels``, and are sent to every task.
    """
    axes = [f"axis{k}" for k in range(len(dimensions))]
    tied = F.pmod(F.xxhash64(row_id), F.lit(2**(KEY_BITS - VALUE_BITS)))
    points = rows.select(F.lit(0).cast("long").alias("node"), row_id, *carried, weight.cast("long").alias("weight"), tied.alias("tied"),
                         *(_dimension(d).alias(a) for d, a in zip(dimensions, axes))).checkpoint()
    for _ in range(levels):
        spread = [(F.max(a) - F.min(a)).alias(a) for a in axes]
        widest = points.groupBy("node").agg(F.sum("weight").alias("total"), *spread)
        choice = F.array_position(F.array(*axes), F.greatest(*axes, F.lit(-1))).cast("int")
        cuts = widest.select("node", "total", choice.alias("axis"), F.lit(0).cast("long").alias("prefix"),
                             F.lit(0).cast("long").alias("below")).checkpoint()
        key = F.element_at(F.array(*axes), F.col("axis")) * 2**(KEY_BITS - VALUE_BITS) + F.col("tied")
        for left in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
            inside = (points.join(F.broadcast(cuts), "node").withColumn("bin", F.shiftright(key, left))
                      .where(F.shiftright("bin", STEP_BITS) == F.col("prefix"))
                      .groupBy("node", "total", "axis", "below", "bin").agg(F.sum("weight").alias("weight")))
            upto = F.sum("weight").over(Window.partitionBy("node").orderBy("bin")) + F.col("below")
            cuts = (inside.withColumn("upto", upto).where("2 * upto >= total").groupBy("node", "total", "axis")
                    .agg(F.min(F.struct("bin", (F.col("upto") - F.col("weight")).alias("below"))).alias("first"))
                    .select("node", "total", "axis", F.col("first.bin").alias("prefix"), "first.below").checkpoint())
        points = points.join(F.broadcast(cuts.select("node", "axis", "prefix")), "node").withColumn(
            "node", F.col("node") * 2 + (key > F.col("prefix")).cast("long")).drop("axis", "prefix")
    return points.select(row_id, *carried, "weight", F.col("node").cast("int").alias("shard"))


def with_slots(rows: DataFrame, shard: str, row_id: str, bin_rows: int = 20_000) -> DataFrame:
    """Number the rows of every shard from 0 without gaps, in bins small enough for one task."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bins = max(partitions, rows.count() // bin_rows)
    rows = rows.withColumn("bin", F.pmod(F.xxhash64(row_id, F.lit("slot")), F.lit(bins)))
    before = Window.partitionBy(shard).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    first = (rows.groupBy(shard, "bin").agg(F.count("*").alias("n"))
             .select(shard, "bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy(shard, "bin").orderBy(row_id)) - 1
    return (rows.withColumn("within", within).join(first, [shard, "bin"])
            .withColumn("slot", F.col("first") + F.col("within")).drop("bin", "first", "within"))


def shard_documents(docs: DataFrame, levels: int = 3, target_bytes: int | None = None) -> DataFrame:
    """``(doc_id, text_crc32, size, shard, slot)`` of ``docs (doc_id, text, lang, source)``.

    ``size`` is in bytes, and the checksum serves to verify written shards.

    Dimensions are the logarithm of the length, the language and the source,
    so that a shard holds similar documents. With ``target_bytes``, nodes are
    split until shards are no larger than that, give or take a document;
    without it there are ``2**levels`` shards.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    share = lambda name: F.crc32(F.col(name).cast("string")) / F.lit(2.0**32)
    measured = docs.select("doc_id", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                           size.cast("long").alias("size"), share("lang").alias("lang"),
                           share("source").alias("source"))
    if target_bytes is not None:
        total = measured.agg(F.sum("size")).first()[0] or 1
        levels = (-(-total // target_bytes) - 1).bit_length()
    placed = kd_shards(measured, F.col("size"), [F.log2("size") / 32, F.col("lang"), F.col("source")], levels, "doc_id",
                       ("text_crc32",))
    return with_slots(placed.withColumnRenamed("weight", "size").checkpoint(), "shard", "doc_id")
