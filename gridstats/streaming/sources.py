"""Streaming sources over delivery folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstats.sources import schemas


def read_stream(
    spark: SparkSession,
    directory: str,
    name: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` arriving in ``directory``.

    By default only ``<name>.parquet`` is read, the layout of a delivery
    folder, whether it is one file or a folder of part files; pass
    ``file_glob="*.parquet"`` for a landing folder that receives one file per
    delivery. Files are picked up in arrival order.
    """
    reader = spark.readStream.schema(schemas.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(directory)
    # As a pattern the path may name a file; a plain path of a stream has to be a folder.
    return reader.parquet(f"{directory.rstrip('/')}/{name}.parque[t]")
