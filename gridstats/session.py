"""Session defaults and the shared working folder of batch and streaming jobs."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, *, shuffle_partitions: int | None = None,
                  app_name: str = "gridstats") -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI.

    On a cluster leave ``master`` unset and let the launcher decide; size
    ``shuffle_partitions`` so that one partition of the largest shuffle fits
    in executor memory (adaptive execution coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors can reach.

    Jobs store tables, stream checkpoints and lineage cuts below it. It is
    read from the session (``spark.checkpoint.dir``). Only a local-mode
    session without one gets a fresh temporary folder; on a cluster a
    machine-local folder would be lost with its executor, so an unset
    setting is an error there.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on a shared file system")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridstats-"))
        current = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def job_dir(spark: SparkSession, job: str, source_dir: str, store_dir: str | None = None) -> str:
    """``store_dir``, or a stable folder for one job over one input folder, below :func:`shared_dir`.

    Stable so that a rerun after a stop finds the same store and replaces,
    rather than duplicates, what the first run wrote.
    """
    shared = shared_dir(spark)
    if store_dir:
        return store_dir
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared}/gridstats/{job}/{tag}"
