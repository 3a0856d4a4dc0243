"""A folder of tables that change together.

New contents of a table always go to a new folder. ``versions`` lists, for each
version of the store, where every table lies; one small file added there
switches all tables at once. A job that stops between two writes leaves the
last version as it was, and nothing that is being read is ever overwritten.

Folders that no version lists any more can be deleted when no job reads them.
One job at a time may write to a store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "version long, tables map<string, string>"

TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
READ_SIZE = "spark.sql.files.maxPartitionBytes"
# Shuffled play rows are compressed; a task that sorts or groups them needs ten times their size and more.
MOST_TASK_BYTES = 16 << 20


def _bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


@contextmanager
def small_tasks(spark: SparkSession, setting: str = TASK_SIZE) -> Iterator[None]:
    """While active, a task gets at most ``MOST_TASK_BYTES`` of shuffled rows, however large a table.

    With ``READ_SIZE`` as ``setting`` the same holds for the files that a task reads.
    """
    before = spark.conf.get(setting, None)
    if before is not None and _bytes(before) <= MOST_TASK_BYTES:
        yield
        return
    spark.conf.set(setting, str(MOST_TASK_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


FILTERED_SIZE = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
LEAST_FILTERED = "1m"


@contextmanager
def early_filters(spark: SparkSession) -> Iterator[None]:
    """While active, rows that a later join with a few chosen rows would drop are mostly left out as a table is read.

    Spark does so with a Bloom filter of fixed size, but unasked only for tables of 10 GB and more.
    """
    before = spark.conf.get(FILTERED_SIZE)
    spark.conf.set(FILTERED_SIZE, LEAST_FILTERED)
    try:
        yield
    finally:
        spark.conf.set(FILTERED_SIZE, before)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was ever stored there; a damaged table is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_partitioned(
    df: DataFrame, path: str, partition_cols: Sequence[str], *, dynamic: bool = False, gathered: bool = False
) -> None:
    """Overwrite ``path`` with ``df`` partitioned by ``partition_cols``.

    Rows are first rebalanced on the partition columns, so each partition is
    written by a few tasks rather than by every task that holds some of its
    rows: adaptive execution splits large partitions and merges small ones to
    the size of :func:`small_tasks`, which keeps the file count near data size /
    file size instead of tasks x partitions. ``dynamic`` replaces only the
    partitions present in ``df`` and keeps the others; otherwise the whole
    table is replaced, whatever the session's default mode. ``gathered`` says
    that few tasks hold rows of any one partition already, as when they come
    from a table stored that way; they are then written without a shuffle.
    """
    cols = list(partition_cols)
    with small_tasks(df.sparkSession), small_tasks(df.sparkSession, READ_SIZE) if gathered else nullcontext():
        ((df if gathered else df.hint("rebalance", *cols)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
         .partitionBy(*cols).parquet(path))


class Store:
    """The last version of the tables in ``folder``, and changes that :meth:`commit` makes the next one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.version, self.paths = 0, {}
        try:
            last = spark.read.schema(VERSIONS).json(f"{self.folder}/versions").orderBy(F.desc("version")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        if last is not None:
            self.version, self.paths = last["version"], dict(last["tables"])
        self._changed = False

    def path(self, name: str) -> str:
        """Where table ``name`` lies; a table that was never switched has a folder of its name."""
        return f"{self.folder}/{self.paths.get(name, name)}"

    def table(self, name: str) -> DataFrame | None:
        """The table as this object last wrote it, else as stored; None if there is none."""
        return read_stored(self.spark, self.path(name))

    def write(self, name: str, rows: DataFrame, partition_cols: Sequence[str] = (), *,
              gathered: bool = False) -> DataFrame:
        """Write the next contents of a table beside the present ones, and return them (see :func:`write_partitioned`)."""
        place = f"data/{name}-{uuid.uuid4().hex}"
        path = f"{self.folder}/{place}"
        if partition_cols:
            write_partitioned(rows, path, partition_cols, gathered=gathered)
        else:
            rows.write.parquet(path)
        self.paths[name] = place
        self._changed = True
        return self.spark.read.schema(_with_last(rows, partition_cols)).parquet(path)

    def write_split(self, name: str, rows: DataFrame, partition_cols: Sequence[str] = (), *, by: str,
                    keep: str, gathered: bool = False) -> tuple[DataFrame, DataFrame]:
        """Write the next contents of a table, and the rows left out of it, in one pass over ``rows``.

        Rows with ``keep`` in column ``by`` are the table. Returns it and the other rows, as written.
        """
        place, cols = f"data/{name}-{uuid.uuid4().hex}", (by, *partition_cols)
        path = f"{self.folder}/{place}"
        write_partitioned(rows, path, cols, gathered=gathered)
        others = self.spark.read.schema(_with_last(rows, cols)).parquet(path).where(F.col(by) != keep)
        kept = f"{place}/{by}={keep}"
        if read_stored(self.spark, f"{self.folder}/{kept}") is None:
            return self.write(name, rows.where(F.col(by) == keep).drop(by), partition_cols), others
        self.paths[name] = kept
        self._changed = True
        return self.spark.read.schema(_with_last(rows.drop(by), partition_cols)).parquet(self.path(name)), others

    def commit(self) -> None:
        """Make all tables written since the last commit the current ones, in one step."""
        if self._changed:
            row = self.spark.createDataFrame([(self.version + 1, self.paths)], VERSIONS)
            row.coalesce(1).write.mode("append").json(f"{self.folder}/versions")
            self.version, self._changed = self.version + 1, False


def _with_last(rows: DataFrame, partition_cols: Sequence[str]):
    """The schema in which a written table is read back: partition columns come last."""
    return rows.select(*(c for c in rows.columns if c not in partition_cols), *partition_cols).schema
