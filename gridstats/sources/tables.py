"""Readers that turn a folder of Parquet files (or a JDBC database) into tables.

A folder of raw deliveries holds one ``<name>.parquet`` per table. A store
(:mod:`gridstats.sources.store`) keeps fact tables partitioned by season year,
season type and week; tables read from it have those columns, and the rollups
use them to prune files before any join. :func:`read_tables` takes either.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from gridstats.sources import schemas
from gridstats.sources.store import Store, read_stored

PLAY_TABLES = ("game", "play", "agg_play", "play_player", "player", "team")


@dataclass(frozen=True)
class PlayTables:
    """The play-by-play tables a rollup reads; any may be absent when unused."""

    game: DataFrame | None = None
    play: DataFrame | None = None
    agg_play: DataFrame | None = None
    play_player: DataFrame | None = None
    player: DataFrame | None = None
    team: DataFrame | None = None
    game_feed: DataFrame | None = None
    roster_change: DataFrame | None = None
    participation: DataFrame | None = None
    carry_contact: DataFrame | None = None

    def require(self, *names: str) -> tuple[DataFrame, ...]:
        missing = [n for n in names if getattr(self, n) is None]
        if missing:
            raise ValueError(f"tables not loaded: {', '.join(missing)}")
        return tuple(getattr(self, n) for n in names)

    def with_tables(self, **tables: DataFrame) -> "PlayTables":
        return replace(self, **tables)

    def names(self) -> list[str]:
        return [f.name for f in fields(self) if getattr(self, f.name) is not None]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema; None if there is no such file.

    A file that lacks a declared column is an error: read by that schema, the column would be NULL throughout.
    """
    path = table_path(source_dir, name)
    found = read_stored(spark, path)
    if found is None:
        return None
    if missing := [c for c in schemas.SCHEMAS[name].names if c not in found.columns]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(path)


def read_tables(
    spark: SparkSession, source_dir: str, names: tuple[str, ...] = PLAY_TABLES
) -> PlayTables:
    """Lazily open the named tables of a raw delivery folder, or of a store where it has no such file."""
    delivered = {name: read_table(spark, source_dir, name) for name in names}
    stored = tuple(name for name, table in delivered.items() if table is None)
    return PlayTables(**delivered).with_tables(**_stored_tables(Store(spark, source_dir), stored) if stored else {})


def _stored_tables(store: Store, names: tuple[str, ...]) -> dict[str, DataFrame]:
    loaded = {name: store.table(name) for name in names}
    if missing := [name for name, table in loaded.items() if table is None]:
        raise FileNotFoundError(f"{store.folder} holds no table {', '.join(missing)}")
    # Rows without a game only mark a week that was delivered without plays.
    return {name: table.where("gsis_id IS NOT NULL") if "gsis_id" in table.columns else table
            for name, table in loaded.items()}


def store_tables(store: Store, names: tuple[str, ...] = PLAY_TABLES) -> PlayTables:
    """Tables of an open store, with what it has written since its last commit."""
    return PlayTables(**_stored_tables(store, names))


def read_store(
    spark: SparkSession, store_dir: str, names: tuple[str, ...] = PLAY_TABLES
) -> PlayTables:
    """Open tables of a partitioned store written by ``load_play_by_play``."""
    return store_tables(Store(spark, store_dir), names)


def read_jdbc(
    spark: SparkSession,
    url: str,
    names: tuple[str, ...] = PLAY_TABLES,
    *,
    properties: dict[str, str] | None = None,
    partition_column: dict[str, tuple[str, int, int, int]] | None = None,
) -> PlayTables:
    """Open tables over JDBC.

    ``partition_column`` maps a table to ``(column, lower, upper, partitions)``
    so that large tables are read by parallel range queries instead of one
    connection. Filters and projections of the rollups are pushed into the
    generated SQL by Spark.
    """
    props = dict(properties or {})
    loaded = {}
    for name in names:
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
        for key, value in props.items():
            reader = reader.option(key, value)
        if partition_column and name in partition_column:
            column, lower, upper, parts = partition_column[name]
            reader = (
                reader.option("partitionColumn", column)
                .option("lowerBound", str(lower))
                .option("upperBound", str(upper))
                .option("numPartitions", str(parts))
            )
        loaded[name] = reader.load()
    return PlayTables(**loaded)
