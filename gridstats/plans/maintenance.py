"""Table maintenance: seeding teams, renaming club codes, loading and refreshing the store.

The store is a folder of Parquet tables. ``game``, ``play``, ``agg_play`` and
``play_player`` are partitioned by ``(season_year, season_type, week)`` so that
weekly reports prune to one week and a refresh replaces whole weeks with
dynamic partition overwrite. Jobs that rewrite tables take a
:class:`~gridstats.sources.store.Store`: they write beside the present tables,
and whoever runs them commits, so several jobs can take effect as one. All jobs
are written to be rerun, by one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstats.operators.keys import WEEK_PART, by_week
from gridstats.plans import players as player_plans
from gridstats.plans import roster
from gridstats.plans import teams as team_plans
from gridstats.sources import schemas
from gridstats.sources.store import Store, read_stored, write_partitioned
from gridstats.sources.tables import PlayTables, table_path

# Club codes the league introduced when three clubs moved; the team table of a
# fresh database predates them.
DEFAULT_TEAM_CANDIDATES = (
    ("GLR", "Glenrow", "Sentinels"),
    ("ORC", "Orchard City", "Monarchs"),
    ("SLT", "Saltmere", "Tides"),
)

# Legacy club code -> current club code of the same three clubs.
DEFAULT_CODE_MAP = {"GRV": "GLR", "ORB": "ORC", "SVL": "SLT"}

WEEK = list(schemas.WEEK_PARTITION)


def with_weeks(rows: DataFrame, game: DataFrame) -> DataFrame:
    """``rows`` with the season, season type and week of their game; NULL where the game is unknown."""
    if set(WEEK) <= set(rows.columns):
        return rows
    return rows.join(game.select("gsis_id", *WEEK).dropDuplicates(["gsis_id"]), "gsis_id", "left")


# Teams ----------------------------------------------------------------------

def candidate_frame(spark: SparkSession, candidates: Iterable[tuple[str, str, str]]) -> DataFrame:
    rows = [(i, *c) for i, c in enumerate(candidates)]
    schema = "ordinal int, team_id string, city string, name string"
    return spark.createDataFrame(rows, schema)


def missing_teams(team: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates whose ``team_id`` is in no team row; the first listing of an id wins."""
    first = candidates.groupBy("team_id").agg(
        F.min_by(F.struct("city", "name"), "ordinal").alias("c")
    )
    return first.join(team.select("team_id"), "team_id", "left_anti").select(
        "team_id", F.col("c.city").alias("city"), F.col("c.name").alias("name")
    )


def seed_missing_teams(spark: SparkSession, team: DataFrame, candidates: DataFrame, store_team: str) -> DataFrame:
    """Append missing candidate teams to the stored team table and return it.

    The first run stores the given team table; later runs append only ids
    still missing, so existing rows are never updated and a rerun adds none.
    """
    stored = read_stored(spark, store_team)
    if stored is None:
        team.select("team_id", "city", "name").write.mode("overwrite").parquet(store_team)
        stored = spark.read.parquet(store_team)
    # Materialized before the append, so the write does not re-read the table it extends.
    additions = missing_teams(stored, candidates).checkpoint(eager=True)
    if not additions.isEmpty():
        additions.write.mode("append").parquet(store_team)
    return spark.read.parquet(store_team)


# Club code renames ------------------------------------------------------------

CODE_COLUMNS = (("game", "home_team"), ("game", "away_team"), ("play", "pos_team"), ("play_player", "team"))


def _mapping_expr(mapping: Mapping[str, str]):
    return F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])


def renamed_codes(df: DataFrame, columns: Iterable[str], mapping: Mapping[str, str]) -> DataFrame:
    """``df`` with each of ``columns`` mapped through ``mapping``; other values stay."""
    lookup = _mapping_expr(mapping)
    return df.withColumns({c: F.coalesce(lookup[F.col(c)], F.col(c)) for c in columns})


def code_rename_summary(tables: PlayTables, mapping: Mapping[str, str]) -> DataFrame:
    """Rows per (table, column, old code) that a rename would change; zero counts omitted."""
    lookup = _mapping_expr(mapping)
    old = list(mapping)
    parts = []
    for table_name, column in CODE_COLUMNS:
        df = getattr(tables, table_name)
        parts.append(
            df.where(F.col(column).isin(old))
            .groupBy(F.col(column).alias("old_code"))
            .agg(F.count(F.lit(1)).alias("rows_changed"))
            .select(
                F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                "old_code", lookup[F.col("old_code")].alias("new_code"), "rows_changed",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RENAMED = ("game", "play", "play_player")


def rename_team_codes(store: Store, tables: PlayTables, mapping: Mapping[str, str],
                      names: Iterable[str] = RENAMED) -> None:
    """Write ``game``, ``play`` and ``play_player``, or those in ``names``, with legacy codes replaced.

    Tables that the store lacks come from ``tables``, partitioned by week like
    every stored fact table. Stored ones lie by week and stay so without a
    shuffle. Renaming an already renamed store changes no further rows.
    """
    for name in names:
        stored = store.table(name)
        rows = with_weeks(getattr(tables, name), tables.game) if stored is None else stored
        columns = [column for table, column in CODE_COLUMNS if table == name]
        store.write(name, renamed_codes(rows, columns, mapping), WEEK, gathered=stored is not None)


# Load with quarantine --------------------------------------------------------


def check_schema(spark: SparkSession, source_dir: str, name: str) -> None:
    """Fail when a delivered file's columns or types differ from the declared schema."""
    found = spark.read.parquet(table_path(source_dir, name)).schema
    declared = schemas.SCHEMAS[name]
    got = [(f.name, f.dataType) for f in found.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise ValueError(f"{name}: delivered columns {got} do not match declared {want}")


def _null_key(name: str):
    cond = F.lit(False)
    for key in schemas.KEYS[name]:
        cond = cond | F.col(key).isNull()
    return cond


ACCEPTED = "accepted"


def _judged(rows: DataFrame, name: str, *problems: tuple[Column, str]) -> DataFrame:
    """``rows`` with the ``reason`` for which each is quarantined, or ``ACCEPTED``; only accepted rows keep a week."""
    reason = F.when(_null_key(name), "null_key")
    for problem, why in problems:
        reason = reason.when(problem, why)
    judged = rows.withColumn("reason", reason.otherwise(ACCEPTED))
    if name == "game":
        return judged
    return judged.withColumns({c: F.when(F.col("reason") == ACCEPTED, F.col(c)) for c in WEEK if c in rows.columns})


def store_delivery(store: Store, tables: PlayTables) -> tuple[dict[str, DataFrame], DataFrame]:
    """Store the accepted rows of each delivered table; return them and all quarantined rows.

    Quarantined: rows with a NULL key; plays whose game is missing;
    ``agg_play`` rows and ``play_player`` rows with no stored play; and every
    copy of an exactly repeated ``play_player`` row after the first. Stored
    play rows carry the season, season type and week of their game. Each table
    is joined once, to the keys of a table stored before it, and one write
    separates its accepted from its quarantined rows.
    """
    stored, quarantined = {}, []
    found = F.lit(True).alias("_found")

    def put(name: str, judged: DataFrame, gathered: bool = False) -> None:
        stored[name], held = store.write_split(name, judged, WEEK if name in PARTITIONED else (), by="reason", keep=ACCEPTED,
                                               gathered=gathered)
        quarantined.append(held.select(F.lit(name).alias("table_name"), "reason",
                                       F.to_json(F.struct(*getattr(tables, name).columns)).alias("row")))

    for name in ("game", "player", "team"):
        put(name, _judged(getattr(tables, name), name))

    plays = tables.play.join(stored["game"].select("gsis_id", *WEEK, found), "gsis_id", "left")
    put("play", _judged(plays, "play", (F.col("_found").isNull(), "no_game")).drop("_found"))

    weeks = stored["game"].select("gsis_id", *WEEK).dropDuplicates(["gsis_id"])

    def with_play(rows: DataFrame, keys: list[str]) -> DataFrame:
        """``rows`` by week, with ``_found`` where a stored play has their ``keys``; one shuffle for that and the write."""
        plays = stored["play"].select(*keys, found)
        both = rows.withColumn("_row", F.lit(True)).unionByName(plays, allowMissingColumns=True)
        same_play = Window.partitionBy(*WEEK, WEEK_PART, *keys)
        placed = by_week(both.join(weeks, "gsis_id", "left"))
        return placed.withColumn("_found", F.max("_found").over(same_play)).where("_row").drop("_row")

    no_play = (F.col("_found").isNull(), "no_play")
    counters = with_play(tables.agg_play, ["gsis_id", "drive_id", "play_id"])
    put("agg_play", _judged(counters, "agg_play", no_play).drop("_found", WEEK_PART), gathered=True)

    # One aggregate finds exact repeats; it runs where a week's rows have already been brought together.
    credits = with_play(tables.play_player, ["gsis_id", "play_id"])
    copies = credits.groupBy(*credits.columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    put("play_player", _judged(copies, "play_player", no_play, (F.col("_copy") > 1, "repeat")).drop(
        "_found", "_copies", "_copy", WEEK_PART), gathered=True)
    return stored, reduce(DataFrame.unionByName, quarantined)


LOAD_ORDER = ("game", "play", "agg_play", "play_player", "player", "team")
PARTITIONED = ("game", "play", "agg_play", "play_player")


def load_play_by_play(store: Store, source_dir: str) -> DataFrame:
    """Load a delivery into the store; return rows read, written and quarantined per table."""
    spark = store.spark
    for name in LOAD_ORDER:
        check_schema(spark, source_dir, name)
    tables = PlayTables(**{
        n: spark.read.schema(schemas.SCHEMAS[n]).parquet(table_path(source_dir, n)) for n in LOAD_ORDER
    })
    stored, quarantined = store_delivery(store, tables)
    held = store.write("quarantine", quarantined, ("table_name",))

    def rows_of(parts: Mapping[str, DataFrame], count: str) -> DataFrame:
        named = [part.select(F.lit(name).alias("table_name")) for name, part in parts.items()]
        return reduce(DataFrame.unionByName, named).groupBy("table_name").agg(F.count(F.lit(1)).alias(count))

    read = rows_of({name: getattr(tables, name) for name in LOAD_ORDER}, "rows_read")
    # A table read without rows has no group of its own.
    names = spark.createDataFrame([(name,) for name in LOAD_ORDER], "table_name string")
    counted = (names.join(read, "table_name", "left").join(rows_of(stored, "rows_written"), "table_name", "left")
               .join(held.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined")), "table_name", "left"))
    return counted.select("table_name", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                          for c in ("rows_read", "rows_written", "rows_quarantined")))


# Weekly refresh ----------------------------------------------------------------

def refresh_weeks(spark: SparkSession, delivery: PlayTables, store_dir: str) -> DataFrame:
    """Replace whole delivered weeks in the store; reject weeks that would lose games.

    A delivered week is rejected when the store holds a game of that week
    that the delivery lacks. Accepted weeks are written with dynamic
    partition overwrite, so only their partitions change and other weeks stay
    untouched. Facts are written before games, and a rerun of the same
    delivery rewrites the same partitions, so a stopped run can simply be
    started again. An accepted week without plays replaces the stored ones by
    one row without a game, which ``read_store`` leaves out.
    """
    store = Store(spark, store_dir)
    delivered_games = delivery.game.where(F.col("gsis_id").isNotNull())
    delivered_weeks = delivered_games.select(*WEEK).distinct()
    stored_game = store.table("game")
    if stored_game is not None:
        lost = stored_game.select("gsis_id", *WEEK).join(
            delivered_games.select("gsis_id"), "gsis_id", "left_anti"
        )
        rejected = lost.select(*WEEK).distinct().join(delivered_weeks, WEEK, "left_semi")
    else:
        rejected = delivered_weeks.limit(0)
    rejected = rejected.checkpoint(eager=True)
    accepted = delivered_weeks.join(rejected, WEEK, "left_anti")

    game_weeks = delivered_games.select("gsis_id", *WEEK)
    stamped = {
        "play": delivery.play.join(game_weeks, "gsis_id", "inner"),
        "agg_play": delivery.agg_play.join(game_weeks, "gsis_id", "inner"),
        "play_player": delivery.play_player.join(game_weeks, "gsis_id", "inner"),
        "game": delivered_games,
    }
    for name in ("play", "agg_play", "play_player", "game"):
        rows = stamped[name].join(accepted, WEEK, "left_semi")
        emptied = accepted.join(rows.select(*WEEK).distinct(), WEEK, "left_anti")
        rows = rows.unionByName(emptied, allowMissingColumns=True)
        write_partitioned(rows, store.path(name), WEEK, dynamic=True)

    def per_week(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*WEEK).agg(F.count(F.lit(1)).alias(alias))

    status = delivered_weeks.join(
        rejected.withColumn("status", F.lit("rejected")), WEEK, "left"
    ).withColumn("status", F.coalesce("status", F.lit("replaced")))
    report = (
        status.join(per_week(delivered_games, "games"), WEEK, "left")
        .join(per_week(stamped["play"], "plays"), WEEK, "left")
        .join(per_week(stamped["play_player"], "player_plays"), WEEK, "left")
    )
    return report.select(
        *WEEK, "status",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("games", "plays", "player_plays")],
    )


# Weekly tables -------------------------------------------------------------------

def materialize_weekly_tables(tables: PlayTables, store_dir: str) -> DataFrame:
    """Store player-week and team-week totals of every season, type and week.

    Player rows are keyed by (full_name, team, position, season_year,
    season_type, week); NULL positions form their own group. Returns, per
    week present in either table, the number of stored rows of each.
    """
    player_week = player_plans.player_rollup(
        tables, keys=("full_name", "team", "position", "year", "season_type", "week"),
        year=None, season_type=None, position=None, week=0,
    ).withColumnRenamed("year", "season_year")
    team_rows = team_plans.team_plays(tables, year=None, season_type=None, week=0)
    team_week = team_plans.rollup_team_plays(
        team_rows.withColumnRenamed("year", "season_year"), ("pos_team", "season_year", "season_type", "week")
    )
    write_partitioned(player_week, f"{store_dir}/player_week", WEEK)
    write_partitioned(team_week, f"{store_dir}/team_week", WEEK)
    spark = player_week.sparkSession
    stored_players = spark.read.parquet(f"{store_dir}/player_week").groupBy(*WEEK).agg(
        F.count(F.lit(1)).alias("player_rows"))
    stored_teams = spark.read.parquet(f"{store_dir}/team_week").groupBy(*WEEK).agg(
        F.count(F.lit(1)).alias("team_rows"))
    both = stored_players.join(stored_teams, WEEK, "full")
    return both.select(
        *[F.col(c).cast(t) for c, t in zip(WEEK, ("int", "string", "int"))],
        F.coalesce("player_rows", F.lit(0)).cast("bigint").alias("player_rows"),
        F.coalesce("team_rows", F.lit(0)).cast("bigint").alias("team_rows"),
    )


# Repeated deliveries ---------------------------------------------------------------

def dedupe_player_plays(play_player: DataFrame) -> DataFrame:
    """One row per distinct ``play_player`` row (all columns compared, NULL equal to NULL).

    Copies meet first, by their play or, where rows carry it, by their week:
    few rows have one, so a task that reads the table would only fill its
    memory with the rows it has seen.
    """
    if not set(WEEK) <= set(play_player.columns):
        return play_player.repartition("gsis_id", "play_id").dropDuplicates()
    return by_week(play_player).dropDuplicates().drop(WEEK_PART)


def store_deduped_player_plays(store: Store, play_player: DataFrame, game: DataFrame,
                               mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Remove repeats from the stored ``play_player``, or store the given one without them.

    With ``mapping``, legacy club codes are replaced first, in the same write.
    """
    stored = store.table("play_player")
    rows = with_weeks(play_player, game) if stored is None else stored
    if mapping:
        rows = renamed_codes(rows, ["team"], mapping)
    return store.write("play_player", dedupe_player_plays(rows), WEEK, gathered=True).select(*play_player.columns)


# The whole store at once --------------------------------------------------------------

def update_store(store: Store, source_dir: str, changes: PlayTables, mapping: Mapping[str, str]) -> DataFrame:
    """Load a delivery, unify club codes, drop repeats, merge live scores and roster moves; account for every week.

    Each step works on what the one before it wrote. Nothing shows until the
    store is committed, so a stopped update leaves the last version whole.
    """
    load_play_by_play(store, source_dir)
    # Player plays can only turn out equal once their codes are, so one write does both.
    rename_team_codes(store, PlayTables(), mapping, ("game", "play"))
    plays = store.table("play")
    player_plays = store_deduped_player_plays(store, store.table("play_player"), store.table("game"), mapping)
    games = roster.store_game_state(store, store.table("game"), changes.game_feed)
    roster.store_roster_changes(store, store.table("player"), changes.roster_change)

    def per_week(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*WEEK).agg(F.count(F.lit(1)).alias(name))

    score = F.coalesce("home_score", F.lit(0)) + F.coalesce("away_score", F.lit(0))
    weeks = games.groupBy(*WEEK).agg(
        F.count(F.lit(1)).alias("games"), F.count_if("finished").alias("finished_games"), F.sum(score).alias("points"))
    counted = weeks.join(per_week(plays, "plays"), WEEK, "left").join(per_week(player_plays, "player_plays"), WEEK, "left")
    return counted.select(*WEEK, "games", "finished_games", "points",
                          *(F.coalesce(c, F.lit(0)).alias(c) for c in ("plays", "player_plays")))
