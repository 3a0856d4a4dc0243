"""The weekly report: three running-back boards and the team offense ranking.

All three player boards rank the same running-back weekly rollup, so it is
computed once and fanned out into one row per board before a per-board
``row_number`` (trimmed per task before the shuffle). The result is one long
table keyed by (section, rank, measure); the HTML rendering pivots each
section back into a table and builds one document per section from rows that
the top-k has already bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstats.functions import html
from gridstats.operators.topk import order_desc
from gridstats.plans import catalog
from gridstats.plans.maintenance import refresh_weeks
from gridstats.plans.players import WEEK_KEYS, player_rollup, player_week_totals
from gridstats.plans.teams import (
    REPORT_COLUMNS, TEAM_REPORT_LIMIT, TEAM_WEEK_KEYS, rollup_team_plays, team_offense_ranking, team_plays,
)
from gridstats.sources.store import small_tasks, write_partitioned
from gridstats.sources.tables import PlayTables, read_store

# Report sections in display order: (section, ranked stat) for the player boards.
PLAYER_SECTIONS = (
    ("rb_total_yds", "total_yds"),
    ("rb_receiving_rec", "receiving_rec"),
    ("rb_receiving_tar", "receiving_tar"),
)
TEAM_SECTION = "team_offense"
SECTION_ORDER = ("rb_total_yds", "rb_receiving_rec", "team_offense", "rb_receiving_tar")
REPORT_POSITION = "RB"

REPORT_COLUMNS_OUT = ("section", "rank", "measure", "name", "team", "year", "week", "value")


def _measure_pairs(names) -> Column:
    return F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in names
    ])


def player_sections(weekly: DataFrame, limit: int = catalog.BOARD_SIZE, per: tuple[str, ...] = ()) -> DataFrame:
    """The three player boards of one report, or of one report for each value of the ``per`` columns."""
    boards = [
        F.struct(F.lit(section).alias("section"), F.col(stat).cast("double").alias("sort_value"))
        for section, stat in PLAYER_SECTIONS
    ]
    fanned = weekly.withColumn("board", F.explode(F.array(*boards))).select("*", "board.*").drop("board")
    window = Window.partitionBy(*per, "section").orderBy(*order_desc("sort_value", WEEK_KEYS))
    ranked = fanned.withColumn("rank", F.row_number().over(window).cast("int")).where(F.col("rank") <= limit)
    measures = None
    for section, stat in PLAYER_SECTIONS:
        pairs = _measure_pairs(catalog.board_columns(stat, REPORT_POSITION))
        measures = (F.when(F.col("section") == section, pairs) if measures is None
                    else measures.when(F.col("section") == section, pairs))
    keys = [c for c in per if c not in ("year", "week")]
    long = ranked.select(
        *keys, "section", "rank", F.col("full_name").alias("name"), "team", "year", "week",
        F.explode(measures).alias("m"),
    )
    return long.select(*keys, "section", "rank", "m.measure", "name", "team", "year", "week", "m.value")


def team_section(ranking: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    long = ranking.select(
        *keys, F.lit(TEAM_SECTION).alias("section"), "rank", F.lit(None).cast("string").alias("name"),
        F.col("pos_team").alias("team"), "year", "week",
        F.explode(_measure_pairs(REPORT_COLUMNS)).alias("m"),
    )
    return long.select(*keys, "section", "rank", "m.measure", "name", "team", "year", "week", "m.value")


def weekly_report(tables: PlayTables, *, year: int, week: int, season_type: str = "Regular") -> DataFrame:
    """The weekly report as one long table keyed by (section, rank, measure)."""
    weekly = player_week_totals(tables, year=year, position=REPORT_POSITION, week=week,
                                season_type=season_type)
    ranking = team_offense_ranking(tables, year=year, week=week, season_type=season_type)
    return player_sections(weekly).unionByName(team_section(ranking)).select(*REPORT_COLUMNS_OUT)


def weekly_reports(tables: PlayTables) -> DataFrame:
    """The weekly reports of every week above 0 of every season, from one pass over the tables."""
    week = ("year", "season_type", "week")
    players = player_rollup(tables, keys=("full_name", "team", *week), year=None, season_type=None,
                            position=REPORT_POSITION).where("week > 0")
    offenses = rollup_team_plays(team_plays(tables, year=None, season_type=None), ("pos_team", *week)).where("week > 0")
    order = Window.partitionBy(*week).orderBy(*order_desc("total_offense_yds", TEAM_WEEK_KEYS))
    ranking = offenses.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= TEAM_REPORT_LIMIT)
    rows = player_sections(players, per=week).unionByName(team_section(ranking, ("season_type",)))
    return rows.select(F.col("year").alias("season_year"), "season_type", "week", "section", "rank", "measure", "name",
                       "team", "value")


# Report measures shown as ratios (two decimals); every other measure is a count.
RATIO_MEASURES = (
    "yards_per_carry", "yards_per_tar", "avg_depth_of_tar", "yards_per_rec", "avg_depth_of_rec",
    "rush_pct", "pass_pct",
)


def section_layout() -> list[tuple[str, tuple[str, ...], tuple[str, ...]]]:
    """(section, key columns, measure columns) of every section, as its board shows them."""
    layout = [
        (section, ("full_name", "team", "year", "week"), catalog.board_columns(stat, REPORT_POSITION))
        for section, stat in PLAYER_SECTIONS
    ]
    layout.append((TEAM_SECTION, ("pos_team", "year", "week"), tuple(REPORT_COLUMNS)))
    return sorted(layout, key=lambda entry: SECTION_ORDER.index(entry[0]))


def _literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])


def _cell(text: Column) -> Column:
    return F.concat(F.lit("<td>"), F.coalesce(html.escape(text), F.lit("")), F.lit("</td>"))


def report_html(report: DataFrame) -> DataFrame:
    """One HTML document per report section: section, entries, html.

    Each document holds one table: a header naming the board's columns in
    board order (keys, rank, ranked stat, companions), then one row per
    entry in rank order. Ratios show two decimals rounded half away from
    zero, counts show as integers, NULL cells are empty.
    """
    layout = section_layout()
    position = _literal_map((f"{section}/{m}", i) for section, _, measures in layout for i, m in enumerate(measures))
    headers = _literal_map(
        (section, html.header_html((*keys, "rank", *measures))) for section, keys, measures in layout
    )
    cells = report.withColumn("pos", position[F.concat_ws("/", "section", "measure")])
    per_row = cells.groupBy("section", "rank", "name", "team", "year", "week").agg(
        F.array_sort(F.collect_list(F.struct("pos", "measure", "value"))).alias("ms")
    )
    value_cells = F.transform("ms", lambda m: _cell(
        F.when(m["measure"].isin(*RATIO_MEASURES), F.format_string("%.2f", F.round(m["value"], 2)))
        .otherwise(m["value"].cast("bigint").cast("string"))
    ))
    key_cells = F.when(
        F.col("section") == TEAM_SECTION,
        F.concat(*[_cell(F.col(c).cast("string")) for c in ("team", "year", "week")]),
    ).otherwise(F.concat(*[_cell(F.col(c).cast("string")) for c in ("name", "team", "year", "week")]))
    rows = per_row.select(
        "section", "rank",
        F.concat(F.lit("<tr>"), key_cells, _cell(F.col("rank").cast("string")), F.array_join(value_cells, ""),
                 F.lit("</tr>")).alias("tr"),
    )
    docs = rows.groupBy("section").agg(
        F.count(F.lit(1)).cast("int").alias("entries"),
        F.array_sort(F.collect_list(F.struct("rank", "tr"))).alias("trs"),
    )
    body = F.array_join(F.transform("trs", lambda r: r["tr"]), "")
    return docs.select(
        "section", "entries", html.document(F.col("section"), headers[F.col("section")], body).alias("html")
    )


REPORT_PARTITIONS = ("report_year", "report_season_type", "report_week")


def _week_stamp(year: int, week: int, season_type: str) -> dict[str, Column]:
    return {"report_year": F.lit(int(year)), "report_season_type": F.lit(season_type),
            "report_week": F.lit(int(week))}


def _stored_week(spark: SparkSession, path: str, year: int, week: int, season_type: str) -> DataFrame:
    return spark.read.parquet(path).where(
        (F.col("report_year") == int(year)) & (F.col("report_season_type") == season_type)
        & (F.col("report_week") == int(week)) & F.col("section").isNotNull()
    ).drop(*REPORT_PARTITIONS)


def _replace_week(rows: DataFrame, path: str, year: int, week: int, season_type: str) -> None:
    """Store one week's rows; a week without any gets a row of NULLs, which replaces an earlier report."""
    rows = rows.checkpoint()
    if rows.isEmpty():
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema]
        rows = rows.sparkSession.range(1).select(*nothing)
    write_partitioned(rows.withColumns(_week_stamp(year, week, season_type)), path, REPORT_PARTITIONS, dynamic=True)


def store_report(report: DataFrame, store_dir: str, *, year: int, week: int, season_type: str) -> DataFrame:
    """Write the week's report below ``store_dir``, replacing an earlier run of that week; return it as stored."""
    path = f"{store_dir}/weekly_report"
    _replace_week(report, path, year, week, season_type)
    return _stored_week(report.sparkSession, path, year, week, season_type).select(*REPORT_COLUMNS_OUT)


def store_report_html(docs: DataFrame, store_dir: str, *, year: int, week: int, season_type: str) -> DataFrame:
    """Write one HTML document per section below ``store_dir``, replacing an earlier run of that week."""
    path = f"{store_dir}/weekly_report_html"
    _replace_week(docs, path, year, week, season_type)
    return _stored_week(docs.sparkSession, path, year, week, season_type).select("section", "entries", "html")


def nightly_report_job(
    spark: SparkSession,
    delivery: PlayTables,
    store_dir: str,
    *,
    year: int,
    week: int,
    season_type: str = "Regular",
) -> DataFrame:
    """Refresh delivered weeks, then build and store the week's report and HTML.

    The report and its documents are written with dynamic partition
    overwrite keyed by season and week, so a run stopped anywhere and started
    again replaces what an earlier attempt wrote and never duplicates rows.
    """
    refresh_weeks(spark, delivery, store_dir).collect()
    stored = read_store(spark, store_dir, ("game", "play", "agg_play", "play_player"))
    tables = stored.with_tables(player=delivery.player, team=delivery.team)
    with small_tasks(spark):
        report = weekly_report(tables, year=year, week=week, season_type=season_type).checkpoint(eager=True)
    stored = store_report(report, store_dir, year=year, week=week, season_type=season_type)
    store_report_html(report_html(report), store_dir, year=year, week=week, season_type=season_type)
    return stored
