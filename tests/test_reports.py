"""HTML documents of the weekly report: layout, number formats, escaping and the name law."""

from __future__ import annotations

import tempfile
from html.parser import HTMLParser

from gridstats import jobs
from gridstats.plans import catalog, reports


class _Tables(HTMLParser):
    """Collects the rows of the first table as lists of cell texts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self._cell, self.stack = [], None, []

    VOID = {"meta", "br", "hr", "img", "link", "col"}

    def handle_starttag(self, tag, attrs):
        if tag in self.VOID:
            return
        self.stack.append(tag)
        if tag == "tr":
            self.rows.append([])
        elif tag in ("td", "th"):
            self._cell = ""

    def handle_endtag(self, tag):
        assert self.stack and self.stack[-1] == tag, (tag, self.stack)
        self.stack.pop()
        if tag in ("td", "th"):
            self.rows[-1].append(self._cell)
            self._cell = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell += data


def _parse(doc: str) -> list[list[str]]:
    parser = _Tables()
    parser.feed(doc.removeprefix("<!DOCTYPE html>"))
    parser.close()
    assert parser.stack == []
    return parser.rows


def _report(spark):
    # Made-up report rows: awkward names, a NULL value, ratios at the rounding half, two-digit ranks.
    stat_cols = catalog.board_columns("total_yds", "RB")
    rows = []
    for rank, name, team in ((2, "Lee & <Sons>", "A&B"), (10, "O'Neil", "CCC"), (1, "Zed", "DDD")):
        for measure in stat_cols:
            value = {"total_yds": 120.0 + rank, "rushing_yds": None}.get(measure, float(rank))
            rows.append(("rb_total_yds", rank, measure, name, team, 2018, 3, value))
    for measure in reports.REPORT_COLUMNS:
        value = {"rush_pct": 2.675, "pass_pct": -1.005}.get(measure, 7.0)
        rows.append(("team_offense", 1, measure, "CCC", "CCC", 2018, 3, value))
    return spark.createDataFrame(
        rows, "section string, rank int, measure string, name string, team string, year int, week int, value double"
    )


def test_layout_formats_and_escaping(spark):
    docs = {r.section: r for r in reports.report_html(_report(spark)).collect()}
    assert set(docs) == {"rb_total_yds", "team_offense"}
    players, team = docs["rb_total_yds"], docs["team_offense"]
    assert (players.entries, team.entries) == (3, 1)
    table = _parse(players.html)
    assert table[0] == ["full_name", "team", "year", "week", "rank", *catalog.board_columns("total_yds", "RB")]
    assert [row[4] for row in table[1:]] == ["1", "2", "10"]
    assert table[2][:4] == ["Lee & <Sons>", "A&B", "2018", "3"]
    assert "Lee &amp; &lt;Sons&gt;" in players.html and "O'Neil" in players.html
    assert table[2][5] == "122"
    assert table[2][5 + table[0][5:].index("rushing_yds")] == ""
    team_table = _parse(team.html)
    assert team_table[0] == ["pos_team", "year", "week", "rank", *reports.REPORT_COLUMNS]
    by_col = dict(zip(team_table[0], team_table[1]))
    assert (by_col["pos_team"], by_col["rush_pct"], by_col["pass_pct"], by_col["play_count"]) == (
        "CCC", "2.68", "-1.01", "7")


def test_report_html_holds_every_name_and_is_stored(spark, sf_mid):
    store = tempfile.mkdtemp(prefix="gridstats-report-")
    docs = {r.section: r for r in jobs.weekly_report_html(spark, sf_mid, store_dir=store).collect()}
    report = jobs.weekly_report(spark, sf_mid, store_dir=store).collect()
    for row in report:
        doc = docs[row.section].html
        for text in (row.name, row.team):
            if text is not None:
                assert text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;") in doc
    for section, doc in docs.items():
        assert doc.entries == len({r.rank for r in report if r.section == section})
        assert len(_parse(doc.html)) == doc.entries + 1
    again = jobs.weekly_report(spark, sf_mid, store_dir=store).collect()
    assert sorted(again) == sorted(report)
    assert spark.read.parquet(f"{store}/weekly_report").count() == len(report)
    assert spark.read.parquet(f"{store}/weekly_report_html").count() == len(docs)
