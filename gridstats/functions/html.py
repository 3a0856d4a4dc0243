"""HTML rendering of result tables as column expressions.

Cells are escaped and concatenated on the executors; a document is assembled
per report section from rows that a top-k has already bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters replaced in element text, in the order applied ('&' must come first).
# Quotes need no escaping outside attribute values, and no text goes into attributes.
HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(col: Column) -> Column:
    for raw, entity in HTML_ESCAPES:
        col = F.replace(col, F.lit(raw), F.lit(entity))
    return col


def cell_text(col: Column, dtype: T.DataType) -> Column:
    """Display text of a value: ratios to two decimals, NULL as an empty cell."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = F.format_string("%.2f", F.round(col, 2))
    else:
        text = col.cast("string")
    return F.coalesce(escape(text), F.lit(""))


def row_html(columns: Sequence[tuple[str, T.DataType]]) -> Column:
    """``<tr>`` with one ``<td>`` per column."""
    cells = [F.concat(F.lit("<td>"), cell_text(F.col(name), dtype), F.lit("</td>")) for name, dtype in columns]
    return F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))


def header_html(names: Sequence[str]) -> str:
    cells = "".join(f"<th>{name}</th>" for name in names)
    return f"<tr>{cells}</tr>"


def document(title: Column, header: Column, body_rows: Column) -> Column:
    """A complete HTML document holding one table."""
    return F.concat(
        F.lit("<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>"), escape(title),
        F.lit("</title></head><body><h2>"), escape(title), F.lit("</h2><table>"),
        header, body_rows, F.lit("</table></body></html>"),
    )
