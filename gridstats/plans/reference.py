"""Reference SQL for the rollups, used to cross-check them in another engine.

Each file in ``sql/`` states one result in plain SQL over the raw tables
(``game``, ``play``, ``agg_play``, ``play_player``, ``player``, ``team``, ...),
written independently of the DataFrame plans. ``{name}`` placeholders are
filled from keyword parameters or, when ``name`` is another file, with that
file's rendered text, so one statement can build on another.
"""

from __future__ import annotations

import string
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str, **params) -> str:
    """Render ``sql/<name>.sql`` with ``params`` and nested statements."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    values = {}
    for _, field, _, _ in string.Formatter().parse(text):
        if not field or field in values:
            continue
        if field in params:
            values[field] = params[field]
        elif (SQL_DIR / f"{field}.sql").exists():
            values[field] = reference_sql(field, **params)
        else:
            raise KeyError(f"{name}.sql needs parameter {field!r}")
    return text.format(**values)
