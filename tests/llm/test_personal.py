"""Personal data spans against plain regular expressions, and masking. All addresses and numbers are made up."""

from __future__ import annotations

import random
import re

from gridstats.llm.personal import mask_personal_data, personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    return {(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(kind, m[0])}


def made_up_texts():
    rng = random.Random(8)
    parts = ["a@b.cd", "a@b.c%x@e.fr", "x..y@z", "é.z@mail1.example.com,", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "1.2.3.4.5", "256.1.1.1", "010.0.0.255", "+1 (555) 010-9999", "+49 30 1234567 8", "+1", "++12 34 567890",
             "12", "\n", "𝒳é", "@", "5500 0000 0000 0004", "7" * 30, "a-b.c@d-e.org.uk.", "call", "card"]
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))) for i in range(300)]
    rows += [(1000 + i, "".join(rng.choice("12@.+- ab") for _ in range(60))) for i in range(300)]
    return rows + [(-1, None), (-2, ""), (-3, "a" * 200_000), (-4, "1" * 100_000 + " 1" * 50_000)]


def test_strict_spans_match_plain_patterns(spark):
    rows = made_up_texts()
    got = personal_spans(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as kind")).collect()
    found = {}
    for r in got:
        if r.strict:
            found.setdefault(r.doc_id, set()).add((r.kind, r.start, r.end))
    for doc_id, text in rows:
        assert found.get(doc_id, set()) == expected(text), (doc_id, text)


def test_masking_removes_spans_and_nothing_else(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 as marks2", "8 as done")
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    spans = {}
    for r in personal_spans(docs).collect():
        spans.setdefault(r.doc_id, []).append((r.start, -r.end, r.kind))
    for doc_id, text in rows:
        want, done = "", 0
        for start, end, kind in sorted(spans.get(doc_id, [])):
            if -end > done:
                want += text[done:start] + (f"[{kind.upper()}]" if start >= done else "")
                done = -end
        assert masked[doc_id] == (None if text is None else want + text[done:]), doc_id


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "write to a@b.cd or c@d.ef now"), (1, "write to a@b.cd or c@d.ef now"), (1, "other c@d.ef"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "7 as marks", "8 as masked_id", "9 as text_hash", "10 as row")
    got = sorted((r.doc_id, r.text or "", r.marks, r.masked_id, r.text_hash, r.row) for r in mask_personal_data(docs).collect())
    texts = ["other [EMAIL]", *["write to [EMAIL] or [EMAIL] now"] * 2]
    assert got == [*((1, text, 7, 8, 9, 10) for text in texts), (2, "", 7, 8, 9, 10)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_spans(docs).collect() == [] and mask_personal_data(docs).collect() == []
