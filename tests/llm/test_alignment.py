"""Token groups and links against whole texts encoded at once and aligned byte by byte."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from gridstats.llm.alignment import BYTE_BPE, PIECE_MODEL, Tokenizers, align_tokens, link_support

ODD = ["", None, " ", "  ", "a", " a", "a ", "a  b", "a \n b\tc", "x ▁ y", "x▁", "日本語 漢字 text 🦊🦊 é", "\n", "\0 a\x85 b",
       "a  b 　c", "<|endoftext|> <s> </s> <0x41> it's 's 'll", "﻿abc ​ x", "A" * 3000, "a\r\n b", "ﬁ ½ ™",
       "the fox and the hound " * 2000]


def brute_force(text, by):
    """(first ids, second ids, groups as text, links) of a text."""
    content = (" " + (text or "")).encode()
    a = by.first.encode(content.decode(), add_special_tokens=False).ids
    b = by.second.encode(text or "")
    sizes = [len(by.first_bytes[i]) for i in a], [len(by.second_bytes[i]) for i in b]
    whole = b"".join(by.first_bytes[i] for i in a) == b"".join(by.second_bytes[i] for i in b) == content
    if not text or not whole:
        return [], [], "", []
    owners = [[k for k, size in enumerate(s) for _ in range(size)] for s in sizes]
    links = sorted(set(zip(*owners)))
    groups, first, second = [], [], []
    for at, (i, j) in enumerate(zip(*owners)):
        first, second = first + [i] * (i not in first), second + [j] * (j not in second)
        if all(at + 1 == len(content) or o[at + 1] != o[at] for o in owners):
            groups.append(",".join(str(a[k]) for k in first) + "|" + ",".join(str(b[k]) for k in second))
            first, second = [], []
    return a, b, ";".join(groups), [(a[i], b[j]) for i, j in links]


@pytest.fixture(scope="module")
def by():
    folder = Path(os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set"))
    return Tokenizers((folder / BYTE_BPE).read_text(encoding="utf-8"), (folder / PIECE_MODEL).read_bytes())


def test_matches_whole_texts(spark, sf_small, odd_dir, by):
    texts = ODD + [r.text for d in (sf_small, odd_dir) for r in spark.read.parquet(f"{d}/documents.parquet").limit(150).collect()]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as grp", "2 as pairs")
    got = {r.doc_id: r for r in link_support(align_tokens(docs), groups=7, parts=3).collect()}
    want = {i: brute_force(text, by) for i, text in rows}
    held = Counter(pair for _, _, _, links in want.values() for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    for i, (a, b, groups, links) in want.items():
        r = got[i]
        assert (r.n_a, r.n_b, r.groups) == (len(a), len(b), groups), texts[i]
        assert (r.n_groups, r.n_links) == (groups.count("|"), len(links))
        assert r.count_sum == sum(held[pair] for pair in links)
        assert r.n_best == sum(held[pair] == best[pair[0]] for pair in links)


def test_empty_table(spark, by):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert link_support(align_tokens(docs), groups=2, parts=1).collect() == []
