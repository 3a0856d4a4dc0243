"""Align the tokens of two tokenizers: a byte-level BPE and a SentencePiece model with byte fallback.

Both libraries say which part of a text a token covers, one in characters, the
other in bytes. These spans are the coarse cuts. Where several tokens share one
character, their spans overlap or are empty, and the bytes that the tokens
decode to tell where each one ends.

Words repeat, and neither tokenizer joins anything across a single blank
between two words. So each distinct word of a slice of texts is encoded and
aligned once, and the documents are put together from their words.

How well a link between two tokens is supported depends on all documents:
groups of documents send each pair once, with its number of documents, to the
part that counts the first token's pairs, and get the totals back.

Contract for odd input: NULL and empty texts, and texts that a tokenizer does
not give back byte for byte, have no tokens; special tokens written out in a
text are plain text; texts are read whole; every row counts as a document, so
repeated rows and ids count each time; other columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm import keyexchange as kx
from gridstats.llm.bytetext import ranges

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SLICE_BYTES = 12 << 20
SECOND_IDS = 1 << 20
ENCODE_WORDS = 20_000
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"
REQUEST = "part int, grp int, pairs binary, docs binary"
ANSWER = "grp int, part int, support binary"

# A blank beside other white space, or at either end of a text, does not part two words.
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"
_IRREGULAR = f"^ | $|{_SPACE} | {_SPACE}"
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


class Tokenizers:
    """Both encoders, and the bytes that each of their tokens decodes to."""

    def __init__(self, byte_bpe: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(byte_bpe)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=piece_model)
        byte_of = _printable_bytes()
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for token, number in json.loads(byte_bpe)["model"]["vocab"].items():
            self.first_bytes[number] = bytes(byte_of[c] for c in token)
        self.second_bytes = [
            bytes([int(self.second.id_to_piece(k)[3:5], 16)]) if self.second.is_byte(k)
            else self.second.id_to_piece(k).replace("▁", " ").encode()
            for k in range(self.second.get_piece_size())]
        self.first_sizes, self.second_sizes = (np.array([len(b) for b in table])
                                               for table in (self.first_bytes, self.second_bytes))


@lru_cache(maxsize=1)
def _load(byte_bpe: str, piece_model: bytes) -> Tokenizers:
    return Tokenizers(byte_bpe, piece_model)


def byte_ends(begins: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, given its coarse span and how many bytes it decodes to.

    A span as long as the token's bytes is exact. The other tokens share a
    character, and follow the last exact one byte by byte.
    """
    whole = ends - begins == sizes
    upto = np.cumsum(sizes)
    anchor = np.maximum.accumulate(np.where(whole, np.arange(len(sizes)), -1))
    return np.where(anchor < 0, upto, ends[anchor] + upto - upto[anchor])


@dataclass
class Words:
    """Aligned words: token counts, groups as text, and pairs of linked tokens, word after word."""

    first: np.ndarray
    second: np.ndarray
    groups: np.ndarray
    links: np.ndarray
    text: pa.Array
    pairs: np.ndarray

    @staticmethod
    def concat(parts: list[Words]) -> Words:
        return Words(*((pa.concat_arrays if field.name == "text" else np.concatenate)([getattr(part, field.name) for part in parts])
                       for field in fields(Words)))


def _joined(parts: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Join consecutive strings up to each end."""
    lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), parts)
    return pc.binary_join(lists, pa.scalar(separator, pa.large_string()))


def _line_ends(words: list[str], by: Tokenizers) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """Tokens of both tokenizers for the joined words, and where each ends; None if not given back byte for byte."""
    line = " ".join(words)
    content = (" " + line).encode()
    first = by.first.encode(" " + line, add_special_tokens=False)
    pieces = list(by.second.encode(line, return_type="proto").pieces)
    a, b = np.array(first.ids), np.array([piece.id for piece in pieces])
    for ids, table in ((a, by.first_bytes), (b, by.second_bytes)):
        if b"".join(map(table.__getitem__, ids.tolist())) != content:
            return None
    characters = np.r_[np.flatnonzero(np.frombuffer(content, np.uint8) & 0xC0 != 0x80), len(content)]
    spans = characters[np.fromiter(chain.from_iterable(first.offsets), np.int64, 2 * len(a))]
    # SentencePiece adds the blank before the line itself, so its spans start behind that blank.
    begins, ends = (np.array([getattr(piece, side) for piece in pieces]) + 1 for side in ("begin", "end"))
    begins[0] = 0
    return a, byte_ends(spans[::2], spans[1::2], by.first_sizes[a]), b, byte_ends(begins, ends, by.second_sizes[b])


def align_words(words: list[str], by: Tokenizers) -> Words:
    """Align words that plain blanks can join; words that are not given back byte for byte have no tokens."""
    found = _line_ends(words, by)
    if found is None and len(words) > 1:
        half = len(words) // 2
        return Words.concat([align_words(words[:half], by), align_words(words[half:], by)])
    if found is None:
        none = np.zeros(1, np.int64)
        return Words(none, none, none, none, pa.array([""], pa.large_string()), none[:0])
    a, a_ends, b, b_ends = found
    cuts = np.union1d(a_ends, b_ends)
    pairs = a[np.searchsorted(a_ends, cuts)] * SECOND_IDS + b[np.searchsorted(b_ends, cuts)]
    both = np.intersect1d(a_ends, b_ends, assume_unique=True)
    ids = lambda tokens, ends: _joined(pa.array(tokens).cast(pa.large_string()), np.searchsorted(ends, both) + 1, ",")
    groups = pc.binary_join_element_wise(ids(a, a_ends), ids(b, b_ends), pa.scalar("|", pa.large_string()))
    word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
    upto = [np.searchsorted(ends, word_ends) + 1 for ends in (a_ends, b_ends, both, cuts)]
    return Words(*(np.diff(ends, prepend=0) for ends in upto), _joined(groups, upto[2], ";"), pairs)


def _align_distinct(words: list[str], by: Tokenizers) -> tuple[Words, np.ndarray]:
    """All words aligned, in an order of their own, and the place of each in it."""
    joins = np.array([word[-1] != " " and "▁" not in word and not word[0].isspace() for word in words], bool)
    order = np.argsort(~joins, kind="stable")
    edges = [*range(0, joins.sum(), ENCODE_WORDS), *range(joins.sum(), len(words) + 1)]
    parts = [align_words([words[k] for k in order[b:e]], by) for b, e in zip(edges, edges[1:])]
    return Words.concat(parts), np.argsort(order)


def _split(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Rows of ``texts`` that have text, with their lists of words; a word never crosses a plain blank."""
    filled = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False)
    irregular = pc.fill_null(pc.match_substring_regex(texts, _IRREGULAR), False)
    plain = np.flatnonzero(pc.and_not(filled, irregular))
    yield plain, pc.split_pattern(texts.take(pa.array(plain)), " ")
    others = np.flatnonzero(pc.and_(filled, irregular))
    yield others, pa.array([_BETWEEN_WORDS.split(t) for t in texts.take(pa.array(others)).to_pylist()], pa.list_(pa.string()))


def _align_documents(doc_ids: pa.Array, lists: pa.Array, by: Tokenizers) -> pa.RecordBatch:
    coded = lists.flatten().dictionary_encode()
    words, place = _align_distinct(coded.dictionary.to_pylist(), by)
    codes = place[coded.indices.to_numpy()]
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    of = np.repeat(np.arange(len(sizes)), sizes)
    good = np.bincount(of, words.first[codes] == 0, len(sizes)) == 0
    codes, of = codes[good[of]], of[good[of]]
    ends = np.cumsum(np.where(good, sizes, 0))
    total = lambda counts: np.diff(np.r_[0, np.cumsum(counts[codes])][ends], prepend=0)

    link_from = np.cumsum(words.links) - words.links
    pair_at, pairs = np.unique(words.pairs, return_inverse=True)
    linked = pairs[ranges(link_from[codes], words.links[codes])]
    linked, times = np.unique(np.repeat(of, words.links[codes]) * len(pair_at) + linked, return_counts=True)
    owner, linked = np.divmod(linked, max(len(pair_at), 1))
    edges = np.searchsorted(owner, np.arange(len(sizes) + 1))
    packed = lambda values: pa.array([kx.squeeze(values[b:e]) for b, e in zip(edges, edges[1:])], pa.binary())
    return pa.RecordBatch.from_arrays([
        doc_ids, *(pa.array(total(c)) for c in (words.first, words.second, words.groups, words.links)),
        _joined(words.text.take(pa.array(codes)), ends, ";").cast(pa.string()), packed(pair_at[linked]), packed(times)],
        names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of about ``SLICE_BYTES`` bytes of text."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(upto, (upto[first - 1] if first else 0) + SLICE_BYTES)) + 1
        yield batch.slice(first, last - first)
        first = last


def align_tokens(docs: DataFrame, folder: str | None = None, byte_bpe: str = BYTE_BPE, piece_model: str = PIECE_MODEL,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of both tokenizers for each document, cut into groups where both end.

    ``groups`` reads ``a1,a2|b1;a3|b2``: ids of the first tokenizer, then of the
    second, group by group. ``pairs`` and ``times`` hold the linked pairs for
    :func:`link_support`. ``folder`` defaults to the environment's TOKENIZER_DIR.
    """
    folder = Path(folder or os.environ["TOKENIZER_DIR"])
    files = (folder / byte_bpe).read_text(encoding="utf-8"), (folder / piece_model).read_bytes()
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = _load(*files)
        for batch in batches:
            for piece in _slices(batch):
                rest = np.ones(piece.num_rows, bool)
                for rows, lists in _split(piece["text"]):
                    rest[rows] = False
                    if len(rows):
                        yield _align_documents(piece["doc_id"].take(pa.array(rows)), lists, by)
                none = int(rest.sum())
                zeros = pa.array(np.zeros(none, np.int64))
                nothing = pa.array([kx.squeeze(np.zeros(0, np.uint64))] * none, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"].filter(pa.array(rest)), zeros, zeros, zeros, zeros, pa.array([""] * none, pa.string()),
                     nothing, nothing], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return docs.mapInArrow(each, ALIGNED)


def _support(table: pa.Table) -> pa.Table:
    """For each pair that groups sent: twice its number of documents, plus one if no pair of its first token has more."""
    sent = [kx.expand(x.as_py()).astype(np.int64) for x in table["pairs"]]
    docs = np.concatenate([kx.expand(x.as_py()).astype(np.int64) for x in table["docs"]])
    pairs, place = np.unique(np.concatenate(sent), return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, place, docs)
    opens = np.flatnonzero(np.diff(pairs // SECOND_IDS, prepend=-1))
    best = np.repeat(np.maximum.reduceat(total, opens), np.diff(np.r_[opens, len(pairs)]))
    support = (2 * total + (total == best))[place]
    cut = np.cumsum([len(pairs) for pairs in sent])
    return pa.table([table["grp"], table["part"], pa.array([kx.squeeze(s) for s in np.split(support, cut[:-1])], pa.binary())],
                    names=["grp", "part", "support"])


def link_support(aligned: DataFrame, groups: int, parts: int) -> DataFrame:
    """``aligned`` without ``pairs`` and ``times``, with how well the corpus supports each document's links.

    A pair's count is the number of documents that link it. ``n_best`` counts
    links that no other pair of their first token beats, ``count_sum`` adds the
    counts of all links. Documents are dealt into ``groups``, pairs into ``parts``.
    """
    grouped = kx.with_group(aligned, "doc_id", groups)
    kept = [name for name in aligned.columns if name not in ("pairs", "times")]
    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(*kept).schema)

    def distinct(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Pairs by document, and distinct ones of the group by part and pair with their number of documents."""
        held = [kx.expand(x.as_py()).astype(np.int64) for x in table["pairs"]]
        pairs, docs = np.unique(np.concatenate(held), return_counts=True)
        part = pairs // SECOND_IDS % parts
        order = np.argsort(part, kind="stable")
        return held, pairs[order], docs[order], part[order]

    def send(table: pa.Table) -> pa.Table:
        _, pairs, docs, part = distinct(table)
        to, opens = np.unique(part, return_index=True)
        cut = lambda values: pa.array([kx.squeeze(v) for v in np.split(values, opens[1:])][:len(to)], pa.binary())
        return pa.table([pa.array(to, pa.int32()), pa.array(np.full(len(to), table["grp"][0].as_py()), pa.int32()),
                         cut(pairs), cut(docs)], names=["part", "grp", "pairs", "docs"])

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        held, pairs, _, _ = distinct(table)
        answers = answers.sort_by("part")
        support = np.concatenate([np.zeros(0, np.int64), *(kx.expand(x.as_py()).astype(np.int64) for x in answers["support"])])
        order = np.argsort(pairs)
        pairs, support = pairs[order], support[order]
        best, total = [], []
        for of, times in zip(held, table["times"]):
            found, times = support[np.searchsorted(pairs, of)], kx.expand(times.as_py()).astype(np.int64)
            best.append(int((times * (found & 1)).sum()))
            total.append(int((times * (found >> 1)).sum()))
        return table.select(kept).append_column("n_best", pa.array(best, pa.int64())).append_column(
            "count_sum", pa.array(total, pa.int64()))

    answers = grouped.groupBy("grp").applyInArrow(send, REQUEST).groupBy("part").applyInArrow(_support, ANSWER)
    return grouped.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(finish, f"{out}, n_best long, count_sum long")
