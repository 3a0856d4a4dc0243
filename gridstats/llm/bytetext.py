"""Words, shingles and rolling hashes of whole texts, computed for many documents at once.

Texts stay UTF-8 bytes in one flat array, as Arrow delivers them. Everything
here is array arithmetic over at most a few megabytes at a time, so memory
does not depend on how many rows a batch holds; one very long document is the
only thing that can make a slice longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
LONG_WORD = 200
_BASE = 0x9E3779B97F4A7C15 | 1
_BLANKS = bytes([0x20, *range(0x09, 0x0E)])


@dataclass
class TextSlice:
    """Consecutive rows of a text column: ``data[offsets[i]:offsets[i + 1]]`` is row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Word ``w`` is ``data[starts[w]:ends[w]]``; row ``i`` owns words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``max_bytes``; NULL counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


@lru_cache(maxsize=None)
def blank_separated() -> np.ndarray:
    """Byte table of words that are runs of anything but blanks (space, tab to carriage return)."""
    table = np.ones(256, bool)
    table[list(_BLANKS)] = False
    return table


@lru_cache(maxsize=None)
def ascii_lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def find_words(text: TextSlice, is_word: np.ndarray | None = None) -> Words:
    """All maximal runs of word bytes; a word never crosses from one row into the next."""
    size = len(text.data)
    inside = (blank_separated() if is_word is None else is_word)[text.data]
    edge = np.zeros(size + 1, bool)
    edge[text.offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:size]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | edge[1:size]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, text.offsets))


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:count]


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values whose every output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hash of each ``values[start:end]``, equal for equal content wherever it stands.

    A prefix sum of ``value * base**position`` gives every span in constant
    time; multiplying with the inverse power removes the position.
    """
    base = (_BASE + 2 * 0x632BE59BD9B4E019 * seed) % 2**64
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(base, len(values)), out=total[1:])
    inverse = _powers_of(pow(base, -1, 2**64), len(values) + 1)
    return scramble((total[ends] - total[starts]) * inverse[starts])


def rolling_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash of ``values[i:i + width]`` for every position; only the upper half of the bits is well mixed."""
    base = (_BASE + 2 * 0x632BE59BD9B4E019 * seed) % 2**64
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(base, len(values)), out=total[1:])
    found = total[width:] - total[:-width]
    found *= _powers_of(pow(base, -1, 2**64), len(found))
    return found


@lru_cache(maxsize=None)
def _byte_codes(seed: int) -> np.ndarray:
    return np.random.default_rng(1000 + seed).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: TextSlice, words: Words, lower: bool = False, seed: int = 0) -> np.ndarray:
    """64-bit hash of each word. Long ones are hashed by themselves, as regular patterns of a few hundred
    bytes, such as the Thue-Morse sequence, give equal sums modulo a power of two."""
    codes = _byte_codes(seed)
    hashes = span_hashes((codes[ascii_lower()] if lower else codes)[text.data], words.starts, words.ends, seed)
    for k in np.flatnonzero(words.ends - words.starts > LONG_WORD):
        word = text.data[words.starts[k]: words.ends[k]]
        digest = blake2b((ascii_lower()[word] if lower else word).tobytes(), digest_size=8, key=b"%d" % seed)
        hashes[k] = int.from_bytes(digest.digest(), "little")
    return hashes


def byte_values(text: TextSlice, seed: int = 0) -> np.ndarray:
    return _byte_codes(seed)[text.data]


def windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every ``width`` consecutive items inside one row, and how many each row has."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return ranges(bounds[:-1], counts), counts


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as many as its count, one after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def covered(size: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``size`` items lie in ``start:start + width`` for some start."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0
