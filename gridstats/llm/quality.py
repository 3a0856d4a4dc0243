"""A quality filter that needs no labelled texts.

Eight simple heuristics vote on every text: good, bad, or no vote where there is
nothing to measure, such as repeats in a single word. Expectation-maximisation over the counts of vote patterns (at
most 3**8 of them, however large the corpus) estimates how reliable each
heuristic is and how likely each pattern means a bad text. Those probabilities
then train a hashed linear scorer on word shapes, which decides on every text.

Contract for odd input: NULL and blank texts get no votes, a score of 0, and are
kept; a text with words is judged however short it is; rows are judged one by
one, so repeats get equal scores; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.bytetext import find_words, span_hashes, text_slices, word_hashes
from gridstats.llm.linear import FEATURES, bucket_of, sampled, sigmoid, train
from gridstats.llm.voting import fit_votes

TRAINING_ROWS = 20_000
SHAPE_SCALE = 10.0
#: Shares in shorter texts count as if plain words filled them up to this many: one odd word among three is no proof.
FULL_WORDS = 11
PLAIN_WORD_BYTES = 6
REPEAT_BUCKET = 1
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#$%&*<>[]^_{|}~\\", np.uint8))
_SHAPES = np.array([65 if 65 <= b < 91 else 97 if 97 <= b < 123 or b >= 128 else 48 if 48 <= b < 58 else b
                    for b in range(256)], np.uint8)
#: What each heuristic measures, and the value from which it votes "bad".
HEURISTICS = {
    "repeats of the word before": 0.1,
    "repeats of either of the two words before": 0.15,
    "words with symbols": 0.15,
    "share of symbols in all characters": 0.04,
    "words in capitals": 0.3,
    "share of capitals in all characters": 0.25,
    "bare symbols as words": 0.15,
    "doubled punctuation at the end of words": 0.15,
}


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags)][bounds])


def _repeats(hashes: np.ndarray, bounds: np.ndarray, gap: int) -> np.ndarray:
    """Which words equal the word ``gap`` places before them in the same text."""
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    return (place >= gap) & (hashes == np.roll(hashes, gap))


def _filled(bounds: np.ndarray) -> np.ndarray:
    """Words of each text, short ones filled up."""
    return np.maximum(np.diff(bounds), FULL_WORDS)


def _measures(text, words, hashes) -> np.ndarray:
    """One row of heuristic values per text, NaN where a text has too few words to have one."""
    data, starts, ends, bounds = text.data, words.starts, words.ends, words.bounds
    same = [_repeats(hashes, bounds, gap) for gap in (1, 2)]
    in_words = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][np.stack([starts, ends], 1)], axis=1)[:, 0]
    upper, lower = (data >= 65) & (data < 91), (data >= 97) & (data < 123)
    symbols = in_words(_SYMBOLS[data])
    last = data[ends - 1]
    doubled = (ends - starts > 2) & (last == data[np.maximum(ends - 2, 0)]) & ~(_SHAPES[last] == 97) \
        & (_SHAPES[last] != 65) & (_SHAPES[last] != 48)
    count, filled = np.diff(bounds), _filled(bounds)
    n_words, n_followed = (np.where(count >= least, filled, np.nan) for least in (1, 2))
    n_bytes = np.where(count > 0, np.diff(text.offsets) + (filled - count) * PLAIN_WORD_BYTES, np.nan)
    return np.stack([
        _per_row(same[0], bounds) / n_followed, _per_row(same[0] | same[1], bounds) / n_followed,
        _per_row(symbols > 0, bounds) / n_words, _per_row(_SYMBOLS[data], text.offsets) / n_bytes,
        _per_row((in_words(upper) >= 2) & (in_words(lower) == 0), bounds) / n_words,
        _per_row(upper, text.offsets) / n_bytes,
        _per_row((symbols == ends - starts), bounds) / n_words, _per_row(doubled, bounds) / n_words,
    ], axis=1)


def _patterns(text, words, hashes) -> np.ndarray:
    """All votes of a text as one number in base 3: 0 no vote, 1 good, 2 bad."""
    measures = _measures(text, words, hashes)
    votes = np.where(np.isnan(measures), 0, 1 + (measures >= np.array(list(HEURISTICS.values()))))
    return votes @ 3 ** np.arange(len(HEURISTICS))


def _shapes(text, words, hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct (row, bucket) pairs with the share of the row's words that have that shape."""
    shape = _SHAPES[text.data]
    new = np.ones(len(shape), bool)
    new[1:] = shape[1:] != shape[:-1]
    new[words.starts] = True
    place = np.r_[0, np.cumsum(new)]
    found = bucket_of(span_hashes(shape[new].astype(np.uint64) + np.uint64(1), place[words.starts], place[words.ends], seed=7))
    row = np.repeat(np.arange(text.rows), np.diff(words.bounds))
    again = np.flatnonzero(_repeats(hashes, words.bounds, 1))
    pairs = np.r_[row, row[again]].astype(np.int64) << 32 | np.r_[np.maximum(found, 2), np.full(len(again), REPEAT_BUCKET)]
    pairs, counts = np.unique(pairs, return_counts=True)
    row = pairs >> 32
    return row, (pairs & 0xFFFFFFFF).astype(np.int32), counts * SHAPE_SCALE / _filled(words.bounds)[row]


def _texts(batch):
    for text in text_slices(batch["text"]):
        words = find_words(text)
        yield text, words, word_hashes(text, words)


def _vote(batches):
    for batch in batches:
        for text, words, hashes in _texts(batch):
            kinds, counts = np.unique(_patterns(text, words, hashes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(counts)], names=["pattern", "texts"])


def _probably_bad(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Probability of a bad text for each pattern; starts from "bad if any heuristic says so"."""
    votes = patterns[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    return fit_votes(votes, texts, np.where((votes == 2).any(axis=1), 0.9, 0.05))


def score_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS) -> DataFrame:
    """``(doc_id, weak_label, score, kept)`` for every text.

    ``weak_label`` is the heuristics' joint probability of a bad text, ``score``
    the scorer's; texts with a score below one half are kept. The scorer learns
    from at most about ``rows`` texts.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    counted = (docs.select("text").mapInArrow(_vote, "pattern long, texts long")
               .groupBy("pattern").agg(F.sum("texts").alias("texts")).orderBy("pattern").toArrow())
    patterns = counted["pattern"].to_numpy()
    bad = _probably_bad(patterns, counted["texts"].to_numpy().astype(float))

    def training_rows(batches):
        for batch in batches:
            for text, words, hashes in _texts(batch):
                row, buckets, amounts = _shapes(text, words, hashes)
                lists = np.searchsorted(row, np.arange(text.rows + 1)).astype(np.int32)
                votes = _patterns(text, words, hashes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(bad[np.searchsorted(patterns, votes)], mask=votes == 0), pa.ListArray.from_arrays(lists, pa.array(buckets)),
                    pa.ListArray.from_arrays(lists, pa.array(amounts.astype(np.float32)))],
                    names=["target", "buckets", "amounts"])

    sample, rows = sampled(docs, "doc_id", rows)
    model = docs.sparkSession.sparkContext.broadcast(
        train(sample.select("text").mapInArrow(training_rows, FEATURES).where("target is not null"),
              rows, rate=0.5, l1=0.5, l2=0.01))

    def score(batches):
        for batch in batches:
            for text, words, hashes in _texts(batch):
                row, buckets, amounts = _shapes(text, words, hashes)
                total = np.bincount(row, model.value[buckets] * amounts, text.rows) + model.value[0]
                votes = _patterns(text, words, hashes)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(text.first, text.rows), pa.array(bad[np.searchsorted(patterns, votes)]),
                    pa.array(np.where(votes == 0, 0, sigmoid(total)))],
                    names=["doc_id", "weak_label", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.mapInArrow(score, f"doc_id {kind}, weak_label double, score double")
            .withColumn("kept", F.col("score") < 0.5))
