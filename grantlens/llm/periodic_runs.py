"""Stretches of a text whose words repeat with a fixed period, such as looped phrases or lines.

Words are numbered, so that equal words have equal numbers. Runs are then found in two ways:

- Periods up to SHORTEST_SCALE / 2 words: compare every word with the one that far ahead.
- Longer ones: one scale for each power of two. A scale hashes all stretches of so many words
  and keeps those with the smallest hash of some window. Inside a run whose period fits the
  scale, these minimizers repeat at the distance of the period, and nowhere nearer. So two
  equal neighbours at such a distance are the seed of a run, which is extended to both sides.

A scale costs time in proportion to the text, and only texts long enough for it take part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.words import mix, slices

#: Periods that a run has room for at least. Seeds are certain from four on.
REPEATS = 4
#: Words that a run has at least.
LEAST_WORDS = 6
SHORTEST_SCALE = 16


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed) for every row.

    Words are what spaces, tabs and line breaks separate, upper and lower case apart. runs holds
    start (number of the first word, from 0), length and smallest period of every longest
    possible stretch with that period, by start, then period. collapsed is the text without
    what a run repeats, its words joined by one space. Null, empty and blank texts have no runs
    and an empty text. Rows with null or repeated ids each keep a result of their own. Other
    columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_scan, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        # bytes split at just the characters that separate words here, strings at more
        texts = [text.split() for text in batch["text"].fill_null("").cast(pa.binary()).to_pylist()]
        text, start, length, period = periodic_runs(texts)
        kept = {}
        for t, a, n, p in zip(text.tolist(), start.tolist(), length.tolist(), period.tolist(), strict=True):
            kept.setdefault(t, np.ones(len(texts[t]), bool))[a + p:a + n] = False
        for t, keep in kept.items():
            texts[t] = compress(texts[t], keep.tolist())
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
        offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), runs),
            pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string()),
        ], ["doc_id", "runs", "collapsed"])


def periodic_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of all runs in lists of words, in this order."""
    known, fresh = {}, count()
    sizes = np.array([len(words) for words in texts], np.int64)
    # a number of its own stands before, between and after texts, so that no run leaves its text
    numbers = np.fromiter(chain([next(fresh)], chain.from_iterable(
        chain(map(known.setdefault, words, fresh), map(next, [fresh])) for words in texts)), np.int64)
    found = [_at_lag(numbers, lag) for lag in range(1, SHORTEST_SCALE // 2 + 1)]
    found += [_extended(numbers, *seed) for seed in _seeds(numbers, sizes)]
    start, length, period = np.concatenate(found).T if found else np.zeros((3, 0), np.int64)
    # a stretch with a period has its multiples too: the smallest stays
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    order = np.flatnonzero(first)[np.lexsort((period[first], start[first]))]
    start, length, period = start[order], length[order], period[order]
    begins = np.cumsum(sizes + 1) - sizes
    text = np.searchsorted(begins, start, "right") - 1
    return text, start - begins[text], length, period


def _long_enough(start: np.ndarray, end: np.ndarray, lag: int) -> np.ndarray:
    """Rows (start, length, period) of the runs among stretches whose words equal those ``lag`` ahead."""
    length = end - start + lag
    long = length >= max(LEAST_WORDS, REPEATS * lag)
    return np.stack([start[long], length[long], np.full(int(long.sum()), lag)], 1)


def _at_lag(numbers: np.ndarray, lag: int) -> np.ndarray:
    equal = np.zeros(max(len(numbers) - lag, 0) + 2, np.int8)
    equal[1:-1] = numbers[lag:] == numbers[:-lag]
    change = np.diff(equal)
    return _long_enough(np.flatnonzero(change == 1), np.flatnonzero(change == -1), lag)


def _extended(numbers: np.ndarray, start: int, end: int, lag: int) -> np.ndarray:
    """The run around a seed: words from ``start`` to ``end`` equal those ``lag`` ahead."""
    step = 64
    while not len(other := np.flatnonzero(numbers[end:end + step][:len(numbers) - lag - end] != numbers[end + lag:end + lag + step])):
        end, step = end + step, step * 2
    end, step = end + int(other[0]), 64
    while not len(other := np.flatnonzero(numbers[max(start - step, 0):start] != numbers[max(start - step, 0) + lag:start + lag])):
        start, step = start - step, step * 2
    start = max(start - step, 0) + int(other[-1]) + 1
    return _long_enough(np.array([start]), np.array([end]), lag)


def _seeds(numbers: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, end, lag) of stretches that equal those ``lag`` ahead, for each run with a longer period."""
    hashes, place, scale = mix(numbers.astype(np.uint64)), np.arange(len(numbers)), 1
    hashes, place = hashes[1:], place[1:]
    while True:
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + np.roll(hashes, -scale))
        scale *= 2
        if scale < SHORTEST_SCALE:
            continue
        long = sizes >= REPEATS * (scale // 2 + 1)
        if not long.any():
            return
        inside = np.repeat(long, sizes + 1)
        hashes, place, sizes = hashes[inside], place[inside], sizes[long]
        chosen = _minimizers(hashes, scale // 2)
        chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
        lag = np.diff(place[chosen])
        near = (hashes[chosen[1:]] == hashes[chosen[:-1]]) & (lag > scale // 2) & (lag <= scale)
        start, lag = place[chosen[:-1][near]], lag[near]
        order = np.lexsort((start, lag))
        start, lag = start[order], lag[order]
        # seeds that touch belong to one run
        first = np.ones(len(start), bool)
        first[1:] = (lag[1:] != lag[:-1]) | (np.diff(start) > scale)
        yield from ((a, a + scale, p) for a, p in zip(start[first].tolist(), lag[first].tolist(), strict=True))


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Where the smallest hash of any ``window`` neighbours is, ties included."""
    least = _best(hashes, window, np.minimum, np.iinfo(np.uint64).max)
    before = np.concatenate([np.zeros(window - 1, np.uint64), least])
    return np.flatnonzero(_best(before, window, np.maximum, 0)[:len(hashes)] == hashes)


def _best(values: np.ndarray, window: int, better: np.ufunc, worst: int) -> np.ndarray:
    """The best of each value and those after it, ``window`` in all."""
    blocks = np.full((-(-len(values) // window) + 1, window), worst, np.uint64)
    blocks.ravel()[:len(values)] = values
    ahead = better.accumulate(blocks, axis=1).ravel()
    back = better.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return better(back[:len(values)], ahead[window - 1:window - 1 + len(values)])
