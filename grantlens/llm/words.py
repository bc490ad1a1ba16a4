"""Word hashes of whole text batches, computed with numpy over the UTF-8 bytes.

Every operator that works on words or word shingles starts here. A word's hash depends on
its bytes alone (A-Z count as a-z), so equal words hash alike in every task.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_CHUNK = 1 << 18
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


class Words(NamedTuple):
    """hashes of all words in order; text i has those from offsets[i] to offsets[i + 1]."""

    hashes: np.ndarray
    offsets: np.ndarray
    #: first byte of each word, counted from the start of the batch's texts
    starts: np.ndarray


@lru_cache
def _byte_values(separators: bytes) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


@lru_cache(maxsize=2)
def _powers(factor: int, length: int) -> np.ndarray:
    powers = np.full(length, factor, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in a row, and where each text starts (null: empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Hash every word of every text. Works through the bytes in pieces of bounded size."""
    data, text_starts = text_bytes(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(text_starts), np.int64), np.zeros(0, np.int64))
    values = _byte_values(separators)
    inside = (values != 0)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = text_starts[:-1][text_starts[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, low + _CHUNK)))
        high = starts[j] if j < len(starts) else len(data)
        room = _CHUNK * 2 if high - low <= _CHUNK * 2 else 1 << int(high - low).bit_length()
        at = starts[i:j] - low
        sums = np.add.reduceat(values[data[low:high]] * _powers(_FACTOR, room)[:high - low], at)
        hashes[i:j] = sums * _powers(_INVERSE, room)[at]
        i = j
    return Words(mix(hashes), np.searchsorted(starts, text_starts), starts)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in order, and each text's offsets among them.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    hashes, offsets = words.hashes, words.offsets
    counts = np.diff(offsets)
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(sizes)])
    if not out_offsets[-1]:
        return np.zeros(0, np.uint64), out_offsets
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    runs = sum(padded[k:k + len(hashes)] * factors[k] for k in range(size))
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = offsets[i], offsets[i + 1]
        runs[a] = (hashes[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
    keep = np.repeat(offsets[:-1] - out_offsets[:-1], sizes) + np.arange(out_offsets[-1])
    return mix(runs[keep]), out_offsets


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = 1 << 21):
    """Cut a batch into runs of rows with about ``most_bytes`` of text, at least a row each."""
    ends = np.cumsum(np.concatenate([[0], np.asarray(pc.binary_length(batch[text]).fill_null(0))]))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + most_bytes, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end
