"""Licence notices in texts: winnowed fingerprints find candidates, banded alignment measures them.

Fingerprints are hashes of word triples, of which winnowing keeps the smallest in every few
consecutive ones; two texts that share a long enough run of words share a fingerprint. The few
templates' fingerprints form an inverted index. A hit gives a template and the diagonal on which
it would lie in the text. The template's words are then aligned with the text's along that
diagonal, where words may differ, lack or be added within a band.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.license_texts import NOTICES
from grantlens.llm.words import NOT_ALPHANUMERIC, Words, hash_words, shingles, slices, text_bytes

GRAM, WINDOW = 3, 3
#: Words by which an alignment may leave its diagonal to either side.
BAND = 8


class Templates(NamedTuple):
    """Word hashes of all templates, and the inverted index: fingerprint, template, place."""

    names: list[str]
    words: list[np.ndarray]
    prints: np.ndarray
    template: np.ndarray
    place: np.ndarray


def winnow(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places of the grams that are the smallest of some WINDOW consecutive ones of their text."""
    if not len(grams):
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.arange(len(grams))
    least = at.copy()
    for k in range(1, WINDOW):
        other = np.minimum(at + k, len(grams) - 1)
        better = (text[other] == text) & (grams[other] <= grams[least])
        least = np.where(better, other, least)
    return np.unique(least)


def index(notices: Sequence[tuple[str, str]] = NOTICES) -> Templates:
    words = hash_words(pa.array([text for _, text in notices]), NOT_ALPHANUMERIC)
    grams, offsets = shingles(words, GRAM)
    at = winnow(grams, offsets)
    template = np.searchsorted(offsets, at, "right") - 1
    order = np.argsort(grams[at], kind="stable")
    return Templates([name for name, _ in notices], np.split(words.hashes, words.offsets[1:-1]),
                     grams[at][order], template[order], (at - offsets[template])[order])


def align(template: np.ndarray, text: np.ndarray, start: int) -> tuple[int, int, int]:
    """Most words in common, in order, near the diagonal from ``start``; the first and last of them in the text.

    Of equally long alignments the latest beginning counts.
    """
    width = 2 * BAND + 1
    columns = start - BAND + np.arange(width)
    # a cell holds matches * big + where the alignment begins, so that a maximum keeps both
    big = len(text) + 1
    best, last = np.zeros(width, np.int64), np.zeros(width, np.int64)
    for word in template:
        here = np.clip(columns, 0, len(text) - 1)
        same = (here == columns) & (text[here] == word)
        matched = np.where(best > 0, best + big, big + here)
        above, above_last = np.append(best[1:], 0), np.append(last[1:], 0)
        taken = same & (matched > above)
        value, end = np.where(taken, matched, above), np.where(taken, columns + 1, above_last)
        best = np.maximum.accumulate(value)
        last = end[np.maximum.accumulate(np.where(value == best, np.arange(width), 0))]
        columns = columns + 1
    top = int(best.argmax())
    return int(best[top] // big), int(best[top] % big), int(last[top])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", coverage: float = 0.8,
                  notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """(doc_id, license, coverage, start, end) of every notice in every text.

    coverage is the share of the template's words that are found; the span is in code points,
    end exclusive. Where notices overlap, the one with more words in common stays (then the
    better covered one). Null and empty texts have none. Ids are passed through. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index(notices))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(lambda b: _search(b, shared.value, coverage), "doc_id long, license string, coverage double, start long, end long")


def _search(batches: Iterator[pa.RecordBatch], templates: Templates, coverage: float) -> Iterator[pa.RecordBatch]:
    names, types = ["doc_id", "license", "coverage", "start", "end"], [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
    for batch in (part for whole in batches for part in slices(whole, "text")):
        words = hash_words(batch["text"], NOT_ALPHANUMERIC)
        found = _notices(words, templates, coverage)
        data, starts = text_bytes(batch["text"])
        rows = []
        for text, template, share, first, last in found:
            begin, end = (int(words.starts[words.offsets[text] + i]) for i in (first, last - 1))
            while end < starts[text + 1] and data[end] not in NOT_ALPHANUMERIC:
                end += 1
            begin, end = (int(((data[starts[text]:x] & 0xC0) != 0x80).sum()) for x in (begin, end))
            rows.append((text, templates.names[template], share, begin, end))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 5, types, strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(columns[0]), *columns[1:]], names)


def _notices(words: Words, templates: Templates, coverage: float) -> list[tuple[int, int, float, int, int]]:
    """(text, template, coverage, first word, word after the last) of every notice, without overlaps."""
    grams, offsets = shingles(words, GRAM)
    at = winnow(grams, offsets)
    low, high = (np.searchsorted(templates.prints, grams[at], side) for side in ("left", "right"))
    hits = set()
    for gram, a, b in zip(*(x[high > low].tolist() for x in (at, low, high)), strict=True):
        text = int(np.searchsorted(offsets, gram, "right")) - 1
        hits |= {(text, int(templates.template[i]), int(gram - offsets[text] - templates.place[i])) for i in range(a, b)}
    aligned, done = [], (-1, -1, 0)
    for text, template, start in sorted(hits):
        if done[:2] == (text, template) and start <= done[2] + BAND // 2:
            continue  # lies in the band that was just aligned
        done = text, template, start
        own = templates.words[template]
        count, first, last = align(own, words.hashes[words.offsets[text]:words.offsets[text + 1]], start)
        if count >= coverage * len(own):
            aligned.append((-count, -count / len(own), text, template, first, last))
    kept: dict[int, list[tuple[int, int, float, int, int]]] = {}
    for _, share, text, template, first, last in sorted(aligned):
        if all(last <= x[3] or first >= x[4] for x in kept.setdefault(text, [])):
            kept[text].append((text, template, -share, first, last))
    return [row for text in sorted(kept) for row in sorted(kept[text], key=lambda x: x[3])]
