"""Benchmark items that occur in training texts: BM25 retrieval with block-max WAND, then overlap.

The test items are the indexed side, as they are few; every passage of every training text is a
query. An item is retrieved for a passage if it scores at least a given share of what the item's
own words would score. Three bounds of growing cost decide which items are scored at all: a
passage's sum of its terms' greatest impacts in the index, the same per block of items, and the
score itself. No item that reaches its threshold is lost. Whatever is retrieved is then verified:
enough word triples of both the question and the answer must occur in the text. Of a short item,
all words must occur in a row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.words import NOT_ALPHANUMERIC, Words, hash_words, shingles, slices

#: Words in a passage; the next one starts after half of them.
PASSAGE = 64
STRIDE = PASSAGE // 2
#: Items of similar threshold that share a bound.
BLOCK = 16
#: Most items in one broadcast index; more are searched in further passes.
INDEX_ITEMS = 20_000
#: Items of fewer words must occur as a whole.
LEAST_WORDS = 8
_K1, _B = 1.2, 0.75
_CELLS = 1 << 21


@dataclass(frozen=True)
class Index:
    """Inverted index in three levels: terms, their blocks, and the items in each block."""

    items: np.ndarray
    thresholds: np.ndarray
    terms: np.ndarray
    term_bound: np.ndarray
    term_start: np.ndarray
    block: np.ndarray
    block_bound: np.ndarray
    block_start: np.ndarray
    posting: np.ndarray
    impact: np.ndarray
    block_threshold: np.ndarray
    #: word triples of each item's question and answer
    triples: tuple[tuple[np.ndarray, np.ndarray], ...]
    #: word hashes of each short item, none for longer ones
    short: tuple[np.ndarray, ...]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start to its end, and which range each is from."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes), owner


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence or line is its answer; an item of one sentence has none."""
    parts = re.split(r"(?<=[.?!])\s+|\n+", text.strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


def build_index(ids: list[int], texts: list[str], share: float) -> Index:
    words = hash_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
    sizes = np.diff(words.offsets)
    terms, word_term = np.unique(words.hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), sizes)
    pairs, counts = np.unique(word_term.astype(np.int64) * len(ids) + owner, return_counts=True)
    term, item = pairs // max(len(ids), 1), pairs % max(len(ids), 1)
    in_items = np.bincount(term, minlength=len(terms))
    rarity = np.log(1 + (len(ids) - in_items + 0.5) / (in_items + 0.5))
    norm = _K1 * (1 - _B + _B * sizes / max(sizes.mean() if len(ids) else 1, 1))
    impact = rarity[term] * counts * (_K1 + 1) / (counts + norm[item])
    # a copied item shares at least this many of its words in a row with some passage
    run, thresholds = STRIDE + 1, np.full(len(ids), np.inf)
    for i, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:], strict=True)):
        for start in range(a, max(a, b - run) + 1, STRIDE) if b > a else ():
            own = np.unique(word_term[start:min(start + run, b)])
            value = impact[np.searchsorted(pairs, own.astype(np.int64) * len(ids) + i)].sum()
            thresholds[i] = min(thresholds[i], share * value)
    # items of similar threshold come together in blocks
    order = np.argsort(thresholds, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    by_rank = np.lexsort((rank[item], term))
    term, item, impact = term[by_rank], rank[item][by_rank], impact[by_rank]
    entry = term * (len(ids) // BLOCK + 1) + item // BLOCK
    block_start = np.flatnonzero(np.diff(entry, prepend=-1))
    block_bound = np.maximum.reduceat(impact, block_start) if len(impact) else impact
    term_start = np.searchsorted(term[block_start], np.arange(len(terms) + 1))
    thresholds = thresholds[order]
    return Index(
        np.asarray(ids, np.int64)[order], thresholds, terms,
        np.maximum.reduceat(block_bound, term_start[:-1]) if len(terms) else block_bound, term_start,
        (item // BLOCK)[block_start], block_bound, np.append(block_start, len(item)), item, impact, thresholds[::BLOCK],
        tuple(_triples(texts[i]) for i in order),
        tuple(words.hashes[words.offsets[i]:words.offsets[i + 1] if sizes[i] < LEAST_WORDS else words.offsets[i]] for i in order))


def _in_a_row(run: np.ndarray, words: np.ndarray) -> bool:
    """Whether ``run`` occurs in ``words`` without a gap."""
    starts = np.arange(max(len(words) - len(run) + 1, 0))
    for k, word in enumerate(run):
        starts = starts[words[starts + k] == word]
    return len(starts) > 0


def _triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Word triples of an item that end in its question, and those that end in its answer."""
    question, _ = question_and_answer(text)
    triples, _ = shingles(hash_words(pa.array([text]), NOT_ALPHANUMERIC), 3)
    asked = max(len(hash_words(pa.array([question]), NOT_ALPHANUMERIC).hashes) - 2, 0)
    return triples[:asked], triples[asked:]


def retrieve(index: Index, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, item's place in the index, score) of every passage and item at or above the threshold."""
    if not len(index.terms) or not len(words.hashes):
        return
    place = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
    known = index.terms[place] == words.hashes
    bounds = np.concatenate([[0], np.cumsum(np.where(known, index.term_bound[place], 0))])
    sizes = np.diff(words.offsets)
    passages = np.where(sizes > 0, np.maximum(1, -(-(sizes - STRIDE) // STRIDE)), 0)
    number, text = _ranges(np.zeros(len(sizes), np.int64), passages)
    start = words.offsets[text] + number * STRIDE
    end = np.minimum(start + PASSAGE, words.offsets[text + 1])
    likely = np.flatnonzero(bounds[end] - bounds[start] >= index.thresholds[0] - 1e-6)
    # where the same word stood before, so that a passage counts each of its words once
    same = np.repeat(np.arange(len(sizes)), sizes) * len(index.terms) + place
    order = np.argsort(same, kind="stable")
    before = np.full(len(place), -1)
    before[order[1:]] = np.where(same[order[1:]] == same[order[:-1]], order[:-1], -1)
    blocks = len(index.block_threshold)
    for some in np.array_split(likely, -(-len(likely) * blocks // _CELLS)) if len(likely) else ():
        at, passage = _ranges(start[some], end[some])
        fresh = known[at] & (before[at] < start[some][passage])
        passage, term = passage[fresh], place[at[fresh]]
        entry, of = _ranges(index.term_start[term], index.term_start[term + 1])
        cell = passage[of] * blocks + index.block[entry]
        total = np.bincount(cell, index.block_bound[entry], len(some) * blocks)
        open_cells = total >= np.tile(index.block_threshold, len(some)) - 1e-6
        kept = open_cells[cell]
        posting, of_entry = _ranges(index.block_start[entry[kept]], index.block_start[entry[kept] + 1])
        pair = passage[of][kept][of_entry] * len(index.items) + index.posting[posting]
        pairs, of_pair = np.unique(pair, return_inverse=True)
        score = np.bincount(of_pair, index.impact[posting], len(pairs))
        item = pairs % len(index.items)
        good = score >= index.thresholds[item] - 1e-6
        yield text[some[pairs[good] // len(index.items)]], item[good], score[good]


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", share: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) of every document that holds an item.

    One row per document row and item, with the best passage's score. Case and punctuation don't
    matter. An item of under LEAST_WORDS words is held only where all of them occur in a row.
    Null texts and ids of items are left out; repeated items give repeated rows. Null and empty
    documents hold nothing. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = docs.sparkSession.createDataFrame([], _RESULT)
    for index in _indexes(items, item_col, item_text_col, share):
        found = found.union(rows.mapInArrow(lambda b, index=index: _search(b, index.value, overlap), _RESULT))
    return found


def without_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", share: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """The rows of ``docs`` in which ``find_leaks`` finds no item, with all their columns."""
    for index in _indexes(items, item_col, item_text_col, share):
        docs = docs.mapInArrow(lambda b, index=index: _clean(b, text_col, index.value, overlap), docs.schema)
    return docs


def _indexes(items: DataFrame, item_col: str, text_col: str, share: float) -> Iterator[Broadcast[Index]]:
    """Broadcast indexes over all items, each over about half of INDEX_ITEMS at most."""
    usable = items.where(F.col(item_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(item_col).cast("long").alias("item_id"), F.col(text_col).alias("text"))
    parts = max(1, -(-2 * usable.count() // INDEX_ITEMS))
    for part in range(parts):
        own = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow().sort_by("item_id")
        yield items.sparkSession.sparkContext.broadcast(
            build_index(own["item_id"].to_pylist(), own["text"].to_pylist(), share))


_RESULT = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _leaks(texts: pa.Array, index: Index, overlap: float) -> list[tuple[int, int, float, float, float]]:
    """(text, item, score, question overlap, answer overlap) of all verified items."""
    words = hash_words(texts, NOT_ALPHANUMERIC)
    best: dict[tuple[int, int], float] = {}
    for found in retrieve(index, words):
        for text, item, score in zip(*(x.tolist() for x in found), strict=True):
            best[text, item] = max(score, best.get((text, item), 0))
    rows, last, triples = [], -1, np.zeros(0, np.uint64)
    for (text, item), score in sorted(best.items()):
        if last != text:
            a, b = words.offsets[text], words.offsets[text + 1]
            last, triples = text, np.unique(shingles(Words(words.hashes[a:b], np.array([0, b - a]), words.starts[a:b]), 3)[0])
        if len(index.short[item]):
            if _in_a_row(index.short[item], words.hashes[a:b]):
                rows.append((text, int(index.items[item]), score, 1.0, 1.0))
            continue
        question, answer = (float(np.isin(x, triples).mean()) if len(x) else 1.0 for x in index.triples[item])
        if min(question, answer) >= overlap:
            rows.append((text, int(index.items[item]), score, question, answer))
    return rows


def _search(batches: Iterator[pa.RecordBatch], index: Index, overlap: float) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int64(), *[pa.float64()] * 3]
    for batch in (part for whole in batches for part in slices(whole, "text")):
        rows = _leaks(batch["text"], index, overlap)
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 5, types, strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(columns[0]), *columns[1:]],
                                         ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])


def _clean(batches: Iterator[pa.RecordBatch], text_col: str, index: Index, overlap: float) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, text_col)):
        clean = np.ones(batch.num_rows, bool)
        clean[[row[0] for row in _leaks(batch[text_col], index, overlap)]] = False
        yield batch.filter(pa.array(clean))
