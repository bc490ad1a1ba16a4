"""Ranked search of documents by words, pipelined over partitions of the terms.

1. One pass over the texts writes an index of the terms that the queries ask for. Documents lie
   in slices of bounded size, so that no term's list grows into one task.
2. Terms are dealt to a few owners, the rarest to the first. The queries go from owner to owner
   and carry an accumulator for each document that they may still return. An owner meets them
   slice by slice in a cogroup and adds what its terms contribute, in whole numbers.
3. After each owner, the k-th highest sum so far is a bound that the final k-th can't fall
   below. Documents that can't reach it, whatever the remaining terms add, are not carried on.
   So the ranking is exact, while frequent terms only touch the few documents left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.llm.staging import stage
from grantlens.llm.words import NOT_ALPHANUMERIC, hash_words, slices

OWNERS = 4
#: Bytes of text in a slice; a longer document has one of its own.
SLICE_BYTES = 1 << 23
#: A term adds its weight times what its frequency in the document makes of 0 to SCALE.
SCALE = 1_000_000
_INDEX = "slice long, ids array<long>, lengths binary, terms binary, docs binary, counts binary"
_CARRIED = "slice long, query int, doc int, doc_id long, score long, leading boolean"


class Queries(NamedTuple):
    """Distinct terms of all queries; query i has those at terms[starts[i]:starts[i + 1]]."""

    vocabulary: np.ndarray
    terms: np.ndarray
    starts: np.ndarray


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: (item_id, rank, doc_id, score).

    A term is a run of letters, digits and characters beyond ASCII, with A-Z in lower case. A
    document's score is the sum of weight x saturation over the query's terms, once each: the
    weight falls with the documents that hold the term, the saturation grows with how often this
    document does and falls with its length. Only scores above 0 are returned, equal ones by
    ascending id, ids of null last. Queries and documents without terms find nothing and are not
    found. Every row counts as a document or query of its own, also if its id is null or
    repeated. Other columns are not read. The queries' terms are held by the driver
    and every task; the documents never are.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id_col).alias("item_id"), F.col(query_text_col).cast("string").alias("text")).toArrow()
    plan = _queries(asked["text"].combine_chunks())
    shared = spark.sparkContext.broadcast(plan)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    index = stage(texts.mapInArrow(lambda b: _index(b, shared.value.vocabulary), _INDEX), "index")
    held, documents, words = _statistics(index, len(plan.vocabulary))
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    owner = np.empty(len(held), np.int64)
    owner[np.argsort(held, kind="stable")] = np.arange(len(held)) * OWNERS // max(len(held), 1)

    carried = spark.createDataFrame([], _CARRIED)
    bound = np.zeros(len(asked), np.int64)
    for turn in range(OWNERS):
        # the most that each query's later terms can add
        later = np.where(owner > turn, weights, 0)[plan.terms] * SCALE
        rest = np.add.reduceat(np.append(later, 0), plan.starts[:-1]) * (np.diff(plan.starts) > 0) if len(asked) else bound
        own = index.mapInArrow(_owned(np.flatnonzero(owner == turn), documents, words), "slice long, ids array<long>, terms binary, docs binary, adds binary")
        visit = _visit(shared, np.where(owner == turn, weights, 0), bound - rest, k)
        carried = stage(carried.groupBy("slice").cogroup(own.groupBy("slice")).applyInArrow(visit, _CARRIED), f"after-owner-{turn}")
        # Spark keeps each task's best k before it brings them together
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = carried.where("leading").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if turn < OWNERS - 1:
            last = best.where(F.col("rank") == k).select("query", "score").toArrow()
            bound = np.zeros(len(asked), np.int64)
            bound[last["query"].to_numpy()] = last["score"].to_numpy()
    names = spark.createDataFrame(pa.table({"query": pa.array(np.arange(len(asked), dtype=np.int32)), "item_id": asked["item_id"]}))
    return best.join(names, "query").select("item_id", "rank", "doc_id", "score")


def _queries(texts: pa.Array) -> Queries:
    words = hash_words(texts, NOT_ALPHANUMERIC)
    own = [np.unique(words.hashes[a:b]) for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]
    vocabulary = np.unique(words.hashes)
    terms = np.searchsorted(vocabulary, np.concatenate([np.zeros(0, np.uint64), *own]))
    return Queries(vocabulary, terms, np.cumsum([0, *map(len, own)]))


def _index(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each slice: its documents' ids and lengths, and what they hold of ``vocabulary``, by term."""
    number = TaskContext.get().partitionId() << 32
    for batch in (part for whole in batches for part in slices(whole, "text", SLICE_BYTES)):
        batch = batch.take(pc.sort_indices(batch, [("id", "ascending")]))
        words = hash_words(batch["text"], NOT_ALPHANUMERIC)
        lengths = np.diff(words.offsets)
        term = np.searchsorted(vocabulary, words.hashes)
        asked = np.append(vocabulary, np.uint64(0))[term] == words.hashes if len(vocabulary) else np.zeros(len(term), bool)
        pairs, counts = np.unique(term[asked] * len(batch) + np.repeat(np.arange(len(batch)), lengths)[asked], return_counts=True)
        lists = (pa.array([x.astype(np.int32).tobytes()]) for x in (lengths, pairs // len(batch), pairs % len(batch), counts))
        yield pa.RecordBatch.from_arrays([pa.array([number]), pa.ListArray.from_arrays([0, len(batch)], batch["id"]), *lists],
                                         ["slice", "ids", "lengths", "terms", "docs", "counts"])
        number += 1


def _numbers(value: pa.Scalar, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _statistics(index: DataFrame, terms: int) -> tuple[np.ndarray, int, int]:
    """How many documents hold each term, how many have any term at all, and the length of all together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms + 2, np.int64)
        for batch in batches:
            for own, lengths in zip(batch["terms"], batch["lengths"], strict=True):
                held[:terms] += np.bincount(_numbers(own), minlength=terms)
                held[terms:] += (_numbers(lengths) > 0).sum(), _numbers(lengths).sum(dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms + 2)), pa.array(held)], ["term", "held"])

    sums = index.select("terms", "lengths").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).toArrow()
    held = np.zeros(terms + 2, np.int64)
    held[sums["term"].to_numpy()] = sums["held"].to_numpy()
    return held[:terms], int(held[terms]), int(held[terms + 1])


def _owned(own: np.ndarray, documents: int, words: int) -> Callable:
    """Reads the lists of the terms ``own`` from the index, with the saturation of each term in each document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], []]
            for lengths, *lists in zip(*(batch[c] for c in ("lengths", "terms", "docs", "counts")), strict=True):
                term, doc, times = map(_numbers, lists)
                mine = np.isin(term, own)
                term, doc, times = term[mine], doc[mine], times[mine].astype(np.int64)
                norm = 10 + 90 * _numbers(lengths).astype(np.int64) * documents // max(words, 1)
                adds = 1000 * SCALE * times // (1000 * times + 8 * norm[doc])
                for column, values in zip(columns, (term, doc, adds.astype(np.int32)), strict=True):
                    column.append(values.tobytes())
            yield pa.RecordBatch.from_arrays([batch["slice"], batch["ids"], *(pa.array(c, pa.binary()) for c in columns)],
                                             ["slice", "ids", "terms", "docs", "adds"])
    return read


def _visit(shared, weights: np.ndarray, least: np.ndarray, k: int) -> Callable:
    """An owner's work on one slice: add its terms to the accumulators that every query carries there."""
    def visit(carried: pa.Table, own: pa.Table) -> pa.Table:
        queries, out = shared.value, [(*np.zeros((3, 0), np.int64), np.zeros(0, bool))]
        slice_, ids = own["slice"][0].as_py(), own["ids"].combine_chunks().flatten()
        term, doc, adds = (_numbers(own[c][0]) for c in ("terms", "docs", "adds"))
        carried = carried.sort_by("query")
        query, place, before = (carried[c].to_numpy() for c in ("query", "doc", "score"))
        starts = np.searchsorted(query, np.arange(len(least) + 1))
        for q in range(len(least)):
            score = np.zeros(len(ids), np.int64)
            score[place[starts[q]:starts[q + 1]]] = before[starts[q]:starts[q + 1]]
            terms = queries.terms[queries.starts[q]:queries.starts[q + 1]]
            terms = terms[weights[terms] > 0]
            for t, a, b in zip(terms, np.searchsorted(term, terms), np.searchsorted(term, terms, "right"), strict=True):
                score[doc[a:b]] += weights[t] * adds[a:b]
            left = np.flatnonzero((score > 0) & (score >= least[q]))
            leading = np.zeros(len(left), bool)
            leading[np.argsort(-score[left], kind="stable")[:k]] = True
            out.append((np.full(len(left), q), left, score[left], leading))
        query, doc, score, leading = map(np.concatenate, zip(*out, strict=True))
        return pa.table({"slice": np.full(len(doc), slice_), "query": query.astype(np.int32), "doc": doc.astype(np.int32),
                         "doc_id": ids.take(pa.array(doc)), "score": score, "leading": leading})
    return visit
