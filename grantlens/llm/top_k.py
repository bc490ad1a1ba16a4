"""Exact nearest neighbours by inner product with the threshold algorithm.

Vectors are searched in blocks. Each block has one list per dimension, sorted by component. A
query reads all lists from the end that suits its sign, a few ranks at a time, and scores every
vector that it meets. What the current ranks would add up to bounds every vector not met yet, so
the search of a block ends once that bound is below the query's k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SCALE = 256
#: Queries broadcast at a time; more take further passes over the vectors.
QUERIES = 8_192
BLOCK_ROWS = 4_096
_FIRST_RANKS = 16


def search(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows of every row for which ``is_query`` holds.

    Components count as floor(256 * x); the score is their integer inner product. Ties go to the
    smaller id. Rows without an id, and vectors that are null or hold null or non-finite
    components, take no part. A shorter vector counts as filled up with zeros. Of query rows
    that repeat an id the first by its components is asked; candidate rows that repeat one each
    take a rank. A query with fewer than k other rows gets them all.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    queries = rows.where("asks").select("vec_id", "vector")
    passes = max(1, -(-2 * queries.count() // QUERIES))
    schema = "query_id long, vec_id long, score long"
    found = vectors.sparkSession.createDataFrame([], schema)
    for turn in range(passes):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == turn).orderBy("vec_id", "vector").toArrow()
        shared = vectors.sparkSession.sparkContext.broadcast(_first_of_each(*_numbers(own.combine_chunks())))
        found = found.union(rows.select("vec_id", "vector").mapInArrow(lambda b, q=shared: _search(b, *q.value, k), schema))
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _first_of_each(ids: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ids, first = np.unique(ids, return_index=True)
    return ids, matrix[first]


def _numbers(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and whole-number components of the usable vectors."""
    column = rows["vector"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.list_(pa.float64()))
    sizes = np.diff(np.asarray(column.offsets))
    present = np.asarray(column.is_valid())
    sizes = np.where(present, sizes, 0)
    matrix = np.zeros((len(column), sizes.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    usable = present & np.isfinite(matrix).all(1)
    return rows["vec_id"].to_numpy()[usable], np.floor(SCALE * matrix[usable])


def _search(batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in query_ids]
    for batch in batches:
        for row in range(0, batch.num_rows, BLOCK_ROWS):
            ids, matrix = _numbers(batch.slice(row, BLOCK_ROWS))
            if len(ids) and len(query_ids):
                width = max(matrix.shape[1], queries.shape[1])
                matrix, asked = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (matrix, queries))
                order = np.argsort(matrix, 0)
                lists = np.take_along_axis(matrix, order, 0)
                best = [threshold_search(ids, matrix, order, lists, own, q, k, b) for own, q, b in zip(query_ids, asked, best, strict=True)]
    sizes = [len(ids) for ids, _ in best]
    if sum(sizes):
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(query_ids, sizes)), pa.array(np.concatenate([ids for ids, _ in best])),
            pa.array(np.concatenate([scores for _, scores in best]).astype(np.int64))], ["query_id", "vec_id", "score"])


def threshold_search(ids: np.ndarray, matrix: np.ndarray, order: np.ndarray, lists: np.ndarray, own: int, query: np.ndarray,
                     k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge a block's best rows for one query into ``best`` (ids and scores, best first).

    order and lists hold each dimension's rows and components in ascending order.
    """
    up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
    met, rank, ranks, n = np.zeros(len(ids), bool), 0, _FIRST_RANKS, len(ids)
    while rank < n:
        end = min(rank + ranks, n)
        fresh = np.zeros(n, bool)
        fresh[order[n - end:n - rank, up]] = True
        fresh[order[rank:end, down]] = True
        if end == n:
            fresh[:] = True
        rows = np.flatnonzero(fresh & ~met)
        met |= fresh
        rows = rows[ids[rows] != own]
        all_ids = np.concatenate([best[0], ids[rows]])
        scores = np.concatenate([best[1], matrix[rows] @ query])
        top = np.lexsort((all_ids, -scores))[:k]
        best = all_ids[top], scores[top]
        bound = lists[n - end, up] @ query[up] + lists[end - 1, down] @ query[down]
        if len(top) == k and best[1][-1] > bound:
            break
        rank, ranks = end, ranks * 2
    return best
