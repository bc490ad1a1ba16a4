"""Packing of documents into training sequences by conflict-constrained best fit.

Every sequence (bin) has the same capacity. Documents longer than that are cut into pieces.
Pieces are placed longest first, each into the bin that it fills best among those that hold
neither its source nor its duplicate cluster yet: bins are kept in the order of their free
space, with a bitmap of the sources and one of the clusters that they hold, and the search
goes on from the first bin with enough room until it meets one without a conflict.

Only ids and lengths are shuffled. Pieces are dealt out evenly over groups of bounded size by
a hash of their row, never by source or cluster, and each group is packed on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.staging import stage

GROUP_ROWS = 8_000
_STEP = 256


def pack(docs: DataFrame, id_col: str, length_col: str, source_col: str, cluster_col: str, capacity: int,
         group_rows: int = GROUP_ROWS) -> DataFrame:
    """Place every document: (doc_id, piece, start, length, bin_id, position).

    start and length say which part of the document a piece is, bin_id and position where it
    lies. Two pieces of one source or of one cluster never share a bin; null sources and
    clusters conflict with nothing. Null, zero and negative lengths give one piece of length 0.
    Null and repeated ids are placed like others. ``group_rows`` is the mean number of pieces
    packed together; more fill bins better but need more memory.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    length = F.greatest(F.coalesce(F.col(length_col), F.lit(0)).cast("long"), F.lit(0))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), length.alias("total"),
                       F.xxhash64(source_col).alias("source"), F.col(source_col).isNotNull().alias("has_source"),
                       F.xxhash64(cluster_col).alias("cluster"), F.col(cluster_col).isNotNull().alias("has_cluster"),
                       F.monotonically_increasing_id().alias("row"))
    last = F.greatest(F.floor((F.col("total") - 1) / capacity), F.lit(0)).cast("long")
    pieces = stage(rows.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last))).select(
        "doc_id", "piece", (F.col("piece") * capacity).alias("start"),
        F.least(F.col("total") - F.col("piece") * capacity, F.lit(capacity).cast("long")).alias("length"),
        F.when(F.col("has_source"), F.col("source")).alias("source"),
        F.when(F.col("has_cluster"), F.col("cluster")).alias("cluster"), "row"), "pieces")
    groups = max(1, -(-pieces.count() // group_rows))
    dealt = pieces.withColumn("dealt", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))
    schema = "doc_id long, piece long, start long, length long, bin_id long, position long"
    return dealt.groupBy("dealt").applyInArrow(lambda key, table: _pack_group(key[0].as_py(), table, capacity), schema)


def _pack_group(group: int, table: pa.Table, capacity: int) -> pa.Table:
    table = table.sort_by([("length", "descending"), ("row", "ascending"), ("piece", "ascending")])
    bins, positions = best_fit(table["length"].to_numpy(), _numbers(table["source"]), _numbers(table["cluster"]), capacity)
    placed = table.select(["doc_id", "piece", "start", "length"])
    return placed.append_column("bin_id", pa.array((group << 32) + bins)).append_column("position", pa.array(positions))


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    """Values numbered from 0; -1 for nulls and for values that occur once, which can't conflict."""
    codes = column.combine_chunks().dictionary_encode()
    codes = np.asarray((codes.chunk(0) if isinstance(codes, pa.ChunkedArray) else codes).indices.fill_null(-1))
    repeated = np.flatnonzero(np.bincount(codes[codes >= 0], minlength=1) > 1)
    numbers = np.full(len(codes), -1)
    place = np.searchsorted(repeated, codes)
    found = (place < len(repeated)) & (codes >= 0)
    found[found] = repeated[place[found]] == codes[found]
    numbers[found] = place[found]
    return numbers


def best_fit(lengths: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and position of every piece, taken in the given order. Conflict numbers below 0 conflict with nothing."""
    n = len(lengths)
    free = np.empty(n, np.int64)  # of the bins in order of their free space
    order = np.empty(n, np.int64)  # which bin that is
    held = [np.zeros((n, (max(x.max(initial=-1), 0) >> 6) + 1), np.uint64) for x in (sources, clusters)]
    bins, positions, used = np.empty(n, np.int64), np.empty(n, np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        bits = [(h[:, x >> 6], np.uint64(1 << (x & 63))) for h, x in zip(held, (int(sources[i]), int(clusters[i])), strict=True) if x >= 0]
        at = int(np.searchsorted(free[:used], length))
        while at < used:
            some = order[at:min(at + _STEP, used)]
            clash = np.zeros(len(some), bool)
            for bitmap, bit in bits:
                clash |= bitmap[some] & bit != 0
            if not clash.all():
                at += int(clash.argmin())
                break
            at += len(some)
        if at < used:
            own, left = int(order[at]), int(free[at])
        else:
            own, left = used, capacity
            used += 1
        bins[i], positions[i] = own, capacity - left
        for bitmap, bit in bits:
            bitmap[own] |= bit
        # the bin moves down to its new place in the order
        to = int(np.searchsorted(free[:at], left - length))
        free[to + 1:at + 1], order[to + 1:at + 1] = free[to:at].copy(), order[to:at].copy()
        free[to], order[to] = left - length, own
    return bins, positions
