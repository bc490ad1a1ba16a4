"""Token ids of documents in compressed, checksummed files.

The files are Parquet; a row is a segment of consecutive documents: their ids and token counts,
and the coded blocks of all their token ids (see ``id_coder``). Spark writes and commits them,
so they can lie wherever Spark can write, and a lost executor's part is written again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from grantlens.llm.id_coder import BLOCK_IDS, decode_blocks, encode_blocks
from grantlens.llm.words import slices

#: Ids in a segment, unless a single document has more.
SEGMENT_IDS = 2_048 * BLOCK_IDS
_SEGMENT = "part int, segment int, total long, doc_ids array<long>, counts array<long>, blocks array<binary>"


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Segments of all documents in ascending order of their ids (null first).

    tokenizer_file is a file of the tokenizers library that every executor has. Each document's
    ids end with ``end_id``, so null and empty texts have that one. Repeated ids stay.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = True
        part, segment = TaskContext.get().partitionId(), 0
        names, ids, total = [], [], 0

        def close() -> pa.RecordBatch:
            row = {"part": part, "segment": segment, "total": total, "doc_ids": names, "counts": [len(x) for x in ids],
                   "blocks": encode_blocks(np.concatenate(ids))}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("segment", pa.int32()), ("total", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("counts", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary()))]))

        for batch in (piece for whole in batches for piece in slices(whole, "text", 1 << 19)):
            texts = batch["text"].fill_null("").to_pylist()
            for name, coded in zip(batch["doc_id"].to_pylist(), tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                names.append(name)
                ids.append(np.array([*coded.ids, end_id], np.int32))
                total += len(ids[-1])
                if total >= SEGMENT_IDS:
                    yield close()
                    segment, names, ids, total = segment + 1, [], [], 0
        if names:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(apply, _SEGMENT)


def read_counts(segments: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from its decoded ids.

    start counts the ids of all documents before it. The driver sees one total per file part.
    """
    totals = sorted((r["part"], r["total"]) for r in segments.groupBy("part").agg(F.sum("total").alias("total")).collect())
    starts = np.concatenate([[0], np.cumsum([n for _, n in totals])]).tolist()
    parts = segments.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(totals, starts, strict=False)], "part int, first long")
    earlier = W.partitionBy("part").orderBy("segment").rowsBetween(W.unboundedPreceding, -1)
    places = segments.select("part", "segment", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("within")).join(F.broadcast(parts), "part")
    placed = segments.join(places, ["part", "segment"]).select((F.col("first") + F.col("within")).alias("first"), "doc_ids", "counts", "blocks")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            counts = row["counts"].flatten().to_numpy()
            ids = decode_blocks(row["blocks"].flatten().to_pylist()).astype("<u4")
            ends = np.cumsum(counts)
            checks = [crc32(ids[end - n:end].tobytes()) for end, n in zip(ends, counts, strict=True)]
            yield pa.RecordBatch.from_arrays([row["doc_ids"].flatten(), pa.array(row["first"][0].as_py() + ends - counts), pa.array(counts),
                                              pa.array(checks, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(apply, "doc_id long, start long, n_tokens long, ids_crc32 long")
