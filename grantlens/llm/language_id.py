"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.words import slices, text_bytes

SIZES = (2, 3)
BITS = 15
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each n-gram bucket (rows) in each language (columns)."""

    languages: tuple[str, ...]
    log_chances: np.ndarray
    log_shares: np.ndarray


@lru_cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space for what is no letter."""
    table = np.full(0x110000, 0x20, np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            table[i] = ord(low) if len(low := c.lower()) == 1 else i
    return table


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters and spaces of all texts in a row, and where each text starts."""
    data, starts = text_bytes(texts)
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return _letters()[points], heads[starts]


def _buckets(letters: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram size, the bucket at each code point; the last one is for n-grams cut by a text's end."""
    factors = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
    for k, size in enumerate(SIZES):
        mixed = letters * factors[0]
        for j in range(1, size):
            mixed[:-j] += letters[j:] * factors[j]
        bucket = ((mixed ^ (mixed >> np.uint32(15))) * factors[2] >> np.uint32(32 - BITS)).astype(np.int32) + (k << BITS)
        for j in range(1, size):
            bucket[np.maximum(starts[1:] - j, starts[:-1])[np.diff(starts) > 0]] = len(SIZES) << BITS
        yield bucket


def fit(examples: DataFrame, text_col: str, lang_col: str, smoothing: float = 0.5) -> LanguageModel:
    """Count n-grams per language over labelled examples, of which the caller bounds the number.

    Each task adds up its own counts first. The driver gets one count per language and bucket.
    Rows without a language are left out.
    """
    rows = examples.where(F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    width = (len(SIZES) << BITS) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in (part for whole in batches for part in slices(whole, "text")):
            letters, starts = _code_points(batch["text"])
            langs = batch["lang"].to_pylist()
            for bucket in _buckets(letters, starts):
                for i, lang in enumerate(langs):
                    total = totals.setdefault(lang, np.zeros(width, np.int64))
                    np.add.at(total, bucket[starts[i]:starts[i + 1]], 1)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used),
                                              pa.array(total[used])], ["lang", "bucket", "n"])

    counts = (rows.mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    shares = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(shares))
    table = np.full((width, len(languages)), smoothing)
    if counts.num_rows:
        column = np.searchsorted(languages, counts["lang"].to_pylist())
        table[counts["bucket"].to_numpy(), column] += counts["n"].to_numpy()
    for k in range(len(SIZES)):
        table[k << BITS:(k + 1) << BITS] /= table[k << BITS:(k + 1) << BITS].sum(0)
    chances = np.log(table)
    chances[-1] = 0
    return LanguageModel(languages, chances.astype(np.float32), np.log(np.array([shares[x] for x in languages], float)))


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row: the likeliest learned language and its probability.

    Texts that are null or have no letter get ``und`` and 0, as do all texts if no language was
    learned. Ties go to the first language by name. Ids are passed through, null and repeated ones too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in (part for whole in batches for part in slices(whole, "text", 1 << 19)):
            letters, starts = _code_points(batch["text"])
            rows = np.flatnonzero(np.diff(starts))
            known, sums = np.zeros(batch.num_rows, bool), np.tile(own.log_shares, (batch.num_rows, 1))
            if len(rows) and own.languages:
                known[rows] = np.logical_or.reduceat(letters != 0x20, starts[:-1][rows])
                for bucket in _buckets(letters, starts):
                    for k in range(len(own.languages)):
                        sums[rows, k] += np.add.reduceat(own.log_chances[:, k][bucket], starts[:-1][rows], dtype=np.float64)
            names, chance = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if known.any():
                best = sums.argmax(1)
                chance = np.where(known, 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1), 0)
                names = [own.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(chance)],
                                             ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(apply, "doc_id long, lang_pred string, score double")
