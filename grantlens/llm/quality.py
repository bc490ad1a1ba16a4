"""Text quality by a factorisation machine.

A document is a set of features: its hashed words, bins of structure statistics (shares of
capitals, digits, symbols and spaces, word lengths, repetition) and bins of numeric metadata.
The machine learns a weight and a short vector per feature. The sum over all feature pairs of
their vectors' inner products is half of (the squared sum less the sum of squares), so a
document is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.words import hash_words, slices, text_bytes

WORD_BUCKETS = 1 << 14
BINS = 16
FACTORS = 8
#: Byte classes whose share of the text is a statistic; other ASCII bytes are symbols.
_CLASSES = [
    range(ord("a"), ord("z") + 1), range(ord("A"), ord("Z") + 1), range(ord("0"), ord("9") + 1),
    b" \t", b"\r\n", b".,;:'\"?()-", b"!", range(128, 256),
]


@dataclass(frozen=True)
class QualityModel:
    """bias, one weight per feature and one row of FACTORS numbers per feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    metadata: tuple[str, ...] = ()


def _bins(values: np.ndarray) -> np.ndarray:
    """Bins of shares from 0 to 1, finer towards 0."""
    return np.clip(np.sqrt(np.nan_to_num(values)) * BINS, 0, BINS - 1).astype(np.int64)


def _statistics(batch: pa.RecordBatch, metadata: Sequence[str], text_col: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bins of each row's statistics, and the row and bucket of each of its distinct words."""
    data, starts = text_bytes(batch[text_col])
    words = hash_words(batch[text_col])
    size, counts = np.maximum(np.diff(starts), 1), np.diff(words.offsets)
    classes = np.full(256, len(_CLASSES), np.uint8)
    for k, members in enumerate(_CLASSES):
        classes[list(members)] = k
    kinds, shares = classes[data], []
    heads = np.flatnonzero(np.diff(starts))
    for k in range(len(_CLASSES) + 1):
        total = np.zeros(batch.num_rows)
        if len(heads):
            total[heads] = np.add.reduceat(kinds == k, starts[:-1][heads], dtype=np.int64)
        shares.append(_bins(total / size))
    row = np.repeat(np.arange(batch.num_rows), counts)
    distinct = np.unique(row * WORD_BUCKETS + (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64))
    rows, buckets = distinct // WORD_BUCKETS, distinct % WORD_BUCKETS
    varied = np.bincount(rows, minlength=batch.num_rows) / np.maximum(counts, 1)
    logs = [np.log2(1 + counts), size / np.maximum(counts, 1)]
    for name in metadata:
        value = batch[name].cast(pa.float64()).to_numpy(zero_copy_only=False)
        logs.append(np.where(np.isfinite(value), np.log2(2 + np.abs(np.nan_to_num(value))), 0))
    columns = [*shares, _bins(varied ** 2), *(np.clip(x, 0, BINS - 1).astype(np.int64) for x in logs)]
    return np.stack(columns, 1), rows, buckets


def _features(batch: pa.RecordBatch, metadata: Sequence[str], text_col: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, value) of every feature, by row. A row's word features have length 1 together."""
    bins, rows, buckets = _statistics(batch, metadata, text_col)
    n, width = bins.shape
    of_bins = WORD_BUCKETS + np.arange(width) * BINS + bins
    length = np.sqrt(np.bincount(rows, minlength=n))
    row = np.concatenate([np.repeat(np.arange(n), width), rows])
    order = np.argsort(row, kind="stable")
    feature = np.concatenate([of_bins.ravel(), buckets])[order]
    value = np.concatenate([np.full(n * width, width ** -0.5), 1 / length[rows]]).astype(np.float32)[order]
    return row[order], feature, value


def _sums(model: QualityModel, feature: np.ndarray, value: np.ndarray, starts: np.ndarray):
    """Each row's raw score, and the sums of its features' scaled vectors."""
    scaled = model.vectors[feature] * value[:, None]
    total = np.add.reduceat(scaled, starts)
    pairs = (total ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(1) / 2
    return model.bias + np.add.reduceat(model.weights[feature] * value, starts) + pairs, total


def fit(examples: DataFrame, text_col: str, label_col: str, metadata: Sequence[str] = (), steps: int = 1500,
        rate: float = 0.1, seed: int = 5) -> QualityModel:
    """Fit on a bounded table of examples with labels 0 and 1 (others and nulls are left out).

    Executors compute the features; the driver gathers those of all examples, so their number
    must be bounded by the caller. It then takes about ``steps`` gradient steps of 64 examples.
    """
    metadata = tuple(metadata)
    width = WORD_BUCKETS + BINS * (len(_CLASSES) + 4 + len(metadata))
    rows = examples.where(F.col(label_col).isin(0, 1)).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"), *metadata)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            row, feature, value = _features(batch, metadata, "text")
            ends = np.searchsorted(row, np.arange(1, batch.num_rows))
            yield pa.RecordBatch.from_arrays([
                batch["label"],
                pa.array([x.astype(np.int32).tobytes() for x in np.split(feature, ends)], pa.binary()),
                pa.array([x.tobytes() for x in np.split(value, ends)], pa.binary()),
            ], ["label", "features", "values"])

    table = rows.mapInArrow(encode, "label int, features binary, values binary").toArrow()
    table = table.sort_by([("features", "ascending"), ("label", "ascending")])
    labels = table["label"].to_numpy().astype(np.float32)
    features = [np.frombuffer(x, np.int32) for x in table["features"].to_pylist()]
    values = [np.frombuffer(x, np.float32) for x in table["values"].to_pylist()]
    draw = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    state = np.zeros((width, FACTORS + 1), np.float32)
    state[:, 1:] = draw.normal(0, 0.05, (width, FACTORS))
    bias, seen = float(np.log(share / (1 - share))), np.full(state.shape, 1e-6, np.float32)
    parts = max(1, len(labels) // 64)
    for _ in range(-(-steps // parts) if len(labels) else 0):
        for own in np.array_split(draw.permutation(len(labels)), parts):
            feature, value = np.concatenate([features[i] for i in own]), np.concatenate([values[i] for i in own])
            sizes = np.array([len(features[i]) for i in own])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            raw, total = _sums(QualityModel(bias, state[:, 0], state[:, 1:]), feature, value, starts)
            error = (1 / (1 + np.exp(-raw)) - labels[own]).astype(np.float32) / len(own)
            each = np.repeat(error, sizes) * value
            slope = np.empty((len(feature), FACTORS + 1), np.float32)
            slope[:, 0] = each
            slope[:, 1:] = each[:, None] * (np.repeat(total, sizes, 0) - state[feature, 1:] * value[:, None])
            touched, place = np.unique(feature, return_inverse=True)
            step = np.stack([np.bincount(place, x, len(touched)) for x in slope.T], 1) + 1e-6 * state[touched]
            seen[touched] += step ** 2
            state[touched] -= rate * step / np.sqrt(seen[touched])
            bias -= rate * float(error.sum())
    return QualityModel(bias, state[:, 0].copy(), state[:, 1:].copy(), metadata)


def _chances(batch: pa.RecordBatch, model: QualityModel, text_col: str) -> np.ndarray:
    row, feature, value = _features(batch, model.metadata, text_col)
    raw, _ = _sums(model, feature, value, np.searchsorted(row, np.arange(batch.num_rows)))
    return 1 / (1 + np.exp(-raw.astype(np.float64)))


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row: the probability of label 1.

    Null and empty texts are scored by their statistics alone. Ids are passed through, null
    and repeated ones too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text_col)):
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(_chances(batch, shared.value, text_col))], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), text_col, *model.metadata)
    return rows.mapInArrow(apply, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text_col)):
            yield batch.filter(pa.array(_chances(batch, shared.value, text_col) >= threshold))

    return docs.mapInArrow(apply, docs.schema)
