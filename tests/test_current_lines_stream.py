"""Merging invoice-line batches: late, repeated and interrupted ones, on small rows built here."""

from __future__ import annotations

import pytest

from grantlens.operators import versions as ver
from grantlens.sources.schemas import SCHEMAS
from grantlens.streaming import jobs as stream


def lines(spark, rows):
    """Invoice lines made up for the test from (project, stage, version, line)."""
    schema = SCHEMAS["invoice_lines"]
    full = [{"n_proj": p, "fase": stage, "n_doc": version, "n_linha": n, "tipo": "FT"} for p, stage, version, n in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in full], schema)


def stored(spark, table):
    return sorted((r.n_proj, r.fase, r.n_doc, r.n_linha) for r in stream.current_lines(spark, table).collect())


BATCHES = [
    [(1, "APPI", "9", 1), (1, "APPI", "9", 2), (2, "APPI", "1", 1), (3, "APPI", "1", 1)],
    [(1, "APPI", "10", 1), (2, "FACIE", "unreadable", 1), (4, "APPI", "2", 1)],
    # an older version and an interim row of a closed project arrive late
    [(1, "APPI", "9", 3), (2, "APPI", "7", 1), (4, "APPI", "2", 2)],
    [(2, "FACIE", "1", 5), (4, "APPI", "2", 2)],
]


def expected(spark, batches):
    rows = lines(spark, [r for b in batches for r in b])
    return sorted((r.n_proj, r.fase, r.n_doc, r.n_linha) for r in ver.current_invoice_lines(rows).collect())


def test_every_batch_leaves_the_table_that_all_rows_give(spark, tmp_path):
    table = str(tmp_path / "table")
    for i, batch in enumerate(BATCHES):
        stream.upsert_batch(spark, table, lines(spark, batch), i)
        assert stored(spark, table) == expected(spark, BATCHES[:i + 1])
        # the same batch again, under its own number
        stream.upsert_batch(spark, table, lines(spark, batch), i)
        assert stored(spark, table) == expected(spark, BATCHES[:i + 1])
    # and an old one under a new number
    stream.upsert_batch(spark, table, lines(spark, BATCHES[0]), len(BATCHES))
    assert stored(spark, table) == expected(spark, BATCHES)


def test_stream_resumes_after_a_batch_that_failed(spark, tmp_path, monkeypatch):
    table, source, checkpoint = (str(tmp_path / name) for name in ("table", "source", "checkpoint"))
    for i, batch in enumerate(BATCHES):
        lines(spark, batch).coalesce(1).write.parquet(f"{source}/batch_{i}")
    upsert = stream.upsert_batch

    def stop_after_writing(session, path, batch, batch_id):
        upsert(session, path, batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped before the batch was committed")

    monkeypatch.setattr(stream, "upsert_batch", stop_after_writing)
    with pytest.raises(Exception, match="stopped before"):
        stream.current_lines_upsert_stream(spark, f"{source}/batch_*", checkpoint, table).awaitTermination()
    monkeypatch.setattr(stream, "upsert_batch", upsert)
    stream.current_lines_upsert_stream(spark, f"{source}/batch_*", checkpoint, table).awaitTermination()
    assert stored(spark, table) == expected(spark, BATCHES)
