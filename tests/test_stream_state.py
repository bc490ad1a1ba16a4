"""Streams that keep state: how it is split, and that repeated and late rows count once."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from grantlens.sources.schemas import SCHEMAS
from grantlens.streaming import jobs as stream


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "61")
    yield "61"
    spark.conf.set("spark.sql.shuffle.partitions", before)


def land(spark, table, rows, path):
    """Write rows made up for the test, given as dicts."""
    schema = SCHEMAS[table]
    spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).coalesce(1).write.parquet(path)


def state_partitions(checkpoint, operator=0):
    return sum(p.name.isdigit() for p in Path(checkpoint, "state", str(operator)).iterdir())


def test_supplier_spend_state_follows_the_cluster_size(spark, tmp_path, many_partitions):
    line = {"n_proj": 1, "fase": "APPI", "n_doc": "1", "doc_nif": "500000000.0", "extraido_em": datetime(2020, 3, 9), "desp_eleg": Decimal("2.50")}
    land(spark, "invoice_lines", [line | {"n_linha": 1}, line | {"n_linha": 2}], f"{tmp_path}/in/batch_0")
    land(spark, "invoice_lines", [line | {"n_linha": 2}, line | {"n_linha": 3, "desp_eleg": None}], f"{tmp_path}/in/batch_1")
    stream.supplier_spend_stream(spark, f"{tmp_path}/in/batch_*", f"{tmp_path}/check", f"{tmp_path}/log").awaitTermination()
    assert [tuple(r) for r in stream.supplier_spend(spark, f"{tmp_path}/log").select("supplier_nif", "month", "n_lines", "claimed").collect()] == [
        ("500000000", date(2020, 3, 1), 3, Decimal("5.00"))]
    assert state_partitions(f"{tmp_path}/check", 0) == state_partitions(f"{tmp_path}/check", 1) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == many_partitions


def test_claim_dates_state_follows_the_cluster_size(spark, tmp_path, many_partitions):
    for i, (number, text) in enumerate([(2, "2020-01-05"), (1, "2020-09-09")]):
        land(spark, "claim_events", [{"n_proj": 1, "n_doc": 1, "n_linha": number, "evt_data": text}], f"{tmp_path}/in/batch_{i}")
    stream.claim_dates_stream(spark, f"{tmp_path}/in/batch_*", f"{tmp_path}/check", f"{tmp_path}/log").awaitTermination()
    assert [(r.n_linha, r.claim_date) for r in stream.claim_dates(spark, f"{tmp_path}/log").collect()] == [(2, datetime(2020, 1, 5))]
    assert state_partitions(f"{tmp_path}/check") == spark.sparkContext.defaultParallelism
