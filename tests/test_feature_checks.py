"""Separating power and drift of line features, on small tables that the tests make up."""

from __future__ import annotations

import math

import pytest

from grantlens.operators import feature_checks as checks
from grantlens.sources.schemas import RATIOS

PARTY_TYPES = {"nif_promotor": "string", "ano_candidatura": "int", "nif_consultora": "string", "ano_pedido": "int", "supplier_nif": "string"}
SCHEMA = ", ".join([f"{c} double" for c in checks.LINE_FEATURES] + [f"{c} {kind}" for c, kind in PARTY_TYPES.items()] + ["inelegivel int"])


def lines(spark, rows):
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMA)


def filings(spark, rows):
    """Filings given as (tax ID, year, turnover)."""
    schema = "nif string, ano int, cae int, fonte string, " + ", ".join(f"{r} double" for r in RATIOS)
    return spark.createDataFrame([(nif, year, 1, "x", *(turnover if r == "volume_negocios" else None for r in RATIOS)) for nif, year, turnover in rows], schema)


def test_power_counts_pairs_and_leaves_out_missing_values(spark):
    rows = [{"desvio_preco": float(x), "inelegivel": bad} for bad, x in [(1, 2), (1, 3), (0, 1), (0, 2), (0, math.nan)]]
    rows += [{"inelegivel": 1, "supplier_nif": "s", "ano_pedido": 2020}, {"inelegivel": 0, "supplier_nif": "t", "ano_pedido": 2020}] * 2
    found = {r["feature"]: tuple(r)[1:] for r in checks.feature_power(lines(spark, rows), filings(spark, [("s", 2019, 5.0), ("t", 2019, 9.0), ("s", 2018, 5.0)])).collect()}
    assert len(found) == 155
    assert found["desvio_preco"] == (4, pytest.approx(100 * 5 / 9), 0.875)
    assert found["fornec_volume_negocios_t1"] == (4, pytest.approx(100 * 5 / 9), 0.0)
    assert found["fornec_volume_negocios_t2"] == (2, pytest.approx(100 * 7 / 9), None)
    assert found["n_alertas"] == (0, 100.0, None)


def test_drift_compares_a_year_with_all_before(spark):
    rows = [{"ano_candidatura": year, "n_alertas": x} for year, x in [(2014, 1.0), (2015, 2.0), (2015, None), (2017, 2.0), (2017, 3.0), (2018, None), (None, 99.0)]]
    once, repeated = rows, rows + [r for r in rows if r["ano_candidatura"] == 2017]
    for given, n in ((once, 2), (repeated, 4)):
        found = {(r["feature"], r["ano"]): tuple(r)[2:] for r in checks.feature_drift(lines(spark, given), filings(spark, [])).collect()}
        assert len(found) == 155 * 4
        assert found["n_alertas", 2014] == (1, 0.0, None, None)
        assert found["n_alertas", 2015] == (2, 50.0, 0.0, 1.0)
        assert found["n_alertas", 2017] == (n, 0.0, pytest.approx(100 / 3), 0.5)
        assert found["n_alertas", 2018][3] is None


def test_features_without_lines(spark):
    power = checks.feature_power(lines(spark, []), filings(spark, [])).collect()
    assert len(power) == 155 and {tuple(r)[1:] for r in power} == {(0, None, None)}
    assert checks.feature_drift(lines(spark, []), filings(spark, [])).count() == 0
