"""Supplier figures of invoice lines where one supplier dominates, on small rows built here."""

from __future__ import annotations

import random
from decimal import Decimal

from grantlens.operators import invoices as inv
from grantlens.operators import versions as ver
from grantlens.sources.schemas import SCHEMAS


def test_dominant_supplier_and_lines_without_one(spark):
    # made-up tax IDs: one supplier with 300 lines in 3 projects, one with a single line, and lines without any
    rows = [(1 + i % 3, i, "500000000", Decimal(2)) for i in range(300)]
    rows += [(1, 900, "123456789", Decimal(5)), (1, 901, None, Decimal(7)), (2, 902, " ", None)]
    schema = SCHEMAS["invoice_lines"]
    given = [{"n_proj": p, "fase": "APPI", "n_doc": "1", "n_linha": n, "tipo": "FT", "doc_nif": s, "desp_eleg": d}
             for p, n, s, d in rows]
    lines = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in given], schema)
    none = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("review_items", "applications")}
    out = inv.invoice_features(ver.current_invoice_lines(lines), lines, none["review_items"], none["applications"])
    got = {r["n_linha"]: r for r in out.collect()}
    assert len(got) == len(rows)
    figures = ("num_rubricas_fornec", "total_desp_eleg_fornec", "projs_fornc_fornece", "fornc_so_fornece_este_proj",
               "pares_fornc_dif_projs", "num_rubricas_fornec_proj")
    assert {tuple(got[i][f] for f in figures) for i in range(300)} == {(300, Decimal(600), 3, 0, 0, 100)}
    assert tuple(got[900][f] for f in figures) == (1, Decimal(5), 1, 1, 0, 1)
    for n in (901, 902):
        assert [got[n][f] for f in figures] == [None] * len(figures)
    assert got[901]["total_desp_eleg_proj"] == Decimal(212)


def test_pairs_in_large_and_small_projects(spark, monkeypatch):
    draw = random.Random(5)
    suppliers = {p: draw.sample(range(60), draw.choice([1, 2, 3, 12])) for p in range(25)}
    lines = spark.createDataFrame([(p, f"s{s:02}") for p, own in suppliers.items() for s in own] + [(1, None)], "n_proj long, supplier_nif string")
    shared = {(a, b): sum({a, b} <= set(own) for own in suppliers.values()) for a in range(60) for b in range(60) if a != b}
    known = {s for own in suppliers.values() for s in own}
    wanted = set()
    for s in known:
        partners = [b for b in range(60) if b != s and shared[s, b]]
        wanted.add((f"s{s:02}", int(any(shared[s, b] > 1 for b in partners)), int(bool(partners) and shared[s, min(partners)] > 1)))
    for limit in (0, 5, 64):
        monkeypatch.setattr(inv, "PAIRED_SUPPLIERS", limit)
        assert {tuple(r) for r in inv.repeated_pair_flag(lines).collect()} == wanted
