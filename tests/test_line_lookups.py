"""Lookups of the line table: made once per combination of a line's parties, and not again in the repairs."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from grantlens import jobs
from grantlens.functions.ids import tax_id_columns, with_tax_id_columns
from grantlens.operators import financials as fin
from grantlens.operators import invoices as inv
from grantlens.operators import versions as ver
from grantlens.plans import lines as ln
from grantlens.sources.schemas import SCHEMAS
from grantlens.sources.tables import SourceTables


def test_line_features_are_looked_up_once_per_combination(spark):
    schema = SCHEMAS["invoice_lines"]
    made_up = [{"n_proj": 1, "fase": "APPI", "n_doc": "1", "n_linha": i, "tipo": "FT", "ppi": i % 2 or None, "doc_nif": "500000000"} for i in range(20)]
    lines = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in made_up], schema)
    items, applications = (spark.createDataFrame([], SCHEMAS[t]) for t in ("review_items", "applications"))
    seen = []

    def also(groups):
        seen.append(groups.count())
        return groups.withColumn("claim", F.col("ppi"))

    out = inv.invoice_features(ver.current_invoice_lines(lines), lines, items, applications, also)
    assert seen == [2]
    assert out.count() == 20
    assert out.where("claim is not distinct from ppi and num_rubricas_fornec = 20 and em_encerramento = 0").count() == 20


def test_tax_id_flags_read_one_check(spark):
    ids = spark.createDataFrame([(x,) for x in ("500000000", "123456789", "12", None, "999999990")], "nif string")
    expected = ids.withColumns(tax_id_columns("nif", "x"))
    assert sorted(map(str, with_tax_id_columns(ids, "nif", "x").collect())) == sorted(map(str, expected.collect()))


def test_the_wide_line_table_is_written_once_with_its_repairs(spark, monkeypatch):
    written = []
    monkeypatch.setattr(ln, "materialize", lambda df, name: written.append((name, df.columns)) or df)
    monkeypatch.setattr(ln.ver, "current_invoice_lines", lambda _: spark.createDataFrame([(1, "1", 1)], "n_proj long, n_doc string, n_linha int"))
    monkeypatch.setattr(ln, "join_master", lambda _, current: current.withColumn("joined", F.lit(1)))
    monkeypatch.setattr(ln, "repair", lambda _, lines: lines.withColumn("repaired", F.lit(1)))
    ln.corrected_lines(SimpleNamespace(invoice_lines=None))
    assert written == [("current_lines", ln.LINE_KEY), ("corrected_lines", [*ln.LINE_KEY, "joined", "repaired"])]


def test_copies_of_filings_need_no_shuffle_of_their_own(spark):
    schema = SCHEMAS["filings"]
    made_up = [{"nif": nif, "ano": 2015, "fonte": "x", "volume_negocios": value} for nif, value in (("5", "2"), ("5", "2"), ("5.0", "1"), ("6", "3"))]
    filings = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in made_up], schema)
    yearly = fin.one_filing_per_year(fin.typed_filings(filings, copies=True))
    assert yearly._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(yearly.collect()) == sorted(fin.one_filing_per_year(fin.typed_filings(filings)).collect())


def test_lines_are_shuffled_once_to_choose_the_current_ones(spark, sf0001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        current = ver.current_invoice_lines(SourceTables(spark, sf0001).invoice_lines)
        plan = current._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan
    assert not re.search(r"Exchange hashpartitioning\([^)]*n_linha", plan)


@pytest.fixture(scope="module")
def derived_run(spark, sf0001):
    """The derived lines, and the names of the stages written for them."""
    written, materialize = [], ln.materialize
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(ln, "materialize", lambda df, name: written.append(name) or materialize(df, name))
        return ln.derived_line_features(SourceTables(spark, sf0001)), written


def test_derived_lines_are_written_in_one_pass_and_count_all_projects(derived_run):
    derived, written = derived_run
    assert written == ["current_lines", "parties", "derived_lines"]
    for party, of, figure in (("nif_consultora", "nif_consultora", "consultora_em_quantos_projs"),
                              ("nif_consultora", "nif_promotor", "projs_prom_e_consult"), ("supplier_nif", "nif_promotor", "projs_prom_e_fornec")):
        counted = derived.groupBy(F.col(party).alias(of)).agg(F.count_distinct("n_proj").alias("expected"))
        joined = derived.where(F.col(of).isNotNull()).join(counted, of, "left")
        assert joined.count() > 0
        assert joined.where(~F.col(figure).eqNullSafe(F.coalesce("expected", F.lit(0)))).count() == 0


def test_the_line_model_gets_features_of_its_population_only(spark, sf0001, derived_run, monkeypatch):
    expected = ln.model_population(derived_run[0])
    written, given, materialize = [], [], ln.materialize
    monkeypatch.setattr(ln, "materialize", lambda df, name: written.append(name) or materialize(df, name))
    monkeypatch.setattr(jobs.models, "train_and_score", lambda df, *_: given.append(df) or (df, None))
    jobs.ineligibility_model(spark, sf0001)
    assert written == ["current_lines", "parties", "population"]
    assert given[0].count() == expected.count() > 0
    assert given[0].exceptAll(expected.select(given[0].columns)).count() == 0
