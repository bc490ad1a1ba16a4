"""Hand-derived cases for each rule branch, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from grantlens.functions.dates import parse_mixed_date
from grantlens.functions.ids import canonical_tax_id, tax_id_class_flag, tax_id_valid
from grantlens.functions.ratios import parse_ratio
from grantlens.operators import applications as appl
from grantlens.operators import cleaning as cln
from grantlens.operators import invoices as inv
from grantlens.operators import versions as ver
from grantlens.operators import financials as fin
from grantlens.sources.schemas import SCHEMAS


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_tax_id_rules(spark):
    # Tax IDs below are made up for the test; they satisfy or break the check-digit rule on purpose.
    ids = ["123456789", "500000000", "300000006", "600000001", "500000001", "12345678", "ESB123456",
           None, "", " 500000000.0 ", "\t123456789\n"]
    df = one_col(spark, ids).withColumn("c", canonical_tax_id("x"))
    rows = df.select("x", tax_id_valid(F.col("c")).alias("v"),
                     *[tax_id_class_flag(F.col("c"), k).alias(k) for k in ("singular", "estrangeiro", "coletivo", "outro")]).collect()
    got = {r["x"]: (r["v"], r["singular"], r["estrangeiro"], r["coletivo"], r["outro"]) for r in rows}
    assert got["123456789"] == (1, 1, 0, 0, 0)
    assert got["500000000"] == (1, 0, 0, 1, 0)
    assert got["300000006"] == (1, 0, 1, 0, 0)
    assert got["600000001"] == (1, 0, 0, 0, 1)
    for bad in ("500000001", "12345678", "ESB123456"):
        assert got[bad] == (0, 0, 0, 0, 0)
    assert got[None] == (None,) * 5
    assert got[""] == (None,) * 5
    assert got[" 500000000.0 "] == (1, 0, 0, 1, 0)
    assert got["\t123456789\n"][0] == 1


def test_mixed_dates(spark):
    cases = {
        "2016-05-23": dt.datetime(2016, 5, 23),
        "23-05-2016": dt.datetime(2016, 5, 23),
        "23-5-2016": dt.datetime(2016, 5, 23),
        " 23-05-2016  10:30:00 ": dt.datetime(2016, 5, 23, 10, 30),
        "01-02-2017 e 2017-03-15": dt.datetime(2017, 3, 15),
        "21-011-2016": None, "10-04-215": None, "2017-02-30": None, "01-02-2017 e x": None,
        "": None, "2016-05-23 24:00:00": None, "2016-05-23 10:00:60": None, "24/05/2016": None,
    }
    rows = one_col(spark, list(cases)).select("x", parse_mixed_date("x").alias("d")).collect()
    got = {r["x"]: r["d"] for r in rows}
    for text, want in cases.items():
        assert got[text] == want, text


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString().lower()


def test_a_date_text_is_matched_once(spark):
    texts = one_col(spark, ["2016-05-23"])
    alone = plan_of(texts.select(parse_mixed_date("x"))).split(" else ")[-1]
    assert alone.count("regexp_replace(") == 1 and "rlike" not in alone


def test_ratio_texts(spark):
    cases = {"1,5": 1.5, " 2.5e3 ": 2500.0, "inf": None, "-inf": None, "NaN": None, "erro": None, "*****": None,
             "": None, "1e999": None, "-0.25": -0.25, "1,2,3": None}
    rows = one_col(spark, list(cases)).select("x", parse_ratio("x").alias("v")).collect()
    assert {r["x"]: r["v"] for r in rows} == cases


def test_ineligible_label(spark):
    rows = [(Decimal(100), Decimal(80), "S", 1), (Decimal(100), Decimal(100), "N", 0),
            (Decimal(100), None, "?", 1), (Decimal(100), None, None, 0), (None, None, "N", 0),
            (Decimal(100), None, "N", 1), (Decimal(100), None, "n", 0)]
    df = spark.createDataFrame(rows, "desp_eleg decimal(18,2), an_eleg_v decimal(18,2), an_eleg_e string, want int")
    for r in df.select(inv.ineligible_label().alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_payment_year_repair(spark):
    def ts(s):
        return dt.datetime.fromisoformat(s) if s else None
    rows = [
        (2016, "2016-05-01", "2006-06-10", "2016-06-10", 1),
        (2020, "2021-03-01", "2012-02-29", "2020-02-28", 2),
        (2016, "2017-04-01", "2001-05-02", "2017-05-02", 3),
        (2018, "2017-04-01", "2015-05-02", "2018-05-02", 4),
        (2016, "2017-04-01", "2016-12-01", "2016-12-01", 0),
        (None, "2017-04-01", "2001-05-02", "2001-05-02", 0),
        (2016, None, "2001-05-02", "2001-05-02", 0),
    ]
    df = spark.createDataFrame(
        [(a, ts(i), ts(p), ts(w), r) for a, i, p, w, r in rows],
        "ano_candidatura int, data_fatura timestamp_ntz, data_pagamento timestamp_ntz, want timestamp_ntz, want_rule int",
    )
    for r in cln.repair_payment_year(df).collect():
        assert (r["data_pagamento"], r["regra"]) == (r["want"], r["want_rule"])


def test_payment_delay_floors(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 1, 23)), (dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2, 1))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(cln.payment_delay(F.col("a"), F.col("b"))).collect()] == [-1, 1]


def test_funding_mix_example(spark):
    cols = ["n_proj", "rubrica", *appl.FUNDING_PERIODS]
    rows = [(1, 1, Decimal(100), *[None] * 8), (1, 3, Decimal(999), *[None] * 8), (1, 4, Decimal(150), Decimal(50), *[None] * 7),
            (2, 3, Decimal(5), *[None] * 8)]
    df = spark.createDataFrame(rows, ", ".join([f"{c} {'bigint' if c == 'n_proj' else 'int' if c == 'rubrica' else 'decimal(18,2)'}" for c in cols]))
    got = {r["n_proj"]: tuple(r)[1:] for r in appl.funding_mix(df).collect()}
    assert got[1] == (33.33, 0.0, 66.67)
    assert got[2] == (0.0, 0.0, 0.0)


def test_shareholder_example(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (1, "y"), (2, "y"), (3, "z"), (4, None), (4, " ")], "n_proj bigint, nif string")
    got = {r["n_proj"]: (r["socios"], r["apresenta_socios"], r["pares_socios_dif_projs"])
           for r in appl.shareholder_features(df).collect()}
    assert got == {1: (3, 1, 1), 2: (1, 1, 1), 3: (1, 1, 0), 4: (0, 0, 0)}


def _lines(spark, edges):
    return spark.createDataFrame(edges, "n_proj bigint, supplier_nif string")


def test_pair_flags_example(spark):
    edges = [(1, "A"), (1, "B"), (1, "C"), (2, "B"), (2, "C"), (3, "D"), (1, None)]
    got = {r["supplier_nif"]: (r["pares_fornc_dif_projs"], r["first_partner_flag"])
           for r in inv.repeated_pair_flag(_lines(spark, edges)).collect()}
    assert got == {"A": (0, 0), "B": (1, 0), "C": (1, 0), "D": (0, 0)}


def test_pair_flags_match_brute_force(spark):
    import itertools
    import random

    rnd = random.Random(7)
    edges = sorted({(rnd.randrange(12), rnd.choice("ABCDEFGHIJ")) for _ in range(60)})
    projects: dict[int, set[str]] = {}
    for p, s in edges:
        projects.setdefault(p, set()).add(s)
    shared: dict[tuple[str, str], int] = {}
    for members in projects.values():
        for a, b in itertools.permutations(sorted(members), 2):
            shared[(a, b)] = shared.get((a, b), 0) + 1
    want = {}
    for s in {s for _, s in edges}:
        partners = sorted(b for (a, b) in shared if a == s)
        want[s] = (int(any(shared[(s, b)] > 1 for b in partners)), int(bool(partners) and shared[(s, partners[0])] > 1))
    got = {r["supplier_nif"]: (r["pares_fornc_dif_projs"], r["first_partner_flag"])
           for r in inv.repeated_pair_flag(_lines(spark, edges)).collect()}
    assert got == want
    pairs = {(r["supplier_a"], r["supplier_b"]): r["n_projects"] for r in inv.supplier_pairs(_lines(spark, edges)).collect()}
    assert pairs == shared


def test_versions(spark):
    rows = [(1, "APPI", "9_3", 1), (1, "APPI", "10", 2), (1, "APPI", "10_2", 3), (1, "APPI", "10_2", 3),
            (2, "APPI", "5", 4), (2, "FACIE", "1", 5), (2, "FACIE", "x", 6), (3, "APPI", " 7", 7)]
    df = spark.createDataFrame(rows, "n_proj bigint, fase string, n_doc string, n_linha int")
    got = sorted((r["n_proj"], r["n_linha"], r["version"]) for r in ver.current_rows(df).collect())
    assert got == [(1, 3, 10), (1, 3, 10), (2, 5, 1)]


def test_valid_invoices(spark):
    rows = [(None, "FT"), ("X", "FT"), (None, "NC"), ("x", "FT"), (None, " FT"), (None, None), (None, "CL")]
    df = spark.createDataFrame(rows, "c_an string, tipo string")
    assert sorted(map(tuple, ver.valid_invoices(df).collect()), key=str) == sorted([(None, "FT"), ("x", "FT"), (None, "CL")], key=str)


def test_latest_assessment(spark):
    rows = [(1, 1, "E"), (1, 2, "E"), (1, 3, "N"), (2, 1, None)]
    df = spark.createDataFrame([(p, d, 1.0, 1.0, 1.0, 1.0, 1.0, o) for p, d, o in rows],
                               "sgo_nproj bigint, n_doc int, pontuacao double, crit_a double, crit_b double, crit_c double, crit_d double, parecer string")
    assert [(r["n_proj"], r["n_doc"]) for r in ver.latest_assessment(df).collect()] == [(1, 2)]


def test_drop_all_duplicates(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None), (3, None)], "n_proj bigint, v string")
    kept, removed = ver.drop_all_duplicates(df)
    assert [tuple(r) for r in kept.collect()] == [(2, "b")]
    assert sorted(tuple(r) for r in removed.collect()) == [(1, 2), (3, 2)]


def test_exact_and_asof_lags(spark):
    filings = spark.createDataFrame([("n1", 2014, 1.0), ("n1", 2016, 2.0)], "nif string, ano int, volume_negocios double")
    anchors = spark.createDataFrame([(1, "n1", 2017), (2, "n2", 2017)], "n_proj bigint, nif string, anchor_year int")
    exact = {r["n_proj"]: (r["year_t1"], r["year_t2"]) for r in fin.lag_filings(anchors, filings, ["volume_negocios"]).collect()}
    assert exact == {1: (2016, None), 2: (None, None)}
    filings2 = filings.withColumn("cae", F.lit(1)).withColumn("fonte", F.lit("ENT"))
    asof = {r["n_proj"]: (r["year_t1"], r["year_t2"]) for r in fin.asof_filings(anchors, filings2, ["volume_negocios"]).collect()}
    assert asof == {1: (2016, 2014), 2: (None, None)}


def test_principal_activity_ties(spark):
    acts = spark.createDataFrame([(1, 100, 50.0), (1, 200, 50.0), (1, 300, 10.0), (2, 999, 80.0)],
                                 "n_proj bigint, cae int, perc double")
    groups = spark.createDataFrame([(100, 40, "abc"), (200, 12, "xyz"), (300, 5, "a much longer name")],
                                   "codigo int, grupo int, nome_grupo string")
    got = [tuple(r) for r in appl.principal_activity(acts, groups).collect()]
    assert got == [(1, 12, "xyz", "industria")]


def test_percentages_round_half_to_even_exactly(spark):
    rows = [(1, 1, 23), (1, 2, 137), (2, 1, 1), (2, 4, 799)]
    df = spark.createDataFrame(rows, "n_proj long, rubrica int, val_p1 int")
    df = df.withColumns({f"val_{k}": F.lit(None).cast("int") for k in range(8)})
    got = {r["n_proj"]: tuple(r)[1:] for r in appl.funding_mix(df).collect()}
    assert got == {1: (14.38, 85.62, 0.0), 2: (0.12, 0.0, 99.88)}


def test_presence_of_many_levels(spark):
    rows = [(i % 3, f"c{i}", "0" if i % 2 else None) for i in range(1_500)] + [(9, None, "1")]
    df = spark.createDataFrame(rows, "n_proj long, tipologia string, select string")
    hit = F.col("select").isNotNull() & F.col("tipologia").isNotNull()
    got = appl.level_presence(df, "n_proj", "tipologia", hit, "tipologia", "presente")
    assert got.count() == 4 * 1_500
    assert got.agg(F.sum("presente")).first()[0] == 750


def raw_lines(spark, rows):
    schema = SCHEMAS["invoice_lines"]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_only_lines_with_bad_texts_reach_the_arrays(spark):
    # the date and amount texts are made up for the test
    lines = raw_lines(spark, [{"n_proj": 1, "doc_data": "2016-05-23", "pg_valor_doc": "1,5"}, {"n_proj": 2},
                              {"n_proj": 3, "doc_data": "2016-05-23 e x", "pg_valor_doc": "1.2.3"}]).withColumn("agencia", F.lit("aicep"))
    found = cln.date_violations(lines)
    assert {(r["n_proj"], r["column_name"], r["raw"]) for r in found.collect()} == {(3, "doc_data", "2016-05-23 e x"), (3, "pg_valor_doc", "1.2.3")}
    assert "filter" in plan_of(found).split("generate explode")[1]


def test_ingest_parses_each_text_once(spark):
    typed = cln.ingest_invoice_lines(raw_lines(spark, [{"n_proj": 1, "doc_data": "1-2-2016"}, {"n_proj": 2, "pg_valor_doc": "x"}]))
    assert {(r["n_proj"], r["parse_ok"]) for r in typed.collect()} == {(1, 1), (2, 0)}
    assert "exists(" not in plan_of(typed).split("parse_ok")[0]


def test_approximate_reach_keeps_small_sketches(spark):
    lines = spark.createDataFrame([(p, f"s{p % 7}") for p in range(3500)] + [(1, None)], "n_proj long, supplier_nif string")
    found = inv.approx_supplier_reach(lines)
    got = {r["supplier_nif"]: r["projs_approx"] for r in found.collect()}
    assert set(got) == {f"s{i}" for i in range(7)} and all(abs(n - 500) <= 25 for n in got.values())
    assert "approx_count_distinct" not in plan_of(found)  # its sketches have full size from the first value on
