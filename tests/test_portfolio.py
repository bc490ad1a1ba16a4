"""Figures across projects, on small tables that the tests make up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from grantlens.operators import portfolio
from grantlens.sources.schemas import SCHEMAS


def table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def current_lines(spark, rows):
    """Lines given as (project, line, supplier, claimed), and further columns by name."""
    return table(spark, "invoice_lines", [
        {"n_proj": p, "fase": "APPI", "n_doc": "1", "n_linha": n, "tipo": "FT", "doc_nif": s, "desp_eleg": d and Decimal(d)} | (more[0] if more else {})
        for p, n, s, d, *more in rows])


def test_projects_linked_by_a_chain_and_by_one_party(spark):
    applications = [{"n_proj": 1000 - i, "promotor_nif": f" p{i}.0"} for i in range(40)]  # joined by the shareholders below
    applications += [{"n_proj": 5, "promotor_nif": None}, {"n_proj": 5, "promotor_nif": " "}]
    shareholders = [{"n_proj": 1000 - i, "nif": f"p{i + 1}"} for i in range(39)] * 2
    shareholders += [{"n_proj": 10_000 + i, "nif": "everywhere"} for i in range(3000)] + [{"n_proj": 6, "nif": None}]
    lines = current_lines(spark, [(1000, 1, "s", 7), (961, 1, "s", 5), (961, 2, "s", None), (10_001, 1, "s", 2), (77, 1, "s", 9)])
    found = {r["n_proj"]: tuple(r)[1:] for r in portfolio.linked_projects(
        table(spark, "applications", applications), table(spark, "shareholders", shareholders), lines).collect()}
    assert len(found) == 40 + 1 + 3000 + 1
    assert {found[1000 - i] for i in range(40)} == {(961, 40, 40, Decimal(12))}
    assert {found[10_000 + i] for i in range(3000)} == {(10_000, 3000, 1, Decimal(2))}
    assert found[5] == (5, 1, 0, Decimal(0)) and found[6] == (6, 1, 0, Decimal(0))


def test_suppliers_tied_to_a_project(spark):
    held = {1: ["a", "b"], 2: ["b", "s"], 3: ["own", "x"], **{n: ["s", f"q{n}"] for n in range(100, 400)}}
    shareholders = [{"n_proj": p, "nif": nif} for p, names in held.items() for nif in names] * 2 + [{"n_proj": 1, "nif": None}]
    lines = current_lines(spark, [(1, 1, "s", 30), (1, 2, "s", None), (1, 3, "stranger", 60), (1, 4, None, 10), (3, 1, " own.0", "0"), (3, 2, "s", None), (100, 1, "s", 5)])
    found = {tuple(r) for r in portfolio.related_suppliers(table(spark, "applications", []), table(spark, "shareholders", shareholders), lines).collect()}
    assert found == {(1, "s", 0, 1, 2, Decimal(30), 0.3), (3, "own", 1, 1, 1, Decimal(0), None), (100, "s", 1, 1, 1, Decimal(5), 1.0)}


def test_record_of_a_supplier_when_a_line_was_claimed(spark):
    draw, day = random.Random(3), lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    rows = [(p, n, draw.choice(["big", "big", "big", "s1", None]), 10,
             {"extraido_em": day(draw.randint(0, 30)), "an_eleg_v": Decimal(draw.choice([5, 10])), "quit_data": draw.choice(["", str(draw.randint(0, 30))])})
            for p in range(8) for n in range(40)]
    lines = current_lines(spark, rows).selectExpr("*", "timestampadd(DAY, try_cast(quit_data as int), timestamp_ntz'2020-01-01') as data_ppi")
    found = {(r["n_proj"], r["n_linha"]): tuple(r)[3:] for r in portfolio.supplier_track_record(lines).collect()}
    assert len(found) == len(rows)
    for p, n, supplier, _, x in rows:
        known = [y["an_eleg_v"] == 5 for q, m, other, _, y in rows if (q, m) != (p, n) and other == supplier
                 and x["quit_data"] and y["extraido_em"] < day(int(x["quit_data"]))]
        if supplier is None or not x["quit_data"]:
            assert found[p, n] == (None, None, None)
        else:
            assert found[p, n] == (len(known), sum(known), sum(known) / len(known) if known else None)


def test_changes_between_review_versions(spark):
    def line(fase, version, n, claimed, accepted=None, status=None):
        return (1, n, "s", claimed, {"fase": fase, "n_doc": version, "an_eleg_v": accepted and Decimal(accepted), "an_eleg_e": status})

    rows = [line("FACIE", "1", 1, 5), line("FACIE", "1", 2, 9), line("APPI", "10", 1, 5, 4), line("APPI", "9_2", 1, 5), line("APPI", "9_2", 2, 9),
            line("APPI", "9_2", 2, 9), line("APPI", "x", 7, 1), line("OTHER", "3", 7, 1), (2, 1, "s", 1)]
    found = {tuple(r) for r in portfolio.review_changes(current_lines(spark, rows)).collect()}
    five, nine = Decimal(5), Decimal(9)
    assert found == {
        (1, "APPI", "10", 1, "changed", five, five, None, Decimal(4), None, None), (1, "APPI", "10", 2, "removed", nine, None, None, None, None, None),
        (1, "FACIE", "1", 1, "changed", five, five, Decimal(4), None, None, None), (1, "FACIE", "1", 2, "added", None, nine, None, None, None, None)}


def test_every_level_of_the_spend_report_covers_all_lines(spark):
    applications = [{"n_proj": p, "agencia": a, "promotor_concelho_d": c, "parametros_ano_cand": y} for p, a, c, y in [
        (1, "x", " PORTO ", 2015), (2, "x", "nowhere", 2015), (3, "y", None, None), (4, "y", "porto", 2016), (4, "y", "porto", 2017)]]
    regions = spark.createDataFrame([("Porto", "Norte")], "concelho string, regiao string")
    lines = current_lines(spark, [(p, n, "s", 10, {"an_eleg_v": Decimal(4)}) for p in range(1, 6) for n in range(p)] + [(5, 99, "s", None)])
    rows = portfolio.spend_report(lines, table(spark, "applications", applications), regions).collect()
    for level in range(4):
        own = [r for r in rows if r["nivel"] == level]
        assert (sum(r["n_lines"] for r in own), sum(r["claimed"] for r in own), sum(r["n_projects"] for r in own)) == (16, 150, 5)
        assert len({(r["agencia"], r["regiao"], r["ano"]) for r in own}) == len(own)
    assert [tuple(r)[1:8] for r in rows if r["nivel"] == 2 and r["agencia"] == "y"].count(("y", None, None, 1, 3, Decimal(30), Decimal(12))) == 1


def test_approved_investment_and_what_is_claimed_of_it(spark):
    headers = spark.createDataFrame([(1, "APPI", "10", Decimal(9)), (1, "FACIE", "2", Decimal(50)), (1, "FACIE", "2_0", Decimal(7)), (2, "APPI", "9_2", None),
                                     (3, "APPI", "1", Decimal(0)), (4, "APPI", "x", Decimal(1))], "n_proj long, fase string, n_doc string, contexto_elegivel decimal(18,2)")
    lines = current_lines(spark, [(1, 1, "s", 60, {"an_eleg_v": Decimal(25)}), (1, 2, "s", None), (3, 1, "s", 5)])
    found = {tuple(r) for r in portfolio.investment_execution(headers.union(headers), lines).collect()}
    assert found == {(1, "2", Decimal(50), Decimal(60), Decimal(25), 1.2, 0.5), (2, "9_2", None, Decimal(0), Decimal(0), None, None),
                     (3, "1", Decimal(0), Decimal(5), Decimal(0), None, None)}


def test_invoices_claimed_twice(spark):
    lines = current_lines(spark, [(1, 1, "s", 5), (1, 2, "s", 6), (2, 1, " s.0", None), (3, 1, "t", 5), (1, 3, "u", 1), (1, 4, "u", 1), (2, 5, None, 1)])
    numbers = [(1, 1, "ft 07A/12 "), (1, 2, "FT07A/12"), (2, 1, "Ft07a/\t12"), (3, 1, "FT07A/12"), (1, 3, "9"), (1, 4, "9"), (2, 5, "9")]
    documents = spark.createDataFrame([(p, "APPI", "1", n, x) for p, n, x in numbers * 2], "n_proj long, fase string, n_doc string, n_linha int, fatura_num string")
    found = {tuple(r) for r in portfolio.double_claimed_invoices(lines, documents).collect()}
    assert found == {("s", "FT07A/12", 1, 2, Decimal(11), 2, Decimal(11)), ("s", "FT07A/12", 2, 1, Decimal(0), 2, Decimal(11))}


def test_audit_points_fall_in_proportion_to_spend(spark):
    lines = current_lines(spark, [(1, 1, "s", "50000.00"), (1, 2, "s", "99999.99"), (2, 1, None, "200000.01"), (1, 3, "s", None), (1, 4, "s", -5)])
    found = [tuple(r) for r in portfolio.audit_selection(lines).orderBy("n_proj").collect()]
    assert found == [(1, "1", 1, Decimal("50000.00"), Decimal(0), 1), (2, "1", 1, Decimal("200000.01"), Decimal("149999.99"), 3)]
