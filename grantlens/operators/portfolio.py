"""Figures across projects: groups of linked projects, suppliers' records, spending reports and audit samples.

``lines`` are the current valid invoice lines everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import canonical_tax_id, strip_ws
from .graphs import connected_components
from .invoices import SUPPLIER, ineligible_label, with_supplier
from .running import add_running_totals
from .versions import CLOSING, INTERIM, current_rows, version_major, version_minor

MONEY_SUM = "decimal(28,2)"


def _total(column: str | Column) -> Column:
    """Sum with nulls as 0."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY_SUM)


def _share(part: str, whole: str) -> Column:
    """Null where the whole is null or 0."""
    return F.try_divide(F.col(part).cast("double"), F.when(F.col(whole) != 0, F.col(whole)).cast("double"))


def parties(applications: DataFrame, shareholders: DataFrame) -> DataFrame:
    """Distinct (n_proj, party): every project's applicants and shareholders."""
    both = applications.select("n_proj", F.col("promotor_nif").alias("nif")).union(shareholders.select("n_proj", "nif"))
    return both.select("n_proj", canonical_tax_id("nif").alias("party")).where("party is not null").distinct()


def linked_projects(applications: DataFrame, shareholders: DataFrame, lines: DataFrame) -> DataFrame:
    """Groups of projects that share an applicant or shareholder, directly or through other projects.

    Each party ties its projects to the smallest of them, so a party of thousands of projects
    gives as many links and not all pairs. ``group_id`` is the group's smallest project.
    """
    held = parties(applications, shareholders)
    smallest = held.groupBy("party").agg(F.min("n_proj").alias("first"))
    found = connected_components(held.join(smallest, "party").select(F.col("n_proj").alias("a"), F.col("first").alias("b")))
    found = found.withColumnsRenamed({"node": "n_proj", "component": "group_id"})
    projects = applications.select("n_proj").union(shareholders.select("n_proj")).distinct()
    spend = lines.groupBy("n_proj").agg(_total("desp_eleg").alias("spend"))
    grouped = projects.join(found, "n_proj", "left").withColumn("group_id", F.coalesce("group_id", "n_proj"))
    of_party = smallest.select(F.col("first").alias("n_proj")).join(found, "n_proj", "left").groupBy(
        F.coalesce("group_id", "n_proj").alias("group_id")).agg(F.count("*").alias("n_parties"))
    groups = (grouped.join(spend, "n_proj", "left").groupBy("group_id").agg(F.count("*").alias("n_projects"), _total("spend").alias("claimed"))
              .join(of_party, "group_id", "left"))
    return grouped.join(groups, "group_id").select(
        "n_proj", "group_id", "n_projects", F.coalesce("n_parties", F.lit(0)).cast("long").alias("n_parties"), "claimed")


def related_suppliers(applications: DataFrame, shareholders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each project's suppliers that are a party of it (``direct``) or a partner of its parties.

    Partners are parties of one project, this or another. Whether two parties are partners is
    looked up in the projects of the one that has fewer, so that a party of thousands of projects
    is never listed with everyone it has met. ``n_partners`` counts the project's parties that are
    partners of the supplier.
    """
    held = parties(applications, shareholders)
    spend = with_supplier(lines).groupBy("n_proj", SUPPLIER).agg(F.count("*").alias("n_lines"), _total("desp_eleg").alias("claimed"))
    spend = spend.withColumn("total", F.sum("claimed").over(Window.partitionBy("n_proj"))).where(F.col(SUPPLIER).isNotNull())

    reach = held.groupBy("party").agg(F.count("*").alias("n"))
    of_supplier, of_party = (reach.select(F.col("party").alias(c), F.col("n").alias(f"{c}_n")) for c in (SUPPLIER, "party"))
    met = spend.select("n_proj", SUPPLIER).join(of_supplier, SUPPLIER).join(held, "n_proj").where(F.col(SUPPLIER) != F.col("party"))
    fewer = F.col(f"{SUPPLIER}_n") <= F.col("party_n")
    pairs = met.select(SUPPLIER, "party", f"{SUPPLIER}_n").distinct().join(of_party, "party").select(
        SUPPLIER, "party", F.when(fewer, F.col(SUPPLIER)).otherwise(F.col("party")).alias("_few"),
        F.when(fewer, F.col("party")).otherwise(F.col(SUPPLIER)).alias("_many"))
    partners = (pairs.join(held.select(F.col("party").alias("_few"), F.col("n_proj").alias("_in")), "_few")
                .join(held.select(F.col("party").alias("_many"), F.col("n_proj").alias("_in")), ["_many", "_in"], "left_semi")
                .select(SUPPLIER, "party").distinct())
    known = met.join(partners, [SUPPLIER, "party"], "left_semi").groupBy("n_proj", SUPPLIER).agg(F.count("*").alias("n_partners"))
    own = held.select("n_proj", F.col("party").alias(SUPPLIER), F.lit(1).alias("direct"))
    found = spend.join(own, ["n_proj", SUPPLIER], "left").join(known, ["n_proj", SUPPLIER], "left").fillna(0, ["direct", "n_partners"])
    return found.where("direct = 1 or n_partners > 0").select(
        "n_proj", SUPPLIER, "direct", "n_partners", "n_lines", "claimed", _share("claimed", "total").alias("claimed_share"))


def supplier_track_record(dated_lines: DataFrame) -> DataFrame:
    """Per line, its supplier's other lines that had been decided before the line's claim, and the ineligible ones.

    dated_lines: current valid lines with ``data_ppi``, the claim's date. A line is decided when
    its version was extracted (``extraido_em``). Decisions and claims are put in one order of
    time, and running counts tell what was known; a supplier with very many lines is spread.
    """
    key = ["n_proj", "n_doc", "n_linha"]
    lines = with_supplier(dated_lines).select(*key, SUPPLIER, "extraido_em", "data_ppi", ineligible_label().alias("bad"))
    placed = F.col(SUPPLIER).isNotNull() & F.col("data_ppi").isNotNull()
    claims = lines.where(placed).select(*key, SUPPLIER, F.col("data_ppi").alias("at"), F.lit(0).alias("decided"), F.lit(0).alias("bad"),
                                        *((F.when(F.col("extraido_em") < F.col("data_ppi"), x).otherwise(0)).alias(name)
                                          for name, x in (("own", F.lit(1)), ("own_bad", F.col("bad")))))
    decisions = lines.where(F.col(SUPPLIER).isNotNull()).select(*key, SUPPLIER, F.col("extraido_em").alias("at"), F.lit(1).alias("decided"), "bad",
                                                                F.lit(0).alias("own"), F.lit(0).alias("own_bad"))
    # claims come first among equal times: only what was decided earlier counts
    known = add_running_totals(claims.unionByName(decisions), [SUPPLIER], ["at", "decided", *key], {"before": "decided", "bad_before": "bad"})
    counts = known.where("decided = 0").select(*key, (F.col("before") - F.col("own")).alias("known_lines"),
                                               (F.col("bad_before") - F.col("own_bad")).alias("known_ineligible"))
    without = lines.where(~placed).select(*key, *(F.lit(None).cast("long").alias(c) for c in ("known_lines", "known_ineligible")))
    return counts.unionByName(without).withColumn("known_share", _share("known_ineligible", "known_lines"))


def review_changes(all_lines: DataFrame) -> DataFrame:
    """Lines that a review version added, removed or decided differently than the project's version before.

    all_lines: every line of every version, annulled ones included. Interim versions precede
    closing ones, and ``9_2`` precedes ``10``. A project's first version has no changes.
    """
    version = ["n_proj", "fase", "n_doc"]
    values = {"claimed": "desp_eleg", "accepted": "an_eleg_v", "status": "an_eleg_e"}
    lines = (all_lines.where(F.col("fase").isin(INTERIM, CLOSING)).select(*version, "n_linha", *values.values())
             .dropDuplicates([*version, "n_linha"])
             .withColumns({"major": version_major("n_doc"), "minor": version_minor("n_doc")}).where("major is not null and minor is not null"))
    # a project has few versions
    order = Window.partitionBy("n_proj").orderBy((F.col("fase") == CLOSING), "major", "minor", "n_doc")
    versions = lines.select(*version, "major", "minor").distinct().select(
        *version, F.lead(F.struct("fase", "n_doc")).over(order).alias("next"), (F.row_number().over(order) == 1).alias("first"))
    placed = lines.join(versions, version)
    later = placed.where(~F.col("first")).select(*version, "n_linha", F.lit(True).alias("is_after"),
                                                 *(F.col(c).alias(f"{name}_after") for name, c in values.items()))
    earlier = placed.where("next is not null").select("n_proj", "next.fase", "next.n_doc", "n_linha", F.lit(True).alias("is_before"),
                                                      *(F.col(c).alias(f"{name}_before") for name, c in values.items()))
    same = F.lit(True)
    for name in values:
        same &= F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after"))
    change = F.when(F.col("is_before").isNull(), "added").when(F.col("is_after").isNull(), "removed").when(~same, "changed")
    both = earlier.join(later, [*version, "n_linha"], "full").withColumn("change", change).where("change is not null")
    return both.select(*version, "n_linha", "change", *(f"{name}_{when}" for name in values for when in ("before", "after")))


def approved_investment(headers: DataFrame) -> DataFrame:
    """Per project with a review header, the eligible investment approved in its current version."""
    current = current_rows(headers).groupBy("n_proj").agg(F.min(F.struct("n_doc", "contexto_elegivel")).alias("h"))
    return current.select("n_proj", "h.n_doc", F.col("h.contexto_elegivel").alias("investimento_elegivel_aprovado"))


def investment_execution(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per project with a review header: claimed and accepted spend against the investment approved in its current version."""
    spend = lines.groupBy("n_proj").agg(_total("desp_eleg").alias("claimed"), _total("an_eleg_v").alias("accepted"))
    out = approved_investment(headers).join(spend, "n_proj", "left").select(
        "n_proj", "n_doc", "investimento_elegivel_aprovado",
        *(F.coalesce(c, F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("claimed", "accepted")))
    return out.withColumns({f"{c}_share": _share(c, "investimento_elegivel_aprovado") for c in ("claimed", "accepted")})


def double_claimed_invoices(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Invoices of one supplier that are claimed in two or more projects: a row for each invoice and project.

    documents: ``fatura_num``, the invoice number as typed, by line. Numbers are compared in
    upper case and without white space.
    """
    key = ["n_proj", "fase", "n_doc", "n_linha"]
    number = F.upper(F.regexp_replace("fatura_num", r"[\s\p{Z}]+", ""))
    numbered = documents.dropDuplicates(key).select(*key, F.when(number != "", number).alias("invoice_number")).where("invoice_number is not null")
    claims = (with_supplier(lines).where(F.col(SUPPLIER).isNotNull()).join(numbered, key)
              .groupBy(SUPPLIER, "invoice_number", "n_proj").agg(F.count("*").alias("n_lines"), _total("desp_eleg").alias("claimed")))
    invoice = Window.partitionBy(SUPPLIER, "invoice_number")
    return claims.withColumns({"n_projects": F.count("*").over(invoice), "total_claimed": F.sum("claimed").over(invoice).cast(MONEY_SUM)}).where(
        "n_projects > 1")


def spend_report(lines: DataFrame, applications: DataFrame, regions: DataFrame) -> DataFrame:
    """Spend by agency, region and application year, with subtotals (``nivel`` 2 and 1) and a grand total (0).

    Lines are summed by project first, so that counting projects is counting rows. A value that
    is missing or differs among a project's applications is unknown; the unknown form a group of
    their own, which ``nivel`` tells from a subtotal.
    """
    def only(column: str) -> Column:
        return F.when(F.min(column) == F.max(column), F.min(column)).alias(column)

    of_project = applications.groupBy("n_proj").agg(*map(only, ("agencia", "promotor_concelho_d", "parametros_ano_cand")))
    region = regions.select(F.lower(strip_ws("concelho")).alias("place"), "regiao").dropDuplicates(["place"])
    known = of_project.withColumn("place", F.lower(strip_ws("promotor_concelho_d"))).join(region, "place", "left")
    bad = F.when(ineligible_label() == 1, F.col("desp_eleg"))
    spend = lines.groupBy("n_proj").agg(F.count("*").alias("lines"), *(
        _total(c).alias(name) for name, c in (("claimed", "desp_eleg"), ("accepted", "an_eleg_v"), ("ineligible", bad))))
    rows = spend.join(known, "n_proj", "left").withColumnRenamed("parametros_ano_cand", "ano")
    levels = ("agencia", "regiao", "ano")
    sums = rows.rollup(*levels).agg(
        (3 - sum(F.grouping(c) for c in levels)).cast("int").alias("nivel"), F.count("*").alias("n_projects"), F.sum("lines").alias("n_lines"),
        *(_total(c).alias(c) for c in ("claimed", "accepted", "ineligible")))
    return sums.select("nivel", *levels, "n_projects", "n_lines", "claimed", "accepted", "ineligible", _share("ineligible", "claimed").alias("ineligible_share"))


def audit_selection(lines: DataFrame, interval: int = 100_000) -> DataFrame:
    """Lines that hold a sampling point when all claimed amounts are laid end to end.

    Points lie ``interval`` apart, the first at half of that, so that a line is drawn in
    proportion to its amount. ``start`` is what all lines before this one claim, in the order of
    project, version and line.
    """
    claimed = lines.where("desp_eleg > 0").select("n_proj", "n_doc", "n_linha", "desp_eleg")
    laid = add_running_totals(claimed, [], ["n_proj", "n_doc", "n_linha"], {"start": "desp_eleg"})
    cents, half = lambda amount: (amount * 100).cast("long"), interval * 50
    points = lambda amount: F.call_function("div", cents(amount) + half, F.lit(interval * 100))
    laid = laid.withColumn("start", F.col("start").cast(MONEY_SUM))
    return laid.withColumn("hits", points(F.col("start") + F.col("desp_eleg")) - points(F.col("start"))).where("hits > 0")
