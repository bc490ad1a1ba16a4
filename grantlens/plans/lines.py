"""The line-level table of the ineligibility model, from sources to derived features.

Stages: current lines with their features, joined with claim dates, the approved
assessment and the application features (line grain kept and checked); then the
ordered repairs; then the label and cross-role features.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import parse_amount
from ..functions.ids import tax_id_columns
from ..operators import applications as appl
from ..operators import checks as chk
from ..operators import cleaning as cln
from ..operators import financials as fin
from ..operators import invoices as inv
from ..operators import preparation as prep
from ..operators import relationships as rel
from ..operators import versions as ver
from ..operators.agency import UNCLASSIFIED_CLASS
from ..operators.invoices import with_figures
from ..operators.models import feature_columns
from ..operators.portfolio import approved_investment
from ..sources.schemas import RATIOS
from ..sources.storage import new_run_dir
from ..sources.tables import SourceTables, table_path

LINE_KEY = ["n_proj", "n_doc", "n_linha"]


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a stage table under the shared folder and read it back.

    Cuts the lineage between plan stages, so later stages that use a table twice (an
    aggregate joined back to it) do not copy and re-run the whole upstream plan.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def one_row_per_project(df: DataFrame) -> DataFrame:
    """Keep one row per project (the smallest, so the choice is deterministic)."""
    cols = [c for c in df.columns if c != "n_proj"]
    return df.groupBy("n_proj").agg(F.min(F.struct(*cols)).alias("_r")).select("n_proj", "_r.*")


def application_features(t: SourceTables) -> DataFrame:
    return appl.application_features(
        t.applications, t.funding, t.project_activities, t.shareholders, t.typologies, t.activity_groups
    ).drop("agencia")


def join_master(t: SourceTables, current: DataFrame, parties: DataFrame | None = None) -> DataFrame:
    """Current lines with their features, claim dates, the approved assessment and investment, and application features.

    All of these are looked up per combination of a line's project, claim, item and supplier, so
    the lines are shuffled once. With ``parties``, the result of ``party_figures``, they also get
    the columns that ``derive`` needs.
    """
    claims = ver.latest_claim_event(t.claim_events).select("n_proj", F.col("n_doc").alias("ppi"), F.col("claim_date").alias("data_pedido"))
    assess = ver.latest_assessment(t.assessments).select(
        "n_proj", F.col("n_doc").alias("versao_parecer"), "pontuacao", "crit_a", "crit_b", "crit_c", "crit_d",
    )
    investment = approved_investment(t.spark.read.parquet(table_path(t.root, "review_headers"))).drop("n_doc")
    apps, suppliers = application_features(t), None
    if parties is not None:
        suppliers = parties.select(F.col("nif").alias("supplier_nif"), F.col("registered").alias("_reg"),
                                   F.col("advised").alias("_supplier_advises"), F.col("first_year").alias("_first_year"))
        apps = apps.join(parties.select(F.col("nif").alias("nif_promotor"), F.col("advised").alias("_applicant_advises"),
                                        F.col("supplied").alias("_applicant_supplies")), "nif_promotor", "left")
        apps = apps.join(parties.select(F.col("nif").alias("nif_consultora"), F.col("advised").alias("_consultant_advises")), "nif_consultora", "left")
    of_project = [c for df in (assess, investment, application_features(t), apps) for c in df.columns if c != "n_proj"]

    def also(groups: DataFrame) -> DataFrame:
        groups = groups.join(claims, ["n_proj", "ppi"], "left")
        if parties is not None:
            groups = rel.supplier_is_shareholder(groups, t.shareholders).withColumnRenamed("fornc_e_socio_proj", "_shareholder")
        return groups.join(assess, "n_proj", "left").join(investment, "n_proj", "left").join(apps, "n_proj", "left")

    lines = inv.invoice_features(current, t.invoice_lines, t.review_items, t.applications, also, suppliers)
    return lines.select(*[c for c in lines.columns if c not in of_project], *dict.fromkeys(of_project))


def party_figures(t: SourceTables, current: DataFrame) -> DataFrame:
    """Per tax ID, in how many projects of the current lines it is consultant (``advised``) and supplier
    (``supplied``), its first filing year, and whether it is registered as a consultant. Written.

    A project's consultant is the declared one, or else any that ``repair`` infers from a line.
    """
    declared = application_features(t).select("n_proj", F.col("nif_consultora").alias("nif")).filter(F.col("nif").isNotNull())
    registry = cln.consultant_registry(t.filings)
    booked = current.filter(cln.has_consulting_account() & F.col("supplier_nif").isNotNull()).select(
        "n_proj", "version", "n_ordem", "supplier_nif", "poc_conta").distinct()
    inferred = cln.infer_consultant(inv.invoice_enrichment(booked, t.review_items, t.applications), registry).filter("consultor_imputado = 1")
    consultants = current.select("n_proj").distinct().join(declared, "n_proj").unionByName(
        inferred.join(declared, "n_proj", "left_anti").select("n_proj", F.col("consultora_nif_imputada").alias("nif")))
    figures = [
        consultants.groupBy("nif").agg(F.count_distinct("n_proj").alias("advised")),
        inv.supplier_edges(current).groupBy(F.col("supplier_nif").alias("nif")).agg(F.count(F.lit(1)).alias("supplied")),
        fin.first_filing_year(fin.typed_filings(t.filings, copies=True)),
        registry.select(F.col("supplier_nif").alias("nif"), F.lit(1).alias("registered")),
    ]
    every = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), figures)
    return materialize(every.groupBy("nif").agg(*[F.max(c).alias(c) for c in every.columns if c != "nif"]), "parties")


def require_single_lines(master: DataFrame) -> None:
    chk.require_empty(chk.repeated_keys(master, LINE_KEY), "master line table repeats a line")


def master_line_table(t: SourceTables) -> DataFrame:
    """The joined line table, written. Current lines are written first, as every feature reads them again."""
    out = materialize(join_master(t, materialize(ver.current_invoice_lines(t.invoice_lines), "current_lines")), "master_lines")
    require_single_lines(out)
    return out


def corrected_lines(t: SourceTables) -> DataFrame:
    """The joined line table after all repairs, written. The repairs run as lines are joined, so the wide table is written once."""
    current = materialize(ver.current_invoice_lines(t.invoice_lines), "current_lines")
    out = materialize(repair(t, join_master(t, current)), "corrected_lines")
    require_single_lines(out)
    return out


def repair(t: SourceTables, df: DataFrame) -> DataFrame:
    """Apply the ordered repairs: value fixes, patches, date fallbacks and parsing, payment-year
    repair, amount parsing and consultant inference (sole-owner default is applied upstream)."""
    df = cln.invoice_and_payment_texts(cln.fixed_date_texts(df))
    df = cln.keyed_patches(df, cln.patch_table(df.sparkSession))
    df = cln.filled_dates(df, F.col("data_pedido"))
    df = df.withColumns({"poc_data_dt": cln.parse_mixed_date(F.col("poc_data")),
                         "quit_data_dt": cln.parse_mixed_date(F.col("quit_data"))})
    df = cln.repair_payment_year(df)
    df = df.withColumn("pg_valor_doc", parse_amount("pg_valor_doc"))
    df = cln.infer_consultant(df, None if "_reg" in df.columns else cln.consultant_registry(t.filings))
    declared = F.col("nif_consultora")
    imputed = F.col("consultora_nif_imputada")
    df = df.withColumn("consultor_imputado", F.when(declared.isNull(), F.col("consultor_imputado")).otherwise(F.lit(0)))
    # a declared consultant's flags came with the application; only an inferred one's are worked out here
    inferred = declared.isNull() & (F.col("consultor_imputado") == 1)
    flags = {c: F.when(inferred, flag).otherwise(F.col(c)) for c, flag in tax_id_columns("supplier_nif", "consul").items()}
    return df.withColumns({"nif_consultora": F.when(inferred, imputed).otherwise(declared), **flags}).drop("consultora_nif_imputada")


def derived_line_features(t: SourceTables) -> DataFrame:
    """Corrected lines with label and cross-role features, written."""
    current = materialize(ver.current_invoice_lines(t.invoice_lines), "current_lines")
    out = materialize(derived_lines(t, current), "derived_lines")
    require_single_lines(out)
    return out


def derived_lines(t: SourceTables, current: DataFrame) -> DataFrame:
    """Current lines, joined, repaired and with all derived features, in one pass."""
    return derive(repair(t, join_master(t, current, party_figures(t, current))))


def model_population(derived: DataFrame) -> DataFrame:
    """Audited lines of approved projects, except those of the unclassified expense class."""
    return derived.filter(F.col("versao_parecer").isNotNull() & (F.col("amostra") == 1) & ~F.col("classe").eqNullSafe(UNCLASSIFIED_CLASS))


def population_features(t: SourceTables) -> DataFrame:
    """Key and numeric derived features of the model population, written.

    The figures count all lines, but only lines of the population are joined with them and repaired.
    """
    current = materialize(ver.current_invoice_lines(t.invoice_lines), "current_lines")
    population = model_population(derived_lines(t, current))
    numeric = [c for c in feature_columns(population, ()) if c not in LINE_KEY]
    out = materialize(population.select(*LINE_KEY, *numeric), "population")
    require_single_lines(out)
    return out


def derive(df: DataFrame) -> DataFrame:
    """Add the label, payment delay and the cross-role features to repaired lines that were joined with ``party_figures``."""
    age = F.year("data_fatura") - F.col("_first_year")
    return df.withColumns({
        "inelegivel": inv.ineligible_label(),
        "dias_pagamento": cln.payment_delay(F.col("data_fatura"), F.col("data_pagamento")),
        "fornc_e_consult_proj": F.when(
            F.col("supplier_nif").isNotNull() & F.col("nif_consultora").isNotNull(),
            (F.col("supplier_nif") == F.col("nif_consultora")).cast("int"),
        ),
        "consultora_em_quantos_projs": F.when(F.col("consultor_imputado") == 1, F.col("_supplier_advises")).otherwise(F.col("_consultant_advises")),
        "projs_prom_e_consult": F.coalesce("_applicant_advises", F.lit(0)),
        "projs_prom_e_fornec": F.coalesce("_applicant_supplies", F.lit(0)),
        "fornc_e_socio_proj": F.col("_shareholder"),
        "anos_ate_fatura": age,
        "fornc_menos_3_anos": (age <= 3).cast("int"),
    }).drop(*[c for c in df.columns if c.startswith("_")])


def yearly_filings(t: SourceTables) -> DataFrame:
    """One typed filing per tax ID and year, written, as every role and lag looks them up."""
    return materialize(fin.one_filing_per_year(fin.typed_filings(t.filings, copies=True)), "yearly_filings")


# Each role's tax ID and the year that its filings are counted back from.
ANCHORS = {
    fin.APPLICANT: ("nif_promotor", "ano_candidatura"),
    fin.CONSULTANT: ("nif_consultora", "_claim_year"),
    fin.SUPPLIER: ("supplier_nif", "_claim_year"),
}


def with_claim_year(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_claim_year", F.year("data_ppi")) if "data_ppi" in lines.columns else lines


def role_financials(t: SourceTables, lines: DataFrame, roles: tuple[str, ...] = fin.ROLES, typed: DataFrame | None = None) -> DataFrame:
    """Attach each role's filings at exact lags 1 and 2 with missing-filing flags.

    The applicant is anchored on the application year, consultant and supplier on the
    claim year. Lagged ratios are built per distinct (tax ID, anchor), joined once per role to
    the combinations of parties, and then to the lines. ``typed``: the result of
    ``yearly_filings``, if there is one already.
    """
    typed = yearly_filings(t) if typed is None else typed

    def filings(parties: DataFrame) -> DataFrame:
        for role in roles:
            parties = fin.attach_role(parties, role, *ANCHORS[role], typed, yearly=True)
        return parties

    keys = list(dict.fromkeys(c for role in roles for c in ANCHORS[role]))
    return with_figures(with_claim_year(lines), keys, filings).drop("_claim_year")


def ratio_fills(lines: DataFrame, typed: DataFrame, roles: tuple[str, ...] = fin.ROLES) -> DataFrame:
    """(column_name, fill): min - mean over all lines of each ratio that ``role_financials`` attaches.

    A ratio belongs to a party and a year, so the lines are only counted by these, and no
    line has to carry the ratios.
    """
    fills: dict[str, float | None] = {}
    for role in roles:
        nif, year = ANCHORS[role]
        parties = with_claim_year(lines).groupBy(F.col(nif).alias("nif"), F.col(year).alias("anchor_year")).agg(F.count(F.lit(1)).alias("_lines"))
        lagged = fin.lag_filings(parties, typed, RATIOS, name=role + "_{col}_t{k}", yearly=True)
        fills |= prep.min_minus_mean(lagged, fin.ratio_columns(role), counted="_lines")
    return lines.sparkSession.createDataFrame(list(fills.items()), "column_name string, fill double")
