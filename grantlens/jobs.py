"""Jobs bound to a folder of source tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one ``<table>.parquet`` per source table (see ``grantlens.sources.schemas``).
Jobs that must persist a stage write it under the shared folder named by
``spark.checkpoint.dir`` and return the table read back from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.dates import parse_mixed_date
from .functions.ids import canonical_tax_id, tax_id_valid
from .operators import applications as appl
from .operators import checks as chk
from .operators import cleaning as cln
from .operators import feature_checks
from .operators import financials as fin
from .operators import invoices as inv
from .operators import models
from .operators import portfolio
from .operators import preparation as prep
from .operators import profiling as prof
from .operators import relationships as rel
from .operators import versions as ver
from .plans import datasets
from .plans import lines as lines_plan
from .sources.extracts import read_claim_events
from .sources.schemas import SCHEMAS, SOURCE_TABLES
from .sources.sinks import persist_stage, write_counted, write_partitioned_replace, write_stage
from .sources.storage import new_run_dir, report_dir
from .sources.tables import SourceTables, table_path

LINE_KEY = ["n_proj", "n_doc", "n_linha"]


def _t(spark: SparkSession, root: str) -> SourceTables:
    return SourceTables(spark, root)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return ver.current_invoice_lines(_t(spark, root).invoice_lines)


# ---------------------------------------------------------------- versions and validity

def valid_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines (all versions) that are not annulled and are invoices, sales or credits."""
    return ver.valid_invoices(_t(spark, root).invoice_lines).select(
        "n_proj", "fase", "n_doc", "n_linha", "c_an", "tipo"
    )


def current_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """The current valid lines, written as the current-lines stage table."""
    cur = _current(spark, root).select(*ver.CURRENT_LINE_COLUMNS)
    return persist_stage(cur, new_run_dir(spark, "current_invoice_lines"))


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Review items of each (project, stage)'s highest integer version."""
    return ver.latest_version(_t(spark, root).review_items).select(
        "n_proj", "fase", "version", "n_ordem", "classe"
    )


def latest_revision(spark: SparkSession, root: str) -> DataFrame:
    """Interim review items of each project's greatest major_minor revision."""
    items = _t(spark, root).review_items.filter(F.col("fase") == ver.INTERIM)
    return ver.latest_revision(items).select("n_proj", "version", "minor", "n_ordem", "classe")


def closing_supersedes(spark: SparkSession, root: str) -> DataFrame:
    """Review items where a project's closing review replaces its interim review."""
    return ver.closing_supersedes(_t(spark, root).review_items).select(
        "n_proj", "fase", "n_doc", "n_ordem", "classe"
    )


def exclude_closed(spark: SparkSession, root: str) -> DataFrame:
    """Interim invoice lines of projects without a closing review."""
    return ver.exclude_closed(_t(spark, root).invoice_lines).select("n_proj", "n_doc", "n_linha", "desp_eleg")


def latest_assessment(spark: SparkSession, root: str) -> DataFrame:
    """Per project, the latest approved application assessment and its scores."""
    return ver.latest_assessment(_t(spark, root).assessments)


def latest_claim_event(spark: SparkSession, root: str) -> DataFrame:
    """Per payment claim, the parsed date of its highest-numbered event."""
    return ver.latest_claim_event(_t(spark, root).claim_events)


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Claim events without repeated rows."""
    return ver.distinct_rows(_t(spark, root).claim_events)


def drop_all_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Application rows that occur exactly once (every copy of a repeated row is removed)."""
    kept, _removed = ver.drop_all_duplicates(_t(spark, root).applications)
    return kept


def removed_applications(spark: SparkSession, root: str) -> DataFrame:
    """Projects that lost application rows because these occur more than once."""
    _kept, removed = ver.drop_all_duplicates(_t(spark, root).applications)
    return removed


def first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Each supplier's first current valid line in (project, line) order."""
    cur = _current(spark, root).filter(F.col("supplier_nif").isNotNull())
    return ver.first_per_key(cur, "supplier_nif", ("n_proj", "n_linha"), ("desp_eleg",))


# ---------------------------------------------------------------- line features

def _line_figures(spark: SparkSession, root: str) -> DataFrame:
    """Counts and totals of each current line's groups; the lines are selected once and written."""
    current = _current(spark, root).select(*LINE_KEY, "ppi", inv.SUPPLIER, "desp_eleg")
    return inv.line_group_stats(lines_plan.materialize(current, "spend_lines"))


def supplier_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, its supplier's line counts overall, in the project and in the claim."""
    s = _line_figures(spark, root)
    return s.select(*LINE_KEY, "num_rubricas_fornec", "num_rubricas_fornec_proj", "num_rubricas_fornec_ppi")


def spend_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, claimed totals of its project, claim, supplier and their combinations."""
    s = _line_figures(spark, root)
    return s.select(
        *LINE_KEY, "total_desp_eleg_proj", "total_desp_eleg_ppi", "total_desp_eleg_fornec_proj",
        "total_desp_eleg_fornec_ppi", "total_desp_eleg_fornec",
    )


def spend_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, supplier shares of project and claim spend and line share of claim spend."""
    s = inv.spend_shares(_line_figures(spark, root))
    return s.select(*LINE_KEY, "contrib_fornec_proj", "contrib_fornec_ppi", "contrib_linha_ppi")


def supplier_share_ineligible(spark: SparkSession, root: str) -> DataFrame:
    """Per project and supplier: claimed spend, its share, and lines ruled ineligible."""
    return inv.supplier_share_ineligible(_current(spark, root))


def ineligible_label(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, the ineligibility label."""
    return _current(spark, root).select(*LINE_KEY, inv.ineligible_label().alias("inelegivel"))


def audit_sample_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, audit-sample flags."""
    return inv.audit_sample_flags(_current(spark, root)).select(
        *LINE_KEY, "tipo_amostra", "amostra", "amostra_aleatoria", "amostra_outra_razao"
    )


def supplier_origin(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier of current lines, country and tax-ID flags."""
    return inv.supplier_origin(_current(spark, root))


def closing_flag(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, whether its project is in closing review."""
    t = _t(spark, root)
    return inv.closing_flag(ver.current_invoice_lines(t.invoice_lines), t.invoice_lines).select(
        *LINE_KEY, "em_encerramento"
    )


def invoice_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, the expense class of its item and the agency's expense group."""
    t = _t(spark, root)
    out = inv.invoice_enrichment(ver.current_invoice_lines(t.invoice_lines), t.review_items, t.applications)
    return out.select(*LINE_KEY, "n_ordem", "classe", "classe_grupo")


def supplier_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier, the distinct projects supplied and whether it supplies only one."""
    return inv.supplier_reach(_current(spark, root))


def approx_supplier_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier, a sketch estimate of the distinct projects supplied."""
    return inv.approx_supplier_reach(_current(spark, root))


def supplier_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Projects shared by each ordered pair of distinct suppliers."""
    return inv.supplier_pairs(_current(spark, root))


def repeated_pair_flag(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier, whether a partner shares more than one project with it."""
    return inv.repeated_pair_flag(_current(spark, root))


def invoice_features(spark: SparkSession, root: str) -> DataFrame:
    """One feature row per current valid line."""
    t = _t(spark, root)
    current = lines_plan.materialize(ver.current_invoice_lines(t.invoice_lines), "current_lines")
    return inv.invoice_features(current, t.invoice_lines, t.review_items, t.applications)


# ---------------------------------------------------------------- applications


def funding_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per project, equity, self-financing and financing as percentages of their joint total."""
    return appl.funding_mix(_t(spark, root).funding)


def activity_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each project activity with its group and group name."""
    t = _t(spark, root)
    return appl.activity_lookup(t.project_activities, t.activity_groups).select(
        "n_proj", "cae", "perc", "grupo", "nome_grupo"
    )


def export_flag(spark: SparkSession, root: str) -> DataFrame:
    """Per project with export sales before it began, whether these sum above zero."""
    return appl.export_flag(spark.read.parquet(table_path(root, "export_sales")))


def region_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each application with the regions of its investment and head office."""
    regions = spark.read.parquet(table_path(root, "regions"))
    return appl.region_lookup(_t(spark, root).applications, regions).select(
        "n_proj", "promotor_concelho_d", "regiao_investimento", "resumo_concelho_d", "regiao_sede"
    )


def principal_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per project, the principal activity group and whether it is industry or services."""
    t = _t(spark, root)
    return appl.principal_activity(t.project_activities, t.activity_groups)


def activity_tie_stats(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of projects by the number of activity groups tied at their top weight."""
    t = _t(spark, root)
    return appl.activity_tie_stats(t.project_activities, t.activity_groups)


def shareholder_features(spark: SparkSession, root: str) -> DataFrame:
    """Per project, shareholder count and whether a shareholder also holds shares elsewhere."""
    return appl.shareholder_features(_t(spark, root).shareholders)


def default_sole_owner(spark: SparkSession, root: str) -> DataFrame:
    """Per application, shareholder count with sole-owner forms defaulting to one."""
    t = _t(spark, root)
    return appl.default_sole_owner(t.applications, t.shareholders)


def presence_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Typology presence per project and typology code, in long form."""
    hit = F.col("select").isNotNull() & F.col("tipologia").isNotNull()
    return appl.level_presence(_t(spark, root).typologies, "n_proj", "tipologia", hit, "tipologia", "presente")


def company_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per application row: applicant ID validity, consultant presence, size label, firm age."""
    return appl.company_profile(_t(spark, root).applications)


def fill_null_category(spark: SparkSession, root: str) -> DataFrame:
    """Application categoricals with missing values labelled 'nulo'."""
    return appl.fill_null_category(_t(spark, root).applications)


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Company size label one-hot encoded per project, in long form."""
    a = _t(spark, root).applications
    labelled = a.select("n_proj", appl.size_label(F.col("resumo_dimensao")).alias("dimensao_emp"))
    return appl.level_presence(labelled, "n_proj", "dimensao_emp", F.col("dimensao_emp").isNotNull(), "level", "value")


def ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    """Applicant municipalities coded by their position in sorted order; null is -1."""
    return appl.ordinal_encode(_t(spark, root).applications, "promotor_concelho_d")


def tax_id_check(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct tax ID of applicants, consultants, shareholders and suppliers, validated."""
    t = _t(spark, root)
    a = t.applications
    raw = (
        a.select(F.col("promotor_nif").alias("raw"))
        .unionByName(a.select(F.col("consultora_nif").alias("raw")))
        .unionByName(t.shareholders.select(F.col("nif").alias("raw")))
        .unionByName(t.invoice_lines.select(F.col("doc_nif").alias("raw")))
    )
    return appl.tax_id_check(raw)


def project_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled cancellation project with applicant tax ID, firm age and approval."""
    t = _t(spark, root)
    return appl.project_attributes(
        t.cancellation_features.select("n_proj", "target"), t.applications, ver.latest_assessment(t.assessments)
    ).select("n_proj", "target", "promotor_nif", "idade_empresa", "aprovado")


def application_features(spark: SparkSession, root: str) -> DataFrame:
    """One feature row per application from all application-side sources."""
    t = _t(spark, root)
    return appl.application_features(
        t.applications, t.funding, t.project_activities, t.shareholders, t.typologies, t.activity_groups
    )


# ---------------------------------------------------------------- checks on sources

def check_lookup_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Top-weight activity codes with no group in the activity lookup."""
    t = _t(spark, root)
    return appl.missing_activity_groups(t.project_activities, t.activity_groups)


# ---------------------------------------------------------------- filings

def filings_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed filings (ratio texts to doubles, sentinels as null), written as a stage table."""
    typed = fin.typed_filings(_t(spark, root).filings)
    return persist_stage(typed, new_run_dir(spark, "filings_ingest"))


def _typed_filings(spark: SparkSession, root: str) -> DataFrame:
    return fin.typed_filings(_t(spark, root).filings)


def lagged_filings(spark: SparkSession, root: str) -> DataFrame:
    """Applicant filings of exactly one and two years before the application year."""
    anchors = fin.applicant_anchors(_t(spark, root).applications)
    out = fin.lag_filings(anchors, _typed_filings(spark, root), ["volume_negocios", "ativo_total"])
    return out.select(
        "n_proj", "nif", "anchor_year", "year_t1", "volume_negocios_t1", "ativo_total_t1",
        "year_t2", "volume_negocios_t2", "ativo_total_t2",
    )


def asof_filings(spark: SparkSession, root: str) -> DataFrame:
    """Applicant's latest filing at or before one and two years before the application year."""
    anchors = fin.applicant_anchors(_t(spark, root).applications)
    out = fin.asof_filings(anchors, _typed_filings(spark, root), ["volume_negocios", "ativo_total"])
    return out.select(
        "n_proj", "nif", "anchor_year", "year_t1", "volume_negocios_t1", "ativo_total_t1",
        "year_t2", "volume_negocios_t2", "ativo_total_t2",
    )


def missing_filing_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per project and role, whether the filing one and two years before the application is missing."""
    t = _t(spark, root)
    return fin.missing_filing_flags(t.applications, t.filings)


def supplier_age(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, years from the supplier's first filing to the invoice year."""
    out = fin.supplier_age(_current(spark, root), _typed_filings(spark, root), parse_mixed_date(F.col("doc_data")))
    return out.select(*LINE_KEY, "anos_ate_fatura", "fornc_menos_3_anos")


# ---------------------------------------------------------------- relationships

def supplier_is_shareholder(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, whether its supplier is a shareholder of the same project."""
    t = _t(spark, root)
    out = rel.supplier_is_shareholder(ver.current_invoice_lines(t.invoice_lines), t.shareholders)
    return out.select(*LINE_KEY, "fornc_e_socio_proj")


def applicant_as_consultant(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant, the active projects it advises as consultant."""
    t = _t(spark, root)
    return rel.applicant_as_consultant(t.applications, ver.current_invoice_lines(t.invoice_lines))


def applicant_as_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant, the projects it supplies."""
    t = _t(spark, root)
    return rel.applicant_as_supplier(t.applications, ver.current_invoice_lines(t.invoice_lines))


def consultant_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per consultant, the distinct active projects it advises."""
    t = _t(spark, root)
    return rel.consultant_reach(t.applications, ver.current_invoice_lines(t.invoice_lines))


def supplier_is_consultant(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, whether its supplier is the project's declared consultant."""
    t = _t(spark, root)
    out = rel.supplier_is_consultant(ver.current_invoice_lines(t.invoice_lines), t.applications)
    return out.select(*LINE_KEY, "fornc_e_consult_proj")


# ---------------------------------------------------------------- figures across projects

def linked_projects(spark: SparkSession, root: str) -> DataFrame:
    """Every project with its group of projects linked by shared applicants or shareholders."""
    t = _t(spark, root)
    return portfolio.linked_projects(t.applications, t.shareholders, ver.current_invoice_lines(t.invoice_lines))


def related_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Each project's suppliers that are tied to its applicant or shareholders, with the spend claimed from them."""
    t = _t(spark, root)
    return portfolio.related_suppliers(t.applications, t.shareholders, ver.current_invoice_lines(t.invoice_lines))


def supplier_track_record(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, what was known of its supplier's other lines when it was claimed."""
    return portfolio.supplier_track_record(_dated_lines(spark, root))


def review_changes(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines that each review version added, removed or decided differently."""
    return portfolio.review_changes(_t(spark, root).invoice_lines)


def investment_execution(spark: SparkSession, root: str) -> DataFrame:
    """Per project, claimed and accepted spend against the approved investment."""
    return portfolio.investment_execution(spark.read.parquet(table_path(root, "review_headers")), _current(spark, root))


def double_claimed_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Supplier invoices that are claimed in more than one project."""
    return portfolio.double_claimed_invoices(_current(spark, root), spark.read.parquet(table_path(root, "line_documents")))


def spend_report(spark: SparkSession, root: str) -> DataFrame:
    """Spend by agency, region and application year, with subtotals and a grand total."""
    return portfolio.spend_report(_current(spark, root), _t(spark, root).applications, spark.read.parquet(table_path(root, "regions")))


def audit_selection(spark: SparkSession, root: str) -> DataFrame:
    """Audit sample of the current lines, drawn in proportion to what they claim."""
    return portfolio.audit_selection(_current(spark, root))


# ---------------------------------------------------------------- repairs

def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice line with its four date texts parsed to timestamps."""
    t = _t(spark, root)
    out = cln.normalize_dates(cln.with_agency(t.invoice_lines, t.applications))
    return out.select("n_proj", "fase", "n_doc", "n_linha", "doc_date", "booking_date", "receipt_date", "pay_date")


def check_parseable(spark: SparkSession, root: str) -> DataFrame:
    """Invoice-line date and amount texts that are present but cannot be parsed."""
    t = _t(spark, root)
    return cln.date_violations(cln.with_agency(t.invoice_lines, t.applications))


def normalize_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Payment amounts typed as text, parsed, with a success flag."""
    out = cln.normalize_amounts(_t(spark, root).invoice_lines)
    return out.select("n_proj", "fase", "n_doc", "n_linha", "pg_valor_doc", "valor", "ok")


def _dated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current lines with fixed date texts and fallbacks applied."""
    t = _t(spark, root)
    lines = cln.with_agency(ver.current_invoice_lines(t.invoice_lines), t.applications)
    lines = cln.invoice_and_payment_texts(cln.fixed_date_texts(lines))
    return cln.date_fallbacks(lines, ver.latest_claim_event(t.claim_events))


def date_fallbacks(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, invoice, payment and claim dates after fallbacks."""
    return _dated_lines(spark, root).select(*LINE_KEY, "data_fatura", "data_pagamento", "data_ppi")


def _repaired_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    lines = _dated_lines(spark, root).join(cln.application_year(t.applications), "n_proj", "left")
    return cln.repair_payment_year(lines)


def repair_payment_year(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, the payment date with implausible years repaired, and the rule used."""
    return _repaired_lines(spark, root).select(*LINE_KEY, "data_pagamento", "regra")


def payment_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, whole days from invoice to repaired payment."""
    out = _repaired_lines(spark, root)
    return out.select(*LINE_KEY, cln.payment_delay(F.col("data_fatura"), F.col("data_pagamento")).alias("dias_pagamento"))


def keyed_patches(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, the invoice and payment date texts after the keyed patch list."""
    t = _t(spark, root)
    lines = cln.with_agency(ver.current_invoice_lines(t.invoice_lines), t.applications)
    out = cln.keyed_patches(cln.invoice_and_payment_texts(lines), cln.patch_table(spark))
    return out.select(*LINE_KEY, "data_fatura", "data_pagamento", "patched")


def infer_consultant(spark: SparkSession, root: str) -> DataFrame:
    """On lines of projects without a consultant, a registered consultant supplier as consultant."""
    t = _t(spark, root)
    cur = ver.current_invoice_lines(t.invoice_lines)
    cur = cur.join(rel.project_consultants(t.applications).select("n_proj"), "n_proj", "left_anti")
    lines = inv.invoice_enrichment(cur, t.review_items, t.applications)
    out = cln.infer_consultant(lines, cln.consultant_registry(t.filings))
    return out.select(*LINE_KEY, "consultor_imputado", "consultora_nif_imputada")


def invoice_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed invoice lines written by stage; rows that fail to parse also go to quarantine."""
    typed = cln.ingest_invoice_lines(_t(spark, root).invoice_lines).cache()
    base = new_run_dir(spark, "invoice_lines_ingest")
    quarantine = typed.filter(F.col("parse_ok") == 0).select(
        "n_proj", "fase", "n_doc", "n_linha", F.col("doc_nif_raw").alias("doc_nif"),
        "doc_data", "poc_data", "quit_data", "pg_data", "pg_valor_doc",
    )
    quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    cols = ["n_proj", "fase", "n_doc", "n_linha", "doc_nif", "doc_date", "booking_date", "receipt_date",
            "pay_date", "pg_valor_doc_num", "parse_ok"]
    out = persist_stage(typed.select(*cols), f"{base}/typed", partition_by=["fase"])
    typed.unpersist()
    return out


# ---------------------------------------------------------------- model preparation

def fill_known_zero(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, the seven amounts with structural nulls as zero."""
    out = prep.fill_known_zero(_current(spark, root))
    return out.select(*LINE_KEY, *prep.AMOUNT_COLUMNS)


def l2_normalize_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, the seven amounts divided by the row's Euclidean norm."""
    out = prep.l2_normalize_rows(prep.fill_known_zero(_current(spark, root)), prep.AMOUNT_COLUMNS)
    return out.select(*LINE_KEY, *prep.AMOUNT_COLUMNS)


def _lag_rows_and_mask(spark: SparkSession, root: str):
    t = _t(spark, root)
    rows = lagged_filings(spark, root)
    age = appl.single_application(t.applications).select("n_proj", "idade_empresa")
    rows = rows.join(age, "n_proj", "left")
    mask = (
        (tax_id_valid(F.col("nif")) == 0)
        | F.col("year_t1").isNull() | F.col("year_t2").isNull()
        | (F.col("idade_empresa") <= 0)
    )
    return rows, mask


_LAG_VALUES = ["volume_negocios_t1", "ativo_total_t1", "volume_negocios_t2", "ativo_total_t2"]
_LAG_COLUMNS = ["n_proj", "nif", "anchor_year", "year_t1", "volume_negocios_t1", "ativo_total_t1",
                "year_t2", "volume_negocios_t2", "ativo_total_t2"]


def impute_min_minus_mean(spark: SparkSession, root: str) -> DataFrame:
    """Applicant lagged financials with explained gaps filled by min - mean (years by 0)."""
    rows, mask = _lag_rows_and_mask(spark, root)
    return prep.impute_min_minus_mean(rows, _LAG_VALUES, ["year_t1", "year_t2"], mask).select(*_LAG_COLUMNS)


def impute_zero(spark: SparkSession, root: str) -> DataFrame:
    """Applicant lagged financials with explained gaps filled by zero."""
    rows, mask = _lag_rows_and_mask(spark, root)
    return prep.impute_zero(rows, ["year_t1", *_LAG_VALUES[:2], "year_t2", *_LAG_VALUES[2:]], mask).select(*_LAG_COLUMNS)


def drop_sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice-line column, whether it is at least 95% filled and so kept."""
    return prep.column_fill(_t(spark, root).invoice_lines)


def complete_cases(spark: SparkSession, root: str) -> DataFrame:
    """Application rows without a null in any column kept by the 95% rule."""
    return prep.complete_cases(_t(spark, root).applications).select("n_proj")


def _population(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    lines = inv.invoice_enrichment(ver.current_invoice_lines(t.invoice_lines), t.review_items, t.applications)
    return prep.model_population(lines, ver.latest_assessment(t.assessments))


def model_population(spark: SparkSession, root: str) -> DataFrame:
    """Current valid lines of approved projects that were audited, outside class 999."""
    return _population(spark, root).select(*LINE_KEY, "classe")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows per label for the ineligibility population and the cancellation table."""
    t = _t(spark, root)
    pop = _population(spark, root).withColumn("inelegivel", inv.ineligible_label())
    return prep.class_balance(pop, "inelegivel", "inelegibilidades").unionByName(
        prep.class_balance(t.cancellation_features, "target", "anulacoes")
    )


def attach_text_features(spark: SparkSession, root: str) -> DataFrame:
    """Per current line, the project's precomputed text-mining features."""
    t = _t(spark, root)
    out = _attach_text(ver.current_invoice_lines(t.invoice_lines), t.cancellation_features)
    return out.select(*LINE_KEY, *TEXT_FEATURES)


TEXT_FEATURES = ["txt_n_palavras", "txt_n_frases", "txt_prop_termos_tecnicos", "txt_sentimento", "txt_idioma"]


def _attach_text(lines: DataFrame, features: DataFrame) -> DataFrame:
    return lines.join(features.select("n_proj", *TEXT_FEATURES), "n_proj", "left")


def claim_extracts_ingest(spark: SparkSession, extracts: str) -> DataFrame:
    """Both agencies' claim-event extracts in the folder tree ``extracts``, written as one table.

    Files in no known layout are skipped and listed in a table beside it.
    """
    events, skipped = read_claim_events(spark, extracts)
    base = new_run_dir(spark, "claim_extracts_ingest")
    write_stage(skipped, f"{base}/skipped")
    return persist_stage(events, f"{base}/events")


# ---------------------------------------------------------------- model features

def _feature_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current lines with all numeric features that are their own, and the parties whose filings give the others."""
    t = _t(spark, root)
    lines = persist_stage(_repaired_lines(spark, root).drop("agencia"), new_run_dir(spark, "repaired_lines"))
    key = [*LINE_KEY, "fase"]
    documents = spark.read.parquet(table_path(root, "line_documents")).select(*key, "desvio_preco", "n_orcamentos", "n_alertas").dropDuplicates(key)
    lines = inv.spend_shares(inv.line_group_stats(lines)).join(documents, key, "left")
    lines = fin.supplier_age(lines, t.filings.select(canonical_tax_id("nif").alias("nif"), "ano"), parse_mixed_date(F.col("doc_data")))
    return lines.join(appl.agreed_parties(t.applications), "n_proj", "left").withColumns({
        "dias_pagamento": cln.payment_delay(F.col("data_fatura"), F.col("data_pagamento")), "ano_pedido": F.year("data_ppi")})


_FEATURE_INPUT = [*feature_checks.LINE_FEATURES, *dict.fromkeys(c for party in feature_checks.PARTIES.values() for c in party)]


def feature_power(spark: SparkSession, root: str) -> DataFrame:
    """How well each numeric line feature alone separates ineligible from eligible lines of the model population."""
    t = _t(spark, root)
    lines = inv.invoice_enrichment(_feature_lines(spark, root), t.review_items, t.applications)
    population = prep.model_population(lines, ver.latest_assessment(t.assessments))
    labelled = population.select(*_FEATURE_INPUT, inv.ineligible_label().alias("inelegivel"))
    return feature_checks.feature_power(persist_stage(labelled, new_run_dir(spark, "feature_power")), fin.typed_filings(t.filings))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each line feature's values moved from those of earlier application years."""
    lines = _feature_lines(spark, root).select(*_FEATURE_INPUT)
    return feature_checks.feature_drift(persist_stage(lines, new_run_dir(spark, "feature_drift")), fin.typed_filings(_t(spark, root).filings, copies=True))


# ---------------------------------------------------------------- checks

def require_unique_key(spark: SparkSession, root: str) -> None:
    """Stop with an error that names examples if any invoice-line key occurs more than once."""
    chk.require_empty(check_unique_key(spark, root), "repeated invoice-line keys")


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Invoice-line keys (project, stage, version, line) that occur more than once."""
    return chk.repeated_keys(_t(spark, root).invoice_lines, ["n_proj", "fase", "n_doc", "n_linha"])


def check_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Line-level enrichment stages keep the number of current valid lines; fails otherwise."""
    t, run = _t(spark, root), new_run_dir(spark, "check_row_count")
    rows = write_counted(ver.current_invoice_lines(t.invoice_lines), f"{run}/current_lines")
    cur = spark.read.parquet(f"{run}/current_lines")
    stages = {
        "invoice_enrichment": inv.invoice_enrichment(cur, t.review_items, t.applications),
        "closing_flag": inv.closing_flag(cur, t.invoice_lines),
        "supplier_is_shareholder": rel.supplier_is_shareholder(cur, t.shareholders),
        "attach_text_features": _attach_text(cur, t.cancellation_features),
    }
    report = chk.row_count_report(spark, rows, {name: write_counted(out, f"{run}/{name}") for name, out in stages.items()})
    chk.require_row_counts(report)
    return report


# ---------------------------------------------------------------- profiles

def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per invoice-line column."""
    return prof.null_counts(_t(spark, root).invoice_lines)


_PROFILED = ["n_linha", "ppi", "n_ordem", *prep.MONEY_FILLED[:4], "quit_eleg", "pg_valor", "an_eleg_v"]


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean, deviation, extremes and exact percentiles of each numeric invoice-line column."""
    return prof.numeric_profile(_t(spark, root).invoice_lines, _PROFILED)


def approx_numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of the invoice-line amounts (bounded memory, one pass)."""
    cols = ["doc_valor", "desp_valor", "desp_inv", "desp_eleg", "quit_eleg", "pg_valor", "an_eleg_v"]
    return prof.approx_numeric_profile(_t(spark, root).invoice_lines, cols)


def completeness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice-line column: filled and missing counts and shares, distinct values, type."""
    return prof.completeness_profile(_t(spark, root).invoice_lines)


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Per applications column, the 20 most and least frequent values."""
    return prof.value_frequencies(_t(spark, root).applications)


def frequency_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per applications column, the most and least frequent value and their shares of all rows."""
    return prof.frequency_extremes(_t(spark, root).applications)


def data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every invoice-line column, written as a table."""
    d = prof.data_dictionary({"invoice_lines": _t(spark, root).invoice_lines}).drop("table_name")
    return persist_stage(d, new_run_dir(spark, "data_dictionary"))


def source_data_dictionary(spark: SparkSession, root: str, refresh: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    """The data dictionary of every source table, kept in one place for each ``root`` and partitioned by table.

    Only the tables named in ``refresh`` are profiled anew; the others' partitions stay untouched.
    """
    t, path = _t(spark, root), report_dir(spark, "source_data_dictionary", root)
    found = prof.data_dictionary({name: t.get(name) for name in refresh})
    write_partitioned_replace(found, path, ["table_name"])
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)


def pruning_report(spark: SparkSession, root: str) -> DataFrame:
    """Applications before and after dropping sparse columns and incomplete rows."""
    a = _t(spark, root).applications
    kept = prep.kept_columns(a)
    return prof.pruning_report(a, kept, prep.complete_cases(a, kept).count(), a.count())


TABLE_GRAIN = {
    "applications": "projeto", "funding": "projeto x rubrica", "project_activities": "projeto x cae",
    "shareholders": "projeto x socio", "typologies": "projeto x tipologia", "assessments": "projeto x versao",
    "claim_events": "projeto x pedido x evento", "review_items": "projeto x fase x versao x item",
    "invoice_lines": "linha", "filings": "nif x ano", "activity_groups": "cae",
    "cancellation_features": "projeto",
}


def annotate_fields(spark: SparkSession, root: str) -> DataFrame:
    """Invoice-line profile with each field's description, type, eligibility, agency and level."""
    profile = prof.completeness_profile(_t(spark, root).invoice_lines)
    meta = prof.field_metadata(spark, SCHEMAS, TABLE_GRAIN)
    return prof.annotate_fields(profile, meta, "invoice_lines", "Ambas")


# ---------------------------------------------------------------- end-to-end plans

def master_line_table(spark: SparkSession, root: str) -> DataFrame:
    """Current lines with claim dates, approved assessment and application features."""
    return lines_plan.master_line_table(_t(spark, root))


def corrected_lines(spark: SparkSession, root: str) -> DataFrame:
    """The line table after the ordered repairs."""
    return lines_plan.corrected_lines(_t(spark, root))


def derived_line_features(spark: SparkSession, root: str) -> DataFrame:
    """Corrected lines with the label, payment delay and cross-role features."""
    return lines_plan.derived_line_features(_t(spark, root))


def role_financials(spark: SparkSession, root: str) -> DataFrame:
    """Derived lines with applicant, consultant and supplier filings at lags 1 and 2."""
    t = _t(spark, root)
    return lines_plan.role_financials(t, lines_plan.derived_line_features(t))


def filing_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row per (project, role, entity) with every filing column at both lags."""
    t = _t(spark, root)
    d = lines_plan.corrected_lines(t)
    key = F.struct("n_doc", "n_linha")
    anchors = (
        d.select("n_proj", F.lit("prom").alias("role"), F.col("nif_promotor").alias("nif"),
                 F.col("ano_candidatura").alias("anchor_year"), key.alias("line_key"))
        .unionByName(d.select("n_proj", F.lit("consul").alias("role"), F.col("nif_consultora").alias("nif"),
                              F.year("data_ppi").alias("anchor_year"), key.alias("line_key")))
        .unionByName(d.select("n_proj", F.lit("fornec").alias("role"), F.col("supplier_nif").alias("nif"),
                              F.year("data_ppi").alias("anchor_year"), key.alias("line_key")))
    )
    return fin.filing_audit(anchors, fin.typed_filings(t.filings))


def check_feature_set(spark: SparkSession, root: str) -> DataFrame:
    """Whether the history-ratio feature set has 48 (lines) or 32 (projects) columns."""
    t = _t(spark, root)
    lines = lines_plan.role_financials(t, lines_plan.derived_line_features(t)).columns
    projects = t.cancellation_features.select("n_proj").withColumns(
        {"nif_promotor": F.lit(None).cast("string"), "nif_consultora": F.lit(None).cast("string"),
         "ano_candidatura": F.lit(None).cast("int")})
    typed = fin.typed_filings(t.filings)
    for role, nif in (("prom", "nif_promotor"), ("consul", "nif_consultora")):
        projects = fin.attach_role(projects, role, nif, "ano_candidatura", typed)
    report = chk.feature_set_report(spark, {"inelegibilidades": lines, "anulacoes": projects.columns})
    chk.require_empty(report.filter(F.col("ok") == 0), "history-ratio feature set is incomplete")
    return report


def ineligibility_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The labelled line-level model table in both imputation variants."""
    return datasets.ineligibility_dataset(_t(spark, root), new_run_dir(spark, "ineligibility_dataset"))


def cancellation_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The project-level cancellation model table in both imputation variants."""
    return datasets.cancellation_dataset(_t(spark, root), new_run_dir(spark, "cancellation_dataset"))


def stage_resume(spark: SparkSession, root: str) -> DataFrame:
    """The ineligibility dataset, going on from the finished stages of any earlier run over ``root``.

    Stages are kept in one place for each ``root``. A run that was stopped is started again by
    calling this once more; stages whose inputs have changed since are computed anew.
    """
    return datasets.ineligibility_dataset(_t(spark, root), report_dir(spark, "ineligibility_dataset", root))


# ---------------------------------------------------------------- models

def cancellation_model(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation probability of each odd-numbered labelled project, from a model fit on even ones."""
    t = _t(spark, root)
    apps = lines_plan.one_row_per_project(appl.application_features(
        t.applications, t.funding, t.project_activities, t.shareholders, t.typologies, t.activity_groups
    ).drop("agencia"))
    assess = ver.latest_assessment(t.assessments).drop("n_doc").withColumn("aprovado", F.lit(1))
    typed = fin.typed_filings(t.filings)
    df = t.cancellation_features.join(apps, "n_proj", "left").join(assess, "n_proj", "left")
    df = fin.attach_role(df, "prom", "nif_promotor", "ano_candidatura", typed)
    df = lines_plan.materialize(df, "cancellation_model_features")
    run = new_run_dir(spark, "cancellation_model")
    scores, auc = models.train_and_score(df, "target", ["n_proj"], ("ano_candidatura",), run)
    spark.createDataFrame([(auc,)], "held_out_auc double").write.mode("overwrite").json(f"{run}/report")
    return scores


def ineligibility_model(spark: SparkSession, root: str) -> DataFrame:
    """Ineligibility probability of each line of odd-numbered projects in the model population."""
    pop = lines_plan.population_features(_t(spark, root))
    exclude = ("an_eleg_v", "versao_parecer", "ppi", "n_ordem", "n_linha", "regra", "patched", "version", "minor")
    run = new_run_dir(spark, "ineligibility_model")
    scores, auc = models.train_and_score(pop, "inelegivel", ["n_proj", "n_doc", "n_linha"], exclude, run)
    spark.createDataFrame([(auc,)], "held_out_auc double").write.mode("overwrite").json(f"{run}/report")
    return scores
