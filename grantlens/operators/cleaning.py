"""Repairs of hand-typed dates, amounts and parties on invoice lines.

The repairs run in a fixed order: value fixes, keyed patches, date fallbacks, date
parsing, payment-year repair, amount parsing, then consultant inference. Anything that
cannot be parsed becomes null and is listed by a check instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.amounts import parse_amount
from ..functions.dates import fix_iapmei_date_text, parse_mixed_date
from ..functions.ids import canonical_tax_id, strip_ws
from .agency import (
    CONSULTANT_ACTIVITY_CODES,
    CONSULTING_ACCOUNTS,
    is_consulting_class,
    project_agency,
)

DATE_COLUMNS = (("doc_data", "doc_date"), ("poc_data", "booking_date"), ("quit_data", "receipt_date"),
                ("pg_data", "pay_date"))

# Cut-off year of the payment-year repair rules.
PAYMENT_YEAR_CUTOFF = 2020

# Known bad cells and their corrections, as (agency, project, version, line, column, value).
# The column is the invoice date text (data_fatura) or the payment date text (data_pagamento).
DATE_PATCHES = (
    ("iapmei", 43029, 2, 53, "data_fatura", "2020-01-14"),
    ("aicep", 21659, 2, 47, "data_pagamento", "21-11-2016"),
    ("aicep", 9398, 4, 51, "data_pagamento", "2016-05-23"),
    ("aicep", 9398, 4, 52, "data_pagamento", "2016-05-23"),
    ("aicep", 9398, 4, 53, "data_pagamento", "2016-05-23"),
    ("aicep", 2594, 7, 77, "data_pagamento", "2016-03-23"),
    ("aicep", 7212, 4, 84, "data_pagamento", "2016-02-02"),
    ("aicep", 1051, 9, 49, "data_pagamento", "2016-10-24"),
    ("aicep", 1633, 3, 2, "data_fatura", "2016-06-07"),
    ("aicep", 20268, 3, 16, "data_fatura", "2017-03-31"),
    ("aicep", 24504, 4, 133, "data_fatura", "2018-02-18"),
    ("aicep", 2213, 3, 147, "data_fatura", "2016-11-09"),
)

PATCH_SCHEMA = "agencia string, n_proj bigint, version int, n_linha int, column string, value string"


def with_agency(lines: DataFrame, applications: DataFrame) -> DataFrame:
    if "agencia" in lines.columns:
        return lines
    return lines.join(project_agency(applications), "n_proj", "left")


def fixed_date_texts(lines: DataFrame) -> DataFrame:
    """Apply the agency's whole-value typo fixes to the date texts (needs ``agencia``)."""
    ag = F.col("agencia")
    return lines.withColumns({c: fix_iapmei_date_text(c, F.col(c), ag) for c, _ in DATE_COLUMNS})


def normalize_dates(lines: DataFrame) -> DataFrame:
    """Parse the four date texts (after the value fixes) into timestamps."""
    fixed = fixed_date_texts(lines)
    return fixed.withColumns({out: parse_mixed_date(F.col(c)) for c, out in DATE_COLUMNS})


def date_violations(lines: DataFrame) -> DataFrame:
    """Each non-null date or amount text that fails to parse, with its raw text.

    Rows: ``(n_proj, fase, n_doc, n_linha, column_name, raw)``, distinct. Dates are parsed
    after the value fixes; ``raw`` is the text as stored.
    """
    fixed = fixed_date_texts(lines.withColumns({f"_raw_{c}": F.col(c) for c, _ in DATE_COLUMNS}))
    checks = [
        F.when(F.col(f"_raw_{c}").isNotNull() & parse_mixed_date(F.col(c)).isNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(f"_raw_{c}").alias("raw")))
        for c, _ in DATE_COLUMNS
    ]
    checks.append(
        F.when(F.col("pg_valor_doc").isNotNull() & parse_amount("pg_valor_doc").isNull(),
               F.struct(F.lit("pg_valor_doc").alias("column_name"), F.col("pg_valor_doc").alias("raw")))
    )
    bad = F.filter(F.array(*checks), lambda x: x.isNotNull())
    # few lines have one, and only theirs are put into arrays
    return (
        fixed.filter(F.coalesce(*checks).isNotNull())
        .select("n_proj", "fase", "n_doc", "n_linha", F.explode(bad).alias("v"))
        .select("n_proj", "fase", "n_doc", "n_linha", "v.column_name", "v.raw")
        .distinct()
    )


def normalize_amounts(lines: DataFrame) -> DataFrame:
    """Parse ``pg_valor_doc`` into ``valor`` with ``ok`` 1/0, for rows that have the text."""
    v = parse_amount("pg_valor_doc")
    return lines.filter(F.col("pg_valor_doc").isNotNull()).withColumns(
        {"valor": v, "ok": v.isNotNull().cast("int")}
    )


def patch_table(spark: SparkSession, patches=DATE_PATCHES) -> DataFrame:
    """The hand-maintained patch list as a DataFrame (a few rows; always broadcast)."""
    return spark.createDataFrame(list(patches), PATCH_SCHEMA)


def keyed_patches(lines: DataFrame, patches: DataFrame) -> DataFrame:
    """Overwrite the invoice or payment date text of single cells named by the patch list.

    ``lines`` carry ``agencia``, ``version``, ``data_fatura`` and ``data_pagamento`` texts.
    Adds ``patched`` (number of cells overwritten on the line).
    """
    p = patches.groupBy("agencia", "n_proj", "version", "n_linha").agg(
        F.max(F.when(F.col("column") == "data_fatura", F.col("value"))).alias("_pf"),
        F.max(F.when(F.col("column") == "data_pagamento", F.col("value"))).alias("_pp"),
    )
    out = lines.join(F.broadcast(p), ["agencia", "n_proj", "version", "n_linha"], "left")
    return out.withColumns({
        "data_fatura": F.coalesce(F.col("_pf"), F.col("data_fatura")),
        "data_pagamento": F.coalesce(F.col("_pp"), F.col("data_pagamento")),
        "patched": F.col("_pf").isNotNull().cast("int") + F.col("_pp").isNotNull().cast("int"),
    }).drop("_pf", "_pp")


def invoice_and_payment_texts(lines: DataFrame) -> DataFrame:
    """``data_fatura`` and ``data_pagamento`` texts before fallbacks (invoice and payment dates)."""
    return lines.withColumns({"data_fatura": F.col("doc_data"), "data_pagamento": F.col("pg_data")})


def date_fallbacks(lines: DataFrame, claim_dates: DataFrame) -> DataFrame:
    """Fill missing invoice, payment and claim dates, then parse them.

    Invoice text: invoice, else booking, else payment. Payment text: payment, else
    receipt, else booking, else the filled invoice text. A present but unparseable text
    gives null and does not fall back. Claim date: the claim's latest-event date, else
    the invoice date. Needs ``data_fatura``/``data_pagamento`` texts and fixed date texts.
    """
    cd = claim_dates.select("n_proj", F.col("n_doc").alias("ppi"), F.col("claim_date").alias("_claim"))
    return filled_dates(lines.join(cd, ["n_proj", "ppi"], "left"), F.col("_claim")).drop("_claim")


def filled_dates(lines: DataFrame, claim_date: Column) -> DataFrame:
    """``date_fallbacks`` for lines that already have the date of their claim's latest event."""
    inv_txt = F.coalesce(F.col("data_fatura"), F.col("poc_data"), F.col("data_pagamento"))
    pay_txt = F.coalesce(F.col("data_pagamento"), F.col("quit_data"), F.col("poc_data"), inv_txt)
    df = lines.withColumns({"data_fatura": parse_mixed_date(inv_txt), "data_pagamento": parse_mixed_date(pay_txt)})
    return df.withColumn("data_ppi", F.coalesce(claim_date, F.col("data_fatura")))


def application_year(applications: DataFrame) -> DataFrame:
    """Per project, the application year when its rows hold exactly one distinct non-null year."""
    return (
        applications.filter(F.col("parametros_ano_cand").isNotNull())
        .groupBy("n_proj")
        .agg(F.when(F.min("parametros_ano_cand") == F.max("parametros_ano_cand"),
                    F.min("parametros_ano_cand")).alias("ano_candidatura"))
    )


def repair_payment_year(df: DataFrame, cutoff: int = PAYMENT_YEAR_CUTOFF) -> DataFrame:
    """Rewrite a payment year that precedes both the invoice and the application.

    Applies when the application year is known, the invoice is later than the payment
    and the payment year precedes the application year. First matching rule: (1) the
    application precedes the cut-off and payment year + 10 lies in [application year,
    cut-off) gives payment year + 10; (2) application year = cut-off gives it; (3) an
    invoice year at or after the application year gives the invoice year; (4) otherwise
    the application year. Month, day and time stay, but 29 February becomes the 28th.
    Adds ``regra`` (0 when unchanged). Needs ``ano_candidatura``.
    """
    pay, inv, app = F.col("data_pagamento"), F.col("data_fatura"), F.col("ano_candidatura")
    py, iy = F.year(pay), F.year(inv)
    base = app.isNotNull() & (inv > pay) & (py < app)
    r1 = (app < cutoff) & (app <= py + 10) & (py + 10 < cutoff)
    regra = (
        F.when(~F.coalesce(base, F.lit(False)), F.lit(0))
        .when(r1, F.lit(1)).when(app == cutoff, F.lit(2)).when(iy >= app, F.lit(3)).otherwise(F.lit(4))
    )
    df = df.withColumn("regra", regra)
    new_year = (
        F.when(F.col("regra") == 1, py + 10).when(F.col("regra") == 2, app)
        .when(F.col("regra") == 3, iy).otherwise(app)
    )
    leap_day = (F.month(pay) == 2) & (F.dayofmonth(pay) == 29)
    day = F.when(leap_day, F.lit(28)).otherwise(F.dayofmonth(pay))
    repaired = F.make_timestamp_ntz(
        new_year, F.month(pay), day, F.hour(pay), F.minute(pay), F.second(pay).cast("decimal(8,6)")
    )
    return df.withColumn("data_pagamento", F.when(F.col("regra") > 0, repaired).otherwise(pay))


def payment_delay(invoice: Column, payment: Column) -> Column:
    """Whole days from invoice to payment, floored (an hour early is -1)."""
    secs = F.timestamp_diff("SECOND", invoice, payment)
    return F.floor(secs / 86400).cast("int")


def consultant_registry(filings: DataFrame, codes=CONSULTANT_ACTIVITY_CODES) -> DataFrame:
    """Distinct tax IDs of filers whose activity code is a consulting one."""
    return (
        filings.filter(F.col("cae").isin(*codes))
        .select(canonical_tax_id("nif").alias("supplier_nif"))
        .filter(F.col("supplier_nif").isNotNull())
        .distinct()
    )


def has_consulting_account() -> Column:
    return strip_ws("poc_conta").isin(*CONSULTING_ACCOUNTS)


def infer_consultant(lines: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Take a registered consultant supplier of a consulting class and account as the line's consultant.

    ``lines`` need ``classe``, ``agencia``, ``poc_conta`` and ``supplier_nif``, and without a
    ``registry`` also ``_reg``, which is set where the supplier is registered. Adds
    ``consultor_imputado`` and ``consultora_nif_imputada``; only that line changes.
    """
    out = lines if registry is None else lines.join(registry.withColumn("_reg", F.lit(1)), "supplier_nif", "left")
    hit = (
        has_consulting_account()
        & is_consulting_class(F.col("classe"), F.col("agencia"))
        & F.col("_reg").isNotNull()
    )
    flag = F.coalesce(hit, F.lit(False))
    return out.withColumns({
        "consultor_imputado": flag.cast("int"),
        "consultora_nif_imputada": F.when(flag, F.col("supplier_nif")),
    }).drop("_reg")


def ingest_invoice_lines(raw: DataFrame) -> DataFrame:
    """Typed invoice lines: canonical supplier ID, parsed dates and payment amount, parse flag.

    One row per input row. ``parse_ok`` is 0 when any present date text or the payment
    amount text failed to parse; those rows go to quarantine with their raw texts.
    """
    typed = raw.withColumns({
        "doc_nif_raw": F.col("doc_nif"),
        "doc_nif": canonical_tax_id("doc_nif"),
        **{out: parse_mixed_date(F.col(c)) for c, out in DATE_COLUMNS},
        "pg_valor_doc_num": parse_amount("pg_valor_doc"),
    })
    ok = F.lit(True)
    for text, value in (*DATE_COLUMNS, ("pg_valor_doc", "pg_valor_doc_num")):
        ok = ok & (F.col(text).isNull() | F.col(value).isNotNull())
    return typed.withColumn("parse_ok", ok.cast("int"))
