"""Company filings: typed ingestion and lagged lookups of an entity's financial ratios.

Lags are exact: the filing of year ``anchor - 1`` and of ``anchor - 2``, joined on
``(tax_id, year)``. Lagged ratios are computed once per distinct ``(tax_id, anchor)``
and only then joined onto the (much larger) line or project table, one join per role.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import canonical_tax_id
from ..functions.ratios import parse_ratio
from ..sources.schemas import HISTORY_RATIOS, LEVEL_RATIOS, RATIOS

LAGS = (1, 2)

# Role prefixes of the three parties whose filings are attached.
APPLICANT, CONSULTANT, SUPPLIER = "prom", "consul", "fornec"
ROLES = (APPLICANT, CONSULTANT, SUPPLIER)

# Filing columns carried at each lag besides the ratios.
FILING_ATTRS = ("ano", "cae", "fonte")


def typed_filings(filings: DataFrame, copies: bool = False) -> DataFrame:
    """Filings with a canonical tax ID and parsed ratio texts: one of each tax ID and year's copies, or all with ``copies``."""
    return (filings if copies else filings.dropDuplicates(["nif", "ano"])).select(
        canonical_tax_id("nif").alias("nif"),
        "ano", "cae", "fonte",
        *[parse_ratio(r).alias(r) for r in RATIOS],
    )


def one_filing_per_year(typed: DataFrame) -> DataFrame:
    """At most one filing per ``(nif, ano)``: the smallest row, so the pick is deterministic.

    Copies among ``typed`` do no harm, so they need not be removed by a shuffle of their own.
    """
    cols = [c for c in typed.columns if c not in ("nif", "ano")]
    return (
        typed.filter(F.col("nif").isNotNull() & F.col("ano").isNotNull())
        .groupBy("nif", "ano")
        .agg(F.min(F.struct(*cols)).alias("_f"))
        .select("nif", "ano", *[F.col(f"_f.{c}").alias(c) for c in cols])
    )


def lag_filings(anchors: DataFrame, filings: DataFrame, columns: tuple[str, ...] | list[str],
                lags: tuple[int, ...] = LAGS, name: str = "{col}_t{k}", yearly: bool = False) -> DataFrame:
    """Attach, per anchor ``(nif, anchor_year)``, the filing of exactly ``anchor_year - k``.

    ``yearly`` filings are already down to one per tax ID and year.

    ``year_t{k}`` holds the matched year (null without a match); the other columns are
    named by ``name``. No older year replaces a missing one.
    """
    wanted = [c for c in filings.columns if c in ("nif", "ano", *FILING_ATTRS, *columns)]
    f = one_filing_per_year(filings.select(*wanted)) if "cae" in filings.columns and not yearly else filings
    out = anchors
    for k in lags:
        right = f.select(
            F.col("nif").alias("_nif"),
            (F.col("ano") + k).alias("_target"),
            F.col("ano").alias(f"year_t{k}"),
            *[F.col(c).alias(name.format(col=c, k=k)) for c in columns],
        )
        out = out.join(
            right,
            (F.col("nif") == F.col("_nif")) & (F.col("anchor_year") == F.col("_target")),
            "left",
        ).drop("_nif", "_target")
    return out


def asof_filings(anchors: DataFrame, filings: DataFrame, columns: tuple[str, ...] | list[str],
                 lags: tuple[int, ...] = LAGS) -> DataFrame:
    """Attach, per anchor, the latest filing at or before ``anchor_year - k``.

    Each filing is valid from its year until the entity's next filing year; the join is
    an equi-join on the tax ID with that range as a residual, so each anchor meets only
    the few filings of its own entity and keeps exactly one.
    """
    f = one_filing_per_year(filings)
    nxt = F.lead("ano").over(Window.partitionBy("nif").orderBy("ano"))
    ranges = f.withColumn("_next", nxt)
    out = anchors
    for k in lags:
        right = ranges.select(
            F.col("nif").alias("_nif"), F.col("ano").alias(f"year_t{k}"), F.col("_next").alias("_nx"),
            *[F.col(c).alias(f"{c}_t{k}") for c in columns],
        )
        target = F.col("anchor_year") - k
        cond = (
            (F.col("nif") == F.col("_nif"))
            & (F.col(f"year_t{k}") <= target)
            & (F.col("_nx").isNull() | (F.col("_nx") > target))
        )
        out = out.join(right, cond, "left").drop("_nif", "_nx")
    return out


def applicant_anchors(applications: DataFrame) -> DataFrame:
    """Distinct ``(n_proj, nif, anchor_year)`` of applicants, anchored on the application year."""
    return (
        applications.select(
            "n_proj", canonical_tax_id("promotor_nif").alias("nif"),
            F.col("parametros_ano_cand").alias("anchor_year"),
        )
        .filter(F.col("nif").isNotNull() & F.col("anchor_year").isNotNull())
        .distinct()
    )


def missing_filing_flags(applications: DataFrame, filings: DataFrame) -> DataFrame:
    """Per project, role, tax ID and anchor year: is the filing of year -1 / -2 missing?"""
    roles = [("applicant", "promotor_nif"), ("consultant", "consultora_nif")]
    anchors = None
    for role, col in roles:
        a = applications.select(
            "n_proj", F.lit(role).alias("role"), canonical_tax_id(col).alias("nif"),
            F.col("parametros_ano_cand").alias("anchor_year"),
        )
        anchors = a if anchors is None else anchors.unionByName(a)
    anchors = anchors.filter(F.col("nif").isNotNull() & F.col("anchor_year").isNotNull()).distinct()
    years = (
        filings.select(canonical_tax_id("nif").alias("nif"), "ano")
        .filter(F.col("nif").isNotNull() & F.col("ano").isNotNull())
        .distinct()
    )
    out = lag_filings(anchors, years, [], LAGS)
    return out.select(
        "n_proj", "role", "nif", "anchor_year",
        *[F.col(f"year_t{k}").isNull().cast("int").alias(f"falta_ies_t{k}") for k in LAGS],
    )


def entity_lags(anchors: DataFrame, typed: DataFrame, role: str,
                ratios: tuple[str, ...] = RATIOS, yearly: bool = False) -> DataFrame:
    """Lagged filings of distinct ``(nif, anchor_year)``, columns named ``{role}_{col}_t{k}``.

    Adds ``{role}_ano_t{k}``, ``{role}_cae_t{k}`` and ``{role}_falta_ies_t{k}`` per lag.
    """
    keys = anchors.select("nif", "anchor_year").filter(F.col("nif").isNotNull() & F.col("anchor_year").isNotNull()).distinct()
    cols = ("cae", *ratios)
    lagged = lag_filings(keys, typed, cols, LAGS, name=role + "_{col}_t{k}", yearly=yearly)
    for k in LAGS:
        lagged = lagged.withColumnRenamed(f"year_t{k}", f"{role}_ano_t{k}")
    return lagged


def attach_role(df: DataFrame, role: str, nif_col: str, year_col: str, typed: DataFrame,
                ratios: tuple[str, ...] = RATIOS, yearly: bool = False) -> DataFrame:
    """Attach one role's lagged filings to ``df`` by its tax-ID and anchor-year columns.

    Missing-filing flags ``{role}_falta_ies_t{k}`` are 1 when no filing matched.
    """
    anchors = df.select(F.col(nif_col).alias("nif"), F.col(year_col).alias("anchor_year"))
    lagged = entity_lags(anchors, typed, role, ratios, yearly).withColumnsRenamed(
        {"nif": f"_{role}_nif", "anchor_year": f"_{role}_year"}
    )
    out = df.join(
        lagged,
        (F.col(nif_col) == F.col(f"_{role}_nif")) & (F.col(year_col) == F.col(f"_{role}_year")),
        "left",
    ).drop(f"_{role}_nif", f"_{role}_year")
    return out.withColumns({
        f"{role}_falta_ies_t{k}": F.col(f"{role}_ano_t{k}").isNull().cast("int") for k in LAGS
    })


def ratio_columns(role: str, ratios: tuple[str, ...] = RATIOS) -> list[str]:
    return [f"{role}_{r}_t{k}" for k in LAGS for r in ratios]


def history_columns(roles: tuple[str, ...]) -> list[str]:
    """The history-ratio feature names of the given roles at both lags."""
    return [f"{role}_{r}_t{k}" for role in roles for k in LAGS for r in HISTORY_RATIOS]


def level_columns(roles: tuple[str, ...]) -> list[str]:
    return [f"{role}_{r}_t{k}" for role in roles for k in LAGS for r in LEVEL_RATIOS]


def first_filing_year(typed: DataFrame) -> DataFrame:
    """Per tax ID, the smallest filing year, counting every year on record."""
    return typed.filter(F.col("nif").isNotNull()).groupBy("nif").agg(F.min("ano").alias("first_year"))


def supplier_age(lines: DataFrame, typed: DataFrame, invoice_date: Column) -> DataFrame:
    """Add ``anos_ate_fatura`` (invoice year minus the supplier's first filing year, may be
    negative) and ``fornc_menos_3_anos`` (that is three years or less)."""
    first = first_filing_year(typed).withColumnRenamed("nif", "supplier_nif")
    out = lines.join(first, "supplier_nif", "left")
    age = F.year(invoice_date) - F.col("first_year")
    return out.withColumns({"anos_ate_fatura": age, "fornc_menos_3_anos": (age <= 3).cast("int")}).drop("first_year")


def filing_audit(anchors: DataFrame, typed: DataFrame) -> DataFrame:
    """One row per (project, role, entity) with every filing column at both lags.

    ``anchors`` holds ``n_proj``, ``role``, ``nif``, ``anchor_year`` and ``line_key``; when
    an entity has several anchors in a project, the one of the lowest line key is used
    for both lags.
    """
    first = (
        anchors.filter(F.col("nif").isNotNull() & F.col("anchor_year").isNotNull())
        .groupBy("n_proj", "role", "nif")
        .agg(F.min_by("anchor_year", "line_key").alias("anchor_year"))
    )
    cols = [c for c in typed.columns if c not in ("nif", "ano")]
    return lag_filings(first, typed, cols, LAGS)
