"""Cross-role features: when the same tax ID plays several parts across projects.

Every count is an aggregate per tax ID joined back, never a window over a tax ID, so a
party present in a large share of the projects does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import canonical_tax_id

SUPPLIER = "supplier_nif"


def active_projects(lines: DataFrame) -> DataFrame:
    """Projects with at least one current valid line."""
    return lines.select("n_proj").distinct()


def project_consultants(applications: DataFrame) -> DataFrame:
    """Distinct ``(n_proj, consultora_nif)`` with a non-null canonical consultant."""
    return (
        applications.select("n_proj", canonical_tax_id("consultora_nif").alias("consultora_nif"))
        .filter(F.col("consultora_nif").isNotNull())
        .distinct()
    )


def consultant_reach(applications: DataFrame, lines: DataFrame) -> DataFrame:
    """Per consultant, the distinct active projects that name it."""
    return (
        project_consultants(applications)
        .join(active_projects(lines), "n_proj", "left_semi")
        .groupBy("consultora_nif")
        .agg(F.count_distinct("n_proj").alias("consultora_em_quantos_projs"))
    )


def applicants(applications: DataFrame) -> DataFrame:
    """Distinct ``(n_proj, promotor_nif)`` with a non-null canonical applicant."""
    return (
        applications.select("n_proj", canonical_tax_id("promotor_nif").alias("promotor_nif"))
        .filter(F.col("promotor_nif").isNotNull())
        .distinct()
    )


def applicant_as_consultant(applications: DataFrame, lines: DataFrame) -> DataFrame:
    """Per applicant, the active projects where its tax ID is the consultant (else 0)."""
    reach = consultant_reach(applications, lines).withColumnRenamed("consultora_nif", "promotor_nif")
    return (
        applicants(applications)
        .join(reach, "promotor_nif", "left")
        .select("n_proj", "promotor_nif",
                F.coalesce(F.col("consultora_em_quantos_projs"), F.lit(0).cast("bigint")).alias("projs_prom_e_consult"))
    )


def applicant_as_supplier(applications: DataFrame, lines: DataFrame) -> DataFrame:
    """Per applicant, the projects in which its tax ID supplies current valid lines (else 0)."""
    reach = (
        lines.filter(F.col(SUPPLIER).isNotNull())
        .groupBy(F.col(SUPPLIER).alias("promotor_nif"))
        .agg(F.count_distinct("n_proj").alias("_n"))
    )
    return (
        applicants(applications)
        .join(reach, "promotor_nif", "left")
        .select("n_proj", "promotor_nif", F.coalesce(F.col("_n"), F.lit(0).cast("bigint")).alias("projs_prom_e_fornec"))
    )


def supplier_is_shareholder(lines: DataFrame, shareholders: DataFrame) -> DataFrame:
    """Add ``fornc_e_socio_proj``: the supplier is a shareholder of the same project."""
    sh = (
        shareholders.select("n_proj", canonical_tax_id("nif").alias(SUPPLIER))
        .filter(F.col(SUPPLIER).isNotNull())
        .distinct()
        .withColumn("_sh", F.lit(1))
    )
    out = lines.join(sh, ["n_proj", SUPPLIER], "left")
    return out.withColumn(
        "fornc_e_socio_proj", F.when(F.col(SUPPLIER).isNotNull(), F.coalesce(F.col("_sh"), F.lit(0)))
    ).drop("_sh")


def supplier_is_consultant(lines: DataFrame, applications: DataFrame) -> DataFrame:
    """Add ``fornc_e_consult_proj``: the supplier is the project's declared consultant.

    Null when the supplier is missing or the project declares no consultant; two missing
    IDs never match. A project's consultants are a handful of IDs, gathered per project.
    """
    cons = project_consultants(applications).groupBy("n_proj").agg(F.collect_set("consultora_nif").alias("_cons"))
    out = lines.join(cons, "n_proj", "left")
    flag = (
        F.when(F.col(SUPPLIER).isNull() | F.col("_cons").isNull(), F.lit(None).cast("int"))
        .otherwise(F.array_contains("_cons", F.col(SUPPLIER)).cast("int"))
    )
    return out.withColumn("fornc_e_consult_proj", flag).drop("_cons")
