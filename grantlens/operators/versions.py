"""Picking the current version of review documents and the valid invoice lines.

Each review version restates a project's lines, and a closing review (FACIE) replaces
the interim ones (APPI). Versions compare as numbers, ``major`` then ``minor``, so
``9_2`` precedes ``10``. Per-project choices are made among the distinct documents, which
are few and combined map-side, and joined back to the rows: a project with a huge number
of lines never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import canonical_tax_id
from ..functions.versions import plain_integer, version_major, version_minor

INTERIM, CLOSING = "APPI", "FACIE"
# Document types that count as invoices: invoice, sale, credit.
VALID_DOC_TYPES = ("FT", "VE", "CL")
ANNULLED = "X"

# A document's lines are spread over so many tasks by their numbers.
LINE_PARTS = 8

CURRENT_LINE_COLUMNS = (
    "n_proj", "fase", "version", "n_doc", "n_linha", "ppi", "n_ordem", "tipo", "doc_nif",
    "desp_eleg", "an_eleg_v", "an_eleg_e",
)


def is_valid_invoice() -> F.Column:
    """Not annulled (only exactly 'X' annuls; null passes) and of type FT, VE or CL exactly."""
    return ~F.col("c_an").eqNullSafe(ANNULLED) & F.col("tipo").isin(*VALID_DOC_TYPES)


def valid_invoices(lines: DataFrame) -> DataFrame:
    """Keep invoice lines that are not annulled and are invoices, sales or credits."""
    return lines.filter(is_valid_invoice() & F.col("tipo").isNotNull())


def closing_supersedes(rows: DataFrame, key: str = "n_proj") -> DataFrame:
    """A project's closing-review rows replace its interim-review rows.

    Projects with any FACIE row keep only their FACIE rows; the others keep their APPI
    rows. Rows of any other stage are dropped. Versions are not compared here.
    """
    closed = rows.filter(F.col("fase") == CLOSING).select(key).distinct()
    closing_rows = rows.filter(F.col("fase") == CLOSING)
    interim_rows = rows.filter(F.col("fase") == INTERIM).join(closed, key, "left_anti")
    return closing_rows.unionByName(interim_rows)


def exclude_closed(rows: DataFrame, key: str = "n_proj") -> DataFrame:
    """Interim-review rows of projects that have no closing review."""
    closed = rows.filter(F.col("fase") == CLOSING).select(key).distinct()
    return rows.filter(F.col("fase") == INTERIM).join(closed, key, "left_anti")


def closing_projects(rows: DataFrame, key: str = "n_proj") -> DataFrame:
    """Distinct projects that have a closing review."""
    return rows.filter(F.col("fase") == CLOSING).select(key).distinct()


def latest_version(rows: DataFrame, group: tuple[str, ...] = ("n_proj", "fase")) -> DataFrame:
    """All rows of each group's highest plain-integer version (``10`` beats ``9``).

    Rows whose version text is not a plain non-negative integer are ignored. Ties keep
    every row; this is a filter on the maximum, never a ``row_number``.
    """
    v = rows.withColumn("version", plain_integer("n_doc")).filter(F.col("version").isNotNull())
    top = v.groupBy(*group).agg(F.max("version").alias("_top"))
    return v.join(top, list(group)).filter(F.col("version") == F.col("_top")).drop("_top")


def latest_revision(rows: DataFrame, group: tuple[str, ...] = ("n_proj",)) -> DataFrame:
    """Rows of each group's greatest ``(major, minor)`` version; the version becomes the major."""
    v = (
        rows.withColumn("version", version_major("n_doc"))
        .withColumn("minor", version_minor("n_doc"))
        .filter(F.col("version").isNotNull() & F.col("minor").isNotNull())
    )
    top = v.groupBy(*group).agg(F.max(F.struct("version", "minor")).alias("_top"))
    return (
        v.join(top, list(group))
        .filter((F.col("version") == F.col("_top.version")) & (F.col("minor") == F.col("_top.minor")))
        .drop("_top")
    )


def top_versions(rows: DataFrame, key: str = "n_proj") -> DataFrame:
    """Per project, whether it has closing rows (``_closed``) and each stage's greatest readable version."""
    v = rows.select(key, "fase", version_major("n_doc").alias("version"), version_minor("n_doc").alias("minor"))
    ok = F.col("version").isNotNull() & F.col("minor").isNotNull()
    return v.groupBy(key).agg(
        F.max((F.col("fase") == CLOSING).cast("int")).alias("_closed"),
        F.max(F.when(ok & (F.col("fase") == CLOSING), F.struct("version", "minor"))).alias("_top_c"),
        F.max(F.when(ok & (F.col("fase") == INTERIM), F.struct("version", "minor"))).alias("_top_i"),
    )


def current_stage() -> Column:
    """The review stage that counts, given the columns of ``top_versions``."""
    return F.when(F.col("_closed") == 1, F.lit(CLOSING)).otherwise(F.lit(INTERIM))


def top_version() -> Column:
    """The greatest version of that stage."""
    return F.when(F.col("_closed") == 1, F.col("_top_c")).otherwise(F.col("_top_i"))


def current_documents(rows: DataFrame, key: str = "n_proj") -> DataFrame:
    """The review documents (``fase``, ``n_doc``) of each project's current version, with ``version`` and ``minor``."""
    docs = rows.select(key, "fase", "n_doc").distinct()
    return (
        docs.withColumns({"version": version_major("n_doc"), "minor": version_minor("n_doc")})
        .join(top_versions(docs, key), key)
        .filter(
            (F.col("fase") == current_stage())
            & (F.col("version") == top_version().getField("version"))
            & (F.col("minor") == top_version().getField("minor"))
        )
        .select(key, "fase", "n_doc", "version", "minor")
    )


def current_rows(rows: DataFrame, key: str = "n_proj") -> DataFrame:
    """Rows of each project's current review version.

    Closing rows supersede interim rows, then the greatest ``(major, minor)`` version of
    the chosen stage wins and every row of it is kept. Adds ``version`` (the major) and
    ``minor``. Rows whose version text has another form are dropped.
    """
    return rows.join(current_documents(rows, key), [key, "fase", "n_doc"]).select(*rows.columns, "version", "minor")


def current_invoice_lines(lines: DataFrame) -> DataFrame:
    """The current valid lines: current version, valid invoice, repeated lines once.

    Rows of equal project, stage, version and line number are copies, so only these four are
    compared and a caller's unused columns are never read.

    Every other line-level feature is computed over these rows. Adds ``version``,
    ``minor`` and ``supplier_nif`` (the canonical supplier tax ID) to the input columns.
    Lines meet their document and their copies in the same task, so they are shuffled once.
    """
    document = ["n_proj", "fase", "n_doc", "_part"]
    current = current_documents(lines).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(LINE_PARTS - 1))))
    return (
        lines.filter(is_valid_invoice())
        .withColumn("_part", F.coalesce(F.pmod("n_linha", F.lit(LINE_PARTS)), F.lit(0)))
        .join(current, document)
        .dropDuplicates([*document, "n_linha"])
        .select(*lines.columns, "version", "minor")
        .withColumn("supplier_nif", canonical_tax_id("doc_nif"))
    )


def latest_assessment(assessments: DataFrame) -> DataFrame:
    """Per project, the highest-numbered assessment among the approved ones (opinion 'E').

    The approval filter comes first: a later version that is not approved is ignored.
    """
    approved = assessments.filter(F.col("parecer") == "E")
    best = approved.groupBy("sgo_nproj").agg(
        F.max_by(
            F.struct("n_doc", "pontuacao", "crit_a", "crit_b", "crit_c", "crit_d"), F.col("n_doc")
        ).alias("a")
    )
    return best.select(
        F.col("sgo_nproj").alias("n_proj"),
        "a.n_doc", "a.pontuacao", "a.crit_a", "a.crit_b", "a.crit_c", "a.crit_d",
    )


def latest_claim_event(events: DataFrame) -> DataFrame:
    """Per payment claim, its highest-numbered event and that event's parsed date."""
    from ..functions.dates import parse_mixed_date

    best = events.groupBy("n_proj", "n_doc").agg(
        F.max_by(F.struct("n_linha", "evt_data"), F.col("n_linha")).alias("e")
    )
    return best.select(
        "n_proj", "n_doc", F.col("e.n_linha").alias("n_linha"),
        parse_mixed_date(F.col("e.evt_data")).alias("claim_date"),
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (null equals null)."""
    return df.distinct()


def drop_all_duplicates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that occur exactly once, and the projects that lost rows.

    A row repeated two or more times vanishes entirely. Returns ``(kept, removed)``
    where ``removed`` lists each affected ``n_proj`` with the number of rows removed.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    kept = counted.filter(F.col("_n") == 1).drop("_n")
    removed = (
        counted.filter(F.col("_n") > 1)
        .groupBy("n_proj")
        .agg(F.sum("_n").alias("rows_removed"))
    )
    return kept, removed


def first_per_key(df: DataFrame, key: str, order: tuple[str, ...], value_cols: tuple[str, ...]) -> DataFrame:
    """For each ``key``, the row with the smallest ``order`` tuple (a total order).

    Implemented as ``min_by`` over a struct so it is one aggregate with map-side
    combining, not a window that would put a heavy key into one task.
    """
    pick = F.min_by(F.struct(*order, *value_cols), F.struct(*order)).alias("_first")
    return df.groupBy(key).agg(pick).select(key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *value_cols)])
