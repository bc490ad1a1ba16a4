"""Line-level features of the current valid invoice lines.

Counts and totals are summed once per project, claim and supplier. Coarser figures come from
these sums, and all are joined back to the lines at once. So no window runs over lines, and
neither a very large project nor a supplier with a large share of all lines has to fit into a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import tax_id_class_flag, tax_id_valid
from ..functions.ids import canonical_tax_id, strip_ws
from ..sources.sinks import persist_stage
from ..sources.storage import new_run_dir
from .agency import expense_group, project_agency
from .versions import CLOSING, closing_projects, current_rows

LINE_KEY = ("n_proj", "n_doc", "n_linha")
SUPPLIER = "supplier_nif"
# Up to so many suppliers, a project's pairs are formed.
PAIRED_SUPPLIERS = 64


def _all_set(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _spend() -> Column:
    return F.coalesce(F.col("desp_eleg"), F.lit(0).cast("decimal(18,2)"))


def with_supplier(lines: DataFrame) -> DataFrame:
    if SUPPLIER in lines.columns:
        return lines
    return lines.withColumn(SUPPLIER, canonical_tax_id("doc_nif"))


def supplier_totals(lines: DataFrame) -> DataFrame:
    """Per non-null supplier across all projects: lines, claimed spend, distinct projects."""
    s = with_supplier(lines).filter(F.col(SUPPLIER).isNotNull())
    return s.groupBy(SUPPLIER).agg(
        F.count(F.lit(1)).alias("num_rubricas_fornec"),
        F.sum(_spend()).alias("total_desp_eleg_fornec"),
        F.count_distinct("n_proj").alias("projs_fornc_fornece"),
    )


def _with_supplier_figures(lines: DataFrame, figures: DataFrame) -> DataFrame:
    """Add each line's supplier figures (null without a supplier).

    Lines without a supplier match nothing: a key that no canonical ID can equal, as it starts
    with a space, spreads them by project instead of sending them all to one task.
    """
    key = F.coalesce(F.col(SUPPLIER), F.concat(F.lit(" "), F.col("n_proj").cast("string")))
    keyed = figures.withColumnRenamed(SUPPLIER, "_key")
    return lines.withColumn("_key", key).join(keyed, "_key", "left").drop("_key")


def with_figures(df: DataFrame, keys: list[str], add: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add the columns that ``add`` gives to ``keys``, which it gets once per combination.

    Lines are far wider and more than the combinations of their parties, so these go through
    the lookups, and the lines are joined, and shuffled, only once.
    """
    own = {k: f"_of_{k}" for k in keys}
    figures = add(df.select(*keys).distinct()).withColumnsRenamed(own)
    return df.join(figures, reduce(and_, (F.col(k).eqNullSafe(F.col(o)) for k, o in own.items())), "left").drop(*own.values())


def line_group_stats(lines: DataFrame, suppliers: DataFrame | None = None) -> DataFrame:
    """Add line counts and spend totals of each line's groups.

    ``suppliers`` holds the figures to add per supplier, by default ``supplier_totals``.

    Counts: ``num_rubricas_fornec`` (supplier), ``_proj`` (project, supplier), ``_ppi``
    (project, claim, supplier). Totals of ``desp_eleg`` with nulls as 0:
    ``total_desp_eleg_proj``, ``_ppi``, ``_fornec_proj``, ``_fornec_ppi``, ``_fornec``.
    A figure is null when any part of its group key is null. Also adds
    ``projs_fornc_fornece``.
    """
    df = with_supplier(lines)
    return _with_group_figures(df, _group_figures(df, suppliers))


def _group_figures(df: DataFrame, suppliers: DataFrame | None) -> DataFrame:
    """The figures of ``line_group_stats`` per project, claim and supplier."""
    sums = df.groupBy("n_proj", "ppi", SUPPLIER).agg(F.count(F.lit(1)).alias("_lines"), F.sum(_spend()).alias("_spend"))
    if suppliers is None:
        suppliers = sums.filter(F.col(SUPPLIER).isNotNull()).groupBy(SUPPLIER).agg(
            F.sum("_lines").alias("num_rubricas_fornec"), F.sum("_spend").cast("decimal(28,2)").alias("total_desp_eleg_fornec"),
            F.count_distinct("n_proj").alias("projs_fornc_fornece"))

    def total(*group: str) -> Column:
        return F.sum("_spend").over(Window.partitionBy("n_proj", *group)).cast("decimal(28,2)")

    return _with_supplier_figures(sums.withColumns({
        "total_desp_eleg_proj": total(),
        "total_desp_eleg_ppi": F.when(_all_set("ppi"), total("ppi")),
        "total_desp_eleg_fornec_proj": F.when(_all_set(SUPPLIER), total(SUPPLIER)),
        "total_desp_eleg_fornec_ppi": F.when(_all_set("ppi", SUPPLIER), F.col("_spend")),
        "num_rubricas_fornec_proj": F.when(_all_set(SUPPLIER), F.sum("_lines").over(Window.partitionBy("n_proj", SUPPLIER))),
        "num_rubricas_fornec_ppi": F.when(_all_set("ppi", SUPPLIER), F.col("_lines")),
    }), suppliers).drop("_lines", "_spend")


def _with_group_figures(df: DataFrame, figures: DataFrame) -> DataFrame:
    keys = {"n_proj": "_of_proj", "ppi": "_of_ppi", SUPPLIER: "_of_supplier"}
    same = F.lit(True)
    for c, own in keys.items():
        same &= F.col(c).eqNullSafe(F.col(own))
    return df.join(figures.withColumnsRenamed(keys), same).drop(*keys.values())


def spend_shares(stats: DataFrame) -> DataFrame:
    """Add supplier share of project and claim spend, and line share of claim spend (fractions)."""
    def frac(num: Column, den: Column) -> Column:
        return F.try_divide(num.cast("double"), F.when(den != 0, den).cast("double"))

    return stats.withColumns({
        "contrib_fornec_proj": frac(F.col("total_desp_eleg_fornec_proj"), F.col("total_desp_eleg_proj")),
        "contrib_fornec_ppi": frac(F.col("total_desp_eleg_fornec_ppi"), F.col("total_desp_eleg_ppi")),
        "contrib_linha_ppi": frac(_spend(), F.col("total_desp_eleg_ppi")),
    })


def ineligible_label() -> Column:
    """1 when over-claimed, or rejected (status N or ?) without an accepted amount; else 0."""
    claimed, accepted, status = F.col("desp_eleg"), F.col("an_eleg_v"), F.col("an_eleg_e")
    over = claimed.isNotNull() & accepted.isNotNull() & (claimed > accepted)
    rejected = accepted.isNull() & claimed.isNotNull() & status.isin("N", "?")
    return F.when(over, 1).when(rejected, 1).otherwise(0)


def audit_sample_flags(lines: DataFrame) -> DataFrame:
    """Add ``tipo_amostra`` (sample type), ``amostra``, ``amostra_aleatoria``, ``amostra_outra_razao``.

    The input's sample mark ``amostra`` is renamed ``marca_amostra`` first, so the 0/1
    flag of the same name does not silently replace it.
    """
    df = lines.withColumnRenamed("amostra", "marca_amostra")
    kind, mark = F.col("an_vd_v"), F.col("marca_amostra")
    return df.withColumns({
        "tipo_amostra": kind,
        "amostra": (kind.isNotNull() | mark.isNotNull()).cast("int"),
        "amostra_aleatoria": kind.eqNullSafe("A").cast("int"),
        "amostra_outra_razao": (
            (kind.isNotNull() & ~kind.eqNullSafe("A")) | (kind.isNull() & mark.isNotNull())
        ).cast("int"),
    })


def _supplier_origin_columns(canon: Column, valid: Column, doc_pais: Column) -> dict[str, Column]:
    """Country and tax-ID class of a supplier; foreignness comes from the country only."""
    pais_set = strip_ws(doc_pais) != ""
    pt = F.when(doc_pais.isNull() | ~pais_set, F.lit(None).cast("int")).otherwise((doc_pais == "PT").cast("int"))
    foreign = 1 - pt
    cols = {
        "fornec_pt": pt,
        "tipo_fornec_estrangeiro": foreign,
        "nif_fornec_valido": F.when(foreign == 1, F.lit(1)).otherwise(valid),
    }
    for k in ("singular", "coletivo", "outro"):
        flag = tax_id_class_flag(canon, k, valid)
        cols[f"tipo_fornec_{k}"] = F.when(flag.isNull() & (foreign == 1), F.lit(0)).otherwise(flag)
    return cols


def with_supplier_origin(lines: DataFrame) -> DataFrame:
    """Add the supplier's country and tax-ID flags.

    The ID and its validity are columns before the flags use them, which keeps the
    generated code small enough to compile.
    """
    df = with_supplier(lines).withColumn("_valid", tax_id_valid(SUPPLIER))
    return df.withColumns(_supplier_origin_columns(F.col(SUPPLIER), F.col("_valid"), F.col("doc_pais"))).drop("_valid")


def supplier_origin(lines: DataFrame) -> DataFrame:
    """Per distinct ``(doc_nif, doc_pais)`` of the lines: country and tax-ID flags."""
    pairs = lines.filter(F.col("doc_nif").isNotNull()).select("doc_nif", "doc_pais").distinct()
    return with_supplier_origin(pairs).drop(SUPPLIER)


def closing_flag(lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Add ``em_encerramento``: the line's project has a closing review in ``all_lines``."""
    closing = closing_projects(all_lines).withColumn("em_encerramento", F.lit(1))
    return lines.join(closing, "n_proj", "left").fillna(0, subset=["em_encerramento"])


def current_items(items: DataFrame) -> DataFrame:
    """Investment items of each project's current review version, one row per item."""
    return (
        current_rows(items)
        .select("n_proj", "version", "n_ordem", "classe")
        .filter(F.col("n_ordem").isNotNull())
        .dropDuplicates()
    )


def invoice_enrichment(lines: DataFrame, items: DataFrame, applications: DataFrame) -> DataFrame:
    """Add the expense class of each line's item in the current review version and its group.

    Items pick their current version independently of the lines. ``classe`` is null
    without a match; ``classe_grupo`` follows the project's agency.
    """
    it = current_items(items).withColumnRenamed("classe", "_classe")
    out = (
        lines.join(it, ["n_proj", "version", "n_ordem"], "left")
        .withColumn("classe", F.col("_classe"))
        .drop("_classe")
    )
    out = out.join(project_agency(applications), "n_proj", "left")
    return out.withColumn("classe_grupo", expense_group(F.col("classe"), F.col("agencia")))


def supplier_edges(lines: DataFrame) -> DataFrame:
    """Distinct ``(n_proj, supplier_nif)`` pairs with a non-null supplier."""
    return with_supplier(lines).filter(F.col(SUPPLIER).isNotNull()).select("n_proj", SUPPLIER).distinct()


def supplier_pairs(lines: DataFrame) -> DataFrame:
    """Projects shared by every ordered pair of distinct co-occurring suppliers.

    The self-join emits each unordered pair once per project (``a < b``) and the counts
    are mirrored afterwards, which halves the pair volume.
    """
    e = supplier_edges(lines)
    a = e.select("n_proj", F.col(SUPPLIER).alias("supplier_a"))
    b = e.select("n_proj", F.col(SUPPLIER).alias("supplier_b"))
    half = (
        a.join(b, "n_proj")
        .filter(F.col("supplier_a") < F.col("supplier_b"))
        .groupBy("supplier_a", "supplier_b")
        .agg(F.count(F.lit(1)).alias("n_projects"))
    )
    mirror = half.select(
        F.col("supplier_b").alias("supplier_a"), F.col("supplier_a").alias("supplier_b"), "n_projects"
    )
    return half.unionByName(mirror)


def repeated_pair_flag(lines: DataFrame) -> DataFrame:
    """Per supplier: does any partner share more than one project? does its first partner?

    ``pares_fornc_dif_projs``: only suppliers of two or more projects can share two with anyone.
    Pairs of them are formed in projects with few suppliers. In a large project it is the other
    way round: two of its suppliers share a second project exactly when that project has two
    suppliers in common with it, so these are counted per other project. ``first_partner_flag``:
    the lowest-sorting partner is found per project from the project's two smallest suppliers,
    then only that one pair is counted, so no pairs are formed for it.
    """
    e = persist_stage(supplier_edges(lines), new_run_dir(lines.sparkSession, "supplier_edges"))
    reach = e.groupBy(SUPPLIER).agg(F.count(F.lit(1)).alias("_np"))
    multi = e.join(reach.filter(F.col("_np") > 1).select(SUPPLIER), SUPPLIER)
    sizes = multi.groupBy("n_proj").agg(F.count(F.lit(1)).alias("_size"))
    small = multi.join(sizes.filter(F.col("_size") <= PAIRED_SUPPLIERS).select("n_proj"), "n_proj")
    pairs = (
        small.select("n_proj", F.col(SUPPLIER).alias("a"))
        .join(small.select("n_proj", F.col(SUPPLIER).alias("b")), "n_proj")
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )
    large = multi.join(sizes.filter(F.col("_size") > PAIRED_SUPPLIERS).select("n_proj"), "n_proj")
    common = (
        large.withColumnRenamed("n_proj", "_large")
        .join(multi, SUPPLIER)
        .filter(F.col("_large") != F.col("n_proj"))
    )
    twice = common.groupBy("_large", "n_proj").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    flagged = (
        pairs.select(F.explode(F.array("a", "b")).alias(SUPPLIER))
        .union(common.join(twice, ["_large", "n_proj"]).select(SUPPLIER))
        .distinct()
        .withColumn("pares_fornc_dif_projs", F.lit(1))
    )
    # The two smallest suppliers of each project give every member's lowest partner there.
    smallest = e.groupBy("n_proj").agg(F.min(SUPPLIER).alias("_m1"))
    second = (
        e.join(smallest, "n_proj")
        .filter(F.col(SUPPLIER) != F.col("_m1"))
        .groupBy("n_proj")
        .agg(F.min(SUPPLIER).alias("_m2"))
    )
    partner = (
        e.join(smallest, "n_proj")
        .join(second, "n_proj", "left")
        .withColumn("_p", F.when(F.col(SUPPLIER) == F.col("_m1"), F.col("_m2")).otherwise(F.col("_m1")))
        .groupBy(SUPPLIER)
        .agg(F.min("_p").alias("first_partner"))
    )
    shared = (
        e.join(partner.filter(F.col("first_partner").isNotNull()), SUPPLIER)
        .join(
            e.select("n_proj", F.col(SUPPLIER).alias("first_partner")),
            ["n_proj", "first_partner"],
        )
        .groupBy(SUPPLIER)
        .agg((F.count(F.lit(1)) > 1).cast("int").alias("first_partner_flag"))
    )
    return (
        e.select(SUPPLIER).distinct()
        .join(flagged, SUPPLIER, "left")
        .join(shared, SUPPLIER, "left")
        .fillna(0, subset=["pares_fornc_dif_projs", "first_partner_flag"])
    )


def supplier_reach(lines: DataFrame) -> DataFrame:
    """Per supplier: distinct projects supplied and whether that is exactly one."""
    t = supplier_totals(lines)
    return t.select(
        SUPPLIER,
        "projs_fornc_fornece",
        (F.col("projs_fornc_fornece") == 1).cast("int").alias("fornc_so_fornece_este_proj"),
    )


def approx_supplier_reach(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per supplier, HyperLogLog estimate of the distinct projects supplied.

    The sketches of suppliers with few projects hold no more than these, so memory goes with
    the number of projects supplied and not with a full sketch for every supplier. ``rsd`` is
    the relative standard deviation of large counts.
    """
    s = with_supplier(lines).filter(F.col(SUPPLIER).isNotNull())
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return s.groupBy(SUPPLIER).agg(F.hll_sketch_estimate(F.hll_sketch_agg("n_proj", size)).alias("projs_approx"))


def supplier_share_ineligible(lines: DataFrame) -> DataFrame:
    """Per (project, supplier): claimed spend, share of the project's spend, ineligible lines.

    Aggregated at (project, supplier) first, so the project total is a window over that
    small table rather than over the lines. Null suppliers count toward the project total.
    """
    df = with_supplier(lines).withColumn("_inel", ineligible_label())
    g = df.groupBy("n_proj", SUPPLIER).agg(
        F.sum(_spend()).alias("claimed"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("_inel").cast("bigint").alias("n_ineligible"),
    )
    total = F.sum("claimed").over(Window.partitionBy("n_proj"))
    g = g.withColumn("_total", total)
    return g.filter(F.col(SUPPLIER).isNotNull()).select(
        "n_proj", SUPPLIER, "claimed",
        F.try_divide(F.col("claimed").cast("double"), F.when(F.col("_total") != 0, F.col("_total")).cast("double")).alias("share"),
        "n_lines", "n_ineligible",
    )


def invoice_features(
    lines: DataFrame, all_lines: DataFrame, items: DataFrame, applications: DataFrame,
    also: Callable[[DataFrame], DataFrame] | None = None, suppliers: DataFrame | None = None,
) -> DataFrame:
    """One feature row per current valid line.

    Sample flags, supplier identity and origin, pair flags, supplier line counts and
    reach, spend totals and shares, closing flag and expense group. All that depends on a
    line's project, claim, item and supplier is looked up once per combination of these, and
    joined to the lines at once. ``also`` can add further such columns to the combinations, and
    ``suppliers`` holds further ones by ``supplier_nif``.
    """
    df = with_supplier_origin(audit_sample_flags(lines))
    df = df.withColumn("apresenta_fornecedor", F.col(SUPPLIER).isNotNull().cast("int"))
    pairs = repeated_pair_flag(lines).select(SUPPLIER, "pares_fornc_dif_projs")
    totals = supplier_totals(lines).join(pairs, SUPPLIER, "left")
    figures = _group_figures(df, totals if suppliers is None else totals.join(suppliers, SUPPLIER, "left"))

    def lookups(groups: DataFrame) -> DataFrame:
        groups = closing_flag(_with_group_figures(groups, figures), all_lines)
        groups = invoice_enrichment(groups, items, applications)
        return also(groups) if also else groups

    df = spend_shares(with_figures(df, ["n_proj", "ppi", "version", "n_ordem", SUPPLIER], lookups))
    return df.withColumn("fornc_so_fornece_este_proj", (F.col("projs_fornc_fornece") == 1).cast("int"))
