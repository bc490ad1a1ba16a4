"""Project-level features of grant applications and their parties, plans and activities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import canonical_tax_id, strip_ws, tax_id_class_flag, tax_id_valid, with_tax_id_columns
from .running import add_running_totals

# Funding sources compared in the funding mix: equity, self-financing, financing.
FUNDING_SOURCES = ((1, "perc_capitais_proprios"), (2, "perc_autofinanciamento"), (4, "perc_financiamento"))
FUNDING_PERIODS = ("val_p1", "val_0", "val_1", "val_2", "val_3", "val_4", "val_5", "val_6", "val_7")

# Company size codes and their labels.
SIZE_LABELS = ((1, "Micro"), (2, "Pequena"), (3, "Média"), (4, "Não PME"))

# Legal forms of sole-owner companies, which have one shareholder when none is recorded.
SOLE_OWNER_FORMS = (10, 15, 55)

# Activity groups from this number up are services; below it, industry.
FIRST_SERVICES_GROUP = 37

NULL_CATEGORY = "nulo"


def row_total(cols: tuple[str, ...] | list[str]) -> Column:
    """Sum of several columns across a row, skipping nulls (all null gives 0)."""
    return sum((F.coalesce(F.col(c), F.lit(0)) for c in cols), F.lit(0))


def _percentage(part: Column, total: Column) -> Column:
    """``part`` in percent of ``total``, rounded half to even at two decimals in whole cents."""
    sign = F.when(total < 0, F.lit(-1)).otherwise(F.lit(1))
    a = (part.cast("decimal(26,2)") * 1_000_000 * sign).cast("decimal(38,0)")
    b = (total.cast("decimal(26,2)") * 100 * sign).cast("decimal(38,0)")
    rest = F.pmod(a, b)
    whole = ((a - rest) / b).cast("bigint")
    up = (rest * 2 > b) | ((rest * 2 == b) & (whole % 2 != 0))
    return (whole + up.cast("int")) / F.lit(100.0)


def funding_mix(funding: DataFrame) -> DataFrame:
    """Per project, equity, self-financing and financing as a percentage of their joint total.

    Rounded half to even at two decimals; all three are 0 when the joint total is 0.
    """
    df = funding.withColumn("_soma", row_total(FUNDING_PERIODS))
    sums = {
        name: F.sum(F.when(F.col("rubrica") == code, F.col("_soma")).otherwise(F.lit(0)))
        for code, name in FUNDING_SOURCES
    }
    agg = df.groupBy("n_proj").agg(*[v.alias(k) for k, v in sums.items()])
    total = sum((F.col(k) for k in sums), F.lit(0))
    out = [
        F.when(total == 0, F.lit(0.0))
        .otherwise(_percentage(F.col(k), total))
        .alias(k)
        for k in sums
    ]
    return agg.select("n_proj", *out)


def activity_lookup(activities: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each activity's ``grupo`` and ``nome_grupo`` from the activity lookup.

    The lookup is the fixed activity classification (hundreds of codes), so it is
    broadcast.
    """
    g = groups.select(F.col("codigo").alias("cae"), "grupo", "nome_grupo")
    return activities.join(F.broadcast(g), "cae", "left").select(*activities.columns, "grupo", "nome_grupo")


def top_weight_rows(activities: DataFrame) -> DataFrame:
    """Every activity tied for its project's greatest non-null weight."""
    top = activities.groupBy("n_proj").agg(F.max("perc").alias("_top"))
    return activities.join(top, "n_proj").filter(F.col("perc") == F.col("_top")).drop("_top")


def principal_activity(activities: DataFrame, groups: DataFrame) -> DataFrame:
    """Per project, the group with the longest name among its top-weight activities.

    Ties go to the smallest group code; rows without a group are ignored. ``tipo_cae``
    is ``servicos`` for groups from 37 up, else ``industria``.
    """
    top = activity_lookup(top_weight_rows(activities), groups).filter(F.col("grupo").isNotNull())
    best = top.groupBy("n_proj").agg(
        F.min_by(F.struct("grupo", "nome_grupo"), F.struct(-F.length("nome_grupo"), F.col("grupo"))).alias("b")
    )
    return best.select(
        "n_proj", "b.grupo", "b.nome_grupo",
        F.when(F.col("b.grupo") >= FIRST_SERVICES_GROUP, F.lit("servicos")).otherwise(F.lit("industria")).alias("tipo_cae"),
    )


def activity_tie_stats(activities: DataFrame, groups: DataFrame) -> DataFrame:
    """Histogram of projects by the number of distinct groups tied at their top weight."""
    top = activity_lookup(top_weight_rows(activities), groups).filter(F.col("grupo").isNotNull())
    k = top.groupBy("n_proj").agg(F.count_distinct("grupo").alias("n_groups"))
    hist = k.groupBy("n_groups").agg(F.count(F.lit(1)).alias("n_projects"))
    # The histogram has one row per tie size, so the total is a window over a handful of rows.
    total = F.sum("n_projects").over(Window.partitionBy())
    return hist.select("n_groups", "n_projects", (F.col("n_projects") * 100.0 / total).alias("pct_projects"))


def missing_activity_groups(activities: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct top-weight ``(n_proj, cae)`` whose code has no group in the lookup."""
    top = top_weight_rows(activities).filter(F.col("cae").isNotNull())
    return (
        top.join(F.broadcast(groups.select(F.col("codigo").alias("cae"))), "cae", "left_anti")
        .select("n_proj", "cae")
        .distinct()
    )


def shareholder_features(shareholders: DataFrame) -> DataFrame:
    """Per project: shareholder rows with a tax ID, presence flag, and shared-shareholder flag.

    ``pares_socios_dif_projs`` is 1 when any of the project's shareholders also appears in
    another project. Computed from per-shareholder project counts joined back, so no
    shareholder pairs are formed.
    """
    s = shareholders.withColumn("_nif", canonical_tax_id("nif"))
    reach = (
        s.filter(F.col("_nif").isNotNull()).groupBy("_nif")
        .agg((F.count_distinct("n_proj") > 1).cast("int").alias("_shared"))
    )
    return (
        s.join(reach, "_nif", "left")
        .groupBy("n_proj")
        .agg(
            F.count("_nif").alias("socios"),
            (F.count("_nif") > 0).cast("int").alias("apresenta_socios"),
            F.coalesce(F.max("_shared"), F.lit(0)).alias("pares_socios_dif_projs"),
        )
    )


def default_sole_owner(applications: DataFrame, shareholders: DataFrame) -> DataFrame:
    """Per ``(n_proj, promotor_nat_jur)``: shareholder count, 1 for sole-owner forms with none."""
    counts = shareholder_features(shareholders).select("n_proj", "socios")
    socios = F.coalesce(F.col("socios"), F.lit(0).cast("bigint"))
    return (
        applications.select("n_proj", "promotor_nat_jur").distinct()
        .join(counts, "n_proj", "left")
        .select(
            "n_proj", "promotor_nat_jur",
            F.when((socios == 0) & F.col("promotor_nat_jur").isin(*SOLE_OWNER_FORMS), F.lit(1).cast("bigint"))
            .otherwise(socios).alias("socios"),
        )
    )


def size_label(code: Column) -> Column:
    """Company size label for codes 1-4; other codes pass through as their digits."""
    out = F.when(code.isNull(), F.lit(None).cast("string"))
    for c, label in SIZE_LABELS:
        out = out.when(code == c, F.lit(label))
    return out.otherwise(code.cast("string"))


def firm_start(app: DataFrame | None = None) -> Column:
    """Start of the firm: the earlier of incorporation (missing: activity start) and activity start."""
    act = F.col("promotor_dt_inicio_act")
    const = F.coalesce(F.col("promotor_dt_const"), act)
    return F.when(act.isNotNull(), F.least(const, act))


def firm_age() -> Column:
    """Application year minus the firm's start year; null when either is missing."""
    return F.col("parametros_ano_cand") - F.year(firm_start())


def age_flags(age: Column) -> dict[str, Column]:
    """Young-firm flags (inclusive): age <= 3, <= 4 and <= 0; null when the age is."""
    return {
        "menos_3_anos": (age <= 3).cast("int"),
        "menos_4_anos": (age <= 4).cast("int"),
        "sem_idade": (age <= 0).cast("int"),
    }


def company_profile(applications: DataFrame) -> DataFrame:
    """Per distinct application row: applicant ID validity, consultant presence, size, age."""
    a = applications.distinct()
    age = firm_age()
    return a.select(
        "n_proj", "promotor_nif",
        tax_id_valid(canonical_tax_id("promotor_nif")).alias("nif_prom_valido"),
        (F.coalesce(strip_ws("consultora_nif"), F.lit("")) != "").cast("int").alias("apresenta_consultora"),
        size_label(F.col("resumo_dimensao")).alias("dimensao_emp"),
        age.alias("idade_empresa"),
        *[c.alias(n) for n, c in age_flags(age).items()],
    )


def fill_null_category(applications: DataFrame) -> DataFrame:
    """Investment and head-office location and size label, with null labelled ``nulo``.

    The investment location comes from the applicant's municipality and the head office
    from the summary's; the pairing is kept as declared by the source forms.
    """
    a = applications.distinct()
    return a.select(
        "n_proj",
        F.coalesce(F.col("promotor_concelho_d"), F.lit(NULL_CATEGORY)).alias("loc_investimento"),
        F.coalesce(F.col("resumo_concelho_d"), F.lit(NULL_CATEGORY)).alias("loc_sede"),
        F.coalesce(size_label(F.col("resumo_dimensao")), F.lit(NULL_CATEGORY)).alias("dimensao_emp"),
    )


def fit_levels(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values of a categorical, sorted: the columns of a wide table."""
    return sorted(r[0] for r in df.select(column).filter(F.col(column).isNotNull()).distinct().collect())


def level_presence(df: DataFrame, key: str, column: str, present: Column, level_col: str, value_col: str) -> DataFrame:
    """Every ``key`` against every non-null value of ``column``: 1 where a row with both is ``present``, else 0."""
    levels = df.filter(F.col(column).isNotNull()).select(F.col(column).alias(level_col)).distinct()
    held = df.filter(present).select(key, F.col(column).alias(level_col)).distinct().withColumn(value_col, F.lit(1))
    return (
        df.select(key).distinct().crossJoin(levels).join(held, [key, level_col], "left")
        .select(key, level_col, F.coalesce(value_col, F.lit(0)).alias(value_col))
    )


def level_names(prefix: str, levels: list[str]) -> list[str]:
    """Column name per level, ``{prefix}_{level}``, made unique ignoring case (Spark's rule)."""
    seen: set[str] = set()
    names = []
    for lv in levels:
        name, i = f"{prefix}_{lv}", 2
        while name.lower() in seen:
            name, i = f"{prefix}_{lv}_{i}", i + 1
        seen.add(name.lower())
        names.append(name)
    return names


def multi_hot(df: DataFrame, key: str | list[str], column: str, present: Column, levels: list[str],
              prefix: str) -> DataFrame:
    """Wide 0/1 table: one ``{prefix}_{level}`` column per level, per ``key``.

    One aggregate with a conditional maximum per level (what ``pivot`` does), with
    names kept unique even when two levels differ only in case.
    """
    keys = [key] if isinstance(key, str) else list(key)
    hit = present.cast("int")
    aggs = [
        F.coalesce(F.max(F.when(F.col(column) == F.lit(lv), hit)), F.lit(0)).alias(name)
        for lv, name in zip(levels, level_names(prefix, levels))
    ]
    return df.groupBy(*keys).agg(*aggs)


def presence_pivot(typologies: DataFrame) -> tuple[DataFrame, list[str]]:
    """Multi-hot ``tipologia_<code>`` per project: a row with the code and any non-null mark.

    Returns the wide table and its levels.
    """
    levels = fit_levels(typologies, "tipologia")
    hit = F.col("select").isNotNull() & F.col("tipologia").isNotNull()
    return multi_hot(typologies, "n_proj", "tipologia", hit, levels, "tipologia"), levels


def ordinal_encode(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` and its 0-based position in code-point order; null is -1.

    A value's code is the number of distinct values before it, counted across partitions, so
    no single task has to hold them all.
    """
    values = df.select(F.col(column).alias("value"), F.lit(1).alias("one")).filter(F.col("value").isNotNull()).distinct()
    coded = add_running_totals(values, [], ["value"], {"code": "one"}).select("value", F.col("code").cast("int").alias("code"))
    has_null = df.filter(F.col(column).isNull()).limit(1).select(
        F.lit(None).cast("string").alias("value"), F.lit(-1).alias("code")
    )
    return coded.unionByName(has_null)


def tax_id_check(raw_ids: DataFrame) -> DataFrame:
    """Validate and classify every distinct raw tax ID in column ``raw``."""
    ids = raw_ids.filter(F.col("raw").isNotNull()).distinct().withColumn("canonical", canonical_tax_id("raw"))
    v = tax_id_valid(F.col("canonical"))
    return ids.select(
        "raw", "canonical", v.alias("valid"),
        *[tax_id_class_flag(F.col("canonical"), k, v).alias(k) for k in ("singular", "estrangeiro", "coletivo", "outro")],
    )


def single_application(applications: DataFrame) -> DataFrame:
    """Per project, its application row when it has exactly one distinct row; else nulls.

    Returns ``n_proj``, ``promotor_nif`` (canonical), ``idade_empresa``,
    ``parametros_ano_cand`` and ``consultora_nif`` (canonical).
    """
    d = applications.distinct()
    one = d.groupBy("n_proj").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first(F.struct(*d.columns)).alias("_a"),
    )
    ok = F.col("_rows") == 1
    return one.select(
        "n_proj",
        F.when(ok, canonical_tax_id(F.col("_a.promotor_nif"))).alias("promotor_nif"),
        F.when(ok, F.col("_a.parametros_ano_cand") - F.year(
            F.when(F.col("_a.promotor_dt_inicio_act").isNotNull(),
                   F.least(F.coalesce(F.col("_a.promotor_dt_const"), F.col("_a.promotor_dt_inicio_act")),
                           F.col("_a.promotor_dt_inicio_act")))
        )).alias("idade_empresa"),
        F.when(ok, F.col("_a.parametros_ano_cand")).alias("parametros_ano_cand"),
        F.when(ok, canonical_tax_id(F.col("_a.consultora_nif"))).alias("consultora_nif"),
    )


def project_attributes(labelled: DataFrame, applications: DataFrame, approved: DataFrame) -> DataFrame:
    """Give each labelled project its applicant tax ID, firm age and approval flag."""
    app = single_application(applications).select("n_proj", "promotor_nif", "idade_empresa")
    ok = approved.select("n_proj").distinct().withColumn("aprovado", F.lit(1))
    return (
        labelled.join(app, "n_proj", "left")
        .join(ok, "n_proj", "left")
        .withColumn("aprovado", F.coalesce(F.col("aprovado"), F.lit(0)))
    )


def export_flag(export_sales: DataFrame) -> DataFrame:
    """Per project, 1 when its pre-project export sales sum above zero (``vendas_pre``)."""
    return export_sales.groupBy("n_proj").agg(
        (F.coalesce(F.sum("vendas_pre"), F.lit(0)) > 0).cast("int").alias("vendas_merc_ext_sup_0_pre_proj")
    )


def region_lookup(applications: DataFrame, regions: DataFrame) -> DataFrame:
    """Map investment and head-office municipalities to statistical regions.

    ``regions`` holds ``concelho`` and ``regiao``; municipality names are matched after
    trimming and case folding. The region table is bounded by the country's
    municipalities, so it is broadcast.
    """
    r = regions.select(F.lower(strip_ws("concelho")).alias("_k"), F.col("regiao"))
    r = F.broadcast(r.dropDuplicates(["_k"]))
    inv = r.select(F.col("_k").alias("_ki"), F.col("regiao").alias("regiao_investimento"))
    sede = r.select(F.col("_k").alias("_ks"), F.col("regiao").alias("regiao_sede"))
    return (
        applications.withColumn("_ki", F.lower(strip_ws("promotor_concelho_d")))
        .withColumn("_ks", F.lower(strip_ws("resumo_concelho_d")))
        .join(inv, "_ki", "left")
        .join(sede, "_ks", "left")
        .drop("_ki", "_ks")
    )


def application_features(
    applications: DataFrame,
    funding: DataFrame,
    activities: DataFrame,
    shareholders: DataFrame,
    typologies: DataFrame,
    groups: DataFrame,
) -> DataFrame:
    """One feature row per project, from all the application-side sources.

    Tax-ID validity and class of applicant and consultant, size label, firm age and
    young-firm flags, funding mix, principal activity and sector, shareholder count
    (with the sole-owner default) and shared-shareholder flag, and typology multi-hot.
    Of a project's application rows, repeated or not, the smallest counts.
    """
    others = [c for c in applications.columns if c != "n_proj"]
    apps = applications.groupBy("n_proj").agg(F.min(F.struct(*others)).alias("_a")).select("n_proj", "_a.*")
    age = firm_age()
    prom = canonical_tax_id("promotor_nif")
    cons = canonical_tax_id("consultora_nif")
    base = apps.select(
        "n_proj", "agencia",
        F.col("parametros_ano_cand").alias("ano_candidatura"),
        prom.alias("nif_promotor"), cons.alias("nif_consultora"),
        "promotor_nat_jur",
        F.col("promotor_concelho_d").alias("loc_investimento"),
        F.col("resumo_concelho_d").alias("loc_sede"),
        size_label(F.col("resumo_dimensao")).alias("dimensao_emp"),
        cons.isNotNull().cast("int").alias("apresenta_consultora"),
        firm_start().alias("abertura_atividade_prom_cand"),
        F.year(firm_start()).alias("ano_abertura_atividade_prom_cand"),
        age.alias("anos_ate_cand"),
        (age <= 3).cast("int").alias("emp_menos_3_anos_cand"),
        (age <= 4).cast("int").alias("emp_menos_4_anos_cand"),
        (age <= 0).cast("int").alias("emp_recente"),
        F.col("dadosprojecto_dt_inicio").alias("data_inicio_projeto"),
        F.col("dadosprojecto_dt_fim").alias("data_fim_projeto"),
    )
    base = with_tax_id_columns(base, "nif_promotor", "prom")
    base = with_tax_id_columns(base, "nif_consultora", "consul")
    sh = shareholder_features(shareholders)
    socios = F.coalesce(F.col("socios"), F.lit(0).cast("bigint"))
    typ, _levels = presence_pivot(typologies)
    pa = principal_activity(activities, groups).select(
        "n_proj", F.col("grupo").alias("grupo_cae_proj"), F.col("nome_grupo").alias("nome_grupo_cae_proj"),
        F.col("tipo_cae").alias("tipo_CAE"),
    )
    out = (
        base.join(funding_mix(funding), "n_proj", "left")
        .join(pa, "n_proj", "left")
        .join(sh, "n_proj", "left")
        .join(typ, "n_proj", "left")
    )
    out = out.withColumn(
        "socios",
        F.when((socios == 0) & F.col("promotor_nat_jur").isin(*SOLE_OWNER_FORMS), F.lit(1).cast("bigint")).otherwise(socios),
    ).drop("promotor_nat_jur")
    return out


def agreed_parties(applications: DataFrame) -> DataFrame:
    """Per project, the tax IDs of its applicant and consultant; null where its rows name several."""
    named = applications.select("n_proj", canonical_tax_id("promotor_nif").alias("nif_promotor"), canonical_tax_id("consultora_nif").alias("nif_consultora"))
    return named.groupBy("n_proj").agg(*(F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in ("nif_promotor", "nif_consultora")))
