"""How well each numeric line feature separates ineligible lines, and how far it moves over the years.

Both need only the number of lines that hold each value of a feature. A ratio belongs to a party
and a year, so lines are counted by party and year before filings are joined: the lines
themselves are never split into one row for each of the many ratios.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.schemas import RATIOS
from ..sources.sinks import persist_stage
from ..sources.storage import new_run_dir
from .financials import APPLICANT, CONSULTANT, LAGS, ROLES, SUPPLIER, lag_filings, one_filing_per_year, ratio_columns
from .running import add_running_totals

LINE_FEATURES = ("desvio_preco", "n_orcamentos", "n_alertas", "dias_pagamento", "anos_ate_fatura",
                 "num_rubricas_fornec", "num_rubricas_fornec_proj", "num_rubricas_fornec_ppi",
                 "contrib_fornec_proj", "contrib_fornec_ppi", "contrib_linha_ppi")
FEATURES = (*LINE_FEATURES, *(c for role in ROLES for c in ratio_columns(role)))
# Each role's tax ID and the year that its filings are counted back from.
PARTIES = {APPLICANT: ("nif_promotor", "ano_candidatura"), CONSULTANT: ("nif_consultora", "ano_pedido"), SUPPLIER: ("supplier_nif", "ano_pedido")}


def value_counts(lines: DataFrame, typed_filings: DataFrame, group: str) -> DataFrame:
    """Lines by (group, feature, value). Lines that lack a value, or hold NaN, count under null."""
    def split(counted: DataFrame, features: list[str]) -> DataFrame:
        values = (F.col(c).cast("double") for c in features)
        numbers = counted.select(group, "lines", *(F.when(~F.isnan(x), x).alias(c) for x, c in zip(values, features)))
        return numbers.unpivot([group, "lines"], features, "feature", "value").groupBy(group, "feature", "value").agg(F.sum("lines").alias("lines"))

    # typed once for all roles and lags
    filings = persist_stage(one_filing_per_year(typed_filings).drop("cae", "fonte"), new_run_dir(lines.sparkSession, "yearly_filings"))
    parts = [split(lines.withColumn("lines", F.lit(1)), list(LINE_FEATURES))]
    for role, (nif, year) in PARTIES.items():
        parties = lines.groupBy(group, F.col(nif).alias("nif"), F.col(year).alias("anchor_year")).agg(F.count("*").alias("lines"))
        parts.append(split(lag_filings(parties, filings, RATIOS, LAGS, name=role + "_{col}_t{k}"), ratio_columns(role)))
    return persist_stage(reduce(DataFrame.unionByName, parts), new_run_dir(lines.sparkSession, "feature_values"))


def feature_power(labelled: DataFrame, typed_filings: DataFrame) -> DataFrame:
    """Per feature, the chance that an ineligible line has a greater value than an eligible one (``auc``).

    labelled: lines with ``LINE_FEATURES``, the columns of ``PARTIES`` and ``inelegivel``. Equal
    values count one half, and lines without a value are left out. Every feature has a row,
    also if there are no lines.
    """
    counts = value_counts(labelled, typed_filings, "inelegivel")
    lines, bad = F.col("lines"), F.col("inelegivel") == 1
    values = counts.where("value is not null").groupBy("feature", "value").agg(
        F.sum(F.when(bad, lines).otherwise(0)).alias("bad"), F.sum(F.when(bad, 0).otherwise(lines)).alias("good"))
    ranked = add_running_totals(values, ["feature"], ["value"], {"below": "good"})
    pairs = ranked.groupBy("feature").agg(F.sum(F.col("bad") * (F.col("below") + F.col("good") / 2)).alias("won"),
                                          (F.sum("bad").cast("double") * F.sum("good")).alias("pairs"))
    filled = counts.groupBy("feature").agg(F.sum("lines").alias("n"), F.sum(F.when(F.col("value").isNotNull(), lines)).alias("filled"))
    names = labelled.sparkSession.createDataFrame([(c,) for c in FEATURES], "feature string")
    found = names.join(filled, "feature", "left").join(pairs, "feature", "left").withColumn("n_filled", F.coalesce("filled", F.lit(0)).cast("long"))
    return found.select("feature", "n_filled", (100.0 * (F.col("n") - F.col("n_filled")) / F.col("n")).alias("pct_missing"),
                        F.try_divide("won", "pairs").alias("auc"))


def feature_drift(lines: DataFrame, typed_filings: DataFrame) -> DataFrame:
    """Per feature and application year, how far the values lie from those of all earlier years.

    ``distance`` is the greatest gap between the two cumulative distributions. lines: as for
    ``feature_power``, without the label; those without ``ano_candidatura`` are ignored.
    """
    counts = value_counts(lines.where("ano_candidatura is not null").withColumn("ano", F.col("ano_candidatura")), typed_filings, "ano")
    years = sorted(r["ano"] for r in counts.select("ano").distinct().collect())  # application years, so a few
    filled = F.when(F.col("value").isNotNull(), F.col("lines")).otherwise(0)
    of_year = counts.groupBy("feature", "ano").agg(F.sum("lines").alias("n_lines"), F.sum(filled).alias("filled"))
    earlier = Window.partitionBy("feature").orderBy("ano").rowsBetween(Window.unboundedPreceding, -1)
    missing = lambda n, known: F.try_divide(100.0 * (n - known), n)
    shares = of_year.select("feature", "ano", "n_lines", missing(F.col("n_lines"), F.col("filled")).alias("pct_missing"),
                            missing(F.sum("n_lines").over(earlier), F.sum("filled").over(earlier)).alias("pct_missing_before"))
    if not years:
        return shares.withColumn("distance", F.lit(None).cast("double"))

    # one row for each value, with a column of line counts for each year
    own = [f"y{i}" for i in range(len(years))]
    values = counts.where("value is not null").groupBy("feature", "value").agg(
        *(F.sum(F.when(F.col("ano") == year, F.col("lines")).otherwise(0)).alias(c) for year, c in zip(years, own)))
    below = add_running_totals(values, ["feature"], ["value"], {f"below_{c}": c for c in own})
    placed = below.join(values.groupBy("feature").agg(*(F.sum(c).alias(f"all_{c}") for c in own)), "feature")

    def at_most(columns: list[str]) -> Column:
        """Share of these years' values that are no greater than the row's."""
        return F.try_divide(sum(F.col(c) + F.col(f"below_{c}") for c in columns), sum(F.col(f"all_{c}") for c in columns))

    gaps = placed.groupBy("feature").agg(*(
        (F.max(F.abs(at_most([c]) - at_most(own[:i]))) if i else F.lit(None).cast("double")).alias(c) for i, c in enumerate(own)))
    distance = gaps.select("feature", F.explode(F.arrays_zip(
        F.array(*map(F.lit, years)).alias("ano"), F.array(*own).alias("distance"))).alias("of")).select("feature", "of.ano", "of.distance")
    return shares.join(distance, ["feature", "ano"], "left")
