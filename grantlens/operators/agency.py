"""Agency profiles: the code sets that differ between the two funding agencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IAPMEI, AICEP = "iapmei", "aicep"

# Expense class -> expense group, per agency; any other class is OTHER_EXPENSES.
EXPENSE_GROUPS = {
    IAPMEI: (
        ((411, 412), "Construção / Remodelação de Edifícios"),
        ((220, 320, 331, 332, 333, 334, 335), "Estudos, Diagnósticos, Licenças e Serviços de Engenharia"),
        ((110,), "Máquinas e Equipamentos"),
        ((120, 230), "Software e Equipamentos Informáticos"),
    ),
    AICEP: (
        ((330,), "Campanhas"),
        ((130,), "Contratacao de Técnicos"),
        ((352,), "Estudos e Diagnósticos"),
        ((211, 212, 221, 222, 231, 232), "Feiras e Exposicoes"),
        ((381, 382, 383), "Presença na Web"),
        ((311, 312, 313, 321, 322, 323, 324), "Prospeção"),
    ),
}
OTHER_EXPENSES = "Outras Despesas"

# Expense classes of consulting work, per agency.
CONSULTING_CLASSES = {IAPMEI: (220, 331, 332, 334, 999), AICEP: (312, 352)}
# Booking accounts of consulting services.
CONSULTING_ACCOUNTS = ("442", "622", "626", "661")
# Activity codes of consulting firms; filers with one of them form the consultant registry.
CONSULTANT_ACTIVITY_CODES = (69200, 70100, 70210, 70220, 73200, 74900, 82110, 82190, 82990)

# Expense class of unclassified items, left out of the model population.
UNCLASSIFIED_CLASS = 999


def expense_group(classe: Column, agency: Column) -> Column:
    """Expense group of an expense class under the line's agency; null when the agency is."""
    out = F.when(agency.isNull(), F.lit(None).cast("string"))
    for ag, groups in EXPENSE_GROUPS.items():
        for codes, name in groups:
            out = out.when((agency == ag) & classe.isin(*codes), F.lit(name))
    return out.otherwise(F.lit(OTHER_EXPENSES))


def is_consulting_class(classe: Column, agency: Column) -> Column:
    out = F.lit(False)
    for ag, codes in CONSULTING_CLASSES.items():
        out = out | ((agency == ag) & classe.isin(*codes))
    return F.coalesce(out, F.lit(False))


def project_agency(applications: DataFrame) -> DataFrame:
    """``(n_proj, agencia)``: the project's agency, null when its rows disagree."""
    return applications.groupBy("n_proj").agg(
        F.when(F.min("agencia") == F.max("agencia"), F.min("agencia")).alias("agencia")
    )
