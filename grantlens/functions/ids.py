"""Tax-ID (NIF) expressions: canonical form, check-digit validity and class by first digit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weights of the nine digits in the check sum, first digit first.
CHECK_WEIGHTS = (9, 8, 7, 6, 5, 4, 3, 2, 1)

# First-digit classes of a valid tax ID.
INDIVIDUAL_DIGITS = ("1", "2")
FOREIGN_DIGITS = ("3", "4")
COMPANY_DIGITS = ("5",)

NIF_CLASSES = ("singular", "estrangeiro", "coletivo", "outro")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def canonical_tax_id(c: Column | str) -> Column:
    """Trimmed text without a trailing ``.0``; empty text becomes null.

    Tax IDs arrive as text that sometimes went through a float (``500000000.0``) or
    carries padding; joins between roles only match on this canonical form.
    """
    t = F.regexp_replace(strip_ws(c), r"\.0$", "")
    return F.when(t != "", t)


def tax_id_valid(canonical: Column | str) -> Column:
    """1 for a valid nine-digit tax ID, 0 for an invalid one, null for a missing one.

    r = sum(weight * digit) mod 11 with weights 9..1; valid when r = 0, or r = 1 and the
    last digit is 0. Digits are read with ``ascii`` so nothing is cast before the format
    is checked.
    """
    c = _col(canonical)
    digit_sum = sum(
        (F.ascii(F.substring(c, i + 1, 1)) - F.lit(48)) * F.lit(w)
        for i, w in enumerate(CHECK_WEIGHTS)
    )
    r = F.pmod(digit_sum, F.lit(11))
    last = F.substring(c, 9, 1)
    ok = (r == 0) | ((r == 1) & (last == "0"))
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(~c.rlike(r"^[0-9]{9}$"), F.lit(0))
        .when(ok, F.lit(1))
        .otherwise(F.lit(0))
    )


def tax_id_class_flag(canonical: Column | str, klass: str, valid: Column | None = None) -> Column:
    """Class flag of a tax ID by its first digit, set only for valid IDs.

    ``klass`` is one of ``singular`` (1-2), ``estrangeiro`` (3-4), ``coletivo`` (5) or
    ``outro`` (any other digit). 0 for invalid IDs and null for missing ones.
    """
    c = _col(canonical)
    v = tax_id_valid(c) if valid is None else valid
    first = F.substring(c, 1, 1)
    if klass == "singular":
        hit = first.isin(*INDIVIDUAL_DIGITS)
    elif klass == "estrangeiro":
        hit = first.isin(*FOREIGN_DIGITS)
    elif klass == "coletivo":
        hit = first.isin(*COMPANY_DIGITS)
    elif klass == "outro":
        hit = ~first.isin(*INDIVIDUAL_DIGITS, *FOREIGN_DIGITS, *COMPANY_DIGITS)
    else:
        raise ValueError(f"unknown tax-ID class {klass!r}")
    return F.when(v.isNull(), F.lit(None).cast("int")).when(v == 1, hit.cast("int")).otherwise(F.lit(0))


def tax_id_columns(canonical: Column | str, prefix: str) -> dict[str, Column]:
    """``{prefix}_valido`` plus one ``tipo_{prefix}_{class}`` flag per class."""
    c = _col(canonical)
    v = tax_id_valid(c)
    out = {f"nif_{prefix}_valido": v}
    for k in NIF_CLASSES:
        out[f"tipo_{prefix}_{k}"] = tax_id_class_flag(c, k, v)
    return out


def with_tax_id_columns(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Add the columns of ``tax_id_columns``. The ID is checked once, and every flag reads the result."""
    valid = f"nif_{prefix}_valido"
    df = df.withColumn(valid, tax_id_valid(column))
    return df.withColumns({f"tipo_{prefix}_{k}": tax_id_class_flag(column, k, F.col(valid)) for k in NIF_CLASSES})
