"""Parsing of financial-ratio texts from company filings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def parse_ratio(text: Column | str) -> Column:
    """Ratio text to a finite double, else null.

    The text is trimmed and a comma is read as the decimal point. Sentinels such as
    ``inf``, ``nan``, ``erro``, ``*****`` and empty text are not numbers, so they give
    null; so does an overflow to infinity.
    """
    c = F.col(text) if isinstance(text, str) else text
    s = F.translate(F.regexp_replace(c, r"^\s+|\s+$", ""), ",", ".")
    # a matching text is never NaN; nullif works its value out only once
    d = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.nullif(F.nullif(d, F.lit(float("inf"))), F.lit(float("-inf")))


def finite_or_null(c: Column | str) -> Column:
    """Null out NaN and infinities of a double column."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
