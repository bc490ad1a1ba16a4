"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a fixed split that ignores the data's order."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def bounded_sample(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones in every run: those with the smallest hashed ids."""
    return rows.orderBy(F.xxhash64(id_col, F.lit("sample")), *rows.columns).limit(most)
