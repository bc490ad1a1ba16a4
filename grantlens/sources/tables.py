"""Scans of the source tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import SCHEMAS

# Texts that mean "missing" in exported CSV files.
NULL_TOKENS = ("", "nan", "NaN", "NULL", "null", "None", "<NA>", "NA", "N/A", "#N/A")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read source table ``name`` stored under ``root`` with its declared schema.

    Parquet files are read directly; the declared schema means a file whose types drift
    fails loudly instead of silently changing a join key's type.
    """
    schema = SCHEMAS[name]
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv_table(spark, path, schema)
    return spark.read.format(fmt).schema(schema).load(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files as text, null the missing-value tokens, then ``try_cast``.

    Cells that do not fit their declared type become null rather than failing the scan;
    column names are matched case-insensitively so exports with capitalised headers load.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )
    by_lower = {c.lower(): c for c in raw.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        txt = F.col(f"`{src}`")
        txt = F.when(~F.trim(txt).isin(*NULL_TOKENS), txt)
        cols.append((txt if isinstance(f.dataType, T.StringType) else txt.try_cast(f.dataType)).alias(f.name))
    return raw.select(cols)


class SourceTables:
    """Lazy access to the source tables of one data folder: ``SourceTables(spark, root).invoice_lines``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name, self.fmt)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt)
