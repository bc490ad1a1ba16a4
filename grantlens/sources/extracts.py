"""CSV extracts in a folder tree, each in the layout of the agency that sent it, as one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import SCHEMAS

#: What each agency calls the columns of its claim-event extracts.
_SHARED_NAMES = {"n_proj": "N_Proj", "n_linha": "N_Linha", "evt_data": "Evt_Data", "evt_tipo": "Evt_Tipo", "registado_em": "Registado_Em"}
CLAIM_EVENT_LAYOUTS = {
    "iapmei": {**_SHARED_NAMES, "n_doc": "N_Doc"},
    "aicep": {**_SHARED_NAMES, "n_doc": "N_Doc_A"},
}
#: What the reader takes for a null inside: a character that no text holds.
_NULL = "\ue000"


def file_headers(spark: SparkSession, root: str) -> DataFrame:
    """(path, header) of every CSV file under ``root``, however deep. Files without any line are passed over."""
    lines = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(root)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")
             .withColumn("line", F.monotonically_increasing_id()).where("block = 0"))
    return lines.groupBy("path").agg(F.min_by("value", "line").alias("header"))


def read_extracts(spark: SparkSession, root: str, layouts: dict[str, dict[str, str]], schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """All extracts under ``root`` as one table, and the files whose header fits no layout.

    layouts: for each agency, the name in its files of every column of ``schema``. A file
    belongs to the agency whose names its header holds, in any order; files of equal header are
    read in one scan. Texts come back as written: an empty one is quoted in the file, a null is
    not there at all. Returns ``agencia`` and the columns of ``schema``, and (path, header).
    """
    agency_of = {frozenset(names.values()): agency for agency, names in layouts.items()}
    alike: dict[str, list[str]] = {}
    skipped = []
    for path, header in sorted(map(tuple, file_headers(spark, root).collect())):
        if frozenset(_names(header)) in agency_of:
            alike.setdefault(header, []).append(path)
        else:
            skipped.append((path, header))
    tables = [spark.createDataFrame([], T.StructType([T.StructField("agencia", T.StringType()), *schema]))]
    for header, paths in alike.items():
        agency = agency_of[frozenset(_names(header))]
        texts = T.StructType([T.StructField(name, T.StringType()) for name in _names(header)])
        # by default an empty text in quotes would be null too
        rows = spark.read.schema(texts).options(header=True, multiLine=True, escape='"', nullValue=_NULL, mode="FAILFAST").csv(paths)
        tables.append(rows.select(F.lit(agency).alias("agencia"), *(
            F.col(layouts[agency][f.name]).cast(f.dataType).alias(f.name) for f in schema)))
    return reduce(DataFrame.unionByName, tables), spark.createDataFrame(skipped, "path string, header string")


def _names(header: str) -> list[str]:
    return [name.strip().strip('"') for name in header.lstrip("﻿").split(",")]


def read_claim_events(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Both agencies' claim events under ``root``, and the files that hold none."""
    return read_extracts(spark, root, CLAIM_EVENT_LAYOUTS, SCHEMAS["claim_events"])
