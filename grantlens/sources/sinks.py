"""Stage sinks: persist a stage's table as Parquet (or CSV for export) and read it back.

Writing a stage both cuts the lineage of long plans and lets a stopped run resume
from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_stage(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] | None = None,
                mode: str = "overwrite") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def persist_stage(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from it."""
    write_stage(df, path, partition_by)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` to the new folder ``path`` and return its rows, counted during the write."""
    rows = Observation()
    df.observe(rows, F.count(F.lit(1)).alias("n")).write.parquet(path)
    return rows.get["n"]


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Export a table as header CSV files (for tools that cannot read Parquet)."""
    df.write.mode(mode).option("header", True).csv(path)


def write_partitioned_replace(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` replacing only the partitions it contains (dynamic partition overwrite).

    Lets one source's profile be refreshed without touching the others.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
