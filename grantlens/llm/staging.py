"""Intermediate tables in the cluster's shared folder, where they outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantlens.sources.storage import new_run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return the table read back."""
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'llm')}/{name}"
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)
