"""Corpus pipeline: from raw documents to packed training sequences.

Each stage reads the table that the one before has written. ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlens.llm import decontamination, jobs, near_dedup, quality, secrets
from grantlens.llm.staging import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null, empty and very long texts are scored like others; equal texts share their fate.
    """
    model = jobs.quality_model(docs, jobs.read(spark, sf_dir, "labels"))
    return quality.keep_good(docs, model, jobs.QUALITY_THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Null and empty texts are nobody's copies and stay, as do rows without an id; rows that repeat an id share its fate.
    """
    extra = near_dedup.near_duplicates(docs, similarity=jobs.COPY_SIMILARITY).where("not kept").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Null and empty texts hold none and stay, as do all repeated rows of the others."""
    return decontamination.without_leaks(docs, jobs.read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live-looking secrets; examples that many sources share stay. No row goes, whatever its text or id."""
    return secrets.mask_live(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences: a row for each piece, for null and empty texts one of length 0."""
    return jobs.packed(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret masking", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's table."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
