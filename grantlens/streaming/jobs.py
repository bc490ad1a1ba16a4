"""Streaming versions of the claim-date, supplier-spend and current-lines jobs.

Sources are folders of Parquet files that land over time (read with the declared
schema). Progress and state live in the checkpoint folder, so a restarted query resumes
after the last committed micro-batch. Each micro-batch's updated rows are written to a
changelog partitioned by batch id with dynamic partition overwrite, so a replayed batch
replaces its own output instead of adding to it; the current table is the latest row
per key in the changelog. Late rows are never dropped, so no watermark bounds the state:
it is kept in RocksDB, outside the executors' heaps, in as many partitions as tasks run at a
time. Both are fixed in the checkpoint by a query's first run.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import parse_mixed_date
from ..functions.ids import canonical_tax_id
from ..functions.versions import version_major, version_minor
from ..operators import versions as ver
from ..sources.schemas import SCHEMAS
from ..sources.storage import exists


def _source(spark: SparkSession, table: str, source_dir: str, files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )
    return write


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Settings for a query that keeps state; it takes them over when it starts.

    Every micro-batch loads and saves each state partition, however few rows it has, so
    their number follows the cluster's size and not the session's shuffle partitions.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _run(query_builder, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def latest_per_key(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The current table: per key, the row of the latest micro-batch that updated it."""
    best = changelog.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return changelog.join(best, [*keys, "batch_id"]).drop("batch_id")


def claim_dates_stream(spark: SparkSession, source_dir: str, checkpoint: str, changelog: str,
                       available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Maintain each claim's highest-numbered event while events stream in.

    A streaming aggregate keeps, per claim, the event with the greatest number, so a
    late event with a smaller number never replaces it and a repeated event changes
    nothing. Updated claims are emitted per micro-batch.
    """
    events = _source(spark, "claim_events", source_dir, files_per_trigger)
    agg = events.groupBy("n_proj", "n_doc").agg(
        F.max_by(F.struct("n_linha", "evt_data"), F.col("n_linha")).alias("e")
    ).select("n_proj", "n_doc", F.col("e.n_linha").alias("n_linha"), F.col("e.evt_data").alias("evt_data"))
    q = agg.writeStream.outputMode("update").foreachBatch(_changelog_writer(changelog))
    with state_settings(spark):
        return _run(q, checkpoint, available_now)


def claim_dates(spark: SparkSession, changelog: str) -> DataFrame:
    """Current claim dates from the stream's changelog."""
    cur = latest_per_key(spark.read.parquet(changelog), ["n_proj", "n_doc"])
    return cur.select("n_proj", "n_doc", "n_linha", parse_mixed_date(F.col("evt_data")).alias("claim_date"))


def supplier_spend_stream(spark: SparkSession, source_dir: str, checkpoint: str, changelog: str,
                          available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Running claimed spend and line count per supplier and extraction month.

    A line identity (project, stage, version, line) counts once: repeated rows are
    dropped by a streaming de-duplication before the running aggregate.
    """
    lines = _source(spark, "invoice_lines", source_dir, files_per_trigger)
    unique = lines.dropDuplicates(["n_proj", "fase", "n_doc", "n_linha"])
    agg = (
        unique.withColumn("supplier_nif", canonical_tax_id("doc_nif"))
        .filter(F.col("supplier_nif").isNotNull())
        .groupBy("supplier_nif", F.trunc(F.col("extraido_em").cast("date"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.coalesce(F.col("desp_eleg"), F.lit(0).cast("decimal(18,2)"))).alias("claimed"),
        )
    )
    q = agg.writeStream.outputMode("update").foreachBatch(_changelog_writer(changelog))
    with state_settings(spark):
        return _run(q, checkpoint, available_now)


def supplier_spend(spark: SparkSession, changelog: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(changelog), ["supplier_nif", "month"])


# ---------------------------------------------------------------- current-lines upsert

def _stored_schema() -> T.StructType:
    return T.StructType([*SCHEMAS["invoice_lines"].fields, T.StructField("batch_id", T.LongType())])


def merge_current(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of each project's current version, given its stored rows and new rows.

    The stored rows are those of each project's best version so far, so the best version
    over ``stored + batch`` equals the best over every row delivered; merging the same
    rows twice changes nothing. A closing review replaces the interim one even when its
    version cannot be read, so such rows stay until a readable closing version arrives.
    """
    # The choice is made per project from three columns; superseded rows are dropped before copies are compared.
    rows = stored.unionByName(batch)
    top = ver.top_versions(rows.select("n_proj", "fase", "n_doc"))
    readable = F.struct(version_major("n_doc").alias("version"), version_minor("n_doc").alias("minor")) == ver.top_version()
    unreadable = (F.col("_closed") == 1) & F.col("_top_c").isNull()
    kept = rows.join(top, "n_proj").filter((F.col("fase") == ver.current_stage()) & (unreadable | readable))
    return kept.select(*batch.columns).dropDuplicates()


def upsert_batch(spark: SparkSession, table: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of invoice lines into the stored table, replacing whole projects.

    The batch's projects are written, whole, to a partition of their own; a project's
    rows are those of its latest batch. Only earlier batches are read and only this
    batch's partition is replaced, so a batch can be redelivered, or repeated after a crash
    at any point, and the write grows with the batch and not with the table.
    """
    columns = SCHEMAS["invoice_lines"].fieldNames()
    new = batch.select(*columns)
    if exists(spark, table):
        earlier = spark.read.schema(_stored_schema()).parquet(table).filter(F.col("batch_id") < batch_id)
        latest = earlier.groupBy("n_proj").agg(F.max("batch_id").alias("batch_id"))
        touched = latest.join(new.select("n_proj").distinct(), "n_proj", "left_semi")
        stored = earlier.join(touched, ["n_proj", "batch_id"]).select(*columns)
    else:
        stored = new.limit(0)
    _changelog_writer(table)(merge_current(stored, new), batch_id)


def current_lines_upsert_stream(spark: SparkSession, source_dir: str, checkpoint: str, table: str,
                                available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Keep the current-lines table up to date as invoice-line batches land."""
    lines = _source(spark, "invoice_lines", source_dir, files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, table, batch, batch_id)

    q = lines.writeStream.foreachBatch(merge)
    return _run(q, checkpoint, available_now)


def current_lines(spark: SparkSession, table: str) -> DataFrame:
    """The stored table read as current valid lines."""
    stored = latest_per_key(spark.read.schema(_stored_schema()).parquet(table), ["n_proj"])
    return ver.current_invoice_lines(stored).select(*ver.CURRENT_LINE_COLUMNS)
