"""Every corpus job bound to a folder of tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm import (
    chat,
    decontamination,
    language_id,
    lexical_search,
    licenses,
    near_dedup,
    packing,
    periodic_runs,
    personal_data,
    quality,
    secrets,
    token_files,
    top_k,
)
from grantlens.llm.samples import bounded_sample, remainder
from grantlens.llm.staging import stage

#: Most labelled rows that a classifier is fitted on.
QUALITY_EXAMPLES = 8_000
LANGUAGE_EXAMPLES = 8_000
#: Scores from here on count as good.
QUALITY_THRESHOLD = 0.3
#: Texts of this similarity or more count as copies of each other in training data.
COPY_SIMILARITY = 0.8


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Component of near-duplicate texts of every document."""
    return near_dedup.near_duplicates(read(spark, root, "documents"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fit on at most QUALITY_EXAMPLES labelled documents outside the held-out fifth."""
    usable = labels.where(F.col("quality").isNotNull() & (remainder("doc_id", 5) != 0)).select("doc_id", "quality")
    chosen = bounded_sample(usable, "doc_id", QUALITY_EXAMPLES)
    examples = docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id")
    return quality.fit(examples, "text", "quality", ["n_chars"])


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from a model that has not seen the held-out fifth."""
    docs = read(spark, root, "documents")
    scores = quality.score(docs, quality_model(docs, read(spark, root, "labels")))
    return scores.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, from a model that has not seen the held-out third."""
    docs = read(spark, root, "documents")
    usable = docs.where(F.col("lang").isNotNull() & (remainder("doc_id", 3) != 1)).select("doc_id", "lang")
    chosen = bounded_sample(usable, "doc_id", LANGUAGE_EXAMPLES).select("doc_id")
    model = language_id.fit(docs.join(F.broadcast(chosen), "doc_id", "left_semi"), "text", "lang")
    found = language_id.predict(docs, model)
    return found.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and places by kind, and those that look live."""
    found = secrets.find_secrets(read(spark, root, "documents"), "doc_id", "text", "doc_id", "source")
    base = F.filter("spans", lambda s: s["kind"] < len(secrets.BASE))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(secrets.BASE)]
    return found.select("doc_id", *counts, F.sha2(secrets.describe(base), 256).alias("base_sha256"),
                        secrets.describe(F.col("spans")).alias("spans"), F.size("live").cast("long").alias("n_live"),
                        secrets.describe(F.col("live")).alias("live_spans"))


#: Length of a training sequence, in bytes (the ids of a byte-level model).
SEQUENCE_BYTES = 8_192


def packed(docs: DataFrame) -> DataFrame:
    """Place documents in training sequences, near copies and equal sources apart.

    Returns what ``packing.pack`` does, with lengths in bytes. Null and empty texts take no room, very long
    ones are cut. Rows with null or repeated ids are placed like others, copies of one text never together.
    """
    # rows without an id or with a repeated one have a cluster too; halved, as the smallest number has no negative
    keyed = docs.withColumn("key", F.shiftright(F.xxhash64("doc_id", "text"), 1))
    clusters = (near_dedup.near_duplicates(keyed, "key", similarity=COPY_SIMILARITY).where("n_shingles > 0")
                .groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("component")))
    # texts without words have no component, but equal ones are copies as well; only lengths and hashes are shuffled
    measured = keyed.select("doc_id", "source", "key", F.octet_length("text").alias("length"),
                            F.when(F.length("text") > 0, F.xxhash64("text")).alias("same"))
    placed = measured.join(clusters, "key", "left").withColumn("cluster", F.coalesce("component", "same"))
    return packing.pack(placed, "doc_id", "length", "source", "cluster", SEQUENCE_BYTES)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's pieces in training sequences."""
    return packed(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontamination.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return top_k.search(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def chat_examples_digest(conversations: DataFrame) -> DataFrame:
    """Write conversations as training examples, read them back and sum up what they hold."""
    return chat.digest(stage(chat.format_conversations(conversations), "chat-examples"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to files and read back each one's place, count and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.read_counts(stage(token_files.encode(read(spark, root, "documents"), tokenizer), "token-files"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document, with their coverage and span."""
    return licenses.find_licenses(read(spark, root, "documents"))


def periodic_run_digest(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest one, and digests of all and of the text without repeats."""
    runs = periodic_runs.find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return runs.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_search.search(read(spark, root, "documents"), read(spark, root, "benchmark"), 10)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and places by kind."""
    found = personal_data.find_personal_data(read(spark, root, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(personal_data.KINDS)]
    base = F.filter("spans", lambda s: s["kind"] < len(personal_data.KINDS))
    return found.select("doc_id", *counts, F.sha2(personal_data.describe(base), 256).alias("base_sha256"),
                        personal_data.describe(F.col("spans")).alias("spans"))
