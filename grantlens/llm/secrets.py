"""Secrets in texts, told from copied examples by how many owners hold the same value.

Patterns find candidates in each text. The hash of every candidate value is then counted over
the whole corpus, by distinct repositories and distinct owners: a value that many owners
or very many repositories hold is an example that people copy, while one that few hold is
probably a live credential if it was assigned to a password or the like, or looks random.
Everything runs as built-in column functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.staging import stage


class Kind(NamedTuple):
    """A pattern whose group ``value`` holds the secret, of ``least`` characters or more.

    ``varied`` is how many distinct characters a live-looking value has at least.
    """

    name: str
    pattern: str
    value: int = 0
    least: int = 1
    varied: int = 8


#: Spans that start together are listed in this order. People choose short and plain passwords, so any assigned value may be live.
KINDS = [
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6, 1),
    Kind("access", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
    Kind("key_block", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,30}PRIVATE KEY-----)?"),
    Kind("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Kind("code_host", r"(?:gh[opsur]_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{40}|glpat-[A-Za-z0-9_-]{20})[A-Za-z0-9_-]*"),
]
BASE = ("assign", "access", "hex")
#: From so many owners on, a value counts as a copied example.
COMMON_OWNERS = 3
#: The same for repositories, whoever owns them; more, as one owner may use a live value in several.
COMMON_REPOSITORIES = 10
_SPAN = "struct<start:int,kind:int,end:int,value:bigint,varied:boolean>"


def _spans(text: Column, number: int) -> Column:
    """Spans of one kind: leftmost matches that don't overlap, offsets in code points, end exclusive."""
    kind = KINDS[number]
    pattern = F.lit(kind.pattern)
    parts = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(kind.value)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.length(part["match"])
        value = part["value"]
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind"), end.alias("end"),
                        F.xxhash64(value).alias("value"),
                        (F.size(F.array_distinct(F.split(value, ""))) >= kind.varied).alias("varied"))
        return F.struct(end.alias("at"), F.when(F.length(value) >= kind.least, F.concat(done["found"], F.array(span)))
                        .otherwise(done["found"]).alias("found"))

    # the piece after the last match has no match of its own
    matched = F.filter(parts, lambda part: part["match"].isNotNull())
    return F.when(text.rlike(kind.pattern), F.aggregate(matched, start, add, lambda done: done["found"])).otherwise(
        F.array().cast(f"array<{_SPAN}>"))


def find_secrets(docs: DataFrame, id_col: str, text_col: str, repo_col: str, owner_col: str,
                 common_owners: int = COMMON_OWNERS, common_repositories: int = COMMON_REPOSITORIES) -> DataFrame:
    """(doc_id, spans, live) for every row: all secrets by place, and those that look live.

    A span has start, end (code points, end exclusive), kind (position in KINDS), the value's
    hash and whether its characters vary. Null and empty texts have no spans. Null
    repositories or owners don't count. Rows with
    null or repeated ids each keep a result of their own, and count as one repository if they
    name the same. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = stage(docs.select(
        F.col(id_col).alias("doc_id"), F.col(repo_col).cast("string").alias("repo"), F.col(owner_col).cast("string").alias("owner"),
        F.monotonically_increasing_id().alias("row"),
        F.array_sort(F.concat(*(_spans(text, k) for k in range(len(KINDS))))).alias("spans")), "secret-spans")
    values = found.where(F.size("spans") > 0).select("row", "repo", "owner", F.explode("spans").alias("span")).select(
        "row", "repo", "owner", F.col("span.value").alias("value"))
    # written, so that Spark can split the join below where one value is in very many texts
    copied = stage(_ownership(values).where(
        (F.col("owners") >= common_owners) | (F.col("repositories") >= common_repositories)).select("value"), "copied-values")
    known = (values.select("row", "value").join(copied, "value")
             .groupBy("row").agg(F.collect_set("value").alias("copied")))
    live = F.filter("spans", lambda s: s["varied"] & ~F.coalesce(F.array_contains("copied", s["value"]), F.lit(False)))
    return found.join(known, "row", "left").select("doc_id", "spans", live.alias("live"))


def _ownership(values: DataFrame) -> DataFrame:
    """(value, repositories, owners): in how many hands each value is. Spark combines before each shuffle."""
    return values.groupBy("value").agg(F.countDistinct("repo").alias("repositories"), F.countDistinct("owner").alias("owners"))


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*(F.lit(k.name) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; spans that overlap share one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        before = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["done"], before, F.lit(mask))).otherwise(done["done"]).alias("done"))

    rest = F.aggregate(spans, start, cut)
    return F.when(F.size(spans) > 0, F.concat(rest["done"], F.substring(text, rest["at"] + 1, F.length(text)))).otherwise(text)


def mask_live(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id", owner_col: str = "source",
              length_col: str = "n_chars") -> DataFrame:
    """``docs`` with live-looking secrets masked and ``length_col``, where there is one, set to the new length.

    Examples that many hold stay. Every row and column is returned; rows without a live secret
    are unchanged, null and empty texts among them. Rows that repeat both id and text are masked alike.
    """
    rows = docs.select(F.struct("*").alias("doc")).withColumn("key", F.xxhash64(f"doc.{id_col}", f"doc.{text_col}"))
    parts = rows.select("key", *(F.col(f"doc.{c}").alias(name) for c, name in ((text_col, "text"), (repo_col, "repo"), (owner_col, "owner"))))
    found = find_secrets(parts, "key", "text", "repo", "owner")
    live = found.where(F.size("live") > 0).select(F.col("doc_id").alias("key"), "live").dropDuplicates(["key"])
    masked = redact(F.col(f"doc.{text_col}"), F.col("live"))
    new = {text_col: masked, length_col: F.length(masked).cast("long")}
    return rows.join(live, "key", "left").select(*(
        F.when(F.col("live").isNotNull(), new[c]).otherwise(F.col("doc")[c]).alias(c) if c in new else F.col("doc")[c].alias(c)
        for c in docs.columns))
