"""Personal data in texts: well-formed identifiers, and others found by what stands before them.

1. Fixed patterns find e-mail and IP addresses, card and phone numbers. These are the seeds.
   Other tokens that could be identifiers (long numbers, incomplete addresses) are candidates.
2. The words before a seed or candidate are its lexical patterns. Patterns and values form a
   graph, which Spark scores in turns: a pattern is as reliable as the share of its distinct
   values that are known to be of one kind, and a candidate is believed as far as the patterns
   around it are reliable. Believed candidates support further patterns in the next turn.
3. Candidates after a reliable pattern are reported too, as likely members of its kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.staging import stage

#: Kinds that a fixed pattern finds, in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")
_MAILBOX = "._%+-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Numbers of six or more digits with few characters between them, and what looks like an address.
_CANDIDATE = re.compile(r"[0-9](?:[\x20./()-]{0,2}[0-9]){5,}|@")
_ADDRESS = re.compile(r"[\w.%+-]*@[\w-]+")
_PREFIX = re.compile(r"[A-Za-z]{1,4}-?$")
_WORD_BEFORE = re.compile(r"([^\W\d_]+)(?:\W+([^\W\d_]+))?(\W*)$")
#: Characters before an identifier that may hold its context.
CONTEXT = 60
#: Turns of scoring. Each lets patterns be found that share no value with a seed's pattern.
TURNS = 3
#: A pattern counts from so many distinct known values on, if they are this share of all its values.
SUPPORT = 4
RELIABLE = 0.6
_FOUND = "doc_id long, row long, spans array<struct<start:int,kind:int,end:int>>, " \
         "seen array<struct<start:int,end:int,kind:int,value:string,patterns:array<string>>>"


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) for every row, spans by start, then kind.

    A span has start, kind and end (code points, end exclusive). Kinds 0 to 3 are those of KINDS,
    found by their form alone; 4 to 7 are likely members of the same kinds, found by their
    context. Null and empty texts have no spans. A value counts once for a pattern, however
    often it is repeated. Rows with null or repeated ids each keep a result of their own.
    Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                        F.col(text_col).cast("string").alias("text"))
    found = stage(texts.mapInArrow(_scan, _FOUND), "identifiers")
    seen = found.where(F.size("seen") > 0).select("row", F.explode("seen").alias("s")).select("row", "s.*")
    # no pattern counts without seeds, and most texts have nothing to add
    rules = reliable_patterns(seen)
    likely = (seen.where("kind is null").withColumn("pattern", F.explode("patterns")).join(rules.select("pattern", "rule", "score"), "pattern")
              .groupBy("row", "start", "end").agg(F.max_by("rule", F.struct("score", -F.col("rule"))).alias("rule"))
              .groupBy("row").agg(F.collect_list(F.struct("start", (F.col("rule") + len(KINDS)).alias("kind"), "end")).alias("likely")))
    both = F.array_sort(F.concat("spans", F.coalesce("likely", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    return found.select("doc_id", "row", "spans").join(likely, "row", "left").select("doc_id", both.alias("spans"))


def reliable_patterns(seen: DataFrame) -> DataFrame:
    """(pattern, rule, score): patterns whose values are of kind ``rule``, and the share of them known to be.

    seen: value, kind (null: unknown) and patterns of every identifier and candidate.
    """
    edges = stage(seen.select(F.explode("patterns").alias("pattern"), "value", "kind").distinct(), "pattern-values")
    # only patterns with a few seeds, or with values that those lead to, can ever count
    values = edges.groupBy("pattern").agg(F.count("*").alias("values"))
    open_edges = edges.where("kind is null").select("pattern", "value")
    seeds = edges.where("kind is not null").select("pattern", "value", F.col("kind").alias("rule"), F.lit(1.0).alias("belief"))
    believed = seeds
    for turn in range(TURNS):
        known = believed.groupBy("pattern", "rule").agg(F.sum("belief").alias("known"))
        rules = (known.where(F.col("known") >= SUPPORT).join(values, "pattern")
                 .withColumn("score", F.col("known") / F.col("values")).where(F.col("score") >= RELIABLE))
        rules = stage(rules.select("pattern", "rule", "score"), f"patterns-{turn}")
        if turn == TURNS - 1 or rules.isEmpty():
            return rules
        # a value is believed unless all patterns around it are wrong
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(0.01)))))
        beliefs = open_edges.join(rules, "pattern").groupBy("value", "rule").agg((1 - doubt).alias("belief"))
        believed = seeds.unionByName(open_edges.join(beliefs, "value"))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    seen = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("value", pa.string()),
                               ("patterns", pa.list_(pa.string()))]))
    for batch in batches:
        found = [identifiers(text or "") for text in batch["text"].to_pylist()]
        known = [[{"start": a, "kind": k, "end": b} for a, k, b in own] for own, _ in found]
        context = [[{"start": a, "end": b, "kind": k, "value": v, "patterns": p} for a, b, k, v, p in own] for _, own in found]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], pa.array(known, spans), pa.array(context, seen)],
                                         ["doc_id", "row", "spans", "seen"])


def identifiers(text: str) -> tuple[list[tuple], list[tuple]]:
    """Spans (start, kind, end) by form alone, and (start, end, kind, value, patterns) of all that stand after words."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_address(m[0])]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() >= 12 and _is_card(m[0])]
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    spans.sort()
    open_, at = [], 0
    for m in _CANDIDATE.finditer(text):
        start, end = _whole(text, m)
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        # part of a longer token, or of a known identifier
        if start < end and not any(a < end and start < b for a, _, b in spans[at:at + 4]):
            open_.append((start, None, end))
    seen = []
    for start, kind, end in [*spans, *open_]:
        if patterns := _patterns(text[max(start - CONTEXT, 0):start]):
            seen.append((start, end, kind, re.sub(r"[\W_]+", "", text[start:end]).lower(), patterns))
    return spans, seen


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their @ on, so that long texts without blanks take no longer."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_MAILBOX))
        host = _HOST.match(text, at + 1)
        if host and start < at:
            yield start, host.end()
        free = host.end() if host and start < at else at + 1
        at = text.find("@", free)


def _is_address(text: str) -> bool:
    return all(len(part := x.lstrip("0")) < 4 and int(part or 0) < 256 for x in text.split("."))


def _is_card(text: str) -> bool:
    """12 to 19 digits whose check sum is right: every second one from the end on counts double."""
    digits = [int(c) for c in reversed(text) if c not in " -"]
    return 12 <= len(digits) <= 19 and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def _whole(text: str, found: re.Match) -> tuple[int, int]:
    """The candidate around a match with the letters before it; an empty span if it is part of a longer token."""
    start, end = found.span()
    if found[0] == "@":
        while start and (text[start - 1].isalnum() or text[start - 1] in "._%+-") and found.start() - start < CONTEXT:
            start -= 1
        m = _ADDRESS.match(text, start)
        return (start, m.end()) if m and start < found.start() else (end, end)
    if prefix := _PREFIX.search(text, max(start - 5, 0), start):
        start = prefix.start()
    inside = start and (text[start - 1].isalnum() or text[start - 1] in "_@") or end < len(text) and (text[end].isalnum() or text[end] in "_@")
    return (end, end) if inside else (start, end)


def _patterns(before: str) -> list[str]:
    """The last word, and the last two, with the marks after them."""
    m = _WORD_BEFORE.search(before.lower())
    if not m:
        return []
    first, second, marks = m.groups()
    marks = "".join(marks.split())[:4]
    return [f"{second or first}{marks}"] + ([f"{first} {second}{marks}"] if second else [])


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*(F.lit(k) for k in [*KINDS, *(f"likely_{k}" for k in KINDS)]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
