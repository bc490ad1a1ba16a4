"""Personal data by form, against the plain patterns, and by context. All identifiers here are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from grantlens.llm import jobs, personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    found = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), k, m.end()))
    return sorted(found)


def test_forms_equal_the_plain_patterns():
    draw = random.Random(6)
    pieces = ["a.b@c.d", "@", "x@y", "1.2.3.4", "300.1.1.1", "001.2.3.255.9", "4111 1111 1111 1111", "+351 912-345-678", "+1 (017) 555-7713",
              " ", "-", ".", "7", "é", "a@b.c@d.e", "+", "\n", "word", "4111-1111"]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 9)))
        assert personal_data.identifiers(text)[0] == plain(text), text
    assert personal_data.identifiers("a" * 300_000 + "@" + "1" * 300_000)[0] == []


def test_contexts_of_known_identifiers_find_unknown_ones(spark):
    rows = [(i, f"Please call me: +351 9{i:02} 345 67 or write. The order 55{i:02}443 is late.") for i in range(12)]
    rows += [(20 + i, f"You may call me: 21{i:02}34567, the order 99{i:02}7766 waits.") for i in range(3)]
    rows += [(30, None), (31, ""), (None, "call me: 21 999 88 77"), (32, "the order 1234567"), (32, "the order 1234567"), (33, "call me: abc1234567x")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, spans string, kind int")
    found = personal_data.find_personal_data(docs).select("doc_id", personal_data.describe(F.col("spans")).alias("s")).collect()
    assert len(found) == len(rows)
    assert {(r["doc_id"], r["s"]) for r in found} == {
        *((i, "phone:16:31") for i in range(12)), *((i, "likely_phone:17:26") for i in (20, 21, 22)), (30, ""), (31, ""),
        (None, "likely_phone:9:21"), (32, ""), (33, "")}
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_a_repeated_value_supports_its_context_once(spark):
    rows = [(i, "mail to ann@example.com now") for i in range(20)] + [(50, "mail to bob@localhost now")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("doc_id = 50 and size(spans) > 0").isEmpty()


def test_counts_are_of_known_forms(spark, tmp_path):
    rows = [(1, "é a@b.com 1.2.3.4 +35191234567"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in jobs.personal_data_spans(spark, str(tmp_path)).collect()}
    assert tuple(found[1][f"n_{k}"] for k in personal_data.KINDS) == (1, 1, 0, 1) and found[2]["spans"] == ""
    assert found[1]["spans"] == "email:2:9,ip:10:17,phone:18:30"
