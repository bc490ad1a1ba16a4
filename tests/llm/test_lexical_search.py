"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from grantlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def score_everything(docs, queries, k):
    held = [(i, terms(text)) for i, text in docs]
    with_terms = sum(bool(own) for _, own in held)
    words = sum(own.total() for _, own in held)
    documents = Counter(term for _, own in held for term in own)
    found = []
    for item, text in queries:
        scores = []
        for i, own in held:
            norm = 100 - 90 + 90 * own.total() * with_terms // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * with_terms + 2) / (2 * documents[t] + 1)))
                        * (10 ** 9 * own[t] // (1000 * own[t] + 8 * norm)) for t in terms(text) if own[t])
            if score:
                scores.append((-score, i is None, i))
        found += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)]
    return Counter(found)


def test_ranking_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SLICE_BYTES", 2_000)
    draw = random.Random(8)
    words = [f"w{i}" for i in range(80)] + ["Straße", "É1", "of", "OF"]
    text = lambda most: draw.choice([" ", ", ", "\n"]).join(words[min(int(draw.expovariate(0.06)), 83)] for _ in range(draw.randint(0, most)))
    docs = [(i, text(60)) for i in range(400)] + [(1000 + i, "w1 w2 same text w3") for i in range(40)]
    docs += [(None, "w1 w2"), (None, "w70"), (7, "w1 w2 w2"), (7, "w1 w2 w2"), (500, None), (501, ""), (502, "?!"), (503, "of " * 3000 + "w79")]
    queries = [(i, text(25)) for i in range(30)] + [(50, "w1, same W1!"), (51, "of"), (None, "w79 É1 é1"), (50, "w2"), (52, None), (53, "-"), (54, "unseen")]
    draw.shuffle(docs)
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, item_id string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, 2) for i, t in queries], "item_id long, text string, doc_id int")
    for k in (10, 1):
        assert Counter(map(tuple, lexical_search.search(table, asked, k).collect())) == score_everything(docs, queries, k)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0
