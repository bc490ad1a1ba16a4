"""Periodic runs against a version that tries every period at every word."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from grantlens.llm import jobs, periodic_runs


def every_period(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)  # the smallest comes first
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_those_of_every_period():
    draw = random.Random(4)
    for _ in range(60):
        texts = []
        for _ in range(draw.randint(0, 6)):
            size, letters = draw.randint(0, 500), draw.choice(["ab", "abc", [str(i) for i in range(60)]])
            words = [draw.choice(letters) for _ in range(size)]
            for _ in range(draw.randint(0, 3) if size else 0):  # a stretch that repeats its beginning
                start = draw.randrange(size)
                end, period = draw.randint(start, size), 1 + (size - start) // draw.randint(3, 9)
                words[start:end] = [words[start + i % period] for i in range(end - start)]
            texts.append([word.encode() for word in words])
        found = zip(*(column.tolist() for column in periodic_runs.periodic_runs(texts)), strict=True)
        assert sorted(found) == [(i, *run) for i, words in enumerate(texts) for run in every_period(words)]


def test_odd_texts_and_what_stays_of_them(spark):
    long = " ".join(str(i % 5000) for i in range(22_000))
    rows = [(1, "say\tit  again it again it again it again\nnow", "x", 0), (2, None, "y", 1), (3, "", "z", 2), (3, " \n ", "z", 2),
            (None, "a A a A a A a A", "w", 3), (None, "no no no no no", None, None), (4, "é é é é é é", "", 4), (5, long, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    found = {(r["doc_id"], tuple(tuple(x) for x in r["runs"]), r["collapsed"]) for r in periodic_runs.find_runs(docs).collect()}
    assert found == {
        (1, ((1, 8, 2),), "say it again now"), (2, (), ""), (3, (), ""), (None, ((0, 8, 2),), "a A"),
        (None, (), "no no no no no"), (4, ((0, 6, 1),), "é"), (5, ((0, 22_000, 5_000),), " ".join(long.split()[:5_000]))}
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_digest_names_the_longest_run(spark):
    text = "a b a b a b a b c d e d e d e d e d f"
    docs = spark.createDataFrame([(1, text), (2, "a b"), (3, None), (4, "x " * 7 + "y " * 7)], "doc_id long, text string")
    found = jobs.periodic_run_digest(docs).withColumns({
        "runs_match": F.col("runs_sha256") == F.sha2(F.lit("0,8,2\n9,9,2\n"), 256), "text_matches": F.col("collapsed_sha256") == F.sha2(F.lit("a b c d e f"), 256)})
    shown = {tuple(r) for r in found.drop("runs_sha256", "collapsed_sha256").collect()}
    assert shown == {(1, 2, 9, 9, 2, 4500, True, True), (2, 0, None, None, None, None, False, False),
                     (3, 0, None, None, None, None, False, False), (4, 2, 0, 7, 1, 7000, False, False)}
