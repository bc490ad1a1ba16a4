"""Operators on documents, against plain Python versions over rows that the tests make up."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from grantlens.llm import decontamination, jobs, language_id, licenses, near_dedup, packing, quality, secrets
from grantlens.llm.words import NOT_ALPHANUMERIC, hash_words, shingles, slices

SCHEMA = "doc_id long, text string, source string, id string, row string, label string"


def documents(spark, texts):
    """Rows with further columns whose names the operators use inside."""
    rows = [(i, t, f"s{i % 3}" if i is not None else None, "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words)]


def test_word_hashes_follow_words():
    texts = pa.array(["Aa  b\tcé", None, "", "b", " aa", "x" * 700_000 + " b"])
    words = hash_words(texts)
    assert np.diff(words.offsets).tolist() == [3, 0, 0, 1, 1, 2]
    a, b = words.hashes[0], words.hashes[1]
    assert words.hashes[[3, 4, 6]].tolist() == [b, a, b] and len(set(words.hashes.tolist())) == 4
    assert np.diff(shingles(words, 3)[1]).tolist() == [1, 0, 0, 1, 1, 1]
    batch = pa.record_batch({"text": texts})
    assert sum(part.num_rows for part in slices(batch, "text", 4)) == len(texts)


def components(texts, percent=85):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    draw, base = random.Random(3), prose(1, 120)
    texts = [(50, " ".join(base)), (7, " ".join(base)), (1, None), (2, ""), (3, " \n"), (4, "two words"), (5, "Two  WORDS")]
    for i in range(100, 130):  # copies of one text that are close to it but not all to each other
        copy = list(base)
        for _ in range(draw.randint(1, 3)):
            copy[draw.randrange(120)] = f"w{i}"
        texts.append((i, " ".join(copy)))
    texts += [(i, " ".join(prose(i, 40))) for i in range(200, 210)]
    found = near_dedup.near_duplicates(documents(spark, texts))
    assert {tuple(r) for r in found.collect()} == components(texts)


@pytest.mark.parametrize("similarity", [0.85, 0.8])
def test_groups_that_one_hub_does_not_hold_together(spark, monkeypatch, similarity):
    monkeypatch.setattr(near_dedup, "FEW", 1)  # so that small groups take every pass that large ones do
    monkeypatch.setattr(near_dedup, "PIVOTS", 2)
    draw, base = random.Random(9), prose(2, 130)
    texts, chain = [], list(base)
    for i in range(14):  # each close to the one before, the last far from the first
        chain[3 + 9 * i] = f"c{i}"
        texts.append((i + 20, " ".join(chain)))
    for i in range(100, 140):  # copies with few to many changes of their own, and a few shared ones
        copy = list(base)
        for k in range(draw.randint(1, 9)):
            copy[draw.randrange(130)] = f"w{i % 7 if k == 0 else i}"
        texts.append((i, " ".join(copy)))
    found = near_dedup.near_duplicates(documents(spark, texts), similarity=similarity)
    assert {tuple(r) for r in found.collect()} == components(texts, round(100 * similarity))


def test_near_duplicates_of_nothing_and_without_ids(spark):
    assert near_dedup.near_duplicates(documents(spark, [])).count() == 0
    rows = near_dedup.near_duplicates(documents(spark, [(None, "a b"), (1, "a b"), (1, "a b")])).collect()
    assert sorted(map(str, map(tuple, rows))) == ["(1, 1, 1, True)", "(1, 1, 1, True)", "(None, 1, None, True)"]


def test_pruning_keeps_similar_pairs():
    hits = np.random.default_rng(0).binomial(100, 0.85, 100_000)
    assert (hits < near_dedup.least_matches(100, 0.85, 1e-6)).mean() < 1e-4
    assert near_dedup.least_matches(100, 0.85, 1e-6) > 55


def test_secrets_and_their_owners(spark):
    key, example = "AKIA" + "ABCDEFGH12345678", "AKIA" + "EXAMPLEEXAMPLE12"  # made up for the test
    rows = [(1, f"é𝒳 password = 'hunter2x!' {key}"), (2, f"see {example}"), (3, f"see {example}"), (4, f"{example} {example}"),
            (5, None), (6, ""), (None, "secret: token: abcdefgh"), (7, "0123456789abcdef01234567"), (7, "token=ab")]
    found = secrets.find_secrets(documents(spark, rows), "doc_id", "text", "doc_id", "source")
    shown = found.select("doc_id", secrets.describe(F.col("spans")), secrets.describe(F.col("live"))).collect()
    assert sorted(map(tuple, shown), key=str) == sorted([
        (1, "assign:3:23,access:26:46", "assign:3:23,access:26:46"), (2, "access:4:24", ""), (3, "access:4:24", ""),
        (4, "access:0:20,access:21:41", ""), (5, "", ""), (6, "", ""), (None, "", ""), (7, "hex:0:24", "hex:0:24"), (7, "", ""),
    ], key=str)
    text = documents(spark, rows).where("doc_id = 1").join(found.where("doc_id = 1").select("spans"))
    assert text.select(secrets.redact(F.col("text"), F.col("spans"))).first()[0] == "é𝒳 [secret]!' [secret]"


def test_values_in_many_repositories_of_one_owner_are_examples(spark):
    copied, reused = "AKIA" + "ABCDEFGH12345678", "AKIA" + "HGFEDCBA87654321"  # made up for the test
    rows = [(i, copied, f"r{i}", "one" if i % 2 else None) for i in range(10)] + [(i, reused, f"r{i % 9}", "one") for i in range(20, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repo string, owner string")
    found = secrets.find_secrets(docs, "doc_id", "text", "repo", "owner").where(F.size("live") > 0)
    assert {r["doc_id"] for r in found.collect()} == set(range(20, 40))


def test_short_and_plain_passwords_can_be_live(spark):
    # made up for the test
    rows = [(1, "password=abc123"), (2, "password: aabbaabbaabb"), (3, "0" * 30), *((i, "password=changeme") for i in (4, 5, 6))]
    found = secrets.find_secrets(documents(spark, rows), "doc_id", "text", "doc_id", "source").where(F.size("live") > 0)
    assert {r["doc_id"] for r in found.collect()} == {1, 2}


def test_quality_on_held_out_texts(spark):
    good = [(i, " ".join(prose(i, 60)) + ".") for i in range(120)]
    junk = [(1000 + i, "!! $$ ".join(prose(i, 60)).upper()) for i in range(60)]
    labelled = documents(spark, good[:80] + junk[:40]).withColumn("quality", (F.col("doc_id") < 1000).cast("int"))
    model = quality.fit(labelled, "text", "quality", steps=200)
    tests = documents(spark, good[80:] + junk[40:] + [(5000, None), (None, "")])
    scores = {r["doc_id"]: r["score"] for r in quality.score(tests, model).collect()}
    assert len(scores) == 62 and all(0 <= s <= 1 for s in scores.values())
    assert all((s > 0.5) == (i < 1000) for i, s in scores.items() if i is not None and i < 5000)
    assert {r["doc_id"] for r in quality.keep_good(tests, model, 0.5).collect()} >= {i for i, _ in good[80:]}


def test_factorised_pairs_equal_the_sum_over_pairs():
    draw = np.random.default_rng(1)
    model = quality.QualityModel(0.5, draw.normal(size=6), draw.normal(size=(6, 3)))
    value = draw.normal(size=6)
    pairs = sum(model.vectors[i] @ model.vectors[j] * value[i] * value[j] for i in range(6) for j in range(i))
    assert quality._sums(model, np.arange(6), value, np.array([0]))[0][0] == pytest.approx(0.5 + model.weights @ value + pairs)


def test_classifiers_without_examples(spark):
    docs = documents(spark, [(1, "some text")])
    none = docs.limit(0).withColumn("quality", F.lit(1))
    assert quality.score(docs, quality.fit(none, "text", "quality")).count() == 1
    assert language_id.predict(docs, language_id.fit(none, "text", "source")).first()["lang_pred"] == "und"


def test_languages(spark):
    english, german = "the cat and the dog with this thing", "der Hund und die Katze mit schönen Dingen"
    examples = spark.createDataFrame([(english, "en"), (german, "de"), ("x", None)], "text string, lang string")
    model = language_id.fit(examples, "text", "lang")
    docs = documents(spark, [(1, "this dog and that"), (2, "DIE schöne Katze und"), (3, None), (4, ""), (5, "12 !! 🙂"), (None, "the")])
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.predict(docs, model).collect()}
    assert [found[i][0] for i in (1, 2, 3, 4, 5, None)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= s <= 1 for _, s in found.values())


def test_benchmark_items_in_texts(spark):
    items = [(i, " ".join(prose(i, n)) + ". " + " ".join(prose(i + 90, 3)) + ".") for i, n in ((1, 12), (2, 60), (3, 150))]
    table = spark.createDataFrame([*items, (4, None), (None, "x"), (5, "too short"), (6, "?!")], "item_id long, text string")
    texts = [(10 * i, " ".join(prose(i + 500, 333)) + " " + t.upper().replace(". ", " ") + " " + " ".join(prose(i, 5))) for i, t in items]
    texts += [(77, " ".join(prose(901, 2_000))), (78, None), (79, ""), (80, "Is it too short?"), (81, items[0][1][:20]), (82, "short, too")]
    found = decontamination.find_leaks(documents(spark, texts), table)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(10, 1), (20, 2), (30, 3), (80, 5)}
    clean = decontamination.without_leaks(documents(spark, texts), table)
    assert {r["doc_id"] for r in clean.collect()} == {77, 78, 79, 81, 82}
    assert decontamination.find_leaks(documents(spark, texts), table.limit(0)).count() == 0


def test_retrieval_equals_scoring_everything():
    items = [" ".join(random.Random(i).choices(prose(0, 80), k=20)) for i in range(50)]
    index = decontamination.build_index(list(range(50)), items, 0.6)
    texts = [" ".join(random.Random(i).choices(prose(0, 80), k=64)) for i in range(100, 140)]
    words = hash_words(pa.array(texts), NOT_ALPHANUMERIC)
    found = {(t, i) for part in decontamination.retrieve(index, words) for t, i in zip(part[0].tolist(), part[1].tolist(), strict=True)}
    impacts = np.zeros((50, len(index.terms)))
    entry = np.repeat(np.arange(len(index.block)), np.diff(index.block_start))
    impacts[index.posting, np.searchsorted(index.term_start, entry, "right") - 1] = index.impact
    wanted = set()
    for t in range(len(texts)):
        start = words.offsets[t]
        own = np.isin(index.terms, words.hashes[start:start + 64])
        wanted |= {(t, int(i)) for i in np.flatnonzero(impacts[:, own].sum(1) >= index.thresholds)}
    assert found == wanted and wanted


def test_license_notices(spark):
    apache = "Licensed under the Apache License, Version 2.0"
    texts = [(1, f"é {apache}. more"), (2, "Released under the MIT license"), (3, None), (4, ""), (5, "under the old license"),
             (None, licenses.NOTICES[0][1].replace("free of charge", "at no charge"))]
    found = {tuple(r) for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert {r[:2] for r in found} == {(1, "Apache-2.0"), (2, "MIT"), (None, "MIT")}
    assert next(r for r in found if r[0] == 1)[2:] == (1.0, 2, 2 + len(apache))


def test_licences_that_differ_in_a_few_words_are_told_apart(spark):
    clauses = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
    third = """ 3. Neither the name of the Institute nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission."""
    warranty = """ THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
        INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
    gnu = """This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as
        published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."""
    texts = [
        ("BSD-2-Clause", clauses), ("BSD-2-Clause", clauses + warranty), ("BSD-3-Clause", clauses + third),
        ("BSD-3-Clause", clauses + third + warranty),
        *((name, gnu.format(what, kind, version)) for what in ("program", "library", "file") for name, kind, version in (
            ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
            ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))),
        ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
        ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
        ("CC-BY-3.0", "Licensed under CC BY 3.0"), ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ]
    found = licenses.find_licenses(documents(spark, [(i, text) for i, (_, text) in enumerate(texts)])).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, name) for i, (name, _) in enumerate(texts)]


def test_alignment_is_the_longest_common_subsequence():
    draw = np.random.default_rng(0)
    for _ in range(200):
        a = draw.integers(0, 20, draw.integers(3, 15))
        b = np.delete(a, draw.integers(0, len(a))) if draw.random() < 0.5 else np.insert(a, 2, 99)
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert licenses.align(a, b, 0)[0] == table[-1, -1]


def test_packing_keeps_sources_and_clusters_apart(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice([None, 0, 1, 40, 99, 100, 101, 250]), draw.choice(["a", "a", "b", "c", None]), draw.choice([None, 1, 2, i]))
            for i in [*range(300), None, 5]]
    docs = spark.createDataFrame(rows, "doc_id long, n long, source string, cluster long")
    found = packing.pack(docs, "doc_id", "n", "source", "cluster", 100, group_rows=60).collect()
    assert sum(r["length"] for r in found) == sum(r[1] or 0 for r in rows)
    assert {r["doc_id"] for r in found} == {r[0] for r in rows}
    bins = {}
    for r in found:
        bins.setdefault(r["bin_id"], []).append(r)
    known = {r[0]: r for r in rows if r[0] not in (5, None)}
    for own in bins.values():
        assert sum(r["length"] for r in own) <= 100
        for k in (2, 3):
            held = [known[r["doc_id"]][k] for r in own if r["doc_id"] in known and known[r["doc_id"]][k] is not None]
            assert len(held) == len(set(held))
    assert packing.pack(docs.limit(0), "doc_id", "n", "source", "cluster", 100).count() == 0


def test_near_copies_never_share_a_sequence(spark):
    base = prose(5, 104)
    texts = [" ".join([*base[:20 + i], "x", *base[21 + i:70], "y", *base[71:]]) for i in range(3)]
    rows = [(None, texts[0], "a"), (None, texts[0], "b"), (7, texts[1], "c"), (7, texts[2], "d"), (8, " ", "e"), (9, " ", "f"),
            (10, "other words", "g"), (11, None, "h"), (1 << 62, "", "i")]
    found = jobs.packed(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    bins = {}
    for r in found:
        bins.setdefault(r["doc_id"], []).append(r["bin_id"])
    assert len(found) == len(rows) and len({*bins[None], *bins[7]}) == 4 and bins[8] != bins[9]


def test_best_fit_takes_the_tightest_compatible_bin():
    none = np.array([-1, -1, -1, -1])
    bins, positions = packing.best_fit(np.array([70, 60, 30, 30]), np.array([0, 1, 0, -1]), none, 100)
    assert bins.tolist() == [0, 1, 1, 0] and positions.tolist() == [0, 0, 60, 70]
