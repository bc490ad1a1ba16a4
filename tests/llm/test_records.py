"""Vector search, chat examples and token files, on rows that the tests make up."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlens.llm import chat, id_coder, token_files, top_k


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = [(i, draw.normal(size=6).round(1).tolist()) for i in range(300)]
    vectors += [(300, None), (301, [1.0, None] * 3), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (None, [9.0] * 6),
                (304, [9.0]), (305, []), (306, vectors[0][1]), (307, vectors[0][1])]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, embedding array<double>, vector string")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_k.search(table, F.col("vec_id") % 50 == 0, 5).collect()}
    usable = {i: np.floor(256 * np.pad(np.array(v), (0, 6 - len(v)))).astype(int) for i, v in vectors
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = {}
    for q in range(0, 300, 50):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        want |= {(q, k): (i, -s) for k, (s, i) in enumerate(best, 1)}
    assert got == want
    few = table.where("vec_id < 3")
    assert top_k.search(few, F.col("vec_id") == 0, 5).count() == 2
    assert top_k.search(few.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_chat_examples_read_back(spark):
    draw, pieces = random.Random(6), ["<", "|", "\\", "[", "/", "INST]", "<|end|>", "</s>", "<<SYS>>", "s>", "é", "\n", " ", "$1"]
    # made-up turns full of control strings
    turns = [(c, t, draw.choice(["user", "assistant"]), "".join(draw.choices(pieces, k=draw.randint(0, 12)))) for c in range(60) for t in range(4)]
    turns += [(100, 0, "user", None), (100, 0, "user", None), (100, None, None, "x"), (None, 0, "user", "lost")]
    examples = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {}
    for r in examples.withColumn("turns", chat.read_turns(F.col("text"))).orderBy("conv_id", "example").collect():
        shown = [tuple(t) for t in r["turns"]]
        assert len(shown) == r["example"]
        loss = r["text"][r["loss_start"]:r["loss_end"]]
        assert bool(loss) <= (shown[-1][0] == "assistant")
        found[r["conv_id"]] = shown
    want = {}
    for c, _, role, text in sorted(((c, -1 if t is None else t, r or "", x or "") for c, t, r, x in turns if c is not None)):
        want.setdefault(c, []).append((role, text))
    assert found == want


@pytest.mark.parametrize("n", [0, 1, 1_023, 1_024, 1_025, 3_000])
def test_coded_ids_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.4, n), 100_000)
    assert id_coder.decode_blocks(id_coder.encode_blocks(ids)).tolist() == ids.tolist()


def test_damaged_blocks_are_told():
    block = bytearray(id_coder.encode_blocks(np.arange(500))[0])
    block[100] ^= 1  # damaged on purpose
    with pytest.raises(ValueError, match="checksum"):
        id_coder.decode_blocks([bytes(block)])
    with pytest.raises(ValueError, match="must be"):
        id_coder.encode_blocks(np.array([-1]))


def test_token_files_read_back(spark):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [(9, "Some text"), (3, None), (4, ""), (1, "é<|endoftext|>" * 300), (4, "again")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, part int")
    got = [tuple(r) for r in token_files.read_counts(token_files.encode(docs, file)).orderBy("start").collect()]
    tokenizer, start = tokenizers.Tokenizer.from_file(file), 0
    tokenizer.encode_special_tokens = True
    sizes = {(i, len(ids) + 1, crc32(np.array([*ids, 0], "<u4").tobytes())) for i, t in texts
             for ids in [tokenizer.encode(t or "", add_special_tokens=False).ids]}
    assert {(i, n, c) for i, _, n, c in got} == sizes and [r[0] for r in got] == [1, 3, 4, 4, 9]
    for _, at, n, _ in got:
        assert at == start
        start += n
    assert token_files.read_counts(token_files.encode(docs.limit(0), file)).count() == 0
