"""Token files and counts against the tokenizer itself, on small made-up texts."""

import os
import random
import zlib

import numpy as np
import pytest

from photospark.llm.token_counts import context_limits, length_histogram
from photospark.llm.token_files import Codec, code_lengths, read_token_files, write_token_files
from photospark.llm.token_ids import tokenizer_definition


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["The", "it's", "0", "100", "we'll", "ÉÉ", "é", "😀x", "a b", "　", "<|endoftext|>", "%%%", "of,"] + [f"wörd{i}" for i in range(300)]
    texts = [None, "", " \n", "0", "x", "long " * 30_000, " ́a"]
    texts += ["".join(rng.choice(words) + rng.choice([" ", "\n", "  "]) for _ in range(rng.randrange(900))) for _ in range(120)]
    ids = rng.sample(range(-500, 5000), len(texts))
    return list(zip(ids, texts)) + [(None, "no id"), (ids[9], "same id")]


def expected(rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    return [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows]


def test_round_trip(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    path = os.path.join(tmp_path, "tokens")
    write_token_files(docs, path)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert sorted(((r.doc_id, r.ids) for r in got), key=str) == sorted(expected(rows), key=str)
    ids = [r.doc_id if r.doc_id is not None else -10**9 for r in got]
    assert ids == sorted(ids)
    at = 0
    for r in got:
        assert r.start == at and r.n_tokens == len(r.ids)
        at += r.n_tokens
    crcs = {r.start: r.ids_crc32 for r in read_token_files(spark, path, digest=True).collect()}
    assert crcs == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got}


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, os.path.join(tmp_path, "none"))
    assert read_token_files(spark, os.path.join(tmp_path, "none")).count() == 0
    assert context_limits(length_histogram(docs)).count() == 0


def test_limited_codes():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 0])
    free, short = code_lengths(counts, 20), code_lengths(counts, 5)
    assert free.max() == 10 and short.max() == 5
    for lengths in (free, short):
        assert (0.5 ** lengths[lengths > 0]).sum() == 1
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 5000)
    codec, sizes = Codec(free), np.array([0, 1, 255, 256, 257, 4231])
    data, first, marks = codec.encode(ids, sizes)
    assert (codec.decode(data, first, sizes, marks) == ids).all()


def test_totals_for_every_limit(spark, rows):
    lengths = [len(ids) - 1 for _, ids in expected(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = context_limits(length_histogram(docs)).collect()
    assert sorted(r.n_tokens for r in got) == sorted(set(lengths))
    for r in got:
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.n_longer == sum(n > r.n_tokens for n in lengths)
        assert r.tokens == sum(n for n in lengths if n <= r.n_tokens)
        assert r.share == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))
