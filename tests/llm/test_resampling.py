"""Importance resampling against a plain Python version, on small made-up texts."""

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from photospark.llm.resampling import kth_smallest, resample


def features(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected(docs, target):
    def counts(texts):
        out = [0] * 10_000
        for t in texts:
            for b in features(t)[1]:
                out[b] += 1
        return out
    s, t = counts(text for _, text in docs), counts(target)
    S, T = sum(s), sum(t)
    gain = [math.floor(1000 * math.log((b + 1) * (S + 10_000) / ((a + 1) * (T + 10_000)))) for a, b in zip(s, t)]
    rows = []
    for i, text in docs:
        n_words, found = features(text)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words])
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], 1 << 70 if r[0] is None else r[0]))
    drawn = able[:len(able) * 5 // 100]
    return sorted((tuple(r[:4]) + (next((k for k, d in enumerate(drawn, 1) if d is r), None),) for r in rows), key=str)


def test_equals_plain_version(spark):
    rng = random.Random(2)
    words = ["sky", "Sky", "star", "née", "日本", "x", "7", "the", "w" * 70, "of"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", ",", " -"]) for _ in range(rng.choice([0, 3, 19, 20, 60]))) for _ in range(900)]
    docs = [(i * 7 - 500, t) for i, t in enumerate(texts)] + [(9001, None), (9002, ""), (9003, "long text " * 30_000), (None, "a star " * 20)]
    target = ["Star of the sky. " * 9, None, "née sky star"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    got = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(docs, target)


def test_repeated_rows_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(5, "one two three four " * 5)] * 100, "doc_id long, text string").repartition(3)
    ranks = [r["rank"] for r in resample(docs, docs.limit(1)).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4, 5] and len(ranks) == 100


@pytest.mark.parametrize("k", [1, 2, 499, 1000])
def test_kth_smallest(spark, k):
    keys = spark.range(1000).select((F.col("id") % 7).alias("a"), (-F.col("id")).alias("b"))
    assert kth_smallest(keys, k, pivots=4) == sorted((i % 7, -i) for i in range(1000))[k - 1]
    assert kth_smallest(keys, 1001, pivots=200) is None and kth_smallest(keys, 0) is None


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resample(docs, docs).count() == 0
    assert resample(spark.createDataFrame([(1, "a " * 30)], docs.schema), docs).collect()[0]["rank"] is None
