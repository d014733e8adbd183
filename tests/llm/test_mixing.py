"""Targets and the mix against a plain Python version, on small made-up rows."""

import random

import pytest

from photospark.llm.mixing import mix_documents, mix_plan


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        open_ = [s for s in names if s not in full]
        left = total - sum(most * sizes[s] for s in full)
        target = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if target[s] > most * sizes[s] + 1e-9}
        if not above:
            return {s: target.get(s, most * sizes[s]) for s in names}
        full |= above


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    names = ["a"] * 40 + ["b", "c", "Z", "é", None] + ["d"] * 3
    out = [(i, "w " * rng.choice([0, 1, 3, 20, 50]), rng.choice(names), "x") for i in range(3000)]
    return out + [(7, "w w w", "a", None), (7, "w w w", "a", None), (None, "w", "b", "x"), (3001, None, "empty", "x")]


def test_targets_and_taken_words(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(5)
    got = mix_plan(docs).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    target = expected_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    for source, words in taken.items():
        assert abs(words - target[source]) <= 50, source
    assert sorted(map(str, got)) == sorted(map(str, mix_plan(docs.repartition(2)).collect()))


def test_documents_are_repeated_as_planned(spark, rows):
    docs = spark.createDataFrame([r for r in rows if r[0] is not None and r[0] != 7],
                                 "doc_id long, text string, source string, size string")
    passes = {r.doc_id: r.passes for r in mix_plan(docs, max_passes=2, budget=0.7).collect()}
    mixed = mix_documents(docs, max_passes=2, budget=0.7)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {k: v for k, v in passes.items() if v}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_plan(docs).count() == 0 and mix_documents(docs).count() == 0
