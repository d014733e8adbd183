"""The similarity join against brute force over all pairs of small made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from photospark.llm import shingle_join
from photospark.llm.shingle_join import drop_near_duplicates, shingle_groups


def brute_force(rows, width, percent):
    sets = []
    for _, text in rows:
        words = [w.translate({i: i + 32 for i in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        runs = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = [0] * len(rows)
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i] += 1
                links[j] += 1
                parent[max(root(i), root(j))] = min(root(i), root(j))
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[root(i)] = min(doc_id, smallest.get(root(i), doc_id))
    return sorted((rows[i][0], len(sets[i]), smallest[root(i)], links[i]) for i in range(len(rows)))


def made_up_documents(seed, n=260):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["The", "the", "É", "é"]
    passage = rng.choices(vocabulary, k=40)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "One two", "x " * 5000]
    bases = [rng.choices(vocabulary, k=rng.choice([3, 5, 12, 60, 150])) for _ in range(12)]
    while len(texts) < n:
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 4, 8])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if rng.random() < 0.3:
            words += passage
        if rng.random() < 0.3:
            words = rng.choices(vocabulary, k=30) + passage
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    ids = rng.sample(range(10_000), n)
    return list(zip(ids, texts))


@pytest.mark.parametrize("width,percent,tile", [(4, 85, 1_000_000), (5, 80, 1_000_000), (4, 85, 2_000)])
def test_groups_equal_brute_force(spark, monkeypatch, width, percent, tile):
    monkeypatch.setattr(shingle_join, "TILE_SHINGLES", tile)
    rows = made_up_documents(percent + tile)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, shingle_groups(docs, width=width, percent=percent).collect())) == brute_force(rows, width, percent)


def test_odd_tables(spark):
    schema = "doc_id long, text string, node long, component string"
    assert shingle_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f", 5, "x"), (1, "a b c d e f", 5, "x"), (None, "a b c d e f", None, None), (3, None, 1, "y")]
    docs = spark.createDataFrame(rows, schema)
    got = sorted(map(tuple, shingle_groups(docs).collect()), key=str)
    assert got == [(1, 2, 1, 1), (1, 2, 1, 1), (3, 0, 3, 0), (None, 2, None, 0)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a b c d e f", 5, "x"), (3, None, 1, "y"), (None, "a b c d e f", None, None)]


def test_different_texts_with_one_id_both_stay(spark):
    rows = [(1, "a b c d e f"), (1, "u v w x y z"), (2, "a b c d e f"), (1, "u v w x y z"), (3, "k l m n o p"), (3, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a b c d e f"), (1, "u v w x y z"), (3, "k l m n o p"), (3, None)]


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    rng = random.Random(5)
    passages = [" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(50)) for _ in range(81)]
    rows = [(i, f"{passages[i]} {passages[i + 1]}") for i in range(80)]
    compared = []
    fetch = shingle_join.rows_that_may_match
    monkeypatch.setattr(shingle_join, "rows_that_may_match",
                        lambda docs, doc_id, ids: compared.append(ids.count()) or fetch(docs, doc_id, ids))
    got = shingle_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert compared == [0]
    assert sorted((r.doc_id, r.component_id, r.n_links) for r in got) == [(i, i, 0) for i in range(80)]


def test_large_groups_are_chained_across_batches():
    size = 5 * shingle_join.PAIRED_ROWS
    signature = np.concatenate([[1, 1, 1, 2], np.full(size, 3), [4, 4]])
    node = np.concatenate([[7, 7, 8, 9], np.arange(size) + 100, [5, 6]])
    for step in (1, 7, 100, 1000):
        batches = [pa.RecordBatch.from_arrays([pa.array(signature[k:k + step]), pa.array(node[k:k + step])], ["signature", "node"])
                   for k in range(0, len(node), step)]
        found = {tuple(row.values()) for batch in shingle_join._candidates(batches) for row in batch.to_pylist()}
        assert found == {(7, 8, False), (5, 6, False)} | {(k, k + 1, True) for k in range(100, 99 + size)}
