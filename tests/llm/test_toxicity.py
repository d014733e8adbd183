"""Exact search against all cosines, and held-out accuracy on made-up documents."""

import random

import numpy as np

from photospark.llm.toxicity import NEIGHBOURS, drop_toxic, labelled_examples, learn_examples, with_toxicity


def made_up(n=1500):
    """Mild insults stand for toxic text."""
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(n):
        words = [f"w{rng.randrange(3000)}" for _ in range(40)]
        if i % 8 == 0:
            words[::9] = rng.choices(["dummy", "Clown", "silly,", "nitwit"], k=5)
        rows.append((i, " ".join(words), "x"))
        labels.append((i, 1, int(i % 8 == 0)))
    return rows, labels


def test_scores(spark):
    rows, labels = made_up()
    odd = [(5000, None, None), (5001, "", "x"), (None, "w1 clown silly", "x"), (5002, "w1 " * 50_000 + "nitwit dummy", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = learn_examples(labelled_examples(docs, labels))
    for vector in model.weights[::7]:
        found, cosines = model.nearest(vector)
        assert np.allclose(cosines, np.sort(model.weights @ vector)[::-1][:NEIGHBOURS][:len(cosines)])
    score = {r.doc_id: r.toxicity for r in with_toxicity(docs.drop("toxicity"), model).collect()}
    assert all((score[i] >= 0.7) == (i % 8 == 0) for i, _, _ in rows)
    assert score[5000] == score[5001] < 0.1 and score[None] > 0.7 and score[5002] > 0.7
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(i % 8 > 0 for i, _, _ in rows) + 2
    assert drop_toxic(docs.limit(0), labels.limit(0)).count() == 0


def test_words_of_a_rare_language_count(spark):
    """Made-up mild insults that only four toxic examples hold, far fewer than those of the main language."""
    rows, labels = made_up()
    for i in range(2000, 2012):
        words = [f"r{i}x{k}" for k in range(40)]
        if i < 2005:
            words[::9] = ["bobalicon", "zoquete", "merluzo", "besugo", "cenutrio"]
        rows.append((i, " ".join(words), "x"))
        if i != 2004:
            labels.append((i, 1, int(i < 2004)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string").drop("toxicity")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = learn_examples(docs.join(labels, "doc_id"))
    score = {r.doc_id: r.toxicity for r in with_toxicity(docs.where("doc_id >= 2000"), model).collect()}
    assert all((score[i] >= 0.7) == (i < 2005) for i in score)
