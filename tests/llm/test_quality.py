"""Base figures against plain Python, and the exact binomial bound, on small made-up rows."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from photospark.llm.quality import at_most, judge_quality, keep_good_documents, learn_cutoffs, text_figures


def figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_figures_equal_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "a\r\nb\r\n", "é# *b  😀 $", "x " * 300, "a b\n" * 7, "\n\n a\n a\n", "\x1c a"]
    for _ in range(150):
        base = rng.choices(["a", "b", "ü%", "d", "<e>", "f"] + [f"w{i}" for i in range(60)], k=rng.choice([3, 12, 60]))
        words = [w for _ in range(rng.choice([1, 1, 2, 3])) for w in base + rng.choices(["q", "r"], k=rng.randrange(3))]
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t "]) for w in words))
    rows = list(enumerate(texts))
    got = text_figures(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: figures(t) for i, t in rows}


def test_exact_binomial_tail(spark):
    cases = [(10, 0), (10, 3), (500, 9), (5000, 120)]
    df = spark.createDataFrame(cases, "n long, k long")
    got = df.select("n", "k", at_most(F.col("n"), F.col("k"), F.lit(0.03)).alias("p")).collect()
    for n, k, p in got:
        assert p == pytest.approx(sum(math.comb(n, i) * 0.03**i * 0.97**(n - i) for i in range(k + 1)), rel=1e-9)


def test_cutoffs_reject_junk_and_keep_good(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(4000):
        junk = i % 5 == 0
        words = [f"w{rng.randrange(10**6)}" + ("%%%" if junk else "") for _ in range(30)]
        rows.append((i, " ".join(words), rng.choice(["en", "de", None]), 1))
        if i % 2:
            labels.append((i, int(not junk), 0))
    rows += [(5000, "w%%% " + " ".join(f"{i}%%%" for i in range(40)), "rare", 1), (None, None, None, None), (1, *rows[1][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, cutoff int")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}
    assert kept[None] is False and kept[5000] is True  # too few labels in its stratum
    assert all(kept[i] == (i % 5 != 0) for i in range(4000))
    out = keep_good_documents(docs, labels)
    assert out.columns == docs.columns and out.count() == 3200 + 2
    assert judge_quality(docs.limit(0), labels.limit(0)).count() == 0
    assert judge_quality(docs, labels.limit(0)).where("kept").count() == 4002


def test_few_good_documents_and_a_rule_that_does_not_fit(spark):
    """In one language 90 good documents are enough; in another, long words are normal and only that rule stays out."""
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(30)), "small") for i in range(90)]
    rows += [(i, " ".join(f"{i}x{k}".rjust(45, "w") for k in range(30)), "long") for i in range(100, 500)]
    rows += [(i, " ".join(f"w{i}x{k}%%%%" for k in range(30)), "small" if i % 2 else "long") for i in range(1000, 1010)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (docs.doc_id < 1000).cast("int").alias("quality"))
    assert {r.doc_id for r in judge_quality(docs, labels).where("kept").collect()} == {i for i, _, _ in rows if i < 1000}
    cutoffs = {(r.stratum, r.rule): r.cutoff for r in learn_cutoffs(text_figures(docs), labels).collect()}
    assert cutoffs == {("small", "symbols_per_word"): 0.1, ("small", "chars_per_word"): 10.0, ("small", "dup_lines_per_word"): 0.02,
                       ("long", "symbols_per_word"): 0.1, ("long", "dup_lines_per_word"): 0.02}


def test_rows_without_id_or_with_one_id_are_judged_by_their_text(spark):
    good, short = " ".join(f"w{i}" for i in range(30)), "too short"
    rows = [(None, good, "en"), (None, short, "en"), (1, good, None), (1, short, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {tuple(r) for r in keep_good_documents(docs, labels).collect()} == {(None, good, "en"), (1, good, None)}
