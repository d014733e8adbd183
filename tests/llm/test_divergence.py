"""Divergence between sources against a plain Python version, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from photospark.llm.divergence import source_divergence


def expected(rows, min_docs):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = []
    for lang in docs:
        kept = sorted(t for t, n in docs[lang].items() if n >= min_docs)
        sources = [s for x, s in counts if x == lang]
        whole = Counter()
        for s in sources:
            whole.update(counts[lang, s])

        def shares(count):
            total = sum(count[t] for t in kept)
            return [1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept]
        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(whole)
        for s in sources:
            pairs = [(-sum((a - b)**2 // (a + b) for a, b in zip(p[s], p[x])), x.encode(), x) for x in sources if x != s]
            terms = [(-((a - b)**2 // (a + b)), t.encode(), t) for t, a, b in zip(kept, p[s], q) if a > b and counts[lang, s][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, x, -v, k) for k, (v, _, x) in enumerate(items, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    words = ["Sky", "star", "née", "日本", "x1y", "a_b", "Éa", "the", "of", "!"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    sources = [None, "", "a", "Z", "é"] + [f"s{i}" for i in range(12)]
    rows = [(" ".join(rng.choices(words, k=rng.choice([0, 2, 30]))), rng.choice(["en", "de", "en", None]), rng.choice(sources))
            for _ in range(700)]
    rows += [(None, "en", "silent"), ("once", "fr", "one"), ("twice", "fr", "two"), ("", "it", "alone"), rows[3], rows[3]]
    return rows + [("star " * 50_000, "de", "a")]


@pytest.mark.parametrize("blocks", [{}, {"groups_in_block": 3, "terms_in_block": 7}])
def test_equals_plain_version(spark, rows, blocks):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int").repartition(4)
    got = source_divergence(docs, **blocks)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 10)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
