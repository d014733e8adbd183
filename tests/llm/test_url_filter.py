"""Rules and learned verdicts on small made-up URLs."""

import math
import random
from itertools import product

import pytest

from photospark.llm.url_filter import KNOWN_SITES, UNWANTED, Segmenter, filter_urls, path_words


def test_segmentation():
    cut = Segmenter({"free": 50, "news": 80, "paper": 40, "the": 500, "newspaper": 20, "a": 300})
    assert cut.split("freebets") == ("free", "bets")
    assert cut.split("thenewspaper") == ("the", "newspaper")
    assert cut.split("qqxzqq") == ("qqxzqq",)
    assert cut.host_words("free-bets2.com")[:3] == ["free", "bets", "0"]
    assert path_words("/En/42/x") == ["/en", "/0", "/x"]


def test_segmentation_against_all_splits():
    lexicon = {"a": 300, "an": 90, "and": 200, "he": 150, "the": 500, "then": 60, "hen": 5, "band": 9, "sand": 7, "s": 2}
    cut, total = Segmenter(lexicon), sum(lexicon.values()) + 1
    rng = random.Random(2)
    for _ in range(100):
        name = "".join(rng.choice("andthebs") for _ in range(rng.randrange(1, 10)))

        def weight(words):
            return sum(math.log(lexicon[w] / total) if w in lexicon else math.log(0.1 / total) - 2.3 * len(w) for w in words)
        splits = []
        for cuts in product((0, 1), repeat=len(name) - 1):
            at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(name)]
            splits.append([name[i:j] for i, j in zip(at, at[1:])])
        assert weight(cut.split(name)) == pytest.approx(max(map(weight, splits)))


def test_scores_and_languages(spark):
    """Made-up sites: the scores equal plain counting, and a language is no reason to block."""
    names = [f"{a}{b}" for a in ("garden", "river", "music") for b in ("news", "shop", "club")]
    urls = [f"http://{n}.net/{lang}/{i}" for n in names for i, lang in enumerate(("en", "es", "de"))] * 2
    urls += [f"http://{n}.net/es/bonus" for n in ("casinoclub", "luckycasino", "luckypoker", "luckyspin")]
    text = "garden river music news shop club lucky spin casino poker net " * 3
    df = spark.createDataFrame([(i, u, text) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {(r.host, r.path): r for r in filter_urls(df, rules=(("block", "nowhere/"),)).collect()}
    cut = Segmenter(dict.fromkeys(text.split(), 3 * len(urls)))
    sites: dict = {}
    for host, path in got:
        sites.setdefault(host, set(cut.host_words(host))).update(path_words(path))
    bad = {h for h, words in sites.items() if words & set(UNWANTED)}
    assert bad == {"casinoclub.net", "luckycasino.net", "luckypoker.net"}
    n_bad, n_all = (sum(len(sites[h]) for h in hosts) for hosts in (bad, sites))
    share = (n_bad + 1) / (n_all + 2)
    for (host, path), row in got.items():
        want = math.log((len(bad) + 0.5) / (len(sites) - len(bad) + 0.5))
        for w in cut.host_words(host) + path_words(path):
            b = sum(w in sites[h] for h in bad)
            g = sum(w in sites[h] for h in sites) - b
            want += math.log((b + KNOWN_SITES * (w in UNWANTED) + share) / (g + 1 - share)) - math.log(share / (1 - share))
        assert row.score == pytest.approx(want)
    blocked = {h for (h, _), r in got.items() if r.verdict == "block"}
    assert blocked == bad | {"luckyspin.net"}  # the last has no known word, but much in common with the others


def test_rules_and_verdicts(spark):
    cases = {
        "http://A.Example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12?x=://y": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2#a": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "x://b.com/fr/": ("b.com", "/fr/", "com/fr/", "allow"),
        "x://b.com/de/9": ("b.com", "/de/9", "com/de/", "block"),
        "http://free.casino-win.net/en/": ("free.casino-win.net", "/en/", None, "block"),
        "http://org?q": ("org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    rows = [(i, url, "<p>free win the</p>", 1) for i, url in enumerate(cases)]
    rows += [(100 + i, f"http://site{i}.com/fr/{i}", None, 1) for i in range(40)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, score int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(df).collect()}
    for i, want in enumerate(cases.values()):
        assert got[i] == want
    assert filter_urls(df.limit(0)).count() == 0
