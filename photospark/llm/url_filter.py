"""URL filter: host rules first, then a naive Bayes score of segmented names.

Host names run words together (``freebets``). A Viterbi search over unigram
counts from the pages' own text splits them into the likeliest words. A
multinomial naive Bayes model over the words of host and path judges the URLs
that no rule decides. It starts from a few words of known unwanted sites: sites
with such a word in their name are its bad examples, all others its good ones.
So it learns what else unwanted sites have in common. What the rules say about a
site doesn't count, as they also sort by language or section.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photospark.llm.tables import Scratch
from photospark.session import ship_package

#: (verdict, host and path). A rule fits its host and all subdomains if the path starts with its path.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
#: Words in the names of known unwanted sites.
UNWANTED = ("ads adult bet bets betting cams casino cheap escort farm gambling jackpot lottery payday pharmacy pills poker "
            "porn pron sex slots spam track viagra win xxx").split()
#: Each of them counts as seen on so many unwanted sites before.
KNOWN_SITES = 5
#: The model counts words by hash in so many places, so its size doesn't grow with the words.
PLACES = 1 << 20
LONGEST_WORD = 24
_TAG = re.compile(r"<[^>]*>")
_WORD = re.compile(r"[a-z]{2,}")
_PART = re.compile(r"[a-z]+|[0-9]+")


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """(verdict, rule) of the longest rule that fits; null if none does."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """(word, n) of all a-z words up to ``LONGEST_WORD`` letters in a text or HTML column."""
    def run(batches):
        for batch in batches:
            counts: Counter = Counter()
            for text in batch.column(0).to_pylist():
                counts.update(_WORD.findall(_TAG.sub(" ", text or "").lower()))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
    return (texts.select(column).mapInArrow(run, "word string, n long").where(F.length("word") <= LONGEST_WORD)
            .groupBy("word").agg(F.sum("n").alias("n")))


class Segmenter:
    """The likeliest words of names without separators.

    ``lexicon`` has the counts of all words that the names may hold, ``total``
    those of all words there are.
    """

    def __init__(self, lexicon: dict[str, int], total: int | None = None):
        total = (sum(lexicon.values()) if total is None else total) + 1
        self.weights = {w: math.log(n / total) for w, n in lexicon.items()}
        for word in UNWANTED:
            self.weights[word] = max(self.weights.get(word, -20.0), math.log(1e-4))
        self.unknown = math.log(0.1 / total)

    def split(self, name: str) -> tuple[str, ...]:
        """Unknown letters cost more the more there are, and stay together."""
        best, back = [0.0] + [-math.inf] * len(name), [0] * (len(name) + 1)
        for end in range(1, len(name) + 1):
            for start in range(max(0, end - LONGEST_WORD), end):
                weight = self.weights.get(name[start:end], self.unknown - 2.3 * (end - start))
                if best[start] + weight > best[end]:
                    best[end], back[end] = best[start] + weight, start
        out, end = [], len(name)
        while end:
            out.append(name[back[end]:end])
            end = back[end]
        return tuple(reversed(out))

    def host_words(self, host: str) -> list[str]:
        """Words of a host; each number becomes the word 0."""
        return [w for part in _PART.findall(host) for w in (self.split(part) if part.isalpha() else ("0",))]


def path_words(path: str) -> list[str]:
    """Words of a path, marked by a slash; each number becomes the word /0."""
    return ["/" + ("0" if w.isdigit() else w) for w in _PART.findall(path.lower())]


def place(word: str) -> int:
    return crc32(word.encode("utf-8", "replace")) % PLACES


def _segmented_hosts(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """(host, words) of distinct hosts. Each host meets the counts of the words that are part of its name, and no others."""
    total = counts.agg(F.sum("n")).first()[0] or 0

    def parts(batches):
        for batch in batches:
            out = [(host, part) for host in batch.column(0).to_pylist()
                   for part in {name[i:j] for name in _WORD.findall(host) for i in range(len(name))
                                for j in range(i + 2, min(i + LONGEST_WORD, len(name)) + 1)}]
            yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], pa.string()) for k in (0, 1)], ["host", "word"])

    def split(batches):
        for batch in batches:
            words = [Segmenter({w["word"]: w["n"] for w in known or ()}, total).host_words(host)
                     for host, known in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string()))], ["host", "words"])
    known = (hosts.mapInArrow(parts, "host string, word string").join(counts, "word")
             .select("host", F.struct("word", "n").alias("known")))
    return (hosts.select("host", F.lit(None).cast("struct<word:string,n:bigint>").alias("known")).unionByName(known)
            .groupBy("host").agg(F.collect_list("known").alias("known")).mapInArrow(split, "host string, words array<string>"))


def _site_counts(urls: DataFrame, hosts: DataFrame) -> DataFrame:
    """(place, bad, good): on how many unwanted and other sites a word occurs. Place -1 counts the sites themselves."""
    def run(batches):
        for batch in batches:
            found = sorted({(host, place(w)) for host, path in zip(*(c.to_pylist() for c in batch.columns)) for w in path_words(path)})
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int32())],
                                             ["host", "place"])

    in_name = F.transform("words", lambda w: F.pmod(F.crc32(w.cast("binary")), F.lit(PLACES)).cast("int"))
    bad = F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED)))
    in_path = urls.select("host", "path").mapInArrow(run, "host string, place int").distinct()
    return (hosts.select(bad.alias("bad"), F.explode(F.array_append(F.array_distinct(in_name), F.lit(-1))).alias("place"))
            .unionByName(in_path.join(hosts, "host").select(bad.alias("bad"), "place"))
            .groupBy("place").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")))


def log_odds(counts: pa.Table) -> np.ndarray:
    """Log odds of an unwanted site by place of the word, and last the odds before any word is seen.

    Each word starts with one site, shared between the classes by their size, so
    that an unseen word says nothing and a rare one little.
    """
    seen = np.zeros((2, PLACES + 1))
    seen[:, counts["place"].to_numpy()] = counts["bad"].to_numpy(), counts["good"].to_numpy()
    sites = seen[:, -1].copy()
    bad, good = (seen[:, :-1].sum(axis=1) + 1) / (seen[:, :-1].sum() + 2)
    for word in UNWANTED:
        seen[0, place(word)] += KNOWN_SITES
    odds = np.log((seen[0] + bad) / (seen[1] + good)) - math.log(bad / good)
    odds[-1] = math.log((sites[0] + 0.5) / (sites[1] + 0.5))
    return odds


def filter_urls(pages: DataFrame, rules=RULES, url: str = "url", text: str = "html") -> DataFrame:
    """Judge every row of ``pages`` (page_id, url and a text column for the lexicon).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` (allow or block) and ``score`` (log odds of blocking by the
    model). A null URL or one without ``://`` has neither host nor path; with
    nothing to judge it is allowed.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host, path = host_of(F.col(url)), path_of(F.col(url))
    scratch = Scratch(spark, "urls")
    urls = scratch.save(pages.select("page_id", host.alias("host"), path.alias("path"))
                        .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
                        .select("page_id", "host", "path", "found.rule", "found.verdict"))
    hosts = scratch.save(_segmented_hosts(urls.select("host").distinct(), scratch.save(word_counts(pages, text))))
    odds = spark.sparkContext.broadcast(log_odds(_site_counts(urls, hosts).toArrow()))

    def judge(batches):
        weights = odds.value
        for batch in batches:
            known: dict = {}
            scores = []
            for h, p, words in zip(*(batch.column(i).to_pylist() for i in (1, 2, 5))):
                if (h, p) not in known:
                    places = [place(w) for w in words + path_words(p)]
                    known[h, p] = float(weights[-1] + weights[places].sum()) if places else -math.inf
                scores.append(known[h, p])
            verdict = [v or ("block" if s > 0 else "allow") for v, s in zip(batch.column(4).to_pylist(), scores)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(verdict, pa.string()), pa.array(scores, pa.float64())],
                                             ["page_id", "host", "path", "rule", "verdict", "score"])
    return (urls.join(hosts, "host").select("page_id", "host", "path", "rule", "verdict", "words")
            .mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string, score double"))


def page_url_verdicts(spark, sf_dir: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
