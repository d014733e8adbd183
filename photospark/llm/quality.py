"""Quality rules for documents, with thresholds whose false rejections are bounded.

Base figures are counted in every whole text. Rules on rates of these figures
reject documents above a cutoff. The cutoffs are learned from labelled good
documents: they are tightened in turn as long as an exact binomial test shows
that all rules together reject at most the agreed share of good documents.
Up to the first failure the order of the tests is fixed, which needs no
correction. A rule that fails keeps its last cutoff and the others go on; their
tests share a small part of the error level among all combinations of cutoffs.
The error level is divided by the number of strata.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from photospark.llm.tables import Scratch

SPACES = r"[\x20\x09-\x0D]+"
#: Words in a window that counts as repeated text.
WINDOW = 8
#: Cutoffs of each rule, from lenient to strict. A document is rejected if its rate is above.
RULES = {
    "symbols_per_word": (3.0, 2.0, 1.5, 1.0, 0.75, 0.5, 0.35, 0.25, 0.15, 0.1),
    "chars_per_word": (40.0, 30.0, 25.0, 20.0, 17.0, 15.0, 13.0, 12.0, 11.0, 10.0),
    "dup_lines_per_word": (0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02),
}
#: Share of good documents that the rules together may reject in a stratum, and
#: the chance that this fails in any stratum.
FALSE_REJECTION = 0.05
ERROR_LEVEL = 0.05
#: Part of the error level for the tests up to the first failure.
FIRST_TESTS = 0.9


def text_figures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all 0 for null)."""
    others = [c for c in docs.columns if c != text]
    step = docs.select(*others, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    step = step.select(
        *others, F.array_remove(F.split("_text", SPACES), "").alias("_words"), lines.alias("_lines"),
        F.char_length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    starts = F.when(F.size("_words") >= WINDOW, F.sequence(F.lit(1), F.size("_words") - WINDOW + 1))
    step = step.select(
        *others, "n_symbols", F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, WINDOW))).alias("_windows"))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    step = step.withColumn("_sorted", F.when(repeats, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("_sorted", lambda w, k: (w["h"] == F.get("_sorted", k - 1)["h"]).eqNullSafe(F.lit(True))
                     | (w["h"] == F.get("_sorted", k + 1)["h"]).eqNullSafe(F.lit(True)))
    step = step.withColumn("_at", F.sort_array(F.transform(twice, lambda w: w["i"])))
    # Each repeated window adds the words that the one before it doesn't reach.
    covered = F.aggregate(
        "_at", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last")),
        lambda a: a["n"])
    return step.select(*others, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Too short, or more than 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _rates() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words, "chars_per_word": F.col("word_chars") / words,
            "dup_lines_per_word": F.col("n_dup_lines") / words}


def at_most(n: Column, k: Column, share: Column) -> Column:
    """Probability of k or fewer successes in n trials of chance ``share``."""
    odds = F.ln(share / (1 - share))
    first = F.struct((n * F.ln(1 - share)).alias("log"), F.exp(n * F.ln(1 - share)).alias("sum"))

    def add(a, i):
        log = a["log"] + F.ln((n - i + 1) / i) + odds
        return F.struct(log.alias("log"), (a["sum"] + F.exp(log)).alias("sum"))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, first, add, lambda a: a["sum"])


def learn_cutoffs(figures: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejection: float = FALSE_REJECTION,
                  error_level: float = ERROR_LEVEL) -> DataFrame:
    """(stratum, rule, cutoff) for the rules that may reject documents of a stratum.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good documents). A stratum
    with too few good documents to show anything gets no cutoff, so that its
    documents are kept.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    good = figures.where(~base_failed()).join(good, "doc_id", "left_semi")
    # Cutoffs fall, so a document is rejected from the first cutoff below its rate on.
    rates = _rates()
    steps = [sum((F.when(rates[rule] > cut, 0).otherwise(1) for cut in cuts), F.lit(0)).alias(rule) for rule, cuts in RULES.items()]
    cells = good.groupBy(F.col(stratum).alias("stratum"), *steps).agg(F.count("*").alias("n"))
    strata = cells.groupBy("stratum").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct(F.array(*RULES).alias("from"), "n")).alias("cells"))
    level = F.lit(error_level) / F.count("*").over(Window.partitionBy())
    combinations = math.prod(len(cuts) + 1 for cuts in RULES.values())
    strata = strata.select("stratum", "n", "cells", (level * FIRST_TESTS).alias("first"),
                           (level * (1 - FIRST_TESTS) / combinations).alias("later"))
    order = sorted((i, r) for r, cuts in enumerate(RULES.values()) for i in range(len(cuts)))
    tests = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(r).alias("rule")) for i, r in order])

    def tighten(state, test):
        """Take the next cutoff of a rule if the rejections of all rules together stay within the share."""
        tried = F.transform(state["at"], lambda at, r: F.when(r == test["rule"], test["step"]).otherwise(at))
        rejected = F.aggregate("cells", F.lit(0).cast("long"), lambda k, cell: k + F.when(
            F.exists(F.zip_with(cell["from"], tried, lambda start, at: start <= at), lambda hit: hit), cell["n"]).otherwise(0))
        shown = (rejected < false_rejection * F.col("n")) & (
            at_most(F.col("n"), rejected, F.lit(false_rejection)) <= F.when(state["failed"], F.col("later")).otherwise(F.col("first")))
        # A rule that failed before is not at the step before this one.
        return F.when(F.get(state["at"], test["rule"]) < test["step"] - 1, state).when(
            shown, F.struct(tried.alias("at"), state["failed"].alias("failed"))).otherwise(
            F.struct(state["at"].alias("at"), F.lit(True).alias("failed")))
    start = F.struct(F.array(*[F.lit(-1)] * len(RULES)).alias("at"), F.lit(False).alias("failed"))
    taken = strata.select("stratum", F.aggregate(tests, start, tighten, lambda state: state["at"]).alias("at"))
    cutoffs = F.array(*[F.struct(F.lit(rule).alias("rule"), F.get(F.array(*map(F.lit, cuts)), F.get("at", F.lit(r))).alias("cutoff"))
                        for r, (rule, cuts) in enumerate(RULES.items())])
    return taken.select("stratum", F.explode(cutoffs).alias("c")).select("stratum", "c.*").where("cutoff is not null")


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text and the stratum column; others are ignored).

    Returns ``doc_id``, the five base figures, ``base_failed``, ``kept`` (false
    if a base rule or a learned cutoff rejects the document) and the stratum. A
    null text has no words and fails. Null is a stratum of its own. Repeated
    rows are judged alike; without labels only the base rules reject.
    """
    return _judged(docs.select("doc_id", stratum, "text"), labels, stratum).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", stratum)


def _judged(docs: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """The rows of ``docs`` with the figures of their text in its place, ``base_failed`` and ``kept``."""
    scratch = Scratch(docs.sparkSession, "quality")
    figures = scratch.save(text_figures(docs))
    # Written first, so that Spark knows how small the table is.
    cutoffs = scratch.save(learn_cutoffs(figures, labels, stratum).groupBy(F.col("stratum").alias("_stratum")).agg(
        *[F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"_{rule}") for rule in RULES]))
    above = [F.coalesce(rate > F.col(f"_{rule}"), F.lit(False)) for rule, rate in _rates().items()]
    rejected = above[0]
    for rule in above[1:]:
        rejected = rejected | rule
    return (figures.join(cutoffs, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
            .select(*figures.columns, base_failed().alias("base_failed"), (~base_failed() & ~rejected).alias("kept")))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with all their columns; each is judged by itself, with or without doc_id."""
    rows = docs.select("doc_id", "lang", "text", F.struct(*docs.columns).alias("_row"))
    return _judged(rows, labels, "lang").where("kept").select("_row.*")


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Base figures and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
