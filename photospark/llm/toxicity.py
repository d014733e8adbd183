"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over the terms that
tell toxic from other examples. The examples lie in an inverted index cut into
blocks; the largest weight of each term in a block bounds the cosine of all its
examples. Blocks are searched from the highest bound down until no bound can
beat the nearest examples found, so the search is exact. The votes of the
nearest examples, weighted by closeness, give the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from photospark.llm.tables import Scratch, giving_back
from photospark.llm.words import NOT_LETTERS, text_slices
from photospark.session import ship_package

#: The most labelled rows that the examples are drawn from.
MAX_EXAMPLES = 20_000
#: A term counts if at least this share of its examples is toxic, with one more
#: example that is toxic at the overall rate. This asks as much of a term in a
#: small table or a rare language as in a large one.
TOXIC_SHARE = 0.8
#: Least log-likelihood ratio of a term. Four toxic examples and no other reach
#: it while fewer than 15 % of the examples are toxic. Where more are, words
#: found in toxic examples by chance would count without it.
TERM_EVIDENCE = 15.0
NEIGHBOURS = 15
#: Votes at cosine 0 for the rate among examples without any term. They keep a
#: weak likeness to a few toxic examples from deciding alone.
BASE_VOTES = 3
BLOCK = 64


def _term_counts(batches):
    """(term, n_toxic, n_clean): in how many examples of a batch each term occurs."""
    for batch in batches:
        toxic = batch.column(0).to_numpy(zero_copy_only=False) == 1
        for low, _, words in text_slices(batch.column(1), NOT_LETTERS):
            pairs = np.unique(np.stack([words.hashes(lower=True), np.repeat(
                np.arange(len(words.first) - 1), np.diff(words.first)).astype(np.uint64)], 1), axis=0)
            terms, at = np.unique(pairs[:, 0], return_inverse=True)
            hit = toxic[low + pairs[:, 1].astype(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms.view(np.int64)), pa.array(np.bincount(at, hit, len(terms)).astype(np.int64)),
                 pa.array(np.bincount(at, ~hit, len(terms)).astype(np.int64))], ["term", "n_toxic", "n_clean"])


def _vectors(texts, terms, idf):
    """(row, unit vector) of the texts that hold any of the terms."""
    for low, _, words in text_slices(texts, NOT_LETTERS):
        hashes = words.hashes(lower=True)
        at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
        hits = np.flatnonzero(terms[at] == hashes) if len(terms) else np.zeros(0, np.int64)
        if len(hits):
            rows, place = np.unique(np.searchsorted(words.first, hits, side="right") - 1, return_inverse=True)
            counts = np.zeros((len(rows), len(terms)))
            np.add.at(counts, (place, at[hits]), 1)
            weights = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * idf
            yield from zip(low + rows, weights / np.linalg.norm(weights, axis=1, keepdims=True))


@dataclass
class Examples:
    """Labelled examples with any of the terms, in an inverted index of blocks."""

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    base: float

    def nearest(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples (positions, cosines), ties by position."""
        used = np.flatnonzero(vector)
        bound = self.bounds[:, used] @ vector[used]
        found, cosines, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(found) == NEIGHBOURS and bound[block] < least - 1e-12:
                break
            rows = slice(block * BLOCK, (block + 1) * BLOCK)
            cosine = self.weights[rows, used] @ vector[used]
            found = np.concatenate([found, np.arange(rows.start, rows.start + len(cosine))])
            cosines = np.concatenate([cosines, cosine])
            best = np.lexsort((found, -np.round(cosines, 12)))[:NEIGHBOURS]
            found, cosines = found[best], cosines[best]
            least = cosines[-1]
        some = cosines > 0
        return found[some], cosines[some]

    def score(self, vector: np.ndarray) -> tuple[float, np.ndarray]:
        """Share of toxic votes, with ``BASE_VOTES`` for the rate among examples without any term."""
        found, cosines = self.nearest(vector)
        votes = 1 / (1.05 - np.minimum(cosines, 1))
        return float((votes @ self.toxic[found] + BASE_VOTES * self.base) / (votes.sum() + BASE_VOTES)), self.ids[found]


def learn_examples(examples: DataFrame) -> Examples:
    """Index labelled rows (doc_id, toxic, text); at most ``MAX_EXAMPLES`` are expected."""
    ship_package(examples.sparkSession)
    scratch = Scratch(examples.sparkSession, "toxicity")
    examples = scratch.save(examples.where("toxic is not null").select("doc_id", "toxic", "text"))
    size = examples.agg(F.count("*"), F.coalesce(F.sum((F.col("toxic") == 1).cast("int")), F.lit(0))).first()
    n, n_toxic = int(size[0]), int(size[1])
    counts = (examples.select("toxic", "text").mapInArrow(_term_counts, "term long, n_toxic long, n_clean long")
              .groupBy("term").agg(F.sum("n_toxic").alias("a"), F.sum("n_clean").alias("b")))
    share = max(n_toxic, 1) / max(n, 1)
    both = F.col("a") + F.col("b")
    part = lambda k, p: F.when(k > 0, k * F.ln(k / (both * p))).otherwise(0.0)
    evidence = 2 * (part(F.col("a"), F.lit(share)) + part(F.col("b"), F.lit(max(1 - share, 1e-9))))
    chosen = counts.where((F.col("a") > both * share) & (evidence >= TERM_EVIDENCE)
                          & ((F.col("a") + share) / (both + 1) >= TOXIC_SHARE)).toArrow()
    terms = chosen["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    frequency = chosen["a"].to_numpy() + chosen["b"].to_numpy()
    terms, idf = terms[order], np.log((1 + n) / (1 + frequency[order])) + 1

    def index(batches):
        for batch in batches:
            rows = list(_vectors(batch.column(2), terms, idf))
            at = pa.array([int(r) for r, _ in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array([v for _, v in rows], pa.list_(pa.float32()))],
                ["doc_id", "toxic", "vector"])
    found = examples.mapInArrow(index, "doc_id long, toxic int, vector array<float>").toArrow()
    ids, toxic = found["doc_id"].to_numpy(), found["toxic"].to_numpy() == 1
    # Into one matrix, without a second copy of all vectors.
    weights, low = np.zeros((len(found), len(terms)), dtype=np.float32), 0
    for chunk in found["vector"].chunks:
        weights[low:low + len(chunk)] = chunk.flatten().to_numpy().reshape(len(chunk), len(terms))
        low += len(chunk)
    del found
    # Similar examples lie together, which makes the bounds of the blocks tight.
    order = np.lexsort((ids, toxic, weights.argmax(1) if weights.size else np.zeros(len(ids))))
    ids, toxic, weights = ids[order], toxic[order], weights[order]
    bounds = [weights[i:i + BLOCK].max(0) for i in range(0, len(weights), BLOCK)]
    return Examples(terms, idf, ids, toxic, weights,
                    np.stack(bounds) if bounds else np.zeros((0, len(terms))),
                    (n_toxic - int(toxic.sum())) / max(n - len(ids), 1))


def with_toxicity(docs: DataFrame, examples: Examples, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``evidence`` (doc_ids of the nearest examples) to every row.

    The whole text is read. Texts that are null, empty or without any telling
    term get the rate of toxic examples among those without such a term.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model, at = spark.sparkContext.broadcast(examples), docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType()),
                           T.StructField("evidence", T.ArrayType(T.LongType()))])

    def run(batches):
        known: dict[bytes, tuple] = {}
        for batch in batches:
            score = np.full(batch.num_rows, model.value.base)
            evidence: list = [[]] * batch.num_rows
            for row, vector in _vectors(batch.column(at), model.value.terms, model.value.idf):
                key = vector.tobytes()
                if key not in known:
                    if len(known) > 20_000:
                        known.clear()
                    known[key] = model.value.score(vector)
                score[row], evidence[row] = known[key]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array(evidence, pa.list_(pa.int64()))], schema.names)
    return docs.mapInArrow(giving_back(run), schema)


def labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of at most ``MAX_EXAMPLES`` labelled rows outside the held-out third, chosen by a hash of doc_id."""
    chosen = (labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES).dropDuplicates(["doc_id"]))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out():
    """Marks the third of the documents whose labels are never learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents with a score below ``threshold``, with all their columns."""
    model = learn_examples(labelled_examples(docs, labels))
    named = docs.toDF(*[f"_{i}" if c in ("toxicity", "evidence") else c for i, c in enumerate(docs.columns)])
    return with_toxicity(named, model).where(F.col("toxicity") < threshold).select(*named.columns).toDF(*docs.columns)


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Score every document; labels are learned outside the held-out third only."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_examples(labelled_examples(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "evidence")
