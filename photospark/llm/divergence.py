"""How much the sources of a language differ in their words: a three-dimensional cube of tasks.

Comparing every pair of groups over every term is a cube of (group, group,
term). It is cut into cells of (block of groups, block of groups, block of
terms). A cell's task gets the two slices of the table of shares that it needs,
so a slice is copied to each cell that it meets, and adds up the divergences of
its pairs over its terms. A last sum runs along the term axis. No task holds
all terms of a group or all groups of a term.

A group's share of a term is in billionths, and all sums are in whole numbers,
so the results don't depend on how the work is cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from photospark.llm.tables import Scratch
from photospark.llm.token_ids import spans
from photospark.llm.words import text_slices
from photospark.session import ship_package

#: Everything in ASCII but letters.
NO_TERM = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of text that are counted together.
SLICE = 4 << 20
#: About so many groups and terms make up a block.
GROUPS, TERMS = 64, 8192


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of each term, from ``lang``, ``source`` and ``text``.

    A term is a run of letters, A-Z in lower case; every character outside ASCII counts as a letter.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            keys = pa.StructArray.from_arrays(batch.columns[:2], ["lang", "source"])
            group = np.unique([f"{len(k['lang'])} {k['lang']}{k['source']}" for k in keys.to_pylist()], return_inverse=True)[1]
            for low, high, words in text_slices(batch.column(2), NO_TERM, SLICE):
                row = np.repeat(np.arange(low, high), np.diff(words.first))
                if not len(row):
                    continue
                # Sorted by group, term and row, in one key for the first two.
                key = words.hashes(lower=True) * np.uint64(2 * int(group.max()) + 3) + group[row].astype(np.uint64)
                order = np.argsort(key, kind="stable")
                key, row = key[order], row[order]
                new = np.concatenate([[True], key[1:] != key[:-1]])
                at = np.flatnonzero(new)
                new[1:] |= row[1:] != row[:-1]
                sample = order[at]
                size = words.ends[sample] - words.starts[sample]
                data = _LOWER[words.data[spans(words.starts[sample], size)]]
                terms = pa.Array.from_buffers(pa.large_string(), len(at), [
                    None, pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int64)), pa.py_buffer(data)])
                take = pa.array(row[at])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take), terms.cast(pa.string()),
                     pa.array(np.diff(np.append(at, len(key)))), pa.array(np.add.reduceat(new.astype(np.int64), at))],
                    ["lang", "source", "term", "n", "docs"])
    rows = docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str, terms: str) -> Column:
    """A term's share in billionths, one at least; every term counts as found twice more."""
    return F.expr(f"1 + cast(1000000000 as decimal(10, 0)) * cast({n} + 2 as decimal(20, 0)) "
                  f"div cast({total} + 2 * {terms} as decimal(20, 0))")


def divergence(p: str, q: str) -> Column:
    """Squared difference of two shares by their sum, rounded down."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _compare(table: pa.Table) -> pa.Table:
    """Divergences of the pairs of groups in one cell, over its terms.

    Rows without a term tell of each group the share of a term it doesn't have
    and how many terms the block holds; the others hold the shares it has.
    """
    head = table["term_no"].is_null().to_numpy()
    term = table["term_no"].fill_null(-1).to_numpy()
    group, shares = table["group_no"].to_numpy(), table["share"].to_numpy()
    groups, place = np.unique(group[head], return_index=True)
    none = shares[head][place]
    block = table["block"].to_numpy()[head][place]
    n_terms = int(table["n_terms"].fill_null(0).to_numpy().max())
    columns, column = np.unique(term[~head], return_inverse=True)
    matrix = np.repeat(none[:, None], len(columns), axis=1)
    matrix[np.searchsorted(groups, group[~head]), column] = shares[~head]
    same = table["first"][0].as_py() == table["second"][0].as_py()
    left, right, value = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a in np.flatnonzero(block == table["first"][0].as_py()):
        others = np.flatnonzero(groups > groups[a]) if same else np.flatnonzero(block != block[a])
        total = (n_terms - len(columns)) * ((none[a] - none[others]) ** 2 // (none[a] + none[others]))
        total += ((matrix[a] - matrix[others]) ** 2 // (matrix[a] + matrix[others])).sum(axis=1)
        left.append(np.full(len(others), groups[a]))
        right.append(groups[others])
        value.append(total)
    return pa.table({"a": np.concatenate(left), "b": np.concatenate(right), "value": np.concatenate(value)})


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, groups_in_block: int = GROUPS,
                      terms_in_block: int = TERMS) -> DataFrame:
    """Compare the sources of each language by their terms.

    Terms in fewer than ``min_docs`` documents of a language are left out.
    Returns (lang, source, part, item, value, rank). Rows with part ``pair``
    give the divergence of a source from each other one (item) of its language.
    Rows with part ``term`` give its ``top`` terms that it uses more than the
    whole language does. Ranks go from the highest value; equal ones in the
    order of the items' bytes. Null languages, sources and texts count as
    empty; a source without terms is compared too; a language whose documents
    share no term has pairs of value 0. Repeated rows count each. Other columns
    are ignored. An empty table gives an empty one.
    """
    scratch = Scratch(docs.sparkSession, "divergence")
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = scratch.save(term_counts(docs))
    kept = scratch.save(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                        .where(F.col("docs") >= min_docs).drop("docs").withColumn("term_no", F.monotonically_increasing_id()))
    # A row for each language and for each source of one.
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    used = scratch.save(counts.join(kept, ["lang", "term"]).drop("docs"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"])
    n_blocks = F.ceil(F.count("*").over(Window.partitionBy("lang")) / groups_in_block)
    groups = scratch.save(groups.withColumn("group_no", F.monotonically_increasing_id()).withColumn("blocks", n_blocks)
                          .withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
                          .withColumn("slabs", F.greatest(F.lit(1).cast("long"), F.ceil(F.col("terms") / terms_in_block))))
    slab = F.pmod(F.xxhash64("term"), "slabs").alias("slab")
    shares = used.join(groups, ["lang", "source"]).withColumn("share", share("n", "total", "terms"))

    # The slices: shares by group and term, and a head for each group in each slab of terms.
    sizes = kept.join(groups.select("lang", "slabs").distinct(), "lang").groupBy("lang", slab).agg(F.count("*").alias("n_terms"))
    heads = (groups.where("terms > 0").withColumn("slab", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slabs") - 1)))
             .join(sizes, ["lang", "slab"]).withColumn("share", F.expr("1 + 2000000000 div (total + 2 * terms)"))
             .withColumn("term_no", F.lit(None).cast("long")))
    wanted = ["lang", "slab", "group_no", "block", "blocks", "share"]
    slices = heads.select(*wanted, "term_no", "n_terms").unionByName(
        shares.withColumn("slab", slab).select(*wanted, "term_no", F.lit(None).cast("long").alias("n_terms")))
    cells = (slices.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")).drop("blocks", "other"))
    partial = cells.groupBy("lang", "first", "second", "slab").applyInArrow(_compare, "a long, b long, value long")
    values = partial.groupBy("a", "b").agg(F.sum("value").alias("value"))

    name = groups.select("lang", "source", "group_no")
    both = values.select(F.explode(F.array(F.struct("a", "b", "value"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "value"))).alias("v"))
    pairs = (both.select(F.col("v.a").alias("group_no"), F.col("v.b").alias("item_no"), "v.value").join(name, "group_no")
             .join(name.select(F.col("group_no").alias("item_no"), F.col("source").alias("item")), "item_no"))
    silent = groups.where("terms = 0").select("lang", "source")
    silent = silent.join(silent.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.select("lang", "source", "item", "value").unionByName(silent.withColumn("value", F.lit(0).cast("long")))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(best))

    own = (shares.withColumn("lang_share", share("lang_n", "lang_total", "terms")).where("share > lang_share")
           .select("lang", "source", F.col("term").alias("item"), divergence("share", "lang_share").alias("value"))
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    return pairs.withColumn("part", F.lit("pair")).unionByName(own.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark, sf_dir: str) -> DataFrame:
    """Divergences between the sources of all documents, and the terms that mark each source."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
