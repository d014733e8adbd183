"""Similarity join of documents on word shingles, as a blocked sparse matrix product.

Think of a matrix with a row for each document and a column for each shingle.
Its product with its own transpose holds the number of shingles that any two
documents share. Only few entries matter, so the product is done in blocks:

1. Documents with equal shingle sets become one row.
2. Pairs that can't reach the similarity are discarded: similar sets must agree
   in a whole column block (:mod:`photospark.llm.blocks`). Of the rows that agree
   in one, pairs whose sketches differ too much only share a passage and are
   discarded too. The pairs left over form neighbourhoods.
3. Each neighbourhood is cut into tiles of bounded size. A task multiplies two
   tiles, accumulates the overlap counts and keeps the pairs above the bound.
   It returns link counts and a spanning forest, never the pairs themselves.
4. The forests of all tiles are joined into groups.

No pair of similar documents is lost, and no group has to fit into one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photospark.llm.blocks import block_signatures, may_be_similar, sketches, sorted_sets
from photospark.llm.tables import Scratch, connected_components, giving_back, rows_that_may_match
from photospark.llm.words import mix, shingles, text_slices
from photospark.session import ship_package

#: Shingles found in more documents than this are left out of the column blocks
#: (not out of the overlap counts), the most frequent ones first.
FREQUENT_DOCS = 64
MOST_FREQUENT = 1_000_000
#: Shingles that a task counts at a time to find frequent ones.
COUNTED_SHINGLES = 4_000_000
#: Signatures that a task holds at a time.
HELD_SIGNATURES = 500_000
#: Up to this many rows that agree in a block are compared as pairs. More of them
#: stay together and are compared in tiles.
PAIRED_ROWS = 64
#: Shingles in a tile; a task holds two tiles.
TILE_SHINGLES = 1_000_000
#: Rows in a tile. Its dense product grows with their square.
TILE_ROWS = 4_000
#: Columns with at most this many documents are multiplied as pairs, others as dense columns.
SPARSE_COLUMN = 16


def _sets(texts, width):
    """(first row, row after the last, sets, first positions) for slices of a text column."""
    for low, high, words in text_slices(texts):
        values, first = shingles(words.hashes(lower=True), words.first, width)
        yield low, high, *sorted_sets(values, first)


def _digests(values, first):
    """One 64-bit hash for each set; 0 for an empty one."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(mix(values + np.uint64(1)), out=total[1:])
    return np.where(np.diff(first) > 0, mix(total[first[1:]] - total[first[:-1]]), np.uint64(0)).view(np.int64)


def _profiles(width):
    names = ["doc_id", "n_shingles", "node", "sketch", "shingle", "n_docs"]

    def often(found):
        """Shingles, by their first 32 bits, that several of the last documents have."""
        heads = np.concatenate(found)
        heads.sort()
        at = np.flatnonzero(np.concatenate([[True], heads[1:] != heads[:-1]]))
        counts = np.diff(np.append(at, len(heads)))
        many = counts >= 3
        none = pa.nulls(int(many.sum()), pa.int64())
        return pa.RecordBatch.from_arrays(
            [none, none, none, pa.nulls(len(none), pa.binary()), pa.array(heads[at[many]].astype(np.int64)),
             pa.array(counts[many])], names)

    def run(batches):
        found, held = [], 0
        for batch in batches:
            ids = batch.column(0)
            for low, high, values, first in _sets(batch.column(1), width):
                size = high - low
                found.append((values >> np.uint64(32)).astype(np.uint32))
                held += len(values)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(low, size), pa.array(np.diff(first)), pa.array(_digests(values, first)),
                     sketches(values, first), pa.nulls(size, pa.int64()), pa.nulls(size, pa.int64())], names)
                if held > COUNTED_SHINGLES:
                    yield often(found)
                    found, held = [], 0
        if held:
            yield often(found)
    return run


def _combined(nodes, signatures):
    """Signatures of some sets, each once, so that copies are not shuffled."""
    node, signature = np.concatenate(nodes), np.concatenate(signatures)
    order = np.lexsort((node, signature))
    node, signature = node[order], signature[order]
    again = np.zeros(len(node), dtype=bool)
    again[1:] = (signature[1:] == signature[:-1]) & (node[1:] == node[:-1])
    return pa.RecordBatch.from_arrays([pa.array(signature[~again]), pa.array(node[~again])], ["signature", "node"])


def _postings(width, percent, frequent):
    def run(batches):
        nodes, signatures, held = [], [], 0
        for batch in batches:
            for _, _, values, first in _sets(batch.column(0), width):
                owner, signature = block_signatures(values, first, percent, frequent.value)
                signatures.append(signature.view(np.int64))
                nodes.append(_digests(values, first)[owner])
                held += len(owner)
                if held > HELD_SIGNATURES:
                    yield _combined(nodes, signatures)
                    nodes, signatures, held = [], [], 0
        if held:
            yield _combined(nodes, signatures)
    return run


def _candidates(batches):
    """Pairs (a, b, chained) of rows with a common signature, from rows sorted by signature and node.

    Small groups give all their pairs. In larger ones each row is chained to the one before.
    """
    def paired(signature, node):
        start = np.flatnonzero(np.diff(signature, prepend=signature[:1] ^ 1))
        count = np.diff(np.append(start, len(node)))
        pairs = [np.zeros((0, 2), dtype=np.int64)]
        for size in np.unique(count[(count > 1) & (count <= PAIRED_ROWS)]):
            a, b = np.triu_indices(size, 1)
            rows = start[count == size][:, None]
            pairs.append(np.stack([node[rows + a].ravel(), node[rows + b].ravel()], 1))
        chained = np.repeat(count > PAIRED_ROWS, count)
        chained[start] = False
        at = np.flatnonzero(chained)
        return np.concatenate(pairs), np.stack([node[at - 1], node[at]], 1)

    def told(pairs, chained):
        pairs = np.unique(pairs, axis=0)
        return pa.RecordBatch.from_arrays(
            [pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy()), pa.array(np.full(len(pairs), chained))],
            ["a", "b", "chained"])

    signature = node = np.zeros(0, dtype=np.int64)
    for batch in batches:
        signature = np.concatenate([signature, batch.column(0).to_numpy()])
        node = np.concatenate([node, batch.column(1).to_numpy()])
        if not len(node):
            continue
        new = np.ones(len(node), dtype=bool)
        new[1:] = (signature[1:] != signature[:-1]) | (node[1:] != node[:-1])
        signature, node = signature[new], node[new]
        # The last group may go on in the next batch. If it is large already, its last rows are enough.
        last = int(np.searchsorted(signature, signature[-1]))
        for pairs, chained in zip(paired(signature[:last], node[:last]), (False, True)):
            yield told(pairs, chained)
        signature, node = signature[last:], node[last:]
        if len(node) > 2 * PAIRED_ROWS:
            yield told(paired(signature, node)[1], True)
            signature, node = signature[-PAIRED_ROWS - 1:], node[-PAIRED_ROWS - 1:]
    for pairs, chained in zip(paired(signature, node), (False, True)):
        yield told(pairs, chained)


def _close(percent):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                sizes = [batch.column(k).to_numpy() for k in (2, 3)]
                good = may_be_similar(*sizes, batch.column(4), batch.column(5), percent)
                yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(good))
    return run


def linked_roots(n, a, b):
    """The smallest index that each of n points reaches through links (a, b)."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        after = label.copy()
        for side in (a, b, label[a], label[b]):
            np.minimum.at(after, side, low)
        after = after[after]
        if (after == label).all():
            break
        label = after
    return label


def overlaps(column: np.ndarray, row: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, shared columns) for all rows a < b of a group that share one.

    The incidence matrix is given by its filled cells, each row's columns
    without repeats. ``group`` is each row's group; columns are distinct
    between groups. Pairs are counted within this block of the matrix only.
    """
    n = len(group)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    at = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]])) if len(column) else np.zeros(0, np.int64)
    count = np.diff(np.append(at, len(column)))
    keys, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in range(2, SPARSE_COLUMN + 1):
        start = at[count == size]
        if len(start):
            docs = np.sort(row[start[:, None] + np.arange(size)], axis=1)
            a, b = np.triu_indices(size, 1)
            key, times = np.unique((docs[:, a] * n + docs[:, b]).ravel(), return_counts=True)
            keys.append(key)
            weights.append(times)
    dense = np.flatnonzero(count > SPARSE_COLUMN)
    owner = group[row[at[dense]]] if len(dense) else dense
    for which in np.unique(owner):
        docs = np.flatnonzero(group == which)
        columns = dense[owner == which]
        product = np.zeros((len(docs), len(docs)), dtype=np.float32)
        step = max(1, (32 << 20) // (4 * len(docs)))
        for low in range(0, len(columns), step):
            part = columns[low:low + step]
            matrix = np.zeros((len(docs), len(part)), dtype=np.float32)
            cells = np.repeat(at[part] - np.cumsum(count[part]) + count[part], count[part]) + np.arange(count[part].sum())
            matrix[np.searchsorted(docs, row[cells]), np.repeat(np.arange(len(part)), count[part])] = 1
            product += matrix @ matrix.T
        a, b = np.nonzero(np.triu(product, 1))
        keys.append(docs[a] * n + docs[b])
        weights.append(product[a, b].astype(np.int64))
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    shared = np.bincount(place, np.concatenate(weights), len(key)).astype(np.int64)
    return key // max(n, 1), key % max(n, 1), shared


def _multiply(width, percent):
    """Links within a group of tiles: rows (node, root, n_links), the root being the smallest linked node."""
    def run(table: pa.Table) -> pa.Table:
        values, sizes, rows = [], [], []
        wanted = table["node"].to_numpy()
        for low, high, found, first in _sets(table["text"], width):
            # A repeated doc_id may have brought other texts along.
            good = _digests(found, first) == wanted[low:high]
            values.append(found[np.repeat(good, np.diff(first))])
            sizes.append(np.diff(first)[good])
            rows.append(np.flatnonzero(good) + low)
        sizes, rows = np.concatenate(sizes), np.concatenate(rows)
        node, copies = wanted[rows], table["copies"].to_numpy()[rows]
        tile = table["tile"].to_numpy()[rows]
        _, group = np.unique(table["component"].to_numpy()[rows], return_inverse=True)
        _, keep = np.unique(node, return_index=True)
        once = np.zeros(len(node), dtype=bool)
        once[keep] = True
        row = np.repeat(np.arange(len(node)), sizes)
        cells = once[row]
        column = mix(np.concatenate(values) ^ mix(group[row].astype(np.uint64) + np.uint64(7)))
        a, b, shared = overlaps(column[cells], row[cells], group)
        pair = table["pair"][0].as_py()
        linked = 100 * shared >= percent * (sizes[a] + sizes[b] - shared)
        if pair:  # two different tiles: links within one are counted elsewhere
            linked &= tile[a] != tile[b]
        a, b = a[linked], b[linked]
        links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
        root = linked_roots(len(node), a, b)
        some = links > 0
        return pa.table({"node": node[some], "root": node[root[some]], "n_links": links[some].astype(np.int64)})
    return run


def shingle_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                   percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are similar.

    Words are runs of non-white-space characters with A-Z in lower case. A
    document's set holds its distinct runs of ``width`` words; with fewer words
    the whole sequence is the only element. Two documents link when
    ``100 * shared >= percent * all`` distinct elements of both.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable through links, itself
    included) and ``n_links`` (other rows linked directly). A text that is null
    or has no words has an empty set and links with nothing. Repeated rows link
    with each other. Rows without doc_id keep a null component and link with
    nothing. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "shingle-groups")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    profiles = scratch.save(docs.mapInArrow(
        giving_back(_profiles(width)), "doc_id long, n_shingles long, node long, sketch binary, shingle long, n_docs long"))
    rows = profiles.where("n_shingles is not null")
    frequent = (profiles.where("shingle is not null").groupBy("shingle").agg(F.sum("n_docs").alias("n"))
                .where(F.col("n") > FREQUENT_DOCS).orderBy(F.desc("n")).limit(MOST_FREQUENT).select("shingle").toArrow()["shingle"])
    frequent = spark.sparkContext.broadcast(np.sort(frequent.to_numpy().astype(np.uint32)))

    sets = rows.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n"))
    postings = docs.where("doc_id is not null").select("text").mapInArrow(
        giving_back(_postings(width, percent, frequent)), "signature long, node long")
    pairs = scratch.save(postings.repartition("signature").sortWithinPartitions("signature", "node").mapInArrow(
        giving_back(_candidates), "a long, b long, chained boolean"))
    sketch = scratch.save(rows.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")))
    for side in ("a", "b"):
        of_side = sketch.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}"))
        compared = (pairs.where("not chained").select("a", "b").distinct() if side == "a" else compared).join(of_side, side)
    close = compared.select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b").mapInArrow(_close(percent), "a long, b long")
    near = close.unionByName(pairs.where("chained").select("a", "b"))
    near = connected_components(near, scratch)

    members = scratch.save(near.join(sets, "node"))
    tiles = members.groupBy("component").agg(F.ceil(F.greatest(
        F.sum("n") / TILE_SHINGLES, F.count("*") / TILE_ROWS)).alias("tiles"))
    bins = int(members.agg(F.sum("n")).first()[0] or 0) // TILE_SHINGLES + 1
    small = F.col("tiles") == 1
    tile = F.when(small, F.lit(0)).otherwise(F.pmod(F.xxhash64("node"), "tiles"))
    other = F.explode(F.when(small, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    work = (members.join(tiles, "component").withColumn("tile", tile.cast("long")).withColumn("other", other)
            .withColumn("pair", F.col("tile") != F.col("other"))
            .withColumn("task", F.when(small, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(
                F.xxhash64("component", F.least("tile", "other"), F.greatest("tile", "other"))))
            .select("doc_id", "node", "component", "copies", "tile", "pair", "task"))
    texts = rows_that_may_match(docs, "doc_id", members.select("doc_id"))
    linked = scratch.save(work.join(texts, "doc_id").groupBy("task", "pair").applyInArrow(
        _multiply(width, percent), "node long, root long, n_links long"))

    joined = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")), scratch)
    grouped = joined.join(sets.select("node", "doc_id"), "node")
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    links = linked.groupBy("node").agg(F.sum("n_links").alias("others"))
    found = joined.join(smallest, "component").join(links, "node").select("node", "component_id", "others")
    found = sets.select("node", "copies", F.col("doc_id").alias("own")).join(found, "node", "left")
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return rows.select("doc_id", "n_shingles", "node").join(scratch.save(found), "node", "left").select(
        "doc_id", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.coalesce("component_id", "own")).alias("component_id"),
        F.when(alone, F.lit(0).cast("long")).otherwise(F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group: the one with the smallest doc_id, once.

    Different texts with the same doc_id are different documents. Rows without
    doc_id can't be told apart and all stay.
    """
    keyed = docs.where("doc_id is not null").withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = shingle_groups(keyed, doc_id="_key", width=width, percent=percent).select(
        F.col("doc_id").alias("_key"), "component_id").distinct()
    kept = (groups.join(keyed.select("_key", "doc_id").distinct(), "_key").groupBy("component_id")
            .agg(F.min(F.struct("doc_id", "_key")).alias("first")).select("first._key"))
    named = keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
    return named.unionByName(docs.where("doc_id is null")).select(docs.columns)


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Groups of near-copies among all documents: 4-word shingles, 85 % in common."""
    return shingle_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=4, percent=85)
