"""Cutting each catalog file into output chunks of bounded size.

A file of N rows, ordered by its row index, is cut into ``k = ceil(N / rows)``
chunks of ``ceil(N / k)`` consecutive rows, the last taking the rest; so 360,000
rows with a limit of 150,000 give three chunks of 120,000, and ten rows with a
limit of 4 give 4, 4 and 2. Chunk ``j`` of ``a/b/name.ext`` is written as
``name-part<j>.hdf5``.

Positions are computed without ever gathering a file into one task: row
indexes are counted per (file, index) with map-side combining, prefix sums run
over fixed-width index buckets, and the running sum inside a bucket covers at
most ``bucket_rows`` keys. Whole-row copies share an index; they take
consecutive positions, and a group of copies that straddles a chunk edge is
split between the chunks exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photospark.session import materialize

DEFAULT_ROWS = 150_000
DEFAULT_BUCKET_ROWS = 1 << 20
CHUNK_EXTENSION = ".hdf5"


def base_name(source) -> F.Column:
    """File name without folders and without its last extension."""
    src = F.col(source) if isinstance(source, str) else source
    name = F.regexp_extract(src, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.[^.]*$", "")


def output_name(source, chunk, extension: str = CHUNK_EXTENSION) -> F.Column:
    """``{base name}-part{chunk}{extension}`` for a file and a chunk index."""
    chunk = F.col(chunk) if isinstance(chunk, str) else chunk
    return F.concat(base_name(source), F.lit("-part"), chunk.cast("string"),
                    F.lit(extension))


def _chunk_size(n_rows, rows: int):
    """(k, size) columns for N rows: k chunks of ``ceil(N / k)`` rows."""
    k = F.ceil(n_rows / F.lit(rows)).cast("long")
    size = F.ceil(n_rows / k).cast("long")
    return k, size


def source_counts(df: DataFrame) -> DataFrame:
    """Rows per source, copies included: (source, n_rows)."""
    return df.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"))


def chunk_plan(df: DataFrame, rows: int = DEFAULT_ROWS,
               extension: str = CHUNK_EXTENSION) -> DataFrame:
    """One row per output chunk: (source, chunk, n_rows, output_name)."""
    if rows <= 0:
        raise ValueError("rows must be positive")
    counts = source_counts(df)
    k, size = _chunk_size(F.col("n_rows"), rows)
    plan = (counts.select("source", "n_rows", k.alias("_k"), size.alias("_size"))
            .select("source", "n_rows", "_k", "_size",
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("_k") - 1)).alias("chunk")))
    last = F.col("n_rows") - (F.col("_k") - 1) * F.col("_size")
    return plan.select(
        "source", "chunk",
        F.when(F.col("chunk") == F.col("_k") - 1, last).otherwise(F.col("_size")).alias("n_rows"),
        output_name("source", "chunk", extension).alias("output_name"))


def key_positions(df: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Position of the first row of each (source, row_index) key.

    Returns (source, row_index, copies, first_pos, n_rows): ``copies`` rows
    share the key and occupy positions ``first_pos .. first_pos + copies - 1``
    of their source, which has ``n_rows`` rows in all.
    """
    keys = (df.select("source", "row_index")
            .groupBy("source", "row_index").agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("_bucket", F.floor(F.col("row_index") / F.lit(bucket_rows)).cast("long")))
    # One row per (source, bucket): small, its window runs per source over
    # at most N / bucket_rows rows.
    buckets = keys.groupBy("source", "_bucket").agg(F.sum("copies").alias("_in_bucket"))
    by_source = Window.partitionBy("source")
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    buckets = buckets.select(
        "source", "_bucket",
        F.coalesce(F.sum("_in_bucket").over(before), F.lit(0)).alias("_offset"),
        F.sum("_in_bucket").over(by_source).alias("n_rows"))
    in_bucket = Window.partitionBy("source", "_bucket").orderBy("row_index").rowsBetween(
        Window.unboundedPreceding, -1)
    return (keys.join(buckets, ["source", "_bucket"])
            .select("source", "row_index", "copies", "n_rows",
                    (F.col("_offset") + F.coalesce(F.sum("copies").over(in_bucket), F.lit(0)))
                    .alias("first_pos")))


def _split_copies(df: DataFrame, straddle: DataFrame) -> DataFrame:
    """Rows of key groups that straddle chunk edges, split exactly between the chunks.

    ``straddle`` has (source, row_index, first_pos, copies, _size, _c0, _c1).
    """
    split = straddle.select("source", "row_index", "first_pos", "copies", "_size",
                            F.explode(F.sequence("_c0", "_c1")).alias("chunk"))
    lo = F.greatest(F.col("first_pos"), F.col("chunk") * F.col("_size"))
    hi = F.least(F.col("first_pos") + F.col("copies"), (F.col("chunk") + 1) * F.col("_size"))
    split = split.select("source", "row_index", "chunk", (hi - lo).alias("_n"))
    # One representative per straddling key (copies are equal rows), repeated
    # once per position it holds in each chunk; no chunk gets more than
    # ``rows`` repeats of one key.
    one_copy = (df.join(F.broadcast(straddle.select("source", "row_index")), ["source", "row_index"],
                        "left_semi")
                .dropDuplicates(["source", "row_index"]))
    return (one_copy.join(split, ["source", "row_index"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))))
            .drop("_copy", "_n"))


def assign_chunks(df: DataFrame, rows: int = DEFAULT_ROWS,
                  extension: str = CHUNK_EXTENSION,
                  bucket_rows: int = DEFAULT_BUCKET_ROWS,
                  max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Add ``chunk`` and ``output_name`` to every row of a catalog.

    ``df`` needs ``source`` and ``row_index``; rows with equal values of both
    must be whole-row copies. The output has exactly the input rows.

    A file of at most ``rows`` rows is one chunk, so only the rows of larger
    files need positions: per-file counts are written once (one row per file)
    and the larger files, at most ``N / rows`` of them, are picked out with a
    broadcast semi-join.
    """
    if rows <= 0:
        raise ValueError("rows must be positive")
    counts = materialize(source_counts(df.select("source")), "chunk-counts")
    big = counts.filter(F.col("n_rows") > rows).select("source")
    n_big = big.count()
    whole = df.withColumn("chunk", F.lit(0).cast("long"))
    if n_big == 0:
        return whole.withColumn("output_name", output_name("source", "chunk", extension))
    big = F.broadcast(big) if n_big <= max_broadcast_rows else big
    single_chunk = df.join(big, "source", "left_anti").withColumn("chunk", F.lit(0).cast("long"))
    split = _assign_positions(df.join(big, "source", "left_semi"), rows, bucket_rows, max_broadcast_rows)
    out = single_chunk.unionByName(split)
    return out.withColumn("output_name", output_name("source", "chunk", extension))


def _assign_positions(df: DataFrame, rows: int, bucket_rows: int,
                      max_broadcast_rows: int) -> DataFrame:
    """``chunk`` of every row of files larger than one chunk.

    Positions are computed on the two key columns only. A chunk is then a
    contiguous range of row indexes, so the wide rows find their chunk by a
    broadcast join with the table of chunk ranges (one row per output file)
    and never shuffle. A row's chunk lies between ``row_index / size`` and
    ``(row_index + extra copies before it) / size``; sources whose copies would
    make that window wide, and tables of ranges too large to broadcast, fall
    back to joining the per-key table by shuffle.
    """
    pos = key_positions(df, bucket_rows)
    k, size = _chunk_size(F.col("n_rows"), rows)
    pos = pos.select("source", "row_index", "copies", "first_pos", size.alias("_size"))
    first_chunk = F.floor(F.col("first_pos") / F.col("_size")).cast("long")
    last_chunk = F.floor((F.col("first_pos") + F.col("copies") - 1) / F.col("_size")).cast("long")
    pos = pos.select("*", first_chunk.alias("_c0"), last_chunk.alias("_c1"))
    single = pos.filter(F.col("_c0") == F.col("_c1"))
    cols = ["source", "chunk", "_lo", "_hi", "row_index", "first_pos", "copies", "_size", "_extra",
            "_c0", "_c1"]

    def tagged(frame, tag):
        present = set(frame.columns)
        return frame.select(F.lit(tag).alias("_t"), *[
            (F.col(c) if c in present else F.lit(None)).cast("string" if c == "source" else "long").alias(c)
            for c in cols])

    # The three small tables (per source, per chunk, per straddling key) in one
    # pass over the key positions, written together to the shared checkpoint folder.
    sources = pos.groupBy("source").agg(F.first("_size").alias("_size"),
                                        F.sum(F.col("copies") - 1).alias("_extra"))
    ranges = single.groupBy("source", F.col("_c0").alias("chunk")).agg(
        F.min("row_index").alias("_lo"), F.max("row_index").alias("_hi"))
    straddle = pos.filter(F.col("_c0") != F.col("_c1"))
    small = materialize(
        tagged(sources, "s").unionByName(tagged(ranges, "r")).unionByName(tagged(straddle, "x")),
        "chunk-ranges")
    sizes = {r["_t"]: r["n"] for r in small.groupBy("_t").agg(F.count(F.lit(1)).alias("n")).collect()}
    sources = small.filter(F.col("_t") == "s").select("source", "_size", "_extra")
    ranges = small.filter(F.col("_t") == "r").select("source", "chunk", "_lo", "_hi")
    straddle = small.filter(F.col("_t") == "x").select("source", "row_index", "first_pos", "copies",
                                                       "_size", "_c0", "_c1")
    n_hot = sources.filter(F.col("_extra") >= 4 * F.col("_size")).count() if sizes.get("s") else 0
    if max(sizes.values(), default=0) <= max_broadcast_rows:
        # Window of candidate chunks: at most 5 when extra copies < 4 chunk sizes.
        cool = sources.filter(F.col("_extra") < 4 * F.col("_size"))
        plain = df.join(F.broadcast(straddle.select("source", "row_index")), ["source", "row_index"],
                        "left_anti")
        out = (plain.join(F.broadcast(cool), "source")
               .withColumn("chunk", F.explode(F.sequence(
                   F.floor(F.col("row_index") / F.col("_size")).cast("long"),
                   F.floor((F.col("row_index") + F.col("_extra")) / F.col("_size")).cast("long"))))
               .join(F.broadcast(ranges), ["source", "chunk"])
               .filter((F.col("row_index") >= F.col("_lo")) & (F.col("row_index") <= F.col("_hi")))
               .drop("_size", "_extra", "_lo", "_hi"))
        if n_hot:
            hot = sources.filter(F.col("_extra") >= 4 * F.col("_size")).select("source")
            heavy = (plain.join(F.broadcast(hot), "source", "left_semi")
                     .join(single.select("source", "row_index", F.col("_c0").alias("chunk")),
                           ["source", "row_index"]))
            out = out.unionByName(heavy)
    else:
        out = df.join(single.select("source", "row_index", F.col("_c0").alias("chunk")),
                      ["source", "row_index"])
    if sizes.get("x"):
        out = out.unionByName(_split_copies(df, straddle))
    return out
