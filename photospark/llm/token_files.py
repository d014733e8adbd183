"""Token ids of documents in compressed files: canonical Huffman codes of limited length.

The code lengths come from the counts of all ids in the corpus. A file holds
documents in ascending order of doc_id. Each document's bits start at a byte,
and a checkpoint tells the bit where every block of ``BLOCK`` ids starts, so
that blocks are decoded independently of each other, many at once, by looking
up the next ``MAX_BITS`` bits in a table.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photospark.llm.tables import Scratch
from photospark.llm.token_ids import spans, tokenizer_definition, word_encoder
from photospark.session import ship_package

#: Longest code. A read of four bytes must hold it wherever it starts.
MAX_BITS = 20
BLOCK = 256


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths up to ``limit`` for symbols by count (0 for unused ones), by package-merge."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        place = np.argsort(merged, kind="stable")
        levels.append(place < len(weights))
        merged = merged[place]
        packages = merged[0:len(merged) // 2 * 2:2] + merged[1::2][:len(merged) // 2]
    take = 2 * (len(used) - 1)
    for single in reversed(levels):
        leaves = int(single[:take].sum())
        lengths[order[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


@dataclass
class Codec:
    """Canonical codes: shorter ones first, then by id."""

    lengths: np.ndarray

    def __post_init__(self):
        used = np.flatnonzero(self.lengths)
        order = used[np.argsort(self.lengths[used], kind="stable")]
        size = self.lengths[order]
        steps = np.left_shift(1, MAX_BITS - size)
        first = np.cumsum(steps) - steps
        self.codes = np.zeros(len(self.lengths), dtype=np.uint64)
        self.codes[order] = first >> (MAX_BITS - size)
        self.table = np.zeros(1 << MAX_BITS, dtype=np.int64)
        self.table[:int(steps.sum())] = np.repeat(order << 6 | size, steps)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(bytes, first byte of each document, bit within the document where each block starts)."""
        size = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        row_end = np.cumsum(counts)
        row_start = row_end - counts
        n_bytes = (ends[row_end] - ends[row_start] + 7) // 8
        first = np.concatenate([[0], np.cumsum(n_bytes)])
        bit = ends[:-1] + np.repeat(8 * first[:-1] - ends[row_start], counts)
        value = self.codes[ids] << (64 - (bit & 31) - size).astype(np.uint64)
        word = bit >> 5
        out = np.zeros(int(first[-1]) // 4 + 3, dtype=np.uint64)
        if len(ids):
            new = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            out[word[new]] += np.add.reduceat(value >> np.uint64(32), new)
            out[word[new] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), new)
        blocks = -(-counts // BLOCK)
        at = np.repeat(row_start, blocks) + BLOCK * spans(np.zeros(len(blocks), np.int64), blocks)
        return (out.astype(">u4").view(np.uint8)[:first[-1]], first,
                (bit[at] - np.repeat(8 * first[:-1], blocks)).astype(np.int32))

    def decode(self, data: np.ndarray, first: np.ndarray, counts: np.ndarray, checkpoints: np.ndarray) -> np.ndarray:
        """The ids of all documents in a row, decoding every block at the same time."""
        padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint32)
        window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        blocks = -(-counts // BLOCK)
        number = spans(np.zeros(len(blocks), np.int64), blocks)
        size = np.minimum(np.repeat(counts, blocks) - BLOCK * number, BLOCK)
        to = np.repeat(np.cumsum(counts) - counts, blocks) + BLOCK * number
        order = np.argsort(-size, kind="stable")
        size, to = size[order], to[order]
        bit = (checkpoints + np.repeat(8 * first[:len(blocks)], blocks))[order]
        out = np.zeros(int(counts.sum()), dtype=np.uint32)
        active = np.searchsorted(-size, -np.arange(BLOCK), side="left")
        for step in range(BLOCK):
            n = active[step]
            if not n:
                break
            now = bit[:n]
            found = self.table[(window[now >> 3] >> (32 - MAX_BITS - (now & 7)).astype(np.uint32)) & ((1 << MAX_BITS) - 1)]
            out[to[:n] + step] = found >> 6
            now += found & 63
        return out


def _slices(first: np.ndarray, most: int = 4 << 20):
    low = 0
    while low < len(first) - 1:
        high = max(low + 1, int(np.searchsorted(first, first[low] + most, side="right")) - 1)
        yield low, high
        low = high


def _binary(column):
    """Bytes and offsets of a binary column."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    return np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8), offsets


def _to_binary(data: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [
        None, pa.py_buffer(first.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def write_token_files(docs: DataFrame, path: str, definition: str | None = None, end_id: int = 2) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids below ``path``.

    Each document ends with ``end_id``; a null or empty text has this id alone.
    Documents are in ascending order of doc_id over all files, null first;
    repeated ids stand next to each other. ``path/documents`` holds the coded
    ids, ``path/codes`` the code lengths and ``path/shards`` how many ids each
    file holds.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "token-files")
    definition = spark.sparkContext.broadcast(definition or tokenizer_definition())

    def tokenize(batches):
        encoder = word_encoder(definition.value)
        for batch in batches:
            for low, high, ids, counts in encoder.slices(batch.column(1)):
                ends = np.cumsum(counts + 1)
                out = np.full(int(ends[-1]), end_id, dtype=np.uint32)
                out[np.arange(len(ids)) + np.repeat(np.arange(high - low), counts)] = ids
                narrow = out.astype(np.uint16) if out.max() < 1 << 16 else out
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(counts + 1),
                     _to_binary(narrow.view(np.uint8), np.concatenate([[0], ends]) * narrow.itemsize)],
                    ["doc_id", "n_tokens", "ids"])

    def rows(batch):
        data, offsets = _binary(batch.column(2))
        counts = batch.column(1).to_numpy()
        for low, high in _slices(offsets):
            part, width = data[offsets[low]:offsets[high]], (offsets[low + 1] - offsets[low]) // counts[low]
            if (np.diff(offsets[low:high + 1]) == width * counts[low:high]).all():
                yield low, high, part.view(np.uint16 if width == 2 else np.uint32), counts[low:high]
            else:  # slices of both widths
                for k in range(low, high):
                    one = data[offsets[k]:offsets[k + 1]]
                    yield k, k + 1, one.view(np.uint16 if len(one) == 2 * counts[k] else np.uint32), counts[k:k + 1]

    def count(batches):
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for _, _, ids, _ in rows(batch):
                found = np.bincount(ids, minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    tokens = scratch.save(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, "doc_id long, n_tokens long, ids binary"))
    # One row for each id of the vocabulary.
    counts = tokens.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    by_id = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, dtype=np.int64)
    by_id[counts["id"]] = counts["n"]
    lengths = code_lengths(by_id)
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths) if n], "id long, bits long").coalesce(1).write.parquet(f"{path}/codes")
    codec = spark.sparkContext.broadcast(Codec(lengths))

    def pack(batches):
        for batch in batches:
            for low, high, ids, counts in rows(batch):
                data, first, checkpoints = codec.value.encode(ids, counts)
                blocks = np.concatenate([[0], np.cumsum(-(-counts // BLOCK))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(counts), _to_binary(data, first),
                     pa.ListArray.from_arrays(pa.array(blocks), pa.array(checkpoints))],
                    ["doc_id", "n_tokens", "bits", "checkpoints"])

    def number(batches):
        shard, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = total + np.cumsum(batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(batch.num_rows, shard)), pa.array(ends - batch.column(1).to_numpy())],
                [*batch.schema.names, "shard", "offset"])
            total = int(ends[-1]) if len(ends) else total

    schema = "doc_id long, n_tokens long, bits binary, checkpoints array<int>"
    packed = scratch.save(tokens.mapInArrow(pack, schema))
    scratch.drop(tokens)
    packed.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        number, f"{schema}, shard long, offset long").write.parquet(f"{path}/documents")
    scratch.drop(packed)
    spark.read.parquet(f"{path}/documents").groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens")).coalesce(1).write.parquet(f"{path}/shards")


def read_token_files(spark, path: str, digest: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the files that :func:`write_token_files` wrote.

    ``start`` is the number of ids of all documents before it. With ``digest``,
    ``ids_crc32`` stands in place of the ids: the CRC-32 of the ids as
    little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(codes["id"].max()) + 1 if len(codes) else 1, dtype=np.int64)
    lengths[codes["id"]] = codes["bits"]
    codec = spark.sparkContext.broadcast(Codec(lengths))

    def run(batches):
        for batch in batches:
            (data, offsets), counts = _binary(batch.column(3)), batch.column(2).to_numpy()
            marks = batch.column(4)
            blocks = marks.offsets.to_numpy()
            values = marks.values.to_numpy()
            for low, high in _slices(offsets):
                ids = codec.value.decode(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low],
                                         counts[low:high], values[blocks[low]:blocks[high]])
                ends = np.concatenate([[0], np.cumsum(counts[low:high])])
                if digest:
                    raw = memoryview(ids.astype("<u4").tobytes())
                    last = pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(low, high - low) for i in range(3)), last],
                    ["doc_id", "start", "n_tokens", "ids_crc32" if digest else "ids"])

    shards = spark.read.parquet(f"{path}/shards")
    ahead = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n_tokens").over(ahead), F.lit(0)).alias("ahead"))
    rows = spark.read.parquet(f"{path}/documents").join(F.broadcast(shards), "shard")
    return rows.select("doc_id", (F.col("ahead") + F.col("offset")).alias("start"), "n_tokens", "bits", "checkpoints").mapInArrow(
        run, "doc_id long, start long, n_tokens long, " + ("ids_crc32 long" if digest else "ids array<long>"))


def document_token_files(spark, sf_dir: str) -> DataFrame:
    """Write the ids of all documents to token files in the shared folder, and read them back."""
    path = Scratch(spark, "documents-tokens").root
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return read_token_files(spark, path, digest=True)
