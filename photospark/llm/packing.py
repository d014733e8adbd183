"""Packing examples of token ids into sequences: vector bin packing by dot products.

A sequence has room for so many tokens, segments (examples or pieces of them)
and tokens that bear loss. An example asks for some of each. The next example
of a sequence is the one whose demand has the largest dot product with the room
that is left, each dimension taken as a share of its limit, among those that
fit in all three. So a dimension that is nearly used up counts little, and
examples that ask for what is plentiful come first.

Every task packs what it reads, block by block, without a shuffle. Sequences
that a block leaves with room go back to the pool of the next one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photospark.llm.byte_ids import with_byte_ids
from photospark.llm.tables import giving_back
from photospark.llm.token_ids import spans
from photospark.session import ship_package


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


#: Examples that are packed together, and pieces that may wait for the next block.
BLOCK = 1000
WAITING = 2000
_OWN = ("start", "length", "total", "sequence_id", "offset")


def fill_sequences(tokens: np.ndarray, loss: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """(order, sequence): the examples in the order they are placed, and the sequence of each.

    Every example must fit into an empty sequence. Examples with equal demands
    are placed in their own order.
    """
    kinds, kind = np.unique(np.stack([tokens, loss], 1), axis=0, return_inverse=True)
    waiting = np.argsort(kind.ravel(), kind="stable")
    left = np.bincount(kind.ravel(), minlength=len(kinds))
    following = np.cumsum(left) - left
    asks, bears = kinds[:, 0], kinds[:, 1]
    # Demand and room as shares of the limits.
    asks_share, bears_share = asks / limits.tokens ** 2, bears / limits.loss_tokens ** 2
    order, sequence = np.empty(len(tokens), np.int64), np.empty(len(tokens), np.int64)
    placed, number = 0, -1
    room, loss_room, segments = 0, 0, 0
    while placed < len(tokens):
        # The third term of the product, one segment each, is the same for all.
        score = np.where((left > 0) & (asks <= room) & (bears <= loss_room), asks_share * room + bears_share * loss_room, -1.0)
        best = int(score.argmax()) if segments else 0
        if not segments or score[best] < 0:
            number, room, loss_room, segments = number + 1, limits.tokens, limits.loss_tokens, limits.segments
            continue
        order[placed], sequence[placed] = waiting[following[best]], number
        following[best] += 1
        left[best] -= 1
        placed += 1
        room, loss_room, segments = room - int(asks[best]), loss_room - int(bears[best]), segments - 1
    return order, sequence


def _cut(table: pa.Table, row: np.ndarray, begin: np.ndarray, size: np.ndarray) -> pa.Table:
    """Pieces of the rows' ids; together they must hold all ids of the table in order."""
    ids = table["ids"].combine_chunks().cast(pa.large_binary())
    if isinstance(ids, pa.ChunkedArray):
        ids = pa.concat_arrays(ids.chunks) if ids.num_chunks else pa.array([], pa.large_binary())
    first = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset] if len(ids) else 0
    offsets = first + 4 * np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    part = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), ids.buffers()[2]])
    quiet = np.clip(table["quiet"].to_numpy()[row] - begin, 0, size)
    out = table.drop_columns(["ids", "quiet", "start", "length"]).take(pa.array(row))
    return (out.append_column("start", pa.array(table["start"].to_numpy()[row] + begin))
            .append_column("length", pa.array(size)).append_column("quiet", pa.array(quiet)).append_column("ids", part))


def _cut_long(table: pa.Table, limits: Limits) -> pa.Table:
    """Examples that fit into no sequence, cut into pieces of the largest size that always fits."""
    length, quiet = table["length"].to_numpy(), table["quiet"].to_numpy()
    fits = (length <= limits.tokens) & (length - quiet <= limits.loss_tokens)
    step = np.where(fits, np.maximum(length, 1), min(limits.tokens, limits.loss_tokens))
    pieces = np.maximum(-(-length // step), 1)
    row = np.repeat(np.arange(len(length)), pieces)
    begin = spans(np.zeros(len(length), np.int64), pieces) * step[row]
    return _cut(table, row, begin, np.minimum(length[row] - begin, step[row]))


def _cut_to_powers(table: pa.Table, limits: Limits) -> tuple[pa.Table, np.ndarray]:
    """All examples in a row, cut into sequences that are full or as long as a power of two."""
    length, quiet = table["length"].to_numpy().tolist(), table["quiet"].to_numpy().tolist()
    row, begin, size, sequence = [], [], [], []
    at, done, number = 0, 0, 0
    while at < len(length):
        # As much as the limits allow ...
        room, loss_room, segments, k, skip, take = limits.tokens, limits.loss_tokens, limits.segments, at, done, 0
        while k < len(length) and segments and room:
            free = max(quiet[k] - skip, 0)
            part = min(length[k] - skip, room, free + loss_room)
            take, room, loss_room, segments = take + part, room - part, loss_room - max(part - free, 0), segments - 1
            if part < length[k] - skip:
                break
            k, skip = k + 1, 0
        # ... and of that a length without padding.
        take = take if take == limits.tokens else 1 << (take.bit_length() - 1)
        while take:
            part = min(length[at] - done, take)
            row.append(at)
            begin.append(done)
            size.append(part)
            sequence.append(number)
            take, done = take - part, done + part
            if done == length[at]:
                at, done = at + 1, 0
        number += 1
    as_array = [np.array(x, dtype=np.int64) for x in (row, begin, size)]
    return _cut(table, *as_array), np.array(sequence, dtype=np.int64)


def pack_examples(examples: DataFrame, limits: Limits = Limits(), ids: str = "ids", quiet: str | None = None,
                  cut: bool = False) -> DataFrame:
    """Place examples of token ids into sequences under all of ``limits``.

    ``ids`` holds little-endian unsigned 32-bit ids as binary; ``quiet`` names
    a column with the number of leading tokens that bear no loss (a prompt;
    null: none). An example longer than a sequence is cut into pieces. With
    ``cut``, the last few examples of a task are cut too, so that no sequence
    needs padding: each is full or as long as a power of two.

    Returns a row for each piece: the other columns of ``examples``, ``start``
    (ids of the example before the piece), ``length``, ``total`` (ids of the
    example), ``sequence_id``, ``offset`` (place in the sequence) and ``ids``
    (of the piece). Columns of the input that are called like one of these are
    left out. Null or empty ids give a row of length 0 without a sequence.
    Repeated rows are packed each; an empty table gives an empty one.
    """
    ship_package(examples.sparkSession)
    others = [c for c in examples.columns if c not in (ids, quiet, *_OWN)]
    mute = F.coalesce(F.col(quiet).cast("long"), F.lit(0)) if quiet else F.lit(0)
    rows = examples.select(*others, F.col(ids).alias("ids"), mute.cast("long").alias("quiet"))
    names = [*others, *_OWN, "ids"]
    schema = examples.select(others).schema
    for name in _OWN:
        schema = schema.add(name, "long")

    def run(batches):
        number = TaskContext.get().partitionId() << 40

        def placed(table, sequence):
            """Rows of the result; the pieces of a sequence stand together."""
            nonlocal number
            length = table["length"].to_numpy()
            new = np.ones(len(length), dtype=bool)
            new[1:] = sequence[1:] != sequence[:-1]
            ahead = np.cumsum(length) - length
            offset = ahead - ahead[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            table = (table.append_column("sequence_id", pa.array(number + np.cumsum(new) - 1))
                     .append_column("offset", pa.array(offset)))
            number += int(new.sum())
            yield from send(table)

        def blocks(batches):
            for batch in batches:
                for low in range(0, batch.num_rows, BLOCK):
                    yield pa.Table.from_batches([batch.slice(low, BLOCK)])

        def send(table):
            table = table.set_column(table.column_names.index("ids"), "ids", table["ids"].cast(pa.binary()))
            yield from table.select(names).to_batches(max_chunksize=2000)

        rest = None
        for table in blocks(batches):
            data = table["ids"].combine_chunks().fill_null(b"").cast(pa.large_binary())
            data = data if isinstance(data, pa.Array) else pa.concat_arrays(data.chunks)
            length = np.diff(np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]) // 4
            table = (table.drop_columns(["ids"]).append_column("ids", data).append_column("start", pa.array(np.zeros(len(length), np.int64)))
                     .append_column("length", pa.array(length)).append_column("total", pa.array(length)))
            if not length.all():
                empty = table.filter(pa.array(length == 0))
                none = pa.nulls(len(empty), pa.int64())
                yield from send(empty.append_column("sequence_id", none).append_column("offset", none))
                table = table.filter(pa.array(length > 0))
            table = _cut_long(table, limits)
            if rest is not None:
                table = pa.concat_tables([rest.select(table.column_names), table])
            length = table["length"].to_numpy()
            order, sequence = fill_sequences(length, length - table["quiet"].to_numpy(), limits)
            if not len(order):
                continue
            table = table.take(pa.array(order))
            # Sequences with room wait for the next block, the latest of them at least.
            filled = np.bincount(sequence, length[order])
            waits = (filled < limits.tokens)[sequence]
            waits &= np.cumsum(waits[::-1])[::-1] <= WAITING
            waits &= ~np.isin(sequence, sequence[~waits])
            rest = table.filter(pa.array(waits))
            yield from placed(table.filter(pa.array(~waits)), sequence[~waits])
        if rest is not None and len(rest):
            if cut:
                yield from placed(*_cut_to_powers(rest, limits))
            else:
                length = rest["length"].to_numpy()
                order, sequence = fill_sequences(length, length - rest["quiet"].to_numpy(), limits)
                yield from placed(rest.take(pa.array(order)), sequence)
    return rows.mapInArrow(giving_back(run), schema.add("ids", "binary"))


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Where each piece of all documents lies in training sequences of 1,024 tokens, all of them bearing loss."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pack_examples(with_byte_ids(docs), Limits(), cut=True).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("total").alias("doc_tokens"), "sequence_id", "offset")
