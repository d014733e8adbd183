"""Token ids of whole text columns by a byte-level tokenizer, encoding each distinct word once.

A byte-level tokenizer keeps white space: a space belongs to the word after it.
Texts are therefore cut before white space, and between letters or digits and
ASCII punctuation. Its own splitting pattern has an edge at each of these
places, so the ids of a text are those of its parts in a row.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from photospark.llm.tables import giving_back
from photospark.llm.token_ids import WordEncoder, _nothing, parts_of_words
from photospark.llm.words import SPACES
from photospark.session import ship_package

BYTE_TOKENIZER = "byte_bpe_50k.tiktoken"
#: The splitting pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Strings with an id of their own.
SPECIAL = {"<|endoftext|>": 50256}

#: UTF-8 sequences that all white space outside ASCII starts with (other characters do too).
_OTHER_SPACE = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80\x80")


def byte_ranks(path: str | None = None) -> bytes:
    """The content of a rank file, by default of ``BYTE_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER), "rb") as fh:
        return fh.read()


def _solid_below(raw: bytes) -> int:
    """Bytes from 33 to this one belong to no white space in ``raw``."""
    return 128 if any(s in raw for s in _OTHER_SPACE) else 256


class ByteEncoder(WordEncoder):
    """Remembers the ids of words together with the white space before them."""

    spaces = np.zeros(256, dtype=bool)
    lower = False

    def __init__(self, ranks: bytes):
        import tiktoken
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, special_tokens=SPECIAL, mergeable_ranks={
            base64.b64decode(piece): int(rank) for piece, rank in pairs})
        self.special = [s.encode() for s in SPECIAL]
        self.line_feed = self.encoding.encode_ordinary("\n")[0]
        self.known = _nothing()

    def _cuts(self, data: np.ndarray) -> np.ndarray | None:
        marks = super()._cuts(data)
        if marks is not None:
            space = SPACES[data]
            solid = ~space & (data < _solid_below(data.tobytes()))
            marks[1:] |= space[1:] & solid[:-1]
            marks[:-1] |= space[:-1] & solid[1:]
        return marks

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # A line feed between two words stays apart from both if they have solid edges.
        raw = b"".join(words)
        end = _solid_below(raw)
        joins = np.array([32 < w[-1] < end and (32 < w[0] < end or w[0] == 32 and 32 < w[1] < end) and b"\n" not in w
                          for w in words], dtype=bool)
        if any(s in raw for s in self.special):
            joins[:] = False
        plain, other = np.flatnonzero(joins), np.flatnonzero(~joins)
        ids = [np.zeros(0, np.int32)]
        for k in range(0, len(plain), 1000):
            text = b"\n".join([words[i] for i in plain[k:k + 1000].tolist()]) + b"\n"
            ids.append(self.encoding.encode_to_numpy(text.decode("utf-8", "replace"), disallowed_special=()).view(np.int32))
        every = np.concatenate(ids)
        counts = np.diff(np.flatnonzero(every == self.line_feed), prepend=-1) - 1
        rest = [self.encoding.encode_to_numpy(words[i].decode("utf-8", "replace"), allowed_special="all").view(np.int32)
                for i in other.tolist()]
        return (np.concatenate([plain, other]), np.concatenate([counts, np.array([len(x) for x in rest], np.int64)]),
                np.concatenate([every[every != self.line_feed], *rest]))


_encoders: dict[int, ByteEncoder] = {}


def byte_encoder(ranks: bytes) -> ByteEncoder:
    """The encoder of this Python worker; it remembers words from task to task."""
    key = hash(ranks)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ByteEncoder(ranks)
    return _encoders[key]


def with_byte_ids(docs: DataFrame, text: str = "text", ids: str = "ids", end_id: int = 0,
                  ranks: bytes | None = None) -> DataFrame:
    """Replace the text column by ``ids``: its token ids and ``end_id``, as little-endian unsigned 32-bit integers.

    Null and empty texts have the end id alone. A column of ``docs`` that is
    called like ``ids`` is left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(ranks or byte_ranks())
    others = [c for c in docs.columns if c not in (text, ids)]

    def run(batches):
        encoder = byte_encoder(ranks.value)
        for batch in batches:
            for low, high, found, counts in encoder.slices(batch.column(len(others))):
                ends = np.cumsum(counts + 1)
                out = np.full(int(ends[-1]), end_id, dtype="<u4")
                out[np.arange(len(found)) + np.repeat(np.arange(high - low), counts)] = found
                offsets = 4 * np.concatenate([[0], ends]).astype(np.int64)
                column = pa.Array.from_buffers(pa.large_binary(), high - low, [None, pa.py_buffer(offsets), pa.py_buffer(out)])
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(low, high - low) for c in batch.columns[:-1]), column.cast(pa.binary())], [*others, ids])
    return docs.select(*others, text).mapInArrow(giving_back(run), docs.select(others).schema.add(ids, "binary"))
