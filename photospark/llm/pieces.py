"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds all pieces of a model file. It reads a text once; at each
position its output links give every piece that ends there, and each of them
relaxes the best score so far. Characters without a piece are spelled in bytes.

A unigram model wants the path with the highest sum of scores. A BPE model
merges neighbours instead, the best-ranked piece first. A path is what its
merges give exactly if each two neighbours on it stay apart when merged on
their own, so the search follows only such steps, and one piece is left at each
position. The ids are those of the ``sentencepiece`` library, but
for texts that hold the mark itself: it is spelled in bytes, so that decoding
gives it back.

Pieces hold the space mark only at their start, so a text falls into parts that
are encoded on their own, each distinct one once.
"""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from photospark.llm.tables import giving_back
from photospark.session import ship_package

PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "\u2581"
#: Stands for a space mark that is part of the text; no valid text can hold it.
_OWN_MARK = "\ud800"
#: Parts that a Python worker remembers.
REMEMBERED = 150_000
#: Pairs of pieces that it remembers.
REMEMBERED_PAIRS = 300_000
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


def read_pieces(path: str | None = None) -> list[tuple[str, float, int]]:
    """(piece, score, byte value or -1) by id from a model file, by default ``PIECE_MODEL`` in ``$TOKENIZER_DIR``.

    Control and unknown pieces are empty.
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    out = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        byte = _BYTE.fullmatch(piece) if model.is_byte(i) else None
        if model.is_control(i) or model.is_unknown(i):
            piece = ""
        out.append((piece, model.get_score(i), int(byte[1], 16) if byte else -1))
    return out


class PieceEncoder:
    """Encodes by a BPE model if all scores are whole numbers (ranks), else by a unigram model."""

    def __init__(self, pieces: list[tuple[str, float, int]]):
        import ahocorasick
        self.ranks = {p: s for p, s, b in pieces if p and b < 0}
        self.merges = all(s == int(s) for s in self.ranks.values())
        self.pairs = 0
        self.automaton = ahocorasick.Automaton()
        self.bytes = {}
        self.names = [p for p, _, _ in pieces]
        spelled = []
        low = 0.0
        for i, (piece, score, byte) in enumerate(pieces):
            spelled.append(bytes([byte]) if byte >= 0 else piece.replace(SPACE, " ").encode())
            if byte >= 0:
                self.bytes[byte] = i
            elif piece:
                score = 0.0 if self.merges else score
                self.automaton.add_word(piece, (len(piece), score, i, {}))
                low = min(low, score)
        self.automaton.make_automaton()
        self.spelled = pa.array(spelled, pa.large_binary())
        self.byte_score = low - 10
        self.single = frozenset(p for p, _, b in pieces if len(p) == 1 and b < 0)
        # Line breaks stand alone if no longer piece holds one.
        alone = "\n" if not any("\n" in p and len(p) > 1 for p, _, _ in pieces) else ""
        # So do runs of letters if no piece joins a letter to anything but letters.
        mixed = re.compile(f"[{_LETTERS}][^{_LETTERS}]|[^{SPACE}{_LETTERS}][{_LETTERS}]")
        runs = f"[^{SPACE}{alone}]+" if any(map(mixed.search, self.ranks)) else f"(?:[{_LETTERS}]+|[^{SPACE}{alone}{_LETTERS}]+)"
        self.parts = re.compile(f"{SPACE}*{runs}|{SPACE}+|\n")
        self.known: dict[str, tuple[int, ...]] = {}

    def _merged(self, text: str) -> list[str]:
        """Characters merged pair by pair: the best rank first, the leftmost of equals."""
        out, rank = list(text), self.ranks.get
        ranks = [rank(a + b, -math.inf) for a, b in zip(out, out[1:])]
        while ranks and (top := max(ranks)) > -math.inf:
            at = ranks.index(top)
            out[at:at + 2] = [out[at] + out[at + 1]]
            del ranks[at]
            for i in range(max(at - 1, 0), min(at + 1, len(ranks))):
                ranks[i] = rank(out[i] + out[i + 1], -math.inf)
        return out

    def _fits(self, before: int, piece: int, after: dict[int, bool]) -> bool:
        """Whether merging leaves the two pieces as they are; -1 stands for none, or a spelled character.

        ``after`` remembers what is known of the piece by the one before it.
        """
        if self.pairs >= REMEMBERED_PAIRS:
            for *_, known in self.automaton.values():
                known.clear()
            self.pairs = 0
        self.pairs += 1
        pair = [self.names[i] for i in (before, piece) if i >= 0]
        fits = after[before] = self._merged("".join(pair)) == pair
        return fits

    def encode_part(self, part: str) -> tuple[int, ...]:
        """Ids of the best path through one part."""
        n, free, fits = len(part), not self.merges, self._fits
        if self.merges and self.single.issuperset(part):  # nothing to spell, and no scores to compare
            ids = [-1] * (n + 1)
            for end, (length, _, piece, after) in self.automaton.iter(part):
                end += 1
                if ids[end] < 0:
                    before = ids[end - length]
                    fit = after.get(before)
                    if fit or fit is None and fits(before, piece, after):
                        ids[end] = piece
            out, end = [], n
            while end:
                out.append(ids[end])
                end -= len(self.names[ids[end]])
            out.reverse()
            return tuple(out)
        best, back, ids = [0.0] + [-math.inf] * n, [0] * (n + 1), [-1] * (n + 1)
        at = 0

        def spell(upto):
            for i in range(at, upto):
                cost = best[i] + self.byte_score * len(part[i].encode("utf-8", "surrogatepass"))
                if cost > best[i + 1]:
                    best[i + 1], back[i + 1], ids[i + 1] = cost, i, -1
        for end, (length, score, piece, after) in self.automaton.iter(part):
            if end > at:  # all pieces that end before are known
                spell(end)
                at = end
            start = end + 1 - length
            score += best[start]
            if score > best[end + 1]:
                before = ids[start]
                fit = free or after.get(before)
                if fit or fit is None and fits(before, piece, after):
                    best[end + 1], back[end + 1], ids[end + 1] = score, start, piece
        spell(n)
        out, end = [], n
        while end:
            if ids[end] >= 0:
                out.append(ids[end])
            else:
                char = SPACE if part[end - 1] == _OWN_MARK else part[end - 1]
                out += [self.bytes[b] for b in reversed(char.encode())]
            end = back[end]
        return tuple(reversed(out))

    def encode(self, text: str) -> list[int]:
        """Ids of a text; a space is put before it, as the model expects."""
        if not text:
            return []
        if SPACE in text:
            text = text.replace(SPACE, _OWN_MARK)
        known, out = self.known, []
        for part in self.parts.findall(SPACE + text.replace(" ", SPACE)):
            ids = known.get(part)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = self.encode_part(part)
                if len(part) < 64:
                    known[part] = ids
            out += ids
        return out

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The texts of lists of ids, each without the space that was put before it; null gives an empty one."""
        spelled = self.spelled.take(ids.flatten())
        at = np.frombuffer(spelled.buffers()[1], np.int64) if len(spelled) else np.zeros(1, np.int64)
        ends = at[np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())].tolist()
        data = memoryview(spelled.buffers()[2] or b"")
        return [str(data[start + 1:end], "utf-8", "replace") for start, end in zip([0, *ends], ends)]


_encoders: dict[int, PieceEncoder] = {}


def _encoder(broadcast) -> PieceEncoder:
    if broadcast.id not in _encoders:
        _encoders.clear()
        _encoders[broadcast.id] = PieceEncoder(broadcast.value[1])
    return _encoders[broadcast.id]


class _Pieces:
    """The pieces as a broadcast with a name that lasts over tasks."""

    def __init__(self, spark, pieces):
        self.sent = spark.sparkContext.broadcast(pieces)
        self.id = hash(tuple(pieces))

    @property
    def value(self):
        return self.id, self.sent.value


def encode_pieces(docs: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """Add ``piece_ids`` and ``n_pieces`` to every row; a null or empty text has none.

    Columns of ``docs`` with these names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pieces = _Pieces(spark, read_pieces(path))
    docs = docs.drop("piece_ids", "n_pieces")
    at = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("n_pieces", T.LongType())])

    def run(batches):
        encoder = _encoder(pieces)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                ids = [encoder.encode(t) if t else [] for t in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int64())], schema.names)
    return docs.mapInArrow(giving_back(run), schema)


def decode_pieces(coded: DataFrame, ids: str = "piece_ids", path: str | None = None) -> DataFrame:
    """Replace the ids of every row by ``decoded``, the text they stand for."""
    spark = coded.sparkSession
    ship_package(spark)
    pieces = _Pieces(spark, read_pieces(path))
    others = [c for c in coded.columns if c not in (ids, "decoded")]
    schema = T.StructType([*coded.select(*others).schema.fields, T.StructField("decoded", T.StringType())])

    def run(batches):
        encoder = _encoder(pieces)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                texts = pa.array(encoder.decode(part.column(len(others))), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], schema.names)
    return coded.select(*others, ids).mapInArrow(run, schema)


def document_pieces(spark, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_pieces(docs).select("doc_id", "n_pieces", "piece_ids", F.coalesce("text", F.lit("")).alias("text"), F.col("piece_ids").alias("ids"))
    return decode_pieces(coded, "ids").select("doc_id", "n_pieces", "piece_ids", (F.col("decoded") == F.col("text")).alias("exact"))
