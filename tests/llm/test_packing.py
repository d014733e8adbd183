"""Byte-level ids against the tokenizer, and packing against a plain version, on small made-up examples."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from photospark.llm.byte_ids import byte_encoder, byte_ranks, with_byte_ids
from photospark.llm.packing import Limits, fill_sequences, pack_examples

PIECES = ["a", "Word", "'", "'s", " ", "  ", "\n", "\t", "\r\n", "é", "été", "\xa0", "　", "\x85", "17", "٣", ",", "!",
          "<|endoftext|>", "<|", "ß", "😀", "\x00", "don't", "́", "—"]


def expected_ids(texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("pieces", [PIECES, [p for p in PIECES if p < "\x7f" or p in "éßété"]])
def test_ids_are_those_of_the_tokenizer(pieces):
    rng = random.Random(3)
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(3000)]
    got = []
    for _, _, ids, counts in byte_encoder(byte_ranks()).slices(pa.array(texts)):
        got += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert got == expected_ids(texts)


def plain_fill(examples, limits):
    """The rule as it is stated: the largest dot product of demand and room among those that fit."""
    waiting, out = sorted(range(len(examples)), key=lambda i: (examples[i], i)), []
    while waiting:
        room = [limits.tokens, limits.loss_tokens, limits.segments]
        most, bin_ = [limits.tokens, limits.loss_tokens, limits.segments], []
        while True:
            fits = [i for i in waiting if all(d <= r for d, r in zip((*examples[i], 1), room))]
            if not fits:
                break
            best = max(fits, key=lambda i: sum(d / m * r / m for d, r, m in zip((*examples[i], 1), room, most)))
            waiting.remove(best)
            bin_.append(best)
            room = [r - d for r, d in zip(room, (*examples[best], 1))]
        out.append(bin_)
    return out


def test_sequences_follow_the_dot_products():
    rng = random.Random(8)
    limits = Limits(tokens=64, segments=4, loss_tokens=32)
    tokens = [rng.randint(1, 64) for _ in range(300)]
    examples = [(n, rng.randint(0, min(n, 32))) for n in tokens]
    order, sequence = fill_sequences(*np.array(examples).T, limits)
    got = [order[sequence == k].tolist() for k in range(sequence.max() + 1)]
    assert got == plain_fill(examples, limits)


def as_ids(numbers):
    return np.array(numbers, dtype="<u4").tobytes()


@pytest.mark.parametrize("cut", [False, True])
def test_every_id_lies_in_one_piece_under_all_limits(spark, cut):
    rng = random.Random(4)
    sizes = [0, 1, 1, 15, 16, 17, 500] + [rng.randint(1, 40) for _ in range(400)]
    rows = [(i, as_ids(range(1000 * i, 1000 * i + n)), rng.choice([None, 0, n // 2, n]), "mine") for i, n in enumerate(sizes)]
    rows += [(-1, None, 3, "mine"), rows[5], rows[5]]
    examples = spark.createDataFrame(rows, "doc_id long, ids binary, prompt long, length string").repartition(3)
    limits = Limits(tokens=32, segments=5, loss_tokens=24)
    got = pack_examples(examples, limits, quiet="prompt", cut=cut).collect()
    assert {r.doc_id for r in got if r.sequence_id is None} == {0, -1}
    pieces, sequences = {}, {}
    for r in got:
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert r.length == len(ids)
        pieces.setdefault(r.doc_id, []).append((r.start, ids))
        if r.sequence_id is not None:
            prompt = next(x[2] for x in rows if x[0] == r.doc_id) or 0
            sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids), sum(r.start + k >= prompt for k in range(len(ids)))))
    for i, data, _, _ in rows:
        copies = 3 if i == 5 else 1
        assert sorted(x for _, ids in pieces[i] for x in ids) == sorted(np.frombuffer(data or b"", "<u4").tolist() * copies)
        assert all(ids == list(range(1000 * i + start, 1000 * i + start + len(ids))) for start, ids in pieces[i])
    for parts in sequences.values():
        parts.sort()
        ends = np.cumsum([n for _, n, _ in parts])
        assert [at for at, _, _ in parts] == [0, *ends[:-1]]
        assert ends[-1] <= 32 and len(parts) <= 5 and sum(x for _, _, x in parts) <= 24


def test_documents_need_no_padding(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "x" * 9000] + ["some words, " * rng.randrange(200) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    rows = pack_examples(with_byte_ids(docs), Limits(tokens=128), cut=True).collect()
    sizes = {}
    for r in rows:
        sizes[r.sequence_id] = sizes.get(r.sequence_id, 0) + r.length
    assert all(n & (n - 1) == 0 and n <= 128 for n in sizes.values())
    got = {}
    for r in sorted(rows, key=lambda r: r.start):
        got.setdefault(r.doc_id, []).extend(np.frombuffer(bytes(r.ids), "<u4").tolist())
    assert [got[i] for i in range(len(texts))] == [ids + [0] for ids in expected_ids(texts)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_examples(with_byte_ids(docs)).count() == 0
