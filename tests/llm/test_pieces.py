"""Piece ids against the model's own and a plain search over all paths, and exact round trips of made-up texts."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from photospark.llm.pieces import PIECE_MODEL, SPACE, PieceEncoder, decode_pieces, encode_pieces, read_pieces


def test_ids_of_the_model():
    """The model's own ids, for made-up texts with spaces, unknown characters and repeated letters."""
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    encoder = PieceEncoder(read_pieces())
    rng = random.Random(1)
    texts = ["".join(rng.choice("aabtheein ers\u00df\u4e16\n\u20ac  s") for _ in range(rng.randrange(1, 40))) for _ in range(3000)]
    texts += [" " * 40 + "x" + " " * 17, "aaaaaaa" * 30, "internationalization " * 50, "<s></s><unk>", "\x00\ufffe"]
    assert [encoder.encode(t) for t in texts] == model.encode(texts)


def test_best_path_of_a_unigram_model():
    names = [SPACE, "a", "b", "th", "t", "h", "the", "in", SPACE + "a", "ab", "bt", "e", "hei"]
    pieces = [(n, -1.5 - 0.37 * i, -1) for i, n in enumerate(names)] + [(f"<0x{b:02X}>", 0.0, b) for b in range(256)]
    encoder = PieceEncoder(pieces)
    score = {p: s for p, s, b in pieces if b < 0}
    rng = random.Random(1)
    for _ in range(300):
        text = SPACE + "".join(rng.choice("abthein \u00df\n") for _ in range(rng.randrange(1, 12))).replace(" ", SPACE)
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max([best[end - 1] + encoder.byte_score * len(text[end - 1].encode())]
                            + [best[i] + score[text[i:end]] for i in range(end) if text[i:end] in score]))
        ids = encoder.encode(text[1:].replace(SPACE, " "))
        got = sum(encoder.byte_score if pieces[i][2] >= 0 else pieces[i][1] for i in ids)
        assert got == pytest.approx(best[-1])


def test_round_trip(spark):
    texts = [None, "", " ", "  a  b ", "Hello, wörld!\n\n\tx", "▁ mark ▁▁", "😀\x00\ufffe\x1c", "a" * 50_000, "word " * 20_000, " lead", "trail \n"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    out = decode_pieces(encode_pieces(df)).collect()
    assert {r.doc_id: r.decoded for r in out} == {i: t or "" for i, t, _ in rows}
    assert all((r.n_pieces > 0) == bool(r.text) for r in out)
    assert encode_pieces(df.limit(0)).count() == 0
