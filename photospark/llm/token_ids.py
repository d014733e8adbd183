"""Token ids of whole text columns by a public tokenizer, encoding each distinct word once.

This needs a tokenizer that drops white space and never joins letters or digits
with punctuation, but for an apostrophe and what follows it. The ids of a text
are then those of its words, or of their parts between such places, in a row.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from photospark.llm.words import SPACES, text_slices

WORD_TOKENIZER = "word_bpe_49k.json"
#: Words that a Python worker remembers.
REMEMBERED = 1_000_000
#: Bytes of text that are encoded together. New words are sorted in once for each slice.
SLICE = 4 << 20


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer file, by default of ``WORD_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as fh:
        return fh.read()


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + counts[i] - 1`` for all i in a row."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


@dataclass
class _Known:
    """Ids by word hash: those of ``hashes[i]`` are ``ids[starts[i]:starts[i] + counts[i]]``."""

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    ids: np.ndarray


def _nothing() -> _Known:
    return _Known(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))


_NAMES = np.array([i < 128 and chr(i).isalnum() for i in range(256)])
_SIGNS = np.array([32 < i < 127 and not chr(i).isalnum() and chr(i) != "'" for i in range(256)])


def parts_of_words(data: np.ndarray) -> np.ndarray:
    """Marks the bytes that start a part: ASCII punctuation after a letter or digit, and the other way round."""
    name, sign = _NAMES[data], _SIGNS[data]
    marks = np.zeros(len(data), dtype=bool)
    marks[1:] = name[:-1] & sign[1:] | sign[:-1] & name[1:]
    return marks


class WordEncoder:
    #: Bytes that belong to no word.
    spaces = SPACES

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        normalizer = parsed.get("normalizer") or {}
        #: Whether upper and lower case have the same ids.
        self.lower = any(n["type"] == "Lowercase" for n in normalizer.get("normalizers", [normalizer]) if n)
        #: Strings with an id of their own; words with one are not cut.
        self.special = [t["content"].encode() for t in parsed.get("added_tokens") or []]
        self.known = _nothing()
        # A word that stands between others, to tell their ids apart.
        self.mark = b"0"
        self.mark_id = self.tokenizer.encode("0", add_special_tokens=False).ids[0]

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(positions, ids per word, ids): the ids of the words at these positions, in a row."""
        plain = [i for i, w in enumerate(words) if self.mark not in w]
        other = [i for i, w in enumerate(words) if self.mark in w]
        between = b" " + self.mark + b" "
        texts = [between.join([words[i] for i in plain[k:k + 100]]) for k in range(0, len(plain), 100)]
        ids, end = [np.zeros(0, np.int32)], np.array([self.mark_id], np.int32)
        for coded in self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False):
            ids += [np.array(coded.ids, np.int32), end]
        every = np.concatenate(ids)
        counts = np.diff(np.flatnonzero(every == self.mark_id), prepend=-1) - 1
        rest = [np.array(c.ids, np.int32) for c in self.tokenizer.encode_batch_fast(
            [words[i].decode("utf-8", "replace") for i in other], add_special_tokens=False)]
        return (np.array(plain + other, dtype=np.int64), np.concatenate([counts, np.array([len(x) for x in rest], np.int64)]),
                np.concatenate([every[every != self.mark_id], *rest]))

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        place, counts, ids = self._encode(words)
        known = self.known if len(self.known.hashes) + len(words) <= REMEMBERED else _nothing()
        starts = len(known.ids) + np.cumsum(counts) - counts
        every = np.concatenate([known.hashes, hashes[place]])
        order = np.argsort(every, kind="stable")
        self.known = _Known(every[order], np.concatenate([known.starts, starts])[order],
                            np.concatenate([known.counts, counts])[order], np.concatenate([known.ids, ids]))

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.known.hashes, hashes), max(len(self.known.hashes) - 1, 0))
        return at, self.known.hashes[at] == hashes if len(self.known.hashes) else np.zeros(len(hashes), bool)

    def _cuts(self, data: np.ndarray) -> np.ndarray | None:
        raw = data.tobytes()
        return None if any(t in raw for t in self.special) else parts_of_words(data)

    def slices(self, texts: pa.Array, with_ids: bool = True):
        """(first row, row after the last, ids, ids per row) for slices of a text column; ids is None if not wanted."""
        for low, high, words in text_slices(texts, self.spaces, SLICE, self._cuts):
            distinct, sample, inverse = np.unique(words.hashes(self.lower), return_index=True, return_inverse=True)
            at, found = self._place(distinct)
            if not found.all():
                # Without room for the new words, start anew with all words of this slice.
                new = ~found if len(self.known.hashes) + np.count_nonzero(~found) <= REMEMBERED else np.ones(len(found), bool)
                if new.all():
                    self.known = _nothing()
                data, which = words.data.tobytes(), sample[new]
                self._learn(distinct[new], [data[a:b] for a, b in zip(words.starts[which].tolist(), words.ends[which].tolist())])
                at, _ = self._place(distinct)
            counts = self.known.counts[at][inverse]
            total = np.concatenate([[0], np.cumsum(counts)])
            per_row = total[words.first[1:]] - total[words.first[:-1]]
            yield low, high, self.known.ids[spans(self.known.starts[at][inverse], counts)] if with_ids else None, per_row


_encoders: dict[int, WordEncoder] = {}


def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker; it remembers words from task to task."""
    key = hash(definition)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]
