"""Token ids of whole texts, word by word, inside Python tasks."""

from __future__ import annotations

import os
import re
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

# A private character that stands alone between words when many are encoded at once.
MARK = "\x01"
CACHED_WORDS = 1_000_000
CACHED_CHARS = 64
WORDS_AT_ONCE = 200

# Separators that str.split takes for white space and tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"

_encoders: dict[str, "WordEncoder"] = {}


def tokenizer_json(path: str | None = None) -> str:
    """Text of the tokenizer file; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def words(text: str) -> list[str]:
    if any(c in text for c in SEPARATORS):
        return re.findall(r"(?:[^\s]|[\x1c-\x1f])+", text)
    return text.split()


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and never joins words.

    With such a tokenizer the ids of a text are the ids of its words in a row, so each word is
    encoded once and then looked up.  ``encode`` returns little-endian 32-bit ids as bytes.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.known: dict[str, bytes] = {}
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else None

    def _ids(self, text: str) -> np.ndarray:
        # the batch call leaves out the character offsets, which nothing here needs
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        new = {w: self._ids(w).tobytes() for w in words if MARK in w or len(w) > CACHED_CHARS or self.mark is None}
        rest = iter(words - new.keys())
        while chunk := list(islice(rest, WORDS_AT_ONCE)):
            ids = self._ids(f" {MARK} ".join(chunk))
            ends = [*np.flatnonzero(ids == self.mark).tolist(), len(ids)]
            raw, lo = ids.tobytes(), 0
            for word, hi in zip(chunk, ends, strict=True):
                new[word] = raw[4 * lo:4 * hi]
                lo = hi + 1
        return new

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; words seen before come from a cache of bounded size."""
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        split = [words(t) for t in texts]
        found = [list(map(self.known.get, text)) for text in split]
        new = self._learn({w for text, ids in zip(split, found, strict=True) if None in ids
                           for w, i in zip(text, ids, strict=True) if i is None})
        self.known.update((w, i) for w, i in new.items() if len(w) <= CACHED_CHARS)
        return [b"".join(ids if None not in ids else
                         [new[w] if i is None else i for w, i in zip(text, ids, strict=True)])
                for text, ids in zip(split, found, strict=True)]


def encoder(spec: str) -> WordEncoder:
    """The encoder of this Python worker, kept between tasks."""
    if spec not in _encoders:
        _encoders.clear()
        _encoders[spec] = WordEncoder(spec)
    return _encoders[spec]
