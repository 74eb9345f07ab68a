"""Token ids of many texts, encoding each distinct word once per worker.

The word-level vocabulary drops white space before it looks for pieces, so the
ids of a text are those of its words in order.  A worker keeps the ids of words
it has seen lately, up to a fixed number of words: what it holds does not grow with
the words of the texts, and frequent words stay.  Words of plain Latin letters, with
or without closing punctuation, go straight to the vocabulary's merge model:
lower-casing is all that its normaliser and its splitter would do to them.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

MAX_WORDS = 160_000
LONG_WORD = 64
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?*%&$#|()\-]*)")


def _byte_symbols() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable Latin-1 as is, the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder(dict):
    """Maps a word's bytes to its packed little-endian 32-bit ids, worked out at its first use."""

    _shared: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        super().__init__()
        self.earlier: dict[bytes, bytes] = {}
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.symbols = _byte_symbols()
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size() + 1)]

    @classmethod
    def shared(cls, path: str) -> WordEncoder:
        """One encoder per worker process and vocabulary file."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def __missing__(self, word: bytes) -> bytes:
        if word in self.earlier:
            self[word] = self.earlier[word]
            return self[word]
        text = word.decode()
        plain = _PLAIN.fullmatch(text)
        if plain is None:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        elif plain[1] and (plain[2] or not text.islower()):
            ids = b"".join([self[part.encode()] for part in (plain[1].lower(), plain[2]) if part])
        else:
            symbols = text if text.isascii() else "".join(map(self.symbols.__getitem__, word))
            ids = b"".join([self.packed[t.id] for t in self.model.tokenize(symbols)])
        if len(word) <= LONG_WORD:
            self[word] = ids
        return ids

    def clear(self) -> None:
        """Forget all words."""
        super().clear()
        self.earlier = {}

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a text; a null or blank text has none."""
        if len(self) > MAX_WORDS // 2:
            # Words that come up again move back from here; the others go at the next turn.
            self.earlier = dict(self)
            super().clear()
        return b"".join(map(self.__getitem__, text.encode().split())) if text else b""
