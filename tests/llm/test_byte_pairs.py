"""Byte-pair encoding against the vocabulary library, and round trips; all texts are made up."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from indicator_mart.llm import byte_pairs
from indicator_mart.llm.queries import vocabulary_path

TEXTS = ["", "a", "   ", " a  b\n\n c \t", "don't 'S it's''s 'll'llx", "a" * 5000 + " " + "ab" * 3000, " " * 1000 + "x", "日本語 é ½ ٣ \x00 ​",
         "<|endoftext|>x<|endoftext|><|endoftext|> y <|endoftext", "a՘b \U000323b0c 1\U00011de05"]


@pytest.fixture(scope="module")
def path():
    return vocabulary_path("byte_bpe_50k.json")


def _ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_ids_equal_the_library(path, monkeypatch):
    r = random.Random(2)
    texts = TEXTS + ["".join(r.choices("ab cd'st\n!1 eéЖ", k=400)) for _ in range(500)]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [_ids(x) for x in byte_pairs.BytePairs(path).encode(texts)] == expected
    for name in ("BLOCK_WORDS", "BLOCK_CHARS", "MAX_WORDS", "LONG_WORD"):       # many small blocks, parts and long words
        monkeypatch.setattr(byte_pairs, name, 7)
    assert [_ids(x) for x in byte_pairs.BytePairs(path).encode(texts)] == expected


def test_rows_round_trip(frame, path):
    rows = [*enumerate(TEXTS), (0, "again"), (0, "again"), (None, "no id"), (99, None)]
    encoded = byte_pairs.encode(frame(rows), path)
    got = byte_pairs.decode(encoded, path).collect()
    assert sorted((str(x.doc_id), x.text) for x in got) == sorted((str(i), t or "") for i, t in rows)
    assert byte_pairs.encode(frame(rows).limit(0), path).count() == 0
