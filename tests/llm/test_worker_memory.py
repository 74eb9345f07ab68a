"""What a Python worker holds stays small, however many words and texts it sees."""

import os
import tracemalloc
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from indicator_mart.llm.byte_pairs import BytePairs
from indicator_mart.llm.repeated_passages import suffix_starts
from indicator_mart.llm.textblocks import text_blocks
from indicator_mart.llm.tokenizer_cache import WordEncoder


@pytest.fixture
def traced():
    tracemalloc.start()
    yield tracemalloc.get_traced_memory
    tracemalloc.stop()


def test_kept_words_stay_bounded(traced):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, plain = WordEncoder(path), Tokenizer.from_file(path)
    words = map("".join, product("abcdefghijklmnop", repeat=5))
    before = traced()[0]
    for _ in range(300):
        text = " ".join(["often", *islice(words, 1000)])
        ids = encoder.encode(text)
    assert traced()[0] - before < 25e6
    assert ids == b"".join(i.to_bytes(4, "little") for i in plain.encode(text, add_special_tokens=False).ids)


def test_kept_byte_pair_words_stay_bounded(traced):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, plain = BytePairs(path), Tokenizer.from_file(path)
    words = map("".join, product("abcdefghijklmnop", repeat=5))
    before = traced()[0]
    tracemalloc.reset_peak()
    for _ in range(30):
        texts = [" ".join(["often", *islice(words, 1000)]) for _ in range(10)]
        ids = encoder.encode(texts)
    assert traced()[1] - before < 40e6
    assert ids == [np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_blocks_take_little_memory(traced):
    texts = pa.array([" ".join(f"w{i * k % 9973}" for k in range(400)) for i in range(1500)])
    before = traced()[0]
    assert sum(len(suffix_starts(block)[1]) for block in text_blocks(texts))
    assert traced()[1] - before < 30e6
