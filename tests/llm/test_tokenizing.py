"""Tests for fragment-based encoding and word tokenization against per-text references."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from logweir.errors import SettingsError
from logweir.llm import tokenizing
from logweir.llm.tokenizing import Encoder, tokenizer_file
from logweir.llm.words import tokenize
from tests.llm import plainly

_EDGE_CASE_FRAGMENTS = [
    *"aZ9 .,'\n\t\r\x00\x1c\x85\xa0 　éΣİ≠́\U0001f600",
    "'s",
    "'ll",
    "  ",
]
_TEXT = st.lists(
    st.sampled_from([*_EDGE_CASE_FRAGMENTS, "<|endoftext|>"]), max_size=30
).map("".join)
TEXTS = st.lists(_TEXT | st.text(), max_size=6)


def check_tokenization(tokenizer_path, texts):
    tokens = Encoder(tokenizer_path, with_spans=True).encode(
        pa.array(["skipped", *texts])[1:]
    )
    assert np.array_equal(
        Encoder(tokenizer_path).encode(pa.array(texts, pa.string())).ids, tokens.ids
    )
    char_offset = 0
    for text, (start, stop) in zip(texts, pairwise(tokens.offsets), strict=True):
        expected = plainly.encode(tokenizer_path, text)
        assert tokens.ids[start:stop].tolist() == expected.ids
        assert (
            list(map(tuple, tokens.spans[start:stop] - char_offset)) == expected.offsets
        )
        char_offset += len(text)


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_ids_and_spans_match_tokenizers_library(byte_bpe, word_bpe, texts):
    check_tokenization(byte_bpe, texts)
    check_tokenization(word_bpe, texts)


def test_unicode_word_encoding_matches_tokenizers_library(byte_bpe, word_bpe):
    rng = random.Random(0)
    alphabet = list(map(chr, range(0x41, 0x600)))
    text = " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(20_000)
    )
    check_tokenization(byte_bpe, [text, "ΟΔΟΣ İstanbul"])
    check_tokenization(word_bpe, [text, "ΟΔΟΣ İstanbul"])


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(byte_bpe, tmp_path):
    tokenizer = Tokenizer.from_file(byte_bpe)
    tokenizer_path = str(tmp_path / "prefixing.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(tokenizer_path)
    check_tokenization(tokenizer_path, ["One, two.\nThree", ""])


def test_fragment_cache_eviction_does_not_change_output(byte_bpe, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_FRAGMENTS", 1)
    encoder = Encoder(byte_bpe)
    for text in ("one two three", "three two one two"):
        assert (
            encoder.encode(pa.array([text])).ids.tolist()
            == plainly.encode(byte_bpe, text).ids
        )


def test_tokenizer_file_requires_directory(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert tokenizer_file("v.json", "given") == "given/v.json"
    with pytest.raises(SettingsError, match="TOKENIZER_DIR"):
        tokenizer_file("v.json")


@settings(deadline=None)
@given(TEXTS)
def test_words_do_not_span_text_boundaries(texts):
    words = tokenize(pa.array(texts, pa.string()))
    actual = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    assert [actual[start:stop] for start, stop in pairwise(words.offsets)] == list(
        map(plainly.words, texts)
    )
