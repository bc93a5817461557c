"""Test the vectorised word splitter and tokenizer against their reference implementations."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymark.llm import tokens
from tallymark.llm.words import ngram_hashes, split_words
from tests.llm import plain
from tests.llm.corpora import make_edge_case_rows

TEXT_FRAGMENTS = [*"aZ9 \n\t\r,.'s\x00\x1c\xa0\x85\u2003é字", "  ", "'ll", "x" * 31]
TEXT_BATCHES = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@HYPOTHESIS_SETTINGS
@given(TEXT_BATCHES)
def test_distinct_hash_counts_match_distinct_shingle_counts(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    hashes, offsets = ngram_hashes(words.hashes(), words.bounds, 3, keep_short=True)
    expected = [plain.shingles(text, 3) for text in texts]
    assert [
        len(set(hashes[start:end])) for start, end in zip(offsets, offsets[1:])
    ] == list(map(len, expected))
    assert len(np.unique(hashes)) == len(set().union(*expected))


@HYPOTHESIS_SETTINGS
@given(TEXT_BATCHES)
def test_caching_encoder_matches_reference_tokenizer(texts):
    encoder = tokens.load_encoder(tokens.resolve_vocabulary_path())
    assert isinstance(encoder, tokens.CachingEncoder)
    assert encode_texts(encoder, texts) == [plain.token_ids(text, 7) for text in texts]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "\U0001f3c6"])).map("".join),
    st.integers(0, 12),
)
def test_prefix_length_matches_tokenizer_offsets(text, n_tokens):
    encoder = tokens.load_encoder(tokens.resolve_vocabulary_path())
    expected = tokens.Encoder.prefix_length(encoder, text, n_tokens)
    assert encoder.prefix_length(text, n_tokens) == expected


def test_caching_encoder_handles_overflow_and_collisions(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_SLOTS", 16)
    monkeypatch.setattr(tokens, "_MEMO_IDS", 2000)
    encoder = tokens.CachingEncoder(plain.tokenizer())
    for _, text in make_edge_case_rows():
        assert encode_texts(encoder, [text]) == [plain.token_ids(text, 7)]


def test_other_tokenizer_types_encode_without_chunking():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "Two  Words.", "é 字"]
    expected = [plain.token_ids(text, 7, path) for text in texts]
    assert encode_texts(tokens.load_encoder(path), texts) == expected


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokens.resolve_vocabulary_path()
