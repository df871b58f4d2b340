"""Test that token IDs and counts match the tokenizers library."""

from __future__ import annotations

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from halfstar.llm.state_scan import TransitionTable
from halfstar.llm.token_counts import TokenCounter, count_tokens
from halfstar.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS,
    library,
    reference_token_ids,
    edge_case_text_strategy,
)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_tokenizer(WORD_TOKENIZER), block_bytes=40, chunk_bytes=5)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def encodes_like_the_library(request):
    encoder = Encoder(read_tokenizer(request.param), slot_bits=6, block_bytes=25)

    def check(texts):
        expected = [[*reference_token_ids(request.param, text), 7] for text in texts]
        ids, lengths = encoder.encode(pa.array(texts, pa.string()), 7)
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    return check


def assert_token_counts(counter, texts):
    expected = [len(reference_token_ids(WORD_TOKENIZER, text)) for text in texts]
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == expected


def test_ids_and_counts_match_library_for_edge_case_texts(
    encodes_like_the_library, counter
):
    for texts in (EDGE_CASE_TEXTS, [], [None]):
        encodes_like_the_library(texts)
        assert_token_counts(counter, texts)


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(edge_case_text_strategy, max_size=4))
def test_ids_and_counts_match_library_for_arbitrary_texts(
    encodes_like_the_library, counter, texts
):
    encodes_like_the_library(texts)
    assert_token_counts(counter, texts)


def test_counts_match_library_for_concatenated_tokens():
    rng = random.Random(1)
    tokens = sorted(
        token.removesuffix("</w>")
        for token in library(WORD_TOKENIZER).get_vocab()
        if token.isascii()
    )
    texts = ["".join(rng.choices(tokens, k=3)) for _ in range(300)] + [
        char * n for char in "a!." for n in range(40)
    ]
    assert_token_counts(
        TokenCounter(read_tokenizer(WORD_TOKENIZER), max_states=2000, block_bytes=5000),
        texts,
    )


def test_counts_match_library_for_long_repeated_patterns():
    texts = [
        "see " + "a" * 100_003,
        "x" + "ha" * 20_000 + "=" * 30_001 + "abc" * 9000,
        "é" * 20_001,
    ]
    assert_token_counts(TokenCounter(read_tokenizer(WORD_TOKENIZER)), texts)


def test_chunks_compose_for_non_synchronizing_state_machine():
    class ModSevenCounter:
        start = 0

        @staticmethod
        def step(state, byte):
            emitted, state = divmod(state + (byte == ord("x")), 7)
            return state, emitted

    totals = TransitionTable(ModSevenCounter()).totals(
        [b"x" * 1000, b"-", b"x-" * 69], b"-", chunk_bytes=20
    )
    assert totals.tolist() == [142, 0, 9]


def test_encodes_whole_texts_when_tokenizer_may_merge_across_words():
    definition = json.loads(read_tokenizer(BYTE_TOKENIZER))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(definition)
    text = "one,two.\nthree"
    ids, _ = Encoder(definition).encode(pa.array([text, None]), 2)
    np.testing.assert_array_equal(
        ids, [*Tokenizer.from_str(definition).encode(text).ids, 2, 2]
    )


def test_count_tokens_preserves_rows_and_overwrites_existing_count(frame):
    rows = [(None if text == "one" else 1, text, "old") for text in EDGE_CASE_TEXTS * 2]
    counted = count_tokens(
        frame(rows, f"{TEXTS}, n_tokens STRING"), read_tokenizer(WORD_TOKENIZER)
    )
    assert counted.collect() == [
        (doc_id, text, len(reference_token_ids(WORD_TOKENIZER, text)))
        for doc_id, text, _ in rows
    ]
    assert (
        count_tokens(frame([], TEXTS), read_tokenizer(WORD_TOKENIZER)).collect() == []
    )


def test_count_tokens_rejects_unsupported_tokenizer(frame):
    with pytest.raises(ValueError, match="end-of-word"):
        count_tokens(frame([], TEXTS), read_tokenizer(BYTE_TOKENIZER))
