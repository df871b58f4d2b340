from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.jobs import WORD_TOKENIZER
from halfstar.llm.online_packing import (
    Piece,
    WindowPacker,
    to_model_inputs,
    pack_online,
)
from halfstar.llm.tokens import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)


def make_pieces(lengths: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def filling(window: list[Piece]) -> int:
    return sum(len(piece.ids) for piece in window)


def reference_best_fit(
    lengths: list[int], capacity: int, max_open: int
) -> tuple[list[int], list[int]]:
    """Return the token counts of the emitted windows, in emission order, and of the windows still open."""
    emitted, still_open = [], []
    for length in lengths:
        if candidates := [
            filled for filled in still_open if filled + length <= capacity
        ]:
            still_open.remove(max(candidates))
        elif len(still_open) == max_open and length < capacity:
            emitted.append(max(still_open))
            still_open.remove(emitted[-1])
        filled = max(candidates, default=0) + length
        (emitted if filled == capacity else still_open).append(filled)
    return emitted, sorted(still_open, reverse=True)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_packer_without_gap_filling_matches_bounded_best_fit(lengths, max_open):
    packer = WindowPacker(20, max_open, max_gap=20)
    emitted = list(packer.place_all(make_pieces(lengths)))
    assert (
        list(map(filling, emitted)),
        list(map(filling, packer.still_open)),
    ) == reference_best_fit(lengths, 20, max_open)
    assert sum(map(len, [*emitted, *packer.drain()])) == len(lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 70)), st.integers(1, 4), st.integers(0, 5))
def test_each_token_is_packed_once_within_open_window_and_gap_limits(
    lengths, max_open, max_gap
):
    packer, emitted = WindowPacker(20, max_open, max_gap), []
    for piece in make_pieces(lengths):
        emitted += packer.place_all([piece])
        assert len(packer.still_open) <= max_open
    emitted += packer.drain()
    assert all(20 - max_gap <= filling(window) for window in emitted[:-1]) and all(
        filling(w) <= 20 for w in emitted
    )
    placed = [
        (piece.doc_id, piece.start + pos, token_id)
        for w in emitted
        for piece in w
        for pos, token_id in enumerate(piece.ids)
    ]
    assert sorted(placed) == [
        (doc_id, pos, pos)
        for doc_id, length in enumerate(lengths)
        for pos in range(length)
    ]


def test_typical_lengths_need_little_padding_and_few_splits():
    lengths = (
        np.random.default_rng(1).lognormal(6.2, 0.9, 5000).astype(int) % 4096 + 1
    ).tolist()
    packer = WindowPacker(4096, 64, 32)
    emitted = [*packer.place_all(make_pieces(lengths)), *packer.drain()]
    assert 4096 * len(emitted) < 1.005 * sum(lengths) and sum(
        map(len, emitted)
    ) < 1.05 * len(lengths)


@pytest.mark.parametrize("windows_per_merge", [1000, 6])
def test_sequences_contain_all_input_tokens(frame, windows_per_merge):
    rng = random.Random(0)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, generate_text(rng, n_words=21))] * 30,
    ]
    rows += [
        (doc_id, generate_text(rng, n_words=rng.randint(1, 40)))
        for doc_id in range(60, 120)
    ]
    documents = (
        frame(rows, TEXTS)
        .repartition(5)
        .selectExpr("*", "'clash' AS pieces", "0 AS ids", "1 AS is_open")
    )
    packed = pack_online(
        documents, read_tokenizer(WORD_TOKENIZER), 2, 64, 4, 1 / 32, windows_per_merge
    ).collect()

    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        ids = [*reference_token_ids(WORD_TOKENIZER, text), 2]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    for sequence in packed:
        ids, filled = unpack_token_ids(sequence.ids), 0
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            assert offset == filled
            actual.update(
                (doc_id, doc_tokens, *indexed_token)
                for indexed_token in enumerate(ids[offset:][:length], start)
            )
            filled += length
        assert filled == len(ids) <= 64 and sequence.padding == (
            0 if filled.bit_count() == 1 else 64 - filled
        )
    assert actual == expected and len(
        {sequence.sequence_id for sequence in packed}
    ) == len(packed)
    assert sum(sequence.padding > 2 for sequence in packed) <= -(
        -5 * 4 // windows_per_merge
    )


@pytest.mark.parametrize(("n_texts", "paddings"), [(0, []), (3, [4093]), (4, [0])])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    frame, n_texts, paddings
):
    packed = pack_online(
        frame([(1, None)] * n_texts, TEXTS), read_tokenizer(WORD_TOKENIZER), 2
    )
    assert [sequence.padding for sequence in packed.collect()] == paddings


def test_model_inputs_are_padded_and_preserve_piece_boundaries(frame):
    rng = random.Random(4)
    rows = list(
        enumerate(
            [
                None,
                "",
                *(generate_text(rng, n_words=rng.randint(1, 30)) for _ in range(300)),
            ]
        )
    )
    packed = pack_online(
        frame(rows, TEXTS).coalesce(1),
        read_tokenizer(WORD_TOKENIZER),
        2,
        24,
        2,
        max_padding=1,
    )
    expected = {}
    for sequence_id, pieces, ids, padding in packed.collect():
        positions = [
            (pos, segment_id)
            for segment_id, piece in enumerate(pieces, start=1)
            for pos in range(piece.length)
        ]
        expected[sequence_id] = [
            [*unpack_token_ids(ids), *[-1] * padding],
            *map(list, zip(*positions, *[(0, 0)] * padding)),
        ]
    assert {
        sequence_id: inputs
        for sequence_id, *inputs in to_model_inputs(packed, -1).collect()
    } == expected
    assert {16, 24} <= {len(ids) for ids, _, _ in expected.values()} <= {
        1,
        2,
        4,
        8,
        16,
        24,
    } and len(expected) > 256
    assert to_model_inputs(packed.limit(0), -1).collect() == []
