from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.complements import SubsetSumIndex, pack_lengths
from halfstar.llm.jobs import WORD_TOKENIZER
from halfstar.llm.packing import tokenize_into_pieces, pack_pieces, pack_sequences
from halfstar.llm.tokens import read_tokenizer
from tests.compare import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)

PIECES = "doc_id BIGINT, piece INT, length BIGINT"


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=9))
def test_subset_sum_index_finds_smallest_available_complement(lengths):
    index = SubsetSumIndex(np.bincount(lengths, minlength=21))
    index.add(lengths.pop(), -1)
    for gap in range(21):
        sizes = [
            size for size in range(4) if gap in map(sum, combinations(lengths, size))
        ]
        complement = index.complement(gap)
        if sizes:
            assert (len(complement), sum(complement)) == (sizes[0], gap) and Counter(
                complement
            ) <= Counter(lengths)
        else:
            assert complement is None


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_all_lengths_are_packed_without_gaps_or_overflow(lengths):
    bins, offsets = pack_lengths(np.array(lengths, np.int64), 20)
    filled = Counter()
    for bin_id, offset, length in sorted(zip(bins, offsets, lengths)):
        assert offset == filled[bin_id]
        filled[bin_id] += length
    assert max(filled.values(), default=0) <= 20


def test_exact_complements_use_fewer_bins_than_best_fit():
    # Best fit would put the two fours together, and then need three bins.
    assert pack_lengths(np.array([4, 4, 3, 3, 3, 3]), 10)[0].max() == 1


@pytest.mark.parametrize("n_pieces", [200, 5000])
def test_bin_count_is_near_optimal_for_typical_lengths(n_pieces):
    lengths = (
        np.random.default_rng(1).lognormal(6.2, 0.9, n_pieces).astype(int) % 2048 + 1
    )
    assert pack_lengths(lengths, 2048)[0].max() <= np.ceil(lengths.sum() / 2048)


def test_sequences_contain_all_input_tokens(frame):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, generate_text(random.Random(0), n_words=21))] * 30,
    ]
    documents = frame(rows, TEXTS).selectExpr("*", "'clash' AS piece", "0 AS ids")
    pieces = tokenize_into_pieces(
        documents, read_tokenizer(WORD_TOKENIZER), 0, capacity=32
    )
    pieces = pieces.selectExpr(
        "*", "'old' AS offset", "7 AS row", "8 AS lot", "9 AS copy"
    )
    packed = pack_pieces(pieces, 32, group_pieces=60)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference_token_ids(WORD_TOKENIZER, text), 0]
        expected.update(
            (doc_id, start // 32, start, *ids[start : start + 32])
            for start in range(0, len(ids), 32)
        )

    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in pack_sequences(pieces, 32, 60).collect()
    }
    placements = [
        (row, sequences[row.sequence_id][row.offset :][: row.length])
        for row in packed.collect()
    ]
    assert (
        Counter((row.doc_id, row.piece, row.start, *ids) for row, ids in placements)
        == expected
    )
    assert max(map(len, sequences.values())) == 32 and {
        (row.row, row.lot) for row, _ in placements
    } == {(7, 8)}


def test_duplicates_are_numbered_and_layout_is_independent_of_partitioning(frame):
    rng = random.Random(1)
    rows = [(doc_id, 0, rng.randint(1, 32)) for doc_id in range(400)]
    rows += rows[:50] * 2 + rows[50:51] * 250
    shuffled = (
        frame(rng.sample(rows, len(rows)), PIECES).repartition(n_partitions)
        for n_partitions in (1, 5)
    )
    layouts = [
        row_multiset(pack_pieces(pieces, 32, group_pieces=100)) for pieces in shuffled
    ]
    assert layouts[0] == layouts[1]
    numbered = [
        (*row, copy)
        for row, n_copies in Counter(rows).items()
        for copy in range(n_copies)
    ]
    assert sorted((*row[:3], row[-1]) for row in layouts[0].elements()) == sorted(
        numbered
    )
    assert len({row[3] >> 32 for row in layouts[0] if row[0] == 50}) > 4


def test_empty_input_returns_no_pieces(frame):
    assert (
        pack_pieces(
            tokenize_into_pieces(frame([], TEXTS), read_tokenizer(WORD_TOKENIZER), 0)
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(frame, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(frame([(1, 0, length)], PIECES), 10)
