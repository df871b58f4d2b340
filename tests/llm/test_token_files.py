"""Test grammar compression and the write/read round trip of token shards."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from halfstar.llm.grammar import Grammar
from halfstar.llm.jobs import BYTE_TOKENIZER
from halfstar.llm.token_files import write_token_files
from halfstar.llm.tokens import read_tokenizer
from halfstar.runtime import small_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)

ROWS = [
    *((100 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *((i * 7 % 40 - 5, generate_text(random.Random(i))) for i in range(40)),
    *[
        (None, "no id"),
        (3, "same id"),
        (3, "same id"),
        (2**40, generate_text(random.Random(0), n_words=5000)),
    ],
]


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    documents = small_frame(session, ROWS, TEXTS).selectExpr(
        "*", "'clash' AS start", "1 AS origin", "2 AS part"
    )
    folder = str(tmp_path_factory.mktemp("tokens") / "corpus")
    return write_token_files(
        documents, read_tokenizer(BYTE_TOKENIZER), 2, folder, shard_tokens=500
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 40)),
        max_size=12,
    ),
    st.data(),
)
def test_grammar_round_trips_arbitrary_spans(repeats, data):
    ids = [token for phrase, count in repeats for token in phrase * count]
    grammar = Grammar.from_bytes(Grammar.compress(np.array(ids, np.uint32)).to_bytes())
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert (
        grammar.expand(0, len(ids)).tolist(),
        grammar.expand(start, stop).tolist(),
    ) == (ids, ids[start:stop])


def test_expands_all_spans_including_empty_spans_inside_a_rule():
    ids = [7, 7, 9] * 20
    grammar = Grammar.compress(np.array(ids))
    assert len(grammar.rules) > 1
    for start, stop in combinations_with_replacement(range(len(ids) + 1), 2):
        assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_nested_rules_compress_repeated_passage_to_few_symbols():
    grammar = Grammar.compress(
        np.tile(np.random.default_rng(0).integers(50_000, size=200), 50)
    )
    assert len(grammar.sequence) < 50 and grammar.rule_lengths.max() >= 200


def test_uses_four_byte_symbols_when_ids_exceed_two_byte_range():
    ids = np.concatenate([np.arange(70_000), np.tile([5, 200_000], 4000)])
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    assert grammar.sequence.itemsize == 4 and len(grammar.rules)
    np.testing.assert_array_equal(grammar.expand(0, len(ids)), ids)


def test_all_rows_round_trip_in_doc_id_order(files):
    stored = sorted(files.documents().collect(), key=lambda row: row.start)
    expected = Counter(
        (doc_id, *reference_token_ids(BYTE_TOKENIZER, text), 2) for doc_id, text in ROWS
    )
    assert (
        Counter((row.doc_id, *unpack_token_ids(row.ids)) for row in stored) == expected
    )
    assert [row.doc_id for row in stored] == [
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
        None,
    ]
    assert [row.start for row in stored] == list(
        accumulate((len(row.ids) // 4 for row in stored[:-1]), initial=0)
    )
    assert len({row.part for row in files.shards().select("part").collect()}) > 1


def test_reads_document_ranges_and_token_spans(files):
    stored = sorted(files.documents().collect(), key=lambda row: row.start)
    assert sorted(files.documents(between=(3, 20)).collect()) == [
        row for row in stored[:-1] if 3 <= row.doc_id <= 20
    ]
    parts = sorted(files.span(333, 2500).collect())
    assert len(parts) > 1
    assert (
        b"".join(row.ids for row in parts)
        == b"".join(row.ids for row in stored)[4 * 333 : 4 * 2500]
    )


def test_empty_input_writes_empty_corpus_that_is_not_overwritten(frame, tmp_path):
    args = frame([], TEXTS), read_tokenizer(BYTE_TOKENIZER), 2, str(tmp_path)
    assert write_token_files(*args).documents().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args)
