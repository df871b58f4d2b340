"""Test ranked lexical search against a brute-force BM25 implementation in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.arrays import lengths_to_offsets
from halfstar.llm.lexical_search import LexicalIndex, StoredIndex, BM25Params
from halfstar.llm.max_score import (
    DOC_TYPE,
    ImpactSegment,
    PostingLists,
    intersect,
    prefix_bounds,
)
from tests.compare import row_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, TEXTS, generate_text
from tests.test_tables import failing

QUERIES = "query_id BIGINT, text STRING"


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_bm25_search(
    documents: list[tuple], queries: list[tuple], k: int, k1: int = 20, b: int = 50
) -> Counter:
    doc_terms = [
        (doc_id, terms)
        for doc_id, text in documents
        if (terms := Counter(reference_tokenize(text)))
    ]
    n_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freqs = Counter(t for _, terms in doc_terms for t in terms)
    idf = {
        term: math.floor(1000 * math.log((2 * len(doc_terms) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }

    def score(terms: Counter, query_terms: set[bytes]) -> int:
        length_norm = k1 * (100 - b + b * terms.total() * len(doc_terms) // n_terms)
        return sum(
            idf[term] * (10**9 * terms[term] // (1000 * terms[term] + length_norm))
            for term in query_terms
        )

    results = Counter()
    for query_id, text in queries:
        top_k = sorted(
            (-score(terms, set(reference_tokenize(text)) & set(terms)), doc_id)
            for doc_id, terms in doc_terms
        )[:k]
        results.update(
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, start=1)
            if neg_score
        )
    return results


def build_segment_and_query(
    impacts: np.ndarray, depth: int
) -> tuple[ImpactSegment, np.ndarray, np.ndarray]:
    """Build a segment from a term-by-document impact matrix, and a query containing all of its terms."""
    term, doc = np.nonzero(impacts)
    terms = PostingLists(
        lengths_to_offsets(np.count_nonzero(impacts, axis=1)),
        doc.astype(DOC_TYPE),
        impacts[term, doc],
    )
    pairs = intersect(
        terms, np.array(list(pairwise(range(len(impacts)))), int).reshape(-1, 2), depth
    )
    deserialized = PostingLists.from_bytes(
        terms.to_bytes(), len(impacts)
    ), PostingLists.from_bytes(pairs.to_bytes(), len(impacts) - 1)
    return (
        ImpactSegment(impacts.shape[1], *deserialized),
        np.arange(len(impacts)),
        np.arange(len(impacts) - 1),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 1, 2, 5]), min_size=9, max_size=9), min_size=1
    ),
    st.integers(1, 20),
)
def test_segment_search_returns_exactly_the_documents_meeting_threshold(
    rows, threshold
):
    impacts = np.array(rows)
    segment, terms, pairs = build_segment_and_query(impacts, depth=2)
    pair_impacts = np.where(impacts[:-1] * impacts[1:], impacts[:-1] + impacts[1:], 0)
    assert segment.pairs.maxima.tolist() == pair_impacts.max(axis=1).tolist()
    bounds = prefix_bounds(
        segment.terms.maxima.tolist(), segment.pairs.maxima.tolist()
    )[1:]
    assert (impacts.cumsum(axis=0).max(axis=1) <= bounds).all() and (
        bounds <= impacts.max(axis=1).cumsum()
    ).all()

    scores = impacts.sum(axis=0)
    assert dict(zip(*segment.search(terms, pairs, threshold))) == {
        doc: n for doc, n in enumerate(scores) if n >= threshold
    }
    assert segment.first_floor(terms, pairs, 2) <= max(1, np.sort(scores)[-2])


def test_pair_bounds_prune_more_postings_than_single_term_bounds():
    rng = np.random.default_rng(0)
    impacts = rng.integers(50, 100, (12, 3000)) * (rng.random((12, 3000)) < 0.01)
    segment, terms, pairs = build_segment_and_query(impacts, depth=1)
    summed_maxima = impacts.max(axis=1)[:-1] + impacts.max(axis=1)[1:]
    baseline = replace(
        segment,
        pairs=PostingLists(np.arange(12), np.zeros(11, DOC_TYPE), summed_maxima),
    )

    def count_postings_read(target_segment: ImpactSegment) -> int:
        with patch.object(
            PostingLists,
            "entries_of",
            autospec=True,
            side_effect=PostingLists.entries_of,
        ) as entries_spy:
            target_segment.search(terms, pairs, 420)
        return target_segment.terms.lengths[entries_spy.call_args.args[1]].sum()

    assert count_postings_read(segment) < 0.7 * count_postings_read(baseline)


def test_ranking_matches_reference_across_segments_query_blocks_and_duplicates(frame):
    rng = random.Random(1)
    texts = [
        f"all {generate_text(rng, rng.choice([*SYLLABLES]), rng.randint(1, 90))}"
        for _ in range(200)
    ]
    documents = list(
        enumerate(
            rng.sample(
                [*texts, *texts[:1] * 100, f"all {generate_text(rng, 'aa', 9000)}"], 301
            )
        )
    )
    queries = list(
        enumerate(
            [
                *(
                    generate_text(rng, lang, n)
                    for lang in SYLLABLES
                    for n in (1, 2, 8, 40)
                ),
                texts[0],
                "ALL",
            ]
        )
    )
    index = LexicalIndex.build(
        frame(documents, TEXTS).repartition(3), segment_bytes=8000
    )
    assert index.segments.count() > 10
    assert row_multiset(
        index.search(frame(queries, QUERIES), 7, block_bytes=2000)
    ) == reference_bm25_search(documents, queries, 7)
    reweighted = index.search(frame(queries, QUERIES), 2, BM25Params(12, 75))
    assert row_multiset(reweighted) == reference_bm25_search(
        documents, queries, 2, 12, 75
    )


def test_search_handles_edge_case_documents_and_queries(frame):
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "one"),
        (-(2**62), "É_é ONE"),
    ]
    conflicting_columns = "1 AS score", "2 AS rank", "3 AS term", "4 AS position"
    index = LexicalIndex.build(
        frame([*documents, (None, "one two")], TEXTS).selectExpr(
            "*", *conflicting_columns
        )
    )
    queries = frame(
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "two"),
            (None, "one TWO"),
            (50, "unheard"),
        ],
        QUERIES,
    )
    expected = reference_bm25_search(
        documents, [*enumerate(EDGE_CASE_TEXTS), (None, "one two")], 50
    )
    assert (
        row_multiset(index.search(queries.selectExpr("*", *conflicting_columns), 50))
        == expected
    )
    assert index.search(frame([], QUERIES), 50).collect() == []


def test_corpus_without_terms_returns_no_results(frame):
    for documents in ([], [(1, None), (2, " ... ")]):
        assert (
            LexicalIndex.build(frame(documents, TEXTS))
            .search(frame([(1, "one")], QUERIES), 5)
            .collect()
            == []
        )


def test_incremental_index_ranks_like_full_build(spark, frame, output):
    def reopen_index() -> StoredIndex:
        return StoredIndex(spark, output.path("index"), segment_bytes=4000, max_parts=2)

    rng = random.Random(3)
    documents = list(
        enumerate(
            [
                *(
                    generate_text(rng, lang, 3 * n)
                    for lang in SYLLABLES
                    for n in range(1, 25)
                ),
                None,
                "",
            ]
        )
    )
    queries = list(enumerate(generate_text(rng, lang, 6) for lang in SYLLABLES))
    assert reopen_index().open().n_documents == 0
    reopen_index().add(frame(documents[:20], TEXTS), 0)
    first_snapshot = reopen_index().open()
    with pytest.raises(Exception, match="stopped by the test"):
        reopen_index().add(failing(frame(documents[20:30], TEXTS)), 1)
    for batch_id, batch in (
        (0, documents[:20]),
        (1, documents[20:30]),
        (2, []),
        (3, documents[30:]),
    ):
        reopen_index().add(frame(batch, TEXTS), batch_id)
    for index, indexed_docs in (
        (first_snapshot, documents[:20]),
        (reopen_index().open(), documents),
    ):
        assert (
            row_multiset(index.search(frame(queries, QUERIES), 9))
            == reference_bm25_search(indexed_docs, queries, 9)
            != {}
        )


def test_removed_documents_do_not_affect_ranking(spark, frame, output, either_join):
    def make_ids_df(*doc_ids):
        return frame(zip(doc_ids), "doc_id BIGINT").selectExpr(
            "*", "1 AS unwanted", "2 AS row_index"
        )

    rng = random.Random(5)
    old_docs = [
        *enumerate(
            generate_text(rng, lang, 4 * n) for lang in SYLLABLES for n in range(1, 16)
        ),
        (7, "again"),
        (500, None),
    ]
    new_docs = [
        (600, "singular words"),
        (601, generate_text(rng, n_words=2000)),
        (602, ""),
    ]
    queries = list(
        enumerate(
            [
                *(generate_text(rng, lang, 6) for lang in SYLLABLES),
                "again singular words",
            ]
        )
    )
    index = StoredIndex(spark, output.path("index"), segment_bytes=1500)
    table = output.table("index")
    index.remove(make_ids_df(1), 0)
    index.add(frame(old_docs, TEXTS), 1)
    index.add(frame(new_docs, TEXTS), 2)
    folders = table.current_folders()
    with pytest.raises(Exception, match="stopped by the test"):
        index.remove(failing(make_ids_df(1)), 3)

    removed_ids = [*range(0, 60, 7), *range(20, 30), 500]
    index.remove(make_ids_df(*removed_ids, 7, None, -5), 3)
    index.remove(make_ids_df(1), 3)
    assert [
        after == before for after, before in zip(table.current_folders(), folders)
    ] == [True, False, True]
    index.remove(make_ids_df(600, 601), 4)
    assert index.open().segments.where("terms LIKE '%singular%'").isEmpty()
    index.add(frame([(7, "words again")], TEXTS), 5)
    remaining_docs = [
        *(row for row in old_docs if row[0] not in removed_ids),
        (7, "words again"),
    ]
    assert (
        row_multiset(index.open().search(frame(queries, QUERIES), 9))
        == reference_bm25_search(remaining_docs, queries, 9)
        != {}
    )
