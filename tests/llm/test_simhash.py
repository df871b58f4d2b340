from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from halfstar.llm.simhash import (
    find_hamming_links,
    drop_near_duplicates,
    find_simhash_groups,
)
from tests.compare import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS,
    generate_text,
    reference_component_labels,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = Counter(
        xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes.items() if h >> bit & 1) > len(shingles)
    )


def within_hamming_radius(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    return (
        np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ fingerprints.view(np.uint64)
        )
        <= radius
    )


def test_groups_match_all_pairs_comparison(frame):
    rng = random.Random(2)
    base_texts = [generate_text(rng, n_words=400) for _ in range(4)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{base} {generate_text(rng, n_words=1)}" for base in base_texts * 8),
        base_texts[0].upper(),
    ]
    texts += [f"{base_texts[1]}\n" * 60, f"far{' ' * 200_000}apart"]
    ids = np.array(rng.sample(range(-50, 50), len(texts)))
    fingerprints = np.array(list(map(plain_fingerprint, texts)), np.uint64).view(
        np.int64
    )
    components = reference_component_labels(ids, within_hamming_radius(fingerprints, 2))
    assert len(set(components)) < len(set(fingerprints))

    documents = frame(zip(ids.tolist(), texts), TEXTS).selectExpr(
        "*", "0 AS fingerprint", "1 AS group"
    )
    assert row_multiset(find_simhash_groups(documents)) == Counter(
        zip(ids, fingerprints, components)
    )


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_links_preserve_components_across_bands_and_skewed_bucket_tiles(frame, radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1]
    variants = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for centre in centres
        for n in range(5)
    ]
    variants += [
        centres[0] ^ sum(1 << bit for bit in rng.sample(range(40, 64), 3))
        for _ in range(200)
    ]
    fingerprints = np.unique(np.array(variants, np.uint64).view(np.int64))
    actual = np.eye(len(fingerprints), dtype=bool)
    for link in find_hamming_links(
        frame(zip(fingerprints.tolist() * 2), "fingerprint BIGINT"), radius, tile_rows=8
    ).collect():
        actual[tuple(np.searchsorted(fingerprints, link))] = True
    expected = within_hamming_radius(fingerprints, radius)
    np.testing.assert_array_equal(
        reference_component_labels(fingerprints, actual | actual.T),
        reference_component_labels(fingerprints, expected),
    )


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(frame):
    text_a, text_b, text_c, text_d = (
        generate_text(random.Random(seed)) for seed in range(4)
    )
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
        (9, text_d),
        (7, None),
    ]
    documents = frame([*rows, (8, "")], TEXTS).selectExpr(
        "*", "'mine' AS row", "1 AS text_hash"
    )
    expected = [(5, text_a), (5, text_b), (None, text_c), (9, text_d), (7, None)]
    assert row_multiset(drop_near_duplicates(documents)) == Counter(
        (*row, "mine", 1) for row in expected
    )
    components = {
        (5, 5): 3,
        (None, 5): 1,
        (9, 5): 1,
        (None, None): 2,
        (9, 9): 1,
        (7, 7): 1,
        (8, 7): 1,
    }
    assert (
        row_multiset(find_simhash_groups(documents).drop("fingerprint")) == components
    )


def test_empty_input_returns_no_groups(frame):
    assert find_simhash_groups(frame([], TEXTS)).collect() == []
