"""Near-duplicate detection with SimHash (Charikar, 2002), matching fingerprints within a small Hamming distance.

Distinct fingerprints are grouped into tiles of equal popcount, and pairs of tiles are compared exactly using XOR and
bit count. Tiles whose popcounts differ by more than the radius cannot contain a match and are never compared. Neither
are tiles in different hash buckets (``zone``): matching fingerprints agree on at least one of ``radius + 1`` bit bands,
so the comparison runs once per band, bucketed by that band's value. The bucket count grows with the corpus, which keeps
the work linear without losing matches.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from halfstar.llm.components import union_groups, with_component_id, with_group
from halfstar.llm.workers import apply_model, prepare_workers, limit_arrow_batch_size
from halfstar.operators.joins import Lookup, attach
from halfstar.runtime import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
TILE_ROWS = 1024

_TILES_PER_ZONE = 8
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)
_CELL_KEY = ("band", "zone", "n_ones")


def find_simhash_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labelling each connected component by its smallest id.

    Text that is null or has no words gets fingerprint 0 and is matched like any other. Long text is not truncated.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input produces no rows.
    """
    fingerprint = simhash(documents.sparkSession, F.col("text"), shingle_words)
    grouped = _grouped(
        documents.select("doc_id", fingerprint.alias("fingerprint")), radius
    )
    return with_component_id(grouped, "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_simhash_groups` group, preserving all columns.

    Null ids sort last. Ties on id are broken by text hash, and any remaining ties are broken arbitrarily.
    """
    key_columns = ("doc_id", "text_hash")
    keyed_docs = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    fingerprint = simhash(documents.sparkSession, F.col("row.text"), shingle_words)
    grouped = materialize(
        _grouped(
            keyed_docs.select(*key_columns, fingerprint.alias("fingerprint")), radius
        )
    )

    sort_key = F.struct(F.isnull("doc_id").alias("is_null"), *key_columns)
    group_stats = grouped.groupBy("group").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
    )
    canonical_keys = group_stats.where("n_rows > 1").selectExpr(
        "group", "first.doc_id AS first_id", "first.text_hash AS first_hash"
    )
    members = attach(grouped, Lookup.of(canonical_keys, "group"), how="inner")
    key_counts = members.groupBy(
        *key_columns,
        F.expr("doc_id <=> first_id AND text_hash = first_hash AS is_first"),
    ).count()
    duplicate_keys, metrics = Lookup.with_totals(
        key_counts.where("NOT is_first OR count > 1"),
        key_columns,
        n_repeated_firsts=F.count_if("is_first"),
    )

    deduplicated = attach(keyed_docs, duplicate_keys.select(), how="left_anti")
    if metrics["n_repeated_firsts"]:
        deduplicated = deduplicated.unionByName(
            attach(
                keyed_docs, duplicate_keys.where("is_first"), how="left_semi"
            ).dropDuplicates(key_columns)
        )
    return deduplicated.select("row.*")


def simhash(
    spark: SparkSession, text: Column, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the XXH64 shingle hashes, counting duplicates.

    Only A to Z are lowercased, and words are split on ASCII whitespace. Text shorter than a shingle is treated as a
    single shingle.
    """
    return apply_model(spark, shingle_words, _fingerprints, text, "BIGINT")


def find_hamming_links(
    fingerprints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connectivity as all ``fingerprint`` pairs within ``radius``."""
    prepare_workers(fingerprints.sparkSession)
    unique_fingerprints, metrics = materialize_with_metrics(
        fingerprints.select("fingerprint").distinct(), n_values=F.count("*")
    )
    n_buckets = max(1, math.ceil(metrics["n_values"] / (_TILES_PER_ZONE * tile_rows)))
    buckets = [
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), n_buckets)
        for mask in _band_masks(radius + 1)
    ]
    bucketed = unique_fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("n_ones"),
        F.posexplode(F.array(buckets)).alias("band", "zone"),
    )

    # Split skewed cells (e.g. from a large near-duplicate group) into tiles to spread comparisons across tasks.
    cells = bucketed.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count("*") / tile_rows).alias("n_tiles")
    )
    skewed_cells = Lookup.of(cells.where("n_tiles > 1"), *_CELL_KEY)
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    tile_groups = attach(bucketed, skewed_cells).groupBy(
        *_CELL_KEY, F.pmod(F.xxhash64("fingerprint", "band"), n_tiles).alias("tile")
    )
    tiles = tile_groups.agg(F.collect_list("fingerprint").alias("hosts"))

    candidate_popcounts = F.explode(F.sequence("n_ones", F.col("n_ones") + radius))
    cell_probes = tiles.select(
        "band",
        "zone",
        F.struct("n_ones", "tile").alias("home"),
        F.col("hosts").alias("guests"),
        candidate_popcounts,
    ).withColumnRenamed("col", "n_ones")
    tile_probes = attach(cell_probes, skewed_cells).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    tile_pairs = tile_probes.join(tiles.hint("merge"), [*_CELL_KEY, "tile"]).where(
        "home <= struct(n_ones, tile)"
    )

    def compare_tile_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["guests"], batch["hosts"])
            edges = [
                _compare_tiles(left.values.to_numpy(), right.values.to_numpy(), radius)
                for left, right in pairs
            ]
            yield pa.record_batch(list(np.hstack(edges)), ["node", "other"])

    return tile_pairs.select("guests", "hosts").mapInArrow(
        compare_tile_pairs, "node BIGINT, other BIGINT"
    )


def _grouped(df: DataFrame, radius: int) -> DataFrame:
    with limit_arrow_batch_size(df.sparkSession):
        materialized = materialize(df)
    return with_group(
        materialized,
        "fingerprint",
        materialize(find_hamming_links(materialized, radius)),
    )


def _band_masks(n_bands: int) -> list[int]:
    """Return one signed 64-bit mask per band, selecting every ``n_bands``-th bit starting at the band's index."""
    masks = np.array(
        [sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)],
        np.uint64,
    )
    return masks.view(np.int64).tolist()


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    left_idx, right_idx = np.divmod(np.flatnonzero(distances <= radius), len(right))
    nodes = np.concatenate([left, right])
    roots = np.arange(len(nodes))
    union_groups(roots, left_idx, len(left) + right_idx)
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    buffer = b"".join(
        _fingerprint(text.as_py() or b"", shingle_words)
        for text in texts.cast(pa.large_binary())
    )
    return pa.array(np.frombuffer(buffer, "<i8"))


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes()


def _shingles(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield all shingles in batches of fewer than 65,536."""
    words, n_words = [], 0
    for chunk_match in _TEXT_CHUNK_PATTERN.finditer(text):
        new_words = chunk_match[0].lower().split()
        n_words += len(new_words)
        words = words[max(0, len(words) - size + 1) :] + new_words
        yield map(b" ".join, zip(*(words[shift:] for shift in range(size))))
    if 0 < n_words < size:
        yield [b" ".join(words)]
