"""End-to-end tests for the built-in corpus jobs on the sample tables."""

from __future__ import annotations

import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from halfstar.llm import __main__ as command_line
from halfstar.llm import jobs, jobs_sql
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import reference_token_ids
from tests.llm.test_simhash import plain_fingerprint


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Yield a result lookup by job. Jobs run concurrently because each is mostly idle on small tables."""

    def run_job(job):
        return job(spark, sample_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures = {job: pool.submit(run_job, job) for job in command_line.JOBS.values()}
        yield lambda job: futures[job].result()


@pytest.fixture(scope="module")
def per_document(results):
    return lambda job: results(job).sort_by("doc_id").to_pandas()


@pytest.fixture(scope="module")
def documents(sample_dir):
    return pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_source_mix_matches_corpus_size(per_document, documents):
    mix = per_document(jobs.source_mix)
    assert mix["size"].tolist() == [
        len(text.encode().split()) for text in documents.text
    ]
    source_stats = mix.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert (
        source_stats.target.sum() == pytest.approx(mix["size"].sum())
        and (mix.taken <= 3 * mix["size"]).all()
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_fingerprints_are_hex_encoded(per_document, documents):
    groups = per_document(jobs.simhash_components)
    assert groups.fingerprint[:40].tolist() == [
        f"{plain_fingerprint(text):016x}" for text in documents.text[:40]
    ]
    assert (groups.groupby(documents.text).component_id.nunique() == 1).all()


def test_token_index_matches_reference_tokenizer(per_document, documents):
    token_ids = [
        [*reference_token_ids(jobs.BYTE_TOKENIZER, text), 2] for text in documents.text
    ]
    lengths = np.array(list(map(len, token_ids)))
    expected = np.column_stack(
        [
            documents.doc_id,
            lengths.cumsum() - lengths,
            lengths,
            list(map(checksum, token_ids)),
        ]
    )
    np.testing.assert_array_equal(per_document(jobs.compressed_token_index), expected)


def test_token_counts_and_packed_chunks_match_reference_tokenizer(
    per_document, documents
):
    token_ids = [
        reference_token_ids(jobs.WORD_TOKENIZER, text) for text in documents.text
    ]
    counts = [
        [len(text.encode()), len(ids), len(ids) > 2048]
        for text, ids in zip(documents.text, token_ids)
    ]
    assert (
        per_document(jobs.document_token_counts)
        .drop(columns="doc_id")
        .to_numpy()
        .tolist()
        == counts
    )

    chunks = per_document(jobs.packed_sequences).sort_values(["doc_id", "piece"])
    expected = [
        checksum([*ids, 0][start : start + 2048])
        for ids in token_ids
        for start in range(0, len(ids) + 1, 2048)
    ]
    assert chunks.ids_crc32.tolist() == expected
    sequence_lengths = chunks.groupby("sequence_id").length.sum()
    assert (
        sequence_lengths.max() == 2048
        and len(sequence_lengths) <= np.ceil(sequence_lengths.sum() / 2048) + 1
    )


def test_every_document_is_assigned_a_shard(per_document, documents):
    sharded = per_document(jobs.sharded_documents)
    assert (
        sharded[documents.columns].equals(documents)
        and sharded.shard.between(0, 63).all()
    )


def test_classifiers_generalise_to_held_out_documents(
    per_document, documents, sample_dir
):
    languages = per_document(jobs.document_languages)
    assert languages.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in documents.doc_id
    ]
    assert (languages.lang_pred == documents.lang)[languages.held_out].mean() > 0.95

    scored = per_document(jobs.toxicity_scores).merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert (scored.predicted == (scored.score >= 0.7)).all() and not scored.predicted[
        scored.toxic == 0
    ].any()
    clean_mean, toxic_mean = scored[scored.held_out].groupby("toxic").score.mean()
    assert toxic_mean > 2 * clean_mean


@pytest.mark.parametrize(
    "job", [jobs.nearest_embeddings, jobs.hard_negatives, jobs.benchmark_matches]
)
def test_search_jobs_match_reference_sql(results, sample_dir, job):
    assert_same_rows(
        results(job), run_sql(getattr(jobs_sql, job.__name__.upper()), sample_dir)
    )
    assert len(results(job))


def test_streamed_chunks_cover_all_reference_token_ids(per_document, documents):
    token_ids = {
        row.doc_id: [*reference_token_ids(jobs.WORD_TOKENIZER, row.text), 2]
        for row in documents.itertuples()
    }
    chunks = per_document(jobs.streamed_sequences).sort_values(["doc_id", "start"])
    assert all(
        row.ids_crc32 == checksum(token_ids[row.doc_id][row.start :][: row.length])
        for row in chunks.itertuples()
    )
    assert (
        chunks.groupby("doc_id").length.cumsum() == chunks.start + chunks.length
    ).all()
    assert chunks.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in token_ids.items()
    }
    sequence_lengths = np.sort(chunks.groupby("sequence_id").length.sum())
    assert 4064 <= sequence_lengths[1] and sequence_lengths[-1] <= 4096


def test_embedding_link_counts_match_brute_force(results, sample_dir):
    embeddings = pd.read_parquet(f"{sample_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    vectors = np.stack(embeddings.embedding).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    n_links = (vectors @ vectors.T >= 0.95 * np.outer(norms, norms)).sum(axis=1) - 1
    assert (
        results(jobs.embedding_components).sort_by("vec_id")["n_links"].to_pylist()
        == n_links.tolist()
    )


def test_cli_writes_result(spark, sample_dir, documents, tmp_path):
    args = command_line.parse_arguments(
        ["document_token_counts", sample_dir, "--output", str(tmp_path)]
    )
    command_line.execute(spark, args)
    assert len(pd.read_parquet(tmp_path / "result")) == len(documents)


def test_jobs_write_triplets_model_inputs_and_reusable_index_to_output_dir(
    spark, sample_dir, tmp_path
):
    mined_df = jobs.hard_negatives(spark, sample_dir, str(tmp_path / "triplets"))
    triplets = pd.read_parquet(tmp_path / "triplets")
    anchors, negatives = (
        np.floor(256.0 * np.stack(triplets[column]))
        for column in ("anchor", "negative")
    )
    assert (anchors * negatives).sum(
        axis=1
    ).tolist() == triplets.negative_score.tolist()
    assert len(triplets) == mined_df.count()

    chunks = jobs.streamed_sequences(
        spark, sample_dir, str(tmp_path / "inputs")
    ).toPandas()
    segment_ids = pd.read_parquet(tmp_path / "inputs").segment_ids
    assert (sum(map(max, segment_ids)), sum(map(np.count_nonzero, segment_ids))) == (
        len(chunks),
        chunks.length.sum(),
    )

    files_per_run = []
    for _ in range(2):
        matches_df = jobs.benchmark_matches(spark, sample_dir, str(tmp_path / "search"))
        assert_same_rows(
            matches_df.toArrow(), run_sql(jobs_sql.BENCHMARK_MATCHES, sample_dir)
        )
        files_per_run.append(set((tmp_path / "search").rglob("*.parquet")))
    assert files_per_run[0] == files_per_run[1] != set()
