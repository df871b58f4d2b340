"""End-to-end pipeline tests on a synthetic corpus that uses invented words in place of insults."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from unittest.mock import Mock

import pytest

import corpus_pipeline
from halfstar.llm.jobs import WORD_TOKENIZER
from halfstar.sources.outputs import OutputFolder
from tests.compare import row_multiset
from tests.llm.corpus import (
    DOCUMENTS,
    SYLLABLES,
    add_insults,
    reference_token_ids,
    generate_text,
)

CONFLICTING_COLUMNS = (
    "'mine' AS score",
    "1 AS row",
    "2 AS copies",
    "3 AS fingerprint",
    "4 AS lang_pred",
    "5 AS length",
)


@pytest.fixture
def run_stages(spark, frame, tmp_path):
    def run(rows, labels):
        documents = frame(rows, DOCUMENTS).selectExpr("*", *CONFLICTING_COLUMNS)
        documents.write.parquet(str(tmp_path / "documents.parquet"))
        frame(labels, "doc_id BIGINT, toxic INT").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        output = OutputFolder(spark, tmp_path / "stages")
        original_conf = spark.conf.getAll
        pieces = corpus_pipeline.run(spark, str(tmp_path), output.root).collect()
        stages = [output.table(name).read() for name, _ in corpus_pipeline.STAGES[:-1]]
        assert (
            all(stage.dtypes == documents.dtypes for stage in stages)
            and spark.conf.getAll == original_conf
        )

        ids = dict(
            output.table(corpus_pipeline.SEQUENCES)
            .read()
            .select("sequence_id", "ids")
            .collect()
        )
        assert sum(map(len, ids.values())) == 4 * sum(piece.length for piece in pieces)
        for piece in pieces:
            assert (
                zlib.crc32(
                    ids[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
                )
                == piece.ids_crc32
            )
        assert len(
            {(piece.doc_id, piece.piece, piece["copy"]) for piece in pieces}
        ) == len(pieces)
        return (
            *(
                row_multiset(stage.select("doc_id", "text", "lang", "source"))
                for stage in stages
            ),
            pieces,
        )

    return run


def test_each_stage_removes_exactly_the_expected_rows(run_stages, either_join):
    rng = random.Random(5)

    def make_document(doc_id, n_words=80):
        lang = rng.choice([*SYLLABLES])
        return (
            doc_id,
            generate_text(rng, lang, n_words),
            lang,
            rng.choice(["web", "web", "books", "code", None]),
        )

    clean = [
        *map(make_document, range(150)),
        make_document(150, 6000),
        make_document(None),
        (151, generate_text(rng), None, "web"),
    ]
    toxic = [
        (doc_id, add_insults(rng, text), *rest)
        for doc_id, text, *rest in map(make_document, range(200, 240))
    ]
    duplicates = [
        clean[0],
        *((300 + n, *clean[1][1:]) for n in range(60)),
        (400, clean[150][1] + " ka", *clean[150][2:]),
    ]
    unknown_lang = [
        (500 + n, text, None, "web")
        for n, text in enumerate([None, "", "12 34", "日本語 日本"])
    ]
    labels = [
        *((row[0], 0) for row in clean[:120]),
        *((row[0], 1) for row in toxic[:34]),
    ]

    known_lang, non_toxic, deduplicated, mixed, pieces = run_stages(
        clean + toxic + duplicates + unknown_lang, labels
    )
    assert known_lang == Counter(clean + toxic + duplicates)
    assert non_toxic == Counter(clean + duplicates)
    assert deduplicated == Counter(clean)
    assert mixed.keys() < deduplicated.keys() and 1 < max(mixed.values()) <= 3
    n_tokens = Counter()
    for piece in pieces:
        n_tokens[piece.doc_id] += piece.length
    assert n_tokens == {
        row[0]: n * (len(reference_token_ids(WORD_TOKENIZER, row[1])) + 1)
        for row, n in mixed.items()
    }


def test_empty_corpus_passes_through_every_stage(run_stages):
    assert not any(run_stages([], []))


def test_downstream_stages_handle_null_empty_and_very_long_texts(
    spark, frame, tmp_path
):
    rows = [
        (1, None, None, None),
        (2, "", "aa", "web"),
        (3, "ka " * 900_000, "aa", "web"),
    ]
    frame([(1, 1), (2, 0), (3, 0)], "doc_id BIGINT, toxic INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    non_toxic, deduplicated, mixed, pieces = (
        stage(spark, frame(rows, DOCUMENTS), str(tmp_path))
        for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert (
        row_multiset(non_toxic),
        row_multiset(deduplicated),
        row_multiset(mixed),
    ) == (Counter(rows), Counter(rows[::2]), Counter(rows[1:]))
    assert dict(pieces.groupBy("doc_id").sum("length").collect()) == {
        1: 1,
        2: 1,
        3: 900_001,
    }


def test_rerun_reuses_completed_stages_only_if_input_is_unchanged(
    spark, frame, tmp_path, monkeypatch
):
    def append_and_run(text):
        frame([(1, text, "aa", "web")] * bool(text), DOCUMENTS).write.parquet(
            f"{tmp_path}/documents.parquet", "append"
        )
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages").count()

    frame([], "doc_id BIGINT, toxic INT").write.parquet(f"{tmp_path}/labels.parquet")
    first_stage = Mock(side_effect=lambda _, docs, __: docs)
    last_stage = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("last", last_stage)]
    )
    with pytest.raises(InterruptedError):
        append_and_run("one")
    last_stage.side_effect = corpus_pipeline.pack
    assert [
        append_and_run(None),
        append_and_run(None),
        first_stage.call_count,
        last_stage.call_count,
    ] == [1, 1, 1, 2]
    assert [append_and_run("two"), first_stage.call_count] == [2, 2]
