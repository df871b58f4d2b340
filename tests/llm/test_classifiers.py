"""Tests for the language and toxicity classifiers, using synthetic languages and insults."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.llm.kneser_ney import N_FOLDS, ClassModels
from halfstar.llm.language import LanguageModel
from halfstar.llm.toxicity import COMPARISONS, THRESHOLD, ToxicityModel
from halfstar.llm.word_model import MemoryBudget
from halfstar.llm.words import MAX_LETTERS, SYMBOL_BITS, word_blocks
from halfstar.runtime import small_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TEXTS,
    add_insults,
    generate_text,
)

LABELLED = "lang STRING, text STRING"
LABELS = "doc_id BIGINT, toxic INT"
EXAMPLES = [
    (lang, generate_text(random.Random(seed), lang))
    for seed, lang in enumerate([*SYLLABLES] * 4 + ["bb"])
]
TINY_BUDGET = MemoryBudget(head_bytes=20_000, lot_bytes=20_000, block_bytes=2000)
LONG_TEXTS = [
    "kaki,Bergen;" * 700,
    "ka" * 3000 + " ki",
    generate_text(random.Random(0), "cc", 900),
]


def predict_texts(predict_fn, frame, texts: list[str | None]) -> list:
    """Return the model's prediction for each text, in input order."""
    rows = sorted(predict_fn(frame(enumerate(texts), TEXTS), ["doc_id"]).collect())
    return [row[1] if len(row) == 2 else row[1:] for row in rows]


@pytest.fixture(scope="module")
def languages(spark):
    return LanguageModel.fit(
        small_frame(
            spark, [*EXAMPLES, (None, "qqq"), ("bb", None), ("bb", "")], LABELLED
        )
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_toxicity_model(spark, MemoryBudget())


def fit_toxicity_model(spark, budget: MemoryBudget) -> ToxicityModel:
    rng = random.Random(3)
    texts = [
        generate_text(rng, rng.choice([*SYLLABLES]), rng.randint(20, 150))
        for _ in range(400)
    ]
    rows = [
        (doc_id, text if doc_id % 8 else add_insults(rng, text))
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(403)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    documents_df = small_frame(
        spark, [*rows, rows[0], (400, None), (401, ""), (None, "ka")], TEXTS
    )
    colliding_columns_df = documents_df.selectExpr("*", "1 AS is_toxic", "2 AS fold")
    return ToxicityModel.fit(
        colliding_columns_df, small_frame(spark, labels, LABELS), 300, budget=budget
    )


def features_by_level(word: str) -> list[list[str]]:
    ngrams = (
        [f" {word} "[i : i + n] for i in range(len(word) + 3 - n)]
        for n in range(5, 0, -1)
    )
    return [[word], *([ngram for ngram in level if ngram != " "] for level in ngrams)]


def plain_language_score(text: str) -> tuple[str, float]:
    counts = {lang: [Counter() for _ in range(6)] for lang in SYLLABLES}
    for lang, example in EXAMPLES:
        for word in example.split():
            for level, features in zip(counts[lang], features_by_level(word)):
                level.update(features)
    words, totals, n_known = re.findall(r"[^\W\d_]+", text.lower()), Counter(), 0
    for word in words:
        for level, features in enumerate(features_by_level(word)):
            if known := [
                feature
                for feature in features
                if any(feature in freqs[level] for freqs in counts.values())
            ]:
                unseen_prob = 0.5 / (
                    max(freqs[level].total() for freqs in counts.values()) + 100_000
                )
                for lang, freqs in counts.items():
                    probs = [
                        freqs[level][feature] / freqs[level].total() or unseen_prob
                        for feature in known
                    ]
                    totals[lang] += np.log(probs).mean()
                n_known += 1
                break
    ((best_lang, best_total),) = totals.most_common(1)
    return best_lang, n_known / len(words) / sum(
        math.exp((total - best_total) / n_known**0.5) for total in totals.values()
    )


class ReferenceKneserNey:
    """Per-class Kneser-Ney models fitted on ``(text, is_toxic)`` examples, using the textbook recursion over dicts."""

    def __init__(self, examples: list[tuple]):
        self.words = {True: Counter(), False: Counter()}
        self.followers = defaultdict(Counter)
        for text, is_toxic, *_ in examples:
            for word in set(self.split(text)):
                self.words[is_toxic][word] += 1
                for ngram in self.five_grams(word):
                    self.followers[is_toxic, ngram[:-1]][ngram[-1]] += 1
        self.n_classes = Counter([*self.words[True], *self.words[False]])
        for ngram in {
            ngram[i:]
            for word in self.n_classes
            for ngram in self.five_grams(word)
            for i in range(4)
        }:
            self.followers["shared", ngram[1:-1]][ngram[-1]] += 1
        self.probability = cache(self.probability)

    @staticmethod
    def split(text: str) -> list[str]:
        return re.findall(r"[^\W\d_]{1,64}", text.lower())

    @staticmethod
    def five_grams(word: str) -> list[str]:
        return [f"^^^^{word} "[i : i + 5] for i in range(len(word) + 1)]

    @staticmethod
    def interpolated(
        counts: Counter, token: str, backoff: float, discount: float = 0.75
    ) -> float:
        discounted_mass = sum(min(n, discount) for n in counts.values())
        return (
            (max(counts[token] - discount, 0) + discounted_mass * backoff)
            / counts.total()
            if counts
            else backoff
        )

    def probability(self, word: str, is_toxic: bool, use_shared_vocab: bool) -> float:
        char_prob = 1.0
        size_ratio = self.words[is_toxic].total() / min(
            freqs.total() for freqs in self.words.values()
        )
        for ngram in self.five_grams(word):
            shared_prob = 1 / 4095
            for i in (4, 3, 2, 1):
                shared_prob = self.interpolated(
                    self.followers["shared", ngram[i:-1]], ngram[-1], shared_prob
                )
            char_prob *= self.interpolated(
                self.followers[is_toxic, ngram[:-1]],
                ngram[-1],
                shared_prob,
                0.75 * size_ratio,
            )
        backoff = (
            self.interpolated(self.n_classes, word, char_prob)
            if use_shared_vocab
            else char_prob
        )
        return self.interpolated(self.words[is_toxic], word, backoff)

    def margin(self, text: str, weight: float, use_shared_vocab: bool) -> float:
        pairs = (
            [self.probability(word, label, use_shared_vocab) for label in (True, False)]
            for word in self.split(text)
        )
        return sum(
            math.log(1 - weight + weight * toxic_prob / clean_prob)
            for toxic_prob, clean_prob in pairs
        )


def test_words_are_lowercased_letter_sequences():
    (block,) = word_blocks(pa.array([None, "", "Éa—éa, 12 B!", "…", "b"]))
    assert (block.text_of.tolist(), block.word_of.tolist()) == (
        [2, 2, 2, 4],
        [0, 0, 1, 1],
    )
    assert block.lengths.tolist() == [3, 2]


def test_block_size_is_bounded_for_text_without_whitespace():
    blocks = word_blocks(pa.array(["語" * 1000]), block_bytes=50)
    n_letters = [(block.lengths - 1)[block.word_of].sum() for block in blocks]
    assert sum(n_letters) == 1000 and max(n_letters) < 40 + MAX_LETTERS


@pytest.mark.parametrize("block_bytes", [7, 100, 10**6])
def test_word_splitting_is_independent_of_block_size(block_bytes):
    texts = ["é" * 129 + "1x", "Bergen;да—" * 30, None, "a" * 64 + " b"]
    actual = [[], [], [], []]
    for block in word_blocks(pa.array(texts), block_bytes):
        for text_idx, word in zip(
            block.text_of, block.spellings.take(block.word_of).to_pylist()
        ):
            actual[block.rows.start + text_idx].append(word)
    assert actual == [ReferenceKneserNey.split(text or "") for text in texts]


def test_language_backoff_scores_match_reference(languages, frame):
    texts = ["Ka ber", "kakitomu bergenschung", "xten xte", "eee ttt", "да ka 日本"]
    expected = [
        (lang, pytest.approx(score, abs=1e-7))
        for lang, score in map(plain_language_score, texts)
    ]
    assert predict_texts(languages.identify, frame, texts) == expected


def test_identifies_language_of_unseen_and_very_long_texts(languages, frame):
    texts = [generate_text(random.Random(99), lang, 8) for lang in SYLLABLES]
    predictions, scores = zip(
        *predict_texts(
            languages.identify, frame, [*texts, texts[0] + f" {texts[2]}" * 40_000]
        )
    )
    assert predictions == (*SYLLABLES, "cc") and min(scores) > 0.9


def test_language_model_handles_edge_case_rows(languages, frame):
    rows = [
        (1, None),
        (1, ""),
        (None, "12 \N{COMBINING ACUTE ACCENT}"),
        (2, "日本語"),
        (3, "kaki to"),
        (3, "kaki to"),
    ]
    documents_df = frame(rows, TEXTS).selectExpr("*", "'old' AS score", "1 AS row")
    actual = (
        languages.identify(documents_df).select("lang_pred", "score", "row").collect()
    )
    assert sorted(actual)[::-1] == [
        *[("und", 0, 1)] * 3,
        ("bb", 0, 1),
        *[("aa", pytest.approx(1, abs=0.01), 1)] * 2,
    ]
    assert (
        languages.keep_recognised(documents_df).collect()
        == [(3, "kaki to", "old", 1)] * 2
    )


def test_empty_training_data_predicts_undetermined_language_and_non_toxic(frame):
    documents_df = frame([(1, "kaki"), (2, "12")], TEXTS)
    empty_df = frame([], TEXTS)
    language_model = LanguageModel.fit(frame([], LABELLED))
    assert sorted(language_model.identify(documents_df).collect()) == [
        (1, "kaki", "und", 0),
        (2, "12", "und", 0),
    ]
    assert language_model.keep_recognised(documents_df).collect() == [(1, "kaki")]
    toxicity_model = ToxicityModel.fit(empty_df, frame([], LABELS))
    assert toxicity_model.keep_harmless(documents_df).count() == 2
    assert (
        toxicity_model.score(empty_df).collect()
        == language_model.identify(empty_df).collect()
        == []
    )


def test_scores_for_100_languages_are_independent_of_memory_budget(frame):
    rng = random.Random(6)
    alphabets = [
        rng.sample("abcdefghijklmnopqrstuvwxyzäöüабвгд", 6) for _ in range(100)
    ]
    texts = [
        " ".join("".join(rng.choices(chars, k=rng.randint(2, 7))) for _ in range(30))
        for chars in alphabets * 2
    ]
    train_df = frame(
        [*zip(map(str, range(100)), texts), *(("long", text) for text in LONG_TEXTS)],
        LABELLED,
    )
    baseline = LanguageModel.fit(train_df)
    low_memory = LanguageModel.fit(train_df, TINY_BUDGET)
    assert (
        0
        < 50 * len(low_memory.counts.head.table)
        < low_memory.counts.entries.n_rows
        == len(baseline.counts.head.table)
    )
    actual = predict_texts(
        low_memory.identify, frame, texts[100:] + LONG_TEXTS + EDGE_CASE_TEXTS
    )
    assert actual == predict_texts(
        baseline.identify, frame, texts[100:] + LONG_TEXTS + EDGE_CASE_TEXTS
    )
    assert sum(lang == str(i) for i, (lang, _) in enumerate(actual)) >= 98


def test_toxicity_scores_are_independent_of_memory_budget(spark, toxicity, frame):
    low_memory = fit_toxicity_model(spark, TINY_BUDGET)
    texts = [*LONG_TEXTS, *EDGE_CASE_TEXTS, "zorblax kakitomu", "grimfuxes ber"]
    assert (
        0
        < 10 * len(low_memory.margins.head.table)
        < low_memory.margins.entries.n_rows
        == len(toxicity.margins.head.table)
    )
    assert predict_texts(low_memory.score, frame, texts) == predict_texts(
        toxicity.score, frame, texts
    )


def test_cross_validation_and_full_model_margins_match_reference_kneser_ney(frame):
    rng = random.Random(7)
    texts = [
        generate_text(rng, rng.choice([*SYLLABLES]), 25) for _ in range(40)
    ] + LONG_TEXTS
    examples = [
        (text if n % 5 else add_insults(rng, text), n % 5 == 0, n % N_FOLDS)
        for n, text in enumerate(texts)
    ]
    models = ClassModels.fit(
        frame(examples, "text STRING, is_toxic BOOLEAN, fold BIGINT"), TINY_BUDGET
    )
    eval_texts = [
        examples[0][0],
        examples[1][0],
        "zorblaxes kakitomu qq",
        generate_text(rng, "bb", 400),
    ]
    all_margins = models.margins(range(N_FOLDS + 1), COMPARISONS, TINY_BUDGET)
    totals_df = all_margins.totals(frame(enumerate(eval_texts), TEXTS), F.col("doc_id"))
    references = [
        ReferenceKneserNey([row for row in examples if row[2] != fold])
        for fold in range(N_FOLDS + 1)
    ]
    for text, (_, (n_words, *margins)) in zip(
        eval_texts, sorted(totals_df.collect()), strict=True
    ):
        assert n_words == len(text.split())
        assert margins == pytest.approx(
            [ref.margin(text, *args) for ref in references for args in COMPARISONS],
            abs=1e-4,
        )


def test_unseen_texts_are_toxic_iff_they_contain_insults(toxicity, frame):
    rng = random.Random(4)
    clean_texts = [
        generate_text(rng, lang, rng.randint(5, 120)) for lang in [*SYLLABLES] * 20
    ]
    toxic_texts = [add_insults(rng, text) for text in clean_texts] + [
        f"{clean_texts[0]} zorblaxes grimfuxing plonkwitty"
    ]
    toxic_texts.append(clean_texts[1] + f" {toxic_texts[0]}" * 20_000)
    assert max(predict_texts(toxicity.score, frame, clean_texts)) < 0.1
    assert min(predict_texts(toxicity.score, frame, toxic_texts)) >= THRESHOLD


def test_uninformative_labels_do_not_cause_false_positives(frame):
    rng = random.Random(8)
    texts = [generate_text(rng, "bb", 40) for _ in range(300)]
    labels_df = frame([(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)], LABELS)
    assert (
        max(
            predict_texts(
                ToxicityModel.fit(frame(enumerate(texts), TEXTS), labels_df).score,
                frame,
                texts[200:],
            )
        )
        < 0.5
    )


def test_character_probabilities_are_positive_and_sum_to_one(toxicity):
    for window in next(word_blocks(pa.array(["zorblax kakit qq"]))).windows:
        continuations = window >> SYMBOL_BITS << SYMBOL_BITS | np.arange(
            1, 1 << SYMBOL_BITS
        )
        probabilities = toxicity.margins.scorer.spelling_probabilities(
            continuations, toxicity.margins.head
        )
        assert probabilities.min() > 0
        np.testing.assert_allclose(probabilities.sum(axis=0), 1, atol=1e-6)


def test_language_and_toxicity_thresholds_are_inclusive(languages, toxicity, frame):
    df = frame([(1, "kaki ber zorblax")], TEXTS)
    lang_score = languages.identify(df).first().score
    toxic_score = toxicity.score(df).first().score
    assert [
        languages.keep_recognised(df, cutoff).count()
        for cutoff in (lang_score, lang_score + 1e-12)
    ] == [1, 0]
    assert [
        toxicity.keep_harmless(df, cutoff).count()
        for cutoff in (toxic_score, toxic_score + 1e-12)
    ] == [0, 1]


def test_toxicity_model_handles_edge_case_rows(toxicity, frame):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, "zorblax", "zorblax"]]
    documents_df = frame(rows, TEXTS).selectExpr("*", "'old' AS score")
    scores = [
        row.score
        for row in sorted(
            toxicity.score(documents_df).collect(), key=lambda row: rows.index(row[:2])
        )
    ]
    assert (
        scores[:3] == [0, 0, 0]
        and 0 <= min(scores)
        and THRESHOLD < scores[-1] == scores[-2] <= 1
    )
    assert toxicity.keep_harmless(documents_df).collect() == [
        (*row, "old") for row in rows[:-2]
    ]
