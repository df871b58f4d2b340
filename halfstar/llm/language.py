"""Word-based language identification with backoff to character n-grams (Jauhiainen et al., "HeLI", 2016).

A word seen in any language is scored by its log frequency in each. An out-of-vocabulary word is scored by the mean over
its known five-grams, backing off to four-grams if it has none, and so on down to unigrams. A text is assigned the
language with the highest total. Counts are never pruned (see :mod:`halfstar.llm.word_model`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import sql_lookup
from halfstar.llm.word_model import MemoryBudget, ModelEntries, WordModel, exclude_texts
from halfstar.llm.words import (
    LEVEL_SHIFT,
    ORDER,
    SYMBOL_BITS,
    WORD_END,
    Words,
    last_symbols,
    word_blocks,
)
from halfstar.llm.workers import Batches, prepare_workers, limit_arrow_batch_size
from halfstar.runtime import materialize_columnar

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
MIN_SCORE = 0.5
# Smoothing: a feature unseen in a language has probability 0.5 / (largest language's total + UNSEEN_MARGIN).
UNSEEN_MARGIN = 100_000


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier holding ``languages`` in descending order of example count, and all word and n-gram counts."""

    languages: list[str]
    counts: WordModel

    @classmethod
    def fit(
        cls, examples: DataFrame, budget: MemoryBudget = MemoryBudget()
    ) -> LanguageModel:
        """Count the words and n-grams of every ``text`` with a non-null ``lang``, without truncation.

        Duplicate rows are counted each time, and null or empty texts add no counts. Empty input produces a model
        with no languages.
        """
        spark = examples.sparkSession
        prepare_workers(spark)
        labelled = examples.selectExpr(
            "string(lang) AS lang", "string(text) AS text"
        ).where("lang IS NOT NULL")
        example_counts = (
            labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
        )
        languages = [row.lang for row in example_counts.take(MAX_LANGUAGES + 1)]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages")

        lang_id = sql_lookup(
            "lang", {language: i for i, language in enumerate(languages)}, "SMALLINT"
        )
        count_fn = partial(_count_features, block_bytes=budget.block_bytes)
        counts = labelled.withColumn("lang", F.expr(lang_id)).mapInArrow(
            count_fn, "lang SMALLINT, key BIGINT, n BIGINT"
        )
        sums = counts.groupBy("lang", "key").agg(F.sum("n").alias("n"))
        agg_exprs = F.collect_list(F.struct("lang", "n")).alias("own"), F.sum(
            "n"
        ).alias("used")
        # Map-side aggregation would only add overhead: a key has one row per language, and usually just one language.
        by_key = (
            sums.repartition("key")
            .groupBy("key")
            .agg(*agg_exprs)
            .select("key", "own.lang", "own.n", "used")
        )
        with limit_arrow_batch_size(spark):
            stored = materialize_columnar(by_key)

        totals = np.ones((ORDER + 2, len(languages)))
        entries = stored.select(
            F.shiftright("key", LEVEL_SHIFT).alias("level"),
            F.inline(F.arrays_zip("lang", "n")),
        )
        for level, language, total in (
            entries.groupBy("level", "lang").sum("n").collect()
        ):
            totals[level, language] = total
        return cls(
            languages,
            WordModel.of(stored, _LanguageScorer(totals, len(languages) + 2), budget),
        )

    def identify(self, documents: DataFrame, cols: Sequence[str] = ("*",)) -> DataFrame:
        """Return ``cols`` plus ``lang_pred`` and a ``score`` from 0 to 1, predicted from the full ``text`` only.

        The score is the top language's probability times the fraction of words with at least one known feature. Texts
        that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties (e.g. for an unknown script) go to the language with the most examples. The output has one row per input
        row, including duplicates, and is empty for empty input. Existing ``lang_pred`` or ``score`` columns are
        replaced. ``cols`` are materialized, and shuffled if the model is large, so omit the text unless it is needed.
        """
        has_letter = F.coalesce(
            F.col("text").rlike(r"\p{L}") & F.lit(bool(self.languages)), F.lit(False)
        )
        totals = self.counts.totals(
            documents,
            F.struct(F.struct(*cols).alias("kept"), has_letter.alias("has_letter")),
        )
        n_words = F.col("totals")[0]
        n_known = F.col("totals")[1]
        log_odds = F.slice("totals", 3, len(self.languages))
        scored = totals.withColumns(
            {"evidence": log_odds, "most": F.array_max(log_odds)}
        )
        # Words in a text are not independent, so use the square root of the known-word count as softmax temperature.
        norm = F.expr(
            "aggregate(evidence, 0D, (sum, own) -> sum + exp((own - most) / sqrt(greatest(totals[1], 1))))"
        )
        best_position = F.expr("int(array_position(evidence, most))")
        best_language = F.element_at(
            F.lit([*self.languages, UNDETERMINED]), best_position
        )
        output_cols = {
            "lang_pred": F.when(F.col("row.has_letter"), best_language).otherwise(
                UNDETERMINED
            ),
            "score": F.when(
                F.col("row.has_letter"), n_known / F.greatest(n_words, F.lit(1)) / norm
            ).otherwise(0.0),
        }
        predictions = scored.select(
            "row.kept.*",
            *(column.alias(f"_{name}") for name, column in output_cols.items()),
        )
        return predictions.drop(*output_cols).withColumnsRenamed(
            {f"_{name}": name for name in output_cols}
        )

    def keep_recognised(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, or to rows with a letter if the model has no languages."""
        if not self.languages:
            return documents.where(F.col("text").rlike(r"\p{L}"))
        is_low_confidence = F.col("score") < min_score
        return exclude_texts(
            documents,
            lambda texts: self.identify(texts, ["text_key"]).where(is_low_confidence),
        )


@dataclass(frozen=True)
class _LanguageScorer:
    """Emits per word a constant 1, a known-feature flag, and each language's log odds relative to an unseen word."""

    totals: np.ndarray
    n_values: int

    def lacking(
        self, words: Words, entries: ModelEntries
    ) -> tuple[np.ndarray, np.ndarray]:
        unresolved = entries.find(words.keys) < 0
        windows = words.windows[words.count_windows(unresolved) > 0]
        ngrams = np.concatenate(
            [_gram_features(windows, level) for level in range(1, ORDER + 1)]
        )
        return unresolved, np.append(
            words.keys[unresolved], ngrams[(ngrams >= 0) & (entries.find(ngrams) < 0)]
        )

    def values(self, words: Words, entries: ModelEntries) -> Iterator[np.ndarray]:
        word_ids, rows, levels = _back_off(words, entries)
        n_features = np.bincount(word_ids, minlength=len(words.lengths))
        yield np.ones(len(n_features))
        yield n_features > 0

        (languages, n_languages), (counts, _) = entries.lists(
            "lang", rows
        ), entries.lists("n", rows)
        unseen_prob = 0.5 / (
            self.totals.max(axis=1, keepdims=True, initial=0) + UNSEEN_MARGIN
        )
        log_odds = np.log(
            counts
            / (self.totals * unseen_prob)[np.repeat(levels, n_languages), languages]
        )
        word_ids = np.repeat(word_ids, n_languages)
        order = np.argsort(languages, kind="stable")
        for indices in np.split(
            order, np.bincount(languages, minlength=self.totals.shape[1]).cumsum()
        )[:-1]:
            yield np.bincount(
                word_ids[indices], log_odds[indices], len(n_features)
            ) / np.maximum(n_features, 1)


def _back_off(
    words: Words, entries: ModelEntries
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word ids, entry rows and levels for each distinct word's known features at its highest matching level."""
    word_rows = entries.find(words.keys)
    unresolved = word_rows < 0
    matched_ids = [np.flatnonzero(~unresolved)]
    rows = [word_rows[~unresolved]]
    word_ids = np.repeat(np.arange(len(word_rows)), words.lengths)
    window_ids = words.window_of
    for level in range(ORDER, 0, -1):
        word_ids, window_ids = (
            word_ids[unresolved[word_ids]],
            window_ids[unresolved[word_ids]],
        )
        if not len(word_ids):
            break
        ngram_rows = entries.find(_gram_features(words.windows, level))[window_ids]
        matched_ids.append(word_ids[ngram_rows >= 0])
        rows.append(ngram_rows[ngram_rows >= 0])
        unresolved[matched_ids[-1]] = False
    levels = np.repeat(ORDER + 1 - np.arange(len(rows)), list(map(len, rows)))
    return np.concatenate(matched_ids), np.concatenate(rows), levels


def _gram_features(windows: np.ndarray, level: int) -> np.ndarray:
    """Return the key of each window's trailing n-gram, or -1 if it has no letters or extends past the word boundary."""
    ngrams = last_symbols(windows, level)
    is_valid = (
        last_symbols(ngrams >> SYMBOL_BITS * (level - 2), 1) > 0
        if level > 1
        else ngrams != WORD_END
    )
    return np.where(is_valid, level << LEVEL_SHIFT | ngrams, -1)


def _count_features(batches: Batches, block_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for words in word_blocks(
                batch["text"].filter(pc.equal(batch["lang"], language)), block_bytes
            ):
                word_counts = np.bincount(words.word_of)
                window_counts = words.count_windows(word_counts)
                ngrams = [
                    _gram_features(words.windows, level)
                    for level in range(1, ORDER + 1)
                ]
                features = np.concatenate([words.keys, *ngrams])
                table = pa.table(
                    {
                        "feature": features,
                        "n": np.concatenate([word_counts, *[window_counts] * ORDER]),
                    }
                )
                sums = (
                    table.filter(features >= 0)
                    .group_by("feature", use_threads=False)
                    .aggregate([("n", "sum")])
                )
                counts = {
                    "lang": pa.repeat(language, len(sums)),
                    "key": sums["feature"],
                    "n": sums["n_sum"],
                }
                yield from pa.table(counts).to_batches()
