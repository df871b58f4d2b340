"""Two interpolated Kneser-Ney models, one for toxic text and one for ordinary (non-toxic) text.

Each class keeps its own unpruned word counts. The discounted probability mass goes to continuation counts shared by
both classes (the number of classes a word occurs in), so a rare word is about equally likely under both. Words then
back off to a five-gram spelling model, which handles unseen inflections. The spelling model has the same structure:
per-class five-gram counts interpolated with shared continuation counts for the lower-order n-grams.

Several estimates are fitted at once: one on all examples, and one with each fold held out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import sql_array, sql_double
from halfstar.llm.arrays import distinct, find
from halfstar.llm.word_model import MemoryBudget, ModelEntries, WordModel
from halfstar.llm.words import (
    LEVEL_SHIFT,
    ORDER,
    SYMBOL_BITS,
    WORD_LEVEL,
    Words,
    last_symbols,
    word_blocks,
)
from halfstar.llm.workers import Batches, prepare_workers, limit_arrow_batch_size
from halfstar.runtime import materialize_columnar, observe_metrics

DISCOUNT = 0.75
N_FOLDS = 4
# Estimate n holds out fold n; this last estimate uses all examples.
ALL_EXAMPLES = N_FOLDS

_CLASSES = ("toxic", "ordinary")
_BY_FOLD = [f"{name}_in_{fold}" for fold in range(N_FOLDS) for name in _CLASSES]
_ESTIMATE_IDS = range(N_FOLDS + 1)
_COUNTS = [f"{name}_{estimate}" for estimate in _ESTIMATE_IDS for name in _CLASSES]
_IS_SEEN = [
    f"int(toxic_{estimate} + ordinary_{estimate} > 0)" for estimate in _ESTIMATE_IDS
]


class ComparisonSettings(NamedTuple):
    """Hyperparameters for comparing the two models.

    Most words in a toxic text are ordinary, and are estimated far better from the many ordinary examples. Toxic text
    is therefore modelled as a mixture, with weight ``toxic_share`` on the toxic model and the rest on the ordinary one.
    If ``shares_words`` is false, words back off directly to the spelling model, so even a single occurrence is
    informative. This suits very small training sets.
    """

    toxic_share: float
    shares_words: bool


@dataclass(frozen=True)
class ClassModels:
    """Materialized model ``entries``, with one value per estimate and class, plus word-level totals.

    The value is a count for a word, a discounted probability for an n-gram, and a backoff weight for a context.
    A context's key is the key of its n-grams with the last symbol set to 0.
    """

    entries: DataFrame
    n_words: np.ndarray
    n_different: np.ndarray
    n_in_either: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, budget: MemoryBudget = MemoryBudget()
    ) -> ClassModels:
        """Fit on all ``(text, is_toxic, fold)`` rows. Each word counts once per text, regardless of text length."""
        prepare_workers(examples.sparkSession)
        count_fn = partial(_count_expressions, block_bytes=budget.block_bytes)
        partial_counts = examples.mapInArrow(
            count_fn, ", ".join(f"{name} BIGINT" for name in ("key", *_BY_FOLD))
        )
        sum_exprs = (
            F.expr(
                " + ".join(
                    f"sum({name}_in_{fold})"
                    for fold in range(N_FOLDS)
                    if fold != estimate
                )
            )
            for estimate in _ESTIMATE_IDS
            for name in _CLASSES
        )
        counts = partial_counts.groupBy("key").agg(*sum_exprs).toDF("key", *_COUNTS)
        counts = counts.withColumn("used", F.expr(" + ".join(_COUNTS[-2:])))

        is_word = f"shiftright(key, {LEVEL_SHIFT}) = {WORD_LEVEL}"
        summands = [*_COUNTS, *(f"int({name} > 0)" for name in _COUNTS), *_IS_SEEN]
        totals = sql_array(
            f"coalesce(sum(IF({is_word}, {summand}, 0)), 0)" for summand in summands
        )
        counts, observation = observe_metrics(counts, totals=F.expr(totals))
        with limit_arrow_batch_size(examples.sparkSession):
            counts = materialize_columnar(counts)
        n_words, n_distinct = np.reshape(
            observation.get["totals"][: 2 * len(_COUNTS)], (2, -1, len(_CLASSES))
        )

        words = counts.where(is_word).selectExpr(
            "key", f"{_numbers(_COUNTS)} AS numbers", "used"
        )
        spelling = materialize_columnar(
            _spelling_entries(counts.where(f"NOT {is_word}"), n_words)
        )
        return cls(
            words.union(spelling),
            n_words,
            n_distinct,
            np.array(observation.get["totals"][2 * len(_COUNTS) :]),
        )

    def margins(
        self,
        estimates: range,
        comparisons: Sequence[ComparisonSettings],
        budget: MemoryBudget = MemoryBudget(),
    ) -> WordModel:
        """Return a model that emits, per word, a constant 1 followed by a margin for each estimate and comparison."""
        selected = F.slice(
            "numbers",
            1 + len(_CLASSES) * estimates.start,
            len(_CLASSES) * len(estimates),
        )
        totals = (
            total[estimates]
            for total in (self.n_words, self.n_different, self.n_in_either[:, None])
        )
        scorer = MarginScorer(
            *totals, tuple(comparisons), 1 + len(estimates) * len(comparisons)
        )
        return WordModel.of(
            self.entries.withColumn("numbers", selected), scorer, budget
        )


@dataclass(frozen=True)
class MarginScorer:
    """Scores each word by its log-likelihood ratio between toxic and ordinary text."""

    n_words: np.ndarray
    n_different: np.ndarray
    n_in_either: np.ndarray
    comparisons: tuple[ComparisonSettings, ...]
    n_values: int

    def lacking(
        self, words: Words, entries: ModelEntries
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = np.array(
            [
                keys
                for level in range(1, ORDER + 1)
                for keys in _gram_and_context(words.windows, level)
            ]
        )
        key_missing = entries.find(keys.ravel()).reshape(keys.shape) < 0
        word_missing = entries.find(words.keys) < 0
        unresolved = word_missing | (words.sum_by_word(key_missing.sum(axis=0)) > 0)
        return unresolved, np.append(words.keys[word_missing], keys[key_missing])

    def values(self, words: Words, entries: ModelEntries) -> Iterator[np.ndarray]:
        yield np.ones(len(words.lengths))
        counts = self._numbers(entries, words.keys, 0)
        char_logp = words.sum_by_word(
            np.log(self.spelling_probabilities(words.windows, entries))
        )
        n_classes = (counts > 0).sum(axis=2, keepdims=True)
        n_pairs = self.n_different.sum(axis=1, keepdims=True)
        log_ratios = {}
        for shares_words in {
            comparison.shares_words for comparison in self.comparisons
        }:
            backoff = (
                _interpolated_log_probs(n_classes, n_pairs, self.n_in_either, char_logp)
                if shares_words
                else char_logp
            )
            log_ratios[shares_words] = np.subtract(
                *_interpolated_log_probs(
                    counts, self.n_words, self.n_different, backoff
                ).T
            )
        for estimate, (weight, shares_words) in product(
            range(len(self.n_words)), self.comparisons
        ):
            log_ratio = log_ratios[shares_words][estimate]
            yield (
                np.logaddexp(np.log(weight) + log_ratio, np.log1p(-weight))
                if weight < 1
                else log_ratio
            )

    def spelling_probabilities(
        self, windows: np.ndarray, entries: ModelEntries
    ) -> np.ndarray:
        """Return the probability of each window's last symbol given its context, per estimate and class."""
        probabilities = 1 / ((1 << SYMBOL_BITS) - 1)
        for level in range(1, ORDER + 1):
            ngrams, contexts = _gram_and_context(windows, level)
            probabilities = (
                self._numbers(entries, ngrams, 0)
                + self._numbers(entries, contexts, 1) * probabilities
            )
        return probabilities

    def _numbers(
        self, entries: ModelEntries, keys: np.ndarray, default: float
    ) -> np.ndarray:
        rows = entries.find(keys)
        values = np.full((len(keys), *self.n_words.shape), float(default))
        values[rows >= 0] = entries.matrix("numbers", self.n_words.shape).take(
            rows[rows >= 0], axis=0
        )
        return values


def _interpolated_log_probs(
    counts: np.ndarray, total: np.ndarray, n_distinct: np.ndarray, backoff: np.ndarray
) -> np.ndarray:
    """Interpolate discounted counts with ``backoff`` in log space, using only ``backoff`` where ``total`` is 0."""
    with np.errstate(divide="ignore"):
        log_counts = np.log(np.maximum(counts - DISCOUNT, 0))
    return np.logaddexp(
        log_counts, np.log(np.where(total, DISCOUNT * n_distinct, 1)) + backoff
    ) - np.log(total.clip(1))


def _gram_and_context(windows: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    ngrams = level << LEVEL_SHIFT | last_symbols(windows, level)
    return ngrams, ngrams >> SYMBOL_BITS << SYMBOL_BITS


def _numbers(exprs: Sequence[str]) -> str:
    return f"CAST({sql_array(exprs)} AS ARRAY<FLOAT>)"


def _spelling_entries(five_grams: DataFrame, n_words: np.ndarray) -> DataFrame:
    """Compute the spelling model's discounted n-gram probabilities and context backoff weights.

    The five-gram discount scales with class size; otherwise any unseen word would favour the smaller class.
    """
    relative_sizes = n_words.clip(1) / n_words.clip(1).min(axis=1, keepdims=True)
    is_max_order = f"shiftright(key, {LEVEL_SHIFT}) = {ORDER}"
    discounts = [
        f"{DISCOUNT}D * IF({is_max_order}, {sql_double(size)}, 1)"
        for size in relative_sizes.ravel()
    ]
    # A context has at most one continuation per symbol, so the window partitions are small.
    window = "OVER (PARTITION BY context)"
    probs, backoffs = [], []
    for count, discount in zip(_COUNTS, discounts):
        probs.append(
            f"coalesce(try_divide(greatest({count} - {discount}, 0), sum({count}) {window}), 0)"
        )
        backoffs.append(
            f"coalesce(try_divide(sum(least({count}, {discount})) {window}, sum({count}) {window}), 1)"
        )
    ngrams = five_grams.unionByName(_continuation_counts(five_grams))
    entries = ngrams.withColumn(
        "context", F.col("key").bitwiseAND(-1 << SYMBOL_BITS)
    ).selectExpr(
        f"struct(key, {_numbers(probs)} AS numbers, used) AS gram",
        f"struct(context AS key, {_numbers(backoffs)} AS numbers, sum(used) {window} AS used) AS context",
        f"key = min(key) {window} AS is_first",
    )
    return entries.selectExpr("inline(IF(is_first, array(gram, context), array(gram)))")


def _continuation_counts(five_grams: DataFrame) -> DataFrame:
    """Count the distinct symbols that precede each lower-order n-gram in either class."""

    def suffix_key(length: str) -> Column:
        return F.expr(
            f"shiftleft(level, {LEVEL_SHIFT}) | key & (shiftleft(1L, {SYMBOL_BITS} * int({length})) - 1) key"
        )

    frequency = F.sum("used").alias("used")
    seen_flags = (
        F.expr(f"max({is_seen}) AS seen_{estimate}")
        for estimate, is_seen in enumerate(_IS_SEEN)
    )
    suffixes = five_grams.withColumn(
        "level", F.expr(f"explode(sequence(1L, {ORDER - 1}))")
    )
    left_extensions = suffixes.groupBy("level", suffix_key("level + 1")).agg(
        frequency, *seen_flags
    )
    counts = (
        F.expr(f"sum(seen_{estimate}) AS {name}_{estimate}")
        for estimate in _ESTIMATE_IDS
        for name in _CLASSES
    )
    return left_extensions.groupBy(suffix_key("level")).agg(frequency, *counts)


def _count_expressions(batches: Batches, block_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_groups = len(_CLASSES) * batch["fold"].to_numpy() + ~batch[
            "is_toxic"
        ].to_numpy(zero_copy_only=False)
        prev_rows, seen_keys = None, np.zeros(0, np.int64)
        for words in word_blocks(batch["text"], block_bytes):
            text_ids, word_ids = np.divmod(
                distinct(words.text_of << 32 | words.word_of), 1 << 32
            )
            # Blocks of one long text have the same ``rows``, so deduplicate words across them.
            prev_keys = seen_keys if words.rows == prev_rows else seen_keys[:0]
            prev_rows = words.rows
            is_new = find(prev_keys, words.keys)[word_ids] < 0
            seen_keys = distinct(np.append(prev_keys, words.keys))
            groups, word_ids = (
                row_groups[words.rows][text_ids[is_new]],
                word_ids[is_new],
            )
            word_counts = (
                np.bincount(word_ids[groups == i], minlength=len(words.keys))
                for i in range(len(_BY_FOLD))
            )
            columns = [
                np.append(counts, words.count_windows(counts)) for counts in word_counts
            ]
            keys = np.append(words.keys, ORDER << LEVEL_SHIFT | words.windows)
            yield pa.record_batch([keys, *columns], ["key", *_BY_FOLD])
