"""Toxicity scoring from the likelihood ratio of toxic and non-toxic language models, calibrated to a probability."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.kneser_ney import (
    ALL_EXAMPLES,
    N_FOLDS,
    ClassModels,
    ComparisonSettings,
)
from halfstar.llm.sampling import bounded_sample
from halfstar.llm.word_model import MemoryBudget, WordModel, exclude_texts
from halfstar.runtime import (
    IterationMaterializer,
    materialize_with_metrics,
    store_and_clean_up,
)

THRESHOLD = 0.7
MAX_EXAMPLES = 1_000_000
# Hyperparameter grid, searched by cross-validation on the labelled examples.
TOXIC_SHARES = (1.0, 0.01, 0.001, 0.0003)
COMPARISONS = tuple(
    ComparisonSettings(share, shares_words)
    for shares_words in (True, False)
    for share in TOXIC_SHARES
)
# Pseudo-count added to each text's word count, so that a single unusual word can't flag a short text as toxic.
NEUTRAL_WORDS = 100

# Minimum loss improvement, in nats, required to drop shared word counts. Near ties favour sharing them.
_MIN_GAIN = 1.0
_CALIBRATION_DIGITS = 2
_NEWTON_STEPS = 50
_CONVERGENCE_TOLERANCE = 1e-6
_RIDGE = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models (see :mod:`halfstar.llm.kneser_ney`) with logistic calibration of their per-word margin."""

    margins: WordModel
    toxic_share: float
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        comparisons: Sequence[ComparisonSettings] = COMPARISONS,
        budget: MemoryBudget = MemoryBudget(),
    ) -> ToxicityModel:
        """Train on the full texts labelled 0 or 1 in ``(doc_id, toxic)``, sampling ``max_examples`` ids if needed.

        This limit lets the labels be broadcast, so no text is shuffled. Calibration and hyperparameter selection use
        out-of-fold scores: each example is scored by models trained on neither it nor its duplicates. Other label
        values and null ids are ignored, and an id with conflicting labels is treated as toxic. If no toxic example
        contains any words (e.g. on empty input), no score exceeds 0.5.
        """
        valid_labels = labels.select("doc_id", F.col("toxic").try_cast("int")).where(
            "doc_id IS NOT NULL AND toxic IN (0, 1)"
        )
        doc_labels = valid_labels.groupBy("doc_id").agg(
            (F.max("toxic") == 1).alias("is_toxic")
        )
        doc_labels, metrics = materialize_with_metrics(doc_labels, n_ids=F.count("*"))
        sampled_labels = bounded_sample(
            doc_labels, metrics["n_ids"], max_examples, "doc_id", "toxicity"
        )
        texts = documents.selectExpr("doc_id", "string(text) AS text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        materializer = IterationMaterializer()
        examples = materializer.store(
            texts.select(
                "text", "is_toxic", F.pmod(F.xxhash64("text"), N_FOLDS).alias("fold")
            )
        )

        models = ClassModels.fit(examples, budget)
        out_of_fold = models.margins(range(N_FOLDS), comparisons, budget)
        histogram = store_and_clean_up(
            lambda: _levels(out_of_fold, examples, comparisons), materializer.store
        ).collect()
        comparison_ids, *columns = np.array(sorted(histogram), float).reshape(-1, 4).T
        calibrations = {
            params: _calibrate(*(column[comparison_ids == i] for column in columns))
            for i, params in enumerate(comparisons)
        }
        best_params = min(
            calibrations,
            key=lambda params: calibrations[params][0]
            - _MIN_GAIN * params.shares_words,
        )
        margins = models.margins(
            range(ALL_EXAMPLES, ALL_EXAMPLES + 1), [best_params], budget
        )
        return cls(margins, best_params.toxic_share, *calibrations[best_params][1:])

    def score(
        self, documents: DataFrame, keep_columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Return ``keep_columns`` plus ``score``, the probability that the full ``text`` is toxic.

        Null texts and texts with no words score 0, and identical texts get the same score. All rows are returned,
        including duplicates, and empty input gives empty output. An existing ``score`` column is overwritten.
        ``keep_columns`` are materialized, and shuffled if the model is large, so omit the text unless it is needed.
        """
        logit = self.intercept + self.slope * _normalized_margin(
            F.col("totals")[1], self.toxic_share
        )
        score = F.coalesce(1 / (1 + F.exp(-logit)), F.lit(0.0))
        totals = self.margins.totals(documents, F.struct(*keep_columns))
        return totals.select(
            F.col("row").withField("score", score).alias("row")
        ).select("row.*")

    def keep_harmless(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        is_toxic = F.col("score") >= threshold
        return exclude_texts(
            documents, lambda texts: self.score(texts, ["text_key"]).where(is_toxic)
        )


def _normalized_margin(margin: Column, toxic_share: float) -> Column:
    """Return the per-word margin, or null if there are no words. ``asinh`` keeps outliers from skewing calibration."""
    n_words = F.col("totals")[0]
    return F.when(
        n_words > 0, F.asinh(margin / (n_words + NEUTRAL_WORDS) / toxic_share)
    )


def _levels(
    out_of_fold: WordModel,
    examples: DataFrame,
    comparisons: Sequence[ComparisonSettings],
) -> DataFrame:
    """Build a histogram of normalized margins per comparison, as ``(number, level, is_toxic, count)``.

    ``level`` is the rounded margin. Its magnitude is at most a few tens, which bounds the number of bins.
    """
    levels = []
    for i, (share, _) in enumerate(comparisons):
        level = _normalized_margin(
            F.get("totals", (F.col("row.fold") * len(comparisons) + i + 1).cast("int")),
            share,
        )
        levels.append(
            F.struct(
                F.lit(i).alias("number"),
                F.round(level, _CALIBRATION_DIGITS).alias("level"),
            )
        )
    totals = out_of_fold.totals(examples, F.struct("fold", "is_toxic"))
    scored_df = totals.select(F.inline(F.array(levels)), "row.is_toxic").dropna()
    return scored_df.groupBy("number", "level", "is_toxic").count()


def _calibrate(
    margins: np.ndarray, is_toxic: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit Platt scaling (Platt, 1999) and return ``[loss, intercept, slope]``. Smoothed targets keep them finite."""
    n_toxic = counts @ is_toxic
    n_non_toxic = counts @ (1 - is_toxic)
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    design = np.column_stack([np.ones_like(margins), margins])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + _RIDGE * weights @ weights / 2
        )

    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(design @ weights)
        gradient = design.T @ (counts * (probs - targets)) + _RIDGE * weights
        hessian = (design.T * counts * probs * (1 - probs)) @ design + _RIDGE * np.eye(
            2
        )
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
        weights = min(
            (weights - step / 2**halvings for halvings in range(20)), key=loss
        )
    return [loss(weights), *weights.tolist()]


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, 700)))
