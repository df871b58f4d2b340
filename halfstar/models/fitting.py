"""Fit any number of additive models in a few shared passes over the ratings.

Terms are fitted once each, in order::

    effect(value) = sum(rating - mean - earlier effects) / (rows with the value + penalty)

A term's penalty appears only in the denominator, so each pass stores row counts and residual sums per key, and
models with the same training filter and earlier penalties share one sum. Trailing coarse (low-cardinality) terms
also share a pass, so one four-term model and a grid of 41 both take three passes. To avoid skew, no pass sends all
rows of a hot movie or user to one task: they are aggregated map-side or in salted partitions.

Once an effects table may be too large to broadcast, the ratings are bucketed with a single shuffle. Later passes and
fits join the effects and the catalogue and aggregate by user without reshuffling the ratings (see
:mod:`halfstar.operators.buckets`). A wide grid then uses one pass per coarse term, which shuffles far less data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.literals import sql_array, sql_double
from halfstar.models.effects import (
    STANDARD_PENALTIES,
    TERMS,
    EffectsModel,
    FittedTerm,
    Term,
    join_on_model_keys,
    joined_by_model_keys,
    last_high_cardinality_term,
    select_model_columns,
)
from halfstar.operators.buckets import (
    BYTES_PER_TOTAL,
    Aggregation,
    BucketedRows,
    Layout,
    UnbucketedRows,
    choose_bucket_count,
    needs_buckets,
)
from halfstar.operators.joins import Lookup, attach, cluster_by
from halfstar.runtime import eager_shuffle_cleanup

# Above this size, shuffling narrow rows before aggregating is faster than shuffling wide partial aggregates.
MAX_PARTIAL_BYTES = 8 * 1024**3

_CELLS = "cell"
_WIDENING_WORTH_A_SHUFFLE = 8
# With more sums than this, the aggregates per user and per coarse cell are larger than the source ratings.
_MAX_STORED_SUMS = 8


@dataclass(frozen=True)
class Variant:
    """A model configuration: one penalty per term and a SQL predicate that selects the training rows."""

    penalties: tuple[float, ...]
    trains_on: str = "true"

    def __post_init__(self) -> None:
        if any(not penalty >= 0 for penalty in self.penalties):
            raise ValueError(f"Penalties must not be negative: {self.penalties}")

    def stem(self, depth: int) -> Variant:
        """Return this variant truncated to its first ``depth`` terms."""
        return Variant(self.penalties[:depth], self.trains_on)


@dataclass(frozen=True)
class TrainingSet:
    n_ratings: int
    mean: float | None


@dataclass(frozen=True)
class _ResidualTotals:
    """Per-key aggregates: a row count for each training set and a residual sum for each stem (variant prefix).

    A sum is null if the key has no training rows. :func:`_pack` packs the counts and the sums into one column each.
    """

    name: str
    lookup: Lookup
    stems: tuple[Variant, ...]

    @property
    def depth(self) -> int:
        """The number of terms fitted before these totals were computed."""
        return len(self.stems[0].penalties)

    def slots(self, variant: Variant) -> tuple[int, int]:
        """Return the indices of ``variant`` in the packed counts and sums."""
        stem = variant.stem(self.depth)
        return _distinct_train_filters(self.stems).index(
            stem.trains_on
        ), self.stems.index(stem)

    def entries(self, count_index: int | str, sum_index: int | str) -> tuple[str, str]:
        count = _unpack(
            f"{self.name}_counts", count_index, len(_distinct_train_filters(self.stems))
        )
        return count, _unpack(f"{self.name}_sums", sum_index, len(self.stems))

    def effect(self, count_index: int | str, sum_index: int | str, penalty: str) -> str:
        count, total = self.entries(count_index, sum_index)
        return f"{total} / ({count} + {penalty})"


@dataclass(frozen=True)
class ModelGrid:
    """The fitted variants of one model, indexed from 0."""

    spark: SparkSession
    terms: tuple[Term, ...]
    variants: tuple[Variant, ...]
    training_sets: tuple[TrainingSet, ...]
    totals: tuple[_ResidualTotals, ...]

    def model(self, index: int) -> EffectsModel:
        variant = self.variants[index]
        training_set = self.training_sets[index]
        fitted_terms = []
        for term, penalty, totals in zip(self.terms, variant.penalties, self.totals):
            indices = totals.slots(variant)
            effect_sql = totals.effect(*indices, sql_double(penalty))
            columns = F.expr(f"{totals.entries(*indices)[0]} AS n_ratings"), F.expr(
                f"{effect_sql} AS effect"
            )
            fitted_terms.append(
                FittedTerm(
                    term,
                    float(penalty),
                    totals.lookup.select(*columns).where("n_ratings > 0"),
                )
            )
        return EffectsModel(
            self.spark, training_set.mean, training_set.n_ratings, tuple(fitted_terms)
        )

    def with_effects(
        self,
        rows: DataFrame,
        catalogue: Lookup | None = None,
        variants: Column | None = None,
    ) -> DataFrame:
        """Return one row per input row and ``variant``, with ``global_mean`` and each term's effect and support.

        ``variants`` is an array of the variant indices to apply to each row (default: all). Rows are exploded only
        after the joins, so the exploded rows are never shuffled when an aggregation follows.
        """
        joined_df = join_on_model_keys(
            rows, [totals.lookup for totals in self.totals], catalogue
        )
        return self.by_variant(joined_df, rows.columns, variants)

    def by_variant(
        self,
        joined_df: DataFrame,
        passthrough_columns: Sequence[str],
        variants: Column | None,
    ) -> DataFrame:
        """Compute the output of :meth:`with_effects` from rows already joined to the totals."""
        if variants is None:
            variants = F.sequence(F.lit(0), F.lit(len(self.variants) - 1))
        column_exprs = {
            "global_mean": _value_for_variant(
                sql_double(training_set.mean) for training_set in self.training_sets
            )
        }
        for depth, (term, totals) in enumerate(zip(self.terms, self.totals)):
            index_exprs = [
                _value_for_variant(map(str, indices))
                for indices in zip(*map(totals.slots, self.variants))
            ]
            penalty = _value_for_variant(
                sql_double(variant.penalties[depth]) for variant in self.variants
            )
            column_exprs[term.effect] = totals.effect(*index_exprs, penalty)
            column_exprs[term.support] = totals.entries(*index_exprs)[0]
        return joined_df.withColumn("variant", F.explode(variants)).select(
            *passthrough_columns,
            "variant",
            *(F.expr(f"{sql} AS {name}") for name, sql in column_exprs.items()),
        )


class EffectsFitter:
    """Fits models to one training table, caching the aggregates that successive fits share.

    Every row must have a rating. Pass ``catalogue`` if the rows have ``ts`` but no genre and age columns yet;
    it is joined only in the pass that needs it. Rows that are already bucketed are never shuffled.
    """

    def __init__(
        self,
        rows: DataFrame | BucketedRows,
        terms: Iterable[Term] = TERMS,
        catalogue: Lookup | None = None,
        max_partial_bytes: int = MAX_PARTIAL_BYTES,
    ):
        self.terms = tuple(terms)
        self._layout = (
            rows
            if isinstance(rows, BucketedRows)
            else UnbucketedRows(rows, last_high_cardinality_term(self.terms).key)
        )
        self._rows = self._layout.rows
        if self._in_buckets and catalogue:
            raise ValueError(
                "Rows need their model keys before they are stored in buckets"
            )
        self._catalogue = catalogue
        self._max_partial_bytes = max_partial_bytes
        self._training_sets: dict[str, TrainingSet] = {}
        self._known: dict[tuple[str, tuple[Variant, ...]], _ResidualTotals] = {}
        self._held_out: dict[DataFrame, Layout] = {}

    def fit_one(self, penalties: Mapping[Term, float]) -> EffectsModel:
        return self.fit([Variant(tuple(penalties[term] for term in self.terms))]).model(
            0
        )

    def fit(self, variants: Iterable[Variant]) -> ModelGrid:
        variants = tuple(variants)
        if not variants or any(
            len(variant.penalties) != len(self.terms) for variant in variants
        ):
            raise ValueError(
                f"Expected at least one variant, each with {len(self.terms)} penalties"
            )
        coarse_start = max(
            (depth + 1 for depth, term in enumerate(self.terms) if not term.coarse),
            default=0,
        )
        term_totals: list[_ResidualTotals] = []
        cells = None
        with eager_shuffle_cleanup(self._rows.sparkSession):
            for depth, term in enumerate(self.terms):
                stems = tuple(
                    dict.fromkeys(variant.stem(depth) for variant in variants)
                )
                is_too_wide = self._in_buckets and len(stems) > _MAX_STORED_SUMS
                if (
                    depth == coarse_start
                    and len(self.terms) - depth > 1
                    and not is_too_wide
                ):
                    keys = [coarse_term.key for coarse_term in self.terms[depth:]]
                    cells = self._once(
                        self._total_rows, _CELLS, stems, keys, term_totals
                    )
                if cells is None:
                    term_totals.append(
                        self._once(
                            self._total_rows, term.name, stems, [term.key], term_totals
                        )
                    )
                else:
                    term_totals.append(
                        self._once(
                            _aggregate_coarse_cells,
                            term.name,
                            stems,
                            [term.key],
                            term_totals[coarse_start:],
                            cells,
                        )
                    )
        training_sets = tuple(
            self._training_set(variant.trains_on) for variant in variants
        )
        return ModelGrid(
            self._rows.sparkSession,
            self.terms,
            variants,
            training_sets,
            tuple(term_totals),
        )

    def subset(self, condition: str, catalogue: Lookup | None) -> EffectsFitter:
        """Return a fitter for the rows matching a SQL predicate, with its own catalogue. Reuses existing buckets."""
        fitter = EffectsFitter(
            self._rows.where(condition), self.terms, catalogue, self._max_partial_bytes
        )
        fitter._layout = self._layout.subset(condition, self._rows.columns)
        return fitter

    @contextmanager
    def predicted(self, model: EffectsModel) -> Iterator[DataFrame]:
        """Yield the training rows with the model's predictions. Actions inside the block use any existing buckets."""
        with self._joined(
            list(map(model.effects_of, model.terms)), [term.key for term in model.terms]
        ) as joined_df:
            yield model.add_up(joined_df)

    @contextmanager
    def with_effects(
        self, models: ModelGrid, rows: DataFrame | str, variants: Column | None = None
    ) -> Iterator[DataFrame]:
        """Yield the equivalent of :meth:`ModelGrid.with_effects` for models fitted by this fitter.

        ``rows`` is a holdout DataFrame or a SQL predicate on the fitter's own rows. Actions inside the block do not
        reshuffle the totals.
        """
        layout, condition = (
            (self._layout, rows)
            if isinstance(rows, str)
            else (self._beside(rows), "true")
        )
        lookups = [totals.lookup for totals in models.totals]
        keys = [term.key for term in self.terms]
        with joined_by_model_keys(layout, lookups, self._catalogue, keys) as joined_df:
            yield models.by_variant(
                joined_df.where(condition), layout.rows.columns, variants
            )

    def totals(
        self, predictions_df: DataFrame, key: str, aggregate: Aggregation
    ) -> DataFrame:
        """Aggregate :meth:`predicted` rows by ``key``, avoiding a shuffle if they are bucketed by that key."""
        return (
            self._layout.totals(predictions_df, aggregate)
            if key == self._layout.key
            else aggregate(predictions_df, [key])
        )

    @property
    def _in_buckets(self) -> bool:
        return isinstance(self._layout, BucketedRows)

    def _beside(self, rows: DataFrame) -> Layout:
        if rows not in self._held_out:
            self._held_out[rows] = self._layout.beside(rows)
        return self._held_out[rows]

    def _joined(
        self,
        lookups: Sequence[Lookup],
        required_keys: Iterable[str],
        is_wide: bool = False,
    ) -> AbstractContextManager[DataFrame]:
        if lookups and not self._in_buckets:
            spark = self._rows.sparkSession
            n_rows = max(
                training_set.n_ratings
                for training_set in self._training_sets.values()
                or [self._training_set("true")]
            )
            if needs_buckets(spark, n_rows) or not all(
                lookup.fits_broadcast for lookup in lookups
            ):
                # Wide aggregates use as much task memory as the rows, so size the buckets for twice the row count.
                n_buckets = choose_bucket_count(
                    spark, 2 * n_rows if is_wide else n_rows
                )
                self._layout = BucketedRows.of(
                    self._rows, self._layout.key, n_buckets=n_buckets
                )
                self._held_out.clear()
        return joined_by_model_keys(
            self._layout, lookups, self._catalogue, required_keys
        )

    def _once(
        self,
        compute: Callable[..., _ResidualTotals],
        name: str,
        stems: tuple[Variant, ...],
        *args: object,
    ) -> _ResidualTotals:
        if (name, stems) not in self._known:
            self._known[name, stems] = compute(name, stems, *args)
        return self._known[name, stems]

    def _total_rows(
        self,
        name: str,
        stems: tuple[Variant, ...],
        keys: Sequence[str],
        prior_totals: Sequence[_ResidualTotals],
    ) -> _ResidualTotals:
        """Aggregate row counts and residual sums by ``keys`` in one pass over the ratings."""
        required_keys = {*keys, *(term.key for term in self.terms[: len(prior_totals)])}
        is_wide = len(stems) > _MAX_STORED_SUMS
        with self._joined(
            [totals.lookup for totals in prior_totals], required_keys, is_wide
        ) as joined_df:
            if not prior_totals:
                return self._total_first_term(name, stems, keys, joined_df)
            is_clustered = self._in_buckets and [self._layout.key] == list(keys)
            if (
                name != _CELLS
                and not is_clustered
                and self._swells_too_much(stems, prior_totals)
            ):
                joined_df = cluster_by(joined_df, keys, self._rows)
            centred_ratings = {
                condition: f"IF({condition}, rating - {sql_double(self._training_set(condition).mean)}, NULL)"
                for condition in _distinct_train_filters(stems)
            }
            counts = [f"count_if({condition})" for condition in centred_ratings]
            sums = [
                f"sum({centred_ratings[stem.trains_on]} - {_sum_of_effects(stem, prior_totals)})"
                for stem in stems
            ]

            def aggregate_residuals(
                rows: DataFrame, group_keys: Sequence[str]
            ) -> DataFrame:
                return _grouped(rows, name, group_keys, counts, sums)

            if not is_clustered:
                return _ResidualTotals(
                    name, Lookup.of(aggregate_residuals(joined_df, keys), *keys), stems
                )
            bytes_per_key = BYTES_PER_TOTAL + sum(
                16 + 9 * len(exprs) for exprs in (counts, sums) if len(exprs) > 1
            )
            return _ResidualTotals(
                name,
                self._layout.resident(
                    joined_df, aggregate_residuals, bytes_per_key, store=not is_wide
                ),
                stems,
            )

    def _swells_too_much(
        self, stems: Sequence[Variant], prior_totals: Sequence[_ResidualTotals]
    ) -> bool:
        """Return whether shuffling partial aggregates would cost more than shuffling the input rows.

        Most users have only one or two rows per task, so their partial sums for a whole grid are larger than the rows.
        """
        is_much_wider = len(stems) > _WIDENING_WORTH_A_SHUFFLE * sum(
            len(totals.stems) for totals in prior_totals
        )
        n_values = len(stems) * self._training_set(stems[0].trains_on).n_ratings
        return is_much_wider and 8 * n_values > self._max_partial_bytes

    def _total_first_term(
        self,
        name: str,
        stems: tuple[Variant, ...],
        keys: Sequence[str],
        rows: DataFrame,
    ) -> _ResidualTotals:
        """Sum the raw ratings for the first term, then subtract the training means computed in the same pass."""
        conditions = _distinct_train_filters(stems)
        counts = [f"count_if({condition})" for condition in conditions]
        sums = [f"sum(IF({condition}, rating, NULL))" for condition in conditions]
        count_sum_exprs = [
            [
                _unpack(f"{name}_{suffix}", index, len(conditions))
                for suffix in ("counts", "sums")
            ]
            for index in range(len(conditions))
        ]
        summary_sql = sql_array(
            f"struct(coalesce(sum({n}), 0), sum({total}) / sum({n}))"
            for n, total in count_sum_exprs
        )
        grouped_df = _grouped(rows, name, keys, counts, sums)
        lookup, metrics = Lookup.with_totals(grouped_df, keys, sets=F.expr(summary_sql))
        training_sets = [TrainingSet(*summary) for summary in metrics["sets"]]
        self._training_sets.update(zip(conditions, training_sets))
        residuals_sql = _pack(
            f"{total} - {n} * {sql_double(training_set.mean)}"
            for (n, total), training_set in zip(count_sum_exprs, training_sets)
        )
        return _ResidualTotals(
            name,
            lookup.select(f"{name}_counts", F.expr(f"{residuals_sql} AS {name}_sums")),
            stems,
        )

    def _training_set(self, condition: str) -> TrainingSet:
        if condition not in self._training_sets:
            summary = (
                self._rows.where(condition).agg(F.count("*"), F.avg("rating")).first()
            )
            self._training_sets[condition] = TrainingSet(*summary)
        return self._training_sets[condition]


def create_fitter(
    ratings: DataFrame | EffectsFitter,
    terms: Iterable[Term] = TERMS,
    catalogue: Lookup | None = None,
) -> EffectsFitter:
    """Create a fitter over only the model's columns. An existing fitter is reused, so steps can share its buckets."""
    terms = tuple(terms)
    if not isinstance(ratings, EffectsFitter):
        return EffectsFitter(select_model_columns(ratings, terms), terms, catalogue)
    if ratings.terms != terms:
        raise ValueError("The fitter was made for other terms")
    return ratings


def fit_effects(
    ratings: DataFrame | EffectsFitter,
    penalties: Mapping[Term, float] = STANDARD_PENALTIES,
    catalogue: Lookup | None = None,
) -> EffectsModel:
    """Fit one model with the terms of ``penalties``, in order. A penalty of 0 gives unregularized residual means."""
    return create_fitter(ratings, penalties, catalogue).fit_one(penalties)


def _aggregate_coarse_cells(
    name: str,
    stems: tuple[Variant, ...],
    keys: Sequence[str],
    since_cells: Sequence[_ResidualTotals],
    cells: _ResidualTotals,
) -> _ResidualTotals:
    """Roll up the pre-aggregated ``cells`` into one coarse term's totals without rescanning the ratings."""
    joined_df = attach(cells.lookup.rows, *(totals.lookup for totals in since_cells))
    count_sum_exprs = {stem: cells.entries(*cells.slots(stem)) for stem in stems}
    counts = dict.fromkeys(f"sum({n})" for n, _ in count_sum_exprs.values())
    sums = [
        f"sum({total} - {n} * {_sum_of_effects(stem, since_cells)})"
        for stem, (n, total) in count_sum_exprs.items()
    ]
    return _ResidualTotals(
        name, Lookup.of(_grouped(joined_df, name, keys, counts, sums), *keys), stems
    )


def _sum_of_effects(stem: Variant, term_totals: Sequence[_ResidualTotals]) -> str:
    effect_exprs = (
        totals.effect(*totals.slots(stem), sql_double(stem.penalties[totals.depth]))
        for totals in term_totals
    )
    return f"({' + '.join(effect_exprs) or '0D'})"


def _grouped(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    counts: Iterable[str],
    sums: Iterable[str],
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.expr(f"{_pack(counts)} AS {name}_counts"),
        F.expr(f"{_pack(sums)} AS {name}_sums"),
    )


def _pack(exprs: Iterable[str]) -> str:
    """Pack multiple SQL expressions into one array to keep joins within Spark's whole-stage codegen field limit."""
    exprs = list(exprs)
    return exprs[0] if len(exprs) == 1 else sql_array(exprs)


def _unpack(column: str, index: int | str, n_items: int) -> str:
    return column if n_items == 1 else f"{column}[{index}]"


def _distinct_train_filters(stems: Iterable[Variant]) -> list[str]:
    return list(dict.fromkeys(stem.trains_on for stem in stems))


def _value_for_variant(values: Iterable[str]) -> str:
    """Build a SQL expression that selects the value for the row's ``variant``."""
    values = list(values)
    return values[0] if len(set(values)) == 1 else f"{sql_array(values)}[variant]"
