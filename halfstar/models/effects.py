"""The additive rating model: a global mean plus one effect per term, each read from a lookup table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.buckets import Layout
from halfstar.operators.features import with_age, with_rating_year
from halfstar.operators.grouping import union_frames
from halfstar.operators.joins import Lookup, attach, prune_lookups, lookup_size_stats
from halfstar.runtime import small_frame
from halfstar.sources.outputs import Table


@dataclass(frozen=True)
class Term:
    """One effect of the model. A ``coarse`` term has low cardinality regardless of the number of ratings."""

    name: str
    key: str
    coarse: bool = False

    @property
    def effect(self) -> str:
        """The name of this term's effect column in predictions. The column is null for unseen levels."""
        return f"{self.name}_effect"

    @property
    def support(self) -> str:
        """The name of the column in predictions that counts the training rows used to estimate the effect."""
        return f"{self.name}_support"


MOVIE = Term("movie", "movie_id")
USER = Term("user", "user_id")
GENRES = Term("genres", "genres", coarse=True)
AGE = Term("age", "years_after_release", coarse=True)
TERMS = (MOVIE, USER, GENRES, AGE)

# The default regularization penalty for each term, and the validation RMSE that a model should stay below.
STANDARD_PENALTIES = {MOVIE: 2.25, USER: 4.75, GENRES: 4.75, AGE: 5.0}
TARGET_RMSE = 0.8649

NO_PENALTIES = dict.fromkeys(TERMS, 0.0)


def prediction(terms: Sequence[Term] = TERMS) -> Column:
    """Return the global mean plus the effects of ``terms``, unclipped and unrounded; null if any level is unseen."""
    return F.expr(" + ".join(["global_mean", *(term.effect for term in terms)]))


def fallback_prediction(terms: Sequence[Term] = TERMS) -> Column:
    """Like :func:`prediction`, but treat the effect of an unseen level as zero."""
    return F.expr(
        " + ".join(["global_mean", *(f"coalesce({term.effect}, 0D)" for term in terms)])
    )


def n_unseen(terms: Sequence[Term] = TERMS) -> Column:
    return F.expr(" + ".join(["0", *(f"int({term.effect} IS NULL)" for term in terms)]))


def join_on_model_keys(
    df: DataFrame, tables: Sequence[Lookup], catalogue: Lookup | None
) -> DataFrame:
    """Join lookup tables on their model keys. If ``catalogue`` is given, use it to derive genres and age."""
    if catalogue is None:
        return attach(df, *tables)
    direct_lookups = [table for table in tables if set(table.keys) <= set(df.columns)]
    derived_lookups = [
        table for table in tables if not set(table.keys) <= set(df.columns)
    ]
    return attach(
        with_age(attach(df, *prune_lookups(df, catalogue, *direct_lookups))),
        *derived_lookups,
    )


@contextmanager
def joined_by_model_keys(
    layout: Layout,
    tables: Sequence[Lookup],
    catalogue: Lookup | None,
    used_keys: Iterable[str],
) -> Iterator[DataFrame]:
    """Like :func:`join_on_model_keys`, but preserve the layout's partitioning.

    The catalogue is joined only if a required key column is missing.
    """

    def needs_catalogue(keys: Iterable[str]) -> bool:
        return catalogue is not None and not set(keys) <= set(layout.rows.columns)

    if any(
        needs_catalogue(table.keys) and not table.fits_broadcast for table in tables
    ):
        with layout.labelled(catalogue, once=True) as df:
            layout.add_columns(with_age(df), GENRES.key, AGE.key)
    if needs_catalogue(used_keys):
        with layout.labelled(
            catalogue, *(table for table in tables if not needs_catalogue(table.keys))
        ) as df:
            yield attach(
                with_age(df),
                *(table for table in tables if needs_catalogue(table.keys)),
            )
    else:
        with layout.labelled(*tables) as df:
            yield df


def select_model_columns(
    ratings: DataFrame, terms: Iterable[Term], *extra_columns: str
) -> DataFrame:
    """Select only the columns needed to fit or score ``terms``, plus ``extra_columns``."""
    required_columns = {
        USER.key,
        MOVIE.key,
        "rating",
        "ts",
        *(term.key for term in terms),
        *extra_columns,
    }
    projected = ratings.select(
        *(name for name in ratings.columns if name in required_columns)
    )
    return (
        with_rating_year(projected)
        if "ts" in projected.columns and AGE.key not in projected.columns
        else projected.drop("ts")
    )


def last_high_cardinality_term(terms: Sequence[Term]) -> Term:
    """Return the term to partition ratings by. Its aggregates are the widest, as they depend on the most penalties."""
    return max(reversed(terms), key=lambda term: not term.coarse, default=USER)


@dataclass(frozen=True)
class FittedTerm:
    """A term with its penalty and its table of ``(key, n_ratings, effect)``."""

    term: Term
    penalty: float | None
    table: Lookup


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model. ``mean`` is None if the training data was empty."""

    spark: SparkSession
    mean: float | None
    n_ratings: int
    fitted: tuple[FittedTerm, ...]

    @property
    def terms(self) -> tuple[Term, ...]:
        return tuple(fitted_term.term for fitted_term in self.fitted)

    @property
    def penalties(self) -> dict[Term, float | None]:
        return {fitted_term.term: fitted_term.penalty for fitted_term in self.fitted}

    def effects_of(self, term: Term) -> Lookup:
        """Return the term's lookup table, with the column names used in predictions."""
        table = self.fitted[self.terms.index(term)].table
        return table.select(
            F.col("effect").alias(term.effect), F.col("n_ratings").alias(term.support)
        )

    def predict(
        self,
        df: DataFrame,
        catalogue: Lookup | None = None,
        extra_lookups: Sequence[Lookup] = (),
    ) -> DataFrame:
        """Add each term's effect and support, ``prediction``, ``fallback_prediction`` and ``n_unseen``.

        Pass ``catalogue`` if ``df`` has ``ts`` but no genres and age columns yet. ``extra_lookups`` are joined too,
        reusing any shuffle that the effect joins need.
        """
        return self.add_up(
            join_on_model_keys(
                df, [*map(self.effects_of, self.terms), *extra_lookups], catalogue
            )
        )

    def add_up(self, joined: DataFrame) -> DataFrame:
        """Add the prediction columns to rows already joined with :meth:`effects_of` for every term."""
        return joined.withColumn(
            "global_mean", F.lit(self.mean).cast("double")
        ).withColumns(
            {
                "prediction": prediction(self.terms),
                "fallback_prediction": fallback_prediction(self.terms),
                "n_unseen": n_unseen(self.terms),
            }
        )

    def to_frame(self) -> DataFrame:
        """Return the model as ``(term, level, n_ratings, penalty, effect)``, with the global mean as term 'mean'."""
        levels = [F.col(term.key).cast("string") for term in self.terms]
        level = F.coalesce(*levels, F.lit(None).cast("string"))
        return self._stored_rows().select(
            "term", level.alias("level"), "n_ratings", "penalty", "effect"
        )

    def save(self, table: Table, made_from: str | None = None) -> None:
        """Save the model partitioned by term. It uses a single write, so readers never see a mix of models."""
        table.replace(self._stored_rows(), ["term"], made_from)

    @classmethod
    def load(cls, table: Table, terms: Sequence[Term] = TERMS) -> EffectsModel:
        model_df = table.read()
        term_filters = {term: f"term = '{term.name}'" for term in terms}
        effects = {
            term: model_df.where(term_filters[term]).select(
                term.key, "n_ratings", "effect"
            )
            for term in terms
        }
        summary = model_df.agg(
            F.expr("max(effect) FILTER (WHERE term = 'mean') AS mean"),
            F.expr("max(n_ratings) FILTER (WHERE term = 'mean') AS n_ratings"),
            *(
                F.expr(
                    f"max(penalty) FILTER (WHERE {term_filters[term]}) AS {term.name}_penalty"
                )
                for term in terms
            ),
            *(
                lookup_size_stats(effects[term], [term.key], term_filters[term]).alias(
                    f"{term.name}_size"
                )
                for term in terms
            ),
        ).first()
        fitted_terms = (
            FittedTerm(
                term,
                summary[f"{term.name}_penalty"],
                Lookup(effects[term], (term.key,), *summary[f"{term.name}_size"]),
            )
            for term in terms
        )
        return cls(
            table.spark, summary["mean"], summary["n_ratings"], tuple(fitted_terms)
        )

    @classmethod
    def load_or_fit(
        cls,
        table: Table,
        fit: Callable[[], EffectsModel],
        terms: Sequence[Term] = TERMS,
        made_from: str | None = None,
    ) -> EffectsModel:
        """Load the saved model, fitting and saving it first if none exists, so that a resumed job reuses its model.

        A model trained on different input is rejected, because rows already scored with it would not match a refit.
        """
        table.refuse_other_input(made_from)
        if not table.exists():
            fit().save(table, made_from)
        return cls.load(table, terms)

    def saved_and_reloaded(self, table: Table) -> EffectsModel:
        """Save the model and reload it, so that the result matches what later readers of ``table`` will load."""
        self.save(table)
        return self.load(table, self.terms)

    def _stored_rows(self) -> DataFrame:
        mean_df = small_frame(
            self.spark,
            [("mean", None, self.n_ratings, self.mean)],
            "term STRING, penalty DOUBLE, n_ratings BIGINT, effect DOUBLE",
        )
        effect_dfs = (
            fitted_term.table.rows.withColumns(
                {
                    "term": F.lit(fitted_term.term.name),
                    "penalty": F.lit(fitted_term.penalty).cast("double"),
                }
            )
            for fitted_term in self.fitted
        )
        return union_frames(mean_df, *effect_dfs)
