"""Compare models that fit the same terms in different orders.

All orders are fitted together. A term's effect is computed from the residuals of its *prefix* (the terms before it),
summed by the term's key. Each pass aggregates the residuals of all prefixes of one length, so the number of passes
equals the length of the longest order. The ratings are partitioned by user once, and the user effects are co-located
with them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, permutations, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import sql_array, sql_double, sql_literal
from halfstar.models.effects import (
    STANDARD_PENALTIES,
    Term,
    joined_by_model_keys,
    last_high_cardinality_term,
    select_model_columns,
)
from halfstar.operators.buckets import BYTES_PER_TOTAL, Layout, create_layout
from halfstar.operators.grouping import grouping_sets_to_lookups
from halfstar.operators.joins import Lookup
from halfstar.runtime import materialize, eager_shuffle_cleanup

TermOrder = tuple[Term, ...]


def get_permutations_and_ablations(terms: Sequence[Term]) -> list[TermOrder]:
    """Return all permutations of the terms, plus each leave-one-out subset in the original order."""
    return [*permutations(terms), *combinations(terms, len(terms) - 1)]


def compare_orders(
    train_df: DataFrame,
    test_df: DataFrame,
    orders: Sequence[TermOrder],
    penalties: Mapping[Term, float] = STANDARD_PENALTIES,
    catalogue: Lookup | None = None,
) -> DataFrame:
    """Return the test error of each order as ``(effect_order, n_terms, rmse)``. Unseen keys get an effect of 0.

    Pass ``catalogue`` if the rows have ``ts`` but no genre and age columns yet.
    """
    terms = tuple(penalties)
    keys = [term.key for term in penalties]
    n_ratings, global_mean = train_df.agg(F.count("*"), F.avg("rating")).first()
    centred_rating = F.expr(f"rating - {sql_double(global_mean)}")
    scores_sql = sql_array(
        f"""struct({sql_literal(">".join(term.name for term in order))} AS effect_order, {len(order)} AS n_terms,
                   sqrt(avg(pow({_residual_sql(order, orders)}, 2))) AS rmse)"""
        for order in orders
    )
    with eager_shuffle_cleanup(train_df.sparkSession):
        layout = create_layout(
            select_model_columns(train_df, terms),
            last_high_cardinality_term(terms).key,
            n_ratings,
        )
        lookups: list[Lookup] = []
        for depth in range(max(map(len, orders))):
            with joined_by_model_keys(
                layout, lookups, catalogue, keys
            ) as joined_train_df:
                lookups = lookups + _fit_effects_at_depth(
                    depth,
                    layout,
                    joined_train_df.withColumn("centred", centred_rating),
                    orders,
                    penalties,
                )
        with joined_by_model_keys(
            layout.beside(select_model_columns(test_df, terms)),
            lookups,
            catalogue,
            keys,
        ) as joined_test_df:
            scores_df = joined_test_df.withColumn("centred", centred_rating).selectExpr(
                f"{scores_sql} AS scores"
            )
            return materialize(scores_df.select(F.inline("scores")))


def _prefixes_before(
    term: Term, depth: int, orders: Sequence[TermOrder]
) -> list[TermOrder]:
    return list(
        dict.fromkeys(
            order[:depth] for order in orders if order[depth : depth + 1] == (term,)
        )
    )


def _effects_column_name(term: Term, depth: int) -> str:
    return f"{term.name}_effects_{depth}"


def _residual_sql(prefix: TermOrder, orders: Sequence[TermOrder]) -> str:
    effect_exprs = (
        f"coalesce({_effects_column_name(term, depth)}[{_prefixes_before(term, depth, orders).index(prefix[:depth])}], 0D)"
        for depth, term in enumerate(prefix)
    )
    return " - ".join(["centred", *effect_exprs])


def _fit_effects_at_depth(
    depth: int,
    layout: Layout,
    df: DataFrame,
    orders: Sequence[TermOrder],
    penalties: Mapping[Term, float],
) -> list[Lookup]:
    """Return one lookup per term, with an array of its effects for each preceding prefix of length ``depth``."""
    colocated_lookups, residuals_to_shuffle = [], {}
    for term, penalty in penalties.items():
        residuals = [
            _residual_sql(prefix, orders)
            for prefix in _prefixes_before(term, depth, orders)
        ]
        if residuals and term.key == layout.key:
            colocated_lookups.append(
                _fit_colocated_effects(
                    layout, df, residuals, penalty, _effects_column_name(term, depth)
                )
            )
        elif residuals:
            residuals_to_shuffle[term] = residuals
    shuffled_lookups = (
        _fit_effects_per_term(df, residuals_to_shuffle, penalties)
        if residuals_to_shuffle
        else []
    )
    return colocated_lookups + [
        lookup.renamed(effects=_effects_column_name(term, depth))
        for term, lookup in zip(residuals_to_shuffle, shuffled_lookups)
    ]


def _fit_colocated_effects(
    layout: Layout,
    df: DataFrame,
    residuals: Sequence[str],
    penalty: float,
    output_column: str,
) -> Lookup:
    effects = F.expr(
        sql_array(
            f"sum({residual}) / (count(*) + {sql_double(penalty)})"
            for residual in residuals
        )
    )
    bytes_per_key = BYTES_PER_TOTAL + 9 * len(residuals)
    return layout.resident(
        df,
        lambda input_df, group_keys: input_df.groupBy(*group_keys).agg(
            effects.alias(output_column)
        ),
        bytes_per_key,
        store=True,
    )


def _fit_effects_per_term(
    df: DataFrame,
    residuals_by_term: Mapping[Term, Sequence[str]],
    penalties: Mapping[Term, float],
) -> list[Lookup]:
    """Compute each term's ``effects`` lookup from its residuals, using a single shuffle for all terms."""
    keys = [term.key for term in residuals_by_term]
    distinct_residuals = list(
        dict.fromkeys(
            residual
            for residuals in residuals_by_term.values()
            for residual in residuals
        )
    )
    residuals_df = df.selectExpr(
        *keys,
        *(
            f"{residual} AS r{index}"
            for index, residual in enumerate(distinct_residuals)
        ),
    )
    exploded_df = residuals_df.withColumn(
        "side", F.explode(F.sequence(F.lit(0), F.lit(len(keys) - 1)))
    )
    masked_keys = (
        F.expr(f"IF(side = {key_index}, {key}, NULL) AS {key}")
        for key_index, key in enumerate(keys)
    )

    divisor_sql = f"(count(*) + {sql_array(sql_double(penalties[term]) for term in residuals_by_term)}[side])"
    residual_columns = [
        [f"r{distinct_residuals.index(residual)}" for residual in residuals]
        for residuals in residuals_by_term.values()
    ]
    effects_sql = sql_array(
        f"sum(CASE side {' '.join(f'WHEN {key_index} THEN {column}' for key_index, column in enumerate(case_columns))} END) / {divisor_sql}"
        for case_columns in zip_longest(*residual_columns, fillvalue="0D")
    )
    grouped_df = exploded_df.groupBy("side", *masked_keys).agg(
        F.expr(f"{effects_sql} AS effects")
    )
    return grouping_sets_to_lookups(
        grouped_df.withColumn("grouped_by", F.get(F.lit(keys), "side")).drop("side"),
        keys,
    )
