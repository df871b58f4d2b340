"""Cold-start prevention: every key value in the held-out set must also occur in the training set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.grouping import (
    aggregate_grouping_sets,
    grouping_sets_to_lookups,
)
from halfstar.operators.joins import Lookup, attach
from halfstar.runtime import materialize_columnar


def repair_coverage(
    df: DataFrame, keys: Sequence[str], held_out_col: str = "held_out"
) -> DataFrame:
    """Set ``held_out_col`` to false for rows with any key value that occurs only in the held-out set.

    No rows are added or dropped. This is a single pass: rows moved back to training don't provide coverage for others.
    Rows with a null flag belong to neither set and are left unchanged.
    """
    is_held_out = F.col(held_out_col)
    uncovered = _find_uncovered_values(
        df.where(is_held_out.isNotNull()), keys, held_out_col
    )
    marker_lookups = {f"_uncovered_{lookup.keys[0]}": lookup for lookup in uncovered}

    def relabel(subset_df: DataFrame) -> DataFrame:
        marked_df = attach(
            subset_df,
            *(
                lookup.select(F.lit(True).alias(marker))
                for marker, lookup in marker_lookups.items()
            ),
        )
        remains_held_out = F.expr(
            " AND ".join(
                [
                    f"`{held_out_col}`",
                    *(f"`{marker}` IS NULL" for marker in marker_lookups),
                ]
            )
        )
        return marked_df.withColumn(
            held_out_col, F.when(is_held_out.isNotNull(), remains_held_out)
        ).select(*df.columns)

    if all(lookup.fits_broadcast for lookup in uncovered):
        return relabel(df)
    # The joins need a shuffle, so join only the held-out rows and materialize the result to avoid recomputing it.
    return df.where(is_held_out.isNull() | ~is_held_out).union(
        materialize_columnar(relabel(df.where(is_held_out)))
    )


def filter_covered_rows(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key values all occur in ``reference_df``. Each key is matched separately and null-safely."""
    combined_df = df.select(*keys, F.lit(True).alias("held_out")).union(
        reference_df.select(*keys, F.lit(False))
    )
    return attach(
        df, *_find_uncovered_values(combined_df, keys, "held_out"), how="left_anti"
    ).select(*df.columns)


def _find_uncovered_values(
    df: DataFrame, keys: Sequence[str], held_out_col: str
) -> list[Lookup]:
    """Return a lookup per key of the values that occur only in held-out rows, omitting empty lookups.

    There are usually far fewer uncovered values than covered ones.
    """
    if not keys:
        return []
    coverage_df = aggregate_grouping_sets(
        df, {key: [key] for key in keys}, F.bool_and(held_out_col).alias("_uncovered")
    )
    lookups = grouping_sets_to_lookups(
        coverage_df.where("_uncovered").drop("_uncovered"), keys
    )
    return [lookup for lookup in lookups if lookup.n_rows]
