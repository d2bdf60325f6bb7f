"""Split a backlog into batches by consecutive key ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_into_range_batches(
    df: DataFrame, key: str, n_batches: int, then_by: str | None = None
) -> list[DataFrame]:
    """Split all rows into ``n_batches`` roughly equal batches by a non-null numeric or temporal key.

    Each batch is a range filter with literal bounds, so its scan skips files outside the range.

    Args:
        then_by: Unique numeric tiebreaker column that allows a hot key to be split across batches.
    """
    if n_batches <= 1:
        return [df]
    fractions = [index / n_batches for index in range(1, n_batches)]
    bound_strings = df.agg(
        F.percentile_approx(key, fractions).cast("array<string>")
    ).first()[0]
    if bound_strings is None:
        return [df]
    bounds = [F.lit(text).cast(df.schema[key].dataType) for text in bound_strings]
    predicates = [F.col(key) <= bound for bound in bounds]
    if then_by:
        tiebreak_bounds = _compute_tiebreak_bounds(
            df, F.col(key), F.col(then_by), bounds, fractions
        )
        for index, (bound, tiebreak_bound) in enumerate(zip(bounds, tiebreak_bounds)):
            predicates[index] &= (F.col(key) < bound) | (
                F.col(then_by) <= tiebreak_bound
            )
    return [
        df.filter(~prev & curr)
        for prev, curr in zip([F.lit(False), *predicates], [*predicates, F.lit(True)])
    ]


def _compute_tiebreak_bounds(
    df: DataFrame,
    key: Column,
    then_by: Column,
    bounds: list[Column],
    fractions: list[float],
) -> list:
    """Return the ``then_by`` cutoff among rows tied at each bound that reaches its target fraction of all rows."""
    shortfalls = [
        F.count("*") * fraction - F.count_if(key < bound)
        for bound, fraction in zip(bounds, fractions)
    ]
    tie_fractions = df.agg(
        *(
            n_rows / F.count_if(key == bound)
            for n_rows, bound in zip(shortfalls, bounds)
        )
    ).first()
    tied_ids = [F.when(key == bound, then_by) for bound in bounds]
    return df.agg(
        *(
            F.percentile_approx(ids, min(max(fraction, 0.0), 1.0))
            for ids, fraction in zip(tied_ids, tie_fractions)
        )
    ).first()
