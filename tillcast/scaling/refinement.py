"""Iterative fitting over each group's distinct values.

A method defines the sums to compute in each iteration and how they update the group's state. Most
groups have few distinct values, so each is collected into an array and iterated within a single row,
costing one shuffle in total. Larger groups stay distributed and need one aggregation per iteration.
Both paths evaluate the same expressions.
"""

from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import let
from tillcast.functions.columns import record
from tillcast.scaling.lookup import lookup
from tillcast.sources.workspace import materialize

MAX_VALUES_IN_ROW = 200_000


class IterativeMethod(Protocol):
    """An iterative fit whose state is a struct with a boolean field ``done``."""

    def initial(self) -> Column:
        """Return the state before the first iteration."""

    def ranges(self, state: Column) -> list[tuple[Column, Column]]:
        """Return the value ranges to sum over, with exclusive lower and inclusive upper bounds."""

    def terms(
        self, state: Column, value: Column, frequency: Column
    ) -> dict[str, Column]:
        """Return a value's contribution to each named sum of its range, as doubles."""

    def update(self, state: Column, sums: Column) -> Column:
        """Return the next state, given an array with one struct of sums per range."""

    def max_passes(self, n_values: Column) -> Column:
        """Return an upper bound on the iterations needed for a group with ``n_values`` distinct values."""


def fit_iteratively(
    value_counts: DataFrame, key: str, method: IterativeMethod
) -> DataFrame:
    """Return the final ``state`` per key, fitted on a materialized table of ``value`` and ``frequency``."""
    group_sizes = value_counts.groupBy(key).count()
    large_groups = materialize(
        group_sizes.filter(F.col("count") > MAX_VALUES_IN_ROW).select(key)
    )
    if large_groups.isEmpty():
        return _fit_with_array_aggregate(value_counts, key, method)
    small_group_values = lookup(
        value_counts,
        large_groups,
        [key],
        spread_by="value",
        how="left_anti",
        stored=True,
    )
    large_group_values = materialize(
        lookup(
            value_counts,
            large_groups,
            [key],
            spread_by="value",
            how="left_semi",
            stored=True,
        )
    )
    large_group_states = _fit_distributed(large_group_values, large_groups, key, method)
    return _fit_with_array_aggregate(small_group_values, key, method).unionByName(
        large_group_states
    )


def _fit_with_array_aggregate(
    value_counts: DataFrame, key: str, method: IterativeMethod
) -> DataFrame:
    term_names = method.terms(method.initial(), F.col("value"), F.col("frequency"))
    initial_sums = record(**dict.fromkeys(term_names, F.lit(0.0)))

    def run_iteration(state: Column, _: Column) -> Column:
        def add_terms(acc: Column, entry: Column) -> Column:
            terms = method.terms(state, entry["value"], entry["frequency"])
            return record(**{name: acc[name] + term for name, term in terms.items()})

        def sum_range(low: Column, high: Column) -> Column:
            entries_in_range = F.filter(
                "entries",
                lambda entry: (entry["value"] > low) & (entry["value"] <= high),
            )
            return F.aggregate(entries_in_range, initial_sums, add_terms)

        range_sums = F.array(*(sum_range(*bounds) for bounds in method.ranges(state)))
        return F.when(state["done"], state).otherwise(
            let(range_sums, partial(method.update, state))
        )

    entry = record(value=F.col("value"), frequency=F.col("frequency").cast("double"))
    iterations = F.sequence(F.lit(1), method.max_passes(F.size("entries")))
    collected = value_counts.groupBy(key).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return collected.select(
        key, F.aggregate(iterations, method.initial(), run_iteration).alias("state")
    )


def _fit_distributed(
    value_counts: DataFrame, groups: DataFrame, key: str, method: IterativeMethod
) -> DataFrame:
    state, value = F.col("state"), F.col("value")
    terms = method.terms(state, value, F.col("frequency").cast("double"))

    def sum_range(low: Column, high: Column) -> Column:
        in_range = (value > low) & (value <= high)
        return record(
            **{
                name: F.sum(F.when(in_range, term).otherwise(0.0))
                for name, term in terms.items()
            }
        )

    range_sums = F.array(*(sum_range(*bounds) for bounds in method.ranges(state)))
    next_state = method.update(state, F.col("sums")).alias("state")

    states = groups.select(key, method.initial().alias("state"))
    while not (active_states := states.filter(~state["done"])).isEmpty():
        group_sums = (
            lookup(value_counts, active_states, [key], spread_by="value")
            .groupBy(key, "state")
            .agg(range_sums.alias("sums"))
        )
        states = materialize(
            group_sums.select(key, next_state).unionByName(states.filter(state["done"]))
        )
    return states
