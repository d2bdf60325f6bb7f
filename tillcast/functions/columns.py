"""Helpers for naming columns, building structs and hashing rows."""

from collections import Counter
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.errors import SchemaError


def column(name: str) -> Column:
    """Reference a column by its exact name, quoted because header names may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select`` or ``agg``."""
    return [expr.alias(name) for name, expr in columns.items()]


def record(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return F.struct(*alias_columns(**fields))


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive ``select`` expressions in a single-row generator to avoid recomputation.

    Predicate pushdown through a projection inlines the projected expressions into the filter, once
    per reference. Spark can't push a filter below the generator that produces its columns.
    """
    return F.inline_outer(F.array(record(**columns)))


def normalize_names(names: Iterable[str]) -> list[str]:
    """Trim and lowercase header names, replace spaces and hyphens with ``_``, and raise on duplicates."""
    normalized = [
        name.strip(" ").lower().replace(" ", "_").replace("-", "_") for name in names
    ]
    duplicates = [name for name, count in Counter(normalized).items() if count > 1]
    if duplicates:
        raise SchemaError(
            f"column names collide once normalised: {', '.join(duplicates)}"
        )
    return normalized


def normalized_name(name: Column) -> Column:
    """Apply the same normalization as :func:`normalize_names` to a column of header names."""
    # Skip `lower` for ASCII names: its first call spends seconds building Unicode tables on each executor.
    lowered = F.when(F.length(name) == F.octet_length(name), name).otherwise(
        F.lower(name)
    )
    return F.translate(F.trim(lowered), f"{ascii_uppercase} -", f"{ascii_lowercase}__")


def fingerprint(column_names: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 hash of the given columns, distinguishing null from any string."""
    return F.unhex(F.sha2(F.to_json(F.struct(*map(column, column_names))), 256))
