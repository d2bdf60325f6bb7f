"""Arithmetic and formatting for monetary amounts.

Amounts are summed as decimals, so a total doesn't depend on how the rows are partitioned. Means
and forecasts are doubles, which :func:`round_cents` converts back to decimals.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillcast.errors import SettingsError
from tillcast.schemas import TOTAL

# Labels of the sale size bands, and the lower bounds in dollars of the second and third bands.
SIZE_LABELS = ("Small", "Medium", "Large")
SIZE_LIMITS = (50, 300)

NO_VALUE_LABEL = "N/A"


def round_cents(value: Column, dtype: DecimalType = TOTAL) -> Column:
    """Round a double to cents: multiply by 100, round half to even, then divide by 100.

    This matches NumPy. Spark's ``round`` and ``bround`` operate on the decimal digits instead
    and give different results for values such as 0.125 and 1.015.
    """
    return (F.rint(value * 100) / 100).cast(dtype)


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def total_count(count: Column | str) -> Column:
    """Aggregate counts into a sum, or 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null if the divisor is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def share(part: Column, whole: Column) -> Column:
    """Return ``part / whole``, or null if ``whole`` is not positive, which can happen with refunds."""
    return F.when(whole > 0, safe_divide(part, whole))


def exact_mean(amount: Column | str) -> Column:
    """Aggregate amounts into an unrounded mean (exact sum over count), or null if there are none."""
    return safe_divide(F.sum(amount), F.count(amount))


def grown(base: Column, days: Column, daily_growth: Column | float) -> Column:
    """Apply ``days`` days of linear (non-compounding) growth to ``base``."""
    return base * (1 + daily_growth * days)


def sale_size(
    amount: Column,
    limits: Sequence[float] = SIZE_LIMITS,
    labels: Sequence[str] = SIZE_LABELS,
) -> Column:
    """Return the amount's size band, using ``limits`` as ascending, exclusive upper bounds.

    Nulls and amounts at or above the last limit get the last label.
    """
    if len(labels) != len(limits) + 1:
        raise SettingsError("size bands need one label more than they have limits")
    band_cases = [F.when(amount < limit, label) for limit, label in zip(limits, labels)]
    return F.coalesce(*band_cases, F.lit(labels[-1]))


def dollar_label(amount: Column, places: int = 0) -> Column:
    """Format as dollars, e.g. ``$1,234`` or ``$-7.00``, rounding half to even. Null becomes ``N/A``."""
    # Decimals have no negative zero, so -0.4 is formatted as $0.
    rounded = F.bround(amount, places).cast(DecimalType(38, places))
    return F.coalesce(
        F.concat(F.lit("$"), F.format_number(rounded, places)), F.lit(NO_VALUE_LABEL)
    )


def thousands_label(amount: Column) -> Column:
    """Format as whole thousands of dollars, e.g. ``$1235K``, rounding half to even. Null becomes ``N/A``."""
    thousands = F.bround(amount * F.lit(Decimal("0.001"))).cast(DecimalType(38, 0))
    label = F.concat(F.lit("$"), thousands.cast("string"), F.lit("K"))
    return F.coalesce(label, F.lit(NO_VALUE_LABEL))


def count_label(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``2,110``."""
    return F.format_number(count, 0)
