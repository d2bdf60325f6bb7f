"""Parsers for the raw string values of an export: missing-value markers, day-first dates and numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.money import round_cents
from tillcast.schemas import AMOUNT

# Missing-value markers written by spreadsheets, databases and pandas. Only exact matches count.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Dates outside these years, and amounts of at least this magnitude, are treated as data entry errors.
FIRST_YEAR, LAST_YEAR = 1678, 2261
AMOUNT_LIMIT = 1e13

_DAY_FIRST_DATE = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def present(text: Column, markers: Sequence[Column | str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers with null, leaving other text unchanged."""
    return F.when(~text.isin(*markers), text)


def day_first_date(text: Column) -> Column:
    """Parse a day-first date such as ``3/4/2023`` or ``03/04/2023`` (3 April). Return null if invalid."""
    year = F.substring_index(text, "/", -1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    day = F.substring_index(text, "/", 1)
    is_well_formed = text.rlike(_DAY_FIRST_DATE) & year.between(
        str(FIRST_YEAR), str(LAST_YEAR)
    )
    return F.when(is_well_formed, F.concat_ws("-", year, month, day).try_cast("date"))


def is_number(text: Column) -> Column:
    """Check whether the text is a plain decimal number. A cast would also accept ``12d`` and ``inf``."""
    return text.rlike(_NUMBER)


def is_integer(text: Column) -> Column:
    """Check whether the text is a 64-bit integer with no decimal point or exponent."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint")).isNotNull()


def number(text: Column) -> Column:
    """Parse the text as an unrounded double. Return null if it is non-numeric or out of range."""
    value = text.try_cast("double")
    return F.when(is_number(text) & (F.abs(value) < AMOUNT_LIMIT), value)


def amount(text: Column) -> Column:
    """Parse the text as an amount rounded to cents. Return null if invalid."""
    return round_cents(number(text), AMOUNT)
