"""Pure Python reference implementation of the onboarding summary, computed per export."""

import calendar
import re
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

from tillcast.functions.raw_text import FIRST_YEAR, LAST_YEAR, MISSING_MARKERS
from tillcast.schemas import DATE_COLUMNS, RAW_LINES

# The dominant date formats in the test exports, in order of preference.
_DATE_FORMATS = (
    "d/M/yyyy",
    "d.M.yyyy",
    "d-M-yyyy",
    "yyyy-M-d",
    "yyyy/M/d",
    "M/d/yyyy",
    "M-d-yyyy",
)
_DATE_TOKEN_PATTERNS = {
    "d": "(?P<day>[0-9]{1,2})",
    "M": "(?P<month>[0-9]{1,2})",
    "yyyy": "(?P<year>[0-9]{4})",
    ".": r"\.",
}
_TIME = r"([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
_NUMBER = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def expected_summary(rows: list[dict]) -> list[tuple]:
    """Return one summary row per export in the given partner lines."""
    exports = defaultdict(list)
    for row in rows:
        fields = {name: row[name] for name in RAW_LINES.names}
        exports[row["export_id"]].append(
            {
                name: None if value in (None, *MISSING_MARKERS) else str(value)
                for name, value in fields.items()
            }
        )
    return [
        (export_id, *_summarize_export(export_rows))
        for export_id, export_rows in exports.items()
    ]


def _summarize_export(rows: list[dict]) -> tuple:
    types = [_infer_type([row[name] for row in rows]) for name in RAW_LINES.names]
    formats = {name: _format([row[name] for row in rows]) for name in DATE_COLUMNS}
    parsed = [
        row | {name: _parse_date(row[name], formats[name]) for name in DATE_COLUMNS}
        for row in rows
    ]
    days = [row["order_date"] for row in parsed if row["order_date"]]
    parseable = [
        row
        for raw, row in zip(rows, parsed)
        if all(row[name] or not raw[name] for name in DATE_COLUMNS)
    ]
    distinct = list({tuple(row.values()): row for row in parseable}.values())
    valid = [
        row
        for row in distinct
        if all(row[name] for name in ("order_date", "sales", "region", "category"))
    ]
    audit = (
        len(rows),
        len(rows) - len(parseable),
        len(parseable) - len(distinct),
        len(distinct) - len(valid),
        len(valid),
    )
    return (
        types,
        *formats.values(),
        min(days, default=None),
        max(days, default=None),
        *audit,
        *_summarize_forecast(valid),
    )


def _infer_type(values: list[str | None]) -> str:
    if any(value and not _NUMBER.fullmatch(value) for value in values):
        return "text"
    is_int64 = (
        value and not set(value) & set(".eE") and -(2**63) <= int(value) < 2**63
        for value in values
    )
    return "integer" if all(is_int64) else "float"


def _format(values: list[str | None]) -> str | None:
    match_counts = {
        fmt: sum(_parse_date(value, fmt) is not None for value in values)
        for fmt in _DATE_FORMATS
    }
    return (
        max(match_counts, key=match_counts.get) if any(match_counts.values()) else None
    )


def _parse_date(text: str | None, date_format: str | None) -> date | None:
    if text is None or date_format is None:
        return None
    pattern = "".join(
        _DATE_TOKEN_PATTERNS.get(token, token)
        for token in re.findall("y+|.", date_format)
    )
    match = re.fullmatch(f" *{pattern}{_TIME} *", text)
    if not match or not FIRST_YEAR <= int(match["year"]) <= LAST_YEAR:
        return None
    try:
        return date(**{name: int(part) for name, part in match.groupdict().items()})
    except ValueError:
        return None


def _summarize_forecast(lines: list[dict]) -> tuple:
    if not lines:
        return (None,) * 7
    end = max(line["order_date"] for line in lines)
    year, month = divmod(end.year * 12 + end.month - 7, 12)
    start = date(year, month + 1, min(end.day, calendar.monthrange(year, month + 1)[1]))
    window_lines = [line for line in lines if line["order_date"] >= start]
    n_days = len({line["order_date"] for line in window_lines})
    amounts = [
        float(line["sales"])
        for line in window_lines
        if _NUMBER.fullmatch(line["sales"])
    ]
    avg_daily_sales = (
        float(sum(_round_to_cents(amount) for amount in amounts if abs(amount) < 1e13))
        / n_days
    )
    avg_daily_orders = (
        sum(line["order_id"] is not None for line in window_lines) / n_days
    )
    forecast = [
        _round_to_cents(avg_daily_sales * (1 + 0.00033 * step)) for step in range(1, 61)
    ]
    return (
        start,
        end,
        avg_daily_sales,
        avg_daily_orders,
        forecast[0],
        forecast[-1],
        sum(forecast),
    )


def _round_to_cents(amount: float) -> Decimal:
    return Decimal(round(amount * 100)).scaleb(-2)
