"""Unoptimized Python reference implementations for results that can't be expressed in SQL."""

import math
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd

from tillcast.functions.raw_text import MISSING_MARKERS
from tillcast.schemas import RAW_LINES

_REQUIRED_COLUMNS = {
    "order_id",
    "order_date",
    "ship_date",
    "region",
    "category",
    "sales",
}


def subtract_months(day: date, months: int = 6) -> date:
    return (pd.Timestamp(day) - pd.DateOffset(months=months)).date()


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def sales_by_day(lines: list[dict]) -> dict[date, float]:
    daily_groups = group_rows(lines, "order_date").items()
    return {
        day: float(sum(line["sales"] or 0 for line in rows))
        for (day,), rows in daily_groups
    }


def get_trailing_window(lines: list[dict]) -> tuple[date, date, list[dict]]:
    anchor = max(line["order_date"] for line in lines)
    start = subtract_months(anchor)
    return start, anchor, [line for line in lines if line["order_date"] >= start]


def parse_csv_records(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, character by character. Return None if the quoting is malformed."""
    records = []
    fields = []
    field = []
    state = "start"
    for pos, char in enumerate([*text, "\n"]):
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                field.append(char)
        elif char == '"':
            if state == "bare":
                return None
            if state == "closed":
                field.append(char)
            state = "quoted"
        elif char == "\r" and text[pos + 1 : pos + 2] == "\n":
            continue
        elif char in ",\n":
            if char == "," or fields or state != "start":
                fields.append("".join(field))
            if char == "\n" and fields:
                records.append(fields)
                fields = []
            field, state = [], "start"
        elif state == "closed":
            return None
        else:
            field.append(char)
            state = "bare"
    return None if state == "quoted" else records


def parse_delivery(text: str | None) -> tuple[str, list[str], list[list[str]]]:
    """Return a file's status, header and data records. The last two are empty unless the file is accepted."""
    records = parse_csv_records(
        (text or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    )
    if not records:
        return "bad_quoting" if records is None else "empty", [], []
    header = [
        name.strip(" ").lower().replace(" ", "_").replace("-", "_")
        for name in records[0]
    ]
    if len(set(header)) < len(header):
        return "colliding_headers", [], []
    return (
        ("accepted", header, records[1:])
        if _REQUIRED_COLUMNS <= set(header)
        else ("missing_columns", [], [])
    )


def sort_by_delivery_time(files: list[dict]) -> list[dict]:
    return sorted(files, key=lambda file: (file["delivered_at"], file["file_id"]))


def reference_ingest(files: list[dict]) -> list[dict]:
    rows = []
    for file in sort_by_delivery_time(files):
        _, header, records = parse_delivery(file["csv_text"])
        for record_no, fields in enumerate(records, start=1):
            if len(fields) <= len(header):
                values = {
                    name: text
                    for name, text in zip(header, fields)
                    if text not in MISSING_MARKERS
                }
                schema_values = {name: values.get(name) for name in RAW_LINES.names}
                rows.append(
                    {"file_id": file["file_id"], "record_no": record_no} | schema_values
                )
    return rows


def reference_audit(files: list[dict]) -> list[tuple]:
    rows, first_id_by_content = [], {}
    for file in sort_by_delivery_time(files):
        status, header, records = parse_delivery(file["csv_text"])
        counts = [
            len(records),
            sum(len(fields) < len(header) for fields in records),
            sum(len(fields) > len(header) for fields in records),
            len(set(header) - set(RAW_LINES.names)),
        ]
        duplicate_of = (
            None if status == "empty" else first_id_by_content.get(file["csv_text"])
        )
        first_id_by_content.setdefault(file["csv_text"], file["file_id"])
        rows.append(
            (
                file["file_id"],
                status,
                *(counts if status == "accepted" else [None] * 4),
                duplicate_of,
            )
        )
    return rows


def holt_winters(lines: list[dict]) -> list[tuple]:
    start, anchor, window_lines = get_trailing_window(lines)
    days = [start + timedelta(n) for n in range((anchor - start).days + 1)]
    rows = []
    for series_key, group in group_rows(window_lines, "region", "category").items():
        y = defaultdict(float, sales_by_day(group))
        level, trend = sum(y[day] for day in days[:7]) / 7, 0.0
        season = {day.weekday(): y[day] - level for day in days[:7]}
        for day in days[7:]:
            new_level = 0.2 * (y[day] - season[day.weekday()]) + 0.8 * (level + trend)
            trend = 0.01 * (new_level - level) + 0.99 * trend
            season[day.weekday()] = (
                0.1 * (y[day] - new_level) + 0.9 * season[day.weekday()]
            )
            level = new_level
        for step in range(1, 61):
            day = anchor + timedelta(step)
            rows.append(
                (*series_key, day, step, level + step * trend + season[day.weekday()])
            )
    return rows


def seasonal_factors(lines: list[dict]) -> list[tuple]:
    days = sorted({line["order_date"] for line in lines})
    periods = {
        "year": np.array([day.year for day in days]),
        "month": np.array([day.month for day in days]),
        "weekday": np.array([day.isoweekday() for day in days]),
    }
    rows = []
    for (category,), group in group_rows(lines, "category").items():
        sales = sales_by_day(group)
        y = np.array([max(sales.get(day, 0.0), 0.0) for day in days])
        factors = {component: np.ones(len(days)) for component in periods}
        for component in list(periods) * 25:
            other_factors = math.prod(
                factors[other] for other in periods if other != component
            )
            for period in set(periods[component]):
                mask = periods[component] == period
                factors[component][mask] = (
                    y[mask].sum() / other_factors[mask].sum()
                    if other_factors[mask].any()
                    else 0
                )
        for component, period_values in periods.items():
            rows += {
                (category, component, int(n), float(f))
                for n, f in zip(period_values, factors[component])
            }
    return rows


def clipped(lines: list[dict]) -> list[tuple]:
    rows = []
    valid_lines = [
        line
        for line in lines
        if line["sales"] is not None and line["product_id"] is not None
    ]
    for (product_id,), group in group_rows(valid_lines, "product_id").items():
        amounts = inliers = [line["sales"] for line in group]
        n_passes = 0
        while len(inliers) > 1:
            mean = Fraction(sum(inliers)) / len(inliers)
            squared_devs = [(Fraction(amount) - mean) ** 2 for amount in inliers]
            threshold = 9 * sum(squared_devs) / (len(inliers) - 1)
            if max(squared_devs) <= threshold:
                break
            inliers = [
                amount
                for amount, squared_dev in zip(inliers, squared_devs)
                if squared_dev <= threshold
            ]
            n_passes += 1
        mean, outlier_sales = float(sum(inliers)) / len(inliers), sum(amounts) - sum(
            inliers
        )
        rows.append(
            (
                product_id,
                len(amounts),
                n_passes,
                len(inliers),
                min(inliers),
                max(inliers),
                mean,
                outlier_sales,
            )
        )
    return rows


def size_bands(lines: list[dict]) -> list[tuple]:
    rows = []
    for (category,), group in group_rows(
        [line for line in lines if (line["sales"] or 0) > 0], "category"
    ).items():
        amounts = np.array([line["sales"] for line in group])
        log_amounts = np.log(amounts.astype(float))
        bands = (amounts >= 50).astype(int) + (amounts >= 300)
        for _ in range(20):
            centroids = np.array(
                [
                    log_amounts[bands == b].mean() if (bands == b).any() else np.inf
                    for b in range(3)
                ]
            )
            bands = np.abs(log_amounts[:, None] - centroids).round(11).argmin(axis=1)
        for band in set(bands):
            label = ("Small", "Medium", "Large")[band]
            band_amounts = amounts[bands == band]
            geometric_mean = math.exp(log_amounts[bands == band].mean())
            rows.append(
                (
                    category,
                    label,
                    len(band_amounts),
                    band_amounts.min(),
                    band_amounts.max(),
                    geometric_mean,
                )
            )
    return rows


def min_mean_absolute_deviation(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum mean absolute deviation of a linear fit.

    At least one optimal line passes through two data points, so checking every pair is sufficient.
    """
    first, second = np.array(list(combinations(range(len(x)), 2))).T
    slopes = (y[second] - y[first]) / (x[second] - x[first])
    fitted = y[first, None] + slopes[:, None] * (x - x[first, None])
    return float(np.abs(y - fitted).mean(axis=1).min())
