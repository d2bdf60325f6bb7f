"""Small test datasets. All values, including the corrupted ones, are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.sources.tables import DECLARED_SCHEMAS

HEADER = (
    "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Segment,Region,Product ID,Category,"
    "Sub-Category,Product Name,Sales,Note"
)

_KEY = pa.int64()
_TEXT = pa.string()
_DOUBLE = pa.float64()
_SCHEMAS = {
    name: to_arrow_schema(schema) for name, schema in DECLARED_SCHEMAS.items()
} | {
    "lineitem": pa.schema(
        {
            "l_orderkey": _KEY,
            "l_partkey": _KEY,
            "l_extendedprice": _DOUBLE,
            "l_discount": _DOUBLE,
        }
    ),
    "orders": pa.schema(
        {"o_orderkey": _KEY, "o_custkey": _KEY, "o_orderdate": pa.timestamp("us")}
    ),
    "customer": pa.schema({"c_custkey": _KEY, "c_nationkey": _KEY}),
    "nation": pa.schema({"n_nationkey": _KEY, "n_regionkey": _KEY}),
    "region": pa.schema({"r_regionkey": _KEY, "r_name": _TEXT}),
    "part": pa.schema({"p_partkey": _KEY, "p_type": _TEXT}),
}

EDGE_CASE_TEXTS = (
    'say "hi"',
    '"',
    '""',
    "a,b",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "ends in a return\r",
    "\n",
    " padded ",
    " ",
    "\t",
    "back\\",
    '\\"',
    "#hash",
    "\N{PACKAGE}",
    "\N{ZERO WIDTH NO-BREAK SPACE}marked",
    "na",
    " N/A",
    "long " * 6000,
)
_MISSING_VALUES = (None, "", "N/A", "NULL", "nan", "#N/A N/A", "<NA>")
_EDGE_CASE_DATES = (
    *(
        "31/02/2023",
        "29/02/2023",
        "29/02/2024",
        "04/13/2023",
        "0/1/2023",
        "2023-04-03",
        "3/4/23",
    ),
    *(
        "1/1/1677",
        "1/1/1678",
        "1/1/2262",
        "3/4/2023 ",
        "3/4/2023\n",
        "003/4/2023",
        "TBD",
    ),
    "\N{ARABIC-INDIC DIGIT THREE}/4/2023",
)
_EDGE_CASE_AMOUNTS = (
    *(
        "0.125",
        "1.015",
        "49.995",
        "299.996",
        "-0.001",
        "+18.2",
        ".75",
        "50.",
        "1.25e2",
        " 72.5 ",
    ),
    *(
        "12d",
        "inf",
        "Infinity",
        "9e99",
        "1e999",
        "1e-999",
        "1e13",
        "$18.40",
        "1,204.10",
        "0x1F",
    ),
    *(
        ".",
        "-",
        "1e",
        "5\n",
        "\t5",
        "9223372036854775807",
        "9223372036854775808",
        "007",
    ),
)


def line(line_id: int, day: str | date, sales: object = "10", **overrides) -> dict:
    """Build an order line, using defaults for unspecified fields."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return {
        "line_id": line_id,
        "order_id": f"O{line_id}",
        "order_date": day,
        "region": "North",
        "category": "Tools",
        "sales": (
            None if sales is None else Decimal(str(sales)).quantize(Decimal("0.01"))
        ),
        "booked_at": datetime(day.year, day.month, day.day, 12),
    } | overrides


def change(
    change_id: int,
    line_id: int,
    timestamp: str,
    kind: str | None = "upsert",
    day: str = "2024-01-10",
    **overrides,
) -> dict:
    """Build a CDC record for an order line. Upserts use the same defaults as :func:`line`."""
    payload = {} if kind == "delete" else line(line_id, day, **overrides)
    changed_at = datetime.fromisoformat(timestamp)
    return payload | {
        "change_id": change_id,
        "line_id": line_id,
        "changed_at": changed_at,
        "change_type": kind,
    }


def make_raw_row(row_id: int, **overrides) -> dict:
    """Build a raw row with defaults for all required fields."""
    dates = {"order_date": "03/04/2021", "ship_date": "05/04/2021"}
    attributes = {
        "order_id": "A-1",
        "region": "North",
        "category": "Tools",
        "sales": "10",
    }
    return {"row_id": row_id} | dates | attributes | overrides


def delivery(file_id: int, text: str | None, timestamp: str = "2024-01-01") -> dict:
    """Build an ``export_files`` row for a delivered CSV file."""
    name = f"export_{file_id}.csv"
    delivered_at = datetime.fromisoformat(timestamp)
    return {
        "file_id": file_id,
        "file_name": name,
        "delivered_at": delivered_at,
        "csv_text": text,
    }


def csv_text(
    rows: list[dict], header: list[str] | None = None, line_end: str = "\r\n"
) -> str:
    """Serialize raw rows to CSV text with a header."""
    header = header or HEADER.split(",")
    columns = [
        name.strip().lower().replace(" ", "_").replace("-", "_") for name in header
    ]
    records = []
    for values in [header, *([row.get(name) for name in columns] for row in rows)]:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(values)
        records.append(buffer.getvalue().removesuffix("\r\n") + line_end)
    return "".join(records)


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the table's declared schema."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, _SCHEMAS[table_name]))


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    pq.write_table(pa.Table.from_pylist(rows, _SCHEMAS[table_name]), path)


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per table and return the directory path. Omitted tables are written empty."""
    for name in _SCHEMAS:
        write_parquet_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from ``data_dir`` as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def awkward(seed: int = 7, n_lines: int = 2500) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, refunds, skewed keys and malformed text. Only key constraints hold."""
    rng = random.Random(seed)
    lines = _make_edge_case_lines(rng, n_lines)
    raw_rows = _make_edge_case_raw_rows(rng, n_lines // 3)
    return {
        "order_lines": lines,
        "line_changes": _make_edge_case_changes(rng, lines),
        "raw_lines": raw_rows,
        "partner_lines": [
            row | {"export_id": min(index % 7, 3)} for index, row in enumerate(raw_rows)
        ],
        "export_files": _make_edge_case_deliveries(rng, raw_rows),
        "forecast_settings": _make_edge_case_settings(),
        "dashboard_ranges": _make_edge_case_ranges(),
        **_make_edge_case_warehouse(rng),
    }


def _maybe_replace(rng: random.Random, value, replacements, probability: float = 0.1):
    return rng.choice(replacements) if rng.random() < probability else value


def _make_edge_case_lines(rng: random.Random, n: int) -> list[dict]:
    anchor = date(2024, 8, 31)
    month_ends = [
        date(y, m, 1) - timedelta(d)
        for y in (2023, 2024)
        for m in (1, 3, 9)
        for d in (1, 2, 3, 4)
    ]
    accented = [
        "Bre\N{COMBINING ACUTE ACCENT}a",
        "Br\N{LATIN SMALL LETTER E WITH ACUTE}a",
    ]
    non_ascii = ["\N{PACKAGE}", "\N{FULLWIDTH LATIN CAPITAL LETTER N}orth"]
    regions = ["north", "North ", "", "N/A", 'A, "B"\nC', *accented, *non_ascii]
    lines = []
    for line_id in range(n):
        day = _maybe_replace(
            rng, anchor - timedelta(int(rng.triangular(0, 800, 0))), month_ends
        )
        amount = round(rng.lognormvariate(4, 1.3), 2)
        booked_at = datetime(day.year, day.month, day.day) + timedelta(
            hours=rng.choice([0, 9, 23, 191, 192])
        )
        row = line(
            line_id * 3 - 50,
            day,
            _maybe_replace(
                rng, amount, [None, 0, -amount, 50, 49.99, 300, 0.01, 250_000], 0.25
            ),
            order_id=_maybe_replace(
                rng, f"O{rng.randrange(n // 2 + 1)}", [None, "", "PENDING", "HOT"], 0.4
            ),
            ship_date=_maybe_replace(
                rng, day + timedelta(rng.choice([-2, 0, 1, 2, 3, 5, 40])), [None]
            ),
            ship_mode=rng.choice(["Ground", "Ground", "Air", "air", None]),
            customer_id=_maybe_replace(
                rng, rng.randrange(-5, 300), [1, 1, 1, None], 0.45
            ),
            segment=rng.choice(["Home", "Trade", "", None]),
            region=_maybe_replace(
                rng, rng.choice(["North", "North", "South"]), regions
            ),
            product_id=_maybe_replace(rng, rng.randrange(60), [7, 7, 7, None], 0.45),
            category=_maybe_replace(
                rng, rng.choice(["Tools", "Toys, Games"]), ["tools", "NULL"], 0.03
            ),
            sub_category=rng.choice(["A", "B", None]),
            booked_at=_maybe_replace(
                rng,
                booked_at,
                [booked_at + timedelta(70, 0, 999), booked_at - timedelta(3)],
            ),
        )
        if lines and rng.random() < 0.03:
            row = rng.choice(lines) | {"line_id": row["line_id"]}
        lines.append(row)
    lines.append(
        line(
            -100,
            "2024-05-05",
            None,
            region="Unpriced",
            category="Unpriced",
            product_id=900,
        )
    )
    lines.append(
        line(
            -101, "2024-05-06", -0.4, region="Refund", category="Refund", product_id=901
        )
    )
    return rng.sample(lines, len(lines))


def _make_edge_case_changes(rng: random.Random, lines: list[dict]) -> list[dict]:
    changes = []
    for change_id in range(len(lines) // 4):
        target = _maybe_replace(rng, rng.choice(lines[:300]), lines[:1], 0.33)
        delay = rng.choice(
            [timedelta(hours=h) for h in (-1, 0, 5, 720)] + [timedelta(30, 0, 1)]
        )
        payload = _maybe_replace(rng, rng.choice(lines), [target], 0.3)
        overrides = [
            {"region": None},
            {"order_date": None},
            {"order_date": date(2024, 9, 9)},
        ]
        changes.append(
            payload
            | _maybe_replace(rng, {}, overrides)
            | {
                "change_id": change_id,
                "line_id": _maybe_replace(
                    rng, target["line_id"], range(10**6, 10**6 + 20)
                ),
                "changed_at": target["booked_at"] + delay,
                "change_type": _maybe_replace(
                    rng, rng.choice(["upsert", "upsert", "delete"]), [None, "DELETE"]
                ),
            }
        )
    changes += rng.sample(changes, len(changes) // 10)
    return rng.sample(changes, len(changes))


def _make_edge_case_raw_rows(rng: random.Random, n: int) -> list[dict]:
    rows = []
    for row_id in range(n):
        day = date(2024, 8, 31) - timedelta(rng.randrange(700))
        product_type, category = rng.choice(
            [("Saw", "Tools"), ("Drill", "Tools"), ("Kite", "Toys, Games")]
        )
        row = make_raw_row(
            row_id // 2,
            order_date=_maybe_replace(rng, f"{day:%d/%m/%Y}", _EDGE_CASE_DATES),
            ship_date=_maybe_replace(
                rng, f"{day + timedelta(3):%d/%m/%Y}", _EDGE_CASE_DATES
            ),
            customer_id=str(rng.randrange(50)),
            ship_mode=rng.choice(["Ground", "Air"]),
            region=_maybe_replace(rng, "North", EDGE_CASE_TEXTS[:-1], 0.2),
            category=category,
            product_name=_maybe_replace(
                rng, f"Brand{rng.randrange(200)} {product_type}", ["?!", " "]
            ),
            sales=_maybe_replace(
                rng, f"{rng.lognormvariate(4, 1):.4f}", _EDGE_CASE_AMOUNTS, 0.3
            ),
            note=_maybe_replace(rng, None, EDGE_CASE_TEXTS, 0.3),
        )
        row |= {
            name: rng.choice(_MISSING_VALUES)
            for name in row
            if name != "row_id" and rng.random() < 0.05
        }
        rows.append(row)
        if rng.random() < 0.2:
            null_variants = {
                name: rng.choice(_MISSING_VALUES)
                for name in row
                if row[name] in _MISSING_VALUES
            }
            rows += [
                row,
                row | null_variants,
                row | {"order_date": f"{day.day}/{day.month}/{day.year}"},
            ]
    rows += [make_raw_row(5)] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _make_edge_case_deliveries(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    columns = "Order ID,Order Date,Ship Date,Region,Category,Sales"
    record = "A,1/2/2024,2/2/2024,North,Tools,5"
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    texts = [
        *(
            None,
            "",
            "\n\r\n",
            bom,
            " ",
            HEADER,
            f"{bom}\n{columns}\n\n{record}\r\n\r\n{record}",
        ),
        *(
            f'{columns}\n{record}\n"cut off',
            f'{columns}\nstray"quote,x',
            f'{columns}\n"a"b,x',
            f'{columns}\n "a"',
        ),
        *(
            f"{columns},order-id\n{record}",
            f"{columns},,\n{record}",
            f"{columns},\n{record},x",
            "Sales\n1",
        ),
        *(
            f'{columns}\n{record},\nA,1/2/2024\n,\n""\n \n{record}',
            f'"Till\nNo",{columns}\n1,{record}',
        ),
    ]
    for _ in range(25):
        header = _maybe_replace(
            rng, HEADER, [HEADER.upper(), f"{HEADER}, Till No "], 0.5
        ).split(",")
        rows = rng.choices(raw_rows, k=rng.randrange(60)) if raw_rows else []
        texts.append(
            csv_text(rows, rng.sample(header, len(header)), rng.choice(["\n", "\r\n"]))
        )
    texts += rng.choices(texts, k=15)
    return [
        delivery(
            file_id, text, f"{rng.choice([2023, 2024])}-01-0{rng.randint(1, 5)}T23:30"
        )
        for file_id, text in enumerate(texts)
    ]


def _make_edge_case_settings() -> list[dict]:
    columns = ("window_months", "rolling_rows", "horizon_days", "daily_growth")
    values = [
        (None, None, None, None),
        (1, 1, 1, -1.0),
        (10_000, 10_000, 90, 1.0),
        (18, 3, 10, -0.02),
        (0, 7, 60, 0.0),
        (6, 10_001, 60, 0.0),
        (6, 7, -5, 0.0),
        (6, 7, 60, math.nan),
        (6, 7, 60, 1.5),
    ]
    return [
        {"setting_id": index, **dict(zip(columns, row))}
        for index, row in enumerate(values)
    ]


def _make_edge_case_ranges() -> list[dict]:
    bounds = [
        None,
        date(1, 1, 1),
        date(2024, 2, 29),
        date(2024, 5, 6),
        date(2024, 9, 15),
        date(9999, 12, 31),
    ]
    pairs = [(start, end) for start in bounds for end in bounds]
    return [
        {"range_id": n, "start_date": start, "end_date": end}
        for n, (start, end) in enumerate(pairs)
    ]


def _make_edge_case_warehouse(rng: random.Random) -> dict[str, list[dict]]:
    orders = [
        {
            "o_orderkey": key,
            "o_custkey": _maybe_replace(rng, rng.randrange(12), [None]),
            "o_orderdate": _maybe_replace(
                rng, datetime(2024, 8, 31, 23, 59) - timedelta(key * 3), [None]
            ),
        }
        for key in range(100)
    ]
    order_without_lines = {
        "o_orderkey": 500,
        "o_custkey": 1,
        "o_orderdate": datetime(2026, 1, 1),
    }
    line_items = [
        {
            "l_orderkey": _maybe_replace(rng, rng.randrange(110), [4], 0.33),
            "l_partkey": _maybe_replace(rng, rng.randrange(11), [None]),
            "l_extendedprice": _maybe_replace(
                rng, rng.uniform(1, 1e5), [None, math.nan, math.inf, 1e16]
            ),
            "l_discount": rng.choice([0.0, 0.05, 0.1, 1.0]),
        }
        for _ in range(600)
    ]
    return {
        "lineitem": line_items + line_items[:50],
        "orders": [*orders, order_without_lines],
        "customer": [{"c_custkey": key, "c_nationkey": key % 7} for key in range(11)],
        "nation": [{"n_nationkey": key, "n_regionkey": key % 5} for key in range(6)],
        "region": [{"r_regionkey": key, "r_name": f"R{key}"} for key in range(4)],
        "part": [
            {"p_partkey": key, "p_type": f"T{key % 3}" if key else None}
            for key in range(10)
        ],
    }
