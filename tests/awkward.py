"""Generate a small synthetic test dataset covering the edge cases the schemas allow.

Low-cardinality columns force ties. The data is skewed, with a third of the lines on one customer.
Invoices span months and multiple customers, timestamps fall on midnight and in a DST gap, one month
has no activity, and the incremental batch restarts its sequence numbers.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tillsight.queries.tables import EXPORT_COLUMNS
from tillsight.schema import LINE_COLUMNS

END_DATE = date(2025, 11, 27)
SPAN_DAYS = 640
INACTIVE_DAY_OFFSETS = range(300, 330)

TIMES = [
    time(0),
    time(0),
    time(2, 30),
    time(9, 15),
    time(9, 15),
    time(17),
    time(23, 59, 59),
]
CUSTOMERS = (
    ["417"] * 20
    + [str(n) for n in range(8, 40)]
    + ["007", "", 'a,"b"', "é", "😀", "￥"]
)
PRODUCTS = (
    ["10001"] * 8 + [f"2000{n}" for n in range(8)] + ["20001b", "POST", "1234", "١٢٣٤٥"]
)
PRODUCT_NAMES = ["Mug", "mug", "Mug ", "", 'Tin, 7"', "Two\nlines", "Left\\Right", "碗"]
REGIONS = ["Avermoor"] * 6 + ["Brisvane", "Côte-Ondrine", "AVERMOOR", "", "UNKNOWN"]
PRICES = ["5", "5", "5", "5.05", "4.95", "10", "0.005", "33.3333", "0", "-1"]
QUANTITIES = [1, 1, 1, 2, 2, 4, 20, 0, -1]

# Deliberately malformed values, keyed by canonical column name.
INVALID_CELLS = {
    "invoice_date": [
        "2025-02-30 10:00:00",
        "2025-01-01",
        "2025-01-01 24:00:00",
        "1/2/2025 10:00",
    ],
    "customer_id": ["417.0", " 417 ", "\t", "007.0", "W-1.0", " NA "],
    "product_name": ["　Mug\t", " ", "None "],
    "quantity": [
        "+2",
        " 2 ",
        "2.5",
        "2e0",
        "1,200",
        "two",
        "0.0005",
        "999999999999.9995",
    ],
    "unit_price": ["£5", "5.00005", ".5", "5.", "1e99", "٥"],
    "region": [" Avermoor", "N/A"],
}

LINE_TYPES = [pa.string(), pa.timestamp("us"), *[pa.string()] * 3, pa.int64()]
LINE_TYPES += [pa.decimal128(18, 4), pa.string()]


def invoice_lines(rng: Random, invoices: int, end_date: date, span: int) -> list[tuple]:
    def sample_timestamp(days_back: int) -> datetime:
        if days_back in INACTIVE_DAY_OFFSETS:
            days_back = INACTIVE_DAY_OFFSETS.stop
        return datetime.combine(
            end_date - timedelta(days=max(days_back, 0)), rng.choice(TIMES)
        )

    lines = []
    for _ in range(invoices):
        days_back = rng.choice([rng.randrange(span)] * 4 + [rng.randrange(16)])
        if rng.random() < 0.15:
            days_back = days_back // 30 * 30 + rng.choice([0, 1, 5])
        invoice = str(rng.randrange(3000))
        customer = rng.choice(CUSTOMERS)
        region = rng.choice(REGIONS)
        is_cancelled = rng.random() < 0.2
        opened_at = sample_timestamp(days_back)
        cancelled_at = sample_timestamp(days_back - rng.choice([0, 1, 7, -1]))
        for _ in range(rng.choice([1, 1, 2, 3])):
            delay_days = rng.choice([0] * 12 + [1, 40, 120])
            sold_at = (
                sample_timestamp(days_back - delay_days) if delay_days else opened_at
            )
            shared_fields = (customer, rng.choice(PRODUCTS), rng.choice(PRODUCT_NAMES))
            quantity = rng.choice(QUANTITIES)
            price = Decimal(rng.choice(PRICES))
            lines.append((invoice, sold_at, *shared_fields, quantity, price, region))
            if is_cancelled:
                prefix = rng.choice(["C"] * 8 + ["c", " C"])
                lines.append(
                    (
                        prefix + invoice,
                        cancelled_at,
                        *shared_fields,
                        -quantity,
                        price,
                        region,
                    )
                )
    lines = [
        tuple(None if rng.random() < 0.04 else v for v in values) for values in lines
    ]
    lines += rng.choices(lines, k=len(lines) // 10) + lines[:1] * (len(lines) // 2)
    rng.shuffle(lines)
    return lines


def _to_raw_cells(rng: Random, values: tuple) -> list[str | None]:
    cells = []
    for name, value in zip(LINE_COLUMNS, values, strict=True):
        if value is None:
            cells.append(rng.choice([None, "", "NA", "nan"]))
        elif name in INVALID_CELLS and rng.random() < 0.08:
            cells.append(rng.choice(INVALID_CELLS[name]))
        else:
            cells.append(str(value))
    return cells


def _generate_risk_scores(rng: Random) -> list[tuple]:
    def sample_score() -> float | None:
        return rng.choice([None, 0.0, 0.1, 0.7, 0.7, 1.0, rng.randrange(1000) / 1000])

    scores = [
        (customer, END_DATE - timedelta(days=30 * months_back), sample_score())
        for months_back in (0, 1, 3, 4, 5, 9)
        for customer in [*sorted(set(CUSTOMERS)), "never-bought"]
        if rng.random() < 0.9
    ]
    scores += [
        ("417", END_DATE - timedelta(days=200), None),
        ("alone", date(2024, 6, 1), 0.5),
    ]
    return scores + rng.choices(scores, k=20)


def _generate_shop_data(rng: Random, raw_rows: list[list]) -> tuple[list, list, list]:
    column_map = {name: f"{name}.{index}" for index, name in enumerate(LINE_COLUMNS)}
    settings = [
        (1, column_map, "GBP", "C", r"^\d{5}", None, None, None),
        (2, column_map, "EUR", " C", r"PO|\d{4}$", Decimal("5"), False, True),
        (
            3,
            column_map | {"product_id": None, "region": None},
            "USD",
            "c",
            "x",
            Decimal(0),
            True,
            False,
        ),
        (4, column_map | {"quantity": None}, "GBP", "C", ".", None, None, None),
        (5, column_map, "CHF", "*", ".", None, None, None),
    ]
    files, records = [], []
    for file_id in range(30):
        header = rng.sample(list(column_map.values()), rng.choice([8, 8, 8, 7]))
        header += rng.choice([[], ["extra"], header[:1]])
        header_text = rng.choice(
            [",".join(header)] * 8 + [None, ",".join(header).upper()]
        )
        shop_id = rng.choice([1, 1, 2, 2, 3, 3, 4, 9])
        files.append(
            (file_id, shop_id, "export.csv", datetime(2025, 1, 1), header_text)
        )
        for row in rng.choices(raw_rows[:150], k=rng.choice([0, 30, 30, 60])):
            values_by_header, text = (
                dict(zip(column_map.values(), row, strict=True)),
                io.StringIO(),
            )
            csv.writer(text).writerow(values_by_header.get(name) for name in header)
            csv_line = text.getvalue().removesuffix("\r\n")
            # Deliberately malformed records: empty, truncated, with an extra field or stray quotes.
            malformed_lines = [
                None,
                "",
                csv_line[:9],
                csv_line + ",",
                '"' + csv_line,
                csv_line + '"',
                'a"b',
                '"a"b',
            ]
            text = rng.choice(malformed_lines) if rng.random() < 0.15 else csv_line
            records.append((len(records), rng.choice([file_id] * 40 + [99]), text))
    return settings, files, records


def _write(path: Path, rows: list, **columns: pa.DataType) -> None:
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_feed(path: Path, lines: list[tuple], first_seq: int = 0) -> None:
    rows = [(seq, *values) for seq, values in enumerate(lines, first_seq)]
    _write(
        path,
        rows,
        row_seq=pa.int64(),
        **dict(zip(LINE_COLUMNS, LINE_TYPES, strict=True)),
    )


def write_tables(output_dir: Path, seed: int = 1, empty: bool = False) -> None:
    rng = Random(seed)
    lines = invoice_lines(rng, 1100, END_DATE, SPAN_DAYS)
    increment = invoice_lines(rng, 60, END_DATE + timedelta(days=7), 400) + lines[:60]
    raw_rows = [_to_raw_cells(rng, values) for values in lines]
    export = [(seq, *row, None) for seq, row in enumerate(raw_rows)]
    scores = _generate_risk_scores(rng)
    settings, files, records = _generate_shop_data(rng, raw_rows)
    delivery = [
        (seq, *_to_raw_cells(rng, values), "a\r\nb")
        for seq, values in enumerate(increment)
    ]
    if empty:
        lines = increment = export = delivery = scores = files = records = []

    string_type = pa.string()
    long_type = pa.int64()
    bool_type = pa.bool_()
    write_feed(output_dir / "invoice_lines.parquet", lines, first_seq=1000)
    write_feed(output_dir / "invoice_increment.parquet", increment)
    export_types = dict.fromkeys([*EXPORT_COLUMNS.values(), "till_note"], string_type)
    _write(
        output_dir / "invoice_export.parquet", export, row_seq=long_type, **export_types
    )
    _write(
        output_dir / "export_delivery.parquet",
        delivery,
        row_seq=long_type,
        **export_types,
    )
    _write(
        output_dir / "risk_scores.parquet",
        scores,
        customer_id=string_type,
        snapshot_date=pa.date32(),
        score=pa.float64(),
    )
    _write(
        output_dir / "shop_settings.parquet",
        settings,
        shop_id=long_type,
        column_map=pa.struct(dict.fromkeys(LINE_COLUMNS, string_type)),
        currency=string_type,
        cancellation_prefix=string_type,
        product_code_pattern=string_type,
        price_floor=pa.decimal128(18, 4),
        drop_exact_duplicates=bool_type,
        drop_missing_customer=bool_type,
    )
    _write(
        output_dir / "shop_files.parquet",
        files,
        file_id=long_type,
        shop_id=long_type,
        file_name=string_type,
        delivered_at=pa.timestamp("us"),
        header_text=string_type,
    )
    _write(
        output_dir / "shop_records.parquet",
        records,
        record_id=long_type,
        file_id=long_type,
        record_text=string_type,
    )
