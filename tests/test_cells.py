"""The malformed cell values in these tests are synthetic."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col, transform

from tests.helpers import create_df, collect_single_row
from tillsight.functions import cells
from tillsight.functions.amounts import QUANTITY
from tillsight.operators.ingest import ingest


def assert_parses(spark, parse, expected: dict):
    df = create_df(spark, [(text,) for text in expected], "cell string")
    assert dict(df.select("cell", parse(col("cell"))).collect()) == expected


def test_parses_decimals(spark):
    valid = {
        "+6": "6",
        " 2.5 ": "2.5",
        "4e0": "4",
        " 15E-1 ": "1.5",
        ".5": "0.5",
        "5.": "5",
        "0.0005": "0.001",
        "-0.0005": "-0.001",
        "0e99": "0",
        "1e-999999999": "0",
        "0" * 50 + "7": "7",
        "999999999999.9994": "999999999999.999",
    }
    invalid = [
        "999999999999.9995",
        "1e999999999",
        "1,200",
        "two",
        "£4",
        "٥",
        "1d",
        "+-1",
        "",
    ]
    invalid += ["NaN", "Infinity", "0x1F", "1\n", "\t1", ".", "e5", None]
    expected = {text: Decimal(value) for text, value in valid.items()}
    assert_parses(
        spark,
        lambda cell: cells.to_decimal(cell, QUANTITY),
        expected | dict.fromkeys(invalid),
    )


def test_parses_timestamps(spark):
    invalid = [
        "2025-02-30 10:00:00",
        "2025-01-01",
        "2025-01-01T10:00:00",
        "2025-1-1 10:00:00",
    ]
    invalid += ["2025-01-01 24:00:00", "2025-01-01 10:00:60", " 2025-01-01 10:00:00"]
    invalid += ["2025-01-01 10:00:00\n", "0000-01-01 00:00:00", "now"]
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    assert_parses(spark, cells.to_timestamp, valid | dict.fromkeys(invalid))


def test_parses_timestamps_with_custom_format(spark):
    expected = {
        "09/03/2025 02:30": datetime(2025, 3, 9, 2, 30),
        "31/02/2025 10:00": None,
    }
    assert_parses(
        spark, lambda cell: cells.to_timestamp(cell, "dd/MM/yyyy HH:mm"), expected
    )


def test_normalizes_customer_ids(spark):
    expected = {
        "1234.0": "1234",
        "　007.0 ": "007",
        "WEB-1.0": "WEB-1.0",
        "12.00": "12.00",
        " NA ": "NA",
        "\t": None,
    }
    assert_parses(spark, cells.to_customer_id, expected)


def test_parses_csv_records(spark):
    expected = {
        ",a, é ,,\\,,": ["", "a", " é ", "", "\\", "", ""],
        "": [""],
        'a,"b,c","d""e",': ["a", "b,c", 'd"e', ""],
        ',"",\\': ["", "", "\\"],
        '"x\r\ny", z ': ["x\r\ny", " z "],
        '"' + 'q""' * 5000 + '"': ['q"' * 5000],
        **dict.fromkeys(['"open', 'a"b', '"a"b', "a\nb", "a,b\r", ' "a"', '"a""']),
    }
    assert_parses(
        spark,
        lambda record: transform(cells.split_record(record), cells.unquoted),
        expected,
    )


def test_ingest_handles_special_character_headers_numeric_ids_and_missing_columns(
    spark,
):
    schema = "row_seq bigint, `order.no` string, `a``t` string, who double, n int, `€` string"
    raw_df = create_df(
        spark, [(1, " 9", "2025-01-01 10:00:00", 13085000.0, 2, "1.5")], schema
    )
    column_mapping = {
        "transaction_id": "order.no",
        "invoice_date": "a`t",
        "customer_id": "who",
        "quantity": "n",
        "unit_price": "€",
        "region": "gone",
    }
    row = collect_single_row(ingest(raw_df, column_mapping))
    assert (row["transaction_id"], row["customer_id"]) == (" 9", "13085000")
    assert (row["quantity"], row["product_id"], row["region"]) == (2, None, None)
