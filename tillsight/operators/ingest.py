"""Map a retailer's raw columns to the canonical invoice line schema and parse their values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import NumericType

from tillsight.errors import SchemaError
from tillsight.functions import cells
from tillsight.functions.amounts import PRICE, QUANTITY
from tillsight.schema import LINE_COLUMNS, REQUIRED_COLUMNS

ColumnMap = Mapping[str, str | None]

PARSED_COLUMNS = ("invoice_date", "quantity", "unit_price")


def source_column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def validate_header(header: Sequence[str], mapping: ColumnMap) -> None:
    """Raise ``SchemaError`` unless every required column maps to an exact name in the header."""
    missing = [
        (
            f"{name} (mapped to {mapping[name]!r})"
            if mapping.get(name)
            else f"{name} (unmapped)"
        )
        for name in REQUIRED_COLUMNS
        if mapping.get(name) not in header
    ]
    if missing:
        raise SchemaError(
            f"The header lacks required columns: {', '.join(missing)}. It has {list(header)}."
        )


def select_canonical_columns(raw: DataFrame, mapping: ColumnMap) -> DataFrame:
    """Select ``row_seq`` and the mapped columns, renamed and as strings. Missing ones are null."""
    validate_header(raw.columns, mapping)

    def resolve_column(name: str) -> Column:
        if mapping.get(name) not in raw.columns:
            return lit(None)
        if name == "customer_id" and isinstance(
            raw.schema[mapping[name]].dataType, NumericType
        ):
            return source_column(mapping[name]).try_cast("decimal(38,0)")
        return source_column(mapping[name])

    return raw.select(
        "row_seq",
        *(resolve_column(name).cast("string").alias(name) for name in LINE_COLUMNS),
    )


def _typed_column_exprs(timestamp_format: str | None) -> dict[str, Column]:
    return {
        "transaction_id": cells.present(col("transaction_id")),
        "invoice_date": cells.to_timestamp(col("invoice_date"), timestamp_format),
        "customer_id": cells.to_customer_id(cells.present(col("customer_id"))),
        "product_id": cells.present(col("product_id")),
        "product_name": cells.trim_whitespace(cells.present(col("product_name"))),
        "quantity": cells.to_decimal(col("quantity"), QUANTITY),
        "unit_price": cells.to_decimal(col("unit_price"), PRICE),
        "region": cells.trim_whitespace(cells.present(col("region"))),
    }


def coerce_types(
    text_lines: DataFrame, timestamp_format: str | None = None
) -> DataFrame:
    """Parse and normalize the canonical columns. Invalid values become null; no row is dropped."""
    return text_lines.withColumns(_typed_column_exprs(timestamp_format))


def ingest(
    raw: DataFrame, mapping: ColumnMap, timestamp_format: str | None = None
) -> DataFrame:
    """Convert each raw row to a typed invoice line in the canonical schema."""
    return coerce_types(select_canonical_columns(raw, mapping), timestamp_format)


def coercion_failures(
    raw: DataFrame, mapping: ColumnMap, timestamp_format: str | None = None
) -> DataFrame:
    """Return the dates, quantities and prices that are present but cannot be parsed."""
    typed_exprs = _typed_column_exprs(timestamp_format)
    checks = [
        struct(
            lit(mapping[name]).alias("source_column"),
            cells.present(col(name)).alias("raw_value"),
            typed_exprs[name].isNull().alias("unreadable"),
        )
        for name in PARSED_COLUMNS
    ]
    return (
        select_canonical_columns(raw, mapping)
        .select("row_seq", inline(array(*checks)))
        .filter(col("unreadable") & col("raw_value").isNotNull())
        .drop("unreadable")
    )
