"""Schemas and loaders for the input tables, and the decorator shared by all queries."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.amounts import money_as_double
from tillsight.operators.cleaning import clean
from tillsight.runtime import create_scratch_dir
from tillsight.schema import LINE_COLUMNS, TYPED_FEED_SCHEMA
from tillsight.sources.store import Store

Query = Callable[..., DataFrame]

# Maps each canonical column to its source column in the ``invoice_export`` table.
EXPORT_COLUMNS = {
    "transaction_id": "invoice",
    "invoice_date": "invoice_date",
    "customer_id": "customer_id",
    "product_id": "stock_code",
    "product_name": "description",
    "quantity": "quantity",
    "unit_price": "price",
    "region": "country",
}

_EXPORT_FIELDS = ", ".join(
    f"{name} string" for name in (*EXPORT_COLUMNS.values(), "till_note")
)
_COLUMN_MAP_FIELDS = ", ".join(f"{name}: string" for name in LINE_COLUMNS)

SCHEMAS = {
    "invoice_lines": TYPED_FEED_SCHEMA,
    "invoice_increment": TYPED_FEED_SCHEMA,
    "invoice_export": f"row_seq bigint, {_EXPORT_FIELDS}",
    "export_delivery": f"row_seq bigint, {_EXPORT_FIELDS}",
    "risk_scores": "customer_id string, snapshot_date date, score double",
    "shop_settings": (
        f"shop_id bigint, column_map struct<{_COLUMN_MAP_FIELDS}>, currency string, "
        "cancellation_prefix string, product_code_pattern string, price_floor decimal(18,4), "
        "drop_exact_duplicates boolean, drop_missing_customer boolean"
    ),
    "shop_files": (
        "file_id bigint, shop_id bigint, file_name string, delivered_at timestamp_ntz, "
        "header_text string"
    ),
    "shop_records": "record_id bigint, file_id bigint, record_text string",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_cleaned_lines(
    spark: SparkSession, data_dir: str, sift: bool = False
) -> DataFrame:
    return clean(table(spark, data_dir, "invoice_lines"), sift=sift)


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch directory for a query that writes tables."""
    return Store(spark, create_scratch_dir(spark, "store"))


def query(function: Query) -> Query:
    """Mark a function as a query and cast the decimal amounts in its result to doubles."""

    @wraps(function)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        return money_as_double(function(*args, **kwargs))

    wrapper.is_query = True
    return wrapper
