"""Product revenue, return rates and revenue concentration across the catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, desc, isnotnull, max_by, when

from tillsight.functions.amounts import sum_money, ratio, reaches_share, return_rate
from tillsight.operators.cleaning import is_sale, filter_sales_not_null
from tillsight.operators.daily import reach, sales_aggregates
from tillsight.operators.ordering import (
    FrameExtent,
    running_count,
    running_sum,
    scan,
    take_top_rows,
)

SUMMARY_COLUMNS = (
    "product_id",
    "product_name",
    "revenue",
    "units",
    "orders",
    "customers",
    "returns_value",
)


def product_totals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate sales and absolute returns value per product, with its latest name in feed order.

    Pre-aggregating by name needs no sort and leaves only a few rows to select the name from.
    """
    is_named_sale = is_sale() & isnotnull("product_name")
    return (
        lines.filter(isnotnull("product_id"))
        .groupBy(*by, "product_id", "product_name")
        .agg(
            *sales_aggregates(),
            F.max(when(is_named_sale, col("row_seq"))).alias("last_used"),
        )
        .groupBy(*by, "product_id")
        .agg(
            max_by("product_name", "last_used").alias("product_name"),
            sum_money("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.abs(sum_money("returns_value")).alias("returns_value"),
        )
    )


def with_return_rate(products: DataFrame) -> DataFrame:
    rate = return_rate("returns_value", "revenue")
    return products.select(*SUMMARY_COLUMNS, rate.alias("return_rate"))


def product_summary(lines: DataFrame) -> DataFrame:
    """Return one summary row per product with at least one sale."""
    return with_return_rate(
        product_totals(lines).join(reach(lines, ["product_id"]), "product_id")
    )


def product_revenue(lines: DataFrame) -> DataFrame:
    """Return each product's name and revenue, skipping the summary's order and customer counts."""
    return product_totals(filter_sales_not_null(lines)).select(
        "product_id", "product_name", "revenue"
    )


def _revenue_desc_order() -> list[Column]:
    return [desc("revenue"), asc("product_id")]


def top_products(products: DataFrame, count: int = 15) -> DataFrame:
    revenue_by_product = products.select("product_id", "product_name", "revenue")
    return take_top_rows(revenue_by_product, count, *_revenue_desc_order())


def worst_return_rates(
    summary: DataFrame, count: int = 15, min_orders: int = 100
) -> DataFrame:
    """Return the top products by return rate, among those with enough orders for a reliable rate."""
    eligible_products = summary.filter(col("orders") >= min_orders).select(
        "product_id",
        "product_name",
        "orders",
        "revenue",
        "returns_value",
        "return_rate",
    )
    return take_top_rows(
        eligible_products, count, desc("return_rate"), *_revenue_desc_order()
    )


def _with_cumulative_revenue(products: DataFrame) -> DataFrame:
    aggregates = {
        "revenue_rank": running_count(),
        "revenue_so_far": running_sum("revenue"),
        "catalogue_size": running_count(FrameExtent.WHOLE),
        "catalogue_revenue": running_sum("revenue", FrameExtent.WHOLE),
    }
    return scan(
        products.select("product_id", "revenue"), [], _revenue_desc_order(), aggregates
    )


def pareto_curve(products: DataFrame) -> DataFrame:
    """Compute cumulative revenue share against catalogue share, in descending revenue order."""
    return _with_cumulative_revenue(products).select(
        "product_id",
        "revenue",
        "revenue_rank",
        ratio("revenue_so_far", "catalogue_revenue").alias("cum_share"),
        ratio("revenue_rank", "catalogue_size").alias("rank_share"),
    )


def pareto_cutoff(products: DataFrame, share: float = 0.8) -> DataFrame:
    """Compute the minimum number of products needed to reach ``share`` of total revenue."""
    preceding_revenue = col("revenue_so_far") - col("revenue")
    products_needed = count_if(
        ~reaches_share(preceding_revenue, "catalogue_revenue", share)
    )
    return _with_cumulative_revenue(products).agg(
        F.count("*").alias("products"),
        sum_money("revenue").alias("total_revenue"),
        products_needed.alias("products_needed"),
        ratio(products_needed, F.count("*")).alias("catalogue_share"),
    )
