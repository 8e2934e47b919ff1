"""Product performance and returns queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import products, returns
from tillsight.queries.tables import load_cleaned_lines, query


@query
def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest name, revenue, order and customer counts, and return rate."""
    return products.product_summary(load_cleaned_lines(spark, data_dir))


@query
def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products by revenue."""
    return products.top_products(
        products.product_revenue(load_cleaned_lines(spark, data_dir))
    )


@query
def worst_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products by return rate, among those with at least 100 orders."""
    return products.worst_return_rates(
        products.product_summary(load_cleaned_lines(spark, data_dir))
    )


@query
def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of revenue against the cumulative share of products."""
    return products.pareto_curve(
        products.product_revenue(load_cleaned_lines(spark, data_dir))
    )


@query
def pareto_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of products that account for 80% of revenue."""
    return products.pareto_cutoff(
        products.product_revenue(load_cleaned_lines(spark, data_dir))
    )


@query
def cancellation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to the customer's order that it most likely reverses."""
    return returns.match_cancellations(load_cleaned_lines(spark, data_dir))


@query
def return_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each return line to earlier purchases (FIFO) and report unmatched units."""
    return returns.allocate_returns_fifo(load_cleaned_lines(spark, data_dir))
