"""Rank products by period-over-period revenue change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    greatest,
    inline,
    lit,
    row_number,
)

from tillsight.functions.amounts import MONEY, decimal_literal, sum_money
from tillsight.functions.documents import record
from tillsight.operators.cleaning import filter_sales_not_null
from tillsight.operators.joins import skew_aware_join
from tillsight.operators.periods import Periods
from tillsight.operators.products import product_totals
from tillsight.runtime import materialize
from tillsight.settings import ReportSettings

GAINING = "gaining"
DECLINING = "declining"

_AMOUNTS = ("current_revenue", "previous_revenue", "revenue_change")


def compute_product_revenue_changes(
    lines: DataFrame, periods: Periods, min_revenue: float, latest: int | None = None
) -> DataFrame:
    """Compare current and previous period revenue per product, if either reaches ``min_revenue``.

    Each total is emitted twice: as current revenue for its period and as previous revenue for the
    next. Products that stop selling are therefore included without a join.
    """
    revenue = col("revenue")
    zero = lit(0).cast(MONEY)
    period_end = col("period_end")
    next_period_end = date_add("period_end", periods.days)
    entries = array(
        record(period_end=period_end, current=revenue, previous=zero),
        record(period_end=next_period_end, current=zero, previous=revenue),
    )
    in_range = col("period_end") <= periods.end()
    if latest is not None:
        in_range &= col("period_end") > periods.end(latest)
    return (
        periods.lines_in(
            filter_sales_not_null(lines, "product_id"),
            None if latest is None else latest + 1,
        )
        .groupBy(*periods.by, "period_end", "product_id")
        .agg(sum_money("line_revenue").alias("revenue"))
        .select(*periods.by, "product_id", inline(entries))
        .filter(in_range)
        .groupBy(*periods.by, "period_end", "product_id")
        .agg(
            sum_money("current").alias("current_revenue"),
            sum_money("previous").alias("previous_revenue"),
        )
        .filter(
            greatest("current_revenue", "previous_revenue")
            >= decimal_literal(min_revenue)
        )
        .withColumn("revenue_change", col("current_revenue") - col("previous_revenue"))
    )


def _with_product_names(
    movers: DataFrame, lines: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add each product's latest name, falling back to its ID."""
    keys = [*by, "product_id"]
    sales = skew_aware_join(
        filter_sales_not_null(lines), movers.select(keys).distinct(), keys, "left_semi"
    )
    product_names = product_totals(sales, by).select(*keys, "product_name")
    return movers.join(product_names, keys, "left").withColumn(
        "product_name", coalesce("product_name", "product_id")
    )


def top_movers(
    lines: DataFrame,
    periods: Periods,
    settings: ReportSettings = ReportSettings(),
    latest: int | None = None,
) -> DataFrame:
    """Return the top gaining and declining products for the ``latest`` periods (all by default).

    Lists are not filtered by sign, so if every product fell, the smallest drops count as gaining.
    """
    change = col("revenue_change")
    list_entries = array(
        record(mover_list=GAINING, sort_key=-change),
        record(mover_list=DECLINING, sort_key=change),
    )
    list_window = Window.partitionBy(*periods.by, "period_end", "mover_list")
    rank_window = list_window.orderBy("sort_key", "product_id")
    # Spark applies this rank filter per task before the shuffle, so no task gets a whole period.
    movers = materialize(
        compute_product_revenue_changes(lines, periods, settings.mover_floor, latest)
        .select("*", inline(list_entries))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= settings.top_n)
    )
    return _with_product_names(movers, lines, periods.by).select(
        *periods.by,
        "period_end",
        "mover_list",
        "position",
        "product_id",
        "product_name",
        *(F.round(name, 2).alias(name) for name in _AMOUNTS),
    )
