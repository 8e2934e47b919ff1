"""Approximate aggregates from mergeable, bounded-size sketches, for when exact ones are too costly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    unix_date,
    when,
    xxhash64,
)

from tillsight.functions.amounts import sum_money
from tillsight.functions.dates import invoice_day, month_label
from tillsight.operators.cleaning import filter_sales_not_null
from tillsight.operators.scoring_runs import clean_scores
from tillsight.operators.segments import RFM_FEATURES
from tillsight.runtime import materialize

# 2**14 HyperLogLog registers: a standard error of 0.8%, in at most 16 KiB.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

ALL = "*"

_DISTINCT_COUNT_COLUMNS = {
    "customers": "customer_id",
    "orders": "transaction_id",
    "products": "product_id",
}


def _sketch(name: str) -> Column:
    """Aggregate a column into an HLL sketch, hashing first because sketches skip empty strings."""
    return hll_sketch_agg(when(isnotnull(name), xxhash64(name)), SKETCH_BITS)


def daily_summaries(lines: DataFrame) -> DataFrame:
    """Compute exact revenue and customer, order and product sketches per trading day and region."""
    keys = ["trading_day", "region"]
    groups = (
        filter_sales_not_null(lines, "invoice_date", "region")
        .withColumn("trading_day", invoice_day())
        .groupBy(*keys)
    )
    return groups.agg(
        sum_money("line_revenue").alias("revenue"),
        *(
            _sketch(column).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )


def approx_monthly_rollup(summaries: DataFrame) -> DataFrame:
    """Compute revenue and approximate distinct counts over a cube of month and region."""
    by_month = grouping("invoice_month") == 0
    by_region = grouping("region") == 0
    grain = (
        when(by_month & by_region, "month_region")
        .when(by_month, "month")
        .when(by_region, "region")
        .otherwise("all")
    )
    return (
        summaries.withColumn("invoice_month", month_label("trading_day"))
        .cube("invoice_month", "region")
        .agg(
            grain.alias("grain"),
            sum_money("revenue").alias("revenue"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
        .fillna(ALL, ["invoice_month", "region"])
        .select("grain", "invoice_month", "region", "revenue", *_DISTINCT_COUNT_COLUMNS)
    )


def trailing_customers(
    lines: DataFrame, window_lengths: Sequence[int] = (7, 90, 365)
) -> DataFrame:
    """Estimate distinct customers over trailing windows up to and including each trading day.

    Dates are split into blocks of the window length in days. Each window is a suffix of one block
    plus a prefix of the next, so cumulative unions within blocks cover all days in linear time.
    """
    daily_sketches = (
        filter_sales_not_null(lines, "invoice_date")
        .groupBy(invoice_day().alias("trading_day"))
        .agg(_sketch("customer_id").alias("sketch"))
        .withColumn("length", explode(lit(list(window_lengths))))
    )
    epoch_day = unix_date("trading_day")
    length = col("length")
    is_carried = col("carried")
    # Emit each day twice: in its own block, and carried into the next block at the same offset.
    bucketed = daily_sketches.withColumn(
        "carried", explode(lit([False, True]))
    ).withColumns(
        {
            "block": floor(epoch_day / length) + is_carried.cast("int"),
            "offset": pmod(epoch_day, length),
        }
    )
    block_window = Window.partitionBy("length", "block")
    prefix_window = block_window.orderBy("offset")
    suffix_window = block_window.orderBy(desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    prefix_sketch = hll_union_agg(when(~is_carried, col("sketch"))).over(prefix_window)
    suffix_sketch = hll_union_agg(when(is_carried, col("sketch"))).over(suffix_window)
    has_suffix = bool_or(is_carried).over(suffix_window)
    window_sketch = when(has_suffix, hll_union(prefix_sketch, suffix_sketch)).otherwise(
        prefix_sketch
    )
    count_columns = [
        F.max(when(length == window_days, col("customers"))).alias(
            f"customers_{window_days}d"
        )
        for window_days in window_lengths
    ]
    return (
        bucketed.withColumn("customers", hll_sketch_estimate(window_sketch))
        .filter(~is_carried)
        .groupBy("trading_day")
        .agg(*count_columns)
    )


def approx_risk_threshold(scores: DataFrame, at_risk_share: float = 0.10) -> DataFrame:
    """Return each run's approximate at-risk threshold and the exact customer count at or above it.

    The thresholds are broadcast, as there is one per day at most.
    """
    valid_scores = clean_scores(scores)
    thresholds = materialize(
        valid_scores.groupBy("snapshot_date").agg(
            count("*").alias("customers"),
            percentile_approx("score", 1 - at_risk_share, QUANTILE_ACCURACY).alias(
                "threshold"
            ),
        )
    )
    return (
        valid_scores.join(broadcast(thresholds), "snapshot_date")
        .groupBy(*thresholds.columns)
        .agg(count_if(col("score") >= col("threshold")).alias("flagged_customers"))
    )


def approx_rfm_edges(snapshot: DataFrame) -> DataFrame:
    """Estimate the quartile boundaries of recency, frequency and monetary value."""
    values = snapshot.select(*(col(name).cast("double") for name in RFM_FEATURES))
    return (
        values.unpivot([], list(RFM_FEATURES), "feature", "value")
        .groupBy("feature")
        .agg(
            count("*").alias("customers"),
            percentile_approx("value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias(
                "edges"
            ),
        )
        .select("feature", "customers", posexplode("edges").alias("index", "edge"))
        .select("feature", (col("index") + 1).alias("quartile"), "customers", "edge")
    )
