"""Rank customers by churn score and compute the revenue at risk."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    median,
    struct,
    when,
)

from tillsight.functions.amounts import decimal_literal, sum_money, percent
from tillsight.operators.ordering import take_top_rows, with_global_rank
from tillsight.runtime import materialize

# Snapshot columns passed through to the risk ranking.
PROFILE_COLUMNS = (
    "region",
    "recency_days",
    "frequency",
    "monetary",
    "revenue_365d",
    "revenue_90d",
    "avg_gap_days",
    "gap_ratio",
    "return_rate",
    "snapshot_date",
)


def risk_ranking(scored: DataFrame, at_risk_share: float = 0.10) -> DataFrame:
    """Rank one snapshot by descending ``churn_probability`` and flag the top ``at_risk_share``.

    Customers at or above the interpolated ``1 - at_risk_share`` quantile are at risk, so tied
    scores get the same flag. The lowest score at or above that quantile is used as the threshold,
    which flags the same customers and avoids rounding error.
    """
    # A sort reads its input twice, so materialize to avoid recomputing features and predictions.
    customers = materialize(
        scored.select("customer_id", "churn_probability", *PROFILE_COLUMNS)
    )
    ranked, count = with_global_rank(
        customers, "risk_rank", desc("churn_probability"), "customer_id"
    )
    threshold_rank = 1 + math.floor(Fraction(str(at_risk_share)) * (count - 1))
    threshold = (
        ranked.filter(col("risk_rank") == threshold_rank)
        .select("churn_probability")
        .scalar()
    )
    at_risk = (col("churn_probability") >= threshold).alias("at_risk")
    return ranked.select(
        "customer_id", "churn_probability", "risk_rank", at_risk, *PROFILE_COLUMNS
    )


def when_at_risk(name: str) -> Column:
    return when(col("at_risk"), col(name))


def revenue_at_risk(
    ranking: DataFrame, scoring_date: date | None, at_risk_share: float = 0.10
) -> DataFrame:
    """Summarize the historical revenue of at-risk customers in one row, without weighting by score.

    The exact median keeps one counter per distinct recency value, so the lookback bounds its memory.
    """
    quantile_rank = 1 + decimal_literal(at_risk_share) * (
        ranking.agg(F.count("*")).scalar() - 1
    )
    weight = greatest(1 - F.abs(col("risk_rank") - quantile_rank), lit(0)).cast(
        "decimal(10,9)"
    )
    threshold = F.sum(col("weight") * col("churn_probability").cast("decimal(19,18)"))
    at_risk_revenue = sum_money(when_at_risk("revenue_365d"))
    total_revenue = sum_money("revenue_365d")
    return ranking.withColumn("weight", weight).agg(
        lit(scoring_date).cast("date").alias("scoring_snapshot"),
        F.count("*").alias("customers_scored"),
        count_if("at_risk").alias("at_risk_customers"),
        F.round(threshold, 4).cast("double").alias("probability_threshold"),
        F.round(at_risk_revenue, 2).alias("revenue_at_risk_ttm"),
        F.round(sum_money(when_at_risk("monetary")), 2).alias(
            "revenue_at_risk_lifetime"
        ),
        F.round(total_revenue, 2).alias("ttm_revenue_all_customers"),
        percent(at_risk_revenue, total_revenue, 2).alias("share_of_ttm_revenue_pct"),
        floor(median(when_at_risk("recency_days"))).alias(
            "median_recency_days_at_risk"
        ),
    )


def customer_value_order() -> list[Column]:
    return [desc("revenue_365d"), asc("customer_id")]


def top_at_risk(ranking: DataFrame, limit: int = 5) -> DataFrame:
    """Return the at-risk customers with the highest trailing 365-day revenue."""
    return take_top_rows(
        ranking.filter("at_risk"), limit, *customer_value_order()
    ).select(
        "position",
        "customer_id",
        "region",
        F.round("revenue_365d", 2).alias("ttm_revenue"),
        col("recency_days").alias("days_since_last_order"),
    )


def customer_vs_median(customers: DataFrame) -> DataFrame:
    """Compare each at-risk customer's recency and order count with the medians of ``customers``.

    Differences are truncated toward zero. An exact median keeps a counter per distinct value, but
    both columns are low-cardinality integers: recency is bounded by the lookback, and k distinct
    order counts require about k^2/2 orders.
    """
    source_columns = {
        "recency_vs_median": "recency_days",
        "frequency_vs_median": "frequency",
    }
    medians = customers.agg(
        struct(*(median(name).alias(name) for name in source_columns.values()))
    )
    return (
        customers.filter("at_risk")
        .withColumn("median", medians.scalar())
        .select(
            "customer_id",
            "churn_probability",
            "region",
            "recency_days",
            "frequency",
            "revenue_365d",
            "avg_gap_days",
            "gap_ratio",
            "return_rate",
            *(
                (col(name) - col("median")[name]).cast("long").alias(output_name)
                for output_name, name in source_columns.items()
            ),
        )
    )
