"""Customer segmentation by recency, frequency and monetary (RFM) quartiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from tillsight.functions.amounts import MONEY, sum_money
from tillsight.operators.ordering import with_global_rank

# Minimum total RFM score for each segment, ordered best first.
TIERS = {"Champions": 10, "Loyal": 8, "Needs attention": 6, "Hibernating": 3}
NO_SEGMENT = "none"

RFM_FEATURES = ("recency_days", "frequency", "monetary")


def _quartile_edges(ranking: DataFrame) -> Column:
    """Return the sort keys at the upper boundaries of each feature's first three quartiles.

    A single sort ranks all three features consecutively. Customers can then be bucketed by
    comparing against the nine boundary keys, which avoids joining the ranks back.
    """
    values = array(*(col(name).cast(MONEY) for name in RFM_FEATURES))
    ranked, row_count = with_global_rank(
        ranking.select("risk_rank", posexplode(values).alias("feature", "value")),
        "rank",
        "feature",
        "value",
        "risk_rank",
    )
    customer_count = row_count // len(RFM_FEATURES)
    edge_ranks = {
        name: [
            index * customer_count + 1 + quartile * (customer_count - 1) // 4
            for quartile in (1, 2, 3)
        ]
        for index, name in enumerate(RFM_FEATURES)
    }

    def get_sort_key(rank: int) -> Column:
        return F.max(when(col("rank") == rank, struct("value", "risk_rank")))

    edges = [
        array(*map(get_sort_key, ranks)).alias(name)
        for name, ranks in edge_ranks.items()
    ]
    is_edge_rank = col("rank").isin(
        [rank for ranks in edge_ranks.values() for rank in ranks]
    )
    return ranked.filter(is_edge_rank).agg(struct(*edges)).scalar()


def with_segments(ranking: DataFrame) -> DataFrame:
    """Add the three RFM scores (1 to 4), their total and the segment to an unfiltered risk ranking.

    Quartiles are assigned by rank, with ``risk_rank`` breaking ties, so they are of equal size even
    when most customers have a single order.
    """

    def assign_quartile(name: str) -> Column:
        sort_key = struct(col(name).cast(MONEY).alias("value"), "risk_rank")
        return 1 + sum(
            (sort_key > col("edges")[name][index]).cast("int") for index in range(3)
        )

    segment = coalesce(
        *(
            when(col("rfm_total") >= min_score, name)
            for name, min_score in TIERS.items()
        )
    )
    return (
        ranking.withColumn("edges", _quartile_edges(ranking))
        .withColumns(
            {
                "r_score": 5 - assign_quartile("recency_days"),
                "f_score": assign_quartile("frequency"),
                "m_score": assign_quartile("monetary"),
            }
        )
        .withColumn("rfm_total", col("r_score") + col("f_score") + col("m_score"))
        .withColumn("segment", segment)
        .drop("edges")
    )


def segment_summary(customers: DataFrame) -> DataFrame:
    """Return the customer count, trailing 365-day revenue and at-risk count per non-empty segment."""
    tier_order = array_position(lit(list(TIERS)), col("segment")).cast("int")
    return customers.groupBy("segment").agg(
        tier_order.alias("tier_order"),
        count("*").alias("customers"),
        sum_money("revenue_365d").alias("ttm_revenue"),
        count_if("at_risk").alias("at_risk_customers"),
    )


def segment_migration(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Summarize segment transitions between two rankings, including customers present in only one."""
    previous_segments = previous.select(
        "customer_id", col("segment").alias("previous_segment")
    )
    current_segments = current.withColumnRenamed("segment", "current_segment")
    transition_keys = ["previous_segment", "current_segment"]
    return (
        previous_segments.join(current_segments, "customer_id", "full")
        .fillna(NO_SEGMENT, transition_keys)
        .groupBy(*transition_keys)
        .agg(
            count("*").alias("customers"),
            count_if("at_risk").alias("at_risk_customers"),
            sum_money("revenue_365d").alias("ttm_revenue"),
        )
    )
