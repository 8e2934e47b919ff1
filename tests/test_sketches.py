"""Compare sketch-based estimates with exact counts and ranks."""

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.helpers import run_sql, fetch_sql_records
from tillsight.operators import sketches
from tillsight.queries import customers_sql, estimates
from tillsight.queries.feed_sql import CLEANING_CTES

EXACT_REACH_SQL = f"""
WITH {CLEANING_CTES}
SELECT coalesce(month, '*'), coalesce(region, '*'), sum(amount)::DOUBLE,
    count(DISTINCT customer_id), count(DISTINCT transaction_id), count(DISTINCT product_id)
FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM sales)
WHERE day IS NOT NULL AND region IS NOT NULL GROUP BY CUBE (month, region)
"""

EXACT_TRAILING_SQL = f"""
WITH {CLEANING_CTES}
SELECT last_day, count(DISTINCT customer_id) FILTER (day > last_day - 7),
    count(DISTINCT customer_id) FILTER (day > last_day - 90), count(DISTINCT customer_id)
FROM (SELECT DISTINCT day AS last_day FROM sales)
JOIN (SELECT DISTINCT day, customer_id FROM sales) ON day BETWEEN last_day - 364 AND last_day
GROUP BY last_day
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact):
    for estimate, count in zip(estimated, exact, strict=True):
        assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def assert_close_in_rank(estimate, values, quantile, relative_error):
    assert (
        sum(value < estimate for value in values)
        <= (quantile + relative_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - relative_error) * len(values) - 1
    )


def test_approx_distinct_counts_by_month_and_region(spark, data_dir):
    exact = {row[:2]: row[2:] for row in run_sql(data_dir, EXACT_REACH_SQL)[1]}
    rows = estimates.approx_active_customers(spark, data_dir).collect()
    assert sorted(row[1:3] for row in rows) == sorted(exact)
    for grain, month, region, revenue, *counts in rows:
        group_cols = [
            name
            for name, value in (("month", month), ("region", region))
            if value != "*"
        ]
        assert grain == ("_".join(group_cols) or "all")
        assert revenue == pytest.approx(exact[month, region][0], rel=1e-12)
        assert_close_counts(counts, exact[month, region][1:])


def test_approx_trailing_customers(spark, data_dir):
    exact = {day: counts for day, *counts in run_sql(data_dir, EXACT_TRAILING_SQL)[1]}
    rows = estimates.approx_trailing_customers(spark, data_dir).collect()
    assert sorted(row.trading_day for row in rows) == sorted(exact)
    for day, *counts in rows:
        assert_close_counts(counts, exact[day])


def test_approx_trailing_customers_at_high_cardinality(spark):
    lines_df = spark.range(400_000).select(
        lit("sale").alias("kind"),
        col("id").cast("string").alias("customer_id"),
        expr("timestamp_ntz '2024-01-01' + (id % 20) * INTERVAL 1 DAY").alias(
            "invoice_date"
        ),
    )
    rows = sketches.trailing_customers(lines_df, [7]).orderBy("trading_day").collect()
    assert_close_counts(
        [row[1] for row in rows], [20_000 * min(day, 7) for day in range(1, 21)]
    )


def test_approx_risk_thresholds(spark, data_dir):
    scores_sql = (
        "SELECT snapshot_date, list(score) FROM (SELECT DISTINCT * FROM risk_scores)"
    )
    scores = dict(
        run_sql(data_dir, f"{scores_sql} WHERE score IS NOT NULL GROUP BY ALL")[1]
    )
    rows = estimates.approx_risk_threshold(spark, data_dir).collect()
    assert sorted(row.snapshot_date for row in rows) == sorted(scores)
    for snapshot_date, customer_count, threshold, at_risk_count in rows:
        assert customer_count == len(scores[snapshot_date])
        assert at_risk_count == sum(
            score >= threshold for score in scores[snapshot_date]
        )
        assert_close_in_rank(threshold, scores[snapshot_date], 0.9, 0.005)


def test_approx_rfm_quartile_edges(spark, data_dir):
    snapshot = fetch_sql_records(data_dir, customers_sql.SCORING_FRAME)
    rows = estimates.approx_rfm_edges(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 9
    for feature, quartile, customer_count, edge in rows:
        assert customer_count == len(snapshot)
        assert_close_in_rank(
            edge, [row[feature] for row in snapshot], quartile / 4, 0.01
        )
