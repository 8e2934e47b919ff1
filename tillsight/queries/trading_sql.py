"""DuckDB SQL for the trading queries."""

from tillsight.queries.feed_sql import CLEANING_CTES

_MEASURES = """sum(amount) AS revenue, count(DISTINCT transaction_id) AS orders,
        sum(quantity)::BIGINT AS units, count(DISTINCT customer_id) AS customers"""

DAILY_CTES = f"""
daily AS (
    SELECT day AS trading_day, {_MEASURES},
        (SELECT coalesce(sum(amount), 0) FROM returns WHERE returns.day = sales.day)
            AS returns_value
    FROM sales WHERE day IS NOT NULL GROUP BY day
),
region_days AS (
    SELECT day AS trading_day, region, {_MEASURES}
    FROM sales WHERE day IS NOT NULL AND region IS NOT NULL GROUP BY ALL
)"""


def build_baseline_ctes(series_table: str, partition_clause: str = "") -> str:
    """Build the ``baseline`` and ``anomalies`` CTEs for a daily revenue series."""
    return f"""
baseline AS (
    SELECT * EXCLUDE (known, flat, mean, spread),
        CASE WHEN known >= 14 THEN coalesce(flat::DOUBLE, mean) END AS expected_revenue,
        CASE WHEN known >= 14 THEN if(flat IS NULL, spread, 0) END AS baseline_std,
        CASE WHEN known < 14 THEN NULL
            WHEN flat IS NULL THEN (revenue - mean) / spread
            WHEN revenue <> flat THEN sign(revenue - flat) * 'infinity'::DOUBLE END AS z_score,
        coalesce(round(abs(z_score), 10) > 2.5, false) AS is_anomaly
    FROM (
        SELECT *, count(*) OVER earlier AS known, avg(revenue) OVER earlier AS mean,
            stddev_samp(revenue) OVER earlier AS spread,
            CASE WHEN min(revenue) OVER earlier = max(revenue) OVER earlier
                THEN min(revenue) OVER earlier END AS flat
        FROM {series_table}
        WINDOW earlier AS (
            {partition_clause} ORDER BY trading_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
        )
    )
),
anomalies AS (
    SELECT *, if(z_score > 0, 'spike', 'drop') AS direction FROM baseline WHERE is_anomaly
)"""


BASELINE_CTES = f"{DAILY_CTES}, {build_baseline_ctes('daily')}"

FILTERED_DAYS_CTE = """
viewed AS (
    SELECT trading_day, sum(revenue) AS revenue, sum(orders)::BIGINT AS orders,
        sum(units)::BIGINT AS units
    FROM region_days
    WHERE trading_day BETWEEN DATE '2025-01-01' AND DATE '2025-09-30'
        AND region IN ('Avermoor', 'Brisvane', 'Côte-Ondrine')
    GROUP BY trading_day
)"""

DAILY_SERIES = f"""
WITH {CLEANING_CTES}, {DAILY_CTES}
SELECT * REPLACE (revenue::DOUBLE AS revenue, returns_value::DOUBLE AS returns_value) FROM daily
"""

DAILY_BY_REGION = f"""
WITH {CLEANING_CTES}, {DAILY_CTES} SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM region_days
"""

FILTERED_DAILY_ROLLUP = f"""
WITH {CLEANING_CTES}, {DAILY_CTES}, {FILTERED_DAYS_CTE} SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM viewed
"""

REVENUE_TREND = f"""
WITH {CLEANING_CTES}, {BASELINE_CTES}
SELECT trading_day, daily.revenue::DOUBLE AS revenue, daily.orders, daily.units,
    baseline.expected_revenue, baseline.is_anomaly, anomalies.direction
FROM daily JOIN baseline USING (trading_day) LEFT JOIN anomalies USING (trading_day)
"""

FILTER_DOMAINS = f"""
WITH {CLEANING_CTES}, {DAILY_CTES}
SELECT region, (row_number() OVER (ORDER BY region))::INT AS position,
    (SELECT min(day) FROM sales) AS first_trading_day,
    (SELECT max(day) FROM sales) AS last_trading_day
FROM region_days GROUP BY region
"""

ROLLING_BASELINE = f"""
WITH {CLEANING_CTES}, {BASELINE_CTES}
SELECT * REPLACE (revenue::DOUBLE AS revenue, returns_value::DOUBLE AS returns_value) FROM baseline
"""

REVENUE_ANOMALIES = f"""
WITH {CLEANING_CTES}, {BASELINE_CTES}
SELECT trading_day, revenue::DOUBLE AS revenue, expected_revenue, z_score, direction,
    revenue - expected_revenue AS deviation, orders
FROM anomalies
"""

ANOMALY_SUMMARY = f"""
WITH {CLEANING_CTES}, {BASELINE_CTES}
SELECT count(*) AS n_anomalies, count(*) FILTER (direction = 'spike') AS n_spikes,
    count(*) FILTER (direction = 'drop') AS n_drops,
    (SELECT count(z_score) FROM baseline) AS days_evaluated
FROM anomalies
"""


def _build_anomalies_sql(key: str) -> str:
    return f"""
WITH {CLEANING_CTES},
series AS (
    SELECT {key}, day AS trading_day, sum(amount) AS revenue
    FROM sales WHERE day IS NOT NULL AND {key} IS NOT NULL GROUP BY ALL
),
{build_baseline_ctes("series", f"PARTITION BY {key}")}
SELECT {key}, trading_day, revenue::DOUBLE AS revenue, expected_revenue, z_score, direction
FROM anomalies
"""


REGIONAL_ANOMALIES = _build_anomalies_sql("region")

PRODUCT_ANOMALIES = _build_anomalies_sql("product_id")

ANOMALY_LARGEST_ORDERS = f"""
WITH {CLEANING_CTES}, {BASELINE_CTES},
invoices AS (
    SELECT day AS trading_day, kind, transaction_id, sum(amount) AS value
    FROM lines WHERE transaction_id IS NOT NULL GROUP BY ALL
),
largest AS (
    SELECT * FROM invoices WHERE kind = 'sale'
    QUALIFY row_number() OVER (PARTITION BY trading_day ORDER BY value DESC, transaction_id) = 1
)
SELECT trading_day, revenue::DOUBLE AS revenue, transaction_id, value::DOUBLE AS order_revenue,
    100 * value / revenue AS order_share_pct, (100 * value >= 15 * revenue) IS TRUE AS dominant,
    EXISTS (
        SELECT 1 FROM invoices AS other
        WHERE other.kind = 'return' AND other.trading_day = largest.trading_day
            AND 100 * abs(abs(other.value) - largest.value) < largest.value
    ) AS likely_cancelled
FROM anomalies LEFT JOIN largest USING (trading_day) WHERE direction = 'spike'
"""
