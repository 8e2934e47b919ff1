"""DuckDB reference SQL for the customer queries."""

from tillsight.queries.feed_sql import CLEANING_CTES, rounded_ratio_sql

CALENDAR_CTES = """
span AS (SELECT min(day) AS first_day, max(day) AS last_day FROM sales HAVING count(day) > 0),
calendar AS (
    SELECT last_day AS snapshot_date, 'scoring' AS panel FROM span
    UNION ALL SELECT last_day - 90, 'validation' FROM span
    UNION ALL SELECT last_day - 180 - 30 * i::INT, 'train'
        FROM span JOIN range(10) AS steps(i) ON last_day - 180 - 30 * i::INT >= first_day + 180
)"""


def build_labels_cte(cutoffs_table: str) -> str:
    """Build the ``labels`` CTE. ``cutoffs_table`` must have a ``snapshot_date`` column."""
    return f"""
labels AS (
    SELECT customer_id, snapshot_date, (max(day) < snapshot_date)::INT AS churned
    FROM sales JOIN {cutoffs_table} ON day >= snapshot_date - 365 AND day < snapshot_date + 90
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, snapshot_date HAVING min(day) < snapshot_date
)"""


def build_snapshot_ctes(cutoffs_table: str) -> str:
    """Build the CTEs that compute ``snapshots`` from the full history before each cutoff."""
    return f"""
history AS (
    SELECT lines.*, snapshot_date FROM lines JOIN {cutoffs_table} ON day < snapshot_date
    WHERE customer_id IS NOT NULL
),
order_times AS (
    SELECT customer_id, snapshot_date, min(invoice_date) AS opened
    FROM history WHERE kind = 'sale' AND transaction_id IS NOT NULL
    GROUP BY customer_id, snapshot_date, transaction_id
),
rhythm AS (
    SELECT customer_id, snapshot_date, avg(date_sub('day', previous, opened)) AS mean_gap
    FROM (
        SELECT *, lag(opened) OVER (PARTITION BY customer_id, snapshot_date ORDER BY opened)
            AS previous
        FROM order_times
    ) GROUP BY ALL
),
given_back AS (
    SELECT customer_id, snapshot_date, abs(coalesce(sum(amount), 0))::DOUBLE AS returns_value
    FROM history WHERE kind = 'return' GROUP BY ALL
),
bought AS (
    SELECT customer_id, snapshot_date,
        min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
        count(DISTINCT transaction_id) AS frequency,
        count(DISTINCT product_id) AS distinct_products,
        count(DISTINCT date_trunc('month', day)) AS active_months,
        count(*) AS n_lines, sum(amount)::DOUBLE AS monetary,
        coalesce(sum(amount) FILTER (day >= snapshot_date - 90), 0)::DOUBLE AS revenue_90d,
        count(DISTINCT transaction_id) FILTER (day >= snapshot_date - 90) AS orders_90d,
        coalesce(sum(amount) FILTER (day >= snapshot_date - 365), 0)::DOUBLE AS revenue_365d,
        count(DISTINCT transaction_id) FILTER (day >= snapshot_date - 365) AS orders_365d,
        last(region ORDER BY invoice_date, row_seq) FILTER (region IS NOT NULL) AS region
    FROM history WHERE kind = 'sale'
    GROUP BY customer_id, snapshot_date HAVING max(day) >= snapshot_date - 365
),
snapshots AS (
    SELECT customer_id, snapshot_date, first_purchase, last_purchase,
        date_sub('day', first_purchase, snapshot_date::TIMESTAMP) AS tenure_days,
        date_sub('day', last_purchase, snapshot_date::TIMESTAMP) AS recency_days,
        frequency, distinct_products, active_months, n_lines, monetary,
        if(frequency = 0, 0, monetary / frequency) AS aov,
        if(frequency = 0, 0, n_lines / frequency) AS lines_per_order,
        coalesce(mean_gap, tenure_days) AS avg_gap_days,
        if(avg_gap_days = 0, 0, recency_days / avg_gap_days) AS gap_ratio,
        revenue_90d, orders_90d, revenue_365d, orders_365d, returns_value,
        least(coalesce(returns_value / monetary, 0), 1) AS return_rate, region
    FROM bought
    LEFT JOIN rhythm USING (customer_id, snapshot_date)
    LEFT JOIN given_back USING (customer_id, snapshot_date)
)"""


PANEL_CTES = f"""{CALENDAR_CTES}, {build_snapshot_ctes("calendar")},
panels AS (SELECT snapshots.*, panel FROM snapshots JOIN calendar USING (snapshot_date))"""

SNAPSHOT_CALENDAR = f"""
WITH {CLEANING_CTES}, {CALENDAR_CTES}
SELECT *, CASE WHEN panel <> 'scoring' THEN snapshot_date + 90 END AS label_window_ends
FROM calendar
"""

ORDER_GAPS = f"""
WITH {CLEANING_CTES}
SELECT customer_id, transaction_id, min(invoice_date) AS ordered_at, sum(amount)::DOUBLE AS revenue,
    row_number() OVER in_turn AS order_number,
    date_sub('day', lag(ordered_at) OVER in_turn, ordered_at) AS gap_days
FROM sales WHERE customer_id IS NOT NULL AND transaction_id IS NOT NULL AND day IS NOT NULL
GROUP BY customer_id, transaction_id
WINDOW in_turn AS (PARTITION BY customer_id ORDER BY min(invoice_date), transaction_id)
"""

SCORING_FRAME = f"""
WITH {CLEANING_CTES}, {PANEL_CTES} SELECT * EXCLUDE (panel) FROM panels WHERE panel = 'scoring'
"""

TRAINING_PANEL = f"""
WITH {CLEANING_CTES}, {PANEL_CTES}, {build_labels_cte("calendar")}
SELECT * FROM panels JOIN labels USING (customer_id, snapshot_date) WHERE panel <> 'scoring'
"""

DESIGN_MATRIX = f"""
WITH {CLEANING_CTES}, {PANEL_CTES},
categories AS (
    SELECT DISTINCT coalesce(region, 'UNKNOWN') AS region_category FROM panels WHERE panel = 'train'
)
SELECT customer_id, snapshot_date, panel, recency_days::DOUBLE AS recency_days,
    frequency::DOUBLE AS frequency, monetary, aov, tenure_days::DOUBLE AS tenure_days,
    distinct_products::DOUBLE AS distinct_products, avg_gap_days, gap_ratio, revenue_90d,
    orders_90d::DOUBLE AS orders_90d, revenue_365d, active_months::DOUBLE AS active_months,
    return_rate, lines_per_order,
    round(sin(2 * pi() * month(snapshot_date) / 12), 12) + 0 AS month_sin,
    round(cos(2 * pi() * month(snapshot_date) / 12), 12) + 0 AS month_cos, region_category
FROM panels LEFT JOIN categories ON coalesce(region, 'UNKNOWN') = region_category
"""

CHURN_LABELS = f"""
WITH {CLEANING_CTES}, {CALENDAR_CTES}, {build_labels_cte("calendar")}
SELECT labels.* FROM labels JOIN calendar USING (snapshot_date) WHERE panel <> 'scoring'
"""

CHURN_SEASONALITY = f"""
WITH {CLEANING_CTES}, {CALENDAR_CTES}, {build_labels_cte("calendar")}
SELECT snapshot_date, count(*) AS customers,
    {rounded_ratio_sql("100 * sum(churned)", "count(*)", 1)} AS churn_rate,
    snapshot_date + 90 AS label_window_ends,
    min(churn_rate) OVER () AS lowest_rate, max(churn_rate) OVER () AS highest_rate
FROM labels JOIN calendar USING (snapshot_date) WHERE panel = 'train' GROUP BY snapshot_date
"""

DAILY_CHURN_CURVE = f"""
WITH {CLEANING_CTES}, {CALENDAR_CTES},
every_day AS (
    SELECT unnest(generate_series(first_day + 180, last_day - 90, INTERVAL 1 DAY))::DATE
        AS snapshot_date
    FROM span
),
{build_labels_cte("every_day")}
SELECT snapshot_date, count(churned) AS customers, count(*) FILTER (churned = 1) AS churners,
    avg(churned) AS churn_share
FROM every_day LEFT JOIN labels USING (snapshot_date) GROUP BY snapshot_date
"""

CUSTOMER_LAPSES = f"""
WITH {CLEANING_CTES},
visits AS (
    SELECT customer_id, day, sum(amount) AS revenue, (SELECT max(day) FROM sales) AS final_day
    FROM sales WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY customer_id, day
)
SELECT customer_id, day AS last_day, lead(day) OVER in_turn AS comeback_day,
    coalesce(comeback_day - day - 1, final_day - day) AS silent_days,
    (sum(revenue) OVER (in_turn RANGE INTERVAL 364 DAY PRECEDING))::DOUBLE AS revenue_365d,
    (lead(revenue) OVER in_turn)::DOUBLE AS comeback_revenue
FROM visits WINDOW in_turn AS (PARTITION BY customer_id ORDER BY day) QUALIFY silent_days >= 90
"""
