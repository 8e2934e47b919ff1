"""DuckDB SQL equivalents of the weekly queries."""

from tillsight.queries.catalogue_sql import PRODUCT_CTES
from tillsight.queries.feed_sql import CLEANING_CTES, rounded_ratio_sql
from tillsight.queries.trading_sql import BASELINE_CTES

_WEEKS = f"""{CLEANING_CTES}, {BASELINE_CTES}, {PRODUCT_CTES},
weeks AS (
    SELECT unnest(generate_series(max(day), min(day) - 7, -INTERVAL 7 DAY))::DATE AS period_end,
        min(day) AS first_day, max(day) AS last_day
    FROM sales
),
week_lines AS (
    SELECT lines.*, period_end, period_end = last_day AS is_current
    FROM lines JOIN weeks ON day BETWEEN period_end - 6 AND period_end
),
week_invoices AS (
    SELECT period_end, is_current, kind, transaction_id, sum(amount) AS value,
        arg_min(product_name, row_seq) FILTER (product_name IS NOT NULL) AS product_name,
        arg_min(customer_id, row_seq) FILTER (customer_id IS NOT NULL) AS customer_id,
        min(day) AS order_date
    FROM week_lines GROUP BY ALL
),
week_totals AS (
    SELECT period_end, first_day, last_day, count(trading_day) AS trading_days,
        coalesce(sum(revenue), 0) AS gross, coalesce(sum(orders), 0)::BIGINT AS orders,
        coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(returns_value), 0) AS returned,
        round(gross, 2) + round(returned, 2) AS net,
        (SELECT count(DISTINCT customer_id) FROM week_lines
            WHERE kind = 'sale' AND week_lines.period_end = weeks.period_end) AS active_customers
    FROM weeks LEFT JOIN daily ON trading_day BETWEEN period_end - 6 AND period_end
    GROUP BY period_end, first_day, last_day
)"""

_HEADLINE = f"""
metrics AS (
    SELECT *,
        unnest(['net_revenue', 'gross_revenue', 'orders', 'units', 'average_order_value',
            'active_customers', 'returns_value', 'return_rate_pct']) AS metric,
        unnest([net, gross, orders, units, if(orders = 0, 0, round(gross, 2) / orders),
            active_customers, returned,
            if(round(gross, 2) = 0, 0, 100 * abs(round(returned, 2)) / round(gross, 2))]) AS value
    FROM week_totals
),
headline AS (
    SELECT metric,
        if(metric = 'return_rate_pct', {rounded_ratio_sql("this.value", "1", 1)},
            {rounded_ratio_sql("this.value", "1", 2)}) AS current_value,
        if(metric = 'return_rate_pct', {rounded_ratio_sql("prior.value", "1", 1)},
            {rounded_ratio_sql("prior.value", "1", 2)}) AS previous_value,
        CASE WHEN metric = 'return_rate_pct' THEN {rounded_ratio_sql("this.value - prior.value", "1", 1)}
            WHEN metric <> 'returns_value' OR 20 * abs(prior.returned) >= round(this.gross, 2)
            THEN {rounded_ratio_sql("100 * (this.value - prior.value)", "abs(prior.value)", 1)} END AS delta,
        this.period_end - 6 AS period_start, this.period_end, this.trading_days,
        prior.trading_days AS previous_trading_days
    FROM metrics AS this JOIN metrics AS prior USING (metric)
    WHERE this.period_end = this.last_day AND prior.period_end = this.last_day - 7
)"""

_CONCENTRATION = f"""
largest AS (
    SELECT *, (SELECT round(gross, 2) FROM week_totals WHERE period_end = last_day) AS gross
    FROM week_invoices WHERE is_current AND kind = 'sale' AND transaction_id IS NOT NULL
    ORDER BY value DESC, transaction_id LIMIT 1
),
dominant AS (
    SELECT transaction_id AS invoice, round(value, 2)::DOUBLE AS revenue, product_name, customer_id,
        order_date,
        EXISTS (
            SELECT 1 FROM week_invoices AS other
            WHERE other.is_current AND other.kind = 'return'
                AND 100 * abs(abs(other.value) - largest.value) < largest.value
        ) AS likely_cancelled
    FROM largest WHERE gross > 0 AND 100 * value >= 15 * gross
),
concentration AS (
    SELECT invoice IS NOT NULL AS flagged, *
    FROM (
        SELECT (SELECT {rounded_ratio_sql("100 * value", "gross", 1)} FROM largest) AS largest_order_share_pct
    ) LEFT JOIN dominant ON true
)"""

_MOVERS = """
changes AS (
    SELECT period_end, last_day, product_id,
        coalesce(sum(amount) FILTER (day > period_end - 7), 0) AS this,
        coalesce(sum(amount) FILTER (day <= period_end - 7), 0) AS prior
    FROM sales JOIN weeks ON day BETWEEN period_end - 13 AND period_end
    GROUP BY ALL HAVING this >= 100 OR prior >= 100
),
movers AS (
    SELECT period_end, last_day, mover_list,
        (row_number() OVER (
            PARTITION BY period_end, mover_list
            ORDER BY if(mover_list = 'gaining', prior - this, this - prior), product_id
        ))::INT AS position,
        product_id, coalesce(product_name, product_id) AS product_name,
        round(this, 2)::DOUBLE AS current_revenue, round(prior, 2)::DOUBLE AS previous_revenue,
        round(this - prior, 2)::DOUBLE AS revenue_change
    FROM (SELECT *, unnest(['gaining', 'declining']) AS mover_list FROM changes)
    JOIN products USING (product_id) QUALIFY position <= 5
)"""

HEADLINE_METRICS = f"WITH {_WEEKS}, {_HEADLINE} SELECT * FROM headline"

ORDER_CONCENTRATION = f"WITH {_WEEKS}, {_CONCENTRATION} SELECT * FROM concentration"

PRODUCT_CHANGES = f"""
WITH {_WEEKS}, {_MOVERS}
SELECT period_end, product_id, this::DOUBLE AS current_revenue, prior::DOUBLE AS previous_revenue,
    (this - prior)::DOUBLE AS revenue_change
FROM changes WHERE period_end = last_day
"""

TOP_MOVERS = f"""
WITH {_WEEKS}, {_MOVERS}
SELECT * EXCLUDE (period_end, last_day) FROM movers WHERE period_end = last_day
"""

ANOMALIES_IN_PERIOD = f"""
WITH {CLEANING_CTES}, {BASELINE_CTES}
SELECT trading_day, direction, round(revenue, 2)::DOUBLE AS revenue,
    round(expected_revenue::DECIMAL(38,8), 2)::DOUBLE AS expected_revenue,
    round(z_score, 2) AS z_score
FROM anomalies WHERE trading_day > (SELECT max(day) - 7 FROM sales)
"""

NARRATIVE_METRICS = f"""
WITH {_WEEKS}, {_HEADLINE}, {_CONCENTRATION}, {_MOVERS},
texts AS (
    SELECT metric,
        if(metric = 'return_rate_pct', printf('%.1f%%', current_value),
            format('{{:,}}', round_even(current_value, 0)::BIGINT)) AS shown,
        coalesce(printf('%+.1f', delta) || if(metric = 'return_rate_pct', ' pp', '%'), 'n/a')
            AS change
    FROM headline
    UNION ALL
    SELECT 'top_products_gaining',
        coalesce(string_agg(product_id, ',' ORDER BY position), ''), 'n/a'
    FROM movers WHERE period_end = last_day AND mover_list = 'gaining'
)
SELECT metric, flagged IS TRUE AS withheld, invoice AS distorted_by,
    if(flagged, NULL, shown) AS value_text, if(flagged, NULL, change) AS delta_text
FROM texts LEFT JOIN concentration ON flagged AND metric IN (
    'units', 'average_order_value', 'returns_value', 'return_rate_pct', 'top_products_gaining'
)
"""

WEEKLY_HEADLINE_HISTORY = f"""
WITH {_WEEKS}
SELECT period_end, trading_days, round(gross, 2)::DOUBLE AS gross_revenue, orders, units,
    round(returned, 2)::DOUBLE AS returns_value, active_customers, net::DOUBLE AS net_revenue,
    {rounded_ratio_sql("100 * (net - lag(net) OVER in_turn)", "abs(lag(net) OVER in_turn)", 1)}
        AS net_delta_pct
FROM week_totals WHERE period_end >= first_day WINDOW in_turn AS (ORDER BY period_end)
"""

WEEKLY_MOVERS_HISTORY = (
    f"WITH {_WEEKS}, {_MOVERS} SELECT * EXCLUDE (last_day) FROM movers"
)

DOMINANT_ORDER_PEELING = f"""
WITH RECURSIVE {_WEEKS},
by_size AS (
    SELECT period_end, value,
        row_number() OVER (PARTITION BY period_end ORDER BY value DESC) AS place
    FROM week_invoices WHERE kind = 'sale' AND transaction_id IS NOT NULL
),
peeled AS (
    SELECT period_end, 0 AS removed, gross AS remaining FROM week_totals WHERE trading_days > 0
    UNION ALL
    SELECT period_end, removed + 1, remaining - value FROM peeled JOIN by_size USING (period_end)
    WHERE place = removed + 1 AND 100 * value >= 15 * remaining
)
SELECT period_end, max(remaining)::DOUBLE AS gross_revenue, max(removed)::BIGINT AS orders_removed,
    (max(remaining) - min(remaining))::DOUBLE AS removed_revenue,
    min(remaining)::DOUBLE AS underlying_revenue
FROM peeled GROUP BY period_end
"""

REGIONAL_CONCENTRATION = f"""
WITH {CLEANING_CTES},
invoices AS (
    SELECT region, date_trunc('week', day)::DATE AS week_start, kind, transaction_id,
        sum(amount) AS value
    FROM lines WHERE region IS NOT NULL AND day IS NOT NULL GROUP BY ALL
),
largest AS (
    SELECT *, sum(value) OVER week AS gross FROM invoices WHERE kind = 'sale'
    WINDOW week AS (PARTITION BY region, week_start)
    QUALIFY row_number() OVER (week ORDER BY transaction_id IS NULL, value DESC, transaction_id) = 1
)
SELECT region, week_start, gross::DOUBLE AS gross_revenue, transaction_id,
    value::DOUBLE AS order_revenue, 100 * value >= 15 * gross AS flagged,
    flagged AND EXISTS (
        SELECT 1 FROM invoices AS other
        WHERE other.kind = 'return' AND other.region = largest.region
            AND other.week_start = largest.week_start
            AND 100 * abs(abs(other.value) - largest.value) < largest.value
    ) AS likely_cancelled
FROM largest WHERE transaction_id IS NOT NULL
"""
