"""DuckDB reference SQL for the catalogue queries."""

from tillsight.queries.feed_sql import CLEANING_CTES

PRODUCT_CTES = """
product_totals AS (
    SELECT product_id, arg_max(product_name, row_seq) FILTER (product_name IS NOT NULL)
            AS product_name,
        sum(amount) AS revenue, sum(quantity)::BIGINT AS units,
        count(DISTINCT transaction_id) AS orders, count(DISTINCT customer_id) AS customers,
        (SELECT abs(coalesce(sum(amount), 0)) FROM returns
            WHERE returns.product_id = sales.product_id) AS returns_value
    FROM sales GROUP BY product_id
),
products AS (SELECT *, least(returns_value / revenue, 1) AS return_rate FROM product_totals)"""

_PARETO_CTES = f"""{CLEANING_CTES}, {PRODUCT_CTES},
curve AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(revenue) OVER best_first AS so_far,
        sum(revenue) OVER () AS whole, count(*) OVER () AS size
    FROM products WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)"""

PRODUCT_SUMMARY = f"""
WITH {CLEANING_CTES}, {PRODUCT_CTES}
SELECT * REPLACE (revenue::DOUBLE AS revenue, returns_value::DOUBLE AS returns_value) FROM products
"""

TOP_PRODUCTS = f"""
WITH {_PARETO_CTES}
SELECT revenue_rank::INT AS position, product_id, product_name, revenue::DOUBLE AS revenue
FROM curve WHERE revenue_rank <= 15
"""

WORST_RETURN_RATES = f"""
WITH {CLEANING_CTES}, {PRODUCT_CTES}
SELECT (row_number() OVER (ORDER BY return_rate DESC, revenue DESC, product_id))::INT AS position,
    product_id, product_name, orders, revenue::DOUBLE AS revenue,
    returns_value::DOUBLE AS returns_value, return_rate
FROM products WHERE orders >= 100 QUALIFY position <= 15
"""

PARETO_CURVE = f"""
WITH {_PARETO_CTES}
SELECT product_id, revenue::DOUBLE AS revenue, revenue_rank, so_far / whole AS cum_share,
    revenue_rank / size AS rank_share
FROM curve
"""

PARETO_CUTOFF = f"""
WITH {_PARETO_CTES}
SELECT count(*) AS products, coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
    coalesce(min(revenue_rank) FILTER (5 * so_far >= 4 * whole), 0) AS products_needed,
    products_needed / nullif(count(*), 0) AS catalogue_share
FROM curve
"""

CANCELLATION_MATCHES = f"""
WITH {CLEANING_CTES},
invoices AS (
    SELECT kind, customer_id, transaction_id, min(invoice_date) AS opened,
        abs(coalesce(sum(amount), 0)) AS value
    FROM lines WHERE customer_id IS NOT NULL AND transaction_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT back.customer_id, back.transaction_id AS return_invoice, back.opened AS returned_at,
    back.value::DOUBLE AS return_amount, count(sold.value) OVER cancellation AS candidates,
    sold.transaction_id AS order_invoice, sold.opened AS ordered_at,
    sold.value::DOUBLE AS order_revenue
FROM (SELECT * FROM invoices WHERE kind = 'return') AS back
LEFT JOIN (SELECT * FROM invoices WHERE kind = 'sale') AS sold
    ON sold.customer_id = back.customer_id
    AND sold.opened BETWEEN back.opened - INTERVAL 7 DAY AND back.opened
    AND 100 * abs(sold.value - back.value) < sold.value
WINDOW cancellation AS (PARTITION BY back.customer_id, back.transaction_id)
QUALIFY row_number() OVER (
    cancellation ORDER BY abs(sold.value - back.value), sold.opened DESC, sold.transaction_id
) = 1
"""

RETURN_ALLOCATION = f"""
WITH {CLEANING_CTES},
moves AS (
    SELECT *, row_number() OVER in_turn AS turn,
        sum(greatest(quantity, 0)) OVER in_turn AS bought,
        sum(greatest(-quantity, 0)) OVER in_turn AS returned
    FROM lines WHERE customer_id IS NOT NULL AND day IS NOT NULL AND (kind = 'sale' OR quantity < 0)
    WINDOW in_turn AS (
        PARTITION BY customer_id, product_id ORDER BY invoice_date, kind DESC, row_seq
    )
),
used AS (
    SELECT *, returned - greatest(0, max(returned - bought) OVER in_turn) AS used_up_to
    FROM moves WINDOW in_turn AS (PARTITION BY customer_id, product_id ORDER BY turn)
),
takers AS (
    SELECT *, lag(used_up_to, 1, 0) OVER (PARTITION BY customer_id, product_id ORDER BY turn)
        AS used_from
    FROM used WHERE kind = 'return'
),
pieces AS (
    SELECT takers.row_seq, takers.customer_id, takers.product_id,
        -takers.quantity AS returned_units, sold.row_seq AS sale, sold.turn, sold.unit_price,
        least(sold.bought, used_up_to) - greatest(sold.bought - sold.quantity, used_from) AS units
    FROM takers LEFT JOIN moves AS sold
        ON sold.kind = 'sale' AND sold.customer_id = takers.customer_id
        AND sold.product_id = takers.product_id
        AND greatest(sold.bought - sold.quantity, used_from) < least(sold.bought, used_up_to)
)
SELECT row_seq, customer_id, product_id, returned_units, sum(units)::BIGINT AS matched_units,
    returned_units - matched_units AS unmatched_units,
    coalesce(sum(units::BIGINT * unit_price), 0)::DOUBLE AS matched_value,
    arg_min(sale, turn) AS first_sale_row_seq
FROM pieces GROUP BY row_seq, customer_id, product_id, returned_units
"""
