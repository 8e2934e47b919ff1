"""DuckDB reference SQL for the feed queries, plus fragments shared with the other SQL modules."""

LINE_COLUMNS = (
    "transaction_id, invoice_date, customer_id, product_id, product_name, quantity, unit_price, "
    "region"
)


def present(expr: str) -> str:
    return (
        f"CASE WHEN {expr} NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') "
        f"THEN {expr} END"
    )


def _trim_sql(expr: str) -> str:
    whitespace = r"[\pZ\t-\r\x{85}]+"
    return f"regexp_replace({present(expr)}, '^{whitespace}|{whitespace}$', '', 'g')"


def _parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%' "
        f"THEN TRY_CAST({expr} AS TIMESTAMP) END"
    )


def _parse_decimal_sql(expr: str, precision_scale: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') "
        f"THEN TRY_CAST(trim({expr}) AS DECIMAL({precision_scale})) END"
    )


def build_typed_select_list(
    transaction_id,
    invoice_date,
    customer_id,
    product_id,
    product_name,
    quantity,
    unit_price,
    region,
) -> str:
    """Build a SELECT list that converts eight string expressions to the canonical schema."""
    return rf"""
        {present(transaction_id)} AS transaction_id,
        {_parse_timestamp_sql(invoice_date)} AS invoice_date,
        regexp_replace(nullif({_trim_sql(customer_id)}, ''), '^(\d+)\.0$', '\1') AS customer_id,
        {present(product_id)} AS product_id,
        {_trim_sql(product_name)} AS product_name,
        {_parse_decimal_sql(quantity, "15,3")} AS quantity,
        {_parse_decimal_sql(unit_price, "18,4")} AS unit_price,
        {_trim_sql(region)} AS region"""


def build_cleaning_ctes(source_table: str, quantity_type: str = "DECIMAL(19,0)") -> str:
    """Build the CTEs that clean ``source_table`` into ``lines``, ``sales`` and ``returns``."""
    return f"""
judged AS (
    SELECT *,
        min(row_seq) OVER (PARTITION BY {LINE_COLUMNS}) AS first_copy,
        coalesce(starts_with(transaction_id, 'C'), false) AS is_cancellation,
        CASE
            WHEN row_seq <> first_copy THEN 'drop_exact_duplicates'
            WHEN regexp_matches(product_id, '^[0-9]{{5}}') IS NOT TRUE THEN 'drop_non_product_lines'
            WHEN is_cancellation THEN NULL
            WHEN (quantity > 0) IS NOT TRUE THEN 'drop_non_positive_quantity'
            WHEN (unit_price > 0) IS NOT TRUE THEN 'drop_non_positive_price'
        END AS rule,
        CASE WHEN rule IS NULL THEN if(is_cancellation, 'return', 'sale') END AS kind,
        quantity::{quantity_type} * unit_price AS amount,
        invoice_date::DATE AS day
    FROM {source_table}
),
lines AS (SELECT * FROM judged WHERE kind IS NOT NULL),
sales AS (SELECT * FROM lines WHERE kind = 'sale'),
returns AS (SELECT * FROM lines WHERE kind = 'return')"""


def rounded_ratio_sql(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL for a ratio rounded half away from zero, cast via DECIMAL to keep ties exact."""
    return f"round((({numerator}) / nullif({denominator}, 0))::DECIMAL(38,11), {digits})::DOUBLE"


CLEANING_CTES = build_cleaning_ctes("invoice_lines")

COERCION_FAILURES = f"""
SELECT row_seq, 'invoice_date' AS source_column, invoice_date AS raw_value FROM invoice_export
WHERE {present("invoice_date")} IS NOT NULL AND {_parse_timestamp_sql("invoice_date")} IS NULL
UNION ALL
SELECT row_seq, 'quantity', quantity FROM invoice_export
WHERE {present("quantity")} IS NOT NULL AND {_parse_decimal_sql("quantity", "15,3")} IS NULL
UNION ALL
SELECT row_seq, 'price', price FROM invoice_export
WHERE {present("price")} IS NOT NULL AND {_parse_decimal_sql("price", "18,4")} IS NULL
"""

EXPORT_PROFILE = f"""
SELECT count(*) AS rows_read, count(*) - count(moment) AS unparsed_dates, min(moment) AS date_min,
    max(moment) AS date_max, count(*) FILTER (starts_with(invoice, 'C')) AS cancellation_rows
FROM (SELECT invoice, {_parse_timestamp_sql("invoice_date")} AS moment FROM invoice_export)
"""

CLEAN_LINES = f"""
WITH {CLEANING_CTES}
SELECT row_seq, kind, {LINE_COLUMNS}, amount::DOUBLE AS line_revenue,
    customer_id IS NOT NULL AS has_customer_id
FROM lines
"""

CLEANING_AUDIT = f"""
WITH {CLEANING_CTES},
steps(step, rule, description) AS (VALUES
    (1, 'drop_exact_duplicates', 'An earlier row has the same values.'),
    (2, 'split_cancellations', 'A cancellation is a return, not a sale.'),
    (3, 'drop_non_product_lines',
        'The code is not that of goods: a fee, a voucher or a correction.'),
    (4, 'drop_non_positive_quantity', 'The quantity is missing, zero or negative.'),
    (5, 'drop_non_positive_price', 'The unit price is missing or not above the floor.')
),
exits AS (
    SELECT CASE WHEN row_seq <> first_copy THEN 1 WHEN is_cancellation THEN 2
        ELSE coalesce(step, 6) END AS leaves_at
    FROM judged LEFT JOIN steps USING (rule)
),
counts AS (
    SELECT *, (SELECT count(*) FROM exits WHERE leaves_at >= step) AS rows_before,
        (SELECT count(*) FROM exits WHERE leaves_at > step) AS rows_after
    FROM steps
)
SELECT *, rows_before - rows_after AS rows_dropped,
    coalesce({rounded_ratio_sql("100 * rows_dropped", "rows_before", 3)}, 0) AS pct_dropped
FROM counts
"""

REJECTED_LINES = f"""
WITH {CLEANING_CTES}
SELECT row_seq, rule, is_cancellation, nullif(first_copy, row_seq) AS duplicate_of,
    transaction_id, product_id
FROM judged WHERE rule IS NOT NULL
"""

NULL_RATES = f"""
WITH {CLEANING_CTES},
nulls AS (
    UNPIVOT (
        SELECT 'ingested' AS stage, count(*) AS stage_rows, count(*) - count(COLUMNS(*))
        FROM (SELECT {LINE_COLUMNS} FROM invoice_lines)
        UNION ALL BY NAME
        SELECT 'cleaned' AS stage, count(*) AS stage_rows, count(*) - count(COLUMNS(*))
        FROM (SELECT {LINE_COLUMNS}, amount AS line_revenue, true AS has_customer_id FROM sales)
    ) ON COLUMNS(* EXCLUDE (stage, stage_rows)) INTO NAME column_name VALUE null_rows
)
SELECT stage, column_name, null_rows, {rounded_ratio_sql("null_rows", "stage_rows", 4)} AS null_rate,
    (row_number() OVER (PARTITION BY stage ORDER BY null_rate DESC, column_name))::INT AS position
FROM nulls
"""

_GROSS_REVENUE = "coalesce(sum(amount) FILTER (kind = 'sale'), 0)"
_RETURNS_VALUE = "coalesce(sum(amount) FILTER (kind = 'return'), 0)"

_KPIS = f"""
    count(*) AS rows_read,
    count(*) FILTER (row_seq <> first_copy) AS repeated_rows,
    count(*) FILTER (kind = 'sale') AS sales_rows,
    count(*) FILTER (kind = 'return') AS returns_rows,
    round({_GROSS_REVENUE}, 2)::DOUBLE AS gross_revenue,
    round({_RETURNS_VALUE}, 2)::DOUBLE AS returns_value,
    count(DISTINCT transaction_id) FILTER (kind = 'sale') AS orders,
    count(DISTINCT customer_id) FILTER (kind = 'sale') AS customers,
    count(DISTINCT product_id) FILTER (kind = 'sale') AS products,
    coalesce({rounded_ratio_sql("100 * sales_rows", "rows_read", 2)}, 0) AS retention_pct,
    coalesce({rounded_ratio_sql(f"100 * abs({_RETURNS_VALUE})", _GROSS_REVENUE, 2)}, 0) AS return_rate_pct"""

WHOLE_FEED_KPIS = f"""{_KPIS},
    round({_GROSS_REVENUE} + {_RETURNS_VALUE}, 2)::DOUBLE AS net_revenue,
    coalesce({rounded_ratio_sql("100 * count(customer_id) FILTER (kind = 'sale')", "sales_rows", 2)}, 0)
        AS rows_with_customer_pct"""

QUALITY_KPIS = f"WITH {CLEANING_CTES} SELECT {WHOLE_FEED_KPIS} FROM judged"

MONTHLY_QUALITY_KPIS = f"""
WITH {CLEANING_CTES}
SELECT coalesce(strftime(day, '%Y-%m'), 'undated') AS invoice_month, {_KPIS}
FROM judged GROUP BY 1
"""

REVENUE_RECONCILIATION = f"""
WITH {CLEANING_CTES},
buckets(bucket) AS (VALUES
    ('sales_undated'), ('sales_without_region'), ('sales_with_region'),
    ('returns_undated'), ('returns_on_trading_days'), ('returns_on_other_days')
),
placed AS (
    SELECT amount, row_seq, CASE
        WHEN day IS NULL THEN kind || 's_undated'
        WHEN kind = 'sale' THEN if(region IS NULL, 'sales_without_region', 'sales_with_region')
        WHEN day IN (SELECT day FROM sales) THEN 'returns_on_trading_days'
        ELSE 'returns_on_other_days' END AS bucket
    FROM lines
)
SELECT bucket, count(row_seq) AS line_count, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM buckets LEFT JOIN placed USING (bucket) GROUP BY bucket
"""
