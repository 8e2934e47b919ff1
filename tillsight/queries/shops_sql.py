"""DuckDB SQL for the shop queries."""

from tillsight.queries.feed_sql import (
    LINE_COLUMNS,
    rounded_ratio_sql,
    build_typed_select_list,
)

_COLUMN_NAMES = LINE_COLUMNS.split(", ")
_CSV_FIELD_PATTERN = r"""("([^"]|"")*"|[^,"\r\n]*)"""

_VALIDATION_CTES = f"""
mapped AS (
    SELECT file_id, shop_id, string_split(header_text, ',') AS header,
        unnest({_COLUMN_NAMES}) AS canonical_column,
        unnest(range({len(_COLUMN_NAMES)})) AS place,
        unnest([{", ".join(f"column_map.{name}" for name in _COLUMN_NAMES)}]) AS source_header
    FROM shop_files JOIN shop_settings USING (shop_id)
),
verdicts AS (
    SELECT *,
        canonical_column IN ('transaction_id', 'invoice_date', 'quantity', 'unit_price')
            AS is_required,
        CASE WHEN source_header IS NULL THEN 'unmapped'
            WHEN list_contains(header, source_header) THEN 'present' ELSE 'absent' END AS status,
        bool_and(status = 'present' OR NOT is_required) OVER (PARTITION BY file_id) AS file_accepted
    FROM mapped
),
files AS (
    SELECT file_id, shop_id, header, file_accepted,
        coalesce(string_agg(canonical_column, ',' ORDER BY place)
            FILTER (status <> 'present' AND NOT is_required), '') AS missing_optional
    FROM verdicts GROUP BY ALL
)"""

_INGEST_CTES = f"""{_VALIDATION_CTES},
records AS (
    SELECT *,
        [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(record_text || ',', '{_CSV_FIELD_PATTERN},', 1)] AS fields,
        NOT regexp_full_match(record_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') OR len(fields) > len(header)
            AS malformed
    FROM shop_records JOIN files USING (file_id) JOIN shop_settings USING (shop_id)
    WHERE file_accepted AND record_text <> ''
),
ingested AS (
    SELECT record_id, file_id, shop_id,
        {build_typed_select_list(*(f"fields[list_position(header, column_map.{name})]" for name in _COLUMN_NAMES))}
    FROM records WHERE NOT malformed
)"""

_CLASSIFICATION_CTES = f"""{_INGEST_CTES},
judged AS (
    SELECT *,
        column_map.product_id IS NULL
            OR regexp_matches(product_id, '^(?:' || product_code_pattern || ')') IS TRUE
            AS is_goods,
        CASE
            WHEN drop_exact_duplicates IS NOT FALSE
                AND record_id > min(record_id) OVER (PARTITION BY shop_id, {LINE_COLUMNS}) THEN 1
            WHEN starts_with(transaction_id, cancellation_prefix) THEN 2
            WHEN NOT is_goods THEN 3
            WHEN (quantity > 0) IS NOT TRUE THEN 4
            WHEN (unit_price > coalesce(price_floor, 0)) IS NOT TRUE THEN 5
            WHEN drop_missing_customer AND customer_id IS NULL THEN 6
            ELSE 7
        END AS leaves_at,
        leaves_at = 7 AS is_sale,
        leaves_at = 2 AND is_goods AS is_return,
        quantity::DECIMAL(19,3) * unit_price AS amount
    FROM ingested JOIN shop_settings USING (shop_id)
)"""

VALIDATE_MAPPING = f"""
WITH {_VALIDATION_CTES}
SELECT file_id, canonical_column, shop_id, source_header, is_required, status, file_accepted
FROM verdicts
"""

MAPPED_INGEST = f"WITH {_INGEST_CTES} SELECT * FROM ingested"

INGEST_PROFILE = f"""
WITH {_INGEST_CTES}
SELECT file_id, shop_id, count(record_id) AS rows_read,
    (SELECT count(*) FROM records WHERE malformed AND records.file_id = files.file_id)
        AS malformed_records,
    missing_optional, count(record_id) - count(invoice_date) AS unparsed_dates,
    min(invoice_date) AS date_min, max(invoice_date) AS date_max,
    count(*) FILTER (starts_with(transaction_id, cancellation_prefix)) AS cancellation_rows
FROM files JOIN shop_settings USING (shop_id) LEFT JOIN ingested USING (file_id, shop_id)
WHERE file_accepted GROUP BY files.file_id, shop_id, missing_optional
"""

SHOP_CLEANING_AUDIT = f"""
WITH {_CLASSIFICATION_CTES},
steps(step, rule) AS (VALUES
    (1, 'drop_exact_duplicates'), (2, 'split_cancellations'), (3, 'drop_non_product_lines'),
    (4, 'drop_non_positive_quantity'), (5, 'drop_non_positive_price'), (6, 'drop_missing_customer')
),
active AS (
    SELECT shop_id, step, rule FROM shop_settings JOIN steps ON CASE step
        WHEN 1 THEN drop_exact_duplicates IS NOT FALSE
        WHEN 3 THEN column_map.product_id IS NOT NULL
        WHEN 6 THEN drop_missing_customer IS TRUE
        ELSE true END
)
SELECT shop_id, step, rule, count(*) FILTER (leaves_at >= step) AS rows_before,
    count(*) FILTER (leaves_at > step) AS rows_after, rows_before - rows_after AS rows_dropped,
    coalesce({rounded_ratio_sql("100 * rows_dropped", "rows_before", 3)}, 0) AS pct_dropped
FROM active LEFT JOIN judged USING (shop_id) GROUP BY shop_id, step, rule
"""

SHOP_ONBOARDING = f"""
WITH {_CLASSIFICATION_CTES},
shops AS (
    SELECT shop_id, currency, count(*) FILTER (file_accepted) AS files_accepted,
        count(*) FILTER (NOT file_accepted) AS files_rejected
    FROM shop_settings LEFT JOIN files USING (shop_id) GROUP BY ALL
)
SELECT shops.*, count(record_id) AS rows_read,
    count(*) FILTER (is_sale) AS sales_rows, count(*) FILTER (is_return) AS returns_rows,
    coalesce(sum(amount) FILTER (is_sale), 0)::DOUBLE AS gross_revenue,
    coalesce(sum(amount) FILTER (is_return), 0)::DOUBLE AS returns_value,
    coalesce(sum(amount) FILTER (is_sale OR is_return), 0)::DOUBLE AS net_revenue,
    count(DISTINCT transaction_id) FILTER (is_sale) AS orders,
    count(DISTINCT customer_id) FILTER (is_sale) AS customers
FROM shops LEFT JOIN judged USING (shop_id) GROUP BY ALL
"""
