"""DuckDB SQL that fully recomputes the results of the store build and refresh jobs."""

from tillsight.queries import (
    catalogue_sql,
    customers_sql,
    feed_sql,
    scores_sql,
    trading_sql,
)
from tillsight.queries.catalogue_sql import PRODUCT_SUMMARY, PRODUCT_CTES
from tillsight.queries.customers_sql import (
    CALENDAR_CTES,
    PANEL_CTES,
    SCORING_FRAME,
    build_labels_cte,
)
from tillsight.queries.feed_sql import CLEANING_CTES, LINE_COLUMNS, build_cleaning_ctes
from tillsight.queries.scores_sql import AT_RISK, SCORES_CTE
from tillsight.queries.trading_sql import DAILY_BY_REGION, DAILY_SERIES, DAILY_CTES
from tillsight.queries.weekly_sql import HEADLINE_METRICS

_CLEANED_WITH_INCREMENT = build_cleaning_ctes(f"""(
    SELECT row_number() OVER (ORDER BY delivered, row_seq) AS row_seq, delivered, {LINE_COLUMNS}
    FROM (
        SELECT *, false AS delivered FROM invoice_lines
        UNION ALL SELECT *, true FROM invoice_increment
    )
)""")


def build_control_totals_sql(outputs: dict[str, tuple[str, str]]) -> str:
    """Build SQL for each output's row count and control total from its (source, column) pair."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS output_name, count(*) AS row_count, "
        f"coalesce(sum({column}), 0)::DOUBLE AS control_total FROM {source}"
        for name, (source, column) in outputs.items()
    )


LINE_OUTPUTS = {"sales": ("sales", "amount"), "returns": ("returns", "amount")}
FEATURE_OUTPUTS = {
    "train_panel": ("panels WHERE panel = 'train'", "monetary"),
    "val_panel": ("panels WHERE panel = 'validation'", "monetary"),
    "scoring_frame": ("panels WHERE panel = 'scoring'", "monetary"),
    "daily_series": ("daily", "revenue"),
    "daily_by_region": ("region_days", "revenue"),
    "product_summary": ("products", "revenue"),
}

FEATURES_STAGE = f"""
WITH {CLEANING_CTES}, {PANEL_CTES}, {build_labels_cte("calendar")}, {DAILY_CTES}, {PRODUCT_CTES}
SELECT count(*) FILTER (panel = 'train') AS train_rows,
    count(DISTINCT snapshot_date) FILTER (panel = 'train') AS train_snapshots,
    avg(churned) FILTER (panel = 'train') AS train_churn_rate,
    count(*) FILTER (panel = 'validation') AS val_rows,
    (SELECT last_day - 90 FROM span) AS val_snapshot,
    avg(churned) FILTER (panel = 'validation') AS val_churn_rate,
    count(*) FILTER (panel = 'scoring') AS scoring_rows,
    (SELECT count(*) FROM daily) AS trading_days,
    (SELECT count(*) FROM region_days) AS region_daily_rows,
    (SELECT count(*) FROM products) AS products
FROM panels JOIN labels USING (customer_id, snapshot_date)
"""

_STORED_TOTALS = f"{PANEL_CTES}, {DAILY_CTES}, {PRODUCT_CTES} {build_control_totals_sql(LINE_OUTPUTS | FEATURE_OUTPUTS)}"

RERUN_WITH_LATE_LINES = f"""
SELECT output_name, earlier.row_count AS rows_before, later.row_count AS rows_after,
    earlier.control_total AS total_before, later.control_total AS total_after
FROM (WITH {CLEANING_CTES}, {_STORED_TOTALS}) AS earlier
JOIN (WITH {_CLEANED_WITH_INCREMENT}, {_STORED_TOTALS}) AS later USING (output_name)
"""

MERGE_INCREMENT = f"""
WITH {_CLEANED_WITH_INCREMENT}
SELECT kind, coalesce(strftime(day, '%Y-%m'), 'undated') AS invoice_month,
    count(*) FILTER (NOT delivered) AS rows_before, count(*) FILTER (delivered) AS rows_inserted,
    count(*) AS rows_after, coalesce(sum(amount), 0)::DOUBLE AS revenue_after
FROM lines GROUP BY ALL
"""


def _build_upsert_sql(table_sql: str, *join_keys: str) -> str:
    """Build SQL that diffs a table computed with the increment against one computed without it."""
    return f"""
SELECT later.*, CASE WHEN earlier.{join_keys[0]} IS NULL THEN 'inserted'
    WHEN earlier IS DISTINCT FROM later THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM ({table_sql.replace(CLEANING_CTES, _CLEANED_WITH_INCREMENT)}) AS later
LEFT JOIN ({table_sql}) AS earlier USING ({", ".join(join_keys)})
"""


UPSERT_DAILY_SERIES = _build_upsert_sql(DAILY_SERIES, "trading_day")

UPSERT_DAILY_BY_REGION = _build_upsert_sql(DAILY_BY_REGION, "trading_day", "region")

UPSERT_PRODUCT_SUMMARY = _build_upsert_sql(PRODUCT_SUMMARY, "product_id")

REFRESH_SCORING_FRAME = f"""
SELECT *, customer_id NOT IN (SELECT customer_id FROM ({SCORING_FRAME})) AS is_new
FROM (WITH {_CLEANED_WITH_INCREMENT}, {PANEL_CTES} SELECT * EXCLUDE (panel) FROM panels WHERE panel = 'scoring')
"""

RESTATED_LABELS = f"""
WITH cutoffs AS (WITH {CLEANING_CTES}, {CALENDAR_CTES} SELECT * FROM calendar WHERE panel <> 'scoring')
SELECT customer_id, snapshot_date, panel, earlier.churned AS churned_before,
    later.churned AS churned_after
FROM (WITH {_CLEANED_WITH_INCREMENT}, {build_labels_cte("cutoffs")} SELECT * FROM labels) AS later
LEFT JOIN (WITH {CLEANING_CTES}, {build_labels_cte("cutoffs")} SELECT * FROM labels) AS earlier
    USING (customer_id, snapshot_date)
JOIN cutoffs USING (snapshot_date)
WHERE earlier.churned IS DISTINCT FROM later.churned
"""

CALL_LIST_HISTORY = f"""
WITH {SCORES_CTE},
runs AS (
    SELECT snapshot_date, lag(snapshot_date) OVER in_turn AS previous_run,
        lead(snapshot_date) OVER in_turn AS next_run
    FROM scores GROUP BY snapshot_date WINDOW in_turn AS (ORDER BY snapshot_date)
),
listed AS (
    SELECT *, (lag(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date)
        = previous_run) IS NOT TRUE AS enters
    FROM (SELECT * FROM scores QUALIFY {AT_RISK}) JOIN runs USING (snapshot_date)
),
stretches AS (
    SELECT *, max(snapshot_date) FILTER (enters)
        OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS valid_from
    FROM listed
)
SELECT customer_id, valid_from, last(next_run ORDER BY snapshot_date) AS valid_to,
    count(*) AS runs, max(score) AS peak_score
FROM stretches GROUP BY customer_id, valid_from
"""

_DATE_FILTER = "WHERE trading_day BETWEEN DATE '2025-01-01' AND DATE '2025-09-30'"
_SEGMENT_FILTER = "WHERE segment IN ('Loyal', 'Needs attention')"
_ALERTS = f"({trading_sql.REVENUE_ANOMALIES}) {_DATE_FILTER}"
_FILTERED_RISK_RANKING = f"({scores_sql.RISK_RANKING}) JOIN ({scores_sql.RFM_SEGMENTS}) USING (customer_id) {_SEGMENT_FILTER}"
_TREND = f"SELECT sum(revenue) AS revenue FROM ({DAILY_BY_REGION}) {_DATE_FILTER} GROUP BY trading_day"
_TOP_PRODUCTS_ORDER_LIMIT = "revenue DESC, product_id LIMIT 20"
_MOST_RETURNED = f"FROM ({PRODUCT_SUMMARY}) WHERE orders >= 100 ORDER BY return_rate DESC, {_TOP_PRODUCTS_ORDER_LIMIT}"
_LATEST_RANKING_QUALITY = (
    f"FROM ({scores_sql.RANKING_QUALITY}) ORDER BY snapshot_date DESC LIMIT 1"
)

_DASHBOARD_OUTPUTS = {
    "trend": (f"({_TREND})", "revenue"),
    "rolling_baseline": (
        f"({trading_sql.ROLLING_BASELINE}) {_DATE_FILTER}",
        "expected_revenue",
    ),
    "spikes": (f"{_ALERTS} AND direction = 'spike'", "revenue"),
    "drops": (f"{_ALERTS} AND direction = 'drop'", "revenue"),
    "pool": (_FILTERED_RISK_RANKING, "monetary"),
    "call_list": (f"{_FILTERED_RISK_RANKING} AND at_risk", "revenue_365d"),
    "segment_summary": (
        f"({scores_sql.SEGMENT_SUMMARY}) {_SEGMENT_FILTER}",
        "ttm_revenue",
    ),
    "top_products": (
        f"(FROM ({PRODUCT_SUMMARY}) ORDER BY {_TOP_PRODUCTS_ORDER_LIMIT})",
        "revenue",
    ),
    "worst_return_rates": (f"({_MOST_RETURNED})", "return_rate"),
    "pareto_curve": (f"({catalogue_sql.PARETO_CURVE})", "cum_share"),
    "cleaning_audit": (f"({feed_sql.CLEANING_AUDIT})", "rows_dropped"),
    "null_rates": (f"({feed_sql.NULL_RATES}) WHERE stage = 'cleaned'", "null_rate"),
    "churn_seasonality": (f"({customers_sql.CHURN_SEASONALITY})", "churn_rate"),
    "weekly_narrative": (
        f"({HEADLINE_METRICS}) WHERE metric = 'net_revenue'",
        "current_value",
    ),
    "validation": (f"({_LATEST_RANKING_QUALITY})", "roc_auc"),
}

DASHBOARD_TABLES = f"""
SELECT output_name AS view_name, row_count, control_total
FROM ({build_control_totals_sql(_DASHBOARD_OUTPUTS)})
"""
