"""DuckDB SQL for the queries on externally supplied risk scores."""

from tillsight.queries.customers_sql import build_labels_cte, build_snapshot_ctes
from tillsight.queries.feed_sql import CLEANING_CTES, rounded_ratio_sql
from tillsight.queries.trading_sql import DAILY_CTES, FILTERED_DAYS_CTE

SCORES_CTE = "scores AS (SELECT DISTINCT * FROM risk_scores WHERE score IS NOT NULL)"

# Compare as decimals: interpolating between two equal doubles can introduce floating-point error.
_EXACT_SCORE = "score::DECIMAL(18,14)"
THRESHOLD = (
    "(quantile_cont(score, 0.9) OVER (PARTITION BY snapshot_date))::DECIMAL(18,14)"
)
AT_RISK = f"{_EXACT_SCORE} >= {THRESHOLD}"

_OUTCOME_CTES = f"""{CLEANING_CTES}, {SCORES_CTE},
closed AS (
    SELECT DISTINCT snapshot_date FROM scores
    WHERE snapshot_date + 90 <= (SELECT max(day) FROM sales)
),
{build_labels_cte("closed")},
outcomes AS (SELECT * FROM scores JOIN labels USING (customer_id, snapshot_date))"""


def _quartile_sql(feature: str) -> str:
    rank = (
        f"row_number() OVER (PARTITION BY snapshot_date ORDER BY {feature}, risk_rank)"
    )
    max_rank_offset = "count(*) OVER (PARTITION BY snapshot_date) - 1"
    return f"greatest(1, ceil(4 * ({rank} - 1) / greatest({max_rank_offset}, 1)))::INT"


RANKING_CTES = f"""{SCORES_CTE},
runs AS (SELECT DISTINCT snapshot_date FROM risk_scores ORDER BY snapshot_date DESC LIMIT 2),
{build_snapshot_ctes("runs")},
ranked AS (
    SELECT *, score AS churn_probability, {THRESHOLD} AS threshold, {AT_RISK} AS at_risk,
        row_number() OVER (PARTITION BY snapshot_date ORDER BY score DESC, customer_id)
            AS risk_rank,
        revenue_365d::DECIMAL(38,4) AS ttm
    FROM snapshots JOIN scores USING (customer_id, snapshot_date)
),
tiered AS (
    SELECT *, 5 - {_quartile_sql("recency_days")} AS r_score, {_quartile_sql("frequency")} AS f_score,
        {_quartile_sql("monetary")} AS m_score, r_score + f_score + m_score AS rfm_total,
        CASE WHEN rfm_total <= 5 THEN 4 WHEN rfm_total <= 7 THEN 3 WHEN rfm_total <= 9 THEN 2
            ELSE 1 END AS tier_order,
        ['Champions', 'Loyal', 'Needs attention', 'Hibernating'][tier_order] AS segment
    FROM ranked
),
ranking AS (SELECT * FROM tiered WHERE snapshot_date = (SELECT max(snapshot_date) FROM runs))"""

RANKING_QUALITY = f"""
WITH {_OUTCOME_CTES},
placed AS (
    SELECT *, avg(churned) OVER (PARTITION BY snapshot_date ORDER BY score DESC) AS precision_here,
        sum(1 - churned) OVER (PARTITION BY snapshot_date ORDER BY score)
            - sum(1 - churned) OVER (PARTITION BY snapshot_date, score) / 2 AS stayers_beaten
    FROM outcomes
)
SELECT snapshot_date, count(*) AS customers, sum(churned)::BIGINT AS churners,
    sum(churned * stayers_beaten) / nullif(churners * (customers - churners), 0) AS roc_auc,
    avg(precision_here) FILTER (churned = 1) AS average_precision
FROM placed GROUP BY snapshot_date
"""

DECILE_METRICS = f"""
WITH {_OUTCOME_CTES},
placed AS (
    SELECT *, row_number() OVER (run ORDER BY score DESC, customer_id) AS place,
        greatest(1, round_even(count(*) OVER run / 10, 0))::BIGINT AS top_decile_n
    FROM outcomes WINDOW run AS (PARTITION BY snapshot_date)
),
counts AS (
    SELECT snapshot_date, top_decile_n, count(*) AS n, sum(churned) AS churners,
        sum(churned) FILTER (place <= top_decile_n) AS hits, sum({_EXACT_SCORE}) AS predicted
    FROM placed GROUP BY ALL
)
SELECT snapshot_date, top_decile_n, {rounded_ratio_sql("churners", "n", 4)} AS base_churn_rate,
    {rounded_ratio_sql("hits", "top_decile_n", 4)} AS precision_at_decile,
    {rounded_ratio_sql("hits", "churners", 4)} AS recall_at_decile,
    {rounded_ratio_sql("hits * n", "top_decile_n * churners", 3)} AS lift_at_decile,
    {rounded_ratio_sql("predicted", "n", 4)} AS mean_predicted_prob,
    {rounded_ratio_sql("predicted - churners::BIGINT", "n", 4)} AS calibration_gap
FROM counts
"""


def _mean_rank_sql(score_column: str) -> str:
    return (
        f"rank() OVER (PARTITION BY snapshot_date ORDER BY {score_column}) "
        f"+ (count(*) OVER (PARTITION BY snapshot_date, {score_column}) - 1) / 2"
    )


RANK_STABILITY = f"""
WITH {SCORES_CTE},
steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM scores GROUP BY snapshot_date QUALIFY previous_date IS NOT NULL
),
pairs AS (
    SELECT steps.snapshot_date, later.score, earlier.score AS previous_score
    FROM steps JOIN scores AS later USING (snapshot_date)
    JOIN scores AS earlier
        ON earlier.snapshot_date = previous_date AND earlier.customer_id = later.customer_id
),
ranks AS (
    SELECT *, {_mean_rank_sql("score")} AS place, {_mean_rank_sql("previous_score")} AS previous_place
    FROM pairs
)
SELECT snapshot_date, previous_date, count(score) AS customers,
    CASE WHEN min(score) < max(score) AND min(previous_score) < max(previous_score)
        THEN corr(place, previous_place) END AS rank_correlation,
    avg(score) AS mean_score, avg(previous_score) AS previous_mean_score
FROM steps LEFT JOIN ranks USING (snapshot_date) GROUP BY snapshot_date, previous_date
"""

RISK_RANKING = f"""
WITH {CLEANING_CTES}, {RANKING_CTES}
SELECT customer_id, churn_probability, risk_rank, at_risk, region, recency_days, frequency,
    monetary, revenue_365d, revenue_90d, avg_gap_days, gap_ratio, return_rate, snapshot_date
FROM ranking
"""

REVENUE_AT_RISK = f"""
WITH {CLEANING_CTES}, {RANKING_CTES}
SELECT (SELECT max(snapshot_date) FROM runs) AS scoring_snapshot, count(*) AS customers_scored,
    count(*) FILTER (at_risk) AS at_risk_customers,
    round(max(threshold), 4)::DOUBLE AS probability_threshold,
    round(coalesce(sum(ttm) FILTER (at_risk), 0), 2)::DOUBLE AS revenue_at_risk_ttm,
    round(coalesce(sum(monetary::DECIMAL(38,4)) FILTER (at_risk), 0), 2)::DOUBLE
        AS revenue_at_risk_lifetime,
    round(coalesce(sum(ttm), 0), 2)::DOUBLE AS ttm_revenue_all_customers,
    {rounded_ratio_sql("100 * sum(ttm) FILTER (at_risk)", "sum(ttm)", 2)} AS share_of_ttm_revenue_pct,
    floor(median(recency_days) FILTER (at_risk))::BIGINT AS median_recency_days_at_risk
FROM ranking
"""

TOP_AT_RISK = f"""
WITH {CLEANING_CTES}, {RANKING_CTES}
SELECT (row_number() OVER (ORDER BY ttm DESC, customer_id))::INT AS position, customer_id, region,
    round(ttm, 2)::DOUBLE AS ttm_revenue, recency_days AS days_since_last_order
FROM ranking WHERE at_risk QUALIFY position <= 5
"""

RFM_SEGMENTS = f"""
WITH {CLEANING_CTES}, {RANKING_CTES}
SELECT customer_id, r_score, f_score, m_score, rfm_total, segment FROM ranking
"""

_CUSTOMER_FILTER = """region IN ('Avermoor', 'Brisvane', 'Côte-Ondrine')
    AND segment IN ('Loyal', 'Needs attention')"""

RISK_POOL = f"""
WITH {CLEANING_CTES}, {RANKING_CTES}
SELECT customer_id, region, segment, risk_rank, at_risk, revenue_365d
FROM ranking WHERE {_CUSTOMER_FILTER}
"""

SEGMENT_SUMMARY = f"""
WITH {CLEANING_CTES}, {RANKING_CTES}
SELECT segment, tier_order, count(*) AS customers, sum(ttm)::DOUBLE AS ttm_revenue,
    count(*) FILTER (at_risk) AS at_risk_customers
FROM ranking GROUP BY ALL
"""

SEGMENT_MIGRATION = f"""
WITH {CLEANING_CTES}, {RANKING_CTES},
earlier AS (SELECT * FROM tiered WHERE snapshot_date < (SELECT max(snapshot_date) FROM runs))
SELECT coalesce(earlier.segment, 'none') AS previous_segment,
    coalesce(ranking.segment, 'none') AS current_segment, count(*) AS customers,
    count(*) FILTER (ranking.at_risk) AS at_risk_customers,
    coalesce(sum(ranking.ttm), 0)::DOUBLE AS ttm_revenue
FROM earlier FULL JOIN ranking USING (customer_id) GROUP BY ALL
"""

CUSTOMER_VS_MEDIAN = f"""
WITH {CLEANING_CTES}, {RANKING_CTES}
SELECT customer_id, churn_probability, region, recency_days, frequency, revenue_365d, avg_gap_days,
    gap_ratio, return_rate,
    trunc(recency_days - median(recency_days) OVER ())::BIGINT AS recency_vs_median,
    trunc(frequency - median(frequency) OVER ())::BIGINT AS frequency_vs_median
FROM ranking QUALIFY at_risk
"""


def _compact_money_sql(amount: str) -> str:
    return f"""CASE
        WHEN {amount} >= 1000000 THEN format('GBP {{:,.2f}}M', round({amount}, -4) / 1000000)
        WHEN {amount} >= 1000 THEN format('GBP {{:,.1f}}k', round({amount}, -2) / 1000)
        ELSE format('GBP {{:,}}', round({amount})::BIGINT) END"""


EXECUTIVE_KPIS = f"""
WITH {CLEANING_CTES}, {RANKING_CTES}, {DAILY_CTES}, {FILTERED_DAYS_CTE},
trade AS (
    SELECT count(*) AS trading_days, coalesce(sum(revenue), 0) AS earned,
        coalesce(sum(orders), 0)::BIGINT AS orders
    FROM viewed
),
pool AS (
    SELECT count(*) AS pool_customers, count(*) FILTER (at_risk) AS at_risk_customers,
        coalesce(sum(ttm) FILTER (at_risk), 0) AS exposed
    FROM ranking WHERE {_CUSTOMER_FILTER}
)
SELECT trading_days, earned::DOUBLE AS revenue, orders,
    earned / nullif(orders, 0) AS average_order_value, pool_customers, at_risk_customers,
    exposed::DOUBLE AS revenue_at_risk_ttm, {_compact_money_sql("earned")} AS revenue_label,
    {_compact_money_sql("exposed")} AS at_risk_label
FROM trade POSITIONAL JOIN pool
"""

CALL_LIST_EXPORT = f"""
WITH {CLEANING_CTES}, {RANKING_CTES}
SELECT row_number() OVER (ORDER BY ttm DESC, ranking.customer_id) AS list_position, risk_rank,
    nullif(customer_id, '') AS customer_id, segment, nullif(region, '') AS region,
    churn_probability, recency_days, frequency, revenue_365d, monetary
FROM ranking WHERE at_risk
"""
