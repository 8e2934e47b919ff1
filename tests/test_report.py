import json
from datetime import date
from io import BytesIO

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import (
    cleaned,
    create_df,
    line,
    collect_single_row,
    fetch_sql_records,
    collect_sorted_tuples,
)
from tillsight.operators import (
    anomalies,
    concentration,
    daily,
    movers,
    narrative,
    periods,
)
from tillsight.operators.periods import Periods
from tillsight.plans.narration import FIXED_TEXT, generate_narrative
from tillsight.queries import scores_sql, upkeep, weekly, weekly_sql
from tillsight.runtime import materialize
from tillsight.settings import NarratorSettings
from tillsight.sources import language_model

WEEKS = Periods(date(2024, 1, 14))

# Dummy endpoint; no test connects to it.
NARRATOR = NarratorSettings(
    endpoint="https://writer.invalid/chat", model="writer", max_words=5
)


def create_week_with_largest_order(spark, largest_order_revenue, *extra_lines):
    """Create cleaned lines with gross revenue of 1,000 this week and 800 the previous week."""
    return cleaned(
        spark,
        line("old", "2024-01-07 23:59", "gone", "10009", name=None, price=800),
        line(
            "big", "2024-01-08 00:00", None, name=None, price=largest_order_revenue - 1
        ),
        line("big", "2024-01-09 10:00", "whale", name="Vase", price=1),
        line(
            None, "2024-01-14 23:59", "7", "10002", price=1000 - largest_order_revenue
        ),
        *extra_lines,
    )


@pytest.fixture(scope="module")
def report(spark):
    lines_df = create_week_with_largest_order(
        spark, 400, line("C1", "2024-01-09 11:00", quantity=-1, price=400)
    )
    daily_df = daily.daily_series(lines_df)
    ranking_df = create_df(
        spark,
        [("secret-id", "North", 1234.0, 200, True)],
        "customer_id string, region string, revenue_365d double, recency_days int, at_risk boolean",
    )
    risk_df = create_df(
        spark,
        [(1, 1234.0, 12.5)],
        "at_risk_customers int, revenue_at_risk_ttm double, share_of_ttm_revenue_pct double",
    )
    anomalies_df = anomalies.revenue_anomalies(anomalies.rolling_baseline(daily_df))
    period_report_df = narrative.build_period_report(lines_df, daily_df, anomalies_df)
    return materialize(
        narrative.with_customer_risk(period_report_df, ranking_df, risk_df)
    )


def test_periods_split_at_midnight_and_small_returns_have_null_delta(spark):
    lines_df = create_week_with_largest_order(
        spark, 400, line("C1", "2024-01-07 10:00", quantity=-1, price=49)
    )
    rows = periods.headline_metrics(
        daily.daily_series(lines_df), lines_df, WEEKS
    ).collect()
    assert {row.metric: row[1:4] for row in rows} == {
        "net_revenue": (1000, 751, 33.2),
        "gross_revenue": (1000, 800, 25),
        "orders": (2, 1, 100),
        "units": (3, 1, 200),
        "average_order_value": (500, 800, -37.5),
        "active_customers": (2, 1, 100),
        "returns_value": (0, -49, None),
        "return_rate_pct": (0, 6.1, -6.1),
    }


@pytest.mark.parametrize("quantity", [1, 10**17])
def test_delta_rounds_half_up_regardless_of_magnitude(spark, quantity):
    lines_df = cleaned(
        spark,
        *(
            line(str(price), "2024-01-07", quantity=quantity, price=price)
            for price in (20, 30, 50)
        ),
        *(
            line(str(price), "2024-01-14", quantity=quantity, price=price)
            for price in (20, 30, 50.35)
        ),
    )
    rows = periods.headline_metrics(
        daily.daily_series(lines_df), lines_df, WEEKS
    ).collect()
    deltas = {row.metric: row.delta for row in rows}
    assert deltas["net_revenue"] == deltas["average_order_value"] == 0.4


@pytest.mark.parametrize(
    ("returned", "cancelled"), [("151.4999", True), ("151.5", False)]
)
def test_order_with_exactly_fifteen_percent_share_is_flagged(
    spark, returned, cancelled
):
    return_line = line("C1", "2024-01-13 10:00", "other", quantity=-1, price=returned)
    result_df = concentration.order_concentration(
        create_week_with_largest_order(spark, 150, return_line), WEEKS
    )
    assert collect_sorted_tuples(result_df) == [
        (True, 15, "big", 150, "Vase", "whale", date(2024, 1, 8), cancelled)
    ]


def test_order_below_threshold_reports_only_its_share(spark):
    result_df = concentration.order_concentration(
        create_week_with_largest_order(spark, 149), WEEKS
    )
    assert collect_sorted_tuples(result_df) == [(False, 14.9, *[None] * 6)]


def test_excluding_hundreds_of_dominant_orders_leaves_zero_revenue(spark):
    orders = [line(str(n), "2024-01-10", quantity=int(1.2**n) + 1) for n in range(230)]
    result = collect_single_row(
        concentration.exclude_dominant_orders(cleaned(spark, *orders), WEEKS)
    )
    assert (result["orders_removed"], result["underlying_revenue"]) == (230, 0)


def test_unnamed_product_without_current_sales_is_listed_as_declining_by_id(spark):
    movers_df = movers.top_movers(
        create_week_with_largest_order(spark, 99), WEEKS, latest=1
    )
    assert collect_sorted_tuples(
        movers_df, "mover_list", "position", "product_name", "revenue_change"
    ) == [
        ("declining", 1, "10009", -800),
        ("declining", 2, "Mug", 901),
        ("gaining", 1, "Mug", 901),
        ("gaining", 2, "10009", -800),
    ]


def test_narrative_uses_template_by_default(report):
    summary = collect_single_row(generate_narrative(report))
    assert summary["origin"] == FIXED_TEXT
    assert summary["narrative"] == (
        "The period from 2024-01-08 to 2024-01-14 closed with GBP 600 in net revenue, down 25.0% "
        "from the period before. Of GBP 1,000 in gross revenue, GBP 400 (40.0%) came from one "
        "order, which was likely cancelled. The business took 2 orders from 2 active customers. "
        "The churn ranking flags 1 customer as at risk, who spent GBP 1,234 in the past year, or "
        "12.50% of the revenue from all scored customers."
    )
    assert summary["word_count"] == len(summary["narrative"].split())


def test_unflagged_report_keeps_all_metrics_and_omits_dominant_order_text(report):
    unflagged_col = col("order_concentration").withField("flagged", lit(False))
    unflagged_df = report.withColumn("order_concentration", unflagged_col)
    result_df = narrative.withhold_distorted_metrics(unflagged_df)
    assert collect_single_row(result_df) == collect_single_row(unflagged_df) | {
        "withheld": None
    }
    assert (
        "gross" not in collect_single_row(generate_narrative(unflagged_df))["narrative"]
    )


def test_llm_payload_excludes_distorted_metrics_and_customer_ids(report):
    payloads = []

    def fake_complete(settings, instructions, payload):
        payloads.append(payload)
        return " A made-up answer. "

    summary = collect_single_row(generate_narrative(report, NARRATOR, fake_complete))
    assert (summary["narrative"], summary["origin"]) == ("A made-up answer.", "writer")
    metrics = json.loads(payloads[0])
    undistorted_metrics = {"net_revenue", "gross_revenue", "orders", "active_customers"}
    assert set(metrics["headline"]) == undistorted_metrics
    assert metrics["top_products_gaining"] == []
    assert "secret-id" not in payloads[0] and "whale" not in payloads[0]


@pytest.mark.parametrize(
    "answer", ["", "far too many words for this", None, TimeoutError()]
)
def test_llm_error_or_invalid_response_falls_back_to_template(report, answer):
    def fake_complete(*_):
        if isinstance(answer, Exception):
            raise answer
        return answer

    summary = collect_single_row(generate_narrative(report, NARRATOR, fake_complete))
    assert summary["origin"] == FIXED_TEXT
    assert (
        summary["narrative"].startswith("The period")
        and "no usable text" in summary["note"]
    )


def test_llm_client_sends_chat_request(monkeypatch):
    requests = []

    # The API key and chat messages are dummy values for this test.
    def fake_urlopen(request, timeout):
        requests.append(request)
        return BytesIO(b'{"choices": [{"message": {"content": "Fine."}}]}')

    monkeypatch.setattr(language_model, "urlopen", fake_urlopen)
    monkeypatch.setenv("WRITER_KEY", "made-up")
    settings = NarratorSettings(NARRATOR.endpoint, "writer", key_variable="WRITER_KEY")
    assert language_model.complete(settings, "Be brief.", "{}") == "Fine."
    assert requests[0].get_header("Authorization") == "Bearer made-up"
    assert json.loads(requests[0].data)["messages"][1] == {
        "role": "user",
        "content": "{}",
    }


def test_stored_sample_report_matches_component_queries(spark, sample_dir):
    headline = {
        row["metric"]: row
        for row in fetch_sql_records(sample_dir, weekly_sql.HEADLINE_METRICS)
    }
    (order,) = fetch_sql_records(sample_dir, weekly_sql.ORDER_CONCENTRATION)
    (risk,) = fetch_sql_records(sample_dir, scores_sql.REVENUE_AT_RISK)
    (customer,) = fetch_sql_records(
        sample_dir, f"FROM ({scores_sql.TOP_AT_RISK}) WHERE position = 1"
    )
    declining, gaining = fetch_sql_records(
        sample_dir,
        f"FROM ({weekly_sql.TOP_MOVERS}) WHERE position = 1 ORDER BY mover_list",
    )
    summary = collect_single_row(weekly.weekly_narrative(spark, sample_dir))
    net_revenue = headline["net_revenue"]

    assert collect_single_row(upkeep.report_stage(spark, sample_dir)) == {
        "period_start": net_revenue["period_start"],
        "period_end": net_revenue["period_end"],
        "net_revenue": net_revenue["current_value"],
        "net_delta_pct": net_revenue["delta"],
        "gross_revenue": headline["gross_revenue"]["current_value"],
        "orders": headline["orders"]["current_value"],
        "active_customers": headline["active_customers"]["current_value"],
        "concentration_flagged": order["flagged"],
        "largest_order_share_pct": order["largest_order_share_pct"],
        "likely_cancelled": order["likely_cancelled"],
        "n_anomalies": len(
            fetch_sql_records(sample_dir, weekly_sql.ANOMALIES_IN_PERIOD)
        ),
        "top_gaining": gaining["product_id"],
        "top_declining": declining["product_id"],
        "at_risk_customers": risk["at_risk_customers"],
        "revenue_at_risk_ttm": risk["revenue_at_risk_ttm"],
        "top_at_risk_customer": customer["customer_id"],
        "narrative": summary["narrative"],
    }
    assert (
        f"GBP {net_revenue['current_value']:,.0f} in net revenue"
        in summary["narrative"]
    )
    assert summary["word_count"] <= 200
    fallback_summary = collect_single_row(
        weekly.model_written_narrative(spark, sample_dir)
    )
    assert (fallback_summary["narrative"], fallback_summary["origin"]) == (
        summary["narrative"],
        FIXED_TEXT,
    )
