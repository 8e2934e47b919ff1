"""Tests for report archiving and multi-shop reporting."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    assert_same_rows,
    create_feed,
    get_file_mtimes,
    create_df,
    line,
    collect_sorted_tuples,
)
from tillsight.operators import anomalies, daily
from tillsight.operators.narrative import build_period_report
from tillsight.operators.shops import SHOP_KEY
from tillsight.plans.clean_stage import write_typed_feed
from tillsight.plans.models_stage import detect_anomalies, import_scores
from tillsight.plans.onboarding import onboard_shops, write_shop_reports
from tillsight.plans.report_stage import (
    summarize_archived_reports,
    run_report,
    sales_metric_columns,
)
from tillsight.queries.tables import SCHEMAS, table
from tillsight.runtime import run_concurrently, materialize
from tillsight.sources.ledger import Ledger


def test_archived_report_is_overwritten_only_for_same_period(spark, store):
    def run_and_summarize_archive(*lines):
        write_typed_feed(store, create_feed(spark, lines))
        store.write("daily_series", daily.daily_series(Ledger(store).read()))
        detect_anomalies(store)
        if not store.has("churn_scores"):
            import_scores(store, create_df(spark, [], SCHEMAS["risk_scores"]))
        run_report(store)
        return sorted(
            collect_sorted_tuples(
                summarize_archived_reports(store),
                "period_end",
                "is_latest",
                "net_revenue",
                "net_delta_pct",
            )
        )

    first_line = line("1", "2024-01-07", price=10)
    late_line = line("2", "2024-01-06", price=10)
    assert run_and_summarize_archive(line(time=None)) == []
    assert run_and_summarize_archive(first_line) == [(date(2024, 1, 7), True, 10, None)]
    mtimes_before = get_file_mtimes(store.path("reports"))
    for price, delta_pct in [(30, 50), (40, 100)]:
        assert run_and_summarize_archive(
            first_line, late_line, line("3", "2024-01-14", price=price)
        ) == [
            (date(2024, 1, 7), False, 10, None),
            (date(2024, 1, 14), True, price, delta_pct),
        ]
    assert mtimes_before.items() <= get_file_mtimes(store.path("reports")).items()


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_multi_shop_reports_match_single_shop_reports(spark, store, data, request):
    data_dir = request.getfixturevalue(data)
    settings_df, *source_dfs = (
        table(spark, data_dir, f"shop_{suffix}")
        for suffix in ("settings", "files", "records")
    )
    onboard_shops(store, settings_df, *source_dfs)
    all_lines_df = materialize(Ledger(store, SHOP_KEY).read())
    sales_df = all_lines_df.filter("kind = 'sale' AND invoice_date IS NOT NULL").join(
        settings_df, SHOP_KEY
    )

    def build_single_shop_report(shop_id, currency):
        lines_df = all_lines_df.filter(col("shop_id") == shop_id)
        daily_df = materialize(daily.daily_series(lines_df))
        anomalies_df = anomalies.revenue_anomalies(anomalies.rolling_baseline(daily_df))
        (metrics,) = collect_sorted_tuples(
            build_period_report(lines_df, daily_df, anomalies_df),
            *sales_metric_columns(),
        )
        return shop_id, currency, daily_df.count(), anomalies_df.count(), *metrics

    shops = collect_sorted_tuples(sales_df.select("shop_id", "currency").distinct())
    expected = run_concurrently(
        spark, *(lambda shop=shop: build_single_shop_report(*shop) for shop in shops)
    )
    assert 1 < len(expected) < settings_df.count()
    assert_same_rows(write_shop_reports(store, settings_df), expected)
