"""Tests with hand-computed expected values, independent of any mistakes in the reference SQL."""

from datetime import date, datetime, timedelta
from random import Random

import pytest

from tests.helpers import (
    cleaned,
    create_df,
    line,
    collect_single_row,
    collect_sorted_tuples,
)
from tillsight.operators import (
    anomalies,
    concentration,
    daily,
    periods,
    products,
    quality,
    scoring_runs,
    segments,
    views,
)
from tillsight.operators.periods import Periods
from tillsight.settings import ReportSettings, SnapshotSettings

SHORT_WINDOWS = SnapshotSettings(
    churn_window_days=3, lookback_days=4, min_history_days=1
)


def january_date(day: int) -> date:
    return date(2024, 1, day)


def make_line_on_day(day: int, **overrides) -> tuple:
    return line(
        **{"invoice": f"day-{day}", "time": datetime(2024, 1, day, 10)} | overrides
    )


@pytest.fixture(scope="module")
def with_a_spike(spark):
    """Fourteen normal days followed by a spike with a null region and one dominant order."""
    normal_lines = [make_line_on_day(day, price=100 + day % 2) for day in range(1, 15)]
    spike_lines = [
        make_line_on_day(15, invoice=invoice, price=price, region=None)
        for invoice, price in [("A", 81000), ("B", 9000)]
    ]
    return cleaned(
        spark,
        *normal_lines,
        *spike_lines,
        make_line_on_day(15, invoice="C1", quantity=-1, price=80500),
    )


def test_revenue_trend_includes_spike_with_null_region(with_a_spike):
    regional_df = daily.daily_by_region(with_a_spike)
    baseline_df = anomalies.rolling_baseline(daily.daily_series(with_a_spike))
    trend_rows = (
        views.revenue_trend(regional_df, baseline_df).orderBy("trading_day").collect()
    )
    assert trend_rows[-1] == (january_date(15), 90000, 2, 2, 100.5, True, "spike")
    assert [row.direction for row in trend_rows[:-1]] == [None] * 14

    north_df = views.revenue_trend(
        regional_df, baseline_df, views.Selection(january_date(14), regions=["North"])
    )
    assert collect_sorted_tuples(north_df) == [
        (january_date(14), 100, 1, 1, None, None, None)
    ]


def test_spike_is_attributed_to_cancelled_order(with_a_spike):
    alerts_df = anomalies.select_anomalous_days(
        anomalies.rolling_baseline(daily.daily_revenue(with_a_spike))
    )
    largest_orders_df = concentration.anomaly_largest_orders(alerts_df, with_a_spike)
    assert collect_sorted_tuples(largest_orders_df) == [
        (january_date(15), 90000, "A", 81000, 90, True, True)
    ]


def test_exclude_dominant_orders_matches_reference_loop_and_partitions_by_slice(
    spark, as_on_a_cluster
):
    rng = Random(1)
    prices = [round(10**9 * 0.98**n) for n in range(700)]
    prices += [rng.randint(1, 400) for _ in range(900)]
    lines_df = cleaned(
        spark,
        *(
            make_line_on_day(7, invoice=str(n), price=price)
            for n, price in enumerate(prices)
        ),
    )
    remaining = sorted(prices)
    while 100 * remaining[-1] >= sum(remaining):
        remaining.pop()

    result_df = concentration.exclude_dominant_orders(
        lines_df, Periods(january_date(7)), ReportSettings(dominant_share=0.01)
    )
    assert collect_sorted_tuples(result_df, "orders_removed", "underlying_revenue") == [
        (1600 - len(remaining), sum(remaining))
    ]
    assert 1600 - len(remaining) > 512
    plan = result_df._jdf.queryExecution().executedPlan().toString().splitlines()
    window_nodes = [node for node in plan if "Window [sum(revenue" in node]
    assert window_nodes and all("_slice" in node for node in window_nodes)


def test_rank_stability_counts_common_customers_and_averages_ties(spark):
    first_run = {"a": 0.1, "b": 0.2, "c": 0.3, "gone": 0.9}
    second_run = {"a": 0.5, "b": 0.5, "c": 0.8, "new": 0.0}
    rows = [
        (customer_id, january_date(day), score)
        for day, run in [(1, first_run), (2, second_run)]
        for customer_id, score in run.items()
    ]
    scores_df = create_df(
        spark, rows, "customer_id string, snapshot_date date, score double"
    )
    stability = collect_single_row(scoring_runs.rank_stability(scores_df))
    # Correlation between ranks (1, 2, 3) and (1.5, 1.5, 3).
    assert stability["rank_correlation"] == pytest.approx(3**0.5 / 2)
    assert (stability["customers"], stability["previous_date"]) == (3, january_date(1))
    assert (stability["mean_score"], stability["previous_mean_score"]) == pytest.approx(
        (0.6, 0.2)
    )


def test_segment_migration_counts_new_and_departed_customers(spark):
    before = [("a", "Loyal"), ("b", "Loyal"), ("gone", "Loyal")]
    after = [
        ("a", "Champions", True, 5),
        ("b", "Champions", False, 7),
        ("new", "Loyal", False, 1),
    ]
    migration_df = segments.segment_migration(
        create_df(spark, before, "customer_id string, segment string"),
        create_df(
            spark,
            after,
            "customer_id string, segment string, at_risk boolean, revenue_365d int",
        ),
    )
    assert set(collect_sorted_tuples(migration_df)) == {
        ("Loyal", "Champions", 2, 1, 12),
        ("Loyal", segments.NO_SEGMENT, 1, 0, 0),
        (segments.NO_SEGMENT, "Loyal", 1, 0, 1),
    }


def test_pareto_cutoff_is_inclusive_at_eighty_percent(spark):
    rows = [("d", 10), ("c", 10), ("b", 30), ("a", 50)]
    products_df = create_df(spark, rows, "product_id string, revenue long")
    assert collect_sorted_tuples(
        products.pareto_curve(products_df), "product_id", "cum_share", "rank_share"
    ) == [
        ("a", 0.5, 0.25),
        ("b", 0.8, 0.5),
        ("c", 0.9, 0.75),
        ("d", 1, 1),
    ]
    assert collect_sorted_tuples(products.pareto_cutoff(products_df)) == [
        (4, 100, 2, 0.5)
    ]


def test_reconciliation_assigns_each_line_to_one_bucket(spark):
    sales = [
        make_line_on_day(1, price=1),
        make_line_on_day(1, price=2, region=None),
        line(time=None, price=4),
    ]
    returns = [
        make_line_on_day(day, invoice="C1", quantity=-1, price=price)
        for day, price in [(1, 8), (2, 16)]
    ]
    buckets_df = quality.revenue_reconciliation(cleaned(spark, *sales, *returns))
    assert dict(collect_sorted_tuples(buckets_df, "bucket", "revenue")) == {
        "sales_with_region": 1,
        "sales_without_region": 2,
        "sales_undated": 4,
        "returns_on_trading_days": -8,
        "returns_on_other_days": -16,
        "returns_undated": 0,
    }


def test_headline_history_includes_week_without_sales(spark):
    lines_df = cleaned(
        spark,
        make_line_on_day(1, price=8),
        make_line_on_day(15, price=10),
        make_line_on_day(22, price=15),
    )
    history_df = periods.headline_history(
        daily.daily_series(lines_df), lines_df, Periods(january_date(22))
    )
    weeks = sorted(
        collect_sorted_tuples(history_df, "period_end", "net_revenue", "net_delta_pct")
    )
    expected_metrics = [(8, None), (0, -100), (10, None), (15, 50)]
    assert weeks == [
        (january_date(1) + timedelta(weeks=n), *row)
        for n, row in enumerate(expected_metrics)
    ]
