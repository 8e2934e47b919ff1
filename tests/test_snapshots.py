from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows, cleaned, line
from tillsight.errors import InsufficientHistoryError
from tillsight.functions.dates import start_of_day
from tillsight.operators import snapshots
from tillsight.operators.cutoffs import SnapshotCalendar
from tillsight.queries.tables import load_cleaned_lines
from tillsight.settings import SnapshotSettings

CUTOFF = date(2024, 6, 1)
TEN_DAY_CHURN_SETTINGS = SnapshotSettings(churn_window_days=10)
CALENDAR = SnapshotCalendar((), validation=CUTOFF, scoring=date(2024, 6, 11))


@pytest.fixture(scope="module")
def days(spark):
    lines_df = cleaned(
        spark,
        line("1", "2024-05-01 10:00", "steady", quantity=2),
        line("2", "2024-05-11 09:00", "steady", "10002", quantity=2, region="South"),
        line("C3", "2024-05-12 12:00", "steady", quantity=-1, region="West"),
        line("4", "2024-06-11 00:00", "steady"),
        line("5", "2024-05-25 15:00", "straddling", region=None),
        line("5", "2024-06-01 00:00", "straddling", "10002"),
        line("6", "2023-01-01 08:00", "long-invoice"),
        line("6", "2024-03-03 00:00", "long-invoice"),
        line("6", "2024-04-01 08:00", "long-invoice", region="First"),
        line(None, "2024-04-01 08:00", "long-invoice", region="Early"),
        line(None, "2023-06-02 00:00", "just-active"),
        line("7", "2023-06-01 23:59", "dormant"),
        line("C8", "2024-05-01 10:00", "only-returns", quantity=-1),
    )
    return snapshots.customer_days(lines_df)


@pytest.fixture(scope="module")
def panel(days):
    rows = snapshots.labelled_snapshots(
        days, [CUTOFF], CALENDAR, TEN_DAY_CHURN_SETTINGS
    ).collect()
    return {row.customer_id: row for row in rows}


def test_includes_only_customers_with_sales_in_lookback_window(panel):
    assert set(panel) == {"steady", "straddling", "long-invoice", "just-active"}


def test_day_counts_are_floored_and_label_window_end_is_exclusive(panel):
    row = panel["steady"]
    assert (row.recency_days, row.tenure_days, row.avg_gap_days) == (20, 30, 9)
    assert (row.gap_ratio, row.return_rate, row.region, row.churned) == (
        20 / 9,
        0.25,
        "South",
        1,
    )


def test_line_at_cutoff_affects_label_but_not_features(panel):
    row = panel["straddling"]
    assert (row.monetary, row.distinct_products, row.region, row.churned) == (
        5,
        1,
        None,
        0,
    )
    assert (row.avg_gap_days, row.gap_ratio, row.returns_value) == (6, 1, None)


def test_multi_month_invoice_counts_once_per_window(panel):
    row = panel["long-invoice"]
    assert (row.frequency, row.orders_90d, row.orders_365d) == (1, 1, 1)
    assert (row.n_lines, row.active_months, row.revenue_90d, row.region) == (
        4,
        3,
        15,
        "Early",
    )


def test_sales_with_null_invoice_id_yield_zero_ratios(panel):
    row = panel["just-active"]
    assert (row.frequency, row.aov, row.lines_per_order, row.revenue_365d) == (
        0,
        0,
        0,
        5,
    )


def test_totals_span_all_regions_and_latest_non_null_region_is_kept(spark):
    regions = enumerate(["North", "South", "North", None], 1)
    sales = (
        line(str(day), f"2024-05-0{day} 10:00", region=name) for day, name in regions
    )
    cutoffs = [date(2024, 5, day) for day in (3, 5)]
    snapshots_df = snapshots.customer_snapshots(
        snapshots.customer_days(cleaned(spark, *sales)), cutoffs
    )
    expected = [("South", 2, 10), ("North", 4, 20)]
    assert_same_rows(snapshots_df.select("region", "frequency", "monetary"), expected)


def test_rejects_incomplete_label_window(days):
    eleven_day_settings = SnapshotSettings(churn_window_days=11)
    with pytest.raises(InsufficientHistoryError, match="not known before 2024-06-12"):
        snapshots.labelled_snapshots(days, [CUTOFF], CALENDAR, eleven_day_settings)


def test_future_lines_do_not_leak_into_features(spark, awkward_dir):
    cutoff = date(2025, 3, 2)
    lines_df = load_cleaned_lines(spark, awkward_dir)
    expected_df, actual_df = (
        snapshots.customer_snapshots(snapshots.customer_days(df), [cutoff])
        for df in (
            lines_df.filter(col("invoice_date") < start_of_day(cutoff)),
            lines_df,
        )
    )
    assert_same_rows(actual_df, expected_df)


def test_training_requires_full_history_and_label_windows_end_by_validation(spark):
    def build_calendar(first_sale):
        return SnapshotCalendar.for_training(
            cleaned(spark, line(time=first_sale), line(time="2024-12-26"))
        )

    assert build_calendar("2024-01-01 23:00") == SnapshotCalendar(
        (date(2024, 6, 29),), date(2024, 9, 27), date(2024, 12, 26)
    )
    with pytest.raises(InsufficientHistoryError, match="360 days apart"):
        build_calendar("2024-01-02 00:00")
