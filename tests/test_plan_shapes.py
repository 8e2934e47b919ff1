"""Tests for the physical plan properties that performance at scale depends on."""

import re
from datetime import date, timedelta
from unittest.mock import patch

import pytest

from tests.helpers import session_options
from tillsight.operators import daily, movers, snapshots, views
from tillsight.operators.periods import Periods
from tillsight.plans.clean_stage import write_typed_feed
from tillsight.plans.features_stage import run_features
from tillsight.queries import catalogue, estimates, trading
from tillsight.queries.tables import load_cleaned_lines, table
from tillsight.sources.ledger import Ledger


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def lines(spark, awkward_dir):
    return load_cleaned_lines(spark, awkward_dir)


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def test_cleaning_shuffles_once_after_partial_aggregation(lines):
    plan = get_physical_plan(lines)
    assert plan.count("Exchange") == 1
    assert "partial_min(row_seq" in plan and "Window" not in plan


def test_distinct_counts_skip_deduplication(lines):
    assert "product_name" not in get_physical_plan(daily.reach(lines, ["region"]))


def test_region_filter_is_pushed_down_to_scan(spark, awkward_dir):
    filters = views.Selection(regions=["North", "South"])
    plan = get_physical_plan(trading.filtered_daily_rollup(spark, awkward_dir, filters))
    assert plan.count("In(region, [North,South])") == plan.count("FileScan")


def test_additional_cutoffs_add_no_scans_or_shuffles(lines):
    def count_plan_operators(n_cutoffs):
        cutoffs = [
            date(2025, 1, 1) + timedelta(days=offset) for offset in range(n_cutoffs)
        ]
        plan = get_physical_plan(
            snapshots.customer_snapshots(snapshots.customer_days(lines), cutoffs)
        )
        return plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")

    assert count_plan_operators(40) == count_plan_operators(2)
    assert count_plan_operators(2)[2] == 0


def test_exploded_customer_days_are_aggregated_before_sort(lines):
    cutoffs = [date(2025, 1, 1), date(2025, 2, 1)]
    plan = get_physical_plan(
        snapshots.customer_snapshots(snapshots.customer_days(lines), cutoffs)
    )
    post_explode_plan = plan.split("Generate explode")[0]
    assert re.findall(r"HashAggregate|Sort", post_explode_plan)[-1] == "HashAggregate"


def test_weekly_read_prunes_month_partitions(spark, store, awkward_dir):
    write_typed_feed(store, table(spark, awkward_dir, "invoice_lines"))
    plan = get_physical_plan(
        Periods(date(2025, 11, 3)).lines_in(Ledger(store).read(), latest=1)
    )
    assert len(re.findall(r"PartitionFilters: \[[^\]]*>= 2025-10-01", plan)) == 2


def test_top_n_queries_apply_limit_before_final_shuffle(
    spark, lines, awkward_dir, monkeypatch
):
    assert "TakeOrderedAndProject(limit=15" in get_physical_plan(
        catalogue.top_products(spark, awkward_dir)
    )
    monkeypatch.setattr(movers, "materialize", lambda df: df)
    plan = get_physical_plan(movers.top_movers(lines, Periods(date(2025, 11, 27))))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_approx_trailing_customers_shuffles_sketches_not_raw_rows(spark, awkward_dir):
    plan = get_physical_plan(estimates.approx_trailing_customers(spark, awkward_dir))
    assert not re.search(r"Exchange \w+\([^)]*customer_id", plan)


def test_ledger_write_excludes_derived_columns_from_range_shuffle(
    lines, store, monkeypatch
):
    plans, original_write = [], store.write

    def capture_plan_and_write(name, df, partition_by):
        plans.append(get_physical_plan(df))
        original_write(name, df, partition_by)

    monkeypatch.setattr(store, "write", capture_plan_and_write)
    Ledger(store).write(lines)
    shuffle_input_plans = [
        plan.split("Exchange rangepartitioning")[1] for plan in plans
    ]
    assert ["line_revenue" in plan for plan in shuffle_input_plans] == [False, False]


def test_snapshot_tables_are_computed_in_one_pass(spark, store, awkward_dir):
    write_typed_feed(store, table(spark, awkward_dir, "invoice_lines"))
    with patch.object(
        snapshots, "_snapshots", wraps=snapshots._snapshots
    ) as snapshots_spy:
        run_features(store)
    assert snapshots_spy.call_count == 1


def test_distinct_order_and_customer_counts_per_product_avoid_expand(lines):
    assert "Expand" not in get_physical_plan(daily.reach(lines, ["product_id"]))
