"""Features stage: build customer snapshots and daily and product tables from stored lines."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, lit

from tillsight.functions.documents import as_struct
from tillsight.operators import daily, products, snapshots
from tillsight.operators.cutoffs import SCORING, TRAIN, VALIDATION, SnapshotCalendar
from tillsight.runtime import cached, run_concurrently, materialize
from tillsight.settings import Settings
from tillsight.sources.ledger import Ledger
from tillsight.sources.store import Store

TRAIN_PANEL = "train_panel"
VAL_PANEL = "val_panel"
SCORING_FRAME = "scoring_frame"
DAILY_SERIES = "daily_series"
DAILY_BY_REGION = "daily_by_region"
PRODUCT_SUMMARY = "product_summary"
# Intermediate table used to build all three snapshot tables and to refresh the scoring frame.
CUSTOMER_DAYS = "customer_days"


def run_features(store: Store, settings: Settings = Settings()) -> DataFrame:
    """Overwrite the feature tables and return a one-row summary.

    Lines are aggregated to invoice grain once; only product metrics rescan the line-level data.
    """
    ledger = Ledger(store)
    snapshot_settings = settings.snapshots
    lines = ledger.settled()
    position = ledger.position()
    invoices = materialize(daily.aggregate_to_invoice_grain(lines))
    calendar = SnapshotCalendar.for_training(invoices, snapshot_settings)

    def write_table(
        table_name: str, build_fn: Callable[..., DataFrame], *args: object
    ) -> None:
        store.write(table_name, build_fn(*args))
        ledger.mark_reflected(table_name, position)

    def write_snapshots() -> None:
        write_table(
            CUSTOMER_DAYS, partial(snapshots.customer_days, lines, invoices=invoices)
        )
        snapshot_rows = snapshots.calendar_snapshots(
            store.read(CUSTOMER_DAYS), calendar, snapshot_settings
        )
        label_columns = ("panel", "churned")

        def select_panel(panel: str, *extra_columns: str) -> DataFrame:
            return snapshot_rows.filter(col("panel") == panel).select(
                *snapshot_rows.drop(*label_columns).columns, *extra_columns
            )

        with cached(snapshot_rows):
            run_concurrently(
                store.spark,
                partial(write_table, TRAIN_PANEL, select_panel, TRAIN, *label_columns),
                partial(
                    write_table, VAL_PANEL, select_panel, VALIDATION, *label_columns
                ),
                partial(write_table, SCORING_FRAME, select_panel, SCORING),
            )

    run_concurrently(
        store.spark,
        write_snapshots,
        partial(write_table, DAILY_SERIES, daily.daily_series, invoices),
        partial(write_table, DAILY_BY_REGION, daily.daily_by_region, invoices),
        partial(write_table, PRODUCT_SUMMARY, products.product_summary, lines),
    )
    return summarize_feature_tables(store, calendar)


def summarize_feature_tables(store: Store, calendar: SnapshotCalendar) -> DataFrame:
    """Return the row counts and churn rates of the stored feature tables."""

    def count_rows(table_name: str) -> Column:
        return store.read(table_name).agg(count("*")).scalar()

    validation_stats = store.read(VAL_PANEL).agg(
        count("*").alias("val_rows"),
        lit(calendar.validation).alias("val_snapshot"),
        avg("churned").alias("val_churn_rate"),
    )
    train_stats = store.read(TRAIN_PANEL).agg(
        count("*").alias("train_rows"),
        count_distinct("snapshot_date").alias("train_snapshots"),
        avg("churned").alias("train_churn_rate"),
    )
    return train_stats.withColumn("validation", as_struct(validation_stats)).select(
        *train_stats.columns,
        "validation.*",
        count_rows(SCORING_FRAME).alias("scoring_rows"),
        count_rows(DAILY_SERIES).alias("trading_days"),
        count_rows(DAILY_BY_REGION).alias("region_daily_rows"),
        count_rows(PRODUCT_SUMMARY).alias("products"),
    )
