"""Incrementally update a store after a delivery, without a full recompute.

A delivery is first merged into the ledger. Each derived table tracks its last processed feed
position as a high-water mark, and a refresh picks up exactly the lines beyond it. Only the affected
rows are written, as an amendment, so the table stays readable if a refresh fails. Steps are
idempotent: with no new data they write nothing, so any step is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from tillsight.errors import MissingInputError
from tillsight.functions.amounts import sum_money
from tillsight.functions.dates import invoice_day, month_label
from tillsight.operators import cleaning, daily, deliveries, products, snapshots
from tillsight.operators.cleaning import CleaningPolicy
from tillsight.operators.daily import MONTH_PARTITION
from tillsight.plans import clean_stage
from tillsight.plans.features_stage import (
    CUSTOMER_DAYS,
    DAILY_BY_REGION,
    DAILY_SERIES,
    PRODUCT_SUMMARY,
    SCORING_FRAME,
)
from tillsight.plans.models_stage import rescore
from tillsight.plans.report_stage import run_report
from tillsight.plans.runner import STAGES, StageJournal, get_output_status
from tillsight.runtime import run_concurrently, materialize
from tillsight.schema import LINE_COLUMNS
from tillsight.settings import Settings
from tillsight.sources.csv_files import stray_headers_explained
from tillsight.sources.ledger import Ledger
from tillsight.sources.store import Store

BuildFn = Callable[[DataFrame], DataFrame]
UpdateFn = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


def merge_delivery(
    store: Store,
    delivery: DataFrame,
    settings: Settings = Settings(),
    delivery_id: str | None = None,
) -> DataFrame:
    """Append a delivery's sales and returns to the ledger, including late and undated lines.

    Lines are deduplicated against the stored data unless the settings keep duplicates. In either
    case a delivery is merged only once. It is identified by ``delivery_id``, which must be valid in
    a file name, or by its content if no ID is given. Returns row counts before and after the merge,
    by kind and month.
    """
    ledger = Ledger(store)
    position = ledger.position()
    delivery_id = delivery_id or deliveries.content_id(delivery)
    if delivery_id not in ledger.deliveries():
        renumbered = deliveries.renumbered_after(delivery, position)
        _append_lines(
            ledger, renumbered, delivery_id, CleaningPolicy.of(settings.cleaning)
        )

    is_inserted = col("row_seq") > position
    return (
        ledger.read()
        .groupBy("kind", MONTH_PARTITION)
        .agg(
            count_if(~is_inserted).alias("rows_before"),
            count_if(is_inserted).alias("rows_inserted"),
            count("*").alias("rows_after"),
            sum_money("line_revenue").alias("revenue_after"),
        )
        .withColumn(MONTH_PARTITION, month_label(MONTH_PARTITION))
    )


def _append_lines(
    ledger: Ledger, delivery: DataFrame, delivery_id: str, policy: CleaningPolicy
) -> None:
    new_lines = classified = materialize(cleaning.classify_lines(delivery, policy))
    max_seq_by_day = dict(
        classified.groupBy(invoice_day()).agg(F.max("row_seq")).collect()
    )
    if not max_seq_by_day:
        return

    discarded = clean_stage.read_discards(ledger.store)
    if policy.drop_repeats:
        existing_lines = _filter_by_days(ledger.settled(), list(max_seq_by_day)).select(
            *LINE_COLUMNS
        )
        if discarded is not None:
            existing_lines = existing_lines.unionByName(
                discarded.filter("NOT is_repeat").select(*LINE_COLUMNS)
            )
        new_lines = materialize(
            deliveries.not_among(classified, existing_lines, LINE_COLUMNS)
        )
    valid_lines = new_lines.filter(isnotnull("kind"))

    uncommitted_lines = ledger.read().filter(col("row_seq") > ledger.position())
    if not uncommitted_lines.isEmpty():
        join_keys = ("row_seq", *LINE_COLUMNS)
        if not deliveries.not_among(
            uncommitted_lines, valid_lines, join_keys
        ).isEmpty():
            raise MissingInputError(
                "Another delivery was stopped halfway. Merge that one first."
            )
        valid_lines = materialize(
            deliveries.not_among(valid_lines, uncommitted_lines, join_keys)
        )

    if discarded is not None:
        clean_stage.write_discards(
            ledger.store,
            cleaning.get_discarded_lines(classified, new_lines),
            delivery_id,
        )
    ledger.append(valid_lines, delivery_id, max(max_seq_by_day.values()))


def _filter_by_days(stored_lines: DataFrame, days: list[date | None]) -> DataFrame:
    """Filter lines to ``days``, pruning month partitions. A None entry selects undated lines."""
    non_null_days = [day for day in days if day]
    months = {day.replace(day=1) for day in non_null_days}
    predicate = col(MONTH_PARTITION).isin(months) & invoice_day().isin(non_null_days)
    return stored_lines.filter(
        predicate | isnull(MONTH_PARTITION) if None in days else predicate
    )


def _refresh_table(
    store: Store,
    table_name: str,
    build_fn: BuildFn,
    key: str | None = None,
    update_fn: UpdateFn | None = None,
) -> DataFrame:
    """Bring a table up to date with the ledger and return its contents before the refresh.

    ``update_fn`` takes the existing table, the already processed lines and the new lines, and
    returns all rows for each affected ``key``. If it is omitted, the table is fully rebuilt.
    """
    ledger = Ledger(store)
    position = ledger.position()
    high_water_mark = ledger.reflected_by(table_name)
    if high_water_mark is None:
        store.write(table_name, build_fn(ledger.settled()))
        ledger.mark_reflected(table_name, position)
        return store.read(table_name).limit(0)

    before = store.read(table_name)
    if high_water_mark != position:
        lines = ledger.settled()
        is_new = col("row_seq") > high_water_mark
        updated_rows = (
            update_fn(before, lines.filter(~is_new), lines.filter(is_new))
            if update_fn
            else build_fn(lines)
        )
        store.amend(table_name, updated_rows, position, key)
    return before


def _refresh_daily_table(store: Store, table_name: str, build_fn: BuildFn) -> DataFrame:
    def recompute_affected_days(
        table: DataFrame, existing_lines: DataFrame, new_lines: DataFrame
    ) -> DataFrame:
        days = [
            row[0]
            for row in new_lines.select(invoice_day()).dropna().distinct().collect()
        ]
        return build_fn(_filter_by_days(existing_lines.unionByName(new_lines), days))

    return _refresh_table(
        store, table_name, build_fn, "trading_day", recompute_affected_days
    )


def refresh_daily_series(store: Store) -> DataFrame:
    """Upsert the affected days and return the stored series with each day's ``change_kind``."""
    before = _refresh_daily_table(store, DAILY_SERIES, daily.daily_series)
    return deliveries.with_change_kind(
        store.read(DAILY_SERIES), before, ["trading_day"]
    )


def refresh_daily_by_region(store: Store) -> DataFrame:
    """Upsert the affected days and return the stored table with each row's ``change_kind``."""
    before = _refresh_daily_table(store, DAILY_BY_REGION, daily.daily_by_region)
    keys = ["trading_day", "region"]
    return deliveries.with_change_kind(store.read(DAILY_BY_REGION), before, keys)


def refresh_product_summary(store: Store) -> DataFrame:
    """Upsert the affected products and return the summary with each row's ``change_kind``."""
    build_fn = products.product_summary
    update_fn = deliveries.updated_products
    before = _refresh_table(store, PRODUCT_SUMMARY, build_fn, "product_id", update_fn)
    return deliveries.with_change_kind(
        store.read(PRODUCT_SUMMARY), before, ["product_id"]
    )


def refresh_scoring_frame(store: Store, settings: Settings = Settings()) -> DataFrame:
    """Advance the scoring frame to the last trading day and flag new customers with ``is_new``.

    Only the customer-day rows affected by new lines are recomputed. Features are then rebuilt for
    all customers from the stored customer-day rows, because a later cutoff changes all of them.
    """

    def build_frame(lines: DataFrame) -> DataFrame:
        cutoffs = snapshots.scoring_cutoffs(lines)
        return snapshots.customer_snapshots(
            store.read(CUSTOMER_DAYS), cutoffs, settings.snapshots
        )

    build_fn = snapshots.customer_days
    update_fn = deliveries.updated_customer_days
    _refresh_table(store, CUSTOMER_DAYS, build_fn, "customer_id", update_fn)
    before = _refresh_table(store, SCORING_FRAME, build_frame)
    return (
        store.read(SCORING_FRAME)
        .join(
            before.select("customer_id", lit(False).alias("is_new")),
            "customer_id",
            "left",
        )
        .fillna(True, "is_new")
    )


def apply_delivery(
    store: Store,
    delivery: DataFrame,
    settings: Settings = Settings(),
    delivery_id: str | None = None,
) -> DataFrame:
    """Merge a delivery and refresh the daily, regional, product and scoring tables."""
    merge_summary = merge_delivery(store, delivery, settings, delivery_id)
    run_concurrently(
        store.spark,
        partial(refresh_daily_series, store),
        partial(refresh_daily_by_region, store),
        partial(refresh_product_summary, store),
        partial(refresh_scoring_frame, store, settings),
    )
    return merge_summary


def run_delivery(
    store: Store, settings: Settings, delivery_id: str | None = None
) -> DataFrame:
    """Ingest the CSV source as a delivery, then rescore and report without retraining.

    The panels, the model and its evaluation are unchanged. All other outputs match a full run over
    all deliveries. Returns each output's row count and total, before and after the update.
    """
    store.require(*STAGES[0].tables)
    StageJournal(store).require_settled(STAGES[:-1])
    export = clean_stage.CsvExport(store.spark, settings)
    with stray_headers_explained(store.spark, settings.source):
        lines = materialize(export.lines)
    status_before = materialize(get_output_status(store).drop("as_of"))
    apply_delivery(store, lines, export.settings, delivery_id)
    refresh_quality = partial(clean_stage.refresh_quality_report, store, export)
    run_concurrently(store.spark, partial(rescore, store, settings), refresh_quality)
    run_report(store, settings)
    return status_before.toDF("output_name", "rows_before", "total_before").join(
        get_output_status(store).toDF(
            "output_name", "rows_after", "total_after", "as_of"
        ),
        "output_name",
        "right",
    )
