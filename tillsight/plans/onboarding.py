"""Multi-shop ingestion, cleaning and reporting. Each step processes all shops in one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    current_timestamp,
    sort_array,
    struct,
)

from tillsight.functions.amounts import money_as_double
from tillsight.operators import anomalies, daily, shops
from tillsight.operators.narrative import build_period_report
from tillsight.operators.shops import SHOP_KEY
from tillsight.plans.clean_stage import QUALITY_REPORT
from tillsight.plans.features_stage import DAILY_SERIES
from tillsight.plans.models_stage import ANOMALIES, DAILY_BASELINE
from tillsight.plans.report_stage import LATEST_METRICS, sales_metric_columns
from tillsight.runtime import cached, run_concurrently, materialize
from tillsight.settings import Settings
from tillsight.sources.ledger import Ledger
from tillsight.sources.store import Store

REJECTED_FILES = "rejected_files"
MALFORMED_RECORDS = "malformed_records"
INGESTED_LINES = "ingested_lines"


def ingest_shops(store: Store, layouts: DataFrame, records: DataFrame) -> DataFrame:
    """Write canonical lines for all shops and quarantine rejected files and malformed records.

    An invalid file or record never fails the run or affects another shop.
    """
    with cached(shops.parse_records(layouts, records)) as parsed:
        run_concurrently(
            store.spark,
            lambda: store.write(REJECTED_FILES, shops.rejected_files(layouts)),
            lambda: store.write(MALFORMED_RECORDS, shops.malformed_records(parsed)),
            lambda: store.write(INGESTED_LINES, shops.select_canonical_lines(parsed)),
        )
    return store.read(INGESTED_LINES)


def onboard_shops(
    store: Store, shop_settings: DataFrame, files: DataFrame, records: DataFrame
) -> DataFrame:
    """Write sales, returns and a quality report, partitioned by shop. Return one row per shop."""
    layouts = shops.resolve_file_layouts(shop_settings, files)
    ledger = Ledger(store, SHOP_KEY)
    lines = ingest_shops(store, layouts, records)
    with cached(shops.classify_by_shop(shop_settings, lines)) as classified:
        audit, _ = run_concurrently(
            store.spark,
            lambda: materialize(shops.shop_cleaning_audit(shop_settings, classified)),
            lambda: ledger.write(classified),
        )

    summary = money_as_double(
        shops.shop_summary(shop_settings, layouts, audit, ledger.read())
    )
    audit_steps = sort_array(collect_list(struct(*audit.drop(*SHOP_KEY).columns)))
    reports = summary.select(
        *SHOP_KEY,
        current_timestamp().alias("generated_at"),
        struct(*summary.drop(*SHOP_KEY).columns).alias("figures"),
    ).join(audit.groupBy(SHOP_KEY).agg(audit_steps.alias("rules")), SHOP_KEY)
    store.write_document(QUALITY_REPORT, reports, SHOP_KEY)
    return store.read_document(QUALITY_REPORT).select(*SHOP_KEY, "figures.*")


def write_shop_reports(
    store: Store, shop_settings: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Write each onboarded shop's daily series, anomalies and weekly report, and return a summary.

    Each shop is evaluated independently, in its own currency and up to its own last trading day.
    Shops with no dated sales get no report. All outputs are partitioned by shop.
    """
    lines = Ledger(store, SHOP_KEY).read()
    series = materialize(daily.daily_series(lines, SHOP_KEY))
    baseline = materialize(
        anomalies.rolling_baseline(series, SHOP_KEY, settings.anomaly)
    )
    revenue_anomalies = anomalies.revenue_anomalies(baseline, SHOP_KEY)

    def write_reports() -> None:
        reports = build_period_report(
            lines, series, revenue_anomalies, settings, SHOP_KEY
        )
        reports_with_currency = reports.drop("currency").join(
            shop_settings.select(*SHOP_KEY, "currency"), SHOP_KEY
        )
        store.write_document(
            LATEST_METRICS, reports_with_currency.select(reports.columns), SHOP_KEY
        )

    run_concurrently(
        store.spark,
        write_reports,
        lambda: store.write(DAILY_SERIES, series, SHOP_KEY),
        lambda: store.write(DAILY_BASELINE, baseline, SHOP_KEY),
        lambda: store.write(ANOMALIES, revenue_anomalies, SHOP_KEY),
    )
    totals = (
        store.read(DAILY_BASELINE)
        .groupBy(SHOP_KEY)
        .agg(
            count("*").alias("total_trading_days"),
            count_if("is_anomaly").alias("total_anomalies"),
        )
    )
    return totals.join(store.read_document(LATEST_METRICS), SHOP_KEY).select(
        *SHOP_KEY,
        "currency",
        "total_trading_days",
        "total_anomalies",
        *sales_metric_columns(),
    )
