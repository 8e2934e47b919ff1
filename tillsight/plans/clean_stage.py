"""Ingest and clean stages: read the CSV export, then write cleaned lines and a quality report."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit, struct

from tillsight.functions.amounts import money_as_double
from tillsight.functions.documents import as_sorted_array, as_struct, build_document
from tillsight.operators import cleaning, quality
from tillsight.operators.cleaning import CleaningPolicy
from tillsight.operators.ingest import ingest
from tillsight.runtime import cached, run_concurrently, materialize
from tillsight.schema import OPTIONAL_COLUMNS
from tillsight.settings import Settings
from tillsight.sources.csv_files import read_export, stray_headers_explained
from tillsight.sources.ledger import Ledger
from tillsight.sources.store import Store

log = logging.getLogger(__name__)

QUALITY_REPORT = "quality_report"
QUARANTINE = "rejected_lines"
# Intermediate tables used to rebuild the quality report after a delivery.
EXPORT_DISCARDS = "discards/export"
DELIVERY_DISCARDS = "discards/delivery-{}"

# Quality metrics grouped by report section.
_REPORT_SECTIONS = {
    "outputs": ("sales_rows", "returns_rows", "retention_pct"),
    "kpis": (
        "gross_revenue",
        "returns_value",
        "net_revenue",
        "return_rate_pct",
        "orders",
        "customers",
        "products",
        "rows_with_customer_pct",
    ),
}


class CsvExport:
    """A CSV export validated against the column mapping and parsed into canonical ``lines``.

    ``settings`` holds the given settings, with the product code rule disabled if the export has no
    product ID column.
    """

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        source = settings.source
        raw = read_export(spark, source)
        self.lines = ingest(raw, source.columns, source.timestamp_format)
        self.header = raw.columns
        self.absent = [
            name
            for name in OPTIONAL_COLUMNS
            if source.columns.get(name) not in self.header
        ]
        if "product_id" in self.absent:
            cleaning_settings = replace(settings.cleaning, product_code_pattern=None)
            settings = replace(settings, cleaning=cleaning_settings)
        self.settings = settings

    def profile(self, lines: DataFrame) -> DataFrame:
        """Profile the lines eagerly, so a bad header in any file fails the run before any write."""
        source = self.settings.source
        column_stats = quality.column_mapping_stats(
            lines, source.columns, self.header
        ).alias("columns")
        profile = quality.profile_feed(
            lines, CleaningPolicy.of(self.settings.cleaning), column_stats
        ).select(
            lit(source.path).alias("path"),
            "*",
            lit(self.absent).cast("array<string>").alias("missing_optional"),
        )
        with stray_headers_explained(lines.sparkSession, source):
            profile = materialize(profile)
        log.info(
            "Read %(rows_read)s rows, %(unparsed_dates)s undated: %(date_min)s to %(date_max)s.",
            profile.first().asDict(),
        )
        return profile


def run_ingest(spark: SparkSession, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Validate and read the export without writing it. Return its lines and a one-row profile."""
    export = CsvExport(spark, settings)
    return export.lines, export.profile(export.lines)


def column_report(profile: DataFrame) -> DataFrame:
    """Return each canonical column's source header, presence flag and null rate from a profile."""
    return profile.select(inline("columns"))


def run_clean(
    store: Store, settings: Settings, *extra_rules: cleaning.CleaningRule
) -> DataFrame:
    """Write the export's sales, returns and quality report, and return the report's metrics."""
    export = CsvExport(store.spark, settings)
    policy = CleaningPolicy.of(export.settings.cleaning).with_rules(*extra_rules)
    with cached(cleaning.classify_lines(export.lines, policy)) as classified:
        profile = export.profile(classified)

        def write_report() -> None:
            report = quality_report(classified, profile, policy, settings.currency)
            store.write_document(QUALITY_REPORT, report)

        run_concurrently(
            store.spark,
            lambda: Ledger(store).write(classified),
            lambda: store.write(
                EXPORT_DISCARDS, cleaning.get_discarded_lines(classified)
            ),
            write_report,
        )
    return quality_figures(store)


def write_discards(store: Store, discarded: DataFrame, delivery_id: str) -> None:
    schema = store.read(EXPORT_DISCARDS).schema
    store.write(DELIVERY_DISCARDS.format(delivery_id), discarded.to(schema))


def read_discards(store: Store) -> DataFrame | None:
    """Return discarded export and delivery lines, or None if the clean stage has not run."""
    if not store.has(EXPORT_DISCARDS):
        return None
    return store.read(
        EXPORT_DISCARDS, *map(DELIVERY_DISCARDS.format, Ledger(store).deliveries())
    )


def refresh_quality_report(store: Store, latest: CsvExport) -> None:
    """Rebuild the report for the export and all deliveries without rereading the source files."""
    store.require(EXPORT_DISCARDS)
    settings = latest.settings
    feed = cleaning.union_discarded_lines(Ledger(store).settled(), read_discards(store))
    policy = CleaningPolicy.of(settings.cleaning)
    report = quality_report(feed, latest.profile(feed), policy, settings.currency)
    store.write_document(QUALITY_REPORT, report)


def write_typed_feed(
    store: Store, feed: DataFrame, settings: Settings = Settings()
) -> None:
    """Clean an already typed feed and write its sales and returns."""
    lines = cleaning.clean(feed, CleaningPolicy.of(settings.cleaning), sift=True)
    Ledger(store).write(lines, keep_order=True)


def write_typed_feed_report(
    store: Store, feed: DataFrame, settings: Settings = Settings()
) -> None:
    """Write the quality report for an already typed feed."""
    policy = CleaningPolicy.of(settings.cleaning)
    with cached(cleaning.classify_lines(feed, policy, sift=True)) as classified:
        profile = quality.profile_feed(classified, policy)
        report = quality_report(classified, profile, policy, settings.currency)
        store.write_document(QUALITY_REPORT, report)


def quarantine_rejected_lines(
    store: Store, feed: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Write all rejected rows to the quarantine table so they can be fixed at the source."""
    store.write(
        QUARANTINE, cleaning.rejected_lines(feed, CleaningPolicy.of(settings.cleaning))
    )
    return store.read(QUARANTINE)


def quality_report(
    classified: DataFrame, profile: DataFrame, policy: CleaningPolicy, currency: str
) -> DataFrame:
    """Build a feed's nested quality report from the same lines that are written to the store."""
    sections = {
        section: struct(*(f"figures.{name}" for name in metric_names))
        for section, metric_names in _REPORT_SECTIONS.items()
    }
    report = build_document(
        classified.sparkSession,
        currency=currency,
        source=as_struct(profile),
        rules=as_sorted_array(cleaning.cleaning_audit(classified, policy), "step"),
        figures=as_struct(money_as_double(quality.quality_kpis(classified))),
        null_rates=as_sorted_array(quality.null_rates(classified), "stage", "position"),
    )
    return report.withColumns(sections).drop("figures")


def quality_figures(store: Store) -> DataFrame:
    """Return the stored quality report's key metrics as a single flattened row."""
    return (
        store.read_document(QUALITY_REPORT)
        .select("currency", "source.*", "outputs.*", "kpis.*")
        .drop("path", "cancellation_rows", "columns", "missing_optional")
    )


def read_rule_audit(store: Store) -> DataFrame:
    return store.read_document(QUALITY_REPORT).select(inline("rules"))


def read_null_rates(store: Store) -> DataFrame:
    return store.read_document(QUALITY_REPORT).select(inline("null_rates"))
