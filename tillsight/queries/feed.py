"""Data quality and cleaning audit queries for the invoice feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cleaning, ingest, quality
from tillsight.plans.clean_stage import quarantine_rejected_lines
from tillsight.queries.tables import (
    EXPORT_COLUMNS,
    load_cleaned_lines,
    query,
    create_scratch_store,
    table,
)


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.classify_lines(table(spark, data_dir, "invoice_lines"))


@query
def coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's non-missing dates, quantities and prices that ingest coerces to null."""
    return ingest.coercion_failures(
        table(spark, data_dir, "invoice_export"), EXPORT_COLUMNS
    )


@query
def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export in one row: rows read, unparsed dates, date range and cancellations."""
    lines = ingest.ingest(table(spark, data_dir, "invoice_export"), EXPORT_COLUMNS)
    return quality.profile_feed(lines)


@query
def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated sale and return lines with their revenue."""
    return load_cleaned_lines(spark, data_dir, sift=True)


@query
def cleaning_audit(
    spark: SparkSession, data_dir: str, *extra_rules: cleaning.CleaningRule
) -> DataFrame:
    """Return row counts before and after each cleaning rule, including ``extra_rules``."""
    policy = cleaning.CleaningPolicy.of().with_rules(*extra_rules)
    return cleaning.cleaning_audit(_classified(spark, data_dir), policy)


@query
def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined row with the first rule it failed."""
    return quarantine_rejected_lines(
        create_scratch_store(spark), table(spark, data_dir, "invoice_lines")
    ).select(
        "row_seq",
        "rule",
        "is_cancellation",
        "duplicate_of",
        "transaction_id",
        "product_id",
    )


@query
def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's null rate before and after cleaning."""
    return quality.null_rates(_classified(spark, data_dir))


@query
def quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of feed-level KPIs: row retention after cleaning, gross and net revenue."""
    return quality.quality_kpis(_classified(spark, data_dir))


@query
def monthly_quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality KPIs by month."""
    return quality.monthly_quality_kpis(_classified(spark, data_dir))


@query
def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split net revenue into six buckets that reconcile the published totals."""
    return quality.revenue_reconciliation(load_cleaned_lines(spark, data_dir))
