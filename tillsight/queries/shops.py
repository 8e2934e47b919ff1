"""Queries that ingest, clean and report on each shop's files using its own layout and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import shops
from tillsight.plans.onboarding import ingest_shops, onboard_shops, write_shop_reports
from tillsight.queries.tables import query, create_scratch_store, table


def _load_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        table(spark, data_dir, f"shop_{name}")
        for name in ("settings", "files", "records")
    ]


@query
def validate_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against its shop's mapping, column by column."""
    settings, files, _ = _load_inputs(spark, data_dir)
    return shops.validate_mapping(shops.resolve_file_layouts(settings, files))


@query
def mapped_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all shops' records into one canonical table, quarantining malformed records."""
    settings, files, records = _load_inputs(spark, data_dir)
    return ingest_shops(
        create_scratch_store(spark),
        shops.resolve_file_layouts(settings, files),
        records,
    )


@query
def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, data quality issues and date range of each accepted file."""
    settings, files, records = _load_inputs(spark, data_dir)
    layouts = shops.resolve_file_layouts(settings, files)
    return shops.profile_files(layouts, shops.parse_records(layouts, records))


@query
def shop_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts before and after each of a shop's active cleaning rules."""
    settings, files, records = _load_inputs(spark, data_dir)
    lines = shops.select_canonical_lines(
        shops.parse_records(shops.resolve_file_layouts(settings, files), records)
    )
    return shops.shop_cleaning_audit(settings, shops.classify_by_shop(settings, lines))


@query
def shop_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, clean and store all shops' data, and return a summary per shop."""
    return onboard_shops(create_scratch_store(spark), *_load_inputs(spark, data_dir))


@query
def shop_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each onboarded shop's latest week, with its trading days and anomalies to date."""
    store, (settings, files, records) = create_scratch_store(spark), _load_inputs(
        spark, data_dir
    )
    onboard_shops(store, settings, files, records)
    return write_shop_reports(store, settings)
