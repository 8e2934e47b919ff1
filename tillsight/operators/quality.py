"""Data quality metrics for a feed. ``classified`` is the output of ``cleaning.classify_lines``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from tillsight.functions.amounts import (
    sum_money,
    coalesce_zero,
    percent,
    rounded_ratio,
    total,
)
from tillsight.functions.dates import invoice_day, month_label
from tillsight.functions.documents import record
from tillsight.operators.cleaning import CleaningPolicy, is_return, is_sale
from tillsight.operators.ingest import ColumnMap
from tillsight.schema import LINE_COLUMNS

SALE_COLUMNS = (*LINE_COLUMNS, "line_revenue", "has_customer_id")


def _copy_count(lines: DataFrame) -> Column:
    return col("copies") if "copies" in lines.columns else lit(1)


def profile_feed(
    lines: DataFrame, policy: CleaningPolicy | None = None, *extra_aggs: Column
) -> DataFrame:
    """Return a one-row profile of the input, computing any ``extra_aggs`` in the same pass.

    Accepts ingested lines, or deduplicated lines with a ``copies`` column.
    """
    policy = policy or CleaningPolicy.of()
    copies = _copy_count(lines)
    return lines.agg(
        total(copies).alias("rows_read"),
        total(when(isnull("invoice_date"), copies)).alias("unparsed_dates"),
        F.min("invoice_date").alias("date_min"),
        F.max("invoice_date").alias("date_max"),
        total(when(policy.is_cancellation, copies)).alias("cancellation_rows"),
        *extra_aggs,
    )


def column_mapping_stats(
    lines: DataFrame, mapping: ColumnMap, header: Sequence[str]
) -> Column:
    """Build an aggregate of each canonical column's source header and null rate after casting.

    A column mapped to the wrong header shows up as almost entirely null.
    """
    copies = _copy_count(lines)

    def build_column_stats(name: str) -> Column:
        source = mapping.get(name)
        null_count = when(lit(source in header), total(when(isnull(name), copies)))
        return record(
            canonical_column=name,
            source_header=lit(source).cast("string"),
            status=(
                "present" if source in header else "absent" if source else "unmapped"
            ),
            rows_read=total(copies),
            null_rows=null_count,
            null_rate=rounded_ratio(null_count, total(copies), 4),
        )

    return array(*map(build_column_stats, LINE_COLUMNS))


def quality_kpis(classified: DataFrame, *by: Column | str) -> DataFrame:
    """Compute row retention and revenue KPIs after cleaning, overall or per group."""

    def when_sale(name: str) -> Column:
        return when(is_sale(), col(name))

    gross = col("gross_revenue")
    returns = col("returns_value")
    return (
        classified.groupBy(*by)
        .agg(
            total("copies").alias("rows_read"),
            total(col("copies") - 1).alias("repeated_rows"),
            count_if(is_sale()).alias("sales_rows"),
            count_if(is_return()).alias("returns_rows"),
            sum_money(when_sale("line_revenue")).alias("gross_revenue"),
            sum_money(when(is_return(), col("line_revenue"))).alias("returns_value"),
            count_distinct(when_sale("transaction_id")).alias("orders"),
            count_distinct(when_sale("customer_id")).alias("customers"),
            count_distinct(when_sale("product_id")).alias("products"),
            count_if(when_sale("has_customer_id")).alias("identified_rows"),
        )
        .withColumns(
            {
                "gross_revenue": F.round(gross, 2),
                "returns_value": F.round(returns, 2),
                "retention_pct": coalesce_zero(percent("sales_rows", "rows_read", 2)),
                "return_rate_pct": coalesce_zero(percent(F.abs(returns), gross, 2)),
                "net_revenue": F.round(gross + returns, 2),
                "rows_with_customer_pct": coalesce_zero(
                    percent("identified_rows", "sales_rows", 2)
                ),
            }
        )
        .drop("identified_rows")
    )


def monthly_quality_kpis(classified: DataFrame) -> DataFrame:
    """Compute quality KPIs per month to show when a feed degraded."""
    return (
        quality_kpis(classified, trunc(invoice_day(), "month").alias("invoice_month"))
        .withColumn("invoice_month", month_label("invoice_month"))
        .drop("net_revenue", "rows_with_customer_pct")
    )


def null_rates(classified: DataFrame) -> DataFrame:
    """Compute each column's null rate over all rows and over sales, ranked highest first."""
    stages = {
        "ingested": (LINE_COLUMNS, col("copies")),
        "cleaned": (SALE_COLUMNS, when(is_sale(), 1)),
    }
    counts = [
        record(
            stage=stage,
            column_name=name,
            null_rows=total(when(isnull(name), weight)),
            stage_rows=total(weight),
        )
        for stage, (names, weight) in stages.items()
        for name in names
    ]
    rank_window = Window.partitionBy("stage").orderBy(desc("null_rate"), "column_name")
    return (
        classified.agg(array(*counts).alias("counts"))
        .select(inline("counts"))
        .withColumn("null_rate", rounded_ratio("null_rows", "stage_rows", 4))
        .withColumn("position", row_number().over(rank_window))
        .drop("stage_rows")
    )


def revenue_reconciliation(lines: DataFrame) -> DataFrame:
    """Split net revenue into six buckets that explain why the published totals differ.

    The daily series excludes undated lines and returns on days without sales. The regional series
    also excludes sales without a region.
    """
    category_filters = {
        "placed": is_sale() & isnotnull("region"),
        "unplaced": is_sale() & isnull("region"),
        "sold": is_sale(),
        "returned": is_return(),
    }
    daily_totals = lines.groupBy(invoice_day().alias("day")).agg(
        *(
            struct(
                count_if(condition).alias("lines"),
                F.sum(when(condition, col("line_revenue"))).alias("revenue"),
            ).alias(category)
            for category, condition in category_filters.items()
        )
    )
    has_date = isnotnull("day")
    has_sales = col("sold.lines") > 0
    buckets = {
        "sales_undated": ("sold", ~has_date),
        "sales_without_region": ("unplaced", has_date),
        "sales_with_region": ("placed", has_date),
        "returns_undated": ("returned", ~has_date),
        "returns_on_trading_days": ("returned", has_date & has_sales),
        "returns_on_other_days": ("returned", has_date & ~has_sales),
    }
    bucket_aggs = [
        struct(
            lit(bucket).alias("bucket"),
            total(when(condition, col(category)["lines"])).alias("line_count"),
            sum_money(when(condition, col(category)["revenue"])).alias("revenue"),
        )
        for bucket, (category, condition) in buckets.items()
    ]
    return daily_totals.agg(array(*bucket_aggs).alias("buckets")).select(
        inline("buckets")
    )
