"""Process multiple shops in one run, each with its own CSV layout and business rules.

Layouts and rules are configuration data joined to the records, so one query plan serves every
shop. ``settings`` has a row per shop, ``files`` a row per delivered file with its header, and
``records`` a row per CSV record. Records are never partitioned by shop or file alone, so one
large shop does not cause partition skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    split,
    try_element_at,
    when,
)

from tillsight.functions import cells
from tillsight.functions.amounts import coalesce_zero
from tillsight.functions.documents import record
from tillsight.operators import cleaning
from tillsight.operators.cleaning import CleaningPolicy, is_return, is_sale
from tillsight.operators.daily import reach, sales_aggregates
from tillsight.operators.ingest import coerce_types
from tillsight.operators.joins import skew_aware_join
from tillsight.schema import LINE_COLUMNS, OPTIONAL_COLUMNS, REQUIRED_COLUMNS

SHOP_KEY = ["shop_id"]


def build_shop_policy() -> CleaningPolicy:
    """Build a cleaning policy parameterized by each row's shop settings columns."""
    return CleaningPolicy.standard(
        prefix=col("cancellation_prefix"),
        product_pattern=when(
            isnotnull("column_map.product_id"), col("product_code_pattern")
        ),
        price_floor=coalesce_zero("price_floor"),
        drop_repeats=coalesce("drop_exact_duplicates", lit(True)),
        drop_guests=coalesce("drop_missing_customer", lit(False)),
    )


def _missing_columns(names: tuple[str, ...]) -> Column:
    return concat_ws(",", *(when(isnull(f"positions.{name}"), name) for name in names))


def resolve_file_layouts(settings: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve the 1-based header position of each canonical column, for files of known shops."""
    header = split("header_text", ",")

    def find_position(name: str) -> Column:
        return nullif(array_position(header, col("column_map")[name]), lit(0)).cast(
            "int"
        )

    return (
        skew_aware_join(files, settings, SHOP_KEY, spread_by="file_id")
        .withColumn("width", array_size(header))
        .withColumn(
            "positions", record(**{name: find_position(name) for name in LINE_COLUMNS})
        )
        .withColumn("missing_required", _missing_columns(REQUIRED_COLUMNS))
        .withColumn("missing_optional", _missing_columns(OPTIONAL_COLUMNS))
        .withColumn("file_accepted", col("missing_required") == "")
    )


def validate_mapping(layouts: DataFrame) -> DataFrame:
    """Report whether each canonical column is present, absent or unmapped in each file."""

    def build_column_status(name: str) -> Column:
        header = col("column_map")[name]
        presence = when(isnotnull(f"positions.{name}"), "present").otherwise("absent")
        return record(
            canonical_column=name,
            shop_id=col("shop_id"),
            source_header=header,
            is_required=name in REQUIRED_COLUMNS,
            status=when(header.isNull(), "unmapped").otherwise(presence),
        )

    column_statuses = array(*map(build_column_status, LINE_COLUMNS))
    return layouts.select("file_id", inline(column_statuses), "file_accepted")


def rejected_files(layouts: DataFrame) -> DataFrame:
    return layouts.filter(~col("file_accepted")).select(
        "file_id", "shop_id", "file_name", "missing_required", "header_text"
    )


def parse_records(layouts: DataFrame, records: DataFrame) -> DataFrame:
    """Parse the non-empty records of accepted files into typed canonical columns.

    Records that cannot be split, or have more fields than the header, are flagged ``malformed``.
    """
    accepted = layouts.filter("file_accepted").select(
        "file_id", "shop_id", "cancellation_prefix", "width", "positions"
    )
    text = col("record_text")

    def extract_field(name: str) -> Column:
        field = try_element_at("fields", col("positions")[name])
        return when(~col("malformed"), cells.unquoted(field))

    return coerce_types(
        skew_aware_join(
            records.filter(text != ""), accepted, ["file_id"], spread_by="record_id"
        )
        # Use a generator (explode) so Spark does not inline the parsing into each dependent filter.
        .withColumn("fields", explode(array(cells.split_record(text))))
        .withColumn(
            "malformed", isnull("fields") | (array_size("fields") > col("width"))
        )
        .withColumns({name: extract_field(name) for name in LINE_COLUMNS})
        .drop("width", "positions", "fields")
    )


def malformed_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter("malformed").select(
        "record_id", "file_id", "shop_id", "record_text"
    )


def select_canonical_lines(parsed: DataFrame) -> DataFrame:
    """Return well-formed records as canonical lines, with their lineage columns."""
    return parsed.filter(~col("malformed")).select(
        "record_id", "file_id", *SHOP_KEY, *LINE_COLUMNS
    )


def profile_files(layouts: DataFrame, parsed: DataFrame) -> DataFrame:
    """Compute record counts and the date range for each accepted file, including empty files."""
    is_well_formed = ~col("malformed")
    file_stats = parsed.groupBy("file_id").agg(
        count_if(is_well_formed).alias("rows_read"),
        count_if(~is_well_formed).alias("malformed_records"),
        count_if(is_well_formed & isnull("invoice_date")).alias("unparsed_dates"),
        F.min("invoice_date").alias("date_min"),
        F.max("invoice_date").alias("date_max"),
        count_if(build_shop_policy().is_cancellation).alias("cancellation_rows"),
    )
    return (
        layouts.filter("file_accepted")
        .join(file_stats, "file_id", "left")
        .select(
            "file_id",
            "shop_id",
            "rows_read",
            "malformed_records",
            "missing_optional",
            "unparsed_dates",
            "date_min",
            "date_max",
            "cancellation_rows",
        )
        .fillna(0)
    )


def classify_by_shop(settings: DataFrame, lines: DataFrame) -> DataFrame:
    """Deduplicate and classify lines per shop, adding ``copies``, ``kind`` and the shop's settings."""
    policy = build_shop_policy()
    shop_lines = skew_aware_join(
        lines.withColumnRenamed("record_id", "row_seq"), settings, SHOP_KEY
    )
    deduplicated = cleaning.deduplicate_lines(shop_lines, policy.drop_repeats, SHOP_KEY)
    return cleaning.with_line_kind(
        skew_aware_join(deduplicated, settings, SHOP_KEY), policy
    )


def shop_cleaning_audit(settings: DataFrame, classified: DataFrame) -> DataFrame:
    """Build the audit of each shop's active cleaning rules, with zeros for shops without data."""
    policy = build_shop_policy()
    counts = settings.join(
        cleaning.count_rows_after_steps(classified, policy, SHOP_KEY), SHOP_KEY, "left"
    )
    return cleaning.build_cleaning_audit(counts, policy, SHOP_KEY).drop("description")


def shop_summary(
    settings: DataFrame, layouts: DataFrame, audit: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one row per shop with its file counts, rows read and metrics of its cleaned ``lines``."""
    file_counts = layouts.groupBy(SHOP_KEY).agg(
        count_if("file_accepted").alias("files_accepted"),
        count_if(~col("file_accepted")).alias("files_rejected"),
    )
    rows_read = audit.groupBy(SHOP_KEY).agg(F.max("rows_before").alias("rows_read"))
    totals = lines.groupBy(SHOP_KEY).agg(
        count_if(is_sale()).alias("sales_rows"),
        count_if(is_return()).alias("returns_rows"),
        *sales_aggregates(),
    )
    revenue_totals = (
        totals.drop("units")
        .withColumn("net_revenue", col("revenue") + col("returns_value"))
        .withColumnRenamed("revenue", "gross_revenue")
    )
    summary = settings.select("shop_id", "currency")
    for metrics in (file_counts, rows_read, revenue_totals, reach(lines, SHOP_KEY)):
        summary = summary.join(metrics, SHOP_KEY, "left")
    return summary.fillna(0)
