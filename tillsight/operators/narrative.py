"""Build the period report as a single nested row and generate its narrative summary.

A summary may only use metrics from that row. Metrics distorted by a dominant order are removed
before any text is generated, which is more reliable than instructing the writer to ignore them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    current_timestamp,
    format_string,
    isnotnull,
    lit,
    map_filter,
    map_from_entries,
    size,
    sort_array,
    struct,
    when,
)

from tillsight.functions.documents import (
    as_sorted_array,
    as_struct,
    collect_sorted_structs,
    record,
    combine_aggregates,
)
from tillsight.functions.labels import (
    NOT_AVAILABLE,
    money_text,
    format_signed_change,
    format_whole_units,
)
from tillsight.operators.concentration import order_concentration
from tillsight.operators.joins import skew_aware_join
from tillsight.operators.movers import DECLINING, GAINING, top_movers
from tillsight.operators.periods import (
    RETURN_RATE,
    Periods,
    anomalies_in_period,
    headline_metrics,
)
from tillsight.operators.risk import top_at_risk
from tillsight.runtime import run_concurrently, materialize
from tillsight.settings import Settings

TOP_GAINERS = "top_products_gaining"

# Metrics distorted by a dominant order. Gross revenue stays in the summary to explain that order.
WITHHELD_METRICS = (
    "units",
    "average_order_value",
    "returns_value",
    RETURN_RATE,
    TOP_GAINERS,
)
DISTORTED_METRICS = ("gross_revenue", *WITHHELD_METRICS)


def _annotate_concentration(concentration: DataFrame) -> DataFrame:
    note = when(
        col("likely_cancelled"),
        "One order dominates gross revenue, and a return mirrors it. Go by net revenue.",
    ).when(
        col("flagged"),
        "One order dominates gross revenue. The affected metrics say little about ordinary trade.",
    )
    affected_metrics = when(col("flagged"), lit(list(DISTORTED_METRICS)))
    return concentration.withColumns({"affects": affected_metrics, "note": note})


def build_period_report(
    lines: DataFrame,
    daily: DataFrame,
    anomalies: DataFrame,
    settings: Settings = Settings(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the latest period's report as one row, or one row per feed when grouped with ``by``.

    Each feed's periods are anchored to its own last trading day.
    """
    report_settings = settings.report
    last_days = daily.groupBy(*by).agg(F.max("trading_day").alias("last_day"))
    if by:
        last_days = materialize(last_days)
        periods = Periods(
            col("last_day"), report_settings.period_days, (*by, "last_day")
        )
        lines = skew_aware_join(lines, last_days, by)
        daily = skew_aware_join(daily, last_days, by, spread_by="trading_day")
        anomalies = skew_aware_join(anomalies, last_days, by, spread_by="trading_day")
    else:
        periods = Periods(last_days.first().last_day, report_settings.period_days)

    def build_period_struct(periods_back: int, trading_days_col: str) -> Column:
        return record(
            start=periods.start(periods_back),
            end=periods.end(periods_back),
            days=periods.days,
            trading_days=F.max(trading_days_col),
        )

    def build_headline_section() -> DataFrame:
        metric_values = record(
            current=col("current_value"),
            previous=col("previous_value"),
            delta=col("delta"),
        )
        return materialize(
            headline_metrics(daily, lines, periods, report_settings)
            .groupBy(*periods.by)
            .agg(
                build_period_struct(0, "trading_days").alias("period"),
                build_period_struct(1, "previous_trading_days").alias(
                    "previous_period"
                ),
                map_from_entries(collect_sorted_structs("metric", metric_values)).alias(
                    "headline"
                ),
            )
        )

    def build_list_section(name: str, df: DataFrame) -> DataFrame:
        entry_columns = df.drop(*periods.by, "period_end", "mover_list").columns
        return df.groupBy(*periods.by).agg(
            collect_sorted_structs(*entry_columns).alias(name)
        )

    headline, concentration, movers = run_concurrently(
        lines.sparkSession,
        build_headline_section,
        lambda: materialize(
            _annotate_concentration(
                order_concentration(lines, periods, report_settings)
            )
        ),
        lambda: materialize(top_movers(lines, periods, report_settings, latest=1)),
    )
    largest_order = struct(*concentration.drop(*periods.by).columns).alias(
        "order_concentration"
    )
    list_sections = {
        "anomalies_in_period": anomalies_in_period(anomalies, periods),
        TOP_GAINERS: movers.filter(col("mover_list") == GAINING),
        "top_products_declining": movers.filter(col("mover_list") == DECLINING),
    }
    report = combine_aggregates(
        periods.by,
        headline,
        concentration.select(*periods.by, largest_order),
        *(build_list_section(name, df) for name, df in list_sections.items()),
    )
    return report.withColumns(
        {name: coalesce(name, array()) for name in list_sections}
    ).select(
        *by,
        current_timestamp().alias("generated_at"),
        lit(settings.currency).alias("currency"),
        *report.drop(*periods.by).columns,
    )


def with_customer_risk(
    report: DataFrame, ranking: DataFrame, summary: DataFrame, top_n: int = 5
) -> DataFrame:
    """Add the one-row risk summary and the highest-value at-risk customers to the report."""
    top_customers = as_sorted_array(top_at_risk(ranking, top_n), "position")
    section = as_struct(summary).withField("top_at_risk", top_customers)
    return report.withColumn("customer_risk", section)


def _is_withheld(metric: Column, concentration: Column) -> Column:
    return concentration["flagged"] & metric.isin(*WITHHELD_METRICS)


def withhold_distorted_metrics(report: DataFrame) -> DataFrame:
    """Remove distorted metrics before text generation and list their names in ``withheld``."""
    concentration = col("order_concentration")
    return report.withColumns(
        {
            "headline": map_filter(
                "headline", lambda name, _: ~_is_withheld(name, concentration)
            ),
            TOP_GAINERS: F.filter(TOP_GAINERS, lambda _: ~concentration["flagged"]),
            "withheld": when(concentration["flagged"], lit(list(WITHHELD_METRICS))),
        }
    )


def narrative_metrics(
    headline: DataFrame, concentration: DataFrame, movers: DataFrame
) -> DataFrame:
    """Format headline metrics and top gainers as text, or null if withheld for a dominant order."""
    is_rate = col("metric") == RETURN_RATE
    value = col("current_value")
    delta = col("delta")
    formatted_metrics = headline.select(
        "metric",
        when(is_rate, format_string("%.1f%%", value)).otherwise(
            format_whole_units(value)
        ),
        when(is_rate, format_signed_change(delta, " pp")).otherwise(
            format_signed_change(delta)
        ),
    )
    sorted_products = sort_array(collect_list(struct("position", "product_id")))
    gainers = movers.filter(col("mover_list") == GAINING).agg(
        lit(TOP_GAINERS),
        array_join(sorted_products["product_id"], ","),
        lit(NOT_AVAILABLE),
    )
    is_withheld = _is_withheld(col("metric"), col("order"))
    return (
        formatted_metrics.union(gainers)
        .toDF("metric", "value_text", "delta_text")
        .withColumn("order", as_struct(concentration.select("flagged", "invoice")))
        .select(
            "metric",
            is_withheld.alias("withheld"),
            when(is_withheld, col("order.invoice")).alias("distorted_by"),
            *(
                when(~is_withheld, col(name)).alias(name)
                for name in ("value_text", "delta_text")
            ),
        )
    )


def net_direction() -> Column:
    """Return the direction of a report's net revenue change, or null if there is no baseline."""
    change = col("headline.net_revenue.delta")
    return (
        when(change > 0, "up").when(change < 0, "down").when(change == 0, "unchanged")
    )


def _format_count(count: Column, noun: str) -> Column:
    return concat(
        format_whole_units(count), when(count == 1, f" {noun}").otherwise(f" {noun}s")
    )


def narrative_text() -> Column:
    """Render a report row as a templated summary, without causal claims or forecasts."""
    format_money = partial(money_text, currency=col("currency"))
    concentration = col("order_concentration")
    risk = col("customer_risk")
    change = col("headline.net_revenue.delta")
    anomaly_count = size("anomalies_in_period")

    def get_current_value(metric: str) -> Column:
        return col(f"headline.{metric}.current")

    def format_if(condition: Column, template: str, *values: Column) -> Column:
        return when(condition, format_string(template, *values))

    def concat_non_null(*parts: Column | str) -> Column:
        return concat_ws("", *map(lit, parts))

    dates = col("period.start").cast("string"), col("period.end").cast("string")
    share = risk["share_of_ttm_revenue_pct"]
    return concat_non_null(
        "The period",
        format_if(isnotnull("period.end"), " from %s to %s", *dates),
        format_string(
            " closed with %s in net revenue",
            format_money(get_current_value("net_revenue")),
        ),
        format_if(
            change != 0,
            ", %s %.1f%% from the period before",
            net_direction(),
            F.abs(change),
        ),
        format_if(change == 0, ", unchanged from the period before"),
        ". ",
        format_if(
            concentration["flagged"],
            "Of %s in gross revenue, %s (%.1f%%) came from one order, %s. ",
            format_money(get_current_value("gross_revenue")),
            format_money(concentration["revenue"]),
            concentration["largest_order_share_pct"],
            when(
                concentration["likely_cancelled"], "which was likely cancelled"
            ).otherwise("which does not appear to have been cancelled"),
        ),
        format_string(
            "The business took %s from %s. ",
            _format_count(get_current_value("orders"), "order"),
            _format_count(get_current_value("active_customers"), "active customer"),
        ),
        format_if(
            anomaly_count > 0,
            "Revenue was anomalous on %s. ",
            _format_count(anomaly_count, "day"),
        ),
        format_string(
            "The churn ranking flags %s as at risk, who spent %s in the past year",
            _format_count(risk["at_risk_customers"], "customer"),
            format_money(risk["revenue_at_risk_ttm"]),
        ),
        format_if(
            share.isNotNull(),
            ", or %.2f%% of the revenue from all scored customers",
            share,
        ),
        ".",
    )
