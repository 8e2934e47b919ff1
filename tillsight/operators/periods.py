"""Period-over-period sales comparisons. Periods are anchored to the data, not the current date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    when,
)

from tillsight.functions.amounts import (
    delta_pct,
    sum_money,
    coalesce_zero,
    ratio,
    reaches_share,
    rounded_ratio,
    total,
)
from tillsight.functions.dates import invoice_day
from tillsight.functions.documents import record
from tillsight.operators.cleaning import filter_sales_not_null
from tillsight.operators.daily import filter_date_range, get_sales_date_range
from tillsight.settings import ReportSettings

RETURN_RATE = "return_rate_pct"

_TOTAL_COLUMNS = (
    "trading_days",
    "gross_revenue",
    "orders",
    "units",
    "returns_value",
    "active_customers",
)


@dataclass(frozen=True)
class Periods:
    """Periods of ``days`` calendar days counted back from ``last_day``, keyed by end date.

    If ``last_day`` is None (e.g. there are no sales), every period is empty. For a multi-feed
    table, ``by`` lists the columns that identify a feed, including the ``last_day`` column.
    """

    last_day: date | Column | None
    days: int = ReportSettings.period_days
    by: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, lines: DataFrame, settings: ReportSettings = ReportSettings()
    ) -> Periods:
        _, last_day = get_sales_date_range(lines) or (None, None)
        return cls(last_day, settings.period_days)

    def end(self, periods_back: int = 0) -> Column:
        return date_sub(lit(self.last_day).cast("date"), periods_back * self.days)

    def start(self, periods_back: int = 0) -> Column:
        return date_sub(self.end(periods_back), self.days - 1)

    def end_of(self, day: Column) -> Column:
        """Return the end date of the period containing ``day``."""
        return date_add(day, pmod(datediff(self.end(), day), lit(self.days)))

    def lines_in(self, lines: DataFrame, latest: int | None = None) -> DataFrame:
        """Filter to dated lines in the ``latest`` periods (all if None) and add ``period_end``."""
        if self.last_day is None:
            lines = lines.filter(lit(False))
        elif latest is not None and self.by:
            lines = lines.filter(
                invoice_day().between(self.start(latest - 1), self.end())
            )
        elif latest is not None:
            first_day = self.last_day - timedelta(days=latest * self.days - 1)
            lines = filter_date_range(lines, first_day, self.last_day)
        dated_lines = lines.filter(isnotnull("invoice_date"))
        return dated_lines.withColumn("period_end", self.end_of(invoice_day()))


def period_totals(
    daily: DataFrame, lines: DataFrame, periods: Periods, latest: int | None = None
) -> DataFrame:
    """Sum the daily series per period. Distinct customers are non-additive, so are recounted."""
    keys = [*periods.by, "period_end"]
    daily_with_period = daily.withColumn(
        "period_end", periods.end_of(col("trading_day"))
    )
    totals = daily_with_period.groupBy(keys).agg(
        count("*").alias("trading_days"),
        sum_money("revenue").alias("gross_revenue"),
        total("orders").alias("orders"),
        total("units").alias("units"),
        sum_money("returns_value").alias("returns_value"),
    )
    customer_counts = (
        periods.lines_in(filter_sales_not_null(lines), latest)
        .groupBy(keys)
        .agg(count_distinct("customer_id").alias("active_customers"))
    )
    return totals.join(customer_counts, keys)


def _headline_metric_exprs(totals: Column) -> dict[str, Column]:
    """Build a struct per headline metric: ``shown`` for display and ``unrounded`` for deltas."""

    def build_amount_metric(value: Column) -> Column:
        return record(
            shown=F.round(value, 2).cast("double"), unrounded=value.cast("double")
        )

    def build_ratio_metric(
        numerator: Column, denominator: Column, digits: int
    ) -> Column:
        rounded = rounded_ratio(numerator, denominator, digits)
        return record(
            shown=coalesce_zero(rounded),
            unrounded=coalesce_zero(ratio(numerator, denominator)),
        )

    gross = F.round(totals["gross_revenue"], 2)
    returns = F.round(totals["returns_value"], 2)
    return {
        "net_revenue": build_amount_metric(gross + returns),
        "gross_revenue": build_amount_metric(totals["gross_revenue"]),
        "orders": build_amount_metric(totals["orders"]),
        "units": build_amount_metric(totals["units"]),
        "average_order_value": build_ratio_metric(gross, totals["orders"], 2),
        "active_customers": build_amount_metric(totals["active_customers"]),
        "returns_value": build_amount_metric(totals["returns_value"]),
        RETURN_RATE: build_ratio_metric(F.abs(returns) * 100, gross, 1),
    }


def headline_metrics(
    daily: DataFrame,
    lines: DataFrame,
    periods: Periods,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Compute the eight headline metrics for the latest and previous periods, with their deltas.

    ``delta`` is a percent change, except for the return rate, which uses percentage points. It is
    null for ``returns_value`` when the previous value is too small for a meaningful percentage.
    """

    def aggregate_period(periods_back: int) -> Column:
        in_period = col("period_end") == periods.end(periods_back)
        return record(
            **{name: total(when(in_period, col(name))) for name in _TOTAL_COLUMNS}
        )

    current = _headline_metric_exprs(col("this"))
    previous = _headline_metric_exprs(col("last"))
    metrics = [
        record(metric=name, now=current[name], before=previous[name])
        for name in current
    ]
    change = col("now.unrounded") - col("before.unrounded")
    has_sufficient_baseline = reaches_share(
        F.abs("last.returns_value"),
        F.round("this.gross_revenue", 2),
        settings.returns_base_share,
    )
    delta = when(col("metric") == RETURN_RATE, change).when(
        (col("metric") != "returns_value") | has_sufficient_baseline,
        100 * ratio(change, F.abs("before.unrounded")),
    )
    return (
        period_totals(daily, lines, periods, latest=2)
        .groupBy(*periods.by)
        .agg(aggregate_period(0).alias("this"), aggregate_period(1).alias("last"))
        .select("*", inline(array(*metrics)))
        .select(
            *periods.by,
            "metric",
            col("now.shown").alias("current_value"),
            col("before.shown").alias("previous_value"),
            # The inner round removes floating-point error so that halfway values round correctly.
            F.round(F.round(delta, 9), 1).alias("delta"),
            periods.start().alias("period_start"),
            periods.end().alias("period_end"),
            "this.trading_days",
            col("last.trading_days").alias("previous_trading_days"),
        )
    )


def headline_history(daily: DataFrame, lines: DataFrame, periods: Periods) -> DataFrame:
    """Return headline totals for every period since the first sale, including empty periods."""
    window = Window.orderBy("period_end")
    next_period_end = coalesce(lead("period_end").over(window), periods.end(-1))
    offsets = sequence(
        lit(0), datediff(next_period_end, "period_end") - 1, lit(periods.days)
    )
    has_sales = col("offset") == 0
    net = col("net_revenue")
    # Fill gaps: each period with sales also generates the empty periods before the next one.
    return (
        period_totals(daily, lines, periods)
        .withColumn("offsets", offsets)
        .withColumn("offset", explode("offsets"))
        .select(
            date_add("period_end", "offset").alias("period_end"),
            *(
                coalesce_zero(when(has_sales, col(name))).alias(name)
                for name in _TOTAL_COLUMNS
            ),
        )
        .withColumns(
            {name: F.round(name, 2) for name in ("gross_revenue", "returns_value")}
        )
        .withColumn("net_revenue", col("gross_revenue") + col("returns_value"))
        .withColumn("net_delta_pct", delta_pct(net, lag(net).over(window)))
    )


def anomalies_in_period(anomalies: DataFrame, periods: Periods) -> DataFrame:
    """Return the anomalous days in the latest period, with values rounded for the report."""
    return anomalies.filter(
        col("trading_day").between(periods.start(), periods.end())
    ).select(
        *periods.by,
        "trading_day",
        "direction",
        *(
            F.round(name, 2).alias(name)
            for name in ("revenue", "expected_revenue", "z_score")
        ),
    )
