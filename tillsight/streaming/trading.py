"""Streaming sales metrics and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, struct, trunc

from tillsight.functions.amounts import sum_money
from tillsight.functions.dates import invoice_day
from tillsight.operators import anomalies, concentration
from tillsight.operators.concentration import REGION_WEEK_KEYS
from tillsight.operators.joins import bloom_prefilter
from tillsight.runtime import cached, materialize
from tillsight.sources.keyed_table import DELETED_COLUMN, KeyedTable
from tillsight.streaming.job import StreamJob
from tillsight.streaming.sightings import is_facet


class DailyMetrics(StreamJob):
    """Maintains revenue, units and exact order and customer counts per trading day."""

    keys = ["trading_day"]

    @property
    def figures(self) -> KeyedTable:
        aggregators = dict.fromkeys(("revenue", "orders", "units", "customers"), F.sum)
        return self.keyed_table("figures", self.keys, aggregators)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(self.policy.keeps & ~self.policy.is_cancellation)
            .withColumn("trading_day", invoice_day())
            .dropna(subset=self.keys)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        facets = {
            "order": [*self.keys, "transaction_id"],
            "customer": [*self.keys, "customer_id"],
        }
        first_occurrences = self.sighted(batch_df, batch_id, **facets)
        deltas = first_occurrences.groupBy(*self.keys).agg(
            sum_money("line_revenue").alias("revenue"),
            count_if(is_facet("order")).alias("orders"),
            F.sum("quantity").alias("units"),
            count_if(is_facet("customer")).alias("customers"),
        )
        self.figures.upsert(deltas, batch_id)

    def result(self) -> DataFrame:
        return self.figures.read()


class DailyByRegion(DailyMetrics):
    """Maintains the daily metrics per trading day and region."""

    keys = ["trading_day", "region"]


class AnomalyAlerts(DailyMetrics):
    """Raises revenue alerts, and updates or retracts them as late data changes the metrics.

    A late line also shifts the baselines of later days, so each batch re-evaluates all daily
    metrics. That table has just one row per day, and only changed alerts are written.
    """

    @property
    def alerts(self) -> KeyedTable:
        return self.keyed_table("alerts", self.keys)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        baseline = anomalies.rolling_baseline(
            self.figures.read(), settings=self.settings.anomaly
        )
        changes = anomalies.revenue_anomalies(baseline)
        if self.alerts.version(before=batch_id) is not None:
            details = struct(*changes.drop(*self.keys).columns)
            previous_alerts = self.alerts.read(before=batch_id).select(
                *self.keys, details.alias("earlier")
            )
            changes = (
                changes.join(previous_alerts, self.keys, "full")
                .filter(~details.eqNullSafe(col("earlier")))
                .select(*changes.columns, isnull("direction").alias(DELETED_COLUMN))
            )
        self.alerts.upsert(changes, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class ConcentrationAlerts(StreamJob):
    """Detects dominant orders and their cancellations per region and calendar week.

    Invoice totals are partitioned by the month in which their week starts. Each batch reads only
    the affected partitions and re-evaluates only the affected region-weeks.
    """

    @property
    def invoices(self) -> KeyedTable:
        keys = ["month", "week_start", "region", "kind", "transaction_id"]
        return self.keyed_table(
            "invoice_totals", keys, {"revenue": F.sum}, partition_by=keys[:1]
        )

    @property
    def weeks(self) -> KeyedTable:
        return self.keyed_table("weeks", REGION_WEEK_KEYS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(self.policy.keeps).dropna(
            subset=["region", "invoice_date"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = self.sighted(batch_df, batch_id)
        deltas = concentration.invoice_totals(
            concentration.with_region_week(lines), REGION_WEEK_KEYS
        )
        with cached(deltas):
            self.invoices.upsert(
                deltas.withColumn("month", trunc("week_start", "month")), batch_id
            )
            affected_keys = materialize(deltas.select(REGION_WEEK_KEYS).distinct())
        weeks = [
            row.week_start
            for row in affected_keys.select("week_start").distinct().collect()
        ]
        months = {week.replace(day=1) for week in weeks}
        candidate_invoices = self.invoices.read().filter(
            col("month").isin(months) & col("week_start").isin(weeks)
        )
        totals = bloom_prefilter(candidate_invoices, affected_keys, REGION_WEEK_KEYS)
        concentration_df = concentration.regional_concentration(
            totals, self.settings.report
        )
        self.weeks.upsert(concentration_df, batch_id)

    def result(self) -> DataFrame:
        return self.weeks.read()
