"""Streaming jobs for customer profiles and win-back detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, explode, isnotnull, when

from tillsight.functions.amounts import sum_money
from tillsight.functions.dates import date_array, invoice_day
from tillsight.operators import scoring_runs
from tillsight.operators.cleaning import is_return, is_sale
from tillsight.operators.joins import skew_aware_join, bloom_prefilter
from tillsight.runtime import materialize
from tillsight.settings import Settings
from tillsight.sources.keyed_table import KeyedTable
from tillsight.streaming.job import StreamJob
from tillsight.streaming.sightings import is_facet


class CustomerState(StreamJob):
    """Maintains a running purchase profile for each customer.

    Guests share one stored row, used only to determine the latest sale time. ``lapsed`` is computed
    at read time, so inactive customers' rows do not need rewriting as time passes.
    """

    @property
    def profiles(self) -> KeyedTable:
        sums = dict.fromkeys(
            ("frequency", "n_lines", "monetary", "returns_value"), F.sum
        )
        aggregators = {"first_purchase": F.min, "last_purchase": F.max, **sums}
        return self.keyed_table("profiles", ["customer_id"], aggregators)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(self.policy.keeps & isnotnull("invoice_date"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sold_at = when(is_sale(), col("invoice_date"))
        first_occurrences = self.sighted(
            batch_df, batch_id, order=["transaction_id", "customer_id"]
        )
        deltas = first_occurrences.groupBy("customer_id").agg(
            F.min(sold_at).alias("first_purchase"),
            F.max(sold_at).alias("last_purchase"),
            count_if(is_facet("order")).alias("frequency"),
            count_if(is_sale()).alias("n_lines"),
            sum_money(when(is_sale(), col("line_revenue"))).alias("monetary"),
            sum_money(when(is_return(), col("line_revenue"))).alias("returns_value"),
        )
        self.profiles.upsert(deltas, batch_id)

    def result(self) -> DataFrame:
        profiles = self.profiles.read()
        latest_sale = profiles.agg(F.max("last_purchase")).scalar()
        churn_window = timedelta(days=self.settings.snapshots.churn_window_days)
        return profiles.dropna(subset=["customer_id", "last_purchase"]).withColumns(
            {
                "returns_value": F.abs("returns_value"),
                "lapsed": col("last_purchase") + churn_window <= latest_sale,
            }
        )


class Winbacks(StreamJob):
    """Detects at-risk customers who buy again within the churn window of the run that flagged them.

    Few sales are win-backs, so nearly all others are filtered out before they reach the
    deduplication state. Each batch adds only its own deltas to the stored aggregates.
    """

    keys = ["snapshot_date", "customer_id"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scores: DataFrame,
        settings: Settings = Settings(),
    ) -> None:
        super().__init__(spark, folder, settings)
        at_risk_df = scoring_runs.filter_at_risk_by_run(
            scores, settings.model.at_risk_share
        )
        self._flagged = materialize(at_risk_df.select(*self.keys))
        self._runs = scoring_runs.get_run_dates(self._flagged)

    @property
    def winbacks(self) -> KeyedTable:
        aggregators = {"first_purchase": F.min, "orders": F.sum, "revenue": F.sum}
        return self.keyed_table("winbacks", self.keys, aggregators)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        window_days = self.settings.snapshots.churn_window_days
        active_run_dates = F.filter(
            date_array(self._runs),
            lambda run_date: datediff(invoice_day(), run_date).between(
                0, window_days - 1
            ),
        )
        sales = (
            stream_df.filter(self.policy.keeps & ~self.policy.is_cancellation)
            .filter(isnotnull("customer_id"))
            .withColumn("snapshot_date", explode(active_run_dates))
        )
        return bloom_prefilter(sales, self._flagged, self.keys)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        first_occurrences = self.sighted(
            materialize(batch_df), batch_id, order=["transaction_id", *self.keys]
        )
        purchases = skew_aware_join(
            first_occurrences, self._flagged, self.keys, "left_semi", "transaction_id"
        )
        deltas = purchases.groupBy(*self.keys).agg(
            F.min("invoice_date").alias("first_purchase"),
            count_if(is_facet("order")).alias("orders"),
            sum_money("line_revenue").alias("revenue"),
        )
        self.winbacks.upsert(deltas, batch_id)

    def result(self) -> DataFrame:
        return self.winbacks.read()
