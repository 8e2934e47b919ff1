"""Detect daily revenue anomalies against a rolling baseline of preceding trading days.

Each series has at most one row per calendar day, so window partitions stay small regardless of
transaction volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_prepend,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lag,
    lit,
    row_number,
    signum,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tillsight.settings import AnomalySettings

SPIKE = "spike"
DROP = "drop"

ALERT_COLUMNS = (
    "trading_day",
    "revenue",
    "expected_revenue",
    "z_score",
    "direction",
    "deviation",
    "orders",
)

# Keeps floating-point noise from flagging a day that lies exactly on the threshold.
_Z_SCORE_EPSILON = 1e-10


def _z_score(revenue: Column, expected: Column, stddev: Column) -> Column:
    """Compute the z-score.

    If ``stddev`` is 0, return signed infinity when revenue differs from ``expected``, else null.
    """
    deviation = revenue - expected
    return when(stddev > 0, deviation / stddev).when(
        deviation != 0, signum(deviation) * float("inf")
    )


def _is_anomaly(z_score: Column, settings: AnomalySettings) -> Column:
    return coalesce(
        F.abs(z_score) > settings.z_threshold + _Z_SCORE_EPSILON, lit(False)
    )


def anomaly_direction() -> Column:
    return when(col("revenue") > col("expected_revenue"), SPIKE).otherwise(DROP)


def rolling_baseline(
    series: DataFrame,
    group_cols: Sequence[str] = (),
    settings: AnomalySettings = AnomalySettings(),
) -> DataFrame:
    """Add each day's expected revenue, baseline standard deviation, z-score and anomaly flag.

    The baseline window excludes the current day.
    """
    day_window = Window.partitionBy(*group_cols).orderBy("trading_day")
    baseline_window = day_window.rowsBetween(-settings.window_days, -1)
    value = col("_value")
    stddev = col("baseline_std")
    has_min_history = row_number().over(day_window) > settings.min_days
    # Averaging identical doubles can add rounding error, so use the previous value if stddev is 0.
    expected = when(stddev == 0, col("_previous")).when(stddev > 0, col("_mean"))
    z_score = _z_score(value, expected, stddev)
    return (
        series.withColumn("_value", col("revenue").cast("double"))
        .withColumns(
            {
                "_previous": lag(value).over(day_window),
                "_mean": avg(value).over(baseline_window),
                "baseline_std": when(
                    has_min_history, stddev_samp(value).over(baseline_window)
                ),
            }
        )
        .select(
            *series.columns,
            expected.alias("expected_revenue"),
            stddev,
            z_score.alias("z_score"),
            _is_anomaly(z_score, settings).alias("is_anomaly"),
        )
    )


def select_anomalous_days(baseline: DataFrame) -> DataFrame:
    """Filter to anomalous days and add their direction and deviation from expected revenue."""
    deviation = col("revenue").cast("double") - col("expected_revenue")
    return baseline.filter("is_anomaly").withColumns(
        {"direction": anomaly_direction(), "deviation": deviation}
    )


def revenue_anomalies(baseline: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return revenue alerts for the whole business, or per group if ``group_cols`` is given."""
    return select_anomalous_days(baseline).select(*group_cols, *ALERT_COLUMNS)


def detect_anomalies_by_key(
    series: DataFrame, key: str, settings: AnomalySettings = AnomalySettings()
) -> DataFrame:
    """Detect anomalies for each ``key``, such as a region or product, against its own history."""
    return select_anomalous_days(rolling_baseline(series, [key], settings)).select(
        key, "trading_day", "revenue", "expected_revenue", "z_score", "direction"
    )


def anomaly_summary(baseline: DataFrame) -> DataFrame:
    is_anomaly = col("is_anomaly")
    return baseline.agg(
        count_if(is_anomaly).alias("n_anomalies"),
        count_if(is_anomaly & (anomaly_direction() == SPIKE)).alias("n_spikes"),
        count_if(is_anomaly & (anomaly_direction() == DROP)).alias("n_drops"),
        count("z_score").alias("days_evaluated"),
    )


def detect_anomalies_sequentially(
    series: DataFrame, key: str, settings: AnomalySettings = AnomalySettings()
) -> DataFrame:
    """Detect anomalies, excluding earlier ones from the baseline so they cannot mask later ones.

    Each result depends on the previous results, which a window frame cannot express. Each series is
    therefore collected into an array with one entry per trading day and folded in date order.
    """
    initial_state = struct(array().alias("recent"), array().alias("flagged")).cast(
        "struct<recent: array<double>, flagged: array<struct<"
        "trading_day: date, revenue: double, baseline_days: bigint, expected_revenue: double>>>"
    )

    def update_state(state: Column, day: Column, baseline: Column) -> Column:
        z_score = _z_score(day["revenue"], baseline["mean"], baseline["spread"])
        is_anomaly = (baseline["days"] >= settings.min_days) & _is_anomaly(
            z_score, settings
        )
        alert = struct(
            day["trading_day"].alias("trading_day"),
            day["revenue"].alias("revenue"),
            baseline["days"].cast("long").alias("baseline_days"),
            baseline["mean"].alias("expected_revenue"),
        )

        def build_state(revenue: Column, alerts: Column) -> Column:
            recent = F.slice(
                array_prepend(state["recent"], revenue), 1, settings.window_days
            )
            return struct(recent.alias("recent"), alerts.alias("flagged"))

        # Store an anomalous day as null so it still counts toward the window length.
        masked_state = build_state(
            lit(None).cast("double"), array_append(state["flagged"], alert)
        )
        return when(is_anomaly, masked_state).otherwise(
            build_state(day["revenue"], state["flagged"])
        )

    def evaluate_day(state: Column, day: Column) -> Column:
        return aggregate(
            array_compact(state["recent"]),
            _initial_moments(),
            _update_moments,
            lambda moments: update_state(state, day, _with_stddev(moments)),
        )

    day_struct = struct("trading_day", col("revenue").cast("double").alias("revenue"))
    return (
        series.groupBy(key)
        .agg(sort_array(collect_list(day_struct)).alias("days"))
        .select(key, inline(aggregate("days", initial_state, evaluate_day)["flagged"]))
        .withColumn("direction", anomaly_direction())
    )


def _initial_moments() -> Column:
    return struct(
        lit(0).alias("days"), lit(0.0).alias("mean"), lit(0.0).alias("squares")
    )


def _update_moments(moments: Column, value: Column) -> Column:
    """Apply Welford's update, which gives an exact mean and zero variance for identical values."""
    n_days = moments["days"] + 1
    delta = value - moments["mean"]
    mean = moments["mean"] + delta / n_days
    sum_of_squares = moments["squares"] + delta * (value - mean)
    return struct(
        n_days.alias("days"), mean.alias("mean"), sum_of_squares.alias("squares")
    )


def _with_stddev(moments: Column) -> Column:
    variance = try_divide(moments["squares"], moments["days"] - 1)
    return moments.withField("spread", sqrt(variance))
