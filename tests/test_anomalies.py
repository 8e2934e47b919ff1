from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from math import inf
from statistics import mean, variance

from tests.helpers import (
    assert_same_rows,
    cleaned,
    create_df,
    line,
    run_sql,
    collect_sorted_tuples,
)
from tillsight.operators import anomalies, daily
from tillsight.queries import trading, trading_sql

SCHEMA = "region string, trading_day date, revenue decimal(18,4)"


def make_revenue_rows(region, revenues):
    return [
        (region, date(2024, 1, 1) + timedelta(days=3 * index), Decimal(str(revenue)))
        for index, revenue in enumerate(revenues)
    ]


def collect_anomaly_results(spark, revenues):
    baseline_df = anomalies.rolling_baseline(
        create_df(spark, make_revenue_rows("", revenues), SCHEMA)
    )
    return [
        (row.z_score, row.is_anomaly)
        for row in baseline_df.orderBy("trading_day").collect()
    ]


def reference_iterative_anomalies(daily_rows):
    history, anomaly_rows = defaultdict(list), []
    for region, day, amount in sorted(daily_rows):
        revenue = Fraction(str(amount))
        baseline = [value for value in history[region][-28:] if value is not None]
        deviation = revenue - mean(baseline) if len(baseline) >= 14 else 0
        is_anomaly = deviation != 0 and deviation**2 > Fraction(25, 4) * variance(
            baseline
        )
        history[region].append(None if is_anomaly else revenue)
        if is_anomaly:
            direction = "spike" if deviation > 0 else "drop"
            metrics = float(revenue), len(baseline), float(mean(baseline))
            anomaly_rows.append((region, day, *metrics, direction))
    return anomaly_rows


def test_zero_variance_baseline_flags_only_nonzero_deviations(spark):
    results = collect_anomaly_results(spark, [0.1] * 15 + [0.2])
    assert results == [(None, False)] * 15 + [(inf, True)]
    assert collect_anomaly_results(spark, [0.1] * 14 + [0.05])[-1] == (-inf, True)


def test_detection_requires_fourteen_prior_trading_days(spark):
    assert collect_anomaly_results(spark, [1, 2] * 6 + [1, 900])[-1] == (None, False)


def test_anomaly_threshold_is_exclusive(spark):
    baseline = [0.1] * 15 + [1.7]
    assert collect_anomaly_results(spark, [*baseline, 1.2])[-1][1] is False
    assert collect_anomaly_results(spark, [*baseline, 1.2001])[-1][1] is True


def test_daily_series_excludes_return_only_days_and_undated_sales(spark):
    lines_df = cleaned(
        spark,
        line(time="2024-01-01 23:59"),
        line(time=None),
        line(invoice="C1", time="2024-01-01 00:00", quantity=-3),
        line(invoice="C2", time="2024-01-02 00:00", quantity=-1),
    )
    assert collect_sorted_tuples(daily.daily_series(lines_df)) == [
        (date(2024, 1, 1), 5, 1, 1, 1, -15)
    ]


def test_sequential_detection_prevents_outlier_masking(spark):
    daily_rows = make_revenue_rows("masked", [10, 12] * 10 + [1000, 30, 11])
    daily_rows += make_revenue_rows("", [0.1] * 20 + [0.3] * 40)
    daily_rows += make_revenue_rows("short", [1, 1, 500])
    daily_df = create_df(spark, daily_rows, SCHEMA)
    anomalies_df = anomalies.detect_anomalies_sequentially(daily_df, "region")
    assert_same_rows(anomalies_df, reference_iterative_anomalies(daily_rows))
    assert collect_sorted_tuples(
        anomalies_df.filter("region = 'masked'"), "revenue"
    ) == [(30,), (1000,)]
    assert (
        anomalies.detect_anomalies_by_key(daily_df, "region")
        .filter("region = 'masked'")
        .count()
        == 1
    )


def test_sequential_detection_matches_reference_on_sample_data(spark, sample_dir):
    _, sql_rows = run_sql(sample_dir, trading_sql.DAILY_BY_REGION)
    daily_rows = [(region, day, revenue) for day, region, revenue, *_ in sql_rows]
    assert_same_rows(
        trading.unmasked_anomalies(spark, sample_dir),
        reference_iterative_anomalies(daily_rows),
    )
