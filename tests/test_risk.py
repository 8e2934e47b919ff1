from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.helpers import create_df, collect_single_row, collect_sorted_tuples
from tillsight.operators import risk, segments, views
from tillsight.operators.views import Selection

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

RUN_DATE = date(2025, 1, 1)


def build_risk_ranking(spark, scores):
    """Rank customers, giving customer n the nth score, n days' recency, 10n revenue and one order."""
    rows = [
        (str(n), score, ["North", None][n % 2], n, 1, Decimal(10 * n), Decimal(10 * n))
        for n, score in enumerate(scores, 1)
    ]
    schema = (
        "customer_id string, churn_probability double, region string, recency_days bigint, "
        "frequency bigint, monetary decimal(20,2), revenue_365d decimal(20,2)"
    )
    placeholder_cols = dict.fromkeys(
        ["revenue_90d", "avg_gap_days", "gap_ratio", "return_rate"], lit(0)
    )
    scored_df = create_df(spark, rows, schema).withColumns(
        placeholder_cols | {"snapshot_date": lit(RUN_DATE)}
    )
    return risk.risk_ranking(scored_df)


def scored(spark, score_label_pairs):
    rows = [(str(index), *pair) for index, pair in enumerate(score_label_pairs)]
    return create_df(spark, rows, "customer_id string, score double, churned int")


@pytest.mark.parametrize(
    ("scores", "threshold", "flagged"),
    [
        ([0.1, 0.2, 0.3, 1.0], 0.79, 1),
        ([0.3] * 7, 0.3, 7),
        ([n / 20 for n in range(11)], 0.45, 2),
        ([0.5], 0.5, 1),
    ],
)
def test_flags_scores_at_or_above_interpolated_quantile(
    spark, scores, threshold, flagged
):
    summary = collect_single_row(
        risk.revenue_at_risk(build_risk_ranking(spark, scores), RUN_DATE)
    )
    assert (summary["probability_threshold"], summary["at_risk_customers"]) == (
        threshold,
        flagged,
    )


def test_score_ties_are_broken_lexicographically_by_customer_id(spark):
    ranked_rows = build_risk_ranking(spark, [0.5] * 11).orderBy("risk_rank").collect()
    assert [row.customer_id for row in ranked_rows[:4]] == ["1", "10", "11", "2"]


def test_six_customers_split_into_uneven_quartiles_despite_ties(spark):
    segmented_df = segments.with_segments(
        build_risk_ranking(spark, [0.9, 0.8, 0.7, 0.6, 0.5, 0.4])
    )
    rows = segmented_df.orderBy("risk_rank").collect()
    assert [row.f_score for row in rows] == [1, 1, 2, 3, 4, 4]
    assert [row.r_score for row in rows] == [4, 4, 3, 2, 1, 1]
    assert [row.segment for row in rows] == ["Needs attention"] * 3 + ["Loyal"] * 3


def test_view_filters_exclude_customers_without_changing_flags_or_tiers(spark):
    segmented_df = segments.with_segments(
        build_risk_ranking(spark, [0.1, 0.9, 0.7, 0.6, 0.5, 0.4])
    )
    north_df = views.risk_pool(segmented_df, Selection(regions=["North"]))
    assert set(north_df.collect()) == {
        row for row in segmented_df.collect() if row.region == "North"
    }
    assert collect_sorted_tuples(
        risk.customer_vs_median(north_df), "recency_vs_median"
    ) == [(-2,)]
    assert collect_sorted_tuples(
        risk.customer_vs_median(segmented_df), "recency_vs_median"
    ) == [(-1,)]
    assert views.call_list(
        views.risk_pool(segmented_df, Selection(segments=["Champions"]))
    ).isEmpty()
