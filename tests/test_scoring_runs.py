from datetime import date
from unittest.mock import patch

from tests.helpers import cleaned, create_df, line, collect_sorted_tuples
from tillsight.operators import scoring_runs


def test_ranking_profiles_only_scored_customers_lines_before_snapshot_date(spark):
    snapshot_date = date(2024, 2, 1)
    lines_df = cleaned(
        spark,
        line("1", "2022-01-01 10:00"),
        line("2", "2024-01-31 23:59"),
        line("3", "2024-02-01 00:00"),
        line("4", customer="scored earlier"),
    )
    score_rows = [("7", snapshot_date, 0.5), ("scored earlier", date(2024, 1, 15), 0.9)]
    scores_df = create_df(
        spark, score_rows, "customer_id string, snapshot_date date, score double"
    )
    original_profiles = scoring_runs.purchase_profiles
    with patch.object(
        scoring_runs, "purchase_profiles", wraps=original_profiles
    ) as profiles_spy:
        ranking_df = scoring_runs.rank_external_scores(
            lines_df, scores_df, snapshot_date
        )
    assert collect_sorted_tuples(profiles_spy.call_args.args[0], "transaction_id") == [
        ("1",),
        ("2",),
    ]
    assert collect_sorted_tuples(
        ranking_df, "customer_id", "frequency", "monetary"
    ) == [("7", 2, 10)]
