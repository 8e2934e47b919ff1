from pyspark.sql.functions import year

from tests.helpers import create_feed, line, collect_single_row, collect_sorted_tuples
from tillsight.operators import cleaning, quality
from tillsight.operators.cleaning import CleaningPolicy, CleaningRule
from tillsight.settings import CleaningSettings

FEED = [
    line(quantity=2),
    line(quantity=2),
    line(invoice=None, time=None, customer=None, price="20"),
    line(invoice="C2", quantity=-1),
    line(invoice="C3", product="POST", quantity=-1),
    line(invoice="c4", quantity=-1),
    line(product=None),
    line(price="0"),
    line(price="0"),
    line(invoice="C5", quantity=None),
]


def audit(spark, policy):
    audit_df = cleaning.cleaning_audit(
        cleaning.classify_lines(create_feed(spark, FEED), policy), policy
    )
    return collect_sorted_tuples(audit_df, "step", "rows_before", "rows_after")


def test_rows_are_retained_or_rejected_by_first_failed_rule(spark):
    feed_df = create_feed(spark, FEED)
    valid_df = cleaning.clean(feed_df).select("row_seq", "kind", "line_revenue")
    assert sorted(valid_df.collect()) == [
        (1, "sale", 10),
        (3, "sale", 20),
        (4, "return", -5),
        (10, "return", None),
    ]
    assert collect_sorted_tuples(
        cleaning.rejected_lines(feed_df), "row_seq", "rule", "duplicate_of"
    ) == [
        (2, "drop_exact_duplicates", 1),
        (5, "drop_non_product_lines", None),
        (6, "drop_non_positive_quantity", None),
        (7, "drop_non_product_lines", None),
        (8, "drop_non_positive_price", None),
        (9, "drop_exact_duplicates", 8),
    ]


def test_audit_input_counts_match_previous_step_output(spark):
    assert audit(spark, CleaningPolicy.of()) == [
        (1, 10, 8),
        (2, 8, 5),
        (3, 5, 4),
        (4, 4, 3),
        (5, 3, 2),
    ]


def test_disabled_steps_are_skipped_without_renumbering(spark):
    settings = CleaningSettings(
        product_code_pattern=None,
        drop_exact_duplicates=False,
        drop_missing_customer=True,
    )
    policy = CleaningPolicy.of(settings)
    assert audit(spark, policy) == [(2, 10, 7), (4, 7, 6), (5, 6, 4), (6, 4, 3)]
    rejected_df = cleaning.rejected_lines(create_feed(spark, FEED), policy)
    assert collect_sorted_tuples(rejected_df, "row_seq") == [(3,), (6,), (8,), (9,)]


def test_custom_rules_are_applied_and_audited(spark):
    policy = CleaningPolicy.of().with_rules(
        CleaningRule("drop_old", "Too old.", year("invoice_date") >= 2024)
    )
    assert audit(spark, policy)[-1] == (7, 2, 1)
    sales_df = cleaning.filter_sales_not_null(
        cleaning.clean(create_feed(spark, FEED), policy)
    )
    assert collect_sorted_tuples(sales_df, "row_seq") == [(1,)]


def test_price_floor_is_exclusive_and_all_regex_alternatives_are_anchored(spark):
    lines = [line(price="1.5"), line(product="B1", price="1.5001"), line(product="xB1")]
    policy = CleaningPolicy.of(
        CleaningSettings(product_code_pattern=r"\d{5}|B\d", price_floor=1.5)
    )
    assert collect_sorted_tuples(
        cleaning.clean(create_feed(spark, lines), policy), "product_id"
    ) == [("B1",)]


def test_quality_kpis_include_undated_lines(spark):
    kpis = collect_single_row(
        quality.quality_kpis(cleaning.classify_lines(create_feed(spark, FEED)))
    )
    assert (kpis["gross_revenue"], kpis["net_revenue"]) == (30, 25)
    assert (kpis["retention_pct"], kpis["return_rate_pct"]) == (20.0, 16.67)
    assert (kpis["orders"], kpis["rows_with_customer_pct"]) == (1, 50.0)
