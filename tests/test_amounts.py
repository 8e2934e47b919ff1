from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql.functions import col, lit, nullif

from tests.helpers import create_df
from tillsight.functions import labels
from tillsight.functions.amounts import (
    MONEY,
    delta_pct,
    is_within_tolerance,
    percent,
    reaches_share,
)

PAIR_SCHEMA = f"a {MONEY.simpleString()}, b {MONEY.simpleString()}"


def evaluate(spark, expression, *pairs):
    df = create_df(
        spark,
        [tuple(Decimal(str(value)) for value in pair) for pair in pairs],
        PAIR_SCHEMA,
    )
    return [row[0] for row in df.select(expression).collect()]


def test_percentages_round_half_away_from_zero_exactly(spark):
    rng = Random(1)
    pairs = [
        (Decimal(rng.randint(-9999, 9999)) / 1000, rng.choice([-8, 3, 40, 100, 160]))
        for _ in range(500)
    ] + [
        (Decimal("2.6749999"), 100),
        (Decimal("2.675"), 100),
        (10**20 + 1, 8 * 10**18),
    ]
    expected = [
        float((100 * Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for a, b in pairs
    ]
    assert evaluate(spark, percent("a", "b", 2), *pairs) == expected


def test_delta_pct_is_relative_to_absolute_base(spark):
    change = delta_pct(col("a"), col("b"))
    assert evaluate(spark, change, (110, 100), (-50, -100), (5, 0)) == [
        10.0,
        50.0,
        None,
    ]


def test_threshold_checks_use_full_decimal_precision(spark):
    share_results = evaluate(
        spark, reaches_share("a", "b", 0.15), (15, 100), (15, "100.0000001")
    )
    assert share_results == [True, False]
    amounts = [(101, 100), ("100.9999999", 100), (99, 100), ("99.0000001", 100)]
    assert evaluate(spark, is_within_tolerance("a", "b", 0.01), *amounts) == [
        False,
        True,
        False,
        True,
    ]


def test_label_formatting(spark):
    def format_amounts(label_expr, *amounts):
        return evaluate(spark, label_expr, *((amount, 0) for amount in amounts))

    compact = labels.format_compact_money(col("a"), "GBP")
    assert format_amounts(compact, 678.4, 4549, -4550, 999_999, 1_234_567_890) == [
        "GBP 678",
        "GBP 4.5k",
        "GBP -4.6k",
        "GBP 1,000.0k",
        "GBP 1,234.57M",
    ]
    assert format_amounts(labels.format_whole_units(col("a")), 2.5, 3.5, -1234.2) == [
        "2",
        "4",
        "-1,234",
    ]
    change = labels.format_signed_change(nullif(col("a"), lit(9)).cast("double"))
    assert format_amounts(change, 4, 0, -0.4, 9) == ["+4.0%", "+0.0%", "-0.4%", "n/a"]
