"""Match returns to their original purchases. The source feed has no key linking the two."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    call_function,
    col,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tillsight.functions.amounts import (
    MONEY,
    is_within_tolerance,
    sum_money,
    coalesce_zero,
    total,
)
from tillsight.operators.cleaning import is_return, is_sale
from tillsight.operators.joins import skew_aware_join
from tillsight.operators.ordering import FrameExtent, running_max, running_sum, scan
from tillsight.runtime import materialize

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def match_cancellations(
    lines: DataFrame, days: int = 7, tolerance: float = 0.01
) -> DataFrame:
    """Count the candidate orders for each cancellation and select the best match.

    Candidates are the customer's orders in the preceding ``days`` with revenue within ``tolerance``
    of the returned amount. They are ranked by closest amount, latest time, then lowest invoice ID.

    Joining a reseller's cancellations to all its orders would be quadratic. Instead, each
    customer's orders are indexed chronologically, so a lookback window becomes an index range.
    Each range decomposes into a few aligned blocks of 1, 2, 4, ... orders. Sorting each block by
    revenue, together with its probe amounts, yields counts and nearest neighbours as running
    aggregates.
    """
    timeline = materialize(_build_order_timeline(lines, days))
    orders = timeline.filter(is_sale()).select(
        "customer_id",
        (col("orders_so_far") - 1).alias("number"),
        col("transaction_id").alias("order_invoice"),
        col("opened_at").alias("ordered_at"),
        col("amount").alias("order_revenue"),
    )
    cancellations = (
        timeline.filter(is_return())
        .groupBy("customer_id", col("transaction_id").alias("return_invoice"))
        .agg(
            F.min("opened_at").alias("returned_at"),
            F.min("amount").alias("return_amount"),
            F.min("orders_so_far").alias("start"),
            F.max("orders_so_far").alias("stop"),
        )
    )
    best_candidates = materialize(_search_blocks(orders, cancellations, tolerance))
    matches = skew_aware_join(
        best_candidates, orders, ["customer_id", "number"], spread_by="return_invoice"
    )
    return (
        cancellations.join(matches, ["customer_id", "return_invoice"], "left")
        .withColumn("candidates", coalesce_zero("candidates"))
        .drop("start", "stop", "number")
    )


def _build_order_timeline(lines: DataFrame, days: int) -> DataFrame:
    """Build each customer's timeline of orders and lookback bounds, with a running order count."""
    invoices = (
        lines.dropna(subset=["customer_id", "transaction_id", "invoice_date"])
        .groupBy("customer_id", "transaction_id", "kind")
        .agg(
            F.min("invoice_date").alias("opened_at"),
            F.abs(sum_money("line_revenue")).alias("amount"),
        )
    )

    def build_event(time: Column, tiebreaker: int) -> Column:
        return struct(time.alias("time"), lit(tiebreaker).alias("turn"))

    opened_at = col("opened_at")
    window_bounds = array(
        build_event(opened_at - timedelta(days=days), 0), build_event(opened_at, 2)
    )
    events = when(is_sale(), array(build_event(opened_at, 1))).otherwise(window_bounds)
    # Break timestamp ties by descending invoice ID, so the higher order index is always preferred.
    return scan(
        invoices.select("*", inline(events)),
        ["customer_id"],
        ["time", "turn", desc("transaction_id")],
        {"orders_so_far": running_sum(is_sale().cast("long"))},
    )


def _to_scaled_integer(amount_col: str) -> Column:
    return (col(amount_col) * 10**MONEY.scale).cast(_INTEGER_DECIMAL_TYPE)


def _build_range_probes(search_ranges: DataFrame, tolerance: float) -> DataFrame:
    """Emit three probes per block of a cancellation's range: its amount and both tolerance bounds.

    ``sign`` is -1 at the lower bound and 1 at the upper, so the signed running counts sum to the
    number of orders within tolerance.
    """
    block_size = call_function("shiftleft", lit(1).cast("long"), col("level"))
    left = call_function("div", col("start") + block_size - 1, block_size)
    right = call_function("div", col("stop"), block_size)
    boundary_blocks = array(when(left % 2 == 1, left), when(right % 2 == 1, right - 1))

    def floor_divide(dividend: Column, divisor: int) -> Column:
        return ((dividend - pmod(dividend, lit(divisor))) / divisor).cast(
            _INTEGER_DECIMAL_TYPE
        )

    def build_probe(value: Column, sign: int) -> Column:
        return struct(value.alias("value"), lit(sign).alias("sign"))

    numerator, denominator = Fraction(str(tolerance)).as_integer_ratio()
    amount = _to_scaled_integer("return_amount")
    probes = array(
        build_probe(floor_divide(amount * denominator, denominator + numerator), -1),
        build_probe(amount, 0),
        build_probe(floor_divide(amount * denominator - 1, denominator - numerator), 1),
    )
    return (
        search_ranges.withColumn("level", explode(sequence(lit(0), "top_level")))
        .filter(left < right)
        .withColumn("block", explode(array_compact(boundary_blocks)))
        .select(
            "customer_id",
            "level",
            "block",
            "return_invoice",
            "return_amount",
            inline(probes),
        )
    )


def _search_blocks(
    orders: DataFrame, cancellations: DataFrame, tolerance: float
) -> DataFrame:
    """Return the candidate count and best order ``number`` for each cancellation with a match."""
    range_length = col("stop") - col("start")
    search_ranges = cancellations.filter(range_length > 0).withColumn(
        "top_level", length(F.bin(range_length)) - 1
    )
    max_levels = search_ranges.groupBy("customer_id").agg(
        F.max("top_level").alias("top_level")
    )
    block_orders = (
        skew_aware_join(orders, max_levels, ["customer_id"], spread_by="number")
        .withColumn("level", explode(sequence(lit(0), "top_level")))
        .select(
            "customer_id",
            "level",
            call_function("shiftright", col("number"), col("level")).alias("block"),
            "number",
            _to_scaled_integer("order_revenue").alias("value"),
        )
    )

    is_order = isnotnull("number")
    value = col("value")
    scanned_blocks = scan(
        block_orders.unionByName(
            _build_range_probes(search_ranges, tolerance), allowMissingColumns=True
        ),
        ["customer_id", "level", "block"],
        ["value", asc_nulls_first("sign"), "number", "return_invoice"],
        {
            "orders_up_to": running_sum(is_order.cast("long")),
            "below": running_max(when(is_order, struct(value, "number"))),
            "above": running_max(
                when(is_order, struct(-value, "number", value)), FrameExtent.AFTER
            ),
        },
    )

    def score_match(neighbour: Column) -> Column:
        is_candidate = (col("sign") == 0) & is_within_tolerance(
            value, neighbour["value"], tolerance
        )
        negative_distance = -F.abs(neighbour["value"] - value)
        return when(
            is_candidate, struct(negative_distance, neighbour["number"].alias("number"))
        )

    best_match = F.max(greatest(score_match(col("below")), score_match(col("above"))))
    return (
        scanned_blocks.filter(~is_order)
        .groupBy("customer_id", "return_invoice")
        .agg(
            total(col("sign") * col("orders_up_to")).alias("candidates"),
            best_match.getField("number").alias("number"),
        )
        .filter(col("candidates") > 0)
    )


def allocate_returns_fifo(lines: DataFrame) -> DataFrame:
    """Match returned units to the customer's earlier purchases of the product, oldest first.

    Units are assigned offsets in purchase order, per customer and product. Returns consume offsets
    from the start and cannot exceed the units purchased so far, so the cumulative shortfall is the
    running maximum of the excess of returned over purchased units. This gives each return an offset
    range, and a second ordered pass looks up the cumulative cost at both ends of that range.
    """
    keys = ["customer_id", "product_id"]
    valid_lines = lines.dropna(subset=[*keys, "invoice_date"]).select(
        *keys, "row_seq", "kind", "invoice_date", "quantity", "unit_price"
    )
    returns = materialize(valid_lines.filter(is_return() & (col("quantity") < 0)))
    sales = skew_aware_join(
        valid_lines.filter(is_sale()),
        returns.select(*keys).distinct(),
        keys,
        "left_semi",
    )
    units, price = col("units"), col("unit_price")
    movements = (
        sales.unionByName(returns)
        .withColumn("units", F.abs("quantity"))
        .drop("quantity")
    )

    excess = greatest(coalesce_zero("returned") - coalesce_zero("bought"), lit(0))
    running_totals = materialize(
        scan(
            movements,
            keys,
            ["invoice_date", is_return(), "row_seq"],
            {
                "bought": running_sum(when(is_sale(), units)),
                "paid": running_sum(when(is_sale(), units * price), FrameExtent.BEFORE),
                "returned": running_sum(when(is_return(), units)),
            },
            {
                "short": running_max(excess),
                "short_before": running_max(excess, FrameExtent.BEFORE),
            },
        )
    )

    def build_boundary(offset: Column, sign: int | None) -> Column:
        return struct(offset.alias("offset"), lit(sign).cast("int").alias("sign"))

    return_bounds = array(
        build_boundary(col("returned") - units - coalesce_zero("short_before"), -1),
        build_boundary(col("returned") - col("short"), 1),
    )
    sale_start = array(build_boundary(col("bought") - units, None))
    boundaries = when(is_sale(), sale_start).otherwise(return_bounds)
    priced_boundaries = scan(
        running_totals.select(
            *keys, "row_seq", "kind", "units", "unit_price", "paid", inline(boundaries)
        ),
        keys,
        ["offset", asc_nulls_first("sign"), "row_seq"],
        {
            "sale": running_max(
                when(is_sale(), struct("offset", "paid", price, "row_seq"))
            )
        },
    )

    sign = col("sign")
    offset_in_sale = col("offset") - col("sale.offset")
    cumulative_cost = coalesce_zero("sale.paid") + offset_in_sale * col(
        "sale.unit_price"
    )
    matched_units = F.sum(sign * col("offset"))
    first_sale_row_seq = F.max(when(sign < 0, col("sale.row_seq")))
    return (
        priced_boundaries.filter(is_return())
        .groupBy("row_seq", *keys, units.alias("returned_units"))
        .agg(
            matched_units.alias("matched_units"),
            (units - matched_units).alias("unmatched_units"),
            sum_money(sign * cumulative_cost).alias("matched_value"),
            when(matched_units > 0, first_sale_row_seq).alias("first_sale_row_seq"),
        )
    )
