from collections import defaultdict, deque
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from tests.helpers import assert_same_rows, cleaned, line
from tillsight.operators import returns

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

START = datetime(2024, 3, 1)


def test_match_cancellations_agrees_with_brute_force_reference(spark):
    rng = Random(1)
    amounts = [
        "99",
        "99.0001",
        "99.5",
        "100",
        "100",
        "100.5",
        "100.9999",
        "101",
        "101.0102",
        "7",
    ]
    invoices = [
        (
            rng.choice(["", "", "C"]) + str(index),
            START + timedelta(hours=12 * rng.randrange(50)),
            rng.choice(["reseller"] * 8 + ["small", f"once-{index}"]),
            Decimal(rng.choice(amounts)),
        )
        for index in range(900)
    ] + [("C-free", START + timedelta(days=9), "reseller", Decimal(0))]

    orders = [invoice for invoice in invoices if not invoice[0].startswith("C")]
    expected = []
    for transaction_id, returned_at, customer_id, amount in set(invoices) - set(orders):
        candidates = sorted(
            (
                abs(revenue - amount),
                returned_at - ordered_at,
                order_id,
                ordered_at,
                revenue,
            )
            for order_id, ordered_at, order_customer_id, revenue in orders
            if order_customer_id == customer_id
            and timedelta(0) <= returned_at - ordered_at <= timedelta(days=7)
            and 100 * abs(revenue - amount) < revenue
        )
        best_match = candidates[0][2:] if candidates else (None, None, None)
        expected.append(
            (
                customer_id,
                transaction_id,
                returned_at,
                amount,
                len(candidates),
                *best_match,
            )
        )

    lines = [
        line(
            transaction_id,
            timestamp,
            customer_id,
            quantity=-1 if transaction_id.startswith("C") else 1,
            price=amount,
        )
        for transaction_id, timestamp, customer_id, amount in invoices
    ]
    null_key_lines = [
        line("C-guest", customer=None),
        line("C-undated", time=None),
        line(None),
    ]
    assert_same_rows(
        returns.match_cancellations(cleaned(spark, *lines, *null_key_lines)), expected
    )


def test_fifo_allocation_matches_per_unit_queue_reference(spark):
    rng = Random(2)
    lines = []
    for index in range(700):
        quantity = rng.choice([1, 2, 5, -1, -3, -6])
        transaction_id = f"C{index}" if quantity < 0 else str(index)
        customer_id = rng.choice(["reseller"] * 5 + ["a", "b", None])
        timestamp = START + timedelta(days=rng.randrange(40))
        product_id = rng.choice(["10001"] * 4 + ["10002"])
        price = rng.choice(["1", "2.5", "0.0003"])
        lines.append(
            line(
                transaction_id,
                timestamp,
                customer_id,
                product_id,
                quantity=quantity,
                price=price,
            )
        )

    purchase_queues, expected = defaultdict(deque), []
    sorted_lines = sorted(
        enumerate(lines, 1), key=lambda row: (row[1][1], row[1][5] < 0, row[0])
    )
    for row_seq, (_, _, customer_id, product_id, _, quantity, price, _) in sorted_lines:
        queue = purchase_queues[customer_id, product_id]
        if quantity > 0:
            queue.extend([(row_seq, price)] * quantity)
        elif customer_id is not None:
            allocated = [queue.popleft() for _ in range(min(-quantity, len(queue)))]
            allocated_value = sum(price for _, price in allocated)
            oldest_sale_seq = allocated[0][0] if allocated else None
            unit_counts = -quantity, len(allocated), -quantity - len(allocated)
            expected.append(
                (
                    row_seq,
                    customer_id,
                    product_id,
                    *unit_counts,
                    allocated_value,
                    oldest_sale_seq,
                )
            )

    ineligible_returns = [line("C-plus", quantity=4), line("C-none", quantity=None)]
    allocation_df = returns.allocate_returns_fifo(
        cleaned(spark, *lines, *ineligible_returns)
    )
    assert_same_rows(allocation_df, expected)
