"""Tests that per-order totals are exact at any magnitude and cheap to shuffle (synthetic data)."""

import random
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from tests.support import checkout, deliver, payment, values
from tillstream.jobs import JOBS


def shuffled_row_sizes(plan) -> Iterator[float]:
    """Yield the mean uncompressed row size in bytes for each shuffle in an executed plan."""
    if plan.nodeName() == "Exchange":
        yield plan.longMetric("dataSize").value() / plan.longMetric(
            "shuffleRecordsWritten"
        ).value()
    if plan.nodeName().endswith("QueryStage"):
        yield from shuffled_row_sizes(plan.plan())
    for i in range(plan.children().size()):
        yield from shuffled_row_sizes(plan.children().apply(i))


@pytest.mark.parametrize("name", ["double_charges", "order_balances"])
def test_shuffle_rows_omit_unused_limbs(spark, spread_thin, tmp_path, name):
    orders = [f"order_{i}" for i in range(500)]
    data_dir = deliver(
        tmp_path,
        checkout_events=map(checkout, orders),
        payment_events=map(payment, orders * 2),
    )
    result_df = JOBS[name](spark, data_dir)
    assert len(result_df.collect()) == len(orders)
    plan = result_df._jdf.queryExecution().executedPlan().executedPlan()
    assert max(shuffled_row_sizes(plan)) < 250


def test_totals_match_decimal_arithmetic_at_any_magnitude(spark, spread_thin, tmp_path):
    rng = random.Random(11)

    def random_amount(exponent: int) -> float:
        return float(f"{rng.randrange(10**8, 10**9)}e{exponent - 8}")

    orders = {
        "all_sizes": [
            random_amount(exponent) for exponent in (*range(-44, 15), *range(26, 308))
        ],
        "carry": [999.9999999999999, 0.0049999999999999, 1e-16, 1e-13],
        "just_short": [1000.0, 0.0049999999999999, 9e-17],
        "far_apart": [1e300, 1e-26],
        "tiny": [1e-40, 2e-52],
    }
    for boundary in (-26, 0, 26, 52, 286):
        orders[f"edge_{boundary}"] = [
            random_amount(boundary + shift) for shift in (-1, 0, 1) * 10
        ]
    data_dir = deliver(
        tmp_path,
        checkout_events=map(checkout, orders),
        payment_events=[
            payment(order, amount=paid) for order in orders for paid in orders[order]
        ],
    )
    with localcontext(prec=400, rounding=ROUND_HALF_UP):
        sums = {
            order: sum(Decimal(repr(paid)) for paid in orders[order])
            for order in orders
        }
        expected = [
            (o, float(sums[o]), float(round(sums[o] - 1000, 2))) for o in sorted(orders)
        ]

    balances_df = JOBS["order_balances"](spark, data_dir)
    assert values(balances_df, "order_id", "authorized_amount", "balance") == expected
    charges_df = JOBS["double_charges"](spark, data_dir)
    assert values(
        charges_df, "order_id", "charge_count", "charged_amount", "excess_amount"
    ) == [
        (order, len(orders[order]), total, max(excess, 0.0))
        for order, total, excess in expected
    ]
