"""Tests for validation, payment rules, routing, outcomes and pricing, using hand-computed cases."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tests.support import MINUTE, T0, checkout, make_df, payment, collect_rows, values
from tillstream import DEFAULT_POLICY, Policy
from tillstream.functions import money, times
from tillstream.operators.decisions import (
    correlate,
    route_to_fulfillment,
    route_to_review,
)
from tillstream.operators.outcomes import summarize_outcomes
from tillstream.operators.pricing import price
from tillstream.operators.validation import rejected_events, unreadable_events, validate

READY = "READY_FOR_FULFILLMENT"


def validate_and_correlate(spark, checkouts, payments, policy=DEFAULT_POLICY):
    return correlate(
        validate(make_df(spark, "checkout_events", checkouts), "checkout", policy),
        validate(make_df(spark, "payment_events", payments), "payment", policy),
        policy,
    )


def get_validation_outcomes(spark, kind, factory, cases):
    events = [
        factory(**overrides, event_id=f"{n:02}")
        for n, (overrides, _) in enumerate(cases)
    ]
    events_df = make_df(spark, f"{kind}_events", events)
    outcomes_df = (
        rejected_events(events_df, kind)
        .select("event_id", "rejection_reason")
        .union(validate(events_df, kind).select("event_id", F.lit("valid")))
        .union(
            unreadable_events(events_df, kind).select("event_id", F.lit("unreadable"))
        )
    )
    return [outcome for _, outcome in values(outcomes_df, *outcomes_df.columns)]


def test_every_checkout_has_exactly_one_validation_outcome(spark):
    cases = [
        ({}, "valid"),
        ({"order_id": "", "customer_id": "", "currency": ""}, "valid"),
        ({"event_ts": 0}, "valid"),
        ({"order_id": None, "quantity": 0}, "MISSING_ORDER_ID"),
        ({"customer_id": None, "quantity": 0}, "MISSING_CUSTOMER_ID"),
        ({"quantity": None}, "INVALID_QUANTITY"),
        ({"unit_price": 0.0}, "INVALID_UNIT_PRICE"),
        ({"discount_amount": None}, "INVALID_DISCOUNT"),
        ({"discount_amount": 1000.0, "currency": None}, "DISCOUNT_EXCEEDS_SUBTOTAL"),
        ({"currency": None}, "MISSING_CURRENCY"),
        ({"event_ts": T0 * 1000}, "unreadable"),
        ({"event_ts": None, "order_id": None}, "unreadable"),
        ({"unit_price": float("nan")}, "unreadable"),
    ]
    assert get_validation_outcomes(spark, "checkout", checkout, cases) == [
        outcome for _, outcome in cases
    ]


def test_every_payment_has_exactly_one_validation_outcome(spark):
    cases = [
        ({"payment_status": "failed", "fraud_score": 1.0}, "valid"),
        ({"fraud_score": 0.0, "gateway": None}, "valid"),
        ({"order_id": None, "payment_id": None}, "MISSING_ORDER_ID"),
        ({"payment_id": None}, "MISSING_PAYMENT_ID"),
        ({"amount": 0.0, "currency": None}, "INVALID_AMOUNT"),
        ({"currency": None}, "MISSING_CURRENCY"),
        ({"payment_status": None}, "MISSING_STATUS"),
        ({"fraud_score": 1.001}, "INVALID_FRAUD_SCORE"),
        ({"fraud_score": None}, "INVALID_FRAUD_SCORE"),
        ({"amount": float("-inf")}, "unreadable"),
        ({"event_ts": -1}, "unreadable"),
    ]
    assert get_validation_outcomes(spark, "payment", payment, cases) == [
        outcome for _, outcome in cases
    ]


def test_value_band_uses_unrounded_net_amount(spark):
    events = [
        checkout(quantity=1, unit_price=net_amount)
        for net_amount in (1.005, 4999.996, 5000.0, 20000.0)
    ]
    valid_df = validate(make_df(spark, "checkout_events", events), "checkout")
    assert values(valid_df, "unit_price", "expected_amount", "order_value_band") == [
        (1.005, 1.01, "STANDARD"),
        (4999.996, 5000.0, "STANDARD"),
        (5000.0, 5000.0, "MEDIUM"),
        (20000.0, 20000.0, "HIGH"),
    ]


def test_codes_are_upper_cased_but_not_trimmed(spark):
    events = [checkout(category=" straße", customer_tier=None, shipping_city="süd")]
    valid_df = validate(make_df(spark, "checkout_events", events), "checkout")
    codes = values(valid_df, "category", "customer_tier", "shipping_city")
    assert codes == [(" STRASSE", None, "süd")]


def test_first_failing_rule_determines_decision_and_routing(spark):
    cases = [
        ({"amount": 1001.0, "fraud_score": 0.799}, READY, "ALLOCATE_INVENTORY"),
        ({"fraud_score": 0.8}, "HIGH_FRAUD_RISK", "SEND_TO_FRAUD_TEAM"),
        (
            {"amount": 1001.01, "fraud_score": 0.9},
            "AMOUNT_MISMATCH",
            "VERIFY_ORDER_TOTAL",
        ),
        ({"currency": "USD", "amount": 5.0}, "CURRENCY_MISMATCH", "VERIFY_CURRENCY"),
        (
            {"payment_status": "failed", "currency": "USD"},
            "PAYMENT_NOT_AUTHORIZED",
            "RETRY_OR_CONTACT_CUSTOMER",
        ),
    ]
    payments = [
        payment(payment_id=str(n), **overrides)
        for n, (overrides, *_) in enumerate(cases)
    ]
    decisions = validate_and_correlate(spark, [checkout()], payments)
    _, expected_decisions, expected_actions = zip(*cases)

    def collect_by_payment_id(df, column):
        return tuple(value for _, value in values(df, "payment_id", column))

    assert collect_by_payment_id(decisions, "decision") == expected_decisions
    assert (
        collect_by_payment_id(route_to_fulfillment(decisions), "next_action")
        == expected_actions[:1]
    )
    assert (
        collect_by_payment_id(route_to_review(decisions), "next_action")
        == expected_actions[1:]
    )


def test_match_interval_is_inclusive_and_symmetric(spark):
    lags = [-600_001, -600_000, -45_000, 600_000, 600_001]
    unmatched_payments = [payment("O"), payment("o ")]
    decisions = validate_and_correlate(
        spark, [checkout()], [payment(at=lag) for lag in lags] + unmatched_payments
    )
    assert values(
        decisions, "payment_latency_ms", "checkout_time_ist", "payment_time_ist"
    ) == [
        (-600_000, "2024-01-01 05:30:00", "2024-01-01 05:20:00"),
        (-45_000, "2024-01-01 05:30:00", "2024-01-01 05:29:15"),
        (600_000, "2024-01-01 05:30:00", "2024-01-01 05:40:00"),
    ]


def test_custom_policy_overrides_thresholds(spark):
    policy = Policy(
        match_interval_ms=60 * MINUTE,
        amount_tolerance=5.0,
        fraud_limit=0.95,
        time_zone="UTC",
    )
    late_payment = payment(at=59 * MINUTE, amount=1005.0, fraud_score=0.9)
    assert values(
        validate_and_correlate(spark, [checkout()], [late_payment], policy),
        "decision",
        "payment_time_ist",
    ) == [(READY, "2024-01-01 00:59:00")]
    with pytest.raises(ValueError):
        Policy(window_ms=0)


def test_outcomes_are_windowed_by_later_event_time_and_rounded_half_up(spark):
    checkouts = [
        checkout("a"),
        checkout("b", at=5 * MINUTE),
        checkout("c", shipping_city=None),
    ]
    payments = [
        payment("a", at=5 * MINUTE - 1, amount=1000.002, fraud_score=0.5),
        payment("a", amount=1000.003, fraud_score=0.501),
        payment("b", at=4 * MINUTE),
        payment("c"),
    ]
    outcomes = summarize_outcomes(validate_and_correlate(spark, checkouts, payments))
    assert values(outcomes, *outcomes.columns) == [
        (T0, T0 + 5 * MINUTE, "Northtown", READY, 2, 2000.01, 0.501),
        (T0 + 5 * MINUTE, T0 + 10 * MINUTE, "Northtown", READY, 1, 1000.0, 0.1),
    ]


def test_extreme_amounts_do_not_raise_overflow_errors(spark):
    payments = [payment(amount=1e300), payment(amount=1e300), payment(amount=9e19)]
    outcomes = summarize_outcomes(validate_and_correlate(spark, [checkout()], payments))
    assert values(outcomes, "total_payment_amount") == [2e300]

    amounts = spark.createDataFrame([(9e19,), (9e19,)], "amount double")
    amount_col = F.col("amount")
    totals = amounts.agg(
        money.exact_sum(amount_col), money.exact_difference(amount_col, F.lit(1e300))
    )
    assert tuple(totals.first()) == (1.8e20, -1e300)


def test_sums_match_decimal_arithmetic_at_any_magnitude(spark):
    rng = random.Random(7)
    groups = [
        [9.99999999999999e18, *[1000.0] * 110],
        [0.0049999999999999, 1e-16],
        [1e26, 1e-26],
    ]
    groups += [
        [
            float(f"{rng.randrange(1, 10**9)}e{exponent - rng.randrange(9)}")
            for _ in range(20)
        ]
        for exponent in (-30, -12, -6, -3, 0, 25, 44, 290)
    ]
    rows = [(n, amount) for n, amounts in enumerate(groups) for amount in amounts]
    amount_col = F.col("amount")
    totals = (
        spark.createDataFrame(rows, "n int, amount double")
        .groupBy("n")
        .agg(
            money.exact_sum(amount_col), money.exact_difference(amount_col, F.lit(0.01))
        )
    )
    with localcontext(prec=400, rounding=ROUND_HALF_UP):
        decimal_sums = [
            sum(Decimal(repr(amount)) for amount in amounts) for amounts in groups
        ]
        expected = [
            (float(total), float(round(total - Decimal("0.01"), 2)))
            for total in decimal_sums
        ]
    assert [row[1:] for row in sorted(totals.collect())] == expected


def test_mean_score_is_rounded_only_once(spark):
    decisions = validate_and_correlate(
        spark, [checkout()], [payment(fraud_score=0.0004999999999999999)]
    )
    assert values(summarize_outcomes(decisions), "average_fraud_score") == [0.0]


def test_discounts_are_exact_at_any_price(spark):
    prices = [0.09999999999999999, 0.1, 20.1, 1234567890123.45, 1e30]
    catalog = [
        {"product_id": str(n), "list_price": value} for n, value in enumerate(prices)
    ]
    carts = [
        checkout(product_id=str(n), quantity=1, customer_tier="silver")
        for n in range(5)
    ]
    priced_df = price(
        make_df(spark, "cart_requests", carts),
        make_df(spark, "product_catalog", catalog),
    )
    assert values(priced_df, "discount_amount", "expected_amount") == [
        (0.0, 0.1),
        (0.01, 0.09),
        (1.01, 19.09),
        (61728394506.17, 1172839495617.28),
        (5e28, 9.5e29),
    ]


def test_local_time_ignores_dst_gap_in_session_time_zone(spark):
    # 02:30 on this date does not exist in the session time zone (DST gap).
    epoch_ms = F.lit(1_710_018_000_999)
    formatted_df = spark.range(1).select(
        times.format_local_time(epoch_ms, "Asia/Kolkata").alias("text"),
        times.local_date(epoch_ms, "Asia/Kolkata").cast("string").alias("date"),
    )
    assert collect_rows(formatted_df) == [
        {"text": "2024-03-10 02:30:00", "date": "2024-03-10"}
    ]
