"""Tests for reports, using small synthetic inputs and hand-computed expected rows."""

from datetime import date

import pytest

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    T0,
    checkout,
    deliver,
    millis_to_datetime,
    payment,
    values,
)
from tillstream.jobs import JOBS

MATCH_INTERVAL_MS = 10 * MINUTE


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, checkouts=(), payments=()):
        data_dir = deliver(
            tmp_path / name, checkout_events=checkouts, payment_events=payments
        )
        return JOBS[name](spark, data_dir)

    return run_report


def test_unmatched_events_get_first_applicable_explanation(report):
    orders = ["alone", "bad_partner", "just_in", "just_out"]
    checkouts = [*map(checkout, orders), checkout("alone"), checkout("bad", quantity=0)]
    payments = [
        payment("Alone"),
        payment("bad_partner", amount=0.0),
        payment("just_in", at=-MATCH_INTERVAL_MS),
        payment("just_out", at=MATCH_INTERVAL_MS + 1),
    ]
    result_df = report("explain_unmatched", checkouts, payments)
    assert values(result_df, "event_kind", "order_id", "explanation") == [
        ("checkout", "alone", "NO_COUNTERPART"),
        ("checkout", "alone", "NO_COUNTERPART"),
        ("checkout", "bad", "INVALID"),
        ("checkout", "bad_partner", "COUNTERPART_INVALID"),
        ("checkout", "just_out", "OUTSIDE_INTERVAL"),
        ("payment", "Alone", "NO_COUNTERPART"),
        ("payment", "bad_partner", "INVALID"),
        ("payment", "just_out", "OUTSIDE_INTERVAL"),
    ]


def test_orphan_payments_break_ties_by_earliest_checkout(report):
    checkouts = [checkout("tie"), checkout("tie", at=2 * HOUR), checkout("paired")]
    payments = [
        payment("tie", at=HOUR),
        payment("paired", at=MATCH_INTERVAL_MS),
        payment("unknown"),
        payment("declined", payment_status="failed"),
    ]
    result_df = report("orphan_payments", checkouts, payments)
    assert values(result_df, "order_id", "nearest_checkout_ts", "gap_ms") == [
        ("tie", T0, HOUR),
        ("unknown", None, None),
    ]


def test_double_charges_count_only_distinct_matched_payments(report):
    checkouts = [checkout(), checkout(at=DAY, quantity=9), *[checkout("resent")] * 2]
    payments = [
        payment(payment_id="a", amount=900.0),
        payment(payment_id="a"),
        payment(at=MATCH_INTERVAL_MS, amount=0.005),
        payment(at=MATCH_INTERVAL_MS + 1),
        payment(currency="usd"),
        payment(payment_status="failed"),
        *[payment("resent")] * 2,
    ]
    result_df = report("double_charges", checkouts, payments)
    assert result_df.collect() == [("o", "INR", 2, 1000.005, 1000.0, 0.01)]


def test_balance_is_settled_within_one_unit_tolerance(report):
    checkouts = [
        *map(checkout, "abc"),
        checkout("c", quantity=4),
        checkout("c", -1, quantity=9),
    ]
    payments = [
        *[payment("a", at=DAY, amount=1001.0)] * 2,
        payment("b", amount=998.995),
        payment("c", currency="usd"),
    ]
    result_df = report("order_balances", checkouts, payments)
    assert values(result_df, "order_id", "currency", "balance", "balance_state") == [
        ("a", "INR", 1.0, "SETTLED"),
        ("b", "INR", -1.01, "UNDERPAID"),
        ("c", "INR", -2000.0, "UNDERPAID"),
        ("c", "USD", 1000.0, "OVERPAID"),
    ]


def test_nearest_checkout_breaks_ties_by_earliest_time_then_lowest_amount(report):
    checkouts = [checkout(quantity=3), checkout(), checkout(at=2 * MINUTE, quantity=1)]
    result_df = report(
        "nearest_checkout_match", checkouts, [payment(), payment(at=12 * MINUTE)]
    )
    assert values(result_df, "checkout_ts", "expected_amount", "candidate_count") == [
        (T0, 1000.0, 3),
        (T0 + 2 * MINUTE, 500.0, 1),
    ]


def test_review_queue_shows_latest_matched_payment_and_earliest_wait_start(report):
    checkouts = [checkout("a", at=5 * MINUTE), *map(checkout, "bbcr")]
    payments = [
        *(payment(order, payment_id="p2", payment_status="failed") for order in "abcr"),
        payment("b", payment_id="p3", amount=5.0),
        payment("c", at=MATCH_INTERVAL_MS, payment_id="p4", fraud_score=0.8),
        payment("c", at=MATCH_INTERVAL_MS + 1),
        payment("r"),
    ]
    result_df = report("open_review_queue", checkouts, payments)
    columns = (
        "order_id",
        "payment_id",
        "waiting_since",
        "review_count",
        "queue_position",
    )
    assert values(result_df, *columns) == [
        ("a", "p2", T0 + 5 * MINUTE, 1, 2),
        ("b", "p2", T0 + MINUTE, 4, 1),
        ("c", "p4", T0 + MINUTE, 2, 1),
    ]


def test_adjacent_wait_intervals_do_not_overlap(report):
    checkouts = [
        checkout("a"),
        checkout("b", MINUTE),
        checkout("c", 5 * MINUTE),
        checkout("d"),
    ]
    result_df = report(
        "awaiting_payment_peaks", checkouts, [payment("a"), payment("d", at=0)]
    )
    assert sorted(result_df.collect()) == [(T0, 2, 1, 1), (T0 + 5 * MINUTE, 1, 1, 2)]


def test_tier_history_breaks_ties_by_highest_tier_and_starts_period_on_each_change(
    report,
):
    tiers = [
        (0, "silver"),
        (1, "gold"),
        (1, "standard"),
        (2, "tin"),
        (3, "GOLD"),
        (4, "silver"),
    ]
    checkouts = [checkout(f"{at}{tier}", at, customer_tier=tier) for at, tier in tiers]
    result_df = report("customer_tier_history", checkouts * 2)
    assert values(
        result_df, "valid_from", "valid_to", "customer_tier", "order_count"
    ) == [
        (T0, T0 + 1, "SILVER", 1),
        (T0 + 1, T0 + 4, "GOLD", 3),
        (T0 + 4, None, "SILVER", 1),
    ]


def test_drift_compares_against_previous_day_with_payments(report):
    scores = {0: [0.25, 0.5], 2 * DAY: [0.5, 0.8, 0.8, 1.0]}
    payments = [
        payment(at=at, fraud_score=score) for at in scores for score in scores[at]
    ]
    result_df = report("fraud_score_drift", payments=payments)
    assert values(
        result_df, "payment_date", "high_risk_share", "previous_date", "drift"
    ) == [
        (date(2024, 1, 1), 0.0, None, None),
        (date(2024, 1, 3), 0.75, date(2024, 1, 1), 0.75),
    ]


def test_grace_reports_agree_on_event_one_millisecond_past_grace_period(report):
    first_arrival = millis_to_datetime(T0 + HOUR)
    second_arrival = millis_to_datetime(T0 + 2 * HOUR)
    checkouts = [checkout(order) for order in ("newest", "in_grace", "late")]
    payments = [
        payment("newest", at=7 * MINUTE, received_at=first_arrival),
        payment("in_grace", at=5 * MINUTE, received_at=second_arrival),
        payment("late", at=5 * MINUTE - 1, received_at=second_arrival),
    ]
    late_df = report("late_events", checkouts, payments)
    assert values(late_df, "order_id", "lateness_ms") == [("late", 2 * MINUTE + 1)]
    decisions_df = report("decisions_with_grace", checkouts, payments)
    assert values(decisions_df, "order_id", "out_of_order") == [
        ("in_grace", True),
        ("newest", False),
    ]
    outcomes_df = report("outcomes_with_grace", checkouts, payments)
    assert values(
        outcomes_df, "window_start", "total_payment_amount", "missed_count"
    ) == [
        (T0, None, 1),
        (T0 + 5 * MINUTE, 2000.0, 0),
    ]
    lost_pairs = values(
        report("grace_period_sweep", checkouts, payments), "grace_seconds", "lost_pairs"
    )
    assert lost_pairs == [(0, 2), (30, 2), (120, 1), (300, 0), (720, 0), (3600, 0)]


def test_detects_wrong_timestamp_units_from_arrival_time(report):
    timestamps = [T0, T0 // 1000, T0 * 1000 + 999, T0 * 10**6, 12345]
    result_df = report(
        "event_time_repairs", [checkout(event_ts=ts) for ts in timestamps]
    )
    assert values(result_df, "sent_in", "repaired_ts", "passed_validation") == [
        ("MICROSECONDS", T0, False),
        ("NANOSECONDS", T0, False),
        ("SECONDS", T0, True),
    ]


def test_near_misses_match_ids_differing_in_case_or_whitespace(report):
    checkouts = [checkout("ab"), checkout("AB"), checkout("ab", at=DAY)]
    payments = [
        payment("ab"),
        payment("AB"),
        payment("ab ", at=MATCH_INTERVAL_MS),
        payment("Ab", MATCH_INTERVAL_MS + 1),
    ]
    result_df = report("near_miss_pairs", checkouts, payments)
    pairs = values(result_df, "checkout_sent_id", "payment_sent_id")
    assert pairs == [("AB", "ab"), ("AB", "ab "), ("ab", "AB"), ("ab", "ab ")]


def test_canonical_city_spelling_is_chosen_by_frequency_then_sort_order(report):
    cities = ["Port", "Port", "PORT", "Hill", "hill ", "Dale", None]
    result_df = report(
        "city_spelling_variants", [checkout(shipping_city=city) for city in cities]
    )
    assert sorted(result_df.collect()) == [
        ("PORT", "Port", 1, 3),
        ("hill ", "Hill", 1, 2),
    ]


def test_reversed_releases_require_matching_payment_id(report):
    payments = [
        *(payment(order, payment_id="first") for order in "ab"),
        payment("a", at=DAY, payment_id="first", payment_status="reversed"),
        payment("b", at=DAY, payment_id="second", payment_status="reversed"),
    ]
    result_df = report("reversed_releases", list(map(checkout, "ab")), payments)
    assert result_df.collect() == [("a", "first", 1000.0, "INR", T0 + MINUTE, T0 + DAY)]


def test_pending_payment_is_stuck_without_terminal_status(report):
    updates = [
        ("stuck", "pending"),
        ("stuck", "PENDING"),
        ("done", "pending"),
        ("done", "failed"),
    ]
    payments = [
        payment(at=at, payment_id=payment_id, payment_status=status)
        for at, (payment_id, status) in enumerate(updates)
    ]
    assert report("stuck_pending_payments", payments=payments).collect() == [
        ("o", "stuck", T0, 2)
    ]
