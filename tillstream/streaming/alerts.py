"""Streaming jobs for payment timeouts, gateway outages, fraud patterns and sessionization.

Each job processes all available input and returns its results as of the end of that input.
Rerunning with the same `output_dir` resumes from the last checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import MINUTE_MS, format_duration, event_time
from tillstream.operators import patterns
from tillstream.operators.groups import salted_left_join
from tillstream.operators.pairing import unpaired
from tillstream.operators.validation import AUTHORIZED, FAILED, has_status, validate
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import CHECKOUT, PAYMENT
from tillstream.sources.inputs import Inputs
from tillstream.streaming.clock import FEED
from tillstream.streaming.detectors import Detector, store_findings
from tillstream.streaming.flow import Flow
from tillstream.streaming.sessions import store_sessions


def _valid_stream(
    spark: SparkSession, data_dir: str, kind: str, *columns: str
) -> DataFrame:
    events = Inputs(spark, data_dir).as_streams().events(kind)
    return validate(events, kind).select("event_ts", *columns)


def timeout_detector(policy: Policy = DEFAULT_POLICY) -> Detector:
    """Build a detector for checkouts with no payment of any status within the match interval."""
    event_ts = F.col("event_ts")
    interval_ms = policy.match_interval_ms

    def find_timeouts(events: DataFrame) -> DataFrame:
        checkouts, payments = (
            events.filter(F.col(FEED) == kind) for kind in (CHECKOUT, PAYMENT)
        )
        return unpaired(checkouts, payments, policy).select(
            "event_id",
            "order_id",
            "customer_id",
            "expected_amount",
            "currency",
            event_ts.alias("checkout_ts"),
            (event_ts + interval_ms).alias("deadline_ts"),
        )

    def prune_state(
        events: DataFrame, pending_timeouts: DataFrame, watermark: int
    ) -> DataFrame:
        # Retain two intervals: the oldest pending checkout can match a payment one interval earlier.
        return events.filter(event_ts >= watermark - 2 * interval_ms)

    return Detector(find_timeouts, F.col("deadline_ts"), prune_state)


def unpaid_checkout_timeouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Report checkouts with no payment in the match interval, which the payment join omits.

    A timeout is appended once both streams have advanced past its deadline plus the grace period.
    """
    checkout_columns = (
        "event_id",
        "order_id",
        "customer_id",
        "expected_amount",
        "currency",
    )
    streams = {
        CHECKOUT: _valid_stream(spark, data_dir, CHECKOUT, *checkout_columns),
        PAYMENT: _valid_stream(spark, data_dir, PAYMENT, "order_id"),
    }
    with Flow(spark, output_dir) as flow:
        timeouts = store_findings(
            flow, "timeouts", streams, timeout_detector(policy), policy.grace_ms
        )
    return timeouts.at_end_of_input()


def velocity_detector(least_orders: int, span_ms: int) -> Detector:
    """Build a detector for customers placing `least_orders` or more distinct orders in `span_ms`."""

    def find_alerts(checkouts: DataFrame) -> DataFrame:
        counts = patterns.recent_order_counts(checkouts, span_ms)
        return counts.filter(F.col("recent_orders") >= least_orders)

    def prune_state(
        checkouts: DataFrame, pending_alerts: DataFrame, watermark: int
    ) -> DataFrame:
        return checkouts.filter(F.col("event_ts") >= watermark - span_ms)

    return Detector(find_alerts, F.col("event_ts"), prune_state)


def customer_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    least_orders: int = 5,
    span_ms: int = 10 * MINUTE_MS,
) -> DataFrame:
    """Alert each time a customer meets the velocity threshold (default: 5 orders in 10 minutes)."""
    streams = {
        CHECKOUT: _valid_stream(spark, data_dir, CHECKOUT, "customer_id", "order_id")
    }
    detector = velocity_detector(least_orders, span_ms)
    with Flow(spark, output_dir) as flow:
        alerts = store_findings(
            flow, "velocity_alerts", streams, detector, policy.grace_ms
        )
    return alerts.at_end_of_input()


def streak_detector(least_failures: int) -> Detector:
    """Build a detector for authorizations after `least_failures` or more failures on an order.

    Failed attempts count regardless of their age.
    """

    def find_alerts(payments: DataFrame) -> DataFrame:
        return patterns.failure_streaks(payments).filter(
            F.col("failed_attempts") >= least_failures
        )

    def prune_state(
        payments: DataFrame, pending_alerts: DataFrame, watermark: int
    ) -> DataFrame:
        authorized = payments.filter(has_status(AUTHORIZED)).groupBy("order_id")
        streak_ends = authorized.agg(F.max("event_ts").alias("last_streak_end"))
        failures = salted_left_join(
            payments.filter(has_status(FAILED)), streak_ends, "order_id", ["payment_id"]
        )
        return failures.filter(
            F.col("event_ts") > F.coalesce("last_streak_end", F.lit(-1))
        )

    def get_lookup_keys(payments: DataFrame) -> DataFrame:
        return payments.filter(has_status(AUTHORIZED)).select("order_id")

    return Detector(find_alerts, F.col("authorized_ts"), prune_state, get_lookup_keys)


def failure_streak_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    least_failures: int = 3,
) -> DataFrame:
    """Flag authorizations after `least_failures` or more failures on the same order.

    This pattern can indicate card testing.
    """
    payment_columns = ("order_id", "payment_id", "payment_status", "fraud_score")
    streams = {PAYMENT: _valid_stream(spark, data_dir, PAYMENT, *payment_columns)}
    detector = streak_detector(least_failures)
    with Flow(spark, output_dir) as flow:
        alerts = store_findings(
            flow, "streak_alerts", streams, detector, policy.grace_ms
        )
    return alerts.at_end_of_input()


def customer_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    gap_ms: int = 30 * MINUTE_MS,
) -> DataFrame:
    """Sessionize each customer's checkouts using an inactivity gap (default: 30 minutes)."""
    checkouts = _valid_stream(
        spark, data_dir, CHECKOUT, "customer_id", "order_id", "quantity"
    )
    with Flow(spark, output_dir) as flow:
        sessions = store_sessions(flow, "sessions", checkouts, gap_ms, policy.grace_ms)
    return sessions.at_end_of_input()


def gateway_windows(payments: DataFrame, span_ms: int, policy: Policy) -> DataFrame:
    """Count payments and failures per gateway in `span_ms` windows sliding by `policy.window_ms`."""
    timestamped = payments.withColumn("clock", event_time(F.col("event_ts")))
    window = F.window(
        "clock", format_duration(span_ms), format_duration(policy.window_ms)
    )
    return (
        timestamped.filter(F.col("gateway").isNotNull())
        .withWatermark("clock", format_duration(policy.grace_ms))
        .groupBy("gateway", window)
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if(has_status(FAILED)).alias("failed_count"),
        )
        .select(
            "gateway",
            F.unix_millis("window.start").alias("window_start"),
            F.unix_millis("window.end").alias("window_end"),
            "payment_count",
            "failed_count",
            (F.col("failed_count") / F.col("payment_count")).alias("failure_rate"),
        )
    )


def gateway_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    least_payments: int = 5,
    span_ms: int = 15 * MINUTE_MS,
) -> DataFrame:
    """Alert when a gateway's failure rate reaches 50% in a sliding window (default: 15 minutes).

    The output table stores every window with an `is_alert` flag, so an alert is retracted if later
    payments bring the window's failure rate back below the threshold.
    """
    payments = _valid_stream(spark, data_dir, PAYMENT, "gateway", "payment_status")
    payment_count = F.col("payment_count")
    is_alert = (payment_count >= least_payments) & (
        2 * F.col("failed_count") >= payment_count
    )
    windows = gateway_windows(payments, span_ms, policy).withColumn(
        "is_alert", is_alert
    )
    with Flow(spark, output_dir) as flow:
        flow.upsert("gateway_alerts", windows, ["gateway", "window_start"])
    return flow.read("gateway_alerts").filter(F.col("is_alert")).drop("is_alert")
