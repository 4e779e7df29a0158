"""Payment lifecycle reports: retries, reversals and stuck pending payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.groups import salted_left_join
from tillstream.operators.validation import (
    AUTHORIZED,
    FAILED,
    PENDING,
    REVERSED,
    has_status,
)
from tillstream.plans.history import History
from tillstream.policy import DEFAULT_POLICY, Policy


def trace_retries(payments: DataFrame) -> DataFrame:
    """Find each order's first authorization after a failure, if any, and count prior failures."""
    event_ts, first_failed_ts, recovered_ts = map(
        F.col, ("event_ts", "first_failed_ts", "recovered_ts")
    )
    attempt_cols = ["payment_id", "event_ts"]
    failures = payments.filter(has_status(FAILED)).select("order_id", *attempt_cols)
    authorized = payments.filter(has_status(AUTHORIZED)).select(
        "order_id", *attempt_cols
    )
    first_failures = failures.groupBy("order_id").agg(
        F.min(event_ts).alias("first_failed_ts")
    )
    recoveries = (
        salted_left_join(authorized, first_failures, "order_id", spread_by=attempt_cols)
        .filter(event_ts > first_failed_ts)
        .groupBy("order_id")
        .agg(F.min(event_ts).alias("recovered_ts"))
    )
    return (
        salted_left_join(failures, recoveries, "order_id", spread_by=attempt_cols)
        .filter(recovered_ts.isNull() | (event_ts < recovered_ts))
        .groupBy("order_id")
        .agg(
            F.min(event_ts).alias("first_failed_ts"),
            F.min(recovered_ts).alias("recovered_ts"),
            (F.min(recovered_ts) - F.min(event_ts)).alias("recovery_ms"),
            F.count_distinct("payment_id").alias("failed_attempts"),
        )
    )


def payment_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retry success and time to recovery for each order with a failed payment."""
    return trace_retries(History(spark, data_dir).payments())


def reversed_releases(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find orders released for fulfillment on a payment that the gateway has reversed.

    The rules evaluate each payment event independently, so nothing else flags these for recall.
    """
    history = History(spark, data_dir, policy)
    reversals = (
        history.payments()
        .filter(has_status(REVERSED))
        .groupBy("order_id", "payment_id")
        .agg(F.min("event_ts").alias("reversed_ts"))
    )
    return (
        history.releases()
        .join(reversals, ["order_id", "payment_id"])
        .select(
            "order_id",
            "payment_id",
            "paid_amount",
            "currency",
            "released_ts",
            "reversed_ts",
        )
    )


def stuck_pending_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending payment attempts that were never authorized, failed or reversed."""
    is_pending = has_status(PENDING)
    return (
        History(spark, data_dir)
        .payments()
        .filter(F.col("payment_status").isin(PENDING, AUTHORIZED, FAILED, REVERSED))
        .groupBy("order_id", "payment_id")
        .agg(
            F.bool_and(is_pending).alias("is_stuck"),
            F.min("event_ts").alias("pending_since"),
            F.count("*").alias("notice_count"),
        )
        .filter(F.col("is_stuck"))
        .drop("is_stuck")
    )
