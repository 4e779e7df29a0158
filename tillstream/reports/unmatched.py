"""Reconciliation reports for unmatched events, computed without building checkout-payment pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.choices import first_matching_label
from tillstream.functions.times import local_date
from tillstream.operators.groups import salted_left_join, union_by_name
from tillstream.operators.nearest import is_next_closer, with_surrounding_times
from tillstream.operators.pairing import unpaired
from tillstream.operators.validation import (
    AUTHORIZED,
    has_status,
    is_readable,
    is_valid,
)
from tillstream.plans.history import History
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import EVENT_KINDS, OTHER_KIND


def _unpaired_events(history: History, kind: str) -> DataFrame:
    return unpaired(
        history.valid(kind), history.valid(OTHER_KIND[kind]), history.policy
    )


def explain_unmatched(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Label each checkout and payment that has no decision with the reason it is unmatched.

    Either the event itself is INVALID, its order has NO_COUNTERPART in the other feed, all its
    counterparts are invalid (COUNTERPART_INVALID), or all valid ones are OUTSIDE_INTERVAL.
    """
    history = History(spark, data_dir, policy)
    event_key = ["event_id", "order_id", "event_ts"]
    has_valid = F.col("has_valid_counterpart")
    unmatched_reason = first_matching_label(
        {"NO_COUNTERPART": has_valid.isNull(), "COUNTERPART_INVALID": ~has_valid},
        otherwise="OUTSIDE_INTERVAL",
    )

    def classify_unmatched(kind: str) -> DataFrame:
        other_kind = OTHER_KIND[kind]
        counterparts = (
            history.inputs.events(other_kind)
            .groupBy("order_id")
            .agg(F.bool_or(is_valid(other_kind)).alias("has_valid_counterpart"))
        )
        unmatched = _unpaired_events(history, kind).select(*event_key)
        enriched = salted_left_join(
            unmatched, counterparts, "order_id", spread_by=event_key
        )
        invalid = history.inputs.events(kind).filter(~is_valid(kind))
        return union_by_name(
            df.select(
                F.lit(kind).alias("event_kind"), *event_key, reason.alias("explanation")
            )
            for df, reason in [
                (invalid, F.lit("INVALID")),
                (enriched, unmatched_reason),
            ]
        )

    return union_by_name(map(classify_unmatched, EVENT_KINDS))


def stage_reconciliation(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile event counts by arrival date: unreadable, invalid, unpaired and paired."""
    history = History(spark, data_dir, policy)
    day = local_date(F.unix_millis("received_at"), policy.time_zone).alias(
        "arrival_date"
    )

    def flag_events(kind: str) -> DataFrame:
        received = history.inputs.events(kind).select(
            day,
            is_readable(kind).alias("is_readable"),
            is_valid(kind).alias("is_valid"),
        )
        unmatched = _unpaired_events(history, kind).select(
            day, F.lit(True).alias("is_unpaired")
        )
        return union_by_name([received, unmatched]).withColumn(
            "event_kind", F.lit(kind)
        )

    readable = F.col("is_readable")
    valid = F.col("is_valid")
    return (
        union_by_name(map(flag_events, EVENT_KINDS))
        .groupBy("event_kind", "arrival_date")
        .agg(
            F.count(readable).alias("received_rows"),
            F.count_if(~readable).alias("unreadable_rows"),
            F.count_if(readable & ~valid).alias("invalid_rows"),
            F.count("is_unpaired").alias("unpaired_rows"),
            (F.count_if(valid) - F.count("is_unpaired")).alias("paired_rows"),
        )
    )


def orphan_payments(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find unmatched authorized payments and the time gap to each one's nearest checkout."""
    history = History(spark, data_dir, policy)
    authorized_payments = history.payments().filter(has_status(AUTHORIZED))
    event_ts, prev_ts, next_ts, gap_ms = map(
        F.col, ("event_ts", "last_before", "first_after", "gap_ms")
    )
    nearest_ts = F.when(is_next_closer(event_ts, prev_ts, next_ts), next_ts).otherwise(
        prev_ts
    )
    # Time buckets are one match interval wide, so a checkout in the same bucket always matches.
    return (
        with_surrounding_times(
            authorized_payments, history.checkouts(), policy.match_interval_ms
        )
        .filter(F.col("first_within").isNull())
        .select(
            "event_id",
            "order_id",
            "payment_id",
            "event_ts",
            "amount",
            "currency",
            nearest_ts.alias("nearest_checkout_ts"),
            (event_ts - nearest_ts).alias("gap_ms"),
        )
        .filter(gap_ms.isNull() | (F.abs(gap_ms) > policy.match_interval_ms))
    )
