"""Event-time interval joins between checkouts and payments of the same order.

The join key is the order id and a time slice, so a hot key such as a placeholder id is distributed
across its whole time range, and each event is only compared with nearby events. Adaptive query
execution splits any slice that is still too large.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import format_duration, event_time, floor_to
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import CHECKOUT, PAYMENT

_PAIR_COLUMN_RENAMES = {
    CHECKOUT: {"event_ts": "checkout_ts", "currency": "order_currency"},
    PAYMENT: {
        "event_ts": "payment_ts",
        "amount": "paid_amount",
        "gateway": "payment_gateway",
    },
}

# Slice width in match intervals. Checkouts near a boundary are replicated to the adjacent slice,
# so narrow slices mean more replication and wide slices mean more non-matching comparisons.
ANY_ORDER_SLICE = 6


def explode_time_slices(start: Column, end: Column, slice_ms: int | Column) -> Column:
    """Generate a row with the start time of each slice that overlaps `[start, end]`."""
    return F.explode(
        F.sequence(floor_to(start, slice_ms), floor_to(end, slice_ms), F.lit(slice_ms))
    )


def pair_events(
    checkouts: DataFrame, payments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Join valid checkouts to valid payments of the same order within the match interval.

    The interval is inclusive, either event may come first, and duplicate events produce duplicate
    pairs. Columns present on both sides are prefixed with `checkout_` and `payment_`.

    On streams, events later than the grace period are dropped, and an event is evicted from state
    once no on-time event could match it.
    """
    ts = F.col("event_ts")
    tolerance_ms = policy.match_interval_ms
    slice_ms = tolerance_ms * ANY_ORDER_SLICE
    shared_cols = set(checkouts.columns) & set(payments.columns) - {"order_id"}

    def prepare_side(events: DataFrame, kind: str, time_slice: Column) -> DataFrame:
        if events.isStreaming:
            events = events.withColumn(f"{kind}_clock", event_time(ts))
            events = events.withWatermark(
                f"{kind}_clock", format_duration(policy.grace_ms)
            )
        renames = {
            name: f"{kind}_{name}" for name in sorted(shared_cols)
        } | _PAIR_COLUMN_RENAMES[kind]
        return events.withColumn("time_slice", time_slice).withColumnsRenamed(renames)

    left_keys = ["order_id", "time_slice"]
    left = prepare_side(
        checkouts,
        CHECKOUT,
        explode_time_slices(ts - tolerance_ms, ts + tolerance_ms, slice_ms),
    )
    right = prepare_side(payments, PAYMENT, floor_to(ts, slice_ms))
    right_keys = [f"other_{name}" for name in left_keys]
    right = right.withColumnsRenamed(dict(zip(left_keys, right_keys)))

    if left.isStreaming and right.isStreaming:
        checkout_time = F.col("checkout_clock")
        interval = F.expr(f"INTERVAL {format_duration(tolerance_ms)}")
        in_range = F.col("payment_clock").between(
            checkout_time - interval, checkout_time + interval
        )
    else:
        # Force a sort-merge join: both feeds are unbounded, so broadcasting on an estimate is unsafe.
        left = left.hint("merge")
        in_range = F.abs(F.col("payment_ts") - F.col("checkout_ts")) <= tolerance_ms
    keys_match = [
        F.col(name) == F.col(other) for name, other in zip(left_keys, right_keys)
    ]
    pairs = left.join(right, [*keys_match, in_range])
    return pairs.drop(*left_keys[1:], *right_keys, "checkout_clock", "payment_clock")


def paired(
    events: DataFrame, partners: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return events with a partner of the same order within the match interval (semi join)."""
    return _range_existence_join(
        events, partners, policy.match_interval_ms, "left_semi"
    )


def unpaired(
    events: DataFrame, partners: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return events with no partner of the same order within the match interval (anti join)."""
    return _range_existence_join(
        events, partners, policy.match_interval_ms, "left_anti"
    )


def _range_existence_join(
    events: DataFrame, partners: DataFrame, tolerance_ms: int, how: str
) -> DataFrame:
    """Semi or anti join events to partners within `tolerance_ms`, without enumerating pairs.

    Partners less than two intervals apart cover one contiguous time range, so they are first merged
    into such ranges. Each event is compared with only a few ranges, even for a hot order.
    """
    ts = F.col("event_ts")
    start = F.col("reach_from")
    end = F.col("reach_to")
    slice_ms = tolerance_ms * ANY_ORDER_SLICE
    merged_ranges = (
        partners.groupBy(
            F.col("order_id").alias("other_order_id"), floor_to(ts, 2 * tolerance_ms)
        )
        .agg(
            (F.min(ts) - tolerance_ms).alias("reach_from"),
            (F.max(ts) + tolerance_ms).alias("reach_to"),
        )
        .select("other_order_id", start, end)
        .withColumn("time_slice", explode_time_slices(start, end, slice_ms))
    )
    join_condition = [
        F.col("order_id") == F.col("other_order_id"),
        floor_to(ts, slice_ms) == F.col("time_slice"),
        ts.between(start, end),
    ]
    return events.join(merged_ranges, join_condition, how)
