"""Event patterns per customer or order: order bursts, sessions and payment failure streaks.

Rows are pre-aggregated into time buckets before any window function runs, so hot keys such as the
guest account and placeholder orders do not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import floor_to
from tillstream.operators.groups import union_by_name
from tillstream.operators.running import INSTANT, Reach, Running, as_of_join
from tillstream.operators.validation import AUTHORIZED, FAILED, has_status


def recent_order_counts(checkouts: DataFrame, lookback_ms: int) -> DataFrame:
    """Count a customer's distinct orders in the trailing `lookback_ms` at each checkout time.

    Time is split into buckets of `lookback_ms`. Within a bucket, an order counts from its first
    checkout onwards, and before that while its last checkout in the previous bucket is still in
    the lookback window. The count is therefore a running sum over at most `lookback_ms`
    timestamps, with no self-join.

    Returns `customer_id`, `event_ts`, `recent_orders` and `first_recent_ts`.
    """
    ts = F.col("event_ts")
    bucket = floor_to(F.col("event_ts"), lookback_ms)
    null_ts = F.lit(None).cast("long")
    bucketed = checkouts.select(
        "customer_id",
        "order_id",
        F.stack(F.lit(2), bucket, ts, null_ts, bucket + lookback_ms, null_ts, ts).alias(
            "step", "own_ts", "earlier_ts"
        ),
    )

    first_seen_at = F.min("own_ts")
    expires_at = F.max("earlier_ts") + lookback_ms + 1
    in_prev_bucket = expires_at.isNotNull()
    count_deltas = (
        bucketed.groupBy("customer_id", "step", "order_id")
        .agg(
            F.when(in_prev_bucket, F.col("step")).alias("carried_from"),
            F.when(in_prev_bucket, F.least(expires_at, first_seen_at)).alias(
                "carried_until"
            ),
            first_seen_at.alias("own_from"),
        )
        .selectExpr(
            "customer_id",
            "step",
            "stack(3, carried_from, 1, carried_until, -1, own_from, 1) AS (event_ts, change)",
        )
        .filter(ts.isNotNull())
    )
    # Shift each previous-bucket checkout to the last timestamp whose lookback window includes it.
    shifted = bucketed.withColumn(
        "event_ts", F.coalesce("own_ts", F.col("earlier_ts") + lookback_ms)
    )
    timeline = (
        union_by_name([count_deltas, shifted])
        .groupBy("customer_id", "step", "event_ts")
        .agg(
            F.sum("change").alias("change"),
            F.min("own_ts").alias("own_ts"),
            F.min("earlier_ts").alias("earlier_ts"),
        )
    )

    window = Window.partitionBy("customer_id", "step").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = window.orderBy(ts)
    desc_window = window.orderBy(ts.desc())
    earliest_ts = F.coalesce(
        F.min("earlier_ts").over(desc_window), F.min("own_ts").over(asc_window)
    )
    return (
        timeline.withColumns(
            {
                "recent_orders": F.sum("change").over(asc_window),
                "first_recent_ts": earliest_ts,
            }
        )
        .filter(F.col("own_ts").isNotNull())
        .select("customer_id", "event_ts", "recent_orders", "first_recent_ts")
    )


def as_visits(checkouts: DataFrame) -> DataFrame:
    """Convert checkouts to the visit schema that `sessionize` expects.

    A visit spans `since` to `event_ts`. It is either a single checkout with its `order_id`, or an
    aggregate of checkouts with an order count in `orders`. `counted_ts` is the time of the same
    order's latest checkout already included in such an aggregate.
    """
    return checkouts.selectExpr(
        *(
            "customer_id",
            "order_id",
            "event_ts",
            "event_ts AS since",
            "1L AS checkouts",
        ),
        *("0L AS orders", "bigint(quantity) AS units", "bigint(NULL) AS counted_ts"),
    )


def sessions_as_visits(sessions: DataFrame) -> DataFrame:
    """Convert each session to a single visit that later checkouts can extend."""
    return sessions.selectExpr(
        *("customer_id", "session_end AS event_ts", "session_start AS since"),
        *(
            "checkout_count AS checkouts",
            "order_count AS orders",
            "unit_count AS units",
        ),
    )


def sessionize(visits: DataFrame, gap_ms: int) -> DataFrame:
    """Aggregate each customer's visits into sessions, split by inactivity longer than `gap_ms`.

    Visits that end in the same bucket of `gap_ms` always share a session, so the window that
    detects session boundaries processes only one row per customer and bucket.
    """
    bucketed = visits.withColumn("step", floor_to(F.col("event_ts"), gap_ms))
    bounds = [F.min("since").alias("first_ts"), F.max("event_ts").alias("last_ts")]

    window = Window.partitionBy("customer_id").orderBy("step")
    idle_ms = F.col("first_ts") - F.lag("last_ts").over(window)
    bucket_sessions = (
        bucketed.groupBy("customer_id", "step")
        .agg(*bounds)
        .withColumn(
            "opens_at", F.when(idle_ms.isNull() | (idle_ms > gap_ms), F.col("first_ts"))
        )
        .select(
            "customer_id", "step", F.max("opens_at").over(window).alias("session_start")
        )
    )
    is_uncounted = F.coalesce(F.col("counted_ts") < F.col("session_start"), F.lit(True))
    new_order_count = F.count_distinct(F.when(is_uncounted, F.col("order_id")))
    return (
        bucketed.join(bucket_sessions, ["customer_id", "step"])
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("event_ts").alias("session_end"),
            F.sum("checkouts").alias("checkout_count"),
            (F.sum("orders") + new_order_count).alias("order_count"),
            F.sum("units").alias("unit_count"),
        )
    )


def with_next_authorization(
    failures: DataFrame, authorizations: DataFrame
) -> DataFrame:
    """Add `authorized_ts`: the order's first authorization at or after each failure, or null."""
    auth_times = authorizations.select("order_id", F.col("event_ts").alias(INSTANT))
    next_auth = Running(F.min, F.col(INSTANT), Reach.FROM)
    return as_of_join(
        failures, F.col("event_ts"), auth_times, ["order_id"], authorized_ts=next_auth
    )


def failure_streaks(payments: DataFrame) -> DataFrame:
    """Summarize an order's failures strictly between each authorization and the previous one."""
    failures = with_next_authorization(
        payments.filter(has_status(FAILED)), payments.filter(has_status(AUTHORIZED))
    )
    return (
        failures.filter(F.col("authorized_ts") > F.col("event_ts"))
        .groupBy("order_id", "authorized_ts")
        .agg(
            F.min("event_ts").alias("first_failed_ts"),
            F.count_distinct("payment_id").alias("failed_attempts"),
            F.max("fraud_score").alias("max_fraud_score"),
        )
    )
