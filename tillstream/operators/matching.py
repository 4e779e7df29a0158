"""FIFO matching of checkouts to payments, using each event at most once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.choices import sort_key
from tillstream.operators import kernels
from tillstream.operators.groups import union_by_name
from tillstream.operators.pairing import paired
from tillstream.operators.running import (
    INSTANT,
    SEGMENT,
    Running,
    segment_by_range,
    with_running_aggregates,
)
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.sources.workspace import materialize

# Queue operations, encoded as offsets from the event time in match intervals. Operations with the
# same timestamp are applied in this order.
_OFFERED, _CLAIMED, _EXPIRED = -1, 0, 1


def match_fifo(
    checkouts: DataFrame,
    payments: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    large_order_threshold: int = 1000,
) -> DataFrame:
    """Match each distinct checkout, oldest first, to the oldest unmatched payment in the interval.

    Orders with at most `large_order_threshold` events are matched sequentially. Larger orders use
    a distributed prefix scan that produces the same result.

    Returns `order_id`, `checkout_ts`, `checkout_event_id`, `payment_ts` and `payment_event_id`.
    """
    sides = {True: checkouts, False: paired(payments, checkouts, policy)}
    events = materialize(
        union_by_name(
            df.select(
                "order_id",
                "event_ts",
                "event_id",
                F.lit(is_checkout).alias("is_checkout"),
            )
            for is_checkout, df in sides.items()
        ).distinct()
    )
    event_counts = events.groupBy("order_id").count()
    large_orders = materialize(
        event_counts.where(F.col("count") > large_order_threshold)
    )
    if large_orders.isEmpty():
        return _match_small_orders(events, policy.match_interval_ms)
    return union_by_name(
        match_fn(events.join(large_orders, "order_id", how), policy.match_interval_ms)
        for match_fn, how in [
            (_match_small_orders, "left_anti"),
            (_match_large_orders, "left_semi"),
        ]
    )


def _match_small_orders(events: DataFrame, reach: int) -> DataFrame:
    """Match orders of bounded size by folding over each order's sorted checkouts."""
    event = sort_key(["event_ts", "event_id"])
    is_checkout = F.col("is_checkout")
    orders = events.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.when(is_checkout, event))).alias("checkout"),
        F.sort_array(F.collect_list(F.when(~is_checkout, event))).alias("free"),
    )

    def match_checkout(acc: Column, checkout: Column) -> Column:
        ts = checkout["event_ts"]
        available = F.filter(
            acc["free"], lambda payment: payment["event_ts"] >= ts - reach
        )
        is_matched = F.get(available, 0)["event_ts"] <= ts + reach
        return F.struct(
            F.slice(
                available, F.when(is_matched, 2).otherwise(1), F.size(acc["free"])
            ).alias("free"),
            F.array_append(acc["taken"], F.when(is_matched, F.get(available, 0))).alias(
                "taken"
            ),
        )

    initial_state = F.struct("free", F.slice("free", 1, 0).alias("taken"))
    matches = F.aggregate("checkout", initial_state, match_checkout)["taken"].alias(
        "payment"
    )
    return orders.select(
        "order_id", F.inline(F.arrays_zip("checkout", matches))
    ).select(
        "order_id",
        F.col("checkout.event_ts").alias("checkout_ts"),
        F.col("checkout.event_id").alias("checkout_event_id"),
        F.col("payment.event_ts").alias("payment_ts"),
        F.col("payment.event_id").alias("payment_event_id"),
    )


def _match_large_orders(events: DataFrame, reach: int) -> DataFrame:
    """Match orders of any size without processing a whole order in a single task.

    An order's payments form a queue: each is enqueued (`offered`) one interval before its event
    time and expires one interval after. If `dequeued` payments were matched or expired before a
    checkout, the count afterwards is `min(max(dequeued, expired) + 1, offered)`. Subtracting the
    checkout's sequence number turns this update into a clamp. Clamps compose, so the updates can
    be combined segment by segment.
    """
    queue = materialize(_queue_events(events, reach))
    checkout_seq = F.col("claimed")
    checkouts = queue.where(F.col("step") == _CLAIMED).withColumns(
        {
            "low": F.least(F.col("expired") + 1, F.col("offered")) - checkout_seq,
            "high": F.col("offered") - checkout_seq,
        }
    )
    dequeued_before = F.col("lead") + checkout_seq - 1
    head_pos = F.greatest(dequeued_before, F.col("expired")) + 1
    assignments = _with_queue_offset(checkouts).select(
        "order_id",
        F.col("event_ts").alias("checkout_ts"),
        F.col("event_id").alias("checkout_event_id"),
        # Give unmatched checkouts unique negative positions to avoid skewing the join.
        F.when(head_pos <= F.col("offered"), head_pos)
        .otherwise(-checkout_seq)
        .alias("position"),
    )
    payments = queue.where(F.col("step") == _OFFERED).select(
        "order_id",
        F.col("offered").alias("position"),
        F.col("event_ts").alias("payment_ts"),
        F.col("event_id").alias("payment_event_id"),
    )
    return assignments.join(payments, ["order_id", "position"], "left").drop("position")


def _queue_events(events: DataFrame, reach: int) -> DataFrame:
    """Return offer and claim rows with running offered, claimed and expired counts in queue order."""
    op = F.col("step")
    ops = F.when(F.col("is_checkout"), F.lit([_CLAIMED])).otherwise(
        F.lit([_OFFERED, _EXPIRED])
    )
    events = events.withColumn("step", F.explode(ops)).withColumns(
        {
            INSTANT: F.col("event_ts") + op.cast("long") * reach,
            "has_no_id": F.isnull("event_id"),
        }
    )

    def running_count(op_type: int) -> Running:
        return Running(F.sum, (op == op_type).cast("long"))

    order_by = [INSTANT, "step", "has_no_id", "event_id"]
    with_counts = with_running_aggregates(
        segment_by_range(events, ["order_id"], order_by),
        ["order_id"],
        order_by,
        offered=running_count(_OFFERED),
        claimed=running_count(_CLAIMED),
        expired=running_count(_EXPIRED),
    )
    return with_counts.where(op != _EXPIRED).drop(INSTANT, "has_no_id", "is_checkout")


def _compose_clamps(clamps: DataFrame, partition_by: list[str]) -> DataFrame:
    """Replace each clamp with the composition of its group's clamps up to and including it."""
    window = Window.partitionBy(*partition_by).orderBy("claimed")
    ranked = clamps.withColumn("rank", F.row_number().over(window))
    return ranked.mapInPandas(kernels.compose_clamps, ranked.schema).drop("rank")


def _with_queue_offset(checkouts: DataFrame) -> DataFrame:
    """Add `lead`: payments dequeued minus checkouts processed, before each checkout."""

    def clamp(value: Column) -> Column:
        return F.least(F.greatest(value, F.col("low")), F.col("high"))

    def apply_previous_clamp(value: Column, partition_by: list[str]) -> Column:
        return F.lag(clamp(value)).over(
            Window.partitionBy(*partition_by).orderBy("claimed")
        )

    segment_key = ["order_id", SEGMENT]
    prefix_clamps = materialize(_compose_clamps(checkouts, segment_key))
    segment_clamps = prefix_clamps.groupBy(*segment_key).agg(
        *(F.max_by(name, "claimed").alias(name) for name in ("low", "high", "claimed"))
    )
    segment_offsets = (
        _compose_clamps(segment_clamps, ["order_id"])
        .select(
            *segment_key, apply_previous_clamp(F.lit(0), ["order_id"]).alias("entry")
        )
        .where(F.col("entry") != 0)
    )
    initial_offset = F.coalesce("entry", F.lit(0))
    offset = F.coalesce(
        apply_previous_clamp(initial_offset, segment_key), initial_offset
    )
    return prefix_clamps.join(segment_offsets, segment_key, "left").withColumn(
        "lead", offset
    )
