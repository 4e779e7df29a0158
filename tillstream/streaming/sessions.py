"""Streaming sessionization of checkouts, at a cost that does not grow with session length.

The finalized part of an open session is carried between micro-batches as one summary row. Orders
already counted are tracked in a keyed table, and each micro-batch looks up only the order keys it
contains. Once a session closes, its orders are removed at their partition's next compaction.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.groups import salted_left_join, union_by_name
from tillstream.operators.patterns import as_visits, sessionize, sessions_as_visits
from tillstream.schemas import CHECKOUT
from tillstream.sources.tables import KeyedTable
from tillstream.streaming.clock import FEED, EventClock, MicroBatch
from tillstream.streaming.detectors import Findings
from tillstream.streaming.flow import Flow

_ORDER_KEY = ["order_id", "customer_id"]


def _orders_within(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the orders counted at or after the start of one of their customer's `sessions`."""
    session_starts = sessions.select(
        F.col("customer_id").alias("visitor"), "session_start"
    )
    same_customer = F.col("customer_id") == F.col("visitor")
    return orders.join(
        session_starts,
        same_customer & (F.col("counted_ts") >= F.col("session_start")),
        "semi",
    )


def store_sessions(
    flow: Flow, name: str, checkouts: DataFrame, gap_ms: int, grace_ms: int
) -> Findings:
    """Start a stage that appends a session once no checkout in the grace period can extend it."""
    clock = EventClock(flow, name, {CHECKOUT: as_visits(checkouts)}, grace_ms)
    sessions = Findings(flow.folder / name)
    counted_orders = KeyedTable(flow.folder / f"checkpoints/{name}_orders", _ORDER_KEY)
    event_ts = F.col("event_ts")
    closes_at = F.col("session_end") + gap_ms

    def with_counted_ts(visits: DataFrame) -> DataFrame:
        join_key = F.struct(*_ORDER_KEY).alias("order")
        lookup = counted_orders.read(keys_of=visits.dropna(subset=_ORDER_KEY)).select(
            join_key, "counted_ts"
        )
        keyed_visits = visits.drop("counted_ts").select("*", join_key)
        return salted_left_join(
            keyed_visits, lookup, "order", spread_by=["event_ts"]
        ).drop("order")

    def process_batch(batch: MicroBatch) -> None:
        visits = union_by_name([batch.events.drop(FEED), *batch.carried])
        enriched_visits = with_counted_ts(visits) if batch.carried else visits
        sessions.store(batch, sessionize(enriched_visits, gap_ms), closes_at)

        is_final = event_ts < batch.watermark
        open_sessions = sessionize(enriched_visits.filter(is_final), gap_ms).filter(
            closes_at >= batch.watermark
        )
        clock.carry(
            batch,
            union_by_name(
                [visits.filter(~is_final), sessions_as_visits(open_sessions)]
            ),
        )

        # Upsert last, so that a retried batch never treats its own orders as already counted.
        filter_to_open_sessions = partial(
            _orders_within, sessions.open_at(batch.batch_id)
        )
        finalized_orders = (
            visits.filter(is_final)
            .select(*_ORDER_KEY, event_ts.alias("counted_ts"))
            .dropna()
        )
        max_counted_ts = F.max("counted_ts").alias("counted_ts")
        orders = (
            filter_to_open_sessions(finalized_orders)
            .groupBy(*_ORDER_KEY)
            .agg(max_counted_ts)
        )
        counted_orders.upsert(
            batch.batch_id, orders, still_needed=filter_to_open_sessions
        )

    sessions.declare_for(sessionize(clock.sample(), gap_ms))
    clock.start(process_batch, sessions)
    return sessions
