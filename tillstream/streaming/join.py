"""The stage that joins the checkout and payment streams and writes a decision for each match.

Each micro-batch joins its new events with each other and with the stored events of the last few
minutes. This is a batch join, so adaptive query execution splits skewed partitions without hot
order keys being known in advance, and backlogs and long catch-ups never go through a state store.

A very large micro-batch is split into event-time ranges, which are joined and written sequentially.
This bounds the size of each shuffle and limits the work lost in a crash to one range.
"""

from collections.abc import Iterator, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.decisions import correlate
from tillstream.operators.groups import union_by_name
from tillstream.policy import Policy
from tillstream.schemas import (
    DECISION_COLUMNS,
    DECISIONS,
    EVENT_KINDS,
    PAYMENT,
    VALID_COLUMNS,
)
from tillstream.sources.tables import VERSION, AppendedTable, VersionedTable
from tillstream.streaming.clock import FEED, EventClock, MicroBatch
from tillstream.streaming.flow import Flow

RANGE_EVENTS_SETTING = "spark.tillstream.join.rangeEvents"
RANGE_EVENTS = 10**9

_RANGE, _IS_NEW = "time_range", "is_new"


def _range_index(ts: Column, bounds: Sequence[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted `bounds` at or before `ts`."""
    if not bounds:
        return F.lit(offset)
    middle = len(bounds) // 2
    left = _range_index(ts, bounds[:middle], offset)
    right = _range_index(ts, bounds[middle + 1 :], offset + middle + 1)
    return F.when(ts < bounds[middle], left).otherwise(right)


def _split_by_time_range(
    batch: MicroBatch, num_ranges: int, interval_ms: int, staging: VersionedTable
) -> Iterator[tuple[DataFrame, list[DataFrame]]]:
    """Stage about `num_ranges` similarly sized ranges and yield each one's new and retained events.

    A checkout belongs to one range, while a payment is replicated to every range that overlaps its
    match interval, so each pair is joined exactly once.
    """
    if not staging.has_version(batch.batch_id):
        probabilities = [index / num_ranges for index in range(1, num_ranges)]
        bounds = sorted(
            set(
                map(
                    int,
                    batch.events.approxQuantile(
                        "event_ts", probabilities, 0.1 / num_ranges
                    ),
                )
            )
        )
        ts = F.col("event_ts")
        margin = F.when(F.col(FEED) == PAYMENT, interval_ms).otherwise(0)
        range_ids = F.sequence(
            _range_index(ts - margin, bounds), _range_index(ts + margin, bounds)
        )
        events = union_by_name(
            [batch.events.withColumn(_IS_NEW, F.lit(True)), *batch.carried]
        )
        staging.commit(batch.batch_id, events.withColumn(_RANGE, F.explode(range_ids)))
    for range_id in sorted(
        staging.folder_of(batch.batch_id).partition_values(_RANGE), key=int
    ):
        events = staging.read_folders(
            [f"{VERSION}={batch.batch_id}/{_RANGE}={range_id}"]
        )
        retained = [events.filter(F.col(_IS_NEW).isNull())] if batch.carried else []
        yield events.filter(_IS_NEW), retained


def store_pairs(
    flow: Flow, streams: Mapping[str, DataFrame], policy: Policy, *extra_cols: Column
) -> None:
    """Join the two streams and append the resulting decisions to the output table, exactly once.

    An event is evicted from state once no on-time event could match it. `RANGE_EVENTS_SETTING`
    sets the approximate number of events joined at once; it does not affect the result.

    Args:
        streams: The streams of valid checkouts and payments.
        extra_cols: Constant columns to add to the decisions that this run writes.
    """
    interval = flow.remembered("match_interval_ms", lambda: policy.match_interval_ms)
    if interval != policy.match_interval_ms:
        raise ValueError(
            f"the state in {flow.folder} was saved for an interval of {interval} ms"
        )
    feeds = {kind: streams[kind].select(*VALID_COLUMNS[kind]) for kind in EVENT_KINDS}
    clock = EventClock(flow, DECISIONS, feeds, policy.grace_ms)
    table = AppendedTable(flow.folder / DECISIONS)
    staging = VersionedTable(
        flow.folder / f"checkpoints/{DECISIONS}_ranges", partition_by=[_RANGE]
    )
    range_size = int(flow.spark.conf.get(RANGE_EVENTS_SETTING, str(RANGE_EVENTS)))

    def build_decisions(
        checkout_source: DataFrame, payment_source: DataFrame
    ) -> DataFrame:
        sides = (
            events.filter(F.col(FEED) == kind).select(*VALID_COLUMNS[kind])
            for kind, events in zip(EVENT_KINDS, (checkout_source, payment_source))
        )
        return correlate(*sides, policy).select(*DECISION_COLUMNS, *extra_cols)

    def join_new_events(new_events: DataFrame, retained: list[DataFrame]) -> DataFrame:
        with_new_checkout = build_decisions(
            new_events, union_by_name([new_events, *retained])
        )
        return union_by_name(
            [with_new_checkout, *(build_decisions(df, new_events) for df in retained)]
        )

    def process_batch(batch: MicroBatch) -> None:
        if batch.size <= range_size:
            table.commit(batch.batch_id, join_new_events(batch.events, batch.carried))
        elif not table.has_version(batch.batch_id):
            ranges = _split_by_time_range(
                batch, ceil(batch.size / range_size), interval, staging
            )
            table.commit_in_parts(
                batch.batch_id, (join_new_events(*events) for events in ranges)
            )
            staging.expire(keep=[])
        clock.extend(batch, since=max(0, batch.watermark - interval))

    table.declare(build_decisions(clock.sample(), clock.sample()).schema)
    clock.start(process_batch, table)
