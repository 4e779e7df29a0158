"""Watermark and state management for stages that run batch operators on each micro-batch.

Spark's keyed state sends all rows for a key to one task, so hot keys such as the guest account or
a placeholder order ID would cause severe skew. These stages buffer events in a state table
instead, so adaptive query execution can split any skewed key at runtime.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.groups import union_by_name
from tillstream.sources.tables import VERSION, AppendedTable, Table, VersionedTable
from tillstream.streaming.flow import Flow

FEED = "feed"


@dataclass(frozen=True)
class MicroBatch:
    """The events, state and watermarks of a single micro-batch.

    Attributes:
        events: New on-time events, with the source stream's name in the `feed` column.
        size: Number of rows in `events`.
        carried: State from previous batches, as a list of at most one DataFrame.
        late_before: The watermark before this batch.
        watermark: The watermark after this batch.
        notes: `EventClock` metadata to commit with this batch's state.
    """

    batch_id: int
    events: DataFrame
    size: int
    carried: list[DataFrame]
    late_before: int
    watermark: int
    notes: dict


class EventClock:
    """Tracks the minimum watermark across input streams.

    Events that arrive after the grace period are written to `NAME_late_events`. Writes are
    idempotent: each is committed under its batch ID, so a retried or restarted batch performs
    only the missing writes.
    """

    def __init__(
        self, flow: Flow, name: str, streams: Mapping[str, DataFrame], grace_ms: int
    ):
        self._flow = flow
        self._name = name
        self._grace_ms = grace_ms
        self._stream = union_by_name(
            df.withColumn(FEED, F.lit(feed)) for feed, df in streams.items()
        )
        self._at_first = {
            "newest": dict.fromkeys(streams),
            "late_rows": 0,
            "held": [],
            "since": 0,
        }
        self._carried = VersionedTable(flow.folder / f"checkpoints/{name}_carried")
        self._late = AppendedTable(flow.folder / f"{name}_late_events")
        self._late.declare(self._stream.schema)

    def sample(self) -> DataFrame:
        """Return an empty batch DataFrame with the event schema, for deriving output schemas."""
        return self._late.read_versions([]).drop(VERSION)

    def start(self, process_batch: Callable[[MicroBatch], None], output: Table) -> None:
        """Start the stage. `process_batch` must end by calling `carry` or `extend`."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                process_batch(self._advance(batch_df.persist(), batch_id))
            finally:
                batch_df.unpersist()

        writer = self._stream.writeStream.foreachBatch(run_batch)
        self._flow.start(self._name, writer, output, self._gauges)

    def carry(self, batch: MicroBatch, state_df: DataFrame) -> None:
        """Commit `state_df` as the state for the next batch, replacing all previous state."""
        metadata = batch.notes | {"held": [[batch.batch_id, None]]}
        self._carried.commit(batch.batch_id, state_df.hint("rebalance"), metadata)

    def extend(self, batch: MicroBatch, since: int) -> None:
        """Append new events to the state and evict those before `since`, without rewriting any."""
        retained = [entry for entry in batch.notes["held"] if entry[1] >= since]
        new_events = batch.events.filter(F.col("event_ts") >= since)
        self._carried.commit(
            batch.batch_id, new_events, batch.notes | {"held": retained, "since": since}
        )

    def _watermark(self, max_ts_by_feed: Mapping[str, int | None]) -> int:
        return (
            0
            if None in max_ts_by_feed.values()
            else max(0, min(max_ts_by_feed.values()) - self._grace_ms)
        )

    def _waiting(self, metadata: dict) -> DataFrame:
        state_df = self._carried.read_versions(
            version for version, _ in metadata["held"]
        )
        return state_df.filter(F.col("event_ts") >= metadata["since"]).drop(VERSION)

    def _advance(self, batch_df: DataFrame, batch_id: int) -> MicroBatch:
        prev_metadata = (
            self._carried.notes(batch_id - 1) if batch_id else self._at_first
        )
        self._carried.expire(
            keep=[batch_id - 1, *(version for version, _ in prev_metadata["held"])]
        )
        event_ts = F.col("event_ts")
        prev_watermark = self._watermark(prev_metadata["newest"])
        stats_df = batch_df.groupBy(FEED).agg(
            F.max(event_ts).alias("latest"),
            F.count_if(event_ts < prev_watermark).alias("late"),
            F.count_if(event_ts >= prev_watermark).alias("on_time"),
        )
        stats = stats_df.collect()
        if late_count := sum(row.late for row in stats):
            self._late.commit(batch_id, batch_df.filter(event_ts < prev_watermark))

        max_ts_by_feed = dict(prev_metadata["newest"])
        max_ts_by_feed |= {
            row[FEED]: max(row.latest, max_ts_by_feed[row[FEED]] or 0) for row in stats
        }
        batch_max_ts = max((row.latest for row in stats), default=-1)
        metadata = prev_metadata | {
            "newest": max_ts_by_feed,
            "late_rows": prev_metadata["late_rows"] + late_count,
            "held": [*prev_metadata["held"], [batch_id, batch_max_ts]],
        }
        state = [self._waiting(prev_metadata)] if prev_metadata["held"] else []
        events = batch_df.filter(event_ts >= prev_watermark)
        size = sum(row.on_time for row in stats)
        return MicroBatch(
            batch_id,
            events,
            size,
            state,
            prev_watermark,
            self._watermark(max_ts_by_feed),
            metadata,
        )

    def _gauges(self) -> dict[str, int | None]:
        """Return stage metrics for the health report that Spark's built-in metrics do not track."""
        if not (versions := self._carried.versions()):
            return {}
        metadata = self._carried.notes(versions[-1])
        return {
            "state_rows": self._waiting(metadata).count(),
            "state_bytes": sum(
                self._carried.folder_of(entry[0]).size() for entry in metadata["held"]
            ),
            "late_rows_dropped": metadata["late_rows"],
            "watermark_ts": self._watermark(metadata["newest"]),
            "newest_event_ts": max(
                filter(None, metadata["newest"].values()), default=None
            ),
        }
