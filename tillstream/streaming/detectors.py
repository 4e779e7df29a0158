"""Run batch pattern detection on a stream, with state stored in tables.

A `Detector` unions each micro-batch with the events retained from the previous one and searches
them using standard batch operators that distribute the work evenly.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.groups import union_by_name
from tillstream.sources.filesystem import Location
from tillstream.sources.tables import AppendedTable, KeyedTable
from tillstream.streaming.clock import EventClock, MicroBatch
from tillstream.streaming.flow import Flow

_IS_FINAL = "is_final"


@dataclass(frozen=True)
class Detector:
    """A pattern detector for events with an `event_ts` column.

    Attributes:
        find: Maps events, tagged with their `feed` name, to findings.
        settles_at: The latest event time that could still change a finding.
        keep: Given the events before the watermark, the pending findings and the watermark,
            returns the events to retain because later findings may depend on them.
        recall: For events that may be retained indefinitely, maps newer events to the state keys
            to look up. If set, retained events are deduplicated and stored in a keyed state table
            instead of being carried through every micro-batch.
    """

    find: Callable[[DataFrame], DataFrame]
    settles_at: Column
    keep: Callable[[DataFrame, DataFrame, int], DataFrame]
    recall: Callable[[DataFrame], DataFrame] | None = None


class Findings(AppendedTable):
    """A detector's output. Final findings are appended once; pending ones are stored separately."""

    def __init__(self, folder: Location):
        super().__init__(folder, partition_by=[_IS_FINAL])

    def declare_for(self, findings: DataFrame) -> None:
        self.declare(findings.withColumn(_IS_FINAL, F.lit(True)).schema)

    def store(
        self, batch: MicroBatch, findings: DataFrame, finalizes_at: Column
    ) -> None:
        """Commit a batch's findings, excluding those finalized before this batch."""
        recent = findings.filter(finalizes_at >= batch.late_before)
        self.commit(
            batch.batch_id, recent.withColumn(_IS_FINAL, finalizes_at < batch.watermark)
        )

    def read(self) -> DataFrame:
        """Return the final findings, which no event within the grace period can change."""
        return super().read().filter(F.col(_IS_FINAL)).drop(_IS_FINAL)

    def follow(self) -> DataFrame:
        return super().follow().filter(F.col(_IS_FINAL)).drop(_IS_FINAL)

    def open_at(self, version: int) -> DataFrame:
        return self.read_version(version).filter(~F.col(_IS_FINAL)).drop(_IS_FINAL)

    def at_end_of_input(self) -> DataFrame:
        """Return the final findings plus the latest pending ones, assuming no further input."""
        return union_by_name([self.read(), *map(self.open_at, self.versions()[-1:])])


def store_findings(
    flow: Flow,
    name: str,
    feeds: Mapping[str, DataFrame],
    detector: Detector,
    grace_ms: int,
) -> Findings:
    """Start a stage that runs `detector` over the valid events of one or more feeds.

    Events that are out of order by more than the grace period are written to `NAME_late_events`.
    """
    clock = EventClock(flow, name, feeds, grace_ms)
    findings = Findings(flow.folder / name)
    sample = clock.sample()
    event_ts = F.col("event_ts")
    lookup_keys = detector.recall(sample).columns if detector.recall else []
    state_table = KeyedTable(
        flow.folder / f"checkpoints/{name}_shelf",
        key=list(dict.fromkeys([*lookup_keys, *sample.columns])),
        is_current=F.col("is_kept"),
    )

    def process_batch(batch: MicroBatch) -> None:
        events = union_by_name([batch.events, *batch.carried])
        loaded_state = []
        if detector.recall and batch.carried:
            loaded_state = [
                state_table.read(keys_of=detector.recall(events)).drop("is_kept")
            ]
            events = union_by_name([events, *loaded_state])
        findings.store(batch, detector.find(events), detector.settles_at)

        finalized = events.filter(event_ts < batch.watermark)
        carryover = events.filter(event_ts >= batch.watermark)
        retained = detector.keep(
            finalized, findings.open_at(batch.batch_id), batch.watermark
        )
        if detector.recall:
            # Upsert retained events into the state table and evict loaded events not retained.
            updates = union_by_name(
                [retained.withColumn("is_kept", F.lit(True)), *loaded_state]
            )
            is_retained = (F.count("is_kept") > 0).alias("is_kept")
            state_table.upsert(
                batch.batch_id, updates.groupBy(*state_table.key).agg(is_retained)
            )
        else:
            carryover = union_by_name([carryover, retained.select(*sample.columns)])
        clock.carry(batch, carryover)

    findings.declare_for(detector.find(sample))
    clock.start(process_batch, findings)
    return findings
