"""Cumulative streaming query metrics. Spark itself retains only recent progress reports."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillstream.functions.times import epoch_millis


def _parse_epoch_millis(timestamp: str | None) -> int | None:
    return (
        None if timestamp is None else epoch_millis(datetime.fromisoformat(timestamp))
    )


@dataclass(frozen=True)
class Totals:
    """Metrics accumulated since a query started.

    `idle_sources` lists the sources that had no input rows in the latest non-empty micro-batch.
    """

    last_batch_id: int = -1
    batch_count: int = 0
    input_rows: int = 0
    busy_ms: int = 0
    started_ms: int = 0
    ended_ms: int = 0
    state_rows: int = 0
    state_bytes: int = 0
    late_rows_dropped: int = 0
    watermark_ts: int | None = None
    newest_event_ts: int | None = None
    idle_sources: tuple[str, ...] = ()

    def plus(self, progress: StreamingQueryProgress) -> "Totals":
        """Return the totals with `progress` added, unless it is already counted or no batch ran."""
        if (
            progress.batchId <= self.last_batch_id
            or "addBatch" not in progress.durationMs
        ):
            return self
        state_operators = progress.stateOperators
        batch_start_ms = _parse_epoch_millis(progress.timestamp)
        input_rows = sum(source.numInputRows for source in progress.sources)
        late_rows = sum(
            operator.numRowsDroppedByWatermark for operator in state_operators
        )
        max_event_times = filter(
            None,
            [self.newest_event_ts, _parse_epoch_millis(progress.eventTime.get("max"))],
        )
        idle_sources = tuple(
            source.description for source in progress.sources if not source.numInputRows
        )
        return Totals(
            last_batch_id=progress.batchId,
            batch_count=self.batch_count + 1,
            input_rows=self.input_rows + input_rows,
            busy_ms=self.busy_ms + progress.batchDuration,
            started_ms=self.started_ms or batch_start_ms,
            ended_ms=batch_start_ms + progress.batchDuration,
            state_rows=sum(
                max(operator.numRowsTotal, 0) for operator in state_operators
            ),
            state_bytes=sum(operator.memoryUsedBytes for operator in state_operators),
            late_rows_dropped=self.late_rows_dropped + late_rows,
            watermark_ts=_parse_epoch_millis(progress.eventTime.get("watermark")),
            newest_event_ts=max(max_event_times, default=None),
            idle_sources=idle_sources if input_rows else self.idle_sources,
        )


class TotalsListener(StreamingQueryListener):
    """Accumulates progress metrics for each query run in a Spark session."""

    def __init__(self) -> None:
        self._by_run: dict[str, Totals] = {}

    def totals(self, query: StreamingQuery) -> Totals:
        """Return the current totals, including reports that have not reached the listener yet."""
        recorded_totals = self._by_run.get(str(query.runId), Totals())
        return reduce(Totals.plus, query.recentProgress, recorded_totals)

    def onQueryProgress(self, event) -> None:
        run_id = str(event.progress.runId)
        self._by_run[run_id] = self._by_run.get(run_id, Totals()).plus(event.progress)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
