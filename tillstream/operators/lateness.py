"""Lateness of out-of-order events, computed in batch from their arrival times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import MINUTE_MS
from tillstream.operators.running import (
    SEGMENT,
    Reach,
    Running,
    segment_by_time,
    with_running_aggregates,
)
from tillstream.sources.workspace import materialize


def _segment_by_minute(df: DataFrame) -> DataFrame:
    return segment_by_time(df, "arrival", MINUTE_MS * 1000)


def _with_arrival(df: DataFrame) -> DataFrame:
    return df.withColumn("arrival", F.unix_micros("received_at"))


def with_stream_time(
    df: DataFrame, event_time: Column, among: DataFrame | None = None
) -> DataFrame:
    """Add `stream_time`: the maximum `event_time` over rows with a strictly earlier `received_at`.

    It is null for the first arrivals. The running maximum is computed over distinct arrival
    timestamps, partitioned by minute to avoid a global sort. If `df` is a subset of the feed, pass
    the full feed as `among`.
    """
    feed = _with_arrival(df if among is None else among)
    max_per_arrival = feed.groupBy("arrival").agg(F.max(event_time).alias("newest"))
    preceding_max = Running(F.max, F.col("newest"), Reach.BEFORE)
    stream_times = with_running_aggregates(
        _segment_by_minute(max_per_arrival), [], ["arrival"], stream_time=preceding_max
    )
    joined_df = _with_arrival(df).join(
        stream_times.select("arrival", "stream_time"), "arrival"
    )
    return joined_df.drop("arrival")


def with_lateness(events: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Add `stream_time` and `lateness_ms` (0 for in-order events) to one feed's valid events."""
    stream_time_df = with_stream_time(events, F.col("event_ts"), among)
    lag_ms = F.col("stream_time") - F.col("event_ts")
    return stream_time_df.withColumn("lateness_ms", F.greatest(lag_ms, F.lit(0)))


def filter_late_events(events: DataFrame, grace_ms: int) -> DataFrame:
    """Return the rows of `with_lateness` whose lateness exceeds the grace period.

    Most events are on time even against the stream time at the end of their arrival minute. A
    small per-minute table filters them out before any full rows are shuffled.
    """
    event_time = F.col("event_ts")
    segmented_df = _segment_by_minute(_with_arrival(events))
    running_max = (
        F.max(F.max(event_time)).over(Window.orderBy(SEGMENT)).alias("by_minutes_end")
    )
    minute_stream_times = materialize(segmented_df.groupBy(SEGMENT).agg(running_max))
    candidates = segmented_df.join(minute_stream_times, SEGMENT).filter(
        event_time < F.col("by_minutes_end") - grace_ms
    )
    lateness_df = with_lateness(candidates.select(*events.columns), among=events)
    return lateness_df.filter(F.col("lateness_ms") > grace_ms)
