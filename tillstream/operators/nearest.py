"""Nearest-in-time lookups and counts of partner events, without a pairwise join.

Partners are pre-aggregated by time bucket or timestamp before any window function runs, so the
work stays linear and evenly distributed even when an order is a hot key in both feeds.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstream.functions.choices import sort_key
from tillstream.functions.times import floor_to
from tillstream.operators.groups import union_by_name
from tillstream.operators.pairing import ANY_ORDER_SLICE, explode_time_slices


def with_surrounding_times(
    events: DataFrame, partners: DataFrame, bucket_ms: int
) -> DataFrame:
    """Add the same order's partner timestamps around each event, using buckets of `bucket_ms`.

    `last_before` and `first_after` are the closest partner timestamps in any earlier and any later
    bucket. `first_within` is the earliest in the event's own bucket. Each is null if none exists.
    """
    ts = F.col("event_ts")
    bucket = floor_to(ts, bucket_ms).alias("step")
    preceding = Window.partitionBy("order_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets = (
        union_by_name(
            [partners.select("order_id", bucket, ts), events.select("order_id", bucket)]
        )
        .groupBy("order_id", "step")
        .agg(
            F.bool_or(ts.isNull()).alias("is_asked"),
            F.max(F.max(ts)).over(preceding.orderBy("step")).alias("last_before"),
            F.min(ts).alias("first_within"),
            F.min(F.min(ts))
            .over(preceding.orderBy(F.desc("step")))
            .alias("first_after"),
        )
        .filter(F.col("is_asked"))
    )
    return (
        events.select("*", bucket)
        .join(buckets, ["order_id", "step"])
        .drop("step", "is_asked")
    )


def is_next_closer(ts: Column, prev_ts: Column, next_ts: Column) -> Column:
    """Return whether `next_ts` is closer than `prev_ts`. Either may be null; ties go to `prev_ts`."""
    return prev_ts.isNull() | (next_ts - ts < ts - prev_ts)


def _slice_window() -> WindowSpec:
    return Window.partitionBy("order_id", "time_slice").orderBy("event_ts")


def _sum_within(column: str, tolerance_ms: int) -> Column:
    """Sum within `tolerance_ms` using prefix sums, as a sliding frame is recomputed for each row."""

    def prefix_sum(offset_ms: int) -> Column:
        frame = _slice_window().rangeBetween(Window.unboundedPreceding, offset_ms)
        return F.coalesce(F.sum(column).over(frame), F.lit(0))

    return prefix_sum(tolerance_ms) - prefix_sum(-tolerance_ms - 1)


def count_partners(
    feeds: Mapping[str, DataFrame], tolerances_ms: Sequence[int]
) -> DataFrame:
    """Count each feed's nearby events, returning one row per order and event time.

    The column `FEED` counts a feed's events at that exact timestamp, and `FEED_within_TOLERANCE`
    counts those at most that many milliseconds away.
    """
    ts = F.col("event_ts")
    max_tolerance = max(tolerances_ms)
    slice_ms = max_tolerance * ANY_ORDER_SLICE
    range_counts = {
        f"{name}_within_{ms}": _sum_within(name, ms)
        for name in feeds
        for ms in tolerances_ms
    }
    return (
        union_by_name(df.withColumn("feed", F.lit(name)) for name, df in feeds.items())
        .withColumn(
            "time_slice",
            explode_time_slices(ts - max_tolerance, ts + max_tolerance, slice_ms),
        )
        .groupBy("order_id", "time_slice", ts)
        .agg(*(F.count_if(F.col("feed") == name).alias(name) for name in feeds))
        .withColumns(range_counts)
        .filter(F.col("time_slice") == floor_to(ts, slice_ms))
    )


def first_and_last_per_step(
    events: DataFrame, group_by: Sequence[str], bucket_ms: int
) -> DataFrame:
    """Keep the first and last timestamp per order, `group_by` group and bucket of `bucket_ms`.

    These are sufficient to tell whether two groups have events within `bucket_ms`, or any larger
    tolerance, of each other.
    """
    ts = F.col("event_ts")
    return (
        events.groupBy("order_id", *group_by, floor_to(ts, bucket_ms))
        .agg(F.array_distinct(F.array(F.min(ts), F.max(ts))).alias("ends"))
        .select("order_id", *group_by, F.explode("ends").alias("event_ts"))
    )


def with_nearest_partner(
    events: DataFrame, partners: DataFrame, tolerance_ms: int, ties_by: Sequence[str]
) -> DataFrame:
    """Return events with a partner within `tolerance_ms`, adding `nearest` and `candidate_count`.

    `nearest` is a struct of the partner's `event_ts` and `ties_by` columns. Ties go to the earlier
    partner and then to the smallest by `ties_by`.
    """
    ts = F.col("event_ts")
    slice_ms = tolerance_ms * ANY_ORDER_SLICE
    join_keys = ["order_id", "time_slice", "event_ts"]
    probes = events.withColumn("time_slice", floor_to(ts, slice_ms))
    candidates = partners.withColumn(
        "time_slice",
        explode_time_slices(ts - tolerance_ms, ts + tolerance_ms, slice_ms),
    ).select(*join_keys, sort_key(["event_ts", *ties_by]).alias("partner"))
    timeline = (
        union_by_name([candidates, probes.select(*join_keys)])
        .groupBy(*join_keys)
        .agg(
            F.bool_or(F.isnull("partner")).alias("is_asked"),
            F.count("partner").alias("partners"),
            F.min("partner").alias("best"),
        )
    )

    prev_partner = F.col("behind")
    next_partner = F.col("ahead")
    use_next = is_next_closer(ts, prev_partner["event_ts"], next_partner["event_ts"])
    nearest_partners = (
        timeline.withColumns(
            {
                "candidate_count": _sum_within("partners", tolerance_ms),
                "behind": F.last("best", ignorenulls=True).over(_slice_window()),
                "ahead": F.expr("lead(best) IGNORE NULLS").over(_slice_window()),
            }
        )
        .filter(F.col("is_asked") & (F.col("candidate_count") > 0))
        .withColumn("nearest", F.when(use_next, next_partner).otherwise(prev_partner))
        .select(*join_keys, "nearest", "candidate_count")
    )
    return probes.join(nearest_partners, join_keys).drop("time_slice")
