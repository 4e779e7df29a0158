"""Skew-resistant running aggregates, row numbers and as-of joins.

A window partitioned by key alone sends all rows of a hot key, such as the guest account or a
placeholder order, to a single task. Here each key's rows are split into consecutive *segments*.
The segments are pre-aggregated, a small window over those partial aggregates computes each
segment's carry-in value, and the row-level window is partitioned by key and segment.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstream.functions.times import MINUTE_MS, floor_to
from tillstream.operators.groups import union_by_name
from tillstream.sources.workspace import materialize

SEGMENT = "segment"
INSTANT = "instant"

# At most 600,000 distinct millisecond timestamps per segment, and 144 segments per key per day.
TIME_SEGMENT_MS = 10 * MINUTE_MS


class Reach(Enum):
    """The rows of a key that a running aggregate covers, relative to the current row."""

    BEFORE = (False, False)
    UP_TO = (False, True)
    FROM = (True, True)
    AFTER = (True, False)

    def __init__(self, looks_ahead: bool, is_inclusive: bool):
        self.looks_ahead = looks_ahead
        self.is_inclusive = is_inclusive


@dataclass(frozen=True)
class Running:
    """A running `F.sum`, `F.min` or `F.max` of `value`. Null if its frame has no non-null value."""

    aggregate: Callable[[Column | str], Column]
    value: Column
    reach: Reach = Reach.UP_TO


def segment_by_time(
    df: DataFrame, time_col: str, width: int = TIME_SEGMENT_MS
) -> DataFrame:
    """Segment by an integer timestamp. With one row per key and time, `width` caps segment size."""
    return df.withColumn(SEGMENT, floor_to(F.col(time_col), width))


def segment_by_range(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition into evenly sized segments, for orderings with no natural buckets.

    Rows should be distinct on `key` and `order_by`. The result is materialized because range
    boundaries are sampled and could change on recomputation.
    """
    partitioned = df.repartitionByRange(*key, *order_by)
    return materialize(partitioned.withColumn(SEGMENT, F.spark_partition_id()))


def with_running_aggregates(
    segmented: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    **measures: Running
) -> DataFrame:
    """Add a running aggregate column for each measure, per `key` and ordered by `order_by`.

    `segmented` comes from `segment_by_time` or `segment_by_range`. Null keys form their own group.
    """

    def build_window(
        partition_by: list[str],
        sort_cols: Sequence[str],
        frame: Reach,
        *sort_prefix: Column
    ) -> WindowSpec:
        direction = F.desc if frame.looks_ahead else F.asc
        window = Window.partitionBy(*partition_by).orderBy(
            *sort_prefix, *map(direction, sort_cols)
        )
        return window.rowsBetween(
            Window.unboundedPreceding, 0 if frame.is_inclusive else -1
        )

    def agg_across_segments(name: str, measure: Running) -> Column:
        frame = Reach.AFTER if measure.reach.looks_ahead else Reach.BEFORE
        return measure.aggregate(name).over(build_window([*key], [SEGMENT], frame))

    def agg_within_segment(name: str, measure: Running) -> Column:
        window = build_window(
            [*key, SEGMENT], order_by, measure.reach, F.desc("is_carry")
        )
        return measure.aggregate(name).over(window)

    df = segmented.withColumns(
        {name: measure.value for name, measure in measures.items()}
    )
    carry_rows = (
        df.groupBy(*key, SEGMENT)
        .agg(
            *(measure.aggregate(name).alias(name) for name, measure in measures.items())
        )
        .withColumns(
            {
                name: agg_across_segments(name, measure)
                for name, measure in measures.items()
            }
        )
        .dropna(how="all", subset=list(measures))
        .withColumn("is_carry", F.lit(True))
    )
    return (
        union_by_name([df.withColumn("is_carry", F.lit(False)), carry_rows])
        .withColumns(
            {
                name: agg_within_segment(name, measure)
                for name, measure in measures.items()
            }
        )
        .filter(~F.col("is_carry"))
        .drop("is_carry")
    )


def with_row_number(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a long `row_number` within each key. Scales to keys of any size."""
    row_number = Running(F.sum, F.lit(1).cast("long"))
    segmented = segment_by_range(df, key, order_by)
    return with_running_aggregates(
        segmented, key, order_by, **{output_col: row_number}
    ).drop(SEGMENT)


def as_of_join(
    df: DataFrame,
    as_of_ts: Column,
    lookup_df: DataFrame,
    key: Sequence[str],
    **measures: Running
) -> DataFrame:
    """Add to each row the measures over its key's rows in `lookup_df`, evaluated at `as_of_ts`.

    `lookup_df` must have the key, a timestamp in `instant`, and the measures' input columns. Both
    inputs are merged into a timeline with one row per key and millisecond, avoiding a range join.
    """
    join_keys = [*key, INSTANT]
    probes = df.withColumn(INSTANT, as_of_ts)
    values = lookup_df.select(
        *join_keys, *(m.value.alias(name) for name, m in measures.items())
    )
    partials = (
        union_by_name(
            [values, probes.select(*join_keys, F.lit(True).alias("is_asked"))]
        )
        .groupBy(*join_keys)
        .agg(
            F.bool_or("is_asked").alias("is_asked"),
            *(
                measure.aggregate(name).alias(name)
                for name, measure in measures.items()
            ),
        )
    )
    merge_aggs = {
        name: replace(measure, value=F.col(name)) for name, measure in measures.items()
    }
    timeline = with_running_aggregates(
        segment_by_time(partials, INSTANT), key, [INSTANT], **merge_aggs
    )
    as_of_values = timeline.filter(F.col("is_asked")).select(*join_keys, *measures)
    return probes.join(as_of_values, join_keys).drop(INSTANT)
