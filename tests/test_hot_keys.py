"""Tests that skew-handling operators return the same results as their naive equivalents."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.awkward import write_edge_case_dataset
from tests.support import (
    MINUTE,
    assert_same_rows,
    checkout,
    deliver,
    payment,
    collect_rows,
    run_reference_sql,
    values,
)
from tillstream.jobs import JOBS
from tillstream.operators import running as scans
from tillstream.operators.groups import salted_left_join, splittable_join
from tillstream.plans.history import History


@pytest.fixture
def eager_to_split(spread_thin, settings) -> None:
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("segments", ["time", "range"])
def test_running_aggregates_match_window_functions(spark, spread_thin, segments):
    df = spark.range(-300, 300).select(
        F.when(F.col("id") % 3 != 0, F.col("id") % 5).alias("key"),
        F.col("id").alias("time"),
        F.when(F.hash("id") % 4 == 0, F.hash("id") % 100).alias("value"),
    )
    window = Window.partitionBy("key").orderBy("time")
    frames = {
        scans.Reach.BEFORE: window.rowsBetween(Window.unboundedPreceding, -1),
        scans.Reach.UP_TO: window.rowsBetween(Window.unboundedPreceding, 0),
        scans.Reach.FROM: window.rowsBetween(0, Window.unboundedFollowing),
        scans.Reach.AFTER: window.rowsBetween(1, Window.unboundedFollowing),
    }
    aggregates = {
        f"{aggregate.__name__}_{frame.name}": scans.Running(
            aggregate, F.col("value"), frame
        )
        for aggregate in (F.sum, F.min, F.max)
        for frame in frames
    }
    segmented_df = (
        scans.segment_by_time(df, "time", 40)
        if segments == "time"
        else scans.segment_by_range(df, ["key"], ["time"])
    )
    expected_columns = {
        name: spec.aggregate("value").over(frames[spec.reach])
        for name, spec in aggregates.items()
    }
    assert_same_rows(
        collect_rows(
            scans.with_running_aggregates(
                segmented_df, ["key"], ["time"], **aggregates
            ).drop(scans.SEGMENT)
        ),
        collect_rows(df.withColumns(expected_columns)),
    )


def test_streaming_join_splits_newly_hot_key(spark, eager_to_split, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    JOBS["order_payment_decisions"](spark, deliver(input_dir), output_dir)
    for _ in range(4):
        deliver(input_dir, payment_events=[payment("hot") for _ in range(5000)])
    data_dir = deliver(input_dir, checkout_events=[checkout("hot")])
    decisions = JOBS["order_payment_decisions"](spark, data_dir, output_dir)
    rows_per_task = values(
        decisions.groupBy(F.col("_metadata.file_name")).count(), "count"
    )
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) <= 5000


def test_per_order_reports_avoid_join_explosion_on_hot_key(spark, pool, tmp_path):
    offsets = range(32_000)
    data_dir = deliver(
        tmp_path,
        checkout_events=[checkout("hot", offset) for offset in offsets],
        payment_events=[
            payment("HOT"),
            *(payment("hot", offset, amount=990.0) for offset in offsets),
        ],
    )
    expected = {
        ("checkout_funnel", "authorized"): [1],
        ("double_charges", "charge_count"): [len(offsets)],
        ("open_review_queue", "review_count"): [len(offsets) ** 2],
        ("near_miss_pairs", "payment_sent_id"): ["HOT"] * len(offsets),
    }
    actual = pool.map(
        lambda case: values(JOBS[case[0]](spark, data_dir), case[1]), expected
    )
    assert dict(zip(expected, actual)) == expected


def test_batch_join_splits_hot_key_with_identical_timestamps(
    spark, eager_to_split, tmp_path
):
    for _ in range(4):
        deliver(tmp_path, payment_events=[payment("hot") for _ in range(5000)])
    history = History(spark, deliver(tmp_path, checkout_events=[checkout("hot")]))
    per_order_df = history.decisions().groupBy("order_id").agg(F.max("payment_id"))
    assert "skew=true" in executed_plan(per_order_df)


def test_join_with_aggregate_uses_skew_join(spark, eager_to_split):
    df = spark.range(30_000, numPartitions=4).withColumn(
        "key", F.least("id", F.lit(100))
    )
    assert "skew=true" in executed_plan(
        splittable_join(df, df.groupBy("key").count(), "key")
    )


def test_salted_join_splits_skewed_key_with_identical_salts(spark, eager_to_split):
    df = spark.range(60_000, numPartitions=4).withColumn(
        "key", F.least("id", F.lit(100))
    )
    lookup_df = F.broadcast(
        spark.range(50, 101).select(F.col("id").alias("key"), F.lit("known"))
    )
    joined_df = salted_left_join(df, lookup_df, "key", spread_by=["key"])
    assert "skew=true" in executed_plan(joined_df)
    assert tuple(joined_df.agg(F.count("*"), F.count("known")).first()) == (
        60_000,
        59_950,
    )


def test_reports_push_down_filters_and_prune_columns(spark, shop, settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    plan = executed_plan(JOBS["rule_failure_overlap"](spark, shop))
    assert "GreaterThan(quantity,0)" in plan
    assert "product_name" not in plan
    assert "failure_reason" not in plan


def reference_fifo_matches(data_dir: str) -> list[dict]:
    def deduplicate_and_sort(rows):
        distinct = {(row["order_id"], row["event_ts"], row["event_id"]) for row in rows}
        return sorted(distinct, key=lambda row: (row[1], row[2] is None, row[2] or ""))

    unmatched = defaultdict(list)
    payments = run_reference_sql("valid_payments", data_dir)
    for order_id, *candidate in deduplicate_and_sort(
        row for row in payments if row["payment_status"] == "AUTHORIZED"
    ):
        unmatched[order_id].append(candidate)
    matches = []
    for order_id, checkout_ts, event_id in deduplicate_and_sort(
        run_reference_sql("valid_checkouts", data_dir)
    ):
        matched = next(
            (
                candidate
                for candidate in unmatched[order_id]
                if abs(candidate[0] - checkout_ts) <= 10 * MINUTE
            ),
            None,
        )
        if matched:
            unmatched[order_id].remove(matched)
        columns = (
            "order_id",
            "checkout_ts",
            "checkout_event_id",
            "payment_ts",
            "payment_event_id",
        )
        matches.append(
            dict(
                zip(
                    columns,
                    (order_id, checkout_ts, event_id, *(matched or (None, None))),
                )
            )
        )
    return matches


def test_one_to_one_matching_equals_fifo_reference(spark, shop):
    matches = collect_rows(JOBS["one_to_one_matching"](spark, shop))
    assert_same_rows(matches, reference_fifo_matches(shop))


@pytest.mark.parametrize("payments_per_checkout", [0.5, 1, 2])
def test_one_to_one_matching_preserves_fifo_order_across_partitions(
    spark, spread_thin, tmp_path, payments_per_checkout
):
    rng = random.Random(5)

    def generate_offsets(count):
        return [rng.randrange(200) * MINUTE for _ in range(int(count))]

    write_edge_case_dataset(tmp_path, size=150)
    data_dir = deliver(
        tmp_path,
        checkout_events=[checkout("long", offset) for offset in generate_offsets(800)],
        payment_events=[
            payment("long", offset)
            for offset in generate_offsets(800 * payments_per_checkout)
        ],
    )
    matches = collect_rows(JOBS["one_to_one_matching"](spark, data_dir))
    assert_same_rows(matches, reference_fifo_matches(data_dir))
