"""End-to-end tests for the application, its batch equivalent, replay, health checks and the CLI."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests import plain_json
from tests.support import (
    HOUR,
    MINUTE,
    T0,
    assert_same_rows,
    checkout,
    deliver,
    millis_to_datetime,
    make_message,
    payment,
    collect_rows,
    run_reference_sql,
    read_rows,
    values,
)
from tillstream import DEFAULT_POLICY, cli, schemas
from tillstream.jobs import JOBS
from tillstream.sources import kafka
from tillstream.sources.inputs import Inputs
from tillstream.streaming import stages
from tillstream.streaming.application import OUTPUT_AMOUNTS, TOPICS, start_application
from tillstream.streaming.correlation import DEFAULT_REPLAY_START
from tillstream.streaming.drills import DEFAULT_CUT_MS
from tillstream.streaming.flow import Flow
from tillstream.streaming.health import MONITORING_SETTINGS, flow_health


def write_decoded_tables(
    source_dir, output_dir, filter_messages=lambda messages: messages
) -> str:
    """Decode the selected messages with the reference decoder and write them as event tables."""
    events = {
        f"{kind}_events": plain_json.decode_events(
            filter_messages(read_rows(source_dir, f"{kind}_messages")),
            kind,
            "received_at",
        )
        for kind in schemas.EVENT_KINDS
    }
    return deliver(output_dir, **events)


def test_streaming_application_processes_new_messages_until_stopped(spark, tmp_path):
    source_dir = tmp_path / "in"
    streams = Inputs(
        spark, deliver(source_dir, checkout_messages=[make_message(checkout())])
    ).as_streams()
    with Flow(spark, str(tmp_path / "out"), trigger_seconds=0.2) as flow:
        start_application(
            flow, {kind: streams.messages(kind) for kind in schemas.EVENT_KINDS}
        )
        deliver(
            source_dir,
            payment_messages=[make_message("made-up junk"), make_message(payment())],
        )
        flow.catch_up()
        assert values(flow.read(schemas.FULFILLMENT), "order_id") == ["o"]
        assert values(flow.read(schemas.ERROR_LOG), "payload") == ["made-up junk"]
        assert values(flow.read(schemas.OUTCOMES), "order_count") == [1]
    assert not any(query.isActive for query in flow.queries.values())

    changes_df = flow.output(schemas.OUTCOMES).changes()
    _, encode = TOPICS[schemas.OUTCOMES]
    key, value = kafka.as_kafka_records(encode(changes_df)).first()
    assert list(json.loads(key)) == schemas.OUTCOME_KEY
    assert list(json.loads(value)) == [*schemas.OUTCOME_VALUES, "version"]


def test_replay_starts_each_partition_at_its_own_offset(spark, shop, tmp_path):
    def filter_from_start_offsets(messages):
        start_offsets = {}
        for row in sorted(messages, key=lambda row: row["message_id"]):
            if row["received_at"] >= DEFAULT_REPLAY_START:
                start_offsets.setdefault(row["topic_partition"], row["message_id"])
        return [
            row
            for row in messages
            if row["message_id"] >= start_offsets[row["topic_partition"]]
        ]

    expected = run_reference_sql(
        schemas.DECISIONS,
        write_decoded_tables(shop, tmp_path, filter_from_start_offsets),
    )
    assert_same_rows(
        collect_rows(JOBS["replay_from_position"](spark, shop)),
        [
            {name: row[name] for name in schemas.BRIEF_DECISION_COLUMNS}
            for row in expected
        ],
    )


def test_replay_filters_by_offset_not_timestamp(spark, tmp_path):
    checkouts = [
        make_message(checkout("before", at=0)),
        make_message(checkout("first", at=2 * MINUTE)),
        make_message(checkout("clock_went_back", at=0)),
        make_message(checkout("quiet_partition", at=0), topic_partition=1),
    ]
    orders = ["before", "clock_went_back", "first", "quiet_partition"]
    payments = [make_message(payment(order, at=3 * MINUTE)) for order in orders]
    data_dir = deliver(tmp_path, checkout_messages=checkouts, payment_messages=payments)
    replay = JOBS["replay_from_position"]
    assert (
        values(
            replay(spark, data_dir, start=millis_to_datetime(T0 + MINUTE)), "order_id"
        )
        == orders[1:3]
    )
    assert values(replay(spark, data_dir, start=None), "order_id") == orders


def test_health_reports_late_rows_backlog_state_and_stalled_watermark(spark, tmp_path):
    source_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")

    def run_flow(**tables) -> Flow:
        with Flow(spark, output_dir, settings=MONITORING_SETTINGS) as flow:
            stages.store_decisions(
                flow, Inputs(spark, deliver(source_dir, **tables)), DEFAULT_POLICY
            )
        return flow

    [healthy] = collect_rows(
        flow_health(run_flow(checkout_events=[checkout()], payment_events=[payment()]))
    )
    assert (healthy["input_rows"], healthy["backlog_rows"], healthy["warning"]) == (
        2,
        0,
        None,
    )

    flow = run_flow(
        checkout_events=[checkout("new", at=HOUR), checkout("late", at=-HOUR)]
    )
    deliver(source_dir, checkout_events=[checkout("waiting", at=HOUR)] * 3)
    [stalled] = collect_rows(flow_health(flow))
    assert (stalled["late_rows_dropped"], stalled["backlog_rows"]) == (1, 3)
    assert stalled["state_rows"] >= 3
    assert stalled["is_stalled"]
    assert "payment_events" in stalled["warning"]


def test_totals_include_batches_beyond_progress_retention(spark, tmp_path):
    streams = Inputs(spark, deliver(tmp_path / "in")).as_streams()
    low_retention_conf = {"spark.sql.streaming.numRecentProgressUpdates": "2"}
    with Flow(spark, str(tmp_path / "out"), 0.05, low_retention_conf) as flow:
        flow.append("copy", streams.events("payment"))
        for _ in range(6):
            deliver(tmp_path / "in", payment_events=[payment()])
            flow.catch_up()
        assert flow.totals("copy").input_rows == 6


def test_subscribers_receive_validated_events_in_their_arrival_batch(
    spark, shop, tmp_path
):
    expected = []
    for delivery_no in (1, 2):

        def filter_by_delivery(messages):
            cutoff = millis_to_datetime(DEFAULT_CUT_MS)
            return [
                row
                for row in messages
                if 1 + (row["received_at"] >= cutoff) == delivery_no
            ]

        events_dir = write_decoded_tables(
            shop, tmp_path / str(delivery_no), filter_by_delivery
        )
        expected += [
            {
                "output_name": name,
                "delivery_no": delivery_no,
                "amount": row[OUTPUT_AMOUNTS[name]],
            }
            | {
                field: row[field]
                for field in ("event_id", "event_ts", "order_id", "currency")
            }
            for name in schemas.VALID_OUTPUTS.values()
            for row in run_reference_sql(name, events_dir)
        ]
    assert_same_rows(
        collect_rows(JOBS["follow_validated_streams"](spark, shop)), expected
    )


def test_health_report_covers_every_stage(spark, shop):
    report = {
        row["stage"]: row
        for row in collect_rows(JOBS["stream_health_report"](spark, shop))
    }
    assert set(OUTPUT_AMOUNTS) < set(report)
    for kind in schemas.EVENT_KINDS:
        assert report[f"{kind}_intake"]["input_rows"] == len(
            read_rows(shop, f"{kind}_messages")
        )
    assert all(
        row["input_rows_per_second"] > 0 == row["backlog_rows"]
        for row in report.values()
    )
    assert report[schemas.DECISIONS]["state_rows"] > 0


def test_kafka_records_are_converted_to_message_schema(spark):
    records_df = spark.range(1).select(
        F.lit(7).cast("long").alias("offset"),
        F.lit(2).alias("partition"),
        F.timestamp_millis(F.lit(T0)).alias("timestamp"),
        F.lit('{"é":1}'.encode()).alias("value"),
    )
    assert collect_rows(kafka.as_messages(records_df)) == [
        make_message('{"é":1}', message_id=2 * 2**48 + 7, topic_partition=2)
    ]
    assert kafka.start_options(None) == {"startingOffsets": "earliest"}
    start_time = datetime(2024, 1, 1, tzinfo=timezone.utc)
    assert kafka.start_options(start_time)["startingTimestamp"] == str(T0)


def test_cli_lists_and_runs_jobs(spark, tmp_path, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )

    data_dir = deliver(
        tmp_path / "in", checkout_events=[checkout()], payment_events=[payment()]
    )
    output_dir = str(tmp_path / "result")
    options = ["--policy", "fraud_limit=0.05", "--option", "interval_minutes=1,3"]
    cli.main(["run", "match_interval_sweep", data_dir, "--save", output_dir, *options])
    result = values(
        spark.read.parquet(output_dir), "interval_minutes", "pair_count", "ready_orders"
    )
    assert result == [(1, 1, 0), (3, 1, 0)]
    with pytest.raises(SystemExit, match="does not take colour"):
        cli.main(["run", "match_interval_sweep", data_dir, "--option", "colour=red"])
