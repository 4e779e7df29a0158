"""Tests for decoding and publishing JSON messages."""

import json
import math
import random
from collections import defaultdict

import pytest

from tests import plain_json
from tests.support import (
    assert_same_rows,
    checkout,
    deliver,
    make_message,
    payment,
    collect_rows,
    run_reference_sql,
    read_rows,
)
from tillstream.jobs import JOBS
from tillstream.schemas import EVENT_KINDS, EVENT_SCHEMAS, OUTCOME_KEY

# Synthetic payloads that are deliberately unusual or malformed.
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "1",
        '"text"',
        "[]",
        "{}",
        '[{"event_ts":1}]',
        "gateway down",
    ),
    *('{"event_ts":1} x', '{"event_ts":1}{}', '{"event_ts":1},{}', '{"event_ts":1}]}'),
    *(
        '{"event_ts":1}],"x":[{}',
        '{"event_ts":1},{"_seal":"1"}]}',
        '{}],"items":[{"event_ts":1}',
    ),
    *(' \n{"event_ts" :\t1}\r\n', "{'event_ts':1}", "{event_ts:1}", '{"event_ts":1,}'),
    *('{"event_ts":01}', '{"event_ts":+1}', '{"event_ts":1.0}', '{"event_ts":1e3}'),
    *('{"event_ts":"1"}', '{"event_ts":""}', '{"event_ts":-0}', '{"event_ts":-1}'),
    *('{"event_ts":253370764799999}', '{"event_ts":253370764800000}', '{"Event_Ts":1}'),
    *('{"event_ts":9223372036854775807}', '{"event_ts":9223372036854775808}'),
    *(
        '﻿{"event_ts":1}',
        '{"event_ts":1}\x00',
        '/**/{"event_ts":1}',
        '{"event_ts":1}\x0c',
    ),
    '{"\\u0065vent_ts":1,"order_id":"a\\u0022 b\\" \\\\","\\" x":1,"\\u0022 x":[]}',
    '{"event_ts":1,"order_id":"raw\nbreak"}',
    '{"event_ts":1,"unknown":"bad \\x escape"}',
    '{"event_ts":1,"unknown":[NaN]}',
    '{"event_ts":1,"unknown":{"event_ts":"nested"},"_seal":1,"_flaw":2,"":3}',
    '{"event_ts":1,"order_id":{"a": [1, 2.5, true, null, "é"]},"currency":false,"event_id":12}',
    '{"event_ts":1,"order_id":"first","order_id":null,"currency":1,"currency":"last"}',
    '{"event_ts":1,"order_id":' + "7" * 1500 + "}",
    '{"event_ts":1,"order_id":12345678901234567890.1,"event_id":1e999,"currency":"1.5 \\" 2.50"}',
    '{"event_ts":1,"\\u006frder_id":[1.50,{"a":-1E-2}],"event_id":"'
    + "x\\n" * 20_000
    + '"}',
    '{"event_ts":"bad","event_ts":5}',
    '{"event_ts":{"a":[1]},"order_id":"kept","event_ts":5}',
    '{"event_ts":5,"event_ts":"5"}',
    '{"event_ts":5,"event_ts":"x","event_ts":null}',
    '{"event_ts":1,"order_id":"' + "\\u00e9\\n" * 20_000 + '"}',
    *(
        f'{{"event_ts":1,"{name}":{value}}}'
        for name in ("quantity", "unit_price", "amount")
        for value in (
            *(
                "2",
                "2.0",
                "2e0",
                '"2"',
                "true",
                "[]",
                "{}",
                "null",
                "-2147483648",
                "2147483648",
            ),
            *(
                "1e999",
                "1e-999",
                "9" * 400,
                "NaN",
                '"NaN"',
                "-Infinity",
                '"Infinity"',
                ".5",
                "1.",
            ),
        )
    ),
]


def fuzz_json(rng: random.Random, text: str) -> str:
    """Apply one or two random edits designed to produce slightly malformed JSON."""
    for _ in range(rng.randint(1, 2)):
        position = rng.randrange(len(text) + 1)
        fragment = rng.choice(
            [*'"\\{}[],:.-e0 \n', "", "", "null", '"event_ts":7,', '"amount":"",']
        )
        text = text[:position] + fragment + text[position + rng.choice([0, 0, 1, 3]) :]
    return text


@pytest.fixture(scope="module", params=["odd", "shop"])
def topics(request, shop, tmp_path_factory) -> str:
    if request.param == "shop":
        return shop
    rng = random.Random(1)
    seeds = [make_message(factory())["payload"] for factory in (checkout, payment)] * 30
    seeds += [text for text in EDGE_CASE_PAYLOADS if text and len(text) < 200]
    payloads = EDGE_CASE_PAYLOADS + [
        fuzz_json(rng, rng.choice(seeds)) for _ in range(4000)
    ]
    records = [make_message(text) for text in payloads]
    data_dir = tmp_path_factory.mktemp("topics")
    return deliver(data_dir, checkout_messages=records, payment_messages=records)


@pytest.mark.parametrize("kind", EVENT_KINDS)
def test_decoding_matches_reference_parser(spark, topics, kind):
    expected = plain_json.decode_events(
        read_rows(topics, f"{kind}_messages"), kind, "message_id"
    )
    assert_same_rows(
        collect_rows(JOBS[f"{kind}_source_stream"](spark, topics)), expected
    )


def test_deeply_nested_unknown_field_is_ignored(spark, tmp_path):
    payload = '{"event_ts":1,"unknown":' + "[" * 1100 + "]" * 1100 + "}"
    data_dir = deliver(tmp_path, payment_messages=[make_message(payload)])
    assert [
        row["event_ts"]
        for row in collect_rows(JOBS["payment_source_stream"](spark, data_dir))
    ] == [1]


def test_unknown_fields_may_have_names_of_any_length(spark, tmp_path):
    long_text = "n" * 60_000
    payloads = [
        f'{{"{name}":{value},"order_id":"{long_text}","event_ts":1}}'
        for name in (
            long_text,
            "😀" * 30_000,
            '\\"' * 60_000,
            long_text + "\\x",
            "\t" * 60_000,
        )
        for value in (
            "1",
            "NaN",
            f'{{"{long_text}" :2}}',
            '0,"event_ts":"","event_id":1.50',
        )
    ]
    records = [make_message(text) for text in payloads]
    decoded_df = JOBS["payment_source_stream"](
        spark, deliver(tmp_path, payment_messages=records)
    )
    assert decoded_df.count() == 3 * 3
    assert_same_rows(
        collect_rows(decoded_df),
        plain_json.decode_events(records, "payment", "message_id"),
    )


def test_string_field_with_oversized_nested_key_is_rejected_unmodified(spark, tmp_path):
    payload = '{"event_ts":1,"order_id":{"' + "n" * 60_000 + '":1}}'
    data_dir = deliver(tmp_path, payment_messages=[make_message(payload)])
    [error_row] = collect_rows(JOBS["processing_error_log"](spark, data_dir))
    assert (error_row["error_kind"], error_row["payload"]) == (
        "SERIALIZATION_ERROR",
        payload,
    )


def test_error_log_contains_all_undecodable_messages(spark, topics):
    expected = [
        {
            "event_kind": kind,
            "message_id": row["message_id"],
            "error_kind": error,
            "payload": row["payload"],
        }
        for kind in EVENT_KINDS
        for row in read_rows(topics, f"{kind}_messages")
        if isinstance(error := plain_json.decode(row["payload"], kind), str)
    ]
    assert_same_rows(
        collect_rows(JOBS["processing_error_log"](spark, topics)), expected
    )


def test_field_drift_matches_reference_parser(spark, topics):
    type_names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    message_ids_by_field = defaultdict(list)
    for kind in EVENT_KINDS:
        for row in read_rows(topics, f"{kind}_messages"):
            for name, value in (plain_json.parse_object(row["payload"]) or {}).items():
                message_ids_by_field[
                    kind, name, type_names.get(type(value), "number")
                ].append(row["message_id"])
    expected = [
        {
            "event_kind": kind,
            "field_name": name,
            "json_type": json_type,
            "is_declared": name in EVENT_SCHEMAS[kind].names,
            "message_count": len(ids),
            "first_message_id": min(ids),
        }
        for (kind, name, json_type), ids in message_ids_by_field.items()
    ]
    assert_same_rows(collect_rows(JOBS["payload_field_drift"](spark, topics)), expected)


def test_published_events_round_trip(spark, shop, tmp_path):
    published = collect_rows(JOBS["publish_source_events"](spark, shop, str(tmp_path)))
    for kind in EVENT_KINDS:
        events = read_rows(shop, f"{kind}_events")
        publishable = [
            {name: row[name] for name in EVENT_SCHEMAS[kind].names}
            for row in events
            if all(
                math.isfinite(value)
                for value in row.values()
                if isinstance(value, float)
            )
        ]
        records = [row for row in published if row["event_kind"] == kind]
        parsed = [plain_json.parse_object(row["record_value"]) for row in records]
        assert_same_rows(parsed, publishable)
        for record, event in zip(records, parsed):
            assert list(event) == EVENT_SCHEMAS[kind].names
            assert record["record_key"] is None
            assert all(record[name] == event[name] for name in ("event_id", "event_ts"))
        quarantined_count = spark.read.parquet(
            f"{tmp_path}/unpublishable_{kind}s"
        ).count()
        assert quarantined_count == len(events) - len(publishable) > 0


def test_routed_records_round_trip(spark, shop):
    published = collect_rows(JOBS["publish_routed_orders"](spark, shop))
    for output_name in (
        "order_payment_decisions",
        "fulfillment_ready_orders",
        "payment_review_orders",
    ):
        deserialized = [
            dict(**json.loads(row["record_value"]), order_id=row["record_key"])
            for row in published
            if row["output_name"] == output_name
        ]
        assert_same_rows(deserialized, run_reference_sql(output_name, shop))
    key_partitions = {(row["record_key"], row["topic_partition"]) for row in published}
    assert len(key_partitions) == len(dict(key_partitions))
    for partition in range(3):
        key_fraction = sum(
            assigned == partition for _, assigned in key_partitions
        ) / len(key_partitions)
        assert key_fraction == pytest.approx(1 / 3, abs=0.03)
