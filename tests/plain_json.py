"""Reference message decoder built on Python's `json`, used to verify the Spark decoder."""

import json
import math

from tillstream.schemas import EVENT_SCHEMAS

_INTEGER_BITS = {"int": 32, "bigint": 64}


def _reject_constant(constant: str):
    raise ValueError(constant)


class _RawNumber(float):
    """A float that preserves its original JSON literal."""

    def __init__(self, literal: str):
        self.written = literal


def _compact(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{_compact(key)}:{_compact(value[key])}" for key in value)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return (
        value.written
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def parse_object(payload: str | None) -> dict | None:
    try:
        parsed = json.loads(
            payload or "", parse_constant=_reject_constant, parse_float=_RawNumber
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def decode(payload: str | None, kind: str) -> dict | str:
    """Return the decoded event, or the error type if the payload is invalid."""
    parsed = parse_object(payload)
    if parsed is None:
        return "SERIALIZATION_ERROR"
    event = {}
    for field in EVENT_SCHEMAS[kind]:
        value = parsed.get(field.name)
        data_type = field.dataType.simpleString()
        if value is None or (data_type == "string" and isinstance(value, str)):
            event[field.name] = value
        elif data_type == "string":
            event[field.name] = _compact(value)
        elif data_type == "double" and _is_finite_number(value):
            event[field.name] = float(value)
        elif (
            data_type != "double"
            and type(value) is int
            and _fits_signed_int(value, _INTEGER_BITS[data_type])
        ):
            event[field.name] = value
        else:
            return "SERIALIZATION_ERROR"
    has_valid_ts = (
        event["event_ts"] is not None and 0 <= event["event_ts"] < 253_370_764_800_000
    )
    return event if has_valid_ts else "TIMESTAMP_ERROR"


def _is_finite_number(value: object) -> bool:
    return type(value) in (int, _RawNumber) and math.isfinite(float(str(value)))


def _fits_signed_int(value: int, bits: int) -> bool:
    return -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)


def decode_events(messages: list[dict], kind: str, passthrough_col: str) -> list[dict]:
    """Decode messages, skipping invalid ones, and copy `passthrough_col` to each event."""
    decoded = ((row, decode(row["payload"], kind)) for row in messages)
    return [
        event | {passthrough_col: row[passthrough_col]}
        for row, event in decoded
        if isinstance(event, dict)
    ]
