"""JSON serialization and deserialization of events, for both batch and streaming DataFrames."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tillstream.functions import strict_json
from tillstream.functions.choices import first_matching_label
from tillstream.functions.times import is_valid_timestamp
from tillstream.operators.validation import has_non_finite_number
from tillstream.schemas import EVENT_SCHEMAS, OUTCOME_KEY, OUTCOME_VALUES

TOPIC_PARTITIONS = 3

# Matches a string field parsed from a JSON float, or from an array or object that may contain one.
_FRACTION_OR_NESTED = r'(?m)^(?:[\[{]|-?\d++\.\d|"-?Infinity")'


def decode(messages: DataFrame, kind: str) -> DataFrame:
    """Parse each message, adding the event's fields and an `error_kind`. No message is dropped.

    `error_kind` is SERIALIZATION_ERROR unless the payload is exactly one standard JSON object
    whose numeric fields hold finite values of the declared types. Otherwise it is TIMESTAMP_ERROR
    if the event has no valid timestamp, and null for a valid message. `payload` is retained only
    for invalid messages.

    Unknown fields may have names of any length. An object in a string field is rejected, rather
    than altered, if one of its keys exceeds the parser's length limit.
    """
    schema = EVENT_SCHEMAS[kind]
    payload = F.col("payload")
    sanitized = F.col("readable")
    messages = messages.withColumn("readable", strict_json.replace_long_names(payload))
    # Parse inside a generator so the optimizer does not duplicate the parse in downstream filters.
    parsed = messages.select(
        "*", F.inline(F.array(strict_json.parse_object(sanitized, schema)))
    )
    fields = {name: F.col("value")[name] for name in schema.names}
    string_cols = [field.name for field in schema if field.dataType == StringType()]
    joined_strings = F.concat_ws("\n", *map(fields.get, string_cols))
    may_be_reformatted = joined_strings.rlike(_FRACTION_OR_NESTED)
    raw_fields = F.when(
        may_be_reformatted, strict_json.parse_raw_fields(sanitized, string_cols)
    )
    fields |= {
        name: F.coalesce(F.col("written")[name], fields[name]) for name in string_cols
    }
    events = parsed.withColumn("written", F.explode(F.array(raw_fields))).withColumns(
        fields
    )
    has_replaced_key = (sanitized != payload) & joined_strings.contains(
        strict_json.make_placeholder(payload)
    )
    matches_schema = (
        F.col("is_exact") | _last_numbers_match_schema(sanitized, schema)
    ) & ~has_replaced_key
    error_kind = first_matching_label(
        {
            "SERIALIZATION_ERROR": ~matches_schema | has_non_finite_number(kind),
            "TIMESTAMP_ERROR": ~is_valid_timestamp(F.col("event_ts")),
        }
    )
    return (
        events.withColumn("error_kind", error_kind)
        .withColumn("payload", F.when(F.col("error_kind").isNotNull(), payload))
        .drop("readable", "value", "is_exact", "written")
    )


def _last_numbers_match_schema(payload: Column, schema: StructType) -> Column:
    """Recheck numeric fields in the few rejected payloads, using a duplicate key's last value."""
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    marked_names = [strict_json.marked_name(field.name) for field in numeric_fields]
    string_schema = StructType(
        [StructField(name, StringType()) for name in marked_names]
    )

    def matches_type(literal: Column, field: StructField) -> Column:
        is_number = strict_json.infer_marked_type(literal) == "number"
        if field.dataType != DoubleType():
            is_number &= literal.try_cast(field.dataType).isNotNull()
        return literal.isNull() | is_number

    def all_types_match(parsed: Column) -> Column:
        checks = (
            matches_type(parsed["value"][name], field)
            for name, field in zip(marked_names, numeric_fields)
        )
        return reduce(and_, checks, parsed["is_exact"])

    marked = strict_json.parse_object(strict_json.mark_strings(payload), string_schema)
    return strict_json.bind(marked, all_types_match)


def decoded_events(decoded: DataFrame, kind: str) -> DataFrame:
    """Return `message_id` and the event's fields for the valid messages from `decode`."""
    return decoded.filter(F.col("error_kind").isNull()).select(
        "message_id", *EVENT_SCHEMAS[kind].names
    )


def decoding_errors(decoded: DataFrame, kind: str) -> DataFrame:
    """Return the invalid messages from `decode`, with their raw payloads for repair."""
    return decoded.filter(F.col("error_kind").isNotNull()).select(
        F.lit(kind).alias("event_kind"), "message_id", "error_kind", "payload"
    )


def keyless_records(rows: DataFrame) -> DataFrame:
    """Serialize each row as a record with a null key and the whole row as its JSON value."""
    return rows.select(
        F.lit(None).cast("string").alias("record_key"),
        strict_json.to_object(rows.columns).alias("record_value"),
    )


def order_records(rows: DataFrame, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Serialize rows keyed by the raw order id. An order has the same partition in every output."""
    value_cols = [name for name in rows.columns if name != "order_id"]
    return rows.select(
        F.col("order_id").alias("record_key"),
        F.pmod(F.xxhash64("order_id"), F.lit(partitions))
        .cast("int")
        .alias("topic_partition"),
        strict_json.to_object(value_cols).alias("record_value"),
    )


def outcome_records(outcomes: DataFrame) -> DataFrame:
    """Serialize outcomes with a JSON key of city and decision, keeping window bounds as columns."""
    return outcomes.select(
        *OUTCOME_KEY,
        strict_json.to_object(["shipping_city", "decision"]).alias("record_key"),
        strict_json.to_object(OUTCOME_VALUES).alias("record_value"),
    )


def outcome_topic_records(changes: DataFrame) -> DataFrame:
    """Serialize outcome table changes for a compacted topic, whose key must include the window.

    The value includes the change's `version` so consumers can tell which record is newer.
    """
    value_cols = [name for name in changes.columns if name not in OUTCOME_KEY]
    return changes.select(
        strict_json.to_object(OUTCOME_KEY).alias("record_key"),
        strict_json.to_object(value_cols).alias("record_value"),
    )
