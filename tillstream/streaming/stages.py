"""The stages of the order application. Each adds streaming queries to a `Flow`."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.times import format_duration, event_time
from tillstream.operators.codec import decode, decoded_events, decoding_errors
from tillstream.operators.decisions import route_to_fulfillment, route_to_review
from tillstream.operators.groups import union_by_name
from tillstream.operators.outcomes import summarize_outcomes
from tillstream.operators.validation import validate
from tillstream.policy import Policy
from tillstream.schemas import EVENT_KINDS
from tillstream.sources.inputs import Inputs
from tillstream.streaming.flow import Flow
from tillstream.streaming.join import store_pairs


def intake_name(kind: str) -> str:
    return f"{kind}_intake"


def store_intake(flow: Flow, messages: DataFrame, kind: str, policy: Policy) -> None:
    """Decode a topic once, writing events and quarantined messages to two partitions in one commit.

    The watermark is based on `event_ts`, so the query's progress reports track event time.
    """
    has_error = F.col("error_kind").isNotNull()
    decoded = (
        decode(messages, kind)
        .withColumn("clock", F.when(~has_error, event_time(F.col("event_ts"))))
        .withWatermark("clock", format_duration(policy.grace_ms))
        .withColumn("quarantined", has_error)
    )
    flow.append(intake_name(kind), decoded.drop("clock"), partition_by=["quarantined"])


def intake_events(intake: DataFrame, kind: str) -> DataFrame:
    """Return the decoded events from an intake table, excluding quarantined messages."""
    return decoded_events(intake.filter(~F.col("quarantined")), kind)


def store_error_log(flow: Flow) -> None:
    """Append the quarantined messages from both intake tables to the error log."""
    errors = (
        decoding_errors(
            flow.follow(intake_name(kind)).filter(F.col("quarantined")), kind
        )
        for kind in EVENT_KINDS
    )
    flow.append(schemas.ERROR_LOG, union_by_name(errors))


def store_valid(flow: Flow, events: DataFrame, kind: str, policy: Policy) -> None:
    valid_events = validate(events, kind, policy).select(*schemas.VALID_COLUMNS[kind])
    flow.append(schemas.VALID_OUTPUTS[kind], valid_events)


def store_decisions(
    flow: Flow, inputs: Inputs, policy: Policy, *extra_columns: Column
) -> None:
    """Validate and join the two event tables as streams, and write the resulting decisions."""
    streams = inputs.as_streams()
    valid_streams = {
        kind: validate(streams.events(kind), kind, policy) for kind in EVENT_KINDS
    }
    store_pairs(flow, valid_streams, policy, *extra_columns)


def store_decisions_of_stages(
    flow: Flow, stage_names: Mapping[str, str], policy: Policy
) -> None:
    """Join the valid events from two upstream stages, one per kind, and write the decisions."""
    store_pairs(
        flow, {kind: flow.follow(name) for kind, name in stage_names.items()}, policy
    )


def store_fulfillment(flow: Flow) -> None:
    flow.append(
        schemas.FULFILLMENT, route_to_fulfillment(flow.follow(schemas.DECISIONS))
    )


def store_review(flow: Flow) -> None:
    flow.append(schemas.REVIEW, route_to_review(flow.follow(schemas.DECISIONS)))


def store_outcomes(flow: Flow, policy: Policy) -> None:
    """Upsert the latest aggregates into the outcome table, including open windows."""
    outcomes = summarize_outcomes(flow.follow(schemas.DECISIONS), policy)
    flow.upsert(schemas.OUTCOMES, outcomes, schemas.OUTCOME_KEY)
