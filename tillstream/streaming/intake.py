"""Stateless, row-level streaming jobs: decoding, validation and pricing.

Each job processes the available input and returns its stored output. Rerunning it with the same
`output_dir` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas
from tillstream.operators.codec import decode, decoding_errors
from tillstream.operators.groups import union_by_name
from tillstream.operators.pricing import price
from tillstream.operators.validation import rejected_events, unreadable_events
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import CHECKOUT, EVENT_KINDS, PAYMENT
from tillstream.sources.inputs import Inputs
from tillstream.streaming import stages
from tillstream.streaming.flow import Flow


def _decode_topic(inputs: Inputs, kind: str, output_dir: str | None) -> DataFrame:
    with Flow(inputs.spark, output_dir) as flow:
        stages.store_intake(
            flow, inputs.as_streams().messages(kind), kind, DEFAULT_POLICY
        )
    return stages.intake_events(flow.read(stages.intake_name(kind)), kind)


def checkout_source_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the checkout topic from the earliest offset, quarantining malformed messages."""
    return _decode_topic(Inputs(spark, data_dir), CHECKOUT, output_dir)


def payment_source_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the payment topic from the earliest offset, quarantining malformed messages."""
    return _decode_topic(Inputs(spark, data_dir), PAYMENT, output_dir)


def processing_error_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the raw payload of messages with malformed JSON or an invalid timestamp for repair."""
    streams = Inputs(spark, data_dir).as_streams()
    errors = (
        decoding_errors(decode(streams.messages(kind), kind), kind)
        for kind in EVENT_KINDS
    )
    with Flow(spark, output_dir) as flow:
        flow.append(schemas.ERROR_LOG, union_by_name(errors))
    return flow.read(schemas.ERROR_LOG)


def _validate_feed(
    inputs: Inputs, kind: str, output_dir: str | None, policy: Policy
) -> DataFrame:
    events = inputs.as_streams().events(kind)
    with Flow(inputs.spark, output_dir) as flow:
        stages.store_valid(flow, events, kind, policy)
        flow.append(f"unreadable_{kind}s", unreadable_events(events, kind))
    return flow.read(schemas.VALID_OUTPUTS[kind])


def valid_checkouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Validate and standardize checkouts, adding the amount due and its value band.

    Unreadable rows are quarantined in `unreadable_checkouts`.
    """
    return _validate_feed(Inputs(spark, data_dir), CHECKOUT, output_dir, policy)


def valid_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and standardize payments, regardless of status.

    Unreadable rows are quarantined in `unreadable_payments`.
    """
    return _validate_feed(Inputs(spark, data_dir), PAYMENT, output_dir, DEFAULT_POLICY)


def _dead_letters(inputs: Inputs, kind: str, output_dir: str | None) -> DataFrame:
    name = f"rejected_{kind}s"
    with Flow(inputs.spark, output_dir) as flow:
        flow.append(name, rejected_events(inputs.as_streams().events(kind), kind))
    return flow.read(name)


def rejected_checkouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid checkouts unchanged to a dead-letter table, each with its first failed rule."""
    return _dead_letters(Inputs(spark, data_dir), CHECKOUT, output_dir)


def rejected_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid payments unchanged to a dead-letter table, each with its first failed rule."""
    return _dead_letters(Inputs(spark, data_dir), PAYMENT, output_dir)


def price_carts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price carts from the catalogue and the tier discount, keeping those that have no price."""
    inputs = Inputs(spark, data_dir)
    with Flow(spark, output_dir) as flow:
        flow.append(
            "priced_carts", price(inputs.as_streams().carts(), inputs.catalogue())
        )
    return flow.read("priced_carts")
