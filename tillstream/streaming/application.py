"""End-to-end order pipeline, from two JSON topics to decisions, routed orders and live outcomes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions import money
from tillstream.operators.codec import (
    keyless_records,
    order_records,
    outcome_topic_records,
)
from tillstream.operators.groups import union_by_name
from tillstream.operators.validation import rejected_events
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import CHECKOUT, EVENT_KINDS
from tillstream.sources.inputs import Inputs
from tillstream.sources.kafka import topic_writer
from tillstream.streaming import stages
from tillstream.streaming.flow import Flow

# Maps each output to its monetary amount column, if it has one.
OUTPUT_AMOUNTS = {
    schemas.VALID_CHECKOUTS: "expected_amount",
    schemas.REJECTED_CHECKOUTS: None,
    schemas.VALID_PAYMENTS: "amount",
    schemas.DECISIONS: "paid_amount",
    schemas.FULFILLMENT: "paid_amount",
    schemas.REVIEW: "paid_amount",
    schemas.OUTCOMES: "total_payment_amount",
    schemas.ERROR_LOG: None,
}

DEFAULT_TOPIC_PREFIX = "ecommerce_"

# Maps each published output to its topic name (without the prefix) and record encoder.
TOPICS = {
    schemas.VALID_CHECKOUTS: ("valid_checkout_events", keyless_records),
    schemas.REJECTED_CHECKOUTS: ("rejected_checkout_events", keyless_records),
    schemas.VALID_PAYMENTS: ("valid_payment_events", keyless_records),
    schemas.DECISIONS: ("order_payment_decisions", order_records),
    schemas.FULFILLMENT: ("fulfillment_ready", order_records),
    schemas.REVIEW: ("payment_review", order_records),
    schemas.OUTCOMES: ("payment_outcomes_5_minute", outcome_topic_records),
}


def start_application(
    flow: Flow, messages: Mapping[str, DataFrame], policy: Policy = DEFAULT_POLICY
) -> None:
    """Start all pipeline stages in `flow`, which is responsible for stopping them.

    `messages` holds the checkout and payment message streams, from `Inputs` or Kafka. Each stage
    reads the persisted output of its upstream stage, so JSON parsing and the join run only once
    regardless of the number of downstream outputs.
    """
    for kind in EVENT_KINDS:
        stages.store_intake(flow, messages[kind], kind, policy)
    for kind in EVENT_KINDS:
        events = stages.intake_events(flow.follow(stages.intake_name(kind)), kind)
        stages.store_valid(flow, events, kind, policy)
        if kind == CHECKOUT:
            flow.append(schemas.REJECTED_CHECKOUTS, rejected_events(events, kind))
    stages.store_error_log(flow)
    stages.store_decisions_of_stages(flow, schemas.VALID_OUTPUTS, policy)
    stages.store_outcomes(flow, policy)
    stages.store_fulfillment(flow)
    stages.store_review(flow)


def publish_to_kafka(
    flow: Flow, connection: Mapping[str, str], topic_prefix: str = DEFAULT_TOPIC_PREFIX
) -> None:
    """Stream the output tables of a running application to their Kafka topics."""
    for name, (topic, encode) in TOPICS.items():
        writer = topic_writer(
            encode(flow.follow(name)), topic_prefix + topic, connection
        )
        flow.start(f"publish_{name}", writer)


def summarize_outputs(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and total amount per output, including empty ones, to verify a run."""

    def select_amounts(name: str) -> DataFrame:
        amount = F.col(OUTPUT_AMOUNTS[name]) if OUTPUT_AMOUNTS[name] else F.lit(0.0)
        return outputs[name].select(
            F.lit(name).alias("output_name"), amount.alias("amount")
        )

    amounts = union_by_name(map(select_amounts, outputs))
    # Add one placeholder row per output so that empty outputs still appear in the result.
    placeholders = amounts.sparkSession.range(1).select(
        F.explode(F.lit(list(outputs))).alias("output_name")
    )
    total = money.to_double(money.sum_limbs(F.col("digits")))
    return (
        union_by_name([placeholders, amounts])
        .withColumn("digits", money.to_digits(F.col("amount")))
        .groupBy("output_name")
        .agg((F.count("*") - 1).alias("row_count"), total.alias("total_amount"))
    )


def order_processing_app(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the pipeline on stored messages and return each output's row count and total amount."""
    streams = Inputs(spark, data_dir).as_streams()
    with Flow(spark, output_dir) as flow:
        start_application(
            flow, {kind: streams.messages(kind) for kind in EVENT_KINDS}, policy
        )
    return summarize_outputs({name: flow.read(name) for name in OUTPUT_AMOUNTS})
