"""Streaming jobs built on the checkout-payment join: decisions, fulfillment, review and outcomes.

Each job processes the available input and returns its stored output. Rerunning it with the same
`output_dir` resumes from its checkpoint.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.times import epoch_millis
from tillstream.operators.validation import validate
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import EVENT_KINDS
from tillstream.sources.inputs import Inputs
from tillstream.sources.tables import VersionedTable
from tillstream.streaming import stages
from tillstream.streaming.flow import Flow
from tillstream.streaming.join import store_pairs

DEFAULT_REPLAY_START = datetime(2024, 3, 1, 14, 42, 30, tzinfo=timezone.utc)


def order_payment_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Join checkouts to payments by order within the match interval and apply the payment rules."""
    with Flow(spark, output_dir) as flow:
        stages.store_decisions(flow, Inputs(spark, data_dir), policy)
    return flow.read(schemas.DECISIONS)


def fulfillment_ready_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Route checkout-payment pairs that pass all payment rules to the fulfillment output."""
    with Flow(spark, output_dir) as flow:
        stages.store_decisions(flow, Inputs(spark, data_dir), policy)
        stages.store_fulfillment(flow)
    return flow.read(schemas.FULFILLMENT)


def payment_review_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Route checkout-payment pairs that fail a payment rule to review, with the action to take."""
    with Flow(spark, output_dir) as flow:
        stages.store_decisions(flow, Inputs(spark, data_dir), policy)
        stages.store_review(flow)
    return flow.read(schemas.REVIEW)


def payment_outcomes_5_minute(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Maintain a table of counts, totals and mean fraud score by window, city and decision."""
    with Flow(spark, output_dir) as flow:
        stages.store_decisions(flow, Inputs(spark, data_dir), policy)
        stages.store_outcomes(flow, policy)
    return flow.read(schemas.OUTCOMES)


def messages_from(
    flow: Flow, inputs: Inputs, kind: str, start: datetime | None
) -> DataFrame:
    """Stream a stored topic from its earliest record or from the given arrival time.

    As in a message broker, the timestamp is resolved once to a starting offset per partition, and
    all messages from that offset on are read. Partitions with no such offset yet are filtered by
    arrival time instead.
    """
    messages = inputs.as_streams().messages(kind)
    if start is None:
        return messages
    arrived_since_start = F.col("received_at") >= F.timestamp_millis(
        F.lit(epoch_millis(start))
    )
    by_partition = (
        inputs.messages(kind).filter(arrived_since_start).groupBy("topic_partition")
    )
    start_offsets = VersionedTable(flow.folder / f"checkpoints/{kind}_start_positions")
    start_offsets.commit(1, by_partition.agg(F.min("message_id").alias("position")))
    return (
        messages.join(start_offsets.read_version(1), "topic_partition", "left")
        .filter(
            F.coalesce(F.col("message_id") >= F.col("position"), arrived_since_start)
        )
        .drop("position")
    )


def replay_from_position(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    start: datetime | None = DEFAULT_REPLAY_START,
) -> DataFrame:
    """Recompute decisions from a given arrival time, as a new consumer would after an incident.

    `start=None` begins at the earliest record. Checkpoints and output are stored in `output_dir`,
    isolated from other consumers.
    """
    inputs = Inputs(spark, data_dir)

    def get_valid_events(intake: DataFrame, kind: str) -> DataFrame:
        return validate(stages.intake_events(intake, kind), kind, policy)

    with Flow(spark, output_dir) as flow:
        for kind in EVENT_KINDS:
            stages.store_intake(
                flow, messages_from(flow, inputs, kind, start), kind, policy
            )
        intakes = {kind: flow.follow(stages.intake_name(kind)) for kind in EVENT_KINDS}
        store_pairs(
            flow,
            {kind: get_valid_events(df, kind) for kind, df in intakes.items()},
            policy,
        )
    return flow.read(schemas.DECISIONS).select(*schemas.BRIEF_DECISION_COLUMNS)
