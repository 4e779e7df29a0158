"""Jobs that export events and results as JSON records for loading into topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.operators.codec import keyless_records, order_records, outcome_records
from tillstream.operators.decisions import route_to_fulfillment, route_to_review
from tillstream.operators.groups import union_by_name
from tillstream.operators.outcomes import summarize_outcomes
from tillstream.operators.validation import has_non_finite_number
from tillstream.plans.history import History
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.sources.inputs import Inputs
from tillstream.sources.tables import ResultTable
from tillstream.sources.workspace import materialize, output_folder, run_concurrently


def publish_source_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serialize the stored events as keyless JSON lines to seed or backfill the two source topics.

    Invalid events are published too. Rows with NaN or infinite values, which JSON cannot represent,
    are quarantined in `unpublishable_checkouts` and `unpublishable_payments`.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, output_dir)

    def publish(kind: str) -> DataFrame:
        events = inputs.events(kind)
        has_non_finite = has_non_finite_number(kind)
        ResultTable(folder / f"unpublishable_{kind}s").replace(
            events.filter(has_non_finite)
        )
        records = keyless_records(events.filter(~has_non_finite).drop("received_at"))
        topic_table = ResultTable(folder / f"{kind}_records", file_format="text")
        lines = topic_table.replace(records.select("record_value"))
        header = F.from_json("record_value", "event_id string, event_ts bigint")
        return lines.withColumn("header", header).select(
            F.lit(kind).alias("event_kind"),
            "header.*",
            F.lit(None).cast("string").alias("record_key"),
            "record_value",
        )

    return union_by_name(run_concurrently(spark, publish, schemas.EVENT_KINDS).values())


def publish_routed_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the decision, fulfillment and review outputs as JSON records keyed by order.

    Each output is partitioned on disk by topic partition. Every task writes to all partitions, so
    the low partition count does not limit write parallelism.
    """
    folder = output_folder(spark, output_dir)
    history = History(spark, data_dir, policy)
    decisions = materialize(history.decisions().select(*schemas.DECISION_COLUMNS))
    outputs = {
        schemas.DECISIONS: decisions,
        schemas.FULFILLMENT: route_to_fulfillment(decisions),
        schemas.REVIEW: route_to_review(decisions),
    }

    def publish(name: str) -> DataFrame:
        topic_table = ResultTable(
            folder / f"{name}_records", partition_by=["topic_partition"]
        )
        stored = topic_table.replace(order_records(outputs[name]))
        return stored.select(F.lit(name).alias("output_name"), "*")

    return union_by_name(run_concurrently(spark, publish, outputs).values())


def publish_outcome_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the outcome table as records with a composite JSON key, for consumers to upsert."""
    outcomes = summarize_outcomes(History(spark, data_dir, policy).decisions(), policy)
    topic_table = ResultTable(
        output_folder(spark, output_dir) / f"{schemas.OUTCOMES}_records"
    )
    return topic_table.replace(outcome_records(outcomes))
