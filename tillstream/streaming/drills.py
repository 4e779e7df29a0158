"""Recovery drills: replay stored traffic in two deliveries, with a restart in between.

They use real traffic to show that the streaming jobs and their consumers recover from a restart
without data loss or duplicates. `cut_ms` is the event time at which the traffic is split.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.operators.groups import union_by_name
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import EVENT_KINDS
from tillstream.sources.filesystem import Location
from tillstream.sources.inputs import Inputs
from tillstream.sources.tables import AppendedTable, VersionedTable, latest_per_key
from tillstream.sources.workspace import output_folder, run_concurrently
from tillstream.streaming import consumers, stages
from tillstream.streaming.application import OUTPUT_AMOUNTS
from tillstream.streaming.flow import Flow

# 2024-03-05T14:42:30Z: peak traffic during a sale, midway through an outcome window.
DEFAULT_CUT_MS = 1_709_649_750_000

_SUBSCRIBER_TRIGGER_SECONDS = 0.25


class LandingZone:
    """A landing directory that receives stored tables in two deliveries."""

    def __init__(
        self,
        folder: Location,
        tables: Mapping[str, DataFrame],
        is_first_delivery: Column,
    ):
        self.inputs = Inputs(folder.spark, folder.path)
        self.delivered = 0
        self._tables = tables
        self._delivery = F.when(is_first_delivery, 1).otherwise(2)

    def deliver(self, delivery_no: int) -> None:
        """Write delivery 1 or 2 to the landing directory. The write is idempotent."""
        self.delivered = delivery_no

        def write_table(name: str) -> None:
            target = VersionedTable(Location(self.inputs.spark, self.inputs.path(name)))
            target.commit(
                delivery_no, self._tables[name].filter(self._delivery == delivery_no)
            )

        run_concurrently(self.inputs.spark, write_table, self._tables)


class RestartHarness:
    """Runs a job once per delivery of the event tables, reusing the same checkpoints."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None, cut_ms: int
    ):
        self.spark = spark
        self.folder = output_folder(spark, output_dir)
        source = Inputs(spark, data_dir)
        events = {f"{kind}_events": source.events(kind) for kind in EVENT_KINDS}
        self._inbox = LandingZone(
            self.folder / "inbox", events, F.col("event_ts") < cut_ms
        )

    def run(self, delivery_no: int, add_stages: Callable[[Flow, Inputs], None]) -> Flow:
        """Write a delivery, then start a new run that processes the available input and stops."""
        self._inbox.deliver(delivery_no)
        with Flow(self.spark, self.folder.path) as flow:
            add_stages(flow, self._inbox.inputs)
        return flow

    def subscribers(self) -> Flow:
        """Create a live consumer flow that shares only the stored outputs with the job."""
        return Flow(
            self.spark, f"{self.folder}/subscribers", _SUBSCRIBER_TRIGGER_SECONDS
        )


def _outcome_job(policy: Policy) -> Callable[[Flow, Inputs], None]:
    def add_stages(flow: Flow, inputs: Inputs) -> None:
        stages.store_decisions(flow, inputs, policy)
        stages.store_outcomes(flow, policy)

    return add_stages


def decisions_after_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    cut_ms: int = DEFAULT_CUT_MS,
) -> DataFrame:
    """Stop and restart the join job mid-stream; `run_no` identifies the run that wrote each row.

    Events still unmatched at shutdown are restored from the checkpoint.
    """
    harness = RestartHarness(spark, data_dir, output_dir, cut_ms)

    def run(run_no: int) -> Flow:
        def add_stages(flow: Flow, inputs: Inputs) -> None:
            stages.store_decisions(flow, inputs, policy, F.lit(run_no).alias("run_no"))

        return harness.run(run_no, add_stages)

    run(1)
    return (
        run(2).read(schemas.DECISIONS).select(*schemas.BRIEF_DECISION_COLUMNS, "run_no")
    )


def outcome_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    cut_ms: int = DEFAULT_CUT_MS,
) -> DataFrame:
    """Query the stored outcome table before and after a restart that splits an open window."""
    harness = RestartHarness(spark, data_dir, output_dir, cut_ms)
    snapshots = []
    for delivery_no in (1, 2):
        harness.run(delivery_no, _outcome_job(policy))
        snapshot = consumers.outcome_snapshot(spark, harness.folder.path)
        snapshots.append(snapshot.select(F.lit(delivery_no).alias("snapshot_no"), "*"))
    return union_by_name(snapshots)


def output_subscriptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    cut_ms: int = DEFAULT_CUT_MS,
) -> DataFrame:
    """Subscribe to the decision, fulfillment and review outputs and return all records received.

    The subscribers start after the first delivery, stay active through the second, and are
    cancelled once they have caught up.
    """
    outputs = (schemas.DECISIONS, schemas.FULFILLMENT, schemas.REVIEW)
    output_columns = ("order_id", "payment_id", "paid_amount", "next_action")

    def add_stages(flow: Flow, inputs: Inputs) -> None:
        stages.store_decisions(flow, inputs, policy)
        stages.store_fulfillment(flow)
        stages.store_review(flow)

    harness = RestartHarness(spark, data_dir, output_dir, cut_ms)
    harness.run(1, add_stages)
    with harness.subscribers() as subscribers:
        for name in outputs:
            records = consumers.subscribe(spark, harness.folder.path, name)
            columns = [column for column in output_columns if column in records.columns]
            subscribers.append(
                name, records.select(F.lit(name).alias("output_name"), *columns)
            )
        harness.run(2, add_stages)
        subscribers.catch_up()
    return union_by_name(subscribers.read(name) for name in outputs)


def outcome_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    cut_ms: int = DEFAULT_CUT_MS,
) -> DataFrame:
    """Rebuild the outcome table in a dashboard consumer using only the table's change feed.

    `change_count` is the number of changes that the dashboard received for a row.
    """
    harness = RestartHarness(spark, data_dir, output_dir, cut_ms)
    harness.run(1, _outcome_job(policy))
    with harness.subscribers() as dashboard:
        dashboard.append(
            "received", consumers.outcome_changes(spark, harness.folder.path)
        )
        harness.run(2, _outcome_job(policy))
        dashboard.catch_up()
    change_count = F.count("*").alias("change_count")
    return latest_per_key(dashboard.read("received"), schemas.OUTCOME_KEY, change_count)


def follow_validated_streams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    cut_ms: int = DEFAULT_CUT_MS,
) -> DataFrame:
    """Subscribe to each validated stream separately to show which events reach the join.

    Messages are split by arrival time. Each subscriber starts after the first delivery and stays
    active through the second; `delivery_no` is the delivery during which it received a record.
    """
    folder = output_folder(spark, output_dir)
    source = Inputs(spark, data_dir)
    topics = {f"{kind}_messages": source.messages(kind) for kind in EVENT_KINDS}
    landing = LandingZone(
        folder / "inbox", topics, F.unix_millis("received_at") < cut_ms
    )

    def subscribe(subscribers: Flow, name: str) -> None:
        def tag_records(records: DataFrame) -> DataFrame:
            return records.select(
                F.lit(name).alias("output_name"),
                F.lit(landing.delivered).alias("delivery_no"),
                *("event_id", "event_ts", "order_id", "currency"),
                F.col(OUTPUT_AMOUNTS[name]).alias("amount"),
            )

        records = consumers.subscribe(spark, folder.path, name)
        sink = AppendedTable(subscribers.folder / name)
        sink.declare(tag_records(records).schema)
        writer = records.writeStream.foreachBatch(
            lambda df, batch_id: sink.commit(batch_id, tag_records(df))
        )
        subscribers.start(name, writer, sink)

    landing.deliver(1)
    names = schemas.VALID_OUTPUTS.values()
    with Flow(spark, folder.path, _SUBSCRIBER_TRIGGER_SECONDS) as writers:
        for kind in EVENT_KINDS:
            stages.store_intake(
                writers, landing.inputs.as_streams().messages(kind), kind, policy
            )
        for kind in EVENT_KINDS:
            events = stages.intake_events(
                writers.follow(stages.intake_name(kind)), kind
            )
            stages.store_valid(writers, events, kind, policy)
        stages.store_error_log(writers)
        writers.catch_up()
        with Flow(
            spark, f"{folder}/subscribers", _SUBSCRIBER_TRIGGER_SECONDS
        ) as subscribers:
            for name in names:
                subscribe(subscribers, name)
            subscribers.catch_up()
            landing.deliver(2)
            writers.catch_up()
            subscribers.catch_up()
    return union_by_name(subscribers.read(name) for name in names)
