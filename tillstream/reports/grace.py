"""Reports on the data retained and dropped by the grace period, replayed from arrival times.

A streaming query advances its watermark once per micro-batch, so which rows it drops depends on
timing. These reports compare each row to the stream time at its arrival, so they are deterministic.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import SECOND_MS, floor_to
from tillstream.operators.decisions import correlate, decision_time
from tillstream.operators.groups import union_by_name, aggregate_cases
from tillstream.operators.lateness import (
    filter_late_events,
    with_lateness,
    with_stream_time,
)
from tillstream.operators.outcomes import finalize_outcomes, outcome_sums
from tillstream.plans.history import History
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import (
    BRIEF_DECISION_COLUMNS,
    CHECKOUT,
    EVENT_KINDS,
    PAYMENT,
    RULE_INPUTS,
)
from tillstream.sources.tables import ResultTable
from tillstream.sources.workspace import materialize, output_folder, run_concurrently

log = logging.getLogger(__name__)


def _feeds_with_lateness(history: History) -> dict[str, DataFrame]:
    """Return both validated feeds, projected to the event ID, rule inputs and lateness."""

    def compute_lateness(kind: str) -> DataFrame:
        events = with_lateness(history.valid(kind))
        return materialize(events.select("event_id", *RULE_INPUTS[kind], "lateness_ms"))

    return run_concurrently(history.inputs.spark, compute_lateness, EVENT_KINDS)


def late_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Store valid events whose lateness exceeds the grace period, for reprocessing.

    Full events are written to `late_checkouts` and `late_payments`; the result identifies them.
    """
    history = History(spark, data_dir, policy)
    folder = output_folder(spark, output_dir)
    output_cols = ["event_id", "order_id", "event_ts", "stream_time", "lateness_ms"]

    def write_late_events(kind: str) -> DataFrame:
        late_rows = filter_late_events(history.valid(kind), policy.grace_ms)
        stored = ResultTable(folder / f"late_{kind}s").replace(late_rows)
        return stored.select(F.lit(kind).alias("event_kind"), *output_cols)

    return union_by_name(
        run_concurrently(spark, write_late_events, EVENT_KINDS).values()
    )


def decisions_with_grace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the decisions from events that arrived within the policy's grace period.

    Dropped row counts per feed are logged and written to `dropped_as_late`.
    """
    feeds = _feeds_with_lateness(History(spark, data_dir, policy))
    is_late = F.col("lateness_ms") > policy.grace_ms
    drop_counts = union_by_name(
        events.agg(
            F.lit(kind).alias("event_kind"),
            F.count("*").alias("valid_rows"),
            F.count_if(is_late).alias("dropped_rows"),
        )
        for kind, events in feeds.items()
    )
    report = ResultTable(output_folder(spark, output_dir) / "dropped_as_late")
    for kind, valid_count, dropped_count in report.replace(drop_counts).collect():
        log.info(
            "Dropped %d of %d valid %s events as late", dropped_count, valid_count, kind
        )

    decisions = correlate(
        feeds[CHECKOUT].filter(~is_late), feeds[PAYMENT].filter(~is_late), policy
    )
    out_of_order = F.greatest("checkout_lateness_ms", "payment_lateness_ms") > 0
    return decisions.select(*BRIEF_DECISION_COLUMNS, out_of_order.alias("out_of_order"))


def outcomes_with_grace(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute outcomes with windows closing after the grace period, and count missed decisions.

    A decision's arrival time is the later of its two events' arrival times.
    """
    received_at = F.greatest("checkout_received_at", "payment_received_at").alias(
        "received_at"
    )
    measures = ["paid_amount", "fraud_score"]
    decisions = materialize(
        History(spark, data_dir, policy)
        .decisions()
        .select(
            "checkout_ts",
            "payment_ts",
            "shipping_city",
            "decision",
            *measures,
            received_at,
        )
    )
    closes_at = (
        floor_to(decision_time(), policy.window_ms) + policy.window_ms + policy.grace_ms
    )
    is_late = (F.col("stream_time") >= closes_at).eqNullSafe(True)
    replayed = with_stream_time(decisions, decision_time())
    # Null out the measures of late decisions to exclude them from the sums and the count.
    masked = replayed.withColumns(
        {name: F.when(~is_late, F.col(name)) for name in measures}
    )
    sums = outcome_sums(masked, policy, F.count_if(is_late).alias("missed_count"))
    return finalize_outcomes(sums, "missed_count")


def grace_period_sweep(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    grace_seconds: Sequence[int] = (0, 30, 120, 300, 720, 3600),
) -> DataFrame:
    """Count the events, pairs and ready orders that each candidate grace period would drop.

    Each row is tagged with the minimum grace period it requires, so one join covers all candidates.
    """
    feeds = _feeds_with_lateness(History(spark, data_dir, policy))
    lateness = F.col("lateness_ms")
    pairs = correlate(feeds[CHECKOUT], feeds[PAYMENT], policy).withColumn(
        "lateness_ms", F.greatest("checkout_lateness_ms", "payment_lateness_ms")
    )
    pairs = materialize(pairs.select("order_id", "is_fulfillment_ready", lateness))
    ready_by_order = pairs.filter(F.col("is_fulfillment_ready")).groupBy("order_id")
    entities = feeds | {
        "pair": pairs,
        "order": ready_by_order.agg(F.min(lateness).alias("lateness_ms")),
    }
    tagged = union_by_name(
        df.select(F.lit(name).alias("thing"), lateness) for name, df in entities.items()
    )

    def build_loss_aggregates(seconds: int) -> dict:
        is_late = lateness > seconds * SECOND_MS
        entity_type = F.col("thing")
        return {
            "grace_seconds": F.lit(seconds),
            "late_checkouts": F.count_if(is_late & (entity_type == CHECKOUT)),
            "late_payments": F.count_if(is_late & (entity_type == PAYMENT)),
            "kept_pairs": F.count_if(~is_late & (entity_type == "pair")),
            "lost_pairs": F.count_if(is_late & (entity_type == "pair")),
            "lost_ready_orders": F.count_if(is_late & (entity_type == "order")),
        }

    return aggregate_cases(tagged, map(build_loss_aggregates, grace_seconds))
