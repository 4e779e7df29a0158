"""Batch backfills of the application's outputs, independent of arrival order and lateness."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.times import day_bounds
from tillstream.operators.codec import decode, decoded_events, decoding_errors
from tillstream.operators.decisions import (
    correlate,
    decision_date,
    route_to_fulfillment,
    route_to_review,
)
from tillstream.operators.groups import union_by_name
from tillstream.operators.outcomes import summarize_outcomes
from tillstream.operators.validation import rejected_events, validate
from tillstream.plans.history import History
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import CHECKOUT, EVENT_KINDS
from tillstream.sources.filesystem import Location
from tillstream.sources.inputs import Inputs
from tillstream.sources.tables import DayTable, ResultTable
from tillstream.sources.workspace import materialize, output_folder, run_concurrently


def rebuild_outputs(
    inputs: Inputs, folder: Location, policy: Policy = DEFAULT_POLICY
) -> dict[str, DataFrame]:
    """Recompute and overwrite all eight outputs from raw messages, and return the stored tables.

    Each stage reads the previous stage's persisted output, so JSON parsing and the join each run
    only once.
    """
    spark = inputs.spark

    def write_outputs(outputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return run_concurrently(
            spark,
            lambda name: ResultTable(folder / name).replace(outputs[name]),
            outputs,
        )

    decoded = run_concurrently(
        spark,
        lambda kind: materialize(decode(inputs.messages(kind), kind)),
        EVENT_KINDS,
    )
    events = {kind: decoded_events(decoded[kind], kind) for kind in EVENT_KINDS}
    validation_outputs = {
        name: validate(events[kind], kind, policy).select(*schemas.VALID_COLUMNS[kind])
        for kind, name in schemas.VALID_OUTPUTS.items()
    }
    validation_outputs[schemas.REJECTED_CHECKOUTS] = rejected_events(
        events[CHECKOUT], CHECKOUT
    )
    validation_outputs[schemas.ERROR_LOG] = union_by_name(
        decoding_errors(decoded[kind], kind) for kind in EVENT_KINDS
    )
    stored = write_outputs(validation_outputs)

    pairs = correlate(
        stored[schemas.VALID_CHECKOUTS], stored[schemas.VALID_PAYMENTS], policy
    )
    stored |= write_outputs(
        {schemas.DECISIONS: pairs.select(*schemas.DECISION_COLUMNS)}
    )
    decisions = stored[schemas.DECISIONS]
    return stored | write_outputs(
        {
            schemas.FULFILLMENT: route_to_fulfillment(decisions),
            schemas.REVIEW: route_to_review(decisions),
            schemas.OUTCOMES: summarize_outcomes(decisions, policy),
        }
    )


def message_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Rebuild every output from the retained messages, and return the orders to fulfill."""
    outputs = rebuild_outputs(
        Inputs(spark, data_dir), output_folder(spark, output_dir), policy
    )
    return outputs[schemas.FULFILLMENT]


class DailyDecisions:
    """A decisions table partitioned by the local date of each pair's later event."""

    def __init__(self, history: History, folder: Location):
        self.table = DayTable(folder / "daily_decisions", "decision_date")
        self._history = history

    def rebuild(self) -> None:
        self.table.replace(
            self._decide(self._history.checkouts(), self._history.payments())
        )

    def redo(self, day: date) -> None:
        """Overwrite one day's partition, reading only that day plus a match-interval lookback."""
        policy = self._history.policy
        start, end = day_bounds(day, policy.time_zone)
        in_range = F.col("event_ts").between(start - policy.match_interval_ms, end - 1)
        join_inputs = (
            self._history.valid(kind).filter(in_range) for kind in EVENT_KINDS
        )
        self.table.replace(self._decide(*join_inputs), days=[day])

    def _decide(self, checkouts: DataFrame, payments: DataFrame) -> DataFrame:
        policy = self._history.policy
        decisions = correlate(checkouts, payments, policy)
        return decisions.select(*schemas.DECISION_COLUMNS, decision_date(policy))


def decisions_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill the date-partitioned decisions table, in full or only for the given `days`."""
    daily = DailyDecisions(
        History(spark, data_dir, policy), output_folder(spark, output_dir)
    )
    if days is None:
        daily.rebuild()
    for day in days or ():
        daily.redo(day)
    return daily.table.read()
