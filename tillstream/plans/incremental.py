"""Incrementally loaded tables that accept late-arriving events with no lateness limit."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.choices import first_matching_label
from tillstream.functions.times import DAY_MS, epoch_millis
from tillstream.operators.decisions import correlate
from tillstream.operators.groups import union_by_name
from tillstream.operators.outcomes import (
    merge_sum_aggregates,
    finalize_outcomes,
    outcome_sums,
)
from tillstream.operators.validation import validate
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import CHECKOUT, EVENT_KINDS, PAYMENT
from tillstream.sources.filesystem import Location
from tillstream.sources.inputs import Inputs
from tillstream.sources.tables import VERSION, KeyedTable, VersionedTable
from tillstream.sources.workspace import output_folder, run_concurrently

DEFAULT_LOAD_CUTS = (
    datetime(2024, 3, 5, 14, 42, 30, tzinfo=timezone.utc),
    datetime(2024, 3, 8, 14, 42, 30, tzinfo=timezone.utc),
)

_DAY = "event_day"


@dataclass(frozen=True)
class Load:
    """The valid events and resulting decisions added by one ledger commit.

    `number` is the sequential commit ID. A load ingested in several parts spans multiple commits
    with the same `load_no`.
    """

    number: int
    load_no: int
    events: Mapping[str, DataFrame]
    decisions: DataFrame


class DecisionLedger:
    """Versioned storage for the validated events and resulting decisions of all loads.

    Events are partitioned by commit and event day, so joins with new events read only the relevant
    days. All writes are versioned by commit ID, so a partially failed commit can be retried.
    """

    def __init__(self, folder: Location, policy: Policy = DEFAULT_POLICY):
        self.decisions = VersionedTable(folder / schemas.DECISIONS)
        self.events = {
            kind: VersionedTable(folder / name, partition_by=[_DAY])
            for kind, name in schemas.VALID_OUTPUTS.items()
        }
        self._policy = policy

    def loads_done(self) -> list[int]:
        return self.decisions.versions()

    def load(self, commit_id: int) -> Load:
        events = {
            kind: table.read_version(commit_id) for kind, table in self.events.items()
        }
        load_no = self.events[CHECKOUT].notes(commit_id)["load_no"]
        return Load(commit_id, load_no, events, self.decisions.read_version(commit_id))

    def valid(self, events: DataFrame, kind: str) -> DataFrame:
        """Filter to valid events and project them to the ledger's schema."""
        event_day = F.floor(F.col("event_ts") / DAY_MS).alias(_DAY)
        valid_events = validate(events, kind, self._policy)
        return valid_events.select(
            *schemas.VALID_COLUMNS[kind], "received_at", event_day
        )

    def add(self, commit_id: int, events: Mapping[str, DataFrame]) -> Load:
        """Validate and ingest a load of checkouts and payments, unless already committed."""
        valid_events = {kind: self.valid(df, kind) for kind, df in events.items()}
        self.commit(
            commit_id, valid_events, dict.fromkeys(valid_events, {"load_no": commit_id})
        )
        return self.load(commit_id)

    def commit(
        self,
        commit_id: int,
        valid_events: Mapping[str, DataFrame],
        metadata: Mapping[str, dict],
    ) -> None:
        """Commit each feed's new valid events and metadata, then the resulting decisions."""
        if commit_id in self.loads_done():
            return
        self._check_turn(commit_id)
        run_concurrently(
            self.decisions.spark,
            lambda kind: self.events[kind].commit(
                commit_id, valid_events[kind], metadata[kind]
            ),
            valid_events,
        )
        load_no = F.lit(metadata[CHECKOUT]["load_no"])
        self.decisions.commit(
            commit_id, self._completed_by(commit_id).withColumn("load_no", load_no)
        )

    def _check_turn(self, commit_id: int) -> None:
        committed = set(self.loads_done())
        started = {
            version for table in self.events.values() for version in table.versions()
        }
        if incomplete := started - committed - {commit_id}:
            raise ValueError(
                f"load {min(incomplete)} must be finished before load {commit_id}"
            )
        if committed and commit_id < max(committed):
            raise ValueError(f"load {commit_id} cannot follow load {max(committed)}")

    def _completed_by(self, commit_id: int) -> DataFrame:
        """Join new checkouts to all payments, and earlier checkouts to new payments."""
        checkouts = self.events[CHECKOUT]
        payments = self.events[PAYMENT]
        version = F.col(VERSION)
        all_payments = payments.read().filter(
            (version <= commit_id) & self._near(checkouts, commit_id)
        )
        old_checkouts = checkouts.read().filter(
            (version < commit_id) & self._near(payments, commit_id)
        )
        join_inputs = [
            (checkouts.read_version(commit_id), all_payments),
            (old_checkouts, payments.read_version(commit_id)),
        ]
        decisions = union_by_name(correlate(*dfs, self._policy) for dfs in join_inputs)
        return decisions.select(*schemas.DECISION_COLUMNS)

    def _near(self, table: VersionedTable, commit_id: int) -> Column:
        """Build a partition filter for the days within the match interval of a commit's events."""
        margin = -(-self._policy.match_interval_ms // DAY_MS)
        days = map(int, table.folder_of(commit_id).partition_values(_DAY))
        return F.col(_DAY).isin(
            *{d for day in days for d in range(day - margin, day + margin + 1)}
        )


def _arrival_day() -> Column:
    return F.floor(F.unix_millis("received_at") / DAY_MS)


def _validate_cutoffs(cuts: list[int], commit_metadata: Iterable[dict]) -> None:
    """Raise if the cutoffs would reassign already ingested rows to a different load."""
    for metadata in commit_metadata:
        prior_cuts = metadata["cuts"]
        upper_bound = cuts[metadata["load_no"] - 1 :][:1]
        if metadata["rows"] and (
            cuts[: len(prior_cuts)] != prior_cuts
            or upper_bound
            and upper_bound[0] <= metadata["last"]
        ):
            raise ValueError(f"load {metadata['load_no']} was taken with other cuts")


def ingest_by_arrival(
    ledger: DecisionLedger,
    inputs: Inputs,
    cuts: Sequence[datetime],
    load: int | None = None,
) -> None:
    """Ingest new events into the ledger, for all loads or only the given `load`.

    The arrival-time cutoffs in `cuts` split events into loads numbered from 1. Each commit records
    its load's bounds and row counts per arrival day. If a day has since gained rows, those not yet
    stored are appended, so any load can still receive data.
    """
    cuts, arrival_ms = sorted(map(epoch_millis, cuts)), F.unix_millis("received_at")
    load_no_col = sum(((arrival_ms >= cut).cast("int") for cut in cuts), F.lit(1))
    empty_events = {
        kind: ledger.valid(inputs.events(kind), kind).limit(0) for kind in EVENT_KINDS
    }
    commit_log = {
        kind: {version: table.notes(version) for version in table.versions()}
        for kind, table in ledger.events.items()
    }
    _validate_cutoffs(
        cuts,
        (metadata for commits in commit_log.values() for metadata in commits.values()),
    )
    daily_counts = union_by_name(
        inputs.events(kind)
        .groupBy(
            F.lit(kind).alias("kind"),
            load_no_col.alias("load"),
            _arrival_day().alias("day"),
        )
        .agg(F.count("*").alias("rows"), F.max(arrival_ms).alias("last"))
        for kind in EVENT_KINDS
    ).collect()

    def commit_load(load_no: int, load_counts: list[Row]) -> None:
        valid_events, metadata = dict(empty_events), {}
        for kind in EVENT_KINDS:
            feed_counts = [row for row in load_counts if row.kind == kind]
            metadata[kind] = {
                "load_no": load_no,
                "cuts": cuts[: load_no - 1],
                "rows": [[row.day, row.rows] for row in feed_counts],
                "last": max((row.last for row in feed_counts), default=None),
            }
            load_filter = (load_no_col == load_no) & _arrival_day().isin(
                [row.day for row in feed_counts]
            )
            if feed_counts:
                start_ts = F.timestamp_millis(
                    F.lit(min(row.day for row in feed_counts) * DAY_MS)
                )
                load_filter &= F.col("received_at") >= start_ts
                valid_events[kind] = ledger.valid(
                    inputs.events(kind).filter(load_filter), kind
                )
            if prior_versions := [
                v
                for v, entry in commit_log[kind].items()
                if entry["load_no"] == load_no
            ]:
                stored = (
                    ledger.events[kind]
                    .read_versions(prior_versions)
                    .filter(load_filter)
                )
                valid_events[kind] = valid_events[kind].exceptAll(stored.drop(VERSION))
        ledger.commit(ledger.decisions.next_version(), valid_events, metadata)

    for commits in commit_log.values():
        if incomplete := commits.get(ledger.decisions.next_version()):
            commit_load(incomplete["load_no"], [])
    recorded_counts = {
        (kind, metadata["load_no"], *day_count)
        for kind, commits in commit_log.items()
        for metadata in commits.values()
        for day_count in metadata["rows"]
    }
    changed_counts = [
        row
        for row in daily_counts
        if row[:4] not in recorded_counts and load in (None, row.load)
    ]
    for load_no in sorted({row.load for row in changed_counts}):
        commit_load(load_no, [row for row in changed_counts if row.load == load_no])
    if not ledger.loads_done():
        commit_load(1, [])


def _unmerged_loads(ledger: DecisionLedger, table: KeyedTable) -> Iterator[Load]:
    return map(ledger.load, sorted(set(ledger.loads_done()) - set(table.versions())))


def incremental_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    cuts: Sequence[datetime] = DEFAULT_LOAD_CUTS,
    load: int | None = None,
) -> DataFrame:
    """Append decisions incrementally; `load_no` identifies the load that completed each pair."""
    ledger = DecisionLedger(output_folder(spark, output_dir), policy)
    ingest_by_arrival(ledger, Inputs(spark, data_dir), cuts, load)
    return ledger.decisions.read().select(*schemas.BRIEF_DECISION_COLUMNS, "load_no")


def merge_outcomes(
    table: KeyedTable, load: Load, policy: Policy = DEFAULT_POLICY
) -> None:
    """Merge a load's decisions into the unrounded outcome sums, updating only affected keys."""
    updates = outcome_sums(load.decisions, policy).withColumns(
        {
            "first_load": F.lit(load.load_no),
            "last_load": F.lit(load.load_no),
            "first_count": F.col("order_count"),
        }
    )
    table.merge(
        load.number,
        updates,
        *merge_sum_aggregates(),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
        F.when(F.min("first_load") == F.max("first_load"), F.sum("first_count"))
        .otherwise(F.min_by("first_count", "first_load"))
        .alias("first_count"),
    )


def outcomes_late_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    cuts: Sequence[datetime] = DEFAULT_LOAD_CUTS,
    load: int | None = None,
) -> DataFrame:
    """Merge each load's decisions into the outcome table, updating closed windows with late data.

    The table stores exact sums and is rounded on read, so rounding errors cannot accumulate.
    """
    folder = output_folder(spark, output_dir)
    table = KeyedTable(folder / "outcome_sums", schemas.OUTCOME_KEY)
    ledger = DecisionLedger(folder, policy)
    ingest_by_arrival(ledger, Inputs(spark, data_dir), cuts, load)
    for pending_load in _unmerged_loads(ledger, table):
        merge_outcomes(table, pending_load, policy)
    return finalize_outcomes(table.read(), "first_load", "last_load", "first_count")


def _status_aggregates() -> list[Column]:
    """Return associative, commutative aggregates that merge an order's partial status rows."""
    status = F.col("order_status")
    checkout_count, payment_count = (F.sum(f"{kind}_count") for kind in EVENT_KINDS)
    merged_status = first_matching_label(
        {
            "READY": F.bool_or(status == "READY"),
            "IN_REVIEW": F.bool_or(status == "IN_REVIEW"),
            "AWAITING_PAYMENT": payment_count == 0,
            "AWAITING_CHECKOUT": checkout_count == 0,
        },
        otherwise="OUTSIDE_INTERVAL",
    )
    return [
        merged_status.alias("order_status"),
        checkout_count.alias("checkout_count"),
        payment_count.alias("payment_count"),
        F.max("last_event_ts").alias("last_event_ts"),
        F.max("last_load").alias("last_load"),
    ]


def merge_order_status(table: KeyedTable, load: Load) -> None:
    """Upsert the status row of each order in a load."""
    event_updates = [
        events.select(
            "order_id",
            F.lit(1).alias(f"{kind}_count"),
            F.col("event_ts").alias("last_event_ts"),
        )
        for kind, events in load.events.items()
    ]
    status = F.when(F.col("is_fulfillment_ready"), "READY").otherwise("IN_REVIEW")
    updates = (
        union_by_name(
            [
                *event_updates,
                load.decisions.select("order_id", status.alias("order_status")),
            ]
        )
        .fillna(0, subset=["checkout_count", "payment_count"])
        .withColumn("last_load", F.lit(load.load_no))
        .groupBy("order_id")
        .agg(*_status_aggregates())
    )
    table.merge(load.number, updates, *_status_aggregates())


def order_status_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    cuts: Sequence[datetime] = DEFAULT_LOAD_CUTS,
    load: int | None = None,
) -> DataFrame:
    """Maintain one current status row per order, regardless of event arrival order."""
    folder = output_folder(spark, output_dir)
    table = KeyedTable(folder / "order_status", ["order_id"])
    ledger = DecisionLedger(folder, policy)
    ingest_by_arrival(ledger, Inputs(spark, data_dir), cuts, load)
    for pending_load in _unmerged_loads(ledger, table):
        merge_order_status(table, pending_load)
    return table.read()
