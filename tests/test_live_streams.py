"""Tests for streaming jobs that restart from their checkpoints before each input batch."""

import random

import pytest

from tests.awkward import CATALOGUE
from tests.support import (
    HOUR,
    MINUTE,
    SECOND,
    T0,
    assert_same_rows,
    checkout,
    deliver,
    millis_to_datetime,
    payment,
    collect_rows,
    run_reference_sql,
    values,
)
from tillstream import DEFAULT_POLICY, Policy, schemas
from tillstream.jobs import JOBS
from tillstream.sources.filesystem import Location
from tillstream.sources.inputs import Inputs
from tillstream.sources.tables import KeyedTable, VersionedTable
from tillstream.streaming import stages
from tillstream.streaming.alerts import gateway_windows
from tillstream.streaming.detectors import Findings
from tillstream.streaming.flow import Flow
from tillstream.streaming.health import MONITORING_SETTINGS
from tillstream.streaming.join import RANGE_EVENTS_SETTING

RESUMABLE_JOBS = [
    "customer_sessions",
    "customer_velocity_alerts",
    "deduplicated_decisions",
    "failure_streak_alerts",
    "fulfillment_ready_orders",
    "gateway_failure_alerts",
    "payment_outcomes_5_minute",
    "price_carts",
    "unpaid_checkout_timeouts",
    "valid_payments",
]


@pytest.fixture
def restart(spark, tmp_path):
    """Return a function that appends input and restarts a job from its checkpoint."""

    def run(job_name: str, **tables):
        return JOBS[job_name](
            spark, deliver(tmp_path / "in", **tables), str(tmp_path / "out")
        )

    return run


def generate_events_within_grace(num_batches: int) -> list[dict]:
    """Generate batches of events on 30-second boundaries that arrive up to two minutes late."""
    rng = random.Random(3)
    batch_duration_ms = 50 * MINUTE

    def make_event(factory, **fields):
        offset = rng.randrange(0, num_batches * batch_duration_ms, 30 * SECOND)
        order_id = rng.choice(
            ["hot", f"o{offset // (25 * MINUTE)}_{rng.randrange(25)}"]
        )
        received_at = millis_to_datetime(
            T0 + offset + rng.choice([0, MINUTE, 2 * MINUTE])
        )
        return factory(order_id, offset, received_at=received_at, **fields)

    customers = ["guest"] * 10 + [f"c{n}" for n in range(20)]
    statuses = ["failed", "failed", "authorized"]
    checkouts = [
        make_event(checkout, customer_id=rng.choice(customers)) for _ in range(300)
    ]
    payments = [
        make_event(payment, payment_status=rng.choice(statuses)) for _ in range(400)
    ]
    tables = {
        "checkout_events": checkouts + checkouts[:20],
        "payment_events": payments + payments[:20],
        "cart_requests": checkouts,
    }

    def get_batch_index(row: dict) -> int:
        return min(
            int(row["received_at"].timestamp() * SECOND - T0) // batch_duration_ms,
            num_batches - 1,
        )

    return [
        {
            table: [row for row in rows if get_batch_index(row) == n]
            for table, rows in tables.items()
        }
        for n in range(num_batches)
    ]


@pytest.fixture(scope="module")
def resumed(spark, pool, tmp_path_factory) -> dict:
    batches = generate_events_within_grace(3)

    def run(job_name, job_dir):
        data_dir = deliver(job_dir / "in", product_catalog=CATALOGUE)
        for tables in [*batches, {}]:
            result = JOBS[job_name](
                spark, deliver(job_dir / "in", **tables), str(job_dir / "out")
            )
        return collect_rows(result), data_dir

    return {
        job_name: pool.submit(run, job_name, tmp_path_factory.mktemp(job_name))
        for job_name in RESUMABLE_JOBS
    }


def test_join_accepts_late_events_up_to_grace_period_boundary(restart):
    order_ids = ["in_grace", "too_late"]
    pending_checkouts = [checkout(order_id, at=5 * MINUTE) for order_id in order_ids]
    restart(
        schemas.DECISIONS,
        checkout_events=[*pending_checkouts, checkout("newest", at=10 * MINUTE)],
        payment_events=[payment("other", at=10 * MINUTE)],
    )
    late_payments = [
        payment("in_grace", at=8 * MINUTE),
        payment("too_late", at=8 * MINUTE - 1),
    ]
    assert values(
        restart(schemas.DECISIONS, payment_events=late_payments), "order_id"
    ) == ["in_grace"]


def test_join_evicts_only_state_that_can_no_longer_match(spark, tmp_path):
    def run(**tables):
        inputs = Inputs(spark, deliver(tmp_path / "in", **tables))
        with Flow(spark, str(tmp_path / "out"), settings=MONITORING_SETTINGS) as flow:
            stages.store_decisions(flow, inputs, DEFAULT_POLICY)
        return flow

    run()
    expired_checkouts = [checkout(f"old{n}", at=-HOUR) for n in range(20)]
    flow = run(
        checkout_events=[
            *expired_checkouts,
            checkout("edge", at=20 * MINUTE),
            checkout("x", at=32 * MINUTE),
        ],
        payment_events=[payment("early", at=20 * MINUTE), payment("y", at=32 * MINUTE)],
    )
    assert flow.totals(schemas.DECISIONS).state_rows == 4
    flow = run(
        checkout_events=[checkout("early", at=30 * MINUTE)],
        payment_events=[payment("edge", at=30 * MINUTE)],
    )
    assert values(flow.read(schemas.DECISIONS), "order_id") == ["early", "edge"]


def test_backlog_is_not_stored_in_join_state(spark, shop):
    with Flow(spark) as flow:
        stages.store_decisions(flow, Inputs(spark, shop), DEFAULT_POLICY)
    state_dir = flow.folder / f"checkpoints/{schemas.DECISIONS}_carried"
    total_state_rows = spark.read.parquet(state_dir.path).count()
    assert 0 < total_state_rows < flow.read(schemas.DECISIONS).count() / 100


def test_large_batches_are_joined_by_range_and_resume_after_crash(
    spark, tmp_path, monkeypatch
):
    job_name = schemas.FULFILLMENT
    job_dirs = (str(tmp_path / "in"), str(tmp_path / "out"))
    decisions_dir = tmp_path / "out" / schemas.DECISIONS
    original_move_to = Location.move_to
    session = spark.newSession()
    session.conf.set(RANGE_EVENTS_SETTING, "150")
    backlog, catch_up = generate_events_within_grace(2)

    def crash_on_second_range(source: Location, target: Location) -> None:
        if target.path.endswith("part-1"):
            raise RuntimeError("made-up crash")
        original_move_to(source, target)

    deliver(tmp_path / "in", **backlog)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(Location, "move_to", crash_on_second_range)
        JOBS[job_name](session, *job_dirs)
    staged_files = {
        path.name for path in decisions_dir.glob("_staged/*/part-0/*.parquet")
    }
    assert staged_files and not list(decisions_dir.glob("version=*"))

    for tables in (catch_up, {"payment_events": [payment("hot", at=100 * MINUTE)]}):
        deliver(tmp_path / "in", **tables)
        ready_df = JOBS[job_name](session, *job_dirs)
    assert {
        path.name for path in decisions_dir.glob("version=0/part-0/*.parquet")
    } == staged_files
    assert [len(list(decisions_dir.glob(f"version={n}/part-?"))) for n in range(3)] == [
        3,
        3,
        0,
    ]
    assert_same_rows(collect_rows(ready_df), run_reference_sql(job_name, job_dirs[0]))
    decisions = spark.read.parquet(str(decisions_dir)).drop("version")
    assert_same_rows(
        collect_rows(decisions), run_reference_sql(schemas.DECISIONS, job_dirs[0])
    )


def test_orders_of_closed_sessions_are_evicted_from_state(spark, tmp_path, restart):
    for hour in range(3):
        checkouts = [
            checkout(f"{hour}_{n}", hour * HOUR + 5 * n * MINUTE) for n in range(3)
        ]
        sessions = restart("customer_sessions", checkout_events=checkouts)
    assert values(sessions, "order_count") == [3, 3, 3]
    state_dir = Location(spark, tmp_path / "out/checkpoints/sessions_orders")
    seen_orders = KeyedTable(state_dir, ["order_id", "customer_id"])
    assert values(seen_orders.read(), "order_id") == ["2_0", "2_1"]


def test_long_running_session_has_constant_state_size(spark, tmp_path, restart):
    job_name = "customer_sessions"
    for batch in range(4):
        checkouts = [
            checkout(f"{n % 70}", n * MINUTE)
            for n in range(50 * batch, 50 * batch + 50)
        ]
        sessions = restart(job_name, checkout_events=checkouts)
    assert sessions.collect() == [("cust_1", T0, T0 + 199 * MINUTE, 200, 70, 400)]
    state_df = spark.read.parquet(f"{tmp_path}/out/checkpoints/sessions_carried")
    assert values(state_df.groupBy("version").count(), "count") == [4] * 4
    sessions = restart(job_name, checkout_events=[checkout("1", 9 * HOUR)])
    assert values(sessions, "order_count") == [1, 70]


def test_join_rejects_restart_with_different_match_interval(spark, tmp_path, restart):
    restart(schemas.DECISIONS)
    job_dirs = str(tmp_path / "in"), str(tmp_path / "out")
    with pytest.raises(ValueError, match="interval of 600000 ms"):
        JOBS[schemas.DECISIONS](spark, *job_dirs, Policy(match_interval_ms=HOUR))


def test_window_closes_after_grace_period_when_later_decisions_have_null_city(restart):
    restart(
        schemas.OUTCOMES,
        checkout_events=[
            checkout("closed", at=0),
            checkout("open", at=0),
            checkout("cityless", at=7 * MINUTE, shipping_city=None),
        ],
        payment_events=[payment("closed"), payment("cityless")],
    )
    outcomes = restart(
        schemas.OUTCOMES,
        payment_events=[
            payment("closed", at=2 * MINUTE),
            payment("open", at=5 * MINUTE),
        ],
    )
    assert values(outcomes, "window_start", "order_count") == [
        (T0, 1),
        (T0 + 5 * MINUTE, 1),
    ]


def test_timeout_waits_for_match_interval_and_grace_period_on_both_streams(
    spark, tmp_path, restart
):
    job_name = "unpaid_checkout_timeouts"
    emitted = Findings(Location(spark, tmp_path / "out/timeouts"))
    restart(
        job_name,
        checkout_events=[
            checkout("unpaid"),
            checkout("just_paid"),
            checkout("new", at=HOUR),
        ],
        payment_events=[payment("other", at=12 * MINUTE)],
    )
    assert values(emitted.read(), "order_id") == []

    payments = [
        payment("just_paid", at=10 * MINUTE),
        payment("unpaid", at=10 * MINUTE - 1),
        payment("other", at=12 * MINUTE + 1),
    ]
    assert values(restart(job_name, payment_events=payments), "order_id") == [
        "new",
        "unpaid",
    ]
    assert values(emitted.read(), "order_id") == ["unpaid"]
    late_df = spark.read.parquet(f"{tmp_path}/out/timeouts_late_events")
    assert values(late_df, "order_id") == ["unpaid"]


def test_open_streak_state_is_not_rewritten_until_order_is_authorized(
    spark, tmp_path, restart
):
    job_name = "failure_streak_alerts"
    failures = [payment(at=n, payment_status="failed") for n in range(3)]
    restart(job_name, payment_events=[*failures, payment("other", at=HOUR)])
    restart(job_name, payment_events=[payment("other", at=2 * HOUR)])
    state_changes = spark.read.parquet(
        f"{tmp_path}/out/checkpoints/streak_alerts_shelf/changes"
    )
    assert values(state_changes, "version") == [0, 0, 0]

    restart(
        job_name, payment_events=[payment(at=3 * HOUR), payment("other", at=4 * HOUR)]
    )
    alerts = restart(job_name, payment_events=[payment(at=5 * HOUR)])
    assert values(alerts, "authorized_ts", "failed_attempts") == [(T0 + 3 * HOUR, 3)]


def test_gateway_alert_is_retracted_when_failure_rate_drops(restart):
    job_name = "gateway_failure_alerts"
    assert (
        restart(job_name, payment_events=[payment(payment_status="failed")] * 5).count()
        == 3
    )
    assert restart(job_name, payment_events=[payment()] * 6).count() == 0


def test_order_is_released_and_allocated_exactly_once(restart):
    job_name, day = "inventory_demand_live", 24 * HOUR
    restart(
        job_name,
        checkout_events=[checkout("a")],
        payment_events=[payment("a", payment_id="z")],
    )
    demand = restart(
        job_name,
        checkout_events=[checkout("a", at=day), checkout("b", at=day)],
        payment_events=[payment("a", at=0), payment("a", at=day), payment("b", at=day)],
    )
    assert values(demand, "unit_count", "units_to_date") == [(2, 2), (2, 4)]
    assert values(restart("fulfill_once"), "order_id", "payment_id")[0] == ("a", "z")


def test_redelivered_events_are_deduplicated_after_restart(restart):
    job_name = "deduplicated_decisions"
    original = payment(event_id="e")
    restart(job_name, checkout_events=[checkout()], payment_events=[original])
    duplicates = [
        original,
        original | {"amount": 5.0},
        *[payment(event_id=None, amount=7.0)] * 2,
    ]
    assert values(restart(job_name, payment_events=duplicates), "paid_amount") == [
        7.0,
        7.0,
        1000.0,
    ]


@pytest.mark.parametrize("crashing_batch", [0, 1])
def test_downstream_readers_wait_for_new_data_after_batch_replay(
    spark, tmp_path, monkeypatch, crashing_batch
):
    monkeypatch.setattr("tillstream.streaming.flow._POLL_SECONDS", 0.001)
    original_commit = VersionedTable.commit

    def crash_on_commit(table, version, rows):
        if version == crashing_batch:
            raise RuntimeError("made-up crash")
        return original_commit(table, version, rows)

    def run_and_count_windows(offset: int) -> int:
        inputs = Inputs(
            spark, deliver(tmp_path / "in", payment_events=[payment(at=offset)])
        )
        windows = gateway_windows(
            inputs.as_streams().events("payment"), 5 * MINUTE, DEFAULT_POLICY
        )
        with Flow(spark, str(tmp_path / "out")) as flow:
            flow.upsert("windows", windows, ["gateway", "window_start"])
            return flow.read("windows").count()

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(VersionedTable, "commit", crash_on_commit)
        run_and_count_windows(offset=0)
    assert run_and_count_windows(offset=HOUR) == 2
