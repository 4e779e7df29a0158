"""Tests for stored tables and the batch jobs that maintain them."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    assert_same_rows,
    checkout,
    deliver,
    make_df,
    payment,
    collect_rows,
    values,
)
from tillstream.jobs import JOBS
from tillstream.operators.outcomes import finalize_outcomes
from tillstream.plans.incremental import (
    DecisionLedger,
    merge_order_status,
    merge_outcomes,
)
from tillstream.schemas import OUTCOME_KEY
from tillstream.sources.filesystem import Location
from tillstream.sources.tables import DayTable, KeyedTable, ResultTable, VersionedTable
from tillstream.sources.workspace import materialize, scratch_folder, shared_folder

MIDNIGHT_IN_INDIA = 18 * HOUR + 30 * MINUTE


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path / "out")


def test_commit_is_atomic_and_idempotent(spark, folder):
    table = VersionedTable(folder)
    failing_df = spark.range(3).withColumn(
        "id", F.raise_error("made-up failure").cast("long")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.commit(1, failing_df)
    assert (table.versions(), table.read().count()) == ([], 0)
    assert table.commit(1, spark.range(2))
    assert not table.commit(1, spark.range(5))
    assert values(table.read(), "id", "version") == [(0, 1), (1, 1)]
    with pytest.raises(ValueError, match="other columns"):
        table.commit(2, spark.range(1).toDF("renamed"))


def test_replace_archives_previous_result(spark, folder, tmp_path):
    ResultTable(folder).replace(spark.range(3))
    ResultTable(folder).replace(spark.range(1))
    assert values(ResultTable(folder).read(), "id") == [0]
    assert spark.read.parquet(folder.path).collect() == [(0,)]
    assert values(spark.read.parquet(f"{tmp_path}/_replaced/out/*/out"), "id") == [
        0,
        1,
        2,
    ]
    with pytest.raises(FileExistsError, match="not a table"):
        ResultTable(Location(spark, tmp_path)).replace(spark.range(1))


def test_keyed_table_reads_and_compacts_only_affected_buckets(spark, folder, tmp_path):
    table = KeyedTable(folder, ["id"], compact_every=2, buckets=8)
    table.upsert(0, spark.range(100).withColumn("total", F.col("id") * 0))
    for version in range(1, 11):
        increment_df = spark.range(1).withColumn("total", F.col("id") + 1)
        table.merge(version, increment_df, F.sum("total").alias("total"))
    assert values(table.read(), "total") == [0] * 99 + [10]
    assert len(table.read(keys_of=spark.range(1)).inputFiles()) == 1
    assert len(list(tmp_path.glob("out/compacted/version=*/part=*"))) == 8 + 2


def test_keyed_table_reads_are_consistent_across_compactions(spark, folder):
    table = KeyedTable(folder, ["key"], compact_every=3)
    expected = {}
    for version, (key, value) in enumerate(
        [("a", 1), (None, 2), ("a", None), ("b", 4), (None, 5)]
    ):
        table.upsert(
            version, spark.createDataFrame([(key, value)], "key string, value int")
        )
        expected[key] = value
        assert sorted(table.read().collect(), key=str) == sorted(
            expected.items(), key=str
        )
    assert table.changes().count() == 5
    assert not any("changes/version=0" in path for path in table.read().inputFiles())


def test_overwriting_day_with_no_rows_clears_partition(spark, folder):
    days = [date(2024, 1, 1), date(2024, 1, 2)]
    df = spark.createDataFrame(list(enumerate(days)), "id int, day date")
    table = DayTable(folder, "day")
    table.replace(df)
    table.replace(df.filter("id = 1"), days=days[:1])
    assert values(table.read(), "day") == days[1:]
    table.replace(df.filter("id = 0"))
    assert values(table.read(), "day") == days[:1]


def test_backfill_matches_across_midnight_and_overwrites_only_target_day(
    spark, tmp_path, folder
):
    before_midnight = MIDNIGHT_IN_INDIA - 10 * MINUTE
    data_dir = deliver(
        tmp_path / "in",
        checkout_events=[checkout("day_1"), checkout("spanning", at=before_midnight)],
        payment_events=[payment("day_1"), payment("spanning", at=MIDNIGHT_IN_INDIA)],
    )
    JOBS["decisions_backfill"](spark, data_dir, folder.path)
    duplicate_payments = [payment("day_1"), payment("spanning", at=MIDNIGHT_IN_INDIA)]
    deliver(tmp_path / "in", payment_events=duplicate_payments)
    result_df = JOBS["decisions_backfill"](
        spark, data_dir, folder.path, days=[date(2024, 1, 2)]
    )
    assert values(result_df, "decision_date", "order_id") == [
        (date(2024, 1, 1), "day_1"),
        (date(2024, 1, 2), "spanning"),
        (date(2024, 1, 2), "spanning"),
    ]
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{folder}/daily_decisions")),
        collect_rows(result_df),
    )


def test_incremental_loads_match_across_days_and_are_idempotent(spark, folder):
    ledger = DecisionLedger(folder)
    outcomes = KeyedTable(folder / "outcomes", OUTCOME_KEY)
    status = KeyedTable(folder / "status", ["order_id"])
    loads = {
        1: ([checkout("a", at=DAY - 1)], [payment("a", at=DAY, amount=1000.004)]),
        3: ([checkout("b", at=9 * DAY)], [payment("a", at=DAY, amount=1000.004)]),
    }

    def make_event_dfs(checkouts, payments):
        return {
            "checkout": make_df(spark, "checkout_events", checkouts),
            "payment": make_df(spark, "payment_events", payments),
        }

    for load_id in (1, 3, 3, 1):
        load = ledger.add(load_id, make_event_dfs(*loads[load_id]))
        merge_outcomes(outcomes, load)
        merge_order_status(status, load)

    assert ledger.loads_done() == [1, 3]
    assert values(ledger.decisions.read(), "order_id", "version") == [
        ("a", 1),
        ("a", 3),
    ]
    assert values(finalize_outcomes(outcomes.read()), "total_payment_amount") == [
        2000.01
    ]
    assert values(status.read(), "order_status", "payment_count") == [
        ("AWAITING_PAYMENT", 0),
        ("READY", 2),
    ]
    with pytest.raises(ValueError, match="cannot follow"):
        ledger.add(2, make_event_dfs([], []))


def test_materialize_writes_to_shared_folder(spark):
    shared_path = shared_folder(spark).path.removeprefix("file:")
    assert all(shared_path in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_folders_share_application_root(spark):
    first, second = (scratch_folder(spark).path.rpartition("/") for _ in range(2))
    assert first != second
    assert first[0] == second[0] != (shared_folder(spark) / "scratch").path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
