"""Tests that sketches and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.awkward import write_edge_case_dataset
from tests.support import (
    assert_same_rows,
    deliver,
    collect_rows,
    run_reference_sql,
    read_rows,
    values,
)
from tillstream.jobs import JOBS
from tillstream.operators.sketches import frequent_values


@pytest.fixture(scope="module", params=["awkward", "shop"])
def data(request, shop, tmp_path_factory) -> str:
    return (
        shop
        if request.param == "shop"
        else write_edge_case_dataset(tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture(scope="module")
def decisions(data) -> list[dict]:
    return run_reference_sql("decisions_backfill", data)


def test_distinct_customer_estimates_are_within_tolerance_at_every_level(
    spark, data, decisions
):
    groups = defaultdict(list)
    for row in decisions:
        city = row["shipping_city"]
        day = row["decision_date"]
        if row["is_fulfillment_ready"] and city is not None:
            levels = [("city_day", city, day), ("city", city, None), ("day", None, day)]
            for group_key in [*levels, ("total", None, None)]:
                groups[group_key].append(row["customer_id"])
    for *group_key, pair_count, estimate in JOBS["approx_distinct_customers"](
        spark, data
    ).collect():
        customers = groups.pop(tuple(group_key))
        assert pair_count == len(customers)
        assert estimate == pytest.approx(len(set(customers)), rel=0.03)
    assert not groups


def test_latency_quantiles_are_within_rank_error(spark, data, decisions):
    groups = defaultdict(list)
    for row in decisions:
        groups[row["payment_gateway"], row["decision_date"]].append(
            row["payment_latency_ms"]
        )
    for gateway, day, pair_count, *estimates in JOBS["approx_latency_quantiles"](
        spark, data
    ).collect():
        latencies = sorted(groups.pop((gateway, day)))
        assert pair_count == len(latencies)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(latencies, estimate) + 1
            max_rank = bisect_right(latencies, estimate)
            tolerance = 0.001 * pair_count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * pair_count <= max_rank + tolerance
    assert not groups


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, data):
    reported = defaultdict(dict)
    for kind, field, value, *metrics in JOBS["heavy_hitter_keys"](
        spark, data
    ).collect():
        reported[kind, field][value] = metrics
    fields = [("payment", "order_id")]
    fields += [("checkout", name) for name in ("order_id", "customer_id", "product_id")]
    for kind, field in fields:
        counts = Counter(row[field] for row in read_rows(data, f"{kind}_events"))
        del counts[None]
        total, heavy_hitters = counts.total(), reported[kind, field]
        assert {
            value for value, count in counts.items() if count >= total / 100
        } <= set(heavy_hitters)
        for value, (estimate, field_total) in heavy_hitters.items():
            assert field_total == total
            assert counts[value] >= total / 200
            assert abs(estimate - counts[value]) <= total / 2000


def test_sketches_merge_across_partitions(spark):
    input_df = spark.range(1_200_000, numPartitions=300).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'spread' WHEN id < 12100 THEN 'burst' ELSE string(id) END AS v"
    )
    frequent_df = frequent_values(input_df, ["v"]).filter("count_estimate > 600")
    assert dict(values(frequent_df, "key_value", "count_estimate")) == pytest.approx(
        {"spread": 12_000, "burst": 11_979}, abs=600
    )


def test_audit_sample_is_uniform_and_deterministic(spark, data, decisions, tmp_path):
    sample = collect_rows(JOBS["decision_audit_sample"](spark, data))
    for decision in {row["decision"] for row in decisions}:
        stratum = sorted(
            {row["order_id"] for row in decisions if row["decision"] == decision}
        )
        sampled_rows = [row for row in sample if row["decision"] == decision]
        sampled_orders = {row["order_id"] for row in sampled_rows}
        assert (
            len(sampled_rows)
            == len(sampled_orders & set(stratum))
            == min(100, len(stratum))
        )
        assert {
            (row["stratum_orders"], row["sample_weight"]) for row in sampled_rows
        } == {(len(stratum), len(stratum) / len(sampled_rows))}
        if len(stratum) > 200:
            assert 30 <= len(sampled_orders & set(stratum[: len(stratum) // 2])) <= 70

    tables = ("checkout_events", "payment_events")
    duplicated_dir = deliver(
        tmp_path, **{table: read_rows(data, table)[::-1] * 2 for table in tables}
    )
    assert_same_rows(
        collect_rows(JOBS["decision_audit_sample"](spark, duplicated_dir)), sample
    )
