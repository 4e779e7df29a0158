"""Tests that evaluate the models on holdout data."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.awkward import write_edge_case_dataset
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    T0,
    assert_same_rows,
    checkout,
    deliver,
    millis_to_datetime,
    payment,
    collect_rows,
    run_reference_sql,
    read_rows,
    values,
)
from tillstream.jobs import JOBS
from tillstream.models import anomalies
from tillstream.models.training import DEFAULT_HOLDOUT_FROM_MS as CUT
from tillstream.models.training import load_model
from tillstream.operators.outcomes import summarize_outcomes
from tillstream.plans.history import History
from tillstream.sources.filesystem import Location
from tillstream.sources.tables import ResultTable

PREDICTION_COLUMNS = {
    "fraud_model": "fraud_probability",
    "payment_failure_model": "failure_probability",
    "unpaid_checkout_model": "unpaid_probability",
    "payment_latency_model": "predicted_latency_ms",
    "city_volume_forecast": "forecast_count",
}


@pytest.fixture(scope="module")
def big_shop(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def trained(spark, pool, big_shop, tmp_path_factory) -> dict:
    def run(name, output_dir):
        return JOBS[name](spark, big_shop, output_dir).toArrow().to_pandas(), Location(
            spark, output_dir
        )

    job_names = [*PREDICTION_COLUMNS, "customer_segments"]
    return {
        name: pool.submit(run, name, str(tmp_path_factory.mktemp(name)))
        for name in job_names
    }


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.dropna().astype(bool)
    ranks = scores[labels.notna()].rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assert_feature_rows_equal(
    result: pd.DataFrame, prediction_column: str, expected: list[dict]
) -> None:
    features = result.drop(columns=prediction_column)
    assert_same_rows(
        features.to_dict("records"),
        [{column: row[column] for column in features} for row in expected],
    )


@pytest.mark.parametrize(
    ("name", "label", "least_area"),
    [
        ("fraud_model", "is_fraud", 0.93),
        ("payment_failure_model", "is_failed", 0.66),
        ("unpaid_checkout_model", "is_unpaid", 0.62),
    ],
)
def test_classifier_meets_holdout_auc_threshold_and_reports_auc(
    trained, name, label, least_area
):
    result, output_dir = trained[name].result()
    auc = roc_area(result[label], result[PREDICTION_COLUMNS[name]])
    assert auc >= least_area
    reported_auc = dict(
        values(ResultTable(output_dir / "quality").read(), "score_name", "roc_area")
    )
    assert reported_auc[PREDICTION_COLUMNS[name]] == pytest.approx(auc, abs=1e-3)
    assert reported_auc[PREDICTION_COLUMNS[name]] == max(reported_auc.values())
    assert load_model(output_dir).stages


def test_fraud_model_returns_all_holdout_payments_with_labels(trained, big_shop):
    labels = [
        row
        for row in read_rows(big_shop, "fraud_labels")
        if row["is_fraud"] is not None
    ]
    label_by_payment_id = dict(
        sorted((row["payment_id"], row["is_fraud"]) for row in labels)
    )
    expected = [
        row | {"is_fraud": label_by_payment_id.get(row["payment_id"])}
        for row in run_reference_sql("valid_payments", big_shop)
        if row["event_ts"] >= CUT
    ]
    assert_feature_rows_equal(
        trained["fraud_model"].result()[0], "fraud_probability", expected
    )


def test_unpaid_model_labels_match_checkout_timeouts(trained, big_shop):
    timeouts = run_reference_sql("unpaid_checkout_timeouts", big_shop)
    unpaid_keys = {(row["order_id"], row["checkout_ts"]) for row in timeouts}
    expected = [
        row | {"is_unpaid": (row["order_id"], row["event_ts"]) in unpaid_keys}
        for row in run_reference_sql("valid_checkouts", big_shop)
        if row["event_ts"] >= CUT
    ]
    assert_feature_rows_equal(
        trained["unpaid_checkout_model"].result()[0], "unpaid_probability", expected
    )


def test_latency_model_outperforms_median_baseline(trained, big_shop):
    result, _ = trained["payment_latency_model"].result()
    decisions = pd.DataFrame(run_reference_sql("incremental_decisions", big_shop))
    train_median = (decisions.payment_ts - decisions.checkout_ts)[
        decisions.checkout_ts < CUT
    ].median()
    actual = result.payment_latency_ms
    assert len(result) == (decisions.checkout_ts >= CUT).sum()
    mae = (actual - result.predicted_latency_ms).abs().mean()
    assert mae < 0.75 * (actual - train_median).abs().mean()


def test_customer_clusters_are_compact_and_converged(trained):
    result, output_dir = trained["customer_segments"].result()
    features = result.drop(columns=["customer_id", "segment"])
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(result.segment).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[np.arange(len(result)), result.segment].sum()
        < 0.55 * scaled.size
    )
    assert (squared_distances.argmin(axis=1) == result.segment).mean() > 0.98
    assert len(load_model(output_dir).stages[-1].clusterCenters()) == 5


def test_edge_cases_and_unseen_categories_get_finite_predictions(spark, pool, tmp_path):
    write_edge_case_dataset(tmp_path)
    offset, extreme_amount = CUT - T0, 1e300
    data_dir = deliver(
        tmp_path,
        checkout_events=[
            checkout(
                "new",
                offset,
                currency="?",
                sales_channel=None,
                unit_price=extreme_amount,
            )
        ],
        payment_events=[
            payment(
                "new", offset, gateway="?", payment_method=None, amount=extreme_amount
            )
        ],
    )
    results = pool.map(
        lambda name: collect_rows(JOBS[name](spark, data_dir)), PREDICTION_COLUMNS
    )
    for column, rows in zip(PREDICTION_COLUMNS.values(), results):
        predictions = np.array([row[column] for row in rows], dtype=float)
        assert len(predictions) and np.isfinite(predictions).all()


def test_models_handle_single_order_training_set(spark, pool, tmp_path):
    offsets = (CUT - T0 - HOUR, CUT - T0)
    data_dir = deliver(
        tmp_path,
        checkout_events=[checkout(at=offset) for offset in offsets],
        payment_events=[payment(at=offset, payment_id="p") for offset in offsets],
        fraud_labels=[{"payment_id": "p", "is_fraud": False}],
    )
    columns = PREDICTION_COLUMNS | {"customer_segments": "segment"}
    results = pool.map(lambda name: collect_rows(JOBS[name](spark, data_dir)), columns)
    for column, rows in zip(columns.values(), results):
        assert rows and all(0 <= row[column] <= 1 for row in rows)


def test_flags_injected_anomalies_but_not_daily_peak(spark, tmp_path):
    rng, window_ms = random.Random(2), 5 * MINUTE
    spike_start = 2 * DAY + 2 * window_ms
    drop_start = 4 * DAY + 8 * window_ms
    outage_start = 6 * DAY + 14 * window_ms
    checkouts, payments = [], []
    for start in (day * DAY + n * window_ms for day in range(8) for n in range(18)):
        baseline_count = 60 if 6 * window_ms <= start % DAY < 12 * window_ms else 15
        for n in range(
            {spike_start: 70, drop_start: 0}.get(
                start, baseline_count + rng.randint(-3, 3)
            )
        ):
            has_failed = rng.random() < (0.9 if start == outage_start else 0.1)
            status = "failed" if has_failed else "authorized"
            checkouts.append(checkout(f"{start}_{n}", start))
            payments.append(payment(f"{start}_{n}", start, payment_status=status))
    data_dir = deliver(tmp_path, checkout_events=checkouts, payment_events=payments)
    assert values(
        JOBS["unusual_outcome_windows"](spark, data_dir), "window_start", "finding"
    ) == [
        (T0 + spike_start, "VOLUME_SPIKE"),
        (T0 + drop_start, "VOLUME_DROP"),
        (T0 + outage_start, "DECISION_MIX"),
    ]


def test_flags_total_outages_but_not_gaps_from_outlier_dates(spark, tmp_path):
    window_starts = [day * DAY + n * 5 * MINUTE for day in range(9) for n in range(6)]
    outage_starts = [
        start
        for start in window_starts
        if start // DAY == 3 or start >= 8 * DAY + 15 * MINUTE
    ]
    orders = [
        (f"{start}_{n}", start)
        for start in window_starts
        if start not in outage_starts
        for n in range(40)
    ]
    orders += [("in_1970", 20 * DAY - T0), ("last_month", -30 * DAY)]
    data_dir = deliver(
        tmp_path,
        checkout_events=[checkout(*order) for order in orders],
        payment_events=[payment(*order) for order in orders],
    )
    flagged = values(
        JOBS["unusual_outcome_windows"](spark, data_dir), "window_start", "finding"
    )
    assert flagged == [(T0 + start, "VOLUME_DROP") for start in outage_starts]


def busy_window_starts(*days: int) -> list[int]:
    return [day * DAY + n * 5 * MINUTE for day in days for n in range(6)]


def make_steady_orders(*days: int) -> list[tuple[str, int]]:
    return [
        (f"{start}_{n}", start)
        for start in busy_window_starts(*days)
        for n in range(40)
    ]


def write_orders(data_dir, orders: list[tuple[str, int]], **overrides) -> str:
    return deliver(
        data_dir,
        checkout_events=[checkout(*order, **overrides) for order in orders],
        payment_events=[payment(*order, **overrides) for order in orders],
    )


def expected_volume_drops(*days: int) -> list[tuple[int, str]]:
    return [(T0 + start, "VOLUME_DROP") for start in busy_window_starts(*days)]


def test_hot_key_in_both_streams_does_not_mask_outage(spark, tmp_path):
    hot_key_offset = 6 * DAY + 12 * HOUR
    data_dir = write_orders(
        tmp_path,
        make_steady_orders(0, 1, 2, 4, 5, 6, 7) + [("hot", hot_key_offset)] * 200,
    )
    flagged = values(
        JOBS["unusual_outcome_windows"](spark, data_dir), "window_start", "finding"
    )
    assert flagged == [*expected_volume_drops(3), (T0 + hot_key_offset, "VOLUME_SPIKE")]


@pytest.mark.parametrize(
    "arrival",
    [{}, {"received_at": millis_to_datetime(T0 + 500 * DAY)}, {"received_at": None}],
)
def test_flags_near_zero_volume_on_first_and_last_days(spark, tmp_path, arrival):
    orders = [("first", 0), *make_steady_orders(1, 2, 3, 4, 5), ("last", 7 * DAY)]
    data_dir = write_orders(tmp_path, orders, **arrival)
    flagged = values(
        JOBS["unusual_outcome_windows"](spark, data_dir), "window_start", "finding"
    )
    assert flagged == expected_volume_drops(0, 6, 7)


def test_high_volume_outlier_dates_and_payment_after_midnight_cause_no_false_outage(
    spark, tmp_path
):
    write_orders(tmp_path, make_steady_orders(0, 1, 2, 3))
    write_orders(
        tmp_path,
        make_steady_orders(20 - T0 // DAY, -30, 30),
        received_at=millis_to_datetime(T0),
    )
    data_dir = deliver(
        tmp_path,
        checkout_events=[checkout(at=4 * DAY - MINUTE)],
        payment_events=[payment(at=4 * DAY + MINUTE)],
    )
    assert collect_rows(JOBS["unusual_outcome_windows"](spark, data_dir)) == []


def test_outcome_table_without_arrival_times_is_analyzed_in_full(spark, tmp_path):
    orders = [*make_steady_orders(20 - T0 // DAY, 0, 1, 2, 3, 4), ("last", 5 * DAY)]
    decisions = History(spark, write_orders(tmp_path, orders)).decisions()
    windows = anomalies.count_windows(summarize_outcomes(decisions))
    flagged_df = anomalies.flag_anomalous_windows(
        windows, anomalies.compute_baseline(windows)
    )
    assert values(flagged_df, "window_start", "finding") == expected_volume_drops(5)


def test_forecast_trains_on_history_of_any_age(spark, tmp_path):
    old_offset = CUT - T0 - 400 * DAY
    data_dir = deliver(
        tmp_path,
        checkout_events=[checkout(at=old_offset)],
        payment_events=[payment(at=old_offset)] * 5,
    )
    assert (
        values(JOBS["city_volume_forecast"](spark, data_dir), "forecast_count")
        == [0] * 69 + [5] * 3
    )
