"""Common checks that run across the registered jobs."""

import pytest

from tests.awkward import write_edge_case_dataset
from tests.support import deliver, collect_rows
from tillstream import plain_sql
from tillstream.jobs import JOBS, get_job_description

JOBS_WITH_SQL = [name for name in JOBS if plain_sql.has_statement(name)]

# Unrounded sums and ratios, whose last digits depend on floating-point summation order.
INEXACT_COLUMNS = {"drift", "mean_fraud_score", "mean_score", "revenue"}

EMPTY_INPUT_ROW_COUNTS = {
    "decision_threshold_sweep": 25,
    "field_quality_profile": 27,
    "grace_period_sweep": 6,
    "match_interval_sweep": 7,
    "order_processing_app": 8,
    "stream_health_report": 10,
}


@pytest.fixture(scope="module")
def folders(shop, tmp_path_factory) -> dict[str, str]:
    return {
        "shop": shop,
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": deliver(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, pool, folders) -> dict:
    """Submit the jobs for this module's selected tests up front and return their futures."""

    def run_job(name: str, dataset: str) -> list[dict]:
        return collect_rows(JOBS[name](spark, folders[dataset]))

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    return {case: pool.submit(run_job, *case) for case in selected_cases}


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(results, name, tables):
    assert len(results[name, tables].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_every_job_has_a_description():
    assert all(get_job_description(name).endswith(".") for name in JOBS)
