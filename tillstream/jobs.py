"""Job registry. Each job takes a SparkSession and an input directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstream.accounts import rings, risk
from tillstream.models import anomalies, forecast, predictions, segments
from tillstream.plans import backfill, incremental, publishing
from tillstream.reports import (
    gateways,
    grace,
    lifecycle,
    quality,
    repairs,
    review,
    settlement,
    trade,
    tuning,
    unmatched,
)
from tillstream.streaming import (
    alerts,
    application,
    console,
    correlation,
    drills,
    health,
    intake,
    once,
)

_MODULES = (
    *(application, intake, correlation, once, alerts, drills, health, console),
    *(backfill, incremental, publishing),
    *(
        unmatched,
        grace,
        settlement,
        lifecycle,
        review,
        quality,
        repairs,
        tuning,
        gateways,
        trade,
    ),
    *(rings, risk),
    *(predictions, forecast, segments, anomalies),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]
