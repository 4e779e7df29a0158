"""Per-stage health metrics: throughput, backlog, state size, late rows and stalled watermarks."""

import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import SourceProgress

from tillstream.functions.times import MINUTE_MS, SECOND_MS
from tillstream.operators.groups import union_by_name
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import EVENT_KINDS
from tillstream.sources.inputs import Inputs, glob_to_path
from tillstream.sources.tables import VersionedTable
from tillstream.sources.workspace import output_folder
from tillstream.streaming.application import start_application
from tillstream.streaming.drills import DEFAULT_CUT_MS, LandingZone
from tillstream.streaming.flow import COUNT_STATE_ROWS, Flow
from tillstream.streaming.totals import Totals

# Pass these to a `Flow` to include state row counts in its health report.
MONITORING_SETTINGS = {COUNT_STATE_ROWS: "true"}

_FILE_SOURCE = re.compile(r"FileStreamSource\[(.*)\]")

_STAGE_SCHEMA = """
    stage string, is_active boolean, batch_count bigint, input_rows bigint,
    input_rows_per_second double, processed_rows_per_second double, state_rows bigint,
    state_bytes bigint, late_rows_dropped bigint, watermark_ts bigint, newest_event_ts bigint,
    idle_inputs string
"""


def _source_path(description: str) -> str | None:
    match = _FILE_SOURCE.fullmatch(description)
    return match and glob_to_path(match[1])


def _source_name(description: str) -> str:
    path = _source_path(description)
    return path.rsplit("/", 1)[-1] if path else description


def _stage_row(name: str, is_active: bool, totals: Totals) -> tuple:
    return (
        name,
        is_active,
        totals.batch_count,
        totals.input_rows,
        SECOND_MS * totals.input_rows / max(totals.ended_ms - totals.started_ms, 1),
        SECOND_MS * totals.input_rows / max(totals.busy_ms, 1),
        totals.state_rows,
        totals.state_bytes,
        totals.late_rows_dropped,
        totals.watermark_ts,
        totals.newest_event_ts,
        ", ".join(map(_source_name, totals.idle_sources)) or None,
    )


def _backlog(spark: SparkSession, source: SourceProgress, last_look: str) -> DataFrame:
    """Count the rows added to a source since its stage's last trigger, as `backlog_rows`."""
    path = _source_path(source.description)
    if path is None:
        offset_lag = int(source.metrics.get("maxOffsetsBehindLatest", 0))
        return spark.range(1).select(
            F.lit(offset_lag).cast("long").alias("backlog_rows")
        )
    modified_after = (
        datetime.fromisoformat(last_look).astimezone(timezone.utc).replace(tzinfo=None)
    )
    # No columns are read, so the count comes from the Parquet footers.
    reader = spark.read.schema("event_ts bigint").options(
        modifiedAfter=modified_after.isoformat(), timeZone="UTC"
    )
    return reader.parquet(path).agg(F.count("*").alias("backlog_rows"))


def flow_health(
    flow: Flow, policy: Policy = DEFAULT_POLICY, stall_after_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Return one row of health metrics per stage, with a `warning` if it needs attention.

    A join's watermark follows its slower input. Event time counts as stalled if one input is idle
    while another is more than `stall_after_ms` ahead, which causes unbounded state growth.

    Totals cover all micro-batches since startup. The join and the detectors count each late event
    once, even across restarts; a windowed stage counts the late groups that Spark has dropped.
    """
    spark = flow.spark
    stages = flow.queries.items()
    rows = [
        _stage_row(name, query.isActive, flow.totals(name)) for name, query in stages
    ]
    report = spark.createDataFrame(rows, _STAGE_SCHEMA)
    source_backlogs = [
        _backlog(spark, source, progress.timestamp).withColumn("stage", F.lit(name))
        for name, query in stages
        if (progress := query.lastProgress)
        for source in progress.sources
    ]
    zero_backlog = report.select("stage", F.lit(0).cast("long").alias("backlog_rows"))
    backlog = union_by_name([zero_backlog, *source_backlogs]).groupBy("stage")

    lag_ms = F.col("newest_event_ts") - policy.grace_ms - F.col("watermark_ts")
    is_stalled = (
        F.col("idle_inputs").isNotNull() & (lag_ms > stall_after_ms)
    ).eqNullSafe(True)
    late_count = F.col("late_rows_dropped")
    is_in_future = F.col("watermark_ts") > F.unix_millis(F.current_timestamp())
    warnings = F.concat_ws(
        "; ",
        F.when(
            is_stalled, F.format_string("event time stalled by idle %s", "idle_inputs")
        ),
        F.when(late_count > 0, F.format_string("%d rows dropped as late", late_count)),
        F.when(
            is_in_future,
            "event time lies in the future, so current events count as late",
        ),
    )
    return report.join(
        backlog.agg(F.sum("backlog_rows").alias("backlog_rows")), "stage"
    ).withColumns({"is_stalled": is_stalled, "warning": F.nullif(warnings, F.lit(""))})


def stream_health_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    live_from_ms: int = DEFAULT_CUT_MS,
) -> DataFrame:
    """Run the application live and report each stage's throughput, backlog, state and late rows.

    Messages received before `live_from_ms` form the initial backlog. The rest arrive while the
    stages run, so the grace period applies to them. The report is also added to `health_reports`.
    """
    folder = output_folder(spark, output_dir)
    source = Inputs(spark, data_dir)
    topics = {f"{kind}_messages": source.messages(kind) for kind in EVENT_KINDS}
    landing = LandingZone(
        folder / "inbox", topics, F.unix_millis("received_at") < live_from_ms
    )
    reports = VersionedTable(folder / "health_reports")
    version = reports.next_version()

    landing.deliver(1)
    streams = landing.inputs.as_streams()
    with Flow(
        spark, folder.path, trigger_seconds=0.25, settings=MONITORING_SETTINGS
    ) as flow:
        start_application(
            flow, {kind: streams.messages(kind) for kind in EVENT_KINDS}, policy
        )
        landing.deliver(2)
        flow.catch_up()
        reports.commit(version, flow_health(flow, policy))
    return reports.read_version(version)
