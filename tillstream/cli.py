"""The command line: list or run the jobs, keep the order application live, and watch it."""

import argparse
import inspect
import json
import logging
import signal
import threading
import time
from collections.abc import Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from tillstream.jobs import JOBS, get_job_description
from tillstream.policy import Policy
from tillstream.schemas import EVENT_KINDS
from tillstream.sources.inputs import Inputs
from tillstream.sources.kafka import read_topic
from tillstream.streaming import application, console
from tillstream.streaming.flow import Flow
from tillstream.streaming.health import MONITORING_SETTINGS, flow_health

# Options that take a comma-separated list.
_LIST_PARAMS = {
    "cuts",
    "days",
    "fraud_limits",
    "grace_seconds",
    "interval_minutes",
    "tolerances",
}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    return key, value


def _parse_value(text: str) -> Any:
    for parse in (json.loads, date.fromisoformat, datetime.fromisoformat):
        try:
            return parse(text)
        except ValueError:
            continue
    return text


def _parse_typed_key_value(text: str) -> tuple[str, Any]:
    key, value = _parse_key_value(text)
    return key, (
        tuple(map(_parse_value, value.split(",")))
        if key in _LIST_PARAMS
        else _parse_value(value)
    )


def _build_parser() -> argparse.ArgumentParser:
    def add_key_value_option(
        subparser: argparse.ArgumentParser, flag: str, help_text: str, parse
    ) -> None:
        subparser.add_argument(
            flag,
            action="append",
            default=[],
            type=parse,
            metavar="NAME=VALUE",
            help=help_text,
        )

    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser("run", help="run one job over the stored tables")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("data_dir", help="folder of the input tables")
    run.add_argument(
        "--output-dir", help="folder for the job's stored outputs and progress"
    )
    run.add_argument(
        "--save", metavar="FOLDER", help="write the result there, as Parquet"
    )
    add_key_value_option(
        run, "--option", "a further argument of the job", _parse_typed_key_value
    )

    live = subparsers.add_parser("live", help="keep the order application running")
    live.set_defaults(command=_run_streaming)
    live.add_argument("output_dir", help="folder for the stored outputs and progress")
    live.add_argument(
        "--data-dir", help="follow the message tables there instead of Kafka"
    )
    live.add_argument("--topic-prefix", default=application.DEFAULT_TOPIC_PREFIX)
    live.add_argument("--trigger-seconds", type=float, default=10.0)
    live.add_argument("--report-seconds", type=float, default=300.0)
    add_key_value_option(
        live,
        "--kafka",
        "a Kafka option, such as kafka.bootstrap.servers",
        _parse_key_value,
    )

    for subparser in (run, live):
        add_key_value_option(
            subparser, "--policy", "a field of Policy", _parse_typed_key_value
        )
    console.add_commands(subparsers)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("tillstream").getOrCreate()


def _list_jobs(arguments: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    for name in JOBS:
        print(f"{name:{width}}  {get_job_description(name)}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = dict(arguments.option)
    if arguments.output_dir:
        options["output_dir"] = arguments.output_dir
    if arguments.policy:
        options["policy"] = Policy(**dict(arguments.policy))
    if unknown_options := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{arguments.job} does not take {', '.join(sorted(unknown_options))}"
        )
    result_df = job(_get_spark_session(), arguments.data_dir, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show()


def _run_streaming(arguments: argparse.Namespace) -> None:
    kafka_options = dict(arguments.kafka)
    topic_prefix = arguments.topic_prefix
    if not (kafka_options or arguments.data_dir):
        raise SystemExit("give --data-dir or --kafka")
    spark = _get_spark_session()
    policy = Policy(**dict(arguments.policy))
    messages = {
        kind: (
            Inputs(spark, arguments.data_dir, streaming=True).messages(kind)
            if arguments.data_dir
            else read_topic(spark, f"{topic_prefix}{kind}_events", kafka_options)
        )
        for kind in EVENT_KINDS
    }
    with Flow(
        spark, arguments.output_dir, arguments.trigger_seconds, MONITORING_SETTINGS
    ) as flow:
        application.start_application(flow, messages, policy)
        if kafka_options:
            application.publish_to_kafka(flow, kafka_options, topic_prefix)
        _monitor_flow(flow, policy, arguments.report_seconds)


def _monitor_flow(flow: Flow, policy: Policy, report_seconds: float) -> None:
    """Print health reports until a stage fails or the process receives SIGINT or SIGTERM."""
    stop_requested = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_requested.set())
    last_report_time = time.monotonic()
    while not (stop_requested.is_set() or flow.wait(seconds=1)):
        if time.monotonic() - last_report_time >= report_seconds:
            flow_health(flow, policy).show(len(flow.queries), truncate=False)
            last_report_time = time.monotonic()


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    if "query" in arguments:
        spark = _get_spark_session()
        # Restore the default handler: Spark's would re-enter the JVM during an interrupted call.
        signal.signal(signal.SIGINT, signal.default_int_handler)
        arguments.query(spark, arguments)
    else:
        arguments.command(arguments)
