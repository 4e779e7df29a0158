"""The `follow` and `snapshot` commands, which print a running application's outputs as JSON lines.

Both read only the stored outputs, so starting or cancelling them never affects the application.
"""

import argparse
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.strict_json import to_object
from tillstream.operators.groups import union_by_name
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.sources.filesystem import Location
from tillstream.sources.tables import VERSION, AppendedTable
from tillstream.sources.workspace import output_folder, run_concurrently, scratch_folder
from tillstream.streaming import application, consumers
from tillstream.streaming.flow import Flow

_TRIGGER_SECONDS = 0.25

_FOLLOWED_OUTPUTS = (
    *(schemas.DECISIONS, schemas.FULFILLMENT, schemas.REVIEW),
    *(schemas.REJECTED_CHECKOUTS, schemas.OUTCOMES),
)
_DISPLAY_SCHEMA = "order_id string, window_start long, shipping_city string, decision string, order_count long"


def _format_lines(records: DataFrame) -> DataFrame:
    """Serialize each record to a JSON `line`. For table changes, a higher `change_no` is newer."""
    change_no = F.col(VERSION) if VERSION in records.columns else F.lit(0).cast("long")
    line = to_object(records.drop(VERSION).columns)
    return records.select(line.alias("line"), change_no.alias("change_no"))


def _emit_lines(lines: DataFrame, save: str | None) -> None:
    if save:
        table = AppendedTable(Location(lines.sparkSession, save))
        table.commit(table.next_version(), lines)
    else:
        for row in lines.toLocalIterator():
            print(row.line, flush=True)


def _follow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    output_dir = arguments.output_dir
    name = arguments.output
    save_dir = arguments.save
    is_change_feed = name == schemas.OUTCOMES
    if is_change_feed:
        lines = _format_lines(consumers.outcome_changes(spark, output_dir))
    else:
        lines = _format_lines(consumers.subscribe(spark, output_dir, name))
    if save_dir:
        AppendedTable(Location(spark, save_dir)).declare(lines.schema)

    def emit_batch(batch_df: DataFrame, batch_id: int) -> None:
        _emit_lines(
            batch_df.orderBy("change_no", "line") if is_change_feed else batch_df,
            save_dir,
        )

    checkpoint_dir = scratch_folder(spark).path
    with suppress(KeyboardInterrupt), Flow(
        spark, checkpoint_dir, _TRIGGER_SECONDS
    ) as flow:
        flow.start(name, lines.writeStream.foreachBatch(emit_batch))
        if arguments.until_caught_up:
            flow.catch_up()
        else:
            flow.wait()


def _snapshot(spark: SparkSession, arguments: argparse.Namespace) -> None:
    snapshot = consumers.outcome_snapshot(spark, arguments.output_dir)
    _emit_lines(_format_lines(snapshot.orderBy(*schemas.OUTCOME_KEY)), arguments.save)


def add_commands(subparsers) -> None:
    """Register the `follow` and `snapshot` subcommands. Each sets `query` to its handler."""
    follow = subparsers.add_parser(
        "follow", help="print an output's old and new records"
    )
    snapshot = subparsers.add_parser(
        "snapshot", help="print the outcome table as it stands"
    )
    for parser, handler in [(follow, _follow), (snapshot, _snapshot)]:
        parser.set_defaults(query=handler)
        parser.add_argument("output_dir", help="folder that the application writes to")
        parser.add_argument(
            "--save", metavar="FOLDER", help="store the lines there instead"
        )
    follow.add_argument(
        "output", help="name of the output, such as order_payment_decisions"
    )
    follow.add_argument(
        "--until-caught-up", action="store_true", help="do not wait for Ctrl-C"
    )


def console_queries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the application, follow five outputs, take a snapshot, and return the emitted lines.

    Outcome table changes are deduplicated to the latest per window, city and decision.
    """
    output_path = output_folder(spark, output_dir).path
    capture_dir = scratch_folder(spark)
    application.order_processing_app(spark, data_dir, output_path, policy)
    parser = argparse.ArgumentParser()
    add_commands(parser.add_subparsers())

    def capture_output(
        command: str, name: str, options: Sequence[str] = ()
    ) -> DataFrame:
        save_dir = capture_dir / f"{command}_{name}"
        arguments = parser.parse_args(
            [command, output_path, *options, "--save", save_dir.path]
        )
        arguments.query(spark, arguments)
        lines = (
            AppendedTable(save_dir)
            .read()
            .withColumn("shown", F.from_json("line", _DISPLAY_SCHEMA))
        )
        if (command, name) == ("follow", schemas.OUTCOMES):
            by_key = lines.groupBy(
                "shown.window_start", "shown.shipping_city", "shown.decision"
            )
            latest = F.max_by(F.struct("shown", "line"), "change_no").alias("last")
            lines = by_key.agg(latest).select("last.*")
        labels = F.lit(command).alias("command"), F.lit(name).alias("output_name")
        return lines.select(*labels, "shown.*", "line")

    follow_results = run_concurrently(
        spark,
        lambda name: capture_output("follow", name, [name, "--until-caught-up"]),
        _FOLLOWED_OUTPUTS,
    )
    return union_by_name(
        [*follow_results.values(), capture_output("snapshot", schemas.OUTCOMES)]
    )
