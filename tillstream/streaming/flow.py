"""A set of streaming queries that share an output directory and start and stop together."""

import math
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.sources.tables import KeyedTable, Table
from tillstream.sources.workspace import is_local_mode, output_folder
from tillstream.streaming.totals import Totals, TotalsListener

_STATE_STORE = "spark.sql.streaming.stateStore"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
COUNT_STATE_ROWS = f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows"

# RocksDB keeps state on disk, so a backlog need not fit in memory. State row counting is disabled
# because it costs a read for every write.
_DEFAULT_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    COUNT_STATE_ROWS: "false",
}

_POLL_SECONDS = 0.05

# Prevents concurrent flows from reading each other's temporary overrides as the session config.
_settings_lock = threading.Lock()


class Flow:
    """Named streaming stages, each with its own stored output and checkpoint.

    A stage starts as soon as it is added. Without `trigger_seconds`, it processes the available
    input and terminates, and exiting the `with` block waits for it. Otherwise stages are live: they
    run until `stop` or the end of the block. Adding the same stages to a new `Flow` on the same
    directory resumes them without losing or duplicating rows.

    Args:
        output_dir: Directory for outputs and checkpoints; defaults to a new one under the shared
            directory.
        trigger_seconds: Processing-time trigger interval for live stages.
        settings: Spark settings for these queries only.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        trigger_seconds: float | None = None,
        settings: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = output_folder(spark, output_dir)
        self.queries: dict[str, StreamingQuery] = {}
        self._tables: dict[str, Table] = {}
        self._trigger_seconds = trigger_seconds
        self._gauges: dict[str, Callable[[], dict]] = {}
        self._listener = TotalsListener()
        self._is_listening = False
        with _settings_lock:
            self._settings = _default_settings(spark) | dict(settings or {})

    @property
    def is_live(self) -> bool:
        return self._trigger_seconds is not None

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append a stream to the output table `name`, exactly once."""
        table = Table(self.folder / name, partition_by)
        table.declare(df.schema)
        writer = df.writeStream.format("parquet").option("path", table.folder.path)
        self.start(name, writer.partitionBy(*partition_by), table)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert a streaming aggregate into the keyed table `name`, writing only changed rows."""
        table = KeyedTable(self.folder / name, key)
        table.declare(df.schema)

        def upsert_batch(changes: DataFrame, batch_id: int) -> None:
            if not table.upsert(batch_id, changes):
                drain(changes)

        self.start(
            name, df.writeStream.outputMode("update").foreachBatch(upsert_batch), table
        )

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        table: Table | None = None,
        gauges: Callable[[], dict] = dict,
    ) -> None:
        """Start `writer` as the stage `name`. `table` is its sink, if the sink is readable.

        A stage that manages its own state passes `gauges`, which override fields of its `totals`.
        """
        if name in self.queries:
            raise ValueError(f"the stage {name} has been started already")
        if self.is_live:
            writer = writer.trigger(processingTime=f"{self._trigger_seconds} seconds")
            if not self._is_listening:
                self.spark.streams.addListener(self._listener)
                self._is_listening = True
        else:
            writer = writer.trigger(availableNow=True)
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        with _settings_lock, _session_settings(self.spark, self._settings):
            self.queries[name] = writer.start()
        self._gauges[name] = gauges
        if table is not None:
            self._tables[name] = table

    def output(self, name: str) -> Table:
        """Wait until a stage has written its backlog, then return its output table.

        Downstream stages then read the backlog in one batch, so none of it is treated as late.
        """
        query = self.queries[name]
        while not query.awaitTermination(_POLL_SECONDS):
            if self.is_live and query.lastProgress is not None:
                break
        return self._tables[name]

    def follow(self, name: str) -> DataFrame:
        """Stream a stage's output from the beginning."""
        return self.output(name).follow()

    def read(self, name: str) -> DataFrame:
        """Return a stage's current output as a batch DataFrame."""
        return self.output(name).read()

    def totals(self, name: str) -> Totals:
        """Return a stage's cumulative metrics across all micro-batches."""
        return replace(
            self._listener.totals(self.queries[name]), **self._gauges[name]()
        )

    def remembered(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return a small checkpointed value that state depends on, computing it on first start."""
        checkpoint_file = self.folder / f"checkpoints/{name}.json"
        if not checkpoint_file.exists():
            checkpoint_file.write_json(compute())
        return checkpoint_file.read_json()

    def catch_up(self) -> None:
        """Wait until every stage, upstream first, has processed all available input."""
        for query in self.queries.values():
            if self.is_live:
                query.processAllAvailable()
            else:
                query.awaitTermination()

    def wait(self, seconds: float = math.inf) -> bool:
        """Wait for all stages to terminate. Return False on timeout; raise as soon as one fails."""
        deadline = time.monotonic() + seconds
        running = list(self.queries.values())
        while running and time.monotonic() < deadline:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
        return not running

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()
        if self._is_listening:
            self.spark.streams.removeListener(self._listener)
            self._is_listening = False

    def __enter__(self) -> "Flow":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None and not self.is_live:
                self.wait()
        finally:
            self.stop()


def drain(batch_df: DataFrame) -> None:
    """Write an already stored micro-batch to the noop sink so that its state is committed too."""
    batch_df.write.format("noop").mode("append").save()


def _default_settings(spark: SparkSession) -> dict[str, str]:
    """Return the library's streaming defaults, with explicit session settings taking precedence."""
    defaults = {_SHUFFLE_PARTITIONS: spark.conf.get(_SHUFFLE_PARTITIONS)}
    if is_local_mode(spark):
        # Stateful queries cannot coalesce partitions, and each opens and commits a state store.
        defaults[_SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    provider = spark.conf.get(f"{_STATE_STORE}.providerClass", None)
    if provider is None or "RocksDB" in provider:
        defaults |= _DEFAULT_SETTINGS
    return {name: spark.conf.get(name, value) for name, value in defaults.items()}


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings temporarily, which suffices as a query copies them at startup."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
