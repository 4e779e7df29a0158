"""Shared working directory for intermediate results and default job outputs."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.filesystem import Location

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")

# Scratch root per (application ID, shared directory). Only the root is registered for deleteOnExit.
_scratch_roots: dict[tuple[str, str], str] = {}


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> Location:
    """The library's corner of the folder that the cluster names in `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
        root = sc.getCheckpointDir()
    return Location(spark, root) / "tillstream"


def output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    if output_dir is not None:
        return Location(spark, output_dir)
    folder = shared_folder(spark) / f"outputs/{uuid.uuid4().hex}"
    log.info("No output folder given; writing to %s", folder)
    return folder


def scratch_folder(spark: SparkSession) -> Location:
    """Create a scratch directory on shared storage, deleted when the Spark application exits."""
    shared_dir = shared_folder(spark)
    cache_key = spark.sparkContext.applicationId, shared_dir.path
    if cache_key not in _scratch_roots:
        _scratch_roots[cache_key] = (shared_dir / "scratch").make_scratch_folder().path
    folder = Location(spark, f"{_scratch_roots[cache_key]}/{uuid.uuid4().hex}")
    folder.make_folder()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, the Parquet copy supports downstream column pruning and gives the
    optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark) / "rows"
    df.write.parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run independent writes in one thread each, so none waits on another's straggler tasks."""
    items = list(items)
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return {item: future.result() for item, future in zip(items, futures)}
