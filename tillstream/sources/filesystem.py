"""File operations for table storage on any Hadoop-compatible file system."""

import json
import re
import uuid
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def size(self) -> int:
        return self._files.getContentSummary(self._handle).getLength()

    def beside(self, sibling_name: str) -> "Location":
        """Return a unique path under the hidden sibling directory `_<sibling_name>`."""
        parent, _, name = self.path.rpartition("/")
        unique_name = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        base_dir = Location(self.spark, f"{parent or '.'}/_{sibling_name}/{name}")
        base_dir.make_folder()
        return base_dir / unique_name

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def partition_values(self, column: str) -> list[str]:
        """List the values of the top-level `column=value` partitions (integers and dates only)."""
        jvm = self.spark._jvm
        statuses = self._files.globStatus((self / f"{column}=*")._handle)
        if not statuses:
            return []
        # Fetch all paths in one Py4J call; one call per path is slow with many partitions.
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        return re.findall(rf"/{column}=([\d-]+)[,}}]", listing)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise FileExistsError(f"could not publish {self} as {target}")

    def read_json(self) -> Any:
        stream = self._files.open(self._handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Atomically create a small JSON file."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def discard(self) -> None:
        """Delete recursively. Use only on working directories the caller wrote in this run."""
        self._files.delete(self._handle, True)

    def make_scratch_folder(self) -> "Location":
        """Create a temporary subdirectory that is deleted when the Spark application exits."""
        folder = self / uuid.uuid4().hex
        folder.make_folder()
        self._files.deleteOnExit(folder._handle)
        return folder
