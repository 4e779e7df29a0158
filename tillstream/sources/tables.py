"""Output tables stored as plain Parquet directories, readable in batch or as streams.

Batch writes are staged and then renamed into place, so readers never see a partial write. Like
streaming checkpoints, this requires a file system with atomic renames. Overwritten results are
archived in a `_replaced` directory next to the table.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StructField, StructType

from tillstream.functions.times import DAY_MS
from tillstream.sources.filesystem import Location

VERSION = "version"

_PART = "part"
_WINDOW = "window_start"

RowFilter = Callable[[DataFrame], DataFrame]


class Table:
    """A file-based table that persists its schema, so it can be read even when empty."""

    def __init__(
        self,
        folder: Location,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.folder = folder
        self.spark = folder.spark
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self._schema_file = folder / "_schema.json"

    def declare(self, schema: StructType) -> None:
        """Create the table, or validate its schema if it already exists."""
        # Strip field metadata, which would propagate the writer's watermark to every reader.
        fields = {
            field.name: StructField(field.name, field.dataType) for field in schema
        }
        partition_fields = [fields.pop(name) for name in self.partition_by]
        expected_schema = StructType(
            [*fields.values(), *self._own_fields(), *partition_fields]
        )
        if not self._schema_file.exists():
            self._schema_file.write_json(expected_schema.jsonValue())
        elif self.schema != expected_schema:
            raise ValueError(
                f"{self.folder} holds other columns; write to a new folder"
            )

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromJson(self._schema_file.read_json())

    def read(self) -> DataFrame:
        """Read the whole table as a batch DataFrame."""
        return self._load(self.spark.read, self.folder.path)

    def follow(self) -> DataFrame:
        """Read the table as a stream of existing and newly written rows."""
        return self._load(self.spark.readStream, self.folder.path)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, paths: str | list[str]
    ) -> DataFrame:
        return reader.load(
            paths, self.file_format, self.schema, basePath=self.folder.path
        )

    def _own_fields(self) -> list[StructField]:
        return []


class VersionedTable(Table):
    """A table written as numbered commits. The `version` column holds each row's commit number."""

    @cached_property
    def _written(self) -> set[int]:
        """The versions committed by this instance, which are the only ones it may delete."""
        return set()

    def versions(self) -> list[int]:
        return sorted(int(value) for value in self.folder.partition_values(VERSION))

    def next_version(self) -> int:
        return max(self.versions(), default=0) + 1

    def folder_of(self, version: int) -> Location:
        return self.folder / f"{VERSION}={version}"

    def has_version(self, version: int) -> bool:
        return self.folder_of(version).exists()

    def commit(
        self,
        version: int,
        rows: DataFrame,
        metadata: dict | Callable[[Location], dict] | None = None,
    ) -> bool:
        """Commit `rows` with optional `metadata`. Return False if the version already exists.

        Metadata should be small. If it depends on the written files, pass a function that takes
        their directory.
        """
        if self.has_version(version):
            return False
        staging_dir = self._stage(rows)
        if metadata is not None:
            (staging_dir / "_notes.json").write_json(
                metadata(staging_dir) if callable(metadata) else metadata
            )
        staging_dir.move_to(self.folder_of(version))
        self._written.add(version)
        return True

    def commit_in_parts(self, version: int, parts: Iterable[DataFrame]) -> None:
        """Write `parts` sequentially, then commit them atomically as a new version.

        Retrying with the same parts after a crash writes only the missing ones.
        """
        staging_dir = self.folder / f"_staged/parts-of-{version}"
        staging_dir.make_folder()
        for index, rows in enumerate(parts):
            if not (part_dir := staging_dir / f"part-{index}").exists():
                self._stage(rows).move_to(part_dir)
        staging_dir.move_to(self.folder_of(version))

    def expire(self, keep: Iterable[int]) -> None:
        """Delete the intermediate versions committed by this instance, except those in `keep`."""
        for version in self._written - set(keep):
            self._written.remove(version)
            self.folder_of(version).discard()

    def notes(self, version: int) -> dict:
        return (self.folder_of(version) / "_notes.json").read_json()

    def read_version(self, version: int) -> DataFrame:
        """Read the rows of a single commit, without the `version` column."""
        return self.read_versions([version]).drop(VERSION)

    def read_versions(self, versions: Iterable[int]) -> DataFrame:
        return self.read_folders(f"{VERSION}={version}" for version in versions)

    def read_folders(self, names: Iterable[str]) -> DataFrame:
        return self._load(self.spark.read, [f"{self.folder}/{name}" for name in names])

    def _stage(self, rows: DataFrame) -> Location:
        self.declare(rows.schema)
        staging_dir = self.folder / f"_staged/{uuid.uuid4().hex}"
        rows.write.partitionBy(*self.partition_by).save(
            staging_dir.path, self.file_format
        )
        return staging_dir

    def _own_fields(self) -> list[StructField]:
        return [StructField(VERSION, LongType())]


class AppendedTable(VersionedTable):
    """An append-only streaming output table that hides the `version` column from readers."""

    def read(self) -> DataFrame:
        return super().read().drop(VERSION)

    def follow(self) -> DataFrame:
        return super().follow().drop(VERSION)


class ResultTable(Table):
    """A batch output table. It stores only the current rows, so any Parquet reader can load it."""

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and read them back."""
        self._swap(self._stage(rows), self.folder)
        return self.read().select(*rows.columns)

    def _stage(self, rows: DataFrame) -> Location:
        if self.folder.exists():
            if not self._schema_file.exists():
                raise FileExistsError(
                    f"{self.folder} is not a table; write to a new folder"
                )
            self.declare(rows.schema)
        staging_table = Table(self.folder.beside("staged"), self.partition_by)
        rows.write.partitionBy(*self.partition_by).save(
            staging_table.folder.path, self.file_format
        )
        staging_table.declare(rows.schema)
        return staging_table.folder

    def _swap(self, staging_dir: Location, target_dir: Location) -> None:
        if target_dir.exists():
            archive_dir = self.folder.beside("replaced")
            archive_dir.make_folder()
            target_dir.move_to(archive_dir / target_dir.path.rpartition("/")[2])
        if staging_dir.exists():
            staging_dir.move_to(target_dir)


class DayTable(ResultTable):
    """A date-partitioned result table that supports overwriting individual partitions."""

    def __init__(self, folder: Location, day_column: str):
        super().__init__(folder, partition_by=[day_column])
        self.day_column = day_column

    def replace(self, rows: DataFrame, days: Sequence[date] | None = None) -> DataFrame:
        """Overwrite the partitions for `days`, or the whole table if `days` is None.

        A listed day with no matching rows is cleared.
        """
        # Rebalance to write few files per day while splitting skewed days across tasks.
        rows = rows.hint("rebalance", self.day_column)
        if days is None:
            return super().replace(rows)
        staging_dir = self._stage(
            rows.filter(F.col(self.day_column).isin(list(map(str, days))))
        )
        self.declare(rows.schema)
        for partition in {f"{self.day_column}={day}" for day in days}:
            self._swap(staging_dir / partition, self.folder / partition)
        return self.read()

    def days(self) -> list[date]:
        return sorted(
            map(date.fromisoformat, self.folder.partition_values(self.day_column))
        )


class KeyedTable(VersionedTable):
    """A table with one current row per key, stored as an ordered changelog.

    `read` returns the current rows and `follow` streams the changes. Every `compact_every` commits,
    the log is compacted into partitions: by day if the key includes `window_start`, otherwise into
    `buckets` hash buckets on the first key column. Only changed partitions are rewritten, and key
    lookups prune the partitions they do not need. A key is deleted if its latest change does not
    satisfy `is_current`.
    """

    def __init__(
        self,
        folder: Location,
        key: Sequence[str],
        compact_every: int = 30,
        is_current: Column | None = None,
        buckets: int | None = None,
    ):
        super().__init__(folder / "changes")
        self.key = list(key)
        self._compact_every = compact_every
        self._is_current = F.lit(True) if is_current is None else is_current
        self._buckets = buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._compacted = VersionedTable(folder / "compacted", partition_by=[_PART])

    def upsert(
        self, version: int, rows: DataFrame, still_needed: RowFilter | None = None
    ) -> bool:
        """Upsert one row per key. Return False if the version was already applied.

        If the commit triggers compaction, the retention filter `still_needed` is applied to the
        rewritten partitions.
        """
        committed = self.commit(version, rows)
        manifest, delta_versions = self._state()
        # Run the first compaction early, because the first commit contains the entire backlog.
        if committed and len(delta_versions) >= (
            self._compact_every if manifest["parts"] else 3
        ):
            self._compact(manifest, delta_versions, still_needed)
        return committed

    def merge(self, version: int, updates: DataFrame, *agg_exprs: Column) -> bool:
        """Merge one update per key into that key's current row by aggregating with `agg_exprs`."""
        if self.has_version(version) or not self.versions():
            return self.upsert(version, updates)
        combined = self.read(keys_of=updates).unionByName(updates)
        return self.upsert(version, combined.groupBy(*self.key).agg(*agg_exprs))

    def changes(self) -> DataFrame:
        """Read the full changelog, including the `version` column."""
        return super().read()

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those matching `keys_of` on its key columns.

        `keys_of` must include the key column used for partitioning.
        """
        manifest, delta_versions = self._state()
        if keys_of is None:
            return self._current(manifest["parts"], delta_versions)
        return self._current(self._parts_of(keys_of, manifest), delta_versions, keys_of)

    def _state(self) -> tuple[dict, list[int]]:
        """Return the latest compaction manifest and the versions committed since.

        The manifest's `parts` entry maps each partition to the compacted version that stores it.
        """
        if not (compacted_versions := self._compacted.versions()):
            return {"buckets": self._buckets, "parts": {}}, self.versions()
        delta_versions = [
            version for version in self.versions() if version > compacted_versions[-1]
        ]
        return self._compacted.notes(compacted_versions[-1]), delta_versions

    def _part(self, manifest: dict) -> Column:
        if _WINDOW in self.key:
            return F.floor(F.col(_WINDOW) / DAY_MS)
        return F.pmod(F.xxhash64(self.key[0]), F.lit(manifest["buckets"]))

    def _parts_of(self, rows: DataFrame, manifest: dict) -> dict[str, int]:
        """Return the compacted partitions that `rows` map to, with their versions.

        Collects one partition ID per day or bucket to the driver.
        """
        if not manifest["parts"]:
            return {}
        part_ids = {
            str(part)
            for part, in rows.select(self._part(manifest)).distinct().collect()
        }
        return {
            part: version
            for part, version in manifest["parts"].items()
            if part in part_ids
        }

    def _current(
        self,
        parts: dict[str, int],
        delta_versions: list[int],
        keys_of: DataFrame | None = None,
    ) -> DataFrame:
        changelog = self.read_versions(delta_versions)
        if parts:
            folders = (
                f"{VERSION}={version}/{_PART}={part}" for part, version in parts.items()
            )
            changelog = changelog.unionByName(
                self._compacted.read_folders(folders).drop(_PART)
            )
        if keys_of is not None:
            join_key = F.struct(*(name for name in self.key if name in keys_of.columns))
            lookup_keys = keys_of.select(join_key.alias("wanted_key")).distinct()
            changelog = changelog.join(
                lookup_keys, join_key == F.col("wanted_key"), "left_semi"
            )
        has_unique_keys = len(delta_versions) + bool(parts) <= 1
        latest = (
            changelog.drop(VERSION)
            if has_unique_keys
            else latest_per_key(changelog, self.key)
        )
        return latest.filter(self._is_current)

    def _compact(
        self, manifest: dict, delta_versions: list[int], still_needed: RowFilter | None
    ) -> None:
        """Rewrite changed partitions, retaining their previous versions for in-flight readers."""
        version = delta_versions[-1]
        stale_parts = self._parts_of(self.read_versions(delta_versions), manifest)
        rows = self._current(stale_parts, delta_versions)
        rows = (still_needed(rows) if still_needed else rows).withColumn(
            _PART, self._part(manifest)
        )
        unchanged_parts = {
            part: v for part, v in manifest["parts"].items() if part not in stale_parts
        }

        def build_manifest(staging_dir: Location) -> dict:
            written_parts = dict.fromkeys(staging_dir.partition_values(_PART), version)
            return manifest | {"parts": unchanged_parts | written_parts}

        self._compacted.commit(version, rows.hint("rebalance", _PART), build_manifest)
        self._compacted.expire(keep=[version, *manifest["parts"].values()])


def latest_per_key(
    changelog: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest changelog row for each key, plus any aggregates in `extra_aggs`."""
    columns = [name for name in changelog.columns if name != VERSION]
    latest_values = [
        F.max_by(name, VERSION).alias(name) for name in columns if name not in key
    ]
    latest = changelog.groupBy(*key).agg(*latest_values, *extra_aggs)
    return latest.select(
        *columns, *(name for name in latest.columns if name not in columns)
    )
