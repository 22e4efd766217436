"""Versioned Parquet tables that are updated by adding files, never by overwriting them.

Overwriting partitions in place loses rows if the job fails midway, and cannot clear a partition
that receives no new rows. Instead, each commit writes its rows to a new folder and then publishes
a small version file listing the current folders of each partition. Until that file exists, readers
see the previous version. A table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.functions.instants import utc_day
from gatecast.functions.ranges import TimeRange
from gatecast.sources import files
from gatecast.sources.workspace import PARQUET_OPTIONS, empty_dataframe

_PARTITION_COLUMN = "part"

# Maximum number of folders (one per append) in a partition before it is compacted.
MAX_FOLDERS = 64

# A reader's snapshot stays valid while a running job commits up to this many newer versions.
RETAINED_VERSIONS = 200

_BULK_OPTIONS = PARQUET_OPTIONS | {"compression": "zstd"}


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_written: list[str] = field(default_factory=list)
    last_batch: int | None = None

    def all_folders(self) -> set[str]:
        return {folder for folders in self.folders.values() for folder in folders}

    def successor(
        self, added: dict[str, str], dropped: Collection[str], batch_id: int | None
    ) -> Self:
        folders = {
            name: list(paths)
            for name, paths in self.folders.items()
            if name not in dropped
        }
        for name, path in added.items():
            folders.setdefault(name, []).append(path)
        last_batch = self.last_batch if batch_id is None else batch_id
        return type(self)(self.number + 1, folders, sorted(added), last_batch)


class VersionedTable:
    """A partitioned table with atomic commits.

    `partition_expr` maps each row to a non-null date or small number. Commits take an optional,
    monotonically increasing `batch_id`. It is recorded with the commit, and batches that are
    already committed are skipped, which makes retries idempotent.

    Rows are shuffled by partition before writing. A `bulk` table is too large for that shuffle:
    each task writes its own rows to one highly compressed file per partition, sorted by the first
    two columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: Column | None = None,
        bulk: bool = False,
    ) -> None:
        partition_expr = F.lit(0) if partition_expr is None else partition_expr
        self.spark = spark
        self.path = path
        self._partition = partition_expr.alias(_PARTITION_COLUMN)
        self._bulk = bulk
        self._empty = empty_dataframe(spark, schema)
        self._latest: _Version | None = None
        self._own_folders: dict[str, int] = {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        return self._read(partitions, slice(None))

    def read_additions(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read only the rows appended since each partition was created or last replaced."""
        return self._read(partitions, slice(1, None))

    def read_newest(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read only the rows from each partition's latest commit."""
        return self._read(partitions, slice(-1, None))

    def read_older(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows except those from each partition's latest commit."""
        return self._read(partitions, slice(-1))

    def last_rows(self) -> DataFrame:
        """Read the rows written by the table's latest commit."""
        return self._read(self.last_written(), slice(-1, None))

    def count(self) -> int:
        """Return the row count. Files are immutable, so counts are cached per write."""
        folders = [
            (name, f) for name, paths in self._current().folders.items() for f in paths
        ]
        write_dirs = {folder: folder.rpartition("/")[0] for _, folder in folders}
        counts = {
            write_dir: self._row_counts(write_dir)
            for write_dir in set(write_dirs.values())
        }
        return sum(counts[write_dirs[folder]][name] for name, folder in folders)

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        return self._current().number

    def scattered(self, min_folders: int) -> list[str]:
        """Return the partitions fragmented across at least `min_folders` folders."""
        return [
            name
            for name, paths in self._current().folders.items()
            if len(paths) >= min_folders
        ]

    def partitions(self) -> list[str]:
        """Return the names of the non-empty partitions."""
        return sorted(self._current().folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that the rows of `df` map to."""
        names_df = (
            df.select(self._partition)
            .distinct()
            .select(F.col(_PARTITION_COLUMN).cast("string"))
        )
        return sorted(name for (name,) in names_df.collect())

    def last_written(self) -> list[str]:
        """Return the names of the partitions that the latest commit wrote rows to."""
        return self._current().last_written

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch."""
        return self._current().last_batch

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this batch, or a later one, has been committed."""
        last_batch_id = self.last_batch()
        return (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, compacting fragmented partitions in the same commit."""
        fragmented_partitions = self.scattered(MAX_FOLDERS)
        combined_df = self.read(fragmented_partitions).unionByName(self._conformed(df))
        self.replace_partitions(fragmented_partitions, combined_df, batch_id)

    def fill_once(self, build_df: Callable[[], DataFrame]) -> None:
        """Compute and write the initial rows if the table has no commits yet."""
        if not self.version():
            self.append(build_df())

    def append_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append only the rows whose key does not already exist in the target partitions."""
        if self.partitions():
            df = df.join(self.read(self.partitions_of(df)), list(key), "anti")
        self.append(df)

    def replace_partitions(
        self, partitions: Collection[str], df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Atomically clear the given partitions and append `df`."""
        if self.has_batch(batch_id):
            return
        current_version = self._current()
        new_folders = self._write(df)
        next_version = current_version.successor(new_folders, partitions, batch_id)
        version_path = self._version_file(next_version.number)
        files.create_text(self.spark, version_path, json.dumps(asdict(next_version)))
        in_use = next_version.all_folders() & {
            *self._own_folders,
            *new_folders.values(),
        }
        self._own_folders |= dict.fromkeys(in_use, next_version.number)
        self.expire()

    def expire(self, retained_versions: int = RETAINED_VERSIONS) -> None:
        """Delete folders written by this instance that no retained version references.

        Folders written by other runs are not deleted; `superseded_folders` lists those too.
        """
        current_version = self._current()
        for folder in self._own_folders.keys() - current_version.all_folders():
            if current_version.number - self._own_folders[folder] > retained_versions:
                files.remove_owned_folder(self.spark, f"{self.path}/{folder}")
                del self._own_folders[folder]

    def superseded_folders(self) -> list[str]:
        """List folders unused by the current version. They can be deleted if no job is running."""
        in_use = self._current().all_folders()
        return [
            f"{self.path}/{folder}"
            for write_name in files.list_names(self.spark, f"{self.path}/data")
            for folder in self._partition_folders(f"data/{write_name}").values()
            if folder not in in_use
        ]

    def _read(
        self, partitions: Collection[str] | None, folder_slice: slice
    ) -> DataFrame:
        paths = [
            f"{self.path}/{folder}"
            for name, folders in self._current().folders.items()
            if partitions is None or name in partitions
            for folder in folders[folder_slice]
        ]
        return (
            self.spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def _row_counts(self, write_dir: str) -> dict[str, int]:
        counts_path = f"{self.path}/{write_dir}/_row_counts.json"
        if not files.exists(self.spark, counts_path):
            df = self.spark.read.schema(f"{_PARTITION_COLUMN} string").parquet(
                f"{self.path}/{write_dir}"
            )
            counts = dict(df.groupBy(_PARTITION_COLUMN).count().collect())
            with suppress(FileExistsError):
                files.create_text(self.spark, counts_path, json.dumps(counts))
        return json.loads(files.read_text(self.spark, counts_path))

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the table schema. Extra columns are dropped; missing ones raise an error."""
        return df.select(*self._empty.columns).to(self._empty.schema)

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = f"data/{files.new_owned_folder_name()}"
        output_df = self._conformed(df).select("*", self._partition)
        if self._bulk:
            sorted_df = output_df.sortWithinPartitions(
                _PARTITION_COLUMN, *self._empty.columns[:2]
            )
            writer = sorted_df.write.options(**_BULK_OPTIONS)
        else:
            writer = output_df.hint("rebalance", _PARTITION_COLUMN).write.options(
                **PARQUET_OPTIONS
            )
        writer.partitionBy(_PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
        return self._partition_folders(folder)

    def _partition_folders(self, folder: str) -> dict[str, str]:
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in names
        }

    def _current(self) -> _Version:
        """Return the latest version. Its folder is listed only once, as streaming makes it large."""
        if self._latest is None:
            names = files.list_names(self.spark, f"{self.path}/versions")
            self._latest = (
                self._load(int(names[-1].removesuffix(".json")))
                if names
                else _Version()
            )
        while files.exists(self.spark, self._version_file(self._latest.number + 1)):
            self._latest = self._load(self._latest.number + 1)
        return self._latest

    def _load(self, version: int) -> _Version:
        return _Version(
            **json.loads(files.read_text(self.spark, self._version_file(version)))
        )

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:012d}.json"


def bucket_by_id(id_column: str, num_buckets: int) -> Column:
    """Return an expression that hash-partitions by ID. A table's `num_buckets` must not change."""
    return F.pmod(F.xxhash64(id_column), F.lit(num_buckets))


class DailyTable(VersionedTable):
    """A versioned table partitioned by the UTC date of a timestamp column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        ts_column: str = "ts_h",
        bulk: bool = False,
    ) -> None:
        super().__init__(spark, path, schema, utc_day(ts_column), bulk)
        self._instant = ts_column

    def read_range(self, period: TimeRange) -> DataFrame:
        """Read the current rows in a time range, pruning partitions outside it."""
        return self.read(period.days_among(self.partitions())).where(
            period.contains(self._instant)
        )

    def count_range(self, period: TimeRange) -> int:
        """Count the rows in a time range."""
        return self.read_range(period).count()

    def replace_range(self, period: TimeRange, df: DataFrame) -> None:
        """Atomically delete the rows in a time range and append `df`.

        Only the first and last day of the range are read; the days in between are dropped. If the
        range has an exclusive end at midnight, the day that starts there keeps its files.
        """
        days = set(period.days_among(self.partitions()))
        if period.ends_before_last_day:
            days.discard(period.last_day.isoformat())
        boundary_days = days & {
            period.first_day.isoformat(),
            period.last_day.isoformat(),
        }
        retained_df = self.read(boundary_days).where(~period.contains(self._instant))
        self.replace_partitions(days, retained_df.unionByName(self._conformed(df)))
