"""Versioned Parquet tables with atomic writes, safe against interrupted jobs.

Every write goes to a new version folder and is committed once Spark adds ``_SUCCESS`` to it::

    fact_sales/000001-full/     full snapshot
    fact_sales/000002-added/    rows appended since the snapshot

If the latest snapshot is labeled ``-monthly``, it and all later appends are partitioned by month.
Readers never see a partial write, a job may read the table that it is overwriting, and nothing
is ever deleted. Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from solemart.operators.frames import empty_frame, union_all
from solemart.sources import filesystem

_VERSION_FOLDER_PATTERN = re.compile(r"(\d+)-\w+")
_FULL = "full"
_MONTHLY = "monthly"
_ADDED = "added"


def scan(spark: SparkSession, schema: StructType, paths: Sequence[str]) -> DataFrame:
    """Read the columns in ``schema`` from several Parquet paths, partitioned or not."""
    if not paths:
        return empty_frame(spark, schema)
    return _reader(spark, schema).parquet(*paths).select(*schema.names)


def _reader(spark: SparkSession, schema: StructType | None) -> DataFrameReader:
    # Without this option, Spark rejects partition folders under multiple root paths.
    reader = spark.read.option("ignoreInvalidPartitionPaths", True)
    return reader if schema is None else reader.schema(schema)


class VersionedFolders:
    """The numbered output folders at one location, one per write."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def latest_first(self) -> Iterator[str]:
        """Iterate over committed paths, newest first, checking for ``_SUCCESS`` lazily."""
        paths = (f"{self.location}/{name}" for _, name in reversed(self._numbered()))
        return (
            path for path in paths if filesystem.exists(self.spark, f"{path}/_SUCCESS")
        )

    def finished(self, since_last: tuple[str, ...] = ()) -> list[str]:
        """List committed paths, oldest first, from the last one with a label in ``since_last``."""
        paths = []
        for path in self.latest_first():
            paths.append(path)
            if path.endswith(since_last):
                break
        return paths[::-1]

    def write(self, writer: DataFrameWriter, label: str) -> str:
        """Write to the next version folder and return its path."""
        version = max((version for version, _ in self._numbered()), default=0) + 1
        path = f"{self.location}/{version:06d}-{label}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        return path

    def _numbered(self) -> list[tuple[int, str]]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch,
            filesystem.list_folder(self.spark, self.location),
        )
        return sorted((int(match[1]), match[0]) for match in matches if match)


class Table:
    """A table that supports overwrite and append. The ``schema`` is inferred if omitted.

    Given a ``day`` date expression, the table can be partitioned by month and read by date range.
    The files in each monthly partition are then sorted by ``order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        day: Column | None = None,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.day = day
        self.order = order
        self._folders = VersionedFolders(spark, location)
        self._origin_marker = f"{location}/_starts_from"

    def start_from(self, paths: Sequence[str]) -> None:
        """Create the table as a shallow clone of existing Parquet data, which is not modified."""
        if self.exists():
            raise FileExistsError(f"There is a table at {self.location} already")
        source_paths = [filesystem.qualify_path(self.spark, path) for path in paths]
        filesystem.write_marker_file(
            self.spark, self._origin_marker, "\n".join(source_paths)
        )

    def exists(self) -> bool:
        """Return whether the table has been cloned or written."""
        return bool(self.current_paths())

    def is_monthly(self) -> bool:
        """Return whether the table is partitioned by month."""
        return _is_partitioned_by_month(self.current_paths())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        return self._scan(self.current_paths())

    def read_between(self, start: date | None, end: date | None) -> DataFrame:
        """Read rows from ``start`` to ``end`` inclusive, pruning other monthly partitions."""
        return self._scan(self.current_paths(), start, end)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        monthly: bool | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the written rows. ``monthly`` defaults to its layout."""
        if monthly is None:
            monthly = self.is_monthly()
        if monthly and self.day is not None:
            written_df = self._write_months(df, _MONTHLY)
            # An empty partitioned write produces no files to infer a schema from.
            if self.schema is not None or written_df.inputFiles():
                return written_df
        return self._write(df, _FULL, partition_by)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df``, preserving any monthly partitioning, and return the written rows."""
        return (self._write_months if self.is_monthly() else self._write)(df, _ADDED)

    def note(self, name: str) -> object | None:
        """Return the metadata cached by ``leave_note`` for the current version, or None."""
        return json.loads(
            filesystem.read_marker_file(self.spark, self._note_path(name)) or "null"
        )

    def leave_note(self, name: str, value: object) -> None:
        """Cache a small metadata value for the current version to avoid recomputing it."""
        filesystem.write_marker_file(
            self.spark, self._note_path(name), json.dumps(value)
        )

    def compact(self) -> None:
        """Rewrite a table that has been appended to as a single snapshot."""
        if len(self.current_paths()) > 1:
            self.replace(self.read())

    def superseded_paths(self) -> list[str]:
        """List the folders that new readers no longer use, for a retention policy to remove.

        Earlier shallow clones of this table may still reference them.
        """
        active_paths = set(self.current_paths())
        return [path for path in self._folders.finished() if path not in active_paths]

    def current_paths(self) -> list[str]:
        """List the Parquet paths that make up the current version, for other tools to read."""
        committed_paths = self._folders.finished(since_last=(_FULL, _MONTHLY))
        if committed_paths and committed_paths[0].endswith((_FULL, _MONTHLY)):
            return committed_paths
        origin = filesystem.read_marker_file(self.spark, self._origin_marker) or ""
        return [*origin.splitlines(), *committed_paths]

    def _note_path(self, name: str) -> str:
        return f"{next(self._folders.latest_first(), self.location)}/_{name}"

    def _scan(
        self, paths: Sequence[str], start: date | None = None, end: date | None = None
    ) -> DataFrame:
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"No table has been written to {self.location}")
            return empty_frame(self.spark, self.schema)
        df = _reader(self.spark, self.schema).parquet(*paths)
        has_month_partitions = _is_partitioned_by_month(paths) and "month" in df.columns
        month = F.col("month") if has_month_partitions else self.day
        if start is not None:
            df = df.filter((month >= start.replace(day=1)) & (self.day >= start))
        if end is not None:
            df = df.filter((month <= end) & (self.day <= end))
        return df.drop("month") if has_month_partitions else df

    def _write_months(self, df: DataFrame, label: str) -> DataFrame:
        """Write monthly partitions, rebalanced so a small month gets one file, a large one many."""
        rebalanced_df = df.withColumn("month", F.trunc(self.day, "month")).hint(
            "rebalance", "month"
        )
        sorted_df = rebalanced_df.sortWithinPartitions("month", *self.order)
        return self._write(sorted_df, label, ["month"]).drop("month")

    def _write(
        self, df: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        path = self._folders.write(
            df.write.format("parquet").partitionBy(*partition_by), label
        )
        return self.spark.read.schema(df.schema).parquet(path)


def _is_partitioned_by_month(paths: Sequence[str]) -> bool:
    return bool(paths) and paths[0].endswith(_MONTHLY)


class KeyedTable(Table):
    """A merge-on-read table in which newer rows replace all older rows with the same key.

    An upsert writes only the changed rows and is idempotent. After ``max_updates``
    upserts the table is compacted, which keeps reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        schema: StructType | None = None,
        max_updates: int = 16,
    ):
        super().__init__(spark, location, schema)
        self.key = list(key)
        self.max_updates = max_updates

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        paths = self.current_paths()
        base_df = self._scan(paths[:1])
        if len(paths) <= 1:
            return base_df
        updates_df = union_all(
            self.spark.read.schema(base_df.schema)
            .parquet(path)
            .withColumn("_update", F.lit(index))
            for index, path in enumerate(paths[1:])
        )
        latest_versions_df = updates_df.groupBy(*self.key).agg(
            F.max("_update").alias("_update")
        )
        latest_rows_df = updates_df.join(
            latest_versions_df, [*self.key, "_update"], "left_semi"
        )
        unchanged_df = base_df.join(latest_versions_df, self.key, "left_anti")
        return unchanged_df.unionByName(latest_rows_df.drop("_update")).select(
            *base_df.columns
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` by key and return the written rows."""
        if len(self.current_paths()) > self.max_updates:
            self.compact()
        return self.append(df)
