"""A partitioned keyed table whose update cost depends on affected partitions, not table size."""

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from solemart.sources import filesystem
from solemart.sources.tables import VersionedFolders, scan

_ADDED, _MERGED = "added", "merged"
_MANIFEST = "_manifest"


def hash_partition(column: str, num_partitions: int) -> Column:
    """Return a hash-based ``part`` expression for tables whose lookup key has no natural order."""
    return F.pmod(F.xxhash64(column), F.lit(num_partitions))


class PartitionedTable:
    """Like ``KeyedTable``, but read and compacted by ``part``, an integer derived from the key.

    Each write has one folder per affected partition and a manifest of every partition's current
    folders. A partition is compacted independently once it has had ``max_updates`` updates.
    The ``part`` expression must never change.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Collection[str],
        schema: StructType,
        part: Column,
        max_updates: int = 16,
    ):
        self.spark = spark
        self.location = location
        self.key = list(key)
        self.schema = schema
        self.part = part
        self.max_updates = max_updates
        self._folders = VersionedFolders(spark, location)

    def exists(self) -> bool:
        """Return whether any rows have been written."""
        return bool(self._writes_by_part())

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that the rows in ``df`` belong to."""
        return {partition for (partition,) in df.select(self.part).distinct().collect()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the latest rows for each key, optionally limited to the given partitions."""
        base_paths, update_paths = [], []
        for partition, versions in self._writes_by_part().items():
            if partitions is None or partition in partitions:
                base_path, *later_paths = (
                    f"{self.location}/{version}/part={partition}"
                    for version in versions
                )
                base_paths.append(base_path)
                update_paths += later_paths
        base_df = scan(self.spark, self.schema, base_paths)
        if not update_paths:
            return base_df
        version_expr = (
            "int(regexp_extract(_metadata.file_path, '/([0-9]+)-[a-z]+/[^/]+/[^/]+$'))"
        )
        updates = scan(self.spark, self.schema, update_paths).withColumn(
            "_update", F.expr(version_expr)
        )
        latest_versions = updates.groupBy(*self.key).agg(
            F.max("_update").alias("_update")
        )
        latest_updates = updates.join(
            latest_versions, [*self.key, "_update"], "left_semi"
        )
        unchanged_df = base_df.join(latest_versions, self.key, "left_anti")
        return unchanged_df.unionByName(latest_updates.drop("_update")).select(
            *base_df.columns
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert or replace the rows for each key in ``df`` and return the written rows."""
        versions = self._writes_by_part()
        if to_compact := {
            partition
            for partition in versions
            if len(versions[partition]) > self.max_updates
        }:
            self._write(self.read(to_compact), _MERGED)
        return self._write(df, _ADDED)

    def _write(self, df: DataFrame, label: str) -> DataFrame:
        partitioned_df = df.withColumn("part", self.part).hint("rebalance", "part")
        writer = partitioned_df.sortWithinPartitions(
            "part", *self.key
        ).write.partitionBy("part")
        path = self._folders.write(writer.format("parquet"), label)
        manifest = json.dumps(list(self._writes_by_part().items()))
        filesystem.write_marker_file(self.spark, f"{path}/{_MANIFEST}", manifest)
        return scan(self.spark, self.schema, [path])

    def _writes_by_part(self) -> dict[int, list[str]]:
        """Load the latest manifest and replay later writes interrupted before saving their own."""
        versions, untracked_paths = {}, []
        for path in self._folders.latest_first():
            if manifest := filesystem.read_marker_file(
                self.spark, f"{path}/{_MANIFEST}"
            ):
                versions = dict(json.loads(manifest))
                break
            untracked_paths.append(path)
        for path in reversed(untracked_paths):
            for name in filesystem.list_folder(self.spark, path):
                if name.startswith("part="):
                    partition = int(name.removeprefix("part="))
                    previous_versions = (
                        [] if path.endswith(_MERGED) else versions.get(partition, [])
                    )
                    versions[partition] = [*previous_versions, path.rpartition("/")[2]]
        return versions
