"""Base classes and helpers for streaming jobs: file sources, checkpoints and result tables."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from solemart.sources.dataset import SCHEMAS, table_path
from solemart.sources.filesystem import to_literal_glob
from solemart.sources.parted_table import PartitionedTable
from solemart.sources.tables import KeyedTable

# Process a backlog in bounded, checkpointed batches, and never skip a file because of its age.
SOURCE_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30), "maxFileAge": "36500d"}

# Hash partition count for tables with no date to partition by. Fixed once a table is created.
NUM_HASH_PARTITIONS = 32

# State is never evicted, so it must be stored on disk rather than on the heap.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_SETTINGS_LOCK = threading.Lock()


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    options: Mapping[str, str] = SOURCE_OPTIONS,
) -> DataFrame:
    """Read a dataset's plain Parquet table as a file stream, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(**options)
    return reader.parquet(to_literal_glob(table_path(data_dir, table_name)))


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and results in ``folder``.

    A job recreated with the same folder resumes from the checkpoint, in any session.
    """

    def __init__(self, stream_df: DataFrame, folder: str):
        self.spark = stream_df.sparkSession
        self.stream = stream_df
        self.folder = folder

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer for this job's sink."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or else ``availableNow``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer().option("checkpointLocation", f"{self.folder}/progress")
        with _state_store_defaults(self.spark):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> Self:
        """Process all available data, stop, and return the job."""
        self.start().awaitTermination()
        return self


class RunningTotalsJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into the ``totals`` table.

    The state store holds the totals and each batch emits their new values, not increments, so
    replaying a batch after a restart is idempotent. Jobs that look up their totals in each
    batch partition them by ``partition_expr``.
    """

    def __init__(
        self,
        aggregated_df: DataFrame,
        key: Sequence[str],
        folder: str,
        partition_expr: Column | None = None,
    ):
        super().__init__(aggregated_df, folder)
        table_args = (self.spark, f"{folder}/totals", key, aggregated_df.schema)
        self.totals = (
            KeyedTable(*table_args)
            if partition_expr is None
            else PartitionedTable(*table_args, partition_expr)
        )

    def writer(self) -> DataStreamWriter:
        def write_batch(updates_df: DataFrame, _: int) -> None:
            self.after_batch(self.totals.upsert(updates_df))

        return self.stream.writeStream.outputMode("update").foreachBatch(write_batch)

    def after_batch(self, updates_df: DataFrame) -> None:
        """Update outputs derived from the changed totals. May be called again on replay."""

    def result(self) -> DataFrame:
        """Return the job's result table as of its last batch."""
        return self.totals.read()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults to unset state store configs for queries started within the block."""

    def is_unset(key: str) -> bool:
        return spark.conf.get(key, None) is None

    with _SETTINGS_LOCK:
        defaults = (
            dict(_ROCKSDB_STATE_CONF) if is_unset(_STATE_STORE_PROVIDER_KEY) else {}
        )
        if spark.sparkContext.master.startswith("local"):
            # Each partition has its own state store; the default 200 is too many for one machine.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        unset_keys = [key for key in defaults if is_unset(key)]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
