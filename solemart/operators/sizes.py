"""DataFrame size estimates, and the broadcast and partitioning decisions based on them."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.sources.scratch import materialize

# Parsing this much compressed text takes about as long as starting a task.
_MIN_BYTES_PER_TASK = 100_000

# Target number of rows per task in a large sort, join or aggregation.
ROWS_PER_TASK_SETTING = "spark.solemart.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 400_000


def input_bytes(frame: DataFrame) -> int:
    """Return the total stored size of a DataFrame's inputs, using only plan statistics."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether a DataFrame's total input size is within the session's broadcast threshold.

    Spark multiplies sizes to estimate a join, so by default it would shuffle a fact table to join
    it to two tiny dimensions. A DataFrame with one row per key is bounded by its input size instead.
    """
    return input_bytes(frame) <= _sql_conf(frame).autoBroadcastJoinThreshold()


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits. Use when the join's other side is not skewed."""
    return F.broadcast(frame) if fits_broadcast(frame) else frame


def measured(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame if its inputs are too large to broadcast; otherwise keep it lazy.

    Materializing avoids recomputation and lets joins use its actual size, not that of its inputs.
    """
    return frame if fits_broadcast(frame) else materialize(frame, "measured")


def repartition_small_input(frame: DataFrame, key: str) -> DataFrame:
    """Repartition an input too small for Spark to split, so expensive parsing runs in parallel.

    Large inputs and streams are returned unchanged.
    """
    if frame.isStreaming or not fits_broadcast(frame):
        return frame
    cores = frame.sparkSession.sparkContext.defaultParallelism
    tasks = min(cores, input_bytes(frame) // _MIN_BYTES_PER_TASK)
    return frame.repartition(tasks, key) if tasks > 1 else frame


def rows_per_task(frame: DataFrame) -> int:
    """Return the target number of rows per task from the session config."""
    return int(
        frame.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def estimate_task_count(*frames: DataFrame) -> int:
    """Estimate the number of tasks needed for ``frames``, which should be cheap to count.

    Spark sizes tasks and broadcasts by compressed bytes, but a row stored in one byte can take
    a hundred in memory. Inputs with fewer bytes than the rows-per-task target are not counted.
    """
    target_rows = rows_per_task(frames[0])
    row_count = sum(
        frame.count() for frame in frames if input_bytes(frame) > target_rows
    )
    return max(ceil(row_count / target_rows), 1)


def repartition_by_keys(frame: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Repartition by ``keys`` into at least ``tasks`` partitions; a no-op if ``tasks`` is 1.

    A later window, join or aggregation on those keys needs no extra shuffle, and Spark does
    not coalesce the partitions.
    """
    if tasks == 1:
        return frame
    return frame.repartition(
        max(tasks, frame.sparkSession.sparkContext.defaultParallelism), *keys
    )


def shuffle_partitions(frame: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    return _sql_conf(frame).numShufflePartitions()


def _sql_conf(frame: DataFrame):
    return frame.sparkSession._jsparkSession.sessionState().conf()
