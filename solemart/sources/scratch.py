"""Write intermediate results to shared storage so that they survive executor loss.

Results are written under the cluster's ``spark.checkpoint.dir``. Only a local session falls
back to a temporary folder when that setting is missing.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from solemart.sources import filesystem


def scratch_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(
            f"{filesystem.qualify_path(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="solemart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique scratch folder path."""
    return f"{parent or scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate lineage, preserving partitions and row order."""
    scratch_root(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame, label: str, parent: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, enabling pruning and size statistics.

    The files are not deleted because DataFrames returned to the caller still read from them.
    Jobs that return no such DataFrame should pass a ``temporary_folder`` as ``parent``.
    """
    return _materialize_as_parquet(
        frame, new_scratch_path(frame.sparkSession, label, parent)
    )


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that yields a new scratch folder and deletes it on exit."""
    return filesystem.temporary_folder(spark, scratch_root(spark))


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame materialized as Parquet and delete its files on exit."""
    with temporary_folder(frame.sparkSession) as folder:
        yield _materialize_as_parquet(frame, folder)


def _materialize_as_parquet(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
