"""Read tables from a dataset, the input directory for the predefined queries.

A dataset contains a ``NAME.parquet`` file or directory for each raw input and warehouse table.
Batch queries can also read a ``Warehouse`` location as a dataset of five tables.
"""

from pyspark.sql import DataFrame, SparkSession

from solemart.schemas import RAW_INPUTS, WAREHOUSE_TABLES
from solemart.sources.landing import files_to_documents
from solemart.sources.tables import Table, scan

SCHEMAS = RAW_INPUTS | WAREHOUSE_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a plain Parquet table in a dataset."""
    return f"{data_dir}/{name}.parquet"


def table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return a table's current warehouse paths, falling back to its plain Parquet path."""
    return Table(spark, f"{data_dir}/{name}").current_paths() or [
        table_path(data_dir, name)
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return scan(spark, SCHEMAS[name], table_paths(spark, data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read multiple dataset tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_landed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's archived landing files as documents."""
    return files_to_documents(read_table(spark, data_dir, "landing_files"))
