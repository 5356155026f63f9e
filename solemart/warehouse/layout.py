"""A copy of the sales table, partitioned and sorted for queries by date range or shoe."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.functions.dates import month_start
from solemart.schemas import PRICE_TOTAL
from solemart.sources.tables import Table


def write_by_month(fact_sales: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location``, partitioned by sale month; return the written rows.

    Date range queries can prune partitions, and sorting by shoe lets single-shoe queries skip
    most row groups. Range partitioning splits a skewed month or shoe into evenly sized files.
    """
    sorted_df = fact_sales.withColumn("sale_month", month_start("sold_date")).orderBy(
        "sale_month", "shoe_key", "sold_date", "sale_key"
    )
    return Table(fact_sales.sparkSession, location).replace(
        sorted_df, partition_by=["sale_month"]
    )


def compute_monthly_totals(partitioned_df: DataFrame) -> DataFrame:
    """Compute control totals per monthly partition to reconcile the copy with its source."""
    return partitioned_df.groupBy("sale_month").agg(
        *alias_columns(
            row_count="count(*)",
            shoe_count="count(DISTINCT shoe_key)",
            total_price=F.sum("sold_price").cast(PRICE_TOTAL),
            first_sold_date="min(sold_date)",
            last_sold_date="max(sold_date)",
        )
    )
