"""Lazily built staging, intermediate and mart models over one set of warehouse tables."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.marts import staging
from solemart.marts.enriched import (
    ENRICHED_COLUMNS,
    enrich_sales,
    build_search_interest,
    build_shoe_catalog,
)
from solemart.marts.performance import build_shoe_performance
from solemart.marts.trajectory import SaleHistories
from solemart.sources.dataset import read_table
from solemart.sources.tables import Table

_DATE_COLUMN_BY_MART = {
    "mart_price_trajectory": "sold_date",
    "mart_search_interest": "point_date",
}


def mart_table(spark: SparkSession, analytics_dir: str, name: str) -> Table:
    """Return the table that stores the named mart."""
    date_col = (
        F.col(_DATE_COLUMN_BY_MART[name]) if name in _DATE_COLUMN_BY_MART else None
    )
    return Table(spark, f"{analytics_dir}/{name}", day=date_col, order=["shoe_key"])


class Models:
    """Expose each model as an attribute with its published name. ``read`` loads a table by name."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self.read = read

    @classmethod
    def of_dataset(cls, spark: SparkSession, data_dir: str) -> "Models":
        """Create models backed by the tables in a dataset directory."""
        return cls(partial(read_table, spark, data_dir))

    def for_shoe(self, shoe_key: int | None) -> "Models":
        """Return models with a ``shoe_key`` filter pushed into every scan; None matches no rows."""
        return Models(
            lambda name: self.read(name).filter(F.col("shoe_key") == shoe_key)
        )

    @cached_property
    def stg_shoes(self) -> DataFrame:
        return staging.stage_shoes(self.read("dim_shoes"))

    @cached_property
    def stg_drops(self) -> DataFrame:
        return staging.stage_drops(self.read("dim_drops"))

    @cached_property
    def stg_sales(self) -> DataFrame:
        return staging.stage_sales(self.read("fact_sales"))

    @cached_property
    def stg_social_posts(self) -> DataFrame:
        return staging.stage_posts(self.read("fact_social_posts"))

    @cached_property
    def stg_search_interest(self) -> DataFrame:
        return staging.stage_interest(self.read("fact_search_interest"))

    @cached_property
    def catalog(self) -> DataFrame:
        return build_shoe_catalog(self.stg_shoes, self.stg_drops)

    @cached_property
    def int_sales_enriched(self) -> DataFrame:
        return enrich_sales(self.stg_sales, self.catalog).select(*ENRICHED_COLUMNS)

    @cached_property
    def mart_shoe_performance(self) -> DataFrame:
        return build_shoe_performance(self.stg_sales, self.catalog)

    @cached_property
    def sale_spans(self) -> DataFrame:
        """Shoes that have sales, with their first and last sale dates in the ``span`` array."""
        span = F.array(F.min("sold_date"), F.max("sold_date")).alias("span")
        return (
            self.stg_sales.groupBy("shoe_key")
            .agg(span)
            .join(self.stg_shoes, "shoe_key")
        )

    @cached_property
    def histories(self) -> SaleHistories:
        return SaleHistories(self.stg_sales, self.catalog)

    @cached_property
    def mart_price_trajectory(self) -> DataFrame:
        return self.histories.trajectory()

    @cached_property
    def mart_search_interest(self) -> DataFrame:
        return build_search_interest(self.stg_search_interest, self.stg_shoes)
