"""Predefined queries that cleanse the sales export in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.cleansing.export import (
    SALE_COLUMNS,
    get_accepted_sales,
    quarantine_rejects,
    with_sale_ids,
)
from solemart.cleansing.profiles import profile_names, profile_dates, profile_prices
from solemart.cleansing.watchlist import choose_watchlist
from solemart.functions.numbers import parse_decimal
from solemart.functions.text import extract_size_from_title
from solemart.market import LISTING_SOURCE
from solemart.schemas import SIZE
from solemart.sources.dataset import read_table
from solemart.sources.scratch import new_scratch_path


def _read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_export")


def conform_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw product name to its normalized search term."""
    return profile_names(_read_export(spark, data_dir))


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both price columns, distinguishing blank values from malformed ones."""
    return profile_prices(_read_export(spark, data_dir))


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both date columns and report each value's source format."""
    return profile_dates(_read_export(spark, data_dir))


def clean_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the size column; non-numeric sizes become null and their rows are kept."""
    size = parse_decimal("shoe_size", SIZE).alias("size")
    return _read_export(spark, data_dir).select("row_id", "shoe_size", size)


def sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row index and deterministic sale ID of each export row."""
    id_inputs = _read_export(spark, data_dir).select(
        "row_id", "order_date", "sneaker_name"
    )
    return with_sale_ids(id_inputs).select("row_id", "row_index", "source_item_id")


def sales_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid export rows as typed sales with deterministic IDs."""
    return get_accepted_sales(with_sale_ids(_read_export(spark, data_dir))).select(
        *SALE_COLUMNS
    )


def sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid export rows and return them with their reject reasons."""
    rejects = quarantine_rejects(
        _read_export(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return rejects.select(
        "row_id",
        "reject_reason",
        "sneaker_name",
        "order_date",
        "sale_price",
        "retail_price",
    )


def sizes_from_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the shoe size from each stored listing's title."""
    listings = read_table(spark, data_dir, "fact_sales").filter(
        F.col("source") == LISTING_SOURCE
    )
    return listings.select(
        "sale_key", extract_size_from_title("title").alias("title_size")
    )


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's top search terms by sales count."""
    return choose_watchlist(get_accepted_sales(_read_export(spark, data_dir)))
