"""Column profiles of the sales export that show how dirty values are parsed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.functions.dates import export_date_format, parse_export_date
from solemart.functions.numbers import money_status, parse_money
from solemart.functions.text import null_if_empty, normalize_search_term
from solemart.operators.joins import join_lookup
from solemart.operators.sizes import measured


def profile_names(export: DataFrame) -> DataFrame:
    """Return each distinct raw name with its search term, row count and spellings per term."""
    names = measured(
        export.filter("sneaker_name IS NOT NULL")
        .groupBy("sneaker_name")
        .agg(F.count("*").alias("row_count"))
        .withColumn("search_term", null_if_empty(normalize_search_term("sneaker_name")))
    )
    spellings = names.groupBy("search_term").agg(F.count("*").alias("spellings"))
    profile = join_lookup(
        names, spellings, ["search_term"], "left", spread_by=["sneaker_name"]
    )
    return profile.select("sneaker_name", "search_term", "row_count", "spellings")


def profile_prices(export: DataFrame) -> DataFrame:
    """Parse each row's sale and retail prices and flag them as ok, blank, malformed or overflow."""
    parsed = export.withColumns(
        {"sold": parse_money("sale_price"), "retail": parse_money("retail_price")}
    )
    return parsed.select(
        "row_id",
        F.col("sold").alias("sold_price"),
        money_status("sale_price", "sold").alias("sale_status"),
        F.col("retail").alias("retail_price"),
        money_status("retail_price", "retail").alias("retail_status"),
    )


def profile_dates(export: DataFrame) -> DataFrame:
    """Parse each row's sale and release dates and report their source formats."""
    parsed = export.withColumns(
        {
            "sold": parse_export_date("order_date"),
            "released": parse_export_date("release_date"),
        }
    )
    return parsed.select(
        "row_id",
        F.col("sold").alias("sold_date"),
        export_date_format("order_date", "sold").alias("order_format"),
        F.col("released").alias("release_date"),
        export_date_format("release_date", "released").alias("release_format"),
    )
