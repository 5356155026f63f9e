"""Staging models that apply light cleaning to each warehouse table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.functions.dates import utc_date
from solemart.market import HOME_CURRENCY, HOME_GEO


def stage_shoes(dim_shoes: DataFrame) -> DataFrame:
    """Drop the audit timestamp and fill null genders with "unknown"."""
    return dim_shoes.drop("created_at").fillna({"gender": "unknown"})


def stage_drops(dim_drops: DataFrame) -> DataFrame:
    """Return releases unchanged."""
    return dim_drops


def stage_sales(fact_sales: DataFrame) -> DataFrame:
    """Keep sales with a positive price and fill null conditions with "Unknown"."""
    return fact_sales.filter("sold_price > 0").fillna({"condition": "Unknown"})


def stage_posts(fact_social_posts: DataFrame) -> DataFrame:
    """Drop the audit timestamp, lowercase the subreddit and add the UTC creation date."""
    return fact_social_posts.drop("ingested_at").withColumns(
        {"subreddit": F.lower("subreddit"), "created_date": utc_date("created_utc")}
    )


def stage_interest(fact_search_interest: DataFrame) -> DataFrame:
    """Drop the audit timestamp from search interest rows."""
    return fact_search_interest.drop("ingested_at")


def filter_home_currency(sales: DataFrame) -> DataFrame:
    """Keep home-currency sales so prices are comparable, as currencies are never converted."""
    return sales.filter(F.col("currency") == HOME_CURRENCY)


def filter_home_geo(interest: DataFrame) -> DataFrame:
    """Keep home-market search interest, which has at most one row per shoe and day."""
    return interest.filter(F.col("geo") == HOME_GEO)
