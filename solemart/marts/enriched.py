"""Enrich sales with shoe attributes, the first release and the premium over retail price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.functions.figures import relative_change
from solemart.operators.dedup import first_per_key
from solemart.operators.joins import join_lookup

ENRICHED_COLUMNS = (
    "sale_key",
    "shoe_key",
    "source",
    "search_term",
    "brand",
    "silhouette",
    "model_name",
    "size",
    "condition",
    "sold_price",
    "sold_date",
    "release_date",
    "retail_price",
    "release_type",
    "days_since_release",
    "absolute_premium",
    "pct_premium",
)


def get_first_releases(drops: DataFrame) -> DataFrame:
    """Return each shoe's earliest release, even if unpriced, so restocks never affect premiums."""
    return first_per_key(drops, ["shoe_key"], ["release_date", "drop_key"]).select(
        "shoe_key", "release_date", "retail_price", "release_type"
    )


def build_shoe_catalog(shoes: DataFrame, drops: DataFrame) -> DataFrame:
    """Return one row per shoe, with its first release if it has one.

    Pre-joining the two dimensions lets sales be enriched with a single join.
    """
    return shoes.join(get_first_releases(drops), "shoe_key", "left")


def with_premiums(prices: DataFrame) -> DataFrame:
    """Add the absolute and relative premium of ``sold_price`` over ``retail_price``.

    The relative premium is rounded here, before any aggregation. Currency is never converted.
    """
    return prices.withColumns(
        {
            "absolute_premium": F.expr("sold_price - retail_price"),
            "pct_premium": relative_change("sold_price", "retail_price"),
        }
    )


def enrich_sales(
    sales: DataFrame, catalog: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Inner join staged sales to the catalog, and add premiums and days since release.

    For streaming sales, ``profile`` is a static DataFrame of sales used to detect hot keys.
    """
    joined = join_lookup(
        sales, catalog, ["shoe_key"], spread_by=["sale_key"], profile=profile
    )
    return with_premiums(joined).withColumn(
        "days_since_release", F.datediff("sold_date", "release_date")
    )


def filter_sales_with_premium(enriched_sales: DataFrame) -> DataFrame:
    """Keep sales with a premium. Filtering on retail price allows pushdown to the catalog."""
    return enriched_sales.filter("retail_price <> 0")


def enrich_interest(interest: DataFrame, shoes: DataFrame) -> DataFrame:
    """Add the shoe's search term to each search interest row, dropping unknown shoes."""
    terms = shoes.select("shoe_key", "search_term")
    return join_lookup(interest, terms, ["shoe_key"], spread_by=["interest_key"])


def build_search_interest(interest: DataFrame, shoes: DataFrame) -> DataFrame:
    """Build the search interest mart: interest per shoe, date and region."""
    return enrich_interest(interest, shoes).select(
        "shoe_key", "search_term", "point_date", "interest", "geo"
    )
