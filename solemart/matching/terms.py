"""Group likely duplicate search terms by spelling or by overlapping search results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.functions.text import slugify
from solemart.operators.components import connected_components
from solemart.operators.joins import join_lookup
from solemart.operators.sizes import measured
from solemart.sources.scratch import materialize
from solemart.warehouse.dimensions import with_row_counts


def with_canonical_shoe(shoes: DataFrame, group_col: str) -> DataFrame:
    """Add the variant count and best-selling shoe per ``group_col``; ties go to the lowest key."""
    shoes = measured(shoes)
    canonical_key = "min(struct(-sales_count, shoe_key)).shoe_key"
    groups = shoes.groupBy(group_col).agg(
        *alias_columns(variant_count="count(*)", main_shoe_key=canonical_key)
    )
    return join_lookup(shoes, groups, [group_col], spread_by=["shoe_key"])


def find_slug_variants(shoes: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Return shoes whose search term has the same slug as another shoe's."""
    shoe_slugs = shoes.select(
        "shoe_key", "search_term", slugify("search_term").alias("slug")
    )
    return (
        with_canonical_shoe(with_row_counts(shoe_slugs, sales_count=fact_sales), "slug")
        .filter("variant_count > 1")
        .select(*shoe_slugs.columns, "variant_count", "sales_count", "main_shoe_key")
    )


def group_terms_by_shared_listings(listings: DataFrame) -> DataFrame:
    """Assign each search term to a connected component of terms linked by shared listings."""
    edges = materialize(_build_term_edges(listings), "term-links")
    groups = connected_components(edges.select("search_term", "first_term"))
    groups = groups.toDF("search_term", "group_term")
    terms = (
        edges.groupBy("search_term")
        .agg(
            *alias_columns(
                listing_count="sum(count)",
                shared_count="sum(nvl2(first_term, count, 0))",
            )
        )
        .join(groups, "search_term", "left")
        .withColumn("group_term", F.coalesce("group_term", "search_term"))
    )
    group_sizes = groups.groupBy("group_term").agg(
        *alias_columns(group_size="count(*) + 1")
    )
    return (
        join_lookup(
            terms, group_sizes, ["group_term"], "left", spread_by=["search_term"]
        )
        .fillna({"group_size": 1})
        .select(
            "search_term", "group_term", "group_size", "listing_count", "shared_count"
        )
    )


def _build_term_edges(listings: DataFrame) -> DataFrame:
    """Count listings per term and ``first_term`` (the listing's minimum term, null if unshared).

    Linking all of a listing's terms to one of them connects them without generating every pair.
    """
    listing_terms = materialize(
        listings.select("source_item_id", "search_term").distinct(), "found"
    )
    shared_listings = (
        listing_terms.groupBy("source_item_id")
        .agg(*alias_columns(finders="count(*)", first_term="min(search_term)"))
        .filter("finders > 1")
    )
    joined = join_lookup(
        listing_terms,
        shared_listings,
        ["source_item_id"],
        "left",
        spread_by=["search_term"],
    )
    return joined.groupBy("search_term", "first_term").count()
