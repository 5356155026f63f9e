"""Load the three fact tables. Each natural key is inserted once, even if late or redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.market import (
    EXPORT_SOURCE,
    HOME_CURRENCY,
    INTEREST_SOURCE,
    POST_SOURCE,
    SALE_SOURCES,
)
from solemart.operators.dedup import first_per_key, prefilter_for_join
from solemart.operators.frames import union_all
from solemart.operators.joins import join_lookup
from solemart.operators.sizes import measured
from solemart.sources.envelopes import ARRIVAL_COLUMNS
from solemart.warehouse.dimensions import insert_by_term
from solemart.warehouse.store import Warehouse

SALE_ORDER = ("source_rank", *ARRIVAL_COLUMNS)

# The export omits both fields because its marketplace sells only new shoes, priced in dollars.
_EXPORT_DEFAULTS = {"currency": HOME_CURRENCY, "condition": "New"}

_CONFLICT_COLUMNS = ("source", "search_term", "sold_price", "sold_date")


def get_incoming_sales(records: DataFrame) -> DataFrame:
    """Return landed sales from both sources, with export defaults and ``SALE_ORDER`` columns."""
    is_export = F.col("source") == EXPORT_SOURCE
    default_exprs = {
        name: F.when(is_export, value).otherwise(F.col(name))
        for name, value in _EXPORT_DEFAULTS.items()
    }
    source_rank = F.array_position(F.lit(list(SALE_SOURCES)), F.col("source"))
    sales_df = records.filter(F.col("source").isin(*SALE_SOURCES))
    return sales_df.withColumns({**default_exprs, "source_rank": source_rank})


def load_sales(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Insert and return landed sales with new IDs. Listings take precedence over export sales."""
    return insert_by_term(
        warehouse, "fact_sales", get_incoming_sales(records), SALE_ORDER
    )


def load_posts(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Insert and return new posts, each attributed to the first shoe it was found for."""
    posts_df = records.filter(F.col("source") == POST_SOURCE)
    return insert_by_term(warehouse, "fact_social_posts", posts_df, ARRIVAL_COLUMNS)


def load_interest(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Insert and return new search interest points. Existing values are never updated."""
    points_df = records.filter(F.col("source") == INTEREST_SOURCE)
    return insert_by_term(warehouse, "fact_search_interest", points_df, ARRIVAL_COLUMNS)


def find_discarded_conflicts(
    records: DataFrame, fact_sales: DataFrame, shoes: DataFrame
) -> DataFrame:
    """Return landed sales that would be dropped as duplicates but differ from the retained sale."""
    key = ["source_item_id"]
    incoming_df = get_incoming_sales(records).select(
        *key, *SALE_ORDER, *_CONFLICT_COLUMNS
    )
    matched_df = measured(
        prefilter_for_join(fact_sales, incoming_df, key)
        .join(incoming_df.select(*key).distinct(), key, "left_semi")
        .select(*key, "sale_key", "shoe_key", "source", "sold_price", "sold_date")
    )
    terms_df = shoes.select("shoe_key", "search_term")
    existing_df = join_lookup(
        matched_df, terms_df, ["shoe_key"], "left", spread_by=["sale_key"]
    )
    dedup_order = [F.asc_nulls_last("sale_key"), *SALE_ORDER]
    retained_df = first_per_key(
        union_all([existing_df, incoming_df]), key, dedup_order
    ).select(
        *key,
        F.expr("IF(sale_key IS NULL, 'landed', 'stored') AS kept_from"),
        *(F.col(name).alias(f"kept_{name}") for name in _CONFLICT_COLUMNS),
    )
    return (
        join_lookup(incoming_df, retained_df, key, spread_by=ARRIVAL_COLUMNS)
        .filter(
            " OR ".join(
                f"{name} IS DISTINCT FROM kept_{name}" for name in _CONFLICT_COLUMNS
            )
        )
        .select(
            "file_name", "position", *key, *_CONFLICT_COLUMNS, *retained_df.columns[1:]
        )
    )
