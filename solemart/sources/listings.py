"""Parse sold listings from stored marketplace search responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solemart.functions.dates import parse_iso_date
from solemart.functions.documents import parse_json_object
from solemart.functions.numbers import parse_decimal
from solemart.functions.text import extract_size_from_title
from solemart.market import HOME_CURRENCY, LISTING_SOURCE
from solemart.operators.frames import with_pushdown_barrier
from solemart.operators.sizes import repartition_small_input
from solemart.schemas import LANDED_RECORDS, PRICE

# The marketplace response schema. Every value is an array, and only its first element is used.
_RESPONSE_SCHEMA = """struct<
    findCompletedItemsResponse: array<struct<searchResult: array<struct<item: array<{item}>>>>>
>"""
_ITEM_SCHEMA = """struct<
    itemId: array<string>,
    title: array<string>,
    sellingStatus: array<struct<
        currentPrice: array<struct<__value__: string, `@currencyId`: string>>
    >>,
    listingInfo: array<struct<endTime: array<string>>>,
    condition: array<struct<conditionDisplayName: array<string>>>
>"""
_PRICE_EXPR = "get(get(item.sellingStatus, 0).currentPrice, 0)"
_END_TIME_EXPR = "get(get(item.listingInfo, 0).endTime, 0)"
_CONDITIONS_EXPR = "get(item.condition, 0).conditionDisplayName"

SKIP_REASONS = ("no_items", "bad_item")
LISTING_COLUMNS = ("response_id", "position", *LANDED_RECORDS[LISTING_SOURCE].names)


def _extract_items(response: Column) -> Column:
    return F.get(F.get(response["findCompletedItemsResponse"], 0)["searchResult"], 0)[
        "item"
    ]


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Return one typed row per item, or one row for a response with no items. Supports streaming.

    ``skip_reason`` is null for a valid listing, ``no_items`` for an empty or unreadable response,
    and ``bad_item`` otherwise. Responses are deduplicated by ``response_id``.
    """
    items = _extract_items(
        parse_json_object("body", _RESPONSE_SCHEMA.format(item=_ITEM_SCHEMA))
    )
    exploded_df = (
        repartition_small_input(responses, "response_id")
        .dropDuplicates(["response_id"])
        .select("*", F.posexplode_outer(items).alias("position", "item"))
    )
    typed_df = with_pushdown_barrier(
        exploded_df,
        source_item_id="get(item.itemId, 0)",
        title="get(item.title, 0)",
        sold_price=parse_decimal(f"{_PRICE_EXPR}.__value__", PRICE),
        currency=f"nvl2(position, coalesce({_PRICE_EXPR}.`@currencyId`, '{HOME_CURRENCY}'), NULL)",
        sold_date=parse_iso_date(f"left({_END_TIME_EXPR}, 10)"),
        condition=f"get({_CONDITIONS_EXPR}, 0)",
    )
    return typed_df.withColumn("size", extract_size_from_title("title")).selectExpr(
        *LISTING_COLUMNS,
        "fetched_at",
        f"""CASE WHEN position IS NULL THEN 'no_items'
                 WHEN source_item_id IS NULL OR title IS NULL
                   OR sold_price IS NULL OR sold_date IS NULL
                   OR array_size(item.condition) = 0 OR array_size({_CONDITIONS_EXPR}) = 0
                 THEN 'bad_item'
            END AS skip_reason""",
    )


def get_valid_listings(responses: DataFrame) -> DataFrame:
    """Return the valid listings from ``flatten_responses``, without deduplicating item ids."""
    return (
        flatten_responses(responses).filter("skip_reason IS NULL").drop("skip_reason")
    )
