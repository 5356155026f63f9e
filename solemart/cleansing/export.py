"""Parse the raw string rows of the sales export into typed sale records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.functions.dates import parse_export_date
from solemart.functions.numbers import parse_decimal, parse_money
from solemart.functions.text import (
    null_if_empty,
    normalize_search_term,
    trim_whitespace,
)
from solemart.market import EXPORT_SOURCE
from solemart.operators.frames import with_pushdown_barrier
from solemart.operators.ordering import with_id_rank
from solemart.operators.sizes import repartition_small_input
from solemart.schemas import EXPORT_COLUMNS, LANDED_RECORDS, SIZE
from solemart.sources.tables import Table

REJECT_REASONS = (
    "bad_sale_price",
    "no_name",
    "no_sale_price",
    "no_sale_date",
    "bad_retail_price",
)
SALE_COLUMNS = ("row_id", *LANDED_RECORDS[EXPORT_SOURCE].names)

_RAW_NAMES = {name: f"raw_{name}" for name in EXPORT_COLUMNS}


def with_sale_ids(export: DataFrame) -> DataFrame:
    """Add a deterministic ``source_item_id``, since the export has no sale ID.

    The ID is a hash of the name, the order date and ``row_index`` (the rank by ``row_id``,
    computed if the column is missing). Identical rows therefore remain distinct sales, and
    re-ingesting an export in any session produces the same IDs, keeping loads idempotent.
    """
    if "row_index" not in export.columns:
        export = with_id_rank(export, "row_id", "row_index")
    digest = F.md5(
        F.concat_ws("\n", "row_index", "order_date", trim_whitespace("sneaker_name"))
    )
    return export.withColumn(
        "source_item_id", F.concat(F.lit(f"{EXPORT_SOURCE}-"), digest)
    )


def parse_and_validate_rows(export: DataFrame) -> DataFrame:
    """Parse each row and add ``reject_reason`` (null for valid sales). Supports streaming input.

    The eight string columns are prefixed with ``raw_``; other columns pass through unchanged.
    """
    parsed = with_pushdown_barrier(
        repartition_small_input(export, "row_id").withColumnsRenamed(_RAW_NAMES),
        search_term=normalize_search_term("raw_sneaker_name"),
        sold_price=parse_money("raw_sale_price"),
        retail_price=parse_money("raw_retail_price"),
        sold_date=parse_export_date("raw_order_date"),
    )
    reject_reason = F.expr(
        """CASE WHEN sold_price IS NULL AND raw_sale_price RLIKE '[0-9.]' THEN 'bad_sale_price'
                WHEN coalesce(search_term, '') = '' THEN 'no_name'
                WHEN sold_price IS NULL THEN 'no_sale_price'
                WHEN sold_date IS NULL THEN 'no_sale_date'
                WHEN retail_price IS NULL AND raw_retail_price RLIKE '[0-9.]'
                THEN 'bad_retail_price'
           END"""
    )
    return parsed.select(
        "*",
        *alias_columns(
            brand=F.coalesce(trim_whitespace("raw_brand"), F.lit("")),
            title="search_term",
            release_date=parse_export_date("raw_release_date"),
            size=parse_decimal("raw_shoe_size", SIZE),
            buyer_region=null_if_empty(trim_whitespace("raw_buyer_region")),
            reject_reason=reject_reason,
        ),
    )


def get_accepted_sales(export: DataFrame) -> DataFrame:
    """Return the valid rows as typed sales. Apply ``with_sale_ids`` first if IDs are needed."""
    return (
        parse_and_validate_rows(export)
        .filter("reject_reason IS NULL")
        .drop("reject_reason", *_RAW_NAMES.values())
    )


def get_rejected_rows(export: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and the first matching reject reason."""
    rejected = parse_and_validate_rows(export).filter("reject_reason IS NOT NULL")
    return rejected.select("row_id", "reject_reason", *alias_columns(**_RAW_NAMES))


def quarantine_rejects(export: DataFrame, quarantine_dir: str) -> DataFrame:
    """Overwrite the quarantine table with the export's rejected rows and return them."""
    return Table(export.sparkSession, quarantine_dir).replace(get_rejected_rows(export))
