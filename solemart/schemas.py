"""Schema definitions for the raw inputs, landed records and warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
KEY = LongType()
INT = IntegerType()
DATE = DateType()
INSTANT = TimestampType()
PRICE = DecimalType(10, 2)
PRICE_DIFFERENCE = DecimalType(11, 2)
PRICE_TOTAL = DecimalType(24, 2)
SIZE = DecimalType(4, 1)
FRACTION = DecimalType(16, 4)
PERCENT = DecimalType(18, 1)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SHOE_ATTRIBUTES = ("brand", "silhouette", "model_name", "colorway", "gender")

EXPORT_COLUMNS = (
    "order_date",
    "brand",
    "sneaker_name",
    "sale_price",
    "retail_price",
    "release_date",
    "shoe_size",
    "buyer_region",
)

RAW_INPUTS = {
    "sales_export": _schema(row_id=KEY, **dict.fromkeys(EXPORT_COLUMNS, TEXT)),
    "listing_responses": _schema(
        response_id=KEY, search_term=TEXT, fetched_at=INSTANT, body=TEXT
    ),
    "post_results": _schema(
        result_id=KEY,
        search_term=TEXT,
        subreddit=TEXT,
        fetched_at=INSTANT,
        post_id=TEXT,
        title=TEXT,
        score=INT,
        num_comments=INT,
        created_utc=DoubleType(),
    ),
    "interest_pulls": _schema(
        pull_id=KEY,
        search_term=TEXT,
        geo=TEXT,
        fetched_at=INSTANT,
        points=ArrayType(
            _schema(point_date=DATE, interest=INT, is_partial=BooleanType())
        ),
    ),
    "landing_files": _schema(file_name=TEXT, body=TEXT),
    "curated_shoes": _schema(search_term=TEXT, **dict.fromkeys(SHOE_ATTRIBUTES, TEXT)),
    "curated_drops": _schema(
        entry_id=KEY,
        search_term=TEXT,
        release_date=DATE,
        retail_price=PRICE,
        release_type=TEXT,
    ),
    "exchange_rates": _schema(
        rate_id=KEY, currency=TEXT, rate_date=DATE, units_per_usd=DecimalType(12, 6)
    ),
}

# Wide-format search interest exports. Each is a CSV whose second column header is the search term.
INTEREST_EXPORTS = _schema(pull_id=KEY, geo=TEXT, body=TEXT)

LANDED_RECORDS = {
    "stockx": _schema(
        source_item_id=TEXT,
        search_term=TEXT,
        brand=TEXT,
        title=TEXT,
        sold_price=PRICE,
        retail_price=PRICE,
        sold_date=DATE,
        release_date=DATE,
        size=SIZE,
        buyer_region=TEXT,
    ),
    "ebay": _schema(
        source_item_id=TEXT,
        search_term=TEXT,
        title=TEXT,
        sold_price=PRICE,
        currency=TEXT,
        sold_date=DATE,
        condition=TEXT,
        size=SIZE,
    ),
    "reddit": _schema(
        source_post_id=TEXT,
        search_term=TEXT,
        subreddit=TEXT,
        title=TEXT,
        score=INT,
        num_comments=INT,
        created_utc=INSTANT,
    ),
    "trends": _schema(search_term=TEXT, point_date=DATE, interest=INT, geo=TEXT),
}

# The first export record per search term, with the columns that define its arrival order.
FIRST_EXPORTS = _schema(
    search_term=TEXT,
    brand=TEXT,
    title=TEXT,
    run=INT,
    feed_id=KEY,
    file_name=TEXT,
    position=INT,
)

WAREHOUSE_TABLES = {
    "dim_shoes": _schema(
        shoe_key=KEY,
        search_term=TEXT,
        **dict.fromkeys(SHOE_ATTRIBUTES, TEXT),
        created_at=INSTANT
    ),
    "dim_drops": _schema(
        drop_key=KEY,
        shoe_key=KEY,
        release_date=DATE,
        retail_price=PRICE,
        release_type=TEXT,
        region=TEXT,
    ),
    "fact_sales": _schema(
        sale_key=KEY,
        shoe_key=KEY,
        source=TEXT,
        source_item_id=TEXT,
        title=TEXT,
        sold_price=PRICE,
        currency=TEXT,
        sold_date=DATE,
        condition=TEXT,
        size=SIZE,
        ingested_at=INSTANT,
    ),
    "fact_social_posts": _schema(
        post_key=KEY,
        shoe_key=KEY,
        source_post_id=TEXT,
        subreddit=TEXT,
        title=TEXT,
        score=INT,
        num_comments=INT,
        created_utc=INSTANT,
        ingested_at=INSTANT,
    ),
    "fact_search_interest": _schema(
        interest_key=KEY,
        shoe_key=KEY,
        point_date=DATE,
        interest=ShortType(),
        geo=TEXT,
        ingested_at=INSTANT,
    ),
}
