"""Predefined load queries. Each writes to its own copy of a dataset's warehouse."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.market import (
    EXPORT_SOURCE,
    INTEREST_SOURCE,
    POST_SOURCE,
    SALE_SOURCES,
    SOURCES,
)
from solemart.operators.dedup import find_new_rows
from solemart.operators.frames import union_all
from solemart.operators.joins import join_lookup
from solemart.quality.rules import IS_VALID, apply_source_rules
from solemart.schemas import SHOE_ATTRIBUTES
from solemart.sources.dataset import read_landed_documents, read_table
from solemart.sources.envelopes import ARRIVAL_COLUMNS, landed_records
from solemart.sources.scratch import materialize, new_scratch_path
from solemart.warehouse import dimensions, facts, layout
from solemart.warehouse.loading import (
    ENRICH_STEP,
    REGISTER_STEP,
    load_documents,
    load_listings,
)
from solemart.warehouse.store import TABLE_KEYS, Warehouse, create_scratch_warehouse

log = logging.getLogger(__name__)

_SALE_COLUMNS = (
    "sale_key",
    "source_item_id",
    "source",
    "search_term",
    "title",
    "sold_price",
    "currency",
    "sold_date",
    "condition",
    "size",
)


def _dry_run_load(
    spark: SparkSession, data_dir: str, sources: Sequence[str], *steps: str
) -> tuple[Warehouse, DataFrame]:
    """Run load steps on a scratch warehouse. Return it and the rows written by the last step."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    written = load_documents(
        warehouse,
        read_landed_documents(spark, data_dir),
        sources=sources,
        steps=steps,
        quarantine_dir=new_scratch_path(spark, "quarantine"),
    )
    return warehouse, written[steps[-1]]


def _get_valid_records(
    spark: SparkSession, data_dir: str, sources: Sequence[str]
) -> DataFrame:
    records = landed_records(read_landed_documents(spark, data_dir), sources)
    return apply_source_rules(records, sources).filter(IS_VALID).drop("broken_rules")


def _with_terms(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    terms = warehouse.read("dim_shoes").select("shoe_key", "search_term")
    return join_lookup(df, terms, ["shoe_key"], spread_by=df.columns[:1])


def _flag_written_rows(
    warehouse: Warehouse, name: str, written_df: DataFrame, flag_col: str
) -> DataFrame:
    """Return the full table, with ``flag_col`` set to true for the rows in ``written_df``."""
    key = TABLE_KEYS[name].surrogate
    flags_df = written_df.select(key, F.lit(True).alias(flag_col))
    return warehouse.read(name).join(flags_df, key, "left").fillna({flag_col: False})


def warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five tables as temp views and return each one's row count and key range."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.publish_views()
    return union_all(
        warehouse.read(name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"min({keys.surrogate}) AS lowest_key",
            f"max({keys.surrogate}) AS highest_key",
        )
        for name, keys in TABLE_KEYS.items()
    )


def all_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct search terms in the landed records from all four sources."""
    return dimensions.get_distinct_terms(
        landed_records(read_landed_documents(spark, data_dir))
    )


def shoe_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed records for existing shoes, with search terms resolved to shoe keys."""
    records = landed_records(read_landed_documents(spark, data_dir))
    keyed_df = dimensions.with_shoe_keys(
        records, read_table(spark, data_dir, "dim_shoes"), ARRIVAL_COLUMNS
    )
    return keyed_df.select("source", "file_name", "position", "shoe_key")


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the sales load and return the record that would be inserted for each new sale ID."""
    incoming_df = facts.get_incoming_sales(
        _get_valid_records(spark, data_dir, SALE_SOURCES)
    )
    existing_df = read_table(spark, data_dir, "fact_sales")
    new_df = find_new_rows(
        incoming_df, existing_df, ["source_item_id"], facts.SALE_ORDER
    )
    return new_df.select("source_item_id", "source", "file_name", "position")


def keys_and_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shoes a load inserts, with surrogate keys, creation time and null attributes."""
    _, registered_df = _dry_run_load(spark, data_dir, SOURCES, REGISTER_STEP)
    return registered_df


def shoes_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a shoe for each new landed search term and return the full term-to-key mapping."""
    warehouse, registered_df = _dry_run_load(spark, data_dir, SOURCES, REGISTER_STEP)
    shoes = _flag_written_rows(warehouse, "dim_shoes", registered_df, "is_new")
    return shoes.select("search_term", "shoe_key", "created_at", "is_new")


def shoes_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite brands and model names from landed export records and return all shoes."""
    warehouse, enriched_df = _dry_run_load(
        spark, data_dir, [EXPORT_SOURCE], ENRICH_STEP
    )
    return _flag_written_rows(warehouse, "dim_shoes", enriched_df, "enriched").drop(
        "created_at"
    )


def shoes_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the curated shoes and return all shoes, labeled as updated, inserted or kept."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    seeded_df = dimensions.seed_shoes(
        warehouse, read_table(spark, data_dir, "curated_shoes")
    )
    return (
        warehouse.read("dim_shoes")
        .join(seeded_df.select("shoe_key", "action"), "shoe_key", "left")
        .fillna({"action": "kept"})
        .select("shoe_key", "search_term", *SHOE_ATTRIBUTES, "action")
    )


def drops_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the curated releases and return all releases, with the new ones flagged."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    seeded_df = dimensions.seed_releases(
        warehouse, read_table(spark, data_dir, "curated_drops")
    )
    return _flag_written_rows(warehouse, "dim_drops", seeded_df, "is_new")


def drops_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive releases from the landed export sales and return the inserted rows."""
    releases = _with_terms(
        *_dry_run_load(spark, data_dir, [EXPORT_SOURCE], REGISTER_STEP, "dim_drops")
    )
    return releases.select(
        "drop_key",
        "search_term",
        "release_date",
        "retail_price",
        "release_type",
        "region",
    )


def multi_source_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed listings and export sales, deduplicated by ID, and return the new sales."""
    warehouse, sales = _dry_run_load(
        spark, data_dir, SALE_SOURCES, REGISTER_STEP, "fact_sales"
    )
    log.info(
        "Sales inserted per source: %s", dict(sales.groupBy("source").count().collect())
    )
    return _with_terms(warehouse, sales).select(*_SALE_COLUMNS, "ingested_at")


def csv_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the landed export sales and return the new sales."""
    load_result = _dry_run_load(
        spark, data_dir, [EXPORT_SOURCE], REGISTER_STEP, "fact_sales"
    )
    return _with_terms(*load_result).select(*_SALE_COLUMNS)


def listing_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw listing responses, bypassing the landing zone, and return the new sales."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    responses = read_table(spark, data_dir, "listing_responses")
    sales = load_listings(warehouse, responses, new_scratch_path(spark, "quarantine"))
    return _with_terms(warehouse, sales).select(*_SALE_COLUMNS)


def posts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and load the landed forum posts, and return the new posts."""
    posts = _with_terms(
        *_dry_run_load(
            spark, data_dir, [POST_SOURCE], REGISTER_STEP, "fact_social_posts"
        )
    )
    return posts.select(
        "post_key",
        "source_post_id",
        "search_term",
        "subreddit",
        "title",
        "score",
        "num_comments",
        "created_utc",
    )


def interest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed interest points without updating existing ones, and return the new points."""
    load_result = _dry_run_load(
        spark, data_dir, [INTEREST_SOURCE], REGISTER_STEP, "fact_search_interest"
    )
    return _with_terms(*load_result).select(
        "interest_key", "search_term", "point_date", "geo", "interest"
    )


def load_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed sales that are dropped as duplicates but differ from the retained sale."""
    records = materialize(
        _get_valid_records(spark, data_dir, SALE_SOURCES), "landed-sales"
    )
    return facts.find_discarded_conflicts(
        records,
        read_table(spark, data_dir, "fact_sales"),
        read_table(spark, data_dir, "dim_shoes"),
    )


def sales_monthly_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales partitioned by month and return monthly totals from the written copy."""
    sales = read_table(spark, data_dir, "fact_sales")
    return layout.compute_monthly_totals(
        layout.write_by_month(sales, new_scratch_path(spark, "sales-by-month"))
    )
