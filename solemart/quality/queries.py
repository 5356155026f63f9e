"""Predefined data quality queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.cleansing.export import get_accepted_sales
from solemart.market import HOME_CURRENCY, RELEASE_TYPES, SALE_SOURCES, SUBREDDITS
from solemart.marts.models import Models
from solemart.marts.staging import filter_home_currency
from solemart.operators.frames import union_all
from solemart.quality import audits, feeds, violations
from solemart.quality.declared import CHECKED_MODELS, evaluate_checks
from solemart.quality.rules import violation_counts
from solemart.sources.dataset import read_landed_documents, read_table, read_tables
from solemart.sources.envelopes import landed_records
from solemart.sources.listings import get_valid_listings

_FACT_TABLES = ("fact_sales", "fact_social_posts", "fact_search_interest")

# Raw columns that must be non-null for the downstream job to use a row.
REQUIRED_COLUMNS = {
    "sales_export": ("order_date", "sneaker_name", "sale_price"),
    "post_results": ("post_id", "score", "num_comments", "created_utc"),
    "listing_responses": ("body",),
    "interest_pulls": ("points",),
    "curated_drops": ("search_term", "release_date", "release_type"),
}

ACCEPTED_VALUES = {
    ("dim_drops", "release_type"): RELEASE_TYPES,
    ("curated_drops", "release_type"): RELEASE_TYPES,
    ("fact_sales", "source"): SALE_SOURCES,
    ("fact_sales", "currency"): (HOME_CURRENCY,),
    ("post_results", "subreddit"): SUBREDDITS,
}


def _with_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(F.lit(label).alias(name) for name, label in labels.items()), "*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every declared check on the staging models and marts."""
    models = Models.of_dataset(spark, data_dir)
    checked_models = {name: getattr(models, name) for name in CHECKED_MODELS}
    return evaluate_checks(checked_models, models.stg_shoes)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each validation rule per input."""
    other_inputs = {
        "listings": get_valid_listings(
            read_table(spark, data_dir, "listing_responses")
        ),
        "curated_drops": read_table(spark, data_dir, "curated_drops"),
    }
    return violation_counts(
        landed_records(read_landed_documents(spark, data_dir)), other_inputs
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows with nulls in required columns."""
    tables = read_tables(spark, data_dir, *REQUIRED_COLUMNS)
    nulls_by_table = {
        name: violations.find_null_cells(df, df.columns[0], REQUIRED_COLUMNS[name])
        for name, df in tables.items()
    }
    return union_all(
        _with_labels(df, table_name=name) for name, df in nulls_by_table.items()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in the landed records, showing how much extracts overlap."""
    return feeds.find_duplicate_landed_keys(
        landed_records(read_landed_documents(spark, data_dir))
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse rows and curated releases that reference a nonexistent shoe."""
    shoes = read_table(spark, data_dir, "dim_shoes")
    orphans_by_table = {
        name: violations.find_orphan_rows(df, df.columns[0], "shoe_key", shoes)
        for name, df in read_tables(spark, data_dir, "dim_drops", *_FACT_TABLES).items()
    }
    known_terms = union_all([shoes, read_table(spark, data_dir, "curated_shoes")])
    orphans_by_table["curated_drops"] = violations.find_orphan_rows(
        read_table(spark, data_dir, "curated_drops"),
        "entry_id",
        "search_term",
        known_terms,
    )
    return union_all(
        _with_labels(df, table_name=name) for name, df in orphans_by_table.items()
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of categorical values outside their accepted lists."""
    return union_all(
        _with_labels(
            violations.find_unaccepted_values(
                read_table(spark, data_dir, table), column, accepted
            ),
            table_name=table,
            column_name=column,
        )
        for (table, column), accepted in ACCEPTED_VALUES.items()
    )


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's status with its declared and actual record counts."""
    return feeds.audit_documents(read_landed_documents(spark, data_dir))


def premium_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many stored sales have a premium and why it is missing for the rest."""
    models = Models.of_dataset(spark, data_dir)
    return audits.compute_premium_coverage(models.read("fact_sales"), models.catalog)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fact arrival delays, which determine the lookback window for a refresh."""
    return audits.compute_arrival_delays(read_tables(spark, data_dir, *_FACT_TABLES))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose price is an outlier for their shoe."""
    return audits.find_price_outliers(
        filter_home_currency(Models.of_dataset(spark, data_dir).stg_sales)
    )


def retail_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return releases with conflicting retail prices in the export, and the price a load uses."""
    return feeds.find_conflicting_retail_prices(
        get_accepted_sales(read_table(spark, data_dir, "sales_export"))
    )


def interest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each shoe's stored search interest as date ranges to backfill."""
    return audits.find_interest_gaps(
        read_table(spark, data_dir, "fact_search_interest")
    )
