"""Predefined matching queries over a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.market import LISTING_SOURCE
from solemart.matching.identity import merge_shoes
from solemart.matching.terms import group_terms_by_shared_listings, find_slug_variants
from solemart.matching.titles import learn_phrases, match_titles
from solemart.models.evaluation import HOLDOUT_START, Backtest
from solemart.operators.joins import join_lookup
from solemart.sources.dataset import read_table, read_tables
from solemart.sources.listings import get_valid_listings
from solemart.warehouse.dimensions import with_row_counts
from solemart.warehouse.store import SHOE_CHILD_TABLES, create_scratch_warehouse


def term_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shoes stored under several spellings of a term, which stops their facts from joining."""
    shoes = read_table(spark, data_dir, "dim_shoes")
    return find_slug_variants(shoes, read_table(spark, data_dir, "fact_sales"))


def overlapping_term_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group search terms that return the same listings and therefore split those sales."""
    responses = read_table(spark, data_dir, "listing_responses")
    return group_terms_by_shared_listings(get_valid_listings(responses))


def shoe_identity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate shoes in a scratch copy of the warehouse.

    Returns each original shoe with its canonical shoe key and the number of rows that reference
    its own key in each rewritten table. The counts are zero for shoes merged into another.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    identities = (
        merge_shoes(warehouse)
        .select("shoe_key", "search_term", "main_shoe_key", "variant_count")
        .withColumn("merged", F.expr("shoe_key <> main_shoe_key"))
    )
    child_tables = {
        count_col: warehouse.read(name) for count_col, name in SHOE_CHILD_TABLES.items()
    }
    return with_row_counts(identities, **child_tables)


def listing_shoe_match(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on titles of listings sold before ``cutoff`` and predict the shoe for the rest.

    The model, predictions and accuracy are saved to ``output_dir`` (scratch space by default).
    """
    shoes, sales = read_tables(spark, data_dir, "dim_shoes", "fact_sales").values()
    sales_with_title = sales.filter(
        (F.col("source") == LISTING_SOURCE) & F.isnotnull("title")
    )
    listings = join_lookup(
        sales_with_title, shoes, ["shoe_key"], "left_semi", spread_by=["sale_key"]
    )
    is_train = F.col("sold_date") < cutoff

    backtest = Backtest(spark, "listing-shoe-match", output_dir)
    phrases = backtest.save_table(
        "phrases", learn_phrases(listings.filter(is_train), shoes)
    )
    predictions = match_titles(listings.filter(~is_train), phrases)
    return backtest.report(
        predictions.select("sale_key", "shoe_key", "predicted_shoe_key"),
        accuracy="avg(int(predicted_shoe_key <=> shoe_key))",
    )
