"""Predefined queries over the raw feeds in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from solemart.market import INTEREST_SOURCE, TRIAL_RUN_TIME
from solemart.sources.dataset import read_landed_documents, read_table
from solemart.sources.envelopes import read_records, summarize_batches, wrap_records
from solemart.sources.interest import get_complete_points
from solemart.sources.landing import LandingZone
from solemart.sources.listings import LISTING_COLUMNS, flatten_responses
from solemart.sources.posts import parse_posts
from solemart.sources.scratch import new_scratch_path


def listings_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored listing responses into typed items, with a ``skip_reason`` if invalid."""
    items = flatten_responses(read_table(spark, data_dir, "listing_responses"))
    return items.select(*LISTING_COLUMNS, "skip_reason")


def posts_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse search results from the configured subreddits, with a ``skip_reason`` if invalid."""
    return parse_posts(read_table(spark, data_dir, "post_results"))


def interest_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per complete data point in the stored search interest exports."""
    return get_complete_points(read_table(spark, data_dir, "interest_pulls")).drop(
        "fetched_at"
    )


def landing_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land search interest for every pulled term, then read back and summarize the batches."""
    pulls = read_table(spark, data_dir, "interest_pulls")
    landing_zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    envelopes = wrap_records(
        get_complete_points(pulls), INTEREST_SOURCE, expected_terms=pulls
    )
    landing_zone.land(INTEREST_SOURCE, envelopes, TRIAL_RUN_TIME)
    return summarize_batches(landing_zone.documents())


def landing_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed records as typed rows, each with its file name and position in that file.

    Unreadable files are skipped with a warning.
    """
    return read_records(read_landed_documents(spark, data_dir)).select(
        "source",
        "file_name",
        "position",
        "search_term",
        "source_item_id",
        "brand",
        "title",
        "sold_price",
        "retail_price",
        "currency",
        "sold_date",
        "release_date",
        "condition",
        "size",
        "buyer_region",
        "source_post_id",
        "subreddit",
        "score",
        "num_comments",
        "created_utc",
        "point_date",
        "interest",
        "geo",
    )
