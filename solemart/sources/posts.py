"""Parse forum posts from stored search results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.market import RESULTS_PER_SEARCH, SUBREDDITS
from solemart.operators.dedup import top_n_per_key

SKIP_REASONS = ("no_post_id", "bad_time")

_SEARCH_KEY = ("search_term", "subreddit", "fetched_at")
_YEAR_10000_IN_EPOCH_SECONDS = 253_402_300_800


def parse_posts(
    results: DataFrame,
    subreddits: Sequence[str] = SUBREDDITS,
    limit: int = RESULTS_PER_SEARCH,
) -> DataFrame:
    """Parse the first ``limit`` results of each search in the given subreddits into typed rows.

    Identical results are deduplicated, but a post found by several searches appears once per
    search. ``skip_reason`` is null for a valid post, otherwise ``no_post_id`` or ``bad_time``.
    Timestamps in epoch milliseconds fall after the year 9999 and are flagged as ``bad_time``.
    """
    deduplicated_df = results.filter(F.col("subreddit").isin(*subreddits)).distinct()
    seconds = F.expr(
        f"CASE WHEN created_utc >= 0 AND created_utc < {_YEAR_10000_IN_EPOCH_SECONDS}"
        " THEN created_utc END"
    )
    # Scale the fractional part separately to avoid losing microsecond precision in a double.
    whole_seconds = F.floor(seconds)
    micros = whole_seconds * 1_000_000 + F.rint(
        (seconds - whole_seconds) * 1_000_000
    ).cast("long")
    skip_reason = F.when(F.isnull("post_id"), "no_post_id").when(
        seconds.isNull(), "bad_time"
    )
    return top_n_per_key(deduplicated_df, _SEARCH_KEY, ["result_id"], limit).select(
        "result_id",
        F.col("post_id").alias("source_post_id"),
        "search_term",
        "subreddit",
        "title",
        F.zeroifnull("score").alias("score"),
        F.zeroifnull("num_comments").alias("num_comments"),
        F.timestamp_micros(micros).alias("created_utc"),
        skip_reason.alias("skip_reason"),
    )
