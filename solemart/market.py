"""Market domain constants and default settings for the source feeds."""

from datetime import datetime, timezone

# Source names as they appear in landing files and in fact_sales.source.
EXPORT_SOURCE = "stockx"
LISTING_SOURCE = "ebay"
POST_SOURCE = "reddit"
INTEREST_SOURCE = "trends"
SOURCES = (EXPORT_SOURCE, LISTING_SOURCE, POST_SOURCE, INTEREST_SOURCE)

# Sales sources in load order. The earlier source takes precedence for a duplicate sale id.
SALE_SOURCES = (LISTING_SOURCE, EXPORT_SOURCE)

# Accepted release types and the subreddits to search.
RELEASE_TYPES = ("general", "limited", "collab")
SUBREDDITS = ("sneakers", "Sneakers", "SneakerMarket")

# Defaults for records with no currency or region.
HOME_CURRENCY = "USD"
HOME_GEO = "US"

WATCHLIST_SIZE = 15
RESULTS_PER_SEARCH = 100

# Run timestamp for the predefined queries, fixed so that their results are reproducible.
TRIAL_RUN_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
