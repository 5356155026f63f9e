"""Tests for audit and analytics queries on synthetic edge cases with hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from solemart.registry import discover_queries
from tests.golden import LOADED_AT
from tests.support import (
    envelope,
    listing_item,
    make_listing_response,
    texts,
    write_dataset,
)

JANUARY, FEBRUARY = "2020-01-01", "2020-02-01"
LISTING_FIELDS = {"source": "ebay", "condition": None}
GBP_FIELDS = {"currency": "GBP"}
LATE_INGEST_FIELDS = {"ingested_at": "2024-09-01"}

# Alpha is restocked on day 60. Gamma has no release. Retail price is 0 for Delta, null for Epsilon.
CATALOG = {
    "dim_shoes": [
        {"shoe_key": key, "search_term": term, "brand": brand, "silhouette": "Low"}
        for key, (term, brand) in enumerate(
            {
                "Alpha": "Aldo",
                "Beta": "Aldo",
                "Gamma": None,
                "Delta": "",
                "Epsilon": "",
            }.items(),
            1,
        )
    ],
    "dim_drops": [
        (1, 1, JANUARY, 100, "general", "US"),
        (2, 1, "2020-03-01", 200, "general", "US"),
        (3, 2, JANUARY, 200, "limited", "US"),
        (4, 4, JANUARY, 0, "collab", "US"),
        (5, 5, JANUARY, None, "general", "US"),
    ],
}


def day(offset):
    """Return the ISO date `offset` days after the initial releases on Wednesday, 1 January 2020."""
    return str(date(2020, 1, 1) + timedelta(offset))


def sales(*rows):
    """Build sales from (shoe key, day offset, price[, overrides]) tuples; sale keys start at 1."""
    defaults = {
        "source": "stockx",
        "currency": "USD",
        "condition": "New",
        "ingested_at": LOADED_AT,
    }
    return [
        defaults
        | {
            "sale_key": sale_key,
            "source_item_id": f"sale-{sale_key}",
            "shoe_key": shoe_key,
        }
        | {"sold_date": day(offset), "sold_price": price}
        | dict(*overrides)
        for sale_key, (shoe_key, offset, price, *overrides) in enumerate(rows, 1)
    ]


def points(*rows):
    """Build search interest rows for Alpha from (day offset, interest, geo) tuples."""
    return [
        (key, 1, day(offset), *rest, LOADED_AT)
        for key, (offset, *rest) in enumerate(rows)
    ]


def posts(*rows):
    """Build posts about Alpha from (subreddit, score, comment count, timestamp) tuples."""
    return [
        (key, 1, f"p{key}", subreddit, "", *rest, LOADED_AT)
        for key, (subreddit, *rest) in enumerate(rows)
    ]


def make_export_rows(*rows):
    """Build sales export rows from (name, price, retail price, region) tuples."""
    return [
        (row_id, "1/5/2020", "", name, price, retail_price, JANUARY, "9", region)
        for row_id, (name, price, retail_price, region) in enumerate(rows)
    ]


def landed(**files):
    return [
        (f"{name}.json", envelope(name.split("_")[0], rows))
        for name, rows in files.items()
    ]


def record(item_id, price=100):
    sale = {"source_item_id": item_id, "search_term": "Alpha", "sold_price": price}
    return sale | {"sold_date": JANUARY, "currency": "USD"}


def make_case(columns, expected, **tables):
    return tables, columns.split(), expected


CASES = {
    "check_not_null": make_case(
        "table_name column_name row_key occurrences",
        [("listing_responses", "body", 7, 2), ("sales_export", "sneaker_name", 0, 1)],
        sales_export=make_export_rows((None, " ", None, None)),
        listing_responses=[(7, "A", LOADED_AT, None)] * 2,
        interest_pulls=[(1, "A", None, LOADED_AT, [])],
    ),
    "check_unique": make_case(
        "target key_value occurrences file_count",
        [("fact_sales", "x", 3, 2)],
        landing_files=landed(
            ebay_a=[record(item_id) for item_id in ("x", "x", "X", None, None)],
            stockx_a=[record("x")],
            reddit_a=[{"source_post_id": "x"}],
        ),
    ),
    "check_relationships": make_case(
        "table_name row_key shoe_key search_term",
        [("curated_drops", 0, None, "alpha"), ("fact_sales", 1, 99, None)],
        fact_sales=sales((99, 0, 0), (1, 0, 5)),
        curated_shoes=[{"search_term": "Kept"}],
        curated_drops=[
            {"entry_id": entry_id, "search_term": term}
            for entry_id, term in enumerate(["alpha", "Alpha", "Kept", None])
        ],
    ),
    "check_accepted_values": make_case(
        "table_name column_name bad_value row_count",
        [
            ("curated_drops", "release_type", "", 1),
            ("fact_sales", "currency", "usd", 2),
        ],
        fact_sales=sales(*[(1, 0, 0, {"currency": "usd"})] * 2),
        curated_drops=[{"entry_id": 1, "release_type": ""}, {"entry_id": 2}],
    ),
    "load_conflicts": make_case(
        "file_name position sold_price kept_from kept_source kept_sold_price",
        [
            ("stockx_a.json", 1, "101.00", "stored", "stockx", "100.00"),
            ("stockx_a.json", 2, "100.00", "landed", "ebay", "100.00"),
        ],
        fact_sales=sales((1, 0, 100)),
        landing_files=landed(
            stockx_a=[
                record("sale-1"),
                record("sale-1", 101),
                record("new"),
                record("new", -1),
            ],
            ebay_z=[record("new")] * 2,
        ),
    ),
    "late_arrivals": make_case(
        "load_month row_count late_count median_delay_days p99_delay_days max_delay_days",
        [("2020-06-01", 4, 2, 7, 100, 100)],
        fact_sales=sales(*[(1, 152 - delay, 0) for delay in (-1, 7, 8, 100)]),
    ),
    "price_outliers": make_case(
        "shoe_key sold_price direction",
        [(1, "140.01", "high"), (1, "69.99", "low")],
        fact_sales=sales(
            *[
                (1, 0, price)
                for price in (69.99, 70, *[100] * 9, *[110] * 8, 140, 140.01)
            ],
            *[(2, 0, price) for price in (*[100] * 18, 9000)],
            (2, 0, 100, GBP_FIELDS),
        ),
    ),
    "premium_coverage": make_case(
        "outcome sales_count shoe_count",
        [
            ("foreign_currency", 1, 1),
            ("no_release", 1, 1),
            ("no_retail", 1, 1),
            ("price_not_positive", 2, 2),
            ("priced", 2, 1),
            ("unknown_shoe", 1, 1),
            ("zero_retail", 1, 1),
        ],
        fact_sales=sales(
            *[(shoe_key, 0, 5, GBP_FIELDS) for shoe_key in (1, 3, 4, 5, 99)],
            *[(1, 0, 0), (99, 0, 0), (1, 0, 5), (1, -9, 5)],
        ),
    ),
    "retail_price_conflicts": make_case(
        "search_term sales_count price_count first_price usual_price",
        [("A", 3, 2, "90.00", "100.00")],
        sales_export=make_export_rows(
            *[
                ("A", "1", retail_price, "")
                for retail_price in ("", "90", "$100", "100.00")
            ],
            *[("B", "1", "70", "")] * 2,
        ),
    ),
    "interest_gaps": make_case(
        "geo last_seen_on resumed_on step_days missing_points",
        [("GB", day(7), day(28), 7, 2), ("US", day(1), day(3), 1, 1)],
        fact_search_interest=points(
            *[(offset, 5, "US") for offset in (0, 1, 3)],
            *[(offset, 5, "GB") for offset in (0, 7, 28, 41)],
        ),
    ),
    "overlapping_term_groups": make_case(
        "search_term group_term group_size listing_count shared_count",
        [
            ("A", "A", 3, 2, 1),
            ("B", "A", 3, 2, 2),
            ("C", "A", 3, 1, 1),
            ("D", "D", 1, 1, 0),
        ],
        listing_responses=[
            (
                ord(term),
                term,
                LOADED_AT,
                make_listing_response([*map(listing_item, ids)]),
            )
            for term, ids in {"C": "3", "B": "23", "A": "12", "D": "44"}.items()
        ],
    ),
    "premium_decay_curve": make_case(
        "week_since_release sales_count avg_pct_premium median_pct_premium",
        [
            (-1, 1, "0.5000", "0.5000"),
            (0, 3, "0.3000", "0.2000"),
            (1, 1, "0.0000", "0.0000"),
        ],
        fact_sales=sales(
            (1, -1, 150), (1, 0, 110), (1, 6, 120), (1, 6, 160), (1, 7, 100)
        ),
    ),
    "premium_decay_fit": make_case(
        "shoe_key sales_count launch_multiple doubling_factor year_multiple",
        [pytest.approx((1, 10, 8, 0.5, 8 / 366))],
        fact_sales=sales(
            *[
                (shoe_key, offset, 800 / (1 + offset))
                for shoe_key in (1, 2)
                for offset in (0, 1, 3) * 3
            ],
            *[(1, 0, 800), (1, -1, 5), (2, 0, 800, LISTING_FIELDS)],
        ),
    ),
    "silhouette_value_retention": make_case(
        "launch_sales mature_sales launch_premium mature_premium premium_change retention_rank",
        [(2, 1, "0.4000", "0.1000", "-0.3000", 1)],
        fact_sales=sales(
            (1, 0, 150),
            (1, 89, 130),
            (2, 365, 220),
            *[(1, offset, 900) for offset in (-1, 90, 364)],
        ),
    ),
    "release_realized_premium": make_case(
        "drop_key next_release_date sales_count avg_pct_premium peak_pct_premium",
        [
            (1, "2020-03-01", 1, "0.5000", "0.5000"),
            (2, None, 2, "0.1250", "0.5000"),
            (3, None, 0, None, None),
            (4, None, 1, None, None),
            (5, None, 0, None, None),
        ],
        fact_sales=sales(
            (1, -1, 500), (1, 59, 150), (1, 60, 150), (1, 61, 300), (4, 0, 5)
        ),
    ),
    "restock_impact": make_case(
        "drop_key sales_before sales_after price_before price_after price_change",
        [(2, 2, 2, "100.01", "55.00", "-0.4501")],
        fact_sales=sales(
            (1, 29, 900),
            (1, 30, 100),
            (1, 59, 100.01),
            (1, 60, 50),
            (1, 89, 60),
            (1, 90, 900),
        ),
    ),
    "colorway_divergence": make_case(
        "shoe_key sale_month peer_count peer_premium divergence",
        [(1, JANUARY, 1, "0.1000", "0.3000"), (2, JANUARY, 1, "0.4000", "-0.3000")],
        fact_sales=sales((1, 0, 150), (1, 30, 130), (2, 5, 220), (1, 31, 900)),
    ),
    "source_price_gap": make_case(
        "sale_month condition listing_count matched_count avg_gap median_gap",
        [
            (JANUARY, "Unknown", 3, 2, "-0.1500", "-0.1500"),
            (FEBRUARY, "Unknown", 1, 0, None, None),
        ],
        fact_sales=sales(
            *[(1, 0, 100), (1, 30, 300), (1, 0, 1, GBP_FIELDS)],
            *[
                (*sale, LISTING_FIELDS)
                for sale in [(1, 9, 150), (1, 9, 190), (2, 9, 1), (1, 31, 1)]
            ],
        ),
    ),
    "implied_exchange_rates": make_case(
        "currency sale_month sales_count matched_count units_per_dollar",
        [("GBP", JANUARY, 3, 2, "0.7750"), ("GBP", FEBRUARY, 1, 0, None)],
        fact_sales=sales(
            (1, 0, 200),
            *[
                (*sale, GBP_FIELDS)
                for sale in [(1, 9, 150), (1, 9, 160), (2, 9, 1), (1, 31, 1)]
            ],
        ),
    ),
    "premium_by_region": make_case(
        "buyer_region sales_count total_price median_pct_premium top_term",
        [("North", 2, "260.00", "0.3000", "A"), ("Unknown", 1, "50.00", None, "A")],
        sales_export=make_export_rows(
            ("B", "150", "100", " North "),
            ("A", "110", "100", "North"),
            ("B", "0", "100", "North"),
            ("A", "50", "0", ""),
        ),
    ),
    "brand_month_rollup": make_case(
        "level brand sale_month sales_count shoe_count below_retail_count avg_pct_premium",
        [
            ("brand", "Aldo", None, 2, 1, 1, "0.2000"),
            ("brand", "Unknown", None, 1, 1, 0, None),
            ("brand_month", "Aldo", JANUARY, 1, 1, 1, "-0.1000"),
            ("brand_month", "Aldo", FEBRUARY, 1, 1, 0, "0.5000"),
            ("brand_month", "Unknown", JANUARY, 1, 1, 0, None),
            ("month", None, JANUARY, 2, 2, 1, "-0.1000"),
            ("month", None, FEBRUARY, 1, 1, 0, "0.5000"),
            ("total", None, None, 3, 2, 1, "0.2000"),
        ],
        fact_sales=sales((1, 30, 90), (1, 31, 150), (3, 0, 10), (99, 0, 10)),
    ),
    "monthly_watchlist": make_case(
        "sale_month position search_term previous_position months_listed",
        [
            (JANUARY, 1, "Beta", None, 1),
            (JANUARY, 2, "Alpha", None, 1),
            (FEBRUARY, 1, "Alpha", 2, 2),
            ("2020-04-01", 1, "Alpha", None, 3),
        ],
        fact_sales=sales((2, 9, 5), (1, 0, 5), (1, 0, 0), (1, 31, 5), (1, 91, 5)),
    ),
    "weekly_price_series": make_case(
        "week_start sales_count open_price high_price low_price close_price",
        [
            ("2019-12-30", 3, "120.00", "150.00", "110.00", "110.00"),
            ("2020-01-06", 0, None, None, None, "110.00"),
            ("2020-01-13", 1, "90.00", "90.00", "90.00", "90.00"),
        ],
        fact_sales=sales(
            (1, 4, 150), (1, 4, 110), (1, 0, 120), (1, 5, 1, GBP_FIELDS), (1, 12, 90)
        ),
    ),
    "demand_vs_sales_weekly": make_case(
        "week_start sales_count avg_sold_price post_count total_score avg_interest",
        [
            ("2019-12-30", 2, "100.01", 1, 5, "12.50"),
            ("2020-01-06", 0, None, 1, -2, None),
        ],
        fact_sales=sales((1, 4, 100), (1, 4, 100.01)),
        fact_social_posts=posts(
            ("a", 5, 0, "2020-01-05T23:59:59"), ("a", -2, 0, "2020-01-06")
        ),
        fact_search_interest=points((4, 10, "US"), (3, 15, "US"), (4, 90, "GB")),
    ),
    "sales_with_demand": make_case(
        "sale_key interest_date interest posts_7d score_7d",
        [
            (1, None, None, 0, 0),
            (2, day(0), 0, 0, 0),
            (3, day(0), 0, 1, 3),
            (4, None, None, 0, 0),
        ],
        fact_sales=sales(*[(1, offset, 5) for offset in (0, 7, 14, 15)]),
        fact_social_posts=posts(("a", 3, 0, f"{day(7)}T23:00")),
        fact_search_interest=points((0, 0, "US"), (6, 90, "GB")),
    ),
    "interest_lead_lag": make_case(
        "lag_days pair_count correlation",
        [(-7, 30, "1.0000"), (0, 37, "-1.0000"), (7, 30, "1.0000")],
        fact_sales=sales(*[(1, offset, 5) for offset in range(0, 37, 2)]),
        fact_search_interest=points(
            *[(offset, offset % 2, "US") for offset in range(37)]
        ),
    ),
    "social_buzz": make_case(
        "post_month subreddit post_count total_score total_comments active_days top_post_id",
        [(JANUARY, "kicks", 3, 8, 3, 2, "p1"), (FEBRUARY, "unknown", 1, 0, 0, 1, "p3")],
        fact_social_posts=posts(
            ("Kicks", 5, 1, "2020-01-01T00:00"),
            ("kicks", 5, 2, "2020-01-01T23:00"),
            ("KICKS", -2, 0, "2020-01-31T23:59"),
            (None, 0, 0, FEBRUARY),
        ),
    ),
    "approx_active_shoes": make_case(
        "sold_date sales_count shoes_1d shoes_30d shoes_90d",
        [
            (day(0), 2, 1, 1, 1),
            (day(29), 1, 1, 2, 2),
            (day(30), 1, 1, 2, 3),
            (day(90), 1, 1, 1, 3),
        ],
        fact_sales=sales((1, 0, 5), (1, 0, 5), (2, 29, 5), (3, 30, 5), (4, 90, 5)),
    ),
    "sales_in_usd": make_case(
        "sale_key rate_date units_per_usd usd_price usd_pct_premium",
        [
            (1, None, "1.000000", "150.00", "0.5000"),
            (2, None, None, None, None),
            (3, day(1), "0.800000", "125.03", "0.2503"),
            (4, day(1), "0.800000", "125.03", "0.2503"),
        ],
        fact_sales=sales(
            (1, 0, 150), *[(1, offset, 100.02, GBP_FIELDS) for offset in (0, 1, 400)]
        ),
        exchange_rates=[
            (2, "GBP", day(1), 0.8),
            (1, "GBP", day(1), 0.5),
            (3, "GBP", day(1), 0),
            (4, "gbp", day(0), 2),
            (5, "GBP", day(401), 2),
        ],
    ),
    "performance_incremental_refresh": make_case(
        "shoe_key sales_count median_pct_premium new_sales new_release change",
        [
            (1, 2, "0.3000", 1, False, "updated"),
            (2, 1, "0.1000", 0, False, "kept"),
            (3, 1, "1.0000", 0, True, "updated"),
            (4, 1, None, 1, False, "inserted"),
        ],
        fact_sales=sales(
            *[(1, 9, 110), (2, 9, 220), (3, 9, 100)],
            *[
                (*sale, LATE_INGEST_FIELDS)
                for sale in [(1, 0, 150), (2, 0, 0), (4, 0, 1)]
            ],
        ),
        curated_drops=[
            (1, "Gamma", day(0), 50, "general"),
            (2, "Beta", day(1), 1, "general"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")
    queries = discover_queries()

    def run_query(name):
        data_dir = write_dataset(root / name, **CATALOG, **CASES[name][0])
        return queries[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in CASES}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    _, columns, expected = CASES[name]
    assert texts(results[name].result(), *columns) == expected
