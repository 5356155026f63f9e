"""Premiums and prices compared across colorways, sources, currencies, regions and brands."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.functions.dates import month_start
from solemart.functions.figures import mean, safe_divide, relative_change, weighted_mean
from solemart.market import EXPORT_SOURCE, HOME_CURRENCY, LISTING_SOURCE, WATCHLIST_SIZE
from solemart.marts.enriched import filter_sales_with_premium, with_premiums
from solemart.operators.dedup import first_per_key, top_n_per_key
from solemart.operators.joins import join_lookup
from solemart.operators.quantiles import (
    with_cumulative_counts,
    median,
    cumulative_value_counts,
)
from solemart.operators.sizes import measured
from solemart.schemas import FRACTION, PRICE, PRICE_TOTAL
from solemart.sources.scratch import materialize


def compute_colorway_gaps(enriched: DataFrame) -> DataFrame:
    """Compare each shoe's monthly mean premium with other shoes of its brand and silhouette.

    The peer mean is derived by subtracting the shoe from its group totals, avoiding a pairwise join.
    """
    group_keys = ["sale_month", "brand", "silhouette"]
    monthly_premiums = measured(
        _with_month(filter_sales_with_premium(enriched))
        .filter("brand IS NOT NULL AND silhouette IS NOT NULL")
        .groupBy("shoe_key", *group_keys)
        .agg(mean("pct_premium").cast(FRACTION).alias("avg_pct_premium"))
    )
    group_totals = (
        monthly_premiums.groupBy(*group_keys)
        .agg(
            *alias_columns(peer_count="count(*) - 1", group_sum="sum(avg_pct_premium)")
        )
        .filter("peer_count > 0")
    )
    peer_premium = safe_divide("group_sum - avg_pct_premium", "peer_count")
    return (
        join_lookup(monthly_premiums, group_totals, group_keys, spread_by=["shoe_key"])
        .withColumn("peer_premium", peer_premium.cast(FRACTION))
        .withColumn(
            "divergence", F.expr("avg_pct_premium - peer_premium").cast(FRACTION)
        )
        .select(
            "shoe_key",
            *group_keys,
            "avg_pct_premium",
            "peer_count",
            "peer_premium",
            "divergence"
        )
    )


def compute_listing_price_gaps(sales: DataFrame) -> DataFrame:
    """Compare listing prices with each shoe's mean export price, by month and condition."""
    group_keys = ["sale_month", "condition"]
    listings = sales.filter(F.col("source") == LISTING_SOURCE)
    gaps = _with_price_gap(
        listings, sales.filter(F.col("source") == EXPORT_SOURCE), ["shoe_key"]
    )
    metrics = alias_columns(
        listing_count="sum(count)",
        matched_count="sum(nvl2(gap, count, 0))",
        avg_gap=weighted_mean("gap", "count").cast(FRACTION),
        median_gap=median("gap").cast(FRACTION),
    )
    return (
        cumulative_value_counts(gaps, group_keys, "gap")
        .groupBy(*group_keys)
        .agg(*metrics)
    )


def exchange_rates(sales: DataFrame) -> DataFrame:
    """Compute the exchange rate implied by sale prices for each foreign currency and month.

    The rate is the median ratio of a price to the mean USD price for the same shoe, condition and
    month. Premiums use unconverted prices, so this is also the factor by which they are biased.
    """
    group_keys = ["currency", "sale_month"]
    is_home_currency = F.col("currency") == HOME_CURRENCY
    gaps = _with_price_gap(
        sales.filter(~is_home_currency),
        sales.filter(is_home_currency),
        ["shoe_key", "condition"],
    )
    metrics = alias_columns(
        sales_count="sum(count)",
        matched_count="sum(nvl2(gap, count, 0))",
        units_per_dollar=(1 + median("gap")).cast(FRACTION),
    )
    return (
        cumulative_value_counts(gaps, group_keys, "gap")
        .groupBy(*group_keys)
        .agg(*metrics)
    )


def aggregate_regional_premiums(export_sales: DataFrame) -> DataFrame:
    """Aggregate the cleansed export by buyer region: volume, premiums and top-selling search term.

    Each premium uses the retail price on the sale's own row. Counts by premium and by term are
    computed as two grouping sets in a single pass, so the export is parsed only once.
    """
    region_col = "buyer_region"
    counts = materialize(
        with_premiums(export_sales.filter("sold_price > 0"))
        .fillna({region_col: "Unknown"})
        .selectExpr(
            region_col, "search_term AS term", "pct_premium AS premium", "sold_price"
        )
        .groupingSets(
            [(region_col, "premium"), (region_col, "term")],
            region_col,
            "premium",
            "term",
        )
        .agg(*alias_columns(count="count(*)", turnover="sum(sold_price)")),
        "region-counts",
    )
    metrics = alias_columns(
        sales_count="sum(count)",
        total_price=F.sum("turnover").cast(PRICE_TOTAL),
        avg_pct_premium=weighted_mean("premium", "count").cast(FRACTION),
        median_pct_premium=median("premium").cast(FRACTION),
    )
    premiums = with_cumulative_counts(
        counts.filter("term IS NULL"), [region_col], "premium"
    )
    top_term_counts = first_per_key(
        counts.filter("term IS NOT NULL"), [region_col], [F.desc("count"), "term"]
    )
    top_terms = top_term_counts.selectExpr(region_col, "term AS top_term")
    return premiums.groupBy(region_col).agg(*metrics).join(top_terms, region_col)


def aggregate_brand_month_totals(enriched: DataFrame) -> DataFrame:
    """Aggregate volume and premium by brand and month, with subtotals for each and a grand total.

    Sales are pre-aggregated by shoe and month before the cube expands them to its four levels.
    """
    shoe_metrics = alias_columns(
        sales="count(*)",
        below_retail="count_if(pct_premium < 0)",
        turnover="sum(sold_price)",
        premium_sum="sum(pct_premium)",
        premium_count="count(pct_premium)",
    )
    cube_metrics = alias_columns(
        level="elt(int(grouping_id()) + 1, 'brand_month', 'brand', 'month', 'total')",
        sales_count="sum(sales)",
        shoe_count="count(DISTINCT shoe_key)",
        below_retail_count="sum(below_retail)",
        total_price=F.sum("turnover").cast(PRICE_TOTAL),
        avg_pct_premium=safe_divide("sum(premium_sum)", "sum(premium_count)").cast(
            FRACTION
        ),
    )
    return (
        _with_month(enriched)
        .fillna({"brand": "Unknown"})
        .groupBy("shoe_key", "brand", "sale_month")
        .agg(*shoe_metrics)
        .cube("brand", "sale_month")
        .agg(*cube_metrics)
        .selectExpr("level", "* EXCEPT (level)")
    )


def build_watchlist_history(
    sales: DataFrame, shoes: DataFrame, size: int = WATCHLIST_SIZE
) -> DataFrame:
    """Return each month's top-selling shoes with prior-month rank and months listed to date."""
    monthly_counts = (
        _with_month(sales)
        .groupBy("sale_month", "shoe_key")
        .agg(*alias_columns(sales_count="count(*)", first_sale="min(sale_key)"))
        .join(shoes, "shoe_key")
    )
    top_shoes = top_n_per_key(
        monthly_counts, ["sale_month"], [F.desc("sales_count"), "first_sale"], size
    )
    shoe_window = Window.partitionBy("shoe_key").orderBy("sale_month")
    listed_last_month = F.lag("sale_month").over(shoe_window) == F.add_months(
        "sale_month", -1
    )
    return top_shoes.select(
        "sale_month",
        "position",
        "search_term",
        "sales_count",
        F.when(listed_last_month, F.lag("position").over(shoe_window)).alias(
            "previous_position"
        ),
        F.row_number().over(shoe_window).alias("months_listed"),
    )


def _with_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn("sale_month", month_start("sold_date"))


def _with_price_gap(
    sales: DataFrame, baseline: DataFrame, match_keys: Sequence[str]
) -> DataFrame:
    """Add ``gap``, the relative difference from the monthly ``baseline`` mean by ``match_keys``."""
    join_keys = [*match_keys, "sale_month"]
    mean_prices = (
        _with_month(baseline)
        .groupBy(*join_keys)
        .agg(*alias_columns(usual=mean("sold_price").cast(PRICE)))
    )
    joined = join_lookup(
        _with_month(sales),
        measured(mean_prices),
        join_keys,
        "left",
        spread_by=["sale_key"],
    )
    return joined.withColumn("gap", relative_change("sold_price", "usual"))
