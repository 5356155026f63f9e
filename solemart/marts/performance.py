"""Shoe performance mart: premium level and volatility per shoe."""

from pyspark.sql import DataFrame

from solemart.functions.columns import alias_columns
from solemart.functions.figures import from_basis_points, to_basis_points, weighted_mean
from solemart.marts.enriched import with_premiums
from solemart.operators.dedup import prefilter_for_join
from solemart.operators.frames import union_all
from solemart.operators.quantiles import with_cumulative_counts, median
from solemart.operators.sizes import (
    broadcast_if_small,
    repartition_by_keys,
    fits_broadcast,
    estimate_task_count,
)
from solemart.schemas import FRACTION, PRICE, PRICE_DIFFERENCE
from solemart.sources.scratch import materialize
from solemart.sources.tables import KeyedTable


def build_shoe_performance(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate staged sales into one row per shoe: volume, mean price and premium metrics.

    Every metric can be derived from sale counts per shoe and price. Pre-aggregating avoids
    shuffling or joining individual sales, and the exact median of a high-volume shoe only
    has to sort its distinct prices.
    """
    price_counts = sales.groupBy("shoe_key", "sold_price").count()
    if not fits_broadcast(sales):
        price_counts = repartition_by_keys(
            price_counts, ["shoe_key"], estimate_task_count(sales)
        )
    premiums = with_premiums(price_counts.join(broadcast_if_small(catalog), "shoe_key"))
    premiums = premiums.withColumn("points", to_basis_points("pct_premium"))
    distribution = with_cumulative_counts(
        premiums, ["shoe_key"], "pct_premium", point_sum="sum(points * count)"
    )
    variance = "sum(count * pow(points - point_sum / group_count, 2)) / sum(count)"
    return distribution.groupBy("shoe_key", "search_term", "brand", "model_name").agg(
        *alias_columns(
            sales_count="sum(count)",
            avg_sold_price=weighted_mean("sold_price", "count").cast(PRICE),
            avg_absolute_premium=weighted_mean("absolute_premium", "count").cast(
                PRICE_DIFFERENCE
            ),
            avg_pct_premium=weighted_mean("pct_premium", "count").cast(FRACTION),
            median_pct_premium=median("pct_premium").cast(FRACTION),
            peak_pct_premium="max(pct_premium)",
            premium_volatility=from_basis_points(f"sqrt({variance})"),
        )
    )


def refresh_performance(
    mart: KeyedTable,
    sales: DataFrame,
    catalog: DataFrame,
    new_sales: DataFrame,
    new_releases: DataFrame,
) -> DataFrame:
    """Recompute and upsert only the shoes with new sales or a new earliest release.

    ``sales`` and ``catalog`` must include the new records. Rows are replaced, not incremented, so
    the refresh is idempotent and safe to retry. Returns the upserted shoes, with their
    ``new_sales``, ``new_release`` and a ``change`` of "inserted" or "updated".
    """
    repriced_shoes = catalog.join(
        new_releases, ["shoe_key", "release_date"], "left_semi"
    )
    change_events = union_all(
        df.selectExpr("shoe_key", f"{is_sale} AS is_sale")
        for df, is_sale in ((new_sales, True), (repriced_shoes, False))
    )
    change_aggs = alias_columns(
        new_sales="count_if(is_sale)", new_release="bool_or(NOT is_sale)"
    )
    affected_shoes = materialize(
        change_events.groupBy("shoe_key").agg(*change_aggs), "touched-shoes"
    )

    existing_shoes = mart.read().selectExpr("shoe_key", "'updated' AS change")
    candidate_sales = prefilter_for_join(sales, affected_shoes, ["shoe_key"])
    upserted = mart.upsert(
        build_shoe_performance(
            candidate_sales, catalog.join(affected_shoes, "shoe_key", "left_semi")
        )
    )
    return (
        affected_shoes.join(upserted, "shoe_key", "left_semi")
        .join(existing_shoes, "shoe_key", "left")
        .fillna({"change": "inserted"})
    )
