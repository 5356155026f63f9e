"""Realized premiums per release and the effect of restocks on resale prices.

Releases are matched to sales using a daily timeline per shoe, which avoids a many-to-many join
for shoes with many releases and sales.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.functions.figures import mean, safe_divide, relative_change
from solemart.operators.frames import union_all
from solemart.operators.joins import join_lookup
from solemart.schemas import FRACTION, PRICE


def with_latest_release(sales: DataFrame, drops: DataFrame) -> DataFrame:
    """Add the ``drop_key`` and ``retail_price`` of the shoe's latest release as of the sale date.

    Sales before a shoe's first release are excluded.
    """
    join_keys = ["shoe_key", "sold_date"]
    releases = drops.withColumnRenamed("release_date", "sold_date")
    release_struct = F.expr("nvl2(drop_key, struct(drop_key, retail_price), NULL)")
    shoe_window = Window.partitionBy("shoe_key").orderBy("sold_date")
    effective_releases = (
        union_all([sales.select(*join_keys), releases])
        .groupBy(*join_keys)
        .agg(
            *alias_columns(
                drop_key="max(drop_key)", retail_price="max_by(retail_price, drop_key)"
            )
        )
        .withColumn(
            "latest", F.last(release_struct, ignorenulls=True).over(shoe_window)
        )
        .filter("latest IS NOT NULL")
        .select(*join_keys, "latest.*")
    )
    return join_lookup(sales, effective_releases, join_keys, spread_by=["sale_key"])


def compute_realized_premiums(sales: DataFrame, drops: DataFrame) -> DataFrame:
    """Compute each release's premium over its retail price, using sales until the next release."""
    metrics = alias_columns(
        sales_count="count(*)",
        avg_pct_premium=mean("premium").cast(FRACTION),
        peak_pct_premium="max(premium)",
    )
    realized_premiums = (
        with_latest_release(sales, drops)
        .withColumn("premium", relative_change("sold_price", "retail_price"))
        .groupBy("drop_key")
        .agg(*metrics)
    )
    next_date = (
        F.lead("release_date").over(_release_window()).alias("next_release_date")
    )
    return (
        drops.select("drop_key", "shoe_key", "release_date", next_date, "retail_price")
        .join(realized_premiums, "drop_key", "left")
        .fillna({"sales_count": 0})
    )


def compute_restock_effects(
    sales: DataFrame, drops: DataFrame, days: int = 30
) -> DataFrame:
    """Compare sales volume and mean price in the ``days`` before and after each restock.

    A restock is any release after a shoe's first.
    """
    restocks = (
        drops.withColumn("number", F.row_number().over(_release_window()))
        .filter("number > 1")
        .withColumn("day", F.unix_date("release_date"))
    )
    restocked_shoes = restocks.select("shoe_key").distinct()
    daily_totals = (
        join_lookup(
            sales, restocked_shoes, ["shoe_key"], "left_semi", spread_by=["sale_key"]
        )
        .groupBy("shoe_key", F.unix_date("sold_date").alias("day"))
        .agg(*alias_columns(sales="count(*)", turnover="sum(sold_price)"))
    )

    def count_sales(window: WindowSpec) -> Column:
        return F.zeroifnull(F.sum("sales").over(window))

    def compute_mean_price(window: WindowSpec) -> Column:
        return safe_divide(F.sum("turnover").over(window), count_sales(window)).cast(
            PRICE
        )

    shoe_window = Window.partitionBy("shoe_key").orderBy("day")
    before_window = shoe_window.rangeBetween(-days, -1)
    after_window = shoe_window.rangeBetween(0, days - 1)
    metrics = alias_columns(
        sales_before=count_sales(before_window),
        sales_after=count_sales(after_window),
        price_before=compute_mean_price(before_window),
        price_after=compute_mean_price(after_window),
    )
    return (
        union_all([restocks, daily_totals])
        .select("drop_key", "shoe_key", "release_date", *metrics)
        .filter("drop_key IS NOT NULL")
        .withColumn("price_change", relative_change("price_after", "price_before"))
    )


def _release_window() -> WindowSpec:
    return Window.partitionBy("shoe_key").orderBy("release_date", "drop_key")
