"""Price series per shoe. Sales are pre-aggregated by day or week to keep windows small."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.functions.dates import week_start

# Reset weights after this many half-lives to avoid overflow; 2**500 fits easily in a double.
_HALF_LIVES_PER_ERA = 500


def compute_weekly_ohlc(sales: DataFrame) -> DataFrame:
    """Compute open, high, low and close prices for every week from a shoe's first to last sale.

    Weeks without sales have a forward-filled close and null open, high and low prices.
    """
    ohlc_metrics = alias_columns(
        sales_count="count(*)",
        open_price="min_by(sold_price, place)",
        high_price="max(sold_price)",
        low_price="min(sold_price)",
        close_price="max_by(sold_price, place)",
    )
    # Pack (date, key) into one number: ordering by a struct would make Spark sort all the sales.
    sort_key = F.expr(f"decimal(unix_date(sold_date)) * {2**64} + sale_key")
    next_week = F.lead("week").over(Window.partitionBy("shoe_key").orderBy("week"))
    week_offset = F.expr(
        "explode(sequence(0, coalesce(int(datediff(next_week, week) / 7), 1) - 1))"
    )
    return (
        sales.withColumn("place", sort_key)
        .groupBy("shoe_key", week_start("sold_date").alias("week"))
        .agg(*ohlc_metrics)
        .withColumn("next_week", next_week)
        .withColumn("weeks_on", week_offset)
        .selectExpr(
            "shoe_key",
            "date_add(week, 7 * weeks_on) AS week_start",
            "IF(weeks_on = 0, sales_count, 0) AS sales_count",
            "IF(weeks_on = 0, open_price, NULL) AS open_price",
            "IF(weeks_on = 0, high_price, NULL) AS high_price",
            "IF(weeks_on = 0, low_price, NULL) AS low_price",
            "close_price",
        )
    )


def compute_price_ewma(sales: DataFrame, half_life_days: int = 14) -> DataFrame:
    """Compute the exponentially weighted moving average (EWMA) price per shoe and sale date.

    Giving later days exponentially larger weights reduces the EWMA to running sums. To avoid
    overflow, weights reset every era (500 half-lives) and the previous era's total is carried
    over. Older eras are ignored because their contribution is below double precision.
    """
    era_days = _HALF_LIVES_PER_ERA * half_life_days
    daily_totals = (
        sales.groupBy("shoe_key", "sold_date")
        .agg(F.count("*").alias("sales_count"), F.sum("sold_price").alias("turnover"))
        .selectExpr(
            "*",
            f"floor(unix_date(sold_date) / {era_days}) AS era",
            f"pow(2, pmod(unix_date(sold_date), {era_days}) / {half_life_days}) AS weight",
        )
        .repartition("shoe_key")
    )
    current_era_window = Window.partitionBy("shoe_key", "era").orderBy("sold_date")
    previous_era_window = (
        Window.partitionBy("shoe_key").orderBy("era").rangeBetween(-1, -1)
    )

    def sum_with_decay(column: str) -> Column:
        weighted_sum = F.expr(f"sum({column} * weight)")
        carryover = (
            F.zeroifnull(weighted_sum.over(previous_era_window))
            * 0.5**_HALF_LIVES_PER_ERA
        )
        return (weighted_sum.over(current_era_window) + carryover) / F.col("weight")

    effective_sales = sum_with_decay("sales_count")
    return daily_totals.select(
        "shoe_key",
        "sold_date",
        "sales_count",
        *alias_columns(
            smoothed_price=sum_with_decay("turnover") / effective_sales,
            effective_sales=effective_sales,
        ),
    )
