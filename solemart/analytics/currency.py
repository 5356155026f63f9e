"""USD conversion of prices and premiums, using the exchange rate as of each sale date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.market import HOME_CURRENCY
from solemart.operators.frames import union_all
from solemart.operators.joins import join_lookup
from solemart.operators.sizes import measured

_RATE_JOIN_KEYS = ["currency", "sold_date"]


def get_daily_rates(quotes: DataFrame) -> DataFrame:
    """Return the last positive quote received for each currency and day."""
    grouped_quotes = quotes.filter("units_per_usd > 0").groupBy("currency", "rate_date")
    return grouped_quotes.agg(
        *alias_columns(units_per_usd="max_by(units_per_usd, rate_id)")
    )


def get_effective_rates(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the latest rate as of each sale date per foreign currency, with no staleness limit.

    Sale dates and rates are unioned into one window partition per currency, whose size is bounded
    by the date range.
    """
    foreign_sale_dates = (
        sales.filter(F.col("currency") != HOME_CURRENCY)
        .select(*_RATE_JOIN_KEYS)
        .distinct()
    )
    rate_events = rates.selectExpr(
        "currency", "rate_date AS sold_date", "struct(rate_date, units_per_usd) AS rate"
    )
    currency_window = Window.partitionBy("currency").orderBy("sold_date")
    return (
        union_all([foreign_sale_dates, rate_events])
        .withColumn("in_force", F.max("rate").over(currency_window))
        .filter("rate IS NULL AND in_force IS NOT NULL")
        .select(*_RATE_JOIN_KEYS, "in_force.*")
    )


def convert_to_usd(enriched: DataFrame, effective_rates: DataFrame) -> DataFrame:
    """Add each sale's rate, ``usd_price`` and ``usd_pct_premium``; null where there is no rate.

    Retail prices are assumed to be in USD. The premium uses the USD price rounded to the cent.
    """
    rate_sql = (
        f"IF(currency = '{HOME_CURRENCY}', cast(1 AS decimal(12, 6)), units_per_usd)"
    )
    premium_sql = "cast(usd_price - retail_price AS decimal(22, 6))"
    return (
        join_lookup(
            enriched,
            measured(effective_rates),
            _RATE_JOIN_KEYS,
            "left",
            spread_by=["sale_key"],
        )
        .withColumn("units_per_usd", F.expr(rate_sql))
        .withColumn(
            "usd_price", F.expr("sold_price / units_per_usd").cast("decimal(18, 2)")
        )
        .withColumn(
            "usd_pct_premium",
            F.expr(f"try_divide({premium_sql}, retail_price)").cast("decimal(22, 4)"),
        )
    )
