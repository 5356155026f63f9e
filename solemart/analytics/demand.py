"""Demand analytics combining sales, forum activity and search interest.

The fact tables are unioned and aggregated by shoe and day or week instead of joined to each other.
This avoids join fan-out and bounds each shoe's row count by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from solemart.functions.columns import alias_columns
from solemart.functions.dates import month_start, week_start
from solemart.functions.figures import mean
from solemart.operators.frames import union_all
from solemart.operators.joins import join_lookup
from solemart.schemas import PRICE

LAGS = (-14, -7, 0, 7, 14, 21, 28)
INTEREST_LOOKBACK_DAYS = 14
POST_LOOKBACK_DAYS = 7


def union_activity(
    sales: DataFrame, posts: DataFrame, interest: DataFrame
) -> DataFrame:
    """Union sales (all columns), staged posts and interest points with a common ``day`` column."""
    return union_all(
        [
            sales.withColumnRenamed("sold_date", "day"),
            posts.selectExpr("shoe_key", "created_date AS day", "post_key", "score"),
            interest.selectExpr(
                "shoe_key", "point_date AS day", "interest_key", "interest"
            ),
        ]
    )


def aggregate_weekly_activity(activity: DataFrame, shoes: DataFrame) -> DataFrame:
    """Aggregate sales, posts and interest from ``union_activity`` by known shoe and active week."""
    metrics = {
        "sales_count": "count(sale_key)",
        "avg_sold_price": mean("sold_price").cast(PRICE),
        "post_count": "count(post_key)",
        "total_score": "zeroifnull(sum(score))",
        "avg_interest": mean("interest").cast(DecimalType(7, 2)),
    }
    return (
        activity.groupBy("shoe_key", week_start("day").alias("week_start"))
        .agg(*alias_columns(**metrics))
        .join(shoes, "shoe_key")
        .select("shoe_key", "week_start", "search_term", *metrics)
    )


def with_prior_demand(
    sales: DataFrame, posts: DataFrame, interest: DataFrame
) -> DataFrame:
    """Return each sale with the latest interest (prior 14 days) and post totals (prior 7 days)."""
    daily_metrics = alias_columns(
        sales="count(sale_key)",
        posts="count(post_key)",
        score="sum(score)",
        interest="min_by(interest, interest_key)",
    )
    daily_totals = (
        union_activity(sales, posts, interest)
        .groupBy("shoe_key", "day")
        .agg(*daily_metrics)
    )

    shoe_window = Window.partitionBy("shoe_key").orderBy(F.unix_date("day"))
    prior_window = shoe_window.rangeBetween(Window.unboundedPreceding, -1)
    post_window = shoe_window.rangeBetween(-POST_LOOKBACK_DAYS, -1)
    last_interest_date = F.expr("max(nvl2(interest, day, NULL))").over(prior_window)
    is_fresh = F.datediff("day", last_interest_date) <= INTEREST_LOOKBACK_DAYS
    signals = {
        "interest_date": F.when(is_fresh, last_interest_date),
        "interest": F.when(
            is_fresh, F.last("interest", ignorenulls=True).over(prior_window)
        ),
        "posts_7d": F.zeroifnull(F.sum("posts").over(post_window)),
        "score_7d": F.zeroifnull(F.sum("score").over(post_window)),
    }
    demand = daily_totals.select(
        "shoe_key", "sales", *alias_columns(sold_date="day", **signals)
    ).filter("sales > 0")
    joined = join_lookup(
        sales, demand, ["shoe_key", "sold_date"], spread_by=["sale_key"]
    )
    return joined.select("sale_key", "shoe_key", "sold_date", "sold_price", *signals)


def compute_lagged_correlations(
    sales: DataFrame,
    interest: DataFrame,
    lags: Sequence[int] = LAGS,
    min_pairs: int = 30,
) -> DataFrame:
    """Compute the Pearson correlation of interest with sales ``lag`` days later, by shoe and lag.

    Days without sales count as 0 within the overall sales date range; days outside it are
    unobserved and excluded. In the expressions, x is interest and y is the sales count. Their
    sums are integers, so zero variance is detected exactly.
    """
    sale_events = sales.selectExpr(
        "shoe_key", "unix_date(sold_date) AS day", "1 AS sale"
    )
    points = interest.selectExpr(
        "shoe_key", "unix_date(point_date) AS day", "int(interest) AS x"
    )
    first_day, last_day = sale_events.agg(F.min("day"), F.max("day")).first()
    daily_totals = (
        union_all([sale_events, points])
        .groupBy("shoe_key", "day")
        .agg(
            *alias_columns(
                sales="count(sale)", points="count(x)", x="sum(x)", xx="sum(x * x)"
            )
        )
    )

    shoe_window = Window.partitionBy("shoe_key").orderBy("day")
    lagged_sales = (
        F.zeroifnull(F.sum("sales").over(shoe_window.rangeBetween(lag, lag)))
        for lag in lags
    )
    pairs = (
        daily_totals.withColumn(
            "by_lag", F.map_from_arrays(F.lit(list(lags)), F.array(*lagged_sales))
        )
        .filter("points > 0")
        .selectExpr("*", "explode(by_lag) AS (lag_days, y)")
        .filter(F.expr("day + lag_days").between(first_day, last_day))
    )

    terms = {"n": "points", "x": "x", "xx": "xx", "y": "points * y", "xy": "x * y"}
    sums = {name: f"double(sum({term}))" for name, term in terms.items()}
    correlation = F.expr(
        "try_divide(n * xy - x * y, sqrt((n * xx - x * x) * (n * yy - y * y)))"
    )
    return (
        pairs.groupBy("shoe_key", "lag_days")
        .agg(*alias_columns(**sums, yy="sum(points * pow(y, 2))"))
        .filter(F.col("n") >= min_pairs)
        .select(
            "shoe_key",
            "lag_days",
            *alias_columns(
                pair_count="bigint(n)", correlation=correlation.cast(DecimalType(5, 4))
            ),
        )
    )


def aggregate_monthly_engagement(posts: DataFrame, shoes: DataFrame) -> DataFrame:
    """Aggregate engagement by known shoe, month and forum, including the top-scoring post."""
    metrics = {
        "post_count": "count(*)",
        "total_score": "sum(score)",
        "total_comments": "sum(num_comments)",
        # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
        "active_days": "bit_count(bit_or(shiftleft(1L, dayofmonth(created_date))))",
        # Bitwise NOT reverses the sort order, so the final tiebreaker is the lowest post_key.
        "top_post_id": "max_by(source_post_id, struct(score, num_comments, ~post_key))",
    }
    return (
        posts.fillna({"subreddit": "unknown"})
        .groupBy(
            "shoe_key", month_start("created_date").alias("post_month"), "subreddit"
        )
        .agg(*alias_columns(**metrics))
        .join(shoes, "shoe_key")
        .select("shoe_key", "post_month", "subreddit", "search_term", *metrics)
    )
