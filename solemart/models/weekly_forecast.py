"""Forecast a shoe's premium one week ahead.

The forecast starts from the shoe's recent level, an exponentially weighted average of prior
weeks. A regression then adjusts it for momentum, hype decay since those weeks, and forum and
search activity.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.functions.dates import week_start
from solemart.functions.figures import mean
from solemart.models.features import clamp, hype, log_multiple
from solemart.models.regression import Regression, fit_regression
from solemart.schemas import FRACTION

_FEATURES = {
    "last_gap": "last_multiple - level",
    "long_run_gap": "long_run - level",
    "hype_lost": "hype_lost",
    "scarce_hype_lost": "IF(is_scarce, hype_lost, 0)",
    "level_at_risk": "level * hype_lost",
    "recent_posts": "log1p(posts_last_week)",
    "post_surge": "log1p(posts_last_week) - log1p(posts_last_month / 4)",
    "interest_surge": "zeroifnull(interest_last_week - interest_last_month) / 100",
}
_WEEK_COLUMNS = ("shoe_key", "week_start", "actual_premium", "naive_premium")

# The level's lookback, in weeks with sales, and the weight decay applied per week.
_LEVEL_WEEKS = 8
_DECAY_FACTOR = 0.7
# Clamp weekly residuals to this log ratio so that outlier prices do not dominate the fit.
_MAX_RESIDUAL = 0.2


def weekly_features(activity: DataFrame) -> DataFrame:
    """Build one row per shoe and week with sales, excluding the shoe's first such week.

    ``activity`` is ``union_activity`` over enriched sales that have a premium. Except for
    ``actual_premium``, each row uses only data from before its week.
    """
    shoe_window = Window.partitionBy("shoe_key").orderBy("week_start")

    def decayed_sum(expr: str) -> Column:
        lags = range(1, _LEVEL_WEEKS + 1)
        lagged_terms = (
            F.expr(f"lag({expr} * pow({_DECAY_FACTOR}, {lag}), {lag}, 0)")
            for lag in lags
        )
        return sum(term.over(shoe_window) for term in lagged_terms)

    current_week_columns = {
        "multiple": log_multiple("actual_premium"),
        "hype": hype("datediff(week_start, release_date)"),
        "trust": F.sqrt("sales"),
    }
    total_weight = decayed_sum("trust")
    lagged_columns = {
        "naive_premium": F.lag("actual_premium").over(shoe_window),
        "last_multiple": F.lag("multiple").over(shoe_window),
        "long_run": F.avg("multiple").over(
            shoe_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "level": F.try_divide(decayed_sum("trust * multiple"), total_weight),
        "hype_lost": F.try_divide(decayed_sum("trust * hype"), total_weight)
        - F.col("hype"),
    }
    return (
        _aggregate_weekly_demand(activity)
        .filter("sales > 0")
        .withColumns(current_week_columns)
        .withColumns(lagged_columns)
        .filter("naive_premium IS NOT NULL")
        .select(*_WEEK_COLUMNS, "level", *alias_columns(**_FEATURES))
    )


def fit_forecast_model(features: DataFrame) -> Regression:
    """Fit each week's deviation from the recent level on historical ``weekly_features`` rows."""
    residual = clamp(log_multiple("actual_premium") - F.col("level"), _MAX_RESIDUAL)
    return fit_regression(features.withColumn("label", residual), list(_FEATURES))


def forecast(model: Regression, features: DataFrame) -> DataFrame:
    """Return each week's predicted, actual and naive (previous week with sales) premiums."""
    predicted = F.expm1(F.col("level") + clamp(F.col("prediction"), _MAX_RESIDUAL))
    return model.transform(features).select(
        *_WEEK_COLUMNS, *alias_columns(predicted_premium=F.round(predicted, 6))
    )


def _aggregate_weekly_demand(activity: DataFrame) -> DataFrame:
    aggregates = alias_columns(
        actual_premium=mean("pct_premium").cast(FRACTION),
        sales="count(sale_key)",
        release_date="max(release_date)",
        is_scarce="bool_or(release_type <> 'general')",
        posts="count(post_key)",
        interest="avg(interest)",
    )
    date_window = Window.partitionBy("shoe_key").orderBy(F.unix_date("week_start"))
    last_week = date_window.rangeBetween(-7, -1)
    last_month = date_window.rangeBetween(-28, -1)
    demand_columns = {
        "posts_last_week": F.zeroifnull(F.sum("posts").over(last_week)),
        "posts_last_month": F.zeroifnull(F.sum("posts").over(last_month)),
        "interest_last_week": F.avg("interest").over(last_week),
        "interest_last_month": F.avg("interest").over(last_month),
    }
    weekly_df = activity.groupBy("shoe_key", week_start("day").alias("week_start")).agg(
        *aggregates
    )
    return weekly_df.withColumns(demand_columns)
