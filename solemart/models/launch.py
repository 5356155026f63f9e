"""Predict a shoe's first-month premium before it has any sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.marts.enriched import filter_sales_with_premium
from solemart.models.features import clamp, log_multiple
from solemart.models.regression import Regression, fit_regression
from solemart.operators.frames import union_all
from solemart.operators.joins import join_lookup
from solemart.operators.quantiles import median, cumulative_value_counts
from solemart.schemas import FRACTION

LAUNCH_DAYS = 30

_NUMERIC_FEATURES = ("log_retail", "early_posts", "early_interest")
_CATEGORICAL_FEATURES = ("brand", "release_type")

# Upper bound on the log ratio of any two prices.
_MAX_LOG_MULTIPLE = 24


def launch_premiums(enriched_sales: DataFrame) -> DataFrame:
    """Compute each shoe's ``actual_premium``: the median over its first 30 days."""
    launch_sales = filter_sales_with_premium(enriched_sales).filter(
        F.col("days_since_release").between(0, LAUNCH_DAYS - 1)
    )
    return (
        cumulative_value_counts(launch_sales, ["shoe_key"], "pct_premium")
        .groupBy("shoe_key")
        .agg(median("pct_premium").cast(FRACTION).alias("actual_premium"))
    )


def launch_features(
    catalog: DataFrame, posts: DataFrame, interest: DataFrame
) -> DataFrame:
    """Build features for each released shoe as of the day before its first release."""
    released_shoes = catalog.filter("release_date IS NOT NULL").selectExpr(
        "shoe_key",
        "release_date",
        *_CATEGORICAL_FEATURES,
        "ln(retail_price) AS log_retail"
    )
    signals = union_all(
        [
            posts.selectExpr("shoe_key", "created_date AS day", "post_key"),
            interest.selectExpr("shoe_key", "point_date AS day", "interest"),
        ]
    )
    prerelease_demand = (
        join_lookup(
            signals, released_shoes, ["shoe_key"], spread_by=["day", "post_key"]
        )
        .filter("day < release_date")
        .groupBy("shoe_key")
        .agg(
            *alias_columns(
                early_posts="log1p(count(post_key))",
                early_interest="avg(interest) / 100",
            )
        )
    )
    return released_shoes.join(prerelease_demand, "shoe_key", "left").fillna(
        0, list(_NUMERIC_FEATURES)
    )


def fit_launch_model(launches: DataFrame) -> Regression:
    """Fit a regression on ``launch_features`` rows labeled with ``actual_premium``."""
    examples = launches.withColumn("label", log_multiple("actual_premium"))
    return fit_regression(examples, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES)


def predict_launch_premium(model: Regression, features: DataFrame) -> DataFrame:
    """Add ``predicted_premium`` to rows of ``launch_features``."""
    predicted = F.round(F.expm1(clamp(F.col("prediction"), _MAX_LOG_MULTIPLE)), 6)
    return model.transform(features).select(
        *features.columns, predicted.alias("predicted_premium")
    )
