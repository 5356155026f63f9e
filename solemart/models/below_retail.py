"""Predict the probability that a shoe trades mostly below retail in the coming quarter.

Point-in-time features are computed for each shoe at the start of several quarters. A logistic
regression is trained on the earlier quarters, whose outcomes are known, and scores the latest.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.functions.dates import month_start
from solemart.models.features import hype, log_multiple
from solemart.models.regression import Regression, fit_regression
from solemart.operators.frames import union_all

_FEATURES = {
    "level": "level",
    "below_share": "below_share",
    "settled_level": "level * evidence / (evidence + 1)",
    "hype_to_lose": "past_hype - coming_hype",
    "level_at_risk": "level * (past_hype - coming_hype)",
    "recent_releases": "zeroifnull(releases)",
    "recent_posts": "log1p(zeroifnull(posts))",
    "recent_interest": "zeroifnull(interest) / 100",
}


def quarter_snapshots(
    activity: DataFrame, drops: DataFrame, start: date, lookback_quarters: int = 8
) -> DataFrame:
    """Build one row per shoe and ``quarter``, for ``start`` and ``lookback_quarters`` before it.

    ``activity`` is ``union_activity`` over enriched sales that have a premium. Features use only
    data from before the quarter, and shoes with no prior sales are excluded.
    ``fell_below`` is the label, and is null if the shoe had no sales in the quarter.
    """
    if start.day != 1:
        raise ValueError(
            f"A quarter starts on the first day of a month, not on {start}"
        )
    quarters = f"transform(sequence(0, {lookback_quarters}), back -> add_months(date'{start}', -3 * back))"
    months_before = "12 * (year(quarter) - year(month)) + month(quarter) - month(month)"
    # A month's total weight halves with each month of age and scales with sqrt(sales).
    weight = "IF(age > 0 AND sales > 0, (pow(0.5, age) + 1e-6) / sqrt(sales), NULL)"
    in_target_quarter = "FILTER (WHERE age BETWEEN -2 AND 0)"
    in_prior_quarter = "FILTER (WHERE age BETWEEN 1 AND 3)"
    aggregates = alias_columns(
        fell_below=f"2 * sum(below) {in_target_quarter} > nullif(sum(sales) {in_target_quarter}, 0)",
        evidence="sum(weight * sales)",
        level="tanh(sum(weight * multiples) / sum(weight * sales))",
        below_share="sum(weight * below) / sum(weight * sales)",
        past_hype="sum(weight * hype) / sum(weight * sales)",
        coming_hype=hype("datediff(quarter, max(first_release)) + 45"),
        releases=f"sum(releases) {in_prior_quarter}",
        posts=f"sum(posts) {in_prior_quarter}",
        interest=f"avg(interest) {in_prior_quarter}",
    )
    return (
        _aggregate_shoe_months(activity, drops)
        .withColumn("quarter", F.explode(F.expr(quarters)))
        .withColumn("age", F.expr(months_before))
        .withColumn("weight", F.expr(weight))
        .groupBy("shoe_key", "quarter")
        .agg(*aggregates)
        .filter("evidence IS NOT NULL")
        .select("shoe_key", "quarter", "fell_below", *alias_columns(**_FEATURES))
    )


def fit_risk_model(snapshots: DataFrame) -> Regression:
    """Fit a logistic regression on snapshots of completed quarters."""
    examples = snapshots.withColumn("label", F.expr("double(fell_below)")).dropna(
        subset="label"
    )
    return fit_regression(examples, list(_FEATURES), family="binomial")


def score_risk(model: Regression, snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's predicted ``risk``, from 0 to 1, with its actual outcome."""
    risk = F.round("prediction", 6).alias("risk")
    return model.transform(snapshots).select("shoe_key", "fell_below", risk)


def _aggregate_shoe_months(activity: DataFrame, drops: DataFrame) -> DataFrame:
    is_sale = F.isnotnull("sale_key")
    aggregates = alias_columns(
        sales="count(sale_key)",
        below="count_if(pct_premium < 0)",
        multiples=F.sum(F.when(is_sale, log_multiple("pct_premium"))),
        hype=F.sum(F.when(is_sale, hype("days_since_release"))),
        first_release="max(release_date)",
        releases="count(drop_key)",
        posts="count(post_key)",
        interest="avg(interest)",
    )
    releases = drops.selectExpr("shoe_key", "release_date AS day", "drop_key")
    month = month_start("day").alias("month")
    return union_all([activity, releases]).groupBy("shoe_key", month).agg(*aggregates)
