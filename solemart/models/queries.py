"""Built-in backtests that train on data before a cutoff and predict the holdout period.

Models, predictions and scores are written to a new ``folder``, in scratch space by default.
"""

from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.analytics.demand import union_activity
from solemart.marts.enriched import enrich_sales, filter_sales_with_premium
from solemart.marts.models import Models
from solemart.marts.staging import filter_home_geo, filter_home_currency
from solemart.models import below_retail, launch, segments, weekly_forecast
from solemart.models.evaluation import HOLDOUT_START, Backtest, median_absolute_error
from solemart.models.fair_price import (
    PRICING_COLUMNS,
    FairPriceModel,
    with_median_baseline,
)
from solemart.models.regression import Regression
from solemart.operators.quantiles import median, cumulative_value_counts
from solemart.schemas import FRACTION
from solemart.sources.scratch import materialize


def premium_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    folder: str | None = None,
) -> DataFrame:
    """Forecast each shoe's premium one week ahead, for weeks starting on or after ``cutoff``."""
    backtest = Backtest(spark, "premium-forecast", folder)
    activity = _build_activity(Models.of_dataset(spark, data_dir))
    features = materialize(weekly_forecast.weekly_features(activity), "weekly-features")
    train_df = features.filter(F.col("week_start") <= cutoff - timedelta(weeks=1))
    holdout_df = features.filter(F.col("week_start") >= cutoff)

    weekly_forecast.fit_forecast_model(train_df).save(backtest.model_dir)
    return backtest.report(
        weekly_forecast.forecast(
            Regression.load(spark, backtest.model_dir), holdout_df
        ),
        model_error=median_absolute_error("predicted_premium - actual_premium"),
        naive_error=median_absolute_error("naive_premium - actual_premium"),
    )


def sale_price_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    folder: str | None = None,
) -> DataFrame:
    """Estimate a fair price and a median baseline for each dollar sale from ``cutoff`` on."""
    backtest = Backtest(spark, "sale-price-model", folder)
    models = Models.of_dataset(spark, data_dir)
    sales = enrich_sales(filter_home_currency(models.stg_sales), models.catalog)
    sales = materialize(sales.select(*PRICING_COLUMNS), "dollar-sales")
    train_df = sales.filter(F.col("sold_date") < cutoff)
    holdout_df = sales.filter(F.col("sold_date") >= cutoff)

    model = FairPriceModel.fit(train_df, cutoff)
    model.save(backtest.model_dir)
    predictions = with_median_baseline(model.predict(holdout_df), train_df)
    return backtest.report(
        predictions.select(
            "sale_key", "shoe_key", "sold_price", "baseline_price", "predicted_price"
        ),
        model_error=median_absolute_error("predicted_price / sold_price - 1"),
        baseline_error=median_absolute_error("baseline_price / sold_price - 1"),
    )


def launch_premium_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 1, 1),
    folder: str | None = None,
) -> DataFrame:
    """Predict the first-month premium of shoes released on or after ``cutoff``.

    Trains on shoes released more than ``LAUNCH_DAYS`` days before ``cutoff`` and uses their
    median launch premium as the baseline. Returns no rows if there are no such shoes.
    """
    models = Models.of_dataset(spark, data_dir)
    features = launch.launch_features(models.catalog, *_get_demand_signals(models))
    labels = launch.launch_premiums(models.int_sales_enriched)
    launches = materialize(features.join(labels, "shoe_key"), "launches")
    train_df = launches.filter(
        F.col("release_date") < cutoff - timedelta(days=launch.LAUNCH_DAYS)
    )
    holdout_df = launches.filter(F.col("release_date") >= cutoff)

    median_premium = (
        cumulative_value_counts(train_df, [], "actual_premium")
        .agg(median("actual_premium"))
        .first()[0]
    )
    premium_columns = ("actual_premium", "baseline_premium", "predicted_premium")
    predictions = (
        launch.predict_launch_premium(launch.fit_launch_model(train_df), holdout_df)
        .withColumn("baseline_premium", F.lit(median_premium).cast(FRACTION))
        .filter("baseline_premium IS NOT NULL")
        .select("shoe_key", "release_date", *premium_columns)
    )
    return Backtest(spark, "launch-premium-forecast", folder).report(
        predictions,
        model_error=median_absolute_error("predicted_premium - actual_premium"),
        baseline_error=median_absolute_error("baseline_premium - actual_premium"),
    )


def below_retail_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    folder: str | None = None,
) -> DataFrame:
    """Predict each shoe's risk of trading mostly below retail in the quarter from ``cutoff``."""
    models = Models.of_dataset(spark, data_dir)
    snapshots = below_retail.quarter_snapshots(
        _build_activity(models), models.stg_drops, cutoff
    )
    snapshots = materialize(
        snapshots.filter("fell_below IS NOT NULL"), "quarter-snapshots"
    )

    model = below_retail.fit_risk_model(snapshots.filter(F.col("quarter") < cutoff))
    predictions = below_retail.score_risk(
        model, snapshots.filter(F.col("quarter") == cutoff)
    )
    labeled_df = predictions.withColumn("label", F.expr("double(fell_below)"))
    area_under_roc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
        labeled_df
    )
    return Backtest(spark, "below-retail-risk", folder).report(
        predictions,
        area_under_roc=F.lit(area_under_roc),
        mean_risk="avg(risk)",
        share_fell="avg(int(fell_below))",
    )


def shoe_segments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster traded shoes into five segments and save each segment's centroid and size."""
    shoes = segments.segment_shoes(
        Models.of_dataset(spark, data_dir).mart_shoe_performance
    )
    Backtest(spark, "shoe-segments", folder).save_table(
        "centres", segments.compute_segment_centroids(shoes)
    )
    return shoes.select("shoe_key", *segments.METRIC_COLUMNS, "segment")


def _get_demand_signals(models: Models) -> tuple[DataFrame, DataFrame]:
    return models.stg_social_posts, filter_home_geo(models.stg_search_interest)


def _build_activity(models: Models) -> DataFrame:
    return union_activity(
        filter_sales_with_premium(models.int_sales_enriched),
        *_get_demand_signals(models)
    )
