"""Test that the models score the expected rows, beat their baselines and avoid data leakage."""

from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest

from solemart.definitions import get_definition
from solemart.marts.queries import sales_enriched
from solemart.models import queries
from solemart.models.fair_price import FairPriceModel
from solemart.models.segments import compute_segment_centroids, segment_shoes
from solemart.models.regression import fit_regression
from solemart.operators.frames import run_concurrently
from solemart.schemas import WAREHOUSE_TABLES
from solemart.sources.dataset import table_path
from tests.support import assert_same_rows, make_df, open_dataset, run_sql, texts

# Maps each model to its prediction column and the SQL definition of its remaining columns.
EXPECTED = {
    "premium_forecast": ("predicted_premium", "forecast_weeks"),
    "sale_price_model": ("predicted_price", "held_out_sales"),
    "launch_premium_forecast": ("predicted_premium", "held_out_launches"),
    "below_retail_risk": ("risk", "quarter_outcomes"),
    "shoe_segments": ("segment", "segmented_shoes"),
}


def run_models(spark, data_dir, model_names=tuple(EXPECTED)):
    def run_model(name):
        return getattr(queries, name)(spark, data_dir).toArrow()

    return run_concurrently(
        spark, {name: partial(run_model, name) for name in model_names}
    )


def copy_warehouse_with_overrides(duck, output_dir, **overrides):
    """Copy the warehouse, replacing each table in `overrides` with the result of its SQL query."""
    for name in WAREHOUSE_TABLES:
        duck.sql(overrides.get(name, f"FROM {name}")).write_parquet(
            table_path(output_dir, name)
        )
    return str(output_dir)


def assert_expected_rows(results, data_dir):
    with open_dataset(data_dir) as duck:
        for name, result in results.items():
            prediction_col, definition_name = EXPECTED[name]
            expected = run_sql(duck, get_definition(definition_name))
            assert_same_rows(result, expected, ignore=[prediction_col])
            assert np.isfinite(result[prediction_col].to_numpy()).all()


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_models(spark, data_dir)


def to_float_arrays(table, *columns):
    return [np.array(table[name].to_pylist(), float) for name in columns]


def test_models_score_expected_rows(results, data_dir):
    assert_expected_rows(results, data_dir)


@pytest.mark.parametrize("dataset", ["awkward_dir", "empty_dir"])
def test_models_handle_edge_case_and_empty_datasets(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    if dataset == "awkward_dir":
        request.getfixturevalue("cluster_like")
    assert_expected_rows(run_models(spark, data_dir), data_dir)


def test_models_handle_empty_training_set(spark, duck, tmp_path):
    holdout_only_dir = copy_warehouse_with_overrides(
        duck, tmp_path, fact_sales="FROM fact_sales WHERE sold_date >= '2024-07-01'"
    )
    assert_expected_rows(run_models(spark, holdout_only_dir), holdout_only_dir)


@pytest.mark.parametrize(
    "name, baseline",
    [
        ("premium_forecast", "naive_premium"),
        ("launch_premium_forecast", "baseline_premium"),
    ],
)
def test_forecasts_beat_baselines(results, name, baseline):
    actual, predicted, baseline_premiums = to_float_arrays(
        results[name], "actual_premium", "predicted_premium", baseline
    )
    assert np.median(abs(predicted - actual)) < 0.9 * np.median(
        abs(baseline_premiums - actual)
    )


def test_fair_price_model_beats_median_price_baseline(results):
    columns = ("sold_price", "predicted_price", "baseline_price")
    actual, predicted, baseline = to_float_arrays(results["sale_price_model"], *columns)
    assert np.median(abs(predicted / actual - 1)) < 0.8 * np.median(
        abs(baseline / actual - 1)
    )


def test_reloaded_price_model_gives_same_predictions_including_unseen_shoes(
    spark, golden_dir, tmp_path
):
    sales = sales_enriched(spark, golden_dir)
    model = FairPriceModel.fit(sales.where("shoe_key <= 2"), date(2020, 5, 1))
    model.save(str(tmp_path))
    predictions = FairPriceModel.load(spark, str(tmp_path)).predict(sales).toArrow()
    assert_same_rows(predictions, model.predict(sales))
    assert all(price > 0 for price in predictions["predicted_price"].to_pylist())


def test_risk_scores_have_high_auc_and_are_calibrated(results):
    labels, risk = to_float_arrays(results["below_retail_risk"], "fell_below", "risk")
    assert np.greater.outer(risk[labels == 1], risk[labels == 0]).mean() > 0.88
    assert (
        risk.min() >= 0 and risk.max() <= 1 and abs(risk.mean() - labels.mean()) < 0.1
    )


@pytest.mark.parametrize(
    "cutoff, names",
    [
        ("2024-07-01", ["premium_forecast", "sale_price_model", "below_retail_risk"]),
        ("2024-01-01", ["launch_premium_forecast"]),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, duck, tmp_path, results, cutoff, names
):
    overrides = {"fact_sales": f"""SELECT * REPLACE (
            IF(sold_date >= '{cutoff}', 3 * sold_price, sold_price)::DECIMAL(10, 2) AS sold_price
        ) FROM fact_sales"""}
    if "premium_forecast" in names:
        overrides["fact_social_posts"] = (
            f"FROM fact_social_posts WHERE created_utc < '{cutoff}'"
        )
        overrides["fact_search_interest"] = (
            f"FROM fact_search_interest WHERE point_date < '{cutoff}'"
        )

    def get_predictions(name, result):
        pdf = result.to_pandas()
        if "week_start" in pdf:
            pdf = pdf[pdf.week_start.astype(str) == cutoff]
        return pdf.set_index(pdf.columns[0])[EXPECTED[name][0]].sort_index()

    modified_dir = copy_warehouse_with_overrides(duck, tmp_path, **overrides)
    for name, modified_result in run_models(spark, modified_dir, names).items():
        assert len(get_predictions(name, modified_result))
        pd.testing.assert_series_equal(
            get_predictions(name, modified_result),
            get_predictions(name, results[name]),
            rtol=1e-8,
        )


def test_segments_are_compact_converged_and_ordered_by_premium(results):
    columns = ("segment", "avg_pct_premium", "premium_volatility", "sales_count")
    segment, premium, volatility, sales = to_float_arrays(
        results["shoe_segments"], *columns
    )
    features = np.column_stack([premium, volatility, np.log(sales)])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (distances.argmin(axis=1) == segment).mean() >= 0.98
    assert ((features - centroids[segment.astype(int)]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, kinds):
    premiums = [0] * 60 + list(range(kinds))
    performance = make_df(
        spark,
        "shoe_key bigint, sales_count bigint, avg_pct_premium int, premium_volatility int",
        [(key, 10, premium, 1) for key, premium in enumerate(premiums)],
    )
    centroids = compute_segment_centroids(segment_shoes(performance))
    assert texts(centroids, "segment", "avg_pct_premium") == [
        (i, i) for i in range(kinds)
    ]


def test_regression_fits_per_category_effects_at_high_cardinality(spark, cluster_like):
    train_df = spark.range(5000).selectExpr(
        "'Brand ' || id AS brand",
        "double(id % 7) AS label",
        "100D AS weight",
        "id % 2 AS odd",
    )
    model = fit_regression(train_df, ["odd"], ["brand"])
    predictions = model.transform(
        train_df.selectExpr("upper(brand) AS brand", "label", "odd")
    )
    assert predictions.where("abs(prediction - label) > 0.05").isEmpty()


@pytest.mark.parametrize(
    ("name", "actual", "baseline"),
    [
        ("premium_forecast", "actual_premium", "naive_premium"),
        ("launch_premium_forecast", "actual_premium", "baseline_premium"),
        ("sale_price_model", "sold_price", "baseline_price"),
    ],
)
def test_models_beat_baselines_with_earlier_cutoff(
    spark, data_dir, name, actual, baseline
):
    result = (
        getattr(queries, name)(spark, data_dir, cutoff=date(2023, 7, 3))
        .toArrow()
        .to_pydict()
    )
    model_error, baseline_error = (
        np.median(
            np.abs(
                np.array(result[prediction_col], float)
                - np.array(result[actual], float)
            )
        )
        for prediction_col in (EXPECTED[name][0], baseline)
    )
    assert model_error < baseline_error
