"""Test the marts and the dashboard against hand-calculated values."""

from datetime import date

import pytest

from solemart.marts.models import Models
from solemart.marts.trajectory import build_price_trajectory, refresh_trajectory
from solemart.plans.build import build_marts
from solemart.reports import queries as reports
from solemart.reports import shoe
from solemart.reports.dashboard import Dashboard
from solemart.sources.tables import KeyedTable
from solemart.warehouse.store import Warehouse
from tests.support import assert_same_rows, make_df, records, texts


@pytest.fixture(scope="module")
def models(spark, golden_dir):
    return Models.of_dataset(spark, golden_dir)


@pytest.fixture(scope="module")
def dashboard(spark, golden_dir, tmp_path_factory):
    warehouse_dir, analytics_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("w", "a")
    )
    Warehouse.copy_of(spark, golden_dir, warehouse_dir)
    assert build_marts(spark, warehouse_dir, analytics_dir).passed
    return Dashboard(spark, warehouse_dir, analytics_dir)


def collect_column_as_strings(df, column):
    return [str(row[column]) for row in records(df)]


def test_premiums_are_measured_against_first_release(models):
    columns = ("sale_key", "days_since_release", "absolute_premium", "pct_premium")
    assert texts(models.int_sales_enriched, *columns) == [
        (1, 10, "50.00", "0.5000"),
        (2, 93, "100.00", "1.0000"),
        (3, 94, "200.00", "2.0000"),
        (4, 100, "200.00", "2.0000"),
        (5, 100, "-20.00", "-0.2000"),
        (7, -2, "0.04", "0.0003"),
        (8, 1, "0.00", "0.0000"),
        (9, None, None, None),
        (10, 17, "50.00", None),
    ]


def test_shoe_performance(models):
    assert texts(
        models.mart_shoe_performance.drop("search_term", "brand", "model_name")
    ) == [
        (1, 5, "206.00", "106.00", "1.0600", "1.0000", "2.0000", "0.8570"),
        (2, 2, "160.02", "0.02", "0.0002", "0.0002", "0.0003", "0.0002"),
        (3, 1, "500.00", None, None, None, None, None),
        (4, 1, "50.00", "50.00", None, None, None, None),
    ]


@pytest.mark.parametrize("best_seller_is_split", [False, True])
def test_price_trajectory(request, models, best_seller_is_split):
    if best_seller_is_split:
        request.getfixturevalue("cluster_like")
    trajectory = build_price_trajectory(models.int_sales_enriched)
    assert texts(trajectory, "sale_key", *trajectory.columns[-3:]) == [
        (1, "0.5000", 4, None),
        (2, "1.0000", 3, "0.5000"),
        (3, "1.5000", 1, "1.0000"),
        (4, "1.2667", 1, "0.0000"),
        (5, "1.2667", 5, "-2.2000"),
        (7, "0.0003", 1, None),
        (8, "0.0002", 2, "-0.0003"),
        (9, None, 1, None),
        (10, None, 1, None),
    ]


def test_late_sale_refresh_updates_only_affected_rows_and_is_idempotent(
    spark, models, tmp_path
):
    sales = models.int_sales_enriched
    expected = build_price_trajectory(sales)
    mart = KeyedTable(spark, str(tmp_path), ["sale_key"], expected.schema)
    mart.replace(build_price_trajectory(sales.filter("sale_key <> 1")))

    late_sales = sales.filter("sale_key IN (1, 7)")
    assert texts(refresh_trajectory(mart, late_sales), "sale_key", "change") == [
        (1, "inserted"),
        (2, "updated"),
        (5, "updated"),
    ]
    assert refresh_trajectory(mart, late_sales).isEmpty()
    assert_same_rows(mart.read(), expected)


def test_overview_page(dashboard):
    assert texts(dashboard.headlines()) == [(4, "0.5301", "2.0000", 9)]
    assert texts(dashboard.date_bounds()) == [("2020-01-11", "2020-04-10")]
    assert texts(dashboard.ranking(), "position", "search_term", "avg_premium") == [
        (1, "Delta", None),
        (2, "Gamma", None),
        (3, "Alpha", "106.0"),
        (4, "Beta", "0.0"),
    ]
    assert (
        collect_column_as_strings(dashboard.top_shoes(nulls_last=True), "search_term")[
            0
        ]
        == "Alpha"
    )
    top_shoes_in_range = dashboard.top_shoes(date(2020, 4, 3), date(2020, 4, 4))
    assert texts(top_shoes_in_range) == [(1, "Alpha", 2, "150.0", "200.0", "0.5000")]


def test_shoe_detail_page(dashboard):
    assert collect_column_as_strings(dashboard.shoes(), "search_term") == [
        "Alpha",
        "Beta",
        "Delta",
        "Gamma",
    ]
    assert collect_column_as_strings(dashboard.trajectory("Beta"), "sold_price") == [
        "160.04",
        "160.00",
    ]
    # The baseline includes sale 2 (exactly 7 days old) but excludes sale 1 (exactly 90 days old).
    assert texts(dashboard.recent_vs_baseline("Alpha")) == [
        ("Alpha", "2020-04-10", "1.2667", "1.0000", "26.7")
    ]
    assert collect_column_as_strings(
        dashboard.size_curve("Alpha"), "avg_pct_premium"
    ) == ["0.7500", "0.9000"]
    assert dashboard.interest("Alpha").isEmpty()


def test_calendar_lists_releases_of_sold_shoes_newest_first(dashboard):
    dates = collect_column_as_strings(dashboard.calendar(), "release_date")
    assert dates == ["2020-03-01", "2020-02-01", "2020-01-15", "2020-01-01"]


def test_shoe_trajectory_filters_by_exact_search_term(spark, golden_dir):
    chart = reports.shoe_trajectory(spark, golden_dir, "Beta")
    assert texts(chart, "position", "rolling_7d_avg_pct_premium") == [
        (1, "0.0003"),
        (2, "0.0002"),
    ]
    assert reports.shoe_trajectory(spark, golden_dir, "beta").isEmpty()


def test_stored_panels_match_dashboard(spark, models, dashboard, tmp_path):
    interest = make_df(
        spark,
        "shoe_key bigint, search_term string, interest_key bigint, point_date date, interest int",
        [(1, "Alpha", 1, "2020-01-02", 7), (5, "Epsilon", 2, "2020-01-02", 9)],
    )
    written_panels = shoe.write_panels(
        models.int_sales_enriched, interest, str(tmp_path)
    )
    assert texts(written_panels["interest"], "search_term") == [("Alpha",)]

    panels = shoe.read_panels(spark, str(tmp_path), "Alpha")
    assert records(panels["trajectory"].select(*shoe.CHART_COLUMNS)) == records(
        dashboard.trajectory("Alpha")
    )
    assert_same_rows(panels["size_curve"], dashboard.size_curve("Alpha"))
    assert_same_rows(
        panels["recent_vs_baseline"], dashboard.recent_vs_baseline("Alpha")
    )
