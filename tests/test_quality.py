"""Test that data quality checks detect injected violations and failures block downstream models."""

from solemart.marts.models import mart_table
from solemart.plans.build import build_marts
from solemart.quality import queries
from solemart.warehouse.store import Warehouse
from tests import golden
from tests.support import envelope, make_df, texts, write_dataset


def test_all_forty_checks_pass_on_clean_tables(spark, golden_dir):
    assert texts(queries.quality_report(spark, golden_dir), "passed") == [(True,)] * 40


def test_each_check_type_counts_injected_violations(spark, tmp_path):
    invalid_drops = [
        (9, 1, f"2021-01-0{day}", 1, release_type, "US")
        for day, release_type in enumerate(["Limited", "Limited", None], 1)
    ]
    invalid_sales = [
        golden.make_sale(20, 77, "2020-01-01", 5),
        golden.make_sale(21, 77, "2020-01-01", 5),
        golden.make_sale(22, None, "2020-01-01", 5),
    ]
    data_dir = write_dataset(
        tmp_path,
        dim_shoes=golden.SHOES,
        dim_drops=golden.DROPS + invalid_drops,
        fact_sales=golden.SALES + invalid_sales,
    )
    assert texts(
        queries.quality_report(spark, data_dir).filter("NOT passed").drop("passed")
    ) == [
        ("stg_drops", "drop_key", "unique", 8, 1),
        ("stg_drops", "release_type", "accepted_values", 8, 1),
        ("stg_sales", "shoe_key", "not_null", 12, 1),
        ("stg_sales", "shoe_key", "relationships", 12, 2),
    ]


def test_load_constraints_apply_only_to_their_own_source(spark, tmp_path):
    point = {"search_term": "A", "point_date": "2024-01-01", "geo": ""}
    sale = {
        "search_term": "",
        "source_item_id": "1",
        "sold_date": "2024-01-01",
        "sold_price": 0,
    }
    source_rows = {
        "trends": [
            point | {"interest": 101},
            point | {"interest": 0, "sold_price": -1},
            point,
        ],
        "ebay": [sale | {"currency": "EURO", "sold_price": -1}, sale],
        "stockx": [sale | {"currency": "EURO"}, sale | {"retail_price": -1}],
    }
    files = [
        (f"{source}_a.json", envelope(source, rows))
        for source, rows in source_rows.items()
    ]
    assert texts(
        queries.check_constraints(spark, write_dataset(tmp_path, landing_files=files))
    ) == [
        ("curated_drops", 0, 0, 0, 0, 0, 0, True),
        ("ebay", 2, 1, 1, 1, 0, 0, False),
        ("listings", 0, 0, 0, 0, 0, 0, True),
        ("reddit", 0, 0, 0, 0, 0, 0, True),
        ("stockx", 2, 0, 1, 0, 0, 0, False),
        ("trends", 3, 1, 0, 0, 1, 0, False),
    ]


def test_failed_model_leaves_downstream_models_unchanged(spark, golden_dir, tmp_path):
    warehouse = Warehouse.copy_of(spark, golden_dir, str(tmp_path / "warehouse"))
    analytics_dir = str(tmp_path / "analytics")
    build_marts(spark, warehouse.location, analytics_dir)
    assert spark.sql("SELECT * FROM int_sales_enriched").count() == 9

    warehouse.tables["fact_sales"].append(
        make_df(spark, "fact_sales", golden.SALES[:1])
    )
    build = build_marts(spark, warehouse.location, analytics_dir)
    assert not build.passed
    assert texts(build.report(spark).filter("status <> 'ok'")) == [
        ("int_sales_enriched", "view", "skipped", None, None),
        ("mart_price_trajectory", "table", "skipped", None, None),
        ("mart_shoe_performance", "table", "skipped", None, None),
        ("stg_sales", "view", "failed", 10, 2),
    ]
    assert mart_table(spark, analytics_dir, "mart_price_trajectory").read().count() == 9
