"""Test the end-to-end jobs against the SQL definitions of their stages."""

from functools import partial

import pytest

from solemart.definitions import get_definition
from solemart.operators.frames import run_concurrently
from solemart.plans import queries
from tests import golden
from tests.awkward import EdgeCaseData
from tests.support import (
    assert_same_rows,
    envelope,
    open_dataset,
    records,
    run_sql,
    texts,
    write_dataset,
)

REBUILD_SETUP_SQL = """
CREATE TABLE shoes_before AS
    SELECT search_term, brand, model_name, 2 AS precedence FROM curated_shoes;
CREATE TABLE drops_before AS FROM warehouse_init WHERE release_date IS NOT NULL;
CREATE TABLE sales_before AS SELECT true AS is_new WHERE false;
"""

REFRESH_SETUP_SQL = """
CREATE TABLE shoes_before AS
    SELECT search_term, brand, model_name, 2 AS precedence FROM dim_shoes
    UNION ALL
    SELECT search_term, nullif(brand, ''), coalesce(nullif(title, ''), search_term), 0
    FROM valid_records WHERE source = 'stockx'
    QUALIFY row_number() OVER (PARTITION BY search_term ORDER BY file_name, position) = 1;
CREATE TABLE drops_before AS
    FROM dim_drops JOIN dim_shoes USING (shoe_key) UNION ALL BY NAME FROM drops_derive;
CREATE TABLE sales_before AS
    SELECT *, false AS is_new FROM fact_sales JOIN dim_shoes USING (shoe_key)
    UNION ALL BY NAME FROM multi_source_sales;
"""

# Expected tables after loading the export, using search terms in place of surrogate keys.
POST_EXPORT_SQL = """
CREATE OR REPLACE VIEW dim_shoes AS
    SELECT search_term AS shoe_key, search_term, brand, NULL AS silhouette, model_name
    FROM (
        SELECT *, 0 AS row_id FROM shoes_before
        UNION ALL
        SELECT search_term, nullif(brand, ''), title, 1, row_id FROM sales_cleanse
    )
    QUALIFY row_number() OVER (PARTITION BY search_term ORDER BY precedence, row_id) = 1;
CREATE OR REPLACE VIEW dim_drops AS
    SELECT search_term AS shoe_key, release_date, retail_price, NULL AS release_type,
           coalesce(row_id, -1e18) AS drop_key
    FROM (
        SELECT search_term, release_date, retail_price FROM drops_before
        UNION ALL BY NAME
        FROM sales_cleanse WHERE release_date IS NOT NULL AND retail_price IS NOT NULL
    );
CREATE OR REPLACE VIEW fact_sales AS
    SELECT NULL AS sale_key, search_term AS shoe_key, NULL AS source, NULL::VARCHAR AS condition,
           NULL AS size, sold_price, sold_date, coalesce(is_new, true) AS is_new
    FROM (FROM sales_before UNION ALL BY NAME FROM sales_cleanse);
"""

RUNS = (
    "full_rebuild ordinary",
    "full_rebuild awkward",
    "full_rebuild bad_pulls",
    "warehouse_refresh ordinary",
    "warehouse_refresh bad_file",
    "warehouse_refresh orphaned_sale",
    "warehouse_load bad_file",
    "marts_build ordinary",
    "dated_warehouse ordinary",
    "dated_warehouse bad_file",
    "dated_warehouse orphaned_sale",
)


@pytest.fixture(scope="module")
def datasets(data_dir, awkward_dir, tmp_path_factory):
    def make_dataset(tables, **overrides):
        return write_dataset(tmp_path_factory.mktemp("jobs"), **tables | overrides)

    bad_file = ("trends_a.json", envelope("trends", [{"search_term": "Alpha"}]))
    return {
        "ordinary": data_dir,
        # The edge-case pulls have interest values above 100, which every load rejects.
        "bad_pulls": awkward_dir,
        "awkward": make_dataset(EdgeCaseData().tables(), interest_pulls=[]),
        "bad_file": make_dataset(golden.TABLES, landing_files=[bad_file]),
        "orphaned_sale": make_dataset(
            golden.TABLES, dim_shoes=golden.SHOES[:2], dim_drops=[]
        ),
    }


@pytest.fixture(scope="module")
def results(spark, datasets):
    def run_job(query_name, dataset):
        return getattr(queries, query_name)(spark, datasets[dataset]).toArrow()

    return run_concurrently(
        spark, {name: partial(run_job, *name.split()) for name in RUNS}
    )


def expected_performance(data_dir, stages, setup_sql, extra_column):
    with open_dataset(data_dir) as duck:
        for name in ("sales_cleanse", *stages):
            duck.execute(f"CREATE TABLE {name} AS {get_definition(name)}")
        duck.execute(setup_sql + POST_EXPORT_SQL)
        mart_sql = get_definition("mart_shoe_performance")
        return run_sql(duck, f"SELECT *, {extra_column} FROM ({mart_sql}) AS mart")


@pytest.mark.parametrize("dataset", ["ordinary", "awkward"])
def test_rebuild_matches_sql_definitions(results, datasets, dataset):
    points_sql = """(SELECT count(DISTINCT (point_date, geo))
                 FROM interest_normalize SEMI JOIN watchlist USING (search_term)
                 WHERE search_term = mart.search_term) AS interest_points"""
    stages = ("warehouse_init", "interest_normalize", "watchlist")
    expected = expected_performance(
        datasets[dataset], stages, REBUILD_SETUP_SQL, points_sql
    )
    assert_same_rows(results[f"full_rebuild {dataset}"], expected, ignore=["shoe_key"])


def test_refresh_matches_sql_definitions(results, data_dir):
    new_sales_sql = """(SELECT count(*) FROM fact_sales
                    WHERE shoe_key = mart.search_term AND is_new AND sold_price > 0) AS new_sales"""
    stages = ("valid_records", "drops_derive", "multi_source_sales")
    expected = expected_performance(data_dir, stages, REFRESH_SETUP_SQL, new_sales_sql)
    assert_same_rows(
        results["warehouse_refresh ordinary"], expected, ignore=["shoe_key"]
    )


def test_refresh_preserves_existing_shoe_keys(results, duck):
    existing_keys = dict(
        duck.sql("SELECT search_term, shoe_key FROM dim_shoes").fetchall()
    )
    for term, key in texts(
        results["warehouse_refresh ordinary"], "search_term", "shoe_key"
    ):
        assert (
            key == existing_keys[term]
            if term in existing_keys
            else key > max(existing_keys.values())
        )


def test_marts_build_reports_row_counts_and_failed_checks_per_model(results, duck):
    failures_sql = (
        f"SELECT model FROM ({get_definition('quality_report')}) WHERE NOT passed"
    )
    failed = [model for (model,) in duck.sql(failures_sql).fetchall()]
    report = records(results["marts_build ordinary"])
    assert len(report) == 9
    for row in report:
        rows = run_sql(duck, get_definition(row["model"].removeprefix("int_")))
        assert (row["row_count"], row["failed_checks"]) == (
            len(rows),
            failed.count(row["model"]),
        )


def test_monthly_partitioning_preserves_rankings(results, duck):
    expected = run_sql(duck, get_definition("window_rankings_after_load"))
    assert_same_rows(results["dated_warehouse ordinary"], expected)


def test_rankings_use_existing_rows_after_rejected_load(results):
    ranked = texts(
        results["dated_warehouse bad_file"], "window_name", "position", "search_term"
    )
    assert ranked == [
        ("all", *row) for row in enumerate(["Delta", "Gamma", "Alpha", "Beta"], 1)
    ]


def test_rebuild_is_unchanged_with_cluster_like_config(
    spark, results, datasets, cluster_like
):
    rebuilt = queries.full_rebuild(spark, datasets["awkward"])
    assert_same_rows(rebuilt, results["full_rebuild awkward"], ignore=["shoe_key"])


def test_rejected_load_inserts_no_rows(results):
    assert texts(results["warehouse_load bad_file"], "inserted") == [(0,)] * 6


@pytest.mark.parametrize(
    "run",
    [
        "full_rebuild bad_pulls",
        "warehouse_refresh bad_file",
        "warehouse_refresh orphaned_sale",
        "dated_warehouse orphaned_sale",
    ],
)
def test_rejected_load_or_skipped_mart_returns_no_rows(results, run):
    baseline = results[f"{run.split()[0]} ordinary"]
    assert_same_rows(results[run], baseline.slice(0, 0))
