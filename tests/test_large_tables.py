"""Task sizes and broadcast sizes stay bounded as the tables grow."""

import re

import pytest
from pyspark.sql import functions as F

from solemart.analytics import rescale
from solemart.marts.performance import build_shoe_performance
from solemart.marts.trajectory import SaleHistories, refresh_trajectory
from solemart.operators.dedup import find_new_rows
from solemart.operators.joins import find_hot_keys
from solemart.plans import jobs
from solemart.quality.declared import evaluate_checks
from solemart.sources import envelopes
from solemart.sources.dataset import read_tables, table_path
from solemart.sources.scratch import materialize
from solemart.sources.tables import KeyedTable
from solemart.streaming.queries import stream_sales_with_interest
from tests import golden
from tests.support import (
    assert_same_rows,
    envelope,
    make_df,
    settings,
    texts,
    write_dataset,
)

ROWS_PER_TASK = 500
SMALL_TASKS_CONF = {"spark.solemart.rowsPerTask": str(ROWS_PER_TASK)}
LARGE_TABLES_CONF = {**SMALL_TASKS_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}


def max_task_size(df, weight="1"):
    sizes = df.groupBy(F.spark_partition_id()).agg(F.expr(f"sum({weight})"))
    return max(size for _, size in sizes.collect())


def test_rescale_pulls_does_not_broadcast_points(spark, monkeypatch, capsys):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    # Each term has four 20-day pulls that overlap by half, with interest 10, 20, 30 and 40.
    points = spark.range(4000).selectExpr(
        "id div 20 AS pull_id",
        "int(id % 20) AS position",
        "string(id div 80) AS search_term",
        "date_add(DATE '2024-01-01', int(pull_id % 4 * 10 + position)) AS point_date",
        "int(pull_id % 4 * 10 + 10) AS interest",
        "'US' AS geo",
        "timestamp_seconds(pull_id) AS fetched_at",
    )
    monkeypatch.setattr(rescale, "materialize", explain_and_materialize)
    with settings(spark, SMALL_TASKS_CONF):
        rescaled = rescale.rescale_pulls(points)
        assert not re.search(r"BroadcastHashJoin \[last_id", capsys.readouterr().out)
        levels = rescaled.groupBy("segment", F.round("scaled_interest", 6)).count()
        assert texts(levels) == [(1, 10.0, 50 * 50)]


def test_quality_checks_repartition_keys_before_counting(spark, capsys):
    sales = spark.range(2000).selectExpr(
        "IF(id < 3, 0, id) AS sale_key",
        "IF(id < 5, NULL, string(id % 1990)) AS source_item_id",
        "id % 100 AS shoe_key",
        "1 AS sold_price",
    )
    with settings(spark, LARGE_TABLES_CONF):
        checks = evaluate_checks({"stg_sales": sales}, spark.range(99).toDF("shoe_key"))
        checks.explain()
        assert re.search(
            r"hashpartitioning\(slot.*REPARTITION_BY_NUM", capsys.readouterr().out
        )
        assert texts(
            checks, "column_name", "check_name", "rows_checked", "failures"
        ) == [
            ("sale_key", "not_null", 2000, 0),
            ("sale_key", "unique", 2000, 1),
            ("shoe_key", "not_null", 2000, 0),
            ("shoe_key", "relationships", 2000, 20),
            ("sold_price", "not_null", 2000, 0),
            ("source_item_id", "not_null", 2000, 5),
            ("source_item_id", "unique", 2000, 5),
        ]


def test_streaming_join_buffers_unmatched_sales_without_state_store(spark, tmp_path):
    def append_and_run_stream(sales, points):
        for name, rows in (("fact_sales", sales), ("fact_search_interest", points)):
            make_df(spark, name, rows).coalesce(1).write.parquet(
                table_path(tmp_path, name), "append"
            )
        joined = stream_sales_with_interest(spark, str(tmp_path), str(tmp_path / "job"))
        return texts(joined, "sale_key", "interest")

    def sale(key, day):
        return golden.make_sale(key, 1, f"2020-01-0{day}", 100)

    def point(day, interest):
        return (interest, 1, f"2020-01-0{day}", interest, "US", None)

    with settings(spark, {"spark.solemart.rowsPerTask": "2"}):
        assert append_and_run_stream(
            [sale(1, 1), sale(2, 2)], [point(1, 0), point(3, 30)]
        ) == [(1, 0)]
        second_run = append_and_run_stream(
            [sale(3, 3), sale(4, 2)], [point(2, 20), point(3, 99)]
        )
    assert second_run == [(1, 0), (2, 20), (3, 30), (4, 20)]
    assert not (tmp_path / "job" / "progress" / "state").exists()


@pytest.fixture
def sales(spark):
    """Twenty sales for each of 200 shoes."""
    return spark.range(4000).selectExpr(
        "id AS sale_key",
        "id % 200 AS shoe_key",
        "cast(10 AS decimal(4, 1)) AS size",
        "date_add(DATE '2024-01-01', int(id % 61)) AS sold_date",
        "cast(100 + id % 97 AS decimal(10, 2)) AS sold_price",
    )


@pytest.fixture
def catalog(spark):
    columns = ("search_term", "brand", "silhouette", "model_name")
    return spark.range(200).selectExpr(
        "id AS shoe_key",
        "cast(100 AS decimal(10, 2)) AS retail_price",
        *(f"string(id) AS {column}" for column in columns),
    )


def test_performance_mart_task_size_is_bounded(spark, sales, catalog):
    expected = build_shoe_performance(sales, catalog).toArrow()
    with settings(spark, LARGE_TABLES_CONF):
        mart = build_shoe_performance(sales, catalog)
        assert max_task_size(mart, "sales_count") < 2 * ROWS_PER_TASK
        assert_same_rows(mart, expected)


def test_rejected_load_is_retried_and_reconciled_with_single_parse(
    spark, tmp_path, monkeypatch
):
    # Synthetic data: one duplicated point and one out-of-range point.
    point = {
        "search_term": "Zeta",
        "point_date": "2024-01-01",
        "geo": "US",
        "interest": 3,
    }
    payload = envelope("trends", [point, point, point | {"interest": 101}])
    post = (1, "Zeta", "sneakers", "2024-10-01", "p", "title", 1, 1, 0.0)
    data_dir = write_dataset(
        tmp_path, landing_files=[("trends_a.json", payload)], post_results=[post]
    )
    locations = jobs.Locations.under(
        str(tmp_path / "site"), table_path(data_dir, "landing_files")
    )
    feed_names = ("sales_export", "interest_pulls", "listing_responses", "post_results")
    feeds = read_tables(spark, data_dir, *feed_names).values()
    original_parse = envelopes.parse_envelopes
    parse_calls = []

    def parse_spy(*args):
        parse_calls.append(args)
        return original_parse(*args)

    def run_load():
        quarantine_dir = str(tmp_path / "quarantine")
        report = jobs.ingest_and_load_all(
            spark, locations, *feeds, quarantine_dir=quarantine_dir
        )
        return texts(report.filter("landed > 0"))

    monkeypatch.setattr(envelopes, "parse_envelopes", parse_spy)
    assert run_load() == [
        ("reddit", True, 1, 0, 0, 0, 1),
        ("trends", True, 3, 1, 0, 1, 1),
    ]
    assert len(parse_calls) == 1
    assert run_load() == [
        ("reddit", True, 2, 0, 2, 0, 0),
        ("trends", True, 3, 1, 2, 0, 0),
    ]


def test_key_exceeding_rows_per_task_is_hot_regardless_of_partition_size(spark):
    df = spark.range(10_000).selectExpr("IF(id < 700, 0, id) AS key")
    with settings(spark, {**LARGE_TABLES_CONF, "spark.solemart.minHotKeyRows": "1"}):
        hot_keys = find_hot_keys(df, ["key"])
    assert hot_keys is not None and texts(hot_keys, "key") == [(0,)]


def test_trajectory_task_size_is_bounded(spark, sales, catalog):
    expected = SaleHistories(sales, catalog).trajectory().toArrow()
    with settings(spark, LARGE_TABLES_CONF):
        mart = SaleHistories(sales, catalog).trajectory()
        assert max_task_size(mart, "sign(premium_rank_in_shoe)") < 2 * ROWS_PER_TASK
        assert_same_rows(mart, expected)


def test_large_key_set_is_not_broadcast_despite_small_byte_size(spark, capsys):
    existing = spark.range(0, 8000, 2)
    incoming = spark.range(6000).selectExpr("id % 4000 AS id", "id div 4000 AS arrival")
    with settings(spark, SMALL_TASKS_CONF):
        new_rows = find_new_rows(incoming, existing, ["id"], ["arrival"])
        assert texts(new_rows) == [(key, 0) for key in range(1, 4000, 2)]
        new_rows.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_trajectory_refresh_distributes_hot_key_across_tasks(
    spark, sales, catalog, tmp_path
):
    skewed_sales = sales.withColumn("shoe_key", F.expr("sale_key div 4000"))
    rebuilt = materialize(SaleHistories(skewed_sales, catalog).trajectory(), "rebuilt")
    mart = KeyedTable(spark, str(tmp_path), ["sale_key"], rebuilt.schema)
    mart.replace(
        SaleHistories(skewed_sales.filter("sale_key < 1000"), catalog).trajectory()
    )
    with settings(spark, {**LARGE_TABLES_CONF, "spark.solemart.minHotKeyRows": "100"}):
        changes = refresh_trajectory(mart, rebuilt.filter("sale_key >= 1000"))
    rows_per_file = changes.groupBy("_metadata.file_name").count().collect()
    assert max(row_count for _, row_count in rows_per_file) < 3 * ROWS_PER_TASK
    assert_same_rows(mart.read(), rebuilt)
