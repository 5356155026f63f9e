"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from solemart.registry import discover_queries
from tests.support import settings

QUERIES = discover_queries()

# The JVM interprets larger methods instead of JIT-compiling them, which is several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan(spark, awkward_dir, capsys):
    def explain(name, mode="formatted"):
        df = QUERIES[name](spark, awkward_dir)
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_performance_mart_uses_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("mart_shoe_performance")
    assert "ReadSchema: struct<shoe_key:bigint,sold_price:decimal(10,2)>" in plan_text
    assert "GreaterThan(sold_price,0.00)" in plan_text


def test_small_dimensions_are_broadcast(plan):
    assert "SortMergeJoin" not in plan("sales_enriched")


def test_large_dimensions_use_salted_join(plan, cluster_like):
    assert re.search(r"hashpartitioning\(shoe_key#\d+L, _salt", plan("sales_enriched"))


def test_hot_key_sales_bypass_per_shoe_windows(plan, cluster_like):
    plan_text = plan("mart_price_trajectory")
    assert "LeftAnti" in plan_text
    assert re.search(
        r"windowspecdefinition\(shoe_key#\d+L, sold_date#\d+, block#", plan_text
    )


@pytest.mark.parametrize(
    "name", ["mart_price_trajectory", "premium_rank", "premium_delta"]
)
def test_non_hot_key_sales_are_scanned_once_and_shuffled_once(plan, cluster_like, name):
    lines = plan(name, "simple").splitlines()
    (scan_index,) = (
        i for i, line in enumerate(lines) if re.search(r"FileScan.*\(sold_price#", line)
    )
    ancestors, depth = [], len(lines[scan_index])
    for line in reversed(lines[: scan_index + 1]):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            ancestors, depth = [*ancestors, line], indent
    assert sum("Exchange" in line for line in ancestors) == 1


def test_premium_delta_does_not_compute_rank(plan, cluster_like):
    assert not re.search(r"rank\(|above#", plan("premium_delta"))


def test_sales_are_aggregated_by_shoe_before_shuffle(plan, cluster_like):
    lines = plan("sale_date_bounds", "simple").splitlines()
    (scan_index,) = (
        i for i, line in enumerate(lines) if re.search("FileScan.*sold_price", line)
    )
    nearest_operator = next(
        line
        for line in reversed(lines[:scan_index])
        if re.search("Exchange|Aggregate", line)
    )
    assert "HashAggregate(keys=[shoe_key" in nearest_operator


def test_top_n_per_key_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 200, Partial", plan("trajectory_sample"))


def test_filter_on_parsed_values_does_not_reparse(plan):
    assert plan("watchlist").count("regexp_replace(raw_sale_price") == 1


@pytest.mark.parametrize(
    "name", ["sales_cleanse", "clean_dates", "landing_read", "check_constraints"]
)
def test_parser_codegen_stays_below_jit_method_size_limit(spark, plan, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(name, "codegen"))
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
