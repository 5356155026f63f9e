"""Test that each query matches its SQL definition on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from solemart.definitions import list_definitions, get_definition
from solemart.registry import discover_queries
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    open_dataset,
    settings,
    run_sql,
)

QUERIES = discover_queries()

# New surrogate keys may take any value, so the SQL definitions omit them.
GENERATED_KEY_COLUMNS = {
    "warehouse_init": "shoe_key",
    "warehouse_load_restart": "shoe_key",
    "keys_and_defaults": "shoe_key",
    "shoes_register": "shoe_key",
    "shoes_seed": "shoe_key",
    "drops_seed": "drop_key",
    "drops_derive": "drop_key",
    "multi_source_sales": "sale_key",
    "csv_sales_load": "sale_key",
    "listing_sales_load": "sale_key",
    "posts_load": "post_key",
    "interest_load": "interest_key",
}


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def trial(request, spark):
    """Yield a dataset's DuckDB connection and futures for the selected queries, run concurrently.

    The edge-case dataset uses cluster-like configuration to also exercise the salted joins.
    """
    dataset = request.param
    data_dir = request.getfixturevalue(
        "data_dir" if dataset == "ordinary" else f"{dataset}_dir"
    )
    cases = (
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    )
    query_names = [case["name"] for case in cases if case["trial"] == dataset]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with settings(
        spark, CLUSTER_LIKE_CONF if dataset == "awkward" else {}
    ), open_dataset(data_dir) as duck:
        pool = ThreadPoolExecutor(6)
        yield duck, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in list_definitions()]
)
def test_query_matches_sql_definition(trial, name):
    duck, futures = trial
    expected = run_sql(duck, get_definition(name))
    assert_same_rows(
        futures[name].result(), expected, ignore=[GENERATED_KEY_COLUMNS.get(name)]
    )
