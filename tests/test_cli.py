"""End-to-end CLI tests, from CSV ingestion to dashboard reports. All inputs are synthetic."""

import pytest

from solemart.cli import main
from tests.support import (
    envelope,
    listing_item,
    make_listing_response,
    texts,
    write_dataset,
)

# The first two data rows are identical but count as separate sales.
EXPORT_CSV = """Order Date,Sneaker Name,Sale Price,Retail Price,Release Date
9/1/2017,Gale-Boost-350,"$1,097",$220,9/24/2016
9/1/2017,Gale-Boost-350,"$1,097",$220,9/24/2016
9/2/17,Ridge-Low,800,160,8/3/18
"""
FEEDS = {
    "interest_pulls": [
        (1, "Ridge Low", None, "2024-10-01", [("2024-09-01", 77, False)])
    ],
    "listing_responses": [
        (1, "Ridge Low", "2024-10-01", make_listing_response([listing_item("x")]))
    ],
    "post_results": [(1, "Ridge Low", "mine", "2024-10-01", "p", "title", 1, 1, 0.0)],
}


def test_rebuild_query_and_incremental_load(spark, tmp_path, capsys):
    (tmp_path / "sales.csv").write_text(EXPORT_CSV)
    root_args = ["--root", str(tmp_path / "root")]
    data_args = ["--data", write_dataset(tmp_path / "data", **FEEDS)]
    sales_args = ["--sales-csv", str(tmp_path / "sales.csv")]

    def run_cli(*args):
        assert main(args) == 0
        return capsys.readouterr().out.replace(" ", "")

    assert main(["report", "headlines", *root_args]) == 1
    assert "|fact_sales_stockx|3|3|" in run_cli(
        "rebuild", *root_args, *data_args, *sales_args
    )
    assert "|1|RidgeLow|1|400.0|" in run_cli("report", "top_shoes", *root_args)
    assert "|2024-09-01|77|" in run_cli(
        "report", "interest", *root_args, "--term", "Ridge Low"
    )
    statement = "SELECT days_since_release, pct_premium FROM int_sales_enriched"
    assert "|342|3.9864|" in run_cli("sql", statement, *root_args)

    kpi_dir = str(tmp_path / "kpis")
    run_cli(
        "query",
        "market_kpis",
        "--data",
        str(tmp_path / "root/warehouse"),
        "--output",
        kpi_dir,
    )
    assert texts(spark.read.parquet(kpi_dir)) == [(2, "3.9932", "4.0000", 3)]

    run_cli("ingest", *root_args, *data_args, *sales_args)
    run_cli("ingest-listings", *root_args, *data_args)
    run_cli("ingest-posts", *root_args, *data_args, "--subreddits", "mine")
    report = run_cli("load", *root_args)
    for line in (
        "|fact_sales_stockx|0|3|",
        "|fact_sales_ebay|1|1|",
        "|fact_social_posts|1|1|",
    ):
        assert line in report

    (tmp_path / "root/landing/ebay_a.json").write_text(
        envelope("ebay", [{"search_term": "x"}])
    )
    assert main(["load", *root_args]) == 1


def test_lists_queries_and_rejects_invalid_arguments(capsys):
    assert main(["list"]) == 0
    assert "mart_shoe_performance" in capsys.readouterr().out
    for args in (
        ["query", "nothing", "--data", "x"],
        ["report", "interest", "--root", "x"],
    ):
        with pytest.raises(SystemExit):
            main(args)
