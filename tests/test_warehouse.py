"""Tests for warehouse loads on synthetic landing files: keys, deduplication, validation, recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from solemart.plans.ingest import ingest_sales_and_interest
from solemart.sources.dataset import read_table
from solemart.sources.landing import LandingZone, files_to_documents
from solemart.sources.tables import Table
from solemart.warehouse import dimensions
from solemart.warehouse.layout import write_by_month
from solemart.warehouse.loading import (
    LoadValidationError,
    load_documents,
    load_landing,
    load_listings,
    build_load_report,
)
from solemart.warehouse.store import TABLE_KEYS, Warehouse, create_scratch_warehouse
from tests.support import (
    assert_same_rows,
    envelope,
    make_df,
    listing_item,
    make_listing_response,
    records,
    texts,
)


def make_sale(item_id, term, price=1, **overrides):
    record = {"source_item_id": item_id, "search_term": term, "sold_price": price}
    return record | {"sold_date": "2019-01-01", "currency": "GBP", **overrides}


def make_release(item_id, retail_price, **overrides):
    return make_sale(
        item_id,
        "Alpha",
        release_date="2019-01-01",
        retail_price=retail_price,
        **overrides,
    )


def make_post(term, score):
    record = {"source_post_id": "p", "search_term": term, "score": score}
    return record | {"num_comments": 0, "created_utc": "2024-01-01T00:00:00Z"}


def point(interest):
    return {
        "search_term": "Zeta",
        "point_date": "2024-01-01",
        "geo": "US",
        "interest": interest,
    }


LANDED_FILES = {
    "stockx_b.json": [make_release("third", 220), make_sale("shared", "Beta", 7)],
    "stockx_B.json": [
        make_release("sale-1", None, brand=""),
        make_release("second", 200, brand="Later"),
    ],
    "ebay_z.json": [make_sale("shared", "alpha", 8), make_sale("shared", "Beta", 9)],
    "reddit_a.json": [make_post("Beta", 1), make_post("Alpha", 2)],
    "trends_a.json": [point(40), point(55)],
}


def documents(spark, records_by_file=LANDED_FILES, **raw_bodies):
    files = [
        (name, envelope(name.split("_")[0], rows))
        for name, rows in records_by_file.items()
    ]
    files += [(f"{name}.json", body) for name, body in raw_bodies.items()]
    return files_to_documents(make_df(spark, "landing_files", files))


def snapshot_tables(warehouse):
    """Return the rows of every table, with search terms in place of surrogate keys."""
    terms_df = warehouse.read("dim_shoes").selectExpr("shoe_key", "search_term AS term")
    return {
        name: texts(
            warehouse.read(name)
            .join(terms_df, "shoe_key", "left")
            .drop("shoe_key", keys.surrogate)
        )
        for name, keys in TABLE_KEYS.items()
    }


@pytest.fixture
def warehouse(spark, golden_dir):
    return create_scratch_warehouse(spark, golden_dir)


@pytest.fixture(scope="module")
def loaded(spark, golden_dir):
    warehouse = create_scratch_warehouse(spark, golden_dir)
    return warehouse, load_documents(warehouse, documents(spark))


def test_deduplication_keeps_first_record_per_key(loaded):
    _, written = loaded
    assert texts(
        written["fact_sales"], "source_item_id", "source", "sold_price", "currency"
    ) == [
        ("second", "stockx", "1.00", "USD"),
        ("shared", "ebay", "8.00", "GBP"),
        ("third", "stockx", "1.00", "USD"),
    ]
    assert texts(written["dim_drops"].drop("drop_key")) == [
        (1, "2019-01-01", "200.00", "general", "US")
    ]
    assert texts(written["fact_social_posts"], "shoe_key", "score") == [(2, 1)]
    assert texts(written["fact_search_interest"], "interest") == [(40,)]


def test_first_record_overwrites_brand_even_when_blank(loaded):
    shoes_df = loaded[0].read("dim_shoes").filter("shoe_key IN (1, 3)")
    assert texts(shoes_df, "search_term", "brand", "model_name") == [
        ("Alpha", None, "Alpha"),
        ("Gamma", "Aldo", None),
    ]


def test_load_is_idempotent(spark, loaded):
    warehouse, _ = loaded
    tables_before = {name: warehouse.read(name) for name in TABLE_KEYS}
    report_df = build_load_report(
        warehouse, load_documents(warehouse, documents(spark))
    )
    assert texts(report_df, "inserted") == [(0,)] * 6
    for name, before_df in tables_before.items():
        assert_same_rows(warehouse.read(name), before_df)


@pytest.mark.parametrize("lost_table", ["dim_shoes", "fact_sales"])
def test_failed_load_completes_on_retry(spark, warehouse, loaded, lost_table):
    def raise_storage_error(_):
        raise OSError("made-up storage failure")

    warehouse.tables[lost_table].append = raise_storage_error
    with pytest.raises(OSError):
        load_documents(warehouse, documents(spark))

    reopened = Warehouse(spark, warehouse.location, warehouse.clock)
    load_documents(reopened, documents(spark))
    assert snapshot_tables(reopened) == snapshot_tables(loaded[0])


def test_single_rule_violation_rejects_entire_load(spark, warehouse):
    paths_before = {
        name: table.current_paths() for name, table in warehouse.tables.items()
    }
    with pytest.raises(LoadValidationError) as exc_info:
        load_documents(
            warehouse, documents(spark, LANDED_FILES | {"trends_z.json": [point(101)]})
        )
    assert exc_info.value.violations == {"bad_interest": 1}
    assert {
        name: table.current_paths() for name, table in warehouse.tables.items()
    } == paths_before


def test_valid_records_load_when_invalid_records_are_quarantined(
    spark, warehouse, tmp_path
):
    documents_df = documents(
        spark, {"trends_a.json": [point(101), point(5)]}, ebay_cut='{"records": ['
    )
    written = load_documents(warehouse, documents_df, quarantine_dir=str(tmp_path))
    assert texts(written["fact_search_interest"], "interest") == [(5,)]
    quarantined_df = Table(spark, str(tmp_path)).read()
    assert texts(
        quarantined_df, "file_name", "broken_rules", "interest", "unreadable_body"
    ) == [
        ("ebay_cut.json", "unreadable_file", None, '{"records": ['),
        ("trends_a.json", "bad_interest", 101, None),
    ]


def test_rejected_listing_does_not_block_later_valid_listing(
    spark, warehouse, tmp_path
):
    items = [
        listing_item("x", price="-1", currency="EURO"),
        listing_item("x", price="3"),
    ]
    responses_df = make_df(
        spark,
        "listing_responses",
        [(1, "New", "2024-01-01", make_listing_response(items))],
    )
    assert texts(
        load_listings(warehouse, responses_df, str(tmp_path)), "source", "sold_price"
    ) == [("ebay", "3.00")]
    assert texts(Table(spark, str(tmp_path)).read(), "broken_rules") == [
        ("negative_price,long_currency",)
    ]


def test_new_surrogate_keys_exceed_existing_keys_and_follow_arrival_order(
    spark, warehouse, cluster_like
):
    incoming_df = spark.range(500).selectExpr(
        "hash(id) AS arrival",
        "string(hash(id)) AS source_item_id",
        "1L AS shoe_key",
        "1 AS sold_price",
        "date'2024-01-01' AS sold_date",
    )
    inserted = records(warehouse.insert_new("fact_sales", incoming_df, ["arrival"]))
    keys = [
        row["sale_key"]
        for row in sorted(inserted, key=lambda row: int(row["source_item_id"]))
    ]
    assert len(keys) == 500 and keys == sorted(set(keys)) and keys[0] > 10
    defaults = {
        (row["source"], row["currency"], row["title"], row["ingested_at"])
        for row in inserted
    }
    assert defaults == {("ebay", "USD", None, warehouse.clock)}


def test_new_shoe_does_not_reuse_key_of_orphaned_facts(spark, warehouse):
    warehouse.tables["fact_social_posts"].append(
        make_df(spark, "fact_social_posts", [{"shoe_key": 6}])
    )
    new_shoes_df = dimensions.register_shoes(
        warehouse, make_df(spark, "search_term string", [("New",)])
    )
    assert texts(new_shoes_df, "shoe_key") == [(7,)]


def test_seeding_is_idempotent(spark, warehouse):
    shoes_df = make_df(
        spark,
        "curated_shoes",
        [{"search_term": "Alpha"}, {"search_term": "New", "brand": "B"}],
    )
    drops_df = make_df(
        spark, "curated_drops", [(1, "New", "2025-01-01", None, "collab")]
    )
    snapshots = []
    for _ in range(2):
        dimensions.seed_shoes(warehouse, shoes_df)
        dimensions.seed_releases(warehouse, drops_df)
        snapshots.append(
            [texts(warehouse.read(name)) for name in ("dim_shoes", "dim_drops")]
        )
    assert snapshots[0] == snapshots[1]
    assert [len(rows) for rows in snapshots[0]] == [6, 6]


def test_reset_truncates_clone_but_not_original(spark, warehouse, golden_dir):
    warehouse.reset()
    warehouse.publish_views()
    assert all(spark.table(name).isEmpty() for name in TABLE_KEYS)
    assert read_table(spark, golden_dir, "fact_sales").count() == 10


def test_write_by_month_sorts_rows_and_is_idempotent(spark, awkward_dir, tmp_path):
    sales_df = read_table(spark, awkward_dir, "fact_sales")
    for _ in range(2):
        write_by_month(sales_df, str(tmp_path))
    assert_same_rows(
        Table(spark, str(tmp_path)).read(), sales_df, ignore=["sale_month"]
    )

    files = list(tmp_path.glob("000002-full/sale_month=*/*.parquet"))
    assert files
    for file in files:
        rows = [
            (row["shoe_key"], row["sold_date"])
            for row in records(pq.ParquetFile(file).read())
        ]
        assert rows == sorted(rows)
        assert {f"sale_month={day.replace(day=1)}" for _, day in rows} == {
            file.parent.name
        }


def test_incremental_load_reads_only_new_run_and_reapplies_enrichment(
    spark, warehouse, tmp_path
):
    landing = LandingZone(spark, str(tmp_path))

    def ingest_and_load(brand, order_date):
        row = {"row_id": 1, "sneaker_name": "Zeta", "brand": brand, "sale_price": "1"}
        export_df = make_df(spark, "sales_export", [row | {"order_date": order_date}])
        ingest_sales_and_interest(
            landing, export_df, make_df(spark, "interest_pulls", [])
        )
        return load_landing(warehouse, landing)

    ingest_and_load("First", "1/1/24")
    dimensions.seed_shoes(
        warehouse, make_df(spark, "curated_shoes", [{"search_term": "Zeta"}])
    )
    # Corrupt the first run so that rereading it would fail checksum verification.
    for file in tmp_path.glob("_runs/stockx/*/*/*.json"):
        file.write_text("gone")
    assert texts(ingest_and_load("Second", "1/2/24")["fact_sales"], "sold_date") == [
        ("2024-01-02",)
    ]
    assert texts(
        warehouse.read("dim_shoes").filter("search_term = 'Zeta'"), "brand"
    ) == [("First",)]


def test_partitioned_warehouse_loads_same_rows_and_assigns_keys_without_fact_scan(
    spark, warehouse, loaded
):
    warehouse.keep_by_month()
    written = load_documents(warehouse, documents(spark))
    assert snapshot_tables(warehouse) == snapshot_tables(loaded[0])
    assert {Path(file).parent.name for file in written["fact_sales"].inputFiles()} == {
        "month=2019-01-01"
    }
    # Corrupt the files so that any scan of fact_sales would fail.
    for file in warehouse.read("fact_sales").inputFiles():
        Path.from_uri(file).write_text("not Parquet")
    new_shoes_df = dimensions.register_shoes(
        warehouse, make_df(spark, "search_term string", [("Eta",)])
    )
    assert (
        new_shoes_df.first().shoe_key
        == max(texts(warehouse.read("dim_shoes"), "shoe_key"))[0]
    )
