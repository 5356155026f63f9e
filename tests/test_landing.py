"""Test landing zone writes and reads. All files, including the malformed ones, are synthetic."""

import json

from solemart.market import TRIAL_RUN_TIME
from solemart.plans import ingest
from solemart.quality.feeds import audit_documents
from solemart.schemas import LANDED_RECORDS
from solemart.sources.dataset import read_landed_documents, read_table
from solemart.sources.envelopes import (
    ARRIVAL_COLUMNS,
    batch_records,
    landed_records,
    read_records,
    summarize_batches,
    unreadable_files,
)
from solemart.sources.landing import LandingZone, files_to_documents
from tests.support import assert_same_rows, envelope, make_df, records, texts


def documents(spark, *bodies):
    files = [(f"stockx_{index:02}.json", body) for index, body in enumerate(bodies)]
    return files_to_documents(make_df(spark, "landing_files", files))


def collect_landed_records(landing, source):
    df = landed_records(landing.documents(), [source]).orderBy(*ARRIVAL_COLUMNS)
    return records(df.select(*LANDED_RECORDS[source].names))


def collect_ingested_records(ingested, source, *order_by):
    return records(
        ingested.records.orderBy(*order_by).select(*LANDED_RECORDS[source].names)
    )


def test_landing_directory_and_archive_yield_same_records(
    spark, data_dir, duck, tmp_path
):
    for name, body in duck.sql("FROM landing_files").fetchall():
        (tmp_path / name).write_text(body, encoding="utf-8")
    actual = landed_records(LandingZone(spark, str(tmp_path)).documents())
    assert_same_rows(actual, landed_records(read_landed_documents(spark, data_dir)))


def test_preserves_special_characters_in_file_names(spark, tmp_path):
    (tmp_path / "ebay_50% a+b.json").write_text("{}")
    assert texts(LandingZone(spark, str(tmp_path)).documents(), "file_name") == [
        ("ebay_50% a+b.json",)
    ]


def test_missing_or_empty_directory_returns_no_records(spark, tmp_path):
    for landing_dir in (tmp_path, tmp_path / "missing"):
        assert landed_records(
            LandingZone(spark, str(landing_dir)).documents()
        ).isEmpty()


def test_every_unreadable_file_is_recorded_by_name(spark, caplog, tmp_path):
    actual = read_records(
        documents(spark, *["{"] * 12, envelope("stockx", [{}])), str(tmp_path)
    )
    assert texts(actual, "file_name") == [("stockx_12.json",)]
    assert texts(unreadable_files(spark, str(tmp_path)).read(), "file_name") == [
        (f"stockx_{index:02}.json",) for index in range(12)
    ]
    assert f"Unreadable landed files: 12, listed in {tmp_path}" in caplog.text


def test_parsing_avoids_double_rounding_and_nulls_type_mismatches(spark):
    body = """{"records": [
        {"sold_price": 100.00499999999999999, "sold_date": "2024-01-01T99:99junk",
         "title": {"a": 1}, "brand": ["b"]},
        {"sold_price": 100.005, "sold_date": "2024-01-01T23:59:59.5+02:00",
         "title": "{\\"title\\": [1]}", "brand": "[b]"}]}"""
    actual = landed_records(documents(spark, body))
    assert texts(actual, "sold_price", "sold_date", "title", "brand") == [
        ("100.00", None, None, None),
        ("100.01", "2024-01-01", '{"title": [1]}', "[b]"),
    ]


def test_malformed_value_or_record_does_not_affect_others(spark):
    payload = [
        {"search_term": "A", "sold_price": "cheap", "size": 9.55, "sold_date": "2024"},
        7,
        None,
        {
            "search_term": 5,
            "sold_price": 12345678.905,
            "size": [9],
            "sold_date": "2024-02-29",
        },
    ]
    actual = landed_records(documents(spark, envelope("stockx", payload)))
    assert texts(
        actual, "position", "search_term", "sold_price", "size", "sold_date"
    ) == [
        (0, "A", None, "9.6", None),
        (1, None, None, None, None),
        (2, None, None, None, None),
        (3, "5", "12345678.91", None, "2024-02-29"),
    ]


def test_audit_classifies_malformed_files(spark):
    cases = {
        '{"record_count": 1, "records": [{}]}': ("ok", 1, 1),
        '{"records": [1, [2]], "record_count": 2}': ("ok", 2, 2),
        '{"record_count": 0, "records": []}': ("empty", 0, 0),
        '{"record_count": "1", "records": [{}]}': ("miscounted", None, 1),
        '{"record_count": 1.5, "records": []}': ("miscounted", None, 0),
        '{"records": {"a": 1}, "record_count": 3}': ("no_records", 3, 0),
        '{"records": [{}]': ("unreadable", None, None),
        '{"records": [{},]}': ("unreadable", None, None),
        '{"records": []}}': ("unreadable", None, None),
        '{"records": []},"more":1': ("unreadable", None, None),
        '{"records": []},"complete":true}': ("unreadable", None, None),
        '{"records": [7]},"more":1': ("unreadable", None, None),
        '"{}"': ("unreadable", None, None),
        '[{"records": []}]': ("unreadable", None, None),
        "null": ("unreadable", None, None),
        "": ("unreadable", None, None),
    }
    audit = texts(audit_documents(documents(spark, *cases)))
    assert [row[2:] for row in audit] == list(cases.values())


def test_file_is_unreadable_iff_not_a_json_object(spark):
    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    valid_json = envelope(
        "stockx", [{"search_term": "é", "sold_price": 1.5, "size": None}] * 2
    )
    splits = [
        (valid_json[:offset], valid_json[offset:]) for offset in range(len(valid_json))
    ]
    mutations = [head for head, _ in splits] + [
        head + tail[1:] for head, tail in splits
    ]
    mutations += [head + char + tail for head, tail in splits for char in '{}[],:"x']
    files = make_df(
        spark, "landing_files", [(f"stockx_{text}.json", text) for text in mutations]
    )
    for name, status in texts(
        audit_documents(files_to_documents(files)), "file_name", "status"
    ):
        assert (status != "unreadable") == is_object(
            name[len("stockx_") : -len(".json")]
        ), name


def test_sales_round_trip_preserves_records_and_order(spark, data_dir, duck, tmp_path):
    landing = LandingZone(spark, str(tmp_path))
    inputs = (
        read_table(spark, data_dir, name) for name in ("sales_export", "interest_pulls")
    )
    ingested = ingest.ingest_sales_and_interest(
        landing, *inputs, run_time=TRIAL_RUN_TIME
    )
    expected = collect_ingested_records(ingested, "stockx", "row_id")
    assert collect_landed_records(landing, "stockx") == expected
    assert len(expected) + sum(ingested.skipped.values()) == len(
        duck.table("sales_export")
    )

    files = tmp_path.glob("_runs/stockx/*-20250101T000000Z/slug=dataset/*.json")
    envelopes = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert len(envelopes) > 1
    for document in envelopes:
        assert document["ingested_at"] == "2025-01-01T00:00:00.000000Z"
        assert document["record_count"] == len(document["records"])
        assert all(
            list(record) == LANDED_RECORDS["stockx"].names
            for record in document["records"]
        )


def test_listings_and_posts_round_trip_and_second_run_appends(
    spark, data_dir, tmp_path
):
    landing = LandingZone(spark, str(tmp_path))
    responses = read_table(spark, data_dir, "listing_responses")
    listings = ingest.ingest_listing_responses(landing, responses)
    results = read_table(spark, data_dir, "post_results")
    post_runs = [
        ingest.ingest_post_results(
            landing, results, limit=limit, run_time=TRIAL_RUN_TIME
        )
        for limit in (100, 1)
    ]

    assert collect_landed_records(landing, "ebay") == collect_ingested_records(
        listings, "ebay", "response_id", "position"
    )
    first, second = (
        collect_ingested_records(run, "reddit", "result_id") for run in post_runs
    )
    assert collect_landed_records(landing, "reddit") == first + second
    batches = summarize_batches(landing.documents()).filter("source = 'ebay'")
    assert texts(batches, "search_term") == texts(
        responses.select("search_term").distinct()
    )


def test_no_sales_creates_batch_per_fallback_term_despite_slug_collision(
    spark, tmp_path
):
    landing = LandingZone(spark, str(tmp_path))
    export = make_df(spark, "sales_export", [{"row_id": 1, "sneaker_name": "No Price"}])
    pulls = make_df(
        spark,
        "interest_pulls",
        [(1, "Gale!", None, "2024-10-01", [("2024-09-01", 4, None)])],
    )
    ingested = ingest.ingest_sales_and_interest(
        landing, export, pulls, fallback_terms=["Gale!", "gale"]
    )
    assert ingested.skipped["no_sale_price"] == 1
    batches = summarize_batches(landing.documents())
    assert texts(
        batches, "source", "search_term", "slug", "record_count", "last_date"
    ) == [
        ("stockx", "dataset", "dataset", 0, None),
        ("trends", "Gale!", "gale", 1, "2024-09-01"),
        ("trends", "gale", "gale", 0, None),
    ]


def test_long_slugs_get_distinct_partitions_and_limit_applies_to_raw_rows(
    spark, tmp_path
):
    valid_row = {"sneaker_name": "Gale", "order_date": "1/1/24", "sale_price": "1"}
    export = make_df(spark, "sales_export", [{"row_id": 5}, {"row_id": 9, **valid_row}])
    ingested = ingest.ingest_sales_and_interest(
        LandingZone(spark, str(tmp_path)),
        export,
        make_df(spark, "interest_pulls", []),
        fallback_terms=["a" * 300 + "b", "a" * 300 + "c"],
        sales_limit=1,
    )
    assert ingested.records.isEmpty()
    assert len(list(tmp_path.glob("_runs/trends/*/slug=aaa*"))) == 2


def test_wide_exports_use_search_term_from_csv_header(spark, tmp_path):
    term = ' Gale "2.0",\n藍'
    header = 'date," Gale ""2.0"",\n藍"'
    csv_body = f"{header},isPartial\r\n2024-01-02,7,\r\n2024-01-03,8,True\r\n,9,\r\n2024-01-04,n/a"
    exports = [
        (9, "GB", f"{header}\n2024-01-01,500\n\n2024-01-01,6\n"),
        *[(1, None, csv_body)] * 2,
        (2, None, "date,isPartial"),
        (3, None, "<html>Try again later</html>\n2024-01-01,1"),
        (4, None, None),
    ]
    landing = LandingZone(spark, str(tmp_path))
    exports = make_df(spark, "pull_id long, geo string, body string", exports)
    skipped = ingest.ingest_wide_exports(landing, exports).skipped
    assert skipped == {"bad_export": 2, "partial": 1, "bad_line": 2}
    assert texts(batch_records(landing.documents(), "trends")) == [
        (term, 0, "2024-01-02", 7, "US"),
        (term, 1, "2024-01-01", 500, "GB"),
        (term, 2, "2024-01-01", 6, "GB"),
    ]
    batches = summarize_batches(landing.documents())
    assert texts(batches, "search_term", "record_count") == [
        (term, 3),
        ("isPartial", 0),
    ]
