"""Test the raw feed readers. All files and responses, including malformed ones, are synthetic."""

import csv
import json
import random

from solemart.sources.listings import flatten_responses
from solemart.sources.posts import parse_posts
from solemart.sources.sales_csv import read_sales_csv
from tests.support import make_df, listing_item, make_listing_response, settings, texts


def write_csv(path, rows, **dialect):
    with open(path, "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, **dialect).writerows(rows)


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    region = ' "Old" Coast,\r\n\r\nfar\nNorth \\ 藍 '
    write_csv(
        tmp_path / "a.csv",
        [[" BRAND", "Buyer region "], ["A", region], ["", ""], ["", ""]],
    )
    write_csv(tmp_path / "b.csv", [["Brand"]])
    write_csv(
        tmp_path / "c.csv",
        [
            ["Buyer Region", "Unknown", "Shoe Size"],
            ["x", "?", "9", "surplus"],
            ["#short"],
        ],
        quoting=csv.QUOTE_ALL,
    )
    df = read_sales_csv(spark, str(tmp_path))
    assert texts(
        df, "row_index", "brand", "buyer_region", "shoe_size", "order_date"
    ) == [
        (0, "A", region, None, None),
        (1, None, None, None, None),
        (2, None, None, None, None),
        (3, None, "x", "9", None),
        (4, None, "#short", None, None),
    ]


def test_wide_csv_column_is_resolved_after_blank_headers(spark, tmp_path):
    write_csv(
        tmp_path / "wide.csv", [[*range(11), *[""] * 60, "Brand"], [*range(71), "A"]]
    )
    assert texts(read_sales_csv(spark, str(tmp_path)), "brand") == [("A",)]


def test_rows_are_numbered_in_order_when_files_are_split(spark, tmp_path):
    for file_index in range(2):
        lines = [[row] for row in range(file_index * 1000, (file_index + 1) * 1000)]
        write_csv(tmp_path / f"{file_index}.csv", [["Sale Price"], *lines])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        df = read_sales_csv(spark, str(tmp_path), limit=1990)
    assert texts(df, "row_index", "sale_price") == [
        (row, str(row)) for row in range(1990)
    ]


def test_multiline_csv_split_across_tasks_matches_sequential_read(spark, tmp_path):
    rng = random.Random(1)
    path = tmp_path / "sales.csv"
    # Deliberately messy input: stray quotes and quoted fields that look like whole records.
    cells = ["", "a", '5" sole', '"b"c', '"\r\n"', '"x,\n\n""y"",z\n"', '","']
    cells.append('"' + "w\n" * 90 + '"')
    lines = (
        ",".join(rng.choices(cells, k=2)) + rng.choice(["\n", "\r\n\n"])
        for _ in range(150)
    )
    path.write_text("\nBrand,Shoe Size\r\n" + "".join(lines), newline="")
    with path.open(newline="") as file:
        _, *expected = (
            [cell or None for cell in row] for row in csv.reader(file) if row
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        df = read_sales_csv(spark, str(path), scratch=str(tmp_path / "scratch"))
    assert [
        list(row[1:]) for row in texts(df, "row_index", "brand", "shoe_size")
    ] == expected
    assert texts(df, "row_index") == [(i,) for i in range(150)]
    assert len(list(tmp_path.glob("scratch/csv-lines-*/part-*"))) > 20


def make_responses_df(spark, *bodies):
    rows = [
        (response_id, "Gale", "2024-11-14", body)
        for response_id, body in enumerate(bodies)
    ]
    return make_df(spark, "listing_responses", rows)


def test_response_must_be_single_valid_json_object_matching_schema(spark):
    valid_body = make_listing_response([listing_item("1")])
    invalid_bodies = [
        None,
        "",
        "<html>Try again later</html>",
        valid_body[:-1],
        valid_body + " trailing",
        valid_body + valid_body,
        valid_body + ',"more":1',
        valid_body + "],[1",
        valid_body.replace('"100"}]', '"100"}x]'),
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        '{"findCompletedItemsResponse": []}',
        json.dumps(
            {
                "findCompletedItemsResponse": {
                    "searchResult": [{"item": [listing_item("1")]}]
                }
            }
        ),
        make_listing_response(listing_item("1")),
    ]
    actual = texts(
        flatten_responses(make_responses_df(spark, *invalid_bodies, valid_body)),
        "response_id",
        "skip_reason",
    )
    assert [reason for _, reason in actual] == ["no_items"] * len(invalid_bodies) + [
        None
    ]


BAD_ITEMS = [
    None,
    5,
    "text",
    [listing_item("x")],
    listing_item(None),
    listing_item("x", price="about 100"),
    listing_item("x", end_time="2024-1-5"),
    listing_item("x") | {"itemId": "x"},
    listing_item("x") | {"title": []},
    listing_item("x") | {"condition": []},
    listing_item("x")
    | {"sellingStatus": ["sold", {"currentPrice": [{"__value__": "1"}]}]},
    listing_item("x") | {"listingInfo": {"endTime": ["2024-11-12"]}},
]


def test_malformed_item_is_skipped_without_dropping_valid_items(spark):
    bodies = [
        make_listing_response([listing_item("a"), bad_item, listing_item("b")])
        for bad_item in BAD_ITEMS
    ]
    valid_items = flatten_responses(make_responses_df(spark, *bodies)).filter(
        "skip_reason IS NULL"
    )
    assert texts(valid_items, "response_id", "position", "source_item_id") == [
        (i, *item) for i in range(len(BAD_ITEMS)) for item in ((0, "a"), (2, "b"))
    ]


def test_only_first_element_of_wrapper_array_is_read(spark):
    def make_body_with_extra_elements(*path):
        body = json.loads(
            make_listing_response([listing_item("a", conditions=["New"])])
        )
        parent = body
        for key in path[:-1]:
            parent = parent[key][0]
        parent[path[-1]] += ["x", 5, [], {"item": 1}]
        return json.dumps(body)

    item_path = ("findCompletedItemsResponse", "searchResult", "item")
    field_paths = [
        ["sellingStatus"],
        ["sellingStatus", "currentPrice"],
        ["listingInfo"],
        ["condition"],
    ]
    paths = [
        item_path[:1],
        item_path[:2],
        *((*item_path, *path) for path in field_paths),
    ]
    items = flatten_responses(
        make_responses_df(
            spark, *(make_body_with_extra_elements(*path) for path in paths)
        )
    )
    assert texts(items, "source_item_id", "sold_price", "condition", "skip_reason") == [
        ("a", "100.00", "New", None)
    ] * len(paths)


def test_fetch_limit_counts_invalid_results_but_not_duplicates(spark):
    def make_result(result_id, post_id, epoch_seconds, forum="mine"):
        return (
            result_id,
            "Gale",
            forum,
            "2024-10-01",
            post_id,
            None,
            None,
            2,
            epoch_seconds,
        )

    results = [
        make_result(1, None, 0.0),
        make_result(2, "a", 1730093780.1234566),
        make_result(2, "a", 1730093780.1234566),
        make_result(3, "b", 253402300799.5),
        make_result(4, "over the limit", 0.0),
        make_result(5, "other forum", 0.0, "Mine"),
    ]
    posts = parse_posts(make_df(spark, "post_results", results), ["mine"], limit=3)
    assert texts(
        posts.filter("skip_reason IS NULL"), "source_post_id", "score", "created_utc"
    ) == [
        ("a", 0, "2024-10-28 05:36:20.123457+00:00"),
        ("b", 0, "9999-12-31 23:59:59.500000+00:00"),
    ]
