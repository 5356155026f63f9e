"""Test shoe entity resolution and title matching. All names and misspellings are synthetic."""

import time

import pytest
from pyspark.sql import functions as F

from solemart.matching import queries
from solemart.matching.identity import discarded_rows, resolve_identities, merge_shoes
from solemart.matching.titles import learn_phrases, match_titles
from solemart.matching.words import deletion_variant_hashes
from solemart.models.evaluation import HOLDOUT_START
from solemart.warehouse.store import create_scratch_warehouse
from tests import golden
from tests.support import make_df, texts, write_dataset

TERMS = {
    1: "Quen & Tarro Meadow High Crème",
    2: "QUEN & TARRO MEADOW HIGH (CREME)",
    3: "Meadow Hi Crème - Quen and Tarro",
    4: "Quen & Tarro Maedow High Crème",
    5: "Quen & Tarro Meadow Low Crème",
    6: "Ridge 410 Bramble",
    7: "Ridge 411 Bramble",
    8: "Ridge 410 Brumble",
    9: "藍",
    10: "紅",
    11: "!!!",
    12: "???",
}


@pytest.fixture(scope="module")
def merged(spark, tmp_path_factory):
    shoes = [
        {"shoe_key": key, "search_term": term, "created_at": golden.LOADED_AT}
        for key, term in TERMS.items()
    ]
    shoes[0] |= {"brand": "Quen & Tarro", "gender": "mens"}
    shoes[1] |= {"gender": "unisex"}
    releases = [
        (1, "2020-01-01", 100),
        (2, "2020-01-01", 110),
        (1, "2021-01-01", 120),
        (6, "2020-01-01", 1),
        (8, "2022-02-02", 1),
    ]
    data_dir = write_dataset(
        tmp_path_factory.mktemp("variants"),
        dim_shoes=shoes,
        dim_drops=[
            (key, *release, "general", "US") for key, release in enumerate(releases)
        ],
        fact_sales=[
            golden.make_sale(key, shoe, "2020-02-02", 1)
            for key, shoe in enumerate([2, 2, 4, 5, 77])
        ],
        fact_search_interest=[
            (shoe, shoe, "2020-01-01", shoe, "US", golden.LOADED_AT) for shoe in (1, 3)
        ],
    )
    warehouse = create_scratch_warehouse(spark, data_dir)
    return warehouse, merge_shoes(warehouse)


def test_merges_only_spelling_variants_of_same_product(merged):
    canonical_keys = dict(texts(merged[1], "shoe_key", "main_shoe_key"))
    assert canonical_keys == {key: 2 if key <= 4 else key for key in TERMS}


def test_merge_remaps_foreign_keys_and_keeps_natural_keys_unique(merged):
    read = merged[0].read
    assert texts(
        read("dim_shoes").filter("shoe_key <= 4"), "search_term", "brand", "gender"
    ) == [(TERMS[2], "Quen & Tarro", "unisex")]
    assert texts(read("fact_sales"), "sale_key", "shoe_key") == list(
        enumerate([2, 2, 2, 5, 77])
    )
    assert texts(read("dim_drops").filter("shoe_key = 2"), "retail_price") == [
        ("110.00",),
        ("120.00",),
    ]
    assert texts(read("fact_search_interest"), "shoe_key", "interest") == [(2, 1)]


def test_merge_archives_conflicting_rows(merged):
    releases, points = (
        discarded_rows(merged[0], name).read()
        for name in ("dim_drops", "fact_search_interest")
    )
    assert texts(releases, "former_shoe_key", "shoe_key", "retail_price") == [
        (1, 2, "100.00")
    ]
    assert texts(points, "former_shoe_key", "interest") == [(3, 3)]


def test_distinct_products_are_not_linked_directly_or_transitively(spark, cluster_like):
    # Each inner list holds one product's variants as (search term, release year, colorway).
    products = [
        [("Gale Brambl", 2020, None)],
        [("Gale Brambe", 2023, None)],
        [("Gale Bramble", None, None)],
        [("Ridge High Pine", 2020, None), ("Pine Ridge High", 2020, "Pine")],
        [("High Pine Ridge", 2021, None)],
        [("Dune 9.5 Low", None, None), ("Low Dune 9.5", None, None)],
        [("Dune 5.9 Low", None, None)],
        [("Heron Yellow", None, None)],
        [("Heron Mellow", None, None)],
        [("Comet Copper", 2020, "Copper"), ("Comet Coppper", 2020, "COPPER")],
        [("Comet Cooper", 2020, "Slate")],
        [("Tarro Meadow", 2020, "Slate"), ("Tarro Maedow", None, None)],
    ]
    shoes, drops, expected = [], [], {}
    for variants in products:
        canonical_key = len(shoes)
        for key, (term, year, colorway) in enumerate(variants, canonical_key):
            shoes.append({"shoe_key": key, "search_term": term, "colorway": colorway})
            drops += [(key, key, f"{year}-01-01", 1, "general", "US")] if year else []
            expected[key] = canonical_key
    tables = {"dim_shoes": shoes, "dim_drops": drops, "fact_sales": []}
    identities = resolve_identities(
        *(make_df(spark, name, rows) for name, rows in tables.items())
    )
    assert dict(texts(identities, "shoe_key", "main_shoe_key")) == expected


@pytest.mark.parametrize("length", [8, 32, 33, 34, 32_000])
def test_single_character_typos_match_quickly_at_any_position_and_length(spark, length):
    word = "".join(chr(0x4E00 + i * i % 9973) for i in range(length))
    middle = length // 2
    typos = [word[1:], word[:-1], word + "x", word[:middle] + "x" + word[middle + 1 :]]
    words = make_df(
        spark, "word string", [(text,) for text in (word, *typos, word[1:-1] + "xy")]
    )
    start_time = time.monotonic()
    word_hashes, *typo_hashes, multi_edit_hashes = (
        set(row[0])
        for row in words.select(deletion_variant_hashes(F.col("word"))).collect()
    )
    assert (
        all(word_hashes & hashes for hashes in typo_hashes)
        and not word_hashes & multi_edit_hashes
    )
    assert time.monotonic() - start_time < 20


def test_merge_is_idempotent(merged):
    assert merge_shoes(merged[0]).filter("variant_count > 1").isEmpty()


def test_dataset_merge_combines_slug_variants_and_preserves_sales(
    spark, data_dir, duck
):
    result = queries.shoe_identity_merge(spark, data_dir)
    variants = texts(
        queries.term_variants(spark, data_dir), "shoe_key", "main_shoe_key"
    )
    assert (
        texts(result.filter("variant_count > 1"), "shoe_key", "main_shoe_key")
        == variants
    )
    known_sales = duck.sql("FROM fact_sales SEMI JOIN dim_shoes USING (shoe_key)")
    assert sum(row.sale_count for row in result.collect() if not row.merged) == len(
        known_sales
    )


def test_titles_are_matched_by_most_specific_phrase(spark):
    terms = [(1, "Halvex Comet 72 Pine Bebotoba"), (2, "Halvex Comet 72 Écru Kevokepo")]
    shoes = make_df(spark, "shoe_key bigint, search_term string", terms)
    training_titles = [(1, "Halvex Comet 72 size 9")] * 9 + [(2, "the Moonboot")] * 5
    phrases = learn_phrases(
        make_df(spark, "shoe_key bigint, title string", training_titles), shoes
    )
    cases = {
        " HALVEX COMET 72 ecru size 9 ": 2,
        "Halvex Comet 72 Kevokeo": 2,
        "Kevakepo": 2,
        "spare laces " * 500 + "moonboot": 2,
        "Halvex Comet 72 US 10": 1,
        "garden hose": None,
        "": None,
    }
    titles = make_df(spark, "sale_key bigint, title string", list(enumerate(cases)))
    assert (
        dict(texts(match_titles(titles, phrases), "title", "predicted_shoe_key"))
        == cases
    )


def test_holdout_title_match_accuracy_exceeds_90_percent(
    spark, data_dir, duck, cluster_like
):
    matches = queries.listing_shoe_match(spark, data_dir).collect()
    holdout_sql = f"""SELECT sale_key, shoe_key FROM fact_sales SEMI JOIN dim_shoes USING (shoe_key)
                   WHERE source = 'ebay' AND title IS NOT NULL AND sold_date >= '{HOLDOUT_START}'"""
    assert sorted(row[:2] for row in matches) == sorted(
        duck.sql(holdout_sql).fetchall()
    )
    assert sum(row.shoe_key == row.predicted_shoe_key for row in matches) > 0.9 * len(
        matches
    )
