"""Resolve and merge duplicate shoes whose search terms refer to the same product.

Each term generates a few match keys, and shoes that share a key are linked. Grouping by key
finds variants without any pairwise comparison of terms.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.functions.text import null_if_empty
from solemart.marts.enriched import build_shoe_catalog
from solemart.matching.terms import with_canonical_shoe
from solemart.matching.words import (
    bag_hash,
    bag_sum,
    is_typo_candidate,
    deletion_variant_hashes,
    normalize_text,
    reduce_hash,
    split_words,
)
from solemart.operators.components import connected_components
from solemart.operators.dedup import first_per_key
from solemart.operators.frames import with_pushdown_barrier, run_concurrently
from solemart.operators.joins import join_lookup
from solemart.operators.sizes import measured
from solemart.schemas import SHOE_ATTRIBUTES
from solemart.sources.scratch import materialize
from solemart.sources.tables import KeyedTable
from solemart.warehouse.dimensions import with_row_counts
from solemart.warehouse.store import TABLE_KEYS, SHOE_CHILD_TABLES, Warehouse

_PROFILE_ATTRIBUTES = ("brand", "colorway", "gender")

# Seller abbreviations mapped to their expansions.
ABBREVIATIONS = {
    "blk": "black",
    "blu": "blue",
    "grn": "green",
    "gry": "grey",
    "hi": "high",
    "lo": "low",
    "ltd": "limited",
    "prm": "premium",
    "rnr": "runner",
    "wht": "white",
    "wmns": "womens",
}


def resolve_identities(
    shoes: DataFrame,
    drops: DataFrame,
    fact_sales: DataFrame,
    abbreviations: Mapping[str, str] = ABBREVIATIONS,
) -> DataFrame:
    """Return each shoe with ``main_shoe_key``, the key of its product's best-selling variant.

    Terms that differ only in case, accents or punctuation normalize to one spelling. Spellings
    match if they differ in word order, in ``abbreviations`` or by a typo in one long word, and
    their profiles (first release date, brand, colorway and gender) are compatible:

    * Spellings with identical profiles are linked. Typo matches also require a release date.
    * A group with an incomplete profile joins a matching group that fills in missing values and
      agrees on the rest, provided there is exactly one such group.

    As a result, a product never gets conflicting values from different spellings.
    """
    terms = build_shoe_catalog(shoes, drops).withColumn(
        "plain", normalize_text("search_term")
    )
    terms = measured(terms.filter("plain <> ''"))
    attributes = (
        F.min(null_if_empty(normalize_text(name))) for name in _PROFILE_ATTRIBUTES
    )
    profile = F.array(F.min("release_date").cast("string"), *attributes)
    spellings = terms.groupBy("plain").agg(
        *alias_columns(spelling="min(shoe_key)", profile=profile)
    )
    spellings = materialize(spellings, "spellings")
    shoe_spellings = join_lookup(terms, spellings, ["plain"], spread_by=["shoe_key"])

    match_keys = materialize(
        _generate_match_keys(spellings, abbreviations), "match-keys"
    )
    key_flags = match_keys.groupBy("match_key").agg(
        F.expr("min(spelling) < max(spelling) AS is_shared")
    )
    match_keys = materialize(
        join_lookup(
            match_keys,
            key_flags.filter("is_shared"),
            ["match_key"],
            spread_by=["spelling"],
        ),
        "shared-keys",
    )
    groups = connected_components(_exact_match_edges(match_keys))
    edges = (
        shoe_spellings.select("shoe_key", "spelling")
        .union(groups)
        .union(_partial_profile_edges(match_keys, groups))
    )
    products = connected_components(edges)
    shoes_with_product = (
        with_row_counts(shoes, sales_count=fact_sales)
        .join(products.toDF("shoe_key", "product"), "shoe_key", "left")
        .withColumn("product", F.coalesce("product", "shoe_key"))
    )
    return with_canonical_shoe(shoes_with_product, "product").drop("product")


def merge_shoes(
    warehouse: Warehouse, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> DataFrame:
    """Merge duplicates into their canonical shoe and return the ``resolve_identities`` result.

    Releases and facts are remapped before any shoe is deleted, so a failure leaves no orphans.
    Releases and search interest rows that become duplicates are saved in ``discarded_rows``.
    """
    shoes, drops, sales = map(warehouse.read, ("dim_shoes", "dim_drops", "fact_sales"))
    identities = materialize(
        resolve_identities(shoes, drops, sales, abbreviations), "identities"
    )
    variants = measured(identities.filter("variant_count > 1"))
    if not variants.isEmpty():
        child_tables = SHOE_CHILD_TABLES.values()
        remap_jobs = {
            name: partial(_remap_shoe_keys, warehouse, name, variants)
            for name in child_tables
        }
        run_concurrently(warehouse.spark, remap_jobs)
        unaffected_shoes = shoes.join(variants, "shoe_key", "left_anti")
        warehouse.tables["dim_shoes"].replace(
            unaffected_shoes.unionByName(_build_canonical_shoes(variants))
        )
    return identities


def discarded_rows(warehouse: Warehouse, name: str) -> KeyedTable:
    """Return the archive of rows that merges removed from a table, with ``former_shoe_key``."""
    location = f"{warehouse.location}/discarded/{name}"
    return KeyedTable(warehouse.spark, location, [TABLE_KEYS[name].surrogate])


def _generate_match_keys(
    spellings: DataFrame, abbreviations: Mapping[str, str]
) -> DataFrame:
    """Return each spelling's ``profile`` and match keys; ``is_slip`` marks typo-tolerant keys."""
    expansions = F.map_from_arrays(
        F.lit(list(abbreviations)), F.lit(list(abbreviations.values()))
    )

    def expand_abbreviation(word: Column) -> Column:
        return F.coalesce(expansions[word], word) if abbreviations else word

    # Normalization strips "&" as punctuation, so remove "and" to match.
    words = F.transform(
        F.array_remove(split_words("plain"), "and"), expand_abbreviation
    )
    tokenized = with_pushdown_barrier(spellings, words=words)
    tokenized = with_pushdown_barrier(
        tokenized, bag=bag_sum(F.transform("words", lambda word: bag_hash(word)))
    )
    typo_keys = (
        tokenized.selectExpr("spelling", "profile", "bag", "explode(words) AS word")
        .filter(is_typo_candidate(F.col("word")))
        .withColumn("others", reduce_hash(F.col("bag") - bag_hash(F.col("word"))))
        .select(
            "spelling",
            "profile",
            "others",
            F.explode(deletion_variant_hashes(F.col("word"))),
        )
        .selectExpr(
            "spelling",
            "profile",
            "xxhash64(others, col) AS match_key",
            "true AS is_slip",
        )
    )
    return typo_keys.union(tokenized.selectExpr("spelling", "profile", "bag", "false"))


def _exact_match_edges(match_keys: DataFrame) -> DataFrame:
    """Link each spelling to the lowest spelling ID with the same match key and profile."""
    join_keys = ["match_key", "profile"]
    eligible_keys = match_keys.filter("NOT is_slip OR profile[0] IS NOT NULL")
    first_spellings = eligible_keys.groupBy(*join_keys).agg(
        F.min("spelling").alias("first")
    )
    return join_lookup(
        eligible_keys, first_spellings, join_keys, spread_by=["spelling"]
    ).select("spelling", "first")


def _partial_profile_edges(match_keys: DataFrame, groups: DataFrame) -> DataFrame:
    """Link each group to a group with a shared match key and a more complete profile, if unique.

    Each group is a candidate for every partial profile obtained by nulling some of its values.
    """
    group_profiles = match_keys.join(
        groups.toDF("spelling", "group"), "spelling", "left"
    ).selectExpr("match_key", "profile", "coalesce(group, spelling) AS group")
    masks = f"sequence(1, {2 ** (len(_PROFILE_ATTRIBUTES) + 1) - 1})"
    apply_mask = "mask -> transform(profile, (value, i) -> IF(bit_get(mask, i) = 0, value, NULL))"
    candidates = (
        group_profiles.selectExpr(
            "*", f"explode(array_distinct(transform({masks}, {apply_mask}))) AS offer"
        )
        .filter("offer <> profile")
        .groupBy("match_key", F.col("offer").alias("profile"))
        .agg(*alias_columns(lowest="min(group)", highest="max(group)"))
    )
    return (
        join_lookup(
            group_profiles, candidates, ["match_key", "profile"], spread_by=["group"]
        )
        .groupBy("group")
        .agg(*alias_columns(lowest="min(lowest)", highest="max(highest)"))
        .filter("lowest = highest")
        .select("group", "lowest")
    )


def _remap_shoe_keys(warehouse: Warehouse, name: str, variants: DataFrame) -> None:
    """Remap a table's shoe keys, preferring the canonical shoe's row on natural key conflicts."""
    existing = warehouse.read(name)
    keys = TABLE_KEYS[name]
    key_mapping = variants.select("shoe_key", "main_shoe_key")
    remapped = (
        join_lookup(
            existing, key_mapping, ["shoe_key"], "left", spread_by=[keys.surrogate]
        )
        .withColumn("moved", F.expr("shoe_key <> main_shoe_key"))
        .withColumn("former_shoe_key", F.col("shoe_key"))
        .withColumn("shoe_key", F.coalesce("main_shoe_key", "shoe_key"))
    )
    if "shoe_key" in keys.natural:
        affected = remapped.filter("moved IS NOT NULL")
        unaffected = remapped.filter("moved IS NULL")
        affected = measured(affected)
        deduplicated = first_per_key(affected, keys.natural, ["moved", keys.surrogate])
        duplicates = affected.join(deduplicated, keys.surrogate, "left_anti")
        discarded_rows(warehouse, name).upsert(
            duplicates.select(*existing.columns, "former_shoe_key")
        )
        remapped = unaffected.unionByName(deduplicated)
    warehouse.tables[name].replace(remapped.select(*existing.columns))


def _build_canonical_shoes(variants: DataFrame) -> DataFrame:
    """Build canonical shoes, filling each null from the best-selling variant that has a value."""
    attribute_aggs = {
        name: f"max_by({name}, struct(sales_count, ~shoe_key)) FILTER (WHERE {name} IS NOT NULL)"
        for name in ("search_term", *SHOE_ATTRIBUTES, "created_at")
    }
    canonical_shoes = variants.groupBy("main_shoe_key").agg(
        *alias_columns(**attribute_aggs)
    )
    return canonical_shoes.withColumnRenamed("main_shoe_key", "shoe_key")
