"""Load the shoe and release dimensions from curated lists and landed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.functions.text import null_if_empty
from solemart.market import EXPORT_SOURCE
from solemart.operators.dedup import first_per_key, prefilter_for_join
from solemart.operators.frames import observe_counts, union_all
from solemart.operators.joins import join_lookup
from solemart.quality.rules import IS_VALID, apply_rules
from solemart.schemas import FIRST_EXPORTS, SHOE_ATTRIBUTES
from solemart.sources.envelopes import ARRIVAL_COLUMNS
from solemart.sources.scratch import materialize
from solemart.warehouse.store import Warehouse


def get_distinct_terms(records: DataFrame) -> DataFrame:
    """Return the distinct non-null search terms in ``records``."""
    return records.select("search_term").dropna().distinct()


def with_shoe_keys(
    df: DataFrame, shoes: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Replace each row's ``search_term`` with its ``shoe_key``, dropping unmatched rows.

    If a corrupt dimension has duplicate terms, the lowest key is used to avoid join fan-out.
    """
    join_key = ["search_term"]
    lookup_df = (
        prefilter_for_join(shoes, df, join_key)
        .groupBy(*join_key)
        .agg(*alias_columns(shoe_key="min(shoe_key)"))
    )
    return join_lookup(df, lookup_df, join_key, spread_by=spread_by).drop(*join_key)


def with_row_counts(shoes: DataFrame, **dfs_by_name: DataFrame) -> DataFrame:
    """For each ``name=df``, add a column ``name`` with the shoe's row count in ``df``."""
    tagged_dfs = (
        df.selectExpr("shoe_key", f"1 AS {name}") for name, df in dfs_by_name.items()
    )
    count_exprs = (F.count(name).alias(name) for name in dfs_by_name)
    counts_df = union_all(tagged_dfs).groupBy("shoe_key").agg(*count_exprs)
    return shoes.join(counts_df, "shoe_key", "left").fillna(0, list(dfs_by_name))


def insert_by_term(
    warehouse: Warehouse, table_name: str, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Resolve registered search terms to shoe keys, then call ``Warehouse.insert_new``."""
    keyed_df = with_shoe_keys(df, warehouse.read("dim_shoes"), spread_by=order_by)
    return warehouse.insert_new(table_name, keyed_df, order_by)


def register_shoes(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Insert a shoe without attributes for each new search term; return the inserted rows."""
    return warehouse.insert_new(
        "dim_shoes", get_distinct_terms(records), ["search_term"]
    )


def first_exports(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Return each term's first export record across ``records`` and previously loaded runs."""
    exports_df = records.filter(F.col("source") == EXPORT_SOURCE).select(
        *FIRST_EXPORTS.names
    )
    return first_per_key(
        exports_df.union(warehouse.first_exports.read()),
        ["search_term"],
        ARRIVAL_COLUMNS,
    )


def enrich_shoes(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Set each shoe's brand and model name from its first export record; return those shoes.

    Blank values also overwrite: the brand becomes null and the name falls back to the search term.
    """
    attributes_df = first_exports(warehouse, records).select(
        "search_term",
        null_if_empty("brand").alias("brand"),
        F.coalesce(null_if_empty("title"), "search_term").alias("model_name"),
    )
    return _overwrite_attributes(warehouse, attributes_df)


def seed_shoes(warehouse: Warehouse, curated_df: DataFrame) -> DataFrame:
    """Upsert curated shoes by term (nulls also overwrite) and return them with ``action``."""
    curated_df = curated_df.select("search_term", *SHOE_ATTRIBUTES)
    updated_df = _overwrite_attributes(warehouse, curated_df).withColumn(
        "action", F.lit("updated")
    )
    inserted_df = warehouse.insert_new("dim_shoes", curated_df, ["search_term"])
    return updated_df.unionByName(inserted_df.withColumn("action", F.lit("inserted")))


def seed_releases(warehouse: Warehouse, curated_df: DataFrame) -> DataFrame:
    """Insert and return valid curated releases of known shoes, keeping the first entry per key."""
    valid_df = apply_rules(curated_df, "curated_drops").filter(IS_VALID)
    return insert_by_term(warehouse, "dim_drops", valid_df, ["entry_id"])


def derive_releases(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Insert and return releases from export records that have a release date and retail price."""
    releases_df = (
        records.filter(F.col("source") == EXPORT_SOURCE)
        .select("search_term", "release_date", "retail_price", *ARRIVAL_COLUMNS)
        .filter("release_date IS NOT NULL AND retail_price IS NOT NULL")
    )
    return insert_by_term(warehouse, "dim_drops", releases_df, ARRIVAL_COLUMNS)


def _overwrite_attributes(warehouse: Warehouse, attributes_df: DataFrame) -> DataFrame:
    """Update existing shoes by search term. The table is rewritten only if a value has changed."""
    attribute_cols = [name for name in attributes_df.columns if name != "search_term"]
    attributes_sql = f"struct({', '.join(attribute_cols)})"
    existing_df = (
        warehouse.read("dim_shoes")
        .withColumn("before", F.expr(attributes_sql))
        .drop(*attribute_cols)
    )
    updated_df = existing_df.join(attributes_df, "search_term")
    updated_df, observation = observe_counts(
        updated_df, {"changed": f"before <> {attributes_sql}"}
    )
    updated_df = materialize(updated_df.drop("before"), "shoe-updates")
    if observation.get["changed"]:
        warehouse.update("dim_shoes", updated_df)
    return updated_df
