"""Pre-load audits of landed and raw data."""

from pyspark.sql import DataFrame

from solemart.functions.columns import alias_columns
from solemart.market import INTEREST_SOURCE, POST_SOURCE
from solemart.quality.violations import find_duplicate_keys
from solemart.sources.envelopes import parse_envelopes

# A landed record's target table and natural key.
_LANDED_KEY = {
    "target": f"""CASE source WHEN '{INTEREST_SOURCE}' THEN 'fact_search_interest'
                              WHEN '{POST_SOURCE}' THEN 'fact_social_posts'
                              ELSE 'fact_sales' END""",
    "key_value": f"""CASE source WHEN '{INTEREST_SOURCE}' THEN search_term
                                 WHEN '{POST_SOURCE}' THEN source_post_id
                                 ELSE source_item_id END""",
    "point_date": f"IF(source = '{INTEREST_SOURCE}', point_date, NULL)",
    "geo": f"IF(source = '{INTEREST_SOURCE}', geo, NULL)",
}


def audit_documents(documents: DataFrame) -> DataFrame:
    """Classify each landed document as stray, unreadable, no_records, miscounted, empty or ok."""
    return parse_envelopes(documents, ["search_term"]).selectExpr(
        "file_name",
        "source",
        """CASE WHEN source IS NULL THEN 'stray'
                WHEN envelope IS NULL THEN 'unreadable'
                WHEN records IS NULL THEN 'no_records'
                WHEN envelope.record_count IS DISTINCT FROM array_size(records) THEN 'miscounted'
                WHEN array_size(records) = 0 THEN 'empty'
                ELSE 'ok'
           END AS status""",
        "envelope.record_count AS declared_count",
        "nvl2(envelope, coalesce(array_size(records), 0L), NULL) AS actual_count",
    )


def find_duplicate_landed_keys(records: DataFrame) -> DataFrame:
    """Find duplicate natural keys in the landed records, ignoring incomplete keys."""
    natural_keys = (
        records.filter(
            f"source <> '{INTEREST_SOURCE}' OR isnotnull(point_date) AND isnotnull(geo)"
        )
        .select("file_name", *alias_columns(**_LANDED_KEY))
        .filter("key_value IS NOT NULL")
    )
    duplicates = find_duplicate_keys(
        natural_keys, list(_LANDED_KEY), origin="file_name"
    )
    return duplicates.withColumnRenamed("origins", "file_count")


def find_conflicting_retail_prices(export_sales: DataFrame) -> DataFrame:
    """Find releases with more than one retail price in the cleansed export.

    The load uses ``first_price``, which can affect every premium computed for the shoe. Consider
    curating a release manually when it differs from ``usual_price``, the most frequent price.
    """
    release_keys = ["search_term", "release_date"]
    price_aggregates = alias_columns(
        sales_count="sum(sales)",
        price_count="count(*)",
        first_price="min_by(retail_price, first_row)",
        usual_price="min_by(retail_price, struct(-sales, first_row))",
    )
    return (
        export_sales.filter("release_date IS NOT NULL AND retail_price IS NOT NULL")
        .groupBy(*release_keys, "retail_price")
        .agg(*alias_columns(sales="count(*)", first_row="min(row_id)"))
        .groupBy(*release_keys)
        .agg(*price_aggregates)
        .filter("price_count > 1")
    )
