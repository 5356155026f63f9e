"""Record count reconciliation for warehouse loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.market import INTEREST_SOURCE, POST_SOURCE, SALE_SOURCES, SOURCES
from solemart.operators.dedup import prefilter_for_join
from solemart.operators.frames import union_all, with_placeholder_rows
from solemart.operators.joins import join_lookup
from solemart.operators.sizes import estimate_task_count
from solemart.quality.rules import IS_INVALID, apply_source_rules
from solemart.sources.envelopes import ARRIVAL_COLUMNS
from solemart.warehouse.dimensions import with_shoe_keys
from solemart.warehouse.store import TABLE_KEYS

_SOURCES_BY_TABLE = {
    "fact_sales": SALE_SOURCES,
    "fact_social_posts": (POST_SOURCE,),
    "fact_search_interest": (INTEREST_SOURCE,),
}
_COUNT_COLUMNS = ("landed", "quarantined", "already_stored", "inserted")


def reconcile_record_counts(
    records: DataFrame,
    tables_before_load: Mapping[str, DataFrame],
    inserted_by_table: Mapping[str, DataFrame],
) -> DataFrame:
    """Count each source's ``landed`` records by the first load outcome that applies.

    The outcomes are ``quarantined``, ``already_stored`` (present in ``tables_before_load``),
    ``repeated`` (duplicated within the load) and ``inserted`` (counted from ``inserted_by_table``).
    ``records`` is scanned several times, so it should be materialized to avoid reparsing.
    """
    validated_df = apply_source_rules(records).withColumn("broken", F.expr(IS_INVALID))
    count_dfs = [
        validated_df.selectExpr(
            "source", "1L AS landed", "bigint(broken) AS quarantined"
        )
    ]
    for table_name, sources in _SOURCES_BY_TABLE.items():
        natural_key = list(TABLE_KEYS[table_name].natural)
        incoming_df = validated_df.filter(
            ~F.col("broken") & F.col("source").isin(*sources)
        )
        num_tasks = estimate_task_count(incoming_df, tables_before_load[table_name])
        if "shoe_key" in natural_key:
            incoming_df = with_shoe_keys(
                incoming_df, tables_before_load["dim_shoes"], spread_by=ARRIVAL_COLUMNS
            )
        existing_keys_df = prefilter_for_join(
            tables_before_load[table_name].select(*natural_key),
            incoming_df,
            natural_key,
        )
        matched_df = join_lookup(
            incoming_df,
            existing_keys_df,
            natural_key,
            "left_semi",
            spread_by=ARRIVAL_COLUMNS,
            tasks=num_tasks,
        )
        source_sql = "source" if len(sources) > 1 else f"'{sources[0]}' AS source"
        count_dfs.append(matched_df.selectExpr("source", "1L AS already_stored"))
        count_dfs.append(
            inserted_by_table[table_name].selectExpr(source_sql, "1L AS inserted")
        )
    return (
        with_placeholder_rows(union_all(count_dfs), "source", SOURCES)
        .groupBy("source")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
        .withColumn(
            "repeated", F.expr("landed - quarantined - already_stored - inserted")
        )
        .select(
            "source", "landed", "quarantined", "already_stored", "repeated", "inserted"
        )
    )
