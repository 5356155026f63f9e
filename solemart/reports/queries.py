"""Predefined dashboard queries over the warehouse tables in a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.marts.enriched import enrich_interest
from solemart.marts.models import Models
from solemart.marts.queries import sales_enriched
from solemart.operators.frames import union_all
from solemart.reports import market, shoe
from solemart.sources.scratch import new_scratch_path


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the market's headline metrics and sale date range."""
    return market.build_overview(sales_enriched(spark, data_dir))


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the count of shoes with sales, mean and peak premium, and sales count."""
    return market.compute_headline_metrics(
        market.summarize_shoes(sales_enriched(spark, data_dir))
    )


def sale_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the first and last sale dates."""
    date_ranges = Models.of_dataset(spark, data_dir).sale_spans
    return market.date_bounds(date_ranges.select(F.explode("span").alias("sold_date")))


def premium_ranking(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 1, 1),
    end: date = date(2024, 6, 30),
) -> DataFrame:
    """Rank all shoes by mean premium from ``start`` to ``end``, inclusive."""
    return market.rank_terms(
        market.term_premiums(sales_enriched(spark, data_dir), start, end)
    )


def top_premium_shoes(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top shoes by mean premium under both nulls-first and nulls-last ordering."""
    premiums = market.term_premiums(sales_enriched(spark, data_dir))
    premiums = premiums.select("search_term", "avg_premium", "sales_count")
    return union_all(
        market.top_terms(premiums, limit, nulls_last).select(
            F.lit(nulls_last).alias("nulls_last"), "*"
        )
        for nulls_last in (False, True)
    )


def drop_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release history, newest first, with each shoe's all-time resale metrics."""
    models = Models.of_dataset(spark, data_dir)
    performance = market.summarize_shoes(models.int_sales_enriched).join(
        models.stg_shoes, "shoe_key"
    )
    return market.release_calendar(models.stg_drops, performance)


def shoe_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted search terms that have sales, for users to select from."""
    return shoe.list_terms_with_sales(Models.of_dataset(spark, data_dir).sale_spans)


def shoe_trajectory(
    spark: SparkSession, data_dir: str, term: str | None = None
) -> DataFrame:
    """Return a shoe's sales and premiums over time, defaulting to the best-selling shoe."""
    models = Models.of_dataset(spark, data_dir)
    shoe_key = shoe.resolve_shoe_key(models.stg_shoes, term, models.stg_sales)
    return shoe.sales_chart(models.for_shoe(shoe_key).int_sales_enriched)


def shoe_interest(
    spark: SparkSession, data_dir: str, term: str | None = None
) -> DataFrame:
    """Return a shoe's search interest over time, defaulting to the shoe with the most points."""
    models = Models.of_dataset(spark, data_dir)
    shoe_key = shoe.resolve_shoe_key(models.stg_shoes, term, models.stg_search_interest)
    return shoe.interest_chart(models.for_shoe(shoe_key).stg_search_interest)


def recent_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shoe's premium over its last seven days with the rest of its last 90 days."""
    return shoe.compare_recent_to_baseline(sales_enriched(spark, data_dir))


def premium_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shoe's mean premium per size."""
    return shoe.size_curves(sales_enriched(spark, data_dir))


def shoe_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detail page panels for every shoe with sales and return the sorted shoe list."""
    models = Models.of_dataset(spark, data_dir)
    panels = shoe.write_panels(
        models.int_sales_enriched,
        enrich_interest(models.stg_search_interest, models.stg_shoes),
        new_scratch_path(spark, "panels"),
    )
    return shoe.panel_index(panels)
