"""Build the watchlist of top-selling search terms to fetch demand signals for."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.market import WATCHLIST_SIZE
from solemart.operators.frames import literal_frame
from solemart.operators.ordering import top_rows


def count_by_term(sales: DataFrame) -> DataFrame:
    """Aggregate sales count, first row ID and last sale date per term. Supports streaming input."""
    return sales.groupBy("search_term").agg(
        F.count("*").alias("sales_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("sold_date").alias("last_sold_date"),
    )


def get_top_terms(term_counts: DataFrame, size: int = WATCHLIST_SIZE) -> DataFrame:
    """Return the top ``size`` terms by sales count, breaking ties by first occurrence."""
    top_terms = top_rows(term_counts, [F.desc("sales_count"), "first_row_id"], size)
    return top_terms.select("position", "search_term", "sales_count")


def choose_watchlist(
    sales: DataFrame, size: int = WATCHLIST_SIZE, fallback_terms: Sequence[str] = ()
) -> DataFrame:
    """Return the top-selling terms, or ``fallback_terms`` in order if there are no sales."""
    if fallback_terms and sales.isEmpty():
        return build_watchlist_from_terms(sales.sparkSession, fallback_terms)
    return get_top_terms(count_by_term(sales), size)


def build_watchlist_from_terms(spark: SparkSession, terms: Sequence[str]) -> DataFrame:
    """Build a watchlist from the deduplicated terms, each with a sales count of zero."""
    rows = (
        {"position": position, "search_term": term, "sales_count": 0}
        for position, term in enumerate(dict.fromkeys(terms), start=1)
    )
    return literal_frame(
        spark, rows, "position int, search_term string, sales_count bigint"
    )
