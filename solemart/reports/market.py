"""Market-wide reports: headline metrics, rankings and the release calendar."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.functions.figures import as_percent, mean, volatility
from solemart.operators.joins import join_lookup
from solemart.operators.ordering import number_rows, top_rows
from solemart.schemas import FRACTION


def summarize_shoes(sales: DataFrame) -> DataFrame:
    """Compute each shoe's sale date range and the performance mart metrics that need no sort."""
    return sales.groupBy("shoe_key").agg(
        *alias_columns(
            sales_count="count(*)",
            avg_pct_premium=mean("pct_premium").cast(FRACTION),
            peak_pct_premium="max(pct_premium)",
        ),
        *_date_range_aggregates("sold_date", "sold_date"),
    )


def compute_headline_metrics(performance: DataFrame) -> DataFrame:
    """Aggregate the performance mart to one row, weighting shoes equally in the mean premium."""
    return performance.agg(*_headline_aggregates())


def date_bounds(sales: DataFrame) -> DataFrame:
    """Return one row with the first and last sale dates, the widest range a ranking can cover."""
    return sales.agg(*_date_range_aggregates("sold_date", "sold_date"))


def build_overview(sales: DataFrame) -> DataFrame:
    """Compute the headline metrics and date bounds in a single pass over the sales."""
    return summarize_shoes(sales).agg(
        *_headline_aggregates(),
        *_date_range_aggregates("first_sale_date", "last_sale_date"),
    )


def term_premiums(
    sales: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Compute percentage premiums and volatility per search term from ``start`` to ``end``."""
    if start is not None:
        sales = sales.filter(F.col("sold_date") >= start)
    if end is not None:
        sales = sales.filter(F.col("sold_date") <= end)
    return sales.groupBy("search_term").agg(
        *alias_columns(
            sales_count="count(*)",
            avg_premium=as_percent(mean("pct_premium")),
            peak_premium=as_percent(F.max("pct_premium")),
            volatility=volatility("pct_premium"),
        )
    )


def rank_terms(premiums: DataFrame, nulls_last: bool = False) -> DataFrame:
    """Rank the output of ``term_premiums`` by descending mean premium.

    Unless ``nulls_last`` is set, shoes with no retail price sort first to expose the missing data.
    """
    return number_rows(premiums, _premium_desc_order(nulls_last))


def top_terms(
    premiums: DataFrame, limit: int = 10, nulls_last: bool = False
) -> DataFrame:
    """Return the top ``limit`` rows of ``rank_terms`` without a full sort."""
    return top_rows(premiums, _premium_desc_order(nulls_last), limit)


def release_calendar(drops: DataFrame, performance: DataFrame) -> DataFrame:
    """List the releases of shoes with sales, newest first, with each shoe's all-time metrics."""
    metrics = performance.select(
        "shoe_key",
        "brand",
        "model_name",
        "sales_count",
        as_percent("avg_pct_premium").alias("avg_pct_premium"),
        as_percent("peak_pct_premium").alias("peak_pct_premium"),
    )
    releases = join_lookup(drops, metrics, ["shoe_key"], spread_by=["drop_key"]).select(
        "drop_key",
        "release_date",
        "brand",
        "model_name",
        "release_type",
        "retail_price",
        "sales_count",
        "avg_pct_premium",
        "peak_pct_premium",
    )
    return number_rows(releases, [F.desc("release_date"), "drop_key"])


def _headline_aggregates() -> list[Column]:
    return alias_columns(
        shoes_tracked="count(*)",
        mean_premium=mean("avg_pct_premium").cast(FRACTION),
        highest_peak_premium="max(peak_pct_premium)",
        total_sales="sum(sales_count)",
    )


def _date_range_aggregates(start_col: str, end_col: str) -> list[Column]:
    return alias_columns(
        first_sale_date=F.min(start_col), last_sale_date=F.max(end_col)
    )


def _premium_desc_order(nulls_last: bool) -> list[Column]:
    descending = F.desc_nulls_last if nulls_last else F.desc_nulls_first
    return [descending("avg_premium"), F.asc("search_term")]
