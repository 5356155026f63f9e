"""Shoe-level reports, for a single search term or all terms at once."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.functions.figures import as_percent, mean, safe_divide
from solemart.marts.trajectory import (
    SALE_COLUMNS,
    aggregate_daily_totals,
    with_rolling_premium,
)
from solemart.operators.frames import run_concurrently, union_all
from solemart.operators.joins import join_lookup
from solemart.operators.ordering import number_rows
from solemart.operators.sizes import measured
from solemart.schemas import FRACTION
from solemart.sources.tables import Table

RECENT_DAYS = 7
BASELINE_DAYS = 90

# Sort columns for each panel on a shoe's detail page.
PANEL_ORDER = {
    "trajectory": ("sold_date", "sale_key"),
    "recent_vs_baseline": (),
    "size_curve": ("size",),
    "interest": ("point_date", "interest_key"),
}

CHART_COLUMNS = (
    "sold_date",
    "sold_price",
    "pct_premium",
    "rolling_7d_avg_pct_premium",
    "size",
)


def lookup_shoe_key(shoes: DataFrame, term: str) -> int | None:
    """Return the shoe key for an exact search term match, or None if there is no match."""
    return _first_shoe_key(shoes.filter(F.col("search_term") == term))


def resolve_shoe_key(
    shoes: DataFrame, term: str | None, facts: DataFrame
) -> int | None:
    """Return the shoe key for ``term`` or, if it is None, the most frequent key in ``facts``."""
    if term is not None:
        return lookup_shoe_key(shoes, term)
    fact_counts = facts.groupBy("shoe_key").count().join(shoes, "shoe_key")
    return _first_shoe_key(fact_counts.orderBy(F.desc("count"), "search_term"))


def list_terms_with_sales(sales: DataFrame) -> DataFrame:
    """List the distinct search terms with sales, numbered in binary collation order."""
    return number_rows(sales.select("search_term").distinct(), ["search_term"])


def sales_chart(enriched_sales: DataFrame) -> DataFrame:
    """Order one shoe's enriched sales (see ``Models.for_shoe``) and add the rolling premium."""
    sales = with_rolling_premium(enriched_sales).select("sale_key", *CHART_COLUMNS)
    return number_rows(sales, PANEL_ORDER["trajectory"]).drop("sale_key")


def interest_chart(interest: DataFrame) -> DataFrame:
    """Order one shoe's staged interest points. All regions are included, so dates can repeat."""
    points = interest.select("interest_key", "point_date", "interest")
    return number_rows(points, PANEL_ORDER["interest"]).drop("interest_key")


def compare_recent_to_baseline(sales: DataFrame) -> DataFrame:
    """Compare each shoe's mean premium in the 7 days up to its last sale with the prior 83 days."""
    last_sale_date = F.max("sold_date").over(Window.partitionBy("search_term"))
    daily_totals = aggregate_daily_totals(sales, "search_term").withColumn(
        "last_sale_date", last_sale_date
    )

    def mean_between(min_age: int, max_age: int) -> Column:
        age_filter = f"FILTER (WHERE datediff(last_sale_date, sold_date) BETWEEN {min_age} AND {max_age})"
        return safe_divide(
            F.expr(f"sum(premium_sum) {age_filter}"),
            F.expr(f"sum(premium_count) {age_filter}"),
        )

    recent = mean_between(0, RECENT_DAYS - 1)
    baseline = mean_between(RECENT_DAYS, BASELINE_DAYS - 1)
    return daily_totals.groupBy("search_term", "last_sale_date").agg(
        *alias_columns(
            recent_premium=recent.cast(FRACTION),
            baseline_premium=baseline.cast(FRACTION),
            delta_points=as_percent(recent - baseline),
        )
    )


def size_curves(sales: DataFrame) -> DataFrame:
    """Compute the sales count and mean premium per shoe and size, excluding null sizes."""
    return (
        sales.filter("size IS NOT NULL")
        .groupBy("search_term", "size")
        .agg(
            *alias_columns(
                sales_count="count(*)",
                avg_pct_premium=mean("pct_premium").cast(FRACTION),
            )
        )
    )


def write_panels(
    enriched_sales: DataFrame, interest: DataFrame, panels_dir: str
) -> dict[str, DataFrame]:
    """Write the four panels for every shoe with sales and return the written tables.

    ``interest`` comes from ``enrich_interest``. The files are sorted by search term so that
    ``read_panels`` can prune row groups that do not contain the requested shoe.
    """
    sales = measured(enriched_sales.select(*SALE_COLUMNS).drop("brand", "silhouette"))
    shoe_keys = measured(sales.select("shoe_key").distinct())
    points = join_lookup(
        interest, shoe_keys, ["shoe_key"], "left_semi", spread_by=["interest_key"]
    )
    panels = {
        "trajectory": with_rolling_premium(sales).select(
            "search_term", "sale_key", *CHART_COLUMNS
        ),
        "recent_vs_baseline": compare_recent_to_baseline(sales),
        "size_curve": size_curves(sales),
        "interest": points.select(
            "search_term", "interest_key", "point_date", "interest"
        ),
    }
    spark = enriched_sales.sparkSession

    def write_panel(name: str) -> DataFrame:
        sorted_df = panels[name].orderBy("search_term", *PANEL_ORDER[name])
        return Table(spark, f"{panels_dir}/{name}").replace(sorted_df)

    return run_concurrently(
        spark, {name: partial(write_panel, name) for name in panels}
    )


def read_panels(
    spark: SparkSession, panels_dir: str, term: str
) -> dict[str, DataFrame]:
    """Read one shoe's stored panels, each sorted in display order."""
    return {
        name: Table(spark, f"{panels_dir}/{name}")
        .read()
        .filter(F.col("search_term") == term)
        .orderBy("search_term", *sort_cols)
        for name, sort_cols in PANEL_ORDER.items()
    }


def panel_index(panels: dict[str, DataFrame]) -> DataFrame:
    """Return the sorted list of shoes with panels, with panel row counts and sale date ranges."""
    combined_df = union_all(
        [
            panels["trajectory"].select("search_term", "sold_date"),
            panels["size_curve"].select("search_term", "size"),
            panels["interest"].select("search_term", "point_date"),
        ]
    )
    panel_stats = combined_df.groupBy("search_term").agg(
        *alias_columns(
            trajectory_rows="count(sold_date)",
            first_sale_date="min(sold_date)",
            last_sale_date="max(sold_date)",
            size_rows="count(size)",
            interest_rows="count(point_date)",
        )
    )
    return number_rows(panel_stats, ["search_term"])


def _first_shoe_key(shoes: DataFrame) -> int | None:
    first_row = shoes.select("shoe_key").first()
    return first_row["shoe_key"] if first_row else None
