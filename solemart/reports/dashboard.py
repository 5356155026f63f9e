"""Dashboard queries that read the materialized marts instead of the raw fact tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.marts.models import mart_table
from solemart.reports import market, shoe
from solemart.sources.dataset import read_table


class Dashboard:
    """One method per panel. Each returns a DataFrame in display order for the caller to collect."""

    def __init__(self, spark: SparkSession, warehouse_dir: str, analytics_dir: str):
        self.spark = spark
        self.warehouse_dir = warehouse_dir
        self.analytics_dir = analytics_dir

    def headlines(self) -> DataFrame:
        """Return the number of shoes tracked, their mean and peak premium, and total sales."""
        return market.compute_headline_metrics(self._mart("mart_shoe_performance"))

    def date_bounds(self) -> DataFrame:
        """Return the first and last sale dates."""
        return market.date_bounds(self._mart("mart_price_trajectory"))

    def ranking(
        self,
        start: date | None = None,
        end: date | None = None,
        nulls_last: bool = False,
    ) -> DataFrame:
        """Rank all shoes by mean premium within a sale date range; see ``rank_terms``."""
        return market.rank_terms(self._premiums(start, end), nulls_last)

    def top_shoes(
        self,
        start: date | None = None,
        end: date | None = None,
        nulls_last: bool = False,
    ) -> DataFrame:
        """Return the top ten shoes in the ranking."""
        return market.top_terms(self._premiums(start, end), nulls_last=nulls_last)

    def calendar(self) -> DataFrame:
        """Return the release history with each shoe's resale metrics."""
        drops = read_table(self.spark, self.warehouse_dir, "dim_drops")
        return market.release_calendar(drops, self._mart("mart_shoe_performance"))

    def shoes(self) -> DataFrame:
        """List the search terms that have a detail page."""
        return shoe.list_terms_with_sales(self._mart("mart_shoe_performance"))

    def trajectory(self, term: str) -> DataFrame:
        """Return a shoe's sales with their premium and rolling average premium."""
        sales = self._of_term("mart_price_trajectory", term)
        return sales.orderBy("sold_date", "sale_key").select(*shoe.CHART_COLUMNS)

    def recent_vs_baseline(self, term: str) -> DataFrame:
        """Compare a shoe's mean premium over its last seven days with its baseline."""
        return shoe.compare_recent_to_baseline(
            self._of_term("mart_price_trajectory", term)
        )

    def size_curve(self, term: str) -> DataFrame:
        """Return a shoe's mean premium per size."""
        return shoe.size_curves(self._of_term("mart_price_trajectory", term)).orderBy(
            "size"
        )

    def interest(self, term: str) -> DataFrame:
        """Return a shoe's search interest for all regions."""
        points = self._of_term("mart_search_interest", term)
        return points.orderBy("point_date", "geo").select("point_date", "interest")

    def _mart(self, name: str) -> DataFrame:
        return mart_table(self.spark, self.analytics_dir, name).read()

    def _of_term(self, name: str, term: str) -> DataFrame:
        """Read one shoe's rows, filtering on the files' sort key to enable row group pruning."""
        shoe_key = shoe.lookup_shoe_key(
            read_table(self.spark, self.warehouse_dir, "dim_shoes"), term
        )
        return self._mart(name).filter(F.col("shoe_key") == shoe_key)

    def _premiums(self, start: date | None, end: date | None) -> DataFrame:
        trajectory = mart_table(self.spark, self.analytics_dir, "mart_price_trajectory")
        return market.term_premiums(trajectory.read_between(start, end))
