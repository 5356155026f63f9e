"""Estimate a sale's fair price from its shoe, size, condition, source and date.

The log price is the sum of the log retail price, market-wide effects fitted by a regression, and
the shoe's own level: the recency-weighted mean of its residuals. Shoes with few or no sales are
shrunk toward their brand's level.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.models.features import hype
from solemart.models.regression import Regression, fit_regression
from solemart.operators.joins import join_lookup
from solemart.operators.quantiles import median, cumulative_value_counts
from solemart.operators.sizes import measured
from solemart.schemas import PRICE
from solemart.sources.scratch import materialize
from solemart.sources.tables import Table

# The enriched sales columns that the model reads.
PRICING_COLUMNS = (
    "sale_key",
    "shoe_key",
    "brand",
    "source",
    "condition",
    "size",
    "sold_date",
    "sold_price",
    "retail_price",
    "release_type",
    "days_since_release",
)

_SIZE_OFFSET = "nvl2(size, least(greatest(double(size), 3), 18) - 9.5, 0)"
_NUMERIC_FEATURES = {
    "size_offset": _SIZE_OFFSET,
    "size_rarity": f"pow({_SIZE_OFFSET}, 2)",
    "any_hype": "nvl2(days_since_release, hype, 0)",
    "limited_hype": "IF(release_type = 'limited', hype, 0)",
    "collab_hype": "IF(release_type = 'collab', hype, 0)",
    "lacks_retail": "IF(retail_price > 0, 0, 1)",
}
_CATEGORICAL_FEATURES = ("source", "condition", "release_type")
_LOG_RETAIL = "zeroifnull(ln(retail_price))"

# Half-life of a sale's weight in its shoe's level. The weight has a floor so that old sales
# still count for shoes with no recent ones.
_HALF_LIFE_DAYS = 45
_MIN_WEIGHT = 1e-3


@dataclass(frozen=True)
class FairPriceModel:
    """The market-wide regression, plus each shoe's ``level`` and ``sales`` count."""

    effects: Regression
    levels: DataFrame

    @classmethod
    def fit(cls, enriched_sales: DataFrame, as_of: date) -> "FairPriceModel":
        """Fit on enriched sales, which must share one currency and predate ``as_of``."""
        label = F.expr(f"ln(sold_price) - {_LOG_RETAIL}")
        sales = _with_features(enriched_sales).withColumn("label", label)
        # Aggregate sales with identical features into one weighted row, which gives the same fit.
        feature_groups = sales.groupBy(*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES)
        examples = feature_groups.agg(
            *alias_columns(label="avg(label)", weight="count(*)")
        )
        effects = fit_regression(
            examples, list(_NUMERIC_FEATURES), _CATEGORICAL_FEATURES
        )

        half_lives = F.datediff(F.lit(as_of), "sold_date") / _HALF_LIFE_DAYS
        levels = (
            effects.transform(sales)
            .withColumn("weight", F.pow(0.5, half_lives) + _MIN_WEIGHT)
            .groupBy("shoe_key", "maker")
            .agg(
                *alias_columns(
                    level="sum(weight * (label - prediction)) / sum(weight)",
                    sales="count(*)",
                )
            )
        )
        return cls(effects, materialize(levels, "shoe-levels"))

    def save(self, folder: str) -> None:
        """Save the model to a new folder."""
        self.effects.save(f"{folder}/effects")
        Table(self.levels.sparkSession, f"{folder}/levels").replace(self.levels)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FairPriceModel":
        """Load a model written by ``save``."""
        effects = Regression.load(spark, f"{folder}/effects")
        return cls(effects, Table(spark, f"{folder}/levels").read())

    def predict(self, enriched_sales: DataFrame) -> DataFrame:
        """Add ``predicted_price``, rounded to the cent, without using the actual sale price."""
        brand_levels = self.levels.groupBy("maker").agg(
            *alias_columns(brand_level="sum(level) / (count(*) + 1)")
        )
        shoe_levels = self.levels.selectExpr(
            "shoe_key", "level", "sales / (sales + 0.5D) AS trust"
        )
        sales = self.effects.transform(_with_features(enriched_sales))
        sales = join_lookup(
            sales, measured(brand_levels), ["maker"], "left", spread_by=["sale_key"]
        )
        log_price = (
            f"{_LOG_RETAIL} + prediction + trust * level + (1 - trust) * brand_level"
        )
        return (
            join_lookup(
                sales, shoe_levels, ["shoe_key"], "left", spread_by=["sale_key"]
            )
            .fillna(0, ["brand_level", "level", "trust"])
            .withColumn(
                "predicted_price",
                F.expr(f"greatest(round(exp({log_price}), 2), 0.01D)"),
            )
            .select(*enriched_sales.columns, "predicted_price")
        )


def with_median_baseline(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``baseline_price``: the shoe's median price in ``history``, or else the overall median.

    Returns no rows if ``history`` is empty, as there is no baseline.
    """
    baseline = median("sold_price").cast(PRICE).alias("baseline_price")
    overall_median = (
        cumulative_value_counts(history, [], "sold_price").agg(baseline).first()[0]
    )
    shoe_medians = (
        cumulative_value_counts(history, ["shoe_key"], "sold_price")
        .groupBy("shoe_key")
        .agg(baseline)
    )
    return (
        join_lookup(
            sales, measured(shoe_medians), ["shoe_key"], "left", spread_by=["sale_key"]
        )
        .withColumn(
            "baseline_price",
            F.coalesce("baseline_price", F.lit(overall_median).cast(PRICE)),
        )
        .filter("baseline_price IS NOT NULL")
    )


def _with_features(enriched_sales: DataFrame) -> DataFrame:
    # Bucketing age into whole weeks greatly reduces the number of distinct feature combinations.
    derived_columns = {
        "hype": hype("days_since_release div 7 * 7"),
        "maker": F.lower("brand"),
    }
    return enriched_sales.withColumns(derived_columns).select(
        "*", *alias_columns(**_NUMERIC_FEATURES)
    )
