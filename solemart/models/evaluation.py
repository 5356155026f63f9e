"""Storage for a backtest's model artifacts, predictions and holdout metrics."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.functions.columns import ColumnOrName, alias_columns
from solemart.sources.scratch import new_scratch_path
from solemart.sources.tables import Table

log = logging.getLogger(__name__)

# By default, the built-in queries train on data from before this Monday.
HOLDOUT_START = date(2024, 7, 1)


class Backtest:
    """The output folder of one backtest run, in scratch space by default."""

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        self.spark = spark
        self.name = name
        self.folder = folder or new_scratch_path(spark, name)

    @property
    def model_dir(self) -> str:
        """The directory for the fitted model."""
        return f"{self.folder}/model"

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a table in this run's folder and return the stored rows."""
        return Table(self.spark, f"{self.folder}/{name}").replace(df)

    def report(self, predictions: DataFrame, **metrics: ColumnOrName) -> DataFrame:
        """Save the predictions, save and log their aggregate ``metrics``, and return the predictions."""
        predictions = self.save_table("predictions", predictions)
        scores = self.save_table(
            "scores", predictions.agg(*alias_columns(row_count="count(*)", **metrics))
        )
        log.info("Held-out scores of %s: %s", self.name, scores.first().asDict())
        return predictions


def median_absolute_error(error_expr: str) -> Column:
    """Aggregate a SQL expression to its median absolute value, with a relative rank error of 1e-4."""
    return F.expr(f"percentile_approx(abs(double({error_expr})), 0.5, 10000)")
