"""Linear and logistic regressions that tolerate small, empty or degenerate training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.operators.frames import literal_frame, union_all
from solemart.operators.joins import join_lookup
from solemart.sources import filesystem
from solemart.sources.scratch import materialize

_RIDGE = 1e-3
_NEUTRAL_WEIGHT = 1e-6
# Weight of the smoothing prior that shrinks each category effect toward zero.
_PRIOR_WEIGHT = 3


@dataclass(frozen=True)
class Regression:
    """A fitted regression. ``effects`` maps each categorical column to a per-value lookup table."""

    pipeline: PipelineModel
    effects: Mapping[str, DataFrame]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``. Category values unseen in training have an effect of zero."""
        for name, effects in self.effects.items():
            df = _with_category_effect(df, name, effects)
        return self.pipeline.transform(df)

    def save(self, folder: str) -> None:
        """Save the model to a new folder."""
        self.pipeline.save(f"{folder}/pipeline")
        for name, effects in self.effects.items():
            effects.write.parquet(f"{folder}/categories/{name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Regression":
        """Load a model written by ``save``."""
        names = filesystem.list_folder(spark, f"{folder}/categories")
        effects = {
            name: spark.read.parquet(f"{folder}/categories/{name}") for name in names
        }
        return cls(PipelineModel.load(f"{folder}/pipeline"), effects)


def fit_regression(
    examples: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str] = (),
    family: str = "gaussian",
) -> Regression:
    """Fit a ridge regression on ``label`` that outputs ``prediction``; logistic if "binomial".

    The ``weight`` column is optional, and ``numeric_columns`` must not contain nulls. Two neutral
    rows of negligible weight are added so that fitting succeeds on empty or single-label data.

    Categorical columns are target-encoded, ignoring case: each value's effect is the mean residual
    left by the preceding categorical columns. Effects are joined from a lookup table as one
    numeric feature per column, so cardinality is unlimited.
    """
    weight = "weight" if "weight" in examples.columns else "1D AS weight"
    examples = examples.selectExpr(
        "label", weight, *numeric_columns, *categorical_columns
    )
    labels = (0, 1) if family == "binomial" else (-1, 1)
    neutral_rows = [{"label": label, "weight": _NEUTRAL_WEIGHT} for label in labels]
    neutral_df = literal_frame(
        examples.sparkSession, neutral_rows, "label double, weight double"
    )
    train_df = union_all([examples, neutral_df]).fillna(0, list(numeric_columns))
    train_df = materialize(train_df, "examples")
    effects = {}

    for name in categorical_columns:
        residual = F.expr(
            " - ".join(["label", *(f"{other}_effect" for other in effects)])
        )
        mean_residual = train_df.agg(
            F.sum(F.col("weight") * residual) / F.sum("weight")
        ).first()[0]
        effect = F.sum(F.col("weight") * (residual - mean_residual)) / (
            F.sum("weight") + _PRIOR_WEIGHT
        )
        by_value = train_df.groupBy(_normalize_category(name).alias("_value"))
        effects[name] = materialize(
            by_value.agg(effect.alias(f"{name}_effect")), "effects"
        )
        train_df = _with_category_effect(train_df, name, effects[name])

    feature_columns = [
        *numeric_columns,
        *(f"{name}_effect" for name in categorical_columns),
    ]
    stages = [
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=_RIDGE, tol=1e-4
        ),
    ]
    return Regression(Pipeline(stages=stages).fit(train_df), effects)


def _normalize_category(column: str) -> Column:
    """Lowercase the value, mapping null to an uppercase sentinel that cannot collide with it."""
    return F.coalesce(F.lower(column), F.lit("NULL"))


def _with_category_effect(df: DataFrame, column: str, effects: DataFrame) -> DataFrame:
    keyed_df = df.withColumn("_value", _normalize_category(column))
    joined_df = join_lookup(keyed_df, effects, ["_value"], "left", spread_by=df.columns)
    return joined_df.fillna({f"{column}_effect": 0}).drop("_value")
