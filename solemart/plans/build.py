"""Transform job: publish the models layer by layer, validating each before downstream models."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from solemart.marts.models import Models, mart_table
from solemart.operators.frames import literal_frame, run_concurrently
from solemart.quality.declared import CHECKED_MODELS, evaluate_checks
from solemart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# Each layer maps its models to their upstream dependencies.
_STAGING = dict.fromkeys(
    ("stg_shoes", "stg_drops", "stg_sales", "stg_social_posts", "stg_search_interest"),
    (),
)
_INTERMEDIATE = {"int_sales_enriched": ("stg_sales", "stg_shoes", "stg_drops")}
MARTS = {
    "mart_shoe_performance": ("int_sales_enriched",),
    "mart_price_trajectory": ("int_sales_enriched",),
    "mart_search_interest": ("stg_search_interest", "stg_shoes"),
}

OK, FAILED, SKIPPED = "ok", "failed", "skipped"


@dataclass(frozen=True)
class ModelResult:
    """Build status and counts for one model. The counts are None if it was skipped."""

    status: str
    row_count: int | None = None
    failed_checks: int | None = None


@dataclass(frozen=True)
class BuildResult:
    """Every model's outcome, and the models that were published."""

    outcomes: dict[str, ModelResult]
    published: dict[str, DataFrame]

    @property
    def passed(self) -> bool:
        """Whether every model was built and passed all of its checks."""
        return all(outcome.status == OK for outcome in self.outcomes.values())

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the build report, with one row per model."""
        rows = (
            {
                "model": name,
                "materialized": "table" if name in MARTS else "view",
                **asdict(outcome),
            }
            for name, outcome in self.outcomes.items()
        )
        return literal_frame(
            spark,
            rows,
            "model string, materialized string, status string, row_count bigint, failed_checks int",
        )


def build_marts(
    spark: SparkSession, warehouse_dir: str, analytics_dir: str
) -> BuildResult:
    """Overwrite the three marts under ``analytics_dir`` and register all nine models as views.

    A model that fails a check is still published so that it can be inspected. Its downstream
    models are skipped, and a skipped mart keeps its existing data. The two time-series marts
    are partitioned by month if ``fact_sales`` is.
    """
    models = Models.of_dataset(spark, warehouse_dir)
    monthly = Warehouse(spark, warehouse_dir).tables["fact_sales"].is_monthly()
    build = BuildResult({}, {})

    def publish(name: str) -> DataFrame:
        df = getattr(models, name)
        if name in MARTS:
            sorted_df = df.sortWithinPartitions("shoe_key")
            df = mart_table(spark, analytics_dir, name).replace(
                sorted_df, monthly=monthly
            )
        df.createOrReplaceTempView(name)
        return df

    for layer in (_STAGING, _INTERMEDIATE, MARTS):
        ready = [
            name
            for name, dependencies in layer.items()
            if all(build.outcomes[model].status == OK for model in dependencies)
        ]
        published = run_concurrently(
            spark, {name: partial(publish, name) for name in ready}
        )
        outcomes = _run_checks(published, models.stg_shoes)
        build.published.update(published)
        build.outcomes.update(
            {name: outcomes.get(name, ModelResult(SKIPPED)) for name in layer}
        )
    return build


def register_stored_models(
    spark: SparkSession, warehouse_dir: str, analytics_dir: str
) -> None:
    """Register the warehouse tables, view models and built marts as temp views in a new session."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.publish_views()
    models = Models(warehouse.read)
    for name in (*_STAGING, *_INTERMEDIATE):
        getattr(models, name).createOrReplaceTempView(name)
    for name in MARTS:
        if (mart := mart_table(spark, analytics_dir, name)).exists():
            mart.read().createOrReplaceTempView(name)


def _run_checks(
    published: Mapping[str, DataFrame], shoes: DataFrame
) -> dict[str, ModelResult]:
    """Run the models' declared checks in one query, which also counts their rows."""
    models_to_check = {
        name: df for name, df in published.items() if name in CHECKED_MODELS
    }
    results = (
        evaluate_checks(models_to_check, shoes).collect() if models_to_check else []
    )
    outcomes = {}
    for name, df in published.items():
        model_results = [result for result in results if result.model == name]
        failures = [result for result in model_results if not result.passed]
        for result in failures:
            log.warning("Check failed: %s", result)
        row_count = model_results[0].rows_checked if model_results else df.count()
        outcomes[name] = ModelResult(
            FAILED if failures else OK, row_count, len(failures)
        )
    return outcomes
