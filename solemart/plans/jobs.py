"""Job entry points that take storage locations. Each is safe to rerun after an interruption."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from solemart.operators.frames import run_concurrently, union_all
from solemart.plans.build import BuildResult, build_marts
from solemart.plans.ingest import (
    ingest_listing_responses,
    ingest_post_results,
    ingest_sales_and_interest,
)
from solemart.sources.envelopes import landed_records
from solemart.sources.landing import LandingZone
from solemart.sources.scratch import materialize, temporary_folder
from solemart.warehouse.accounting import reconcile_record_counts
from solemart.warehouse.dimensions import seed_releases, seed_shoes
from solemart.warehouse.loading import (
    STEPS,
    LoadValidationError,
    load_landing,
    build_load_report,
    loaded_runs,
    prepare_landing,
)
from solemart.warehouse.store import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Locations:
    """Storage paths for a deployment. ``landing_archive`` holds previously landed files."""

    landing: str
    warehouse: str
    analytics: str
    landing_archive: str | None = None

    @classmethod
    def under(cls, root: str, landing_archive: str | None = None) -> "Locations":
        """Build the landing, warehouse and analytics paths under ``root``."""
        return cls(
            f"{root}/landing", f"{root}/warehouse", f"{root}/analytics", landing_archive
        )

    def landing_zone(self, spark: SparkSession) -> LandingZone:
        """Return the landing zone, including its archive."""
        return LandingZone(spark, self.landing, self.landing_archive)


@dataclass(frozen=True)
class Load:
    """The result of a load: the warehouse and the rows written by each step."""

    warehouse: Warehouse
    written: dict[str, DataFrame]

    def report(self) -> DataFrame:
        """Return the inserted and total row counts per table."""
        return build_load_report(self.warehouse, self.written)


def initialize_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    curated_shoes: DataFrame,
    curated_drops: DataFrame,
    *,
    run_time: datetime | None = None,
) -> Warehouse:
    """Create or reset the five tables and seed the two dimensions from the curated lists."""
    warehouse = Warehouse(spark, warehouse_dir, run_time)
    warehouse.reset()
    seed_shoes(warehouse, curated_shoes)
    seed_releases(warehouse, curated_drops)
    return warehouse


def load_warehouse(
    spark: SparkSession,
    locations: Locations,
    *,
    run_time: datetime | None = None,
    steps: Collection[str] = STEPS,
    quarantine_dir: str | None = None,
) -> Load:
    """Incrementally load new landing zone records into the warehouse; see ``load_landing``."""
    warehouse = Warehouse(spark, locations.warehouse, run_time)
    landing = locations.landing_zone(spark)
    written = load_landing(
        warehouse, landing, steps=steps, quarantine_dir=quarantine_dir
    )
    return Load(warehouse, written)


def ingest_and_load_all(
    spark: SparkSession,
    locations: Locations,
    sales: str | DataFrame,
    interest_pulls: DataFrame,
    listing_responses: DataFrame,
    post_results: DataFrame,
    *,
    quarantine_dir: str,
    run_time: datetime | None = None,
    **ingest_options,
) -> DataFrame:
    """Land and load all four sources; return ``reconcile_record_counts`` with a ``refused`` flag.

    If load validation fails, invalid records go to ``quarantine_dir`` and the rest are loaded.
    """
    landing = locations.landing_zone(spark)
    with temporary_folder(spark) as scratch:
        ingest_exports = partial(
            ingest_sales_and_interest, scratch=scratch, **ingest_options
        )
        ingest_jobs = {
            "exports": partial(ingest_exports, landing, sales, interest_pulls),
            "listings": partial(ingest_listing_responses, landing, listing_responses),
            "posts": partial(ingest_post_results, landing, post_results),
        }
        run_concurrently(
            spark,
            {key: partial(job, run_time=run_time) for key, job in ingest_jobs.items()},
        )

    warehouse = Warehouse(spark, locations.warehouse, run_time)
    tables_before_load = {
        name: table.read() for name, table in warehouse.tables.items()
    }
    previous_runs = sorted(loaded_runs(warehouse).intersection(landing.runs()))
    with prepare_landing(warehouse, landing) as load:
        try:
            written, validation_failed = load.run(), False
        except LoadValidationError as error:
            log.warning("%s", error)
            written, validation_failed = load.run(quarantine_dir), True
        records = [load.rows.filter("position IS NOT NULL")]
        with temporary_folder(spark) as scratch:
            if previous_runs:
                # The load skips previously loaded runs, but their records still count as landed.
                previous_records = landed_records(
                    landing.documents(previous_runs).filter("run > 0")
                )
                records.append(
                    materialize(previous_records, "earlier-records", scratch)
                )
            reconciliation = reconcile_record_counts(
                union_all(records), tables_before_load, written
            )
            reconciliation = materialize(reconciliation, "account")
    return reconciliation.selectExpr(
        "source", f"{validation_failed} AS refused", "* EXCEPT (source)"
    )


def refresh(
    spark: SparkSession,
    locations: Locations,
    sales: str | DataFrame,
    interest_pulls: DataFrame,
    *,
    run_time: datetime | None = None,
    **ingest_options,
) -> tuple[Load, BuildResult]:
    """Run the recurring pipeline: ingest, load new records, and rebuild the marts.

    Raises ``LoadValidationError`` if load validation fails, leaving the warehouse and marts unchanged.
    """
    landing = locations.landing_zone(spark)
    with temporary_folder(spark) as scratch:
        ingest_sales_and_interest(
            landing,
            sales,
            interest_pulls,
            run_time=run_time,
            scratch=scratch,
            **ingest_options,
        )
    load = load_warehouse(spark, locations, run_time=run_time)
    return load, build_marts(spark, locations.warehouse, locations.analytics)


def rebuild(
    spark: SparkSession,
    locations: Locations,
    curated_shoes: DataFrame,
    curated_drops: DataFrame,
    sales: str | DataFrame,
    interest_pulls: DataFrame,
    *,
    run_time: datetime | None = None,
    **ingest_options,
) -> tuple[Load, BuildResult]:
    """Reinitialize the warehouse from the curated lists, then ``refresh`` it."""
    initialize_warehouse(
        spark, locations.warehouse, curated_shoes, curated_drops, run_time=run_time
    )
    return refresh(
        spark, locations, sales, interest_pulls, run_time=run_time, **ingest_options
    )
