"""Load orchestration: parse once, validate, then write shoes before the tables that reference them.

Every step is idempotent, so an interrupted load can be completed by rerunning it.
"""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.market import SALE_SOURCES, SOURCES
from solemart.operators.frames import (
    observe_counts,
    run_concurrently,
    union_all,
    with_placeholder_rows,
)
from solemart.quality.rules import (
    IS_INVALID,
    VIOLATION_FILTERS,
    IS_VALID,
    apply_rules,
    apply_source_rules,
)
from solemart.sources.envelopes import IS_UNREADABLE, report_unreadable, scan_documents
from solemart.sources.landing import LandingZone
from solemart.sources.listings import get_valid_listings
from solemart.sources.scratch import staged
from solemart.sources.tables import KeyedTable
from solemart.warehouse import dimensions, facts
from solemart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

REGISTER_STEP = "dim_shoes"
ENRICH_STEP = "shoe_attributes"

# Steps that can run concurrently once every search term is in dim_shoes, named after their output.
_STEPS_AFTER_REGISTER = {
    ENRICH_STEP: dimensions.enrich_shoes,
    "dim_drops": dimensions.derive_releases,
    "fact_sales": facts.load_sales,
    "fact_social_posts": facts.load_posts,
    "fact_search_interest": facts.load_interest,
}
STEPS = (REGISTER_STEP, *_STEPS_AFTER_REGISTER)

_UNREADABLE = "unreadable_file"
_LOADED_RUNS = "loaded_runs"


class LoadValidationError(ValueError):
    """Records failed validation, so nothing was written. ``violations`` holds counts per rule."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            f"Load refused; records that break each rule: {dict(violations)}"
        )
        self.violations = dict(violations)


@dataclass(frozen=True)
class PreparedLoad:
    """Parsed and validated documents, staged so that a load is cheap to retry.

    ``rows`` is the output of ``scan_documents`` plus ``broken_rules``, counted in ``problems``.
    """

    warehouse: Warehouse
    rows: DataFrame
    problems: Mapping[str, int]
    then: Callable[[DataFrame], None] | None
    steps: Collection[str]

    def run(self, quarantine_dir: str | None = None) -> dict[str, DataFrame]:
        """Run the load steps. See ``load_documents`` for how invalid records are handled."""
        warehouse = self.warehouse
        _fail_or_quarantine(self.rows, self.problems, quarantine_dir)
        report_unreadable(
            self.rows, self.problems[_UNREADABLE], warehouse.unreadable_dir
        )
        valid_df = self.rows.filter(IS_VALID)
        written = {}
        if REGISTER_STEP in self.steps:
            written[REGISTER_STEP] = dimensions.register_shoes(warehouse, valid_df)
        remaining_steps = {
            name: _STEPS_AFTER_REGISTER[name]
            for name in self.steps
            if name != REGISTER_STEP
        }
        actions = {
            name: partial(step, warehouse, valid_df)
            for name, step in remaining_steps.items()
        }
        written |= run_concurrently(warehouse.spark, actions)
        if self.then:
            self.then(valid_df)
        return written


@contextmanager
def prepare_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    steps: Collection[str] = STEPS,
    then: Callable[[DataFrame], None] | None = None,
) -> Iterator[PreparedLoad]:
    """Parse and validate the documents once, staging their records until the context exits."""
    if unknown_steps := set(steps) - set(STEPS):
        raise ValueError(
            f"Unknown load steps {sorted(unknown_steps)}; choose from {STEPS}"
        )
    broken_rules = F.expr(f"nvl2(unreadable_body, '{_UNREADABLE}', broken_rules)")
    validated_df, error_counts = observe_counts(
        apply_source_rules(scan_documents(documents)).withColumn(
            "broken_rules", broken_rules
        ),
        {**VIOLATION_FILTERS, _UNREADABLE: IS_UNREADABLE},
    )
    with staged(validated_df) as staged_df:
        yield PreparedLoad(warehouse, staged_df, error_counts.get, then, steps)


def load_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    *,
    sources: Sequence[str] = SOURCES,
    steps: Collection[str] = STEPS,
    quarantine_dir: str | None = None,
    then: Callable[[DataFrame], None] | None = None,
) -> dict[str, DataFrame]:
    """Load the landed documents from ``sources`` and return the rows written by each step.

    Any invalid record raises ``LoadValidationError``. If ``quarantine_dir`` is set, invalid records
    and unreadable files are quarantined there instead and the rest are loaded. The ``then``
    callback receives the valid records after all steps complete.
    """
    selected_df = documents.filter(F.col("source").isin(*sources))
    with prepare_documents(warehouse, selected_df, steps, then) as load:
        return load.run(quarantine_dir)


def loaded_runs(warehouse: Warehouse) -> set[str]:
    """Return the paths of the landing runs that have been fully loaded."""
    return set(warehouse.first_exports.note(_LOADED_RUNS) or ())


def prepare_landing(
    warehouse: Warehouse, landing: LandingZone, steps: Collection[str] = STEPS
) -> AbstractContextManager[PreparedLoad]:
    """Call ``prepare_documents`` on a landing zone, skipping the runs in ``loaded_runs``."""
    completed_runs = loaded_runs(warehouse)
    new_runs = [run for run in landing.runs() if run not in completed_runs]

    def checkpoint_runs(records: DataFrame) -> None:
        if new_runs and set(steps) == set(STEPS):
            first_exports_df = dimensions.first_exports(
                warehouse, records.filter("run > 0")
            )
            warehouse.first_exports.replace(first_exports_df)
            warehouse.first_exports.leave_note(
                _LOADED_RUNS, sorted({*completed_runs, *new_runs})
            )

    return prepare_documents(
        warehouse, landing.documents(new_runs), steps, checkpoint_runs
    )


def load_landing(
    warehouse: Warehouse,
    landing: LandingZone,
    *,
    steps: Collection[str] = STEPS,
    quarantine_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Load a landing zone incrementally, skipping completed runs. See ``load_documents``.

    Standalone and archived files are always reread, since they may have been replaced.
    """
    with prepare_landing(warehouse, landing, steps) as load:
        return load.run(quarantine_dir)


def load_listings(
    warehouse: Warehouse, responses: DataFrame, quarantine_dir: str
) -> DataFrame:
    """Load raw listing responses directly into ``fact_sales`` and return the inserted rows.

    Invalid listings are quarantined with their violations and do not block a later valid listing.
    """
    quarantine = KeyedTable(warehouse.spark, quarantine_dir, ["response_id"])
    with staged(apply_rules(get_valid_listings(responses), "listings")) as validated_df:
        quarantine.upsert(validated_df.filter(IS_INVALID))
        listings = validated_df.filter(IS_VALID)
        dimensions.register_shoes(warehouse, listings)
        order_by = ["response_id", "position"]
        return dimensions.insert_by_term(warehouse, "fact_sales", listings, order_by)


def build_load_report(
    warehouse: Warehouse, written: Mapping[str, DataFrame]
) -> DataFrame:
    """Return inserted and total row counts per table, with sales broken down by source."""

    def tag_rows(name: str, df: DataFrame, is_new: bool) -> DataFrame:
        target = f"'{name}_' || source" if name == "fact_sales" else f"'{name}'"
        return df.selectExpr(f"{target} AS target", f"{is_new} AS is_new")

    targets = [name for name in warehouse.tables if name != "fact_sales"]
    targets += [f"fact_sales_{source}" for source in SALE_SOURCES]
    tagged_dfs = [
        tag_rows(name, warehouse.read(name), False) for name in warehouse.tables
    ]
    tagged_dfs += [
        tag_rows(name, written[name], True)
        for name in warehouse.tables
        if name in written
    ]
    return (
        with_placeholder_rows(union_all(tagged_dfs), "target", targets)
        .filter(F.col("target").isin(targets))
        .groupBy("target")
        .agg(
            *alias_columns(
                inserted="count_if(is_new)", total_rows="count_if(NOT is_new)"
            )
        )
    )


def _fail_or_quarantine(
    validated_df: DataFrame, error_counts: Mapping[str, int], quarantine_dir: str | None
) -> None:
    errors = {error: count for error, count in error_counts.items() if count}
    violations = {rule: count for rule, count in errors.items() if rule != _UNREADABLE}
    if violations and quarantine_dir is None:
        raise LoadValidationError(violations)
    if violations:
        log.warning("Records set aside for breaking each rule: %s", violations)
    if errors and quarantine_dir is not None:
        quarantine = KeyedTable(
            validated_df.sparkSession, quarantine_dir, ["file_name"]
        )
        quarantine.upsert(validated_df.filter(IS_INVALID))
