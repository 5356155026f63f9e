"""Define and evaluate data quality checks for the staging models and marts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from solemart.functions.columns import alias_columns
from solemart.market import RELEASE_TYPES
from solemart.operators.frames import literal_frame, union_all
from solemart.operators.sizes import (
    repartition_by_keys,
    fits_broadcast,
    estimate_task_count,
)

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class CheckedColumn:
    """A model column and its checks. ``relationships`` is a foreign key check against shoes."""

    model: str
    name: str
    checks: tuple[str, ...] = (NOT_NULL,)
    accepted: tuple[str, ...] = ()

    def cell(self, is_integer: bool) -> str:
        """Return SQL encoding the column as a (bigint, string) pair with at least one null.

        If the only check is ``not_null``, all non-null values map to the same constant.
        """
        if self.checks == (NOT_NULL,):
            return f"nvl2({self.name}, 0L, NULL), string(NULL)"
        if is_integer:
            return f"bigint({self.name}), string(NULL)"
        return f"bigint(NULL), string({self.name})"


_KEY = (NOT_NULL, UNIQUE)
_SHOE = (NOT_NULL, RELATIONSHIPS)

DECLARED = (
    CheckedColumn("stg_shoes", "shoe_key", _KEY),
    CheckedColumn("stg_shoes", "search_term", _KEY),
    CheckedColumn("stg_drops", "drop_key", _KEY),
    CheckedColumn("stg_drops", "shoe_key", _SHOE),
    CheckedColumn("stg_drops", "release_type", (ACCEPTED_VALUES,), RELEASE_TYPES),
    CheckedColumn("stg_sales", "sale_key", _KEY),
    CheckedColumn("stg_sales", "source_item_id", _KEY),
    CheckedColumn("stg_sales", "shoe_key", _SHOE),
    CheckedColumn("stg_sales", "sold_price"),
    CheckedColumn("stg_social_posts", "post_key", _KEY),
    CheckedColumn("stg_social_posts", "source_post_id", _KEY),
    CheckedColumn("stg_social_posts", "shoe_key", _SHOE),
    CheckedColumn("stg_search_interest", "interest_key", _KEY),
    CheckedColumn("stg_search_interest", "shoe_key", _SHOE),
    CheckedColumn("stg_search_interest", "interest"),
    CheckedColumn("mart_shoe_performance", "shoe_key", _KEY),
    CheckedColumn("mart_shoe_performance", "search_term"),
    CheckedColumn("mart_shoe_performance", "sales_count"),
    CheckedColumn("mart_price_trajectory", "sale_key", _KEY),
    CheckedColumn("mart_price_trajectory", "shoe_key", _SHOE),
    CheckedColumn("mart_price_trajectory", "premium_rank_in_shoe"),
    CheckedColumn("mart_search_interest", "shoe_key", _SHOE),
    CheckedColumn("mart_search_interest", "point_date"),
    CheckedColumn("mart_search_interest", "interest"),
)
CHECKED_MODELS = tuple(dict.fromkeys(column.model for column in DECLARED))

# Failure count expression for each check type, aggregated over a column's value counts.
_FAILURES = {
    NOT_NULL: "sum(IF(is_null, occurrences, 0))",
    UNIQUE: "count_if(NOT is_null AND occurrences > 1)",
    RELATIONSHIPS: "sum(IF(NOT is_null AND NOT allowed, occurrences, 0))",
    ACCEPTED_VALUES: "count_if(NOT is_null AND NOT allowed)",
}


def evaluate_checks(
    models: Mapping[str, DataFrame],
    shoes: DataFrame,
    columns: Sequence[CheckedColumn] = DECLARED,
) -> DataFrame:
    """Return one result row per check declared on the given models, including passing checks.

    All four check types can be computed from value counts. The checked columns are unpivoted and
    unioned with their allowed values, so one aggregation covers every check without joining the
    models to reference data.
    """
    columns_by_slot = dict(
        enumerate(column for column in columns if column.model in models)
    )
    totals = (
        _value_counts(models, shoes, columns_by_slot)
        .withColumn("is_null", F.expr("number IS NULL AND text IS NULL"))
        .groupBy("slot")
        .agg(*alias_columns(rows_checked="sum(occurrences)", **_FAILURES))
        .unpivot(["slot", "rows_checked"], list(_FAILURES), "check_name", "failures")
    )
    checks = (
        {
            "slot": slot,
            "model": column.model,
            "column_name": column.name,
            "check_name": check,
        }
        for slot, column in columns_by_slot.items()
        for check in column.checks
    )
    schema = "slot int, model string, column_name string, check_name string"
    return (
        literal_frame(shoes.sparkSession, checks, schema)
        .join(F.broadcast(totals), ["slot", "check_name"], "left")
        .select("model", "column_name", "check_name", "rows_checked", "failures")
        .fillna(0)
        .withColumn("passed", F.col("failures") == 0)
    )


def _value_counts(
    models: Mapping[str, DataFrame],
    shoes: DataFrame,
    columns: Mapping[int, CheckedColumn],
) -> DataFrame:
    """Count the occurrences of each value per column and flag whether the value is allowed.

    Partial aggregation on a unique key reduces nothing and holds a whole input split in memory, so
    key columns of large models are repartitioned first. Small models are scanned once for all
    columns.
    """
    group_keys = ["slot", "number", "text"]

    def count_values(
        subset: Mapping[int, CheckedColumn], num_tasks: int = 1
    ) -> DataFrame:
        model_names = dict.fromkeys(column.model for column in subset.values())
        cells = [_cells(models[name], name, subset) for name in model_names]
        return (
            repartition_by_keys(
                union_all([*cells, _allowed_values(shoes, subset)]),
                group_keys,
                num_tasks,
            )
            .groupBy(*group_keys)
            .agg(
                *alias_columns(
                    occurrences="count_if(is_cell)", allowed="bool_or(NOT is_cell)"
                )
            )
        )

    key_cols = {
        slot: column for slot, column in columns.items() if UNIQUE in column.checks
    }
    other_cols = {
        slot: column for slot, column in columns.items() if slot not in key_cols
    }
    keyed_models = [models[column.model] for column in key_cols.values()]
    large_models = [df.select() for df in keyed_models if not fits_broadcast(df)]
    num_tasks = estimate_task_count(union_all(large_models)) if large_models else 1
    return (
        count_values(columns)
        if num_tasks == 1
        else union_all([count_values(key_cols, num_tasks), count_values(other_cols)])
    )


def _cells(
    df: DataFrame, model: str, columns: Mapping[int, CheckedColumn]
) -> DataFrame:
    """Unpivot a model's checked columns, tagging each value with its column index (``slot``)."""
    cell_exprs = [
        f"{slot}, {column.cell(isinstance(df.schema[column.name].dataType, IntegralType))}"
        for slot, column in columns.items()
        if column.model == model
    ]
    stack_expr = (
        f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) AS (slot, number, text)"
    )
    return df.selectExpr(stack_expr, "true AS is_cell")


def _allowed_values(
    shoes: DataFrame, columns: Mapping[int, CheckedColumn]
) -> DataFrame:
    """Return valid shoe keys and accepted values, tagged with each constrained column's slot."""
    fk_slots = [
        slot for slot, column in columns.items() if RELATIONSHIPS in column.checks
    ]
    slot_col = F.explode(F.lit(fk_slots).cast("array<int>"))
    shoe_keys = shoes.select(*alias_columns(slot=slot_col, number="bigint(shoe_key)"))
    records = (
        {"slot": slot, "text": value}
        for slot in columns
        for value in columns[slot].accepted
    )
    accepted = literal_frame(shoes.sparkSession, records, "slot int, text string")
    return union_all([shoe_keys, accepted]).withColumn("is_cell", F.lit(False))
