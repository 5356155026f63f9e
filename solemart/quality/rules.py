"""Warehouse validation rules, applied before writing because Parquet enforces no constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.market import RELEASE_TYPES, SOURCES
from solemart.operators.frames import union_all, with_placeholder_rows

RULES = (
    "missing_required",
    "negative_price",
    "long_currency",
    "bad_interest",
    "bad_release_type",
)


def _missing_required_sql(*columns: str) -> str:
    return " OR ".join(f"{column} IS NULL" for column in ("search_term", *columns))


_LISTING_RULES = {
    "missing_required": _missing_required_sql(
        "source_item_id", "sold_price", "sold_date", "currency"
    ),
    "negative_price": "sold_price < 0",
    "long_currency": "length(currency) > 3",
}

# For each input, the applicable rules and the SQL predicate that flags a violation of each.
_VIOLATION_CONDITIONS = {
    "stockx": {
        "missing_required": _missing_required_sql(
            "source_item_id", "sold_price", "sold_date"
        ),
        "negative_price": "sold_price < 0 OR retail_price < 0",
    },
    "ebay": _LISTING_RULES,
    "reddit": {
        "missing_required": _missing_required_sql(
            "source_post_id", "score", "num_comments", "created_utc"
        ),
    },
    "trends": {
        "missing_required": _missing_required_sql("point_date", "interest", "geo"),
        "bad_interest": "interest NOT BETWEEN 0 AND 100",
    },
    "listings": _LISTING_RULES,
    "curated_drops": {
        "missing_required": _missing_required_sql("release_date", "release_type"),
        "negative_price": "retail_price < 0",
        "bad_release_type": f"release_type NOT IN {RELEASE_TYPES}",
    },
}

# Filter predicates for rows that have a ``broken_rules`` column.
IS_VALID = "broken_rules = ''"
IS_INVALID = "broken_rules <> ''"
VIOLATION_FILTERS = {rule: f"contains(broken_rules, '{rule}')" for rule in RULES}


def _violated_rules_sql(input_name: str) -> str:
    exprs = (
        f"IF({condition}, '{rule}', NULL)"
        for rule, condition in _VIOLATION_CONDITIONS[input_name].items()
    )
    return f"concat_ws(',', {', '.join(exprs)})"


def apply_rules(df: DataFrame, input_name: str) -> DataFrame:
    """Add ``broken_rules``, a comma-separated list of the input's rules that each row violates."""
    return df.withColumn("broken_rules", F.expr(_violated_rules_sql(input_name)))


def apply_source_rules(
    records: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Add ``broken_rules`` to landed records, validating each against its source's rules."""
    when_clauses = " ".join(
        f"WHEN '{source}' THEN {_violated_rules_sql(source)}" for source in sources
    )
    return records.withColumn("broken_rules", F.expr(f"CASE source {when_clauses} END"))


def violation_counts(
    landed: DataFrame, other_inputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows checked and violations per rule for each landed source and other input."""
    results = [
        apply_source_rules(landed).selectExpr("source AS input_name", "broken_rules")
    ]
    for name, df in other_inputs.items():
        results.append(
            apply_rules(df, name).selectExpr(f"'{name}' AS input_name", "broken_rules")
        )
    counts = {
        rule: f"count_if({condition})" for rule, condition in VIOLATION_FILTERS.items()
    }
    loadable = f"count_if({IS_INVALID}) = 0"
    return (
        with_placeholder_rows(
            union_all(results), "input_name", [*SOURCES, *other_inputs]
        )
        .groupBy("input_name")
        .agg(
            *alias_columns(
                rows_checked="count(broken_rules)", **counts, loadable=loadable
            )
        )
    )
