"""Helpers for building column expressions and column lists."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name or SQL expression to a Column; return a Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column or SQL expression with its keyword, for ``select`` and ``agg``."""
    return [
        (
            F.expr(f"{column} AS `{name}`")
            if isinstance(column, str)
            else column.alias(name)
        )
        for name, column in columns.items()
    ]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
