"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each ``sql/NAME.sql`` file defines a query's expected result independently of its Spark
implementation; the tests compare the two. A ``-- uses: a, b`` directive on the first line
declares dependencies on other definitions, which the file can reference as tables.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = "-- uses:"


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def get_definition(name: str) -> str:
    """Return a definition as a self-contained SQL statement over the dataset's tables."""
    return prepend_dependencies(_read_sql(name))


def prepend_dependencies(sql: str) -> str:
    """Prepend the definitions that ``sql`` depends on as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})" for name in _parse_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _parse_dependencies(sql: str) -> list[str]:
    first_line = sql.partition("\n")[0]
    if not first_line.startswith(_USES_DIRECTIVE):
        return []
    names = []
    for name in first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
        names += [*_parse_dependencies(_read_sql(name)), name]
    return list(dict.fromkeys(names))
