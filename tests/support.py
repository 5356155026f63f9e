"""Helpers for building test inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from solemart.sources.dataset import SCHEMAS, table_path

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.solemart.minHotKeyRows": "1",
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def open_dataset(data_dir):
    """Open a DuckDB connection with a view for each table in the dataset directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def run_sql(connection, sql):
    """Run a SQL statement and return the result as an Arrow table."""
    return pa.table(connection.sql(sql))


def parse_utc_timestamp(text):
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _coerce_value(value, kind):
    """Coerce a test literal to an Arrow type, e.g. a number to a decimal or a string to a date."""
    if value is None:
        return None
    if pa.types.is_decimal(kind):
        return Decimal(str(value))
    if pa.types.is_list(kind):
        return [_coerce_value(item, kind.value_type) for item in value]
    if pa.types.is_struct(kind):
        fields = (
            value
            if isinstance(value, dict)
            else dict(zip(kind.names, value, strict=True))
        )
        assert set(fields) <= set(kind.names), fields
        return {
            field.name: _coerce_value(fields.get(field.name), field.type)
            for field in kind
        }
    if isinstance(value, str) and pa.types.is_temporal(kind):
        return (
            date.fromisoformat(value)
            if pa.types.is_date(kind)
            else parse_utc_timestamp(value)
        )
    return value


def make_arrow_table(schema, rows):
    """Build an Arrow table from a Spark schema and tuple or dict rows; omitted keys are null."""
    schema = to_arrow_schema(schema)
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(schema)) for row in rows], schema
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from a table name or DDL string, and rows as in ``make_arrow_table``."""
    schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_dataset(data_dir, **tables):
    """Write the given rows as a Parquet dataset; all other tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def envelope(source, payload, term="any"):
    """Serialize records into the JSON envelope of a landing file."""
    header = {
        "source": source,
        "search_term": term,
        "ingested_at": "2024-12-01T00:00:00+00:00",
    }
    return json.dumps(
        {**header, "record_count": len(payload), "records": payload}, indent=2
    )


def listing_item(
    item_id,
    title="Gale",
    price="100",
    currency=None,
    end_time="2024-11-12T10:00:00Z",
    conditions=None,
):
    """Build a listing response item, omitting optional fields that are None."""
    amount = {"__value__": price} | ({"@currencyId": currency} if currency else {})
    item = {
        "itemId": [item_id],
        "title": None if title is None else [title],
        "sellingStatus": [{"currentPrice": [amount]}],
        "listingInfo": [{"endTime": [end_time]}],
        "condition": (
            None if conditions is None else [{"conditionDisplayName": conditions}]
        ),
    }
    return {name: value for name, value in item.items() if value is not None}


def make_listing_response(items):
    """Build the JSON body of a listing response."""
    return json.dumps(
        {"findCompletedItemsResponse": [{"searchResult": [{"item": items}]}]}
    )


def records(result):
    """Collect the rows of a DataFrame or Arrow table as dicts."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def texts(result, *columns):
    """Return sorted row tuples, with decimals and dates as strings to keep assertions short."""

    def format_value(value):
        return str(value) if isinstance(value, Decimal | date) else value

    rows = (
        tuple(format_value(row[name]) for name in columns or row)
        for row in records(result)
    )
    return sorted(rows, key=_sort_key)


def _sort_key(row):
    return [(value is not None, value) for value in row]


def assert_same_rows(actual, expected, ignore=()):
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    actual, expected = (
        t.select([c for c in t.column_names if c not in ignore])
        for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    left, right = (
        sorted((tuple(r.values()) for r in records(t)), key=_sort_key)
        for t in (actual, expected)
    )
    for left_row, right_row in zip(left, right, strict=False):
        assert all(
            map(_values_match, left_row, right_row)
        ), f"{left_row} != {right_row}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
